"""Lookup joins that handle key skew by broadcasting or salting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from earshot.sources.scratch import checkpoint

BROADCAST_BYTES = 64 << 20
ROWS_PER_SALT = 50_000
MAX_SALTS = 4_096
MAX_HOT_KEYS = 2_000


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    small: bool | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` that has one or a few rows per key; ``how`` is left, inner, semi or anti.

    The lookup is scanned first to estimate its size, so it should be stored or checkpointed. A small lookup is
    broadcast. Otherwise hot keys are salted across tasks using a hash of the ``spread_by`` columns.
    To skip the estimate, set ``small`` to the ``fits_broadcast`` result for the table the lookup is a subset of.
    """
    if fits_broadcast(lookup) if small is None else small:
        return rows.join(F.broadcast(lookup), list(on), how)
    salter = KeySalter(rows, on)
    return (
        salter.spread(rows, spread_by)
        .join(salter.copy(lookup), salter.key, how)
        .drop("_salt")
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the estimated size is small enough. Intended for joins without hot keys."""
    return F.broadcast(df) if fits_broadcast(df) else df


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` and return whether its estimated hash table size is at most ``BROADCAST_BYTES``."""
    size_exprs = [str(32 + 16 * len(df.columns))]
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size_exprs.append(f"coalesce(octet_length({field.name}), 0)")
        elif not isinstance(field.dataType, AtomicType):
            size_exprs.append(f"coalesce(2 * octet_length(to_json({field.name})), 0)")
    return (
        df.selectExpr(f"sum({' + '.join(size_exprs)})").first()[0] or 0
    ) <= BROADCAST_BYTES


class KeySalter:
    """Salts both sides of a shuffle join on ``key`` to distribute each hot key of ``rows`` across tasks.

    Only the ``MAX_HOT_KEYS`` most frequent hot keys, including null, are salted; any key beyond that limit
    accounts for less than 1 / ``MAX_HOT_KEYS`` of the rows.
    """

    def __init__(self, rows: DataFrame, on: Sequence[str]):
        self.key = [*on, "_salt"]
        self._fingerprint = F.xxhash64(*on)
        hot_key_counts = (
            rows.groupBy(self._fingerprint.alias("_hot"))
            .count()
            .filter(F.col("count") > ROWS_PER_SALT)
        )
        num_salts_sql = (
            f"int(least(ceil(count / {ROWS_PER_SALT}), {MAX_SALTS})) AS _salts"
        )
        self._hot = checkpoint(
            hot_key_counts.orderBy(F.desc("count"))
            .limit(MAX_HOT_KEYS)
            .selectExpr("_hot", num_salts_sql)
        )

    def spread(self, rows: DataFrame, by: Sequence[str]) -> DataFrame:
        """Assign each row one of its key's salt values by hashing the ``by`` columns."""
        return self._salted(rows, F.pmod(F.hash(*by), "_salts"))

    def copy(self, lookup: DataFrame) -> DataFrame:
        """Replicate each lookup row once per salt value of its key."""
        return self._salted(lookup, F.expr("explode(sequence(0, _salts - 1))"))

    def _salted(self, side: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = side.join(
            F.broadcast(self._hot), self._fingerprint == F.col("_hot"), "left"
        )
        return (
            with_salt_counts.fillna({"_salts": 1})
            .withColumn("_salt", salt)
            .drop("_hot", "_salts")
        )
