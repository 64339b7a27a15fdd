"""Column expressions and helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.operators.joins import join_lookup


def sql_let(body: str, **bindings: str) -> str:
    """Build a SQL let expression for ``body``. Each binding is evaluated once and can reference earlier ones.

    Nested lambdas are written as SQL strings, which are much cheaper to build than a Column expression tree.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def sql_prefix_scan(array_expr: str, combine: str = "earlier + own") -> str:
    """Build SQL for an array's running sums or maxima. Recursive doubling takes O(n log n); appending takes O(n^2)."""
    step_expr = combine.replace("earlier", "get(so_far, place - shiftleft(1, level))")
    return sql_let(
        f"""aggregate(
                sequence(0, length(bin(greatest(size(terms) - 1, 0))) - 1), terms,
                (so_far, level) -> transform(so_far, (own, place) -> coalesce({step_expr}, own)))""",
        terms=f"cast({array_expr} AS array<long>)",
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types that the operators' kernels expect."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def row_key() -> Column:
    """Build a composite key from ``doc_id`` and the text hash, to distinguish rows with null or duplicate ids."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("version"),
    )


def exclude_keys(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` on ``row_key`` against the ``key`` column of ``excluded_keys``, a materialised DataFrame."""
    keyed = wrap_rows(docs, row_key().alias("key"))
    return unwrap_rows(
        join_lookup(
            keyed, excluded_keys.select("key"), ["key"], spread_by=["key"], how="anti"
        )
    )


def wrap_rows(df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions, and select ``extra_cols`` alongside it."""
    return df.select(F.struct("*").alias("row"), *extra_cols)


def unwrap_rows(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Reverse ``wrap_rows``. The ``extra_cols`` are appended and replace any columns of the same name."""
    replaced_cols = {name.lower() for name in extra_cols}
    retained_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in replaced_cols
    ]
    return df.select(
        *[F.col("row").getField(name).alias(name) for name in retained_cols],
        *extra_cols,
    )
