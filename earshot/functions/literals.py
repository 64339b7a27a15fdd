"""Embed Python values in a query plan as literals. One SQL string is far cheaper to build than a Column per value."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Maximum size of a word list inlined in the query plan. Longer lists are serialised with an Arrow UDF.
FEW_ENTRIES = 500


def sql_string(value: str) -> str:
    """Quote ``value`` as a SQL string literal, escaping ``$`` to prevent variable substitution."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def format_sql_strings(values: Iterable[str]) -> str:
    """Format ``values`` as comma-separated SQL string literals, e.g. for an ``IN`` list."""
    return ", ".join(map(sql_string, values))


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple], columns: str
) -> DataFrame:
    """Create a small DataFrame through Arrow, so that reading it does not require a Python worker."""
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
