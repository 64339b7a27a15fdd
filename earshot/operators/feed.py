"""Parse, validate and score JSON review messages from the sales channels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from earshot import schemas
from earshot.functions.arrays import evaluate_once
from earshot.functions.dates import to_utc_date
from earshot.functions.valence import Lexicon
from earshot.operators.cleaning import has_text, fill_defaults
from earshot.operators.scoring import score


def parse_messages(feed: DataFrame) -> DataFrame:
    """Add ``status`` and the review fields, which are null unless the status is 'ok'.

    A payload that is not exactly one JSON object is 'malformed'. One with a review field of the wrong
    JSON type is 'bad_type'; types are not coerced, so neither "4" nor 4.0 is a valid rating.
    """
    # The parser ignores anything after the first value. Wrap the payload in an array that ends with its
    # checksum, so that trailing text either breaks the syntax or displaces the checksum.
    wrapped_json = F.expr(
        "try_parse_json('[' || payload || ',' || string(xxhash64(payload)) || ']')"
    )
    is_object = """
        startswith(schema_of_variant(try_variant_get(_json, '$[0]')), 'OBJECT')
        AND try_variant_get(_json, '$[1]', 'bigint') = xxhash64(payload)"""
    has_valid_types = " AND ".join(map(_type_check_sql, schemas.REVIEW_MESSAGE))
    status = F.expr(
        f"if({is_object}, if({has_valid_types}, 'ok', 'bad_type'), 'malformed')"
    )
    field_exprs = [
        f"if(status = 'ok', {_field_value_sql(field)}, NULL) AS {field.name}"
        for field in schemas.REVIEW_MESSAGE
    ]
    parsed = feed.withColumn("_json", evaluate_once(wrapped_json)).withColumn(
        "status", evaluate_once(status)
    )
    return parsed.selectExpr(*feed.columns, "status", *field_exprs)


def rejected_messages(parsed: DataFrame) -> DataFrame:
    """Return messages that failed schema validation, with their payload and rejection reason."""
    return parsed.filter("status != 'ok'").select(
        "message_id", "received_at", "status", "payload"
    )


def score_valid_messages(parsed: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Clean and score valid messages that have text; a missing date defaults to the UTC date of ``received_at``."""
    valid_messages = parsed.filter((F.col("status") == "ok") & has_text()).drop(
        "payload", "status"
    )
    return score(fill_defaults(valid_messages, to_utc_date("received_at")), lexicon)


def _field_value_sql(field: StructField) -> str:
    return f"try_variant_get(_json, '$[0].{field.name}', '{field.dataType.simpleString()}')"


def _type_check_sql(field: StructField) -> str:
    actual_type = f"coalesce(schema_of_variant(try_variant_get(_json, '$[0].{field.name}')), 'VOID')"
    if field.dataType == schemas.TEXT:
        return f"{actual_type} IN ('VOID', 'STRING')"
    return f"({actual_type} = 'VOID' OR {actual_type} = 'BIGINT' AND {_field_value_sql(field)} IS NOT NULL)"
