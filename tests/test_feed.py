"""Compare message parsing with Python's JSON parser. Payloads are synthetic and deliberately corrupted."""

import json
import random

from earshot import schemas
from earshot.operators.feed import parse_messages
from tests.odd_tables import PAYLOADS
from tests.support import assert_same_rows, create_df

VALID_PAYLOAD = '{"review_id": "R\\"1\\u00e9", "rating": 4, "more": [1.5, {"a": null}], "is_verified_purchase": 10}'
CORRUPTION_FRAGMENTS = [
    *'{}[]",:\\/ \t\n-+.e07',
    "",
    "null",
    "true",
    "NaN",
    "\0",
    "\u00a0",
    "\ufeff",
    "😀",
    "99999999999",
]


def generate_corrupt_payload(rng: random.Random) -> str:
    payload = VALID_PAYLOAD
    for _ in range(rng.randint(1, 2)):
        position = rng.randint(0, len(payload))
        payload = (
            payload[:position]
            + rng.choice(CORRUPTION_FRAGMENTS)
            + payload[position + rng.randint(0, 2) :]
        )
    return payload


def refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


def matches_field_type(field, value) -> bool:
    if field.dataType == schemas.TEXT:
        return isinstance(value, str)
    return type(value) is int and -(2**31) <= value < 2**31


def compute_expected_row(payload: str | None) -> dict:
    null_fields = dict.fromkeys(schemas.REVIEW_MESSAGE.names)
    try:
        message = json.loads(payload or "", parse_constant=refuse)
    except ValueError:
        message = None
    if not isinstance(message, dict):
        return {"status": "malformed", **null_fields}
    values = {name: message.get(name) for name in null_fields}
    if all(
        values[field.name] is None or matches_field_type(field, values[field.name])
        for field in schemas.REVIEW_MESSAGE
    ):
        return {"status": "ok", **values}
    return {"status": "bad_type", **null_fields}


def test_parsed_statuses_and_fields_match_python_json_parser(spark):
    rng = random.Random(2)
    payloads = {*PAYLOADS, *(generate_corrupt_payload(rng) for _ in range(20_000))}
    feed_df = create_df(
        spark, [{"payload": payload} for payload in payloads], schemas.REVIEW_FEED
    ).select("payload")
    assert_same_rows(
        parse_messages(feed_df),
        [{"payload": payload, **compute_expected_row(payload)} for payload in payloads],
    )
