"""Tests for exported files, including compatibility with non-Spark readers."""

import csv
import json
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from earshot import schemas
from earshot.sources.editions import get_latest_snapshot, publish
from earshot.sources.formats import CSV, JSON
from tests.support import assert_same_rows, create_df

SCHEMA = schemas.columns(
    first=schemas.TEXT, number=schemas.INT, names=schemas.TEXT_ARRAY, last=schemas.TEXT
)


def generate_edge_case_rows():
    rng = random.Random(5)
    fragments = [
        '"',
        '""',
        ",",
        "\n",
        "\r",
        "\r\n",
        "\\",
        " ",
        "\t",
        "#",
        "NULL",
        "a",
        "😀",
        "\ufeff",
        "\u2028",
        "\0",
    ]

    def generate_text():
        return (
            "".join(rng.choices(fragments, k=rng.randint(1, 4)))
            if rng.random() < 0.9
            else None
        )

    return [
        {
            "first": generate_text(),
            "number": n,
            "names": [generate_text()][: n % 3],
            "last": generate_text(),
        }
        for n in range(3000)
    ]


def csv_records(folder) -> list[dict]:
    records = []
    for path in sorted(Path(folder).glob("part-*")):
        with path.open(encoding="utf-8", newline="") as file:
            records += csv.DictReader(file)
    return records


def json_records(folder) -> list[dict]:
    paths = sorted(Path(folder).glob("part-*"))
    return [
        json.loads(line) for path in paths for line in path.read_bytes().splitlines()
    ]


@pytest.mark.parametrize("file_format", [CSV, JSON])
def test_special_characters_round_trip(spark, tmp_path, file_format):
    rows = generate_edge_case_rows()
    snapshot = publish(
        spark, str(tmp_path), file_format, {"rows": create_df(spark, rows, SCHEMA)}
    )
    assert_same_rows(snapshot.read("rows"), rows)
    records = (csv_records if file_format is CSV else json_records)(
        f"{snapshot.path}/rows"
    )
    assert [(r["first"] or None, r["last"] or None) for r in records] == [
        (r["first"], r["last"]) for r in rows
    ]


def test_publish_replaces_snapshot_atomically(spark, tmp_path):
    folder = str(tmp_path)
    publish(spark, folder, CSV, {"a": spark.range(1), "b": spark.range(1)})
    failing_df = spark.range(1).filter(F.isnull(F.raise_error("lost disk")))
    with pytest.raises(Exception, match="lost disk"):
        publish(spark, folder, CSV, {"a": spark.range(2), "b": failing_df})
    assert get_latest_snapshot(spark, folder, CSV).read("a").count() == 1
    publish(spark, folder, CSV, {"a": spark.range(3)})
    latest_snapshot = get_latest_snapshot(spark, folder, CSV)
    assert (
        list(latest_snapshot.sections) == ["a"]
        and latest_snapshot.read("a").count() == 3
    )
