"""Test helpers for building small tables and comparing actual and expected results."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from earshot.operators import joins, ordering
from earshot.queries import definitions


class ExpectedResults:
    """Run the reference SQL statements in DuckDB on a directory of input tables, materialising each result once."""

    def __init__(self, data_dir: str):
        self._database = duckdb.connect()
        self._database.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            self._database.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'"
            )

    def rows(self, name: str) -> list[dict]:
        for table_name in [*definitions.resolve_dependencies(name), name]:
            self._database.execute(
                f"CREATE TABLE IF NOT EXISTS {table_name} AS {definitions.read_statement(table_name)}"
            )
        return self.sql(f"SELECT * FROM {name}")

    def sql(self, statement: str) -> list[dict]:
        return self._database.sql(statement).to_arrow_table().to_pylist()


@contextmanager
def treated_as_huge() -> Iterator[None]:
    """Lower size thresholds so small inputs exercise the large-data code paths: sliced windows and salted joins."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ordering, "MIN_SLICE_ROWS", 3)
        patch.setattr(joins, "BROADCAST_BYTES", -1)
        patch.setattr(joins, "ROWS_PER_SALT", 2)
        yield


def run_with_shuffle_loss(
    spark: SparkSession, jobs: Mapping[str, Callable[[], object]]
) -> dict[str, Future]:
    """Run ``jobs`` concurrently while repeatedly dropping all shuffle output to simulate executor loss.

    The interval between losses grows exponentially so every job can finish. Fails if Spark never retried a stage.
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    map_output_tracker = sc._jsc.sc().env().mapOutputTracker()
    status_tracker = sc.statusTracker()

    def run_in_job_group(job: Callable[[], object]) -> object:
        sc.setJobGroup(job_group, "despite losses")
        return job()

    with ThreadPoolExecutor(len(jobs)) as pool:
        futures, interval_seconds = {
            name: pool.submit(run_in_job_group, job) for name, job in jobs.items()
        }, 0.3
        while wait(futures.values(), interval_seconds).not_done:
            map_output_tracker.removeOutputsOnExecutor(
                sc.getConf().get("spark.executor.id")
            )
            interval_seconds *= 1.1
    stage_ids = [
        stage_id
        for job in map(
            status_tracker.getJobInfo, status_tracker.getJobIdsForGroup(job_group)
        )
        if job
        for stage_id in job.stageIds
    ]
    assert any(
        stage and stage.currentAttemptId
        for stage in map(status_tracker.getStageInfo, stage_ids)
    )
    return futures


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_as_map(df: DataFrame, key_col: str, value_col: str) -> dict:
    return {row[key_col]: row[value_col] for row in df.collect()}


def to_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    """Build an Arrow table from dicts, filling missing columns with nulls."""
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def create_df(spark: SparkSession, rows: list[dict], schema: StructType) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def write_table(path: Path, rows: list[dict], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(rows, schema), path)


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that columns and rows match, ignoring row order. Floats use a tolerance because summation order varies."""
    actual, expected = (
        sorted(
            collect_rows(data) if isinstance(data, DataFrame) else data, key=_sort_key
        )
        for data in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        differences = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not differences, f"{differences} in {actual_row}"
    assert len(actual) == len(expected)


def _sort_key(row: dict) -> str:
    return repr([value for value in row.values() if not isinstance(value, float)])


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected
