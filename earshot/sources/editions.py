"""Publish export snapshots for consumers outside Spark.

Each export is a numbered snapshot, ``<folder>/edition-000001/<section>/part-*``, and the latest one
with a ``_COMPLETE`` marker is current. A snapshot therefore replaces its predecessor atomically, and a failed
export leaves the previous one current. Reading a section's files in name order preserves its row order.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from earshot.concurrency import run_concurrently
from earshot.sources.files import HadoopFolder
from earshot.sources.formats import Format

COMPLETION_MARKER = "_COMPLETE"


@dataclass(frozen=True)
class ExportSnapshot:
    """A completed export, with its location and the schema of each section."""

    spark: SparkSession
    path: str
    file_format: Format
    sections: Mapping[str, StructType]

    def read(self, section: str) -> DataFrame:
        return self.file_format.read(
            self.spark, f"{self.path}/{section}", self.sections[section]
        )


def publish(
    spark: SparkSession,
    path: str,
    file_format: Format,
    sections: Mapping[str, DataFrame],
) -> ExportSnapshot:
    """Write ``sections`` as the next snapshot under ``path``."""
    folder = HadoopFolder(spark, path)
    previous_name = folder.last("edition-*")
    snapshot_name = f"edition-{int(previous_name.removeprefix('edition-')) + 1 if previous_name else 1:06d}"
    run_concurrently(
        spark,
        [
            partial(file_format.write, df, folder.child(f"{snapshot_name}/{section}"))
            for section, df in sections.items()
        ],
    )
    section_schemas = {section: df.schema for section, df in sections.items()}
    folder.create_text(
        f"{snapshot_name}/{COMPLETION_MARKER}",
        json.dumps({k: v.jsonValue() for k, v in section_schemas.items()}),
    )
    return ExportSnapshot(
        spark, folder.child(snapshot_name), file_format, section_schemas
    )


def get_latest_snapshot(
    spark: SparkSession, path: str, file_format: Format
) -> ExportSnapshot:
    """Return the latest completed snapshot under ``path``."""
    folder = HadoopFolder(spark, path)
    marker = folder.last("edition-*", COMPLETION_MARKER)
    if marker is None:
        raise FileNotFoundError(f"no finished export in {path}")
    section_schemas = {
        k: StructType.fromJson(v)
        for k, v in json.loads(folder.read_text(marker)).items()
    }
    return ExportSnapshot(
        spark, folder.child(marker.partition("/")[0]), file_format, section_schemas
    )
