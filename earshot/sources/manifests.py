"""Versioned manifests that list the files in a store.

Spark cannot overwrite a Parquet table that it is reading or replace several tables atomically. Every write therefore
goes to a new folder, and changes become visible to readers only when the next manifest is committed.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field
from functools import lru_cache
from typing import Any

from earshot.sources.files import HadoopFolder


@dataclass
class TableMetadata:
    """A stored table's schema and file layout.

    ``parts`` maps paths to sizes. The paths are bucket files if the table has ``buckets``; otherwise they are folders,
    partitioned by the ``day`` expression if one is set.
    """

    schema: dict[str, Any]
    day: str | None = None
    buckets: int = 0
    parts: dict[str, int] = field(default_factory=dict)
    revision: str = ""


@dataclass
class Manifest:
    number: int = 0
    tables: dict[str, TableMetadata] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def table(self, name: str) -> TableMetadata:
        if name not in self.tables:
            raise LookupError(f"the store has no table {name}")
        return self.tables[name]


class ManifestLog:
    """A store's manifests, sharded 1,000 per folder so the latest can be found without listing them all."""

    def __init__(self, folder: HadoopFolder):
        self._folder = folder
        # Manifests are immutable and safe to cache, so only finding the latest one needs the file system.
        self._text = lru_cache(maxsize=1)(folder.read_text)

    def newest(self) -> Manifest:
        manifest_path = self._folder.last("_manifests/*", "*.json")
        if manifest_path is None:
            return Manifest()
        data = json.loads(self._text(manifest_path))
        return Manifest(
            data["number"],
            {
                name: TableMetadata(**metadata)
                for name, metadata in data["tables"].items()
            },
            data["notes"],
        )

    def publish(self, manifest: Manifest) -> None:
        """Increment the version of ``manifest`` and commit it; fail if that version already exists."""
        manifest.number += 1
        manifest_path = f"_manifests/{manifest.number // 1000:07d}/{manifest.number % 1000:03d}.json"
        self._folder.create_text(manifest_path, json.dumps(asdict(manifest)))
