"""Atomic, versioned publishing of multiple tables, so readers always see a consistent snapshot.

Each publish writes its tables to a new, immutable directory and commits by renaming a small
manifest file into place. A writer that fails before the commit leaves only unreferenced files.
No locking is needed: concurrent writers each publish a complete version, and all readers agree
on their order.
"""

import json
import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from daybrief.sources import files
from daybrief.sources.sinks import run_writes_concurrently

_MANIFEST_NAME = re.compile(r"(\d+)-\w+\.json")


@dataclass(frozen=True)
class PublishedVersion:
    """A snapshot of ``tables`` with a 1-based version ``number`` and metadata in ``facts``."""

    spark: SparkSession
    folder: str
    number: int
    tables: dict[str, dict[str, str]]
    facts: dict[str, object]

    def path(self, table: str) -> str:
        return f"{self.folder}/{self.tables[table]['path']}"

    def read(self, table: str) -> DataFrame:
        """Read a table as of this version, regardless of later commits."""
        return self.spark.read.schema(self.tables[table]["schema"]).parquet(
            self.path(table)
        )


class VersionStore:
    """Manages the published versions of the tables under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def current(self) -> PublishedVersion | None:
        """Return the latest version, or None if nothing has been published."""
        return next(map(self._open, reversed(self._manifests())), None)

    def history(self) -> list[PublishedVersion]:
        """Return all versions, oldest first."""
        return list(map(self._open, self._manifests()))

    def publish(
        self, tables: Mapping[str, DataFrame], metadata: Mapping[str, object]
    ) -> PublishedVersion:
        """Write ``tables`` and commit them atomically. ``metadata`` must be JSON-serialisable."""
        version_dir = f"tables/{uuid.uuid4().hex}"
        entries = {
            name: {
                "path": f"{version_dir}/{name}",
                "schema": df.schema.toNullable().toDDL(),
            }
            for name, df in tables.items()
        }
        writes = [
            partial(df.write.parquet, f"{self._folder}/{entries[name]['path']}")
            for name, df in tables.items()
        ]
        run_writes_concurrently(self._spark, writes)
        return self._commit(entries, metadata)

    def restore(self, number: int) -> PublishedVersion:
        """Republish an earlier version's tables as a new version without copying data."""
        target = {version.number: version for version in self.history()}.get(number)
        if target is None:
            raise ValueError(f"{self._folder} has no edition {number}")
        return self._commit(target.tables, target.facts | {"restored_from": number})

    def _commit(self, tables: dict, metadata: Mapping[str, object]) -> PublishedVersion:
        number = max(map(_parse_manifest_version, self._manifests()), default=0) + 1
        name = f"{number:08}-{uuid.uuid4().hex}.json"
        manifest = json.dumps({"tables": tables, "facts": dict(metadata)}, indent=1)
        files.write_whole(self._spark, f"{self._folder}/manifests/{name}", manifest)
        return self._open(name)

    def _manifests(self) -> list[str]:
        names = files.list_child_names(self._spark, f"{self._folder}/manifests")
        return list(filter(_MANIFEST_NAME.fullmatch, names))

    def _open(self, name: str) -> PublishedVersion:
        manifest = json.loads(
            files.read_text(self._spark, f"{self._folder}/manifests/{name}")
        )
        return PublishedVersion(
            self._spark, self._folder, _parse_manifest_version(name), **manifest
        )


def _parse_manifest_version(manifest: str) -> int:
    return int(_MANIFEST_NAME.fullmatch(manifest)[1])
