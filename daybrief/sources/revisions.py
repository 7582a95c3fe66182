"""Journaled partition overwrites across multiple tables that can be resumed after a failure."""

from dataclasses import dataclass
from datetime import date
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from daybrief.sources import sinks
from daybrief.sources.sinks import Schema, SnapshotTable

_JOURNAL_SCHEMA = "name string, date date"


@dataclass(frozen=True)
class DatedTable:
    """A table in the subdirectory ``name``, partitioned by ``date`` unless ``is_whole`` is set."""

    name: str
    schema: Schema
    is_whole: bool = False

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        return sinks.read_stored(spark, f"{folder}/{self.name}", self.schema)

    def replace(self, df: DataFrame, folder: str, dates: set) -> None:
        """Overwrite the given ``dates`` with ``df``, clearing any date it has no rows for."""
        spark = df.sparkSession
        path = f"{folder}/{self.name}"
        if self.is_whole:
            sinks.overwrite(df, path)
            return
        sinks.replace_partitions(df, path, "date")
        empty_dates = dates - {day for (day,) in df.select("date").distinct().collect()}
        clear_partition = partial(
            sinks.replace_partition,
            sinks.create_empty_df(spark, self.schema),
            path,
            "date",
        )
        sinks.run_writes_concurrently(
            spark, [partial(clear_partition, day) for day in empty_dates]
        )


class Revision:
    """A staged overwrite of selected dates in several ``tables`` under one ``folder``.

    New data is staged next to the tables, then a journal records which partitions it replaces.
    From that point ``publish`` can be retried until it succeeds, since it reads only staged data.
    Jobs must call it before reading the tables, in case an earlier run was interrupted.
    Tables that share a directory but are revised independently need separate ``stage`` names.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *tables: DatedTable,
        stage: str = "revision",
    ):
        self._spark = spark
        self._folder = folder
        self._stage = f"{folder}/{stage}"
        self._tables = tables
        self._journal = SnapshotTable(spark, f"{self._stage}/journal", _JOURNAL_SCHEMA)

    def stage(
        self, changes: dict[DatedTable, tuple[DataFrame, list[date | None]]]
    ) -> None:
        """Stage replacement rows for each table's dates. Unpartitioned tables use the date None."""
        entries = []
        for table, (df, dates) in changes.items():
            sinks.overwrite(df, f"{self._stage}/{table.name}")
            entries += [{"name": table.name, "date": day} for day in dates]
        self._record(
            self._spark.createDataFrame(pa.Table.from_pylist(entries), _JOURNAL_SCHEMA)
        )

    def is_pending(self) -> bool:
        """Return whether the journal has changes that may not be fully published."""
        return (
            self._journal.latest() is not None and not self._journal.current().isEmpty()
        )

    def publish(self) -> None:
        """Apply the staged changes, then clear the staging area so it retains no second copy."""
        pending_entries = self._journal.current().collect()
        for table in self._tables:
            if dates := {day for name, day in pending_entries if name == table.name}:
                table.replace(table.read(self._spark, self._stage), self._folder, dates)
        if pending_entries:
            self._record(self._journal.read(None))
        for table in self._tables:
            if not table.read(self._spark, self._stage).isEmpty():
                sinks.overwrite(self._nothing(table), f"{self._stage}/{table.name}")

    def _record(self, pending_df: DataFrame) -> None:
        self._journal.write(pending_df, (self._journal.latest() or 0) + 1)

    def _nothing(self, table: DatedTable) -> DataFrame:
        return sinks.create_empty_df(self._spark, table.schema)
