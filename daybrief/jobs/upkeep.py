"""Erasure and compaction for user tables loaded by append-only daily batches.

Both operations rewrite whole partitions through a ``Revision``. The next writer completes an
interrupted rewrite; until then reads fail, since a partition may be missing. Each table keeps
tombstones for erased user IDs so that late or replayed rows cannot reintroduce them.
"""

from abc import ABC, abstractmethod
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybrief.sources import files
from daybrief.sources.activity_store import UnfinishedRevisionError
from daybrief.sources.inventory import find_fragmented_dates
from daybrief.sources.revisions import DatedTable, Revision

# Compaction threshold: one week of daily batches.
MAX_WRITES = 7


class UserStore(ABC):
    """Base class for a user ``table`` under ``folder``, partitioned by the date ``column``."""

    table: DatedTable
    column: str

    def __init__(self, spark: SparkSession, folder: str):
        name = self.table.name
        self._spark = spark
        self._folder = folder
        self._path = f"{folder}/{name}"
        self._erased = DatedTable(f"{name}_erased", "user_id bigint", is_whole=True)
        self._revision = Revision(
            spark, folder, self.table, self._erased, stage=f"{name}_revision"
        )

    @abstractmethod
    def holding(self, df: DataFrame, ids: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that reference a ``user_id`` in the distinct ``ids``."""

    @abstractmethod
    def without(self, df: DataFrame, ids: DataFrame) -> DataFrame:
        """Return ``df`` with the users in ``ids`` removed."""

    def merged(self, df: DataFrame) -> DataFrame:
        """Merge rows from multiple batches into their most compact form. A no-op by default."""
        return df

    def exists(self) -> bool:
        return files.exists(self._spark, self._path)

    def require_settled(self) -> None:
        """Raise ``UnfinishedRevisionError`` if an erasure or compaction is partially applied."""
        if self._revision.is_pending():
            raise UnfinishedRevisionError(f"a rewrite of {self._path} has not finished")

    def admit(self, df: DataFrame) -> DataFrame:
        """Complete any pending rewrite and return the incoming batch with erased users removed."""
        self._revision.publish()
        erased_ids = self._erased.read(self._spark, self._folder)
        return self.without(df, erased_ids) if erased_ids.inputFiles() else df

    def erase(self, ids: DataFrame) -> list[date]:
        """Erase the users in ``ids`` (one column, distinct); return the rewritten partition dates."""
        self._revision.publish()
        ids = ids.toDF("user_id")
        erased_ids = self._erased.read(self._spark, self._folder)
        matched_df = self.holding(self.table.read(self._spark, self._folder), ids)
        dates = sorted(
            day for (day,) in matched_df.select(self.column).distinct().collect()
        )
        changes = {}
        if dates:
            changes[self.table] = self.without(self._merged_on(dates), ids), dates
        if not ids.subtract(erased_ids).isEmpty():
            changes[self._erased] = erased_ids.union(ids).distinct(), [None]
        if changes:
            self._revision.stage(changes)
            self._revision.publish()
        return dates

    def compact(self, max_writes: int = MAX_WRITES) -> list[date]:
        """Compact partitions written by more than ``max_writes`` batches and return their dates."""
        self._revision.publish()
        if dates := find_fragmented_dates(self._spark, self._path, max_writes):
            self._revision.stage({self.table: (self._merged_on(dates), dates)})
            self._revision.publish()
        return dates

    def _merged_on(self, dates: list[date]) -> DataFrame:
        existing_df = self.table.read(self._spark, self._folder)
        return self.merged(existing_df.filter(F.col(self.column).isin(dates)))
