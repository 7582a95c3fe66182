"""Helpers for starting streaming jobs and persisting their micro-batch output.

Each job owns one folder, with its progress in ``checkpoint`` and its output in ``table``. Spark
replays an uncommitted micro-batch after a restart, so every write here is idempotent.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from daybrief.sources import files, sinks
from daybrief.sources.scratch import cached, is_local_mode
from daybrief.sources.sinks import Schema, SnapshotTable

COMPACT_EVERY = 24

# Defaults for jobs started here; explicit session settings take precedence. RocksDB keeps state
# off-heap. No sink waits for the watermark, so state eviction can wait for the next data batch.
_STREAMING_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


class LateRowsError(RuntimeError):
    """Raised when the watermark drops rows because files arrived too far out of load order."""


@dataclass(frozen=True)
class LiveTable:
    """A running streaming query and a ``read`` callback that returns its current output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]
    inspect: Callable[[StreamingQuery], None] | None = None

    def finish(self) -> DataFrame:
        """Await termination, calling ``inspect`` every few seconds, and return the output table."""
        terminated = False
        while not terminated:
            try:
                terminated = self.query.awaitTermination(timeout=2)
            finally:
                if self.inspect:
                    self.inspect(self.query)
        return self.read()


def start_with_data_loss_check(
    spark: SparkSession, folder: str, job: Callable[[], LiveTable]
) -> LiveTable:
    """Start a job that may evict state. Reads and restarts fail once its watermark drops a row."""
    marker_path = f"{folder}/_ROWS_LOST"
    error = LateRowsError(
        f"{folder} lacks rows; replay into a new folder without disorder_hours"
    )
    if files.exists(spark, marker_path):
        raise error

    def check_dropped_rows(query: StreamingQuery) -> None:
        state_operators = [
            op for progress in query.recentProgress for op in progress.stateOperators
        ]
        if any(op.numRowsDroppedByWatermark for op in state_operators):
            files.mark(spark, marker_path)
            query.stop()
            raise error

    live_table = job()

    def read_and_check() -> DataFrame:
        table = live_table.read()
        check_dropped_rows(live_table.query)
        return table

    return replace(live_table, read=read_and_check, inspect=check_dropped_rows)


def start(
    spark: SparkSession, writer: DataStreamWriter, folder: str, every: str | None
) -> StreamingQuery:
    """Start or resume a query with trigger interval ``every``, or ``availableNow`` if None."""
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    defaults = dict(_STREAMING_DEFAULTS)
    sc = spark.sparkContext
    if is_local_mode(spark):
        # Each shuffle partition opens a state store, so the default of 200 is wasteful locally.
        defaults["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    with _temporary_session_defaults(spark, defaults):
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{folder}/checkpoint"
        )


def start_foreach_batch(
    stream: DataFrame,
    mode: str,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its batch ID to ``process_batch``."""
    writer = stream.writeStream.outputMode(mode).foreachBatch(process_batch)
    return start(stream.sparkSession, writer, folder, every)


def start_snapshot_stream(
    stream: DataFrame,
    mode: str,
    schema: Schema,
    build_snapshot: Callable[[DataFrame, DataFrame, int], DataFrame],
    folder: str,
    every: str | None,
) -> LiveTable:
    """Start a stream that writes ``build_snapshot(previous, batch, batch_id)`` as each new version.

    Intended for small tables that grow with the date range rather than the event volume.
    """
    table = SnapshotTable(stream.sparkSession, f"{folder}/table", schema)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        table.write(
            build_snapshot(table.read(table.latest(before=batch_id)), batch, batch_id),
            batch_id,
        )

    return LiveTable(
        start_foreach_batch(stream, mode, process_batch, folder, every), table.current
    )


@dataclass(frozen=True)
class MergeSpec:
    """Rules for merging micro-batch changes into a table's stored rows.

    Each callback takes the stored rows and the changes. ``news`` filters out no-op changes,
    ``affected`` returns the values of the partition ``column`` that the remaining changes may
    modify, and ``combine`` returns the merged rows for those partitions only. If ``order`` is set,
    each stored file is sorted by that column.
    """

    schema: str
    column: str
    affected: Callable[[DataFrame, DataFrame], DataFrame]
    combine: Callable[[DataFrame, DataFrame], DataFrame]
    news: Callable[[DataFrame, DataFrame], DataFrame] | None = None
    order: str | None = None

    def apply(self, stored: DataFrame, changes: DataFrame) -> tuple[Column, DataFrame]:
        """Return a predicate matching the stored rows to replace, and their replacement rows."""
        changes = self.news(stored, changes) if self.news else changes
        partition_values = self.affected(stored, changes).distinct().collect()
        is_affected = F.col(self.column).isin([value for (value,) in partition_values])
        return is_affected, self.combine(stored.filter(is_affected), changes)


class MergeOnReadTable:
    """A merge-on-read table for output that grows with the event volume.

    Each micro-batch appends to ``changes`` without reading the table, and ``read`` merges those
    changes with the stored rows. The first batch and every ``COMPACT_EVERY``-th batch compact them
    into ``table``, rewriting only the affected partitions. The merged rows are staged first, so a
    replayed batch republishes them instead of merging into partitions it may already have changed.
    """

    def __init__(self, spark: SparkSession, folder: str, merge: MergeSpec):
        self._spark = spark
        self._path = f"{folder}/table"
        self._merge = merge
        self._changes = SnapshotTable(
            spark, f"{folder}/changes", merge.schema, COMPACT_EVERY
        )
        self._staged = SnapshotTable(
            spark, f"{folder}/staged", f"{merge.schema}, is_row boolean", 2
        )

    def parts(self, before: float = math.inf) -> tuple[DataFrame, DataFrame]:
        """Return the stored rows and the uncompacted changes with batch IDs below ``before``."""
        last_compacted_id = self._staged.latest() or 0
        pending_ids = [
            batch_id
            for batch_id in self._changes.versions()
            if last_compacted_id < batch_id < before
        ]
        stored = sinks.read_stored(self._spark, self._path, self._merge.schema)
        return stored, self._changes.read(*pending_ids)

    def read(self) -> DataFrame:
        """Read the table as of the latest batch, without its partition column."""
        stored, changes = self.parts()
        if changes.inputFiles():
            is_affected, merged = self._merge.apply(stored, changes)
            stored = stored.filter(~is_affected).unionByName(merged)
        return stored.drop(self._merge.column)

    def add(self, changes: DataFrame, batch_id: int) -> None:
        """Write the changes for ``batch_id`` idempotently."""
        if batch_id % COMPACT_EVERY:
            self._changes.write(changes, batch_id)
        elif batch_id == 0:
            initial_rows = self._merge.combine(
                sinks.create_empty_df(self._spark, self._merge.schema), changes
            )
            sinks.replace_table(
                initial_rows, self._path, self._merge.column, self._merge.order
            )
        else:
            self._compact(changes, batch_id)

    def _compact(self, changes: DataFrame, batch_id: int) -> None:
        partition_col = self._merge.column
        if self._staged.has(batch_id):
            # Spark commits a batch's state only if the batch is fully consumed.
            changes.write.format("noop").mode("append").save()
        else:
            stored, pending = self.parts()
            with cached(changes):
                is_affected, merged = self._merge.apply(
                    stored, pending.unionByName(changes)
                )
                data_rows = merged.withColumn("is_row", F.lit(True))
                replaced_partitions = (
                    stored.filter(is_affected).select(partition_col).distinct()
                )
                self._staged.write(
                    data_rows.unionByName(
                        replaced_partitions, allowMissingColumns=True
                    ),
                    batch_id,
                )
        staged = self._staged.read(batch_id)
        data_rows = staged.filter("is_row").drop("is_row")
        sinks.replace_partitions(
            data_rows, self._path, partition_col, order=self._merge.order
        )
        partition_sizes = staged.groupBy(partition_col).agg(
            F.expr("count(is_row) AS size")
        )
        for value, _ in partition_sizes.filter("size = 0").collect():
            empty_df = sinks.create_empty_df(self._spark, self._merge.schema)
            sinks.replace_partition(empty_df, self._path, partition_col, value)


def start_merge_stream(
    stream: DataFrame,
    mode: str,
    compute_changes: Callable[[DataFrame], DataFrame],
    merge: MergeSpec,
    folder: str,
    every: str | None,
) -> LiveTable:
    """Start a stream that adds ``compute_changes(batch)`` to a ``MergeOnReadTable`` per batch."""
    table = MergeOnReadTable(stream.sparkSession, folder, merge)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        table.add(compute_changes(batch), batch_id)

    return LiveTable(
        start_foreach_batch(stream, mode, process_batch, folder, every), table.read
    )


@contextmanager
def _temporary_session_defaults(
    spark: SparkSession, defaults: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that the session has not set.

    A query copies the session config when it starts, so the keys can be unset right afterwards.
    """
    missing_keys = defaults.keys() - spark.conf.getAll.keys()
    try:
        for key in missing_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
