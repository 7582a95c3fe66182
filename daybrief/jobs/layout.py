"""Partition the logs by date so that a report reads 8 or 90 days instead of the full table.

The table is either built in full or loaded incrementally each day. Rows with a null time go to the
null partition. Reports and analyses read the table through ``Location(output, format="activity")``.
"""

from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybrief.functions.clock import timestamp_ntz_literal
from daybrief.operators.accounts import exclude_accounts
from daybrief.operators.activity import filter_by_load_time
from daybrief.sources import files
from daybrief.sources.activity_store import (
    ERASED_ACCOUNTS,
    RAW_ROWS,
    SUMMARIES,
    create_maintenance_revision,
)
from daybrief.sources.revisions import Revision
from daybrief.sources.scope import Scope
from daybrief.sources.sinks import (
    SnapshotTable,
    create_empty_df,
    build_partitioned_writer,
    read_stored,
    replace_table,
)
from daybrief.sources.tables import Location, Source, read_activity_all_columns

_LEDGER_SCHEMA = "cutoff timestamp_ntz, since timestamp_ntz, before timestamp_ntz, is_complete boolean"


@dataclass(frozen=True)
class LoadBatch:
    """An incremental load's requested ``cutoff`` and the ``loaded_at`` range it actually covers.

    The range ends just after the latest available row, so a cutoff in the future does not skip
    rows that arrive later. ``before`` is None until a load has found at least one row.
    """

    number: int = 0
    cutoff: datetime | None = None
    since: datetime | None = None
    before: datetime | None = None
    is_complete: bool = True

    def rows(self, activity: DataFrame) -> DataFrame:
        """Filter ``activity`` to this load's range and add the ``load_number`` column."""
        batch_df = filter_by_load_time(
            activity, self.since, self.before or datetime.min
        )
        return batch_df.withColumn("load_number", F.lit(self.number))


def store_activity(activity: DataFrame, output: str) -> DataFrame:
    """Overwrite the activity table under ``output`` and read it back."""
    spark = activity.sparkSession
    path = f"{output}/{RAW_ROWS.name}"
    if get_last_load(spark, output).number:
        raise ValueError(
            f"the activity table in {output} is kept by loads; build anew elsewhere"
        )
    if any(
        files.exists(spark, f"{output}/{table.name}")
        for table in (SUMMARIES, ERASED_ACCOUNTS)
    ):
        raise ValueError(
            f"{output} has archived dates or erased accounts; build anew elsewhere"
        )
    replace_table(activity, path, "date")
    return read_stored(spark, path, activity.schema)


def load_from_location(
    spark: SparkSession, location: Source, cutoff: datetime | None, output: str
) -> int:
    """Run ``load_activity`` on the logs at a location.

    If the logs are indexed, files fully processed by earlier loads are skipped.
    """
    last_load = get_last_load(spark, output)
    scope = (
        Scope(since=last_load.before, before=cutoff)
        if last_load.is_complete
        else Scope(since=last_load.since)
    )
    activity = read_activity_all_columns(spark, Location.of(location).within(scope))
    return load_activity(activity, cutoff, output)


def load_activity(activity: DataFrame, cutoff: datetime | None, output: str) -> int:
    """Append unprocessed rows loaded before ``cutoff`` and return the load number.

    ``activity`` must have all columns of both logs. A ``cutoff`` of None means no upper bound.
    Partitions without new rows are untouched. An interrupted load is completed first, and reruns
    are idempotent. Erased accounts remain excluded, both as users and as receivers.
    """
    spark = activity.sparkSession
    create_maintenance_revision(spark, output).publish()
    last_load = get_last_load(spark, output)
    if not last_load.is_complete:
        # Hadoop commits a killed job's finished tasks on the next write; flush with an empty append.
        append_rows(create_empty_df(spark, RAW_ROWS.schema), output)
        committed_df = RAW_ROWS.read(spark, output).filter(
            F.col("load_number") == last_load.number
        )
        expected_df = _exclude_erased_accounts(last_load.rows(activity), output).select(
            committed_df.columns
        )
        _complete_load(last_load, expected_df.exceptAll(committed_df), output)
    load = begin_load(activity, cutoff, output)
    if not load.is_complete:
        _complete_load(
            load, _exclude_erased_accounts(load.rows(activity), output), output
        )
    return load.number


def begin_load(activity: DataFrame, cutoff: datetime | None, output: str) -> LoadBatch:
    """Determine and record the next load's range, or return the last load for a no-op rerun."""
    spark = activity.sparkSession
    last_load = get_last_load(spark, output)
    if not last_load.number and not RAW_ROWS.read(spark, output).isEmpty():
        raise ValueError(
            f"the activity table in {output} was built whole; load into a new folder"
        )
    (max_loaded_at,) = (
        filter_by_load_time(activity, last_load.before, cutoff)
        .agg(F.max("loaded_at"))
        .first()
    )
    if (
        max_loaded_at is None
        and last_load.number
        and (cutoff or datetime.max) <= (last_load.cutoff or datetime.max)
    ):
        return last_load
    high_watermark = (
        last_load.before
        if max_loaded_at is None
        else max_loaded_at + timedelta(microseconds=1)
    )
    load = LoadBatch(
        last_load.number + 1,
        cutoff,
        last_load.before,
        high_watermark,
        is_complete=False,
    )
    _record(spark, load, output)
    return load


def append_rows(df: DataFrame, output: str) -> None:
    """Append a load's rows to their date partitions."""
    build_partitioned_writer(df, "date").mode("append").parquet(
        f"{output}/{RAW_ROWS.name}"
    )


def get_last_load(spark: SparkSession, output: str) -> LoadBatch:
    """Return the most recently started load, or a load with number 0 if none exists."""
    ledger = _ledger(spark, output)
    version = ledger.latest()
    return (
        LoadBatch()
        if version is None
        else LoadBatch(version // 2, *ledger.read(version).first())
    )


def recover_revision(spark: SparkSession, output: str) -> Revision:
    """Finish any interrupted rewrite and return a reusable revision. All loads must be complete."""
    if not get_last_load(spark, output).is_complete:
        raise ValueError("the last load has not finished; run it again first")
    revision = create_maintenance_revision(spark, output)
    revision.publish()
    return revision


def _exclude_erased_accounts(df: DataFrame, output: str) -> DataFrame:
    if not files.exists(df.sparkSession, f"{output}/{ERASED_ACCOUNTS.name}"):
        return df
    return exclude_accounts(df, ERASED_ACCOUNTS.read(df.sparkSession, output))


def _complete_load(load: LoadBatch, pending_df: DataFrame, output: str) -> None:
    append_rows(pending_df, output)
    _record(pending_df.sparkSession, replace(load, is_complete=True), output)


def _record(spark: SparkSession, load: LoadBatch, output: str) -> None:
    timestamp_cols = [
        timestamp_ntz_literal(getattr(load, name)).alias(name)
        for name in ("cutoff", "since", "before")
    ]
    is_complete_col = F.lit(load.is_complete).alias("is_complete")
    entry = spark.range(1, numPartitions=1).select(*timestamp_cols, is_complete_col)
    _ledger(spark, output).write(entry, 2 * load.number + load.is_complete)


def _ledger(spark: SparkSession, output: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{output}/activity_loads", _LEDGER_SCHEMA)
