"""Archival and compaction of the activity table.

New reports never read dates older than the lookback window, so those partitions are aggregated into
one summary row per user, from which past reports can still be rebuilt. The other partitions are
compacted, because every load of late-arriving rows adds a small file.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybrief.functions import measures as m
from daybrief.functions.dates import LOOKBACK_DAYS, days_before, on_dates
from daybrief.jobs.layout import recover_revision
from daybrief.sources.activity_store import RAW_ROWS, SUMMARIES

# Files below this size are worth compacting. Spark writes files several times as large.
SMALL_FILE_BYTES = 4 << 20

_EVENT_COLUMNS = ("views", "likes", "messages")
_FIRST_LOAD_FILTERS = {"first_feed_load": m.IS_FEED, "first_message_load": m.IS_MESSAGE}


def maintain_activity(spark: SparkSession, run_date: date, output: str) -> None:
    """Summarise partitions older than the lookback window of ``run_date``, and compact the rest.

    Late-arriving rows for a summarised date are merged into its summaries. Partitions that need no
    work are not rewritten, so the job is idempotent. An interrupted run is completed by the next.
    """
    revision = recover_revision(spark, output)
    raw_df = RAW_ROWS.read(spark, output)
    cutoff = days_before(run_date, LOOKBACK_DAYS)
    small_files = _count_small_files(raw_df)
    expired = [day for day in small_files if day is not None and day < cutoff]
    fragmented = [
        day for day, count in small_files.items() if count > 1 and day not in expired
    ]
    if not expired and not fragmented:
        return
    summaries = (
        _summarise_activity(raw_df.filter(on_dates(expired)))
        .unionByName(SUMMARIES.read(spark, output).filter(on_dates(expired)))
        .groupBy("user_id", "date")
        .agg(
            *m.sum_columns("log_rows", "feed_rows", *_EVENT_COLUMNS),
            *(F.min(name).alias(name) for name in _FIRST_LOAD_FILTERS),
        )
    )
    revision.stage(
        {
            SUMMARIES: (summaries, expired),
            RAW_ROWS: (raw_df.filter(on_dates(fragmented)), expired + fragmented),
        }
    )
    revision.publish()


def daily_storage_stats(spark: SparkSession, output: str) -> DataFrame:
    """Count the stored rows and the activity they represent, per date and ``tier``."""
    raw_counts = _summarise_activity(
        RAW_ROWS.read(spark, output).filter("date IS NOT NULL")
    )
    return (
        raw_counts.selectExpr("*", "'raw' AS tier", "log_rows AS stored_rows")
        .unionByName(
            SUMMARIES.read(spark, output).selectExpr(
                "*", "'summary' AS tier", "1L AS stored_rows"
            )
        )
        .groupBy("date", "tier")
        .agg(
            *m.sum_columns("stored_rows", "log_rows"),
            F.expr("count(user_id) AS users"),
            *m.sum_columns(*_EVENT_COLUMNS),
        )
    )


def _summarise_activity(raw_df: DataFrame) -> DataFrame:
    row_counts = F.expr("count(*) AS log_rows"), m.count_where(m.IS_FEED, "feed_rows")
    first_loads = [
        f"min(if({cond}, loaded_at, NULL)) AS {name}"
        for name, cond in _FIRST_LOAD_FILTERS.items()
    ]
    by_user = raw_df.groupBy("user_id", "date")
    return by_user.agg(
        *row_counts, m.views(), m.likes(), m.messages(), *map(F.expr, first_loads)
    )


def _count_small_files(raw_df: DataFrame) -> dict[date | None, int]:
    """Count the small files in each non-empty date partition, without reading data columns."""
    files = raw_df.select(
        "date", "_metadata.file_name", "_metadata.file_size"
    ).distinct()
    small_file_count = m.count_where(f"file_size < {SMALL_FILE_BYTES}", "small")
    return dict(files.groupBy("date").agg(small_file_count).collect())
