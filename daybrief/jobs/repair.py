"""Backfill missing records in the stored feed log from the standby collector's export.

The log has no primary key, so records are matched on all fields. Repairs are append-only and
deduplicate against the stored log. Merges are therefore idempotent: a rerun or retry appends only
the records that are still missing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybrief.functions import measures as m
from daybrief.jobs.ingest import FEED_LINES, validate_lines, quarantine
from daybrief.operators.activity import with_date
from daybrief.operators.portions import repartition_and_aggregate
from daybrief.sources.exports import FEED_FIELDS
from daybrief.sources.scratch import cached
from daybrief.sources.sinks import (
    is_complete,
    build_partitioned_writer,
    read_stored,
    replace_table,
)

_LOG_SCHEMA = "user_id bigint, post_id bigint, action string, time timestamp_ntz, added boolean, date date"


def seed_log(feed: DataFrame, output: str) -> None:
    """Initialize the log to be repaired from ``feed``, unless a complete log already exists."""
    if not is_complete(feed.sparkSession, _log_path(output)):
        seed_df = with_date(feed).selectExpr(*FEED_FIELDS, "false AS added", "date")
        replace_table(seed_df, _log_path(output), "date")


def merge_export(lines: DataFrame, output: str, delivery_id: str = "all") -> None:
    """Append valid records in ``lines`` that are missing from the log; quarantine invalid lines."""
    with cached(validate_lines(lines, FEED_LINES)) as validated_df:
        quarantine(validated_df, output, delivery_id)
        incoming_df = with_date(
            validated_df.filter("status = 'ok'").select(*FEED_FIELDS)
        )
        # Collects only one value per date; the dates are used to prune the log's partitions.
        dates = [
            day
            for (day,) in incoming_df.selectExpr("string(date)").distinct().collect()
        ]
        existing_df = read_log(lines.sparkSession, output).filter(
            F.col("date").cast("string").isin(dates)
        )
        # Unlike an anti join, grouping is null-safe and collapses duplicates before the shuffle.
        missing_df = repartition_and_aggregate(
            incoming_df.unionByName(existing_df, allowMissingColumns=True),
            [*FEED_FIELDS, "date"],
            F.expr("count(added) = 0 AS added"),
        ).filter("added")
        build_partitioned_writer(missing_df, "date").mode("append").parquet(
            _log_path(output)
        )


def read_log(spark: SparkSession, output: str) -> DataFrame:
    """Read the stored log. ``added`` flags the rows that came from an export."""
    return read_stored(spark, _log_path(output), _LOG_SCHEMA)


def daily_metrics_after_repair(log_df: DataFrame) -> DataFrame:
    """Return original and added row counts and feed metrics for each date in the repaired log."""
    per_user = repartition_and_aggregate(
        log_df.filter("date IS NOT NULL"),
        ["date", "user_id"],
        m.count_where("NOT added", "rows_before"),
        m.count_where("added", "rows_added"),
        m.views(),
        m.likes(),
    )
    return per_user.groupBy("date").agg(
        *m.sum_columns("rows_before", "rows_added"),
        m.count_where("user_id IS NOT NULL", "users"),
        *m.sum_columns("views", "likes"),
    )


def _log_path(output: str) -> str:
    return f"{output}/feed_log"
