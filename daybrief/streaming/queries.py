"""Named queries that dry-run the streaming jobs.

Each query streams the files currently at a location into a new folder under the cluster's
checkpoint directory, stops once they are processed, and returns the job's output table.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybrief.defaults import RUN_DATE
from daybrief.sources.scratch import new_scratch_path
from daybrief.sources.tables import Source
from daybrief.streaming.jobs import StreamSetup


def stream_feed_summary(spark: SparkSession, location: Source) -> DataFrame:
    """Return daily feed metrics, including the current partial day."""
    return _create_dry_run_setup(spark, location).feed_summary().finish()


def stream_app_active_users(spark: SparkSession, location: Source) -> DataFrame:
    """Return exact daily active user counts, overall and per service."""
    return _create_dry_run_setup(spark, location).active_users().finish()


def stream_message_scorecard(spark: SparkSession, location: Source) -> DataFrame:
    """Return the messenger scorecard for every date."""
    return _create_dry_run_setup(spark, location).message_scorecard().finish()


def stream_new_users(
    spark: SparkSession, location: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each user's first appearance in the lookback window for ``run_date``."""
    return _create_dry_run_setup(spark, location, run_date).new_users().finish()


def stream_user_sessions(spark: SparkSession, location: Source) -> DataFrame:
    """Return user sessions across both services."""
    return _create_dry_run_setup(spark, location).sessions().finish()


def stream_feed_dedup(spark: SparkSession, location: Source) -> DataFrame:
    """Return the deduplicated feed log, with one row per action."""
    return _create_dry_run_setup(spark, location).distinct_actions().finish()


def stream_export_ingest(spark: SparkSession, location: Source) -> DataFrame:
    """Return line counts and time ranges for the ingested feed export, by file and status."""
    ingested = _create_dry_run_setup(spark, location).feed_ingest().finish()
    return ingested.groupBy("file_name", "status").agg(
        F.expr("count(*) AS line_count"),
        F.expr("min(time) AS first_time"),
        F.expr("max(time) AS last_time"),
    )


def stream_view_conversion(spark: SparkSession, location: Source) -> DataFrame:
    """Return the hourly share of views followed by a like within ten minutes."""
    return _create_dry_run_setup(spark, location).view_conversion().finish()


def stream_trending_posts(spark: SparkSession, location: Source) -> DataFrame:
    """Return the top five posts per one-hour window, sliding every 15 minutes."""
    return _create_dry_run_setup(spark, location).trending_posts().finish()


def _create_dry_run_setup(
    spark: SparkSession, location: Source, run_date: date | None = None
) -> StreamSetup:
    return StreamSetup(
        spark, location, new_scratch_path(spark, "stream"), run_date=run_date
    )
