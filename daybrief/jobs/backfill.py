"""Backfill reports for a range of run dates after missed runs or log corrections.

The logs are aggregated once for the whole range, not once per run date. Missing days never fail a
backfill, and run dates outside its range are left unchanged. Backfills write to separate tables, so
a daily run's published output always stays consistent with that run's scorecard.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybrief.functions.dates import (
    COMPARED_OFFSETS,
    LOOKBACK_DAYS,
    WINDOW_DAYS,
    in_dates,
)
from daybrief.jobs.report import table_path
from daybrief.plans.catalog import APP, FEED, Report
from daybrief.plans.presentation import render_report_text
from daybrief.plans.scorecard import build_app_scorecards, scorecard
from daybrief.plans.series import build_feed_daily
from daybrief.sources.scratch import cached
from daybrief.sources.sinks import read_stored, replace_summary_partitions
from daybrief.sources.tables import (
    Source,
    scope_to_run,
    read_counted_activity,
    read_counted_feed,
)


def backfill_report(
    spark: SparkSession,
    report: Report,
    first_run: date,
    last_run: date,
    location: Source,
    output: str,
) -> DataFrame:
    """Backfill the feed or app report, reading the required dates, including archived ones."""
    read_fn = read_counted_activity
    backfill_fn = backfill_app
    lookback_days = LOOKBACK_DAYS
    if report is FEED:
        read_fn = read_counted_feed
        backfill_fn = backfill_feed
        lookback_days = WINDOW_DAYS
    scoped_location = scope_to_run(
        location, last_run, (last_run - first_run).days + lookback_days
    )
    return backfill_fn(read_fn(spark, scoped_location), first_run, last_run, output)


def backfill_feed(
    feed: DataFrame, first_run: date, last_run: date, output: str
) -> DataFrame:
    """Write and return each run's feed text, flagging whether all comparison dates had data."""
    with cached(
        build_feed_daily(feed, last_run, (last_run - first_run).days + WINDOW_DAYS)
    ) as daily:
        comparison_day_counts = (
            daily.selectExpr("date", f"explode(array{COMPARED_OFFSETS}) AS days")
            .groupBy(F.expr("date + days AS run_date"))
            .count()
        )
        texts = (
            render_report_text(scorecard(daily, FEED, first_run, last_run), FEED)
            .withColumn("run_date", F.date_add("date", 1))
            .join(comparison_day_counts, "run_date", "left")
            .withColumn("complete", F.col("count").eqNullSafe(len(COMPARED_OFFSETS)))
            .select("run_date", "date", "text", "complete")
        )
        return _write_runs(texts, table_path(output, FEED, "text"), first_run, last_run)


def backfill_app(
    activity: DataFrame, first_run: date, last_run: date, output: str
) -> DataFrame:
    """Write and return each run's app scorecard."""
    scorecards = build_app_scorecards(activity, first_run, last_run)
    run_scorecards = scorecards.selectExpr("date + 1 AS run_date", "*")
    return _write_runs(
        run_scorecards,
        table_path(output, APP, "restated_scorecard"),
        first_run,
        last_run,
    )


def _write_runs(df: DataFrame, path: str, first_run: date, last_run: date) -> DataFrame:
    replace_summary_partitions(df, path, "run_date")
    stored_df = read_stored(df.sparkSession, path, df.schema)
    return stored_df.filter(in_dates(first_run, last_run, "run_date"))
