"""Scorecards: daily metrics with their day-over-day and week-over-week changes."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybrief.functions.dates import WINDOW_DAYS, calendar, days_before, report_day
from daybrief.functions.literals import lookup
from daybrief.operators.activity import filter_last_days
from daybrief.operators.comparison import compare_metrics
from daybrief.operators.newcomers import new_users_by_run
from daybrief.plans.catalog import APP, Report
from daybrief.plans.series import compute_app_totals


def scorecard(
    daily_df: DataFrame, report: Report, first_run: date, last_run: date | None = None
) -> DataFrame:
    """Return date, section, metric, value, change_day and change_week for one or more runs.

    Every metric has a row for every run. Values that depend on a missing date are null.
    """
    date_range = days_before(first_run, WINDOW_DAYS), report_day(last_run or first_run)
    all_dates_df = calendar(daily_df.sparkSession, *date_range).join(
        daily_df, "date", "left"
    )
    comparison_df = compare_metrics(all_dates_df, report.metric_names)
    return _to_scorecard(
        comparison_df.filter(F.col("date") >= report_day(first_run)), report
    )


def build_app_scorecards(
    activity_df: DataFrame, first_run: date, last_run: date
) -> DataFrame:
    """Build the app scorecard for every run in a range, using two scans regardless of its length.

    Eleven metrics depend only on the date and are shared by all runs. New users depend on each
    run's lookback period, so comparisons are computed within each run's window.
    """
    window_df = filter_last_days(
        activity_df, last_run, (last_run - first_run).days + WINDOW_DAYS
    )
    date_spine_df = calendar(
        activity_df.sparkSession, first_run, last_run, "run_date"
    ).selectExpr(
        "run_date",
        f"explode(transform(sequence(1, {WINDOW_DAYS}), n -> run_date - n)) AS date",
    )
    daily_df = date_spine_df.join(compute_app_totals(window_df), "date", "left").join(
        new_users_by_run(activity_df, first_run, last_run), ["run_date", "date"], "left"
    )
    comparison_df = compare_metrics(daily_df, APP.metric_names, by=["run_date"])
    return _to_scorecard(comparison_df.filter("date = run_date - 1"), APP)


def _to_scorecard(comparison_df: DataFrame, report: Report) -> DataFrame:
    metric_metadata = {
        metric.name: {"section": metric.section, "is_compared": metric.is_compared}
        for metric in report.metrics
    }
    metadata_col = lookup(
        metric_metadata, "metric", "struct<section: string, is_compared: boolean>"
    )
    return comparison_df.withColumn("entry", metadata_col).selectExpr(
        "date",
        "entry.section AS section",
        "metric",
        "value",
        "if(entry.is_compared, change_day, NULL) AS change_day",
        "if(entry.is_compared, change_week, NULL) AS change_week",
    )
