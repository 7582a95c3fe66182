"""Build a run's daily table, reading only the source data that the run needs."""

from collections.abc import Callable, Collection, Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from daybrief.functions.dates import LOOKBACK_DAYS, WINDOW_DAYS, on_dates
from daybrief.operators.activity import filter_by_load_time
from daybrief.plans import series
from daybrief.sources.tables import (
    Location,
    Source,
    scope_to_run,
    read_counted_activity,
    read_counted_feed,
    require_raw_rows,
)


def feed_days(
    spark: SparkSession,
    location: Source,
    run_date: date,
    loaded_before: datetime | None = None,
    only: Collection[date] | None = None,
    row_counts: Mapping[str, str] | None = None,
) -> DataFrame:
    """Build the feed report's daily table, optionally as of the ``loaded_before`` cutoff."""
    feed_df = _read(
        spark,
        read_counted_feed,
        _scope_to_report_window(spark, location, run_date, loaded_before),
    )
    feed_df = feed_df if only is None else feed_df.filter(on_dates(only))
    return series.build_feed_daily(feed_df, run_date, row_counts=row_counts)


def app_days(
    spark: SparkSession,
    location: Source,
    run_date: date,
    loaded_before: datetime | None = None,
    only: Collection[date] | None = None,
    row_counts: Mapping[str, str] | None = None,
    history: DataFrame | None = None,
) -> DataFrame:
    """Build the app report's daily table, optionally as of the ``loaded_before`` cutoff.

    The lookback period is not read if a ``history`` of active days is provided.
    """
    window_location = _scope_to_report_window(spark, location, run_date, loaded_before)
    # Without an index, the report window and the lookback resolve to the same files.
    can_reuse_history = history is None and not window_location.index
    if history is None:
        lookback_location = scope_to_run(
            location, run_date, LOOKBACK_DAYS, loaded_before
        )
        history = _read(spark, read_counted_activity, lookback_location)
    activity_df = (
        history
        if can_reuse_history
        else _read(spark, read_counted_activity, window_location)
    )
    return series.build_app_daily(
        activity_df, run_date, only=only, row_counts=row_counts, history=history
    )


def read_app_daily_by_run(
    spark: SparkSession,
    location: Source,
    run_dates: Collection[date],
    row_counts: Mapping[str, str] | None = None,
) -> DataFrame:
    """Build the app report's daily tables for several runs with no more scans than a single run."""
    last_run = max(run_dates)
    span_days = (max(run_dates) - min(run_dates)).days
    activity_df, history_df = (
        read_counted_activity(spark, scope_to_run(location, last_run, span_days + days))
        for days in (WINDOW_DAYS, LOOKBACK_DAYS)
    )
    return series.build_app_daily_by_run(activity_df, history_df, run_dates, row_counts)


def _scope_to_report_window(
    spark: SparkSession,
    location: Source,
    run_date: date,
    loaded_before: datetime | None,
) -> Location:
    """Scope a location to the report window, requiring raw rows for a point-in-time replay.

    A summary stores only its first row's load time, which is not enough to count rows as of a cutoff.
    """
    window_location = scope_to_run(location, run_date, WINDOW_DAYS, loaded_before)
    if loaded_before is not None:
        require_raw_rows(spark, window_location)
    return window_location


def _read(
    spark: SparkSession, reader: Callable[..., DataFrame], location: Location
) -> DataFrame:
    if location.scope.before is None:
        return reader(spark, location)
    return filter_by_load_time(
        reader(spark, location, "loaded_at"), None, location.scope.before
    )
