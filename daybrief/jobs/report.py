"""Run a daily report, from reading the logs to writing the outbox.

A run writes only to its own partitions, ``<output>/<report>/<table>/run_date=<date>``. The outbox
is cleared first and written last, so a non-empty outbox guarantees to the sender that the
supporting tables are complete.
"""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from daybrief.functions.dates import LOOKBACK_DAYS, WINDOW_DAYS, compared_days
from daybrief.jobs import user_calendar
from daybrief.plans import audit, inputs, presentation, series
from daybrief.plans.catalog import APP, FEED, Report
from daybrief.plans.scorecard import scorecard
from daybrief.sources import files
from daybrief.sources.scope import Scope
from daybrief.sources.sinks import (
    create_empty_df,
    get_partition_path,
    replace_partition,
    run_writes_concurrently,
)
from daybrief.sources.tables import Source, scope_to_run, require_raw_rows


class MissingDaysError(RuntimeError):
    """Raised when a report lacks comparison days. ``missing`` lists the (series, date) pairs."""

    def __init__(self, report: Report, missing: list[tuple[str, date]]):
        details = "; ".join(
            f"series {name} has no row for {day}" for name, day in missing
        )
        super().__init__(f"the {report.name} report is not ready: {details}")
        self.missing = missing


@dataclass(frozen=True)
class ReportRun:
    """The outputs of one report run, computed but not yet written.

    ``days`` holds the rows of the daily table, from which all other outputs are derived.
    """

    report: Report
    run_date: date
    days: list[Row]
    metrics: DataFrame
    scorecard: DataFrame
    chart_series: DataFrame
    input_audit: DataFrame

    @property
    def missing(self) -> list[tuple[str, date]]:
        """The (series, comparison day) pairs that have no data."""
        rows_by_date = {row.date: row for row in self.days}
        return [
            (name, day)
            for name, column in self.report.series.items()
            for day in compared_days(self.run_date)
            if day not in rows_by_date or rows_by_date[day][column] is None
        ]

    @property
    def tables(self) -> dict[str, DataFrame]:
        """The outbox's supporting tables, keyed by name."""
        names = ("metrics", "scorecard", "chart_series", "input_audit")
        return {name: getattr(self, name) for name in names}

    @property
    def outbox(self) -> DataFrame:
        """The items to send: the report text, followed by its charts."""
        text = presentation.render_report_text(self.scorecard, self.report)
        return presentation.outbox(text, self.chart_series, self.report, self.run_date)

    @property
    def outbox_in_order(self) -> DataFrame:
        """The sorted outbox, coalesced to one file so that its items become visible together."""
        return self.outbox.coalesce(1).sortWithinPartitions("seq")

    def store_tables(self, output: str) -> None:
        """Clear any existing outbox for this run date, then write the supporting tables."""
        spark = self.metrics.sparkSession
        outbox_path = table_path(output, self.report, "outbox")
        if files.exists(
            spark, get_partition_path(outbox_path, "run_date", self.run_date)
        ):
            self._store(create_empty_df(spark, self.outbox.schema), output, "outbox")
        writes = [
            partial(self._store, df, output, name) for name, df in self.tables.items()
        ]
        run_writes_concurrently(spark, writes)

    def publish(self, output: str) -> None:
        """Write the outbox."""
        self._store(self.outbox_in_order, output, "outbox")

    def _store(self, df: DataFrame, output: str, table: str) -> None:
        replace_partition(
            df, table_path(output, self.report, table), "run_date", self.run_date
        )


def run_report(
    spark: SparkSession,
    report: Report,
    run_date: date,
    location: Source,
    output: str,
    strict: bool = True,
    loaded_before: datetime | None = None,
    calendar: str | None = None,
) -> DataFrame:
    """Compute, store and publish one report; return its stored outbox in delivery order."""
    run = prepare_report(
        spark, report, run_date, location, strict, loaded_before, calendar
    )
    run.store_tables(output)
    run.publish(output)
    return read_report_table(spark, output, report, "outbox", run_date)


def prepare_both_reports(
    spark: SparkSession,
    run_date: date,
    location: Source,
    strict: bool = True,
    loaded_before: datetime | None = None,
    calendar: str | None = None,
) -> tuple[ReportRun, ReportRun]:
    """Return the feed and app report runs, both derived from the app report's daily table."""
    daily_with_audit = _compute_daily_table(
        spark, APP, run_date, location, strict, loaded_before, calendar
    )
    return _build_both_runs(daily_with_audit, run_date, strict)


def prepare_many_runs(
    spark: SparkSession, run_dates: Collection[date], location: Source
) -> dict[date, tuple[ReportRun, ReportRun]]:
    """Compute both reports for all ``run_dates`` in one batch. The caller handles missing days."""
    if not run_dates:
        return {}
    daily_df = inputs.read_app_daily_by_run(
        spark, location, run_dates, audit.row_counts(APP)
    )
    daily_with_audit = spark.createDataFrame(daily_df.toArrow(), daily_df.schema)
    return {
        day: _build_both_runs(
            daily_with_audit.filter(daily_with_audit.run_date == day).drop("run_date"),
            day,
            False,
        )
        for day in sorted(run_dates)
    }


def prepare_report(
    spark: SparkSession,
    report: Report,
    run_date: date,
    location: Source,
    strict: bool = True,
    loaded_before: datetime | None = None,
    calendar: str | None = None,
) -> ReportRun:
    """Read the logs once and derive a run's tables without writing them.

    With ``strict``, raise ``MissingDaysError`` if a series is missing a comparison day and
    ``ArchivedDatesError`` if a day's posts have been archived; otherwise the affected values are
    null. ``loaded_before`` replays the run as of that timestamp.

    ``calendar`` is the directory of a ``jobs.user_calendar`` table. The app report updates it and
    uses it to find new users instead of scanning 90 days of logs. It is ignored during a replay.
    """
    daily_with_audit = _compute_daily_table(
        spark, report, run_date, location, strict, loaded_before, calendar
    )
    return _build_run(daily_with_audit, report, run_date, strict)


def _compute_daily_table(
    spark: SparkSession,
    report: Report,
    run_date: date,
    location: Source,
    strict: bool,
    loaded_before: datetime | None,
    calendar: str | None,
) -> DataFrame:
    """Materialize the window's metrics and audit counts on the driver, at most one row per day.

    This keeps all outputs consistent with each other and with the missing-days check, even if the
    logs grow or an executor is lost during the writes.
    """
    read_daily = inputs.feed_days
    options = {"row_counts": audit.row_counts(report)}
    if report is APP:
        read_daily = inputs.app_days
        if strict:
            require_raw_rows(spark, scope_to_run(location, run_date, WINDOW_DAYS))
        if calendar and loaded_before is None:
            user_calendar.update_calendar(spark, location, calendar)
            lookback = Scope.of_run(run_date, LOOKBACK_DAYS)
            options["history"] = user_calendar.read_calendar(spark, calendar, lookback)
    daily_df = read_daily(spark, location, run_date, loaded_before, **options)
    return spark.createDataFrame(daily_df.toArrow(), daily_df.schema)


def _build_both_runs(
    daily_with_audit: DataFrame, run_date: date, strict: bool
) -> tuple[ReportRun, ReportRun]:
    feed_daily_df = series.derive_feed_daily(daily_with_audit, *audit.row_counts(FEED))
    return _build_run(feed_daily_df, FEED, run_date, strict), _build_run(
        daily_with_audit, APP, run_date, strict
    )


def _build_run(
    daily_with_audit: DataFrame, report: Report, run_date: date, strict: bool
) -> ReportRun:
    daily_df = daily_with_audit.drop(*audit.row_counts(report)).coalesce(1)
    metrics = series.filter_complete_days(daily_df, report)
    run = ReportRun(
        report,
        run_date,
        sorted(daily_with_audit.collect()),
        metrics,
        scorecard(daily_df, report, run_date),
        presentation.chart_series(metrics, report),
        audit.input_audit(daily_with_audit, report).coalesce(1),
    )
    if strict and run.missing:
        raise MissingDaysError(report, run.missing)
    return run


def table_path(output: str, report: Report, table: str) -> str:
    """Return the root path of a report table, which is partitioned by ``run_date``."""
    return f"{output}/{report.name}/{table}"


def read_report_table(
    spark: SparkSession,
    output: str,
    report: Report,
    table: str,
    run_date: date | None = None,
) -> DataFrame:
    """Read a report table for one run or all runs, with ``run_date`` as the first column."""
    base_path = table_path(output, report, table)
    path = base_path if run_date is None else f"{base_path}/run_date={run_date}"
    df = spark.read.option("basePath", base_path).parquet(path)
    return df.selectExpr(
        "CAST(run_date AS DATE) AS run_date", *df.drop("run_date").columns
    )
