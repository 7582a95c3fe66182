"""Daily refresh that atomically publishes all tables of both reports as one version (an edition).

A dashboard reading during a rerun never sees a new scorecard with stale chart data, and a failed
rerun leaves the current edition in place. Earlier editions are retained, at a few kilobytes each,
to provide an audit trail and allow rollback.
"""

import hashlib
from collections.abc import Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybrief import __version__
from daybrief.jobs.report import ReportRun, prepare_both_reports
from daybrief.plans.catalog import REPORTS
from daybrief.sources import files
from daybrief.sources.editions import PublishedVersion, VersionStore
from daybrief.sources.sinks import get_partition_path
from daybrief.sources.tables import Source


def refresh_reports(
    spark: SparkSession,
    run_date: date,
    location: Source,
    output: str,
    strict: bool = True,
    loaded_before: datetime | None = None,
    calendar: str | None = None,
) -> PublishedVersion:
    """Compute both reports from a single read of the logs and return the published edition.

    Tables are named ``<report>/<table>``. Nothing is written if the current edition already has the
    same results. See ``jobs.report.prepare_report`` for the options.
    """
    runs = prepare_both_reports(
        spark, run_date, location, strict, loaded_before, calendar
    )
    return publish_runs(runs, output, loaded_before)


def publish_runs(
    runs: Sequence[ReportRun], output: str, loaded_before: datetime | None = None
) -> PublishedVersion:
    """Publish one date's ``runs`` and return the new edition, or the current one if unchanged."""
    digest_input = repr([__version__, *(run.days for run in runs)])
    digest = hashlib.sha256(digest_input.encode()).hexdigest()
    version_store = get_editions(runs[0].metrics.sparkSession, output, runs[0].run_date)
    current_edition = version_store.current()
    if current_edition and current_edition.facts["digest"] == digest:
        return current_edition
    tables = {
        f"{run.report.name}/{name}": df
        for run in runs
        for name, df in (run.tables | {"outbox": run.outbox_in_order}).items()
    }
    cutoff_iso = loaded_before and loaded_before.isoformat()
    return version_store.publish(
        tables, {"digest": digest, "loaded_before": cutoff_iso}
    )


def get_editions(spark: SparkSession, output: str, run_date: date) -> VersionStore:
    """Return the version store that holds the editions for ``run_date``."""
    return VersionStore(
        spark, get_partition_path(f"{output}/editions", "run_date", run_date)
    )


def list_refresh_dates(spark: SparkSession, output: str) -> list[date]:
    """Return the sorted run dates for which a refresh was started."""
    partition_values = files.list_partition_values(
        spark, f"{output}/editions", "run_date"
    )
    return list(map(date.fromisoformat, partition_values))


def outboxes(edition: PublishedVersion) -> DataFrame:
    """Return the union of both reports' outboxes."""
    return reduce(
        DataFrame.unionByName, (edition.read(f"{name}/outbox") for name in REPORTS)
    )


def restatements(version_store: VersionStore) -> DataFrame:
    """Return ``value`` and ``previous_value`` for each ``edition``, ``report`` and ``metric``."""
    scorecards = [
        edition.read(f"{name}/scorecard").selectExpr(
            f"{edition.number} AS edition", f"'{name}' AS report", "metric", "value"
        )
        for edition in version_store.history()
        for name in REPORTS
    ]
    if not scorecards:
        raise FileNotFoundError("that run date has no edition yet")
    edition_window = Window.partitionBy("report", "metric").orderBy("edition")
    metric_history = reduce(DataFrame.unionByName, scorecards)
    return metric_history.withColumn(
        "previous_value", F.lag("value").over(edition_window)
    )
