"""Restate only the published runs affected by late, repaired or deleted log files.

The log file index maps dates to files, so it can detect whether the files in a run's lookback have
changed since the last check without opening them. All stale runs are recomputed in one batch, and
those whose results changed get a new edition.

The ledger of checked runs is written last. If the job fails before that, the retry rechecks the
same runs and reuses any editions that are already up to date.
"""

import hashlib
from datetime import date
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybrief.functions.dates import LOOKBACK_DAYS, days_before
from daybrief.jobs.refresh import (
    get_editions,
    publish_runs,
    list_refresh_dates,
    restatements,
)
from daybrief.jobs.report import MissingDaysError, prepare_many_runs
from daybrief.sources.editions import PublishedVersion
from daybrief.sources.schemas import FEED_ACTIONS, MESSAGE_ACTIONS
from daybrief.sources.sinks import SnapshotTable
from daybrief.sources.tables import Location, get_file_index, index_logs

_LEDGER_SCHEMA = "run_date date, inputs string, figures string"


class RestatementResult(NamedTuple):
    """The run dates that were ``recomputed``, and the subset that were ``corrected``."""

    recomputed: list[date]
    corrected: list[date]


class _RunDigests(NamedTuple):
    """Digests of a run's input files and of its results."""

    inputs: str
    figures: str


def restate_runs(
    spark: SparkSession,
    location: Location,
    output: str,
    first_run: date,
    strict: bool = True,
) -> RestatementResult:
    """Update the file index for ``location``, then restate stale runs from ``first_run`` onward.

    The logs must still cover the lookback of ``first_run``, since an expired file is
    indistinguishable from a deliberately deleted one. Runs rolled back to an earlier edition are
    skipped. With ``strict``, runs now missing a comparison day also keep their current edition, and
    ``MissingDaysError`` is raised after all other runs are processed.
    """
    index_logs(spark, location)
    current_editions = _get_restatable_editions(spark, output, first_run)
    input_digests = _input_digests(spark, location, list(current_editions))
    ledger = SnapshotTable(spark, f"{output}/restated", _LEDGER_SCHEMA)
    recorded_digests = {
        run_date: _RunDigests(*digests)
        for run_date, *digests in ledger.current().collect()
    }
    stale_dates = [
        run_date
        for run_date, edition in current_editions.items()
        if recorded_digests.get(run_date)
        != (input_digests[run_date], edition.facts["digest"])
    ]
    result, errors = RestatementResult([], []), []
    for run_date, runs in prepare_many_runs(spark, stale_dates, location).items():
        run_errors = [
            MissingDaysError(run.report, run.missing) for run in runs if run.missing
        ]
        if strict and run_errors:
            errors += run_errors
            continue
        edition = publish_runs(runs, output)
        recorded_digests[run_date] = _RunDigests(
            input_digests[run_date], edition.facts["digest"]
        )
        result.recomputed.append(run_date)
        if edition.number != current_editions[run_date].number:
            result.corrected.append(run_date)
    if result.recomputed:
        rows = [
            {"run_date": run_date, **digests._asdict()}
            for run_date, digests in recorded_digests.items()
        ]
        ledger_df = spark.createDataFrame(
            pa.Table.from_pylist(rows), _LEDGER_SCHEMA
        ).coalesce(1)
        ledger.write(ledger_df, (ledger.latest() or 0) + 1)
    if errors:
        raise errors[0]
    return result


def corrections(spark: SparkSession, output: str, first_run: date) -> DataFrame:
    """Return ``first_value`` and the latest ``value`` per ``run_date``, ``report`` and ``metric``."""
    run_restatements = [
        restatements(version_store).withColumn("run_date", F.lit(run_date))
        for run_date in list_refresh_dates(spark, output)
        if run_date >= first_run
        and (version_store := get_editions(spark, output, run_date)).current()
    ]
    if not run_restatements:
        raise FileNotFoundError(f"{output} holds no edition from {first_run} on")
    return (
        reduce(DataFrame.unionByName, run_restatements)
        .groupBy("run_date", "report", "metric")
        .agg(
            F.expr("min_by(value, edition) AS first_value"),
            F.expr("max_by(value, edition) AS value"),
        )
    )


def _get_restatable_editions(
    spark: SparkSession, output: str, first_run: date
) -> dict[date, PublishedVersion]:
    """Return the current edition of each run from ``first_run`` onward, excluding rollbacks."""
    editions = {
        run_date: get_editions(spark, output, run_date).current()
        for run_date in list_refresh_dates(spark, output)
        if run_date >= first_run
    }
    return {
        run_date: edition
        for run_date, edition in editions.items()
        if edition and "restored_from" not in edition.facts
    }


def _input_digests(
    spark: SparkSession, location: Location, runs: list[date]
) -> dict[date, str]:
    """Return a digest of the input files in each run date's lookback."""
    if not runs:
        return {}
    first_date = days_before(min(runs), LOOKBACK_DAYS)
    last_date = max(runs)
    log_digests = [
        get_file_index(spark, location, table).date_digests(first_date, last_date)
        for table in (FEED_ACTIONS, MESSAGE_ACTIONS)
    ]

    def compute_digest(run_date: date) -> str:
        lookback_dates = [
            days_before(run_date, offset + 1) for offset in range(LOOKBACK_DAYS)
        ]
        lookback_digests = [
            digests_by_date.get(day)
            for digests_by_date in log_digests
            for day in lookback_dates
        ]
        return hashlib.sha256(repr(lookback_digests).encode()).hexdigest()

    return {run_date: compute_digest(run_date) for run_date in runs}
