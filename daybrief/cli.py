"""The command line. Any failure ends it with a non-zero status, so a scheduler can retry."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from daybrief.jobs import (
    archive,
    audiences,
    backfill,
    delivery,
    erasure,
    history,
    incremental,
    ingest,
    layout,
    refresh,
    repair,
    restate,
    user_calendar,
    user_totals,
)
from daybrief.jobs.report import MissingDaysError, run_report
from daybrief.jobs.upkeep import MAX_WRITES
from daybrief.operators.activity import filter_by_load_time
from daybrief.plans.catalog import REPORTS
from daybrief.plans.table_functions import DAILY_TABLES
from daybrief.registry import get_named_queries
from daybrief.session import build_session
from daybrief.sketches.audience import store_daily_sketches, store_weekly_sketches
from daybrief.sketches.panel import store_panel
from daybrief.sources.activity_store import ArchivedDatesError, UnfinishedRevisionError
from daybrief.sources.adhoc import query_logs
from daybrief.sources.schemas import SchemaError
from daybrief.sources.tables import (
    FORMATS,
    Location,
    index_logs,
    read_activity,
    read_feed,
    read_table,
    read_activity_all_columns,
)
from daybrief.streaming.jobs import STREAMS, StreamSetup

_EXPORTS = {"feed": ingest.FEED_LINES, "message": ingest.MESSAGE_LINES}
# Failures that need no stack trace to be understood.
_EXPECTED_ERRORS = (
    ArchivedDatesError,
    delivery.DeliveryError,
    MissingDaysError,
    SchemaError,
    UnfinishedRevisionError,
)

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if problem := _get_usage_error(arguments):
        parser.error(problem)
    if arguments.command == "list":
        for name, query in get_named_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return 0
    location = Location(
        arguments.input,
        arguments.format,
        arguments.date_column,
        arguments.load_date_column,
        arguments.index,
        arguments.skip_archived,
    )
    try:
        arguments.run(
            build_session(f"daybrief {arguments.command}"), location, arguments
        )
    except _EXPECTED_ERRORS as error:
        print(f"daybrief: {error}", file=sys.stderr)
        return 1
    return 0


def _report(spark: SparkSession, location: Location, given: Arguments) -> None:
    """Run one daily report, store it and print its text."""
    outbox = run_report(
        spark,
        REPORTS[given.report],
        given.run_date,
        location,
        given.output,
        strict=not given.allow_gaps,
        loaded_before=given.loaded_before,
        calendar=given.calendar,
    )
    print(outbox.first()["body"])


def _refresh(spark: SparkSession, location: Location, given: Arguments) -> None:
    """Run both daily reports and publish all their tables at once, as a new edition."""
    options = not given.allow_gaps, given.loaded_before, given.calendar
    edition = refresh.refresh_reports(
        spark, given.run_date, location, given.output, *options
    )
    print(f"edition {edition.number} is current")


def _editions(spark: SparkSession, location: Location, given: Arguments) -> None:
    """Show what each edition of a run in --input has changed, or bring an earlier one back."""
    editions = refresh.get_editions(spark, location.root, given.run_date)
    if given.restore is not None:
        print(f"edition {editions.restore(given.restore).number} is current")
        return
    changes = refresh.restatements(editions).filter("NOT value <=> previous_value")
    _show_or_write(changes.orderBy("edition", "report", "metric"), None)


def _restate(spark: SparkSession, location: Location, given: Arguments) -> None:
    """Correct the editions whose log files have changed since, as the --index tells."""
    done = restate.restate_runs(
        spark, location, given.output, given.first, not given.allow_gaps
    )
    print(f"{len(done.recomputed)} runs recomputed, {len(done.corrected)} corrected")


def _deliver(spark: SparkSession, location: Location, given: Arguments) -> None:
    """Hand the pending outboxes in --input over to the destination folder --output."""
    courier = delivery.ReportSender(spark, location.root, given.output)
    print(f"{courier.deliver(pause_seconds=given.pause)} items delivered")


def _index(spark: SparkSession, location: Location, given: Arguments) -> None:
    """Build or update the --index of the files in flat log folders."""
    for log, update in index_logs(spark, location).items():
        print(f"{log}: {update.read} files read, {update.forgotten} forgotten")


def _backfill(spark: SparkSession, location: Location, given: Arguments) -> None:
    """Rebuild a report for a range of run dates."""
    report = REPORTS[given.report]
    backfill.backfill_report(
        spark, report, given.first, given.last, location, given.output
    )


def _activity(spark: SparkSession, location: Location, given: Arguments) -> None:
    """Store both logs as one table partitioned by date."""
    layout.store_activity(read_activity_all_columns(spark, location), given.output)


def _load(spark: SparkSession, location: Location, given: Arguments) -> None:
    """Add the newly arrived rows of both logs to the activity table."""
    number = layout.load_from_location(spark, location, given.cutoff, given.output)
    print(f"load {number} is complete")


def _archive(spark: SparkSession, location: Location, given: Arguments) -> None:
    """Summarise the old dates of the activity table in --input, and merge its small files."""
    archive.maintain_activity(spark, given.run_date, location.root)


def _store(spark: SparkSession, location: Location, given: Arguments) -> None:
    """Store both logs by date and the profiles, in the form that accounts can be erased from."""
    erasure.store_tables(spark, location, given.output)


def _index_accounts(spark: SparkSession, location: Location, given: Arguments) -> None:
    """Record which accounts each stored file in --input may hold, for find and erase."""
    print(f"{erasure.index_accounts(spark, location.root)} files read")


def _find(spark: SparkSession, location: Location, given: Arguments) -> None:
    """Give every row that the stored tables in --input hold about some accounts."""
    found = erasure.find_accounts(spark.read.parquet(given.accounts), location.root)
    _show_or_write(found, given.output)


def _erase(spark: SparkSession, location: Location, given: Arguments) -> None:
    """Erase accounts from the activity table or the stored logs in --input."""
    accounts = spark.read.parquet(given.accounts)
    effects = erasure.erase_accounts(accounts, location.root, given.derived)
    effects.groupBy().sum().toDF(*effects.columns[1:]).show()


def _compact_users(spark: SparkSession, location: Location, given: Arguments) -> None:
    """Merge the small files of the sets of users and the calendar in --input."""
    for store in erasure.find_user_stores(spark, location.root):
        print(
            f"{store.table.name}: {len(store.compact(given.max_writes))} partitions rewritten"
        )


def _ingest(spark: SparkSession, location: Location, given: Arguments) -> None:
    """Load an export's raw lines and quarantine the bad ones."""
    export = _EXPORTS[given.export]
    ingest.ingest(
        read_table(spark, location, export.lines), export, given.output, given.delivery
    )


def _repair(spark: SparkSession, location: Location, given: Arguments) -> None:
    """Add the feed export's records to the stored feed log where it lacks them."""
    repair.seed_log(read_feed(spark, location), given.output)
    lines = read_table(spark, location, ingest.FEED_LINES.lines)
    repair.merge_export(lines, given.output, given.delivery)


def _history(spark: SparkSession, location: Location, given: Arguments) -> None:
    """Correct the last eight days in the history of feed metrics."""
    history.upsert_history(
        read_feed(spark, location, "loaded_at"), given.run_date, given.output
    )


def _users(spark: SparkSession, location: Location, given: Arguments) -> None:
    """Count active and new users from stored state and the newly loaded rows."""
    activity = read_activity(spark, location, "loaded_at")
    incremental.count_users_incrementally(activity, given.run_date, given.output)


def _user_sets(spark: SparkSession, location: Location, given: Arguments) -> None:
    """Merge the newly loaded rows into the exact daily sets of users."""
    audiences.update_user_sets(spark, location, given.output)


def _spans(spark: SparkSession, location: Location, given: Arguments) -> None:
    """Count the users of any spans of dates from the sets in --input."""
    counts = audiences.count_users(spark.read.parquet(given.spans), location.root)
    _show_or_write(counts, given.output)


def _audience(spark: SparkSession, location: Location, given: Arguments) -> None:
    """List the users of one span of dates from the sets in --input."""
    users = audiences.list_users(spark, given.first, given.last, location.root)
    _show_or_write(users, given.output)


def _lifecycle(spark: SparkSession, location: Location, given: Arguments) -> None:
    """List a run's new, returned, regular and lapsed users from the sets in --input."""
    answer = audiences.count_overlaps if given.counts else audiences.list_members
    _show_or_write(
        answer(spark, audiences.lifecycle(given.run_date), location.root), given.output
    )


def _frequency(spark: SparkSession, location: Location, given: Arguments) -> None:
    """Count the users of a span by their number of active days, from the sets in --input."""
    counts = audiences.count_frequency(spark, given.first, given.last, location.root)
    _show_or_write(counts, given.output)


def _cohorts(spark: SparkSession, location: Location, given: Arguments) -> None:
    """Follow the users first seen on each date of a span, from the sets in --input."""
    cohorts = audiences.count_cohort_retention(
        spark, given.first, given.last, location.root
    )
    _show_or_write(cohorts, given.output)


def _calendar(spark: SparkSession, location: Location, given: Arguments) -> None:
    """Add the newly loaded rows to the users' active days, which are stored in buckets by user."""
    user_calendar.update_calendar(spark, location, given.output, given.buckets)


def _totals(spark: SparkSession, location: Location, given: Arguments) -> None:
    """Merge one numbered batch of loaded rows into the users' lifetime totals."""
    batch = filter_by_load_time(
        read_activity(spark, location, "loaded_at"), given.since, given.before
    )
    if not user_totals.merge_batch(batch, given.batch, given.output):
        print(f"batch {given.batch} was already merged")


def _sketches(spark: SparkSession, location: Location, given: Arguments) -> None:
    """Store daily and weekly sketches of the active users."""
    activity = read_activity(spark, location)
    store_daily_sketches(activity, given.output, given.delivery)
    store_weekly_sketches(activity, given.output, given.delivery)


def _panel(spark: SparkSession, location: Location, given: Arguments) -> None:
    """Copy all rows of one user in ten into a smaller pair of logs."""
    print(store_panel(spark, location, given.output, given.seed).root)


def _stream(spark: SparkSession, location: Location, given: Arguments) -> None:
    """Start or resume a streaming job."""
    pace = given.every, given.files_per_batch
    setup = StreamSetup(
        spark, location, given.output, *pace, given.run_date, given.disorder_hours
    )
    STREAMS[given.job](setup).finish()


def _sql(spark: SparkSession, location: Location, given: Arguments) -> None:
    """Run Spark SQL over feed_actions, message_actions and the reports' daily tables."""
    _show_or_write(
        query_logs(spark, location, given.text, functions=DAILY_TABLES), given.output
    )


def _query(spark: SparkSession, location: Location, given: Arguments) -> None:
    """Run a named query."""
    options = {} if given.run_date is None else {"run_date": given.run_date}
    _show_or_write(
        get_named_queries()[given.name](spark, location, **options), given.output
    )


def _show_or_write(result: DataFrame, output: str | None) -> None:
    if output is None:
        result.show(100, truncate=False)
    else:
        result.write.parquet(output)


def _get_usage_error(given: Arguments) -> str | None:
    if given.command in ("index", "restate") and given.index is None:
        return f"{given.command} needs --index"
    if (
        given.command == "stream"
        and given.job == "new-users"
        and given.run_date is None
    ):
        return "new-users needs --run-date"
    if given.command == "query" and given.run_date is not None:
        if (
            "run_date"
            not in inspect.signature(get_named_queries()[given.name]).parameters
        ):
            return f"{given.name} takes no --run-date"
    return None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="daybrief", description="Daily product analytics."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the named queries.")

    def command(run: Callable, stores: bool = True, in_place: bool = False):
        name = run.__name__.lstrip("_").replace("_", "-")
        added = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.set_defaults(run=run)
        added.add_argument(
            "--input", required=True, help="folder or database of the tables"
        )
        added.add_argument("--format", choices=FORMATS, default="parquet")
        added.add_argument(
            "--date-column", help="partition column that holds the date of time"
        )
        added.add_argument(
            "--load-date-column", help="the same for the date of loaded_at"
        )
        added.add_argument("--index", help="folder of the index of flat log folders")
        added.add_argument(
            "--skip-archived", action="store_true", help="do without archived rows"
        )
        target = (
            "folder of the stored tables"
            if stores
            else "new folder; by default, show rows"
        )
        if not in_place:
            added.add_argument("--output", required=stores, help=target)
        return added

    a_date = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    a_time = {"type": datetime.fromisoformat, "metavar": "TIME"}
    a_delivery = {
        "required": True,
        "help": "name of this load; using it again replaces the load",
    }

    report = command(_report)
    report.add_argument("report", choices=REPORTS)
    for each in (report, command(_refresh)):
        each.add_argument("--run-date", required=True, **a_date)
        each.add_argument(
            "--allow-gaps", action="store_true", help="print n/a for missing days"
        )
        each.add_argument(
            "--loaded-before", help="ignore rows loaded from then on", **a_time
        )
        each.add_argument(
            "--calendar", help="folder of a calendar in which to find new users"
        )
    editions = command(_editions, in_place=True)
    editions.add_argument("--run-date", required=True, **a_date)
    editions.add_argument("--restore", type=int, metavar="EDITION")
    correct = command(_restate)
    correct.add_argument(
        "--first", required=True, help="earliest run date to correct", **a_date
    )
    correct.add_argument(
        "--allow-gaps", action="store_true", help="print n/a for missing days"
    )
    command(_deliver).add_argument(
        "--pause", type=float, default=300, help="seconds until a retry"
    )

    rebuild = command(_backfill)
    rebuild.add_argument("report", choices=REPORTS)
    over_a_span = [
        command(run, stores=False) for run in (_audience, _frequency, _cohorts)
    ]
    for each in (rebuild, *over_a_span):
        each.add_argument("--first", required=True, **a_date)
        each.add_argument("--last", required=True, **a_date)

    command(_user_sets)
    spans = command(_spans, stores=False)
    spans.add_argument(
        "--spans", required=True, help="Parquet table of first_date and last_date"
    )
    stages = command(_lifecycle, stores=False)
    stages.add_argument("--run-date", required=True, **a_date)
    stages.add_argument(
        "--counts", action="store_true", help="give sizes and overlaps, not users"
    )
    command(_calendar).add_argument(
        "--buckets", type=int, help="fixed by the first run"
    )

    command(_index, in_place=True)
    command(_activity)
    command(_load).add_argument(
        "--cutoff", help="take only rows loaded before this", **a_time
    )
    command(_archive, in_place=True).add_argument("--run-date", required=True, **a_date)
    command(_store)
    command(_index_accounts, in_place=True)
    compact = command(_compact_users, in_place=True)
    compact.add_argument(
        "--max-writes", type=int, default=MAX_WRITES, help="per partition"
    )
    erase = command(_erase, in_place=True)
    erase.add_argument(
        "--derived", nargs="+", default=(), help="folders of user sets or calendars"
    )
    for each in (command(_find, stores=False), erase):
        each.add_argument(
            "--accounts", required=True, help="Parquet table with a user_id column"
        )
    load = command(_ingest)
    load.add_argument("export", choices=_EXPORTS)
    for each in (load, command(_repair), command(_sketches)):
        each.add_argument("--delivery", **a_delivery)
    for each in (command(_history), command(_users)):
        each.add_argument("--run-date", required=True, **a_date)

    totals = command(_totals)
    totals.add_argument(
        "--batch", type=int, required=True, help="1 for the first, then 2, ..."
    )
    totals.add_argument("--since", help="earliest loaded_at in the batch", **a_time)
    totals.add_argument(
        "--before", required=True, help="first loaded_at after it", **a_time
    )

    command(_panel).add_argument("--seed", type=int, default=0)

    stream = command(_stream)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--every", help="such as '5 minutes'; by default stop once caught up"
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--disorder-hours", type=int, help="let state expire; see the README"
    )
    stream.add_argument("--run-date", help="needed by new-users", **a_date)

    command(_sql, stores=False).add_argument("text")
    query = command(_query, stores=False)
    query.add_argument("name", choices=get_named_queries(), metavar="NAME")
    query.add_argument("--run-date", **a_date)
    return parser
