"""Named dry runs of the jobs that persist data.

Each function runs the real job on the tables at a location, writes to a new scratch directory under
the cluster's checkpoint directory, and returns the job's output.
"""

from collections.abc import Callable
from datetime import date, datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybrief.analysis.quality import detect_bursts
from daybrief.defaults import FIRST_RUN_DATE, LAST_RUN_DATE, RUN_DATE
from daybrief.functions.dates import (
    COMPARED_OFFSETS,
    LOOKBACK_DAYS,
    WINDOW_DAYS,
    calendar,
    days_before,
    scheduled_start,
)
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
    user_calendar,
)
from daybrief.jobs.report import (
    prepare_both_reports,
    prepare_report,
    read_report_table,
    run_report,
)
from daybrief.operators.activity import filter_by_load_time
from daybrief.operators.newcomers import first_seen
from daybrief.plans.catalog import APP, FEED
from daybrief.sources.activity_store import RAW_ROWS
from daybrief.sources.scope import Scope
from daybrief.sources.scratch import new_scratch_path
from daybrief.sources.sinks import run_writes_concurrently
from daybrief.sources.tables import (
    Location,
    Source,
    read_activity,
    read_feed,
    read_table,
    read_activity_all_columns,
)

RETRY_DELAY = timedelta(minutes=5)


def feed_report_job(
    spark: SparkSession, location: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the feed report and return its published outbox."""
    return run_report(
        spark, FEED, run_date, location, new_scratch_path(spark, "feed-report")
    )


def app_report_job(
    spark: SparkSession, location: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the app report and return its published outbox."""
    return run_report(
        spark, APP, run_date, location, new_scratch_path(spark, "app-report")
    )


def daily_refresh(
    spark: SparkSession, location: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Publish both reports as one edition and return the union of their outboxes."""
    output = new_scratch_path(spark, "reports")
    return refresh.outboxes(refresh.refresh_reports(spark, run_date, location, output))


def report_editions(
    spark: SparkSession, location: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Return metrics by edition: the scheduled run, plus a rerun if late data changes the result."""
    output = new_scratch_path(spark, "editions")
    for loaded_before in (scheduled_start(run_date), None):
        refresh.refresh_reports(spark, run_date, location, output, False, loaded_before)
    return refresh.restatements(refresh.get_editions(spark, output, run_date))


def report_input_audit(
    spark: SparkSession, location: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the app report and return its stored audit of input row counts and missing values."""
    output = new_scratch_path(spark, "audit")
    run_report(spark, APP, run_date, location, output, strict=False)
    return read_report_table(spark, output, APP, "input_audit")


def report_delivery(
    spark: SparkSession, location: Source, last_run: date = RUN_DATE, runs: int = 5
) -> DataFrame:
    """Deliver several daily runs, skipping any with missing days, and return the received items.

    To test recovery, the first attempt stops after sending the texts, without recording the
    delivery. The second attempt completes, and the third is a no-op.
    """
    output = new_scratch_path(spark, "outboxes")
    destination = new_scratch_path(spark, "destination")

    def publish_complete_reports(run_date: date) -> None:
        for run in prepare_both_reports(spark, run_date, location, strict=False):
            if not run.missing:
                run.store_tables(output)
                run.publish(output)

    run_writes_concurrently(
        spark,
        [
            partial(publish_complete_reports, days_before(last_run, offset))
            for offset in range(runs)
        ],
    )
    sender = delivery.ReportSender(spark, output, destination)
    if interrupted_attempt := sender.begin():
        sender.send(interrupted_attempt.items.filter("seq = 0"))
    for _ in range(2):
        sender.deliver()
    return delivery.read_received(spark, destination).selectExpr(
        "* EXCEPT (attempt, chart)", "bigint(size(chart)) AS points", "attempt"
    )


def report_outbox(
    spark: SparkSession, location: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Preview both reports' outboxes without writing anything. Missing days are allowed."""
    feed_run, app_run = prepare_both_reports(spark, run_date, location, strict=False)
    return feed_run.outbox.unionByName(app_run.outbox).orderBy("report", "seq")


def report_retry_after_stop(
    spark: SparkSession, location: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Simulate yesterday's run, a run interrupted before publishing, and its retry.

    Returns the stored scorecards with the outbox item count for each run date.
    """
    output = new_scratch_path(spark, "retry")
    yesterday = days_before(run_date, 1)
    scheduled_at = scheduled_start(run_date)
    run_report(
        spark, APP, yesterday, location, output, False, scheduled_start(yesterday)
    )
    prepare_report(spark, APP, run_date, location, False, scheduled_at).store_tables(
        output
    )
    run_report(
        spark, APP, run_date, location, output, False, scheduled_at + RETRY_DELAY
    )

    outboxes = read_report_table(spark, output, APP, "outbox")
    item_counts = outboxes.groupBy("run_date").agg(F.expr("count(*) AS outbox_items"))
    scorecards = read_report_table(spark, output, APP, "scorecard").drop(
        "date", "section"
    )
    return scorecards.join(item_counts, "run_date", "left")


def feed_report_backfill(
    spark: SparkSession,
    location: Source,
    first_run: date = FIRST_RUN_DATE,
    last_run: date = LAST_RUN_DATE,
) -> DataFrame:
    """Backfill the feed report and return its text for each run date in the range."""
    output = new_scratch_path(spark, "feed-backfill")
    return backfill.backfill_feed(
        read_feed(spark, location), first_run, last_run, output
    )


def app_report_backfill(
    spark: SparkSession,
    location: Source,
    first_run: date = FIRST_RUN_DATE,
    last_run: date = LAST_RUN_DATE,
) -> DataFrame:
    """Backfill the app report and return its scorecard for each run date in the range."""
    activity = read_activity(spark, location)
    output = new_scratch_path(spark, "app-backfill")
    return backfill.backfill_app(activity, first_run, last_run, output).drop("date")


def union_activity(spark: SparkSession, location: Source) -> DataFrame:
    """Write the union of both logs to one date-partitioned table and return all its rows."""
    return layout.store_activity(
        read_activity(spark, location), new_scratch_path(spark, "activity")
    )


def activity_daily_load(
    spark: SparkSession, location: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the activity table after three daily loads and a final load with no cutoff.

    To test idempotency and recovery, the second load runs twice, and the third is interrupted after
    writing its feed rows and then retried.
    """
    activity = read_activity_all_columns(spark, location)
    output = new_scratch_path(spark, "loads")
    first_cutoff, second_cutoff, third_cutoff = (
        scheduled_start(days_before(run_date, offset)) for offset in (2, 1, 0)
    )
    for cutoff in (first_cutoff, second_cutoff, second_cutoff):
        layout.load_activity(activity, cutoff, output)
    interrupted_load = layout.begin_load(activity, third_cutoff, output)
    layout.append_rows(
        interrupted_load.rows(activity).filter("service = 'feed'"), output
    )
    for cutoff in (third_cutoff, None):
        layout.load_activity(activity, cutoff, output)
    return RAW_ROWS.read(spark, output)


def activity_archive(
    spark: SparkSession, location: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the activity table's daily storage stats after two load and maintenance cycles."""
    activity = read_activity_all_columns(spark, location)
    output = new_scratch_path(spark, "archive")
    first_load_date = days_before(run_date, 14)
    for cutoff, day in (
        (_midnight(first_load_date), first_load_date),
        (None, run_date),
    ):
        layout.load_activity(activity, cutoff, output)
        archive.maintain_activity(spark, day, output)
    return archive.daily_storage_stats(spark, output)


def account_erasure(spark: SparkSession, location: Source) -> DataFrame:
    """Erase accounts with burst activity and return the daily impact and resulting metrics."""
    output = new_scratch_path(spark, "erasure")
    erasure.store_tables(spark, location, output)
    erasure_impact = erasure.erase_accounts(
        detect_bursts(read_feed(spark, location)), output
    )
    return erasure.daily_metrics_after_erasure(erasure_impact, output)


def account_export(spark: SparkSession, location: Source) -> DataFrame:
    """Return all stored rows from or to accounts with burst activity, using per-file filters."""
    output = new_scratch_path(spark, "export")
    layout.load_from_location(spark, location, None, output)
    erasure.index_accounts(spark, output)
    return erasure.find_accounts(
        detect_bursts(read_feed(spark, location)), output
    ).select(
        "service",
        "user_id",
        "post_id",
        "action",
        "receiver_id",
        "os",
        "time",
        "loaded_at",
    )


def activity_store_lifecycle(
    spark: SparkSession,
    location: Source,
    first_run: date = FIRST_RUN_DATE,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Backfill app scorecards from an activity table after loading, archiving and erasure.

    Accounts with burst activity are erased two weeks before ``run_date``, between two loads.
    ``archived_days`` counts how many of a run's three comparison days end up archived.
    """
    output = new_scratch_path(spark, "lifecycle")
    first_load_date = days_before(run_date, 14)
    layout.load_from_location(spark, location, _midnight(first_load_date), output)
    archive.maintain_activity(spark, first_load_date, output)
    erasure.erase_accounts(detect_bursts(read_feed(spark, location)), output)
    layout.load_from_location(spark, location, None, output)
    archive.maintain_activity(spark, run_date, output)

    store_location = Location(output, "activity")
    archive_cutoff = days_before(run_date, LOOKBACK_DAYS)
    scorecards = backfill.backfill_report(
        spark, APP, first_run, run_date, store_location, output
    )
    archived_days = sum(
        (F.col("run_date") - offset < archive_cutoff).cast("int")
        for offset in COMPARED_OFFSETS
    )
    return scorecards.drop("date").withColumn("archived_days", archived_days)


def active_users_any_span(
    spark: SparkSession, location: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Return exact user counts for every date range in the lookback, using only daily user sets."""
    first_date, last_date = Scope.of_run(run_date, LOOKBACK_DAYS).dates
    end_dates = F.explode(F.sequence("first_date", F.lit(last_date)))
    date_ranges = calendar(spark, first_date, last_date, "first_date").withColumn(
        "last_date", end_dates
    )
    output = _load_in_two_batches(spark, location, run_date, audiences.add_activity)
    return audiences.count_users(date_ranges, output)


def window_audience(
    spark: SparkSession, location: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """List the eight-day window's users from daily user sets, identifying those active every day."""
    output = _load_in_two_batches(spark, location, run_date, audiences.add_activity)
    return audiences.list_users(
        spark, *Scope.of_run(run_date, WINDOW_DAYS).dates, output
    )


def audience_turnover(
    spark: SparkSession, location: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Return retained, gained and lost users, day over day and week over week, in the lookback."""
    output = _load_in_two_batches(spark, location, run_date, audiences.add_activity)
    return audiences.explain_changes(
        spark, *Scope.of_run(run_date, LOOKBACK_DAYS).dates, output
    )


def lifecycle_audiences(
    spark: SparkSession, location: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """List new, returning, regular and lapsed users and their services from daily user sets."""
    output = _load_in_two_batches(spark, location, run_date, audiences.add_activity)
    return audiences.list_members(spark, audiences.lifecycle(run_date), output)


def audience_overlaps(
    spark: SparkSession, location: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the exact size of each lifecycle audience and of each pairwise overlap."""
    output = _load_in_two_batches(spark, location, run_date, audiences.add_activity)
    return audiences.count_overlaps(spark, audiences.lifecycle(run_date), output)


def visit_frequency(
    spark: SparkSession, location: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Count users by number of active days in the lookback, using daily user sets."""
    output = _load_in_two_batches(spark, location, run_date, audiences.add_activity)
    return audiences.count_frequency(
        spark, *Scope.of_run(run_date, LOOKBACK_DAYS).dates, output
    )


def lookback_cohorts(
    spark: SparkSession, location: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute cohort retention by first-seen date in the lookback, using daily user sets."""
    output = _load_in_two_batches(spark, location, run_date, audiences.add_activity)
    return audiences.count_cohort_retention(
        spark, *Scope.of_run(run_date, LOOKBACK_DAYS).dates, output
    )


def audience_erasure(
    spark: SparkSession, location: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Count daily active and first-seen users from the user sets and calendar after an erasure.

    Accounts with burst activity are erased a week before ``run_date``, between two batches.
    """
    activity = read_activity(spark, location, "loaded_at")
    output = new_scratch_path(spark, "users")
    cutoff = _midnight(days_before(run_date, 7))
    lookback = Scope.of_run(run_date, LOOKBACK_DAYS)

    def load_batch(batch: DataFrame) -> None:
        stores = audiences, user_calendar
        run_writes_concurrently(
            spark, [partial(store.add_activity, batch, output) for store in stores]
        )

    load_batch(filter_by_load_time(activity, None, cutoff))
    erasure.erase_derived(detect_bursts(read_feed(spark, location)), output)
    load_batch(filter_by_load_time(activity, cutoff, None))

    date_spine = calendar(spark, *lookback.dates, "date")
    date_ranges = date_spine.selectExpr(
        "date", "date AS first_date", "date AS last_date"
    )
    first_seen_dates = first_seen(
        user_calendar.read_calendar(spark, output, lookback), run_date
    )
    first_seen_counts = first_seen_dates.groupBy(F.expr("first_date AS date")).agg(
        F.expr("count(*) AS first_seen")
    )
    daily_counts = (
        audiences.count_users(date_ranges, output)
        .join(first_seen_counts, "date", "left")
        .fillna(0)
    )
    return daily_counts.select(
        "date", "users_feed", "users_message", "users", "first_seen"
    )


def first_seen_bucketed(
    spark: SparkSession, location: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each user's first-seen dates in the lookback. Bucketing by user avoids a shuffle."""
    output = _load_in_two_batches(spark, location, run_date, user_calendar.add_activity)
    lookback = Scope.of_run(run_date, LOOKBACK_DAYS)
    return first_seen(user_calendar.read_calendar(spark, output, lookback), run_date)


def feed_export_ingest(spark: SparkSession, location: Source) -> DataFrame:
    """Ingest the feed export and return the result for each raw JSON line."""
    return _ingest_export(spark, location, ingest.FEED_LINES)


def message_export_ingest(spark: SparkSession, location: Source) -> DataFrame:
    """Ingest the message export and return the result for each raw tab-separated line."""
    return _ingest_export(spark, location, ingest.MESSAGE_LINES)


def feed_export_merge(spark: SparkSession, location: Source) -> DataFrame:
    """Merge missing records from the export into the feed log and return the daily metrics."""
    output = new_scratch_path(spark, "repair")
    repair.seed_log(read_feed(spark, location), output)
    repair.merge_export(read_table(spark, location, ingest.FEED_LINES.lines), output)
    return repair.daily_metrics_after_repair(repair.read_log(spark, output))


def feed_metrics_upsert(
    spark: SparkSession, location: Source, last_run: date = RUN_DATE, runs: int = 4
) -> DataFrame:
    """Upsert feed metrics for consecutive run dates and return the resulting history."""
    feed = read_feed(spark, location, "loaded_at")
    output = new_scratch_path(spark, "history")
    for offset in reversed(range(runs)):
        history.upsert_history(feed, days_before(last_run, offset), output)
    return history.read_history(spark, output)


def app_users_incremental(
    spark: SparkSession, location: Source, last_run: date = RUN_DATE, runs: int = 3
) -> DataFrame:
    """Count active and new users incrementally from stored state over consecutive run dates."""
    activity = read_activity(spark, location, "loaded_at")
    output = new_scratch_path(spark, "users")
    for offset in reversed(range(runs)):
        incremental.count_users_incrementally(
            activity, days_before(last_run, offset), output
        )
    return incremental.read_user_counts(spark, output)


def _load_in_two_batches(
    spark: SparkSession,
    location: Source,
    run_date: date,
    add: Callable[[DataFrame, str], None],
) -> str:
    """Load two batches, split by load time a week before the run, and return their scratch path."""
    activity = read_activity(spark, location, "loaded_at")
    output = new_scratch_path(spark, "users")
    cutoff = _midnight(days_before(run_date, 7))
    add(filter_by_load_time(activity, None, cutoff), output)
    add(filter_by_load_time(activity, cutoff, None), output)
    return output


def _midnight(day: date) -> datetime:
    return datetime.combine(day, time())


def _ingest_export(
    spark: SparkSession, location: Source, export: ingest.ExportSpec
) -> DataFrame:
    output = new_scratch_path(spark, "ingest")
    ingest.ingest(read_table(spark, location, export.lines), export, output)
    return ingest.read_ingested_lines(spark, export, output).drop("file_name")
