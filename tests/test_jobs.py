"""Tests for persisted job output after reruns, interruptions and validation failures."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from daybrief.jobs import backfill, history, incremental, ingest, repair, user_totals
from daybrief.jobs.report import (
    MissingDaysError,
    prepare_report,
    read_report_table,
    run_report,
)
from daybrief.operators.activity import filter_by_load_time
from daybrief.plans import queries
from daybrief.plans.catalog import APP, FEED
from daybrief.sources.tables import read_activity, read_feed, read_table
from tests import handmade
from tests.handmade import APP_TEXT, FEED_TEXT, RUN_DATE
from tests.support import (
    assert_same_rows,
    list_parquet_files,
    query_duckdb,
    collect_sorted_rows,
    write_tables,
)

YESTERDAY = date(2024, 1, 30)


def test_report_writes_tables_and_ordered_outbox(spark, handmade_tables, output):
    items = run_report(spark, APP, RUN_DATE, handmade_tables, output).collect()
    assert [(item.seq, item.kind, item.name, item.points) for item in items] == [
        (0, "text", "report", 0),
        (1, "figure", "app_stat", 9),
        (2, "figure", "feed_stat", 12),
        (3, "figure", "message_stat", 9),
    ]
    assert items[0].body == APP_TEXT
    assert len(list_parquet_files(f"{output}/app/outbox")) == 1
    for table, query in {
        "metrics": queries.app_metrics_daily,
        "scorecard": queries.app_scorecard,
        "chart_series": queries.app_chart_series,
    }.items():
        stored_df = read_report_table(spark, output, APP, table).drop("run_date")
        assert collect_sorted_rows(stored_df) == collect_sorted_rows(
            query(spark, handmade_tables)
        )


def test_rerun_overwrites_only_target_report_partition(
    spark, handmade_tables, empty_tables, output
):
    run_report(spark, APP, RUN_DATE, handmade_tables, output)
    run_report(spark, FEED, YESTERDAY, handmade_tables, output, strict=False)
    unaffected_files = list_parquet_files(output)
    for _ in range(2):
        outbox_df = run_report(spark, FEED, RUN_DATE, handmade_tables, output)
    assert [item.body for item in outbox_df.collect()] == [
        FEED_TEXT,
        "Feed statistics by the 7 days",
    ]

    run_report(spark, FEED, RUN_DATE, empty_tables, output, strict=False)
    assert read_report_table(spark, output, FEED, "chart_series", RUN_DATE).count() == 0
    assert unaffected_files < list_parquet_files(output)


def test_report_with_missing_days_raises_and_writes_nothing(spark, tmp_path, output):
    messages = [row for row in handmade.MESSAGES if row[1].day != 29]
    location = write_tables(
        tmp_path, feed_actions=handmade.FEED, message_actions=messages
    )
    with pytest.raises(
        MissingDaysError, match="series message has no row for 2024-01-29"
    ) as exc_info:
        run_report(spark, APP, RUN_DATE, location, output)
    assert exc_info.value.missing == [
        (name, date(2024, 1, 29)) for name in ("message", "new_users")
    ]
    assert not Path(output).exists()


def test_interrupted_report_is_not_published_and_retry_matches_clean_run(
    spark, handmade_tables, tmp_path, output
):
    interrupted_run = prepare_report(
        spark, FEED, RUN_DATE, handmade_tables, False, datetime(2024, 1, 30, 8)
    )
    interrupted_run.store_tables(output)
    assert not Path(output, "feed", "outbox").exists()
    clean_output = str(tmp_path / "clean")
    for output_dir in (output, clean_output):
        run_report(spark, FEED, RUN_DATE, handmade_tables, output_dir)
    for table in ("metrics", "scorecard", "chart_series", "outbox"):
        retried_df, expected_df = (
            read_report_table(spark, path, FEED, table)
            for path in (output, clean_output)
        )
        assert collect_sorted_rows(retried_df) == collect_sorted_rows(expected_df)


def test_feed_backfill_overwrites_only_requested_dates(
    spark, handmade_tables, empty_tables, output
):
    initial_df = backfill.backfill_feed(
        read_feed(spark, handmade_tables), YESTERDAY, RUN_DATE, output
    )
    assert [row[3] for row in collect_sorted_rows(initial_df)] == [False, True]
    rerun_df = backfill.backfill_feed(
        read_feed(spark, empty_tables), YESTERDAY, YESTERDAY, output
    )
    assert rerun_df.count() == 1
    text_by_date = dict(
        collect_sorted_rows(
            read_report_table(spark, output, FEED, "text").select("run_date", "text")
        )
    )
    assert text_by_date[RUN_DATE] == FEED_TEXT and "DAU: n/a" in text_by_date[YESTERDAY]


def test_interrupted_rerun_removes_previous_outbox(spark, handmade_tables, output):
    run_report(spark, FEED, YESTERDAY, handmade_tables, output, strict=False)
    run_report(
        spark, FEED, RUN_DATE, handmade_tables, output, False, datetime(2024, 1, 30, 8)
    )
    prepare_report(spark, FEED, RUN_DATE, handmade_tables).store_tables(output)
    outbox_df = read_report_table(spark, output, FEED, "outbox")
    assert {item.run_date for item in outbox_df.collect()} == {YESTERDAY}


def test_rerun_failing_validation_preserves_published_outbox(
    spark, handmade_tables, empty_tables, output
):
    published_rows = collect_sorted_rows(
        run_report(spark, FEED, RUN_DATE, handmade_tables, output)
    )
    with pytest.raises(MissingDaysError):
        run_report(spark, FEED, RUN_DATE, empty_tables, output)
    assert (
        collect_sorted_rows(read_report_table(spark, output, FEED, "outbox"))
        == published_rows
    )


def test_app_backfill_preserves_published_run(
    spark, handmade_tables, empty_tables, output
):
    run_report(spark, APP, RUN_DATE, empty_tables, output, strict=False)
    published_files = list_parquet_files(output)
    backfill.backfill_app(
        read_activity(spark, handmade_tables), YESTERDAY, RUN_DATE, output
    )
    assert published_files < list_parquet_files(output)
    stored_df = read_report_table(
        spark, output, APP, "restated_scorecard", RUN_DATE
    ).drop("run_date")
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(
        queries.app_scorecard(spark, handmade_tables)
    )
    with pytest.raises(ValueError, match="before it starts"):
        backfill.backfill_app(
            read_activity(spark, handmade_tables), RUN_DATE, YESTERDAY, output
        )


def test_ingest_is_idempotent_per_delivery(spark, awkward_tables, output):
    export = ingest.MESSAGE_LINES
    lines_df = read_table(spark, awkward_tables, export.lines)
    for batch_id in (0, 1, 0):
        ingest.ingest(
            lines_df.filter(f"line_id % 2 = {batch_id}"),
            export,
            output,
            f"half-{batch_id}",
        )
    stored_df = ingest.read_ingested_lines(spark, export, output)
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(
        export.parse(lines_df).drop("line")
    )

    quarantined_df = spark.read.parquet(f"{output}/quarantine")
    assert {row.status for row in quarantined_df.collect()} == {
        "malformed",
        "bad_id",
        "bad_time",
    }
    assert quarantined_df.select(*lines_df.columns).exceptAll(lines_df).isEmpty()
    assert Path(output, "log", "delivery=half-0", "date=2024-01-30").is_dir()


def test_corrected_delivery_fully_overwrites_previous_attempt(spark, tmp_path, output):
    # Synthetic input: the first attempt has an incorrect date and a malformed line.
    attempts = [
        [(1, "a", '{"time":"2001-01-01 00:00:00"}'), (2, "a", "{")],
        [
            (1, "a", '{"time":"2024-01-01 00:00:00"}'),
            (2, "a", '{"time":"2024-01-02 00:00:00"}'),
        ],
    ]
    for attempt_id, lines in enumerate(attempts):
        location = write_tables(tmp_path / str(attempt_id), feed_export=lines)
        ingest.ingest(
            read_table(spark, location, ingest.FEED_LINES.lines),
            ingest.FEED_LINES,
            output,
        )
    stored_df = ingest.read_ingested_lines(spark, ingest.FEED_LINES, output).select(
        "line_id", "time"
    )
    assert collect_sorted_rows(stored_df) == [
        (1, datetime(2024, 1, 1)),
        (2, datetime(2024, 1, 2)),
    ]


def test_export_merge_is_resumable_and_idempotent(spark, awkward_tables, output):
    feed_df = read_feed(spark, awkward_tables)
    lines_df = read_table(spark, awkward_tables, ingest.FEED_LINES.lines)
    repair.seed_log(feed_df, output)
    seeded_files = list_parquet_files(f"{output}/feed_log")
    repair.merge_export(lines_df.filter("line_id < 150"), output)
    repair.seed_log(feed_df, output)
    repair.merge_export(lines_df, output)
    merged_files = list_parquet_files(f"{output}/feed_log")
    repair.merge_export(lines_df, output)
    assert seeded_files < merged_files == list_parquet_files(f"{output}/feed_log")

    fields = ingest.FEED_LINES.fields
    valid_df = ingest.FEED_LINES.parse(lines_df).filter("status = 'ok'").select(*fields)
    inserted_df = repair.read_log(spark, output).filter("added").select(*fields)
    assert_same_rows(
        collect_sorted_rows(inserted_df),
        list(
            set(collect_sorted_rows(valid_df))
            - set(collect_sorted_rows(feed_df.select(*fields)))
        ),
    )
    assert (
        spark.read.parquet(f"{output}/quarantine").count()
        == lines_df.count() - valid_df.count()
    )


def test_upsert_preserves_older_partitions_and_is_idempotent(
    spark, awkward_tables, output
):
    feed_df = read_feed(spark, awkward_tables, "loaded_at")
    history.upsert_history(feed_df, YESTERDAY, output)
    files_before = list_parquet_files(output)
    history.upsert_history(feed_df, RUN_DATE, output)
    rewritten_partitions = {
        path.parent.name for path in files_before - list_parquet_files(output)
    }
    assert min(rewritten_partitions) == "date=2024-01-23"
    rows_before_rerun = collect_sorted_rows(history.read_history(spark, output))
    history.upsert_history(feed_df, RUN_DATE, output)
    assert collect_sorted_rows(history.read_history(spark, output)) == rows_before_rerun


def test_incremental_counts_require_only_newly_loaded_rows(
    spark, awkward_tables, tmp_path, output
):
    activity_df = read_activity(spark, awkward_tables, "loaded_at")
    first_run_date = date(2024, 1, 24)
    first_run_start = datetime(2024, 1, 24, 11)
    incremental.count_users_incrementally(activity_df, first_run_date, output)
    incremental.count_users_incrementally(
        filter_by_load_time(activity_df, first_run_start, None), RUN_DATE, output
    )
    all_counts = collect_sorted_rows(incremental.read_user_counts(spark, output))

    recompute_output = str(tmp_path / "recount")
    incremental.count_users_incrementally(activity_df, RUN_DATE, recompute_output)
    latest_counts = [row for row in all_counts if row[0] == RUN_DATE]
    assert latest_counts and latest_counts == collect_sorted_rows(
        incremental.read_user_counts(spark, recompute_output)
    )

    for run_date in (RUN_DATE, first_run_date):
        incremental.count_users_incrementally(activity_df.limit(0), run_date, output)
    assert (
        collect_sorted_rows(incremental.read_user_counts(spark, output)) == all_counts
    )
    with pytest.raises(ValueError, match="already past"):
        incremental.count_users_incrementally(activity_df, YESTERDAY, output)


def test_user_totals_are_unchanged_by_redelivery_or_failed_merge(
    spark, awkward_tables, output
):
    activity_df = read_activity(spark, awkward_tables, "loaded_at")
    cutoff = datetime(2024, 1, 23)
    first_batch_df = filter_by_load_time(activity_df, None, cutoff)
    second_batch_df = filter_by_load_time(activity_df, cutoff, None)
    assert user_totals.merge_batch(first_batch_df, 1, output)
    first_batch_totals = collect_sorted_rows(user_totals.read_totals(spark, output))

    assert not user_totals.merge_batch(first_batch_df, 1, output)
    with pytest.raises(ValueError, match="next batch to merge is 2"):
        user_totals.merge_batch(second_batch_df, 3, output)
    with pytest.raises(Exception, match="stopped"):
        user_totals.merge_batch(
            second_batch_df.filter(F.raise_error("stopped").isNull()), 2, output
        )
    assert (
        collect_sorted_rows(user_totals.read_totals(spark, output))
        == first_batch_totals
    )

    assert user_totals.merge_batch(second_batch_df, 2, output)
    expected = query_duckdb(
        awkward_tables,
        """SELECT user_id, min(time), max(time), count(*) FILTER (action = 'view'),
                  count(*) FILTER (action = 'like'), count(sent)
           FROM (FROM feed_actions UNION ALL BY NAME SELECT *, 1 AS sent FROM message_actions)
           WHERE user_id IS NOT NULL AND time IS NOT NULL GROUP BY user_id""",
    )
    assert_same_rows(
        collect_sorted_rows(user_totals.read_totals(spark, output)), expected
    )
