"""Test that log loading, archiving and erasure preserve unaffected data and resume after failure."""

from collections import Counter
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from daybrief.jobs import archive, erasure, layout
from daybrief.jobs.report import run_report
from daybrief.network.queries import message_reply_times
from daybrief.plans.catalog import APP
from daybrief.sources.tables import Location, read_activity_all_columns
from tests.handmade import RUN_DATE
from tests.support import (
    list_parquet_files,
    feed_row,
    message_row,
    collect_sorted_rows,
    inject_write_failure,
    write_tables,
)

MORNING = datetime(2024, 1, 30, 11)


@pytest.fixture(scope="module")
def logs(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("upkeep"),
        feed_actions=[
            *[feed_row(1, 1, "view", "2023-10-10")] * 2,
            feed_row(None, 1, "view", "2023-10-10"),
            feed_row(1, 2, "like", "2023-10-10", loaded_at="2024-01-31"),
            feed_row(2, 1, "view", "2024-01-20"),
            feed_row(7, 1, "view", "2024-01-21"),
            feed_row(2, 1, "view", "2024-01-29"),
            *[feed_row(7, 1, "like", "2024-01-29", loaded_at="2024-01-30 11:00")] * 2,
            feed_row(7, 1, "view", None),
            feed_row(3, 1, "view", None, loaded_at="2024-01-31"),
        ],
        message_actions=[
            message_row(2, "2024-01-29 08:00", 7),
            message_row(7, "2024-01-29 09:00", 2),
            message_row(3, "2024-01-30 12:00", 2),
        ],
        user_profiles=[
            (user_id, user_id, datetime(2023, 1, 1), "Peru", "ads")
            for user_id in (2, 7)
        ],
    )


@pytest.fixture
def activity(spark, logs):
    return read_activity_all_columns(spark, logs)


def test_load_is_idempotent_and_writes_only_affected_partitions(
    spark, activity, output
):
    assert layout.load_activity(activity, MORNING, output) == 1
    initial_files = list_parquet_files(f"{output}/activity")
    assert layout.load_activity(activity, MORNING, output) == 1
    assert list_parquet_files(f"{output}/activity") == initial_files

    assert [layout.load_activity(activity, None, output) for _ in range(2)] == [2, 2]
    written_partitions = {
        path.parent.name
        for path in list_parquet_files(f"{output}/activity") - initial_files
    }
    assert (
        initial_files < list_parquet_files(f"{output}/activity")
        and "date=2024-01-20" not in written_partitions
    )
    stored_df = layout.RAW_ROWS.read(spark, output).select(activity.columns)
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(activity)


def test_next_load_completes_interrupted_load(spark, activity, output):
    interrupted_load = layout.begin_load(activity, MORNING, output)
    layout.append_rows(
        interrupted_load.rows(activity).filter("user_id = 1").limit(1), output
    )
    with pytest.raises(ValueError, match="has not finished"):
        archive.maintain_activity(spark, RUN_DATE, output)
    assert layout.load_activity(activity, None, output) == 2
    stored_df = layout.RAW_ROWS.read(spark, output).select(activity.columns)
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(activity)


def test_future_cutoff_does_not_skip_later_arrivals(spark, activity, output):
    future_cutoff = datetime(2030, 1, 1)
    layout.load_activity(
        activity.filter("loaded_at < '2024-01-25'"), future_cutoff, output
    )
    layout.load_activity(activity, future_cutoff, output)
    assert layout.RAW_ROWS.read(spark, output).count() == activity.count()
    with pytest.raises(ValueError, match="kept by loads"):
        layout.store_activity(activity, output)


def test_replays_and_analyses_match_between_loaded_table_and_source_logs(
    spark, logs, activity, output
):
    layout.load_activity(activity, None, output)
    table_location = Location(output, "activity")
    report_from_table, report_from_logs = (
        collect_sorted_rows(
            run_report(
                spark, APP, RUN_DATE, source, f"{output}/reports", False, MORNING
            )
        )
        for source in (table_location, logs)
    )
    assert report_from_table == report_from_logs
    assert collect_sorted_rows(
        message_reply_times(spark, table_location)
    ) == collect_sorted_rows(message_reply_times(spark, logs))


@pytest.mark.parametrize("failing_write", [None, 2, 4, 6, 8])
def test_maintenance_summarises_compacts_and_recovers_from_write_failure(
    spark, activity, output, monkeypatch, failing_write
):
    for cutoff in (MORNING, None):
        layout.load_activity(activity, cutoff, output)
    unaffected_files = list_parquet_files(f"{output}/activity/date=2024-01-20")
    if failing_write:
        inject_write_failure(monkeypatch, failing_write)
        with pytest.raises(OSError, match="stopped"):
            archive.maintain_activity(spark, RUN_DATE, output)
    archive.maintain_activity(spark, RUN_DATE, output)

    daily_stats = collect_sorted_rows(archive.daily_storage_stats(spark, output))
    assert daily_stats[0] == (date(2023, 10, 10), "summary", 2, 4, 1, 2, 1, 0)
    raw_df = layout.RAW_ROWS.read(spark, output).select(activity.columns)
    assert collect_sorted_rows(raw_df) == collect_sorted_rows(
        activity.filter("NOT date <=> '2023-10-10'")
    )
    files = list_parquet_files(output)
    files_per_partition = Counter(
        path.parent for path in list_parquet_files(f"{output}/activity")
    )
    assert unaffected_files <= files and set(files_per_partition.values()) == {1}
    archive.maintain_activity(spark, RUN_DATE, output)
    assert list_parquet_files(output) == files


@pytest.mark.parametrize("failing_write", [None, 3, 5, 9])
def test_erasure_removes_account_from_all_files_and_recovers_from_write_failure(
    spark, logs, output, monkeypatch, failing_write
):
    erasure.store_tables(spark, logs, output)
    unaffected_files = list_parquet_files(
        f"{output}/feed_actions.parquet/date=2024-01-20"
    )
    accounts_df = spark.createDataFrame([(7,), (7,), (None,), (404,)], "user_id long")
    if failing_write:
        inject_write_failure(monkeypatch, failing_write)
        with pytest.raises(OSError, match="stopped"):
            erasure.erase_accounts(accounts_df, output)
    erasure.erase_accounts(accounts_df, output)

    files = list_parquet_files(output)
    assert unaffected_files <= files
    for row in (
        row for path in files for row in pq.ParquetFile(path).read().to_pylist()
    ):
        assert 7 not in (row.get("user_id"), row.get("receiver_id"))
    remaining_df = read_activity_all_columns(
        spark, Location(output, date_column="date")
    )
    other_users_df = read_activity_all_columns(spark, logs).filter("NOT user_id <=> 7")
    assert collect_sorted_rows(remaining_df) == collect_sorted_rows(
        other_users_df.replace(7, None, "receiver_id")
    )
    assert [row.user_id for row in erasure.PROFILES.read(spark, output).collect()] == [
        2
    ]

    erasure.store_tables(spark, logs, output)
    erasure.erase_accounts(accounts_df, output)
    assert list_parquet_files(output) == files
