"""Tests that reports stay correct or fail clearly after activity archival and account erasure."""

import shutil
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from daybrief.cli import main
from daybrief.jobs import archive, erasure, layout
from daybrief.jobs.report import prepare_report
from daybrief.plans import queries
from daybrief.plans.catalog import APP, FEED
from daybrief.sources import account_filters
from daybrief.sources.account_filters import AccountBloomFilters
from daybrief.sources.activity_store import (
    RAW_ROWS,
    ArchivedDatesError,
    UnfinishedRevisionError,
)
from daybrief.sources.tables import Location, read_activity_all_columns
from tests import handmade
from tests.handmade import RUN_DATE
from tests.support import (
    list_parquet_files,
    feed_row,
    message_row,
    collect_sorted_rows,
    inject_write_failure,
    unreadable,
    write_tables,
)

# Archiving on this run date retains raw rows from 2024-01-24 onward.
LATER_RUN_DATE = date(2024, 4, 23)
CUTOFF = datetime(2024, 2, 1)
FEED_ROWS = [
    *handmade.FEED,
    feed_row(7, 1, "hide", "2023-12-01", loaded_at="2024-01-31 12:00"),
    feed_row(2, 15, "view", "2024-01-23", loaded_at="2024-02-02"),
    feed_row(4, 15, "view", "2024-01-23", loaded_at="2024-02-02"),
]
MESSAGES = [
    *handmade.MESSAGES,
    message_row(None, "2024-01-22"),
    message_row(5, "2024-01-30", receiver=4),
    message_row(5, "2024-01-30", receiver=4, loaded_at="2024-02-02"),
]


@pytest.fixture(scope="module")
def logs(tmp_path_factory) -> str:
    logs_dir = tmp_path_factory.mktemp("lifecycle")
    return write_tables(logs_dir, feed_actions=FEED_ROWS, message_actions=MESSAGES)


@pytest.fixture(scope="module")
def archived(spark, logs, tmp_path_factory) -> str:
    output = str(tmp_path_factory.mktemp("archived"))
    layout.load_from_location(spark, logs, CUTOFF, output)
    archive.maintain_activity(spark, LATER_RUN_DATE, output)
    return output


@pytest.fixture
def store(archived, output) -> Location:
    return Location(shutil.copytree(archived, output), "activity")


def accounts(spark, *ids: int):
    return spark.sql(
        f"SELECT explode(array({', '.join(map(str, ids))}, NULL)) AS user_id"
    )


def read_account_ids(directory: str) -> set[int]:
    rows = [
        row
        for path in list_parquet_files(directory)
        for row in pq.ParquetFile(path).read().to_pylist()
    ]
    return {row.get(column) for row in rows for column in ("user_id", "receiver_id")}


def list_unaffected_partition_files(store: Location) -> set[Path]:
    """Return the raw and summary files in date partitions that do not contain account 4."""
    all_files = list_parquet_files(f"{store.root}/activity") | list_parquet_files(
        f"{store.root}/activity_summaries"
    )
    return {
        path for path in all_files if path.parent.name[-2:] not in ("23", "29", "30")
    }


def test_reports_from_summaries_and_late_arriving_rows_match_source_logs(
    spark, logs, store
):
    layout.load_from_location(spark, logs, None, store.root)

    def get_daily_metrics_by_source(report, run_date, **options):
        runs = (
            prepare_report(spark, report, run_date, source, **options)
            for source in (store, logs)
        )
        return [[day.asDict() for day in run.days] for run in runs]

    store_metrics, log_metrics = get_daily_metrics_by_source(
        APP, date(2024, 1, 30), strict=False
    )
    raw_only_columns = [
        name
        for name in log_metrics[0]
        if name.startswith(("posts", "feed_", "message_"))
    ]
    for day in log_metrics[:2]:
        day.update(dict.fromkeys(raw_only_columns))
    assert store_metrics == log_metrics
    for load_cutoff, new_users in ((None, 1), (datetime(2024, 1, 31, 11), 2)):
        store_metrics, log_metrics = get_daily_metrics_by_source(
            APP, date(2024, 2, 1), strict=False, loaded_before=load_cutoff
        )
        assert (
            store_metrics == log_metrics and store_metrics[2]["new_users"] == new_users
        )
    strict_run = prepare_report(spark, FEED, RUN_DATE, store)
    assert collect_sorted_rows(strict_run.scorecard) == collect_sorted_rows(
        queries.feed_scorecard(spark, logs)
    )


def test_job_requiring_archived_rows_fails_with_date_in_error(
    spark, store, tmp_path, capsys
):
    report_args = ["report", "app", "--run-date", str(RUN_DATE), "--format", "activity"]
    assert (
        main(
            [*report_args, "--input", store.root, "--output", str(tmp_path / "reports")]
        )
        == 1
    )
    assert "raw rows of 2024-01-23 are needed" in capsys.readouterr().err
    assert not (tmp_path / "reports").exists()
    with pytest.raises(ArchivedDatesError, match="2024-01-23"):
        prepare_report(spark, FEED, RUN_DATE, store, strict=False, loaded_before=CUTOFF)
    with pytest.raises(ArchivedDatesError, match="2023-11-01"):
        queries.distinct_user_days(spark, store)
    unarchived_df = queries.distinct_user_days(
        spark, Location(store.root, "activity", skip_archived=True)
    )
    assert min(row.date for row in unarchived_df.collect()) == date(2024, 1, 25)


@pytest.mark.parametrize("failing_write", [None, 3, 6])
def test_erased_account_is_deleted_from_both_tiers_and_not_reloaded(
    spark, logs, store, tmp_path, monkeypatch, failing_write
):
    unaffected_files = list_unaffected_partition_files(store)
    if failing_write:
        inject_write_failure(monkeypatch, failing_write)
        with pytest.raises(OSError, match="stopped"):
            erasure.erase_accounts(accounts(spark, 4), store.root)
    if failing_write == 6:
        with pytest.raises(UnfinishedRevisionError):
            queries.feed_scorecard(spark, store)
    erasure_stats_df = erasure.erase_accounts(accounts(spark, 4, 4, 404), store.root)
    if failing_write != 6:
        assert [row[1:] for row in collect_sorted_rows(erasure_stats_df)] == [
            (1, 0),
            (2, 0),
            (0, 1),
        ]
    assert 4 not in read_account_ids(
        store.root
    ) and unaffected_files < list_parquet_files(store.root)

    layout.load_from_location(spark, logs, None, store.root)
    assert 4 not in read_account_ids(store.root)
    filtered_logs = write_tables(
        tmp_path / "others",
        feed_actions=[row for row in FEED_ROWS if row[0] != 4],
        message_actions=[row for row in MESSAGES if row[0] != 4],
    )
    actual_df, expected_df = (
        queries.app_metrics_daily(spark, source) for source in (store, filtered_logs)
    )
    assert collect_sorted_rows(actual_df.drop("posts")) == collect_sorted_rows(
        expected_df.drop("posts")
    )
    if not failing_write:
        files_before = list_parquet_files(store.root)
        erasure.erase_accounts(accounts(spark, 4), store.root)
        assert list_parquet_files(store.root) == files_before


def test_erasure_prunes_files_using_bloom_filters(spark, logs, store):
    assert main(["index-accounts", "--input", store.root]) == 0
    layout.load_from_location(spark, logs, None, store.root)
    with unreadable(list_unaffected_partition_files(store)):
        matched_df = erasure.find_accounts(accounts(spark, 4), store.root)
        counts_by_table = collect_sorted_rows(matched_df.groupBy("stored_in").count())
        assert counts_by_table == [("activity", 5), ("activity_summaries", 1)]
        erasure.erase_accounts(accounts(spark, 4), store.root)
    assert 4 not in read_account_ids(store.root)
    assert erasure.index_accounts(spark, store.root) == 0
    bloom_filters = AccountBloomFilters(spark, store.root, RAW_ROWS)
    assert not bloom_filters.rows_to_search(spark.range(4, 5)).inputFiles()


def test_bloom_filters_have_no_false_negatives_and_few_false_positives(
    spark, output, monkeypatch
):
    activity_df = spark.range(60_000).selectExpr(
        "id AS user_id",
        "-id - 1 AS receiver_id",
        "DATE'2024-01-01' + int(id % 30) AS date",
    )
    layout.store_activity(activity_df, output)
    bloom_filters = AccountBloomFilters(spark, output, RAW_ROWS)
    assert bloom_filters.update() == 30

    def count_candidate_files(*id_range: int) -> int:
        return len(bloom_filters.rows_to_search(spark.range(*id_range)).inputFiles())

    assert (
        count_candidate_files(300, 330),
        count_candidate_files(-30, 0),
        count_candidate_files(7, 8),
    ) == (30, 30, 1)
    assert count_candidate_files(10**12, 10**12 + 1000) <= 3
    monkeypatch.setattr(account_filters, "MAX_PROBED_IDS", 1)
    assert count_candidate_files(7, 9) == 30

    # Truncate one Bloom filter to simulate an interrupted write.
    (part_file,) = list_parquet_files(
        f"{output}/account_filters/activity/date=2024-01-01"
    )
    pq.write_table(pq.ParquetFile(part_file).read().slice(1), part_file)
    part_file.with_name(f".{part_file.name}.crc").unlink()
    assert (
        count_candidate_files(7, 8),
        bloom_filters.update(),
        count_candidate_files(7, 8),
    ) == (2, 1, 1)


def test_load_retry_does_not_duplicate_committed_task_output(
    spark, logs, tmp_path, output
):
    activity_df = read_activity_all_columns(spark, logs)
    attempt_dir = str(tmp_path / "attempt")
    interrupted_load = layout.begin_load(activity_df, None, output)
    layout.append_rows(
        interrupted_load.rows(activity_df).filter("user_id = 1"), attempt_dir
    )
    shutil.copytree(
        f"{attempt_dir}/activity", Path(output, "activity/_temporary/0/task_1_m_000000")
    )
    layout.load_activity(activity_df, None, output)
    assert RAW_ROWS.read(spark, output).count() == len(FEED_ROWS + MESSAGES)
