"""Test daily user sets and the bucketed user calendar against results recomputed from the logs."""

import random
from collections import Counter
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from daybrief.cli import main
from daybrief.jobs import audiences, user_calendar
from daybrief.jobs.report import run_report
from daybrief.operators import user_sets
from daybrief.operators.newcomers import first_seen
from daybrief.plans.catalog import APP
from daybrief.sources.scope import Scope
from daybrief.sources.tables import read_activity
from tests import handmade
from tests.handmade import APP_TEXT, RUN_DATE
from tests.support import (
    list_parquet_files,
    feed_row,
    message_row,
    get_physical_plan,
    collect_sorted_rows,
    unreadable,
    write_tables,
)

IDS = [
    -(2**63),
    -(2**63) + 63,
    -65,
    -64,
    -1,
    0,
    1,
    31,
    32,
    63,
    64,
    2**32,
    2**63 - 64,
    2**63 - 1,
]
# January 7 has no activity, so no user is active on every day of a range that includes it.
DAYS = [date(2024, 1, day) for day in (1, 2, 3, 4, 5, 6, 8, 9, 10)]
_rng = random.Random(4)
VISITS = [
    (service, user_id, day)
    for service in ("feed", "message")
    for user_id in [*IDS, None]
    for day in [date(1970, 1, 1), *DAYS]
    if _rng.random() < 0.5
]


@pytest.fixture(scope="module")
def logs(tmp_path_factory) -> str:
    feed_rows = [
        feed_row(user_id, 1, None, str(day))
        for service, user_id, day in VISITS
        if service == "feed"
    ]
    message_rows = [
        message_row(user_id, str(day))
        for service, user_id, day in VISITS
        if service == "message"
    ]
    input_dir = tmp_path_factory.mktemp("visits")
    null_time_rows = [feed_row(5, 1, "view", None)]
    return write_tables(
        input_dir,
        feed_actions=feed_rows * 2 + null_time_rows,
        message_actions=message_rows,
    )


@pytest.fixture(scope="module")
def sets(spark, logs, tmp_path_factory) -> str:
    """Write user sets from overlapping batches that share bitmap words and dates."""
    output = str(tmp_path_factory.mktemp("sets"))
    activity_df = read_activity(spark, logs)
    for batch_filter in ("user_id % 2 = 0", "service = 'feed'", "true"):
        audiences.add_activity(activity_df.filter(batch_filter), output)
    return output


def compute_expected_activity(first_date: date, last_date: date) -> list[tuple]:
    visits = [
        visit
        for visit in VISITS
        if visit[1] is not None and first_date <= visit[2] <= last_date
    ]
    return [
        (
            user_id,
            any(visit[:2] == ("feed", user_id) for visit in visits),
            any(visit[:2] == ("message", user_id) for visit in visits),
            len({day for _, visitor_id, day in visits if visitor_id == user_id})
            == (last_date - first_date).days + 1,
        )
        for user_id in sorted({user_id for _, user_id, _ in visits})
    ]


def counts(first_date: date | None, last_date: date | None) -> tuple:
    users = (
        compute_expected_activity(first_date, last_date)
        if first_date and last_date
        else []
    )
    feed_users, message_users, every_day_users = (
        sum(user[i] for user in users) for i in (1, 2, 3)
    )
    return feed_users, message_users, len(users), every_day_users


def create_date_ranges_df(spark, date_ranges: list[tuple]):
    rows = [(range_id, *date_range) for range_id, date_range in enumerate(date_ranges)]
    return spark.createDataFrame(rows, "number int, first_date date, last_date date")


@pytest.mark.parametrize("max_overlap", [0, 10**6])
def test_user_counts_match_recomputed_counts_for_both_strategies(
    spark, sets, monkeypatch, max_overlap
):
    monkeypatch.setattr(user_sets, "MAX_OVERLAP", max_overlap)
    bounds = [
        None,
        date(1970, 1, 1),
        *(date(2023, 12, 31) + timedelta(n) for n in range(12)),
    ]
    date_ranges = [(start, end) for start in bounds for end in bounds] + [
        (DAYS[0], DAYS[1])
    ]
    expected = [
        (range_id, *date_range, *counts(*date_range))
        for range_id, date_range in enumerate(date_ranges)
    ]
    result_df = audiences.count_users(create_date_ranges_df(spark, date_ranges), sets)
    assert collect_sorted_rows(result_df) == expected
    assert "lambdafunction" not in get_physical_plan(result_df)


def test_list_and_count_users_prune_partitions_outside_date_ranges(spark, sets):
    date_ranges = [(DAYS[0], DAYS[1]), (DAYS[-2], DAYS[-1])]
    pruned_files = [
        file
        for day in DAYS[2:-2]
        for file in list_parquet_files(f"{sets}/user_sets/date={day}")
    ]
    with unreadable(pruned_files):
        assert collect_sorted_rows(
            audiences.list_users(spark, *date_ranges[0], sets)
        ) == compute_expected_activity(*date_ranges[0])
        actual = collect_sorted_rows(
            audiences.count_users(create_date_ranges_df(spark, date_ranges), sets)
        )
    assert [row[3:] for row in actual] == [
        counts(*date_range) for date_range in date_ranges
    ]


def test_user_turnover_matches_python_set_operations(spark, sets):
    expected = []
    for day in (DAYS[0] + timedelta(n) for n in range(14)):
        for lag_days in (1, 7):
            current, previous = (
                {row[0] for row in compute_expected_activity(d, d)}
                for d in (day, day - timedelta(lag_days))
            )
            segments = (
                current,
                previous,
                current & previous,
                current - previous,
                previous - current,
            )
            expected += (
                [(day, lag_days, *map(len, segments))] if current or previous else []
            )
    with unreadable(list_parquet_files(f"{sets}/user_sets/date=1970-01-01")):
        assert (
            collect_sorted_rows(audiences.explain_changes(spark, DAYS[0], day, sets))
            == expected
        )


def test_add_activity_is_idempotent_and_rejects_string_ids(spark, logs, sets, output):
    stored_files = list_parquet_files(sets)
    activity_df = read_activity(spark, logs)
    audiences.add_activity(activity_df, sets)
    assert list_parquet_files(sets) == stored_files
    with pytest.raises(ValueError, match="whole numbers"):
        audiences.add_activity(
            activity_df.withColumn("user_id", activity_df.service), output
        )
    with pytest.raises(FileNotFoundError):
        audiences.count_users(create_date_ranges_df(spark, []), output)


def test_cli_loads_incrementally_and_merges_late_arriving_rows(spark, tmp_path, output):
    on_time_row = feed_row(
        1, 1, "view", "2024-01-02", loaded_at="2024-01-03 00:00:00.5"
    )
    at_watermark_row = feed_row(2, 1, "view", "2024-01-02", loaded_at=on_time_row[-1])
    late_row = feed_row(1, 1, "view", "2024-01-01", loaded_at="2024-01-20")
    skipped_row = feed_row(3, 1, "view", "2024-01-02")
    for batch_id, rows in enumerate(
        ([on_time_row], [at_watermark_row, late_row, skipped_row])
    ):
        input_path = write_tables(tmp_path / str(batch_id), feed_actions=rows)
        assert main(["user-sets", "--input", input_path, "--output", output]) == 0
    ranges_path = str(tmp_path / "spans")
    results_path = str(tmp_path / "answers")
    create_date_ranges_df(spark, [(DAYS[0], DAYS[1])]).write.parquet(ranges_path)
    assert (
        main(
            [
                "spans",
                "--input",
                output,
                "--spans",
                ranges_path,
                "--output",
                results_path,
            ]
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(results_path))[0][3:] == (2, 0, 2, 1)


def test_first_seen_avoids_shuffle_and_hot_key_does_not_skew_buckets(spark, tmp_path):
    output = str(tmp_path / "the team's folder")
    activity_df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, 1001, xxhash64(id % 2000)) AS user_id",
        "if(id % 7 = 0, 'message', 'feed') AS service",
        "DATE'2024-01-30' - int(pmod(xxhash64(id), 120)) AS date",
    )
    user_calendar.add_activity(
        activity_df.filter("service = 'feed'"), output, buckets=6
    )
    user_calendar.add_activity(activity_df, output)
    stored_files = list_parquet_files(output)
    bucket_sizes = Counter()
    for file in stored_files:
        bucket_sizes[
            file.name.partition(".")[0].rpartition("_")[2]
        ] += pq.read_metadata(file).num_rows
    assert len(bucket_sizes) == 6 and max(bucket_sizes.values()) < 1.3 * min(
        bucket_sizes.values()
    )
    assert (
        bucket_sizes.total() == activity_df.distinct().count()
        and len(stored_files) == 2 * 4 * 6
    )
    user_calendar.add_activity(activity_df, output)
    assert list_parquet_files(output) == stored_files
    with pytest.raises(ValueError, match="has 6 buckets"):
        user_calendar.add_activity(activity_df, output, buckets=7)

    # Drop the table to simulate a new Spark application, which starts with an empty catalog.
    spark.sql(f"DROP TABLE {user_calendar.register_table(spark, output)}")
    with unreadable(list_parquet_files(f"{output}/user_calendar/month=2023-10-01")):
        calendar_df = user_calendar.read_calendar(
            spark, output, Scope.of_run(RUN_DATE, 90)
        )
        first_seen_df = first_seen(calendar_df, RUN_DATE)
        assert collect_sorted_rows(first_seen_df) == collect_sorted_rows(
            first_seen(activity_df, RUN_DATE)
        )
    assert "Exchange" not in get_physical_plan(
        first_seen_df
    ) and "Bucketed: true" in get_physical_plan(first_seen_df)


def test_report_with_calendar_only_requires_logs_in_report_window(
    spark, tmp_path, output
):
    cutoff = datetime(2024, 1, 23)
    history_path = write_tables(
        tmp_path / "old", feed_actions=[row for row in handmade.FEED if row[3] < cutoff]
    )
    assert (
        main(
            ["calendar", "--input", history_path, "--output", output, "--buckets", "2"]
        )
        == 0
    )
    feed_rows = [row for row in handmade.FEED if row[3] >= cutoff]
    recent_path = write_tables(
        tmp_path / "new", feed_actions=feed_rows, message_actions=handmade.MESSAGES
    )
    outbox_df = run_report(spark, APP, RUN_DATE, recent_path, output, calendar=output)
    assert outbox_df.first().body == APP_TEXT
