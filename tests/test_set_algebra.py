"""Test audiences, visit frequencies and cohorts from daily user bitmaps against Python sets."""

import random
from collections import Counter
from datetime import date, timedelta

import pytest

from daybrief.cli import main
from daybrief.jobs import audiences
from daybrief.operators import set_algebra
from daybrief.operators.set_algebra import ActiveUsers
from daybrief.plans.series import new_users
from daybrief.sources.tables import read_activity
from tests.support import (
    list_parquet_files,
    feed_row,
    message_row,
    get_physical_plan,
    collect_sorted_rows,
    unreadable,
    write_tables,
)

IDS = [-(2**63), -(2**63) + 63, *range(-66, 66), 2**32, 2**63 - 64, 2**63 - 1]
DAYS = [date(2024, 1, 1) + timedelta(n) for n in range(12)]
INACTIVE_DAY = DAYS[6]
EARLY = (DAYS[0], DAYS[3])
LATE = (DAYS[8], DAYS[11])
WHOLE = (DAYS[0], DAYS[11])
_rng = random.Random(9)
VISITS = [
    (service, user, day)
    for user in IDS
    for visit_probability in [_rng.random() ** 3]
    for service in ("feed", "message")
    for day in DAYS
    if day != INACTIVE_DAY and _rng.random() < visit_probability
]


@pytest.fixture(scope="module")
def logs(tmp_path_factory) -> str:
    feed_rows = [
        feed_row(user, 1, None, str(day))
        for service, user, day in VISITS
        if service == "feed"
    ]
    message_rows = [
        message_row(user, str(day))
        for service, user, day in VISITS
        if service == "message"
    ]
    rows_with_nulls = [
        feed_row(None, 1, "view", str(DAYS[0])),
        feed_row(500, 1, "view", None),
    ]
    output_dir = tmp_path_factory.mktemp("visits")
    return write_tables(
        output_dir,
        feed_actions=feed_rows * 2 + rows_with_nulls,
        message_actions=message_rows,
    )


@pytest.fixture(scope="module")
def sets(spark, logs, tmp_path_factory) -> str:
    """Write the daily bitmaps in two batches so that a user-day can appear in two files."""
    output = str(tmp_path_factory.mktemp("sets"))
    activity_df = read_activity(spark, logs)
    for batch_filter in ("service = 'feed'", "true"):
        audiences.add_activity(activity_df.filter(batch_filter), output)
    return output


def get_active_user_days(
    first: date, last: date, service: str | None = None
) -> set[tuple[int, date]]:
    user_days = {
        (user, day)
        for visit_service, user, day in VISITS
        if service in (None, visit_service)
    }
    return {(user, day) for user, day in user_days if first <= day <= last}


def plain(
    first: date, last: date, service: str | None = None, min_days: int = 1
) -> set[int]:
    active_day_counts = Counter(
        user for user, _ in get_active_user_days(first, last, service)
    )
    return {user for user, days in active_day_counts.items() if days >= min_days}


def build_set_expressions(active) -> dict:
    return {
        "word": active(*EARLY) & active(*LATE),
        "lapsed `readers`.": active(*EARLY, "feed", 2) - active(*LATE, "message"),
        "either": active(*EARLY, min_days=4) | (active(*LATE, "feed") - active(*EARLY)),
        "nobody": active(*LATE) - active(*LATE),
    }


def test_set_expressions_match_python_sets_and_prune_partitions(spark, sets):
    expected = build_set_expressions(plain)
    pruned_files = [
        file
        for day in DAYS[4:8]
        for file in list_parquet_files(f"{sets}/user_sets/date={day}")
    ]
    with unreadable(pruned_files):
        members_df = audiences.list_members(
            spark, build_set_expressions(ActiveUsers), sets
        )
        assert [
            get_physical_plan(members_df).count(node)
            for node in ("FileScan", "Exchange")
        ] == [1, 1]
        assert collect_sorted_rows(members_df) == sorted(
            (name, user) for name, users in expected.items() for user in users
        )
        assert collect_sorted_rows(
            audiences.count_overlaps(spark, build_set_expressions(ActiveUsers), sets)
        ) == sorted(
            (name, other_name, len(users), len(users & other_users))
            for name, users in expected.items()
            for other_name, other_users in expected.items()
        )


@pytest.mark.parametrize("days", [63, 64, 16_383, 16_384])
def test_packed_counters_do_not_overflow_into_adjacent_counters(spark, days):
    """Odd user IDs are active daily and even IDs miss the first day; every row is duplicated."""
    bitmap_expr = f"if(id = 0, ~{0x5555555555555555}L, -1L)"
    bitmaps_df = spark.range(days).selectExpr(
        "0L AS word",
        f"{bitmap_expr} AS feed",
        "0L AS message",
        "DATE'1970-01-01' + int(id) AS date",
    )
    duplicated_df = bitmaps_df.union(bitmaps_df)
    date_range = (date(1970, 1, 1), date(1970, 1, 1) + timedelta(days - 1))
    expressions = {
        "always": ActiveUsers(*date_range, min_days=days),
        "twice": ActiveUsers(*date_range, min_days=2),
    }
    assert collect_sorted_rows(set_algebra.members(duplicated_df, expressions)) == [
        *(("always", user) for user in range(1, 64, 2)),
        *(("twice", user) for user in range(64)),
    ]
    assert collect_sorted_rows(
        set_algebra.compute_activity_frequency(duplicated_df, *date_range)
    ) == [(days - 1, 32, 64), (days, 32, 32)]


def test_frequencies_match_reference_counts(spark, sets):
    histogram = Counter(
        Counter(user for user, _ in get_active_user_days(*WHOLE)).values()
    )
    assert collect_sorted_rows(
        audiences.count_frequency(spark, *WHOLE, sets)
    ) == sorted(
        (days, count, len(plain(*WHOLE, min_days=days)))
        for days, count in histogram.items()
    )
    assert (
        collect_sorted_rows(
            audiences.count_frequency(spark, INACTIVE_DAY, INACTIVE_DAY, sets)
        )
        == []
    )


def test_cohorts_match_reference_counts_and_day_zero_matches_new_users(
    spark, logs, sets
):
    date_range = (DAYS[1], DAYS[10])
    run_date = DAYS[11]
    visits = get_active_user_days(*date_range)
    first_seen = dict(sorted(visits, reverse=True))
    cohort_sizes = Counter(first_seen.values())
    retention_counts = Counter(
        (first_seen[user], (day - first_seen[user]).days) for user, day in visits
    )
    actual = collect_sorted_rows(
        audiences.count_cohort_retention(spark, *date_range, sets)
    )
    assert actual == sorted(
        (*key, count, cohort_sizes[key[0]]) for key, count in retention_counts.items()
    )
    new_users_df = new_users(
        read_activity(spark, logs), run_date, window_days=10, lookback_days=10
    )
    assert [
        (day, count) for day, age, count, _ in actual if age == 0
    ] == collect_sorted_rows(new_users_df)


def test_rejects_invalid_audiences(spark, sets):
    for invalid_args in (
        (*EARLY, "mail"),
        (*EARLY, None, 0),
        (*EARLY, None, 5),
        EARLY[::-1],
    ):
        with pytest.raises(ValueError, match="must be"):
            ActiveUsers(*invalid_args)
    with pytest.raises(ValueError, match="at least one"):
        audiences.list_members(spark, {}, sets)


@pytest.mark.parametrize(
    ("command", "condition"),
    [
        ("lifecycle --run-date 2024-01-02 --counts", "audience = 'new'"),
        ("frequency --first 2024-01-01 --last 2024-01-01", "active_days = 1"),
        ("cohorts --first 2024-01-01 --last 2024-01-01", "age = 0"),
    ],
)
def test_commands_report_same_first_day_user_count(
    spark, sets, output, command, condition
):
    assert main([*command.split(), "--input", sets, "--output", output]) == 0
    assert spark.read.parquet(output).filter(condition).first().users == len(
        plain(DAYS[0], DAYS[0])
    )
