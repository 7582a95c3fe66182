"""Test the daily feed and app reports against hand-calculated values."""

import random
from datetime import date, datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from daybrief.analysis import queries as analyses
from daybrief.functions.formats import format_change, format_count, format_ratio
from daybrief.operators.activity import combine_logs
from daybrief.plans import queries, series, steps
from daybrief.plans.catalog import APP
from daybrief.plans.presentation import render_report_text
from daybrief.plans.scorecard import build_app_scorecards, scorecard
from daybrief.sources.tables import read_activity
from tests.handmade import APP_TEXT, FEED, FEED_TEXT, MESSAGES, RUN_DATE
from tests.support import (
    to_arrow_table,
    feed_row,
    message_row,
    collect_sorted_rows,
    write_tables,
)

PREVIOUS_DAY = date(2024, 1, 29)


def run_app_scorecard(spark, directory, feed=FEED, messages=MESSAGES) -> dict:
    location = write_tables(directory, feed_actions=feed, message_actions=messages)
    return {row.metric: row for row in queries.app_scorecard(spark, location).collect()}


def create_log_dataframes(spark, feed, messages):
    return (
        spark.createDataFrame(to_arrow_table("feed_actions", feed)),
        spark.createDataFrame(to_arrow_table("message_actions", messages)),
    )


def test_app_daily_metrics(spark, handmade_tables):
    daily_df = series.build_app_daily(read_activity(spark, handmade_tables), RUN_DATE)
    assert collect_sorted_rows(daily_df) == [
        (date(2024, 1, 23), 2, 2, 1, 50.0, 3, 1, 0.5, 2, 2, 1.0, 2, 3, 5),
        (date(2024, 1, 25), 1, 0, 1, None, 1, 1, 1.0, 1, 1, 1.0, None, 1, 2),
        (date(2024, 1, 29), 2, 3, 1, 100 / 3, 4, 2, 0.5, 1, 2, 2.0, 1, 3, 6),
        (date(2024, 1, 30), 4, 4, 1, 25.0, 5, 5, 0.25, 2, 3, 1.5, 2, 5, 8),
    ]


def test_report_texts(spark, handmade_tables):
    assert queries.feed_report_text(spark, handmade_tables).first().text == FEED_TEXT
    assert queries.app_report_text(spark, handmade_tables).first().text == APP_TEXT


def test_day_without_new_users_is_excluded_only_from_app_charts(spark, handmade_tables):
    feed_points = queries.feed_chart_series(spark, handmade_tables).collect()
    assert len(feed_points) == 16
    assert [(p.metric, p.date.day) for p in feed_points if p.value is None] == [
        ("ctr", 25)
    ]
    app_points = queries.app_chart_series(spark, handmade_tables).collect()
    assert len(app_points) == 30
    assert {point.date.day for point in app_points} == {23, 29, 30}


def test_missing_baseline_day_does_not_fall_back_to_adjacent_day(spark, tmp_path):
    feed = [row for row in FEED if row[3].date() != PREVIOUS_DAY]
    messages = [row for row in MESSAGES if row[1].date() != PREVIOUS_DAY]
    metrics = run_app_scorecard(spark, tmp_path, feed, messages)
    assert [row.change_day for row in metrics.values()] == [None] * 12
    assert (metrics["views"].change_week, metrics["new_users"].change_week) == (
        1.0,
        0.5,
    )


def test_gap_in_one_series_does_not_affect_others(spark, tmp_path):
    metrics = run_app_scorecard(
        spark, tmp_path, messages=[r for r in MESSAGES if r[1].date() != PREVIOUS_DAY]
    )
    null_change_metrics = {
        name for name, row in metrics.items() if row.change_day is None
    }
    assert null_change_metrics == {
        "events_app",
        "new_users",
        "users_message",
        "messages",
        "mpu",
    }
    assert metrics["users"].change_day == 1.5


def test_zero_baseline_yields_null_change(spark, tmp_path):
    feed = [row for row in FEED if (row[2], row[3].date()) != ("like", PREVIOUS_DAY)]
    metrics = run_app_scorecard(spark, tmp_path, feed)
    null_change_metrics = {
        name for name, row in metrics.items() if row.change_day is None
    }
    assert null_change_metrics == {"events_app", "likes", "ctr", "lpu"}


def test_report_renders_every_line_for_empty_logs(spark, empty_tables):
    lines = queries.app_report_text(spark, empty_tables).first().text.split("\n")
    assert len(lines) == len(APP_TEXT.split("\n"))
    assert lines[3:5] == ["Events: n/a", "DAU: n/a (n/a) by day ago, (n/a) by week ago"]


def test_string_ids_and_tz_aware_timestamps_produce_same_report(spark, handmade_tables):
    conversions = {
        "user_id": F.concat(F.lit("u"), "user_id"),
        "time": F.col("time").cast("timestamp"),
    }
    feed_df, messages_df = (
        spark.read.parquet(f"{handmade_tables}/{name}.parquet").withColumns(conversions)
        for name in ("feed_actions", "message_actions")
    )
    scorecard_df = scorecard(
        series.build_app_daily(combine_logs(feed_df, messages_df), RUN_DATE),
        APP,
        RUN_DATE,
    )
    assert render_report_text(scorecard_df, APP).first().text == APP_TEXT


def test_window_and_lookback_are_configurable(spark, handmade_tables):
    activity_df = read_activity(spark, handmade_tables)
    new_users_df = series.new_users(
        activity_df, RUN_DATE, window_days=9, lookback_days=91
    )
    assert {day.day: count for day, count in collect_sorted_rows(new_users_df)} == {
        22: 1,
        23: 1,
        29: 1,
        30: 2,
    }


@pytest.mark.parametrize(
    "query",
    [
        queries.feed_summary_daily,
        queries.feed_engagement_daily,
        queries.message_engagement_daily,
        queries.app_active_users_daily,
        steps.sort_by_date,
    ],
)
def test_series_are_sorted_by_date_ascending(spark, small_tables, query):
    dates = [row.date for row in query(spark, small_tables).collect()]
    assert len(dates) >= 8 and dates == sorted(dates)


@pytest.mark.parametrize("run_date", [date(2024, 1, 24), date(2024, 1, 30)])
def test_date_range_scorecards_match_individual_runs(spark, awkward_tables, run_date):
    activity_df = read_activity(spark, awkward_tables)
    date_range_df = build_app_scorecards(
        activity_df, date(2024, 1, 24), date(2024, 2, 3)
    )
    single_run_df = queries.app_scorecard(spark, awkward_tables, run_date)
    assert collect_sorted_rows(
        date_range_df.filter(F.date_add("date", 1) == run_date)
    ) == collect_sorted_rows(single_run_df)


def test_number_formatting_matches_python(spark):
    rng = random.Random(0)
    values = [
        0.0,
        -0.00001,
        1 / 32,
        3.125,
        0.005,
        0.015,
        0.00005,
        12345.678,
        1e9 + 0.125,
    ]
    values += [n / 8000 for n in range(-4000, 4000)]
    values += [rng.randint(-999, 9999) / rng.randint(1, 999) for _ in range(5000)]
    df = spark.createDataFrame([(value,) for value in [*values, None]], "x double")
    formatted_rows = df.select(
        format_ratio("x"), format_change("x"), format_count("x")
    ).collect()
    expected = [(f"{x:.2f}%", f"{x:+.2%}", str(int(x))) for x in values] + [
        ("n/a",) * 3
    ]
    assert [tuple(row) for row in formatted_rows] == expected


_USERS = st.none() | st.integers(1, 6)
_TIMES = st.builds(
    lambda days, micros: datetime(2024, 1, 31)
    - timedelta(days=days, microseconds=micros),
    st.sampled_from([0, 1, 2, 8, 90]),
    st.integers(-1, 1),
)
_ACTIONS = st.sampled_from(["view", "like", "VIEW", None])


@hypothesis_settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    feed=st.lists(
        st.builds(feed_row, _USERS, _USERS, _ACTIONS, _TIMES), min_size=12, max_size=40
    ),
    messages=st.lists(st.builds(message_row, _USERS, _TIMES), min_size=4, max_size=20),
)
def test_user_counts_are_consistent_for_any_logs(spark, feed, messages):
    activity_df = combine_logs(
        *create_log_dataframes(spark, feed, messages)
    ).repartition(3)
    for daily_row in series.build_app_daily(activity_df, RUN_DATE).fillna(0).collect():
        active_users = {row[0] for row in feed if row[3].date() == daily_row.date}
        active_users |= {row[0] for row in messages if row[1].date() == daily_row.date}
        assert date(2024, 1, 23) <= daily_row.date < RUN_DATE
        assert daily_row.new_users <= daily_row.users == len(active_users - {None})
        assert max(daily_row.users_feed, daily_row.users_message) <= daily_row.users
        assert daily_row.users <= daily_row.users_feed + daily_row.users_message


def test_cleaned_summary_normalizes_actions_and_matches_audit_duplicate_count(
    spark, tmp_path
):
    # Synthetic malformed actions: whitespace, casing, a Cyrillic e and full-width letters.
    raw_actions = [
        "view",
        "\tview\n",
        "VIEW\u00a0",
        "vi\u0435w",
        "ｌｉｋｅ",
        "Like ",
        "viewed",
        "",
        None,
    ]
    feed = [
        feed_row(user, 1, action, "2024-01-30")
        for user, action in enumerate(raw_actions)
    ]
    other_os_row = feed_row(0, 1, "view", "2024-01-30", "ios")
    duplicate_row = feed_row(0, 1, "view", "2024-01-30", loaded_at="2024-01-30 09:00")
    location = write_tables(tmp_path, feed_actions=[*feed, other_os_row, duplicate_row])
    (summary,) = analyses.feed_summary_cleaned(spark, location).collect()
    assert (summary.views, summary.likes, summary.clean_views, summary.clean_likes) == (
        3,
        0,
        5,
        2,
    )
    assert analyses.log_quality_daily(spark, location).first().repeats == 1
