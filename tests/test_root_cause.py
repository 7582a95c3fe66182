"""Test that root cause analysis identifies the segments with injected anomalies."""

from datetime import datetime
from itertools import combinations, product

import pytest

from daybrief.analysis.queries import metric_change_root_cause
from daybrief.analysis.root_cause import DIMENSIONS
from tests.support import feed_row, query_duckdb, message_row, write_tables

OLD_TIMESTAMP = datetime(2023, 1, 1)
TOPICS = {1: "news", 2: "sport", 3: "pets"}


def segment(row) -> dict:
    return {name: row[name] for name in DIMENSIONS if row[name] != "all"}


def test_injected_anomalies_rank_first(spark, tmp_path):
    platforms = ["ios", "web", "android"]
    countries = ["Peru", "Fiji", "Chad"]
    user_attrs = list(product(platforms, countries, ["ads", "invite"])) * 4
    feed, messages = [], []
    for day, (user, (os, country, source)) in product(
        (23, 29, 30), enumerate(user_attrs)
    ):
        event_time = datetime(2024, 1, day, 12)
        is_report_day = day == 30
        for post, topic in TOPICS.items():
            views = 2 if is_report_day and (os, country) == ("ios", "Peru") else 6
            likes = 5 if is_report_day and (source, topic) == ("ads", "sport") else 2
            feed += [feed_row(user, post, "view", event_time, os)] * views
            feed += [feed_row(user, post, "like", event_time, os)] * likes
        messages += [message_row(user, event_time, os=os)] * (
            3 if is_report_day and country == "Chad" else 1
        )
    location = write_tables(
        tmp_path,
        feed_actions=[*feed, feed_row(None, None, None, None)],
        message_actions=messages,
        user_profiles=[
            (user, user, OLD_TIMESTAMP, *attrs[1:])
            for user, attrs in enumerate(user_attrs)
        ],
        feed_posts=[(post, OLD_TIMESTAMP, topic, "") for post, topic in TOPICS.items()],
    )
    top_causes = metric_change_root_cause(spark, location).filter("place = 1").collect()
    for comparison in ("day", "week"):
        cause_by_metric = {
            row.metric: row for row in top_causes if row.comparison == comparison
        }
        assert {metric: segment(row) for metric, row in cause_by_metric.items()} == {
            "views": {"os": "ios", "country": "Peru"},
            "likes": {"source": "ads", "topic": "sport"},
            "ctr": {"source": "ads", "topic": "sport"},
            "messages": {"country": "Chad"},
        }
        views = cause_by_metric["views"]
        assert (views.base, views.value, views.rest_change) == (144, 48, 0)
        assert views.explained == pytest.approx(1)


def test_segments_are_disjoint_and_counted_exactly(spark, medium_tables):
    causes = metric_change_root_cause(spark, medium_tables).collect()
    for a, b in combinations(causes, 2):
        if (a.metric, a.comparison) == (b.metric, b.comparison):
            assert any(
                segment(b).get(name, value) != value
                for name, value in segment(a).items()
            )

    user_metric_rows = [row for row in causes if row.metric == "users"]
    assert user_metric_rows
    for row in user_metric_rows:
        conditions = [
            f"coalesce({name}, 'unknown') = $${value}$$"
            for name, value in segment(row).items()
        ]
        sql = f"""
            SELECT count(DISTINCT user_id)
            FROM (FROM feed_actions LEFT JOIN feed_posts USING (post_id)
                  UNION ALL BY NAME SELECT *, '(messenger)' AS topic FROM message_actions)
            LEFT JOIN (SELECT DISTINCT ON (user_id) * FROM user_profiles
                       WHERE valid_from < '2024-01-31'
                       ORDER BY valid_from DESC, version_id DESC) USING (user_id)
            WHERE time::DATE = '2024-01-30' AND {" AND ".join(conditions)}"""
        assert query_duckdb(medium_tables, sql) == [(row.value,)]


def test_only_real_incident_is_flagged_as_significant(spark, large_tables):
    significant_causes = (
        metric_change_root_cause(spark, large_tables).filter("stands_out").collect()
    )
    assert {row.metric for row in significant_causes} >= {"users", "views"}
    assert {(row.place, row.country) for row in significant_causes} == {(1, "Ostrekia")}


def test_handles_edge_case_and_empty_logs(spark, awkward_tables, empty_tables):
    causes = metric_change_root_cause(spark, awkward_tables).collect()
    assert causes and all(row.score > 0 and row.explained > 0 for row in causes)
    assert metric_change_root_cause(spark, empty_tables).collect() == []
