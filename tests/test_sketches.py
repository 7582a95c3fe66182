"""Test that estimates stay within their error bounds, even beyond the sketches' exact capacity."""

import math
from datetime import datetime

import duckdb
import pytest

from daybrief.analysis.queries import active_users_rolling
from daybrief.operators.activity import filter_by_load_time
from daybrief.sketches import audience, panel, queries
from daybrief.sources.tables import read_activity
from tests.support import query_duckdb, collect_sorted_rows, settings, write_tables

COMBINED_LOGS_SQL = """(SELECT 'feed' AS service, user_id, time, loaded_at FROM feed_actions
                UNION ALL SELECT 'message', user_id, time, loaded_at FROM message_actions)"""


@pytest.fixture(scope="module")
def crowded_tables(tmp_path_factory) -> str:
    """Generate a synthetic feed with far more distinct users than any sketch can count exactly."""
    location = write_tables(tmp_path_factory.mktemp("crowded"))
    duckdb.sql(f"""COPY (SELECT if(n % 10 = 0, floor(sqrt(hash(-n) % 3600)),
                            hash(n) % 150000)::BIGINT AS user_id,
                         floor(exp((hash(n + 0.5) % 8000) / 1000))::BIGINT AS post_id,
                         'view' AS action,
                         TIMESTAMP '2024-01-01' + to_seconds(6 * n) AS time,
                         'web' AS os,
                         time + to_milliseconds((hash(n + 0.25) % 9999999)::BIGINT - 5000)
                             AS loaded_at
                  FROM range(300000) AS numbers (n))
            TO '{location}/feed_actions.parquet' (ROW_GROUP_SIZE 30000)""")
    return location


@pytest.fixture(params=["awkward_tables", "crowded_tables", "empty_tables"])
def location(request, spark):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        yield request.getfixturevalue(request.param)


def test_active_users(spark, location):
    estimated = collect_sorted_rows(queries.approx_active_users(spark, location))
    exact = collect_sorted_rows(active_users_rolling(spark, location))
    assert [row[0] for row in estimated] == [row[0] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[1:] == pytest.approx(exact_row[1:4], rel=0.05, abs=2)


def test_merged_batch_sketches_match_single_pass(spark, awkward_tables, output):
    activity_df = read_activity(spark, awkward_tables, "loaded_at")
    cutoff = datetime(2024, 1, 24)
    for batch_id, bounds in {"old": (None, cutoff), "new": (cutoff, None)}.items():
        audience.store_daily_sketches(
            filter_by_load_time(activity_df, *bounds), output, batch_id
        )
        audience.store_weekly_sketches(
            filter_by_load_time(activity_df, *bounds), output, batch_id
        )
    for estimate, single_pass_query in (
        (audience.estimate_active_users, queries.approx_active_users),
        (audience.estimate_shared_users, queries.approx_returning_users),
    ):
        assert collect_sorted_rows(estimate(spark, output)) == collect_sorted_rows(
            single_pass_query(spark, awkward_tables)
        )


def test_returning_users(spark, location):
    sql = f"""SELECT date_trunc('week', time)::DATE, list(DISTINCT user_id) FROM {COMBINED_LOGS_SQL}
              WHERE user_id IS NOT NULL AND time IS NOT NULL GROUP BY 1"""
    users_by_week = {week: set(users) for week, users in query_duckdb(location, sql)}
    estimated = collect_sorted_rows(queries.approx_returning_users(spark, location))
    assert [row[:2] for row in estimated] == sorted(
        (a, b) for a in users_by_week for b in users_by_week if a < b
    )
    for first_week, later_week, overlap in estimated:
        tolerance = max(
            2, 0.03 * len(users_by_week[first_week] | users_by_week[later_week])
        )
        assert (
            abs(overlap - len(users_by_week[first_week] & users_by_week[later_week]))
            <= tolerance
        )


def test_post_reach(spark, location):
    exact = query_duckdb(
        location,
        """SELECT post_id, count(*), count(DISTINCT user_id) FROM feed_actions
           WHERE action = 'view' AND user_id IS NOT NULL AND post_id IS NOT NULL
           GROUP BY 1 ORDER BY 1""",
    )
    estimated = collect_sorted_rows(queries.approx_post_reach(spark, location))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for (_, views, reach), (_, _, viewers) in zip(estimated, exact):
        assert 1 <= reach <= views and reach == pytest.approx(viewers, rel=0.05, abs=2)


def test_load_delay_quantiles(spark, location):
    exact = query_duckdb(
        location,
        f"""SELECT service, time::DATE,
                   list_sort(list((epoch_us(loaded_at) - epoch_us(time)) / 1e6))
            FROM {COMBINED_LOGS_SQL} WHERE time IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2""",
    )
    estimated = collect_sorted_rows(
        queries.approx_load_delay_quantiles(spark, location)
    )
    assert [row[:3] for row in estimated] == [(*row[:2], len(row[2])) for row in exact]
    for (_, _, count, *estimates), (_, _, delays) in zip(estimated, exact):
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.002) * count), 1)
            max_rank = min(math.ceil((quantile + 0.002) * count) + 1, count)
            assert delays[min_rank - 1] <= estimate <= delays[max_rank - 1]


def test_heavy_hitters(spark, location):
    [(expected_total,)] = query_duckdb(location, "SELECT count(*) FROM feed_actions")
    exact_counts = {
        (kind, key): count
        for kind in ("user", "post")
        for key, count in query_duckdb(
            location, f"SELECT {kind}_id, count(*) FROM feed_actions GROUP BY 1"
        )
        if key is not None
    }
    estimated = collect_sorted_rows(queries.approx_heavy_hitters(spark, location))
    heavy_hitters = {
        key for key, count in exact_counts.items() if count >= 0.002 * expected_total
    }
    assert heavy_hitters <= {row[:2] for row in estimated}
    for kind, key, estimate, total_rows in estimated:
        assert (
            total_rows == expected_total
            and exact_counts[kind, key] >= 0.001 * expected_total
        )
        assert abs(estimate - exact_counts[kind, key]) <= 0.001 * expected_total


def test_panel_samples_ten_percent_of_users_with_all_their_rows(spark, location):
    all_users = query_duckdb(
        location,
        f"""SELECT user_id, count(*) FILTER (service = 'feed'),
                   count(*) FILTER (service = 'message')
            FROM {COMBINED_LOGS_SQL} WHERE user_id IS NOT NULL GROUP BY 1""",
    )
    sampled_users = collect_sorted_rows(queries.sampled_user_panel(spark, location))
    assert set(sampled_users) <= set(all_users)
    assert (
        abs(len(sampled_users) - len(all_users) / 10)
        <= 1.2 * math.sqrt(len(all_users)) + 1
    )


def test_panel_membership_depends_only_on_id_and_seed(spark):
    def get_members(user_count: int, id_type: str, seed: int) -> set[int]:
        ids_df = spark.range(user_count).selectExpr(f"CAST(id AS {id_type}) AS user_id")
        return {
            user
            for (user,) in ids_df.filter(panel.is_in_panel(seed)).collect()
            if user < 500
        }

    assert get_members(500, "bigint", seed=1) == get_members(2000, "int", seed=1)
    assert get_members(500, "bigint", seed=1) != get_members(500, "bigint", seed=2)


def test_panel_logs_preserve_source_schemas(spark, small_tables, output):
    panel_location = panel.store_panel(spark, small_tables, output)
    for name in ("feed_actions.parquet", "message_actions.parquet"):
        panel_df, source_df = (
            spark.read.parquet(f"{root}/{name}")
            for root in (panel_location.root, small_tables)
        )
        assert panel_df.schema == source_df.schema
        assert not panel_df.isEmpty() and panel_df.exceptAll(source_df).isEmpty()
