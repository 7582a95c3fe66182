"""Test that per-task and driver data sizes stay bounded as input grows, using synthetic logs."""

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from daybrief.definitions import definition_sql
from daybrief.operators import portions, skew
from daybrief.registry import get_named_queries
from tests import support
from tests.support import (
    assert_matches_sql,
    feed_row,
    collect_sorted_rows,
    settings,
    write_tables,
)

NUM_ROWS = 12_000
ROWS_PER_TASK = 1000


@pytest.fixture(autouse=True)
def small_limits(monkeypatch):
    monkeypatch.setattr(portions, "ROWS_PER_TASK", ROWS_PER_TASK)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 50)


@contextmanager
def most_rows_at_once(
    spark: SparkSession, folder: Path, measured_as: str = "number of output rows"
) -> Iterator[Counter]:
    """Record a SQL metric's maximum in any single task or broadcast, by plan node type.

    ``measured_as`` names the metric. The yielded Counter is populated after the block exits.
    """
    folder.mkdir()
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    max_by_node = Counter()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield max_by_node
        sc.listenerBus().waitUntilEmpty(60_000)
    finally:
        sc.removeSparkListener(listener)
        listener.stop()

    events = [json.loads(line) for line in (folder / "events").read_text().splitlines()]
    node_types = {}
    nodes = [event["sparkPlanInfo"] for event in events if "sparkPlanInfo" in event]
    while nodes:
        node = nodes.pop()
        nodes.extend(node["children"])
        for metric in node["metrics"]:
            if metric["name"] == measured_as:
                node_types[metric["accumulatorId"]] = node["nodeName"]
    for event in events:
        task_accumulators = event.get("Task Info", {}).get("Accumulables", [])
        updates = event.get("accumUpdates") or [
            (acc["ID"], acc.get("Update")) for acc in task_accumulators
        ]
        for metric, value in updates:
            if node_type := node_types.get(metric):
                max_by_node[node_type] = max(max_by_node[node_type], int(value))


def make_timestamp(index: int) -> datetime:
    return datetime(2024, 1, 29, 20) + timedelta(seconds=3 * index)


def generate_skewed_feed() -> list[tuple]:
    """Generate mostly distinct actions with hot user and post keys, nulls and many duplicates."""
    rows = [
        feed_row(
            1 if n % 20 == 0 else 64 * (n % 3001),
            2 if n % 19 == 0 else 10 + n % 3001 % 701,
            "like" if n % 7 == 0 else "view",
            make_timestamp(n),
        )
        for n in range(NUM_ROWS)
    ]
    edge_case_rows = [
        feed_row(None, 2, "view", make_timestamp(0)),
        feed_row(1, None, "view", make_timestamp(0)),
        feed_row(1, 2, " VIEW", make_timestamp(0)),
        feed_row(1, 2, None, None),
    ]
    return rows + 2 * edge_case_rows + 800 * rows[1:2]


def assert_correct_with_bounded_tasks(
    spark, folder: Path, query_name: str, **tables
) -> None:
    query = get_named_queries()[query_name]
    location = write_tables(folder, feed_actions=generate_skewed_feed(), **tables)
    with most_rows_at_once(spark, folder / "log") as max_rows:
        assert (
            assert_matches_sql(query(spark, location), location, definition_sql(query))
            > 0
        )
    assert 0 < max_rows["HashAggregate"] <= 2 * ROWS_PER_TASK


def test_hot_null_key_is_preaggregated_before_shuffle(spark):
    df = spark.range(3 * NUM_ROWS).selectExpr(
        "if(id % 3 = 0, id, NULL) AS key", "xxhash64(id) AS n"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        aggregated_df = portions.repartition_and_aggregate(
            df, ["key"], F.count("*"), F.max("n")
        )
        assert (
            support.max_partition_share(
                support.measure_shuffle_partition_sizes(aggregated_df)
            )
            < 0.1
        )
    assert collect_sorted_rows(aggregated_df) == collect_sorted_rows(
        df.groupBy("key").agg(F.count("*"), F.max("n"))
    )


def test_trending_posts_task_size_is_bounded(spark, tmp_path):
    assert_correct_with_bounded_tasks(spark, tmp_path, "stream_trending_posts")


@pytest.fixture
def chains_of_friends(tmp_path) -> str:
    """Write messages forming 100 four-user chains, with message counts rising along each chain."""
    rows = [
        support.message_row(user_id, make_timestamp(user_id), user_id + 1)
        for user_id in range(400)
        for _ in range((user_id + 1) % 4)
    ]
    return write_tables(tmp_path, message_actions=rows)


def test_community_report_does_not_broadcast_all_users(
    spark, tmp_path, chains_of_friends
):
    with most_rows_at_once(spark, tmp_path / "log") as max_rows:
        communities = get_named_queries()["messenger_communities"](
            spark, chains_of_friends
        ).collect()
    assert sum(community.members for community in communities) == 400
    assert sum(community.messages_last_week for community in communities) == 600
    assert max_rows["BroadcastExchange"] <= skew.MAX_BROADCAST_ROWS


def test_community_members_do_not_depend_on_broadcast_limit(
    spark, tmp_path, chains_of_friends, monkeypatch
):
    query = get_named_queries()["messenger_community_members"]
    with most_rows_at_once(spark, tmp_path / "log") as max_rows:
        members = collect_sorted_rows(query(spark, chains_of_friends))
    assert 0 < max_rows["BroadcastExchange"] <= skew.MAX_BROADCAST_ROWS
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", NUM_ROWS)
    assert len(members) == 400 and members == collect_sorted_rows(
        query(spark, chains_of_friends)
    )


def test_high_degree_account_does_not_inflate_community_broadcasts(
    spark, tmp_path, monkeypatch
):
    chain_edges = [
        (user_id, user_id + 1)
        for user_id in range(400)
        for _ in range((user_id + 1) % 4)
    ]
    hub_edges = [(user_id, -1) for user_id in range(400)]
    rows = [
        support.message_row(user_id, make_timestamp(user_id), receiver_id)
        for user_id, receiver_id in chain_edges + hub_edges
    ]
    location = write_tables(tmp_path, message_actions=rows)
    query = get_named_queries()["messenger_community_members"]
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", NUM_ROWS)
    with most_rows_at_once(
        spark, tmp_path / "log", measured_as="data size"
    ) as max_bytes:
        members = collect_sorted_rows(query(spark, location))
    # Spark allocates at least 1 MiB for a broadcast hash table keyed by ID.
    assert 0 < max_bytes["BroadcastExchange"] < 2 * 2**20
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    assert len(members) == 401 and members == collect_sorted_rows(
        query(spark, location)
    )


def test_like_attribution_task_size_is_bounded(spark, tmp_path):
    assert_correct_with_bounded_tasks(spark, tmp_path, "like_view_attribution")


def test_feed_cleaning_task_size_is_bounded(spark, tmp_path):
    assert_correct_with_bounded_tasks(spark, tmp_path, "feed_summary_cleaned")


def test_distinct_user_days_task_size_is_bounded(spark, tmp_path):
    messages = [
        support.message_row(32 * n or None, make_timestamp(9 * n)) for n in range(1000)
    ]
    assert_correct_with_bounded_tasks(
        spark, tmp_path, "distinct_user_days", message_actions=messages
    )


def test_export_merge_task_size_is_bounded(spark, tmp_path):
    new_rows = [
        feed_row(n or None, 3, "view", make_timestamp(60 * n)) for n in range(200)
    ]
    records = [
        {
            "user_id": user_id,
            "post_id": post_id,
            "action": action,
            "time": str(event_time),
        }
        for user_id, post_id, action, event_time, *_ in generate_skewed_feed()[::100]
        + 2 * new_rows
    ]
    lines = [(n, "feed.jsonl", json.dumps(record)) for n, record in enumerate(records)]
    assert_correct_with_bounded_tasks(
        spark, tmp_path, "feed_export_merge", feed_export=lines
    )
