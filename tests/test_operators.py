"""Test the skew-safe operators against brute-force results on small datasets with a hot key."""

import math
import random
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from daybrief.functions.clock import HOUR, floor_to, from_micros, to_micros
from daybrief.operators import skew
from daybrief.operators.ranking import exact_percentiles
from daybrief.operators.sessions import merge_spans
from daybrief.operators.skew import (
    SALT_COLUMN,
    Salting,
    broadcast_if_small,
    salted_join,
)
from daybrief.operators.timeline import TIME_BUCKET_SIZE, match_as_of, with_previous_row
from tests.support import sort_rows, get_physical_plan, collect_sorted_rows, settings


def generate_slot_boundary_rows(count: int) -> list[tuple[int, int, int]]:
    """Generate distinct (key, at, kind) rows clustered around time bucket boundaries."""
    rng = random.Random(count)
    return sorted(
        {
            (
                rng.choice([0, 0, 0, 1, 2, rng.randint(3, 40)]),
                rng.randint(-6, 6) * 3 * TIME_BUCKET_SIZE
                + rng.choice([-1, 0, 1, 7, TIME_BUCKET_SIZE - 1, TIME_BUCKET_SIZE]),
                rng.randint(0, 2),
            )
            for _ in range(count)
        }
    )


def test_micros_ignore_time_zone_and_floor_pre_epoch_timestamps(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999999),
    ]
    df = spark.createDataFrame([(ts,) for ts in timestamps], "time timestamp_ntz")
    micros_df = df.withColumn("at", to_micros()).withColumn(
        "hour", floor_to("at", HOUR)
    )
    assert collect_sorted_rows(
        micros_df.select(from_micros("at"), from_micros("hour"))
    ) == sort_rows(
        (ts, ts.replace(minute=0, second=0, microsecond=0)) for ts in timestamps
    )


def test_with_previous_row_across_time_buckets(spark):
    rows = generate_slot_boundary_rows(600)
    df = spark.createDataFrame(rows + rows[::7], "key bigint, at bigint, kind int")
    result_df = with_previous_row(df, ["key"], ["kind"]).select(
        *df.columns, "previous.*"
    )
    expected = [
        (*row, *(previous[1:] if previous and previous[0] == row[0] else (None, None)))
        for previous, row in zip([None, *rows], rows)
    ]
    assert (
        collect_sorted_rows(result_df.toDF("key", "at", "kind", "at0", "kind0"))
        == expected
    )


def test_match_as_of_across_time_buckets(spark):
    rows = generate_slot_boundary_rows(400)
    df = spark.createDataFrame(rows, "key bigint, at bigint, kind int")
    result_df = match_as_of(df, ["key"], marks="kind = 0", asks="kind > 0")
    candidates = [(key, at) for key, at, kind in rows if kind == 0]
    lookup_counts = Counter((key, at) for key, at, kind in rows if kind > 0)
    assert collect_sorted_rows(result_df) == [
        (
            key,
            at,
            count,
            max((t for k, t in candidates if k == key and t <= at), default=None),
        )
        for (key, at), count in lookup_counts.items()
    ]


def test_spans_merge_when_nested_or_at_gap_threshold(spark):
    spans = [
        (1, 0, 100, 1),
        (1, 5, 6, 1),
        (1, 5, 6, 1),
        (1, 110, 110, 1),
        (1, 121, 130, 1),
        (2, 7, 7, 1),
    ]
    df = spark.createDataFrame(
        spans, "user_id bigint, first_at bigint, last_at bigint, n bigint"
    )
    assert collect_sorted_rows(merge_spans(df, gap=10)) == [
        (1, 0, 110, 4),
        (1, 121, 130, 1),
        (2, 7, 7, 1),
    ]


def test_exact_percentiles(spark):
    rng = random.Random(5)
    groups = {
        "one": [42],
        "same": [7] * 300,
        "one bin": [10**12 + n for n in range(333)],
        "wide": [
            rng.choice([-1, 0, 1, 1]) * int(math.exp(rng.uniform(0, 40)))
            for _ in range(999)
        ],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    percentiles = (1, 50, 90, 100)
    df = spark.createDataFrame(
        [*rows, ("only null", None)], "name string, value bigint"
    )
    assert collect_sorted_rows(
        exact_percentiles(df, ["name"], "value", percentiles)
    ) == sorted(
        (
            name,
            *(
                sorted(values)[math.ceil(p * len(values) / 100) - 1]
                for p in percentiles
            ),
        )
        for name, values in groups.items()
    )


@pytest.fixture
def facts(spark):
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 100 = 1 THEN NULL ELSE id END AS key"
    )
    return spark.range(3000).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, facts, how):
    dimension_df = spark.range(0, 2000).selectExpr("id AS key", "-id AS detail")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        salted_rows = collect_sorted_rows(salted_join(facts, dimension_df, "key", how))
    assert salted_rows == collect_sorted_rows(facts.join(dimension_df, "key", how))


def test_salting_splits_only_the_hot_key(facts):
    salting = Salting.measure(facts, "key")
    assert (salting.hot, salting.rows) == ((7,), 2980)
    salt_counts_df = salting.spread(facts.dropna()).groupBy("key", SALT_COLUMN).count()
    assert salt_counts_df.agg(F.max("count")).first()[0] < 2 * 1000 / salting.pieces


def test_broadcast_if_small_respects_row_limit(spark, facts, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 10)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for row_count, expected in ((10, True), (11, False)):
            joined_df = facts.join(broadcast_if_small(spark.range(row_count)), "id")
            assert ("Broadcast" in get_physical_plan(joined_df)) == expected
