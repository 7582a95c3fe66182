"""Approximate distinct user counts from stored sketches of bounded size.

The logs are scanned once to build the sketches. Later queries over date ranges or overlaps read
only the sketches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybrief.analysis.audience import ACTIVE_USER_WINDOWS
from daybrief.functions import measures as m
from daybrief.functions.dates import week_start
from daybrief.operators.activity import filter_valid_activity
from daybrief.operators.merging import merge_shard
from daybrief.sources.sinks import read_stored, replace_partition

# Log2 of the sketch sizes. The standard errors are 0.8%, 1.2% and 0.6%, respectively.
DAILY_HLL_SIZE = 14
POST_HLL_SIZE = 13
WEEKLY_THETA_SIZE = 15


def store_daily_sketches(
    activity: DataFrame, output: str, delivery: str = "all"
) -> None:
    """Write a HyperLogLog sketch of user IDs for each log and date.

    Sketches are mergeable, so rows can be added incrementally in a new ``delivery`` partition.
    """
    sketch = F.hll_sketch_agg("user_id", DAILY_HLL_SIZE).alias("sketch")
    sketches = (
        filter_valid_activity(activity)
        .select("service", "date", "user_id", merge_shard())
        .groupBy("service", "date", "shard")
        .agg(sketch)
        .groupBy("service", "date")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
    )
    replace_partition(sketches, f"{output}/daily_users", "delivery", delivery)


def estimate_active_users(spark: SparkSession, output: str) -> DataFrame:
    """Estimate DAU, WAU and MAU for each date with activity from the stored daily sketches."""
    sketches = read_stored(spark, f"{output}/daily_users", "date date, sketch binary")
    estimates = (
        f"hll_sketch_estimate(hll_union_agg(sketch) FILTER (WHERE age < {days})) AS {name}"
        for name, days in ACTIVE_USER_WINDOWS.items()
    )
    return (
        sketches.selectExpr(
            "*", f"explode(sequence(0, {max(ACTIVE_USER_WINDOWS.values()) - 1})) AS age"
        )
        .groupBy(F.expr("date + age AS date"))
        .agg(F.expr("min(age) = 0 AS is_active"), *map(F.expr, estimates))
        .filter("is_active")
        .drop("is_active")
    )


def store_weekly_sketches(
    activity: DataFrame, output: str, delivery: str = "all"
) -> None:
    """Write a theta sketch of each week's users; unlike HyperLogLog, these support intersection."""
    sketches = (
        filter_valid_activity(activity)
        .select("user_id", week_start().alias("week"), merge_shard())
        .groupBy("week", "shard")
        .agg(F.theta_sketch_agg("user_id", WEEKLY_THETA_SIZE).alias("sketch"))
    )
    replace_partition(
        _merge_weekly_sketches(sketches), f"{output}/weekly_users", "delivery", delivery
    )


def estimate_shared_users(spark: SparkSession, output: str) -> DataFrame:
    """Estimate the user overlap for each pair of active weeks from the stored sketches.

    The output size, and therefore the cost, depends only on the number of weeks.
    """
    stored_sketches = read_stored(
        spark, f"{output}/weekly_users", "week date, sketch binary"
    )
    weekly_sketches = _merge_weekly_sketches(stored_sketches)
    week_pairs = (
        stored_sketches.agg(F.expr("sort_array(collect_set(week)) AS weeks"))
        .selectExpr("weeks", "posexplode(weeks) AS (position, first_week)")
        .selectExpr(
            "first_week",
            "explode(slice(weeks, position + 2, size(weeks))) AS later_week",
        )
    )
    overlap = F.theta_sketch_estimate(F.theta_intersection("first", "later"))
    return (
        week_pairs.join(weekly_sketches.toDF("first_week", "first"), "first_week")
        .join(weekly_sketches.toDF("later_week", "later"), "later_week")
        .select("first_week", "later_week", overlap.alias("shared_users"))
    )


def estimate_post_reach(feed: DataFrame) -> DataFrame:
    """Return the exact view count and estimated distinct viewers for each viewed post.

    Low-cardinality sketches are stored as short lists, so the long tail of posts is cheap.
    """
    viewers = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", POST_HLL_SIZE))
    return (
        feed.filter(f"{m.IS_VIEW} AND user_id IS NOT NULL AND post_id IS NOT NULL")
        .groupBy("post_id")
        .agg(F.expr("count(*) AS views"), viewers.alias("reach"))
        .withColumn("reach", F.least("reach", "views"))
    )


def _merge_weekly_sketches(sketches: DataFrame) -> DataFrame:
    union = F.theta_union_agg("sketch", WEEKLY_THETA_SIZE)
    return sketches.groupBy("week").agg(union.alias("sketch"))
