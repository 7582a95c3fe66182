"""Report metrics segmented by country, OS and acquisition source."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from daybrief.functions import measures as m
from daybrief.operators.activity import filter_valid_activity
from daybrief.operators.comparison import compare_metrics
from daybrief.operators.profiles import (
    UNKNOWN,
    count_by_attribute_as_of,
    get_latest_version,
    with_attributes,
)
from daybrief.plans.catalog import FEED

ALL = "all"
DIMENSIONS = ("os", "country", "source")
EVENT_COUNTS = ("views", "likes", "messages")


def country_scorecards(feed: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build the feed scorecard per date and country, using the user's country at event time."""
    daily = (
        count_by_attribute_as_of(feed, profiles, "country", m.views(), m.likes())
        .groupBy("date", "country")
        .agg(m.users(), *m.sum_columns("views", "likes"))
        .withColumn("ctr", m.feed_ctr())
    )
    return compare_metrics(daily, FEED.metric_names, by=["country"])


def daily_cube(activity: DataFrame, profiles: DataFrame) -> DataFrame:
    """Cube daily user and event counts by os and the user's latest country and source.

    ``level`` is a bitmask of the rolled-up dimensions: 4 for os, 2 for country, 1 for source.

    A user has one country and one source, so distinct user counts are additive across those. A user
    may have several os values, so only their first row per day counts when os is rolled up. This
    lets the cube run on pre-aggregated rows instead of expanding each user row eight times.
    """
    user_os_counts = (
        filter_valid_activity(activity)
        .fillna(UNKNOWN, "os")
        .groupBy("user_id", "date", "os")
        .agg(m.views(), m.likes(), m.messages())
    )
    user_window = Window.partitionBy("user_id").orderBy("date", "os")
    pre_aggregated = (
        with_attributes(
            user_os_counts, get_latest_version(profiles, "country", "source")
        )
        .withColumn("previous", F.lag("date").over(user_window))
        .groupBy("date", *DIMENSIONS)
        .agg(
            F.expr("count(*) AS on_system"),
            m.count_where("previous IS DISTINCT FROM date", "first_of_day"),
            *m.sum_columns(*EVENT_COUNTS),
        )
    )
    return (
        partial_cube(pre_aggregated, ["date"], DIMENSIONS)
        .agg(
            F.expr("int(grouping_id()) AS level"),
            F.expr("if(grouping(os) = 1, sum(first_of_day), sum(on_system)) AS users"),
            *m.sum_columns(*EVENT_COUNTS),
        )
        .fillna(ALL, list(DIMENSIONS))
        .select("date", "level", *DIMENSIONS, "users", *EVENT_COUNTS)
    )


def partial_cube(
    df: DataFrame, keys: Sequence[str], dimensions: Sequence[str]
) -> GroupedData:
    """Group by ``keys`` combined with every subset of ``dimensions``."""
    grouping_sets = [
        [*keys, *subset]
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    return df.groupingSets(grouping_sets, *keys, *dimensions)
