"""Exact user, post and event counts for both services in a single scan.

Four distinct counts in one aggregation would expand every row five times before the shuffle.
Instead, grouping sets pre-aggregate each row twice, by user and by post, and the totals are
computed from those partial aggregates.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybrief.functions import measures as m

ROW_COUNT_COLUMNS = ("feed_rows", "message_rows", "view_rows", "like_rows")


def preaggregate_by_id(
    activity_df: DataFrame, period_col: str, **row_counts: str
) -> DataFrame:
    """Count rows per period and user, and per period and post, leaving the other ID null.

    ``row_counts`` maps additional count columns to the SQL conditions they count.
    """
    grouping_sets = [[period_col, "user_id"], [period_col, "post_id"]]
    weight = m.row_weight_sql(activity_df)
    return activity_df.groupingSets(
        grouping_sets, period_col, "user_id", "post_id"
    ).agg(
        m.count_where(m.IS_FEED, "feed_rows", weight),
        m.count_where(m.IS_MESSAGE, "message_rows", weight),
        m.count_where(m.IS_VIEW, "view_rows", weight),
        m.count_where(m.IS_LIKE, "like_rows", weight),
        *(m.count_where(condition, name) for name, condition in row_counts.items()),
    )


def aggregate_period_totals(
    counts_df: DataFrame, *period_cols: str, row_counts: Iterable[str] = ()
) -> DataFrame:
    """Compute distinct counts, event counts, ``row_counts`` and log presence flags per period."""
    return counts_df.groupBy(*period_cols).agg(
        F.expr("count(user_id) AS users"),
        F.expr("count(if(feed_rows > 0, user_id, NULL)) AS users_feed"),
        F.expr("count(if(message_rows > 0, user_id, NULL)) AS users_message"),
        F.expr("count(post_id) AS posts"),
        F.expr("sum(if(user_id IS NULL, 0, view_rows)) AS views"),
        F.expr("sum(if(user_id IS NULL, 0, like_rows)) AS likes"),
        F.expr("sum(if(user_id IS NULL, 0, message_rows)) AS messages"),
        F.expr("max(feed_rows) > 0 AS has_feed"),
        F.expr("max(message_rows) > 0 AS has_messages"),
        *(F.expr(f"sum({name}) DIV 2 AS {name}") for name in row_counts),
    )
