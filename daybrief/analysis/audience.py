"""Audience metrics: active users, growth accounting and activity distribution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybrief.functions import measures as m
from daybrief.functions.dates import week_start
from daybrief.operators.activity import active_days, filter_valid_activity, user_days
from daybrief.operators.comparison import change_over_lag
from daybrief.operators.ranking import percentile_position
from daybrief.operators.totals import (
    ROW_COUNT_COLUMNS,
    aggregate_period_totals,
    preaggregate_by_id,
)

ACTIVE_USER_WINDOWS = {"dau": 1, "wau": 7, "mau": 30}


def rolling_active_users(activity: DataFrame) -> DataFrame:
    """Compute exact DAU, WAU, MAU and stickiness (DAU / MAU) for each date with activity.

    Each user-day covers the dates up to that user's next active day, so a user's intervals never
    overlap. Counting user-days by interval length makes the distinct counts additive, which avoids
    exploding every user into 30 windows.
    """
    max_window_days = max(ACTIVE_USER_WINDOWS.values())
    next_date = F.lead("date").over(Window.partitionBy("user_id").orderBy("date"))
    count_exprs = (
        f"sum(if(age < {days}, count, 0)) AS {name}"
        for name, days in ACTIVE_USER_WINDOWS.items()
    )
    return (
        active_days(activity)
        .withColumn(
            "stands", F.least(F.datediff(next_date, "date"), F.lit(max_window_days))
        )
        .groupBy("date", "stands")
        .count()
        .selectExpr("date", "count", "explode(sequence(0, stands - 1)) AS age")
        .groupBy(F.expr("date + age AS date"))
        .agg(*map(F.expr, count_exprs))
        .filter("dau > 0")
        .withColumn("stickiness", m.ratio("dau", "mau"))
    )


def service_overlap(activity: DataFrame) -> DataFrame:
    """Count daily users of the feed only, the messenger only and both services."""
    return (
        user_days(activity)
        .groupBy("date")
        .agg(
            m.count_where("messages = 0", "feed_only"),
            m.count_where("feed_rows = 0", "message_only"),
            m.count_where("feed_rows > 0 AND messages > 0", "both_services"),
            F.expr("count(*) AS users"),
        )
    )


def period_totals(activity: DataFrame) -> DataFrame:
    """Roll up the report metrics by week, month and year, with distinct user and post counts.

    Rows are pre-aggregated over date ranges that fall within a single week and a single month, so
    only the partial aggregates are exploded to the three grains.
    """
    bucketed = activity.filter("date IS NOT NULL").withColumn(
        "stretch", F.greatest(week_start(), F.trunc("date", "month"))
    )
    periods = F.array(
        *(
            F.struct(
                F.lit(grain).alias("grain"),
                F.trunc("stretch", grain).alias("period_start"),
            )
            for grain in ("week", "month", "year")
        )
    )
    preaggregated = (
        preaggregate_by_id(bucketed, "stretch")
        .select("*", F.inline(periods))
        .groupBy("grain", "period_start", "user_id", "post_id")
        .agg(*m.sum_columns(*ROW_COUNT_COLUMNS))
    )
    period_number = F.expr(
        """CASE grain WHEN 'week' THEN floor(unix_date(period_start) / 7)
                      WHEN 'month' THEN 12 * year(period_start) + month(period_start)
                      ELSE year(period_start) END"""
    )
    grain_window = Window.partitionBy("grain").orderBy(period_number)
    return (
        aggregate_period_totals(preaggregated, "grain", "period_start")
        .drop("has_feed", "has_messages")
        .withColumns(
            {"ctr": m.ctr(), "users_change": change_over_lag("users", grain_window, 1)}
        )
    )


def growth_accounting(activity: DataFrame) -> DataFrame:
    """Count new, retained, resurrected and churned users for each week with activity."""
    user_weeks = (
        filter_valid_activity(activity)
        .select("user_id", week_start().alias("week"))
        .distinct()
    )
    previous_week = F.lag("week").over(Window.partitionBy("user_id").orderBy("week"))
    weekly = (
        user_weeks.withColumn("gap", F.datediff("week", previous_week))
        .groupBy("week")
        .agg(
            F.expr("count(*) AS active_users"),
            m.count_where("gap IS NULL", "new_users"),
            m.count_where("gap = 7", "retained"),
            m.count_where("gap > 7", "resurrected"),
        )
    )
    current_week_exprs = (
        f"sum(if(week = week_start, {name}, 0)) AS {name}"
        for name in weekly.columns[1:]
    )
    return (
        weekly.selectExpr("*", "explode(array(week, week + 7)) AS week_start")
        .groupBy("week_start")
        .agg(
            *map(F.expr, current_week_exprs),
            F.expr("sum(if(week = week_start, -retained, active_users)) AS churned"),
        )
        .filter("active_users > 0")
    )


def activity_distribution(activity: DataFrame) -> DataFrame:
    """Compute exact daily percentiles of events per user and the event share of the top 1%.

    The percentiles come from a histogram of per-user event counts. A day with ``n`` events has
    fewer than ``sqrt(2n)`` distinct counts, so the histogram stays small at any scale.
    """
    histogram = (
        user_days(activity)
        .selectExpr("date", "views + likes + messages AS each")
        .filter("each > 0")
        .groupBy("date", "each")
        .agg(F.expr("count(*) AS people"))
    )
    date_window = Window.partitionBy("date")
    cumulative = histogram.withColumns(
        {
            "through": F.sum("people").over(date_window.orderBy("each")),
            "total": F.sum("people").over(date_window),
        }
    )
    percentile_exprs = (
        f"min(if(through >= {percentile_position(p, 'total')}, each, NULL)) AS p{p}"
        for p in (50, 90, 99)
    )
    remaining_top_users = f"{percentile_position(1, 'total')} - (total - through)"
    return cumulative.groupBy("date").agg(
        F.expr("sum(people) AS users"),
        F.expr("sum(each * people) AS events"),
        *map(F.expr, percentile_exprs),
        F.expr("max(each) AS max_events"),
        m.ratio(
            f"sum(each * least(people, greatest({remaining_top_users}, 0)))",
            "sum(each * people)",
        ).alias("top_share"),
    )
