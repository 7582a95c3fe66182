"""Sessionization and concurrent user metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybrief.functions import measures as m
from daybrief.functions.clock import DAY, MINUTE, SECOND, floor_to, from_micros
from daybrief.operators.ranking import exact_percentiles
from daybrief.operators.sessions import (
    SESSION_GAP,
    activity_spans,
    spans_to_sessions,
    merge_spans,
)
from daybrief.sources.scratch import materialize

ONLINE_TIMEOUT = 5 * MINUTE


def sessions(activity: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Return one row per session, splitting on inactivity longer than ``gap`` microseconds."""
    count_cols = (
        m.count_where(m.IS_FEED, "feed_rows"),
        m.views(),
        m.likes(),
        m.messages(),
    )
    return spans_to_sessions(
        merge_spans(activity_spans(activity, gap, *count_cols), gap)
    )


def session_summary(activity: DataFrame) -> DataFrame:
    """Compute session counts, user counts and duration percentiles by session start date."""
    user_sessions = materialize(
        merge_spans(activity_spans(activity, SESSION_GAP), SESSION_GAP).select(
            F.to_date(from_micros("first_at")).alias("date"),
            "user_id",
            F.expr("last_at - first_at AS length"),
        ),
        "sessions",
    )
    duration_percentiles = exact_percentiles(
        user_sessions, ["date"], "length", (50, 90)
    ).selectExpr(
        "date", f"p50 / {SECOND} AS p50_seconds", f"p90 / {SECOND} AS p90_seconds"
    )
    return (
        user_sessions.groupBy("date")
        .agg(F.expr("count(*) AS sessions"), m.users())
        .withColumn("sessions_per_user", m.ratio("sessions", "users"))
        .join(duration_percentiles, "date")
    )


def daily_peak_concurrency(activity: DataFrame) -> DataFrame:
    """Return each date's peak concurrent users and the earliest event time at that peak.

    The running sum of concurrency deltas is computed in two stages, within each minute and then
    across the minutes of a day, so that no task has to sort a whole day of events.
    """
    deltas = (
        _concurrency_deltas(activity)
        .groupBy("at")
        .agg(F.expr("sum(change) AS change"), F.expr("bool_or(is_row) AS is_row"))
        .withColumn("minute", floor_to("at", MINUTE))
    )
    minute_window = Window.partitionBy("minute").orderBy("at")
    day_window = Window.partitionBy("day").orderBy("minute")
    per_minute = (
        deltas.withColumn("rise", F.sum("change").over(minute_window))
        .groupBy("minute")
        .agg(
            F.expr("sum(change) AS change"),
            F.expr("max(if(is_row, struct(rise, -at AS earliness), NULL)) AS best"),
        )
        .withColumn("day", floor_to("minute", DAY))
    )
    return (
        per_minute.withColumn("after", F.sum("change").over(day_window))
        .filter("best IS NOT NULL")
        .groupBy("day")
        .agg(
            F.expr(
                "max(struct(after - change + best.rise AS users, best.earliness)) AS peak"
            )
        )
        .withColumn("peak_time", from_micros("-peak.earliness"))
        .selectExpr("date(peak_time) AS date", "peak.users AS peak_users", "peak_time")
    )


def _concurrency_deltas(activity: DataFrame) -> DataFrame:
    """Emit a ``change`` of +1 when a user comes online and -1 when they go offline.

    ``is_row`` marks the ``at`` timestamps that come from a log event. No deltas are emitted between
    spans if the user stays online. Each day is summed independently, though, so an online interval
    that crosses midnight emits another +1 at midnight.
    """
    user_window = Window.partitionBy("user_id").orderBy("first_at")
    online_intervals = (
        activity_spans(activity, ONLINE_TIMEOUT)
        .withColumns(
            {
                "previous_last": F.lag("last_at").over(user_window),
                "next_first": F.lead("first_at").over(user_window),
                "day": floor_to("first_at", DAY),
            }
        )
        .selectExpr(
            "first_at",
            f"day + {DAY} AS midnight",
            f"least(last_at + {ONLINE_TIMEOUT}, next_first) AS leaves_at",
            f"previous_last >= greatest(day, first_at - {ONLINE_TIMEOUT}) AS was_online",
            "next_first = leaves_at AND next_first < midnight AS stays_online",
        )
    )
    return online_intervals.selectExpr(
        """stack(3, if(was_online, NULL, first_at), 1, true,
                    if(leaves_at < midnight, NULL, midnight), 1, false,
                    if(stays_online, NULL, leaves_at), -1, false) AS (at, change, is_row)"""
    ).filter("at IS NOT NULL")
