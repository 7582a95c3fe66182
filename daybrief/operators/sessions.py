"""Sessionization based on activity spans that can be merged in any order.

A span summarizes some of a user's events as user_id, ``first_at`` and ``last_at`` (in microseconds)
and counts. Two spans belong to the same session if they are at most ``gap`` apart.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybrief.functions import measures as m
from daybrief.functions.clock import MINUTE, floor_to, from_micros, to_micros
from daybrief.operators.activity import filter_valid_activity

SESSION_GAP = 30 * MINUTE
_SPAN_COLUMNS = ("user_id", "first_at", "last_at")


def activity_spans(activity: DataFrame, gap: int, *counts: Column) -> DataFrame:
    """Build one span per user and time bucket of width ``gap``, with the ``counts`` aggregates.

    Events in one bucket are never more than ``gap`` apart, so they are aggregated before the
    shuffle. Each user's row count is then bounded by the time range, regardless of event volume.
    """
    events = filter_valid_activity(activity).withColumn("at", to_micros())
    return (
        events.groupBy("user_id", floor_to("at", gap).alias("slot"))
        .agg(F.expr("min(at) AS first_at"), F.expr("max(at) AS last_at"), *counts)
        .drop("slot")
    )


def merge_spans(spans: DataFrame, gap: int) -> DataFrame:
    """Merge each user's spans that overlap or are at most ``gap`` apart, summing their counts."""
    window = Window.partitionBy("user_id").orderBy("first_at", "last_at")
    max_previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("pause", F.col("first_at") - max_previous_end)
        .withColumn("session", F.expr(f"count_if(pause > {gap})").over(window))
        .groupBy("user_id", "session")
        .agg(
            F.expr("min(first_at) AS first_at"),
            F.expr("max(last_at) AS last_at"),
            *m.sum_columns(*_count_columns(spans)),
        )
        .drop("session")
    )


def spans_to_sessions(spans: DataFrame) -> DataFrame:
    """Convert merged spans to sessions with wall-clock session_start and session_end times."""
    return spans.select(
        "user_id",
        from_micros("first_at").alias("session_start"),
        from_micros("last_at").alias("session_end"),
        *_count_columns(spans),
    )


def sessions_to_spans(sessions: DataFrame) -> DataFrame:
    """Invert ``spans_to_sessions`` so that stored sessions can be merged with new activity."""
    bounds = {
        "first_at": to_micros("session_start"),
        "last_at": to_micros("session_end"),
    }
    return sessions.withColumns(bounds).drop("session_start", "session_end")


def _count_columns(spans: DataFrame) -> list[str]:
    return [name for name in spans.columns if name not in _SPAN_COLUMNS]
