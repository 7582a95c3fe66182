"""User-level tables that late data can update: first appearances and sessions.

Both are built from partial aggregates that can be merged in any order. Each micro-batch therefore
writes only its own partial results, without using a state store or reading the table.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybrief.functions import measures as m
from daybrief.functions.clock import from_micros, to_micros
from daybrief.functions.dates import (
    LOOKBACK_DAYS,
    WINDOW_DAYS,
    in_days_before,
    week_start,
)
from daybrief.operators.activity import filter_valid_activity, filter_last_days
from daybrief.operators.sessions import (
    SESSION_GAP,
    activity_spans,
    spans_to_sessions,
    sessions_to_spans,
    merge_spans,
)
from daybrief.streaming.runtime import (
    LiveTable,
    MergeSpec,
    MergeOnReadTable,
    start_merge_stream,
)
from daybrief.streaming.source import filter_on_time_rows


def start_first_appearances_stream(
    activity: DataFrame, run_date: date, folder: str, every: str | None = None
) -> LiveTable:
    """Start a stream of each user's first event time and service in the ``run_date`` lookback.

    The table is partitioned by week of first appearance, so unchanged weeks are not rewritten.
    """
    # Pack time and service into one integer so a plain min() works. The feed sorts first on ties.
    sort_key = to_micros() * 2 + F.expr(f"int({m.IS_MESSAGE})")
    events = filter_valid_activity(filter_last_days(activity, run_date, LOOKBACK_DAYS))

    def get_first_appearances(batch: DataFrame) -> DataFrame:
        return (
            batch.groupBy("user_id")
            .agg(F.expr("min(rank) AS first"))
            .select(
                "user_id",
                from_micros("shiftright(first, 1)").alias("first_time"),
                F.expr("if(first % 2 = 0, 'feed', 'message') AS first_service"),
            )
            .withColumn(
                "is_new", in_days_before(run_date, WINDOW_DAYS, "date(first_time)")
            )
            .withColumn("week", week_start(F.to_date("first_time")))
        )

    ranked = events.select("user_id", sort_key.alias("rank"))
    return start_merge_stream(
        ranked, "append", get_first_appearances, _APPEARANCES_MERGE, folder, every
    )


def start_sessions_stream(
    activity: DataFrame, folder: str, every: str | None = None
) -> LiveTable:
    """Start a stream that sessionizes on-time rows. The output includes open sessions.

    Spark's session windows would not emit a session until the watermark passes it, weeks later,
    and would shuffle all of a user's rows to one task. Instead, the stored sessions act as state.
    They are partitioned by end date, because a row can only merge into a session that ends no
    earlier than 30 minutes before it.
    """
    counts = m.count_where(m.IS_FEED, "feed_rows"), m.messages()

    def sessionize_batch(batch: DataFrame) -> DataFrame:
        return _to_stored_sessions(activity_spans(batch, SESSION_GAP, *counts))

    events = filter_on_time_rows(activity).select("service", "user_id", "time")
    return start_merge_stream(
        events, "append", sessionize_batch, _SESSIONS_MERGE, folder, every
    )


def read_first_appearances(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current output of the first-appearances job that writes to ``folder``."""
    return MergeOnReadTable(spark, folder, _APPEARANCES_MERGE).read()


def read_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current output of the sessions job that writes to ``folder``."""
    return MergeOnReadTable(spark, folder, _SESSIONS_MERGE).read()


def _find_new_or_earlier_entries(stored: DataFrame, entries: DataFrame) -> DataFrame:
    """Return entries for unseen users or that precede the stored one, with its week as ``was``."""
    existing = stored.selectExpr(
        "user_id", "struct(first_time, first_service) AS old", "week AS was"
    )
    is_new_or_earlier = "old IS NULL OR struct(first_time, first_service) < old"
    return (
        entries.join(existing, "user_id", "left").filter(is_new_or_earlier).drop("old")
    )


def _get_affected_weeks(_stored: DataFrame, lowered: DataFrame) -> DataFrame:
    return lowered.selectExpr("explode(array_compact(array(week, was)))")


def _merge_earliest_entries(stored: DataFrame, entries: DataFrame) -> DataFrame:
    earliest_entry = F.expr(
        "min(struct(first_time, first_service, is_new, week)) AS first"
    )
    combined = stored.unionByName(entries.drop("was"))
    return combined.groupBy("user_id").agg(earliest_entry).select("user_id", "first.*")


def _to_stored_sessions(spans: DataFrame) -> DataFrame:
    return spans_to_sessions(spans).withColumn("end_date", F.to_date("session_end"))


def _get_affected_session_dates(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """Return the end dates of incoming sessions and of stored sessions overlapping their dates."""
    first_date = F.to_date(from_micros(f"first_at - {SESSION_GAP}"))
    last_date = F.to_date(from_micros(f"last_at + {SESSION_GAP}"))
    date_rows = (
        sessions_to_spans(arrived)
        .select(F.explode(F.sequence(first_date, last_date)))
        .distinct()
        .collect()
    )
    incoming_dates = [day for (day,) in date_rows] or [date.max]
    session_dates = F.sequence(F.to_date("session_start"), "end_date")
    overlapping = stored.filter(
        (F.col("end_date") >= min(incoming_dates))
        & F.arrays_overlap(session_dates, F.lit(incoming_dates))
    )
    return overlapping.unionByName(arrived).select("end_date")


def _merge_sessions(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    spans = sessions_to_spans(stored.unionByName(arrived).drop("end_date"))
    return _to_stored_sessions(merge_spans(spans, SESSION_GAP))


_APPEARANCES_MERGE = MergeSpec(
    "user_id bigint, first_time timestamp_ntz, first_service string, is_new boolean, week date",
    "week",
    _get_affected_weeks,
    _merge_earliest_entries,
    _find_new_or_earlier_entries,
)
_SESSIONS_MERGE = MergeSpec(
    "user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz,"
    " feed_rows bigint, messages bigint, end_date date",
    "end_date",
    _get_affected_session_dates,
    _merge_sessions,
)
