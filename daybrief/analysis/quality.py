"""Data quality checks for the logs and the reports built from them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybrief.functions import measures as m
from daybrief.functions.clock import MINUTE, floor_to, from_micros, to_micros
from daybrief.functions.dates import RUN_HOUR
from daybrief.functions.spelling import normalize_label
from daybrief.operators.activity import filter_valid_activity
from daybrief.operators.portions import repartition_and_aggregate
from daybrief.operators.skew import Salting, broadcast_if_small
from daybrief.sources.scratch import materialize

BURST_MIN_ACTIONS = 20


def audit_loads(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Count total rows and rows with each type of defect, per log and load date."""
    unknown_action = f"NOT coalesce({m.IS_VIEW_OR_LIKE}, false)"
    return _audit_log(feed, "feed", unknown_action).unionByName(
        _audit_log(messages, "message", "false")
    )


def _audit_log(log: DataFrame, service: str, unknown_action: str) -> DataFrame:
    """Audit one log by load date, counting duplicates as total rows minus first occurrences."""
    report_cutoff = f"CAST(date(time) + 1 AS TIMESTAMP_NTZ) + INTERVAL {RUN_HOUR} HOURS"
    defect_counts = log.groupBy(F.expr("date(loaded_at) AS load_date")).agg(
        F.expr("count(*) AS row_count"),
        m.count_where("user_id IS NULL", "null_users"),
        m.count_where("time IS NULL", "null_times"),
        m.count_where(unknown_action, "other_actions"),
        m.count_where("time > loaded_at", "future_times"),
        m.count_where(f"loaded_at >= {report_cutoff}", "missed_report"),
    )
    dedup_keys = [
        name for name in log.columns if name not in ("loaded_at", "load_date", "date")
    ]
    first_occurrences = (
        log.groupBy(*dedup_keys)
        .agg(F.expr("date(min(loaded_at)) AS load_date"))
        .groupBy("load_date")
        .agg(F.expr("count(*) AS originals"))
    )
    return defect_counts.join(first_occurrences, "load_date", "left").selectExpr(
        f"'{service}' AS service",
        "load_date",
        "row_count",
        "null_users",
        "null_times",
        "other_actions",
        "row_count - coalesce(originals, 0) AS repeats",
        "future_times",
        "missed_report",
    )


def cleaned_feed_summary(feed: DataFrame) -> DataFrame:
    """Compute daily views, likes and CTR, both as reported and after cleaning the log.

    Cleaning normalizes case, padding and homoglyphs in action labels, and deduplicates redelivered
    events. As in ``audit_loads``, rows that differ in ``os`` are distinct events.
    """
    normalized_action = F.when(F.expr(m.IS_VIEW_OR_LIKE), F.col("action")).otherwise(
        normalize_label("action")
    )
    deduplicated = repartition_and_aggregate(
        filter_valid_activity(feed).withColumn("meant", normalized_action),
        ["date", "user_id", "post_id", "time", "os", "meant"],
        m.views(),
        m.likes(),
    )
    daily = deduplicated.groupBy("date").agg(
        *m.sum_columns("views", "likes"),
        m.count_where("meant = 'view'", "clean_views"),
        m.count_where("meant = 'like'", "clean_likes"),
    )
    return daily.withColumns(
        {"ctr": m.feed_ctr(), "clean_ctr": m.ratio("clean_likes", "clean_views") * 100}
    )


def restate_run_counts(activity: DataFrame, runs: DataFrame) -> DataFrame:
    """Compare each report run's user and event counts with the current counts for its date.

    Each user and event is assigned to the first run that started after it was loaded, so it is
    counted once regardless of retries. A running sum over a date's start times then gives the
    counts as of each attempt.
    """
    attempts = runs.filter("report IN ('feed', 'app')").selectExpr(
        "run_id", "report", "run_date - 1 AS date", "started_at"
    )
    start_date, end_date = attempts.agg(F.min("date"), F.max("date")).first()
    activity_in_range = filter_valid_activity(activity).filter(
        F.col("date").between(start_date, end_date)
    )
    run_starts = broadcast_if_small(
        attempts.groupBy("date").agg(
            F.expr("sort_array(collect_set(started_at)) AS starts")
        ),
        derived_from=attempts,
    )
    next_run_start = F.expr(
        "array_min(filter(starts, start -> start > loaded_at)) AS started_at"
    )
    incremental_counts = (
        _counts_by_load_time(activity_in_range.join(run_starts, "date"))
        .join(run_starts, "date")
        .groupBy("report", "date", next_run_start)
        .agg(*m.sum_columns("users", "events"))
    )
    report_window = Window.partitionBy("report", "date")
    windows = {
        "seen": report_window.orderBy(F.asc_nulls_last("started_at")),
        "final": report_window,
    }
    total_cols = [
        F.coalesce(F.sum(metric).over(window), F.lit(0)).alias(f"{metric}_{suffix}")
        for metric in ("users", "events")
        for suffix, window in windows.items()
    ]
    return (
        attempts.unionByName(incremental_counts, allowMissingColumns=True)
        .select("run_id", "report", "date", *total_cols)
        .filter("run_id IS NOT NULL")
        .withColumn(
            "missed_share", m.ratio("events_final - events_seen", "events_final")
        )
    )


def _counts_by_load_time(activity: DataFrame) -> DataFrame:
    """Return counts of newly loaded users and events by report, date and ``loaded_at``."""
    users = (
        activity.groupBy("date", "user_id")
        .agg(
            F.expr(f"min(if({m.IS_FEED}, loaded_at, NULL)) AS in_feed"),
            F.expr("min(loaded_at) AS in_app"),
        )
        .selectExpr(
            "date",
            "stack(2, 'feed', in_feed, 'app', in_app) AS (report, loaded_at)",
            "1L AS users",
        )
        .filter("loaded_at IS NOT NULL")
    )
    # Most rows are loaded before their date's first run, so clamp them into a single group.
    clamped_loaded_at = F.expr(
        "greatest(loaded_at, starts[0] - INTERVAL 1 SECOND) AS loaded_at"
    )
    events = (
        activity.groupBy("date", clamped_loaded_at)
        .agg(m.count_where(m.IS_VIEW_OR_LIKE, "in_feed"), m.messages())
        .selectExpr(
            "date",
            "loaded_at",
            "stack(2, 'feed', in_feed, 'app', in_feed + messages) AS (report, events)",
        )
    )
    return users.unionByName(events, allowMissingColumns=True)


def detect_bursts(feed: DataFrame, min_actions: int = BURST_MIN_ACTIONS) -> DataFrame:
    """Find accounts with at least ``min_actions`` distinct actions in any 60-second window.

    Such a window overlaps at most two minute buckets, one of which holds at least half of its
    actions. A cheap count finds those buckets, and the exact per-timestamp check runs only on them
    and their neighbours.
    """
    events = (
        filter_valid_activity(feed)
        .select("user_id", "post_id", "action", to_micros().alias("at"))
        .withColumn("minute", floor_to("at", MINUTE))
    )
    busy_minutes = materialize(
        events.groupBy("user_id", "minute")
        .count()
        .filter(f"2 * count >= {min_actions}"),
        "bursts",
    )
    candidate_minutes = busy_minutes.selectExpr(
        "user_id",
        f"explode(array(minute - {MINUTE}, minute, minute + {MINUTE})) AS minute",
    )
    action_counts = (
        Salting.from_counts(busy_minutes, "minute", "count")
        .join(events, candidate_minutes, "left_semi", also=["user_id"])
        .groupBy("user_id", "minute", "at")
        .agg(F.expr("count(DISTINCT struct(post_id, action)) AS actions"))
    )
    user_totals = (
        filter_valid_activity(feed).groupBy("user_id").agg(m.views(), m.likes())
    )
    return (
        _actions_in_next_minute(action_counts)
        .filter(f"actions >= {min_actions}")
        .groupBy("user_id")
        .agg(F.expr("max(struct(actions, -at AS earliness)) AS peak"))
        .select(
            "user_id",
            F.expr("peak.actions AS peak_actions"),
            from_micros("-peak.earliness").alias("peak_start"),
        )
        .join(user_totals, "user_id")
    )


def _actions_in_next_minute(action_counts: DataFrame) -> DataFrame:
    """Count each user's actions in the 60-second window starting at each timestamp.

    The count is the difference of two running sums. A sliding frame would be re-aggregated for
    every timestamp, which is quadratic for the very accounts this check targets.
    """
    two_minute_window = Window.partitionBy("user_id", "first_minute").orderBy("at")
    sum_through_end, sum_before_start = (
        F.sum("actions").over(
            two_minute_window.rangeBetween(Window.unboundedPreceding, offset)
        )
        for offset in (MINUTE - 1, -1)
    )
    return (
        action_counts.selectExpr(
            "*", f"explode(array(minute - {MINUTE}, minute)) AS first_minute"
        )
        .withColumn("actions", sum_through_end - F.coalesce(sum_before_start, F.lit(0)))
        .filter("minute = first_minute")
    )
