"""Root cause analysis: find the top segments that explain a change in a scorecard metric.

A segment filters on any subset of OS, country, acquisition source and topic. Its score is the
number of standard errors by which its change exceeds the change in the rest of the data. The score
peaks at the segment that was actually affected: a broader one is diluted by unaffected rows, and a
narrower one excludes affected rows. The standard error is computed at the user level, so the chance
absence of a few heavy users is not reported as a root cause.
"""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybrief.analysis.segments import ALL, EVENT_COUNTS, partial_cube
from daybrief.functions import measures as m
from daybrief.functions.dates import days_before, in_dates, report_day
from daybrief.operators.activity import filter_valid_activity
from daybrief.operators.comparison import LAG_DAYS
from daybrief.operators.profiles import UNKNOWN, get_latest_version, with_attributes
from daybrief.operators.ranking import top_n_per_group
from daybrief.operators.skew import salted_join
from daybrief.sources.scratch import Scratch

DIMENSIONS = ("os", "country", "source", "topic")
MESSAGE_TOPIC = "(messenger)"
# With thousands of segments, the top score approaches this threshold by chance alone.
SCORE_THRESHOLD = 4.0
_COUNT_COLUMNS = ("users", *EVENT_COUNTS)
_CHANGE_KEYS = ["metric", "comparison"]


def explain_metric_changes(
    activity: DataFrame,
    profiles: DataFrame,
    posts: DataFrame,
    run_date: date,
    top_n: int = 3,
) -> DataFrame:
    """Return up to ``top_n`` disjoint segments per metric and comparison (``day`` or ``week``).

    ``base``, ``value`` and ``change`` describe the segment, ``rest_change`` everything outside it
    and ``total_change`` the whole app. ``explained`` is the share of the total change that would
    disappear if the segment had stayed at its baseline; above 1, the rest changed in the opposite
    direction. If ``stands_out`` is false for every segment, the change was broad or within noise.
    """
    scratch = Scratch(activity.sparkSession, "root-cause")
    day = report_day(run_date)
    compared_dates = [day, *(days_before(day, lag) for lag in LAG_DAYS.values())]
    event_counts = scratch.save(
        filter_valid_activity(activity)
        .filter(in_dates(min(compared_dates), day) & F.col("date").isin(compared_dates))
        .groupBy("date", "user_id", "os", "service", "post_id")
        .agg(m.views(), m.likes(), m.messages())
    )
    segments = scratch.advance(
        event_counts, _segment_counts(event_counts, profiles, posts, day)
    )
    candidates = scratch.advance(
        segments, _score_segments(_segment_changes(segments, day))
    )
    return (
        _select_top_disjoint_segments(candidates, top_n)
        .fillna(ALL, list(DIMENSIONS))
        .withColumn("date", F.lit(day))
        .select(
            "date",
            *_CHANGE_KEYS,
            "place",
            *DIMENSIONS,
            *(
                "base",
                "value",
                "change",
                "rest_change",
                "total_change",
                "explained",
                "score",
            ),
            F.expr(f"score >= {SCORE_THRESHOLD} AS stands_out"),
        )
    )


def _segment_counts(
    event_counts: DataFrame, profiles: DataFrame, posts: DataFrame, day: date
) -> DataFrame:
    """Aggregate counts by compared date and segment. Rolled-up dimensions are null.

    All dates use each user's profile as of the end of the report day, so a user switching segments
    does not show up as a metric change.
    """
    topics = posts.select("post_id", "topic")
    with_post = salted_join(
        event_counts.filter("post_id IS NOT NULL"), topics, "post_id", "left"
    )
    without_post = event_counts.filter("post_id IS NULL").selectExpr(
        "*", f"if({m.IS_MESSAGE}, '{MESSAGE_TOPIC}', NULL) AS topic"
    )
    with_topic = with_post.unionByName(without_post).fillna(UNKNOWN, ["os", "topic"])
    by_user = partial_cube(with_topic, ["date", "user_id"], ["os", "topic"])
    user_counts = by_user.agg(*m.sum_columns(*EVENT_COUNTS))
    latest = get_latest_version(
        profiles.filter(F.to_date("valid_from") <= day), "country", "source"
    )
    enriched = with_attributes(user_counts, latest).withColumn("users", F.lit(1))
    sum_squares = (
        F.expr(f"sum(pow({name}, 2)) AS {name}_squared") for name in _COUNT_COLUMNS
    )
    by_segment = partial_cube(enriched, ["date", "os", "topic"], ["country", "source"])
    return by_segment.agg(*m.sum_columns(*_COUNT_COLUMNS), *sum_squares)


def _segment_changes(segments: DataFrame, day: date) -> DataFrame:
    """Return the current count ``n`` and baseline ``n0`` per segment, metric and comparison.

    For ctr these count likes, and ``per`` and ``per0`` hold the view counts used as denominators.
    ``squares`` is the sum of squared per-user counts over both days.
    """
    metrics = [f"'{name}', {name}, {name}_squared, NULL" for name in _COUNT_COLUMNS]
    metrics.append("'ctr', likes, likes_squared, views")
    lags = [f"'{name}', {lag}" for name, lag in LAG_DAYS.items()]
    return (
        segments.withColumn("age", F.datediff(F.lit(day), "date"))
        .selectExpr("*", f"{_stack_sql(metrics)} AS (metric, n, squared, per)")
        .selectExpr("*", f"{_stack_sql(lags)} AS (comparison, lag)")
        .groupBy(*_CHANGE_KEYS, *DIMENSIONS)
        .agg(
            *(F.expr(f"double(sum(if(age = 0, {c}, 0))) AS {c}") for c in ("n", "per")),
            *(
                F.expr(f"double(sum(if(age = lag, {c}, 0))) AS {c}0")
                for c in ("n", "per")
            ),
            F.expr("sum(if(age IN (0, lag), squared, 0)) AS squares"),
        )
        .withColumn("depth", F.size(F.array_compact(F.array(*DIMENSIONS))))
    )


def _stack_sql(rows: list[str]) -> str:
    return f"stack({len(rows)}, {', '.join(rows)})"


def _score_segments(changes: DataFrame) -> DataFrame:
    """Score segments, keeping those that changed more than the rest in the overall direction."""

    def metric_sql(count: str, denominator: str) -> str:
        return (
            f"if(metric = 'ctr', try_divide(100 * ({count}), {denominator}), {count})"
        )

    # Small enough to broadcast: one row per metric and comparison.
    totals = changes.filter("depth = 0").selectExpr(
        *_CHANGE_KEYS, *(f"{name} AS all_{name}" for name in ("n", "per", "n0", "per0"))
    )
    metric_values = (
        changes.filter("depth > 0")
        .join(F.broadcast(totals), _CHANGE_KEYS)
        .selectExpr(
            "*",
            f"{metric_sql('n', 'per')} AS value",
            f"{metric_sql('n0', 'per0')} AS base",
            f"{metric_sql('all_n', 'all_per')} AS total",
            f"{metric_sql('all_n0', 'all_per0')} AS total_base",
            f"{metric_sql('all_n - n', 'all_per - per')} AS rest",
            f"{metric_sql('all_n0 - n0', 'all_per0 - per0')} AS rest_base",
            f"{metric_sql('all_n - n + n0', 'all_per - per + per0')} AS total_if_unmoved",
        )
    )
    # ``odds`` is the expected ratio of ``n`` to ``n0`` if the segment followed the overall change.
    return metric_values.selectExpr(
        "*",
        "try_divide(value - base, base) AS change",
        "try_divide(rest - rest_base, rest_base) AS rest_change",
        "try_divide(total - total_base, total_base) AS total_change",
        "try_divide(total - total_if_unmoved, total - total_base) AS explained",
        "(1 + total_change) * if(metric = 'ctr', try_divide(per, per0), 1) AS odds",
        "1 - try_divide(n + n0, all_n + all_n0) AS rest_share",
        "sqrt(odds * squares * rest_share) AS std_error",
        "sign(total_change) * try_divide(n - odds * n0, std_error) AS score",
    ).filter("score > 0 AND explained > 0")


def _select_top_disjoint_segments(candidates: DataFrame, top_n: int) -> DataFrame:
    """Greedily select the top-scoring non-overlapping segments per metric and comparison."""
    order_by = [F.desc("score"), F.asc("depth"), *map(F.asc, DIMENSIONS)]
    is_disjoint = " OR ".join(f"{name} <> taken.{name}" for name in DIMENSIONS)
    ranked_dfs = []
    for rank in range(1, top_n + 1):
        best = top_n_per_group(candidates, _CHANGE_KEYS, order_by, 1)
        ranked_dfs.append(best.withColumn("place", F.lit(rank)))
        # Small enough to broadcast: one row per metric and comparison.
        selected = F.broadcast(
            best.select(*_CHANGE_KEYS, F.struct(*DIMENSIONS).alias("taken"))
        )
        candidates = (
            candidates.join(selected, _CHANGE_KEYS).filter(is_disjoint).drop("taken")
        )
    return reduce(DataFrame.unionByName, ranked_dfs)
