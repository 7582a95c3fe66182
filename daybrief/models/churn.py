"""Churn prediction for recently active users.

The model is trained on earlier cutoffs whose two-week outcomes were known by the prediction cutoff.
To avoid leakage, features and training labels use no data dated on or after the prediction cutoff.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybrief.functions import measures as m
from daybrief.functions.dates import days_before
from daybrief.models.history import find_history_start
from daybrief.models.logistic import fit_probability
from daybrief.operators.activity import filter_valid_activity, user_days
from daybrief.sources.scratch import materialize

SPAN_DAYS = 14
TRAINING_SHIFTS = (14, 28, 42)

FEATURES = {
    "recency": "ln(idle_days)",
    "recent_habit": "ln(recent_days)",
    "last_week_habit": "log1p(last_week_days)",
    "earlier_habit": "log1p(known_days - recent_days)",
    "tenure": "ln(known_for)",
    "regularity": "known_days / known_for",
    "missed_visits": "log1p((idle_days - 1) * known_days / (known_for - idle_days + 3))",
    "depth": "log1p(recent_rows / recent_days)",
    "writes": "log1p(recent_messages)",
}


def predict_churn(
    activity: DataFrame, cutoff: date, training_shifts: Sequence[int] = TRAINING_SHIFTS
) -> DataFrame:
    """Predict two-week churn probability for users active in the two weeks before ``cutoff``.

    ``churned`` is the observed outcome (no activity in the next two weeks), included for
    evaluation. Features use each user's full history. ``training_shifts`` gives the training
    cutoffs in days before ``cutoff``; each adds at most one labelled row per user.
    """
    if min(training_shifts) < SPAN_DAYS:
        raise ValueError(f"every training shift must be at least {SPAN_DAYS} days")
    examples = materialize(_build_examples(activity, cutoff, training_shifts), "churn")
    probability = fit_probability(
        examples.filter("shift > 0"), list(FEATURES), "churned"
    )
    return examples.filter("shift = 0").select(
        "user_id", "recent_days", "churned", probability.alias("probability")
    )


def _build_examples(
    activity: DataFrame, cutoff: date, shifts: Sequence[int]
) -> DataFrame:
    """Build features and a label per user and cutoff. ``age`` 1 is the day before the cutoff."""
    observed = activity.filter(F.col("date") < days_before(cutoff, -SPAN_DAYS))
    start = (
        find_history_start(
            filter_valid_activity(activity).filter(F.col("date") < cutoff), "1"
        )
        or cutoff
    )
    is_recent = f"age BETWEEN 1 AND {SPAN_DAYS}"
    return (
        user_days(observed.filter(F.col("date") >= start))
        .repartition("user_id")
        .withColumn("shift", F.explode(F.lit([0, *shifts])))
        .withColumn("age", F.datediff(F.lit(cutoff), "date") - F.col("shift"))
        .filter(f"age > {-SPAN_DAYS}")
        .groupBy("user_id", "shift")
        .agg(
            F.expr("min(age) > 0 AS churned"),
            F.expr("min(if(age > 0, age, NULL)) AS idle_days"),
            F.expr("max(age) AS known_for"),
            m.count_where("age > 0", "known_days"),
            m.count_where("age BETWEEN 1 AND 7", "last_week_days"),
            m.count_where(is_recent, "recent_days"),
            F.expr(f"sum(if({is_recent}, feed_rows, 0)) AS recent_rows"),
            F.expr(f"sum(if({is_recent}, messages, 0)) AS recent_messages"),
        )
        .filter("recent_days > 0")
        .selectExpr(
            "user_id",
            "shift",
            "recent_days",
            "churned",
            *(f"{formula} AS {name}" for name, formula in FEATURES.items()),
        )
    )
