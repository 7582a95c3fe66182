"""Detection of the app's history start, ignoring outlier dates caused by device clock resets."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# An app-wide activity gap longer than this starts a new period rather than counting as an outage.
MAX_GAP_DAYS = 365


def find_history_start(daily: DataFrame, weight_expr: str) -> date | None:
    """Return the start of the contiguous period with the highest total weight, or None if empty.

    Collects one row per date, so driver memory is bounded by the number of calendar days.
    """
    period_weights: dict[date, int] = {}
    start = previous = None
    for day, weight in sorted(
        daily.groupBy("date").agg(F.expr(f"sum({weight_expr})")).collect()
    ):
        if previous is None or (day - previous).days > MAX_GAP_DAYS:
            start = day
        period_weights[start], previous = period_weights.get(start, 0) + weight, day
    return max(period_weights, key=period_weights.get, default=None)
