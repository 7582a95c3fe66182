"""One-week forecast of daily metrics using weekly seasonality and a damped trend."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybrief.functions import measures as m
from daybrief.functions.dates import calendar, days_before
from daybrief.models.history import find_history_start
from daybrief.operators.activity import filter_valid_activity
from daybrief.operators.comparison import daily_window, lagged_value
from daybrief.sources.scratch import materialize

# The weight of each week relative to the one after it.
DECAY = 0.5
# How strongly the dispersion of past growth rates damps the projected rate.
GROWTH_DAMPING = 0.5
# Each past day's log-scale deviation from its weekday median is clipped to this limit.
MAX_ADJUSTMENT = 0.25


def forecast_week(activity: DataFrame, first_day: date) -> DataFrame:
    """Return actual, baseline and forecast per metric and date for the week from ``first_day``.

    The baseline is the value a week earlier. Weekly growth is estimated from the median two-week
    change and damped by its median absolute deviation. Past values for the same weekday are
    projected at that rate and averaged with exponentially decaying weights. Outages are excluded
    and other outliers clipped so that incidents do not carry into the forecast. The model uses the
    app's full history before ``first_day`` and no other dates.
    """
    last_day = days_before(first_day, -6)
    daily = materialize(
        filter_valid_activity(activity)
        .filter(F.col("date") <= last_day)
        .groupBy("date")
        .agg(m.users(), m.views(), m.likes(), m.messages()),
        "forecast",
    )
    start = (
        find_history_start(daily.filter(F.col("date") < first_day), "users")
        or first_day
    )
    date_range = min(start, days_before(first_day, 7)), last_day
    series = (
        calendar(activity.sparkSession, *date_range)
        .join(daily, "date", "left")
        .fillna(0)
        .unpivot("date", None, "metric", "actual")
        .withColumn("weeks_back", F.ceil(F.datediff(F.lit(first_day), "date") / 7))
        .withColumn(
            "level", F.expr("if(weeks_back > 0 AND actual > 0, ln(actual), NULL)")
        )
    )
    lag_window = daily_window("metric")
    metric_window = Window.partitionBy("metric")
    weekday_window = Window.partitionBy("metric", F.weekday("date"))
    weight = F.expr(f"if(level IS NULL, NULL, pow({DECAY}, weeks_back))")
    residual = F.expr(
        f"least(greatest(grown - typical, -{MAX_ADJUSTMENT}), {MAX_ADJUSTMENT})"
    )
    adjustment = F.sum(weight * residual).over(weekday_window) / F.sum(weight).over(
        weekday_window
    )
    return (
        series.withColumns(
            {
                "baseline": lagged_value("actual", lag_window, 7),
                "slope": (F.col("level") - lagged_value("level", lag_window, 14)) / 2,
            }
        )
        .withColumn("trend", F.median("slope").over(metric_window))
        .withColumn("scatter", F.expr("median(abs(slope - trend))").over(metric_window))
        .withColumn(
            "growth",
            m.ratio("trend * abs(trend)", f"abs(trend) + {GROWTH_DAMPING} * scatter"),
        )
        .withColumn("grown", F.expr("level + weeks_back * coalesce(growth, 0)"))
        .withColumn("typical", F.median("grown").over(weekday_window))
        .withColumn(
            "forecast", F.coalesce(F.exp(F.col("typical") + adjustment), F.lit(0.0))
        )
        .filter("weeks_back = 0")
        .select("date", "metric", "actual", "baseline", "forecast")
    )
