"""Intraday report metrics and anomaly alerts."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybrief.functions import measures as m
from daybrief.functions.clock import DAY, HOUR, MINUTE, floor_to, from_micros, to_micros
from daybrief.functions.dates import calendar, days_before, in_dates
from daybrief.operators.activity import filter_valid_activity
from daybrief.operators.comparison import LAG_DAYS, change_over_lag

HISTORY_DAYS = 14
# The lower and upper quartiles of 14 values are the 4th and 11th smallest.
_LOWER_QUARTILE, _UPPER_QUARTILE = 4, 11
IQR_MULTIPLIER = 1.5


def time_bucket_metrics(activity: DataFrame, bucket_size: int) -> DataFrame:
    """Count users, views, likes and messages per time bucket.

    Both ``bucket_size`` and the output ``slot`` (the bucket start) are in microseconds.
    """
    events = filter_valid_activity(activity).withColumn("at", to_micros())
    return events.groupBy(floor_to("at", bucket_size).alias("slot")).agg(
        m.users(), m.views(), m.likes(), m.messages()
    )


def quarter_hour_metrics(activity: DataFrame) -> DataFrame:
    """Compute metrics per 15-minute bucket, with day-over-day and week-over-week changes."""
    time_of_day_window = Window.partitionBy(F.expr(f"pmod(slot, {DAY})")).orderBy(
        "slot"
    )
    change_cols = [
        change_over_lag(metric, time_of_day_window, days * DAY).alias(
            f"{metric}_change_{period}"
        )
        for metric in ("users", "views")
        for period, days in LAG_DAYS.items()
    ]
    return time_bucket_metrics(activity, 15 * MINUTE).select(
        from_micros("slot").alias("slot_start"),
        *("users", "views", "likes", "messages"),
        m.ctr().alias("ctr"),
        *change_cols,
    )


def hourly_alerts(activity: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return the hourly metric values in the date range that fall outside their Tukey fences.

    The baseline is the same hour on each of the previous 14 days. Hours are generated from the
    calendar rather than the logs, so an outage with no rows shows up as a zero.
    """
    history_start = days_before(start_date, HISTORY_DAYS)
    hours = calendar(activity.sparkSession, history_start, end_date).selectExpr(
        "date", "explode(sequence(0L, 23L)) AS hour"
    )
    hourly_metrics = (
        hours.withColumn("slot", F.expr(f"unix_date(date) * {DAY} + hour * {HOUR}"))
        .join(
            time_bucket_metrics(
                activity.filter(in_dates(history_start, end_date)), HOUR
            ),
            "slot",
            "left",
        )
        .unpivot(["date", "hour", "slot"], None, "metric", "value")
        .fillna(0, "value")
    )
    same_hour_window = Window.partitionBy("metric", "hour").orderBy("date")
    history = F.collect_list("value").over(
        same_hour_window.rowsBetween(-HISTORY_DAYS, -1)
    )
    return (
        hourly_metrics.withColumn("history", F.sort_array(history))
        .filter(in_dates(start_date, end_date))
        .withColumns(
            {
                "hour_start": from_micros("slot"),
                "lower": F.element_at("history", _LOWER_QUARTILE),
                "upper": F.element_at("history", _UPPER_QUARTILE),
            }
        )
        .selectExpr(
            "hour_start",
            "metric",
            "value",
            f"lower - {IQR_MULTIPLIER}D * (upper - lower) AS low",
            f"upper + {IQR_MULTIPLIER}D * (upper - lower) AS high",
            "CASE WHEN value < low THEN 'down' WHEN value > high THEN 'up' END AS direction",
        )
        .filter("direction IS NOT NULL")
    )
