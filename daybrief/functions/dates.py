"""Date helpers for report runs.

A run executes on its *run date* and reports on the previous day. Its window covers eight days, as
the eighth is the week-over-week baseline, and it uses a 90-day lookback to identify new users.
"""

from collections.abc import Collection
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW_DAYS = 8
LOOKBACK_DAYS = 90
RUN_HOUR = 11

# Offsets, in days before the run date, of the report day and its two baselines.
COMPARED_OFFSETS = (1, 2, 8)


def days_before(day: date, days: int) -> date:
    """Return the date ``days`` calendar days before ``day``."""
    return day - timedelta(days=days)


def report_day(run_date: date) -> date:
    """Return the day that a run reports on."""
    return days_before(run_date, 1)


def compared_days(run_date: date) -> list[date]:
    """Return the report day, the day before it and the same weekday a week earlier."""
    return [days_before(run_date, offset) for offset in COMPARED_OFFSETS]


def scheduled_start(run_date: date) -> datetime:
    """Return the scheduled wall-clock start time for ``run_date``."""
    return datetime.combine(run_date, time(RUN_HOUR))


def in_days_before(run_date: date, days: int, column: str = "date") -> Column:
    """Build a predicate for the ``days`` full days immediately before ``run_date``."""
    return in_dates(days_before(run_date, days), report_day(run_date), column)


def in_dates(start: date, end: date, column: str = "date") -> Column:
    """Build a predicate for dates from ``start`` to ``end``, inclusive."""
    return F.expr(
        f"{column} BETWEEN DATE'{start.isoformat()}' AND DATE'{end.isoformat()}'"
    )


def on_dates(dates: Collection[date | None]) -> Column:
    """Build a predicate matching ``date`` against ``dates``, where None matches a null date."""
    is_listed = F.col("date").isin([day for day in dates if day is not None])
    return is_listed | F.col("date").isNull() if None in dates else is_listed


def week_start(column: Column | str = "date") -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(column, "week")


def calendar(
    spark: SparkSession, start: date, end: date, column: str = "date"
) -> DataFrame:
    """Generate one row per date from ``start`` to ``end``, inclusive."""
    if end < start:
        raise ValueError(
            f"the range of dates ends on {end}, before it starts on {start}"
        )
    offsets = spark.range((end - start).days + 1, numPartitions=1)
    return offsets.selectExpr(
        f"date_add(DATE'{start.isoformat()}', int(id)) AS {column}"
    )
