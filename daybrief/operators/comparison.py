"""Period-over-period comparisons that use calendar offsets rather than row offsets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from daybrief.functions.measures import relative_change

LAG_DAYS = {"day": 1, "week": 7}


def lagged_value(value_col: str, window: WindowSpec, lag: int) -> Column:
    """Return ``value_col`` exactly ``lag`` periods earlier in ``window``, or null if missing."""
    return F.max(value_col).over(window.rangeBetween(-lag, -lag))


def change_over_lag(value_col: str, window: WindowSpec, lag: int) -> Column:
    """Return the relative change in ``value_col`` from exactly ``lag`` periods earlier."""
    return relative_change(F.col(value_col), lagged_value(value_col, window, lag))


def daily_window(*by: Column | str) -> WindowSpec:
    """Return a window partitioned on ``by``, ordered by epoch day so missing dates leave gaps."""
    return Window.partitionBy(*by).orderBy(F.unix_date("date"))


def with_changes(
    series: DataFrame, measures: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Add ``<measure>_change_day`` and ``_change_week`` to a table unique on ``by`` and date."""
    window = daily_window(*by)
    return series.withColumns(
        {
            f"{measure}_change_{period}": change_over_lag(measure, window, lag)
            for measure in measures
            for period, lag in LAG_DAYS.items()
        }
    )


def unpivot_metrics(
    wide_df: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Unpivot metric columns into rows of ``keys``, metric and value, keeping null values."""
    as_doubles = wide_df.selectExpr(
        *keys, *(f"double({name}) AS {name}" for name in metrics)
    )
    return as_doubles.unpivot(list(keys), list(metrics), "metric", "value")


def compare_metrics(
    daily_df: DataFrame, metrics: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot a wide daily table into date, ``by``, metric, value, change_day and change_week."""
    window = daily_window(*by, "metric")
    changes = {
        f"change_{period}": change_over_lag("value", window, lag)
        for period, lag in LAG_DAYS.items()
    }
    return unpivot_metrics(daily_df, ["date", *by], metrics).withColumns(changes)
