"""Count and ratio expressions shared by all reports.

Actions match exactly: ``VIEW`` or a padded ``view`` is a different action. Views, likes and
messages count rows with a non-null user, including duplicates. Division by zero returns null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

IS_VIEW = "action = 'view'"
IS_LIKE = "action = 'like'"
IS_VIEW_OR_LIKE = "action IN ('view', 'like')"
IS_FEED = "service = 'feed'"
IS_MESSAGE = "service = 'message'"

# Optional log column. When non-null, it holds the number of archived rows that a row represents.
SUMMARISED_ROWS = "summarised_rows"


def row_weight_sql(df: DataFrame) -> str | None:
    """Return the SQL expression for each row's weight, or None if ``df`` is unweighted."""
    return f"coalesce({SUMMARISED_ROWS}, 1)" if SUMMARISED_ROWS in df.columns else None


def count_where(condition: str, alias: str, weight: str | None = None) -> Column:
    """Count rows that match a SQL condition, including those with a null user."""
    if weight:
        return F.expr(f"sum(if({condition}, {weight}, 0)) AS {alias}")
    return F.expr(f"count_if({condition}) AS {alias}")


def users(alias: str = "users") -> Column:
    """Count distinct users exactly."""
    return F.expr(f"count(DISTINCT user_id) AS {alias}")


def views(weight: str | None = None) -> Column:
    """Count views with a non-null user."""
    return count_where(f"{IS_VIEW} AND user_id IS NOT NULL", "views", weight)


def likes(weight: str | None = None) -> Column:
    """Count likes with a non-null user."""
    return count_where(f"{IS_LIKE} AND user_id IS NOT NULL", "likes", weight)


def messages() -> Column:
    """Count messages with a non-null user in the combined logs."""
    return count_where(f"{IS_MESSAGE} AND user_id IS NOT NULL", "messages")


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, keeping its original name."""
    return [F.expr(f"sum({column}) AS {column}") for column in columns]


def ratio(numerator: str, denominator: str) -> Column:
    """Divide one SQL expression by another; return null when the denominator is zero."""
    return F.expr(f"try_divide({numerator}, {denominator})")


def ctr() -> Column:
    """Compute the app report's CTR: likes per hundred views, scaled before dividing."""
    return ratio("100 * likes", "views")


def feed_ctr() -> Column:
    """Compute the feed report's CTR: likes per hundred views, scaled after dividing.

    The result can differ from ``ctr`` in the last bit, which affects how ties round when formatted.
    """
    return ratio("likes", "views") * 100


def relative_change(value: Column, baseline: Column) -> Column:
    """Compute the change from ``baseline`` to ``value`` as a fraction of ``baseline``."""
    return F.try_divide(value - baseline, baseline)


def round_near_zero(value: Column) -> Column:
    """Round near-zero values to zero to remove floating-point cancellation error."""
    return F.when(F.abs(value) < 1e-9, 0.0).otherwise(value)
