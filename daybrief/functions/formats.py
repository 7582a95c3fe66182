"""Number formatting for reports.

``format_number`` with a pattern applies half-even rounding to a double's exact value, regardless of
locale. ``format_string`` would print 3.125 as 3.13 instead of 3.12.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "n/a"


def format_count(value: str) -> Column:
    """Format as an integer without separators, such as ``12345``."""
    return _or_not_available(f"string(bigint({value}))")


def format_ratio(value: str) -> Column:
    """Format with two decimals and a percent sign, such as ``21.05%``. The value is not scaled."""
    return _or_not_available(f"format_number({value}, '0.00') || '%'")


def format_change(fraction: str) -> Column:
    """Format a fraction as a signed percentage, such as ``+3.12%``."""
    return _or_not_available(f"format_number(({fraction}) * 100, '+0.00;-0.00') || '%'")


def _or_not_available(expr: str) -> Column:
    return F.expr(f"coalesce({expr}, '{NOT_AVAILABLE}')")
