"""Strict parsing of raw text fields.

Spark's casts accept padding, plus signs, missing seconds and time zones. The format is therefore
validated with a regex first, and the cast only checks that the value is in range.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
)


def parse_id(text: Column) -> Column:
    """Parse a signed 64-bit integer written in ASCII digits; return null if invalid."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with up to six fractional digits; return null if invalid."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
