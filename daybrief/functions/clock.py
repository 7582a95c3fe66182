"""Wall-clock timestamps as integer microseconds.

Spark's ``date_trunc``, ``unix_micros`` and ``timestampdiff`` convert a ``TIMESTAMP_NTZ`` through
the session time zone, which shifts times that fall in a daylight-saving gap. These conversions are
independent of the time zone, so callers can use exact integer arithmetic on the results.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def timestamp_ntz_literal(timestamp: datetime | None) -> Column:
    """Convert a naive ``datetime`` to a ``TIMESTAMP_NTZ`` literal."""
    return F.lit(timestamp and timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def to_micros(timestamp: str = "time") -> Column:
    """Convert the SQL expression ``timestamp`` to wall-clock microseconds since the epoch."""
    return F.expr(f"(CAST({timestamp} AS TIMESTAMP_NTZ) - {_EPOCH}) DIV {_MICROSECOND}")


def from_micros(micros: str) -> Column:
    """Convert the SQL expression ``micros`` from epoch microseconds to a ``TIMESTAMP_NTZ``."""
    return F.expr(f"{_EPOCH} + ({micros}) * {_MICROSECOND}")


def floor_to(micros: Column | str, interval: int) -> Column:
    """Round ``micros`` down to a multiple of ``interval`` microseconds."""
    value = F.col(micros) if isinstance(micros, str) else micros
    return value - F.pmod(value, F.lit(interval))
