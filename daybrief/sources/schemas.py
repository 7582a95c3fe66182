"""Schema definitions and validation for the input tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


@dataclass(frozen=True)
class Table:
    """An input table. Its ``optional`` columns are required only by jobs that request them."""

    name: str
    columns: dict[str, DataType]
    optional: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, dtype) for name, dtype in self.columns.items()]
        )

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {dtype.simpleString()}" for name, dtype in self.columns.items()
        )


_ID = LongType()
_TEXT = StringType()
_TIME = TimestampNTZType()
_RAW_LINE_COLUMNS = {"line_id": _ID, "file_name": _TEXT, "line": _TEXT}

FEED_ACTIONS = Table(
    "feed_actions",
    {
        "user_id": _ID,
        "post_id": _ID,
        "action": _TEXT,
        "time": _TIME,
        "os": _TEXT,
        "loaded_at": _TIME,
    },
    optional=("os", "loaded_at"),
)
MESSAGE_ACTIONS = Table(
    "message_actions",
    {
        "user_id": _ID,
        "time": _TIME,
        "receiver_id": _ID,
        "os": _TEXT,
        "loaded_at": _TIME,
    },
    optional=("receiver_id", "os", "loaded_at"),
)
FEED_EXPORT = Table("feed_export", _RAW_LINE_COLUMNS)
MESSAGE_EXPORT = Table("message_export", _RAW_LINE_COLUMNS)
USER_PROFILES = Table(
    "user_profiles",
    {
        "version_id": _ID,
        "user_id": _ID,
        "valid_from": _TIME,
        "country": _TEXT,
        "source": _TEXT,
    },
)
FEED_POSTS = Table(
    "feed_posts",
    {"post_id": _ID, "published_at": _TIME, "topic": _TEXT, "title": _TEXT},
)
REPORT_RUNS = Table(
    "report_runs",
    {
        "run_id": _ID,
        "report": _TEXT,
        "run_date": DateType(),
        "attempt": IntegerType(),
        "started_at": _TIME,
    },
)

# Reports only compare these IDs with one another, so they may also be stored as strings.
_TEXT_ID_COLUMNS = ("user_id", "post_id", "receiver_id")


def conform_to_schema(
    df: DataFrame, table: Table, extra: Sequence[str] = (), keep: Sequence[str] = ()
) -> DataFrame:
    """Select the required and ``extra`` columns in their declared types, then ``keep`` expressions.

    Other columns are dropped. Narrower integers are widened, and time-zone-aware timestamps are
    converted to local time in the session time zone. Any other mismatch raises ``SchemaError``.
    """
    undeclared = [name for name in extra if name not in table.columns]
    if undeclared:
        raise SchemaError(f"{table.name} declares no column {', '.join(undeclared)}")
    required = [
        name for name in table.columns if name not in table.optional or name in extra
    ]
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    missing = [name for name in required if name not in actual_types]
    if missing:
        raise SchemaError(f"{table.name} lacks the column {', '.join(missing)}")
    return df.selectExpr(
        *(_build_cast_expr(table, name, actual_types[name]) for name in required), *keep
    )


def _build_cast_expr(table: Table, name: str, actual_type: DataType) -> str:
    expected_type = table.columns[name]
    if actual_type == expected_type or (
        name in _TEXT_ID_COLUMNS and actual_type == _TEXT
    ):
        return f"`{name}` AS `{name}`"
    is_integral = isinstance(actual_type, IntegralType) or (
        isinstance(actual_type, DecimalType) and actual_type.scale == 0
    )
    is_tz_aware = isinstance(actual_type, TimestampType)
    if (is_integral and isinstance(expected_type, IntegralType)) or (
        is_tz_aware and expected_type == _TIME
    ):
        return f"CAST(`{name}` AS {expected_type.simpleString()}) AS `{name}`"
    raise SchemaError(
        f"{table.name}.{name} is {actual_type.simpleString()}, not {expected_type.simpleString()}"
    )
