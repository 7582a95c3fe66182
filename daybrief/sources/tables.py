"""Readers for the input tables.

Both logs are returned with a ``date`` column, the calendar date of ``time``, for jobs to filter on.
If the data is partitioned by that date, the filter prunes partitions. Otherwise Spark rewrites it
as a range predicate on ``time`` and pushes it down to the scan, and a file index can skip files
outside the job's scope.
"""

from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from daybrief.functions.dates import on_dates
from daybrief.functions.measures import IS_FEED, SUMMARISED_ROWS
from daybrief.operators.activity import combine_logs
from daybrief.sources import activity_store, files, schemas
from daybrief.sources.file_index import FileIndex, IndexUpdate
from daybrief.sources.schemas import Table, conform_to_schema
from daybrief.sources.scope import Scope

FILE_FORMATS = ("parquet", "orc", "csv")
FORMATS = (*FILE_FORMATS, "catalog", "activity", "text")

_SERVICES = {schemas.FEED_ACTIONS.name: "feed", schemas.MESSAGE_ACTIONS.name: "message"}


@dataclass(frozen=True)
class Location:
    """The location and format of the input tables. A plain string means a Parquet directory.

    ``format`` is one of:

    - ``parquet``, ``orc`` or ``csv``: ``root`` contains a file or directory ``<table>.<format>``.
    - ``catalog``: ``root`` is a database in one of the session's catalogs.
    - ``activity``: ``root`` contains the activity table written by ``jobs.layout``.
    - ``text``: ``root`` contains the raw files of one export, as written by the collector.

    If the logs are partitioned by the calendar date of ``time`` or ``loaded_at``, set
    ``date_column`` or ``load_date_column`` to that partition column to enable partition pruning.
    For unpartitioned logs, ``index`` is the file index directory maintained by ``index_logs``.

    A job that needs raw rows fails if any date in its ``scope`` has been archived from the activity
    table. Set ``skip_archived`` to exclude those dates instead.
    """

    root: str
    format: str = "parquet"
    date_column: str | None = None
    load_date_column: str | None = None
    index: str | None = None
    skip_archived: bool = False
    scope: Scope = Scope()

    def __post_init__(self) -> None:
        if self.format not in FORMATS:
            raise ValueError(
                f"format must be one of {', '.join(FORMATS)}, not {self.format!r}"
            )
        supports_index = self.format in FILE_FORMATS and not (
            self.date_column or self.load_date_column
        )
        if self.index and not supports_index:
            raise ValueError(
                "an index is for flat folders of files, without partition columns"
            )

    @classmethod
    def of(cls, location: "Source") -> "Location":
        return location if isinstance(location, cls) else cls(str(location))

    def path(self, table: Table) -> str:
        return f"{self.root.rstrip('/')}/{table.name}.{self.format}"

    def within(self, scope: Scope) -> "Location":
        """Return a copy of this location for a job that only needs log rows in ``scope``."""
        return replace(self, scope=scope)


Source = Location | str


def scope_to_run(
    location: Source, run_date: date, days: int, loaded_before: datetime | None = None
) -> Location:
    """Return the location scoped to the ``days`` full days before ``run_date``."""
    return Location.of(location).within(Scope.of_run(run_date, days, loaded_before))


def get_file_index(spark: SparkSession, location: Location, table: Table) -> FileIndex:
    """Return the file index for a log table."""
    if not location.index:
        raise ValueError("the location names no folder for an index")
    index_path = f"{location.index}/{table.name}"
    load_files = partial(_load_files, spark, location, table)
    return FileIndex(spark, table, location.path(table), index_path, load_files)


def index_logs(spark: SparkSession, location: Location) -> dict[str, IndexUpdate]:
    """Build or update the file indexes of both logs and return the update counts by table name."""
    logs = schemas.FEED_ACTIONS, schemas.MESSAGE_ACTIONS
    return {
        table.name: get_file_index(spark, location, table).update() for table in logs
    }


def read_table(spark: SparkSession, location: Source, table: Table) -> DataFrame:
    """Read a table and validate it against its declared schema."""
    return conform_to_schema(load_as_stored(spark, Location.of(location), table), table)


def read_feed(spark: SparkSession, location: Source, *extra: str) -> DataFrame:
    """Read the feed log: user_id, post_id, action, time, any ``extra`` columns, and date."""
    return _read_log(spark, Location.of(location), schemas.FEED_ACTIONS, extra)


def read_messages(spark: SparkSession, location: Source, *extra: str) -> DataFrame:
    """Read the message log: user_id, time, any ``extra`` columns, and date."""
    return _read_log(spark, Location.of(location), schemas.MESSAGE_ACTIONS, extra)


def read_activity(spark: SparkSession, location: Source, *extra: str) -> DataFrame:
    """Read the union of both logs, including the ``extra`` columns that they share."""
    feed_df = read_feed(spark, location, *extra)
    messages_df = read_messages(spark, location, *extra)
    shared_columns = [name for name in (*extra, "load_date") if name in feed_df.columns]
    return combine_logs(feed_df, messages_df, *shared_columns)


def read_counted_activity(
    spark: SparkSession, location: Source, *extra: str
) -> DataFrame:
    """Like ``read_activity``, but return summary rows (no post or time) for archived dates.

    Intended for jobs that weight their counts with ``measures.row_weight_sql``.
    """
    location = Location.of(location)
    if not list_archived_dates(spark, location):
        return read_activity(spark, location, *extra)
    columns = (
        "service",
        "user_id",
        "post_id",
        "action",
        "time",
        "date",
        *extra,
        SUMMARISED_ROWS,
    )
    return activity_store.read_raw_and_archived(spark, location.root).select(*columns)


def read_counted_feed(spark: SparkSession, location: Source, *extra: str) -> DataFrame:
    """Like ``read_counted_activity``, but read only the feed log."""
    if not list_archived_dates(spark, Location.of(location)):
        return read_feed(spark, location, *extra)
    return (
        read_counted_activity(spark, location, *extra).filter(IS_FEED).drop("service")
    )


def list_archived_dates(spark: SparkSession, location: Location) -> list[date]:
    """Return the dates in the location's scope for which only summaries are retained."""
    if location.format != "activity":
        return []
    return activity_store.list_summarised_dates(spark, location.root, location.scope)


def require_raw_rows(spark: SparkSession, location: Location) -> None:
    """Raise ``ArchivedDatesError`` if any date in the location's scope has been archived."""
    if archived_dates := list_archived_dates(spark, location):
        raise activity_store.ArchivedDatesError(archived_dates)


def read_activity_all_columns(spark: SparkSession, location: Source) -> DataFrame:
    """Read the union of both logs with all columns, filling missing columns with nulls."""
    feed_df = read_feed(spark, location, "os", "loaded_at").selectExpr(
        "'feed' AS service", "*"
    )
    messages_df = read_messages(spark, location, "receiver_id", "os", "loaded_at")
    return feed_df.unionByName(
        messages_df.selectExpr("'message' AS service", "*"), True
    )


def read_profiles(spark: SparkSession, location: Source) -> DataFrame:
    """Read the full version history of user profiles."""
    return read_table(spark, location, schemas.USER_PROFILES)


def read_posts(spark: SparkSession, location: Source) -> DataFrame:
    """Read the posts table, which does not contain deleted posts."""
    return read_table(spark, location, schemas.FEED_POSTS)


def read_report_runs(spark: SparkSession, location: Source) -> DataFrame:
    """Read all daily report runs, including retries."""
    return read_table(spark, location, schemas.REPORT_RUNS)


def load_as_stored(spark: SparkSession, location: Location, table: Table) -> DataFrame:
    """Load a table with its stored columns, without conforming it to the declared schema."""
    if location.format == "catalog":
        return spark.read.table(f"{location.root}.{table.name}")
    if location.format == "activity":
        if table.name not in _SERVICES:
            raise ValueError(
                f"an activity table holds the two logs only, not {table.name}"
            )
        return _load_raw_rows(spark, location).filter(
            f"service = '{_SERVICES[table.name]}'"
        )
    if location.format == "text":
        return spark.read.text(location.root).selectExpr(
            "monotonically_increasing_id() AS line_id",
            "_metadata.file_name",
            "value AS line",
        )
    if location.index and location.scope != Scope() and table.name in _SERVICES:
        return get_file_index(spark, location, table).read(location.scope)
    return _load_files(spark, location, table)


def _load_raw_rows(spark: SparkSession, location: Location) -> DataFrame:
    archived_dates = list_archived_dates(spark, location)
    if archived_dates and not location.skip_archived:
        raise activity_store.ArchivedDatesError(archived_dates)
    path = f"{location.root}/{activity_store.RAW_ROWS.name}"
    if files.exists(spark, path) and not files.list_partition_values(
        spark, path, "date"
    ):
        return activity_store.RAW_ROWS.read(spark, location.root)
    raw_df = spark.read.parquet(path)
    return (
        raw_df.filter(~on_dates(archived_dates).eqNullSafe(True))
        if archived_dates
        else raw_df
    )


def _load_files(
    spark: SparkSession,
    location: Location,
    table: Table,
    paths: list[str] | None = None,
) -> DataFrame:
    """Load all of a table's files, or only ``paths`` if given."""
    reader = spark.read.format(location.format)
    paths = paths or location.path(table)
    if location.format == "csv":
        reader = reader.schema(_build_csv_schema(spark, paths, table))
        reader = reader.options(header=True, enforceSchema=False, mode="FAILFAST")
    return reader.load(paths)


def _read_log(
    spark: SparkSession, location: Location, table: Table, extra: tuple[str, ...]
) -> DataFrame:
    date_column = (
        "date" if location.format == "activity" else location.date_column or "time"
    )
    date_exprs = [f"CAST(`{date_column}` AS DATE) AS date"]
    if "loaded_at" in extra and location.load_date_column:
        date_exprs.append(f"CAST(`{location.load_date_column}` AS DATE) AS load_date")
    return conform_to_schema(
        load_as_stored(spark, location, table), table, extra, keep=date_exprs
    )


def _build_csv_schema(
    spark: SparkSession, path: str | list[str], table: Table
) -> StructType:
    """Build a schema from the header's column order and the declared types, as CSV is untyped."""
    header = spark.read.csv(path, header=True).columns
    fields = [
        StructField(name, table.columns.get(name, StringType())) for name in header
    ]
    return StructType(fields)
