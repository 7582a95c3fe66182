"""An index of the event dates and load times in each file of an unpartitioned log.

Min/max timestamps prune poorly, since one row from a reset clock can stretch a file's range over
decades, so the index stores each file's distinct dates. It is only used to skip files: any file
added or modified since the last update is always read, so a stale index never drops rows.
"""

from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybrief.functions.clock import timestamp_ntz_literal
from daybrief.functions.dates import in_dates
from daybrief.sources.inventory import (
    IDENTITY_COLUMNS,
    IDENTITY_SCHEMA,
    IDENTITY_SQL,
    list_files,
    collect_paths,
)
from daybrief.sources.schemas import Table, conform_to_schema
from daybrief.sources.scope import Scope
from daybrief.sources.sinks import SnapshotTable, create_empty_df

_ENTRY_SCHEMA = (
    f"{IDENTITY_SCHEMA}, row_count bigint, dates array<date>, first_time timestamp_ntz,"
    " last_time timestamp_ntz, first_loaded_at timestamp_ntz, last_loaded_at timestamp_ntz,"
    " columns string, zone string"
)


class IndexUpdate(NamedTuple):
    """Counts of files scanned (``read``) and stale entries removed (``forgotten``) by an update."""

    read: int
    forgotten: int


class FileIndex:
    """A data-skipping index, stored at ``index_path``, of ``table``'s files at ``log_path``.

    ``load_files`` reads a list of these files with their stored schema.
    """

    def __init__(
        self,
        spark: SparkSession,
        table: Table,
        log_path: str,
        index_path: str,
        load_files: Callable[[list[str]], DataFrame],
    ):
        self._spark = spark
        self._table = table
        self._log = log_path
        self._load = load_files
        self._versions = SnapshotTable(spark, index_path, _ENTRY_SCHEMA)
        self._zone = spark.conf.get("spark.sql.session.timeZone")

    def entries(self) -> DataFrame:
        """Return per-file statistics: row count, ``dates``, and min/max event and load times.

        Dates derived from time-zone-aware timestamps depend on the session time zone, so those
        entries are only valid in the time zone they were computed in.
        """
        zone = F.col("zone")
        return self._versions.current().filter(zone.isNull() | (zone == self._zone))

    def update(self) -> IndexUpdate:
        """Index new and modified files and drop stale entries. Skip the write if nothing changed.

        Each write creates a new snapshot, so an interrupted update leaves the previous one current.
        """
        files_df = list_files(self._spark, self._log)
        indexed_df = self.entries()
        unindexed_df = files_df.join(indexed_df, IDENTITY_COLUMNS, "anti")
        paths = collect_paths(unindexed_df)
        counts = IndexUpdate(
            len(paths), indexed_df.join(files_df, IDENTITY_COLUMNS, "anti").count()
        )
        entries_df = indexed_df.join(files_df, IDENTITY_COLUMNS, "semi")
        if paths:
            entries_df = entries_df.unionByName(
                self._describe(unindexed_df, self._load(paths))
            )
        if any(counts):
            self._versions.write(entries_df, (self._versions.latest() or 0) + 1)
        return counts

    def read(self, scope: Scope) -> DataFrame:
        """Read the log, skipping files known to contain no rows in ``scope``."""
        entries_df = self.entries()
        skipped_df = entries_df.filter(~_overlaps_scope(scope).eqNullSafe(True))
        if paths := collect_paths(
            list_files(self._spark, self._log).join(
                skipped_df, IDENTITY_COLUMNS, "anti"
            )
        ):
            return self._load(paths)
        (schema_ddl,) = entries_df.selectExpr("max_by(columns, modified)").first()
        return create_empty_df(self._spark, schema_ddl or self._table.ddl)

    def date_digests(self, start_date: date, end_date: date) -> dict[date, int]:
        """Map each non-empty date in the range to a hash of the indexed files that contain it.

        The hash changes when an update finds one of those files added, modified or removed.
        """
        digests_df = (
            self.entries()
            .select(
                F.explode("dates").alias("date"),
                F.xxhash64(*IDENTITY_COLUMNS).alias("identity"),
            )
            .filter(in_dates(start_date, end_date))
            .groupBy("date")
            .agg(F.bit_xor("identity"))
        )
        return dict(digests_df.collect())

    def _describe(self, files_df: DataFrame, raw_df: DataFrame) -> DataFrame:
        """Build an index entry for each file in ``files_df`` from its timestamps in ``raw_df``."""
        dtypes = {name.lower(): dtype for name, dtype in raw_df.dtypes}
        optional_columns = [name for name in self._table.optional if name in dtypes]
        log_df = conform_to_schema(
            raw_df, self._table, optional_columns, keep=IDENTITY_SQL
        )
        loaded_at = (
            "loaded_at" if "loaded_at" in dtypes else "CAST(NULL AS TIMESTAMP_NTZ)"
        )
        is_tz_aware = "timestamp" in (dtypes["time"], dtypes.get("loaded_at"))
        stats_df = (
            log_df.groupBy(*IDENTITY_COLUMNS, F.expr("CAST(time AS DATE) AS date"))
            .agg(
                F.expr("count(*) AS n"),
                *_build_min_max_aggregates("time", "time", loaded_at, loaded_at),
            )
            .groupBy(*IDENTITY_COLUMNS)
            .agg(
                F.expr("sum(n) AS row_count"),
                F.expr("sort_array(collect_list(date)) AS dates"),
                *_build_min_max_aggregates(
                    "first_time", "last_time", "first_loaded_at", "last_loaded_at"
                ),
            )
        )
        return files_df.join(stats_df, IDENTITY_COLUMNS, "left").withColumns(
            {
                "row_count": F.expr("coalesce(row_count, 0)"),
                "dates": F.expr("coalesce(dates, array())"),
                "columns": F.lit(log_df.drop(*IDENTITY_COLUMNS).schema.toDDL()),
                "zone": F.lit(self._zone if is_tz_aware else None).cast("string"),
            }
        )


def _build_min_max_aggregates(
    first_time: str, last_time: str, first_load: str, last_load: str
) -> list[Column]:
    return [
        F.expr(f"min({first_time}) AS first_time"),
        F.expr(f"max({last_time}) AS last_time"),
        F.expr(f"min({first_load}) AS first_loaded_at"),
        F.expr(f"max({last_load}) AS last_loaded_at"),
    ]


def _overlaps_scope(scope: Scope) -> Column:
    predicate = F.col("row_count") > 0
    if scope.first or scope.last:
        start_date, end_date = scope.dates
        predicate &= F.expr(
            f"exists(dates, day -> day >= DATE'{start_date}' AND day <= DATE'{end_date}')"
        )
    if scope.since:
        predicate &= F.col("last_loaded_at") >= timestamp_ntz_literal(scope.since)
    if scope.before:
        predicate &= F.col("first_loaded_at") < timestamp_ntz_literal(scope.before)
    return predicate
