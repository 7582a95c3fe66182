"""Idempotent write helpers that make jobs safe to rerun."""

import math
import re
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from daybrief.sources import files

Schema = StructType | str

# Spark's placeholder for a null value in partition directory names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
CONCURRENT_WRITES = 8


def build_partitioned_writer(
    rows: DataFrame, *columns: str, order: str | None = None
) -> DataFrameWriter:
    """Return a writer partitioned by ``columns``, for tables that grow with log volume.

    Rebalancing writes a small partition as one file and splits a large one across tasks. Sorting
    files by the ``order`` column lets filters on it skip row groups and pages.
    """
    rows = rows.hint("rebalance", *columns)
    if order:
        rows = rows.sortWithinPartitions(*columns, order)
    return rows.write.partitionBy(*columns)


def overwrite(rows: DataFrame, table: str) -> None:
    """Overwrite an unpartitioned table with ``rows``."""
    _overwrite(rows.write, table)


def replace_table(
    rows: DataFrame, table: str, column: str, order: str | None = None
) -> None:
    """Overwrite an entire table with ``rows``, partitioned by ``column``."""
    _overwrite(build_partitioned_writer(rows, column, order=order), table)


def replace_partitions(
    rows: DataFrame, table: str, *columns: str, order: str | None = None
) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    _overwrite(build_partitioned_writer(rows, *columns, order=order), table, "dynamic")


def replace_summary_partitions(rows: DataFrame, table: str, column: str) -> None:
    """Like ``replace_partitions``, for tables with a small, fixed number of rows per partition.

    Opening files dominates the cost of these writes, so partitions are spread across all cores.
    """
    num_tasks = rows.sparkSession.sparkContext.defaultParallelism
    _overwrite(
        rows.repartition(num_tasks, column).write.partitionBy(column), table, "dynamic"
    )


def replace_partition(rows: DataFrame, table: str, column: str, value: object) -> None:
    """Overwrite a single partition, even if ``rows`` is empty."""
    _overwrite(rows.drop(column).write, get_partition_path(table, column, value))


def run_writes_concurrently(
    spark: SparkSession, writes: Sequence[Callable[[], None]]
) -> None:
    """Run small, independent, I/O-bound writes concurrently. Wait for all before raising errors."""
    with ThreadPoolExecutor(CONCURRENT_WRITES) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write)) for write in writes
        ]
    for future in futures:
        future.result()


def get_partition_path(table: str, column: str, value: object) -> str:
    """Return a partition's directory path, rejecting values that could allow path traversal."""
    value = NULL_PARTITION if value is None else value
    if not re.fullmatch(r"[\w.-]+", str(value)):
        raise ValueError(
            f"a {column} may hold only letters, digits, '_', '.' and '-': {value!r}"
        )
    return f"{table}/{column}={value}"


def read_stored(spark: SparkSession, table: str, schema: Schema) -> DataFrame:
    """Read a table with the column order and types of ``schema``; empty if it has no files yet."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not files.exists(spark, table):
        return create_empty_df(spark, struct)
    return spark.read.schema(struct).parquet(table).select(*struct.names)


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in struct
    ]
    return spark.range(1).selectExpr(*null_exprs).filter("false")


def is_complete(spark: SparkSession, table: str) -> bool:
    """Return whether a full-table write has finished, based on Spark's ``_SUCCESS`` marker."""
    return files.exists(spark, f"{table}/_SUCCESS")


def _overwrite(writer: DataFrameWriter, table: str, mode: str = "static") -> None:
    """Overwrite a Parquet table, setting both options explicitly as cluster defaults may differ."""
    writer_with_marker = writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer_with_marker.option("partitionOverwriteMode", mode).mode("overwrite").parquet(
        table
    )


class SnapshotTable:
    """A table written as full, numbered snapshots, retaining only the most recent versions.

    Versions rotate through a fixed number of ``slots``, so storage stays bounded however often the
    job restarts. A version is committed only once its marker is written, so readers still see the
    previous version if a write is interrupted.
    """

    def __init__(self, spark: SparkSession, table: str, schema: Schema, slots: int = 3):
        self._spark = spark
        self._table = table
        self._schema = schema
        self._slots = slots

    def versions(self) -> list[int]:
        """Return the committed versions that are still retained, oldest first."""
        return sorted(_list_version_slots(self._spark, self._table))

    def has(self, version: int) -> bool:
        """Return whether ``version`` is committed and still retained."""
        return version in self.versions()

    def latest(self, before: float = math.inf) -> int | None:
        """Return the highest committed version below ``before``, or None if there is none."""
        return max(
            (version for version in self.versions() if version < before), default=None
        )

    def current(self) -> DataFrame:
        """Read the latest version."""
        return self.read(self.latest())

    def read(self, *versions: int | None) -> DataFrame:
        """Read the union of ``versions``. None denotes the empty table before the first version."""
        slots = _list_version_slots(self._spark, self._table)
        paths = [
            _get_slot_path(self._table, slots[version])
            for version in versions
            if version is not None
        ]
        if not paths:
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def write(self, rows: DataFrame, version: int) -> None:
        """Write ``rows`` as ``version`` to its existing slot, else a free slot, else the oldest."""
        slots = _list_version_slots(self._spark, self._table)
        free_slots = set(range(self._slots)) - set(slots.values())
        path = _get_slot_path(
            self._table,
            slots.get(version, min(free_slots) if free_slots else slots[min(slots)]),
        )
        overwrite(rows, path)
        files.mark(self._spark, f"{path}/_VERSION-{version}")


def read_snapshot(spark: SparkSession, table: str) -> DataFrame:
    """Read the latest version of a ``SnapshotTable`` maintained by another process."""
    slots = _list_version_slots(spark, table)
    if not slots:
        raise FileNotFoundError(f"{table} has no complete version yet")
    return spark.read.parquet(_get_slot_path(table, slots[max(slots)]))


def _list_version_slots(spark: SparkSession, table: str) -> dict[int, int]:
    marker_paths = files.glob_paths(spark, table, "slot-*/_VERSION-*")
    matches = (re.search(r"slot-(\d+)/_VERSION-(\d+)$", path) for path in marker_paths)
    return {int(match[2]): int(match[1]) for match in matches}


def _get_slot_path(table: str, slot: int) -> str:
    return f"{table}/slot-{slot}"
