"""Helpers for writing small input tables and comparing results."""

import math
import os
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from daybrief.sources import schemas, sinks

TABLES = {
    table.name: table
    for table in vars(schemas).values()
    if isinstance(table, schemas.Table)
}

_DUCKDB_TYPES = {
    "bigint": "BIGINT",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "double": "DOUBLE",
    "int": "INTEGER",
    "string": "VARCHAR",
    "timestamp_ntz": "TIMESTAMP",
}


def to_datetime(timestamp: str | datetime | None) -> datetime | None:
    return (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )


def feed_row(user, post, action, time, os="web", loaded_at=None) -> tuple:
    """Build a feed row. ``loaded_at`` defaults to the event time."""
    return (
        user,
        post,
        action,
        to_datetime(time),
        os,
        to_datetime(loaded_at or time or "2024-01-15"),
    )


def message_row(user, time, receiver=None, os="web", loaded_at=None) -> tuple:
    """Build a message row. ``loaded_at`` defaults to the event time."""
    return (
        user,
        to_datetime(time),
        receiver,
        os,
        to_datetime(loaded_at or time or "2024-01-15"),
    )


def to_arrow_table(table_name: str, rows) -> pa.Table:
    schema = to_arrow_schema(TABLES[table_name].schema)
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(directory: Path, **rows_by_table) -> str:
    """Write every input table under ``directory``. Omitted tables are written empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            to_arrow_table(name, rows_by_table.get(name, ())),
            directory / f"{name}.parquet",
        )
    return str(directory)


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in ``input_dir``."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(input_dir) / f"{name}.parquet"
        if path.exists():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
    return connection


def query_duckdb(input_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(input_dir) as connection:
        return connection.sql(sql).fetchall()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows of ``df`` as tuples in a deterministic order."""
    return sort_rows(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df: DataFrame, input_dir: str, sql: str) -> int:
    """Assert that the column names, types and rows of ``df`` match DuckDB; return the row count."""
    with connect_duckdb(input_dir) as connection:
        expected = connection.sql(sql)
        actual_schema = [(name, _DUCKDB_TYPES[dtype]) for name, dtype in df.dtypes]
        assert actual_schema == list(zip(expected.columns, map(str, expected.types)))
        expected_rows = expected.fetchall()
    assert_same_rows(collect_sorted_rows(df), expected_rows)
    return len(expected_rows)


def list_parquet_files(directory: str) -> set[Path]:
    """Return the Parquet part files under ``directory``.

    Spark generates new file names on every write, so the result can be used to detect rewrites.
    """
    return set(Path(directory).rglob("part-*.parquet"))


@contextmanager
def unreadable(paths: Iterable[Path]):
    """Temporarily corrupt files so that any scan fails, preserving their size and timestamps."""
    originals = {path: (path.read_bytes(), path.stat()) for path in paths}
    assert originals

    def rewrite_files(transform: Callable[[bytes], bytes]) -> None:
        for path, (content, file_stat) in originals.items():
            path.write_bytes(transform(content))
            os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))

    rewrite_files(lambda content: b"x" * len(content))
    try:
        yield
    finally:
        rewrite_files(bytes)


def inject_write_failure(monkeypatch, fail_on_call: int) -> None:
    """Make the nth write (1-based) fail, truncating its target first unless a mode is passed."""
    original_overwrite = sinks._overwrite
    call_counter = count(1)

    def overwrite_or_fail(writer, table, *mode):
        if next(call_counter) != fail_on_call:
            return original_overwrite(writer, table, *mode)
        if not mode:
            original_overwrite(writer._df.limit(0).write, table)
        raise OSError("stopped")

    monkeypatch.setattr(sinks, "_overwrite", overwrite_or_fail)


def measure_shuffle_partition_sizes(df: DataFrame) -> list[list[int]]:
    """Execute ``df`` and return the partition sizes in bytes for each shuffle."""

    def iter_shuffle_sizes(node) -> Iterator[list[int]]:
        if node.nodeName() == "ShuffleQueryStage" and node.mapStats().isDefined():
            yield list(node.mapStats().get().bytesByPartitionId())
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from iter_shuffle_sizes(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from iter_shuffle_sizes(node.plan())
        for child_index in range(node.children().size()):
            yield from iter_shuffle_sizes(node.children().apply(child_index))

    df.toArrow()
    return list(iter_shuffle_sizes(df._jdf.queryExecution().executedPlan()))


def max_partition_share(shuffle_sizes: list[list[int]]) -> float:
    """Return the largest partition size in any shuffle divided by the largest shuffle's size."""
    return max(map(max, shuffle_sizes)) / max(map(sum, shuffle_sizes))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action on ``df``, this is the executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Override Spark session configuration for the duration of a ``with`` block."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def side_by_side(
    request, test: Callable, check: Callable
) -> Iterator[dict[str, Future]]:
    """Run ``check`` in a thread pool with the parameters of each selected case of ``test``.

    Small Spark jobs spend most of their time waiting, so concurrency makes large parametrized
    tests several times faster. Yields the futures keyed by test case name.
    """
    cases = [item for item in request.session.items if item.function is test]
    pool = ThreadPoolExecutor(max_workers=6)
    try:
        yield {case.name: pool.submit(check, **case.callspec.params) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
