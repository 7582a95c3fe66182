"""Helpers for running NumPy code in Spark tasks on batches of bounded size.

Functions passed to these helpers take Arrow tables and return a dict of columns.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from daybrief.llm.arrays import balanced_slices
from daybrief.session import ship_package

MEGABYTE = 1 << 20

Columns = dict[str, object]


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.Table], Columns],
    schema: str,
    chunk_bytes: int = MEGABYTE,
) -> DataFrame:
    """Apply ``func`` to ``df`` in chunks of about ``chunk_bytes``. Rows are never split."""
    to_table = _prepare_udf(df.sparkSession, schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(pa.table(batch), chunk_bytes):
                yield from to_table(func(chunk)).to_batches()

    return df.mapInArrow(process_batches, schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group. The caller must choose ``keys`` that bound the group size."""
    to_table = _prepare_udf(df.sparkSession, schema)
    return df.groupBy(*keys).applyInArrow(lambda group: to_table(func(group)), schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like ``map_groups``, but for two cogrouped DataFrames. Either side may be empty."""
    to_table = _prepare_udf(left.sparkSession, schema)
    # Re-alias the right side's columns, or Spark prunes any it mistakes for the left side's.
    cogrouped = left.groupBy(*keys).cogroup(right.toDF(*right.columns).groupBy(*keys))
    return cogrouped.applyInArrow(lambda lhs, rhs: to_table(func(lhs, rhs)), schema)


def chunks(table: pa.Table, chunk_bytes: int = MEGABYTE) -> Iterator[pa.Table]:
    """Split ``table`` into consecutive slices of about ``chunk_bytes`` each."""
    row_bytes = np.full(table.num_rows, 8 * table.num_columns)
    for column in table.columns:
        if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
            row_bytes += np.asarray(pc.binary_length(column).fill_null(0))
        elif pa.types.is_list(column.type):
            row_bytes += 8 * np.asarray(
                pc.list_value_length(column).fill_null(0), np.int64
            )
    return (table[row_slice] for row_slice in balanced_slices(row_bytes, chunk_bytes))


def _prepare_udf(spark: SparkSession, schema: str) -> Callable[[Columns], pa.Table]:
    """Ship the package to executors and return a columns-to-Arrow converter for ``schema``."""
    ship_package(spark)
    use_large_types = (
        spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema), prefers_large_types=use_large_types
    )
    return lambda columns: pa.table(columns, schema=arrow_schema)
