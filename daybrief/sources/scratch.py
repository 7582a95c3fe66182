"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of an iterative job, and gives
the optimizer accurate size statistics.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from daybrief.sources import files


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """The path of a new folder under ``spark.checkpoint.dir``.

    Where that is unset, a local session gets a temporary folder. On a cluster it is an error,
    because a folder on one machine is invisible to the others.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = f"file:{_get_local_temp_dir().name}"
    return f"{root.rstrip('/')}/daybrief-{label}-{uuid.uuid4().hex}"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory that is removed on exit."""
    return tempfile.TemporaryDirectory(prefix="daybrief-", ignore_cleanup_errors=True)


class Scratch:
    """A dedicated directory for one job's intermediate tables."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = new_scratch_path(spark, label)
        self._saved: list[tuple[DataFrame, str]] = []

    def save(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to Parquet and return a DataFrame backed by the written files."""
        path = f"{self._folder}/{len(self._saved)}"
        rows.write.parquet(path)
        saved_df = self._spark.read.schema(rows.schema).parquet(path)
        self._saved.append((saved_df, path))
        return saved_df

    def discard(self, *dfs: DataFrame) -> None:
        """Delete the files behind DataFrames returned by ``save`` that are no longer in use."""
        for saved_df, path in self._saved:
            if any(saved_df is df for df in dfs):
                filesystem, hadoop_path = files.resolve_path(self._spark, path)
                filesystem.delete(hadoop_path, True)

    def advance(self, previous_df: DataFrame, rows: DataFrame) -> DataFrame:
        """Save the next iteration's state, then delete the previous one."""
        saved_df = self.save(rows)
        self.discard(previous_df)
        return saved_df


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to scratch storage so that they can be reused without recomputation."""
    return Scratch(rows.sparkSession, label).save(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
