"""File listings as DataFrames, so that per-file metadata can be stored and joined in Spark.

A file is identified by its path, size and modification time. If any of these changes, it is
treated as a new file with no stored metadata.
"""

from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybrief.sources import files

IDENTITY_COLUMNS = ["file", "bytes", "modified"]
IDENTITY_SCHEMA = "file string, bytes bigint, modified bigint"
# Expressions that identify a row's source file.
IDENTITY_SQL = (
    "_metadata.file_path AS file",
    "_metadata.file_size AS bytes",
    "unix_millis(_metadata.file_modification_time) AS modified",
)
# Captures a file's partition date and the UUID that Spark assigns to all files from one write.
_DATE_AND_WRITE_ID_PATTERN = r"=([\d-]+)/part-\d+-([\da-f-]{36})[^/]*$"


def list_files(spark: SparkSession, folder: str, dated: bool = False) -> DataFrame:
    """Return the path, size and modification time of each data file under ``folder``.

    If ``dated`` is set, also include the partition ``date``. No files are opened.
    """
    files_df = spark.read.load(folder, "binaryFile")
    columns = list(IDENTITY_SQL)
    if dated:
        columns.append(
            f"date({'date' if 'date' in files_df.columns else 'NULL'}) AS date"
        )
    # Coalesce, or Spark would plan as many tasks as a full scan of the files needs.
    return files_df.selectExpr(*columns).coalesce(spark.sparkContext.defaultParallelism)


def collect_paths(files_df: DataFrame) -> list[str]:
    """Collect sorted, glob-escaped paths for a reader. Spark plans every scan from such a list."""
    return sorted(
        files.escape_glob(unquote(path))
        for (path,) in files_df.select("file").collect()
    )


def find_fragmented_dates(
    spark: SparkSession, folder: str, max_writes: int
) -> list[date]:
    """Return the partition dates in ``folder`` with files from more than ``max_writes`` writes."""
    day, write_id = (
        F.regexp_extract("file", _DATE_AND_WRITE_ID_PATTERN, group) for group in (1, 2)
    )
    counts_df = (
        list_files(spark, folder)
        .groupBy(day)
        .agg(F.count_distinct(write_id).alias("writes"))
    )
    fragmented = counts_df.filter(F.col("writes") > max_writes).collect()
    return sorted(date.fromisoformat(day) for day, _ in fragmented if day)
