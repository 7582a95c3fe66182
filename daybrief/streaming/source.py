"""Streaming file sources for the input tables, and the late data filter."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from daybrief.sources import files
from daybrief.sources.schemas import Table, conform_to_schema
from daybrief.sources.tables import FILE_FORMATS, Location, Source, load_as_stored

# Eight days, the length of the report window.
LATENESS_HOURS = 192


def read_table_stream(
    spark: SparkSession,
    location: Source,
    table: Table,
    extra_cols: Sequence[str] = (),
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table's files as a stream, selecting its required columns and ``extra_cols``.

    Existing files are validated against the declared schema first, since a stream would read a
    missing column as nulls. ``files_per_batch`` splits a backlog into micro-batches.
    """
    location = Location.of(location)
    if location.format not in FILE_FORMATS:
        raise ValueError(
            f"only files can be streamed, not the format {location.format}"
        )
    path, schema = location.path(table), table.schema
    if any(
        not name.startswith(("_", ".")) for name in files.list_child_names(spark, path)
    ):
        schema = load_as_stored(spark, location, table).schema
    if files.is_file(spark, path):
        # The file source requires a directory or glob, so convert a single file's path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.format(location.format).schema(schema)
    if location.format == "csv":
        reader = reader.options(header=True, enforceSchema=False, mode="FAILFAST")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return conform_to_schema(reader.load(path), table, extra_cols)


def filter_on_time_rows(events: DataFrame) -> DataFrame:
    """Keep rows whose ``time`` is within ``LATENESS_HOURS`` of ``loaded_at``, in either direction.

    The filter uses only the row's own columns, so the result does not depend on batch boundaries.
    It also prevents far-future timestamps caused by clock skew from advancing the watermark.
    """
    lateness = f"INTERVAL {LATENESS_HOURS} HOURS"
    return events.filter(
        f"time BETWEEN loaded_at - {lateness} AND loaded_at + {lateness}"
    )
