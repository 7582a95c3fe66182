"""Streaming ingestion: deduplicate the feed log and load raw lines into typed tables."""

from pyspark.sql import DataFrame

from daybrief.functions.clock import to_micros
from daybrief.jobs.ingest import ExportSpec, ingest, read_ingested_lines
from daybrief.sources.sinks import read_stored
from daybrief.streaming.distinct import (
    deduplicate_within_batches,
    with_optional_watermark,
)
from daybrief.streaming.runtime import LiveTable, start_foreach_batch, start
from daybrief.streaming.source import filter_on_time_rows


def keep_distinct_actions(
    feed: DataFrame,
    folder: str,
    every: str | None = None,
    disorder_hours: int | None = None,
) -> LiveTable:
    """Start a stream that appends on-time rows, deduplicated on all columns but ``loaded_at``."""
    spark = feed.sparkSession
    table_path = f"{folder}/table"
    actions = deduplicate_within_batches(filter_on_time_rows(feed).drop("loaded_at"))
    deduplicated = (
        with_optional_watermark(actions, to_micros(), disorder_hours)
        .dropDuplicates()
        .drop("event_time")
    )
    writer = deduplicated.writeStream.format("parquet").option("path", table_path)
    return LiveTable(
        start(spark, writer, folder, every),
        lambda: read_stored(spark, table_path, deduplicated.schema),
    )


def start_ingest_stream(
    lines: DataFrame, export: ExportSpec, folder: str, every: str | None = None
) -> LiveTable:
    """Start a stream that ingests raw lines. Each micro-batch is one batch loader delivery."""
    spark = lines.sparkSession
    output_path = f"{folder}/table"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        ingest(batch, export, output_path, delivery=f"batch-{batch_id}")

    return LiveTable(
        start_foreach_batch(lines, "append", process_batch, folder, every),
        lambda: read_ingested_lines(spark, export, output_path),
    )
