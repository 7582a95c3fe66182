"""Skew-resistant stream deduplication and optional watermarking for state eviction."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybrief.functions.clock import DAY
from daybrief.streaming.source import LATENESS_HOURS

# The watermark starts at the Unix epoch and would drop rows before 1970. Only differences between
# event times matter, so shift them to count from before year 1 instead.
_EVENT_TIME_OFFSET = 2000 * 366 * DAY


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch, before any shuffle.

    Streaming ``dropDuplicates`` does no map-side deduplication. Without this step, every row for a
    hot key such as a shared account would be shuffled to the single task that owns its state.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)


def with_optional_watermark(
    df: DataFrame, event_micros: Column, disorder_hours: int | None
) -> DataFrame:
    """Add ``event_time`` to on-time rows, plus a watermark if ``disorder_hours`` is set.

    ``disorder_hours`` is the caller's bound on how far out of ``loaded_at`` order files may arrive.
    None means no bound, so all state is retained. ``event_micros`` must fall within the 24 hours up
    to the row's time. The watermark may be advanced by a row that is eight days early, and must
    still accept one that is eight days late.
    """
    timestamped = df.withColumn(
        "event_time", F.timestamp_micros(event_micros + _EVENT_TIME_OFFSET)
    )
    if disorder_hours is None:
        return timestamped
    return timestamped.withWatermark(
        "event_time", f"{2 * LATENESS_HOURS + 24 + disorder_hours} hours"
    )
