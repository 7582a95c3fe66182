"""Incremental updates of derived tables from the log rows loaded since the last run."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from daybrief.operators.activity import filter_by_load_time
from daybrief.sources import files
from daybrief.sources.scope import Scope
from daybrief.sources.tables import Location, Source, read_counted_activity


def process_since_watermark(
    spark: SparkSession,
    location: Source,
    watermark_dir: str,
    process: Callable[[DataFrame], None],
) -> None:
    """Call ``process`` on activity loaded at or after the latest watermark in ``watermark_dir``.

    The watermark advances only afterwards, and rows loaded exactly at the watermark are replayed,
    so ``process`` must be idempotent. No rows are missed as long as they arrive in loaded_at order.
    """
    watermark = max(
        map(datetime.fromisoformat, files.list_child_names(spark, watermark_dir)),
        default=None,
    )
    source = Location.of(location).within(Scope(since=watermark))
    batch = filter_by_load_time(
        read_counted_activity(spark, source, "loaded_at"), watermark, None
    )
    (new_watermark,) = batch.selectExpr("max(loaded_at)").first()
    process(batch)
    if new_watermark not in (None, watermark):
        files.mark(
            spark, f"{watermark_dir}/{new_watermark.isoformat().replace(':', '')}"
        )
