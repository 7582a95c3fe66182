"""Single-pass estimates of load delays and heavy hitters in the logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybrief.functions import measures as m
from daybrief.functions.clock import SECOND, to_micros
from daybrief.operators.merging import merge_shard

DELAY_PERCENTILES = (50, 95, 99)
# A KLL sketch of this size has a normalised rank error below 0.0004.
QUANTILE_SKETCH_SIZE = 8000

HEAVY_HITTER_THRESHOLD = 0.0015
# A frequent-items sketch of this size has a count error below 0.0004 of the total row count.
MAX_TRACKED_IDS = 10_000


def estimate_load_delays(activity: DataFrame) -> DataFrame:
    """Count rows and estimate event-to-load delay quantiles, in seconds, per log and date."""
    delay = (to_micros("loaded_at") - to_micros("time")) / SECOND
    quantiles = (
        f"kll_sketch_get_quantile_double(sketch, {percentile / 100}D) AS p{percentile}_seconds"
        for percentile in DELAY_PERCENTILES
    )
    return (
        activity.filter("date IS NOT NULL")
        .select("service", "date", delay.alias("delay"), merge_shard())
        .groupBy("service", "date", "shard")
        .agg(
            F.expr("count(*) AS row_count"),
            F.kll_sketch_agg_double("delay", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .groupBy("service", "date")
        .agg(
            *m.sum_columns("row_count"),
            F.kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .selectExpr("service", "date", "row_count", *quantiles)
    )


def estimate_heavy_hitters(feed: DataFrame) -> DataFrame:
    """Find users and posts whose estimated share of feed rows reaches ``HEAVY_HITTER_THRESHOLD``.

    Only sketches are shuffled, never the raw IDs. Given the sketch's error bound, every ID with at
    least 0.2% of the rows is reported, and none with less than 0.1%.
    """
    top_k = int(1 / HEAVY_HITTER_THRESHOLD) + 2
    shard_sketches = (
        feed.select("user_id", "post_id", merge_shard())
        .groupBy("shard")
        .agg(
            F.expr("count(*) AS total_rows"),
            F.expr(f"approx_top_k_accumulate(user_id, {MAX_TRACKED_IDS}) AS users"),
            F.expr(f"approx_top_k_accumulate(post_id, {MAX_TRACKED_IDS}) AS posts"),
        )
    )
    merged_sketch = F.expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_IDS}) AS sketch")
    return (
        shard_sketches.selectExpr(
            "*", "stack(2, 'user', users, 'post', posts) AS (kind, sketch)"
        )
        .groupBy("kind")
        .agg(*m.sum_columns("total_rows"), merged_sketch)
        .selectExpr("*", f"inline(approx_top_k_estimate(sketch, {top_k}))")
        .filter(f"item IS NOT NULL AND count >= {HEAVY_HITTER_THRESHOLD} * total_rows")
        .selectExpr("kind", "item AS id", "count AS estimated_rows", "total_rows")
    )
