"""Named approximate queries over the logs at a location.

Queries that store intermediate data use a new directory under the cluster's checkpoint directory.
"""

from pyspark.sql import DataFrame, SparkSession

from daybrief.sketches import audience, logs, panel
from daybrief.sources.scratch import new_scratch_path
from daybrief.sources.tables import Source, read_activity, read_feed


def approx_active_users(spark: SparkSession, location: Source) -> DataFrame:
    """Estimate rolling 1-, 7- and 30-day active users per date, with about 1% error."""
    output = new_scratch_path(spark, "sketches")
    audience.store_daily_sketches(read_activity(spark, location), output)
    return audience.estimate_active_users(spark, output)


def approx_returning_users(spark: SparkSession, location: Source) -> DataFrame:
    """Estimate how many of each week's users returned in each later week."""
    output = new_scratch_path(spark, "sketches")
    audience.store_weekly_sketches(read_activity(spark, location), output)
    return audience.estimate_shared_users(spark, output)


def approx_post_reach(spark: SparkSession, location: Source) -> DataFrame:
    """Estimate the number of distinct viewers per post."""
    return audience.estimate_post_reach(read_feed(spark, location))


def approx_load_delay_quantiles(spark: SparkSession, location: Source) -> DataFrame:
    """Estimate the p50, p95 and p99 load delay per log and date."""
    return logs.estimate_load_delays(read_activity(spark, location, "loaded_at"))


def approx_heavy_hitters(spark: SparkSession, location: Source) -> DataFrame:
    """Find accounts and posts frequent enough to skew the feed totals on their own."""
    return logs.estimate_heavy_hitters(read_feed(spark, location))


def sampled_user_panel(
    spark: SparkSession, location: Source, seed: int = 0
) -> DataFrame:
    """Write a 10% user sample and return the stored row counts for each sampled user."""
    panel_location = panel.store_panel(
        spark, location, new_scratch_path(spark, "panel"), seed
    )
    return panel.count_rows_per_user(read_activity(spark, panel_location))
