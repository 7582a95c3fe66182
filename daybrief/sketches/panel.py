"""A deterministic sample of users with all their rows, in the same layout as the full logs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybrief.functions import measures as m
from daybrief.sources.schemas import FEED_ACTIONS, MESSAGE_ACTIONS, conform_to_schema
from daybrief.sources.tables import Location, Source, load_as_stored

SAMPLING_MODULUS = 10


def is_in_panel(seed: int, modulus: int = SAMPLING_MODULUS) -> Column:
    """Return a predicate that samples one in ``modulus`` users by hashing only the ID and seed."""
    user_hash = F.xxhash64(F.lit(seed).cast("bigint"), F.col("user_id").cast("string"))
    return F.col("user_id").isNotNull() & (F.pmod(user_hash, F.lit(modulus)) == 0)


def store_panel(
    spark: SparkSession,
    location: Source,
    output: str,
    seed: int = 0,
    modulus: int = SAMPLING_MODULUS,
) -> Location:
    """Copy the sampled users' rows from both logs unchanged and return the output location."""
    panel = Location(f"{output}/panel")
    if panel.root == Location.of(location).root.rstrip("/"):
        raise ValueError("a panel cannot replace the logs that it is drawn from")
    for table in (FEED_ACTIONS, MESSAGE_ACTIONS):
        log_df = load_as_stored(spark, Location.of(location), table)
        conform_to_schema(log_df, table)
        log_df.filter(is_in_panel(seed, modulus)).write.mode("overwrite").parquet(
            panel.path(table)
        )
    return panel


def count_rows_per_user(activity: DataFrame) -> DataFrame:
    """Count each user's rows in each log."""
    return activity.groupBy("user_id").agg(
        m.count_where(m.IS_FEED, "feed_rows"),
        m.count_where(m.IS_MESSAGE, "message_rows"),
    )
