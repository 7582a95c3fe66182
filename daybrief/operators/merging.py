"""Two-stage aggregation of sketches."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MERGE_SHARDS = 256


def merge_shard() -> Column:
    """Return a ``shard`` column to group by before the final merge.

    Every scan task produces a sketch, and a large table has hundreds of thousands of tasks. Merging
    by shard first limits the final task to ``MERGE_SHARDS`` sketches per group.
    """
    return (F.spark_partition_id() % MERGE_SHARDS).alias("shard")
