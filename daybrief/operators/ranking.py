"""Exact order statistics of groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybrief.operators.skew import broadcast_if_small
from daybrief.sources.scratch import materialize

# Log-scale bins with 0.1% relative width; fewer than 45,000 cover all 64-bit magnitudes.
_BINS_PER_LOG_UNIT = 1000


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based row number in ``place``.

    Spark keeps only ``n`` rows per group both before and after the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(f"place <= {n}")


def percentile_position(percent: int | str, count: str) -> str:
    """SQL for ``ceiling(percent * count / 100)`` in whole numbers."""
    return f"({percent} * {count} + 99) DIV 100"


def exact_percentiles(
    df: DataFrame, by: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return nearest-rank percentiles of a numeric column per group, as ``p<percent>`` columns.

    No group is sorted or shuffled in full. The first pass over ``df`` builds a histogram and finds
    the narrow bin containing each target rank. The second sorts the distinct values of those bins
    only. Nulls are ignored.
    """
    log_bin = F.expr(
        f"floor(sign({value_col}) * log1p(abs({value_col})) * {_BINS_PER_LOG_UNIT})"
    )
    binned = df.select(*by, value_col).dropna().withColumn("bin", log_bin)
    group_window = Window.partitionBy(*by)
    target_bins = materialize(
        binned.groupBy(*by, "bin")
        .agg(F.expr("count(*) AS size"))
        .withColumn("through", F.sum("size").over(group_window.orderBy("bin")))
        .withColumn("total", F.sum("size").over(group_window))
        .withColumn("percent", F.explode(F.lit(list(percentiles))))
        .selectExpr(
            "*",
            f"{percentile_position('percent', 'total')} - (through - size) AS offset",
        )
        .filter("offset BETWEEN 1 AND size")
        .select(*by, "bin", "percent", "offset"),
        "percentiles",
    )
    bin_window = Window.partitionBy(*by, "bin", "percent").orderBy(value_col)
    return (
        binned.join(broadcast_if_small(target_bins), [*by, "bin"])
        .groupBy(*by, "bin", "percent", "offset", value_col)
        .agg(F.expr("count(*) AS n"))
        .withColumn("through", F.sum("n").over(bin_window))
        .filter("offset BETWEEN through - n + 1 AND through")
        .groupBy(*by)
        .agg(
            *(
                F.expr(f"max(if(percent = {p}, {value_col}, NULL)) AS p{p}")
                for p in percentiles
            )
        )
    )
