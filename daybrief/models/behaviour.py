"""Behavioural segmentation using k-means on log-transformed user activity counts."""

import warnings

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybrief.functions import measures as m
from daybrief.operators.activity import user_days
from daybrief.sources.scratch import materialize

SEGMENTS = 5
MAX_ITERATIONS = 100
COUNT_COLUMNS = ("active_days", "views", "likes", "messages")


def behaviour_segments(
    activity: DataFrame, num_segments: int = SEGMENTS, seed: int = 0
) -> DataFrame:
    """Return each user's activity counts and segment, numbered from least to most active.

    Many users have identical counts, so the model is fitted to the distinct points, weighted by
    user count.
    """
    users = materialize(
        user_days(activity)
        .groupBy("user_id")
        .agg(F.expr("count(*) AS active_days"), *m.sum_columns(*COUNT_COLUMNS[1:])),
        "behaviour",
    )
    features = [F.log1p(name) for name in COUNT_COLUMNS]
    points = (
        users.groupBy(*COUNT_COLUMNS)
        .count()
        .select("count", F.array(*features).alias("point"))
    )
    centroids = sorted(
        _fit_centroids(points, num_segments, seed), key=lambda c: (sum(c), c)
    )
    distances = F.array(
        *(
            sum((col - value) ** 2 for col, value in zip(features, centroid))
            for centroid in centroids
        )
    )
    return users.withColumn("distances", distances).selectExpr(
        *users.columns,
        "int(array_position(distances, array_min(distances))) - 1 AS segment",
    )


def _fit_centroids(
    points: DataFrame, num_segments: int, seed: int
) -> list[list[float]]:
    """Return at least one centroid. With at most ``num_segments`` points, each is a centroid."""
    sample = [row.point for row in points.take(num_segments + 1)]
    if len(sample) <= num_segments:
        return sample or [[0.0] * len(COUNT_COLUMNS)]
    kmeans = KMeans(
        k=num_segments, weightCol="count", maxIter=MAX_ITERATIONS, tol=5e-3, seed=seed
    )
    model = kmeans.fit(points.withColumn("features", array_to_vector("point")))
    if model.summary.numIter >= MAX_ITERATIONS:
        warnings.warn(
            f"the segments were still moving after {MAX_ITERATIONS} steps", stacklevel=3
        )
    return [centroid.tolist() for centroid in model.clusterCenters()]
