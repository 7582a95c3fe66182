"""Multivariate anomaly detection on each segment's daily metrics.

For each segment, a trend and weekly seasonality are fitted to its four daily counts, and the
residual covariance is estimated. A day's score is its Mahalanobis distance. A busy day on which
all metrics rise together scores low; one with normal views and no likes scores high.

Each segment uses the app-wide model, scaled to its size, as a prior whose influence decreases as
its own history grows. This allows segments with only a few days of data to be scored.
"""

from datetime import date
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybrief.analysis.segments import ALL
from daybrief.functions import measures as m
from daybrief.functions.spelling import strip_padding
from daybrief.models.history import find_history_start
from daybrief.operators.activity import user_days
from daybrief.operators.profiles import get_latest_version, with_attributes
from daybrief.session import ship_package
from daybrief.sources.scratch import materialize

METRICS = ["users", "views", "likes", "messages"]
# Four-dimensional Gaussian noise exceeds these once in 1,000 and 100,000 days respectively.
UNUSUAL_SCORE, ANOMALY_SCORE = 4.3, 5.3
# Variance of the square root of a Poisson count, used as a noise floor for every segment.
COUNT_NOISE = 0.25
# Weight of the app-wide prior, in days of segment data.
PRIOR_DAYS = 7
REFITS = 5

_SCORED_SCHEMA = (
    "dimension string, segment string, age int, users bigint, views bigint, likes bigint, "
    "messages bigint, score double, lead_metric string, expected double"
)


class _Baseline(NamedTuple):
    """Expected square-root counts by age in days, and their residual covariance."""

    usual: np.ndarray
    covariance: np.ndarray


def score_days(activity: DataFrame, profiles: DataFrame, run_date: date) -> DataFrame:
    """Return an anomaly score per segment (app, country or source) and day through ``run_date``.

    ``lead_metric`` is the metric least consistent with the other three, and ``expected`` is its
    value predicted from them. Inactive days after a segment's first day are scored with zero
    counts. Outlier dates long before the app's history are excluded. Segment names are matched
    ignoring case and padding.
    """
    normalised_profiles = profiles.withColumns(
        {
            "country": F.nullif(F.initcap(strip_padding("country")), F.lit("")),
            "source": F.nullif(F.lower(strip_padding("source")), F.lit("")),
        }
    )
    user_activity = user_days(activity.where(F.col("date") <= run_date))
    segments_expr = f"stack(3, 'app', '{ALL}', 'country', country, 'source', source)"
    daily = materialize(
        with_attributes(
            user_activity, get_latest_version(normalised_profiles, "country", "source")
        )
        .groupBy("date", "country", "source")
        .agg(F.expr("count(*) AS users"), *m.sum_columns(*METRICS[1:]))
        .selectExpr("*", f"{segments_expr} AS (dimension, segment)")
        .groupBy("dimension", "segment", "date")
        .agg(*m.sum_columns(*METRICS)),
        "segment-days",
    )
    history = daily.where(F.col("date") >= find_history_start(daily, "users"))
    return _score_segments(
        history.withColumn("age", F.datediff(F.lit(run_date), "date"))
    ).select(
        F.date_sub(F.lit(run_date), "age").alias("date"),
        *("dimension", "segment", *METRICS, "score"),
        F.expr(f"score > {ANOMALY_SCORE} AS is_anomaly"),
        *("lead_metric", "expected"),
    )


def _score_segments(daily: DataFrame) -> DataFrame:
    """Fit and score each segment within a single task; a segment has one row per day."""
    app_counts = _fill_missing_days(daily.where("dimension = 'app'").toPandas())
    app_baseline = _fit_baseline(np.sqrt(app_counts[METRICS].to_numpy(float)))
    ship_package(daily.sparkSession)

    def score_segment(pdf: pd.DataFrame) -> pd.DataFrame:
        counts = _fill_missing_days(pdf)
        observed = np.sqrt(counts[METRICS].to_numpy(float))
        app_mean = app_baseline.usual[: len(observed)]
        scale = observed.sum() / max(app_mean.sum(), 1)
        baseline = _fit_baseline(
            observed, _Baseline(scale * app_mean, scale**2 * app_baseline.covariance)
        )
        precision, weighted_residuals, scores = _deviations(observed, baseline)
        lead_index = np.abs(weighted_residuals / np.sqrt(precision.diagonal())).argmax(
            axis=1
        )
        expected = (observed - weighted_residuals / precision.diagonal()).clip(
            min=0
        ) ** 2
        return counts.assign(
            dimension=pdf["dimension"].iloc[0],
            segment=pdf["segment"].iloc[0],
            score=scores,
            lead_metric=np.array(METRICS)[lead_index],
            expected=expected[counts["age"], lead_index],
        )

    return daily.groupBy("dimension", "segment").applyInPandas(
        score_segment, _SCORED_SCHEMA
    )


def _fill_missing_days(pdf: pd.DataFrame) -> pd.DataFrame:
    ages = np.arange(max(pdf["age"], default=0) + 1)
    return pdf.set_index("age")[METRICS].reindex(ages, fill_value=0).reset_index()


def _fit_baseline(observed: np.ndarray, prior: _Baseline | None = None) -> _Baseline:
    """Fit a baseline to the inlier days, shrunk towards ``prior`` with weight ``PRIOR_DAYS``."""
    prior_weight = PRIOR_DAYS if prior else 1e-6
    prior_mean, prior_cov = prior or (np.zeros_like(observed), 0)
    ages = np.arange(len(observed))
    design = np.column_stack(
        [np.ones(len(ages)), np.eye(7)[ages % 7], ages / len(ages)]
    )
    penalty = np.eye(design.shape[1]) * prior_weight / 7
    # Exclude the largest deviations from the first fit so incidents do not bias the baseline.
    deviation = np.abs(
        observed - prior_mean - np.median(observed - prior_mean, axis=0)
    ).max(axis=1)
    is_inlier = deviation <= np.quantile(deviation, 0.9)
    for _ in range(REFITS):
        x = design[is_inlier]
        y = (observed - prior_mean)[is_inlier]
        coefficients = np.linalg.solve(x.T @ x + penalty, x.T @ y)
        residuals = y - x @ coefficients
        dof = max(len(x) - 8, 1)
        pooled_cov = (residuals.T @ residuals + prior_weight * prior_cov) / (
            dof + prior_weight
        )
        baseline = _Baseline(prior_mean + design @ coefficients, pooled_cov)
        scores = _deviations(observed, baseline)[2]
        is_inlier = scores <= max(UNUSUAL_SCORE, np.median(scores))
    return baseline


def _deviations(observed: np.ndarray, baseline: _Baseline) -> tuple[np.ndarray, ...]:
    """Return the precision matrix, precision-weighted residuals and daily Mahalanobis distances."""
    residuals = observed - baseline.usual
    precision = np.linalg.inv(baseline.covariance + COUNT_NOISE * np.eye(len(METRICS)))
    weighted_residuals = residuals @ precision
    return (
        precision,
        weighted_residuals,
        np.sqrt((weighted_residuals * residuals).sum(axis=1)),
    )
