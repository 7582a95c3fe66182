"""Named queries that run each model on the tables at a location.

Predictions cover the most recent period before the run date so they can be compared with actuals.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybrief.defaults import RUN_DATE
from daybrief.functions.dates import days_before
from daybrief.models.anomalies import score_days
from daybrief.models.behaviour import behaviour_segments
from daybrief.models.churn import SPAN_DAYS, predict_churn
from daybrief.models.forecast import forecast_week
from daybrief.models.likes import predict_likes
from daybrief.sources.tables import (
    Source,
    read_activity,
    read_feed,
    read_posts,
    read_profiles,
)


def metric_forecast(
    spark: SparkSession, location: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Return last week's daily metric forecasts, as of the start of that week, with actuals."""
    return forecast_week(read_activity(spark, location), days_before(run_date, 7))


def churn_prediction(
    spark: SparkSession, location: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each user's churn probability as of two weeks ago, with the observed outcome."""
    return predict_churn(
        read_activity(spark, location), days_before(run_date, SPAN_DAYS)
    )


def like_prediction(
    spark: SparkSession, location: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the like probability and observed outcome of each first view in the report window."""
    return predict_likes(
        read_feed(spark, location), read_posts(spark, location), run_date
    )


def user_behaviour_clusters(spark: SparkSession, location: Source) -> DataFrame:
    """Cluster users into five behaviour segments, from least to most active."""
    return behaviour_segments(read_activity(spark, location))


def learned_metric_anomalies(
    spark: SparkSession, location: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Score each day of a segment's history by its deviation from the segment's fitted baseline."""
    return score_days(
        read_activity(spark, location), read_profiles(spark, location), run_date
    )
