"""Tests for model output rows, holdout accuracy and absence of data leakage."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from daybrief.models import queries
from daybrief.models.behaviour import COUNT_COLUMNS
from daybrief.models.churn import predict_churn
from daybrief.models.forecast import forecast_week
from daybrief.models.likes import predict_likes
from daybrief.sources.tables import read_activity, read_feed, read_posts
from tests.handmade import RUN_DATE
from tests.support import (
    assert_same_rows,
    feed_row,
    query_duckdb,
    message_row,
    collect_sorted_rows,
    write_tables,
)

ACTIVITY_SQL = """(SELECT *, time::DATE AS date
               FROM (FROM feed_actions UNION ALL BY NAME SELECT *, 1 AS sent FROM message_actions)
               WHERE user_id IS NOT NULL AND time IS NOT NULL)"""


def roc_auc(labels: pd.Series, probabilities: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    u_statistic = probabilities.rank()[labels].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * negatives)


def test_forecast_error_is_within_tolerance_of_seasonal_naive_baseline(
    spark, large_tables
):
    forecast_pdf = queries.metric_forecast(spark, large_tables).toPandas()
    totals = forecast_pdf.groupby("metric").actual.sum()
    errors = {
        name: (
            (forecast_pdf[name] - forecast_pdf.actual)
            .abs()
            .groupby(forecast_pdf.metric)
            .sum()
            / totals
        ).mean()
        for name in ("forecast", "baseline")
    }
    assert len(forecast_pdf) == 28 and errors["forecast"] <= 1.25 * errors["baseline"]


def test_forecast_captures_trend_and_weekly_seasonality_despite_outage(spark, tmp_path):
    days = [datetime(2023, 12, 1) + timedelta(days=n) for n in range(61)]
    user_counts = [
        round(60 * 1.02**n * (2 if day.weekday() > 4 else 1))
        for n, day in enumerate(days)
    ]
    feed_rows = [
        feed_row(user, 1, "view", day)
        for day, user_count in zip(days, user_counts)
        for user in range(user_count)
        if day != datetime(2024, 1, 18)
    ]
    for row in queries.metric_forecast(
        spark, write_tables(tmp_path, feed_actions=feed_rows)
    ).collect():
        assert row.forecast == pytest.approx(row.actual, rel=0.02)


def test_forecast_has_no_leakage_from_holdout_week(spark, awkward_tables):
    activity_df = read_activity(spark, awkward_tables)
    forecast_start = date(2024, 1, 24)
    full_data_rows = collect_sorted_rows(forecast_week(activity_df, forecast_start))
    no_holdout_rows = collect_sorted_rows(
        forecast_week(activity_df.where(F.col("date") < forecast_start), forecast_start)
    )
    assert [row[4] for row in full_data_rows] == [row[4] for row in no_holdout_rows]
    views_by_date = dict(
        query_duckdb(
            awkward_tables,
            f"SELECT date, count_if(action = 'view') FROM {ACTIVITY_SQL} GROUP BY 1",
        )
    )
    for day, metric, actual, baseline, forecast in full_data_rows:
        assert 0 <= forecast < float("inf")
        if metric == "views":
            assert (actual, baseline) == (
                views_by_date.get(day) or 0,
                views_by_date.get(day - timedelta(7)) or 0,
            )


def test_churn_model_meets_auc_threshold_without_leakage(spark, medium_tables):
    activity_df = read_activity(spark, medium_tables)
    cutoff = date(2024, 1, 17)
    predictions_df = predict_churn(activity_df, cutoff)
    predictions_pdf = predictions_df.toPandas()
    assert roc_auc(predictions_pdf.churned, predictions_pdf.probability) >= 0.75
    no_holdout_df = predict_churn(activity_df.where(F.col("date") < cutoff), cutoff)
    assert collect_sorted_rows(no_holdout_df.drop("churned")) == collect_sorted_rows(
        predictions_df.drop("churned")
    )


def test_churn_rows_and_labels_match_reference(spark, awkward_tables):
    actual = collect_sorted_rows(queries.churn_prediction(spark, awkward_tables))
    expected = query_duckdb(
        awkward_tables,
        f"""SELECT user_id,
                   count(DISTINCT date) FILTER (date BETWEEN '2024-01-03' AND '2024-01-16')
                       AS recent,
                   NOT bool_or(date BETWEEN '2024-01-17' AND '2024-01-30')
            FROM {ACTIVITY_SQL} GROUP BY user_id HAVING recent > 0""",
    )
    assert_same_rows([row[:3] for row in actual], expected)
    assert all(0 <= row[3] <= 1 for row in actual)


def test_like_model_meets_auc_threshold_without_leakage(spark, medium_tables):
    feed_df = read_feed(spark, medium_tables)
    posts_df = read_posts(spark, medium_tables)
    predictions_df = predict_likes(feed_df, posts_df, RUN_DATE)
    predictions_pdf = predictions_df.toPandas()
    assert roc_auc(predictions_pdf.liked, predictions_pdf.probability) >= 0.58
    assert predictions_pdf.probability.mean() == pytest.approx(
        predictions_pdf.liked.mean(), abs=0.05
    )
    no_holdout_df = predict_likes(
        feed_df.where("action <> 'like' OR date < '2024-01-23'"), posts_df, RUN_DATE
    )
    assert collect_sorted_rows(no_holdout_df.drop("liked")) == collect_sorted_rows(
        predictions_df.drop("liked")
    )


def test_like_rows_and_labels_match_reference(spark, awkward_tables):
    actual = collect_sorted_rows(queries.like_prediction(spark, awkward_tables))
    expected = query_duckdb(
        awkward_tables,
        f"""SELECT user_id, post_id, bool_or(action = 'like') FROM {ACTIVITY_SQL}
            WHERE post_id IS NOT NULL AND date < '2024-01-31'
            GROUP BY 1, 2 HAVING min(date) FILTER (action = 'view') >= '2024-01-23'""",
    )
    assert_same_rows([row[:3] for row in actual], expected)
    assert all(0 <= row[3] <= 1 for row in actual)


@pytest.mark.parametrize("tables", ["small_tables", "large_tables"])
def test_behaviour_clusters_are_compact(spark, request, tables):
    users_pdf = queries.user_behaviour_clusters(
        spark, request.getfixturevalue(tables)
    ).toPandas()
    features = np.log1p(users_pdf[list(COUNT_COLUMNS)].to_numpy(float))
    assert set(users_pdf.segment) == set(range(5))
    centroids = np.array(
        [features[users_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    sq_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(users_pdf)), users_pdf.segment]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.97
    assert (
        assigned_sq_distances.sum()
        <= 0.3 * ((features - features.mean(axis=0)) ** 2).sum()
    )
    assert users_pdf.groupby(list(COUNT_COLUMNS)).segment.nunique().max() == 1


def test_behaviour_counts_match_reference(spark, awkward_tables):
    expected = query_duckdb(
        awkward_tables,
        f"""SELECT user_id, count(DISTINCT date), count(*) FILTER (action = 'view'),
                   count(*) FILTER (action = 'like'), count(sent)
            FROM {ACTIVITY_SQL} GROUP BY user_id""",
    )
    actual_df = queries.user_behaviour_clusters(spark, awkward_tables).drop("segment")
    assert_same_rows(collect_sorted_rows(actual_df), expected)


def test_identical_users_form_single_cluster(spark, tmp_path):
    feed_rows = [feed_row(user, 1, "view", "2024-01-10") for user in range(3)]
    users_df = queries.user_behaviour_clusters(
        spark, write_tables(tmp_path, feed_actions=feed_rows)
    )
    assert collect_sorted_rows(users_df) == [(user, 1, 1, 0, 0, 0) for user in range(3)]


def test_anomaly_detection_flags_abnormal_metric_ratio_not_high_volume(spark, tmp_path):
    rng = np.random.default_rng(8)
    anomaly_day = datetime(2024, 1, 10)
    outage_day = datetime(2024, 1, 20)
    feed_rows, message_rows = [], []
    for day in (datetime(2023, 11, 2) + timedelta(days=n) for n in range(91)):
        for first_user in (0, 1000):
            user_count = 110 if day == anomaly_day else rng.integers(25, 120)
            if (day, first_user) == (outage_day, 0):
                continue
            for user in range(first_user, first_user + user_count):
                feed_rows += [feed_row(user, 1, "view", day)] * 2
                # The anomalous day still has as many likes as a normal low-traffic day.
                if day != anomaly_day or user < 1030:
                    feed_rows.append(feed_row(user, 1, "like", day))
                message_rows.append(message_row(user, day))
    user_countries = [(n, "Peru") for n in range(120)] + [
        (1000 + n, "Fiji") for n in range(120)
    ]
    location = write_tables(
        tmp_path,
        feed_actions=[
            *feed_rows,
            feed_row(5000, 1, "view", "2024-01-29"),
            feed_row(None, 1, "", None),
        ],
        message_actions=message_rows,
        user_profiles=[
            (user, user, datetime(2023, 1, 1), country, "ads")
            for user, country in user_countries
        ],
    )
    scored_df = queries.learned_metric_anomalies(spark, location)
    country_rows = scored_df.where("dimension = 'country'").collect()
    anomalies = {(row.segment, row.date): row for row in country_rows if row.is_anomaly}
    assert set(anomalies) == {("Fiji", anomaly_day.date())}
    assert anomalies["Fiji", anomaly_day.date()].lead_metric == "likes"
    assert anomalies["Fiji", anomaly_day.date()].expected == pytest.approx(110, rel=0.1)
    assert (
        max((row.score, row.date) for row in country_rows if row.segment == "Peru")[1]
        == outage_day.date()
    )
    assert [row.score >= 0 for row in country_rows if row.segment == "unknown"] == [
        True
    ] * 3


def test_anomaly_scoring_normalizes_segment_names_and_skips_only_outlier_dates(
    spark, tmp_path
):
    days = [datetime(2023, 3, 1) + timedelta(days=n) for n in range(0, 337, 2)]
    outlier_dates = ["1970-01-01", "2001-01-01", "2036-02-07"]
    name_variants = [("Peru", "ads"), ("PERU ", "Ads"), ("\tperu", " ads")]
    location = write_tables(
        tmp_path,
        feed_actions=[
            feed_row(user, 1, "view", day)
            for day in days + outlier_dates
            for user in range(3)
        ],
        user_profiles=[
            (n, n, days[0], *names) for n, names in enumerate(name_variants)
        ],
    )
    scored_pdf = queries.learned_metric_anomalies(spark, location).toPandas()
    days_scored = scored_pdf.groupby("segment").score.count().to_dict()
    assert days_scored == {"Peru": 337, "ads": 337, "all": 337}
    assert (scored_pdf.date.min(), scored_pdf.date.max()) == (
        date(2023, 3, 1),
        RUN_DATE,
    )


def test_forecast_uses_full_history_excluding_outlier_dates(spark, tmp_path):
    feed_rows = [feed_row(user, 1, "view", "2023-06-07") for user in range(9)]
    location = write_tables(
        tmp_path, feed_actions=[*feed_rows, feed_row(1, 1, "view", "1970-01-01")]
    )
    forecast_df = (
        queries.metric_forecast(spark, location)
        .where("metric = 'views'")
        .orderBy("date")
    )
    assert [round(row.forecast) for row in forecast_df.collect()] == [
        9,
        0,
        0,
        0,
        0,
        0,
        0,
    ]


def test_known_incidents_score_highest(spark, large_tables):
    scored_pdf = queries.learned_metric_anomalies(spark, large_tables).toPandas()
    app_pdf = scored_pdf[scored_pdf.dimension == "app"]
    assert (str(app_pdf.date.min()), len(app_pdf), scored_pdf.score.isna().sum()) == (
        "2023-10-09",
        115,
        0,
    )
    top_scores_pdf = app_pdf.nlargest(4, "score")
    assert sorted(map(str, top_scores_pdf.date)) == [
        "2023-11-14",
        "2023-11-28",
        "2023-12-09",
        "2023-12-19",
    ]
    assert top_scores_pdf.is_anomaly.all() and scored_pdf.is_anomaly.mean() < 0.06


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (queries.metric_forecast, 28),
        (queries.churn_prediction, 0),
        (queries.like_prediction, 0),
        (queries.user_behaviour_clusters, 0),
        (queries.learned_metric_anomalies, 0),
    ],
)
def test_empty_logs(spark, empty_tables, query, rows):
    assert len(query(spark, empty_tables).collect()) == rows
