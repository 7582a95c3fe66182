"""Named queries that run each analysis on the tables at a given location."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybrief.analysis import (
    audience,
    clickthrough,
    content,
    monitoring,
    presence,
    quality,
    retention,
    root_cause,
    segments,
)
from daybrief.defaults import FIRST_ALERT_DATE, FIRST_RUN_DATE, LAST_RUN_DATE, RUN_DATE
from daybrief.operators.newcomers import count_new_and_returning_users
from daybrief.sources.tables import (
    Source,
    read_activity,
    read_feed,
    read_messages,
    read_posts,
    read_profiles,
    read_report_runs,
)


def active_users_rolling(spark: SparkSession, location: Source) -> DataFrame:
    """Return exact rolling 1-, 7- and 30-day active user counts for each date."""
    return audience.rolling_active_users(read_activity(spark, location))


def service_overlap_daily(spark: SparkSession, location: Source) -> DataFrame:
    """Return the daily overlap between feed and messenger users."""
    return audience.service_overlap(read_activity(spark, location))


def calendar_rollup(spark: SparkSession, location: Source) -> DataFrame:
    """Return weekly, monthly and yearly totals, since daily distinct counts are not additive."""
    return audience.period_totals(read_activity(spark, location))


def growth_accounting_weekly(spark: SparkSession, location: Source) -> DataFrame:
    """Return weekly counts of new, retained, resurrected and churned users."""
    return audience.growth_accounting(read_activity(spark, location))


def user_activity_distribution(spark: SparkSession, location: Source) -> DataFrame:
    """Return the daily distribution of events per user."""
    return audience.activity_distribution(read_activity(spark, location))


def retention_cohorts(spark: SparkSession, location: Source) -> DataFrame:
    """Return the full retention triangle for daily cohorts."""
    return retention.cohort_retention(read_activity(spark, location))


def retention_by_source(
    spark: SparkSession, location: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Return cohort retention by acquisition source."""
    activity = read_activity(spark, location)
    profiles = read_profiles(spark, location)
    return retention.source_retention(activity, profiles, run_date)


def new_user_funnel(spark: SparkSession, location: Source) -> DataFrame:
    """Return the view -> like -> message funnel for new users in their first week."""
    return retention.first_week_funnel(read_activity(spark, location))


def activity_streaks(
    spark: SparkSession, location: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each user's longest and current streaks of consecutive active days."""
    return retention.streaks(read_activity(spark, location), run_date)


def user_sessions(spark: SparkSession, location: Source) -> DataFrame:
    """Sessionize user activity, splitting on gaps of more than 30 minutes."""
    return presence.sessions(read_activity(spark, location))


def session_metrics_daily(spark: SparkSession, location: Source) -> DataFrame:
    """Return daily session frequency and duration metrics."""
    return presence.session_summary(read_activity(spark, location))


def peak_concurrent_users(spark: SparkSession, location: Source) -> DataFrame:
    """Return daily peak concurrency, counting a user as online for five minutes after an event."""
    return presence.daily_peak_concurrency(read_activity(spark, location))


def post_change_daily(spark: SparkSession, location: Source) -> DataFrame:
    """Return day-over-day and week-over-week changes in views and likes for each post."""
    return content.post_changes(read_feed(spark, location))


def top_posts_daily(spark: SparkSession, location: Source) -> DataFrame:
    """The daily top ten of posts by views."""
    return content.top_posts(read_feed(spark, location), read_posts(spark, location))


def post_age_curve(spark: SparkSession, location: Source) -> DataFrame:
    """Return each topic's engagement decay by post age."""
    return content.views_by_post_age(
        read_feed(spark, location), read_posts(spark, location)
    )


def like_view_attribution(spark: SparkSession, location: Source) -> DataFrame:
    """Attribute each like to a view and return the delay between them."""
    return content.attribute_likes(read_feed(spark, location))


def ctr_confidence_daily(spark: SparkSession, location: Source) -> DataFrame:
    """Return daily click-through rate with its standard error."""
    return clickthrough.ctr_with_error(read_feed(spark, location))


def ctr_change_by_topic(spark: SparkSession, location: Source) -> DataFrame:
    """Decompose changes in click-through rate into mix and rate effects by topic."""
    feed = read_feed(spark, location)
    posts = read_posts(spark, location)
    return clickthrough.ctr_effects_by_topic(feed, posts)


def segment_scorecard(spark: SparkSession, location: Source) -> DataFrame:
    """Return a feed scorecard for each country and date."""
    return segments.country_scorecards(
        read_feed(spark, location), read_profiles(spark, location)
    )


def segment_cube(spark: SparkSession, location: Source) -> DataFrame:
    """Return a daily metrics cube over OS, country and source for dashboard filtering."""
    return segments.daily_cube(
        read_activity(spark, location, "os"), read_profiles(spark, location)
    )


def metric_change_root_cause(
    spark: SparkSession, location: Source, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the segments that contributed most to each metric change on yesterday's scorecard."""
    return root_cause.explain_metric_changes(
        read_activity(spark, location, "os"),
        read_profiles(spark, location),
        read_posts(spark, location),
        run_date,
    )


def log_quality_daily(spark: SparkSession, location: Source) -> DataFrame:
    """Return data quality metrics for each log and load date."""
    return quality.audit_loads(
        read_feed(spark, location, "os", "loaded_at"),
        read_messages(spark, location, "receiver_id", "os", "loaded_at"),
    )


def feed_summary_cleaned(spark: SparkSession, location: Source) -> DataFrame:
    """Measure the impact of duplicates and misspelled actions on published daily feed metrics."""
    return quality.cleaned_feed_summary(read_feed(spark, location, "os"))


def late_row_restatement(spark: SparkSession, location: Source) -> DataFrame:
    """Measure how much late-arriving data each published report missed."""
    activity = read_activity(spark, location, "loaded_at")
    return quality.restate_run_counts(activity, read_report_runs(spark, location))


def new_users_restatement(
    spark: SparkSession,
    location: Source,
    first_run: date = FIRST_RUN_DATE,
    last_run: date = LAST_RUN_DATE,
) -> DataFrame:
    """Count the users each run reported as new who were active before its lookback window."""
    return count_new_and_returning_users(
        read_activity(spark, location), first_run, last_run
    )


def burst_accounts(spark: SparkSession, location: Source) -> DataFrame:
    """Return likely bot accounts and the views and likes they contribute to the reports."""
    return quality.detect_bursts(read_feed(spark, location))


def intraday_metrics(spark: SparkSession, location: Source) -> DataFrame:
    """Return metrics per 15-minute bucket, with day-over-day and week-over-week changes."""
    return monitoring.quarter_hour_metrics(read_activity(spark, location))


def hourly_metric_alerts(
    spark: SparkSession,
    location: Source,
    first: date = FIRST_ALERT_DATE,
    last: date = RUN_DATE,
) -> DataFrame:
    """Return hourly metric values that are outliers for their time of day."""
    return monitoring.hourly_alerts(read_activity(spark, location), first, last)
