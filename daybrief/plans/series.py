"""Daily metric series used by the reports.

Each series has one row per date with data in its log; dates without activity are omitted rather
than zero-filled. The functions aggregate all input dates, so a run first filters its logs with
``filter_last_days``.

``row_counts`` maps additional count columns to the SQL conditions they count. Like ``posts``, these
columns require raw rows and are null for archived dates.
"""

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybrief.functions import measures as m
from daybrief.functions.dates import LOOKBACK_DAYS, WINDOW_DAYS, days_before, on_dates
from daybrief.operators.activity import with_date, filter_last_days
from daybrief.operators.newcomers import first_seen, new_users_by_run
from daybrief.operators.totals import aggregate_period_totals, preaggregate_by_id
from daybrief.plans.catalog import Report

FEED_COLUMNS = ("users_feed", "views", "likes", "ctr", "events", "posts", "lpu")
MESSAGE_COLUMNS = ("users_message", "messages", "mpu")
APP_COLUMNS = (*FEED_COLUMNS, *MESSAGE_COLUMNS, "new_users", "users", "events_app")

_PLACEHOLDER_COUNT_COLUMN = "stand_ins"


def feed_summary(
    feed_df: DataFrame, row_counts: Mapping[str, str] | None = None
) -> DataFrame:
    """Compute daily users, views, likes and click-through rate."""
    weight = m.row_weight_sql(feed_df)
    extra_counts = _with_archive_count(feed_df, row_counts)
    agg_exprs = [m.users(), m.views(weight), m.likes(weight)]
    agg_exprs += [
        m.count_where(condition, name) for name, condition in extra_counts.items()
    ]
    daily_df = _with_date(feed_df).groupBy("date").agg(*agg_exprs)
    return _nullify_archived_metrics(daily_df, *extra_counts).withColumn(
        "ctr", m.feed_ctr()
    )


def compute_feed_engagement(feed_df: DataFrame) -> DataFrame:
    """Compute daily feed users, views, likes, CTR, events, distinct posts and likes per user."""
    return compute_app_totals(feed_df.withColumn("service", F.lit("feed"))).select(
        "date", *FEED_COLUMNS
    )


def compute_message_engagement(messages_df: DataFrame) -> DataFrame:
    """Compute daily senders, messages and messages per sender."""
    message_count = F.expr("count(user_id) AS messages")
    daily_df = (
        _with_date(messages_df)
        .groupBy("date")
        .agg(m.users("users_message"), message_count)
    )
    return with_message_ratio(daily_df)


def active_users(activity_df: DataFrame) -> DataFrame:
    """Count distinct users per date across both services."""
    return _with_date(activity_df).groupBy("date").agg(m.users())


def new_users(
    activity_df: DataFrame,
    run_date: date,
    window_days: int = WINDOW_DAYS,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Count new users in the report window by their first-seen date within the lookback period."""
    return (
        first_seen(activity_df, run_date, window_days, lookback_days)
        .filter("is_new")
        .groupBy(F.expr("first_date AS date"))
        .agg(F.expr("count(*) AS new_users"))
    )


def compute_app_totals(
    activity_df: DataFrame, row_counts: Mapping[str, str] | None = None
) -> DataFrame:
    """Compute daily app metrics except ``new_users``; each is null on dates missing from its log."""
    extra_counts = _with_archive_count(activity_df, row_counts)
    totals_df = aggregate_period_totals(
        preaggregate_by_id(_with_date(activity_df), "date", **extra_counts),
        "date",
        row_counts=extra_counts,
    )
    feed_count_cols = ("users_feed", "views", "likes", "posts")
    counts_df = totals_df.selectExpr(
        "date",
        "users",
        *(f"if(has_feed, {name}, NULL) AS {name}" for name in feed_count_cols),
        *(
            f"if(has_messages, {name}, NULL) AS {name}"
            for name in ("users_message", "messages")
        ),
        *extra_counts,
    )
    metrics_df = with_message_ratio(
        _with_feed_ratios(_nullify_archived_metrics(counts_df, "posts", *extra_counts))
    )
    return metrics_df.withColumn("events_app", F.expr("events + messages"))


def build_feed_daily(
    feed_df: DataFrame,
    run_date: date,
    window_days: int = WINDOW_DAYS,
    row_counts: Mapping[str, str] | None = None,
) -> DataFrame:
    """Build the daily table for one run of the feed report."""
    return feed_summary(filter_last_days(feed_df, run_date, window_days), row_counts)


def build_app_daily(
    activity_df: DataFrame,
    run_date: date,
    window_days: int = WINDOW_DAYS,
    lookback_days: int = LOOKBACK_DAYS,
    only: Collection[date] | None = None,
    row_counts: Mapping[str, str] | None = None,
    history: DataFrame | None = None,
) -> DataFrame:
    """Build the daily table for one run of the app report, combining its four series by date.

    Dates missing from one series are kept, with nulls in that series' columns. ``only`` restricts
    the table, and its exact distinct counts, to a subset of the window's dates. If ``history`` is
    provided, it supplies the first-seen dates and ``activity_df`` only needs to cover the window.
    """
    window_df = filter_last_days(activity_df, run_date, window_days)
    lookback_df = activity_df if history is None else history
    return (
        compute_app_totals(
            window_df if only is None else window_df.filter(on_dates(only)), row_counts
        )
        .join(
            new_users(lookback_df, run_date, window_days, lookback_days), "date", "left"
        )
        .select("date", *APP_COLUMNS, *(row_counts or ()))
    )


def build_app_daily_by_run(
    activity_df: DataFrame,
    history: DataFrame,
    run_dates: Collection[date],
    row_counts: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return the ``build_app_daily`` table per ``run_date``, aggregating shared dates only once."""
    day_offsets = range(1, WINDOW_DAYS + 1)
    window_dates = {
        days_before(run_date, offset)
        for run_date in run_dates
        for offset in day_offsets
    }
    new_users_df = new_users_by_run(history, min(run_dates), max(run_dates))
    return (
        compute_app_totals(
            with_date(activity_df).filter(on_dates(window_dates)), row_counts
        )
        .withColumn("age", F.explode(F.lit(list(day_offsets))))
        .withColumn("run_date", F.date_add("date", "age"))
        .filter(F.col("run_date").isin(list(run_dates)))
        .join(new_users_df, ["run_date", "date"], "left")
        .select("run_date", "date", *APP_COLUMNS, *(row_counts or ()))
    )


def derive_feed_daily(app_daily_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Derive the feed report's daily table from the app report's without rescanning the feed."""
    feed_daily_df = app_daily_df.filter("users_feed IS NOT NULL")
    counts_df = feed_daily_df.selectExpr(
        "date", "users_feed AS users", "views", "likes", *extra_cols
    )
    return counts_df.withColumn("ctr", m.feed_ctr())


def filter_complete_days(daily_df: DataFrame, report: Report) -> DataFrame:
    """Keep only the dates present in all of the report's series."""
    return daily_df.dropna(subset=list(report.series.values()))


def with_message_ratio(daily_df: DataFrame) -> DataFrame:
    """Add ``mpu``, the number of messages per sender."""
    return daily_df.withColumn("mpu", m.ratio("messages", "users_message"))


def _with_feed_ratios(daily_df: DataFrame) -> DataFrame:
    return daily_df.withColumns(
        {
            "ctr": m.ctr(),
            "events": F.expr("views + likes"),
            "lpu": m.ratio("likes", "users_feed"),
        }
    )


def _with_archive_count(
    log_df: DataFrame, row_counts: Mapping[str, str] | None
) -> dict[str, str]:
    archive_conditions = (
        {_PLACEHOLDER_COUNT_COLUMN: f"{m.SUMMARISED_ROWS} IS NOT NULL"}
        if m.row_weight_sql(log_df)
        else {}
    )
    return {**(row_counts or {}), **archive_conditions}


def _nullify_archived_metrics(daily_df: DataFrame, *columns: str) -> DataFrame:
    if _PLACEHOLDER_COUNT_COLUMN not in columns:
        return daily_df
    masked_cols = {
        name: F.expr(f"if({_PLACEHOLDER_COUNT_COLUMN} = 0, {name}, NULL)")
        for name in columns
    }
    return daily_df.withColumns(masked_cols).drop(_PLACEHOLDER_COUNT_COLUMN)


def _with_date(log_df: DataFrame) -> DataFrame:
    return with_date(log_df).filter("date IS NOT NULL")
