"""Store exact daily user sets for each log to support queries over any date range.

Each batch appends only the users not yet stored for a date, and readers union that date's files.
Writes are append-only, so batches may arrive out of order, overlap, be replayed or fail partway.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from daybrief.functions.dates import LOOKBACK_DAYS, WINDOW_DAYS, on_dates
from daybrief.jobs.arrivals import process_since_watermark
from daybrief.jobs.upkeep import UserStore
from daybrief.operators import set_algebra, user_sets
from daybrief.operators.set_algebra import ActiveUsers, Audience
from daybrief.sources import files
from daybrief.sources.revisions import DatedTable
from daybrief.sources.scope import Scope
from daybrief.sources.scratch import Scratch
from daybrief.sources.sinks import build_partitioned_writer
from daybrief.sources.tables import Source

USER_SETS = DatedTable(
    "user_sets", "word bigint, feed bigint, message bigint, date date"
)

# Minimum number of active days in a date range for a user to count as regular.
REGULAR_MIN_DAYS = 4
MONTH_DAYS = 28


class UserSetStore(UserStore):
    """User erasure and compaction for the user sets stored in a directory."""

    table, column = USER_SETS, "date"

    def holding(self, df: DataFrame, ids: DataFrame) -> DataFrame:
        return user_sets.with_membership_bitmap(df, ids).filter(
            "(feed | message) & listed <> 0"
        )

    def without(self, df: DataFrame, ids: DataFrame) -> DataFrame:
        return (
            user_sets.with_membership_bitmap(df, ids)
            .selectExpr(
                "word", "date", "feed & ~listed AS feed", "message & ~listed AS message"
            )
            .filter("feed | message <> 0")
        )

    def merged(self, df: DataFrame) -> DataFrame:
        return user_sets.merge_bitmaps(df)


def add_activity(activity: DataFrame, output: str) -> None:
    """Merge feed and message activity into the user sets, reading only the affected dates."""
    spark = activity.sparkSession
    scratch = Scratch(activity.sparkSession, "user-sets")
    incoming = scratch.save(
        UserSetStore(spark, output).admit(user_sets.build_daily_bitmaps(activity))
    )
    dates = [day for (day,) in incoming.select("date").distinct().collect()]
    delta = user_sets.subtract_bitmaps(
        incoming, USER_SETS.read(spark, output).filter(on_dates(dates))
    )
    build_partitioned_writer(delta, "date", order="word").mode("append").parquet(
        _path(output)
    )
    scratch.discard(incoming)


def update_user_sets(spark: SparkSession, location: Source, output: str) -> None:
    """Merge rows loaded since the last watermark into the user sets."""
    process_since_watermark(
        spark, location, f"{_path(output)}_taken", partial(add_activity, output=output)
    )


def count_users(spans: DataFrame, output: str) -> DataFrame:
    """Add exact user counts for each row's inclusive ``first_date`` to ``last_date`` range.

    The added columns are ``users_feed``, ``users_message``, ``users`` (active in either log) and
    ``every_day_users`` (active on every calendar date in the range).
    """
    spark = spans.sparkSession
    dates = map(
        date.fromisoformat, files.list_partition_values(spark, _path(output), "date")
    )
    return user_sets.count_users_in_ranges(_stored(spark, output), list(dates), spans)


def list_users(spark: SparkSession, first: date, last: date, output: str) -> DataFrame:
    """Return the users active in a date range."""
    return user_sets.members(_stored(spark, output), first, last)


def explain_changes(
    spark: SparkSession,
    first: date,
    last: date,
    output: str,
    days_back: Sequence[int] = (1, 7),
) -> DataFrame:
    """Break down each date's change in active users into retained, gained and lost users."""
    return user_sets.compute_user_churn(_stored(spark, output), first, last, days_back)


def lifecycle(run_date: date) -> dict[str, Audience]:
    """Build lifecycle audiences comparing a run's window with the preceding month and lookback."""
    window = Scope.of_run(run_date, WINDOW_DAYS).dates
    prior_month = Scope.of_run(window[0], MONTH_DAYS).dates
    lookback = Scope.of_run(window[0], LOOKBACK_DAYS - WINDOW_DAYS).dates
    active_users = ActiveUsers(*window)
    prior_users = ActiveUsers(*lookback)
    feed_users = ActiveUsers(*window, "feed")
    message_users = ActiveUsers(*window, "message")
    return {
        "new": active_users - prior_users,
        "returned": (active_users & prior_users) - ActiveUsers(*prior_month),
        "regular": ActiveUsers(*window, min_days=REGULAR_MIN_DAYS),
        "lapsed": ActiveUsers(*prior_month, min_days=REGULAR_MIN_DAYS) - active_users,
        "feed_only": feed_users - message_users,
        "messenger_only": message_users - feed_users,
        "took_up_messenger": (message_users & prior_users)
        - ActiveUsers(*lookback, "message"),
    }


def list_members(
    spark: SparkSession, audiences: Mapping[str, Audience], output: str
) -> DataFrame:
    """Return the users in each named audience."""
    return set_algebra.members(_stored(spark, output), audiences)


def count_overlaps(
    spark: SparkSession, audiences: Mapping[str, Audience], output: str
) -> DataFrame:
    """Return the size of each named audience and its pairwise overlap with the others."""
    return set_algebra.count_audience_overlaps(_stored(spark, output), audiences)


def count_frequency(
    spark: SparkSession, first: date, last: date, output: str
) -> DataFrame:
    """Count users by their number of active days in a date range."""
    return set_algebra.compute_activity_frequency(_stored(spark, output), first, last)


def count_cohort_retention(
    spark: SparkSession, first: date, last: date, output: str
) -> DataFrame:
    """Count users first seen on each date in a range and those retained on each later date."""
    return set_algebra.compute_cohort_retention(_stored(spark, output), first, last)


def _stored(spark: SparkSession, output: str) -> DataFrame:
    if not files.exists(spark, _path(output)):
        raise FileNotFoundError(f"{output} holds no sets of users yet")
    UserSetStore(spark, output).require_settled()
    return USER_SETS.read(spark, output)


def _path(output: str) -> str:
    return f"{output}/{USER_SETS.name}"
