"""Table definitions for the activity store and a unified reader for its two tiers.

Recent dates are stored as raw rows. Older dates are rolled up into one summary per user, which
preserves activity counts per service but drops post IDs and event times.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybrief.functions.measures import SUMMARISED_ROWS
from daybrief.sources import files
from daybrief.sources.revisions import DatedTable, Revision
from daybrief.sources.scope import Scope

RAW_ROWS = DatedTable(
    "activity",
    "load_number int, service string, user_id bigint, post_id bigint, action string,"
    " receiver_id bigint, os string, time timestamp_ntz, loaded_at timestamp_ntz, date date",
)
SUMMARIES = DatedTable(
    "activity_summaries",
    "user_id bigint, log_rows bigint, feed_rows bigint, views bigint, likes bigint,"
    " messages bigint, first_feed_load timestamp_ntz, first_message_load timestamp_ntz, date date",
)
ERASED_ACCOUNTS = DatedTable("erased_accounts", "erased_id bigint", is_whole=True)

# Unpivot a summary into up to four placeholder rows, each with the count for a service and action.
_PLACEHOLDER_ROWS_SQL = f"""stack(4, 'feed', 'view', views, first_feed_load,
                          'feed', 'like', likes, first_feed_load,
                          'feed', NULL, feed_rows - views - likes, first_feed_load,
                          'message', NULL, log_rows - feed_rows, first_message_load)
                 AS (service, action, {SUMMARISED_ROWS}, loaded_at)"""


class ArchivedDatesError(RuntimeError):
    """Raised when a job needs raw rows for ``dates`` that only have archived summaries."""

    def __init__(self, dates: list[date]):
        dates_text = ", ".join(map(str, dates[-8:])) + (
            " and earlier dates" if len(dates) > 8 else ""
        )
        super().__init__(
            f"the raw rows of {dates_text} are needed, but have been archived"
        )
        self.dates = dates


class UnfinishedRevisionError(RuntimeError):
    """Raised when a rewrite is incomplete, so some dates may be missing or duplicated."""


def create_maintenance_revision(spark: SparkSession, folder: str) -> Revision:
    """Create a revision that rewrites partitions of the activity store's tables together."""
    return Revision(spark, folder, RAW_ROWS, SUMMARIES, ERASED_ACCOUNTS)


def list_summarised_dates(spark: SparkSession, folder: str, scope: Scope) -> list[date]:
    """Return the archived dates within ``scope``, in ascending order."""
    if create_maintenance_revision(spark, folder).is_pending():
        raise UnfinishedRevisionError(
            f"an archiving or erasure in {folder} has not finished"
        )
    partition_values = files.list_partition_values(
        spark, f"{folder}/{SUMMARIES.name}", "date"
    )
    start, end = scope.dates
    return [
        day for day in map(date.fromisoformat, partition_values) if start <= day <= end
    ]


def read_raw_and_archived(spark: SparkSession, folder: str) -> DataFrame:
    """Union the raw rows with placeholders weighted by the number of archived rows they represent.

    A placeholder's ``loaded_at`` is the earliest load time for its user, date and service.
    """
    placeholders = SUMMARIES.read(spark, folder).selectExpr(
        "user_id", "date", _PLACEHOLDER_ROWS_SQL
    )
    return RAW_ROWS.read(spark, folder).unionByName(
        placeholders.filter(f"{SUMMARISED_ROWS} > 0"), True
    )
