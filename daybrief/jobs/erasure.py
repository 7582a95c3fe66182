"""Find and erase all stored data for a list of accounts.

Two directory layouts are supported: the activity table with its summaries, and a copy of both logs
and the profiles. The copy can be read as ``Location(output, date_column="date")``. Accounts are
also erased from the daily user sets and the calendar derived from either layout.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybrief.functions import measures as m
from daybrief.functions.dates import on_dates
from daybrief.jobs.audiences import UserSetStore
from daybrief.jobs.layout import recover_revision
from daybrief.jobs.upkeep import UserStore
from daybrief.jobs.user_calendar import CalendarStore
from daybrief.operators.accounts import flag_accounts, exclude_accounts
from daybrief.operators.activity import combine_logs
from daybrief.sources import files, schemas, sinks
from daybrief.sources.account_filters import AccountBloomFilters
from daybrief.sources.activity_store import ERASED_ACCOUNTS, RAW_ROWS, SUMMARIES
from daybrief.sources.revisions import DatedTable, Revision
from daybrief.sources.scratch import Scratch
from daybrief.sources.tables import Source, read_feed, read_messages, read_profiles

FEED, MESSAGES = (
    DatedTable(f"{log.name}.parquet", f"{log.ddl}, date date")
    for log in (schemas.FEED_ACTIONS, schemas.MESSAGE_ACTIONS)
)
PROFILES = DatedTable("user_profiles.parquet", schemas.USER_PROFILES.ddl, is_whole=True)

_COPIED_MARKER = "_COPIED"
_COPY = (FEED, MESSAGES, PROFILES)
_ACTIVITY = (RAW_ROWS, SUMMARIES)


def store_tables(spark: SparkSession, location: Source, output: str) -> None:
    """Copy both logs (partitioned by date) and the profiles, unless a complete copy exists."""
    if files.exists(spark, f"{output}/{_COPIED_MARKER}"):
        return
    feed = read_feed(spark, location, "os", "loaded_at")
    messages = read_messages(spark, location, "receiver_id", "os", "loaded_at")
    sinks.replace_table(feed, f"{output}/{FEED.name}", "date")
    sinks.replace_table(messages, f"{output}/{MESSAGES.name}", "date")
    sinks.overwrite(read_profiles(spark, location), f"{output}/{PROFILES.name}")
    files.mark(spark, f"{output}/{_COPIED_MARKER}")


def index_accounts(spark: SparkSession, output: str) -> int:
    """Update the per-file account Bloom filters and return the number of files scanned.

    Lookups and erasures are correct without this index, but must then scan every file.
    """
    partitioned_tables = [
        table for table in _tables(spark, output) if not table.is_whole
    ]
    return sum(
        AccountBloomFilters(spark, output, table).update()
        for table in partitioned_tables
    )


def find_accounts(accounts: DataFrame, output: str) -> DataFrame:
    """Return all stored rows whose user or receiver matches a ``user_id`` in ``accounts``.

    ``stored_in`` identifies the source table. Columns missing from that table are null.
    """
    ids = _distinct_ids(accounts, Scratch(accounts.sparkSession, "accounts"))
    return _find_account_rows(ids, output).drop("by_account", "to_account")


def find_user_stores(
    spark: SparkSession, path: str, required: bool = True
) -> list[UserStore]:
    """Return the user set and calendar stores that exist under ``path``."""
    stores = [UserSetStore(spark, path), CalendarStore(spark, path)]
    existing_stores = [store for store in stores if store.exists()]
    if required and not existing_stores:
        raise ValueError(f"{path} holds neither sets of users nor a calendar")
    return existing_stores


def erase_derived(accounts: DataFrame, path: str) -> None:
    """Erase accounts from only the user sets and calendar, for use with externally managed logs."""
    spark = accounts.sparkSession
    scratch = Scratch(accounts.sparkSession, "erasure")
    stores = find_user_stores(spark, path)
    ids = _distinct_ids(accounts, scratch)
    for store in stores:
        store.erase(ids)
    scratch.discard(ids)


def erase_accounts(
    accounts: DataFrame, output: str, derived_paths: Sequence[str] = ()
) -> DataFrame:
    """Delete the rows of each ``user_id`` in ``accounts`` and clear receiver references to it.

    Returns the logs' ``rows_deleted`` and ``receivers_cleared`` counts for each affected ``date``.
    Null, unknown and duplicate IDs are tolerated. Only partitions with a matching ID are rewritten,
    and no copy of their old rows is retained. Rerun an interrupted erasure to complete it.
    An activity table records the erased IDs and excludes them from later loads, as do the user sets
    and calendars in ``output`` and ``derived_paths``.
    """
    spark = accounts.sparkSession
    scratch = Scratch(accounts.sparkSession, "erasure")
    stores = find_user_stores(spark, output, required=False)
    stores += [
        store for path in derived_paths for store in find_user_stores(spark, path)
    ]
    tables = _tables(spark, output)
    ids = _distinct_ids(accounts, scratch)
    changes = {}
    if tables == _ACTIVITY:
        revision = recover_revision(spark, output)
        erased_ids = ERASED_ACCOUNTS.read(spark, output)
        if not ids.subtract(erased_ids).isEmpty():
            changes[ERASED_ACCOUNTS] = erased_ids.union(ids).distinct(), [None]
    else:
        revision = Revision(spark, output, *tables)
        revision.publish()

    weight = "coalesce(log_rows, 1)" if SUMMARIES in tables else None
    erasure_counts = scratch.save(
        _find_account_rows(ids, output)
        .groupBy("stored_in", "date")
        .agg(
            m.count_where("by_account", "rows_deleted", weight),
            m.count_where("NOT by_account", "receivers_cleared"),
        )
    )
    affected_partitions = erasure_counts.collect()
    for table in tables:
        if dates := [
            row.date for row in affected_partitions if row.stored_in == table.name
        ]:
            df = table.read(spark, output)
            df = df if table.is_whole else df.filter(on_dates(dates))
            changes[table] = exclude_accounts(df, ids), dates
    if changes:
        revision.stage(changes)
        revision.publish()
    for bloom_filters in (
        AccountBloomFilters(spark, output, table) for table in tables
    ):
        if bloom_filters.exist():
            bloom_filters.update()
    for store in stores:
        store.erase(ids)
    scratch.discard(ids)
    log_counts = erasure_counts.filter(F.col("stored_in") != PROFILES.name)
    return log_counts.groupBy("date").agg(
        *m.sum_columns("rows_deleted", "receivers_cleared")
    )


def daily_metrics_after_erasure(erasure_counts: DataFrame, output: str) -> DataFrame:
    """Join ``erasure_counts`` with daily metrics recomputed from the copied logs."""
    spark = erasure_counts.sparkSession
    activity = combine_logs(FEED.read(spark, output), MESSAGES.read(spark, output))
    daily_metrics = activity.groupBy("date").agg(
        m.users(), m.views(), m.likes(), m.messages()
    )
    return (
        erasure_counts.join(daily_metrics, "date", "full")
        .filter("date IS NOT NULL")
        .fillna(0)
    )


def _tables(spark: SparkSession, output: str) -> tuple[DatedTable, ...]:
    is_copy = files.exists(spark, f"{output}/{_COPIED_MARKER}")
    is_activity = files.exists(spark, f"{output}/{RAW_ROWS.name}")
    if is_copy and is_activity:
        raise ValueError(
            f"{output} holds both an activity table and copied logs; keep them apart"
        )
    if not is_copy and not is_activity:
        raise ValueError(
            f"{output} holds no tables of this job; store them there first"
        )
    return _COPY if is_copy else _ACTIVITY


def _distinct_ids(accounts: DataFrame, scratch: Scratch) -> DataFrame:
    return scratch.save(
        accounts.selectExpr("bigint(user_id) AS id").dropna().distinct()
    )


def _find_account_rows(ids: DataFrame, output: str) -> DataFrame:
    spark = ids.sparkSession
    matched_dfs = (
        flag_accounts(
            AccountBloomFilters(spark, output, table).rows_to_search(ids), ids
        )
        .filter("by_account OR to_account")
        .select(F.lit(table.name).alias("stored_in"), "*")
        for table in _tables(spark, output)
    )
    return reduce(lambda acc, df: acc.unionByName(df, True), matched_dfs)
