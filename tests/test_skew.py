"""Test that shuffle partitions stay balanced when a third of the rows share one key."""

import duckdb
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybrief.operators.accounts import exclude_accounts
from daybrief.registry import get_named_queries
from daybrief.sources.scratch import Scratch
from daybrief.sources.tables import read_activity_all_columns
from tests.support import (
    max_partition_share,
    settings,
    measure_shuffle_partition_sizes,
    write_tables,
)

NUM_ROWS = 90_000
NUM_PARTITIONS = 16
LARGE_TABLE_CONF = {
    "spark.sql.shuffle.partitions": str(NUM_PARTITIONS),
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def skewed_tables(tmp_path_factory) -> str:
    """Write synthetic logs where one user, post and conversation each have a third of the rows."""
    location = write_tables(tmp_path_factory.mktemp("skewed"))
    base_sql = f"""(SELECT n,
                       if(n % 3 = 0, 1, 10 + hash(n) % 20000)::BIGINT AS user_id,
                       if(n % 3 = 0, 2, 10 + hash(-n) % 20000)::BIGINT AS other,
                       TIMESTAMP '2024-01-29' + to_microseconds(n * 1900001) AS time,
                       'web' AS os,
                       time AS loaded_at
                FROM range({NUM_ROWS}) AS numbers (n))"""
    table_queries = {
        "feed_actions": f"""SELECT *, other AS post_id, if(n % 5 < 2, 'like', 'view') AS action
                            FROM {base_sql}""",
        "message_actions": f"SELECT *, other AS receiver_id FROM {base_sql}",
        "user_profiles": f"""SELECT n AS version_id, user_id, time AS valid_from,
                                    'Peru' AS country, 'ads' AS source
                             FROM {base_sql} WHERE n % 7 = 0""",
        "feed_posts": """SELECT range AS post_id, TIMESTAMP '2024-01-01' AS published_at,
                                'news' AS topic, '' AS title FROM range(20010)""",
    }
    for name, sql in table_queries.items():
        duckdb.sql(f"COPY ({sql}) TO '{location}/{name}.parquet'")
    return location


def test_partition_share_detects_skew_when_repartitioning_by_user(spark, skewed_tables):
    with settings(spark, LARGE_TABLE_CONF):
        feed_df = spark.read.parquet(f"{skewed_tables}/feed_actions.parquet")
        assert (
            max_partition_share(
                measure_shuffle_partition_sizes(feed_df.repartition("user_id"))
            )
            > 4 / NUM_PARTITIONS
        )


@pytest.mark.parametrize(
    "name",
    [
        "app_scorecard",
        "burst_accounts",
        "distinct_user_days",
        "like_view_attribution",
        "message_reply_times",
        "new_user_funnel",
        "new_user_referral_chains",
        "peak_concurrent_users",
        "post_age_curve",
        "segment_cube",
        "segment_scorecard",
        "user_sessions",
    ],
)
def test_shuffles_stay_balanced(spark, skewed_tables, monkeypatch, name):
    shuffle_sizes, original_save = [], Scratch.save

    def measure_and_save(scratch: Scratch, df: DataFrame) -> DataFrame:
        shuffle_sizes.extend(measure_shuffle_partition_sizes(df))
        return original_save(scratch, df)

    monkeypatch.setattr(Scratch, "save", measure_and_save)
    with settings(spark, LARGE_TABLE_CONF):
        result_df = get_named_queries()[name](spark, skewed_tables)
        shuffle_sizes.extend(measure_shuffle_partition_sizes(result_df))
    assert max_partition_share(shuffle_sizes) < 2 / NUM_PARTITIONS


@pytest.mark.parametrize("first_listed", [2, 3])
def test_excluding_large_account_list_avoids_skew(spark, skewed_tables, first_listed):
    accounts_df = spark.range(first_listed, first_listed + 300_000, 2)
    activity_df = read_activity_all_columns(spark, skewed_tables)
    with settings(spark, LARGE_TABLE_CONF):
        remaining_df = exclude_accounts(activity_df, accounts_df)
        shuffle_sizes = measure_shuffle_partition_sizes(remaining_df)
    assert (
        len(shuffle_sizes) >= 3
        and max_partition_share(shuffle_sizes) < 2 / NUM_PARTITIONS
    )

    def is_excluded_sql(column: str) -> str:
        return f"({column} >= {first_listed} AND {column} % 2 = {first_listed % 2})"

    masked_receiver_id = F.expr(
        f"if({is_excluded_sql('receiver_id')}, NULL, receiver_id)"
    )
    expected_df = activity_df.filter(f"NOT {is_excluded_sql('user_id')}").withColumn(
        "receiver_id", masked_receiver_id
    )
    assert (
        remaining_df.exceptAll(expected_df).isEmpty()
        and remaining_df.count() == expected_df.count()
    )
