"""Tests for reading tables from each location type and for the storage helpers."""

import re
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import functions as F

from daybrief.jobs.layout import store_activity
from daybrief.operators.activity import filter_by_load_time
from daybrief.plans import queries
from daybrief.sources.adhoc import query_logs
from daybrief.sources.schemas import FEED_ACTIONS, SchemaError, conform_to_schema
from daybrief.sources.scratch import Scratch, new_scratch_path
from daybrief.sources.sinks import SnapshotTable, read_snapshot, replace_partition
from daybrief.sources.tables import Location, read_activity, read_feed
from tests.handmade import APP_TEXT, FEED, FEED_TEXT, MESSAGES
from tests.support import get_physical_plan, collect_sorted_rows

LOG_TABLES = ("feed_actions", "message_actions")


def get_partition_filter_ranges(plan: str) -> list[tuple[str, str]]:
    return re.findall(r"PartitionFilters: \[[^]]*>= ([\d-]+)[^]]*<= ([\d-]+)", plan)


@pytest.fixture
def feed(spark, handmade_tables):
    return spark.read.parquet(f"{handmade_tables}/feed_actions.parquet")


def test_schema_error_names_missing_column(spark, feed, output):
    feed.drop("action").write.parquet(f"{output}/feed_actions.parquet")
    with pytest.raises(SchemaError, match="feed_actions lacks the column action"):
        read_feed(spark, output)


def test_optional_columns_are_required_only_when_requested(feed):
    minimal_df = feed.drop("os", "loaded_at")
    assert conform_to_schema(minimal_df, FEED_ACTIONS).columns == [
        "user_id",
        "post_id",
        "action",
        "time",
    ]
    with pytest.raises(SchemaError, match="loaded_at"):
        conform_to_schema(minimal_df, FEED_ACTIONS, ["loaded_at"])


def test_extra_columns_are_ignored_even_if_named_date(spark, feed, output):
    feed.withColumn("date", F.lit("soon")).write.parquet(
        f"{output}/feed_actions.parquet"
    )
    assert queries.feed_report_text(spark, output).first().text == FEED_TEXT


def test_conform_to_schema_widens_types_and_rejects_incompatible_types(feed):
    narrow_types_df = feed.withColumns(
        {"user_id": feed.user_id.cast("int"), "time": feed.time.cast("timestamp")}
    )
    assert (
        conform_to_schema(narrow_types_df, FEED_ACTIONS).dtypes
        == conform_to_schema(feed, FEED_ACTIONS).dtypes
    )
    with pytest.raises(SchemaError, match="time is string"):
        conform_to_schema(
            feed.withColumn("time", feed.time.cast("string")), FEED_ACTIONS
        )


@pytest.mark.parametrize("file_format", ["orc", "csv"])
def test_reads_non_parquet_formats(spark, handmade_tables, output, file_format):
    for name in LOG_TABLES:
        log_df = spark.read.parquet(f"{handmade_tables}/{name}.parquet")
        reordered_df = log_df.select(*reversed(log_df.columns))
        reordered_df.write.format(file_format).save(
            f"{output}/{name}.{file_format}", header=True
        )
    assert (
        queries.app_report_text(spark, Location(output, file_format)).first().text
        == APP_TEXT
    )


def test_reads_catalog_tables_with_partition_pruning(spark, handmade_tables):
    spark.sql("CREATE DATABASE product_logs")
    for name in LOG_TABLES:
        log_df = spark.read.parquet(f"{handmade_tables}/{name}.parquet")
        log_df.withColumn("day", F.to_date("time")).write.saveAsTable(
            f"product_logs.{name}", partitionBy="day"
        )
    location = Location("product_logs", "catalog", date_column="day")
    assert queries.app_report_text(spark, location).first().text == APP_TEXT
    plan = get_physical_plan(queries.feed_summary_daily(spark, location))
    assert get_partition_filter_ranges(plan) == [("2024-01-23", "2024-01-30")]
    assert query_logs(spark, location, "SELECT day FROM feed_actions").count() == len(
        FEED
    )


def test_activity_table_reports_prune_partitions_and_time_column(
    spark, handmade_tables, output
):
    for _ in range(2):
        stored_df = store_activity(read_activity(spark, handmade_tables), output)
    assert stored_df.count() == len(FEED) + len(MESSAGES)
    location = Location(output, "activity")
    assert queries.app_report_text(spark, location).first().text == APP_TEXT
    plan = get_physical_plan(queries.app_new_users_daily(spark, location))
    assert get_partition_filter_ranges(plan) == [("2023-11-02", "2024-01-30")] * 2
    assert "time:timestamp_ntz" not in plan


def test_load_time_filter_prunes_load_date_partitions(spark, handmade_tables, output):
    for name in LOG_TABLES:
        log_df = spark.read.parquet(f"{handmade_tables}/{name}.parquet")
        with_load_date_df = log_df.withColumn("landed", F.to_date("loaded_at"))
        with_load_date_df.write.parquet(
            f"{output}/{name}.parquet", partitionBy="landed"
        )
    load_time_range = datetime(2024, 1, 29, 11), datetime(2024, 1, 30, 11)
    pruned_df, unpartitioned_df = (
        filter_by_load_time(
            read_activity(spark, location, "loaded_at"), *load_time_range
        )
        for location in (Location(output, load_date_column="landed"), handmade_tables)
    )
    assert (
        get_partition_filter_ranges(get_physical_plan(pruned_df))
        == [("2024-01-29", "2024-01-30")] * 2
    )
    assert collect_sorted_rows(pruned_df.drop("load_date")) == collect_sorted_rows(
        unpartitioned_df
    )


def test_adhoc_sql_supports_parameters_and_ctes(spark, handmade_tables):
    sql = """WITH liked AS (SELECT * FROM feed_actions WHERE action = :action)
             SELECT '{ids}', count(DISTINCT user_id)
             FROM liked JOIN message_actions USING (user_id)"""
    assert collect_sorted_rows(
        query_logs(spark, handmade_tables, sql, {"action": "like"})
    ) == [("{ids}", 3)]


def test_invalid_sql_raises_and_leaves_session_unchanged(spark, handmade_tables):
    session = spark.newSession()
    session.range(3).createTempView("feed_actions")
    with pytest.raises(ParseException):
        query_logs(session, handmade_tables, "SELEKT 1")
    with pytest.raises(AnalysisException):
        query_logs(session, handmade_tables, "SELECT nothing FROM feed_actions")
    assert session.table("feed_actions").count() == 3
    assert not session.catalog.tableExists("message_actions")


def test_scratch_path_uses_cluster_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=cluster_context, conf={"spark.checkpoint.dir": "hdfs:///ck/"}
    )
    assert new_scratch_path(session, "job").startswith("hdfs:///ck/daybrief-job-")
    assert new_scratch_path(session, "job") != new_scratch_path(session, "job")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=cluster_context, conf={}), "job")


def test_scratch_deletes_only_its_own_tables(spark, feed):
    scratch = Scratch(spark, "test")
    first_df = scratch.advance(feed, feed)
    (path,) = first_df.inputFiles()
    second_df = scratch.advance(first_df, first_df.filter("action = 'like'"))
    assert not Path(path.removeprefix("file://")).exists()
    assert (feed.count(), second_df.count()) == (
        len(FEED),
        sum(row[2] == "like" for row in FEED),
    )


def test_snapshot_table_ignores_uncommitted_version(spark, output):
    assert SnapshotTable(spark, output, "id bigint").current().count() == 0
    SnapshotTable(spark, output, "id bigint").write(spark.range(1), 1)
    table = SnapshotTable(spark, output, "id bigint")
    for version in (2, 9, 10):
        table.write(spark.range(version), version)
    with pytest.raises(Exception, match="stopped"):
        table.write(
            spark.range(1).select(F.raise_error("stopped").cast("long").alias("id")), 11
        )
    assert (table.latest(), table.latest(before=10), table.current().count()) == (
        10,
        9,
        10,
    )
    assert read_snapshot(spark, output).count() == 10


def test_old_snapshots_expire_across_restarts(spark, tmp_path):
    table_dir = tmp_path / "a table"
    for version in range(7):
        SnapshotTable(spark, str(table_dir), "id bigint").write(
            spark.range(version), version
        )
    assert SnapshotTable(spark, str(table_dir), "id bigint").versions() == [4, 5, 6]
    assert len(list(table_dir.iterdir())) == 3


def test_replace_partition_rejects_path_traversal(feed, output):
    with pytest.raises(ValueError, match="may hold only"):
        replace_partition(feed, output, "delivery", "monday/../tuesday")
