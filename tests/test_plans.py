"""Test the physical plan properties that determine whether the jobs scale."""

import re

import pytest

from daybrief.analysis import queries as analyses
from daybrief.plans import queries as reports
from daybrief.registry import get_named_queries
from daybrief.sources.scratch import Scratch
from tests.support import get_physical_plan, settings

READ_ONLY_QUERIES = {
    name: query
    for name, query in get_named_queries().items()
    if query.__module__ in (reports.__name__, analyses.__name__)
}


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    """Disable automatic broadcast joins so queries are planned as they would be for large inputs."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "999",
    }
    with settings(spark, conf_overrides):
        yield


@pytest.fixture
def all_plans(spark, small_tables, monkeypatch):
    """Return a function that gets the plans of a query's result and materialized intermediates."""
    intermediate_plans = []
    original_save = Scratch.save

    def record_and_save(scratch, df):
        intermediate_plans.append(get_physical_plan(df))
        return original_save(scratch, df)

    monkeypatch.setattr(Scratch, "save", record_and_save)
    return lambda query: "\n".join(
        [get_physical_plan(query(spark, small_tables)), *intermediate_plans]
    )


def get_file_scans(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan" in line]


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_no_cross_join_single_partition_or_python_udf(all_plans, name):
    plan = all_plans(READ_ONLY_QUERIES[name])
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python|InPandas|InArrow", plan
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_tables):
    (scan,) = get_file_scans(
        get_physical_plan(reports.feed_report_text(spark, small_tables))
    )
    assert "GreaterThanOrEqual(time,2024-01-23T00:00)" in scan
    assert "LessThan(time,2024-01-31T00:00)" in scan
    assert "struct<user_id:bigint,action:string,time:timestamp_ntz>" in scan


def test_lookback_reads_two_columns_and_shuffles_users_once(spark, small_tables):
    plan = get_physical_plan(reports.app_report_text(spark, small_tables))
    lookback_scans = [
        scan for scan in get_file_scans(plan) if "2023-11-02T00:00" in scan
    ]
    assert len(get_file_scans(plan)) == 4 and len(lookback_scans) == 2
    assert all(
        "struct<user_id:bigint,time:timestamp_ntz>" in scan for scan in lookback_scans
    )
    assert len(re.findall(r"Exchange hashpartitioning\(user_id#\w+, \d+\)", plan)) == 1


def test_scorecards_count_users_only_on_comparison_dates(spark, small_tables):
    for query in (reports.feed_scorecard, reports.app_scorecard):
        window_scans = [
            scan
            for scan in get_file_scans(get_physical_plan(query(spark, small_tables)))
            if "action" in scan
        ]
        assert any(
            "IN (2024-01-30,2024-01-29,2024-01-23)" in scan for scan in window_scans
        )


def test_feed_engagement_expands_each_row_at_most_twice(spark, small_tables):
    plan = get_physical_plan(reports.feed_engagement_daily(spark, small_tables))
    (projections,) = re.findall(r"Expand \[\[(.*?)\]\]", plan)
    assert len(projections.split("], [")) == 2


@pytest.mark.parametrize(
    "name", ["active_users_rolling", "activity_streaks", "retention_cohorts"]
)
def test_user_days_are_shuffled_once(all_plans, name):
    plan = all_plans(READ_ONLY_QUERIES[name])
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*user_id", plan)) == 1


def test_segment_scorecard_scans_feed_once_without_shuffling_raw_rows(all_plans):
    plan = all_plans(analyses.segment_scorecard)
    assert sum("feed_actions" in scan for scan in get_file_scans(plan)) == 1
    assert "SortMergeJoin" not in plan and plan.count("Exchange hashpartitioning") <= 8


def test_top_posts_applies_partial_group_limit_before_shuffle(all_plans):
    plan = all_plans(analyses.top_posts_daily)
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)
