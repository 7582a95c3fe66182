"""Tests for the table-valued functions that expose the daily tables to ad hoc SQL."""

from datetime import date

import pytest
from pyspark.errors import AnalysisException

from daybrief.jobs.layout import store_activity
from daybrief.plans import queries
from daybrief.plans.table_functions import DAILY_TABLES
from daybrief.sources.tables import Location, read_activity_all_columns
from tests.support import list_parquet_files, collect_sorted_rows, unreadable


@pytest.mark.parametrize("name", DAILY_TABLES)
def test_table_function_matches_named_query(spark, awkward_tables, name):
    run_date = date(2024, 1, 30)
    actual_df = queries.sql_over_metrics(
        spark, awkward_tables, run_date, f"FROM {name}(:run_date)"
    )
    expected_df = getattr(queries, name)(spark, awkward_tables, run_date)
    assert (
        actual_df.dtypes == expected_df.dtypes
        and collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df) != []
    )


def test_table_function_prunes_date_partitions(spark, handmade_tables, output):
    store_activity(read_activity_all_columns(spark, handmade_tables), output)
    sql = "SELECT sum(views) FROM Feed_Summary_Daily(run_date => DATE '2024-01-31')"
    total_views_df = queries.sql_over_logs(spark, Location(output, "activity"), sql)
    with unreadable(list_parquet_files(f"{output}/activity/date=2024-01-22")):
        assert collect_sorted_rows(total_views_df) == [(9,)]


def test_temp_functions_and_views_are_dropped_after_failed_query(
    spark, handmade_tables
):
    session = spark.newSession()
    function_call = "app_metrics_daily(DATE '2024-01-31')"
    with pytest.raises(AnalysisException, match="nothing"):
        queries.sql_over_logs(
            session, handmade_tables, f"SELECT nothing FROM {function_call}"
        )
    assert not session.catalog.functionExists("app_metrics_daily")
    assert not session.catalog.tableExists("daybrief_activity")
