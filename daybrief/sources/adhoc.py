"""Ad hoc SQL queries over the feed and message logs."""

import re
from collections.abc import Mapping
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from daybrief.sources.schemas import FEED_ACTIONS, MESSAGE_ACTIONS, conform_to_schema
from daybrief.sources.tables import Location, Source, load_as_stored, read_activity

# The union of both logs with a date column, for use in SQL function bodies.
ACTIVITY_VIEW = "daybrief_activity"


def query_logs(
    spark: SparkSession,
    location: Source,
    sql: str,
    parameters: dict | None = None,
    functions: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run Spark SQL against the ``feed_actions`` and ``message_actions`` logs at ``location``.

    ``parameters`` binds ``:name`` markers. ``functions`` maps each function name the query may call
    to the rest of its CREATE FUNCTION statement. Views and functions are registered only while the
    query is resolved, and existing temporary views with the same names are restored afterwards.
    An invalid query raises an exception.
    """
    views = {}
    for table in (FEED_ACTIONS, MESSAGE_ACTIONS):
        raw_df = load_as_stored(spark, Location.of(location), table)
        optional_cols = [name for name in table.optional if name in raw_df.columns]
        extra_cols = [
            f"`{name}`" for name in raw_df.columns if name.lower() not in table.columns
        ]
        views[table.name] = conform_to_schema(
            raw_df, table, optional_cols, keep=extra_cols
        )
    referenced_functions = set(functions or ()) & set(re.findall(r"\w+", sql.lower()))
    if referenced_functions:
        views[ACTIVITY_VIEW] = read_activity(spark, location)

    with ExitStack() as cleanup:
        for name, df in views.items():
            if _is_temporary_view(spark, name):
                cleanup.callback(spark.table(name).createOrReplaceTempView, name)
            else:
                cleanup.callback(spark.catalog.dropTempView, name)
            df.createOrReplaceTempView(name)
        for name in referenced_functions:
            spark.sql(f"CREATE TEMPORARY FUNCTION {name}{functions[name]}")
            cleanup.callback(spark.sql, f"DROP TEMPORARY FUNCTION {name}")
        return spark.sql(sql, parameters)


def _is_temporary_view(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name) and spark.catalog.getTable(name).isTemporary
