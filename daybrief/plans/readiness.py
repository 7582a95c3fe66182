"""Check that scheduled reports have data for their comparison dates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybrief.functions.dates import COMPARED_OFFSETS, WINDOW_DAYS
from daybrief.functions.literals import lookup
from daybrief.operators.activity import filter_last_days
from daybrief.operators.newcomers import new_users_by_run
from daybrief.plans.catalog import REPORTS

_EXPLODE_OFFSETS_SQL = f"explode(array{COMPARED_OFFSETS}) AS days"


def check_readiness(activity_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Flag whether data is ``present`` per report, run date, required series and comparison date.

    ``ready`` is true when all of a run's required data is present, so it would pass its own check.
    Only the date range needed by the listed runs is read from the logs.
    """
    series_by_report = {name: list(report.series) for name, report in REPORTS.items()}
    required_df = (
        runs_df.select("report", "run_date")
        .distinct()
        .withColumn(
            "series", F.explode(lookup(series_by_report, "report", "array<string>"))
        )
        .selectExpr("*", _EXPLODE_OFFSETS_SQL)
        .selectExpr("report", "run_date", "series", "run_date - days AS date")
    )
    first_run, last_run = runs_df.agg(F.min("run_date"), F.max("run_date")).first()
    if first_run is None:
        return required_df.selectExpr("*", "false AS present", "false AS ready")

    activity_dates_df = (
        filter_last_days(
            activity_df, last_run, (last_run - first_run).days + WINDOW_DAYS
        )
        .groupBy("date")
        .agg(F.expr("array_append(collect_set(service), 'active_users') AS held"))
        .selectExpr("date", "explode(held) AS series")
        .selectExpr("*", _EXPLODE_OFFSETS_SQL)
        .selectExpr("date + days AS run_date", "series", "date")
    )
    new_user_dates_df = new_users_by_run(activity_df, first_run, last_run).selectExpr(
        "run_date", "'new_users' AS series", "date"
    )
    available_df = activity_dates_df.unionByName(new_user_dates_df).withColumn(
        "held", F.lit(True)
    )
    return (
        required_df.join(available_df, ["run_date", "series", "date"], "left")
        .selectExpr(
            "report", "run_date", "series", "date", "held IS NOT NULL AS present"
        )
        .withColumn(
            "ready", F.min("present").over(Window.partitionBy("report", "run_date"))
        )
    )
