"""Input audit for a run: total and incomplete row counts per date and log.

The counts are computed in the aggregation that builds the daily table, so they need no extra scan
and describe exactly the rows used by the report. Unlike accumulators, they also stay exact when
tasks are retried after an executor is lost.
"""

from functools import reduce

from pyspark.sql import DataFrame

from daybrief.functions import measures as m
from daybrief.plans.catalog import FEED, Report

_COMMON_CHECKS = {"row_count": "true", "without_user": "user_id IS NULL"}
_CHECKS = {
    "feed": {
        **_COMMON_CHECKS,
        "without_post": "post_id IS NULL",
        "without_action": "action IS NULL",
        "other_action": f"NOT {m.IS_VIEW_OR_LIKE}",
    },
    "message": _COMMON_CHECKS,
}


def row_counts(report: Report) -> dict[str, str]:
    """Map each audit column of a report's daily table to the SQL condition it counts."""
    if report is FEED:
        return {
            f"feed_{check}": condition for check, condition in _CHECKS["feed"].items()
        }
    return {
        f"{service}_{check}": f"service = '{service}' AND {condition}"
        for service, checks in _CHECKS.items()
        for check, condition in checks.items()
    }


def input_audit(daily_df: DataFrame, report: Report) -> DataFrame:
    """Reshape the audit columns into one row per ``date`` and ``service`` that has raw rows.

    Checks that do not apply to a service are null.
    """
    audit_dfs = (
        daily_df.selectExpr(
            "date",
            f"'{service}' AS service",
            *(f"{service}_{check} AS {check}" for check in checks),
        )
        for service, checks in _CHECKS.items()
        if service in report.series
    )
    return reduce(lambda acc, df: acc.unionByName(df, True), audit_dfs).filter(
        "row_count > 0"
    )
