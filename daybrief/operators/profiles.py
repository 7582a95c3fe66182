"""Version selection and point-in-time lookups for user profiles.

Versions are ordered by ``valid_from``, then ``version_id``. Attribute values are not normalized;
only nulls and missing versions are replaced with ``unknown``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybrief.functions.clock import HOUR, floor_to, to_micros
from daybrief.operators.activity import filter_valid_activity
from daybrief.operators.skew import lookup_join
from daybrief.sources.scratch import Scratch

UNKNOWN = "unknown"


def get_earliest_version(profiles: DataFrame, *attributes: str) -> DataFrame:
    """Return the ``attributes`` of the earliest version for each user_id."""
    return _select_version(profiles, "min", attributes)


def get_latest_version(profiles: DataFrame, *attributes: str) -> DataFrame:
    """Return the ``attributes`` of the latest version for each user_id."""
    return _select_version(profiles, "max", attributes)


def with_attributes(df: DataFrame, user_attributes: DataFrame) -> DataFrame:
    """Left join ``user_attributes`` onto ``df``, which should have few rows per user."""
    attributes = [name for name in user_attributes.columns if name != "user_id"]
    return df.join(user_attributes, "user_id", "left").fillna(UNKNOWN, attributes)


def count_by_attribute_as_of(
    log: DataFrame, profiles: DataFrame, attribute: str, *counts: Column
) -> DataFrame:
    """Return partial action ``counts`` by user_id, date and ``attribute`` as of the event time.

    Profiles rarely change, so each user's events are pre-aggregated by hour unless a version takes
    effect in that hour. Hourly aggregates are matched to versions in a per-user window, whose size
    is bounded by the time range. Each hour with a change gets its own window and is matched by
    exact timestamp. Events are never joined to all of a user's versions, so the cost stays linear
    even when a user has many of both.
    """
    scratch = Scratch(log.sparkSession, "versions")
    versions = scratch.save(
        profiles.groupBy("user_id", to_micros("valid_from").alias("at"))
        .agg(
            F.expr(f"coalesce(max_by({attribute}, version_id), '{UNKNOWN}') AS becomes")
        )
        .withColumn("hour", floor_to("at", HOUR))
    )
    changed_hours = scratch.save(
        versions.groupBy("user_id", "hour")
        .agg(F.expr("max_by(becomes, at) AS after"))
        .withColumn(
            "before",
            F.lag("after", 1, UNKNOWN).over(
                Window.partitionBy("user_id").orderBy("hour")
            ),
        )
    )
    events = filter_valid_activity(log).select(
        "user_id", "date", "action", to_micros().alias("at")
    )
    events_with_hour = events.withColumn("hour", floor_to("at", HOUR))
    partial_counts = (
        lookup_join(
            events_with_hour, changed_hours.drop("after"), ["user_id", "hour"], "left"
        )
        .groupBy(
            "user_id",
            "date",
            "before",
            F.expr("if(before IS NULL, NULL, hour) AS changed_hour"),
            F.expr("if(before IS NULL, hour, at) AS at"),
        )
        .agg(*counts)
    )
    changes = versions.withColumnRenamed("hour", "changed_hour").unionByName(
        changed_hours.selectExpr("user_id", "hour AS at", "after AS becomes"),
        allowMissingColumns=True,
    )
    window = Window.partitionBy("user_id", "changed_hour").orderBy("at")
    effective_value = F.coalesce(
        F.last("becomes", ignorenulls=True).over(window), "before"
    )
    return (
        partial_counts.unionByName(changes, allowMissingColumns=True)
        .withColumn(attribute, F.coalesce(effective_value, F.lit(UNKNOWN)))
        .filter("becomes IS NULL")
        .drop("before", "changed_hour", "at", "becomes")
    )


def _select_version(
    profiles: DataFrame, agg_func: str, attributes: tuple[str, ...]
) -> DataFrame:
    version_expr = f"{agg_func}(struct(valid_from, version_id, {', '.join(attributes)})) AS version"
    selected = profiles.groupBy("user_id").agg(F.expr(version_expr))
    return selected.select("user_id", *(f"version.{name}" for name in attributes))
