"""Connected components of the graph of two-way conversations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybrief.network.edges import aggregate_conversations
from daybrief.operators.components import to_bidirectional_edges, connected_components
from daybrief.operators.skew import salted_join
from daybrief.sources.scratch import Scratch


def mutual_groups(messages: DataFrame) -> DataFrame:
    """Assign each sender or receiver to a connected component of two-way conversations.

    ``group_id`` is the smallest member id. Users with no such conversation form singleton groups.
    """
    scratch = Scratch(messages.sparkSession, "groups")
    pairs = scratch.save(aggregate_conversations(messages).drop("messages"))
    members = scratch.save(
        to_bidirectional_edges(pairs)
        .select("node")
        .distinct()
        .join(connected_components(pairs.filter("is_mutual"), scratch), "node", "left")
        .selectExpr("node AS user_id", "coalesce(component, node) AS component")
    )
    groups = members.groupBy("component").agg(
        F.expr("min(user_id) AS group_id"), F.expr("count(*) AS group_size")
    )
    return salted_join(members, groups, "component").drop("component")
