"""User-to-user graph edges derived from the message log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_valid_messages(messages: DataFrame) -> DataFrame:
    """Keep messages between two distinct, non-null users; add their ids as ``low`` and ``high``."""
    return messages.filter("user_id <> receiver_id").selectExpr(
        "*",
        "least(user_id, receiver_id) AS low",
        "greatest(user_id, receiver_id) AS high",
    )


def aggregate_conversations(messages: DataFrame) -> DataFrame:
    """Count messages per (``low``, ``high``) user pair and flag pairs where both users sent one."""
    return (
        filter_valid_messages(messages)
        .groupBy("low", "high")
        .agg(
            F.expr("count(*) AS messages"),
            F.expr("min(user_id) <> max(user_id) AS is_mutual"),
        )
    )
