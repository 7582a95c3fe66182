"""Reply counts and reply latency for the messenger."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybrief.functions.clock import SECOND, to_micros
from daybrief.network.edges import filter_valid_messages
from daybrief.operators.activity import filter_valid_activity
from daybrief.operators.ranking import exact_percentiles
from daybrief.operators.timeline import with_previous_row
from daybrief.sources.scratch import materialize

PERCENTILES = (50, 90)


def reply_times(messages: DataFrame) -> DataFrame:
    """Count distinct messages, conversations and replies per date, with exact delay percentiles.

    A reply is a message that directly follows one from the other participant, with no time limit.
    """
    sent = filter_valid_messages(filter_valid_activity(messages)).select(
        "low", "high", "user_id", "date", to_micros().alias("at")
    )
    with_previous = with_previous_row(sent, ["low", "high"], tiebreak=["user_id"])
    delay_expr = "if(previous.user_id <> user_id, at - previous.at, NULL) AS delay"
    delays = materialize(
        with_previous.selectExpr("date", "low", "high", delay_expr), "replies"
    )
    counts = delays.groupBy("date").agg(
        F.expr("count(*) AS messages"),
        F.expr("count(DISTINCT low, high) AS conversations"),
        F.expr("count(delay) AS replies"),
    )
    percentiles = exact_percentiles(delays, ["date"], "delay", PERCENTILES).selectExpr(
        "date",
        *(f"p{percent} / {SECOND} AS p{percent}_seconds" for percent in PERCENTILES),
    )
    return counts.join(percentiles, "date", "left")
