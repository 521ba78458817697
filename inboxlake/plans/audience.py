"""Who may receive the next campaign of a list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlake.operators.events import events
from inboxlake.plans.activity import suppression_list
from inboxlake.plans.members import latest_members, member_rows, unsubscribe_rows
from inboxlake.sources.sync import read_sync

NOT_SUBSCRIBED = "not_subscribed"
UNSUBSCRIBED = "unsubscribed"
BOUNCED = "bounced"


def sendable(members: DataFrame, unsubscribes: DataFrame, suppressed: DataFrame) -> DataFrame:
    """``(list_id, member_id, email_address, may_send, reason)`` of every current member.

    An unsubscribe counts unless the member record changed after it: someone who
    subscribed again may be sent to. If either time is missing, it counts. Unsubscribes are
    reduced to one row per list and person first, so repeats change nothing.
    """
    left = unsubscribes.groupBy("list_id", F.col("email_id").alias("member_id")).agg(
        F.max("unsubscribed_at").alias("_left_at"), F.bool_or(F.col("unsubscribed_at").isNull()).alias("_undated"))
    bounced = suppressed.select(F.col("email_id").alias("member_id"), F.lit(True).alias("_bounced")).distinct()
    gone = F.col("_undated") | (F.col("_undated").isNotNull() & F.col("last_changed").isNull()) \
        | (F.col("_left_at") >= F.col("last_changed"))
    reason = F.when(~F.col("status").eqNullSafe("subscribed"), NOT_SUBSCRIBED).when(gone, UNSUBSCRIBED) \
        .when(F.col("_bounced"), BOUNCED)
    return members.join(left, ["list_id", "member_id"], "left").join(bounced, "member_id", "left").select(
        "list_id", "member_id", "email_address", reason.isNull().alias("may_send"), reason.alias("reason"))


def send_audience(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each current member may receive the next campaign of the list, and why not."""
    return sendable(latest_members(member_rows(read_sync(spark, source_dir, "member_sync"))),
                    unsubscribe_rows(read_sync(spark, source_dir, "unsubscribe_sync")),
                    suppression_list(events(read_sync(spark, source_dir, "activity_sync"))))
