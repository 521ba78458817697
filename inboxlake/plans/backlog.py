"""Campaigns whose email activity has to be fetched again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlake.functions.time import window_bounds, window_id
from inboxlake.operators.events import events
from inboxlake.plans.campaigns import campaign_versions, latest_campaigns
from inboxlake.plans.extraction import EMAIL_FILE_PREFIX
from inboxlake.sources.sync import read_sync, read_table

SENT = ("sent", "sending")


def backlog(campaigns: DataFrame, calls: DataFrame, activity: DataFrame) -> DataFrame:
    """Sent campaigns whose activity was never fetched, or has events later than the last fetch.

    ``campaigns`` holds the latest record of each campaign and ``activity`` distinct events.
    Events without a time are not missed. Campaigns with nothing to fetch give no row.
    """
    requests = calls.where(F.col("endpoint") == "email_activity").groupBy("campaign_id", "request_id").agg(
        F.max(F.when((F.col("http_status") == 200) & F.col("body").isNotNull(), F.col("called_at"))).alias("at"))
    fetched = requests.groupBy("campaign_id").agg(
        F.max("at").cast("timestamp_ntz").alias("last_fetched_at"),
        F.count(F.when(F.col("at").isNull(), 1)).alias("failed_requests"))
    sent = campaigns.where(F.col("send_time").isNotNull() & F.col("campaign_status").isin(*SENT)) \
        .select("campaign_id", "send_time").join(fetched, "campaign_id", "left")
    # Counted per campaign before anything else is joined, so a busy campaign is one row from here on.
    missed = activity.where(F.col("event_time").isNotNull()).select("campaign_id", "event_time") \
        .join(sent.select("campaign_id", "last_fetched_at"), "campaign_id") \
        .where(F.col("last_fetched_at").isNull() | (F.col("event_time") > F.col("last_fetched_at"))) \
        .groupBy("campaign_id").agg(F.count(F.lit(1)).alias("missed_events"))
    reason = F.when(F.col("last_fetched_at").isNull(), "never_fetched").when(F.col("missed_events") > 0, "outdated")
    month = window_id(*window_bounds("send_time", F.lit(0)))
    return sent.join(missed, "campaign_id", "left").select(
        "campaign_id", "send_time", "last_fetched_at", F.coalesce("failed_requests", F.lit(0)).alias("failed_requests"),
        F.coalesce("missed_events", F.lit(0)).alias("missed_events"), reason.alias("reason"),
        F.concat(F.lit(EMAIL_FILE_PREFIX), "campaign_id", F.lit("_"), month, F.lit(".json")).alias("file_name")) \
        .where(F.col("reason").isNotNull())


def extraction_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sent campaigns whose activity the extraction lacks, with the file to fetch."""
    return backlog(latest_campaigns(campaign_versions(read_sync(spark, source_dir, "campaign_sync"))),
                   read_table(spark, source_dir, "api_calls"), events(read_sync(spark, source_dir, "activity_sync")))
