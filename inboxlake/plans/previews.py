"""Previews of model tables, for a quick look before a refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inboxlake.plans.models import CAMPAIGN_FACT, build_model
from inboxlake.plans.refresh import preview
from inboxlake.sources.sync import read_sync


def preview_rows(spark: SparkSession, source_dir: str, n: int = 100) -> DataFrame:
    """Up to ``n`` arbitrary rows of the campaign fact (key, id, create time, status)."""
    fact = build_model(read_sync(spark, source_dir, "campaign_sync"), CAMPAIGN_FACT)
    return preview(fact.select("created_campaign_id", "campaign_id", "create_time",
                               "campaign_status"), n)
