"""The campaign model read as one flat table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlake.plans.models import (
    CAMPAIGN_FACT,
    CAMPAIGN_RECIPIENTS,
    CAMPAIGN_REPORTS,
    CAMPAIGN_REPORTS_ECOMMERCE,
    CAMPAIGN_SETTINGS,
    Model,
    read_model,
)

FACT_COLUMNS = ("created_campaign_id", "campaign_id", "campaign_status", "send_time", "emails_sent")
AUDIENCE_COLUMNS = ("list_id", "list_name", "recipient_count")
SETTING_COLUMNS = ("subject_line", "from_name", "title")
REPORT_COLUMNS = ("opens", "unique_opens", "clicks", "open_rate", "click_rate")
REVENUE_COLUMNS = ("total_orders", "total_revenue")


def _one_per_key(spark: SparkSession, root: str, model: Model, columns: tuple[str, ...]) -> DataFrame:
    """A dimension with every key once; refreshes may have stored a key several times."""
    picked = F.first(F.struct(*columns)).alias("_row")
    return read_model(spark, root, model).groupBy(model.key).agg(picked) \
        .select(model.key, *[F.col(f"_row.{c}").alias(c) for c in columns])


def campaign_overview(spark: SparkSession, root: str) -> DataFrame:
    """One row per row of the campaign fact under ``root``, with its audience, settings, report and revenue.

    Repeated fact rows are kept, and none is lost or multiplied. Columns of a missing
    object are NULL. The two report dimensions are joined first, so the fact is joined
    once for each object it refers to.
    """
    revenue = _one_per_key(spark, root, CAMPAIGN_REPORTS_ECOMMERCE, REVENUE_COLUMNS)
    reports = _one_per_key(spark, root, CAMPAIGN_REPORTS, (*REPORT_COLUMNS, "ecommerce_id")) \
        .join(revenue, "ecommerce_id", "left")
    return read_model(spark, root, CAMPAIGN_FACT) \
        .join(_one_per_key(spark, root, CAMPAIGN_RECIPIENTS, AUDIENCE_COLUMNS), "recipients_id", "left") \
        .join(_one_per_key(spark, root, CAMPAIGN_SETTINGS, SETTING_COLUMNS), "settings_id", "left") \
        .join(reports, "report_summary_id", "left") \
        .select(*FACT_COLUMNS, *AUDIENCE_COLUMNS, *SETTING_COLUMNS, *REPORT_COLUMNS, *REVENUE_COLUMNS)
