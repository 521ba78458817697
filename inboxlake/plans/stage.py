"""The stage: listing, inventory, reconciliation and raw-record checks.

The stage is an object-store prefix that holds the sync tool's JSON-lines
files (``sync/<dataset>/<day>_<epoch ms>_<shard>_0.jsonl``), the extraction
job's landed files and logs, zero-length ``_SUCCESS`` markers and temporary
leftovers. A listing is a table ``(path, length, modified_at)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlake.functions import json as J
from inboxlake.runtime import new_run_dir, table_path
from inboxlake.sources.sync import SYNC_DATASETS, read_sync, read_table
from inboxlake.sources.tables import replace_table


def files_under(listing: DataFrame, prefix: str, suffix: str | None = None) -> DataFrame:
    """Paths directly under ``prefix`` (no deeper folder) whose names end with ``suffix``."""
    rest = F.substring(F.col("path"), len(prefix) + 1, 1 << 30)
    cond = F.col("path").startswith(prefix) & ~rest.contains("/")
    if suffix:
        cond = cond & F.col("path").endswith(suffix)
    return listing.where(cond).select("path", "length", F.col("modified_at").cast("timestamp_ntz"))


def list_stage(spark: SparkSession, source_dir: str, prefix: str = "sync/campaigns/",
               suffix: str = ".jsonl") -> DataFrame:
    """Stage files directly under a prefix whose names end with a suffix."""
    return files_under(read_table(spark, source_dir, "stage_files"), prefix, suffix)


def inventory(listing: DataFrame) -> DataFrame:
    folder = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    name = F.regexp_extract("path", r"([^/]*)$", 1)

    def n(cond: Column) -> Column:
        return F.count(F.when(cond, F.lit(1)))

    return listing.groupBy(folder.alias("folder")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("length").alias("total_bytes"),
        n(F.col("length") == 0).alias("empty_files"),
        n(name.endswith(".tmp")).alias("temp_files"),
        n(name.startswith("_")).alias("marker_files"),
        F.max(F.col("modified_at").cast("timestamp_ntz")).alias("last_modified"),
    )


def stage_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files, bytes, empty markers and leftovers per stage folder."""
    return inventory(read_table(spark, source_dir, "stage_files"))


def reconcile(listing: DataFrame, sync_lines: DataFrame) -> DataFrame:
    """Compare listed file sizes with the bytes their sync lines add up to.

    ``sync_lines`` has ``(file_path, json_data)``; a line occupies its UTF-8
    bytes plus one newline.
    """
    expected = sync_lines.groupBy(F.col("file_path").alias("path")).agg(
        F.sum(F.octet_length("json_data") + 1).alias("expected_bytes"),
        F.count(F.lit(1)).alias("lines"),
    )
    listed = listing.where(F.col("path").endswith(".jsonl")) \
        .select("path", F.col("length").alias("listed_bytes"))
    joined = listed.join(expected, "path", "full_outer")
    status = F.when(F.col("listed_bytes").isNull(), F.lit("missing_file")) \
        .when(F.col("expected_bytes").isNull(), F.lit("missing_rows")) \
        .when(F.col("listed_bytes") == F.col("expected_bytes"), F.lit("ok")) \
        .otherwise(F.lit("size_mismatch"))
    return joined.select("path", "listed_bytes", "expected_bytes",
                         F.coalesce("lines", F.lit(0)).alias("lines"), status.alias("status"))


def _all_sync_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    parts = [read_table(spark, source_dir, t).select("file_path", "json_data") for t in SYNC_DATASETS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stage_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile the stage listing with the sync lines it should hold, before loading."""
    return reconcile(read_table(spark, source_dir, "stage_files"), _all_sync_lines(spark, source_dir))


def duplicate_counts(parsed: DataFrame, dataset: str) -> DataFrame:
    env1, env2 = J.value_identity("doc")
    pay1, pay2 = J.value_identity("payload")
    return parsed.select(env1.alias("e1"), env2.alias("e2"), pay1.alias("p1"), pay2.alias("p2")) \
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("e1", "e2").alias("distinct_envelopes"),
            F.count_distinct("p1", "p2").alias("distinct_payloads"),
        ).select(
            F.lit(dataset).alias("dataset"), "rows", "distinct_envelopes", "distinct_payloads",
            (F.col("rows") - F.col("distinct_envelopes")).alias("redelivered"),
            (F.col("distinct_envelopes") - F.col("distinct_payloads")).alias("resynced"),
        )


def duplicate_sync_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Re-delivered envelopes and re-synced payloads per sync table."""
    parts = [duplicate_counts(read_sync(spark, source_dir, t), t) for t in SYNC_DATASETS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _first_failure(rules: list[tuple[str, Column]]) -> Column:
    expr = F.lit(None).cast("string")
    for reason, failing in reversed(rules):
        expr = F.when(failing, F.lit(reason)).otherwise(expr)
    return expr


CAMPAIGN_RULES = (("missing_id", ("id",)), ("missing_create_time", ("create_time",)))
ACTIVITY_RULES = (("missing_campaign_id", ("campaign_id",)), ("missing_email_id", ("email_id",)),
                  ("missing_timestamp", ("timestamp",)))


def failing_records(parsed: DataFrame, dataset: str, rules) -> DataFrame:
    reason = _first_failure([(r, J.is_missing_or_null("payload", *path)) for r, path in rules])
    return parsed.select(F.lit(dataset).alias("dataset"), "file_path", "line_no",
                         reason.alias("reason")).where(F.col("reason").isNotNull())


def validate_records(campaigns: DataFrame, activity: DataFrame) -> DataFrame:
    return failing_records(campaigns, "campaign_sync", CAMPAIGN_RULES).unionByName(
        failing_records(activity, "activity_sync", ACTIVITY_RULES))


def validate_raw_records(spark: SparkSession, source_dir: str,
                         quarantine_root: str | None = None) -> DataFrame:
    """Raw campaign and activity records the models cannot use, written to a quarantine table."""
    failing = validate_records(read_sync(spark, source_dir, "campaign_sync"),
                               read_sync(spark, source_dir, "activity_sync"))
    path = table_path(quarantine_root or new_run_dir(spark, "quarantine"), "quarantine")
    replace_table(failing, path)
    return spark.read.parquet(path)
