"""Raw sync records: one JSON envelope per stage line.

A sync tool lands each record as an envelope whose payload sits under
``_airbyte_data`` next to four metadata fields (extraction time in epoch
milliseconds, generation id, meta and a raw id). These helpers read the
tables and expose envelope and payload as variants, parsed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlake.functions import json as J
from inboxlake.functions.time import millis_to_timestamp

# Field names of the sync tool's envelope.
ENVELOPE_PAYLOAD = "_airbyte_data"
ENVELOPE_EXTRACTED_AT = "_airbyte_extracted_at"
ENVELOPE_RAW_ID = "_airbyte_raw_id"

# Sync tables and the stage folder each one is loaded from.
SYNC_DATASETS = {
    "campaign_sync": "campaigns",
    "activity_sync": "email_activity",
    "member_sync": "list_members",
    "unsubscribe_sync": "unsubscribes",
    "list_sync": "lists",
}


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def payload_of(doc: Column, envelope_key: str | None = ENVELOPE_PAYLOAD) -> Column:
    """The payload of an envelope; a bare record (no envelope key) is its own payload."""
    if envelope_key is None:
        return doc
    return F.coalesce(J.get(doc, envelope_key), doc)


def with_envelope(raw: DataFrame, json_col: str = "json_data",
                  envelope_key: str | None = ENVELOPE_PAYLOAD) -> DataFrame:
    """Add ``doc`` (whole envelope), ``payload``, ``extracted_at_ms``, ``extracted_at``, ``raw_id``."""
    doc = J.parse_document(raw, json_col)
    parsed = raw.withColumn("doc", doc)
    return parsed.select(
        "*",
        payload_of(F.col("doc"), envelope_key).alias("payload"),
        J.as_int("doc", ENVELOPE_EXTRACTED_AT, strict=False).alias("extracted_at_ms"),
        J.as_string("doc", ENVELOPE_RAW_ID, strict=False).alias("raw_id"),
    ).withColumn("extracted_at", millis_to_timestamp("extracted_at_ms"))


def read_sync(spark: SparkSession, source_dir: str, name: str,
              envelope_key: str | None = ENVELOPE_PAYLOAD) -> DataFrame:
    """A sync table with its envelope parsed (see :func:`with_envelope`)."""
    return with_envelope(read_table(spark, source_dir, name), envelope_key=envelope_key)
