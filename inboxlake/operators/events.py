"""Email events: typed activity records, with re-synced copies collapsed.

A sync re-delivers the same envelope, and re-syncs the same payload under a
new raw id; both are copies of one event. Two records are the same event when
their payloads are equal as JSON values, whatever their key order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inboxlake.functions import json as J

# Payload fields of an activity record and how they are typed.
EVENT_FIELDS = (
    ("email_id", "string", "email_id"),
    ("campaign_id", "string", "campaign_id"),
    ("action", "string", "action"),
    ("event_time", "timestamp", "timestamp"),
    ("url", "string", "url"),
    ("ip", "string", "ip"),
    ("email_address", "string", "email_address"),
    ("list_id", "string", "list_id"),
    ("list_is_active", "boolean", "list_is_active"),
    ("bounce_type", "string", "type"),
)

_CASTS = {"string": J.as_string, "timestamp": J.as_timestamp, "boolean": J.as_boolean}


def activity_rows(parsed: DataFrame, strict: bool = True) -> DataFrame:
    """One typed row per raw activity record (copies kept), with the payload's identity."""
    id1, id2 = J.value_identity("payload")
    fields = [_CASTS[kind]("payload", path, strict=strict).alias(name)
              for name, kind, path in EVENT_FIELDS]
    return parsed.select(
        id1.alias("event_id1"), id2.alias("event_id2"),
        *fields,
        "extracted_at_ms", "raw_id", "file_path", "line_no",
    )


def distinct_events(rows: DataFrame) -> DataFrame:
    """One row per distinct payload, with ``copies`` and ``first_extracted_ms``.

    The grouping key is the 128-bit identity of the payload's canonical JSON, so
    the shuffle moves two longs plus the typed fields rather than whole
    documents, and map-side partial aggregation drops copies before it.
    """
    names = [name for name, _, _ in EVENT_FIELDS]
    return rows.groupBy("event_id1", "event_id2").agg(
        *[F.first(n).alias(n) for n in names],
        F.count(F.lit(1)).alias("copies"),
        F.min("extracted_at_ms").alias("first_extracted_ms"),
    )


def events(parsed: DataFrame, strict: bool = True) -> DataFrame:
    """Distinct email events of a parsed activity table."""
    return distinct_events(activity_rows(parsed, strict))


def canonical_address(col: str = "email_address"):
    """An address as a subscriber identity: trimmed and lower-cased."""
    return F.lower(F.trim(F.col(col)))
