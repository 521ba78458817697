"""Column functions: JSON casts, content keys and time-zone-free time helpers."""

from inboxlake.functions.json import (
    as_boolean,
    as_float,
    as_int,
    as_string,
    as_timestamp,
    canonical_json,
    content_key,
    get,
    is_missing_or_null,
    json_path,
    parse_document,
    value_identity,
)
from inboxlake.functions.time import (
    api_time_text,
    compact_text_from_api_text,
    compact_time_text,
    epoch_seconds,
    explode_month_diffs,
    millis_to_timestamp,
    month_start,
    window_bounds,
    window_id,
)

__all__ = [
    "api_time_text", "as_boolean", "as_float", "as_int", "as_string", "as_timestamp",
    "canonical_json", "compact_text_from_api_text", "compact_time_text", "content_key",
    "epoch_seconds", "explode_month_diffs", "get", "is_missing_or_null", "json_path",
    "millis_to_timestamp", "month_start", "parse_document", "value_identity", "window_bounds", "window_id",
]
