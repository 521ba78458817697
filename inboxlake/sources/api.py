"""Calling a REST API from executors, one request per row, with retries.

Requests are rows (request id, endpoint, campaign id, window bounds). Each
task calls a caller-supplied ``fetch(request) -> (http_status, body_text)``
that may raise; failures are retried after a fixed wait until the wait
budget is spent. Every attempt becomes one output row, with the same columns
as a recorded call table, so the downstream plan, landing and audit steps are
identical for live and recorded calls. ``partitions`` caps the number of
concurrent callers.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inboxlake.runtime import ship_package

CALL_SCHEMA = ("call_id bigint, request_id bigint, run_at timestamp_ntz, endpoint string, "
               "campaign_id string, since_send_time string, before_send_time string, attempt int, "
               "called_at timestamp_ntz, http_status int, error string, body string")

Fetch = Callable[[dict], tuple[int, "str | list[str]"]]


def merge_pages(pages: list[str]) -> str:
    """One response document from the pages of a paged response.

    Top-level fields that hold a list in every page (``campaigns``, ``emails``)
    are concatenated in page order; other fields come from the first page.
    """
    import json

    docs = [json.loads(p) for p in pages]
    merged = dict(docs[0])
    for key, value in docs[0].items():
        if isinstance(value, list) and all(isinstance(d.get(key), list) for d in docs):
            merged[key] = [item for d in docs for item in d[key]]
    return json.dumps(merged)


def fetch_requests(requests: DataFrame, fetch: Fetch, wait_seconds: float = 5.0,
                   budget_seconds: float = 10.0, partitions: int = 8,
                   sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Call ``fetch`` for every request row and return one row per attempt.

    ``requests`` has ``request_id, run_at, endpoint, campaign_id,
    since_send_time, before_send_time``. An attempt with status 200 ends the
    request; any other status or an exception is a failed attempt. No wait
    follows the last attempt. ``call_id`` is a hash of request id and attempt.
    ``fetch`` may return a list of page bodies; they are merged into one
    document (see :func:`merge_pages`).
    """
    ship_package(requests.sparkSession)
    max_attempts = max(1, int(budget_seconds // wait_seconds))
    merge = merge_pages
    fields = ["request_id", "run_at", "endpoint", "campaign_id", "since_send_time",
              "before_send_time"]

    def call_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rec in batch[fields].to_dict("records"):
                rows = []
                for attempt in range(1, max_attempts + 1):
                    called_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                    status, body, error = None, None, None
                    try:
                        status, body = fetch(rec)
                        if isinstance(body, list):
                            body = merge(body) if body else None
                        if status != 200:
                            error, body = f"HTTP {status}", None
                    except Exception as exc:  # any failure is retried, as the job always has
                        error = str(exc)
                    rows.append({**rec, "call_id": 0,
                                 "attempt": attempt, "called_at": called_at,
                                 "http_status": status, "error": error, "body": body})
                    if status == 200:
                        break
                    if attempt < max_attempts:
                        sleep(wait_seconds)
                # Handed on at once, so a task never holds more than one response.
                yield pd.DataFrame(rows, columns=["call_id", *fields, "attempt", "called_at",
                                                  "http_status", "error", "body"])

    calls = requests.select(*fields).repartition(partitions).mapInPandas(call_all, CALL_SCHEMA)
    return calls.withColumn("call_id", F.xxhash64("request_id", "attempt"))
