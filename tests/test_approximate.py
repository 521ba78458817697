"""Approximate reports against exact brute-force answers on the sf0.01 tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from inboxlake.operators.events import activity_rows, events
from inboxlake.plans import activity
from inboxlake.sources.sync import read_sync


@pytest.fixture(scope="module")
def source(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_distinct_estimates_are_within_five_percent(spark, source):
    rows = activity_rows(read_sync(spark, source, "activity_sync"))
    exact = {r.campaign_id: r.n for r in rows.where("action = 'open'").groupBy("campaign_id")
             .agg(F.count_distinct("email_id").alias("n")).collect()}
    approx = {r.campaign_id: r.approx_openers for r in activity.approx_unique_openers(spark, source).collect()}
    assert set(approx) == set(exact)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n, key
    timed = rows.where(F.col("event_time").isNotNull())
    exact = {(r.list_id, r.month): r.n for r in timed.groupBy(
        "list_id", F.trunc(F.to_date("event_time"), "MM").alias("month"))
        .agg(F.count_distinct("email_id").alias("n")).collect()}
    approx = {(r.list_id, r.month): r.approx_people
              for r in activity.approx_people_per_list(spark, source).collect()}
    assert set(approx) == set(exact)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n, key
