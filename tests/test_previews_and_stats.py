"""Values of the small helpers around a refresh, and of the Parquet reader."""

from __future__ import annotations

import datetime as dt
import json
import random
from inboxlake.plans import models, previews
from tests.test_models_and_refresh import campaign, envelope, raw_frame


def test_preview_shows_rows_of_the_table(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    fact = {tuple(r) for r in models.campaign_fact(spark, folder).select(
        "created_campaign_id", "campaign_id", "create_time", "campaign_status").collect()}
    got = [tuple(r) for r in previews.preview_rows(spark, folder, 7).collect()]
    assert len(got) == min(7, len(fact)) and set(got) <= fact


def test_key_laws_hold_for_numbers_written_in_two_ways(spark):
    docs = [envelope(campaign(f"c{i}", None, {"opens": n}), f"r{i}") for i, n in enumerate([100, 7])]
    docs.append(docs[0].replace('"opens": 100', '"opens": 1e2'))
    laws = {r.object_name: (r.distinct_values, r.distinct_keys) for r in models.key_laws(raw_frame(spark, docs)).collect()}
    assert laws["tracking"] == (2, 2) and laws["settings"] == (1, 1)
