"""Field profiles, repair of the model tables, and the flat campaign table."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import pytest
from inboxlake.plans.profile import field_profile, payload_field_profile
from tests.test_models_and_refresh import campaign, envelope, raw_frame


def walk(value, path=""):
    """Every path below a JSON value, with its type."""
    kinds = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
    children = ([(f"{path}.{k}" if path else k, v) for k, v in value.items()] if isinstance(value, dict)
                else [(f"{path}[]", v) for v in value] if isinstance(value, list) else [])
    for name, child in children:
        yield name, kinds.get(type(child), "number")
        yield from walk(child, name)


def test_nested_fields_equal_a_plain_walk(spark):
    payload = {"a": [[1, "x"], [], [None, {"b.c": True}]], "A": {}, "n": None, "e": [], "deep": {"x": {"y": {"z": [1.5]}}}}
    got = field_profile(raw_frame(spark, [envelope(payload, "r1"), envelope({"a": 1}, "r2")])
                        .selectExpr("'d' as dataset", "extracted_at", "payload")).collect()
    want = Counter([*set(walk(payload)), ("a", "number")])
    assert {(r.path, r.json_type): r.rows for r in got} == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_profile_of_all_tables_equals_a_plain_walk(spark, data_dir, folder):
    source = os.path.join(data_dir, folder)
    want: dict = {}
    for name in ("campaign_sync", "activity_sync", "member_sync", "unsubscribe_sync", "list_sync"):
        for row in spark.read.parquet(f"{source}/{name}.parquet").select("json_data").collect():
            doc = json.loads(row.json_data)
            for field in set(walk(doc["_airbyte_data"])):
                want.setdefault((name, *field), []).append(doc["_airbyte_extracted_at"])
    got = payload_field_profile(spark, source).collect()
    assert {tuple(r[:3]): r.rows for r in got} == {k: len(v) for k, v in want.items()}
    for r in got:
        times = [dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc).replace(tzinfo=None)
                 for ms in (min(want[tuple(r[:3])]), max(want[tuple(r[:3])]))]
        assert [r.first_extracted_at, r.last_extracted_at] == times
