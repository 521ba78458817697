"""Model builds and incremental refresh on small envelopes built here.

The records are invented for the tests; addresses use example domains.
"""

from __future__ import annotations

import json

import pytest

from inboxlake.plans import models
from inboxlake.plans.models import CAMPAIGN_FACT, CAMPAIGN_TRACKING, EMAIL_ACTIVITY
from inboxlake.sources.sync import with_envelope


def envelope(payload: dict, raw_id: str, extracted_at: int = 1700000000000) -> str:
    return json.dumps({"_airbyte_data": payload, "_airbyte_extracted_at": extracted_at,
                       "_airbyte_generation_id": 0, "_airbyte_meta": {"changes": [], "sync_id": 1},
                       "_airbyte_raw_id": raw_id})


def campaign(cid: str, created: str | None, tracking: dict | None = None, **extra) -> dict:
    body = {"id": cid, "status": "sent", "type": "regular", "web_id": 1,
            "delivery_status": {"enabled": False}, "recipients": {"list_id": "l1"},
            "tracking": tracking if tracking is not None else {"opens": True}}
    if created is not None:
        body["create_time"] = created
    body.update(extra)
    return body


def raw_frame(spark, docs: list[str]):
    rows = [(f"sync/campaigns/f{i // 10:03d}.jsonl", i + 1, d) for i, d in enumerate(docs)]
    return with_envelope(spark.createDataFrame(rows, "file_path string, line_no bigint, json_data string"))


def activity_frame(spark, docs: list[str]):
    rows = [(f"sync/email_activity/f{i // 10:03d}.jsonl", i + 1, d) for i, d in enumerate(docs)]
    return with_envelope(spark.createDataFrame(rows, "file_path string, line_no bigint, json_data string"))


def event(eid: int, ts: str | None) -> dict:
    body = {"action": "open", "campaign_id": "c1", "email_id": f"e{eid}",
            "email_address": f"user{eid}@example.com", "list_id": "l1", "list_is_active": True}
    if ts is not None:
        body["timestamp"] = ts
    return body


def counts(df) -> dict[str, int]:
    return {r.table_name: r.rows_added for r in df.collect()}


def test_model_schemas_follow_the_declarations(spark):
    docs = [envelope(campaign("c1", "2024-01-01T00:00:00+00:00"), "r1")]
    parsed = raw_frame(spark, docs)
    for model in models.CAMPAIGN_MODELS:
        got = models.build_model(parsed, model)
        assert got.columns == model.column_names
        assert got.schema.simpleString() == f"struct<{model.ddl().replace(', ', ',').replace(' ', ':')}>"


def test_dimensions_keep_one_row_per_key_and_missing_objects_get_a_key(spark):
    docs = [envelope(campaign("c1", "2024-01-01T00:00:00+00:00", {"opens": True, "html_clicks": False}), "r1"),
            envelope(campaign("c2", "2024-01-02T00:00:00+00:00", {"html_clicks": False, "opens": True}), "r2"),
            envelope({"id": "c3", "create_time": "2024-01-03T00:00:00+00:00"}, "r3"),
            envelope({"id": "c4", "tracking": None}, "r4"),
            envelope({"id": "c5", "tracking": {}}, "r5")]
    dim = models.build_model(raw_frame(spark, docs), CAMPAIGN_TRACKING).collect()
    assert len(dim) == 4
    assert all(r.tracking_id is not None for r in dim)
    assert sum(1 for r in dim if r.opens is None) == 3


def test_fact_keys_hash_the_envelope(spark):
    same = campaign("c1", "2024-01-01T00:00:00+00:00")
    docs = [envelope(same, "r1"), envelope(same, "r2"), envelope(same, "r2")]
    fact = models.build_model(raw_frame(spark, docs), CAMPAIGN_FACT).collect()
    assert len(fact) == 3
    assert len({r.created_campaign_id for r in fact}) == 2
    assert len({r.tracking_id for r in fact}) == 1


def test_fact_and_activity_plans_have_no_shuffle_and_no_python(spark):
    docs = [envelope(campaign("c1", "2024-01-01T00:00:00+00:00"), "r1")]
    for model in (CAMPAIGN_FACT, EMAIL_ACTIVITY):
        plan = models.build_model(raw_frame(spark, docs), model)._jdf.queryExecution() \
            .executedPlan().toString()
        assert "Exchange" not in plan
        assert "Python" not in plan and "ArrowEval" not in plan


def _build(spark, root, campaign_docs, activity_docs):
    models.write_models(raw_frame(spark, campaign_docs), activity_frame(spark, activity_docs), root)


def test_key_integrity_finds_keys_without_dimension_rows(spark):
    docs = [envelope(campaign("c1", "2024-01-01T00:00:00+00:00", {"opens": True}), "r1"),
            envelope(campaign("c2", "2024-01-02T00:00:00+00:00", {"opens": False}), "r2"),
            envelope(campaign("c3", "2024-01-03T00:00:00+00:00", {"opens": False}), "r3")]
    parsed = raw_frame(spark, docs)
    tables = {m.name: models.build_model(parsed, m) for m in models.CAMPAIGN_MODELS}
    whole = {(r.key_column, r.missing_keys, r.orphan_rows, r.referring_rows)
             for r in models.key_integrity(tables).collect()}
    assert ("tracking_id", 0, 0, 3) in whole and len(whole) == 6
    assert all(missing == 0 for _, missing, _, _ in whole)
    tables["campaign_tracking"] = tables["campaign_tracking"].where("opens")
    broken = {r.key_column: r for r in models.key_integrity(tables).collect()}
    assert (broken["tracking_id"].keys, broken["tracking_id"].missing_keys,
            broken["tracking_id"].orphan_rows) == (2, 1, 2)


def test_every_model_column_reads_its_own_field(spark):
    # Made-up records with another value in every field, nested as the sync delivers them.
    values = {"boolean": lambda n: n % 2 == 0, "int": lambda n: 1000 + n, "float": lambda n: n + 0.5,
              "string": lambda n: f"text {n}", "timestamp": lambda n: f"2024-01-01T00:{n:02d}:00+00:00"}
    for source in ("campaign_sync", "activity_sync"):
        payload, want, n = {}, {}, 0
        own = [m for m in models.ALL_MODELS if m.source == source]
        for model in own:
            for column in model.columns:
                if column.kind == "key":
                    continue
                n += 1
                at = payload
                for name in (*model.root, *column.path[:-1]):
                    at = at.setdefault(name, {})
                want[model.name, column.name] = at[column.path[-1]] = values[column.kind](n)
        parsed = raw_frame(spark, [envelope(payload, "r1")])
        for model in own:
            row = models.build_model(parsed, model).first()
            for column in model.columns:
                if column.kind != "key":
                    got = row[column.name]
                    got = got.isoformat() + "+00:00" if column.kind == "timestamp" else got
                    assert got == want[model.name, column.name], (model.name, column.name)
