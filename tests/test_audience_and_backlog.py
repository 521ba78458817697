"""Audience tables, extraction backlog and the shared timeline against plain Python."""

from __future__ import annotations

import hashlib
import hmac
import json
import os
from collections import defaultdict

import pytest

from inboxlake.plans import audience_models, backlog, sharing
from tests.test_keys_bruteforce import MISSING, canon, child, parsed_rows


@pytest.fixture(params=["sf0.001", "odd"])
def source(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_audience_tables_hold_every_record_and_distinct_object(spark, source):
    got = {r.table_name: (r.row_count, r.distinct_keys)
           for r in audience_models.build_audience_models(spark, source).collect()}
    docs = {t: parsed_rows(spark, source, t) for t in ("member_sync", "list_sync", "unsubscribe_sync")}
    for model in audience_models.AUDIENCE_MODELS:
        rows = docs[model.source]
        if model.dimension:
            values = {v if v is MISSING else canon(v) for v in (child(d, model.root) for d in rows)}
            assert got[model.name] == (len(values), len(values)), model.name
        else:
            assert got[model.name] == (len(rows), len({canon(d) for d in rows})), model.name
    tags = {canon(t): len(t) for d in docs["member_sync"] if isinstance(t := child(d, ("tags",)), list) and t}
    assert got["member_tags"] == (sum(tags.values()), len(tags)) and len(got) == 9


def test_backlog_equals_a_plain_search(spark, source):
    latest, events, calls = {}, defaultdict(dict), defaultdict(dict)
    for d in parsed_rows(spark, source, "campaign_sync"):
        order = (d["_airbyte_extracted_at"], d["_airbyte_raw_id"])
        if order >= latest.get(d["_airbyte_data"]["id"], (order,))[0]:
            latest[d["_airbyte_data"]["id"]] = (order, d["_airbyte_data"])
    for d in parsed_rows(spark, source, "activity_sync"):
        p = d["_airbyte_data"]
        if p.get("timestamp"):
            events[p.get("campaign_id")][canon(p)] = p["timestamp"][:19]
    for c in spark.read.parquet(f"{source}/api_calls.parquet").collect():
        if c.endpoint == "email_activity":
            at = c.called_at.isoformat()[:19] if c.http_status == 200 and c.body is not None else ""
            calls[c.campaign_id][c.request_id] = max(at, calls[c.campaign_id].get(c.request_id, ""))
    want = {}
    for cid, (_, p) in latest.items():
        if p.get("send_time") and p.get("status") in ("sent", "sending"):
            last = max(calls[cid].values(), default="")
            missed = sum(t > last for t in events[cid].values())
            if not last or missed:
                want[cid] = (sum(not at for at in calls[cid].values()), missed, "outdated" if last else "never_fetched")
    got = backlog.extraction_backlog(spark, source).collect()
    assert {r.campaign_id: (r.failed_requests, r.missed_events, r.reason) for r in got} == want
    for r in got:
        month = f"{r.send_time:%Y%m}01T000000-{r.send_time:%Y%m}"
        assert r.file_name.startswith(f"emailcampaign{r.campaign_id}_{month}") and r.file_name.endswith("T235959.json")


def test_timeline_names_people_only_by_a_keyed_hash(spark, source, scratch):
    secret = f"{scratch}/secret"
    sharing.new_secret(spark, secret)
    key = bytes(b ^ 0x36 for b in spark.read.parquet(secret).first().inner_key)
    got = sharing.share_timeline(spark, source, secret).collect()
    want, personal = defaultdict(list), set()
    for name, (person, *_) in sharing.SHARED.items():
        payloads = {canon(d["_airbyte_data"]): d["_airbyte_data"] for d in parsed_rows(spark, source, name)}
        for p in payloads.values():
            who = p.get(person)
            want[name].append("" if who is None else hmac.new(key, who.encode(), hashlib.sha256).hexdigest())
            personal |= {v for v in (who, p.get("email_address"), p.get("ip")) if v}
    for name, people in want.items():
        assert sorted(r.person or "" for r in got if r.dataset == name) == sorted(people)
    assert not personal & {v for r in got for v in r}
    assert not any("?" in (r.page or "") or "#" in (r.page or "") for r in got)
    assert all(json.dumps(r.page) != '""' for r in got if r.action == "open")
