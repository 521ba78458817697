"""Content-keyed tables against a plain-Python reading of the same JSON."""

from __future__ import annotations

import decimal
import json
import os

import pytest

from inboxlake.plans import models, stage
from inboxlake.sources.sync import SYNC_DATASETS, read_sync, read_table

MISSING = ("missing",)


def canon(value):
    """A hashable canonical form: sorted object keys, numbers compared by value."""
    if isinstance(value, dict):
        return ("obj", tuple(sorted((k, canon(v)) for k, v in value.items())))
    if isinstance(value, list):
        return ("arr", tuple(canon(v) for v in value))
    if isinstance(value, decimal.Decimal):
        return ("num", value.normalize())
    if isinstance(value, bool) or value is None:
        return ("lit", value)
    if isinstance(value, int):
        return ("num", decimal.Decimal(value).normalize())
    return ("str", value)


def parsed_rows(spark, source: str, table: str) -> list:
    texts = [r.json_data for r in read_table(spark, source, table).select("json_data").collect()]
    return [json.loads(t, parse_float=decimal.Decimal) for t in texts]


def child(doc: dict, path: tuple[str, ...]):
    value = doc.get("_airbyte_data", doc)
    for key in path:
        if not isinstance(value, dict) or key not in value:
            return MISSING
        value = value[key]
    return value


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_dimension_sizes_equal_distinct_object_values(spark, data_dir, folder):
    source = os.path.join(data_dir, folder)
    docs = parsed_rows(spark, source, "campaign_sync")
    parsed = read_sync(spark, source, "campaign_sync")
    for model in models.CAMPAIGN_DIMENSIONS:
        distinct = {canon(child(d, model.root)) if child(d, model.root) is not MISSING else MISSING
                    for d in docs}
        table = models.build_model(parsed, model)
        assert table.count() == len(distinct), model.name
        assert table.select(model.key).distinct().count() == len(distinct), model.name


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_duplicate_report_matches_python(spark, data_dir, folder):
    source = os.path.join(data_dir, folder)
    got = {r.dataset: r for r in stage.duplicate_sync_report(spark, source).collect()}
    for table in SYNC_DATASETS:
        docs = parsed_rows(spark, source, table)
        envelopes = {canon(d) for d in docs}
        payloads = {canon(d.get("_airbyte_data", d)) for d in docs}
        row = got[table]
        assert (row.rows, row.distinct_envelopes, row.distinct_payloads) == \
            (len(docs), len(envelopes), len(payloads)), table


def test_unwrap_gives_the_payload_and_one_key_per_envelope(spark, data_dir):
    source = os.path.join(data_dir, "odd")
    rows = models.unwrap(read_sync(spark, source, "unsubscribe_sync")).collect()
    docs = {(r.file_path, r.line_no): json.loads(r.json_data, parse_float=decimal.Decimal)
            for r in read_table(spark, source, "unsubscribe_sync").collect()}
    keys: dict = {}
    for r in rows:
        doc = docs[(r.file_path, r.line_no)]
        assert canon(json.loads(r.payload, parse_float=decimal.Decimal)) == canon(doc["_airbyte_data"])
        keys.setdefault(canon(doc), set()).add(r.row_key)
    assert all(len(k) == 1 for k in keys.values())
    assert len({next(iter(k)) for k in keys.values()}) == len(keys)
