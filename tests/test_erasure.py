"""Erasure of former members from small tables; all people and addresses are made up."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from inboxlake.plans import erasure

SCHEMA = "file_path string, line_no long, json_data string"


def member(person: str, listed: str, status: str, changed: int, address: str) -> dict:
    return {"id": person, "list_id": listed, "status": status, "email_address": address,
            "last_changed": f"2024-01-0{changed}T00:00:00+00:00"}


MEMBERS = [
    member("gone", "l1", "subscribed", 1, "Old@example.com"), member("gone", "l1", "unsubscribed", 2, "gone@example.com"),
    member("gone", "l2", "cleaned", 1, " GONE@example.com "),
    member("half", "l1", "unsubscribed", 1, "half@example.com"), member("half", "l2", "subscribed", 1, "half@example.com"),
    member("back", "l1", "unsubscribed", 1, "back@example.com"), member("back", "l1", "subscribed", 2, "back@example.com")]
EVENTS = [{"email_id": "gone", "email_address": None}, {"email_id": "x", "email_address": "OLD@example.com "},
          {"email_id": "half", "email_address": "half@example.com"}, {}, {}, {"email_id": "back"}]


@pytest.fixture
def root(spark, scratch):
    def raw(payloads):
        return spark.createDataFrame([("f", i, json.dumps({"_airbyte_data": p, "_airbyte_extracted_at": i,
                                                           "_airbyte_raw_id": f"r{i}"}))
                                      for i, p in enumerate(payloads)], SCHEMA)

    raw(MEMBERS).write.parquet(f"{scratch}/member_sync")
    raw(EVENTS).write.parquet(f"{scratch}/activity_sync")
    raw(EVENTS[:2]).write.parquet(f"{scratch}/unsubscribe_sync")
    spark.createDataFrame([(e.get("email_id"), e.get("email_address")) for e in EVENTS],
                          "email_id string, email_address string").write.parquet(f"{scratch}/email_activity")
    return scratch


def stored_text(spark, root: str) -> str:
    return "".join(str(r) for t in erasure.PERSONAL_TABLES for r in spark.read.parquet(f"{root}/{t.name}").collect())


WANT = {("member_sync", 3, 4), ("activity_sync", 2, 4), ("unsubscribe_sync", 2, 0), ("email_activity", 2, 4)}


def test_ids_and_every_address_are_erased_everywhere(spark, root):
    assert {tuple(r) for r in erasure.erase_former_members(spark, root).collect()} == WANT
    left = stored_text(spark, root).lower()
    assert "gone" not in left and "old@" not in left and "half@" in left and "back@" in left
    assert all(r.rows_erased == 0 for r in erasure.erase_former_members(spark, root).collect())


def test_a_failed_run_finds_the_same_people_again(spark, root, monkeypatch):
    replace = erasure.replace_table

    def fails_at_the_members(df, path):
        if path.endswith("member_sync"):
            raise OSError("made up for the test")
        replace(df, path)

    monkeypatch.setattr(erasure, "replace_table", fails_at_the_members)
    with pytest.raises(OSError):
        erasure.erase_former_members(spark, root)
    monkeypatch.undo()
    erased = {r.table_name: r.rows_erased for r in erasure.erase_former_members(spark, root).collect()}
    assert erased == {"member_sync": 3, "activity_sync": 0, "unsubscribe_sync": 0, "email_activity": 0}
    assert "gone" not in stored_text(spark, root)


def test_whole_rows_are_not_shuffled_and_every_row_place_is_found(spark, scratch):
    """People behind each other, in more rows than one bitmap has, over several files."""
    n = 70_000
    rows = spark.range(0, n, 1, 2).select(
        F.concat(F.lit("p"), F.col("id") % 7).alias("email_id"),
        F.concat(F.lit(" A"), F.col("id") % 11, F.lit("@example.com")).alias("email_address"), "id")
    rows.write.parquet(f"{scratch}/events")
    table = spark.read.parquet(f"{scratch}/events")
    ids = spark.createDataFrame([("p3",), ("a5@example.com",)], "member_id string")
    addresses = spark.createDataFrame([("a5@example.com",), ("p1",)], "address string")
    about = erasure.PersonalTable("events", "email_id", raw=False)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as with more people than fit a broadcast
    try:
        kept = erasure.without_people(table, about, ids, addresses)
        assert [r.id for r in kept.orderBy("id").collect()] == [i for i in range(n) if i % 7 != 3 and i % 11 != 5]
        plan = kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    shuffled = [line for line in plan.splitlines() if "Exchange hashpartitioning(_kind" in line]
    assert shuffled and "BroadcastHashJoin [_file" in plan
    assert "hashpartitioning(_person" not in plan and "hashpartitioning(_address" not in plan
