"""Casts, content keys and window arithmetic on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from inboxlake.functions import json as J
from inboxlake.functions import time as T


def _one(spark, text: str):
    return spark.createDataFrame([(text,)], "j string").select(F.parse_json("j").alias("v"))


def test_integer_casts_round_half_away_from_zero(spark):
    df = _one(spark, '{"a": true, "b": false, "c": 12.5, "d": -2.5, "e": "7", "f": null}')
    row = df.select(*[J.as_int("v", k).alias(k) for k in "abcdefg"]).first()
    assert (row.a, row.b, row.c, row.d, row.e, row.f, row.g) == (1, 0, 13, -3, 7, None, None)


def test_timestamps_keep_the_clock_and_drop_the_offset(spark):
    df = _one(spark, '{"t": "2024-03-10T10:00:00+02:00", "u": "2024-03-10T23:59:59-05:00"}')
    row = df.select(J.as_timestamp("v", "t").alias("t"), J.as_timestamp("v", "u").alias("u")).first()
    assert row.t == dt.datetime(2024, 3, 10, 10, 0)
    assert row.u == dt.datetime(2024, 3, 10, 23, 59, 59)


def test_empty_timestamp_fails_strictly_and_is_null_leniently(spark):
    df = _one(spark, '{"t": ""}')
    assert df.select(J.as_timestamp("v", "t", strict=False).alias("t")).first().t is None
    with pytest.raises(PySparkException):
        df.select(J.as_timestamp("v", "t")).collect()


def test_text_is_kept_exactly(spark):
    # Made-up subject line with an emoji and trailing spaces.
    df = _one(spark, '{"s": "Summer sale \\u2728  "}')
    assert df.select(J.as_string("v", "s").alias("s")).first().s == "Summer sale ✨  "


def test_content_key_ignores_key_order_and_separates_missing_null_and_empty(spark):
    rows = [('{"o": {"a": 1, "b": [1, 2], "c": {"x": 1, "y": 2}}}',),
            ('{"o": {"c": {"y": 2, "x": 1}, "b": [1, 2], "a": 1}}',),
            ('{"p": 1}',), ('{"o": null}',), ('{"o": {}}',), ('{"o": {"a": 1, "b": [2, 1]}}',)]
    df = spark.createDataFrame(rows, "j string").select(F.parse_json("j").alias("v"))
    keys = [r.k for r in df.select(J.content_key(J.get("v", "o")).alias("k")).collect()]
    assert keys[0] == keys[1]
    assert all(k is not None for k in keys)
    assert len({keys[0], keys[2], keys[3], keys[4], keys[5]}) == 5


def test_value_identity_matches_for_reordered_documents(spark):
    rows = [('{"a": 1, "b": "x"}',), ('{"b": "x", "a": 1}',), ('{"a": 1, "b": "y"}',)]
    df = spark.createDataFrame(rows, "j string").select(F.parse_json("j").alias("v"))
    h1, h2 = J.value_identity("v")
    ids = [(r.a, r.b) for r in df.select(h1.alias("a"), h2.alias("b")).collect()]
    assert ids[0] == ids[1] != ids[2]


def test_month_windows_end_one_second_before_the_next_month(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 31, 18, 0),)], "as_of timestamp_ntz") \
        .select("as_of", T.explode_month_diffs((1, 3)))
    start, end = T.window_bounds("as_of", "month_diff")
    rows = df.select("month_diff", start.alias("s"), end.alias("e"),
                     T.api_time_text(end).alias("text"), T.window_id(start, end).alias("wid")) \
        .orderBy("month_diff").collect()
    assert rows[0].s == dt.datetime(2024, 2, 1) and rows[0].e == dt.datetime(2024, 2, 29, 23, 59, 59)
    assert rows[0].text == "2024-02-29T23:59:59+00:00"
    assert rows[0].wid == "20240201T000000-20240229T235959"
    assert rows[1].s == dt.datetime(2023, 12, 1) and rows[1].e == dt.datetime(2023, 12, 31, 23, 59, 59)


def test_time_helpers_ignore_the_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(1710037800000,)], "ms bigint")  # 2024-03-10 02:30 UTC
        row = df.select(T.millis_to_timestamp("ms").alias("t")).select(
            "t", T.api_time_text("t").alias("text"), T.epoch_seconds("t").alias("s")).first()
        assert row.t == dt.datetime(2024, 3, 10, 2, 30)
        assert row.text == "2024-03-10T02:30:00+00:00"
        assert row.s == 1710037800.0
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


def test_equal_numbers_share_a_content_key(spark):
    from pyspark.sql import functions as F

    from inboxlake.functions.json import content_key

    texts = ['{"a":100}', '{"a":100.0}', '{"a":1e2}', '{"a":"100.0"}', '{"a":"100"}', '{"a":"\\\\\\"1.0,"}', '{"a":"\\\\\\"1,"}']
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", content_key(F.parse_json("t")).alias("k"))
    keys = {r.t: r.k for r in rows.collect()}
    assert len({keys[t] for t in texts[:3]}) == 1 and len(set(keys.values())) == 5


def test_sessions_keep_events_without_an_email_id(spark):
    from inboxlake.plans.activity import sessionize

    rows = [(None, "c1", "2024-01-01 10:00:00"), (None, "c2", "2024-01-01 10:10:00"), ("e", "c1", "2024-01-01 10:00:00")]
    events = spark.createDataFrame(rows, "email_id string, campaign_id string, t string").selectExpr(
        "email_id", "campaign_id", "cast(t as timestamp_ntz) event_time")
    got = {(r.email_id, r.events, r.campaigns) for r in sessionize(events).collect()}
    assert got == {(None, 2, 2), ("e", 1, 1)}


def test_equal_numbers_share_a_key_however_they_are_written(spark):
    same = [["10000000", "1e7", "1.0E7", "1E+7", "10000000.0"], ["-12345678.9012", "-1.23456789012e7"],
            ["0.00001", "1e-5", "10e-6"], ["100", "1e2", "100.00"], ["0.001", "1e-3"], ["0", "0.0", "0e5"],
            ["1000000000000000000000000000000", "1e30"], ['{"a":[1e7,"1e7 \\" 1.0"]}', '{"a":[10000000,"1e7 \\" 1.0"]}'],
            ['"1e7"'], ['"10000000"'], ["123456789012345678"], ["1.5e300"], ["0.05"], ['"5.0"']]
    rows = [(i, text) for i, group in enumerate(same) for text in group]
    found = spark.createDataFrame(rows, "group_no int, text string") \
        .select("group_no", "text", J.content_key(F.parse_json("text")).alias("key")).collect()
    keys = {}
    for r in found:
        keys.setdefault(r.group_no, set()).add(r.key)
    assert {g: len(k) for g, k in keys.items() if len(k) > 1} == {}
    assert len(set.union(*keys.values())) == len(same)
