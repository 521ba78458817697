"""A timeline of what people did, without personal data.

People are named by a keyed hash (HMAC-SHA-256) of their id. Without the key nobody can
compute it, not even for a known address. The key is read from a table of its own, so it
shows up neither in the output nor in query plans and logs.
"""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlake.functions import json as J
from inboxlake.runtime import new_run_dir, table_path
from inboxlake.sources.sync import read_sync
from inboxlake.sources.tables import replace_table

#: Bytes of a SHA-256 block.
BLOCK = 64
#: By sync table: fields of a person's id, the time and the action; ``=`` marks a fixed action.
SHARED = {
    "activity_sync": ("email_id", "timestamp", "action"),
    "member_sync": ("id", "last_changed", "status"),
    "unsubscribe_sync": ("email_id", "timestamp", "=unsubscribe"),
}


def new_secret(spark: SparkSession, path: str) -> None:
    """Store a new random key at ``path``, which only those who publish may read."""
    key = secrets.token_bytes(BLOCK)
    pads = tuple(bytes(b ^ pad for b in key) for pad in (0x36, 0x5C))
    spark.createDataFrame([pads], "inner_key binary, outer_key binary").coalesce(1).write.parquet(path)


def pseudonym(person_id: Column, secret: DataFrame) -> Column:
    """Keyed hash of an id, in hexadecimal; NULL stays NULL."""
    inner, outer = (secret.select(c).scalar() for c in ("inner_key", "outer_key"))
    digest = F.unhex(F.sha2(F.concat(inner, person_id.cast("binary")), 256))
    return F.sha2(F.concat(outer, digest), 256)


def timeline(parsed: DataFrame, dataset: str, secret: DataFrame) -> DataFrame:
    """One row per distinct payload: who, what, when, on which list and in which campaign."""
    person, time, action = SHARED[dataset]
    at = F.when(J.as_string("payload", time) != "", J.as_timestamp("payload", time))
    did = F.lit(action[1:]) if action.startswith("=") else J.as_string("payload", action)
    first, second = J.value_identity("payload")
    rows = parsed.select(first.alias("_1"), second.alias("_2"), F.struct(
        J.as_string("payload", person).alias("person"), did.alias("action"), at.alias("event_time"),
        J.as_string("payload", "list_id").alias("list_id"), J.as_string("payload", "campaign_id").alias("campaign_id"),
        F.regexp_extract(J.as_string("payload", "url"), r"^[^?#]*", 0).alias("page")).alias("row"))
    return rows.groupBy("_1", "_2").agg(F.first("row").alias("row")).select(
        F.lit(dataset).alias("dataset"), pseudonym(F.col("row.person"), secret).alias("person"),
        *[f"row.{c}" for c in ("action", "event_time", "list_id", "campaign_id", "page")])


def publish_timeline(sources: dict[str, DataFrame], secret_path: str, target: str) -> DataFrame:
    """Write the timeline of all ``sources`` (parsed sync tables by name) to ``target``, and read it."""
    spark = next(iter(sources.values())).sparkSession
    secret = spark.read.parquet(secret_path)
    replace_table(reduce(DataFrame.unionByName, [timeline(rows, name, secret) for name, rows in sources.items()]), target)
    return spark.read.parquet(target)


def share_timeline(spark: SparkSession, source_dir: str, secret_path: str | None = None) -> DataFrame:
    """Publish what each person did; with the ``secret_path`` of an earlier run, under the same names."""
    root = new_run_dir(spark, "timeline")
    if secret_path is None:
        secret_path = table_path(root, "secret")
        new_secret(spark, secret_path)
    return publish_timeline({name: read_sync(spark, source_dir, name) for name in SHARED}, secret_path,
                            table_path(root, "published"))
