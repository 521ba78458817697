"""Typed tables of members, audience lists and unsubscribes.

They follow the rules of the campaign tables: facts keep every raw record and are keyed
by the content of the whole envelope; dimensions keep each distinct object once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlake.functions import json as J
from inboxlake.plans.models import Model, ModelColumn, build_model, run_together
from inboxlake.runtime import new_run_dir, table_path
from inboxlake.sources.sync import read_sync
from inboxlake.sources.tables import replace_table


def _columns(**kinds: str) -> tuple[ModelColumn, ...]:
    """Columns named after their fields, in order; ``<name>_id`` keys hold the object ``<name>``."""
    return tuple(ModelColumn(name, kind, (name.removesuffix("_id") if kind == "key" else name,))
                 for name, kind in kinds.items())


MEMBER = Model("member", "member_sync", "created_member_id", columns=_columns(
    id="string", email_address="string", unique_email_id="string", email_type="string", status="string",
    list_id="string", merge_fields_id="key", stats_id="key", ip_signup="string", timestamp_signup="time_or_blank",
    last_changed="time_or_blank", member_rating="int", language="string", vip="boolean", location_id="key",
    tags_id="key", tags_count="int"))
AUDIENCE_LIST = Model("audience_list", "list_sync", "created_list_id", columns=_columns(
    id="string", web_id="int", name="string", contact_id="key", permission_reminder="string",
    date_created="timestamp", list_rating="float", visibility="string", stats_id="key"))
UNSUBSCRIBE = Model("unsubscribe", "unsubscribe_sync", "created_unsubscribe_id", columns=_columns(
    email_address="string", email_id="string", list_id="string", campaign_id="string", timestamp="timestamp",
    reason="string"))
MEMBER_LOCATION = Model("member_location", "member_sync", "location_id", ("location",), True, _columns(
    country_code="string", latitude="float", longitude="float", timezone="string"))
MEMBER_MERGE_FIELDS = Model("member_merge_fields", "member_sync", "merge_fields_id", ("merge_fields",), True,
                            _columns(FNAME="string", LNAME="string", PHONE="string"))
MEMBER_STATS = Model("member_stats", "member_sync", "stats_id", ("stats",), True, _columns(
    avg_open_rate="float", avg_click_rate="float"))
LIST_CONTACT = Model("list_contact", "list_sync", "contact_id", ("contact",), True, _columns(
    company="string", city="string", country="string"))
LIST_STATS = Model("list_stats", "list_sync", "stats_id", ("stats",), True, _columns(
    member_count="int", unsubscribe_count="int", cleaned_count="int", open_rate="float", click_rate="float",
    campaign_count="int"))
AUDIENCE_MODELS = (MEMBER, AUDIENCE_LIST, UNSUBSCRIBE, MEMBER_LOCATION, MEMBER_MERGE_FIELDS, MEMBER_STATS,
                   LIST_CONTACT, LIST_STATS)
MEMBER_TAGS = "member_tags"


def member_tags(members: DataFrame) -> DataFrame:
    """``(tags_id, position, tag_id, tag_name)``: the elements of every distinct list of tags, in order."""
    tags = J.get("payload", "tags")
    lists = members.select(J.content_key(tags).alias("tags_id"), J.canonical_json(tags).alias("tags")) \
        .where(F.col("tags").isNotNull()).groupBy("tags_id").agg(F.first("tags").alias("tags"))
    return lists.select("tags_id", F.posexplode(F.try_variant_get(F.parse_json("tags"), "$", "array<variant>"))
                        .alias("place", "tag")).select(
        "tags_id", (F.col("place") + 1).alias("position"), J.as_int("tag", "id").alias("tag_id"),
        J.as_string("tag", "name").alias("tag_name"))


def write_audience_models(sources: dict[str, DataFrame], root: str) -> dict[str, str]:
    """Write the nine tables under ``root``, replacing earlier ones; returns ``{table: key column}``.

    ``sources`` holds the parsed sync tables by name.
    """
    steps = [lambda m=m: replace_table(build_model(sources[m.source], m), table_path(root, m.name))
             for m in AUDIENCE_MODELS]
    run_together([*steps, lambda: replace_table(member_tags(sources[MEMBER.source]), table_path(root, MEMBER_TAGS))])
    return {m.name: m.key for m in AUDIENCE_MODELS} | {MEMBER_TAGS: "tags_id"}


def build_audience_models(spark: SparkSession, source_dir: str, target_root: str | None = None) -> DataFrame:
    """Full build of the audience tables; returns their rows and distinct content keys."""
    root = target_root or new_run_dir(spark, "audience-models")
    keys = write_audience_models(
        {name: read_sync(spark, source_dir, name) for name in ("member_sync", "list_sync", "unsubscribe_sync")}, root)
    return reduce(DataFrame.unionByName, [
        spark.read.parquet(table_path(root, name)).agg(F.count(F.lit(1)).alias("row_count"),
                                                       F.count_distinct(key).alias("distinct_keys"))
        .select(F.lit(name).alias("table_name"), "row_count", "distinct_keys") for name, key in keys.items()])
