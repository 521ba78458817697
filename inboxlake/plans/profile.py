"""Which fields raw payloads have, at any depth, without a schema."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlake.sources.sync import SYNC_DATASETS, read_sync
from inboxlake.sources.tables import stored

CONTAINERS = ("object", "array")


def _json_type(value: Column) -> Column:
    schema = F.schema_of_variant(value)
    return F.when(value.isNull() | (schema == "VOID"), "null").when(schema.startswith("OBJECT"), "object") \
        .when(schema.startswith("ARRAY"), "array").when(schema == "STRING", "string") \
        .when(schema == "BOOLEAN", "boolean").otherwise("number")


def _children(node: Column) -> Column:
    """``(path, value)`` of the members of an object or the elements of an array."""
    path, value = node["path"], node["value"]
    start = F.when(path == "", "").otherwise(F.concat(path, F.lit(".")))
    members = F.transform(F.map_entries(F.try_variant_get(value, "$", "map<string,variant>")),
                          lambda e: F.struct(F.concat(start, e["key"]).alias("path"), e["value"].alias("value")))
    elements = F.transform(F.try_variant_get(value, "$", "array<variant>"),
                           lambda e: F.struct(F.concat(path, F.lit("[]")).alias("path"), e.alias("value")))
    return F.coalesce(members, elements)


def field_profile(records: DataFrame) -> DataFrame:
    """``(dataset, path, json_type, rows, first_extracted_at, last_extracted_at)`` of all payload fields.

    ``records`` has ``dataset``, ``extracted_at`` and ``payload`` (a variant). The walk goes
    down one level at a time, and keeps only objects and arrays for the next one. A path
    that a record holds several times, in an array, counts once.
    """
    level = records.select("dataset", "extracted_at", F.array(
        F.struct(F.lit("").alias("path"), F.col("payload").alias("value"))).alias("nodes"))
    profiles = []
    while True:
        found = F.transform(F.flatten(F.transform("nodes", _children)), lambda n: F.struct(
            n["path"].alias("path"), _json_type(n["value"]).alias("json_type"), n["value"].alias("value")))
        level = stored(level.select("dataset", "extracted_at", found.alias("found")).where(F.size("found") > 0).select(
            "dataset", "extracted_at",
            F.array_distinct(F.transform("found", lambda n: F.struct(n["path"], n["json_type"]))).alias("fields"),
            F.filter("found", lambda n: n["json_type"].isin(*CONTAINERS)).alias("nodes")), "payload-fields")
        profiles.append(level.select("dataset", "extracted_at", F.explode("fields").alias("f"))
                        .groupBy("dataset", "f.path", "f.json_type").agg(
                            F.count(F.lit(1)).alias("rows"), F.min("extracted_at").alias("first_extracted_at"),
                            F.max("extracted_at").alias("last_extracted_at")))
        level = level.select("dataset", "extracted_at", "nodes").where(F.size("nodes") > 0)
        if level.isEmpty():
            return reduce(DataFrame.unionByName, profiles)


def payload_field_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """All fields of the payloads of every sync table, with their types and when they were seen."""
    return field_profile(reduce(DataFrame.unionByName, [
        read_sync(spark, source_dir, name).select(F.lit(name).alias("dataset"), "extracted_at", "payload")
        for name in SYNC_DATASETS]))
