"""Erasure of people who have left every list, from all tables that hold them.

A person is known by an id and by the addresses in their member records. Every stored
table is cleaned of rows with either, and written anew, so that no file of it holds an
erased row afterwards.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlake.functions import json as J
from inboxlake.operators.events import canonical_address
from inboxlake.plans.members import latest_members, member_rows
from inboxlake.runtime import table_path
from inboxlake.sources.sync import with_envelope
from inboxlake.sources.tables import replace_table, stored

#: Statuses of people who have left a list.
LEFT = ("unsubscribed", "cleaned")


@dataclass(frozen=True)
class PersonalTable:
    """A stored table with people in it: where its rows keep a person's id and address.

    Raw tables keep both in the payload of ``json_data``, typed ones in columns.
    """

    name: str
    person_id: str
    raw: bool = True

    def person(self, table: DataFrame) -> tuple[Column, Column]:
        """Id and address of a row's person."""
        if not self.raw:
            return F.col(self.person_id), F.col("email_address")
        payload = J.get(J.parse_document(table, "json_data"), "_airbyte_data")
        return J.as_string(payload, self.person_id), J.as_string(payload, "email_address")


MEMBER_TABLE = PersonalTable("member_sync", "id")
PERSONAL_TABLES = (PersonalTable("activity_sync", "email_id"), PersonalTable("unsubscribe_sync", "email_id"),
                   PersonalTable("email_activity", "email_id", raw=False), MEMBER_TABLE)


def former_members(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ids of the people who have left every list they were on, and all their addresses."""
    rows = member_rows(parsed)
    gone = latest_members(rows).where(F.col("member_id").isNotNull()).groupBy("member_id") \
        .agg(F.bool_and(F.coalesce(F.col("status").isin(*LEFT), F.lit(False))).alias("gone")) \
        .where("gone").select("member_id")
    addresses = rows.join(gone, "member_id", "left_semi") \
        .select(canonical_address("raw_email_address").alias("address")).dropna().distinct()
    return gone, addresses


def without_people(table: DataFrame, about: PersonalTable, ids: DataFrame, addresses: DataFrame) -> DataFrame:
    """The rows of a stored table that name none of the people, unchanged; rows that name nobody stay.

    Only names and row numbers are shuffled to find the people's rows, never whole rows.
    The rows found are marked in bitmaps, one bit per row of a file, which are small enough
    to be sent to all tasks.
    """
    person, address = about.person(table)
    place = [F.col("_metadata.file_path").alias("_file"), (F.col("_metadata.row_index") + 1).alias("_row")]
    names = table.select(*place, F.explode(F.array(
        F.struct(F.lit("id").alias("_kind"), person.alias("_name")),
        F.struct(F.lit("address").alias("_kind"), F.lower(F.trim(address)).alias("_name")))).alias("_n")) \
        .select("_file", "_row", "_n.*").where(F.col("_name").isNotNull())
    people = ids.select(F.lit("id").alias("_kind"), F.col("member_id").alias("_name")).unionByName(
        addresses.select(F.lit("address").alias("_kind"), F.col("address").alias("_name")))
    marked = names.join(people, ["_kind", "_name"], "left_semi") \
        .groupBy("_file", F.bitmap_bucket_number("_row").alias("_bucket")) \
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_row")).alias("_bits"))
    bit = F.bitmap_bit_position("_row")
    byte = F.conv(F.hex(F.substring("_bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return table.select("*", *place).withColumn("_bucket", F.bitmap_bucket_number("_row")) \
        .join(F.broadcast(marked), ["_file", "_bucket"], "left") \
        .where(F.col("_bits").isNull() | (F.getbit(byte, (bit % 8).cast("int")) == 0)).select(*table.columns)


def erase_former_members(spark: SparkSession, root: str,
                         tables: tuple[PersonalTable, ...] = PERSONAL_TABLES) -> DataFrame:
    """Erase former members from the tables under ``root``; returns ``(table_name, rows_erased, rows_kept)``.

    Every cleaned table is stored completely before the first old one is replaced. The
    member table tells who is to be erased, so it is replaced last: a run that failed is
    repeated and finds the same people. A second run on the result erases nothing.
    """
    members = spark.read.parquet(table_path(root, MEMBER_TABLE.name))
    ids, addresses = former_members(with_envelope(members))
    cleaned, counts = {}, []
    # The list of people is part of each plan and is never stored itself.
    for about in tables:
        table = spark.read.parquet(table_path(root, about.name))
        cleaned[about] = stored(without_people(table, about, ids, addresses), "cleaned")
        kept = cleaned[about].count()
        counts.append((about.name, table.count() - kept, kept))
    for about in sorted(tables, key=lambda t: t == MEMBER_TABLE):
        replace_table(cleaned[about], table_path(root, about.name))
    return spark.createDataFrame(counts, "table_name string, rows_erased long, rows_kept long")
