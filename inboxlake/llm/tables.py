"""Reading and storing tables for the corpus jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlake.runtime import table_path
from inboxlake.sources.tables import stored

__all__ = ["id_and_text", "own_columns", "read_table", "stored"]


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, f"{name}.parquet"))


def id_and_text(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` (long) and ``text`` (null becomes empty), whatever else the table holds."""
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"),
                       F.coalesce(docs["text"].cast("string"), F.lit("")).alias("text"))


def own_columns(df: DataFrame) -> list[Column]:
    """The columns of one side of a join, safe when the other side has equal names."""
    return [df[f"`{c.replace('`', '``')}`"] for c in df.columns]
