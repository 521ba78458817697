"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, source_dir)``. ``run`` stores what a stage keeps as
Parquet in the shared folder, and the next stage reads it from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inboxlake.llm import decontamination, line_dedup, packing, quality_crf, simhash
from inboxlake.llm.tables import read_table, stored


def good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the line field rejects."""
    return quality_crf.keep_good(docs, read_table(spark, source_dir, "labels"))


def unrepeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut runs of lines that occurred in an earlier document."""
    return line_dedup.without_repeated_lines(docs, counts=False)


def one_of_each(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate component."""
    return simhash.keep_one_of_each(docs, shingle_words=3, max_distance=2)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.without_benchmark(docs, read_table(spark, source_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Assign every remaining document to training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("line dedup", unrepeated_lines),
    ("near-duplicate removal", one_of_each),
    ("benchmark decontamination", free_of_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents, and return where each piece of what is left was packed.

    Null and empty texts, repeated rows and further columns of ``documents`` pass through
    the stages like all others; an empty table gives an empty result.
    """
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
