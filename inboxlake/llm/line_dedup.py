"""Removal of repeated runs of lines.

A run counts as repeated from ``run_lines`` lines or ``run_words`` words on, so that a
long paragraph on one line counts too. Line hashes are winnowed: the line with the
smallest hash in each shortest run is its fingerprint, so two equal runs always share
one. Fingerprints found once need no further look. The others are extended both ways
to every shortest run around them, and a run that occurred earlier is deleted.
Overlapping runs join, so longest matches go as a whole. Blank lines carry no match
and stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlake.llm.tables import own_columns, read_table, stored

#: A run of so many lines, or of so many words, counts as repeated.
RUN_LINES = 3
RUN_WORDS = 50


def _runs(hashes: Column, words: Column, run_lines: int, run_words: int) -> Column:
    """The runs that count and would not without their first or their last line.

    Every line of a longer run that counts lies in one of them. Each comes with its first
    place, its number of lines, the smallest hash in it with its place, and a hash of it all.
    """
    def run(start: Column, size: int) -> Column:
        own = [F.get(hashes, start + i) for i in range(size)]
        held = [F.get(words, start + i) for i in range(size)]
        total = sum(held[1:], held[0])
        counts = F.lit(True) if size == run_lines else total >= run_words
        return F.when(counts & (total - F.greatest(held[0], held[-1]) < run_words), F.struct(
            start.alias("start"), F.lit(size).alias("size"), F.xxhash64(*own).alias("run"),
            F.array_min(F.array(*[F.struct(h.alias("hash"), (start + i).alias("place"))
                                  for i, h in enumerate(own)])).alias("least")))

    def of_size(size: int) -> Column:
        starts = F.slice(F.sequence(F.lit(0), F.size(hashes)), 1, F.greatest(F.size(hashes) - size + 1, F.lit(0)))
        return F.filter(F.transform(starts, lambda start: run(start, size)), lambda r: r.isNotNull())

    return F.concat(*[of_size(size) for size in range(1, run_lines + 1)])


def repeated_lines(docs: DataFrame, run_lines: int = RUN_LINES,
                   run_words: int = RUN_WORDS) -> DataFrame:
    """``(doc_id, lines)``: the 0-based numbers of the lines that repeat an earlier run.

    A run of lines is earlier if its ``doc_id`` is smaller, or, in one document, its
    position. Only documents with such lines have a row. Null and empty texts have
    none. Rows with a null ``doc_id`` come before all others and keep their lines.
    """
    lines = docs.select(
        docs["doc_id"].cast("long").alias("doc_id"),
        F.filter(F.transform(F.split(docs["text"], "\n", -1), lambda x, i: F.struct(
            i.alias("line"), F.when(F.trim(x) != "", F.xxhash64(x)).alias("hash"),
            F.regexp_count(x, F.lit(r"\S++")).alias("words"))),
            lambda x: x["hash"].isNotNull()).alias("lines"))
    lines = lines.select("doc_id", *[F.col(f"lines.{c}").alias(c) for c in ("line", "hash", "words")])
    runs = stored(lines.select("doc_id", "line", F.inline(_runs(F.col("hash"), F.col("words"), run_lines, run_words)))
                  .select("doc_id", "run", F.slice("line", F.col("start") + 1, F.col("size")).alias("lines"),
                          F.col("least.hash").alias("fingerprint"),
                          F.xxhash64("doc_id", "least.place").alias("place")), "line-runs")
    shared = runs.groupBy("fingerprint").agg(F.min("place").alias("a"), F.max("place").alias("b")).filter(
        "a != b")
    candidates = runs.join(shared, "fingerprint", "left_semi")
    first = candidates.groupBy("run").agg(
        F.min(F.struct("doc_id", "lines")).alias("first"), F.count("*").alias("n")).filter("n > 1")
    return (candidates.join(first, "run")
            .filter(F.struct("doc_id", "lines") > F.col("first"))
            .groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_set("lines"))).alias("lines")))


def without_repeated_lines(docs: DataFrame, run_lines: int = RUN_LINES,
                           run_words: int = RUN_WORDS, counts: bool = True) -> DataFrame:
    """``docs`` with repeated runs of lines cut from ``text``; all columns and rows stay.

    With ``counts``, the new columns ``n_lines`` and ``n_removed`` come last. A text without
    repeated lines, a null text included, is unchanged.
    """
    gone = repeated_lines(docs, run_lines, run_words).withColumnRenamed("doc_id", "gone_id")
    joined = docs.join(gone, docs["doc_id"] == gone["gone_id"], "left")
    lines, removed = F.split(docs["text"], "\n", -1), gone["lines"]
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
    text = F.when(removed.isNull(), docs["text"]).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n"))
    found = [F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
             F.coalesce(F.size(removed), F.lit(0)).alias("n_removed")]
    return joined.select(
        *[text.alias(name) if name.lower() == "text" else column
          for name, column in zip(docs.columns, own_columns(docs))], *(found if counts else []))


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its text free of runs of lines that occurred earlier."""
    return without_repeated_lines(read_table(spark, source_dir, "documents").select("doc_id", "text"))
