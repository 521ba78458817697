"""Near-duplicate documents by SimHash fingerprints within a few bits.

All pairs of fingerprints within the distance are found without comparing all
pairs. The 64 bits are split into partitions, correlated bits together, and each
partition gets its own threshold. If the thresholds add up to
``max_distance - partitions + 1``, two fingerprints within ``max_distance`` agree
within the threshold in at least one partition, so a lookup per partition finds
every candidate. Dynamic programming picks the thresholds with the least
estimated work, from statistics of all fingerprints.

Candidates are verified by centres instead of pairs: two fingerprints differ in
at most two bits exactly if some 64-bit value lies within one bit of both. At
most 65 distinct fingerprints share a centre, so no group grows with the data.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlake.llm.components import connected_components
from inboxlake.llm.tables import id_and_text, own_columns, read_table, stored
from inboxlake.runtime import ship_package

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit SimHash of a text.

    A-Z are lower-cased and words are runs without ASCII white space. Every run of
    ``shingle_words`` words counts, repeats included; a shorter text is one shingle,
    and a text without words has fingerprint zero. A bit is set if it is set in more
    than half of the shingles' XXH64 values (seed 42).
    """
    from xxhash import xxh64_intdigest

    words = text.encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return 0
    k = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(k))))
    total, n = np.zeros(BITS, np.int64), len(words) - k + 1
    for start in range(0, n, _HASHES_AT_ONCE):
        size = min(_HASHES_AT_ONCE, n - start)
        hashes = np.fromiter((xxh64_intdigest(s, 42) for _, s in zip(range(size), shingles)),
                             np.dtype("<u8"), size)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        total += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(total * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fp)`` of every row; ``fp`` holds the 64 bits as a signed long."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fp = np.array([fingerprint(t.as_py(), shingle_words) for t in b["text"]], np.uint64)
            yield pa.record_batch([b["doc_id"], pa.array(fp.view(np.int64))], ["doc_id", "fp"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, fp long")


def near_duplicate_components(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                              max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``(doc_id, fp, component_id)`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links between
    fingerprints that differ in at most ``max_distance`` bits. Null or empty texts
    share fingerprint zero and link like any other. Rows that repeat a ``doc_id``
    each get a row. A null ``doc_id`` is kept and never names a component unless the
    whole component has null ids. Other columns are ignored; an empty table gives an
    empty result.
    """
    hashed = stored(fingerprints(docs, shingle_words), "simhash")
    distinct = stored(hashed.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "simhash")
    roots = connected_components(fingerprint_links(distinct.select("fp"), max_distance))
    rooted = distinct.join(roots, distinct["fp"] == roots["node"], "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return hashed.join(rooted.join(named, "root").select("fp", "component_id"), "fp").select(
        "doc_id", "fp", "component_id")


def fingerprint_links(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Links ``(fp, hub)`` that join all distinct fingerprints within ``max_distance`` bits."""
    partitions = plan_partitions(distinct, max_distance)
    probes = _variants(distinct, {"part": "int", "own": "boolean"}, [
        (i, own, mask, flip) for i, (mask, threshold) in enumerate(partitions) if threshold >= 0
        for own, flip in _flips(mask, threshold)])
    # The bits that vary among two fingerprints are their distance, so a chance pair ends here.
    met = (probes.groupBy("part", "key")
           .agg(F.count("*").alias("n"), F.max("own").alias("own"),
                F.bit_count(F.bit_or("fp").bitwiseXOR(F.bit_and("fp"))).alias("vary"))
           .filter(F.col("own") & ((F.col("n") > 2) | (F.col("n") == 2) & (F.col("vary") <= max_distance)))
           .select("part", "key"))
    candidates = probes.join(met, ["part", "key"], "left_semi").select("fp").distinct()
    centres = _variants(candidates, {"cleared": "long"}, [
        (_signed(clear), ~clear, flip) for clear, flip in _centres(max_distance)])
    near = (centres.groupBy("cleared", "key")
            .agg(F.collect_list("fp").alias("fps")).filter(F.size("fps") > 1))
    return (near.select(F.array_min("fps").alias("hub"), F.explode("fps").alias("fp"))
            .filter("fp != hub").select("fp", "hub").distinct())


def _variants(table: DataFrame, names: dict[str, str], rows: list[tuple]) -> DataFrame:
    """Each ``fp`` with the named values and ``key = fp & mask ^ flip`` of every (*values, mask, flip)."""
    values = F.array(*[F.struct(*[F.lit(v).cast(t).alias(n) for v, (n, t) in zip(row, names.items())],
                                F.lit(_signed(row[-2])).cast("long").alias("mask"),
                                F.lit(_signed(row[-1])).cast("long").alias("flip")) for row in rows])
    return table.select("fp", F.inline(values)).select(
        "fp", *names, F.col("fp").bitwiseAND(F.col("mask")).bitwiseXOR(F.col("flip")).alias("key"))


def _signed(x: int) -> int:
    x &= (1 << BITS) - 1
    return x - (1 << BITS) if x >> (BITS - 1) else x


def _flips(mask: int, most: int) -> Iterator[tuple[bool, int]]:
    """Changes of at most ``most`` bits inside a mask; the first changes nothing."""
    bits = [1 << i for i in range(BITS) if mask >> i & 1]
    for n in range(most + 1):
        for chosen in combinations(bits, n):
            yield n == 0, sum(chosen)


def _centres(max_distance: int) -> Iterator[tuple[int, int]]:
    """Bits to clear and to flip, so that fingerprints share a value exactly if near enough.

    An even distance needs a ball of half of it; an odd one also ignores one bit.
    """
    for clear in ([1 << i for i in range(BITS)] if max_distance % 2 else [0]):
        for _, flip in _flips(((1 << BITS) - 1) & ~clear, max_distance // 2):
            yield clear, flip


def plan_partitions(distinct: DataFrame, max_distance: int) -> list[tuple[int, int]]:
    """(mask, threshold) of each partition, for the least estimated lookups and candidates."""
    both = bit_statistics(distinct)
    n = max(1.0, both[0, 0])
    options = [group_bits(both, m) for m in range(min(2, max_distance + 1), max_distance + 2)]
    masks = [mask for option in options for mask in option]
    counted = (distinct.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("part"), F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("key"))
        for i, m in enumerate(masks)]))).groupBy("part", "key").count()
        .groupBy("part").agg(F.sum(F.col("count").cast("double") * F.col("count"))).collect())
    equal = dict(map(tuple, counted))
    p = np.diag(both)[1:] / n
    differ = np.clip(2 * p * (1 - p), 1e-9, 0.5)
    centres = sum(1 for _ in _centres(max_distance))
    plans, at = [], 0
    for option in options:
        costs = []
        for mask in option:
            odds = [differ[i] / (1 - differ[i]) for i in range(BITS) if mask >> i & 1]
            ways = np.zeros(max_distance + 1)
            ways[0] = 1
            for o in odds:
                ways[1:] += ways[:-1] * o
            pairs = [equal.get(at, 0.0) * ways[:t + 1].sum() - n for t in range(max_distance + 1)]
            costs.append([0.0] + [n * sum(math.comb(len(odds), r) for r in range(t + 1))
                                  + centres * min(n, max(0.0, pairs[t])) for t in range(max_distance + 1)])
            at += 1
        plans.append(_allocate(costs, max_distance - len(option) + 1, option))
    return min(plans)[1]


def _allocate(costs: list[list[float]], total: int, masks: list[int]) -> tuple[float, list]:
    """Thresholds from -1 (not searched) that add up to ``total`` at the least cost."""
    best = {0: (0.0, [])}
    for mask, by_threshold in zip(masks, costs):
        step: dict[int, tuple[float, list]] = {}
        for spent, (cost, chosen) in best.items():
            for t, c in enumerate(by_threshold, -1):
                new = (cost + c, [*chosen, (mask, t)])
                if spent + t not in step or new < step[spent + t]:
                    step[spent + t] = new
        best = step
    return best[total]


def bit_statistics(distinct: DataFrame) -> np.ndarray:
    """How often each two bits are set together (from row 1), and the row count at [0, 0]."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS + 1, BITS + 1))
        for b in batches:
            fp = b["fp"].to_numpy(zero_copy_only=False).astype("<i8")
            for start in range(0, len(fp), _HASHES_AT_ONCE):
                part = np.ascontiguousarray(fp[start:start + _HASHES_AT_ONCE])
                bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                x = np.hstack([np.ones((len(part), 1)), bits])
                total += x.T @ x
        i, j = np.nonzero(np.triu(total))
        yield pa.record_batch([pa.array(i), pa.array(j), pa.array(total[i, j])], ["i", "j", "n"])

    out = np.zeros((BITS + 1, BITS + 1))
    rows = distinct.mapInArrow(run, "i long, j long, n double").groupBy("i", "j").agg(F.sum("n"))
    for i, j, n in rows.collect():  # at most one row per pair of bits
        out[i, j] = out[j, i] = n
    return out


def group_bits(both: np.ndarray, partitions: int) -> list[int]:
    """Masks of about equal width; bits that vary together share a partition."""
    n = max(1.0, both[0, 0])
    p = np.diag(both)[1:] / n
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-12))
    tied = np.abs(both[1:, 1:] / n - np.outer(p, p)) / np.outer(spread, spread)
    np.fill_diagonal(tied, 0)
    left, masks = list(range(BITS)), []
    for k in range(partitions):
        width = len(left) // (partitions - k)
        chosen = [max(left, key=lambda b: (tied[b, left].sum(), -b))]
        left.remove(chosen[0])
        while len(chosen) < width:
            chosen.append(max(left, key=lambda b: (tied[b, chosen].sum(), -b)))
            left.remove(chosen[-1])
        masks.append(sum(1 << b for b in chosen))
    return masks


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                     max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is the smallest of its near-duplicate component.

    Rows with a null ``doc_id`` cannot be named by a component and stay. Rows that
    repeat a ``doc_id`` are one document: they stay or go together.
    """
    later = near_duplicate_components(docs, shingle_words, max_distance).filter(
        "doc_id != component_id").select(F.col("doc_id").alias("later_id")).distinct()
    return docs.join(later, docs["doc_id"] == later["later_id"], "left_anti").select(*own_columns(docs))


def simhash_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicate_components(read_table(spark, source_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
