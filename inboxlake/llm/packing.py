"""Packing of documents into training sequences of fixed length.

Best-fit in descending order: each piece goes to the open sequence that it fills most
tightly, unless that sequence already holds a document of the same source or the same
duplicate cluster. Open sequences are ordered by the room left and carry a bitmap of
their sources and clusters; the search moves on to the next larger room until a
compatible sequence is found, and opens a new one only if there is none.

Documents are dealt to tasks by a hash, in equal shares, so a source or cluster that
holds a third of all documents is spread like any other.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlake.llm.simhash import near_duplicate_components
from inboxlake.llm.tables import read_table, stored
from inboxlake.runtime import ship_package

#: Bytes of a sequence; every document also takes one place for its end mark.
SEQUENCE_LENGTH = 8192
#: Documents that one task packs; each needs about 200 bytes of its memory.
DOCS_PER_TASK = 50_000
#: Bits for sources and bits for clusters. Names that share a bit are kept apart as well.
BITS = 64


class OpenBins:
    """Open sequences by room left, with the sources and clusters that they hold."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.used: list[int] = []
        self.at: dict[int, dict[int, list[int]]] = defaultdict(dict)
        self.lacking = np.zeros((BITS, capacity + 1), np.int32)
        self._shifts = np.arange(BITS, dtype=np.uint64)

    def place(self, length: int, source: int, cluster: int) -> tuple[int, int]:
        """Put a piece into the tightest compatible sequence; its number and the offset there."""
        mine = 1 << source | 1 << (BITS + cluster)
        room, holds = length, None
        while room <= self.capacity:
            step = np.argmax(self.lacking[source, room:] > 0)
            room += int(step)
            if not self.lacking[source, room]:
                break
            holds = next((h for h in self.at[room] if not h & mine), None)
            if holds is not None:
                break
            room += 1
        if holds is None:
            number, offset, holds = len(self.used), 0, 0
            self.used.append(0)
        else:
            same = self.at[room][holds]
            number = same.pop()
            if not same:
                del self.at[room][holds]
            offset = self.used[number]
            self._count(holds, room, -1)
        self.used[number] += length
        room, holds = self.capacity - self.used[number], holds | mine
        if room:
            self.at[room].setdefault(holds, []).append(number)
            self._count(holds, room, 1)
        return number, offset

    def _count(self, holds: int, room: int, by: int) -> None:
        held = np.uint64(holds & ((1 << BITS) - 1)) >> self._shifts & np.uint64(1)
        self.lacking[held == 0, room] += by


def _pack(rows: pa.Table, capacity: int, task: int) -> pa.Table:
    """Place the documents of one task: whole sequences first, then the rests by best fit."""
    rows = rows.sort_by([("rest", "descending"), ("doc_key", "ascending"), ("cluster", "ascending")])
    ids, lengths, rests, sources, clusters = (
        rows[c].to_pylist() for c in ("doc_id", "length", "rest", "source", "cluster"))
    bins, out = OpenBins(capacity), []
    full = 0
    for doc, length, rest, source, cluster in zip(ids, lengths, rests, sources, clusters):
        for start in range(0, length - rest, capacity):
            full += 1
            out.append((-full, 0, doc, start, capacity))
        if rest:
            number, offset = bins.place(rest, source % BITS, cluster % BITS)
            out.append((number, offset, doc, length - rest, rest))
    number, offset, doc, start, size = (np.array(c, object) for c in zip(*out)) if out else [np.array([])] * 5
    place = np.where(number < 0, len(bins.used) - 1 - number, number) if out else number
    return pa.table({"bin_id": pa.array([(task << 32) + int(p) for p in place], pa.int64()),
                     "bin_offset": pa.array(offset, pa.int64()), "doc_id": pa.array(doc, pa.int64()),
                     "doc_offset": pa.array(start, pa.int64()), "length": pa.array(size, pa.int64())})


def pack(docs: DataFrame, length: Column | None = None, cluster: Column | None = None,
         capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """``(bin_id, bin_offset, doc_id, doc_offset, length)`` of every piece of every document.

    ``length`` is the document's length, by default its UTF-8 bytes; one end mark is
    added. Longer documents fill whole sequences of their own and only the rest is
    packed with others. ``cluster`` names the duplicate cluster, by default the exact
    text. Null and empty texts are an end mark alone. A null source is a source like
    any other. Rows with a null or repeated ``doc_id`` are packed like all others.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce(docs["text"].cast("string"), F.lit(""))
    size = (F.octet_length(text) if length is None else length).cast("long") + 1
    rows = stored(docs.select(
        docs["doc_id"].cast("long").alias("doc_id"), size.alias("length"), (size % capacity).alias("rest"),
        F.pmod(F.xxhash64(docs["source"]), F.lit(BITS)).alias("source"),
        (F.xxhash64(text) if cluster is None else F.xxhash64(cluster)).alias("cluster")), "packing")
    rows = rows.withColumn("doc_key", F.xxhash64("doc_id", "length", "cluster"))
    tasks = max(1, -(-rows.count() // DOCS_PER_TASK))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        held = list(batches)
        if held:
            yield from _pack(pa.Table.from_batches(held), capacity,
                             TaskContext.get().partitionId()).to_batches(max_chunksize=10_000)

    return rows.repartition(tasks, "doc_key").mapInArrow(
        run, "bin_id long, bin_offset long, doc_id long, doc_offset long, length long")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every piece of every document goes in the training sequences, near copies apart."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text", "source")
    found = near_duplicate_components(docs).select(F.col("doc_id").alias("found_id"), "component_id").distinct()
    named = docs.join(found, docs["doc_id"].cast("long").eqNullSafe(found["found_id"]), "left")
    return pack(named, cluster=F.col("component_id"))
