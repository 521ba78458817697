"""Removal of long byte strings that occur more than once in a corpus.

The suffixes of all texts, cut to ``length`` bytes, are compared in sorted order: a
string that starts at two places makes two suffixes equal. Sorting every suffix would
move each byte hundreds of times, so equal ones are first brought together by content:

1. Each suffix is named by the smallest hash among its 32-byte pieces. Neighbouring
   suffixes share that piece and travel as one run, about one per 85 bytes.
2. A run that occurs elsewhere as a whole is repeated throughout, and one whose piece
   occurs nowhere else is not repeated at all. Runs between these two are compared.
3. Their bytes are range-partitioned by the leading bytes of the shared piece, with
   sampled splitters. Each bucket sorts its suffixes by one 8-byte key after another and
   looks at the next key only where all before are equal (multikey quicksort).
4. A very common piece is cut into several buckets by what surrounds it, so that it never
   fills one task. Its suffixes are compared once more across the bucket boundaries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlake.llm.tables import id_and_text, read_table, stored
from inboxlake.runtime import ship_package

LENGTH = 200
_PIECE = 32
#: A piece found more often than this is split over buckets (about 30 MB of text for one task).
SPLIT_FROM = 100_000
_SEGMENT = 1 << 20
_CHUNK_BYTES = 8 << 20
_PLACE = np.uint64(21)
_PLACES = np.uint64((1 << 21) - 1)
_SEEDS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def _mix(a: np.ndarray, b: np.ndarray, seed: int) -> np.ndarray:
    x = a * np.uint64(0x9E3779B97F4A7C15) + b
    x ^= x >> np.uint64(29)
    x *= np.uint64(seed | 1)
    return x ^ x >> np.uint64(32)


def rolling_hashes(data: np.ndarray, length: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the 32 bytes and of the ``length`` bytes from each place on.

    Hashes of doubled lengths are joined up, so the cost does not depend on ``length``.
    """
    count = len(data) - length + 1
    level, size, at, whole, piece = data.astype(np.uint64) + np.uint64(1), 1, 0, None, None
    while True:
        if size == _PIECE:
            piece = level
        if length & size:
            part = level[at:at + count]
            whole = part if whole is None else _mix(whole, part, seed + at)
            at += size
        if 2 * size > length:
            return piece, whole
        level = _mix(level[:-size], level[size:], seed + 2 * size)
        size *= 2


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        x = np.minimum(x[:-size], x[size:])
        size *= 2
    return np.minimum(x[:len(x) - (width - size)], x[width - size:])


def suffix_runs(text: bytes, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(start, count, piece, content, periodic) of the runs of neighbouring suffixes, by segment.

    A periodic run holds its piece twice, so that it may repeat a suffix within itself.
    """
    most = length - _PIECE + 1
    for base in range(0, len(text) - length + 1, _SEGMENT):
        data = np.frombuffer(text, np.uint8)[base:base + _SEGMENT + length - 1]
        pieces, whole = rolling_hashes(data, length, _SEEDS[0])
        # The low bits hold the place, once counted up and once down: the first and the last smallest piece.
        rank, place = pieces >> _PLACE << _PLACE, np.arange(len(pieces), dtype=np.uint64)
        first = _sliding_min(rank | place, most) & _PLACES
        final = _PLACES - (_sliding_min(rank | _PLACES - place, most) & _PLACES)
        name = pieces[first]
        change = np.flatnonzero(np.concatenate([[True], name[1:] != name[:-1]]))
        sizes = np.diff(np.append(change, len(name)))
        parts = -(-sizes // most)  # text with a short period can name very many suffixes alike
        if parts.max() > 1:
            inner = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            change = np.repeat(change, parts) + inner * most
            sizes = np.diff(np.append(change, len(name)))
        last = change + sizes - 1
        content = _mix(_mix(whole[change], whole[last], 99), sizes.astype(np.uint64), 5)
        yield (change + base, sizes, name[change].view(np.int64), content.view(np.int64),
               first[change] != final[last])


def repeated(keys: list[np.ndarray]) -> np.ndarray:
    """Which rows equal another in all keys; only rows that tie in one key are sorted by the next."""
    rows, group = np.arange(len(keys[0])), np.zeros(len(keys[0]), np.int64)
    for key in keys:
        order = np.lexsort((key[rows], group))
        rows, group = rows[order], group[order]
        value = key[rows]
        new = np.concatenate([[True], (value[1:] != value[:-1]) | (group[1:] != group[:-1])])
        group = np.cumsum(new)
        tied = ~(new & np.append(new[1:], True))
        rows, group = rows[tied], group[tied]
        if not len(rows):
            break
    out = np.zeros(len(keys[0]), bool)
    out[rows] = True
    return out


def _compressed(docs: DataFrame) -> DataFrame:
    """Texts as compressed UTF-8 bytes, to halve what the joins move."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = [t.as_buffer() for t in b["text"]]
            packed = [pa.compress(t, "zstd", asbytes=True) if t.size else b"" for t in texts]
            yield pa.record_batch([b["doc_id"], pa.array([t.size for t in texts], pa.int64()),
                                   pa.array(packed, pa.binary())], ["doc_id", "n_bytes", "packed"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, n_bytes long, packed binary")


def _unpacked(packed: bytes, size: int) -> bytes:
    return pa.decompress(packed, size, "zstd", asbytes=True) if size else b""


def repeated_spans(docs: DataFrame, length: int = LENGTH, split_from: int = SPLIT_FROM) -> DataFrame:
    """``(doc_id, start, end)`` byte ranges made of strings of ``length`` bytes that also start elsewhere.

    Ranges of one document may overlap. ``doc_id`` must be unique and not null.
    """
    ship_package(docs.sparkSession)

    def list_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for doc_id, text in zip(b["doc_id"].to_pylist(), b["text"]):
                for start, count, piece, content, periodic in suffix_runs(text.as_buffer().to_pybytes(), length):
                    yield pa.record_batch([
                        pa.array(np.full(len(start), doc_id)), pa.array(start), pa.array(count.astype(np.int32)),
                        pa.array(piece), pa.array(content), pa.array(periodic)],
                        ["doc_id", "start", "n", "piece", "content", "periodic"])

    runs = stored(id_and_text(docs).mapInArrow(
        list_runs, "doc_id long, start long, n int, piece long, content long, periodic boolean"), "suffix-runs")
    shared = runs.groupBy("piece").agg(
        F.count("*").alias("times"), F.max("periodic").alias("periodic"),
        (F.min("content") != F.max("content")).alias("differ")).filter("times > 1 or periodic")
    met = stored(runs.drop("periodic").join(shared.select(
        "piece", "times", F.expr("differ or periodic").alias("mixed")), "piece"), "suffix-runs")
    copies = met.groupBy("piece", "content").agg(F.count("*").alias("copies"), F.min("doc_id").alias("kept_doc"))
    met = met.join(copies.filter("copies > 1"), ["piece", "content"], "left")
    certain = met.filter("copies > 1").select(
        "doc_id", "start", (F.col("start") + F.col("n") - 1 + length).alias("end"))
    compared = met.filter("mixed and (copies is null or doc_id = kept_doc)").groupBy("doc_id").agg(
        F.collect_list(F.struct(
            "start", "n", "piece", F.when(F.col("times") > split_from, F.col("content")).alias("part"),
            F.col("copies").isNull().alias("open"))).alias("runs"))
    found = stored(_compare(stored(_cut(docs, compared, length), "suffixes"), length), "suffixes")
    across = found.filter("a is not null").groupBy("a", "b").agg(
        F.min("bucket").alias("first"), F.max("bucket").alias("last")).filter("first != last").select("a", "b")
    return certain.unionAll(found.filter("a is null").select("doc_id", "start", "end")).unionAll(
        found.filter("a is not null and end is not null").join(across, ["a", "b"], "left_semi")
        .select("doc_id", "start", "end"))


def _cut(docs: DataFrame, compared: DataFrame, length: int) -> DataFrame:
    """The bytes of the runs to compare, with the leading bytes of the piece that they share."""
    kinds = [pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = []
            for row in zip(b["doc_id"].to_pylist(), b["n_bytes"].to_pylist(), b["packed"], b["runs"].to_pylist()):
                text = _unpacked(row[2].as_buffer(), row[1])
                for r in row[3]:
                    data = text[r["start"]:r["start"] + r["n"] - 1 + length]
                    pieces, _ = rolling_hashes(np.frombuffer(data, np.uint8), length, _SEEDS[0])
                    at = int(np.argmin(pieces))
                    lead = int.from_bytes(data[at:at + 8], "big") >> 1
                    out.append((row[0], r["start"], r["open"], lead, r["piece"], r["part"], data))
            for i in range(0, len(out), 5000):
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out[i:i + 5000]), kinds)],
                                      ["doc_id", "start", "open", "lead", "piece", "part", "data"])

    return _compressed(docs).join(compared, "doc_id").select("doc_id", "n_bytes", "packed", "runs").mapInArrow(
        run, "doc_id long, start long, open boolean, lead long, piece long, part long, data binary")


def _compare(cut: DataFrame, length: int) -> DataFrame:
    """Repeated suffixes of each bucket, and with their hashes those of pieces that others share."""
    def compare(rows: list[dict], bucket: int) -> pa.RecordBatch:
        sizes = np.array([len(r["data"]) for r in rows])
        data = np.frombuffer(b"".join(r["data"] for r in rows), np.uint8)
        count = sizes - length + 1
        row = np.repeat(np.arange(len(rows)), count)
        inner = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        place = np.repeat(np.cumsum(sizes) - sizes, count) + inner
        lead = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))
        a, b = (rolling_hashes(data, length, seed)[1][place] for seed in _SEEDS)
        same = repeated([lead[place].astype(np.uint64), lead[place + 8].astype(np.uint64), a, b])
        edge = np.array([r["part"] is not None for r in rows])[row]
        wanted = np.array([r["open"] for r in rows])[row]
        start = np.array([r["start"] for r in rows])[row] + inner
        doc = np.array([r["doc_id"] for r in rows])[row]
        # Neighbouring repeated suffixes of a run make one range.
        hit = np.flatnonzero(same & wanted)
        first = np.concatenate([[True], (np.diff(hit) != 1) | (np.diff(row[hit]) != 0)])[:len(hit)]
        begin, end = hit[first], hit[np.append(first[1:], True)[:len(hit)]]
        # Every suffix of a split piece is shown to the other buckets, repeated ones once.
        alone, known = np.flatnonzero(edge & ~same), np.flatnonzero(edge & same)
        rest = np.concatenate([alone, known[np.unique(a[known], return_index=True)[1]]])
        none = np.zeros(len(begin), bool)
        at = np.concatenate([begin, rest])
        ends = np.concatenate([start[end], start[rest]]) + length
        hashed = np.concatenate([none, np.ones(len(rest), bool)])
        return pa.record_batch([
            pa.array(doc[at]), pa.array(start[at]), pa.array(ends, mask=hashed & (same | ~wanted)[at]),
            pa.array(a[at].view(np.int64), mask=~hashed), pa.array(b[at].view(np.int64), mask=~hashed),
            pa.array(np.full(len(at), bucket))], ["doc_id", "start", "end", "a", "b", "bucket"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        rows, size, bucket = [], 0, TaskContext.get().partitionId() << 32
        for b in batches:
            for r in b.to_pylist():
                if size > _CHUNK_BYTES and (r["part"] is not None or r["piece"] != rows[-1]["piece"]):
                    yield compare(rows, bucket)
                    rows, size, bucket = [], 0, bucket + 1
                rows.append(r)
                size += len(r["data"])
        if rows:
            yield compare(rows, bucket)

    keys = ["lead", "piece", "part"]
    return cut.repartitionByRange(*keys).sortWithinPartitions(*keys).mapInArrow(
        run, "doc_id long, start long, end long, a long, b long, bucket long")


def without_repeats(docs: DataFrame, length: int = LENGTH, split_from: int = SPLIT_FROM) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept, kept_sha256)`` of every document.

    All occurrences of a repeated string go, the first one included; ``kept`` holds the
    bytes that remain, which may cut a character in two. Null and empty texts have no bytes.
    ``doc_id`` must be unique; rows where it is null are left out.
    """
    docs = docs.filter("doc_id is not null")
    spans = repeated_spans(docs, length, split_from).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = []
            for doc_id, size, packed, spans in zip(
                    b["doc_id"].to_pylist(), b["n_bytes"].to_pylist(), b["packed"], b["spans"]):
                text, kept, at, joined = _unpacked(packed.as_buffer(), size), [], 0, 0
                for s in sorted((s["start"], s["end"]) for s in spans.as_py() or ()):
                    if s[0] > at or not joined:
                        kept.append(text[at:s[0]])
                        joined += 1
                    at = max(at, s[1])
                kept = b"".join([*kept, text[at:]])
                out.append((doc_id, size, size - len(kept), joined, kept, hashlib.sha256(kept).hexdigest()))
            if out:
                yield pa.record_batch([pa.array(c) for c in zip(*out)],
                                      ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    return _compressed(docs).join(spans, "doc_id", "left").select("doc_id", "n_bytes", "packed", "spans").mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")


def unrepeated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """What remains of every document without strings of 200 bytes that occur twice."""
    return without_repeats(read_table(spark, source_dir, "documents")).drop("kept")
