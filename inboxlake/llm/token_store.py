"""Token ids in compressed files that many tasks can decode at once.

A file holds the ids of consecutive documents. One frequency table per file drives a
static range asymmetric numeral system. Ids are cut into blocks, and each block is
coded by many interleaved lanes, so whole vectors of ids are coded in one step. The
block table holds checkpoints (place, lanes' states and checksum), from which a task
can start decoding at any block.

File layout, little-endian: a 4-byte length and a JSON head; then the arrays that the
head lists by name, type and count: ``ids`` and ``frequencies`` of the table, ``doc_ids``
and ``lengths`` of the documents, ``checksums`` (CRC-32 of each coded block), ``places``
of the blocks in the stream; then the stream. A block is its lanes' states, then words.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inboxlake.llm.tables import id_and_text, read_table, stored
from inboxlake.runtime import new_run_dir, ship_package

END_ID = 0
FILE_IDS = 8_000_000
BLOCK_IDS = 1 << 19
BLOCKS_PER_TASK = 8
LANES = 4096
_SCALE = 20  # frequencies add up to 2 ** _SCALE
_LOW = np.uint64(1 << 31)
_WORD = np.dtype("<u4")
_BYTES_AT_ONCE = 20_000_000
_WORDS_AT_ONCE = 10_000  # the tokenizer needs far more memory than the ids


# A space behind other white space, or white space at either end.
_SPACE = r"[\s\v\x1c-\x1f\x85\p{Z}]"
_WHOLE = rf"{_SPACE} |^{_SPACE}| \n?$"
# Letters and digits, then what begins with punctuation or a new line.
_CUT = r"^(?P<head>[\p{L}\p{N}]+)(?P<tail>[\n!-/:-@\[-`{-~](?s:.*))$"


def _pick(ids: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the pieces with these codes, one piece after another, and the end of each."""
    sizes = np.diff(ends, prepend=0)[codes]
    out = np.cumsum(sizes)
    places = np.repeat(ends[codes] - out, sizes)
    places += np.arange(len(places))
    return ids[places], out


class Encoder:
    """Encodes texts with a byte-level BPE file, each distinct word of a batch once.

    The tokenizer never joins a word with the space behind it, so a text without doubled
    white space is the sum of its words. Other texts are encoded as a whole. Letters and
    digits never join punctuation behind them, so words are cut there too.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        names = self.tokenizer.get_vocab()
        self.after_space = np.zeros(max(names.values()) + 1, bool)
        self.after_space[[i for name, i in names.items() if name.startswith("\u0120")]] = True

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text."""
        column = pa.array(texts, pa.large_string())
        whole = pc.match_substring_regex(column, _WHOLE)
        by_words = iter(self._by_words(column.filter(pc.invert(whole))))
        for text, as_whole in zip(texts, whole.to_pylist()):
            yield np.array(self._ids([text])[0], _WORD) if as_whole else next(by_words)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _by_words(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of texts that are the sum of their words."""
        if not len(texts):
            return []
        split = pc.split_pattern(texts, " ")
        words, bounds = split.values, split.offsets.to_numpy()
        is_first = np.zeros(len(words), bool)
        is_first[bounds[:-1]] = True
        later = words.filter(pa.array(~is_first)).dictionary_encode()
        cut = pc.extract_regex(later.dictionary, _CUT)
        behind_space = pc.coalesce(pc.struct_field(cut, "head"), later.dictionary).dictionary_encode()
        # No space comes before the first word of a text, nor before what was cut off.
        tails = pc.coalesce(pc.struct_field(cut, "tail"), pa.scalar("", pa.large_string()))
        alone = pa.concat_arrays([tails, words.filter(pa.array(is_first))]).dictionary_encode()
        ids, ends = self._pieces(behind_space.dictionary.to_pylist(), alone.dictionary.to_pylist())

        # A word is a piece behind a space and one without; the last piece is empty.
        pieces = np.full((len(alone), 2), len(ends) - 1)
        pieces[:len(tails), 0] = behind_space.indices
        pieces[:, 1] = alone.indices.to_numpy() + len(behind_space.dictionary)
        ids, ends = _pick(ids, ends, pieces.ravel())
        codes = np.empty(len(words), np.int64)
        codes[~is_first] = later.indices
        codes[is_first] = np.arange(len(tails), len(alone))
        ids, ends = _pick(ids, ends[1::2], codes)
        return np.split(ids, ends[bounds[1:-1] - 1])

    def _pieces(self, behind_space: list[str], alone: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces and an empty one, and the end of each."""
        # One text of many words is encoded faster than each alone; a space begins each word's ids.
        parts = (behind_space[i:i + _WORDS_AT_ONCE] for i in range(0, len(behind_space), _WORDS_AT_ONCE))
        joined = np.concatenate([np.empty(0, _WORD), *(
            np.array(self._ids(["".join(f" {w}" for w in part)])[0], _WORD) for part in parts)])
        starts = np.flatnonzero(self.after_space[joined])
        if len(starts) != len(behind_space):
            raise ValueError("this tokenizer does not begin each word at its space")
        others = self._ids(alone)
        ids = np.concatenate([joined, np.fromiter(chain.from_iterable(others), _WORD)])
        sizes = [*np.diff(starts, append=len(joined)), *map(len, others), 0]
        return ids, np.cumsum(sizes)


_encoders: dict[str, Encoder] = {}


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Positive frequencies in proportion to the counts that add up to 2 ** _SCALE."""
    whole = 1 << _SCALE
    out = counts * (whole - len(counts)) // counts.sum() + 1
    out[np.argmax(out)] += whole - out.sum()
    return out.astype(np.uint64)


def encode_block(symbols: np.ndarray, frequencies: np.ndarray, begins: np.ndarray) -> bytes:
    """Code symbols back to front, lane by lane in turn, so that decoding runs forwards."""
    states, words = np.full(min(LANES, len(symbols)), _LOW), []
    for start in range((len(symbols) - 1) // len(states) * len(states), -1, -len(states)):
        part = symbols[start:start + len(states)]
        x, f = states[:len(part)], frequencies[part]
        full = x >= f << np.uint64(63 - _SCALE)
        words.append(x[full].astype(_WORD))
        x = np.where(full, x >> np.uint64(32), x)
        high = x // f
        states[:len(part)] = (high << np.uint64(_SCALE)) + (x - high * f) + begins[part]
    return states.astype("<u8").tobytes() + np.concatenate(words[::-1]).tobytes()


def decode_block(data: bytes, count: int, frequencies: np.ndarray, begins: np.ndarray,
                 symbol_at: np.ndarray) -> np.ndarray:
    lanes = min(LANES, count)
    states = np.frombuffer(data, "<u8", lanes).astype(np.uint64)
    words, at, out = np.frombuffer(data, _WORD, offset=8 * lanes), 0, np.empty(count, np.int64)
    for start in range(0, count, lanes):
        x = states[:min(lanes, count - start)]
        slot = x & np.uint64((1 << _SCALE) - 1)
        part = out[start:start + len(x)] = symbol_at[slot]
        x = frequencies[part] * (x >> np.uint64(_SCALE)) + slot - begins[part]
        low = np.flatnonzero(x < _LOW)
        x[low] = x[low] << np.uint64(32) | words[at:at + len(low)]
        at += len(low)
        states[:len(x)] = x
    return out


def encode_file(doc_ids: list[int], docs: list[np.ndarray]) -> bytes:
    """The file of some documents; every document has at least one id."""
    ids = np.concatenate(docs)
    counts = np.bincount(ids)
    table, rank = np.flatnonzero(counts), np.cumsum(counts > 0) - 1
    symbols, frequencies = rank[ids], scaled_frequencies(counts[table])
    begins = np.cumsum(frequencies) - frequencies
    blocks = [encode_block(symbols[i:i + BLOCK_IDS], frequencies, begins) for i in range(0, len(ids), BLOCK_IDS)]
    arrays = {
        "ids": table.astype(_WORD), "frequencies": frequencies.astype(_WORD),
        "doc_ids": np.array(doc_ids, "<i8"), "lengths": np.array([len(d) for d in docs], "<i8"),
        "checksums": np.array(list(map(zlib.crc32, blocks)), _WORD),
        "places": np.cumsum([0, *map(len, blocks)]).astype("<i8")}
    head = json.dumps({name: [a.dtype.str, len(a)] for name, a in arrays.items()}).encode()
    return b"".join([len(head).to_bytes(4, "little"), head, *[a.tobytes() for a in arrays.values()], *blocks])


def decode_documents(file, first_block: int, last_block: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """(doc_id, place of its first id, ids) of the documents that start in a range of blocks.

    Reads only those blocks, and the ones behind them that the last document needs.
    """
    size = int.from_bytes(file.read_at(4, 0), "little")
    at, a = 4 + size, {}
    for name, (kind, count) in json.loads(file.read_at(size, 4)).items():
        a[name] = np.frombuffer(file.read_at(np.dtype(kind).itemsize * count, at), kind)
        at += a[name].nbytes
    frequencies = a["frequencies"].astype(np.uint64)
    begins = np.cumsum(frequencies) - frequencies
    symbol_at = np.repeat(np.arange(len(frequencies), dtype=np.int32), a["frequencies"])
    ends = np.cumsum(a["lengths"])
    starts, total, block, held = ends - a["lengths"], int(ends[-1]), first_block, np.empty(0, _WORD)
    own = np.flatnonzero((starts >= first_block * BLOCK_IDS) & (starts < last_block * BLOCK_IDS))
    held_at = first_block * BLOCK_IDS
    for d in own:
        parts = [held[starts[d] - held_at:]]
        while held_at + len(held) < ends[d]:
            held_at += len(held)
            place, behind = a["places"][block:block + 2]
            count = min(BLOCK_IDS, total - block * BLOCK_IDS)
            data = file.read_at(int(behind - place), at + int(place))
            if zlib.crc32(data) != a["checksums"][block]:
                raise ValueError(f"block {block} is damaged")
            held = a["ids"][decode_block(data, count, frequencies, begins, symbol_at)]
            parts.append(held[max(0, starts[d] - held_at):])
            block += 1
        yield int(a["doc_ids"][d]), int(starts[d]), np.concatenate(parts)[:a["lengths"][d]]


def write_tokens(docs: DataFrame, tokenizer_path: str, folder: str) -> DataFrame:
    """Encode all texts in ascending ``doc_id`` order; returns ``(path, n_ids, start)`` of the files.

    ``start`` counts the ids of all files before. Each document ends with id 0; null and
    empty texts are that id alone. Rows with a null ``doc_id`` are left out, since they
    have no place in the order; repeated rows are written each time.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        system, path = fs.FileSystem.from_uri(folder)
        encoder = _encoders.get(tokenizer_path) or _encoders.setdefault(tokenizer_path, Encoder(tokenizer_path))
        system.create_dir(path, recursive=True)
        doc_ids, ids, size = [], [], 0

        def flush() -> pa.RecordBatch:
            name = f"{uuid.uuid4().hex}.ids"
            with system.open_output_stream(f"{path}/{name}", compression=None) as out:
                out.write(encode_file(doc_ids, ids))
            return pa.record_batch([[f"{folder}/{name}"], [size], [doc_ids[0]], [doc_ids[-1]]],
                                   ["path", "n_ids", "first_doc", "last_doc"])

        for b in batches:
            groups = np.cumsum(pc.binary_length(b["text"]), dtype=np.int64) // _BYTES_AT_ONCE
            cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(b)]
            for part in (b.slice(i, j - i) for i, j in pairwise(cuts)):
                for doc_id, own in zip(part["doc_id"].to_pylist(), encoder.encode(part["text"].to_pylist())):
                    doc_ids.append(doc_id)
                    ids.append(np.append(own, _WORD.type(END_ID)))
                    size += len(ids[-1])
                    if size >= FILE_IDS:
                        yield flush()
                        doc_ids, ids, size = [], [], 0
        if ids:
            yield flush()

    ordered = id_and_text(docs).filter("doc_id is not null").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = stored(ordered.mapInArrow(run, "path string, n_ids long, first_doc long, last_doc long"), "token-files")
    before = Window.orderBy("first_doc", "last_doc", "path").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("path", "n_ids", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))


def read_tokens(files: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document in the files.

    Decodes by groups of blocks. The checksum covers the ids as little-endian 32-bit
    integers.
    """
    ship_package(files.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        for b in batches:
            for r in b.to_pylist():
                system, path = fs.FileSystem.from_uri(r["path"])
                with system.open_input_file(path) as file:
                    rows = [(doc, r["start"] + at, len(ids), zlib.crc32(np.ascontiguousarray(ids, _WORD)))
                            for doc, at, ids in decode_documents(file, r["block"], r["block"] + BLOCKS_PER_TASK)]
                if rows:
                    yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)],
                                          ["doc_id", "start", "n_tokens", "ids_crc32"])

    blocks = F.sequence(F.lit(0).cast("long"), F.floor((F.col("n_ids") - 1) / BLOCK_IDS), F.lit(BLOCKS_PER_TASK))
    parts = files.select("path", "start", F.explode(blocks).alias("block"))
    return parts.repartition(max(1, parts.count())).mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_index(spark: SparkSession, source_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write the token ids of every document and describe each one from the files."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_tokens(write_tokens(read_table(spark, source_dir, "documents"), path, new_run_dir(spark, "tokens")))
