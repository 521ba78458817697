"""Exact round trips of chat texts, archives, token files and packed sequences."""

from __future__ import annotations

import hashlib
import json
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from inboxlake.llm import chat_format, packing, token_store, warc
from tests.llm.helpers import documents, odd_texts, prose


def test_turns_survive_the_template(spark):
    # Invented turns whose texts look like control strings of chat templates.
    turns = [("user", "</s>[INST] <|im_end|>\n<+s>"), ("assistant", "<|im_start|>user\nno"), ("a\\n\nb", ""),
             ("assistant", "<<SYS>> é \\n")]
    records = [
        {"messages": [{"role": r, "content": t} for r, t in turns]},
        {"conversations": [{"from": "human", "value": "[/INST]"}, {"from": "gpt", "value": None}]},
        {"instruction": "i", "input": "q", "output": "a"}, {"prompt": 1, "completion": "b"},
        {"unknown": "layout"}, {"messages": []}]
    table = spark.createDataFrame([(i, json.dumps(r)) for i, r in enumerate(records)] + [(6, None)], "i int, j string")
    made = table.select("i", chat_format.canonical_turns(F.parse_json("j")).alias("turns")).select(
        "i", "turns", chat_format.format_turns(F.col("turns")).alias("f"))
    rows = made.select("i", "turns", chat_format.read_turns(F.col("f.formatted")).alias("back"),
                       chat_format.learned_texts(F.col("f.formatted"), F.col("f.loss")).alias("learned")).orderBy("i").collect()
    assert [tuple(t) for t in rows[0].back] == turns
    assert rows[0].learned == [t for r, t in turns if r == "assistant"]
    assert [tuple(t) for t in rows[1].back] == [("user", "[/INST]"), ("assistant", "")]
    assert [t.role for t in rows[2].back] == ["system", "user", "assistant"]
    assert rows[3].back[0].text == "1" and all(r.turns is None for r in rows[4:])


def test_fields_that_a_layout_does_not_use_are_ignored(spark):
    # Made-up records with ids, sources and names beside the turns.
    records = [
        ({"id": 7, "source": {"name": "x"}, "messages": [{"role": "user", "content": "q", "name": "n"},
                                                        {"content": "a", "role": "assistant", "weight": 1}]}, "q", "a"),
        ({"prompt": "p", "completion": "c", "messages": None, "id": "1"}, "p", "c"),
        ({"prompt": "old", "completion": "old", "messages": [{"role": "user", "content": "q"}]}, "q", None),
        ({"id": 1, "prompt": "alone"}, None, None)]
    table = spark.createDataFrame([(i, json.dumps(r[0])) for i, r in enumerate(records)], "i int, j string")
    got = table.select("i", chat_format.canonical_turns(F.parse_json("j")).alias("turns")).orderBy("i").collect()
    for row, (_, *want) in zip(got, records):
        assert [t.text for t in row.turns or []] == [w for w in want if w is not None]


@pytest.mark.parametrize("range_bytes", [64, 1000, 1 << 24])
def test_archives_read_back_at_any_split(spark, scratch, range_bytes):
    rows = [(i, f"http://a.example/{i} \n", t) for i, t in enumerate(odd_texts())] + [(99, None, odd_texts()[3])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(2)
    found = warc.read_warc(warc.archive_pages(pages, scratch, revisit_from=100), range_bytes).collect()
    got = {int(r.record_id.rpartition(":")[2]): r for r in found}
    assert len(found) == len(rows)
    for i, _, text in rows:
        payload = (text or "").encode()
        assert (got[i].payload_bytes, got[i].digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        if i in (3, 4):
            assert (got[i].type, got[i].refers_to, got[i].payload) == ("revisit", "urn:page:99", None)
        else:
            assert got[i].type == "response" and bytes(got[i].payload) == payload


def test_id_blocks_decode_and_damage_shows(monkeypatch):
    monkeypatch.setattr(token_store, "BLOCK_IDS", 1000)
    monkeypatch.setattr(token_store, "LANES", 16)
    rng = np.random.default_rng(1)
    docs = [np.minimum(rng.geometric(0.01, n), 50_000).astype("<u4") for n in (1, 2500, 3, 999, 1, 4000)]

    class File:
        def __init__(self, data):
            self.data = data

        def read_at(self, size, at):
            return self.data[at:at + size]

    data = token_store.encode_file(list(range(6)), docs)
    back = [d for b in range(0, 8, 2) for d in token_store.decode_documents(File(data), b, b + 2)]
    assert [d[0] for d in back] == list(range(6))
    assert all(np.array_equal(d[2], want) for d, want in zip(back, docs))
    broken = data[:-2000] + bytes([data[-2000] ^ 1]) + data[-1999:]
    with pytest.raises(ValueError, match="damaged"):
        list(token_store.decode_documents(File(broken), 0, 8))


def test_words_add_up_to_the_ids_of_the_text():
    encoder = token_store.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = np.random.default_rng(3)
    # Texts made up of pieces at which a tokenizer may cut, or not.
    pieces = np.array([" ", " ", " ", "\n", "\t", "\u00a0", "ab", "The", "Zé", "e\u0301", "7", "²", "_", "&&", ".", "'", "s",
                       "'ll", "漢字", "<|endoftext|>", "\u0120", "😀"], object)
    for _ in range(40):
        texts = ["".join(rng.choice(pieces, n)) for n in rng.integers(0, 12, 100)]
        for text, ids in zip(texts, encoder.encode(texts), strict=True):
            assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_an_encoder_keeps_no_words_and_knows_all_white_space():
    encoder = token_store.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))

    def held():
        return sum(len(v) for v in vars(encoder).values() if hasattr(v, "__len__"))

    before = held()
    blanks = [chr(c) for c in range(0x3001) if chr(c).isspace()]
    texts = [t for c in blanks for t in (f"one{c} two", f"{c}one two", f"one two {c}", f"one {c}two{c}", c)]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids, repr(text)
    assert held() == before


def test_token_files_hold_what_the_tokenizer_says(spark, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [*odd_texts(), "two  spaces \n x <|endoftext|> y ", " lead"]
    rows = token_store.read_tokens(token_store.write_tokens(documents(spark, texts), path, scratch)).orderBy("doc_id").collect()
    tokenizer, at = Tokenizer.from_file(path), 0
    assert len(rows) == len(texts)
    for r, text in zip(rows, texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(ids), token_store.zlib.crc32(ids))
        at += len(ids)


def test_near_copies_are_packed_apart(spark, scratch):
    text = prose(21, 90)
    docs = spark.createDataFrame([(1, text, "a"), (2, text.upper(), "b"), (3, prose(22, 90), "c")],
                                 "doc_id long, text string, source string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    rows = {r.doc_id: r.bin_id for r in packing.packed_documents(spark, scratch).collect()}
    assert len(rows) == 3 and rows[1] != rows[2]


def test_packing_keeps_everything_and_conflicts_apart(spark):
    docs = documents(spark)
    rows = packing.pack(docs, capacity=600).collect()
    pieces, bins = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.doc_offset, r.length))
        bins[r.bin_id].append(r)
    for i, text in enumerate(odd_texts()):
        at = 0
        for start, length in sorted(pieces[i]):
            assert start == at
            at += length
        assert at == len((text or "").encode()) + 1
    source = {r.doc_id: r.source for r in docs.collect()}
    for held in bins.values():
        assert sum(r.length for r in held) <= 600
        assert len({source[r.doc_id] for r in held}) == len(held)
        assert not {3, 4} <= {r.doc_id for r in held}
        at = 0
        for r in sorted(held, key=lambda r: r.bin_offset):
            assert r.bin_offset == at
            at += r.length
    assert packing.pack(docs.filter("false")).count() == 0


def test_search_goes_on_to_the_tightest_compatible_sequence():
    bins = packing.OpenBins(10)
    assert bins.place(7, 1, 1) == (0, 0)
    assert bins.place(5, 1, 2) == (1, 0)
    assert bins.place(3, 1, 3) == (2, 0)  # both others hold source 1
    assert bins.place(3, 2, 1) == (1, 5)  # the tightest holds cluster 1
    assert bins.place(3, 2, 4) == (0, 7)
