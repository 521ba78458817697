"""Near duplicates, repeated strings and repeated lines against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from inboxlake.llm import line_dedup, simhash, suffix_dedup
from tests.llm.helpers import documents, odd_texts, prose


def _simhash(text: str) -> int:
    words = text.translate({c: c + 32 for c in range(65, 91)}).encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(values: list[int], distance: int) -> list[int]:
    names = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= distance and names[i] != names[j]:
                low, high = sorted((names[i], names[j]))
                names = [low if n == high else n for n in names]
    return names


def test_fingerprints_follow_the_definition():
    for text in odd_texts():
        assert simhash.fingerprint(text or "") == _simhash(text or "")


def test_components_of_odd_documents(spark):
    rows = simhash.near_duplicate_components(documents(spark)).collect()
    want = _components([_simhash(t or "") for t in odd_texts()], 2)
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(want))


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_links_join_exactly_the_near_fingerprints(spark, distance):
    base = [0x1234_5678_9ABC_DEF0, 0, (1 << 64) - 1, 0x0F0F_0F0F_0F0F_0F0F]
    values = sorted({b ^ flip for b in base for flip in (0, 1, 3, 7, 31, 1 << 63, 5 << 40, 0xFF << 20)})
    table = spark.createDataFrame([(simhash._signed(v),) for v in values], "fp long")
    links = {frozenset(x & ((1 << 64) - 1) for x in r) for r in simhash.fingerprint_links(table, distance).collect()}
    assert all(len(pair) == 2 and (min(pair) ^ max(pair)).bit_count() <= distance for pair in links)
    names = list(range(len(values)))
    for a, b in (sorted(map(values.index, pair)) for pair in links):
        low, high = sorted((names[a], names[b]))
        names = [low if n == high else n for n in names]
    assert names == _components(values, distance)


def test_one_document_of_each_component_stays(spark):
    docs = documents(spark)
    kept = simhash.keep_one_of_each(docs)
    want = set(_components([_simhash(t or "") for t in odd_texts()], 2))
    assert {r.doc_id for r in kept.collect()} == want and kept.columns == docs.columns
    assert simhash.keep_one_of_each(docs.filter("false")).count() == 0


@pytest.mark.parametrize("split_from", [100_000, 2])
def test_repeated_strings_go(spark, split_from):
    rows = suffix_dedup.without_repeats(documents(spark), split_from=split_from).collect()
    texts = [(t or "").encode() for t in odd_texts()]
    seen = Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))
    assert len(rows) == len(texts)
    for r in rows:
        text, covered = texts[r.doc_id], set()
        for i in range(len(text) - 199):
            if seen[text[i:i + 200]] > 1:
                covered.update(range(i, i + 200))
        kept = bytes(c for i, c in enumerate(text) if i not in covered)
        spans = sum(i - 1 not in covered for i in covered)
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == (len(text), len(covered), spans, kept)
        assert r.kept_sha256 == hashlib.sha256(kept).hexdigest()
    assert suffix_dedup.without_repeats(documents(spark).filter("false")).count() == 0


def test_later_line_runs_go(spark):
    run = "first line\n\nsecond line\nthird line"
    texts = [f"top\n{run}\nend", f"other\n{run}\nfourth", None, "", f"{run}\n{run}", "first line\nsecond line",
             prose(5, 80), "same\n" * 5]
    docs = documents(spark, texts)
    got = {r.doc_id: r for r in line_dedup.without_repeated_lines(docs).collect()}
    assert [got[i].text for i in range(8)] == [
        texts[0], "other\n\nfourth", None, "", "\n", texts[5], texts[6], "same\n"]
    assert got[1].n_removed == 3 and got[1].fp == 1
    assert line_dedup.without_repeated_lines(docs.filter("false")).count() == 0


def test_indented_and_aligned_short_lines_stay(spark):
    # A lone bracket far to the right, and a table row with wide gaps: few words, however many spaces.
    texts = [f"{' ' * 55}}}\none {i}\nname{' ' * 60}value\ntwo {i}" for i in range(3)]
    docs = documents(spark, texts).withColumnRenamed("n", "n_lines")
    got = line_dedup.without_repeated_lines(docs, counts=False)
    assert [r.text for r in got.orderBy("doc_id").collect()] == texts and got.columns == docs.columns


def test_runs_count_by_lines_or_by_words(spark):
    rng = random.Random(3)
    pool = [" ".join(f"w{i}x{k}" for k in range(n)) for i, n in enumerate([1, 5, 20, 30, 45, 49, 50, 70, 10, 2])]
    texts = ["\n".join(rng.choice([*pool, ""]) for _ in range(rng.randrange(1, 9))) for _ in range(60)]
    got = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(documents(spark, texts)).collect()}
    seen, want = set(), []
    for text in texts:
        lines = text.split("\n")
        at = [i for i, line in enumerate(lines) if line]
        gone = set()
        for a in range(len(at)):
            for b in range(a + 1, len(at) + 1):
                run = tuple(lines[i] for i in at[a:b])
                if b - a >= 3 or sum(len(line.split()) for line in run) >= 50:
                    if run in seen:
                        gone.update(at[a:b])
                    seen.add(run)
        want.append("\n".join(line for i, line in enumerate(lines) if i not in gone))
    assert [got[i] for i in range(len(texts))] == want
