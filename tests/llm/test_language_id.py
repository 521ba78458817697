"""Language profiles against plain counting, and held-out accuracy."""

from __future__ import annotations

import os
from collections import Counter

from inboxlake.llm import language_id as L
from tests.llm.helpers import documents

# Sentences made up for the test.
ENGLISH = "the weather in the north was warm and they went there with their brother"
GERMAN = "das wetter im norden war schön und sie gingen mit ihrem bruder durch die straßen"


def test_profile_equals_plain_counts(spark):
    docs = spark.createDataFrame([(1, ENGLISH, "en"), (2, ENGLISH, "en"), (3, GERMAN, "de"), (4, GERMAN, None),
                                  (5, None, "fr")], "doc_id long, text string, lang string")
    got = {}
    for lang, rank, gram in L.language_profiles(docs).collect():
        got.setdefault(lang, {})[rank] = L.gram_text(gram)
    assert got.keys() == {"en", "de"}
    for lang, text in (("en", ENGLISH), ("de", GERMAN)):
        counts = Counter()
        for word in text.split():
            for n in (1, 2, 3):
                padded = f" {word} "
                counts.update(g for i in range(len(padded) - n + 1) if (g := padded[i:i + n]) != " ")
        want = sorted(counts, key=lambda g: (-counts[g], g))[:L.PROFILE_SIZE]
        assert [got[lang][r] for r in sorted(got[lang])] == want


def test_odd_texts(spark):
    docs = documents(spark)
    known = L.language_profiles(docs)
    got = {r.doc_id: r for r in L.identify(docs, known).collect()}
    assert len(got) == docs.count()
    assert all((got[i].lang_pred, got[i].score) == ("und", 0.0) for i in (0, 1, 2))
    assert all(r.lang_pred == "en" and 0 < r.score <= 1 for i, r in got.items() if i > 2)
    assert {r.lang_pred for r in L.identify(docs, known.limit(0)).collect()} == {"und"}
    assert L.identify(docs.limit(0), known).collect() == []


def test_no_letter_is_unknown():
    assert L.Profiles([("en", 1, 116 << 42)]).nearest("12 ½ ² __ -- 2024") == ("und", 0.0)


def test_long_texts_are_counted_in_parts(monkeypatch):
    whole = L.count_grams(GERMAN)
    monkeypatch.setattr(L, "CHARS_AT_ONCE", 7)
    parts = L.count_grams(GERMAN)
    assert whole[0].tolist() == parts[0].tolist() and whole[1].tolist() == parts[1].tolist()


def test_held_out_accuracy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    truth = {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = L.document_languages(spark, folder).collect()
    assert len(got) == len(truth)
    judged = [(r, truth[r.doc_id]) for r in got if r.held_out and truth[r.doc_id].text and r.lang_pred != "und"]
    right = sum(r.lang_pred == t.lang for r, t in judged)
    print(f"{right} of {len(judged)} held-out documents right",
          [(t.text[:80], t.lang, r.lang_pred) for r, t in judged if r.lang_pred != t.lang][:12])
    assert right >= 0.95 * len(judged)
