"""Quality models, certified rules and benchmark search on made-up texts."""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import functions as F

from inboxlake.llm import decontamination, quality_crf, quality_rules
from tests.llm.helpers import documents, odd_texts, prose


def _labelled(spark, n=400):
    texts = [prose(i, 40) if i % 4 else "BUY!! NOW!! " * (5 + i % 7) + "### $$$" for i in range(n)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(n)], "doc_id long, quality int, toxic int")
    return documents(spark, texts), labels


def test_line_field_separates_held_out_documents(spark):
    docs, labels = _labelled(spark)
    field = quality_crf.train(docs, labels)
    rows = quality_crf.score(docs, field).withColumn("held_out", quality_crf.held_out()).filter("held_out").collect()
    assert len(rows) > 50
    assert all((r.score >= quality_crf.KEEP_FROM) == (r.doc_id % 4 > 0) for r in rows)
    odd = quality_crf.score(documents(spark), field).collect()
    assert len(odd) == len(odd_texts()) and all(0 <= r.score <= 1 for r in odd)
    assert quality_crf.score(docs.filter("false"), quality_crf.train(docs, labels.filter("false"))).count() == 0


def test_marginals_equal_enumeration():
    import itertools

    import numpy as np

    rng = np.random.default_rng(0)
    field = quality_crf.LineField(rng.normal(size=3), rng.normal(size=(2, 2)), 0.5)
    x, starts = rng.normal(size=(7, 3)), np.array([0, 4, 5, 7])
    state, pairs = field.marginals(x, starts)
    want, want_pairs = np.zeros((7, 2)), np.zeros((2, 2))
    for a, b in zip(starts, starts[1:]):
        paths = list(itertools.product((0, 1), repeat=b - a))
        weight = np.exp([sum(s * (x[a + i] @ field.weights) for i, s in enumerate(p))
                         + sum(field.steps[s, t] for s, t in zip(p, p[1:])) for p in paths])
        for p, w in zip(paths, weight / weight.sum()):
            for i, s in enumerate(p):
                want[a + i, s] += w
            for s, t in zip(p, p[1:]):
                want_pairs[s, t] += w
    assert np.allclose(state, want) and np.allclose(pairs, want_pairs)


def test_rule_counts_of_odd_texts(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rows = quality_rules.judge(documents(spark), labels).collect()
    assert len(rows) == len(odd_texts())
    for r in rows:
        text = odd_texts()[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        seen, covered = Counter(zip(*(words[i:] for i in range(5)))), set()
        for i in range(len(words) - 4):
            if seen[tuple(words[i:i + 5])] > 1:
                covered.update(range(i, i + 5))
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (
            len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)))
        assert r.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert r.kept == (not r.base_failed)  # without labels no cutoff is certified


def test_binomial_tail_is_exact(spark):
    cases = [(3, 100, 0.05), (0, 50, 0.1), (20, 10_000, 0.004), (0, 1, 0.5)]
    table = spark.createDataFrame(cases, "k long, n long, p double")
    got = table.select(F.exp(quality_rules.binomial_log_tail(F.col("k"), F.col("n"), F.col("p")))).collect()
    for (k, n, p), row in zip(cases, got):
        assert math.isclose(row[0], sum(math.comb(n, i) * p**i * (1 - p)**(n - i) for i in range(k + 1)), rel_tol=1e-9)


def test_cutoffs_need_enough_good_documents(spark):
    measured = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") < 2990, "much").otherwise("little").alias("stratum"),
        F.lit(100).alias("n_words"), F.lit(0).alias("n_repeat_words"), F.lit(0).alias("n_dup_lines"),
        F.when(F.col("id") % 30 == 0, 30).otherwise(0).alias("n_symbols"))
    labels = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"))
    found = {(r.stratum, r.rule): r.cutoff for r in quality_rules.choose_cutoffs(measured, labels).collect()}
    # One in thirty good texts lies at 0.3, so the step with 0.2 fails and ends the list for all rules.
    assert found == {("much", "symbols_per_word"): 0.5, ("much", "repeated_word_share"): 0.3,
                     ("much", "duplicate_lines_per_word"): 0.1}
    assert not any(stratum == "little" for stratum, _ in found)


def test_few_good_documents_certify_the_rules_together(spark):
    measured = spark.range(600).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") < 230, "clean").when(F.col("id") < 500, "mixed")
        .otherwise("little").alias("stratum"), F.lit(100).alias("n_words"), F.lit(0).alias("n_repeat_words"),
        F.lit(0).alias("n_dup_lines"),
        F.when((F.col("id") >= 230) & (F.col("id") % 20 == 0), 30).otherwise(0).alias("n_symbols"))
    labels = spark.range(600).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"))
    found = {(r.stratum, r.rule): r.cutoff for r in quality_rules.choose_cutoffs(measured, labels).collect()}
    assert found == {("clean", name): cutoffs[0] for name, cutoffs in quality_rules.CUTOFFS.items()} | {
        ("mixed", name): cutoffs[4] for name, cutoffs in quality_rules.CUTOFFS.items()}


def test_reworded_benchmark_items_are_found(spark):
    item = ("Tom has 3 red apples and gives 2 apples to his older sister, who walks 5 km to school every day "
            "with Tom.")
    copy = ("Anna has 7 red apples and gives 4 apples to his older sister, who walks 9 miles to school every day "
            "with Anna.")
    mixed = copy.replace("with Anna", "with Berta").replace("4 apples", "7 apples")
    docs = documents(spark, [f"Before. {item} After.", f"{prose(7, 300)} {copy}", prose(8, 300), None, "", mixed])
    items = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (None, item)], "item_id long, text string")
    got = {r.doc_id for r in decontamination.contaminated(docs, items).collect()}
    assert {0, 1} <= got <= {0, 1, 5}
    kept = decontamination.without_benchmark(docs, items)
    assert {r.doc_id for r in kept.collect()} == set(range(6)) - got and kept.columns == docs.columns
    assert decontamination.contaminated(docs.filter("false"), items).count() == 0


def test_repeated_benchmark_rows_count_once(spark):
    item, other = prose(11, 40), prose(12, 40)
    items = spark.createDataFrame([(1, item)] * 4 + [(1, other)], "item_id long, text string")
    got = decontamination.contaminated(documents(spark, [item, prose(13, 90), other]), items).collect()
    assert {(r.doc_id, r.item_id, r.coverage) for r in got} == {(0, 1, 1.0), (2, 1, 1.0)}


def test_excerpts_and_interrupted_copies_are_found(spark):
    long = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300))
    short = "how many of the small boats in the old harbour were painted green before the first storm of last winter came"
    words = short.split()
    texts = [f"{prose(14, 60)} {' '.join(long.split()[120:170])} {prose(15, 60)}",
             " ".join([*words[:10], "really", *words[10:]]), prose(16, 200), " ".join(long.split()[:10])]
    items = spark.createDataFrame([(1, long), (2, short)], "item_id long, text string")
    got = decontamination.contaminated(documents(spark, texts), items).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(0, 1), (1, 2)}


def test_copies_in_other_case_are_found(spark):
    item = "Where did Anna Berg and Tom Hill of North Bay put 5 km of Red Rope before The Great Storm came to Town?"
    docs = documents(spark, [item.lower(), item.upper(), item.title(), prose(17, 200)])
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    got = decontamination.contaminated(docs, items).collect()
    assert {(r.doc_id, r.coverage, r.slot_consistency) for r in got} == {(i, 1.0, 1.0) for i in range(3)}
