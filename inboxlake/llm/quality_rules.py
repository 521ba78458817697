"""Quality rules whose cutoffs carry a guarantee on good documents.

Each rule rejects texts that score too high on one measure. Its cutoff is chosen per
stratum on labelled documents: among a fixed list of cutoffs, the strictest one for
which an exact binomial test shows that it rejects at most a stated share of good
documents. In a stratum with many good documents each rule is tested alone: the error
is divided among all tests and the allowed share among the rules. With fewer, the rules
are tested together, from their loosest cutoffs to their strictest up to the first
failure, which needs no division. The error is divided among the strata, so the
guarantee holds for the rules together and in every stratum at once.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlake.llm.tables import read_table, stored

#: Largest share of good documents that all rules together may reject in a stratum.
MAX_FALSE_REJECTION = 0.02
#: Chance that any stratum breaks that promise.
MAX_ERROR = 0.05
REPEAT_WINDOW = 5
_SPACE = "\t\n\x0b\x0c\r"

#: Measures by rule; a text above the cutoff is rejected.
RULES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "duplicate_lines_per_word": "n_dup_lines / greatest(n_words, 1)",
}
#: Cutoffs that are tested, the same for every stratum and chosen without the labels.
CUTOFFS = {
    "symbols_per_word": (0.02, 0.05, 0.1, 0.2, 0.5, 1.0, 2.0),
    "repeated_word_share": (0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 0.8),
    "duplicate_lines_per_word": (0.005, 0.01, 0.02, 0.05, 0.1, 0.2, 0.5),
}


def words_of(text: Column) -> Column:
    """Runs of characters other than the ASCII white space."""
    return F.array_remove(F.split(F.translate(text, _SPACE, " " * len(_SPACE)), " ", -1), "")


def repeated_words(words: Column) -> Column:
    """Words inside a window of five words that is found twice or more in the text."""
    def window(i: Column) -> Column:
        return F.xxhash64(*[F.get(words, i + k) for k in range(REPEAT_WINDOW)])

    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW), window)

    def covered(hashes: Column) -> Column:
        # Equal hashes are neighbours once sorted; their places, in order, cover five words each.
        by_hash = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.aggregate(F.array(by_hash), F.lit(0), lambda acc, s: acc + _union(_repeats(s)))

    return (F.when(F.size(words) < REPEAT_WINDOW + 1, 0)
            .otherwise(F.aggregate(F.array(hashes), F.lit(0), lambda acc, h: acc + F.when(
                F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))))


def _repeats(by_hash: Column) -> Column:
    same = F.filter(by_hash, lambda s, k: (F.get(by_hash, k - 1)["h"] == s["h"]) |
                    (F.get(by_hash, k + 1)["h"] == s["h"]))
    return F.array_sort(F.transform(same, lambda s: s["i"]))


def _union(places: Column) -> Column:
    return F.aggregate(F.array(places), F.lit(0), lambda acc, p: acc + F.aggregate(
        F.transform(p, lambda i, k: F.least(F.lit(REPEAT_WINDOW), F.coalesce(
            F.get(p, k + 1) - i, F.lit(REPEAT_WINDOW)))), F.lit(0), lambda a, n: a + n))


def lines_of(text: Column) -> Column:
    """Lines that have a word."""
    return F.filter(F.split(text, "\n", -1),
                    lambda x: F.trim(F.translate(x, _SPACE, " " * len(_SPACE))) != "")


def measures(text: Column, words: Column, lines: Column) -> dict[str, Column]:
    """Counts that the rules use."""
    return {
        "n_words": F.size(words),
        "word_chars": F.length(F.translate(text, " " + _SPACE, "")),
        "n_symbols": F.length(text) - F.length(F.translate(text, "#*$%&|<>", "")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": repeated_words(words),
    }


def binomial_log_tail(k: Column, n: Column, p: Column) -> Column:
    """Natural log of P(X <= k) for X ~ Binomial(n, p), summed exactly term by term."""
    start = n * F.log1p(-p)
    odds = F.log(p) - F.log1p(-p)

    def add(acc: Column, i: Column) -> Column:
        term = acc["term"] + F.log((n - i + 1) / i) + odds
        top = F.greatest(acc["total"], term)
        return F.struct(term.alias("term"),
                        (top + F.log1p(F.exp(-F.abs(acc["total"] - term)))).alias("total"))

    terms = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))
    return F.aggregate(terms, F.struct(start.alias("term"), start.alias("total")), add,
                       lambda acc: acc["total"])


def choose_cutoffs(measured: DataFrame, labels: DataFrame,
                   max_false_rejection: float = MAX_FALSE_REJECTION,
                   max_error: float = MAX_ERROR) -> DataFrame:
    """``(stratum, rule, cutoff)``: the strictest certified cutoffs of every stratum.

    The cutoffs form one fixed list, from the loosest to the strictest, and every step sets
    all rules at once. The steps are tested in turn and the list ends at the first that
    fails, so the error is only shared between strata. ``measured`` has ``doc_id``,
    ``stratum`` and the counts. Only documents labelled 1 count, since only they can be
    rejected falsely. A stratum with too few of them certifies no step, and its rules
    reject nothing.
    """
    good = labels.filter("quality = 1").select(F.col("doc_id").cast("long").alias("good_id")).distinct()
    values = measured.join(good, measured["doc_id"] == good["good_id"]).select(
        "stratum", *[F.expr(measure).alias(name) for name, measure in RULES.items()])
    steps = list(zip(*[sorted(CUTOFFS[name], reverse=True) for name in RULES]))
    counts = values.groupBy("stratum").agg(F.count("*").alias("n"), F.array(*[
        F.count_if(reduce(or_, [F.col(rule) > cutoff for rule, cutoff in zip(RULES, step)])) for step in steps])
        .alias("rejected"))
    strata = measured.select(F.count_distinct("stratum")).first()[0]
    error, share = math.log(max_error / max(1, strata)), F.lit(max_false_rejection)
    tested = counts.select("stratum", "n", F.posexplode("rejected").alias("step", "rejected")).withColumn(
        "passed", (F.col("rejected") < share * F.col("n"))
        & (binomial_log_tail(F.col("rejected"), F.col("n"), share) <= error))
    failed = F.min(F.when(~F.col("passed"), F.col("step")))
    last = tested.groupBy("stratum").agg((F.coalesce(failed, F.lit(len(steps))) - 1).alias("last")).filter("last >= 0")
    return last.select("stratum", F.inline(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.get(F.array(*map(F.lit, column)), F.col("last")).alias("cutoff"))
        for name, column in zip(RULES, zip(*steps))])))


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Counts and verdict of every row: ``base_failed`` by the fixed rules, ``kept`` by all.

    The fixed rules reject texts of fewer than ten words and texts with over a fifth of
    their words in repeated windows. Null and empty texts have no words. Documents with
    a null stratum form one of their own. Repeated rows each get their verdict.
    """
    text = F.coalesce(docs["text"].cast("string"), F.lit(""))
    split = docs.select(
        docs["doc_id"].cast("long").alias("doc_id"),
        F.coalesce(docs[stratum].cast("string"), F.lit("")).alias("stratum"),
        text.alias("text"), words_of(text).alias("words"), lines_of(text).alias("lines"))
    counts = measures(F.col("text"), F.col("words"), F.col("lines"))
    measured = stored(split.select(
        "doc_id", "stratum", *[c.cast("long").alias(name) for name, c in counts.items()]), "quality-rules")
    cutoffs = choose_cutoffs(measured, labels).groupBy("stratum").agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoff"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rejected = F.lit(False)
    for name, measure in RULES.items():
        rejected = rejected | F.coalesce(F.expr(measure) > F.col("cutoff")[name], F.lit(False))
    return measured.join(cutoffs, "stratum", "left").select(
        "doc_id", *counts, failed.alias("base_failed"), (~failed & ~rejected).alias("kept"))


def quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule counts and verdict of every document, with cutoffs certified per language."""
    return judge(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))
