"""Language of texts by the rank order of their most frequent n-grams.

A language's profile lists the most frequent runs of one to three characters in its
texts, most frequent first; the space around a word counts as a character. A text's own
profile is made in the same way. Its distance to a language is the sum, over the text's
n-grams, of how many places each is out of place in the language's profile, and the
nearest language is the answer.

Profiles are learnt from n-grams that tasks count and Spark adds up, so a language that
holds most texts costs no single task more than others.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inboxlake.llm.tables import read_table
from inboxlake.runtime import ship_package

#: N-grams of a profile.
PROFILE_SIZE = 300
#: Answer for texts without a letter.
UNKNOWN = "und"
#: Characters that are counted at once; each needs about 100 bytes.
CHARS_AT_ONCE = 1_000_000
#: Documents with one in so many hashes are held out of learning.
FOLDS = 5

#: An n-gram is a number: 21 bits for each of three characters, zero where there is none.
_BITS = 21


@cache
def _letters() -> np.ndarray:
    """Whether each Unicode character is a letter."""
    return np.array([chr(c).isalpha() for c in range(sys.maxunicode + 1)])


def gram_text(gram: int) -> str:
    """The characters of an n-gram."""
    return "".join(chr(c) for n in (2, 1, 0) if (c := gram >> n * _BITS & (1 << _BITS) - 1))


def count_grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a text in alphabetical order, and how often each occurs.

    Everything but letters separates words. The space beside a word belongs to its n-grams.
    """
    chars = np.frombuffer(f" {text.lower()}  ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    letter = _letters()[chars]
    chars[~letter] = ord(" ")
    found = []
    for start in range(0, len(chars) - 2, CHARS_AT_ONCE):
        end = min(start + CHARS_AT_ONCE, len(chars) - 2)
        (a, b, c), (x, y) = ([v[start + i:end + i] for i in range(n)] for v, n in ((chars, 3), (letter, 2)))
        one, two = a << 2 * _BITS, b << _BITS
        found.append(np.unique(np.concatenate([one[x], (one | two)[x | y], (one | two | c)[y]]), return_counts=True))
    if len(found) == 1:
        return found[0]
    grams, place = np.unique(np.concatenate([f[0] for f in found]), return_inverse=True)
    return grams, np.bincount(place, np.concatenate([f[1] for f in found])).astype(np.int64)


def text_profile(text: str | None) -> np.ndarray:
    """The most frequent n-grams of a text; of equally frequent ones the first in the alphabet leads."""
    grams, counts = count_grams(text or "")
    return grams[np.argsort(-counts, kind="stable")[:PROFILE_SIZE]]


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(lang, gram, n)`` of the texts of one task, counted over many texts at once."""
    held: dict[str, list[str]] = {}
    size: dict[str, int] = {}

    def counted(lang: str) -> pa.RecordBatch:
        grams, counts = count_grams(" ".join(held.pop(lang)))
        size.pop(lang)
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams),
                                           pa.array(counts)], ["lang", "gram", "n"])

    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            held.setdefault(lang, []).append(text)
            size[lang] = size.get(lang, 0) + len(text)
            if size[lang] > CHARS_AT_ONCE:
                yield counted(lang)
    for lang in list(held):
        yield counted(lang)


def language_profiles(docs: DataFrame) -> DataFrame:
    """``(lang, rank, gram)``: the profile of every language that ``docs`` has texts of.

    Rows without a language or a text teach nothing. Of equally frequent n-grams the
    first in alphabetical order leads. :func:`gram_text` gives an n-gram's characters.
    """
    ship_package(docs.sparkSession)
    known = docs.select(docs["lang"].cast("string").alias("lang"), docs["text"].cast("string").alias("text")).dropna()
    grams = known.mapInArrow(_count_by_language, "lang string, gram long, n long") \
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    return grams.withColumn("rank", rank).where(F.col("rank") <= PROFILE_SIZE).select("lang", "rank", "gram")


class Profiles:
    """The profiles of all languages, as a table of ranks by n-gram and language."""

    def __init__(self, rows: list[tuple[str, int, int]]):
        self.languages = sorted({r[0] for r in rows})
        self.grams = np.unique(np.array([r[2] for r in rows], np.int64))
        self.ranks = np.zeros((len(self.languages), len(self.grams)), np.int64)
        for lang, rank, gram in rows:
            self.ranks[self.languages.index(lang), np.searchsorted(self.grams, gram)] = rank

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The language whose profile is least out of place, and how near it is (1: same order)."""
        own = text_profile(text)
        if not len(own) or not self.languages:
            return UNKNOWN, 0.0
        place = np.searchsorted(self.grams, own).clip(max=len(self.grams) - 1)
        ranks = np.where(self.grams[place] == own, self.ranks[:, place], 0)
        away = np.where(ranks > 0, np.abs(ranks - np.arange(1, len(own) + 1)), PROFILE_SIZE).sum(1)
        best = int(away.argmin())
        return self.languages[best], 1 - float(away[best]) / (PROFILE_SIZE * len(own))


def identify(docs: DataFrame, profiles: DataFrame) -> DataFrame:
    """``(doc_id, lang_pred, score)`` of every document.

    Texts that are null or have no letter are ``und`` with score 0, as is every text if no
    language was learnt. Of equally near languages the first in alphabetical order is
    taken. Rows with a null or repeated ``doc_id`` are judged like all others.
    """
    ship_package(docs.sparkSession)
    known = Profiles([tuple(r) for r in profiles.select("lang", "rank", "gram").collect()])  # a few hundred rows each

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [known.nearest(text) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text")) \
        .mapInArrow(judge, "doc_id long, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document takes no part in learning; a null id does not."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == 0, F.lit(True))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learnt from four fifths of them."""
    docs = read_table(spark, source_dir, "documents")
    found = identify(docs, language_profiles(docs.where(~held_out(docs["doc_id"]))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
