"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, fp long, n double"
_WORDS = "river stone cloud amber quiet harbour lantern meadow copper violet window winter paper garden".split()


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    out = [rng.choice(_WORDS) + rng.choice(["", "s", "ed", "ly"]) for _ in range(words)]
    return " ".join(w if i % 9 else f"{w}.\n{w.title()}" for i, w in enumerate(out))


def odd_texts() -> list[str | None]:
    """Null, empty, blank, very long, non-ASCII, repeated and periodic texts."""
    base = prose(1, 120)
    return [None, "", " \n\t\n", base, base, base.replace("river", "canal", 1), "x", "ab " * 700, "É" * 450,
            prose(2, 9000), prose(3, 60) + base + prose(4, 30), base[:230] + "\x00  end", "word"]


def documents(spark, texts=None):
    """The texts as documents, with extra columns whose names the operators use themselves."""
    texts = odd_texts() if texts is None else texts
    rows = [(i, t, ["en", None][i % 2], ["a", "b", None][i % 3], i, float(i)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)
