"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its state depends on shape features of the line and its
two neighbours, and on the states beside it. Forward-backward marginals, weighted
by line length, give the document's score. Training sees document labels only:
every line of a training document carries its document's label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlake.llm.tables import id_and_text, own_columns, read_table
from inboxlake.runtime import ship_package

#: Most labelled documents the model is fitted on, drawn by a hash of their id.
MAX_TRAINING_DOCS = 4000
KEEP_FROM = 0.7
_SYMBOLS = "#*$%&<>{}[]\\^~="
_STEPS, _RATE, _DECAY = 300, 0.05, 1e-3


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features and weight (characters) of each line that has a word."""
    rows, weights = [], []
    for line in text.split("\n"):
        words = line.split()
        if not words:
            continue
        n, chars = len(words), len(line)
        rows.append((
            len(set(words)) / n,
            sum(map(eq, words, words[1:])) / n,
            sum(map(str.isupper, words)) / n,
            sum(map(str.isdigit, words)) / n,
            min(1.0, sum(map(line.count, _SYMBOLS)) / n),
            min(1.0, line.count("|") / n),
            min(1.0, (line.count("!") + line.count("?")) / n),
            min(1.0, (line.count(".") + line.count(",")) / n),
            min(3.0, chars / n / 10),
            min(3.0, np.log1p(n) / 3),
        ))
        weights.append(chars)
    return np.array(rows, np.float32).reshape(-1, FEATURES), np.array(weights, np.float64)


FEATURES = 10


def with_neighbours(x: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A constant, each line's features, and those of the lines before and after it."""
    first, last = np.zeros(len(x), bool), np.zeros(len(x), bool)
    first[starts[:-1]] = last[starts[1:] - 1] = True
    before, after = np.roll(x, 1, 0), np.roll(x, -1, 0)
    before[first], after[last] = x[first], x[last]
    return np.hstack([np.ones((len(x), 1)), x, before, after])


@dataclass(frozen=True)
class LineField:
    """Weights of state 'good', the log potentials between states, and the label share."""

    weights: np.ndarray
    steps: np.ndarray
    prior: float

    def marginals(self, x: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """P(state) of every line, and the summed P(state, next state) of each kind.

        ``starts`` bounds the documents' lines; every document has at least one.
        """
        local = np.stack([np.zeros(len(x)), np.clip(x @ self.weights, -40, 40)], 1)
        local = np.exp(local - local.max(1, keepdims=True))
        step = np.exp(self.steps)
        order = np.argsort(-np.diff(starts), kind="stable")
        begin, size = starts[:-1][order], np.diff(starts)[order]
        running = np.searchsorted(-size, -np.arange(1, size[0] + 1), "right") if len(size) else []
        ahead, behind = local.copy(), np.ones_like(local)
        for t, n in enumerate(running):
            at = begin[:n] + t
            if t:
                ahead[at] *= ahead[at - 1] @ step
            ahead[at] /= ahead[at].sum(1, keepdims=True)
        for t in range(len(running) - 1, 0, -1):
            at = begin[:running[t]] + t
            back = (local[at] * behind[at]) @ step.T
            behind[at - 1] = back / back.sum(1, keepdims=True)
        state = ahead * behind
        state /= state.sum(1, keepdims=True)
        follows = np.ones(len(x), bool)
        follows[starts[:-1]] = False
        at = np.flatnonzero(follows)
        pair = ahead[at - 1][:, :, None] * step * (local[at] * behind[at])[:, None, :]
        pair /= pair.sum((1, 2), keepdims=True)
        return state, pair.sum(0)

    def scores(self, texts: list[str]) -> np.ndarray:
        """Length-weighted share of good lines of each text; without words, the label share."""
        out = np.full(len(texts), self.prior)
        found = [(i, *line_features(t)) for i, t in enumerate(texts)]
        found = [f for f in found if len(f[1])]
        if found:
            at, x, w = zip(*found)
            starts = np.concatenate([[0], np.cumsum([len(f) for f in x])])
            good = self.marginals(with_neighbours(np.vstack(x), starts), starts)[0][:, 1]
            w = np.concatenate(w)
            out[list(at)] = np.add.reduceat(good * w, starts[:-1]) / np.add.reduceat(w, starts[:-1])
        return np.clip(out, 0.0, 1.0)


def fit_line_field(docs: list[tuple[np.ndarray, int]]) -> LineField:
    """Fit on (features of the lines, label) of documents, by full-batch Adam on the likelihood."""
    prior = float(np.mean([label for _, label in docs])) if docs else 0.5
    docs = [(x, label) for x, label in docs if len(x)]
    field = LineField(np.zeros(1 + 3 * FEATURES), np.zeros((2, 2)), prior)
    if len({label for _, label in docs}) < 2:
        field.weights[0] = np.log((prior + 0.01) / (1.01 - prior))
        return field
    starts = np.concatenate([[0], np.cumsum([len(x) for x, _ in docs])])
    x = with_neighbours(np.vstack([x for x, _ in docs]), starts)
    y = np.repeat([label for _, label in docs], np.diff(starts))
    seen = np.zeros((2, 2))
    for label in (0, 1):
        seen[label, label] = sum(len(x) - 1 for x, own in docs if own == label)
    params, first, second = np.zeros(x.shape[1] + 4), 0.0, 0.0
    for i in range(1, _STEPS + 1):
        field = LineField(params[:-4], params[-4:].reshape(2, 2), prior)
        state, pairs = field.marginals(x, starts)
        slope = np.concatenate([x.T @ (y - state[:, 1]), (seen - pairs).ravel()]) / len(x)
        slope -= _DECAY * params
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        params = params + _RATE * (first / (1 - 0.9**i)) / (np.sqrt(second / (1 - 0.999**i)) + 1e-8)
    return LineField(params[:-4], params[-4:].reshape(2, 2), prior)


def held_out(doc_id: str = "doc_id"):
    """True for the quarter of documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> LineField:
    """Fit on at most ``max_docs`` labelled documents outside the held-out quarter.

    Labels other than 0 and 1 are ignored. A document labelled twice counts as good
    if any label says so. Only line features of the drawn documents reach the driver.
    """
    ship_package(docs.sparkSession)
    drawn = (labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
             .groupBy(F.col("doc_id").cast("long").alias("label_id"))
             .agg(F.max("quality").cast("int").alias("quality"))
             .orderBy(F.xxhash64("label_id"), "label_id").limit(max_docs))
    text = id_and_text(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = [line_features(t.as_py())[0].tobytes() for t in b["text"]]
            yield pa.record_batch([b["doc_id"], b["quality"], pa.array(rows, pa.binary())],
                                  ["doc_id", "quality", "x"])

    rows = (text.join(F.broadcast(drawn), text["doc_id"] == drawn["label_id"])
            .select("doc_id", "quality", "text")
            .mapInArrow(run, "doc_id long, quality int, x binary").collect())
    rows.sort()
    return fit_line_field([(np.frombuffer(r.x, np.float32).reshape(-1, FEATURES), r.quality)
                           for r in rows])


def score(docs: DataFrame, field: LineField) -> DataFrame:
    """``(doc_id, score)`` of every row; null and blank texts get the share of good labels."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.record_batch([b["doc_id"], pa.array(field.scores(b["text"].to_pylist()))],
                                  ["doc_id", "score"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, score double")


def keep_good(docs: DataFrame, labels: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """The rows of ``docs`` that score at least ``keep_from``.

    Rows with a null ``doc_id`` stay. Rows that repeat a ``doc_id`` go together if any
    of them is rejected.
    """
    bad = score(docs, train(docs, labels)).filter(F.col("score") < keep_from).select(
        F.col("doc_id").alias("bad_id")).distinct()
    return docs.join(bad, docs["doc_id"] == bad["bad_id"], "left_anti").select(*own_columns(docs))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score and verdict of every document."""
    docs = read_table(spark, source_dir, "documents")
    field = train(docs, read_table(spark, source_dir, "labels"))
    return score(docs, field).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))
