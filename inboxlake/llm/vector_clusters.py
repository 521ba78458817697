"""Clustering of embedding vectors around centroids, exact in whole numbers.

Components become whole numbers first, so that distances, sums and ties are exact and
the result does not depend on the order of rows. A vector is not compared with all
centroids in every round: it keeps its distances to the nearest and to the second
nearest centroid, with the round they were measured in. All earlier centroids are
kept too, so the distances can be loosened by how far each centroid has moved in total
since that round. That is never more than the sum of its moves. Only vectors whose
loosened distances overlap are compared with every centroid again.

Each task sums up the vectors of each cluster, so a cluster that holds a third of all
vectors costs no more than others, and only those sums reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlake.llm.tables import read_table, stored
from inboxlake.runtime import ship_package

DIMENSIONS = 64
SCALE = 64
CLUSTERS = 16
ROUNDS = 3
SEED = 1
#: Larger components count as this, so that every distance fits a long.
LARGEST = 2 ** 27
#: Allowance for rounding when loosened distances are compared.
ROUNDING = 1e-9

STATE_SCHEMA = ("vec_id long, x array<int>, cluster int, near long, other long, seen int, "
                "members long, sums array<long>")


def whole_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """``(vec_id, x)``: every usable vector with each component as ``floor(scale * component)``.

    Vectors of another length, and those with a null, infinite or undefined component, are left out.
    """
    x = vectors["embedding"].cast("array<double>")
    usable = (F.size(x) == dimensions) & F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    whole = F.transform(x, lambda v: F.floor(
        F.greatest(F.least(v * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int"))
    return vectors.where(usable).select(vectors["vec_id"].cast("long").alias("vec_id"), whole.alias("x"))


def squared_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances, one row per vector and one column per centroid."""
    largest = max(np.abs(x).max(initial=0), np.abs(centroids).max(initial=0))
    # Below 2**53 floating-point products and sums of whole numbers are exact.
    kind = np.float64 if x.shape[1] * 4 * float(largest) ** 2 < 2 ** 53 else np.int64
    a, b = x.astype(kind), centroids.astype(kind)
    return ((a * a).sum(1)[:, None] + (b * b).sum(1)[None] - 2 * (a @ b.T)).astype(np.int64)


def moves(history: list[np.ndarray]) -> np.ndarray:
    """How far each centroid lies from where it was in every earlier round."""
    now = history[-1].astype(float)
    return np.array([np.sqrt(((now - then) ** 2).sum(1)) for then in history])


def certain(cluster: np.ndarray, near: np.ndarray, other: np.ndarray, seen: np.ndarray,
            moved: np.ndarray) -> np.ndarray:
    """Which vectors cannot have changed their nearest centroid, judged by their old distances."""
    k = moved.shape[1]
    rest = np.array([[np.delete(row, j).max(initial=0) for j in range(k)] for row in moved])
    farthest = np.sqrt(near) + moved[seen, cluster]
    nearest_other = np.sqrt(other) - rest[seen, cluster]
    return farthest * (1 + ROUNDING) + ROUNDING < nearest_other * (1 - ROUNDING)


def _measured(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest centroid of each vector (the first of equals), and its distance and the next one's."""
    d = squared_distances(x, centroids)
    cluster = d.argmin(1)
    near = d[np.arange(len(d)), cluster]
    if d.shape[1] == 1:
        return cluster, near, np.full(len(d), np.iinfo(np.int64).max)
    return cluster, near, np.partition(d, 1, axis=1)[:, 1]


def _round(history: list[np.ndarray], last: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that assigns vectors to the newest centroids and sums them up by cluster.

    In the ``last`` round ``near`` is measured for every vector, and ``sums`` holds its total.
    """
    centroids, now, moved = history[-1], len(history) - 1, moves(history)
    k, dims = centroids.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, sums = np.zeros(k, np.int64), np.zeros((k, 1 if last else dims), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            x = batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(-1, dims).astype(np.int64)
            cluster, near, other, seen = (batch[c].to_numpy(zero_copy_only=False).astype(np.int64)
                                          for c in ("cluster", "near", "other", "seen"))
            again = seen < 0
            again[~again] = ~certain(cluster[~again], near[~again], other[~again], seen[~again], moved)
            cluster[again], near[again], other[again] = _measured(x[again], centroids)
            seen[again] = now
            if last:
                away = x - centroids[cluster]
                near = (away * away).sum(1)
            members += np.bincount(cluster, minlength=k)
            np.add.at(sums, cluster, near[:, None] if last else x)
            yield _state(batch["vec_id"], batch["x"], cluster, near, other, seen)
        held = np.flatnonzero(members)
        yield _state(None, None, held, None, None, None, members[held], list(sums[held]))

    return assign


def _state(*columns) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.list_(pa.int32()), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int64(),
             pa.list_(pa.int64()))
    names = [c.split()[0] for c in STATE_SCHEMA.split(", ")]
    columns = [*columns, *[None] * (len(names) - len(columns))]
    rows = len(columns[2])
    made = [pa.nulls(rows, kind) if c is None else c if isinstance(c, pa.Array) else pa.array(c, kind)
            for c, kind in zip(columns, kinds)]
    return pa.RecordBatch.from_arrays([m.cast(kind) for m, kind in zip(made, kinds)], names=names)


def _totals(state: DataFrame) -> tuple[dict[int, int], dict[int, dict[int, int]]]:
    """Members and summed components of each cluster: as many numbers as the centroids have."""
    parts = state.where(F.col("members").isNotNull())
    members = {r[0]: r[1] for r in parts.groupBy("cluster").agg(F.sum("members")).collect()}
    sums: dict[int, dict[int, int]] = {j: {} for j in members}
    each = parts.select("cluster", F.posexplode("sums")).groupBy("cluster", "pos")
    for cluster, place, total in each.agg(F.sum(F.col("col").cast("decimal(38,0)"))).collect():
        sums[cluster][place] = int(total)
    return members, sums


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED,
                    dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """``(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256)`` of every usable vector.

    The first centroids are the vectors whose id hashes lowest together with ``seed``;
    with fewer vectors than ``clusters`` there are fewer centroids, and none without
    vectors. A centroid without vectors stays where it is. Rows with a null or repeated
    ``vec_id`` are clustered like all others. Sums of distances beyond a long are null.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = stored(whole_vectors(vectors, dimensions, scale), "whole-vectors")
    first = rows.orderBy(F.sha2(F.concat_ws(":", F.lit(seed), "vec_id"), 256), "x").limit(clusters)
    history = [np.array([r.x for r in first.collect()], np.int64).reshape(-1, dimensions)]
    unseen = [F.lit(0).alias("cluster"), F.lit(0).alias("near"), F.lit(0).alias("other"), F.lit(-1).alias("seen")]
    state = rows.select("vec_id", "x", *unseen)
    if not len(history[0]):
        return state.select("vec_id", "cluster", F.lit(0).cast("long").alias("distance"),
                            F.lit(0).cast("long").alias("cluster_inertia"), F.lit(0).cast("long").alias("inertia"),
                            F.lit("").alias("centroid_sha256"))
    inputs = ["vec_id", "x", "cluster", "near", "other", "seen"]
    for _ in range(rounds):
        done = stored(state.mapInArrow(_round(history, last=False), STATE_SCHEMA), "clusters")
        members, sums = _totals(done)
        moved = history[-1].copy()
        for j, count in members.items():
            moved[j] = [sums[j][place] // count for place in range(dimensions)]
        history.append(moved)
        state = done.where(F.col("members").isNull()).select(*inputs)
    done = stored(state.mapInArrow(_round(history, last=True), STATE_SCHEMA), "clusters")
    _, sums = _totals(done)
    inertia = sum(s[0] for s in sums.values())
    about = [(j, _as_long(sums[j][0]), _as_long(inertia), _digest(history[-1][j])) for j in sorted(sums)]
    found = spark.createDataFrame(
        about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row per centroid: a number that the caller sets.
    return done.where(F.col("members").isNull()).select("vec_id", "cluster", F.col("near").alias("distance")) \
        .join(F.broadcast(found), "cluster") \
        .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def _as_long(n: int) -> int | None:
    return n if n < 2 ** 63 else None


def _digest(centroid: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()


def embedding_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cluster of every embedding."""
    return cluster_vectors(read_table(spark, source_dir, "embeddings"))
