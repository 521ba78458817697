"""Versioned records: latest version per key and status runs.

Syncs deliver every record many times: re-deliveries of the same envelope,
and new versions of the same object as it changes. These operators pick the
current version and compress version histories into validity ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str],
              values: Sequence[str]) -> DataFrame:
    """For each key, the ``values`` of the row with the greatest ``order`` tuple.

    ``max_by`` over a struct is a declarative aggregate, so it is computed
    partially on each map task; a key holding a third of all rows is reduced
    to one candidate per task before the shuffle.
    """
    picked = F.max_by(F.struct(*[F.col(v) for v in values]),
                      F.struct(*[F.col(o) for o in order])).alias("_latest")
    return df.groupBy(*keys).agg(picked).select(*keys, *[f"_latest.{v}" for v in values])


def status_runs(df: DataFrame, keys: Sequence[str], order: Sequence[str], status: str,
                start: str, bucket: Column | None = None) -> DataFrame:
    """Compress an ordered version history into runs of equal ``status``.

    Each maximal run of consecutive versions with the same status becomes one
    row ``(keys, status, valid_from, valid_to)``: ``valid_from`` is ``start`` of
    the run's first version and ``valid_to`` the next run's ``valid_from``
    (NULL for the current run).

    ``bucket`` (a column that never decreases along ``order``, such as the
    month of the first ordering column) splits a long history: runs are found
    within each (key, bucket) in parallel, and the per-bucket pieces, far fewer
    rows, are stitched per key. A key with a huge history then never lands in
    one task as raw rows.
    """
    by_order = [F.col(o) for o in order]
    running = (Window.unboundedPreceding, Window.currentRow)
    if bucket is None:
        framed = df.withColumn("_bucket", F.lit(0))
    else:
        framed = df.withColumn("_bucket", bucket)
    w1 = Window.partitionBy(*keys, "_bucket").orderBy(*by_order)
    prev = F.lag(F.col(status)).over(w1)
    first_row = F.row_number().over(w1) == 1
    changed = F.when(first_row | ~prev.eqNullSafe(F.col(status)), F.lit(1)).otherwise(F.lit(0))
    local = framed.withColumn("_new", changed) \
        .withColumn("_local", F.sum("_new").over(w1.rowsBetween(*running)))
    pieces = local.groupBy(*keys, "_bucket", "_local").agg(
        F.min_by(F.col(status), F.struct(*by_order)).alias(status),
        F.min_by(F.col(start), F.struct(*by_order)).alias("_from"),
        F.min(F.struct(*by_order)).alias("_first"),
    )
    w2 = Window.partitionBy(*keys).orderBy("_first")
    prev_status = F.lag(F.col(status)).over(w2)
    starts = F.when(F.row_number().over(w2) == 1, F.lit(1)) \
        .when(prev_status.eqNullSafe(F.col(status)), F.lit(0)).otherwise(F.lit(1))
    runs = pieces.withColumn("_starts", starts).where(F.col("_starts") == 1) \
        .select(*keys, status, F.col("_from").alias("valid_from"), "_first")
    return runs.withColumn("valid_to", F.lead("valid_from").over(w2)).drop("_first")


def null_if_empty(col: Column) -> Column:
    return F.when(col == F.lit(""), F.lit(None)).otherwise(col)
