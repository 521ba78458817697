"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inboxlake.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node.

    ``links`` has two long columns; direction, repeats and self-links do not
    matter, and links with a null end are ignored. Returns ``(node, root)`` for
    every node with a link to another one. Nodes without such links are absent.

    Alternates two local rewirings until nothing changes: each node hands its
    larger neighbours to its smallest one, then gathers its smaller neighbours
    under the smallest. A star around each root remains after a number of steps
    that grows with the logarithm of the node count. Only two sums per step reach
    the driver.
    """
    a, b = links.columns
    edges = stored(
        links.filter(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
        .distinct(), "links")
    state = _checksum(edges)
    while state[0]:
        edges = stored(_gather_smaller(_hand_over_larger(edges)), "links")
        before, state = state, _checksum(edges)
        if before == state:
            break
    return edges


def _checksum(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
    return tuple(row)


def _hand_over_larger(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("node").alias("at"), F.col("root").alias("near")).unionAll(
        edges.select(F.col("root").alias("at"), F.col("node").alias("near")))
    least = both.groupBy("at").agg(F.min("near").alias("m")).select(
        "at", F.least("at", "m").alias("m"))
    return (both.filter("near > at").join(least, "at")
            .select(F.col("near").alias("node"), F.col("m").alias("root")).distinct())


def _gather_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("node").agg(F.min("root").alias("m"))
    moved = (edges.join(least, "node").filter("root != m")
             .select(F.col("root").alias("node"), F.col("m").alias("root")))
    return moved.unionAll(least.select("node", F.col("m").alias("root"))).distinct()
