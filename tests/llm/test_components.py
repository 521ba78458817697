"""Connected components on chains, stars and cycles."""

from __future__ import annotations

from inboxlake.llm.components import connected_components


def test_components_of_long_chains_and_loops(spark):
    chain = [(i, i + 1) for i in range(40)]
    links = [*chain, (100, 101), (101, 102), (102, 100), (200, 200), (None, 3), (300, 299), (300, 299)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {101: 100, 102: 100, 300: 299}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
