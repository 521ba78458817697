"""The prefix tree of conversations: which openings they share, and what sharing them saves.

Conversations are sorted by the digests of their turns, so those with a common opening
lie next to each other. Within a range of that order, neighbours are linked by the
number of turns that they have in common. Links are followed from the deepest to the
shallowest, and each joins two components under the node where they branch.

Ranges are built apart. A node can only lie in several ranges if it is on the path to
their first or last conversation, so only those few are added up over all ranges. All
figures of a node are sums over its conversations, so that loses nothing. Ranges are
cut between any two conversations, also between equal ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inboxlake.llm.tables import stored
from inboxlake.runtime import ship_package

#: Turns that one task sorts and links; each needs about 500 bytes of its memory.
TURNS_PER_TASK = 200_000
#: Up to so many nodes shared by several ranges are sent to all tasks.
BROADCAST_NODES = 100_000
#: Ids that one row of text holds when the digest of a node shared by several ranges is made.
IDS_PER_ROW = 1_000
#: Bytes of a turn's digest.
DIGEST = 16
#: Characters between the words of a text.
WORD = r"[^\x20\x09-\x0D]+"

NODE_SCHEMA = ("depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
               "saved_tokens long, ends_sha256 string, prefix binary, parent_prefix binary, ids array<string>, part int")
FIGURES = ("n_convs", "n_children", "n_leaves", "saved_tokens")


def turn_marks(conversations: DataFrame) -> DataFrame:
    """``(conv_id, path, words)``: the digests of a conversation's turns in a row, and their numbers of words."""
    turns = F.coalesce(conversations["turns"], F.array().cast(conversations.schema["turns"].dataType))

    def digest(turn):
        role, text = (F.coalesce(turn[c], F.lit("")) for c in ("role", "text"))
        return F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))

    words = F.transform(turns, lambda t: F.coalesce(F.regexp_count(t["text"], F.lit(WORD)), F.lit(0)))
    return conversations.where(conversations["conv_id"].isNotNull()).select(
        conversations["conv_id"].cast("long").alias("conv_id"),
        F.unhex(F.array_join(F.transform(turns, digest), "")).alias("path"), words.alias("words"))


def turns_in_common(a: bytes | None, b: bytes | None) -> int:
    """Number of leading turns that two paths share; -1 if either is missing."""
    if a is None or b is None:
        return -1
    most = min(len(a), len(b)) // DIGEST
    return next((i for i in range(most) if a[i * DIGEST:(i + 1) * DIGEST] != b[i * DIGEST:(i + 1) * DIGEST]), most)


class Forest:
    """The nodes above a sorted range of distinct paths, joined from the deepest link on.

    ``links[i]`` is what path ``i`` has in common with the one before it; the first and the
    last link lead out of the range. A range counts what only its own paths add: a node
    that the range before already has is not a new child, and its words are not new.
    """

    def __init__(self, words: list[list[int]], least: list[int], members: list[int], links: list[int]):
        self.words, self.links = words, links
        self.depth, self.least, self.members, self.children = [], [], [], []
        self.leaves, self.saved, self.first, self.last, self.parent = [], [], [], [], []
        self.joined: list[int] = []  # the node that took this one in, or itself
        self.leader = list(range(len(words)))
        for i, own in enumerate(words):
            self._add(len(own), least[i], members[i], 0, int(links[i + 1] < len(own)), 0, i, i)
        self.top = list(range(len(words)))
        for i in sorted(range(1, len(words)), key=lambda i: -links[i]):
            self._join(self._find(self.leader, i - 1), self._find(self.leader, i), links[i])
        self._raise(self._find(self.leader, 0), 0)

    def _add(self, depth, least, members, children, leaves, saved, first, last) -> int:
        own = self.words[first][depth - 1] if depth else 0
        saved += own * (members - (self.links[first] < depth))
        for column, value in zip((self.depth, self.least, self.members, self.children, self.leaves, self.saved,
                                  self.first, self.last, self.parent, self.joined),
                                 (depth, least, members, children, leaves, saved, first, last, None, len(self.joined))):
            column.append(value)
        return len(self.joined) - 1

    @staticmethod
    def _find(leaders: list[int], i: int) -> int:
        while leaders[i] != i:
            leaders[i] = leaders[leaders[i]]
            i = leaders[i]
        return i

    def _raise(self, component: int, depth: int) -> int:
        """Add the nodes between a component's top and ``depth``, where it branches next."""
        node = self.top[component]
        while self.depth[node] > depth:
            new = self.links[self.first[node]] < self.depth[node]
            above = self._add(self.depth[node] - 1, self.least[node], self.members[node], int(new),
                              self.leaves[node], self.saved[node], self.first[node], self.last[node])
            self.parent[node] = above
            node = above
        self.top[component] = node
        return node

    def _join(self, left: int, right: int, depth: int) -> None:
        a, b = self._raise(left, depth), self._raise(right, depth)
        self.least[a] = min(self.least[a], self.least[b])
        self.last[a] = self.last[b]
        for column in (self.members, self.children, self.leaves, self.saved):
            column[a] += column[b]
        self.joined[b] = a
        self.leader[right] = left

    def nodes(self) -> Iterator[tuple[int, int | None]]:
        """Every node with its parent."""
        for node, into in enumerate(self.joined):
            if into == node:
                above = self.parent[node]
                yield node, None if above is None else self._find(self.joined, above)


def _range_nodes(rows: pa.Table, edges: pa.Table) -> pa.Table:
    """The nodes of one range; those that other ranges may share carry a digest of their turns."""
    part, before, after = (edges[c][0].as_py() for c in ("part", "before", "after"))
    ordered = sorted(zip(*(rows[c].to_pylist() for c in ("path", "conv_id", "words"))), key=lambda r: r[:2])
    runs = [(path, [r[1] for r in same], same[0][2]) for path, group in groupby(ordered, key=lambda r: r[0])
            for same in [list(group)]]
    paths = [before, *(r[0] for r in runs), after]
    links = [turns_in_common(a, b) for a, b in zip(paths, paths[1:])]
    made = Forest([r[2] for r in runs], [r[1][0] for r in runs], [len(r[1]) for r in runs], links)

    def prefix(node: int | None) -> bytes | None:
        if node is None:
            return None
        depth, first, last = made.depth[node], made.first[node], made.last[node]
        shared = first == 0 and depth <= links[0] or last == len(runs) - 1 and depth <= links[-1]
        return hashlib.md5(runs[first][0][:depth * DIGEST]).digest() if shared else None

    out = []
    for node, above in made.nodes():
        own, over = prefix(node), prefix(above)
        ids = runs[node][1] if node < len(runs) else []
        texts = [",".join(map(str, ids[i:i + IDS_PER_ROW])) for i in range(0, len(ids), IDS_PER_ROW)]
        out.append((made.depth[node], made.least[node], None if above is None or over else made.least[above],
                    made.members[node], made.children[node], made.leaves[node], made.saved[node],
                    None if own else hashlib.sha256(",".join(texts).encode()).hexdigest(), own, over,
                    texts if own else None, part))
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "int": pa.int32(),
             "array<string>": pa.list_(pa.string())}
    fields = [f.split() for f in NODE_SCHEMA.split(", ")]
    return pa.table({name: pa.array(column, kinds[kind]) for (name, kind), column in zip(fields, zip(*out))})


def _hash_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the ids of each node, which arrive in order; they are not held."""
    prefix, state = None, None

    def result() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([prefix], pa.binary()), pa.array([state.hexdigest()])],
                                          ["prefix", "ends_sha256"])

    for batch in batches:
        for own, ids in zip(batch["prefix"], batch["ids"]):
            if own.as_py() != prefix:
                if state:
                    yield result()
                prefix, state = own.as_py(), hashlib.sha256()
            else:
                state.update(b",")
            state.update(ids.as_buffer())
    if state:
        yield result()


def _shared_nodes(rows: DataFrame) -> DataFrame:
    """The nodes that several ranges hold, each added up to one row."""
    parts = rows.where(F.col("prefix").isNotNull())
    ends = parts.select("prefix", "part", F.posexplode("ids").alias("place", "ids")).repartition("prefix") \
        .sortWithinPartitions("prefix", "part", "place") \
        .mapInArrow(_hash_in_order, "prefix binary, ends_sha256 string")
    return parts.groupBy("prefix").agg(
        F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.max("parent_prefix").alias("parent_prefix"),
        *[F.sum(c).alias(c) for c in FIGURES]).join(ends, "prefix", "left") \
        .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))


def conversation_trie(conversations: DataFrame, turns_per_task: int = TURNS_PER_TASK) -> DataFrame:
    """One row per distinct opening of the conversations, from the empty one on.

    ``conversations`` has ``conv_id`` and ``turns``, an array of ``(role, text)``. A node
    stands for an opening of ``depth`` turns; its members are the conversations that begin
    with it. Returns ``conv_id`` (smallest member), ``depth``, ``parent_conv_id`` (smallest
    member of the opening one turn shorter), ``n_convs``, ``n_children``, ``n_leaves``
    (openings in its subtree that nothing continues), ``saved_tokens`` (words that need not
    be stored again when every opening in the subtree is kept once) and ``ends_sha256``, a
    digest of the ids of the conversations that end there, in order.

    Null roles and texts are empty, a null array has no turns, and rows without an id are
    left out. Rows with equal ids count one by one. A single conversation must fit into a
    task's memory, as 20 bytes for each turn.
    """
    spark = conversations.sparkSession
    ship_package(spark)
    marks = stored(turn_marks(conversations), "turn-marks")
    turns = marks.agg(F.sum(F.size("words") + 1)).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, -(-turns // turns_per_task))
    # The parts are stored, so that they stay the same when a task is repeated.
    parts = stored(marks.repartitionByRange(tasks, "path", "conv_id").withColumn("part", F.spark_partition_id()),
                   "turn-order")
    # One row per part.
    order = Window.orderBy("part")
    edges = parts.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last")).select(
        "part", F.lag("last").over(order).alias("before"), F.lead("first").over(order).alias("after"))
    rows = stored(parts.groupBy("part").cogroup(edges.groupBy("part")).applyInArrow(_range_nodes, NODE_SCHEMA), "nodes")

    columns = ["depth", "conv_id", *FIGURES, "ends_sha256"]
    shared = stored(_shared_nodes(rows), "shared-nodes")
    above = shared.select(F.col("prefix").alias("parent_prefix"), F.col("conv_id").alias("parent_conv_id"))
    if shared.count() <= BROADCAST_NODES:
        above = F.broadcast(above)
    whole = rows.where(F.col("prefix").isNull())
    below = whole.where(F.col("parent_prefix").isNotNull()).select(*columns, "parent_prefix") \
        .unionByName(shared.where(F.col("parent_prefix").isNotNull()).select(*columns, "parent_prefix"))
    top = shared.where(F.col("parent_prefix").isNull()).withColumn("parent_conv_id", F.lit(None).cast("long"))
    found = whole.where(F.col("parent_prefix").isNull()).select(*columns, "parent_conv_id") \
        .unionByName(top.select(*columns, "parent_conv_id")) \
        .unionByName(below.join(above, "parent_prefix").select(*columns, "parent_conv_id"))
    return found.select("conv_id", "depth", "parent_conv_id", *FIGURES, "ends_sha256")
