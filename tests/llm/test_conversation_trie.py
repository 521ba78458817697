"""The prefix tree against one built by plain counting of every opening."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from inboxlake.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turns array<struct<role string, text string>>, part int, path string"


def brute_force(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns, *_ in conversations:
        path = tuple((role or "", text or "") for role, text in turns or [])
        ends[path].append(conv)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    out = []

    def visit(path):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        leaves, saved = int(not children[path]), (len(members[path]) - 1) * words
        for child in children[path]:
            below = visit(child)
            leaves, saved = leaves + below[0], saved + below[1]
        ids = ",".join(map(str, sorted(ends[path])))
        out.append((min(members[path]), len(path), min(members[path[:-1]]) if path else None, len(members[path]),
                    len(children[path]), leaves, saved, hashlib.sha256(ids.encode()).hexdigest()))
        return leaves, saved

    if members:
        visit(())
    return sorted(out, key=repr)


def made_up(seed: int, n: int):
    """Invented chats with few distinct turns, so that many share an opening; a third are equal."""
    rng = random.Random(seed)
    said = [("user", "hello there"), ("assistant", "one two\tthree"), ("user", None), (None, "é è ê"), ("a", "b"),
            ("ab", "")]
    hot = [rng.choice(said) for _ in range(4)]
    rows = [(i, hot if i % 3 == 0 else [rng.choice(said) for _ in range(rng.randrange(6))], 0, None) for i in range(n)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("seed,per_task", [(1, 10 ** 6), (2, 60), (3, 20)])
def test_equals_brute_force(spark, seed, per_task):
    rows = made_up(seed, 300) + [(1000, None, 0, None), (1001, [], 0, None)]
    got = conversation_trie(spark.createDataFrame(rows, SCHEMA), turns_per_task=per_task).collect()
    assert sorted(map(tuple, got), key=repr) == brute_force(rows)


def test_all_equal_one_long_and_none(spark):
    equal = [(i, [("user", "same words")] * 3, 0, None) for i in range(200)]
    long = [(5, [("user", f"turn {i}") for i in range(3000)], 0, None)]
    for rows in (equal, long, [(7, None, 0, None)], []):
        got = conversation_trie(spark.createDataFrame(rows, SCHEMA), turns_per_task=50).collect()
        if rows is long:
            assert len(got) == 3001 and {r.n_leaves for r in got} == {1}
        else:
            assert sorted(map(tuple, got), key=repr) == brute_force(rows)


def test_rows_without_an_id_are_left_out(spark):
    rows = [(None, [("user", "x")], 0, None), (1, [("user", "y")], 0, None), (1, [("user", "y")], 0, None)]
    got = conversation_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=repr) == brute_force(rows[1:])
