"""The tree of openings against one built from all prefixes in memory. All turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from filingstat.llm.prefix_tree import median_order, prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth string, key string"


def _brute(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for conv_id in sorted(conversations):
        for depth in range(len(conversations[conv_id]) + 1):
            members[tuple(conversations[conv_id][:depth])].append(conv_id)
    nodes = []
    for prefix, ids in members.items():
        below = [other for other in members if other[:len(prefix)] == prefix]
        inner = {other[:-1] for other in below if other}
        ends = [c for c in ids if len(conversations[c]) == len(prefix)]
        nodes.append((ids[0], len(prefix), members[prefix[:-1]][0] if prefix else None, len(ids),
                      sum(len(other) == len(prefix) + 1 for other in below), sum(other not in inner for other in below),
                      sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other),
                      hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(nodes, key=lambda node: node[:2])


def _rows(conversations):
    return [(c, i, *turn, "x", "y") for c, turns in conversations.items() for i, turn in enumerate(turns)]


def _tree(spark, conversations, **options):
    turns = spark.createDataFrame(_rows(conversations), SCHEMA).repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return sorted((tuple(row) for row in prefix_tree(turns, ids, **options).collect()), key=lambda node: node[:2])


@pytest.mark.parametrize("seed", range(3))
def test_equal_to_all_prefixes(spark, seed):
    rng = random.Random(seed)
    conversations = {c: [(rng.choice("ua"), rng.choice(["", "a", "bb", "é😀"])) for _ in range(rng.randrange(6))]
                     for c in rng.sample(range(-50, 2000), 300)}
    for c in rng.sample(sorted(conversations), 100):
        conversations[c] = [("u", "hello"), ("a", "hi")]
    # 20 turns a shard: copies and openings reach over many shards.
    assert _tree(spark, conversations, turns_per_shard=20) == _brute(conversations)


def test_one_conversation_without_turns(spark):
    assert _tree(spark, {5: []}) == _brute({5: []})


def test_long_conversation(spark):
    conversations = {1: [("u", str(i % 7)) for i in range(3000)], 2: [("u", "0"), ("u", "1")]}
    nodes = _tree(spark, conversations)
    assert len(nodes) == 3001
    assert nodes[0][3:7] == (2, 1, 1, 2) and nodes[3000][:5] == (1, 3000, 1, 1, 0)


def test_no_rows(spark):
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).collect() == []


def test_nulls(spark):
    rows = [(1, None, None, "a", "", ""), (1, 0, "", "b", "", ""), (2, -5, "", "a", "", ""), (2, 9, None, "b", "", ""),
            (None, 1, "u", "x", "", ""), (3, 1, "u", None, "", "")]
    got = sorted(tuple(row) for row in prefix_tree(spark.createDataFrame(rows, SCHEMA)).select("conv_id", "depth", "n_convs").collect())
    assert got == [(1, 0, 3), (1, 1, 2), (1, 2, 2), (3, 1, 1)]


def test_median_order():
    assert list(median_order(7)) == [3, 1, 5, 0, 2, 4, 6] and sorted(median_order(100)) == list(range(100))
