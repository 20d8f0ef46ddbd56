"""The tree of shared conversation openings, and what storing each opening once saves."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingstat.llm.runs import arrow_schema, batches_of, join_small, rows_of
from filingstat.session import reliable_checkpoint

# About so many turns are held by one task.
TURNS_PER_SHARD = 250_000
# Ids of conversations that end at a node shared by several shards are sent on in texts of so many.
IDS_PER_TEXT = 10_000

NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string")
_SHARD_NODE = NODE + ", key binary, parent_key binary, shard int, place int, last_chars long, ends string"
_NO_IDS = hashlib.sha256(b"").hexdigest()


class SearchTree:
    """A ternary search tree over sequences of whole numbers; node 0 is the empty sequence.

    Siblings form a binary tree (``low``, ``high``) and ``same`` leads to the next position.
    A parent always has a smaller number than its children.
    """

    def __init__(self) -> None:
        self.code, self.low, self.same, self.high, self.parent = [-1], [0], [0], [0], [0]
        self.chars, self.members, self.least, self.ends = [0], [0], [None], [()]

    def _new(self, code: int, chars: int, parent: int) -> int:
        for column, value in ((self.code, code), (self.low, 0), (self.same, 0), (self.high, 0), (self.parent, parent),
                              (self.chars, chars), (self.members, 0), (self.least, None), (self.ends, ())):
            column.append(value)
        return len(self.code) - 1

    def insert(self, codes: list[int], chars: list[int], conv_ids: list[int]) -> list[int]:
        """Add the conversations ``conv_ids``, rising, which all are this sequence; returns its nodes."""
        node, path, least = 0, [0], conv_ids[0]
        for code, size in zip(codes, chars):
            links, at, next_node = self.same, node, self.same[node]
            while next_node and self.code[next_node] != code:
                links, at = (self.low if code < self.code[next_node] else self.high), next_node
                next_node = links[at]
            if not next_node:
                next_node = links[at] = self._new(code, size, node)
            node = next_node
            path.append(node)
        for node in path:
            self.members[node] += len(conv_ids)
            if self.least[node] is None or least < self.least[node]:
                self.least[node] = least
        self.ends[node] = conv_ids
        return path


def median_order(n: int) -> Iterator[int]:
    """0 to n - 1, the middle first, then the middles of both halves and so on."""
    parts = [(0, n)]
    for low, high in parts:
        if low < high:
            middle = (low + high) // 2
            yield middle
            parts += [(low, middle), (middle + 1, high)]


def _ids_hash(conv_ids: list[int]) -> str:
    return hashlib.sha256(",".join(map(str, conv_ids)).encode()).hexdigest()


def _shard_nodes(rows: list[tuple[int, list[bytes], list[int]]], shard: int) -> Iterator[tuple]:
    """All nodes of one shard's sorted conversations.

    Only nodes on the paths of its first and last sequence can go on in another shard. These
    have a key and count nothing that lies on the paths themselves; the others are complete.
    """
    codes = {turn: code for code, turn in enumerate(sorted({turn for row in rows for turn in row[1]}))}
    distinct = [(turns, chars[0][2], [row[0] for row in chars])
                for turns, chars in ((turns, list(same)) for turns, same in groupby(rows, key=lambda row: row[1]))]
    tree, edges = SearchTree(), {}
    for i in median_order(len(distinct)):
        turns, chars, conv_ids = distinct[i]
        path = tree.insert([codes[turn] for turn in turns], chars, conv_ids)
        if i in (0, len(distinct) - 1):
            edges[i] = path, turns
    keys: dict[int, bytes] = {}
    for _, (path, turns) in sorted(edges.items()):
        prefix = hashlib.sha256()
        for node, turn in zip(path, [b"", *turns]):
            prefix.update(turn)
            keys.setdefault(node, prefix.digest())
    size = len(tree.code)
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    for node in range(size - 1, 0, -1):
        if node not in keys:
            leaves[node] = leaves[node] or 1
            saved[node] += (tree.members[node] - 1) * tree.chars[node]
            parent = tree.parent[node]
            children[parent] += 1
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]
    depth = [0] * size
    for node in range(size):
        parent = tree.parent[node]
        depth[node] = depth[parent] + 1 if node else 0
        if node not in keys:
            yield (tree.least[node], depth[node], tree.least[parent], tree.members[node], children[node], leaves[node],
                   saved[node], _ids_hash(tree.ends[node]) if tree.ends[node] else _NO_IDS,
                   None, keys.get(parent), shard, None, None, None)
    for place, (node, key) in enumerate(keys.items()):
        yield (tree.least[node], depth[node], None, tree.members[node], children[node], leaves[node], saved[node], None,
               key, None, shard, place, tree.chars[node], None)
        for start in range(0, len(tree.ends[node]), IDS_PER_TEXT):
            text = ",".join(map(str, tree.ends[node][start:start + IDS_PER_TEXT]))
            yield (None,) * 8 + (key, None, shard, start // IDS_PER_TEXT, None, text)


def sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, turns, chars): each conversation's turns as 16-byte digests in order, with their lengths."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    digest = F.substring(F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)), 1, 16)
    rows = turns.select("conv_id", F.struct("turn", digest.alias("digest"), F.length(text).alias("chars")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    return (rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turn"))
            .select("conv_id", F.col("turn.digest").alias("turns"), F.col("turn.chars").alias("chars")))


def _joined_edges(edges: DataFrame) -> DataFrame:
    """The complete nodes that several shards can share: (key, ...NODE without ends_sha256).

    There are a few for each shard. One task passes them in the order of the whole tree and
    holds no more than the path from the root to the current one.
    """
    merged = edges.groupBy("key").agg(
        F.min(F.struct("shard", "place")).alias("first"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
        *[F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.max("last_chars").alias("last_chars"))
    columns = "key binary, " + NODE.rsplit(", ", 1)[0]
    schema = arrow_schema(columns)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        path: list[list] = []

        def close() -> tuple:
            key, conv_id, depth, n_convs, children, leaves, saved, chars = path.pop()
            leaves, saved = leaves or 1, saved + (n_convs - 1) * chars
            if path:
                for place, value in ((4, 1), (5, leaves), (6, saved)):
                    path[-1][place] += value
            return key, conv_id, depth, path[-1][1] if path else None, n_convs, children, leaves, saved

        for row in rows_of(batches):
            while len(path) > row[2]:
                yield close()
            path.append(list(row))
        while path:
            yield close()

    return (merged.repartition(1).sortWithinPartitions("first").select(
        "key", "conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "last_chars")
        .mapInArrow(lambda batches: batches_of(add_up(batches), schema), columns))


def _ends(texts: DataFrame) -> DataFrame:
    """(key, ends_sha256) of the ids that end at each key, hashed text by text."""
    columns = "key binary, ends_sha256 string"
    schema = arrow_schema(columns)

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for key, rows in groupby(rows_of(batches), key=lambda row: row[0]):
            ids = hashlib.sha256(next(rows)[1].encode())
            for _, text in rows:
                ids.update(f",{text}".encode())
            yield key, ids.hexdigest()

    return (texts.repartition("key").sortWithinPartitions("key", "shard", "place").select("key", "ends")
            .mapInArrow(lambda batches: batches_of(hashes(batches), schema), columns))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None,
                turns_per_shard: int = TURNS_PER_SHARD) -> DataFrame:
    """Every distinct opening of the conversations in ``turns`` (conv_id, turn, role, text), as a tree.

    A node of depth d is a sequence of d turns that at least one conversation starts with; the
    root is the empty one. Returns, for each node, its smallest member ``conv_id`` (with
    ``depth`` a key), that of its parent, the numbers of members, children and childless nodes
    below it, the characters saved by storing its whole subtree's turns once each, and a
    SHA-256 digest of the ids that end there, in rising order.

    Turns follow each other by number, null first; those with the same number in a fixed
    order. Null roles and texts count as empty. ``conversations`` can name further ids, which
    count even without turns. Rows without a conv_id are left out, and other columns are
    ignored. Without conversations there is no node.

    Conversations are sorted by their turns and dealt out in ranges, so copies of one
    conversation can fill several shards. Each shard builds its own search tree.
    """
    rows = reliable_checkpoint(sequences(turns, conversations))
    n_turns = rows.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    shards = max(turns.sparkSession.sparkContext.defaultParallelism, -(-n_turns // turns_per_shard))
    schema = arrow_schema(_SHARD_NODE)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(rows_of(batches))
        if held:
            yield from batches_of(_shard_nodes(held, TaskContext.get().partitionId()), schema)

    nodes = reliable_checkpoint(rows.repartitionByRange(shards, "turns", "conv_id").sortWithinPartitions("turns", "conv_id")
                                .select("conv_id", "turns", "chars").mapInArrow(build, _SHARD_NODE))
    shared = reliable_checkpoint(_joined_edges(nodes.where("key is not null and ends is null"))
                                 .join(_ends(nodes.where("ends is not null")), "key", "left")
                                 .fillna(_NO_IDS, ["ends_sha256"]))
    columns = [column.split()[0] for column in NODE.split(", ")]
    parents = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_parent"))
    inner = (join_small(nodes.where("key is null"), parents, ["parent_key"])
             .withColumn("parent_conv_id", F.coalesce("_parent", "parent_conv_id")))
    return inner.select(*columns).unionByName(shared.select(*columns))
