"""Near-duplicate documents by SimHash, searched with BK-trees."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingstat.llm.components import connected_components
from filingstat.llm.runs import read_documents, whole_groups
from filingstat.session import reliable_checkpoint

SHINGLE_WORDS = 3
MOST_BITS = 3
HASH_SEED = 42
# Shingles whose bits are counted at once, so that a very long text stays within memory.
HASHES_AT_ONCE = 1 << 16


def simhash(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text as a signed integer; 0 for a text without words.

    A-Z are lower-cased, words are what ASCII white space separates, and every shingle
    counts as often as it occurs. A bit is set if more than half of the shingles' XXH64
    values have it.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[min(words, len(tokens)) - 1:].tolist()
    digest = xxhash.xxh64_digest
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(ends), HASHES_AT_ONCE):
        part = ends[at:at + HASHES_AT_ONCE]
        hashes = b"".join([digest(joined[s:e], HASH_SEED) for s, e in zip(starts[at:], part)])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
        ones += np.add.reduce(bits, axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(ones * 2 > len(ends)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits) of every document, ``bits`` being the SimHash as a long."""

    @F.pandas_udf("long")
    def bits(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(text, words) for text in texts], dtype="int64")

    return docs.select("doc_id", bits("text").alias("bits"))


def block_masks(most_bits: int = MOST_BITS) -> list[int]:
    """Masks such that values within ``most_bits`` bits agree wholly under one of them.

    The 64 bits are cut into ``most_bits + 2`` blocks. So many changed bits leave two
    blocks untouched at least, and there is a mask for every two blocks.
    """
    cuts = [round(64 * i / (most_bits + 2)) for i in range(most_bits + 3)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
    return [x | y if (x | y) < 1 << 63 else (x | y) - (1 << 64)
            for x, y in combinations(blocks, 2)]


def tree_links(values: list[int], most_bits: int = MOST_BITS) -> list[tuple[int, int]]:
    """Links between positions of ``values`` that join all values within ``most_bits`` bits.

    Values enter a BK-tree one by one. A node keeps its children by their Hamming distance
    to it, so a search with radius r from distance d needs the edges d - r to d + r alone.
    Each value found near the new one is united with it; one link is returned for each
    union, enough to give the same components as all pairs.
    """
    parent = list(range(len(values)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    links = []
    children: list[dict[int, int]] = [{} for _ in values]
    for new in range(1, len(values)):
        value, open_nodes = values[new], [0]
        while open_nodes:
            node = open_nodes.pop()
            distance = ((value ^ values[node]) & 0xFFFFFFFFFFFFFFFF).bit_count()
            if distance <= most_bits and (a := root(node)) != (b := root(new)):
                parent[max(a, b)] = min(a, b)
                links.append((node, new))
            edges = children[node]
            if len(edges) <= 2 * most_bits:
                open_nodes += [n for d, n in edges.items() if abs(d - distance) <= most_bits]
            else:
                open_nodes += [edges[d] for d in range(distance - most_bits, distance + most_bits + 1)
                               if d in edges]
        node = 0
        while (distance := ((value ^ values[node]) & 0xFFFFFFFFFFFFFFFF).bit_count()) in children[node]:
            node = children[node][distance]
        children[node][distance] = new
    return links


def near_components(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """(doc_id, bits, component_id) for (doc_id, bits): linked at ``most_bits`` or fewer differing bits.

    Equal values collapse first, so copies cost one row. Distinct values are dealt to
    shards by what they have under each block mask; values that may link always share a
    shard. Each shard builds a BK-tree over its few values and searches it. The trees stay
    where their values are: together they grow with the corpus, so none is broadcast.
    """
    masks = block_masks(most_bits)
    distinct = reliable_checkpoint(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    shards = (distinct.select("first_id", "bits", F.posexplode(F.array(*[
        F.col("bits").bitwiseAND(F.lit(mask)) for mask in masks])).alias("mask", "part"))
        .repartition("mask", "part").sortWithinPartitions("mask", "part", "bits"))

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["mask", "part"]):
            ids, bits, mask, part = (table.column(c).to_numpy() for c in ("first_id", "bits", "mask", "part"))
            cuts = np.flatnonzero((np.diff(part) != 0) | (np.diff(mask) != 0)) + 1
            edges = np.concatenate(([0], cuts, [len(part)]))
            found = [(start + a, start + b) for start, end in zip(edges[:-1], edges[1:]) if end - start > 1
                     for a, b in tree_links(bits[start:end].tolist(), most_bits)]
            a, b = np.array(found, dtype=np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])

    groups = connected_components(shards.mapInArrow(links, "a long, b long"))
    classes = distinct.join(groups, distinct.first_id == groups.node, "left").select(
        "bits", F.coalesce("component", "first_id").alias("component_id"))
    return prints.join(classes, "bits").select("doc_id", "bits", "component_id")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    Texts whose SimHash differs in ``most_bits`` bits or fewer link, and a component is all
    that links reach; its id is its smallest doc_id. Null and blank texts have the
    fingerprint zero and link like any other. Rows with a null doc_id are left out, since
    nothing could name them. An empty table gives an empty result.
    """
    prints = reliable_checkpoint(fingerprints(docs.where("doc_id is not null"), words))
    return near_components(prints, most_bits).select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table."""
    return near_duplicates(read_documents(spark, base))
