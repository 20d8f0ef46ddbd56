"""SimHash groups and exact duplicates against brute-force versions."""

from __future__ import annotations

import hashlib
import random
import re

import xxhash
from filingstat.llm.components import connected_components
from filingstat.llm.exact_dedup import exact_duplicates
from filingstat.llm.simhash_trees import near_components, near_duplicates, simhash

ODD_TEXTS = [None, "", " \t\r\n", "one", "one two", "Ünï cödé \x0b x y z", "a b c d", "A B c d",
             "a  b\nc\td", "word " * 30000, "word " * 29999 + "end"]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)],
                                 "doc_id long, text string, component string")


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    h = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def test_simhash_matches_a_plain_count():
    for text in ODD_TEXTS:
        assert simhash(text) & (1 << 64) - 1 == plain_simhash(text)


def brute_components(values, near):
    component = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if near(values[i], values[j]) and component[i] != component[j]:
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    return component


def test_components_join_every_pair_within_three_bits(spark):
    dice = random.Random(5)
    values = [dice.getrandbits(64) for _ in range(40)]
    for _ in range(260):
        value = dice.choice(values)
        for _ in range(dice.randint(0, 4)):
            value ^= 1 << dice.randrange(64)
        values.append(value)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    rows = near_components(spark.createDataFrame(list(enumerate(signed)), "doc_id long, bits long")).collect()
    expected = brute_components(values, lambda a, b: (a ^ b).bit_count() <= 3)
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(expected))


def test_near_duplicates_of_odd_texts(spark):
    rows = {r.doc_id: r for r in near_duplicates(frame(spark, ODD_TEXTS)).collect()}
    assert len(rows) == len(ODD_TEXTS)
    assert [rows[i].component_id for i in (0, 1, 2)] == [0, 0, 0]
    assert rows[8].component_id == 6 and rows[10].component_id == 9
    assert rows[3].fingerprint == f"{plain_simhash('one'):016x}"


def test_long_chain_becomes_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(7, 7), (100, 101), (None, 3)], "x int, y int")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_exact_duplicates_match_a_plain_grouping(spark):
    texts = [*ODD_TEXTS, "a b c d ", "abcd", None, "one"]
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append(i)
    expected = {}
    for kept, members in groups.items():
        best = min(members, key=lambda i: (-len(texts[i] or ""), i))
        for i in members:
            expected[i] = (best, len(members), i == best, hashlib.sha256(kept.encode()).hexdigest())
    rows = exact_duplicates(frame(spark, texts).repartition(7)).collect()
    assert {r.doc_id: tuple(r[1:]) for r in rows} == expected


def test_empty_tables_give_empty_results(spark):
    empty = frame(spark, ["x"]).limit(0)
    assert not near_duplicates(empty).count() and not exact_duplicates(empty).count()


def _shingles(line: str) -> set[str]:
    return {line[i:i + 12] for i in range(max(1, len(line) - 11))}
