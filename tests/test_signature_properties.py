"""Signatures equal standard compact JSON with sorted keys, for any text.

The dimension maps are random text generated for the test.
"""

from __future__ import annotations

import json
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from filingstat.functions.signatures import signature_from_entries

TEXT = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12)
MAPS = st.lists(st.dictionaries(TEXT, st.one_of(st.none(), TEXT), max_size=6),
                min_size=1, max_size=25)


def _expected(d):
    return json.dumps(dict(sorted((k, v) for k, v in d.items() if v is not None)),
                      separators=(",", ":"), ensure_ascii=True)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(MAPS)
def test_signature_is_canonical_json(spark, maps):
    rng = random.Random(len(maps))
    rows = []
    for d in maps:
        items = list(d.items())
        rng.shuffle(items)
        rows.append(([{"key": k, "value": v} for k, v in items],))
    df = spark.createDataFrame(rows, "d array<struct<key:string,value:string>>")
    got = [r[0] for r in df.select(signature_from_entries(F.col("d"))).collect()]
    assert got == [_expected(d) for d in maps]


def test_backslash_text_is_not_an_escape(spark):
    d = {"a": "x\\u001Fy", "b": "\x1f\\\x1f", "c": "\x7f\x0b"}
    df = spark.createDataFrame([([{"key": k, "value": v} for k, v in d.items()],)],
                               "d array<struct<key:string,value:string>>")
    assert df.select(signature_from_entries(F.col("d"))).first()[0] == _expected(d)
