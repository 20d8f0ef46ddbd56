"""Gap-free numbering: distributed prefix sums and row numbers against Python."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F

from filingstat import jobs
from filingstat.operators.keys import number_rows, prefix_offsets
from tests.conftest import data_dir


def test_prefix_offsets_match_running_sum(spark):
    rng = random.Random(7)
    rows = [(f"p{rng.randint(0, 50):03d}", i, rng.randint(0, 9)) for i in range(500)]
    df = spark.createDataFrame(rows, "path string, id long, n long")
    got = {r.id: r.offset for r in prefix_offsets(df, ["path", "id"], "n", 7).collect()}
    ordered = sorted(rows)
    starts = [0] + list(itertools.accumulate(n for _, _, n in ordered))[:-1]
    assert got == {i: s for (_, i, _), s in zip(ordered, starts)}


def test_number_rows_is_gap_free(spark):
    df = spark.range(0, 1000, numPartitions=9).where(F.col("id") % 3 != 0)
    ids = sorted(r.id for r in number_rows(df.withColumnRenamed("id", "v"), 40).collect())
    assert ids == list(range(41, 41 + len(ids)))


def test_surrogate_keys_continue_stored_counters(spark):
    base = data_dir("odd")
    keys = jobs.surrogate_keys(spark, base)
    marks = jobs.id_high_water(spark, base).first()
    rows = keys.orderBy("submission_id").collect()
    n = len(rows)
    assert [r.submission_id for r in rows] == list(range(marks.max_submission_id + 1,
                                                          marks.max_submission_id + n + 1))
    assert sorted(r.submission_value_id for r in rows) == list(
        range(marks.max_submission_value_id + 1, marks.max_submission_value_id + n + 1))
    again = {(r.filing_id, r.position): r.submission_id
             for r in jobs.surrogate_keys(spark, base).collect()}
    assert again == {(r.filing_id, r.position): r.submission_id for r in rows}
    paths = dict(spark.read.parquet(f"{base}/filing.parquet")
                 .select("filing_id", "file_path").collect())
    order = sorted(rows, key=lambda r: (paths[r.filing_id], r.filing_id, r.position))
    assert [r.submission_id for r in order] == [r.submission_id for r in rows]


def test_rank_within_splits_a_hot_key(spark):
    from filingstat.operators.keys import rank_within
    rng = random.Random(11)
    # One key holds a third of the rows; another key has a NULL part.
    rows = [("hot", 1, i) for i in range(300)]
    rows += [(f"k{rng.randint(0, 40)}", rng.choice([1, None]), 1000 + i) for i in range(600)]
    df = spark.createDataFrame(rows, "a string, b int, v long")
    got = {r.v: (r.rank, r.next_value) for r in rank_within(df, ["a", "b"], "v", 6).collect()}
    expected = {}
    for key in {(a, b) for a, b, _ in rows}:
        vs = sorted(v for a, b, v in rows if (a, b) == key)
        for i, v in enumerate(vs):
            expected[v] = (i + 1, vs[i + 1] if i + 1 < len(vs) else None)
    assert got == expected


def test_prefix_max(spark):
    rows = [(i, (i * 37) % 101) for i in range(400)]
    df = spark.createDataFrame(rows, "id long, x long")
    got = {r.id: r.offset for r in prefix_offsets(df, ["id"], "x", 5, how="max").collect()}
    best, expected = None, {}
    for i, x in rows:
        expected[i] = best
        best = x if best is None else max(best, x)
    assert got == expected
