"""Approximate jobs stay within their stated error against exact answers."""

from __future__ import annotations

import collections

import duckdb

from filingstat import jobs
from tests.conftest import data_dir


def test_approx_distinct_signatures_within_five_percent(spark):
    base = data_dir("sf0.1")
    exact = dict(duckdb.sql(
        f"SELECT reference_date, COUNT(DISTINCT data_point_signature) FROM "
        f"read_parquet('{base}/submission.parquet') GROUP BY 1").fetchall())
    rows = {r.reference_date: (r.approx_signatures, r.n_rows)
            for r in jobs.approx_distinct_signatures(spark, base).collect()}
    counts = dict(duckdb.sql(f"SELECT reference_date, COUNT(*) FROM "
                             f"read_parquet('{base}/submission.parquet') GROUP BY 1").fetchall())
    assert set(rows) == set(exact)
    for date, (approx, n) in rows.items():
        assert n == counts[date]
        assert abs(approx - exact[date]) <= 0.05 * exact[date], date


def test_approx_cell_quantiles_rank_error(spark):
    base = data_dir("sf0.1")
    amounts = collections.defaultdict(list)
    for date, tab, x, y, v in duckdb.sql(f"""
            SELECT s.reference_date, v.tab_value, v.x_axis_value, v.y_axis_value, v.numeric_position
            FROM read_parquet('{base}/submission.parquet') s
            JOIN read_parquet('{base}/submission_value.parquet') v USING (submission_id)
            WHERE s.data_point_signature IS NOT NULL AND v.numeric_position IS NOT NULL""").fetchall():
        amounts[(date, tab, x, y)].append(v)
    rows = jobs.approx_cell_quantiles(spark, base).collect()
    assert len(rows) == len(amounts)
    for r in rows:
        values = sorted(amounts[(r.reference_date, r.tab_value, r.x_axis_value, r.y_axis_value)])
        n = len(values)
        assert r.n_values == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1
