"""Summaries of data points against exact counts, and the laws of codings and vintages."""

from __future__ import annotations

import json

from filingstat import jobs
from filingstat.operators.codings import data_points_by_range, miscoded_facts, store_sketches
from filingstat.plans.vintages import loans_vintages
from filingstat.sources.tables import Catalog
from tests.conftest import data_dir


def test_ranges_are_near_exact_counts(spark, tmp_path):
    for folder in ("sf0.01", "odd"):
        submission = Catalog(spark, data_dir(folder)).submission
        store = str(tmp_path / folder)
        for part in (submission, submission.limit(500)):  # facts loaded again change nothing
            store_sketches(part, store)
        points = {}
        for date, signature in submission.select("reference_date", "data_point_signature").distinct().collect():
            if date and date[:4].isdigit() and signature and signature.startswith("{"):
                members = {k: v for k, v in json.loads(signature).items() if k != "period" and v is not None}
                points.setdefault(date[:10], set()).add(json.dumps(members, sort_keys=True))
        got = {(row[0], row[1]): row[2] for row in data_points_by_range(spark, store).collect()}
        periods = sorted(points)
        assert set(got) == {(a, b) for a in periods for b in periods if a <= b}
        for (a, b), estimate in got.items():
            exact = len(set().union(*[points[p] for p in periods if a <= p <= b]))
            assert abs(estimate - exact) <= 0.05 * exact


def test_later_loads_leave_earlier_months_alone(spark):
    c = Catalog(spark, data_dir("sf0.01"))
    full = {tuple(row) for row in loans_vintages(c.submission, c.submission_value, c.bank, c.bank_group).collect()}
    cut = sorted({row[0] for row in full})[len({row[0] for row in full}) // 2]
    early = c.submission.where(f"timestamp is null or date(timestamp) <= date'{cut}'")
    part = {tuple(row) for row in loans_vintages(early, c.submission_value, c.bank, c.bank_group).collect()}
    assert {(*row[:3], row[4]) for row in full if row[0] <= cut} == {(*row[:3], row[4]) for row in part} and part


def test_one_date_equals_the_transit_formula(spark):
    base = data_dir("sf0.01")
    rows = {row[0]: row[1] for row in jobs.transit_deductions_by_date(spark, base).collect()}
    assert rows["2022-04-01T00:00:00"] == jobs.transit_deductions(spark, base).first()[0]
    assert spark.sql("SELECT * FROM total_transit_item_deductions_on('2022-04-01T00:00:00', 0.6D, 0.4D)").count() == 1


def test_miscoded_facts_do_not_pass_through_the_driver(spark, tmp_path):
    """Signatures that store well look small, but all facts with their members are not."""
    signatures = [json.dumps({"concept": "c1", "eba_dim:BAS": member}) for member in ["x1"] * 5 + ["x2"]]
    spark.createDataFrame([(i, i, s) for i, s in enumerate(signatures)],
                          "submission_id long, bank_id int, data_point_signature string").write.parquet(f"{tmp_path}/facts")
    found = miscoded_facts(spark.read.parquet(f"{tmp_path}/facts"))
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert [tuple(row) for row in found.collect()] == [(5, 5, "eba_dim:BAS", "x2", "x1", 1, 5)]
