"""Physical plans: filters reach the scan, no Python in reports, no cartesian products."""

from __future__ import annotations

from filingstat import jobs
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_box_code_report_pushes_date_filter(spark):
    plan = _plan(jobs.box_code_report(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(reference_date), EqualTo(reference_date,2021-04-01T00:00:00)" in plan
    assert "Python" not in plan


def test_transit_formula_forms_no_pairs(spark):
    plan = _plan(jobs.transit_deductions(spark, data_dir("sf0.01")))
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_reports_stay_in_the_jvm(spark):
    for job in (jobs.bank_group_report, jobs.fact_current_version, jobs.cross_bank_total,
                jobs.member_code_hygiene, jobs.missing_returns):
        plan = _plan(job(spark, data_dir("sf0.01")))
        assert "Python" not in plan and "Cartesian" not in plan, job.__name__


def test_numbering_gathers_only_partition_totals(spark):
    """The only single-task step of id numbering handles one row per partition."""
    plan = _plan(jobs.surrogate_keys(spark, data_dir("sf0.01")))
    lines = [line.strip() for line in plan.split("\n")]
    single = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert single
    for i in single:
        assert "HashAggregate(keys=[_part" in lines[i + 1], lines[i + 1]
