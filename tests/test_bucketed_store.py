"""Bucketed fact tables join without a shuffle and give the same reports."""

from __future__ import annotations

import tempfile

from filingstat.plans import reports
from filingstat.plans.store import read_fact_tables, write_fact_tables
from filingstat.sources.tables import Catalog
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def test_report_join_needs_no_exchange(spark):
    c = Catalog(spark, data_dir("sf0.01"))
    location = tempfile.mkdtemp(prefix="bucketed-")
    write_fact_tables(c.submission, c.submission_value, location, 8, prefix="bk_")
    submission, values = read_fact_tables(spark, prefix="bk_")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Lookups (a few KB) still broadcast; the fact tables must not.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "65536")
    try:
        report = reports.bank_group_report(submission, values, c.bank, c.bank_group)
        plan = report._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan
        assert "hashpartitioning(submission_id" not in plan, plan
        expected = reports.bank_group_report(c.submission, c.submission_value, c.bank,
                                             c.bank_group)
        assert_same_rows(report.columns, report.collect(), expected.columns,
                         expected.collect(), "bucketed")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
