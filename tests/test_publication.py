"""Published SQL objects, report versions, repairs and reporting cycles."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from filingstat import jobs
from filingstat.operators.quality import signature_consistency
from filingstat.operators.repair import repair_submission
from filingstat.plans import estimates, publication
from filingstat.sources.tables import Catalog, table_path
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def base():
    return data_dir("odd")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_other_sessions_read_published_objects_and_later_loads(spark, base, tmp_path):
    copy = str(tmp_path)
    for name in ("submission", "submission_value", "bank", "bank_group", "factor"):
        Catalog(spark, base).table(name).write.parquet(table_path(copy, name))
    spark.sql(f"CREATE DATABASE published LOCATION '{tmp_path}/published'")
    publication.publish_catalog(spark, copy, "published")
    other = spark.newSession()
    other.sql("USE published")
    assert _rows(other.sql("SELECT * FROM total_bank_group_loans_to_LA()")) == _rows(
        jobs.loans_to_local_authorities(spark, base))
    assert other.sql("SELECT * FROM total_transit_item_deductions()").first()[0] == pytest.approx(
        jobs.transit_deductions(spark, base).first()[0])
    before = other.table("submission_latest").count()
    Catalog(spark, base).submission.write.mode("append").parquet(table_path(copy, "submission"))
    assert other.table("submission_latest").count() == 2 * before > 0
    publication.publish_catalog(spark, copy, "published")
    totals = {row.object_name: row for row in publication.published_totals(spark, "published").collect()}
    assert len(totals) == 6 and totals["submission_latest"].n_rows == 2 * before


def test_report_changes_are_symmetric(spark, base):
    old = jobs.bank_group_report_as_of_load(spark, base)
    new = jobs.bank_group_report(spark, base)
    assert publication.report_changes(new, new).count() == 0
    there = publication.report_changes(old, new)
    back = publication.report_changes(new, old)
    swapped = back.withColumn("change", F.expr("CASE change WHEN 'added' THEN 'removed' WHEN 'removed' THEN 'added' "
                                               "ELSE change END")).withColumnsRenamed({"old_sum": "n", "new_sum": "o"})
    assert _rows(there) == _rows(swapped.withColumnsRenamed({"n": "new_sum", "o": "old_sum"}).select(*there.columns))


def test_repair_is_stable_and_keeps_agreement(spark, base):
    c = Catalog(spark, base)
    once = repair_submission(c.submission, c.bank, c.bank_group, c.form)
    assert _rows(repair_submission(once, c.bank, c.bank_group, c.form)) == _rows(once)
    pair = ("submission_id", "column_name")
    before = signature_consistency(c.submission).select(*pair)
    assert signature_consistency(once).select(*pair).join(before, list(pair), "left_anti").count() == 0


def test_resubmission_impact_compares_only_shared_returns(spark):
    # Made-up facts: bank 1 sends its return again, bank 2 for the first time.
    facts = [(1, 1, "same", 5.0), (1, 1, "moved", 7.0), (1, 1, "new", None), (2, 1, "same", 1.0)]
    described = spark.createDataFrame(
        [(10, n, bank, form, "d", dps, None, "x", "y", v) for n, (bank, form, dps, v) in enumerate(facts)],
        "filing_id long, position int, bank_id int, form_id int, reference_date string, data_point_signature string, "
        "tab_value string, x_axis_value string, y_axis_value string, numeric_position double")
    stored = [("same", 5.0), ("moved", 7.0), ("moved", None), ("gone", 2.0)]
    submission = spark.createDataFrame([(n, 1, 1, "d", dps) for n, (dps, _) in enumerate(stored)],
                                       "submission_id long, bank_id int, form_id int, reference_date string, "
                                       "data_point_signature string")
    values = spark.createDataFrame([(n, n, v, None, "x", "y") for n, (_, v) in enumerate(stored)],
                                   "submission_id long, submission_value_id long, numeric_position double, "
                                   "tab_value string, x_axis_value string, y_axis_value string")
    found = estimates.resubmission_impact(described, submission, values)
    assert _rows(found.select("bank_id", "data_point_signature", "change", "stored_amount", "incoming_amount")) == [
        (1, "gone", "missing", 2.0, None), (1, "moved", "changed", None, 7.0), (1, "new", "added", None, None)]


def test_reporting_cycle_leaves_history_and_rejects(spark, base, tmp_path):
    store = str(tmp_path)
    report = jobs.reporting_cycle(spark, base, store=store)
    loaded = jobs.filing_ingest(spark, base).where("data_point_signature is not null")
    gained = (report.agg(F.sum("sum_numeric_position")).first()[0]
              - jobs.bank_group_report(spark, base).agg(F.sum("sum_numeric_position")).first()[0])
    assert gained == pytest.approx(loaded.agg(F.sum("numeric_position")).first()[0], rel=1e-6)
    assert spark.read.parquet(f"{store}/aggregation").count() > 0
    assert spark.read.parquet(table_path(store, "filing_reject")).count() == jobs.filing_reject_report(
        spark, base).count()
    ids = spark.read.parquet(table_path(store, "load_log")).agg(F.min("submission_id")).first()[0]
    assert ids > Catalog(spark, base).submission.agg(F.max("submission_id")).first()[0]
