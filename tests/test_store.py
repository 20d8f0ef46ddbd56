"""Loads, upserts, report refreshes and history appends on a store of our own."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from filingstat.plans import ingest, refresh
from filingstat.sources.tables import Catalog
from tests.conftest import data_dir


def _store():
    return tempfile.mkdtemp(prefix="filingstat-store-")


def test_second_load_continues_ids_and_doubles_sums(spark):
    c = Catalog(spark, data_dir("sf0.001"))
    store = _store()
    first = ingest.ingest(spark, c.filing, store, c.bank, c.bank_group, c.form)
    second = ingest.ingest(spark, c.filing, store, c.bank, c.bank_group, c.form)
    assert first["facts"] == second["facts"] > 0
    sub = spark.read.parquet(f"{store}/submission.parquet")
    ids = sorted(r[0] for r in sub.select("submission_id").collect())
    assert ids == list(range(1, 2 * first["facts"] + 1))
    vals = spark.read.parquet(f"{store}/submission_value.parquet")
    assert vals.count() == 2 * first["facts"]
    assert vals.select(F.max("submission_value_id")).first()[0] == 2 * first["facts"]


def test_upsert_is_idempotent(spark):
    c = Catalog(spark, data_dir("sf0.001"))
    store = _store()
    ingest.upsert(spark, c.filing, store, c.bank, c.bank_group, c.form)
    cols = [f for f in ingest.SUBMISSION_SCHEMA.names if f != "submission_id"]
    once = spark.read.parquet(f"{store}/submission.parquet").select(*cols)
    n_once = once.count()
    rows_once = sorted(map(tuple, once.collect()), key=repr)
    ingest.upsert(spark, c.filing, store, c.bank, c.bank_group, c.form)
    twice = spark.read.parquet(f"{store}/submission.parquet").select(*cols)
    assert twice.count() == n_once
    assert sorted(map(tuple, twice.collect()), key=repr) == rows_once
    vals = spark.read.parquet(f"{store}/submission_value.parquet")
    subs = spark.read.parquet(f"{store}/submission.parquet")
    assert vals.join(subs, "submission_id", "left_anti").count() == 0


def test_upsert_rows_replace_stored_keys(spark):
    c = Catalog(spark, data_dir("odd"))
    after = ingest.upsert_load_rows(c.filing, c.submission, c.submission_value, c.bank,
                                    c.bank_group, c.form)
    key = list(ingest.FACT_KEY)
    incoming = ingest.ingest_rows(c.filing, c.submission_value, c.bank, c.bank_group, c.form)
    dup_keys = after.where(F.col("timestamp").isNull() & (F.col("submission_id") >
                                                            c.submission_value.agg(F.max("submission_id")).first()[0]))
    assert dup_keys.groupBy(*key).count().where("count > 1").count() == 0
    assert dup_keys.count() == incoming.select(*key).distinct().count()


def test_refresh_rewrites_only_changed_dates(spark):
    c = Catalog(spark, data_dir("sf0.001"))
    store = _store()
    args = (c.bank, c.bank_group)
    first = refresh.refresh_reports(spark, store, c.submission, c.submission_value, *args)
    assert len(first) > 1
    assert refresh.refresh_reports(spark, store, c.submission, c.submission_value, *args) == []
    day = c.submission.agg(F.max("reference_date")).first()[0]
    changed = c.submission.withColumn(
        "Metrics", F.when(F.col("reference_date") == day, F.lit("changed")).otherwise(F.col("Metrics")))
    assert refresh.refresh_reports(spark, store, changed, c.submission_value, *args) == [day]
    from filingstat.plans import reports
    stored = refresh.read_report(spark, store, "bank_group_report")
    expected = reports.bank_group_report(changed, c.submission_value, *args)
    assert stored.exceptAll(expected).count() == 0 and expected.exceptAll(stored).count() == 0


def test_history_ids_continue(spark):
    store = _store()
    loans = spark.createDataFrame([("a", "PBBK", 1.0, "2021-04-01T00:00:00"),
                                   ("b", "CTBK", None, "bad date")],
                                  "dps string, bank_group string, bk_sum double, reference_date string")
    transit = spark.createDataFrame([(-5.0,)], "total_deductions_value double")
    one = refresh.record_history(spark, store, loans, transit, 1, "2024-01-01 00:00:00").collect()
    two = refresh.record_history(spark, store, loans, transit, 2, "2024-01-02 00:00:00").collect()
    assert sorted(r.id for r in one) == [1, 2, 3] and sorted(r.id for r in two) == [4, 5, 6]
    dates = {r.aggregate_dps_name: r.reporting_date for r in one}
    assert dates["b"] is None and str(dates["total_transit_item_deductions"]) == "2022-04-01 00:00:00"


def test_upsert_rewrites_only_touched_dates(spark):
    import os

    c = Catalog(spark, data_dir("sf0.01"))
    store = _store()
    ingest.upsert(spark, c.filing, store, c.bank, c.bank_group, c.form)
    part = f"{store}/submission.parquet"

    def listing():
        return {d: sorted(os.listdir(os.path.join(part, d)))
                for d in os.listdir(part) if d.startswith("date_key=")}

    before = listing()
    reload = c.filing.where(F.col("file_path").contains("2023-01")
                            & ~F.col("file_path").rlike("_r[0-9]+"))
    touched = {r[0] for r in ingest.ingest_rows(reload, c.submission_value, c.bank,
                                                c.bank_group, c.form)
               .select("reference_date").distinct().collect()}
    ingest.upsert(spark, reload, store, c.bank, c.bank_group, c.form)
    after = listing()
    untouched = [d for d in before
                 if not any(d == "date_key=d" + (t or "").replace(":", "%3A") for t in touched)]
    assert untouched, "every date was touched"
    for d in untouched:
        assert after[d] == before[d], d


def test_refresh_drops_a_vanished_date(spark):
    from filingstat.plans import reports
    c = Catalog(spark, data_dir("sf0.001"))
    store = _store()
    args = (c.bank, c.bank_group)
    refresh.refresh_reports(spark, store, c.submission, c.submission_value, *args)
    day = c.submission.agg(F.min("reference_date")).first()[0]
    fewer = c.submission.where(F.col("reference_date") != day)
    assert refresh.refresh_reports(spark, store, fewer, c.submission_value, *args) == [day]
    stored = refresh.read_report(spark, store, "bank_group_report")
    expected = reports.bank_group_report(fewer, c.submission_value, *args)
    assert stored.where(F.col("reference_date") == day).count() == 0
    assert stored.exceptAll(expected).count() == 0 and expected.exceptAll(stored).count() == 0


def test_loads_store_what_they_return_and_see_new_files(spark):
    import shutil

    from filingstat import jobs
    base, store = tempfile.mkdtemp(prefix="filingstat-base-"), _store()
    for name in ("submission", "submission_value", "bank", "bank_group", "form"):
        os.symlink(data_dir(f"sf0.001/{name}.parquet"), f"{base}/{name}.parquet")
    os.mkdir(f"{base}/filing.parquet")
    shutil.copy(data_dir("sf0.001/filing.parquet"), f"{base}/filing.parquet/part-0.parquet")
    c = Catalog(spark, base)
    expected = ingest.ingest_rows(c.filing, c.submission_value, c.bank, c.bank_group, c.form)
    loaded = jobs.filing_ingest(spark, base, store)
    assert loaded.exceptAll(expected).count() == 0 and expected.exceptAll(loaded).count() == 0
    upserted = jobs.filing_upsert_load(spark, base)
    expected = ingest.upsert_load_rows(c.filing, c.submission, c.submission_value, c.bank, c.bank_group, c.form)
    assert upserted.exceptAll(expected).count() == 0 and expected.exceptAll(upserted).count() == 0
    streamed = jobs.filing_stream_ingest(spark, base)
    assert streamed.count() == loaded.count()
    scanned, facts = jobs.filing_scan(spark, base).count(), loaded.count()
    shutil.copy(data_dir("sf0.01/filing.parquet"), f"{base}/filing.parquet/part-1.parquet")
    assert jobs.filing_scan(spark, base).count() > scanned
    assert jobs.filing_ingest(spark, base).count() > facts


def test_refresh_follows_the_date_and_keeps_empty_dates(spark):
    from filingstat.plans import reports
    c = Catalog(spark, data_dir("odd"))
    store = _store()
    dates = [r[0] for r in c.submission.groupBy("reference_date").count().orderBy(F.desc("count")).limit(2).collect()]
    emptied = c.submission.withColumn("reference_date", F.when(
        F.col("submission_id") % 9 == 0, "").otherwise(F.col("reference_date")))
    for as_of in dates:
        refresh.refresh_reports(spark, store, emptied, c.submission_value, c.bank, c.bank_group, as_of)
        for name, expected in (
                ("box_code_report", reports.box_code_report(emptied, c.submission_value, as_of)),
                ("bank_group_report", reports.bank_group_report(emptied, c.submission_value, c.bank, c.bank_group))):
            stored = refresh.read_report(spark, store, name).drop(reports.SUM)
            expected = expected.drop(reports.SUM)
            assert stored.exceptAll(expected).count() == 0 and expected.exceptAll(stored).count() == 0


def test_reconciliation_notices_an_altered_report(spark):
    from filingstat.plans import reports
    c = Catalog(spark, data_dir("sf0.001"))
    box = reports.box_code_report(c.submission, c.submission_value)
    countries = reports.country_report(c.submission, c.submission_value)
    groups = reports.bank_group_report(reports.snapshot(c.submission), c.submission_value, c.bank, c.bank_group)
    assert reports.reconcile(box, groups, countries).where("not agree").count() == 0
    altered = groups.withColumn(reports.SUM, F.col(reports.SUM) * 2)
    assert reports.reconcile(box, altered, countries).where("not agree").count() > 0
