"""A report kept current by changes equals one made anew."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from filingstat.plans import ingest, reports, running_report
from filingstat.sources.tables import Catalog
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def _assert_current(spark, store, c):
    tables = [ingest.read_store_table(spark, store, name) for name in ("submission", "submission_value")]
    kept = running_report.read(spark, store, c.bank, c.bank_group)
    anew = reports.bank_group_report(*tables, c.bank, c.bank_group)
    assert_same_rows(kept.columns, map(tuple, kept.collect()), anew.columns, map(tuple, anew.collect()))


def test_one_filing_writes_only_its_groups(spark, tmp_path):
    c, store = Catalog(spark, data_dir("odd")), str(tmp_path)
    ingest.seed_store(c.submission, c.submission_value, store)
    running_report.start(spark, store, c.submission, c.submission_value)
    _assert_current(spark, store, c)
    folder = os.path.join(store, running_report.FOLDER)
    for _ in range(2):
        before = set(os.listdir(folder))
        one = c.filing.where("file_path like '%BANK2%'").orderBy("filing_id").limit(1)
        loaded = ingest.upsert(spark, one, store, c.bank, c.bank_group, c.form, c.submission.select("submission_id"))
        _assert_current(spark, store, c)
        (new,) = set(os.listdir(folder)) - before
        changes = spark.read.parquet(os.path.join(folder, new))
        assert changes.where("n_rows > 0").agg(F.sum("n_rows")).first()[0] <= loaded["incoming"]
    running_report.compact(spark, store)
    assert len(os.listdir(folder)) == 1
    _assert_current(spark, store, c)


def test_replaced_amounts_leave_nothing_behind(spark, tmp_path):
    """Amounts made up so that adding and subtracting doubles would leave a rest."""
    c, store = Catalog(spark, data_dir("sf0.001")), str(tmp_path)
    fact = c.submission.where("data_point_signature is not null and bank_id = 2").limit(1)
    ids = [1, 2, 3, 4]
    facts = fact.drop("submission_id").crossJoin(spark.createDataFrame([(i,) for i in ids], "submission_id int")).select(*fact.columns)
    amounts = c.submission_value.limit(1).drop("submission_id", "numeric_position").crossJoin(spark.createDataFrame(
        list(zip(ids, [0.1, 0.2, 1e15, 1e300])), "submission_id int, numeric_position double")).select(*c.submission_value.columns)
    running_report.start(spark, store, facts, amounts)
    running_report.add_changes(spark, store, running_report.signed_sums(facts.where("submission_id > 1"), amounts, -1))
    assert [row[reports.SUM] for row in running_report.read(spark, store, c.bank, c.bank_group).collect()] == [0.1]
    running_report.add_changes(spark, store, running_report.signed_sums(facts.where("submission_id = 1"), amounts, -1))
    assert running_report.read(spark, store, c.bank, c.bank_group).collect() == []
