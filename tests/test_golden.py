"""Twelve hand-made facts with hand-computed reports and named aggregates.

All rows are made up for the test: eight form cells that hit or narrowly miss the
named selections, and facts that repeat, lack an amount or lack a signature.
"""

from __future__ import annotations

import decimal
import json
import tempfile

import pytest

from filingstat import jobs

CELLS = [
    ("BT.01.01.01", "eba_met:mi357", "eba_BA:x6", "eba_CU:GBP", "eba_MC:x469", "eba_CT:x16", "eba_GA:GB", "boe_eba_MC:x9344"),
    ("BT.02.01.01", "boe_met:mi9001", "boe_eba_BA:x9004", "eba_CU:GBP", "boe_eba_MC:x9329", "eba_CT:x16", "eba_GA:GB", "boe_eba_MC:x9055"),
    ("PB.01.01.01", "boe_met:mi8001", "eba_BA:x17", "eba_CU:GBP", "boe_eba_MC:x6037", "eba_CT:x16", "eba_GA:GB", None),
    ("BT.01.01.01", "eba_met:mi357", "eba_BA:x6", "boe_eba_CU:x9001", "eba_MC:x469", "eba_CT:x16", "eba_GA:GB", "boe_eba_MC:x9344"),
    ("BT.01.01.01", "eba_met:mi357", "eba_BA:x7", "eba_CU:GBP", "boe_eba_MC:x9394", "boe_eba_CT:x9001", "eba_GA:GB", "boe_eba_MC:x9390"),
    ("BT.01.01.01", "eba_met:mi357", "eba_BA:x7", "eba_CU:GBP", "boe_eba_MC:x9394", "boe_eba_CT:x9163", "boe_eba_GA:x9001", "boe_eba_MC:x9390"),
    ("PB.01.01.01", "eba_met:mi357", "eba_BA:x7", "eba_CU:GBP", "boe_eba_MC:x9039", "boe_eba_CT:x9001", "eba_GA:GB", None),
    ("DQ.01.01.01", "boe_met:mi9001", "eba_BA:x6", "boe_eba_CU:x9001", "eba_MC:x99", "boe_eba_CT:x9157", "boe_eba_GA:x9001", "boe_eba_MC:x9246"),
]
# (id, bank, period, cell, value or None for no value row, keep signature)
FACTS = [
    (1, 2, "2022-04-01", 4, 100, True), (2, 5, "2022-04-01", 5, 50, True),
    (3, 1, "2022-04-01", 4, 10, True), (4, 1, "2022-04-01", 5, 20, True),
    (5, 1, "2022-04-01", 6, 30, True), (6, 2, "2021-04-01", 0, 7, True),
    (7, 3, "2021-04-01", 0, 5, True), (8, 2, "2021-04-01", 0, 7, True),
    (9, 1, "2021-04-01", 2, 3, True), (10, 4, "2021-04-01", 3, 9, True),
    (11, 4, "2021-04-01", 7, None, True), (12, 6, "2021-04-01", 0, 1000, False),
]
BANKS = [(1, "BANK1", 201), (2, "BANK2", 202), (3, "BANK3", 202), (4, "BANK4", 203),
         (5, "BANK5", 204), (6, "BANK6", 205)]
GROUPS = [(201, "CTBK"), (202, "PBBK"), (203, "PBBS"), (204, "PBNB"), (205, "PBNS")]


def _signature(bank, period, cell):
    tab, metrics, base, cud, mcy, cps, rcp, mcb = CELLS[cell]
    dims = {"concept": metrics, "eba_dim:BAS": base, "boe_dim:CUD": cud, "eba_dim:MCY": mcy,
            "eba_dim:CPS": cps, "eba_dim:RCP": rcp, "eba_dim:MCB": mcb,
            "entity": f"ns0:BANK{bank}", "period": period, "unit": "iso4217:GBP"}
    if not tab.startswith("PB"):
        dims["eba_dim:RPR"] = "boe_eba_RP:x9023"
    return json.dumps(dict(sorted((k, v) for k, v in dims.items() if v is not None)),
                      separators=(",", ":"))


@pytest.fixture(scope="module")
def golden(spark):
    base = tempfile.mkdtemp(prefix="filingstat-golden-")
    subs, vals = [], []
    for fid, bank, day, cell, value, signed in FACTS:
        tab, metrics, base_m, cud, mcy, cps, rcp, mcb = CELLS[cell]
        period = f"{day}T00:00:00"
        form = {"DQ": 1, "PB": 2, "BT": 3}[tab[:2]]
        rpr = None if form == 2 else "boe_eba_RP:x9023"
        sig = _signature(bank, period, cell) if signed else None
        subs.append((fid, sig, period, 1, 1, 23, form, None, bank, None, metrics, base_m, cud,
                     mcy, None, cps, rcp, rpr, mcb, None, "{}", None))
        if value is not None:
            vals.append((fid, float(value), "010", f"{(cell + 1) * 10:03d}", fid, fid, None, tab))
    from filingstat.sources.tables import SUBMISSION_SCHEMA, SUBMISSION_VALUE_SCHEMA
    spark.createDataFrame(subs, SUBMISSION_SCHEMA).write.parquet(f"{base}/submission.parquet")
    spark.createDataFrame(vals, SUBMISSION_VALUE_SCHEMA).write.parquet(
        f"{base}/submission_value.parquet")
    spark.createDataFrame([(b, n, g, None) for b, n, g in BANKS],
                          "bank_id int, bank_name string, bank_group_id int, bank_type_id int") \
        .write.parquet(f"{base}/bank.parquet")
    spark.createDataFrame([(g, None, n) for g, n in GROUPS],
                          "bank_group_id int, bank_id int, bank_group string") \
        .write.parquet(f"{base}/bank_group.parquet")
    spark.createDataFrame([(1, "TRANSITEM_ADD", decimal.Decimal("0.6"), ""),
                           (2, "TRANSITEM_SUB", decimal.Decimal("0.4"), "")],
                          "factor_id int, factor_name string, factor_value decimal(18,6), factor_desc string") \
        .write.parquet(f"{base}/factor.parquet")
    spark.createDataFrame([(1, 1)], "country_id int, country_group_id int") \
        .write.parquet(f"{base}/country.parquet")
    spark.createDataFrame([(1, "UK")], "country_group_id int, country_group string") \
        .write.parquet(f"{base}/country_group.parquet")
    return base


def _sums(df, column="sum_numeric_position"):
    return sorted((r[column] for r in df.collect()), key=lambda v: (v is None, v))


def test_reports(spark, golden):
    assert _sums(jobs.box_code_report(spark, golden)) == [3, 5, 9, 14, None]
    assert _sums(jobs.country_report(spark, golden)) == [3, 5, 9, 14, None]
    assert _sums(jobs.bank_group_report(spark, golden)) == [3, 5, 9, 10, 14, 20, 30, 50, 100, None]
    assert _sums(jobs.cross_bank_total(spark, golden)) == [3, 9, 19, None]
    assert _sums(jobs.country_group_report(spark, golden)) == [3, 5, 9, 14, None]


def test_snapshots(spark, golden):
    assert sorted(r.submission_id for r in jobs.snapshot_pinned(spark, golden).collect()) == \
        list(range(6, 13))
    assert sorted(r.submission_id for r in jobs.snapshot_latest(spark, golden).collect()) == \
        list(range(1, 6))


def test_named_aggregates(spark, golden):
    loans = sorted((r.bank_group, r.bk_sum) for r in
                   jobs.loans_to_local_authorities(spark, golden).collect())
    assert loans == [("CTBK", 3.0), ("PBBK", 5.0), ("PBBK", 14.0)]
    assert jobs.transit_deductions(spark, golden).first()[0] == pytest.approx(-792)
    assert jobs.transit_deductions_independent(spark, golden).first()[0] == pytest.approx(-276)
    sql_rows = sorted((r.bank_group, r.bk_sum) for r in
                      jobs.named_aggregate_sql(spark, golden).collect())
    assert sql_rows == loans
    transit_sql = spark.sql("SELECT * FROM total_transit_item_deductions()").first()[0]
    assert transit_sql == pytest.approx(-792)


def test_dedup_and_versions(spark, golden):
    sig6 = _signature(2, "2021-04-01T00:00:00", 0)
    totals = {r.data_point_signature: r.total for r in
              jobs.dedup_signature_total(spark, golden).collect()}
    assert totals[sig6] == 7
    spot = jobs.dedup_signature_total(spark, golden, dps=sig6).collect()
    assert [(r.data_point_signature, r.total) for r in spot] == [(sig6, 7.0)]
    current = {r.data_point_signature: (r.submission_id, r.versions) for r in
               jobs.fact_current_version(spark, golden).collect()}
    assert current[sig6] == (8, 2)
    assert _sums(jobs.bank_group_report_current(spark, golden)) == \
        [3, 5, 7, 9, 10, 20, 30, 50, 100, None]
    inflation = jobs.reload_inflation(spark, golden).collect()
    assert [(r.all_sum, r.current_sum, r.excess) for r in inflation] == [(14.0, 7.0, 7.0)]


def test_reconciliation_agrees(spark, golden):
    rows = jobs.report_reconciliation(spark, golden).collect()
    assert len(rows) == 5 and all(r.agree for r in rows)


def test_model_and_seeds(spark):
    from filingstat.operators.facts import combine
    from filingstat.sources.model import SCHEMAS, create_model, seed_bank_groups, seed_banks
    store = tempfile.mkdtemp(prefix="filingstat-model-")
    create_model(spark, store)
    for name, schema in SCHEMAS.items():
        df = spark.read.parquet(f"{store}/{name}.parquet")
        assert df.count() == 0 and df.schema.names == schema.names
    groups = {r.bank_id: r.bank_group for r in
              seed_banks(spark).join(seed_bank_groups(spark).drop("bank_id"), "bank_group_id")
              .collect()}
    assert groups == {1: "CTBK", 2: "PBBK", 3: "PBBK", 4: "PBBS", 5: "PBNB", 6: "PBNS"}
    a = spark.createDataFrame([(1, "x")], "id int, a string")
    b = spark.createDataFrame([(1, 2.0)], "id int, b double")
    assert combine(a, b, a).count() == 3 and combine(a, b).columns == ["id", "a", "b"]


def test_published_views(spark, golden):
    from filingstat.plans.reports import publish_views
    from filingstat.sources.tables import Catalog
    c = Catalog(spark, golden)
    names = publish_views(c.submission, c.submission_value, c.bank, c.bank_group)
    total = spark.sql(f"SELECT SUM(sum_numeric_position) FROM {names['box_code']}").first()[0]
    assert total == 31
    by_group = spark.sql(f"SELECT SUM(sum_numeric_position) FROM {names['bank_group']} "
                         "WHERE reference_date = '2021-04-01T00:00:00'").first()[0]
    assert by_group == total
    assert spark.sql(f"SELECT COUNT(*) FROM {names['snapshot']}").first()[0] == 7
