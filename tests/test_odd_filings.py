"""Filings and stored facts that are badly written. All of them are made up for the tests."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from filingstat import jobs
from filingstat.functions.signatures import cell_signature, parse_signature
from filingstat.functions.values import amount, period_timestamp
from filingstat.plans import ingest, refresh, reports
from filingstat.sources.filings import parse_document
from filingstat.sources.tables import Catalog, table_path
from tests.conftest import data_dir


def _body(value="1", **dimensions) -> str:
    return json.dumps({"facts": {"f": {"value": value, "dimensions": {"concept": "c", **dimensions}, "cfl:extendedDataPointInfo": [
        {"table": "tab/BT.01.01.01", "x": "010", "y": "020", "dimensions": {}}]}}})


LONG_PERIOD = "2021" * 75
DEEP = _body(x="@").replace('"@"', "[" * 1500 + "]" * 1500)
LONG_NUMBER = _body(x="@").replace('"@"', '{"n":' + "7" * 5000 + "}")


@pytest.fixture
def filings(spark):
    bodies = [_body(period="2021-04-01T00:00:00"), DEEP, LONG_NUMBER, _body(period=LONG_PERIOD), _body(period="a/b"), _body(period=""),
              _body()]
    return spark.createDataFrame(
        [(i, f"landing/BANK{i + 1}_bt_2021-04.json", body) for i, body in enumerate(bodies)],
        "filing_id long, file_path string, body string").withColumn("received_at", F.lit("2021-05-01").cast("timestamp_ntz"))


def test_numbers_inside_values_stay_as_written():
    member = {m["key"]: m["value"] for m in parse_document(LONG_NUMBER)["facts"][0]["dimensions"]}["x"]
    assert member == '{"n":' + "7" * 5000 + "}"
    assert parse_document(_body(x="@").replace('"@"', '{"b":[1.50,true,null,"\\u00e9"]}'))["facts"][0]["dimensions"][1]["value"] == \
        '{"b":[1.50,true,null,"\\u00e9"]}'


@pytest.mark.parametrize("load", [ingest.ingest, ingest.upsert])
def test_no_filing_stops_the_others(spark, filings, tmp_path, load):
    c = Catalog(spark, data_dir("sf0.001"))
    for _ in range(2):
        load(spark, filings, str(tmp_path), c.bank, c.bank_group, c.form)
    facts = ingest.read_store_table(spark, str(tmp_path), "submission")
    copies = 2 if load is ingest.ingest else 1
    dates = [row[0] for row in facts.collect()]
    assert facts.where(F.col("reference_date") == LONG_PERIOD).count() == copies
    assert {row.reference_date for row in facts.collect()} == {"2021-04-01T00:00:00", LONG_PERIOD, "a/b", "", None}
    assert len(dates) in (6 * copies, 7 * copies)


def test_reports_of_texts_that_are_no_date(spark, filings, tmp_path):
    c, store = Catalog(spark, data_dir("sf0.001")), str(tmp_path)
    for part in (filings, filings.where("filing_id = 4")):
        ingest.ingest(spark, part, store, c.bank, c.bank_group, c.form)
        tables = [ingest.read_store_table(spark, store, name) for name in ("submission", "submission_value")]
        refresh.refresh_reports(spark, store, *tables, c.bank, c.bank_group)
        stored = refresh.read_report(spark, store, "bank_group_report")
        expected = reports.bank_group_report(*tables, c.bank, c.bank_group)
        assert sorted(map(repr, stored.collect())) == sorted(map(repr, expected.collect()))


def test_numbers_and_texts_have_different_signatures(spark):
    bodies = [_body(n="5"), _body(n=5), _body(n=None), _body(n=[1, "é"])]
    filing = spark.createDataFrame([(i, "BANK1_bt", b) for i, b in enumerate(bodies)], "filing_id long, file_path string, body string") \
        .withColumn("received_at", F.lit(None).cast("timestamp_ntz"))
    from filingstat.operators.facts import describe_facts, explode_facts
    from filingstat.sources.filings import scan_filings
    rows = describe_facts(explode_facts(scan_filings(filing))).orderBy("filing_id").select("data_point_signature").collect()
    assert [row[0] for row in rows] == ['{"concept":"c","n":"5"}', '{"concept":"c","n":5}', '{"concept":"c"}',
                                        '{"concept":"c","n":[1,"\\u00e9"]}']


def test_repeated_keys_of_a_stored_signature(spark):
    row = spark.createDataFrame([('{"b":"1","a":"x","entity":"e","a":"y","b":null}',)], "s string").select(
        cell_signature(F.col("s")), parse_signature(F.col("s"))).first()
    assert row[0] == '{"a":"y"}' and row[1] == {"entity": "e", "a": "y", "b": None}


def test_amounts_and_periods_are_whole_texts(spark):
    rows = spark.createDataFrame([("2021-04-01\n",), ("2021-04-01T00:00:00\n",), ("1e400",), ("-1e400",), ("1e4",)], "t string")
    got = rows.select(period_timestamp(F.col("t")), amount(F.col("t"))).collect()
    assert [row[0] for row in got] == [None] * 5 and [row[1] for row in got] == [None] * 4 + [1e4]


def test_empty_fact_tables(spark, tmp_path):
    c = Catalog(spark, data_dir("sf0.001"))
    for name in ("filing", "submission", "submission_value", "bank", "bank_group", "form", "country", "factor"):
        rows = c.table(name)
        (rows.limit(0) if name in ("filing", "submission", "submission_value") else rows).write.parquet(table_path(str(tmp_path), name))
    for job in (jobs.flash_report_refresh, jobs.bank_group_report_as_of_load, jobs.report_publish_diff, jobs.reporting_cycle):
        assert job(spark, str(tmp_path)).collect() == [], job.__name__
