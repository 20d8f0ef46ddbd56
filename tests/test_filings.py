"""Parsing filings: acceptance, fact order, members, signatures, cells and amounts.

The documents below are made up for the tests, including the deliberately broken ones.
"""

from __future__ import annotations

import json

import pandas as pd
import pytest

from filingstat.operators.facts import describe_facts, explode_facts, quarantine
from filingstat.sources.filings import PIECE_CHARS, parse_document, parse_in_pieces, scan_filings

DIMS = {"concept": "eba_met:mi357", "entity": "ns0:BANK2", "period": "2021-10-01T00:00:00",
        "unit": "iso4217:GBP", "boe_dim:CUD": "eba_CU:GBP", "eba_dim:BAS": "eba_BA:x6",
        "eba_dim:CPS": "eba_CT:x16", "eba_dim:MCB": "boe_eba_MC:x9344",
        "eba_dim:MCY": "eba_MC:x469", "eba_dim:RCP": "eba_GA:GB",
        "eba_dim:RPR": "boe_eba_RP:x9023"}
CELL = [{"table": "tab/BT.01.01.01", "x": "010", "y": "080", "dimensions": {}}]


def doc(facts: dict) -> str:
    return json.dumps({"facts": facts})


def fact(value, dims=None, cell=None):
    out = {"value": value, "dimensions": DIMS if dims is None else dims}
    out["cfl:extendedDataPointInfo"] = CELL if cell is None else cell
    return out


def test_acceptance_rules():
    assert parse_document(doc({"f1": fact("1")}))["accepted"]
    assert parse_document(doc({"f1": fact("1")}) + "  \n")["accepted"]
    assert parse_document(doc({"f1": fact("1")}) + " x")["reason"] == "not_json"
    assert parse_document(doc({"f1": fact("1")}) + "{}")["reason"] == "not_json"
    assert parse_document('{"facts": {"f1": {"value": "1"')["reason"] == "not_json"
    assert parse_document('{"facts": NaN}')["reason"] == "not_json"
    assert parse_document('{"facts": []}')["reason"] == "no_facts_object"
    assert parse_document('[1, 2]')["reason"] == "no_facts_object"
    assert parse_document('{"other": {}}')["reason"] == "no_facts_object"
    assert parse_document('{"facts": {"f\\ud800": {"value": "1"}}}')["reason"] == "not_json"
    paired = parse_document('{"facts": {"f": {"value": "\\ud83d\\ude00"}}}')
    assert paired["accepted"] and paired["facts"][0]["value_text"] == "\U0001F600"
    empty = parse_document('{"facts": {}}')
    assert empty["accepted"] and empty["reason"] == "empty" and empty["fact_count"] == 0


def test_numbers_keep_their_written_form_and_order():
    parsed = parse_document('{"facts": {"b": {"value": 1.50}, "a": {"value": 12E3}, "c": {}}}')
    assert [f["fact_key"] for f in parsed["facts"]] == ["b", "a", "c"]
    assert [f["value_text"] for f in parsed["facts"]] == ["1.50", "12E3", None]


def _filings(spark, rows):
    return spark.createDataFrame(rows, "filing_id long, file_path string, received_at timestamp_ntz, body string")


def test_members_signature_cell_and_amount(spark):
    reordered = dict(reversed(list(DIMS.items())))
    nulls = {**DIMS, "eba_dim:MCB": None}
    accented = {**DIMS, "entity": "ns0:Zürich😀"}
    rows = [
        (1, "in/pb/BANK2_bt_2021-10.json", None, doc({
            "f1": fact(" 1,250.50 "), "f2": fact("n/a", reordered), "f3": fact(" -12.5e2 ", nulls),
            "f4": fact("7", accented, cell=[]),
            "f5": fact("8", cell=[{"table": "SHORT", "x": 10, "y": "020"}, {"table": "x"}])})),
        (2, "in/BANK2_pb_bt.json", None, doc({"f1": fact("3")})),
        (3, "in/BANK2_PB.json", None, doc({"f1": fact("4")})),
        (4, "in/other_bt.json", None, doc({"f1": fact("5", {"concept": "c"})})),
        (5, "in/BANK10_bt.json", None, '{"facts": {}}'),
        (6, "in/BANK007x.json", None, '{"facts": {"f1": '),
        (7, "in/BANK9_bt.json", None, '{"facts": {"f\\ud800": {"value": "1"}}}'),
    ]
    described = describe_facts(explode_facts(scan_filings(_filings(spark, rows))))
    got = {(r.filing_id, r.position): r for r in described.collect()}
    f = {k: got[(1, k)] for k in range(1, 6)}
    assert [f[k].numeric_position for k in range(1, 6)] == [None, None, -1250.0, 7.0, 8.0]
    assert f[1].form_id == 3 and f[1].bank_id == 2
    assert f[1].data_point_signature == f[2].data_point_signature
    expected = json.dumps(dict(sorted(DIMS.items())), separators=(",", ":"))
    assert f[1].data_point_signature == expected
    assert f[1].cell_signature == json.dumps(
        dict(sorted((k, v) for k, v in DIMS.items() if k != "entity")), separators=(",", ":"))
    assert f[3].MCB is None and '"eba_dim:MCB"' not in f[3].data_point_signature
    assert f[4].data_point_signature == json.dumps(dict(sorted(accented.items())),
                                                   separators=(",", ":"), ensure_ascii=True)
    assert (f[1].tab_value, f[1].x_axis_value, f[1].y_axis_value, f[1].info_count) == \
        ("BT.01.01.01", "010", "080", 1)
    assert f[4].tab_value is None and f[4].info_count == 0
    assert (f[5].tab_value, f[5].x_axis_value, f[5].info_count) == ("SHORT", "10", 2)
    assert f[1].period_ts.isoformat() == "2021-10-01T00:00:00"
    assert got[(2, 1)].form_id == 2 and got[(2, 1)].RPR is None
    assert '"eba_dim:RPR"' in got[(2, 1)].data_point_signature
    assert got[(3, 1)].form_id == 1
    assert got[(4, 1)].bank_id == 3 and got[(4, 1)].Base is None
    assert (5, 1) not in got and (6, 1) not in got and (7, 1) not in got
    reasons = {(r.filing_id, r.position, r.reason) for r in quarantine(described).collect()}
    assert (1, 1, "bad_value") in reasons and (1, 4, "no_cell") in reasons
    assert (1, 5, "extra_cell_info") in reasons and (4, 1, "no_period") in reasons


@pytest.mark.parametrize("name,bank", [("BANK10_bt", 10), ("other_bt", 3), ("BANK_BANK5", 3),
                                       ("xBANK007", 7), ("BANK1", 1)])
def test_bank_from_file_name(spark, name, bank):
    from pyspark.sql import functions as F

    from filingstat.functions.codes import bank_id
    assert spark.createDataFrame([(name,)], "n string").select(
        bank_id(F.col("n"))).first()[0] == bank


def test_a_batch_of_filings_is_parsed_in_small_pieces():
    """Memory follows one piece, however many filings Spark hands over at once."""
    body = doc({f"f{i}": fact(str(i)) for i in range(100)})
    bodies = [body, None, "", "no JSON", *[body] * 40, "x" * (2 * PIECE_CHARS), body]
    pieces = list(parse_in_pieces(iter([pd.Series(bodies), pd.Series([body])])))
    assert [row for piece in pieces for row in piece["fact_count"].isna()] == [
        parse_document(b)["fact_count"] is None for b in [*bodies, body]]
    assert max(piece["fact_count"].sum() for piece in pieces) <= 100 * PIECE_CHARS / len(body)
