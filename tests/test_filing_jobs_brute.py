"""Filing-level jobs against a brute-force Python reading of the same documents."""

from __future__ import annotations

import datetime as dt
import json
import re

import duckdb
import pytest

from filingstat import jobs
from tests.conftest import data_dir

NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")
MEMBERS = {"period": "reference_date", "concept": "Metrics", "eba_dim:BAS": "Base",
           "boe_dim:CUD": "CUD", "eba_dim:MCY": "main_category", "eba_dim:CPS": "CPS",
           "eba_dim:RCP": "RCP", "eba_dim:RPR": "RPR", "eba_dim:MCB": "MCB"}


def _load(body):
    """(verdict, facts) where facts is the ordered list of (key, fact dict)."""
    try:
        doc, end = json.JSONDecoder(object_pairs_hook=lambda p: p).raw_decode(body)
    except ValueError:
        return "not_json", None
    if body[end:].strip(" \t\n\r"):
        return "not_json", None
    if not isinstance(doc, list):
        return "no_facts_object", None
    facts = dict(doc).get("facts")
    if not isinstance(facts, list):
        return "no_facts_object", None
    return ("empty" if not facts else None), [(k, dict(v) if isinstance(v, list) else v)
                                                for k, v in facts]


def _brute(base):
    rows = duckdb.sql(f"SELECT filing_id, file_path, body FROM read_parquet('{base}/filing.parquet')").fetchall()
    scans, facts = {}, {}
    for fid, path, body in rows:
        reason, fs = _load(body)
        name = path.rsplit("/", 1)[-1]
        scans[fid] = (reason, None if fs is None else len(fs), name)
        for pos, (key, f) in enumerate(fs or [], start=1):
            dims = dict(f.get("dimensions")) if isinstance(f.get("dimensions"), list) else None
            info = f.get("cfl:extendedDataPointInfo") or []
            first = dict(info[0]) if info and isinstance(info[0], list) else {}
            facts[(fid, pos)] = (name, key, f.get("value"), dims, len(info), first)
    return scans, facts


@pytest.fixture(scope="module", params=["sf0.1", "odd"])
def case(request):
    base = data_dir(request.param)
    return base, *_brute(base)


def test_scan_and_rejects(spark, case):
    base, scans, _ = case
    got = {r.filing_id: (r.accepted, r.fact_count, r.file_name)
           for r in jobs.filing_scan(spark, base).collect()}
    assert got == {f: (reason in (None, "empty"), n, name) for f, (reason, n, name) in scans.items()}
    rejects = {r.filing_id: r.reason for r in jobs.filing_reject_report(spark, base).collect()}
    assert rejects == {f: reason for f, (reason, _, _) in scans.items() if reason}


def test_fact_level_jobs(spark, case):
    base, _, facts = case
    explode = {(r.filing_id, r.position): (r.fact_key, r.value_text)
               for r in jobs.fact_explode(spark, base).collect()}
    assert explode == {k: (v[1], v[2]) for k, v in facts.items()}

    dims = {(r.filing_id, r.position): r for r in jobs.dimension_flatten(spark, base).collect()}
    sigs = {(r.filing_id, r.position): r for r in jobs.data_point_signature(spark, base).collect()}
    cells = {(r.filing_id, r.position): r for r in jobs.cell_info_flatten(spark, base).collect()}
    casts = {(r.filing_id, r.position): r for r in jobs.value_cast(spark, base).collect()}
    assert set(dims) == set(sigs) == set(cells) == set(casts) == set(facts)
    for k, (name, _, value, d, n_info, first) in facts.items():
        d = d or {}
        pb = "pb" in name
        for key, column in MEMBERS.items():
            want = None if (column == "RPR" and pb) else d.get(key)
            assert dims[k][column] == want, (k, column)
        kept = {a: b for a, b in d.items() if b is not None}
        assert sigs[k].data_point_signature == json.dumps(dict(sorted(kept.items())), separators=(",", ":"))
        kept.pop("entity", None)
        assert sigs[k].cell_signature == json.dumps(dict(sorted(kept.items())), separators=(",", ":"))
        table = first.get("table")
        assert cells[k].tab_value == (table[-11:] if table else None)
        assert (cells[k].x_axis_value, cells[k].y_axis_value, cells[k].info_count) == \
            (first.get("x"), first.get("y"), n_info)
        text = value.strip() if isinstance(value, str) else None
        want = float(text) if text is not None and NUMBER.fullmatch(text) else None
        assert casts[k].numeric_position == want, k
        period = d.get("period")
        want_ts = None
        if period and re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}", period):
            want_ts = dt.datetime.fromisoformat(period)
        elif period and re.fullmatch(r"\d{4}-\d{2}-\d{2}", period):
            want_ts = dt.datetime.fromisoformat(period)
        assert casts[k].period_ts == want_ts, k


def test_quarantine_and_period_mismatch(spark, case):
    base, _, facts = case
    got = {(r.filing_id, r.position, r.reason) for r in jobs.fact_quarantine(spark, base).collect()}
    want = set()
    mism = set()
    for (fid, pos), (name, _, value, d, n_info, first) in facts.items():
        d = d or {}
        text = value.strip() if isinstance(value, str) else None
        if text is None or not NUMBER.fullmatch(text):
            want.add((fid, pos, "bad_value"))
        if first.get("table") is None:
            want.add((fid, pos, "no_cell"))
        if d.get("period") is None:
            want.add((fid, pos, "no_period"))
        if d.get("concept") is None:
            want.add((fid, pos, "no_concept"))
        if n_info > 1:
            want.add((fid, pos, "extra_cell_info"))
        m = re.search(r"\d{4}-\d{2}", name)
        fact_period = d.get("period")[:7] if d.get("period") is not None else None
        if m and fact_period != m.group(0):
            mism.add((fid, pos, m.group(0), fact_period))
    assert got == want
    got_m = {(r.filing_id, r.position, r.name_period, r.fact_period)
             for r in jobs.filing_period_mismatch(spark, base).collect()}
    assert got_m == mism


def _mode(counter):
    if not counter:
        return None
    best = max(counter.values())
    return min(k for k, v in counter.items() if v == best)


def test_filing_entity_check(spark, case):
    import collections
    base, scans, facts = case
    per_filing = collections.defaultdict(collections.Counter)
    for (fid, _), (_, _, _, d, _, _) in facts.items():
        entity = (d or {}).get("entity")
        if entity is not None:
            per_filing[fid][entity] += 1
    per_bank = collections.defaultdict(collections.Counter)
    for bank, sig in duckdb.sql(f"SELECT bank_id, data_point_signature FROM "
                                f"read_parquet('{base}/submission.parquet')").fetchall():
        try:
            parsed = json.loads(sig) if sig is not None else None
        except ValueError:
            parsed = None
        if isinstance(parsed, dict) and isinstance(parsed.get("entity"), str):
            per_bank[bank][parsed["entity"]] += 1
    want = set()
    for fid, (reason, n, name) in scans.items():
        if reason is not None or not n:
            continue
        m = re.search(r"BANK", name)
        digits = re.match(r"[0-9]+", name[m.end():]) if m else None
        bank = int(digits.group(0)) if digits else 3
        got_f, got_e = _mode(per_filing[fid]), _mode(per_bank[bank])
        if got_f is None or got_e is None or got_f != got_e:
            want.add((fid, bank, got_f, got_e))
    got = {(r.filing_id, r.bank_id, r.filing_entity, r.expected_entity)
           for r in jobs.filing_entity_check(spark, base).collect()}
    assert got == want


def test_conflicting_facts_within_one_filing(spark):
    from filingstat.operators.quality import conflicting_facts
    rows = [(1, "a", 5.0), (1, "a", 5.0), (1, "b", 5.0), (1, "b", None), (1, "c", 1.0), (1, "c", 2.0),
            (2, "a", 6.0), (2, "d", None), (2, "d", None), (2, None, 1.0), (2, None, 2.0)]
    facts = spark.createDataFrame(rows, "filing_id long, data_point_signature string, numeric_position double")
    assert sorted(map(tuple, conflicting_facts(facts).collect())) == [
        (1, "b", 2, 1, 5.0, 5.0), (1, "c", 2, 2, 1.0, 2.0)]
