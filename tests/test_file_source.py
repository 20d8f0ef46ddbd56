"""Filings read from a folder of JSON files and loaded into an empty store.

The files are made up for the test, including a truncated one.
"""

from __future__ import annotations

import json
import os
import tempfile

from filingstat.plans import ingest
from filingstat.sources.filings import read_filing_files, scan_filings
from filingstat.sources.model import seed_bank_groups, seed_banks, seed_forms


def _write(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_folder_load_starts_ids_at_one(spark):
    landing = tempfile.mkdtemp(prefix="landing-pb-")
    fact = {"value": "10", "dimensions": {"concept": "c", "period": "2021-04-01T00:00:00",
                                          "entity": "e"},
            "cfl:extendedDataPointInfo": [{"table": "tab/BT.01.01.01", "x": "010", "y": "010"}]}
    _write(landing, "2021-Q2/BANK2_bt_2021-04.json", json.dumps({"facts": {"a": fact, "b": fact}}))
    _write(landing, "2021-Q2/BANK5_dq_2021-04.json", json.dumps({"facts": {"a": fact}}))
    _write(landing, "2021-Q2/BANK6_bt_2021-04.json", '{"facts": {"a": ')
    filings = read_filing_files(spark, landing)
    assert sorted(r.filing_id for r in filings.collect()) == [1, 2, 3]
    scanned = {r.file_name: (r.accepted, r.fact_count) for r in scan_filings(filings).collect()}
    assert scanned == {"BANK2_bt_2021-04.json": (True, 2), "BANK5_dq_2021-04.json": (True, 1),
                       "BANK6_bt_2021-04.json": (False, None)}
    store = tempfile.mkdtemp(prefix="store-")
    counts = ingest.ingest(spark, filings, store, seed_banks(spark), seed_bank_groups(spark),
                           seed_forms(spark))
    assert counts == {"facts": 3, "rejected": 1}
    sub = ingest.read_store_table(spark, store, "submission").collect()
    assert sorted(r.submission_id for r in sub) == [1, 2, 3]
    # The folder name holds 'pb' but only the file name decides the form.
    assert {(r.bank_id, r.form_id, r.bank_group, r.form_name) for r in sub} == \
        {(2, 3, "PBBK", "BT"), (5, 1, "PBNB", "DQ")}
    assert all(r.reference_date == "2021-04-01T00:00:00" for r in sub)
