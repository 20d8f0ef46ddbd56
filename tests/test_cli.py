"""The command line lists every job and writes a job's result."""

from __future__ import annotations

import tempfile

from filingstat.__main__ import available_jobs, main
from tests.conftest import data_dir


def test_every_job_is_listed():
    names = set(available_jobs())
    assert {"bank_group_report", "filing_ingest", "fact_value_join",
            "filing_stream_ingest", "value_anomaly_model"} <= names
    assert len(names) >= 66


def test_cli_writes_a_result(spark, capsys):
    assert main(["--list"]) == 0
    assert "box_code_report" in capsys.readouterr().out
    out = tempfile.mkdtemp(prefix="cli-") + "/report"
    assert main(["box_code_report", data_dir("sf0.001"), out]) == 0
    written = spark.read.parquet(out)
    assert written.count() > 0 and "sum_numeric_position" in written.columns
