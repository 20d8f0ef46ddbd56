"""Streaming jobs give the batch result whatever the batch sizes, stops and restarts."""

from __future__ import annotations

import tempfile
import time

from pyspark.sql import functions as F

from filingstat.operators.facts import describe_facts, explode_facts
from filingstat.operators.joins import bank_groups
from filingstat.plans import ingest
from filingstat.sources.filings import scan_filings
from filingstat.sources.tables import Catalog
from filingstat.streaming import filings as streaming
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def _land(filing, folder, lo, hi, parts):
    """Land filings with ids in [lo, hi) as ``parts`` files, one after another in id order."""
    rows = filing.where((F.col("filing_id") >= lo) & (F.col("filing_id") < hi))
    ids = sorted(r[0] for r in rows.select("filing_id").collect())
    for chunk in range(parts):
        part = ids[chunk * len(ids) // parts:(chunk + 1) * len(ids) // parts]
        if part:
            rows.where(F.col("filing_id").isin(part)).coalesce(1).write.mode("append").parquet(folder)
            time.sleep(0.05)


def test_stream_ingest_with_restart_matches_batch_load(spark):
    c = Catalog(spark, data_dir("sf0.01"))
    landing, store = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="store-")
    ckpt = f"{store}/_ckpt"
    mid = c.filing.agg(F.percentile_approx("filing_id", 0.5)).first()[0]
    _land(c.filing, landing, 0, mid, 3)
    streaming.run_to_end(streaming.stream_ingest(
        streaming.read_filing_stream(spark, landing, files_per_batch=1), store, ckpt,
        c.submission_value, c.bank, c.bank_group, c.form))
    _land(c.filing, landing, mid, 1 << 62, 4)
    streaming.run_to_end(streaming.stream_ingest(
        streaming.read_filing_stream(spark, landing, files_per_batch=2), store, ckpt,
        c.submission_value, c.bank, c.bank_group, c.form))
    got = streaming.read_load_log(spark, store)
    batch = ingest.ingest_rows(c.filing, c.submission_value, c.bank, c.bank_group, c.form)
    cols = [x for x in streaming.LOAD_LOG_COLUMNS if x != "submission_id"]
    assert got.select(*cols).exceptAll(batch.select(*cols)).count() == 0
    assert batch.select(*cols).exceptAll(got.select(*cols)).count() == 0
    top = c.submission_value.agg(F.max("submission_id")).first()[0]
    ids = sorted(r[0] for r in got.select("submission_id").collect())
    assert ids == list(range(top + 1, top + 1 + len(ids)))


def test_stream_totals_and_arrivals_match_batch(spark):
    c = Catalog(spark, data_dir("sf0.01"))
    landing, out = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="out-")
    _land(c.filing, landing, 0, 1 << 62, 5)
    stream = streaming.read_filing_stream(spark, landing, files_per_batch=2)
    streaming.run_to_end(streaming.stream_group_totals(
        stream, f"{out}/totals", f"{out}/_c1", c.bank, c.bank_group))
    got = streaming.read_group_totals(spark, f"{out}/totals")
    facts = describe_facts(explode_facts(scan_filings(c.filing))).join(
        bank_groups(c.bank, c.bank_group), "bank_id", "left")
    expected = facts.groupBy(*streaming.TOTAL_KEY).agg(
        F.sum("numeric_position").alias("total"), F.count("*").alias("n_facts"))
    assert_same_rows(got.columns, got.collect(), expected.columns, expected.collect(), "totals")

    stream = streaming.read_filing_stream(spark, landing, files_per_batch=1)
    streaming.run_to_end(streaming.stream_arrivals(stream, f"{out}/arr", f"{out}/_c2"))
    arrivals = {r.day: (r.n_filings, r.n_late, r.n_accepted)
                for r in streaming.read_arrivals(spark, f"{out}/arr").collect()}
    rows = sorted(scan_filings(c.filing).select("filing_id", "received_at", "accepted").collect())
    brute, latest = {}, None
    for r in rows:
        late = latest is not None and (latest - r.received_at).total_seconds() > 24 * 3600
        n, k, a = brute.get(r.received_at.date(), (0, 0, 0))
        brute[r.received_at.date()] = (n + 1, k + int(late), a + int(r.accepted))
        latest = r.received_at if latest is None else max(latest, r.received_at)
    assert arrivals == brute
