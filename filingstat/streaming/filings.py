"""Streaming jobs over the landing table of incoming filings.

Filings are read with Structured Streaming from a folder of Parquet files holding
``filing`` rows; micro-batches follow the order in which files land. Each job
keeps its progress in a Spark checkpoint folder, so a stopped job resumes after
the last committed batch.

Batch outputs are written with ``foreachBatch`` into folders named by batch id and
overwritten on replay: a batch that is re-run after a failure replaces its own
earlier, possibly partial, output instead of adding to it. Together with the
checkpoint this makes every filing count exactly once across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingstat.operators.facts import describe_facts, explode_facts
from filingstat.operators.joins import enrich
from filingstat.operators.keys import (HIGH_WATER_COLUMNS, high_water, prefix_offsets,
                                      read_high_water)
from filingstat.plans.ingest import load_facts, reject_report, submission_rows, value_rows
from filingstat.session import hadoop_path, path_exists
from filingstat.sources.filings import scan_filings
from filingstat.sources.tables import FILING_SCHEMA, table_path

BATCH = "load_batch"


def read_filing_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None,
                       glob: str | None = None) -> DataFrame:
    """A stream of ``filing`` rows from the Parquet files landing under ``landing``."""
    reader = spark.readStream.schema(FILING_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(landing)


def read_table_stream(spark: SparkSession, base: str) -> DataFrame:
    """A stream of the ``filing`` table below ``base``, a folder of files or a single one."""
    path = table_path(base, "filing")
    fs, hpath = hadoop_path(spark, path)
    if fs.getFileStatus(hpath).isDirectory():
        return read_filing_stream(spark, path)
    return read_filing_stream(spark, base, glob=hpath.getName())


def _batch_path(table: str, batch_id: int) -> str:
    return f"{table}/{BATCH}={batch_id}"


def _earlier_batches(spark: SparkSession, table: str, batch_id: int) -> DataFrame | None:
    """Rows written by batches before ``batch_id`` (replays of it excluded)."""
    if not path_exists(spark, table):
        return None
    return spark.read.parquet(table).where(F.col(BATCH) < batch_id)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---- continuous ingestion ---------------------------------------------------

def _batch_marks(spark: SparkSession, store: str, batch_id: int,
                 base_marks: tuple[int, int, int]) -> tuple[int, int, int]:
    """Id counters before ``batch_id``: the stored ones, raised by earlier batches.

    Each batch leaves one row with the greatest ids so far, so only the row of the batch
    before is read.
    """
    before = _batch_path(f"{store}/_marks", batch_id - 1)
    if not path_exists(spark, before):
        return base_marks
    row = spark.read.parquet(before).first()
    return tuple(max(base, int(row[c])) for base, c in zip(base_marks, HIGH_WATER_COLUMNS))


def ingest_batch(batch: DataFrame, batch_id: int, store: str, base_marks: tuple[int, int, int],
                 bank: DataFrame, bank_group: DataFrame, form: DataFrame) -> None:
    """Load one micro-batch of filings into the tables under ``store``.

    Ids continue from the stored counters (``base_marks``) raised by the ids of
    earlier batches. Value rows are written before fact rows; rejected filings, a
    load log (filing id with its fact ids) and the batch's id marks go along.
    Everything is written to this batch's own folders, so a replay overwrites it.
    """
    spark = batch.sparkSession
    marks = _batch_marks(spark, store, batch_id, base_marks)
    scanned = scan_filings(batch).persist()
    try:
        facts = load_facts(scanned, marks, bank, bank_group, form).persist()
        value_rows(facts).write.mode("overwrite").parquet(
            _batch_path(f"{store}/submission_value", batch_id))
        submission_rows(facts).write.mode("overwrite").parquet(
            _batch_path(f"{store}/submission", batch_id))
        facts.select(*LOAD_LOG_COLUMNS).write.mode("overwrite").parquet(
            _batch_path(f"{store}/load_log", batch_id))
        reject_report(scanned).write.mode("overwrite").parquet(
            _batch_path(f"{store}/filing_reject", batch_id))
        reached = [F.greatest(F.coalesce(c, F.lit(0)), F.lit(mark)).alias(c)
                   for c, mark in zip(HIGH_WATER_COLUMNS, marks)]
        high_water(facts).select(*reached).write.mode("overwrite").parquet(
            _batch_path(f"{store}/_marks", batch_id))
        facts.unpersist()
    finally:
        scanned.unpersist()


LOAD_LOG_COLUMNS = ("filing_id", "bank_id", "form_id", "reference_date", "data_point_signature",
                    "tab_value", "x_axis_value", "y_axis_value", "numeric_position",
                    "submission_id")


def stream_ingest(stream: DataFrame, store: str, checkpoint: str, stored_values: DataFrame,
                  bank: DataFrame, bank_group: DataFrame, form: DataFrame,
                  available_now: bool = True):
    """Load filings continuously as they land; returns the streaming query.

    The stored counters are read once when the query starts. With
    ``available_now`` the query loads everything present and stops.
    """
    base_marks = read_high_water(stored_values)
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: ingest_batch(df, bid, store, base_marks,
                                                         bank, bank_group, form)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_load_log(spark: SparkSession, store: str) -> DataFrame:
    """Every fact loaded by the stream so far, with its filing and fact id."""
    return spark.read.parquet(f"{store}/load_log").select(*LOAD_LOG_COLUMNS)


# ---- bank-group totals kept current -----------------------------------------

TOTAL_KEY = ("bank_group", "reference_date", "tab_value", "x_axis_value", "y_axis_value")


def group_totals(stream: DataFrame, bank: DataFrame, bank_group: DataFrame) -> DataFrame:
    """Running totals of streamed facts per bank group, date and form cell.

    A stateful streaming aggregate: Spark keeps one row of state per group in its
    checkpointed state store, so each batch only adds its own facts.
    """
    facts = describe_facts(explode_facts(scan_filings(stream)))
    rows = enrich(facts, bank, bank_group)
    return rows.groupBy(*TOTAL_KEY).agg(
        F.sum("numeric_position").alias("total"), F.count("*").alias("n_facts"))


def stream_group_totals(stream: DataFrame, out: str, checkpoint: str, bank: DataFrame,
                        bank_group: DataFrame, available_now: bool = True):
    """Keep ``group_totals`` current under ``out``; returns the streaming query.

    After every batch the complete totals are written as a new version folder,
    so readers always see one whole version (see :func:`read_group_totals`).
    """
    totals = group_totals(stream, bank, bank_group)

    def publish(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(_batch_path(out, batch_id))

    writer = (totals.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(publish))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_group_totals(spark: SparkSession, out: str) -> DataFrame:
    """The latest complete version of the streamed bank-group totals.

    Version folders are listed (one entry per batch) and only the newest is read.
    """
    fs, hpath = hadoop_path(spark, out)
    prefix = f"{BATCH}="
    versions = [int(st.getPath().getName()[len(prefix):]) for st in fs.listStatus(hpath)
                if st.isDirectory() and st.getPath().getName().startswith(prefix)]
    latest = spark.read.parquet(_batch_path(out, max(versions)))
    return latest.select(*TOTAL_KEY, "total", "n_facts")


# ---- daily arrivals ---------------------------------------------------------

# A filing received this long before the latest earlier-numbered one is late.
LATE_AFTER_HOURS = 24


def arrivals_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """Count one micro-batch of arrivals per day, marking late filings.

    A filing is late when it was received more than 24 hours before the latest
    receipt among filings with smaller ids. The latest receipt seen so far is
    carried from batch to batch in a one-row state file per batch.
    """
    spark = batch.sparkSession
    earlier = _earlier_batches(spark, f"{out}/_state", batch_id)
    carried = None
    if earlier is not None:
        carried = earlier.agg(F.max("max_received")).first()[0]
    meta = scan_filings(batch).select("filing_id", "received_at", "accepted")
    # Latest receipt among smaller ids: a distributed running maximum.
    prior = F.col("offset")
    if carried is not None:
        prior = F.greatest(prior, F.lit(carried).cast("timestamp_ntz"))
    ranked = prefix_offsets(meta, ["filing_id"], "received_at", how="max")
    marked = ranked.withColumn("_prior", prior).withColumn(
        "late", F.coalesce(F.col("received_at") < F.col("_prior")
                          - F.make_dt_interval(hours=F.lit(LATE_AFTER_HOURS)), F.lit(False)))
    marked = marked.persist()
    try:
        counts = marked.groupBy(F.to_date("received_at").alias("day")).agg(
            F.count("*").alias("n_filings"),
            F.count_if("late").alias("n_late"),
            F.count_if("accepted").alias("n_accepted"))
        counts.write.mode("overwrite").parquet(_batch_path(f"{out}/counts", batch_id))
        state = marked.agg(F.max("received_at").alias("max_received"))
        if carried is not None:
            state = state.select(F.greatest(F.col("max_received"),
                                            F.lit(carried).cast("timestamp_ntz"))
                                 .alias("max_received"))
        state.write.mode("overwrite").parquet(_batch_path(f"{out}/_state", batch_id))
    finally:
        marked.unpersist()


def stream_arrivals(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Count arrivals per day as filings stream in; returns the streaming query."""
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: arrivals_batch(df, bid, out)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_arrivals(spark: SparkSession, out: str) -> DataFrame:
    """Daily arrival counts summed over all batches so far."""
    counts = spark.read.parquet(f"{out}/counts")
    return counts.groupBy("day").agg(*[F.sum(c).cast("bigint").alias(c)
                                       for c in ("n_filings", "n_late", "n_accepted")])


def run_to_end(query) -> None:
    """Wait for an available-now streaming query to finish, raising its error."""
    _run(query)

