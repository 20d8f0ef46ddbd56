"""Loading filings into the fact tables.

A load is one Spark plan over all filings: parse each document, explode its facts,
derive members, signatures, cell and amount, number the facts after the stored
counters, fill the lookups, and append ``submission_value`` then ``submission``.
Files are parsed in parallel; no fact passes through the driver.

Two entry points write:

* :func:`ingest` appends every fact of every accepted filing (a file delivered
  twice is loaded twice, so the two deliveries both count).
* :func:`upsert` replaces stored facts that share bank, form, period and signature
  with the incoming ones, rewriting only the reporting dates it touches.

The ``*_rows`` functions return the same rows without writing, for inspection.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filingstat.functions.values import DATE_PATTERN, DATETIME_PATTERN
from filingstat.operators.facts import describe_facts, explode_facts
from filingstat.operators.joins import enrich
from filingstat.operators.keys import attach_ids, filing_offsets, read_high_water
from filingstat.plans import running_report
from filingstat.session import hadoop_path, path_exists, reliable_checkpoint
from filingstat.sources.filings import scan_filings
from filingstat.sources.tables import (SUBMISSION_SCHEMA, SUBMISSION_VALUE_SCHEMA,
                                       table_path)

# Load attributes the filings do not carry; older loads wrote these values.
DEFAULT_ATTRIBUTES = {"currency_id": 1, "country_id": 1, "submission_period_id": 23}

# Partition column of the stored fact tables.
DATE_KEY = "date_key"

FACT_KEY = ("bank_id", "form_id", "reference_date", "data_point_signature")

INGEST_COLUMNS = (
    "submission_id", "submission_value_id", "submission_value_type_id", "filing_id",
    "bank_id", "bank_name", "bank_group", "form_id", "form_name", "reference_date",
    "data_point_signature", "Metrics", "Base", "CUD", "main_category", "CPS", "RCP",
    "RPR", "MCB", "tab_value", "x_axis_value", "y_axis_value", "numeric_position",
    "country_id", "currency_id", "submission_period_id",
)


def reject_report(scanned: DataFrame) -> DataFrame:
    """Filings a load cannot use, with the reason, so they can be resent.

    Reasons: ``not_json`` (not one valid JSON document), ``no_facts_object`` (JSON,
    but without an object member ``facts``) and ``empty`` (no facts).
    """
    return (scanned.where(F.col("reason").isNotNull())
            .select("filing_id", "file_path", "reason"))


def load_facts(scanned: DataFrame, marks: tuple[int, int, int], bank: DataFrame,
               bank_group: DataFrame, form: DataFrame,
               attributes: dict[str, int] | None = None) -> DataFrame:
    """Every fact of the accepted filings, numbered after ``marks`` and enriched.

    ``attributes`` overrides the load attributes the filings do not carry
    (``currency_id``, ``country_id``, ``submission_period_id``).
    """
    offsets = filing_offsets(scanned)
    numbered = scanned.where(F.col("accepted")).join(offsets, "filing_id")
    facts = attach_ids(describe_facts(explode_facts(numbered)), marks)
    facts = enrich(facts, bank, bank_group, form)
    return facts.withColumns({
        **{k: F.lit(v).cast("int") for k, v in {**DEFAULT_ATTRIBUTES, **(attributes or {})}.items()},
        "secondary_category": F.lit(None).cast("string"),
        "timestamp": F.lit(None).cast("timestamp_ntz"),
        "dimensions": F.col("cell_dimensions"),
    })


def ingest_rows(filing: DataFrame, submission_value: DataFrame, bank: DataFrame,
                bank_group: DataFrame, form: DataFrame) -> DataFrame:
    """The rows a load of ``filing`` would append, one per fact, both ids included."""
    scanned = reliable_checkpoint(scan_filings(filing))
    marks = read_high_water(submission_value)
    return load_facts(scanned, marks, bank, bank_group, form).select(*INGEST_COLUMNS)


def submission_rows(facts: DataFrame) -> DataFrame:
    """Loaded facts in the column order of ``submission``."""
    return facts.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                          for f in SUBMISSION_SCHEMA.fields])


def value_rows(facts: DataFrame, *extra: str) -> DataFrame:
    """Loaded amounts in the column order of ``submission_value``, then ``extra``."""
    cols = {f.name: F.col(f.name) for f in SUBMISSION_VALUE_SCHEMA.fields}
    cols["timestamp_sub"] = F.col("period_ts")
    return facts.select(*[cols[f.name].cast(f.dataType).alias(f.name)
                          for f in SUBMISSION_VALUE_SCHEMA.fields], *extra)


@contextmanager
def loader_lock(spark: SparkSession, store: str):
    """Hold ``<store>/_loader.lock`` while loading: one loader at a time.

    Creating the lock file fails when another loader holds it. The file names its
    application and start, so that a lock left by a killed loader can be told and
    removed by hand.
    """
    fs, path = hadoop_path(spark, f"{store}/_loader.lock")
    stream = fs.create(path, False)
    stream.writeBytes(f"{spark.sparkContext.applicationId} {datetime.now(timezone.utc).isoformat()}\n")
    stream.close()
    try:
        yield
    finally:
        fs.delete(path, False)


STORED_VALUE_SCHEMA = T.StructType(
    SUBMISSION_VALUE_SCHEMA.fields + [T.StructField("reference_date", T.StringType())])


def date_key(date: Column) -> Column:
    """The folder that holds a ``reference_date``: its own, or one for all that are not written as a date."""
    return (F.when(date.isNull(), "none").when(date.rlike(DATETIME_PATTERN) | date.rlike(DATE_PATTERN), F.concat(F.lit("d"), date))
            .otherwise("other"))


def write_by_date(rows: DataFrame, path: str, mode: str = "append") -> None:
    """Write rows into the folders of their ``reference_date``, see :func:`date_key`.

    ``overwrite`` replaces the folders that ``rows`` has anything for, as a whole. Rows are
    gathered by folder first, so a date gets few files; a large one is split over several tasks.
    """
    keyed = rows.withColumn(DATE_KEY, date_key(F.col("reference_date"))).hint("rebalance", F.col(DATE_KEY))
    keyed.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(DATE_KEY).parquet(path)


def read_store_table(spark: SparkSession, store: str, name: str) -> DataFrame:
    """A fact table of the store with its declared schema."""
    schema = SUBMISSION_SCHEMA if name == "submission" else STORED_VALUE_SCHEMA
    return spark.read.schema(schema).parquet(table_path(store, name)).select(*schema.names)


def _read_or_empty(spark: SparkSession, store: str, name: str, schema) -> DataFrame:
    if path_exists(spark, table_path(store, name)):
        return read_store_table(spark, store, name)
    return spark.createDataFrame([], schema)


def seed_store(submission: DataFrame, values: DataFrame, store: str) -> None:
    """Start a store with the facts and amounts of existing tables.

    An amount is filed under the date of its fact, or under none if it has no fact.
    """
    dates = submission.groupBy("submission_id").agg(F.min("reference_date").alias("reference_date"))
    write_by_date(values.select(*SUBMISSION_VALUE_SCHEMA.names).join(dates, "submission_id", "left")
                  .select(*STORED_VALUE_SCHEMA.names), table_path(store, "submission_value"))
    write_by_date(submission.select(*SUBMISSION_SCHEMA.names), table_path(store, "submission"))


def ingest(spark: SparkSession, filing: DataFrame, store: str, bank: DataFrame,
           bank_group: DataFrame, form: DataFrame,
           counters: DataFrame | None = None) -> dict[str, int]:
    """Append every accepted filing of ``filing`` to the tables under ``store``.

    Both tables are stored by the fact's ``reference_date``, so later upserts and report
    refreshes rewrite single dates. Value rows are appended first: reports start from
    ``submission``, so a load that stops half way leaves only unreachable amounts, and
    the counters never reuse an id. Ids continue those of the store's ``submission_value``
    and of ``counters``, a table with ids of the same kinds kept elsewhere. Rejected filings are
    appended to ``filing_reject``, and ``load_log`` tells which filing a fact came from.
    Returns row counts of what was written.
    """
    with loader_lock(spark, store):
        stored = _read_or_empty(spark, store, "submission_value", SUBMISSION_VALUE_SCHEMA)
        if counters is not None:
            stored = stored.unionByName(counters, allowMissingColumns=True)
        scanned = reliable_checkpoint(scan_filings(filing))
        facts = reliable_checkpoint(load_facts(scanned, read_high_water(stored), bank, bank_group, form))
        write_by_date(_stored_values(facts), table_path(store, "submission_value"))
        write_by_date(submission_rows(facts), table_path(store, "submission"))
        facts.select("submission_id", "filing_id").write.mode("append").parquet(table_path(store, "load_log"))
        rejects = reject_report(scanned).withColumn("load_time", F.current_timestamp())
        rejects.write.mode("append").parquet(table_path(store, "filing_reject"))
        return {"facts": facts.count(), "rejected": rejects.count()}


def read_loaded(spark: SparkSession, store: str) -> DataFrame:
    """Every fact that :func:`ingest` stored, with its amount and filing."""
    values = read_store_table(spark, store, "submission_value").drop("reference_date")
    log = spark.read.parquet(table_path(store, "load_log"))
    return (log.join(read_store_table(spark, store, "submission"), "submission_id")
            .join(values, "submission_id").select(*INGEST_COLUMNS))


def _stored_values(facts: DataFrame) -> DataFrame:
    """Value rows plus the fact's ``reference_date``, the store's partition column."""
    return value_rows(facts, "reference_date")


def latest_incoming(facts: DataFrame) -> DataFrame:
    """Among incoming facts that share a fact key keep the latest (greatest id).

    A grouped ``max_by`` keeps one candidate per key and task before the shuffle,
    so a key delivered very many times never gathers in one task.
    """
    others = [c for c in facts.columns if c not in FACT_KEY]
    latest = facts.groupBy(*FACT_KEY).agg(
        F.max_by(F.struct(*others), "submission_id").alias("_row"))
    return latest.select(*FACT_KEY, "_row.*").select(*facts.columns)


def _same_key(left: DataFrame, right: DataFrame):
    return [left[k].eqNullSafe(right[k]) for k in FACT_KEY]


def upsert_rows(submission: DataFrame, incoming: DataFrame) -> DataFrame:
    """The ``submission`` table after an upsert of ``incoming`` load rows.

    A stored row is dropped when an incoming fact has its key (NULL equals NULL);
    otherwise it is kept as it is, repeated rows included.
    """
    latest = latest_incoming(incoming)
    keys = latest.select(*FACT_KEY)
    kept = submission.join(keys, _same_key(submission, keys), "left_anti")
    return submission_rows(kept).unionByName(submission_rows(latest))


def upsert_load_rows(filing: DataFrame, submission: DataFrame, submission_value: DataFrame,
                     bank: DataFrame, bank_group: DataFrame, form: DataFrame) -> DataFrame:
    """The ``submission`` table after reloading ``filing`` without duplicating."""
    scanned = reliable_checkpoint(scan_filings(filing))
    marks = read_high_water(submission_value)
    incoming = load_facts(scanned, marks, bank, bank_group, form)
    return upsert_rows(submission, incoming)


def upsert(spark: SparkSession, filing: DataFrame, store: str, bank: DataFrame,
           bank_group: DataFrame, form: DataFrame, counters: DataFrame | None = None) -> dict[str, int]:
    """Reload ``filing`` into the store under ``store`` without duplicating facts.

    Both tables are partitioned by the fact's reporting date (see :func:`ingest`).
    Only dates touched by incoming facts are rewritten: their new version (stored
    rows without replaced facts, plus the incoming ones; likewise for value rows)
    is first staged in a fresh folder, then swapped in by a dynamic partition
    overwrite. Other dates are left untouched. Ids continue those of the store's
    ``submission_value`` and of ``counters``, as in :func:`ingest`. Rejected filings are
    appended to ``filing_reject``.

    If the store keeps a running report (:mod:`filingstat.plans.running_report`), the load's
    changes are added to it. A load that is killed between the tables and the report leaves its
    lock, and the report then has to be started anew.
    """
    with loader_lock(spark, store):
        submission = _read_or_empty(spark, store, "submission", SUBMISSION_SCHEMA)
        values = _read_or_empty(spark, store, "submission_value", STORED_VALUE_SCHEMA)
        scanned = reliable_checkpoint(scan_filings(filing))
        numbered = values if counters is None else values.unionByName(counters, allowMissingColumns=True)
        staging = f"{store}/_staging/{uuid.uuid4().hex}"
        try:
            incoming = reliable_checkpoint(latest_incoming(
                load_facts(scanned, read_high_water(numbered), bank, bank_group, form)))
            folders = incoming.select(date_key(F.col("reference_date")).alias("_folder")).distinct()

            def on_touched(df: DataFrame) -> DataFrame:
                return df.join(folders, date_key(df["reference_date"]) == folders["_folder"], "left_semi")

            touched = on_touched(submission)
            keys = incoming.select(*FACT_KEY)
            kept = touched.join(keys, _same_key(touched, keys), "left_anti")
            replaced = touched.join(kept.select("submission_id"), "submission_id", "left_anti")
            # Amounts first: ids are counted from them, so a stop in between reuses none.
            new = {
                "submission_value": on_touched(values).join(
                    replaced.select("submission_id"), "submission_id", "left_anti").select(*values.columns)
                .unionByName(_stored_values(incoming)),
                "submission": submission_rows(kept).unionByName(submission_rows(incoming)),
            }
            for name, rows in new.items():
                rows.write.parquet(f"{staging}/{name}")
            reported = running_report.is_kept(spark, store)
            if reported:
                gone = touched.join(keys, _same_key(touched, keys), "left_semi")
                running_report.signed_sums(gone, on_touched(values), -1).unionByName(
                    running_report.signed_sums(incoming, _stored_values(incoming))).write.parquet(f"{staging}/report")
            for name, rows in new.items():
                write_by_date(spark.read.schema(rows.schema).parquet(f"{staging}/{name}"),
                              table_path(store, name), "overwrite")
            if reported:
                running_report.publish_changes(spark, store, f"{staging}/report")
            rejects = reject_report(scanned).withColumn("load_time", F.current_timestamp())
            rejects.write.mode("append").parquet(table_path(store, "filing_reject"))
            return {"incoming": incoming.count(), "rejected": rejects.count()}
        finally:
            fs, staged_path = hadoop_path(spark, staging)
            if fs.exists(staged_path):
                fs.delete(staged_path, True)
