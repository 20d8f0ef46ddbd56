"""Stored flash reports and the aggregation history.

Reports are stored as Parquet tables partitioned by ``reference_date``. A refresh
fingerprints the facts of every reporting date (row count plus an order-free sum
of row hashes over facts, amounts and current bank groups) and recomputes only
the dates whose fingerprint changed since the last run. The new dates are staged
in a fresh folder and then swapped in with a dynamic partition overwrite, so a
reader sees either the old or the new version of each date.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filingstat.operators.joins import enrich, fact_value_join
from filingstat.plans import reports
from filingstat.plans.aggregates import history_rows
from filingstat.plans.ingest import date_key, write_by_date
from filingstat.session import hadoop_path, path_exists
from filingstat.sources.tables import AGGREGATION_SCHEMA

REPORTS = ("bank_group_report", "box_code_report", "country_report")
FINGERPRINTS = "_report_fingerprints"
# False in the row that marks a date as written.
LIVE = "_live"


def date_fingerprints(submission: DataFrame, values: DataFrame, bank: DataFrame,
                      bank_group: DataFrame) -> DataFrame:
    """Per reporting date: row count and an order-free hash sum of what reports read."""
    facts = enrich(submission.select(*reports.FACT_K, "submission_id", "bank_id", "country_id"),
                   bank, bank_group)
    rows = fact_value_join(facts, values)
    row_hash = F.xxhash64(*[F.col(c) for c in rows.columns])
    return rows.groupBy("reference_date").agg(
        F.count("*").alias("n"), F.sum(row_hash.cast("decimal(38,0)")).alias("h"))


def changed_dates(current: DataFrame, previous: DataFrame | None) -> DataFrame:
    """Dates whose fingerprint differs from the last run, or that are new or gone."""
    if previous is None:
        return current.select("reference_date")
    joined = current.alias("c").join(
        previous.alias("p"),
        F.col("c.reference_date").eqNullSafe(F.col("p.reference_date")), "full_outer")
    same = (F.col("c.n").eqNullSafe(F.col("p.n")) & F.col("c.h").eqNullSafe(F.col("p.h")))
    return joined.where(~same).select(
        F.coalesce(F.col("c.reference_date"), F.col("p.reference_date")).alias("reference_date"))


def _write_dates(spark: SparkSession, report: DataFrame, dates: list[str | None], path: str,
                 staging: str) -> None:
    """Replace the given dates in the report table at ``path`` and leave the others alone.

    The new rows are staged first and then swapped in date by date. Every date gets a
    marker row as well, so a date without any facts left replaces its old rows too. Texts that
    are no date share a folder and are replaced together.
    """
    markers = spark.createDataFrame([(date, False) for date in dates], f"reference_date string, {LIVE} boolean")
    folders = {row[0] for row in markers.select(date_key(F.col("reference_date"))).distinct().collect()}
    on_dates = F.col("reference_date").isin([date for date in dates if date is not None])
    if None in dates:
        on_dates = on_dates | F.col("reference_date").isNull()
    if "other" in folders:
        on_dates = on_dates | (date_key(F.col("reference_date")) == "other")
    report.where(on_dates).withColumn(LIVE, F.lit(True)).unionByName(
        markers, allowMissingColumns=True).write.parquet(staging)
    write_by_date(spark.read.parquet(staging), path, "overwrite")


def refresh_reports(spark: SparkSession, store: str, submission: DataFrame,
                    values: DataFrame, bank: DataFrame, bank_group: DataFrame,
                    as_of: str = reports.PINNED_DATE) -> list[str]:
    """Store or refresh the three flash reports under ``store``.

    The bank-group report covers all dates; box-code and country reports the date
    ``as_of``, which may differ from one run to the next. Only changed dates are
    rewritten. Returns the dates whose facts changed.

    The changed dates (one per reporting date, a calendar-bounded list) are
    collected before anything is written, since the fingerprints they come from
    are replaced at the end of the run.
    """
    fp_path = f"{store}/{FINGERPRINTS}"
    staging = f"{store}/_staging/{uuid.uuid4().hex}"
    date_fingerprints(submission, values, bank, bank_group).withColumn("as_of", F.lit(as_of)) \
        .write.parquet(f"{staging}/{FINGERPRINTS}")
    current = spark.read.parquet(f"{staging}/{FINGERPRINTS}")
    previous = spark.read.parquet(fp_path) if path_exists(spark, fp_path) else None
    changed = [r[0] for r in changed_dates(current, previous).collect()]
    before = previous.select("as_of").first() if previous is not None else None
    of_one_date = {as_of} & set(changed) if before and before[0] == as_of else {as_of, *(before or ())}
    try:
        for name, dates, report in (
                ("bank_group_report", changed,
                 lambda: reports.bank_group_report(submission, values, bank, bank_group)),
                ("box_code_report", sorted(of_one_date),
                 lambda: reports.box_code_report(submission, values, as_of)),
                ("country_report", sorted(of_one_date),
                 lambda: reports.country_report(submission, values, as_of))):
            if dates:
                _write_dates(spark, report(), dates, f"{store}/{name}", f"{staging}/{name}")
        # Fingerprints are written last: a run that stops early is redone in full.
        current.write.mode("overwrite").parquet(fp_path)
        return changed
    finally:
        fs, hpath = hadoop_path(spark, staging)
        if fs.exists(hpath):
            fs.delete(hpath, True)


# The extra grouping column of each stored report.
REPORT_EXTRA = {"bank_group_report": ("bank_group", "string"),
                "box_code_report": None,
                "country_report": ("country_id", "int")}


def report_schema(name: str) -> T.StructType:
    """Declared schema of a stored report, in its usual column order."""
    fields = [T.StructField(c, T.DoubleType() if c == reports.SUM else T.StringType())
              for c in reports.report_columns()]
    extra = REPORT_EXTRA[name]
    if extra:
        fields.append(T.StructField(extra[0], T.IntegerType() if extra[1] == "int"
                                    else T.StringType()))
    return T.StructType(fields)


def read_report(spark: SparkSession, store: str, name: str) -> DataFrame:
    """A stored report with its declared schema (dates stay text); empty if no date had any facts."""
    schema = report_schema(name)
    if not path_exists(spark, f"{store}/{name}"):
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema.add(LIVE, "boolean")).parquet(f"{store}/{name}").where(LIVE)
            .select(*[c for c in schema.names if c != LIVE]))


def record_history(spark: SparkSession, store: str, loans: DataFrame, transit: DataFrame,
                   cycle_id: int, execution_time) -> DataFrame:
    """Append one cycle of named aggregate results to ``<store>/aggregation``.

    The table is created when absent; ids continue its greatest id (0 when empty).
    Returns the appended rows.
    """
    path = f"{store}/aggregation"
    existing = (spark.read.parquet(path) if path_exists(spark, path)
                else spark.createDataFrame([], AGGREGATION_SCHEMA))
    start = existing.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    rows = history_rows(loans, transit, cycle_id, execution_time, int(start))
    rows.write.mode("append").parquet(path)
    return rows
