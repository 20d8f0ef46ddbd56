"""Ready-to-run jobs: each takes a session and the folder holding the stored tables
(``<base>/<table>.parquet``) and returns the job's result as a DataFrame.

These bind the library's operators to the standard tables with their default
parameters. Jobs that must write (report refresh, history, upsert) write into a
fresh folder under the session's shared checkpoint folder unless given a store.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingstat.functions.codes import bank_id, file_name, form_id
from filingstat.operators import facts as facts_ops
from filingstat.operators import anomaly, codings, quality, repair, stats, versions
from filingstat.operators.joins import enrich, fact_value_join
from filingstat.operators.keys import (attach_ids, filing_offsets, high_water, prefix_offsets,
                                      read_high_water)
from filingstat.plans import aggregates, dimensions, estimates, ingest, publication, refresh, reports, running_report, vintages
from filingstat.session import checkpoint_dir, reliable_checkpoint
from filingstat.streaming import filings as streaming
from filingstat.sources.filings import scan_filings
from filingstat.sources.tables import Catalog


def _cat(spark: SparkSession, base: str) -> Catalog:
    return Catalog(spark, base)


def scratch_store(spark: SparkSession) -> str:
    """A new folder under the shared checkpoint folder for jobs that write."""
    return f"{checkpoint_dir(spark)}/filingstat-store-{uuid.uuid4().hex}"


# ---- incoming filings -------------------------------------------------------

def _described(c: Catalog) -> DataFrame:
    return facts_ops.describe_facts(facts_ops.explode_facts(scan_filings(c.filing)))


def filing_scan(spark: SparkSession, base: str) -> DataFrame:
    """Every filing parsed once: accepted or not, and its number of facts."""
    return scan_filings(_cat(spark, base).filing).select(
        "filing_id", "file_path", "file_name", "accepted", "fact_count")


def filing_reject_report(spark: SparkSession, base: str) -> DataFrame:
    """Filings a load cannot use, with the reason."""
    return ingest.reject_report(scan_filings(_cat(spark, base).filing))


def form_classify(spark: SparkSession, base: str) -> DataFrame:
    """Each filing's form from its file name."""
    return _cat(spark, base).filing.select(
        "filing_id", form_id(file_name(F.col("file_path"))).alias("form_id"))


def bank_classify(spark: SparkSession, base: str) -> DataFrame:
    """Each filing's bank from its file name."""
    return _cat(spark, base).filing.select(
        "filing_id", bank_id(file_name(F.col("file_path"))).alias("bank_id"))


def fact_explode(spark: SparkSession, base: str) -> DataFrame:
    """One row per fact of every accepted filing, in document order."""
    return facts_ops.explode_facts(scan_filings(_cat(spark, base).filing)).select(
        "filing_id", "position", "fact_key", "value_text")


def dimension_flatten(spark: SparkSession, base: str) -> DataFrame:
    """The nine named member columns of every incoming fact."""
    return facts_ops.dimension_columns(_described(_cat(spark, base)))


def cell_info_flatten(spark: SparkSession, base: str) -> DataFrame:
    """Table code and x / y position of every incoming fact."""
    return facts_ops.cell_info(_described(_cat(spark, base)))


def data_point_signature(spark: SparkSession, base: str) -> DataFrame:
    """Signature and cell signature of every incoming fact."""
    return _described(_cat(spark, base)).select(
        "filing_id", "position", "data_point_signature", "cell_signature")


def value_cast(spark: SparkSession, base: str) -> DataFrame:
    """Amount and period timestamp of every incoming fact."""
    return _described(_cat(spark, base)).select(
        "filing_id", "position", "numeric_position", "period_ts")


def fact_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Incoming facts that load but cannot be reported properly, with the reason."""
    return facts_ops.quarantine(_described(_cat(spark, base)))


def filing_period_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Incoming facts whose period differs from the period in the file name."""
    return facts_ops.period_mismatch(_described(_cat(spark, base)))


def redelivered_filings(spark: SparkSession, base: str) -> DataFrame:
    """Files delivered more than once."""
    return quality.redelivered_filings(_cat(spark, base).filing)


def filing_entity_check(spark: SparkSession, base: str) -> DataFrame:
    """Filings whose filer entity differs from the one their bank usually reports."""
    c = _cat(spark, base)
    scanned = reliable_checkpoint(scan_filings(c.filing))
    described = facts_ops.describe_facts(facts_ops.explode_facts(scanned))
    return quality.filing_entity_check(described, scanned, c.submission)


def id_high_water(spark: SparkSession, base: str) -> DataFrame:
    """The stored id counters the next load continues from."""
    return high_water(_cat(spark, base).submission_value)


def surrogate_keys(spark: SparkSession, base: str) -> DataFrame:
    """Gap-free ids of incoming facts, continuing the stored counters."""
    c = _cat(spark, base)
    scanned = reliable_checkpoint(scan_filings(c.filing))
    marks = read_high_water(c.submission_value)
    numbered = scanned.where(F.col("accepted")).join(filing_offsets(scanned), "filing_id")
    return attach_ids(facts_ops.explode_facts(numbered), marks).select(
        "filing_id", "position", "submission_id", "submission_value_id",
        "submission_value_type_id")


def filing_ingest(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Load all filings into the fact tables of a store and return what it then holds.

    Ids continue the counters of the existing ``submission_value``.
    """
    c = _cat(spark, base)
    store = store or scratch_store(spark)
    ingest.ingest(spark, c.filing, store, c.bank, c.bank_group, c.form, c.submission_value)
    return ingest.read_loaded(spark, store)


def filing_upsert_load(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Reload all filings into a store of the existing facts; return its submission table."""
    c = _cat(spark, base)
    store = store or scratch_store(spark)
    ingest.seed_store(c.submission, c.submission_value, store)
    ingest.upsert(spark, c.filing, store, c.bank, c.bank_group, c.form)
    return ingest.read_store_table(spark, store, "submission")


# ---- stored facts -----------------------------------------------------------

def snapshot_pinned(spark: SparkSession, base: str,
                    as_of: str = reports.PINNED_DATE) -> DataFrame:
    """Stored facts of one reporting date."""
    return reports.snapshot(_cat(spark, base).submission, as_of).select(*_SNAPSHOT_COLUMNS)


_SNAPSHOT_COLUMNS = ("submission_id", "data_point_signature", "reference_date", "bank_id",
                     "form_id", "country_id", "Metrics", "CUD")


def snapshot_latest(spark: SparkSession, base: str) -> DataFrame:
    """Stored facts of the latest reporting date."""
    return reports.snapshot_latest(_cat(spark, base).submission).select(*_SNAPSHOT_COLUMNS)


def first_signature(submission: DataFrame) -> str | None:
    """Signature of the row with the least id among rows with a signature."""
    row = (submission.where(F.col("data_point_signature").isNotNull())
           .agg(F.min_by("data_point_signature", "submission_id")).first())
    return row[0]


def signature_lookup(spark: SparkSession, base: str, dps: str | None = None) -> DataFrame:
    """All stored facts carrying one signature, with their amounts."""
    c = _cat(spark, base)
    if dps is None:
        dps = first_signature(c.submission)
    facts = c.submission.where(F.col("data_point_signature") == F.lit(dps)).select(
        "submission_id", "bank_id", "reference_date", "data_point_signature")
    return fact_value_join(facts, c.submission_value,
                           ("numeric_position", "x_axis_value", "y_axis_value"))


def distinct_signatures(spark: SparkSession, base: str) -> DataFrame:
    """Signatures in use with their row counts."""
    return stats.distinct_signatures(_cat(spark, base).submission)


def fact_value_join_job(spark: SparkSession, base: str) -> DataFrame:
    """Each stored fact with its amount rows, keeping facts without any."""
    c = _cat(spark, base)
    facts = c.submission.select("submission_id", "bank_id", "reference_date",
                                "data_point_signature")
    return fact_value_join(facts, c.submission_value)


def submission_enrich(spark: SparkSession, base: str) -> DataFrame:
    """Each stored fact with its bank name, bank group and form name."""
    c = _cat(spark, base)
    return enrich(c.submission.select("submission_id", "bank_id", "form_id"),
                  c.bank, c.bank_group, c.form).select(
        "submission_id", "bank_id", "bank_name", "bank_group", "form_id", "form_name")


def box_code_report(spark: SparkSession, base: str,
                    as_of: str = reports.PINNED_DATE) -> DataFrame:
    """Box-code flash report: total per data point and form cell on one date."""
    c = _cat(spark, base)
    return reports.box_code_report(c.submission, c.submission_value, as_of)


def box_code_report_latest(spark: SparkSession, base: str) -> DataFrame:
    """Box-code flash report on the latest reporting date of the whole table."""
    c = _cat(spark, base)
    return reports.box_code_report_latest(c.submission, c.submission_value)


def bank_group_report(spark: SparkSession, base: str) -> DataFrame:
    """Bank-group flash report: total per data point, form cell and bank group."""
    c = _cat(spark, base)
    return reports.bank_group_report(c.submission, c.submission_value, c.bank, c.bank_group)


def bank_group_report_current(spark: SparkSession, base: str) -> DataFrame:
    """Bank-group flash report counting only the current version of each fact."""
    c = _cat(spark, base)
    return reports.bank_group_report_current(c.submission, c.submission_value, c.bank,
                                             c.bank_group)


def median_load_id(submission: DataFrame) -> int:
    """The median distinct ``submission_id`` (the lower one for an even count), 0 if there is none.

    Exact and distributed: ids are numbered by a range-partitioned prefix sum and
    only the id at the middle rank is collected.
    """
    ids = submission.where(F.col("submission_id").isNotNull()) \
        .select("submission_id").distinct().withColumn("_one", F.lit(1))
    ranked = prefix_offsets(ids, ["submission_id"], "_one")
    n = ranked.count()
    middle = (n + 1) // 2
    row = ranked.where(F.col("offset") == middle - 1).first()
    return row["submission_id"] if row else 0


def bank_group_report_as_of_load(spark: SparkSession, base: str,
                                 as_of_id: int | None = None) -> DataFrame:
    """Bank-group flash report as it stood after a load (default: the median load)."""
    c = _cat(spark, base)
    if as_of_id is None:
        as_of_id = median_load_id(c.submission)
    return reports.bank_group_report_as_of_load(c.submission, c.submission_value, c.bank,
                                                c.bank_group, as_of_id)


def country_report(spark: SparkSession, base: str,
                   as_of: str = reports.PINNED_DATE) -> DataFrame:
    """Country flash report: total per data point, form cell and country on one date."""
    c = _cat(spark, base)
    return reports.country_report(c.submission, c.submission_value, as_of)


def country_group_report(spark: SparkSession, base: str,
                         as_of: str = reports.PINNED_DATE) -> DataFrame:
    """Country flash report rolled up to country groups."""
    c = _cat(spark, base)
    return reports.country_group_report(
        reports.country_report(c.submission, c.submission_value, as_of),
        c.country, c.country_group)


def cross_bank_total(spark: SparkSession, base: str,
                     as_of: str = reports.PINNED_DATE) -> DataFrame:
    """One total per cell signature across all banks on one date."""
    c = _cat(spark, base)
    return reports.cross_bank_total(c.submission, c.submission_value, as_of)


def report_reconciliation(spark: SparkSession, base: str,
                          as_of: str = reports.PINNED_DATE) -> DataFrame:
    """Check the box-code, bank-group and country reports agree on one date."""
    c = _cat(spark, base)
    return reports.report_reconciliation(c.submission, c.submission_value, c.bank,
                                         c.bank_group, as_of)


def reload_inflation(spark: SparkSession, base: str) -> DataFrame:
    """Bank-group report groups inflated by reloads, against current versions only."""
    c = _cat(spark, base)
    s, v = c.submission, c.submission_value
    diff = reports.compare_reports(
        reports.bank_group_report(s, v, c.bank, c.bank_group),
        reports.bank_group_report_current(s, v, c.bank, c.bank_group),
        ("all_sum", "current_sum"))
    return diff.select("reference_date", "data_point_signature", "all_sum", "current_sum",
                       "excess", *reports.K[2:], "bank_group")


def observation_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Distinct stored observations, so a file loaded twice counts once."""
    c = _cat(spark, base)
    return stats.observation_dedup(c.submission, c.submission_value)


def dedup_signature_total(spark: SparkSession, base: str, dps: str | None = None) -> DataFrame:
    """Total per reporting date and signature over distinct observations.

    With ``dps`` only that signature is totalled: a spot check of one data point.
    """
    c = _cat(spark, base)
    submission = c.submission
    if dps is not None:
        submission = submission.where(F.col("data_point_signature") == F.lit(dps))
    return stats.dedup_signature_total(stats.observation_dedup(submission, c.submission_value))


def _bank_group_report(c: Catalog) -> DataFrame:
    return reports.bank_group_report(c.submission, c.submission_value, c.bank, c.bank_group)


def member_selection(spark: SparkSession, base: str,
                     selector: aggregates.Selector | None = None) -> DataFrame:
    """Bank-group report rows matching a member selection (default: the loans one)."""
    if selector is None:
        selector = aggregates.LOANS_SELECTOR
    return aggregates.select_members(_bank_group_report(_cat(spark, base)), selector)


def loans_to_local_authorities(spark: SparkSession, base: str) -> DataFrame:
    """Bank-group report rows for sterling lending to UK local authorities."""
    return aggregates.loans_to_local_authorities(_bank_group_report(_cat(spark, base)))


def loans_total_by_group(spark: SparkSession, base: str) -> DataFrame:
    """Sterling lending to UK local authorities per bank group and date."""
    return aggregates.loans_total_by_group(
        aggregates.loans_to_local_authorities(_bank_group_report(_cat(spark, base))))


def _factors(c: Catalog) -> tuple[float, float]:
    found = aggregates.factor_values(c.factor, (aggregates.TRANSIT_ADD, aggregates.TRANSIT_SUB))
    return found[aggregates.TRANSIT_ADD], found[aggregates.TRANSIT_SUB]


def transit_deductions(spark: SparkSession, base: str) -> DataFrame:
    """Transit-item deductions over the product of the two selections."""
    c = _cat(spark, base)
    add, sub = _factors(c)
    return aggregates.transit_deductions(_bank_group_report(c), add, sub, fanout=True)


def transit_deductions_independent(spark: SparkSession, base: str) -> DataFrame:
    """Transit-item deductions with each selection summed once."""
    c = _cat(spark, base)
    add, sub = _factors(c)
    return aggregates.transit_deductions(_bank_group_report(c), add, sub, fanout=False)


def named_aggregate_sql(spark: SparkSession, base: str) -> DataFrame:
    """Register both named aggregates as SQL table functions and call the loans one."""
    c = _cat(spark, base)
    add, sub = _factors(c)
    aggregates.register_sql_functions(spark, _bank_group_report(c), add, sub)
    return spark.sql(f"SELECT * FROM {aggregates.LOANS_FUNCTION}()")


# A fixed execution time keeps the recorded history reproducible.
DEFAULT_EXECUTION_TIME = dt.datetime(2024, 1, 1, 0, 0, 0)


def aggregate_history_record(spark: SparkSession, base: str, cycle_id: int = 1,
                             execution_time: dt.datetime = DEFAULT_EXECUTION_TIME,
                             store: str | None = None) -> DataFrame:
    """Append this cycle's named aggregate results to the aggregation history."""
    c = _cat(spark, base)
    add, sub = _factors(c)
    report = _bank_group_report(c)
    store = store or scratch_store(spark)
    return refresh.record_history(
        spark, store, aggregates.loans_to_local_authorities(report),
        aggregates.transit_deductions(report, add, sub), cycle_id, execution_time)


def flash_report_refresh(spark: SparkSession, base: str,
                         as_of: str = reports.PINNED_DATE,
                         store: str | None = None) -> DataFrame:
    """Store the three flash reports and refresh the dates whose facts changed."""
    c = _cat(spark, base)
    store = store or scratch_store(spark)
    refresh.refresh_reports(spark, store, c.submission, c.submission_value, c.bank,
                            c.bank_group, as_of)
    return refresh.read_report(spark, store, "bank_group_report")


# ---- versions and quality ---------------------------------------------------

def fact_current_version(spark: SparkSession, base: str) -> DataFrame:
    """Current version of every stored fact, with its amount and version count."""
    c = _cat(spark, base)
    return versions.fact_current_version(c.submission, c.submission_value)


def fact_version_history(spark: SparkSession, base: str) -> DataFrame:
    """Every load of every fact, numbered, with the load that superseded it."""
    return versions.fact_version_history(_cat(spark, base).submission)


def fact_revisions(spark: SparkSession, base: str) -> DataFrame:
    """First and last amount of every fact loaded more than once."""
    c = _cat(spark, base)
    return versions.fact_revisions(c.submission, c.submission_value)


def constraint_check(spark: SparkSession, base: str) -> DataFrame:
    """Violations of each key, not-null and foreign-key constraint of the model."""
    c = _cat(spark, base)
    names = ("submission", "submission_value", "bank", "bank_group", "country",
             "country_group", "country_code", "form")
    return quality.constraint_check({n: c.table(n) for n in names})


def orphan_values(spark: SparkSession, base: str) -> DataFrame:
    """Stored amounts whose fact row is missing."""
    c = _cat(spark, base)
    return quality.orphan_values(c.submission, c.submission_value)


def facts_without_value(spark: SparkSession, base: str) -> DataFrame:
    """Stored facts without an amount row."""
    c = _cat(spark, base)
    return quality.facts_without_value(c.submission, c.submission_value)


def member_code_hygiene(spark: SparkSession, base: str) -> DataFrame:
    """Member codes and dates written in a non-standard way."""
    return quality.member_code_hygiene(_cat(spark, base).submission)


def signature_consistency(spark: SparkSession, base: str) -> DataFrame:
    """Stored member columns that disagree with their signature."""
    return quality.signature_consistency(_cat(spark, base).submission)


def stale_bank_group(spark: SparkSession, base: str) -> DataFrame:
    """Stored facts whose copied bank group is no longer the bank's group."""
    c = _cat(spark, base)
    return quality.stale_bank_group(c.submission, c.bank, c.bank_group)


# ---- statistics -------------------------------------------------------------

def facts_by_dimension(spark: SparkSession, base: str,
                       selector: aggregates.Selector | None = None) -> DataFrame:
    """Stored and incoming facts whose dimensions meet a selector, also those without a column."""
    c = _cat(spark, base)
    facts = dimensions.stack_facts(dimensions.stored_facts(c.submission, c.submission_value),
                                   dimensions.incoming_facts(_described(c)))
    return dimensions.select_by_dimension(facts, selector or dimensions.TRANSACTION_SELECTOR).drop("dimensions")


def miscoded_facts(spark: SparkSession, base: str, ratio: float = 5) -> DataFrame:
    """Facts that differ in one dimension from a coding that far more banks use."""
    return codings.miscoded_facts(_cat(spark, base).submission, ratio)


def distinct_data_points_by_range(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """About how many data points any range of periods has, from stored summaries."""
    store = store or scratch_store(spark)
    codings.store_sketches(_cat(spark, base).submission, store)
    return codings.data_points_by_range(spark, store)


def totals_by_level(spark: SparkSession, base: str) -> DataFrame:
    """Form-cell totals of every bank, every bank group and all banks together."""
    c = _cat(spark, base)
    return reports.totals_by_level(c.submission, c.submission_value, c.bank, c.bank_group)


def loans_vintages(spark: SparkSession, base: str) -> DataFrame:
    """Lending to local authorities as it was known at the end of every month."""
    c = _cat(spark, base)
    return vintages.loans_vintages(c.submission, c.submission_value, c.bank, c.bank_group)


def transit_deductions_by_date(spark: SparkSession, base: str) -> DataFrame:
    """The transit formula, called from SQL for every reporting date."""
    c = _cat(spark, base)
    dates = c.submission.where("reference_date is not null").select("reference_date").distinct()
    return aggregates.transit_deductions_by_date(spark, _bank_group_report(c), dates, *_factors(c))


def filing_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per bank, form and date: facts stored, their total and load times."""
    c = _cat(spark, base)
    return stats.filing_summary(c.submission, c.submission_value)


def missing_returns(spark: SparkSession, base: str) -> DataFrame:
    """Reporting dates a bank skipped between its first and last return."""
    return stats.missing_returns(_cat(spark, base).submission)


def bank_group_period_change(spark: SparkSession, base: str) -> DataFrame:
    """Movement of each bank group's cell totals from the previous date."""
    c = _cat(spark, base)
    return stats.bank_group_period_change(c.submission, c.submission_value, c.bank,
                                          c.bank_group)


def period_change_outliers(spark: SparkSession, base: str,
                           threshold: float = 0.5) -> DataFrame:
    """Bank cell totals that moved more than a threshold since the last return."""
    c = _cat(spark, base)
    return stats.period_change_outliers(c.submission, c.submission_value, threshold)


def cell_top_banks(spark: SparkSession, base: str) -> DataFrame:
    """The three largest banks per form cell and date, with their share."""
    c = _cat(spark, base)
    return stats.cell_top_banks(c.submission, c.submission_value)


def approx_distinct_signatures(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct signatures per reporting date."""
    return stats.approx_distinct_signatures(_cat(spark, base).submission)


def approx_cell_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 90th percentile of amounts per cell and date."""
    c = _cat(spark, base)
    return stats.approx_cell_quantiles(c.submission, c.submission_value)


def member_catalogue(spark: SparkSession, base: str) -> DataFrame:
    """Member codes in use per dimension column."""
    return stats.member_catalogue(_cat(spark, base).submission)


def filing_latency(spark: SparkSession, base: str) -> DataFrame:
    """Days from each reporting date to the first and last load of a bank's return."""
    return stats.filing_latency(_cat(spark, base).submission)


def resubmission_log(spark: SparkSession, base: str) -> DataFrame:
    """Deliveries and resubmissions per bank, form and period named in file names."""
    return quality.resubmission_log(_cat(spark, base).filing)


def value_anomaly_model(spark: SparkSession, base: str) -> DataFrame:
    """Incoming facts scored against each form cell's usual stored amounts."""
    c = _cat(spark, base)
    return anomaly.value_anomalies(_described(c), c.submission, c.submission_value)


def conflicting_facts(spark: SparkSession, base: str) -> DataFrame:
    """Data points that one filing reports with different amounts."""
    return quality.conflicting_facts(_described(_cat(spark, base)))


def fact_value_history_by_cell(spark: SparkSession, base: str) -> DataFrame:
    """Every amount a bank ever had in a form cell, load by load."""
    c = _cat(spark, base)
    return versions.fact_value_history_by_cell(c.submission, c.submission_value)


def publishable_totals(spark: SparkSession, base: str, min_banks: int = 3) -> DataFrame:
    """Bank-group totals without those that would reveal a single bank's figures."""
    c = _cat(spark, base)
    return reports.publishable_totals(c.submission, c.submission_value, c.bank, c.bank_group, min_banks)


def flash_estimate(spark: SparkSession, base: str) -> DataFrame:
    """Bank-group totals of the latest date, with the last returns of banks yet to report."""
    c = _cat(spark, base)
    return estimates.flash_estimate(c.submission, c.submission_value, c.bank, c.bank_group)


def resubmission_impact(spark: SparkSession, base: str) -> DataFrame:
    """What loading the arrived filings would change in stored returns."""
    c = _cat(spark, base)
    return estimates.resubmission_impact(_described(c), c.submission, c.submission_value)


def submission_repair(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Write the stored facts in standard form to a new table, with a list of what changed."""
    c = _cat(spark, base)
    store = store or scratch_store(spark)
    repair.repair_submission(c.submission, c.bank, c.bank_group, c.form) \
        .write.parquet(f"{store}/submission_repaired")
    repaired = spark.read.schema(c.submission.schema).parquet(f"{store}/submission_repaired")
    repair.repaired_values(c.submission, repaired).write.parquet(f"{store}/submission_repairs")
    return repaired


def report_publish_diff(spark: SparkSession, base: str, as_of_id: int | None = None,
                        store: str | None = None) -> DataFrame:
    """Rows of the bank-group report that changed since a load (default: the median load)."""
    store = store or scratch_store(spark)
    publication.store_version(bank_group_report_as_of_load(spark, base, as_of_id), store, 1)
    publication.store_version(bank_group_report(spark, base), store, 2)
    return publication.report_changes(*[publication.read_version(spark, store, v) for v in (1, 2)])


def report_catalog_publish(spark: SparkSession, base: str) -> DataFrame:
    """Publish reports and named aggregates for other sessions, and total each from one."""
    publication.publish_catalog(spark, base)
    return publication.published_totals(spark)


def reporting_cycle(spark: SparkSession, base: str, cycle_id: int = 1,
                    execution_time: dt.datetime = DEFAULT_EXECUTION_TIME,
                    store: str | None = None) -> DataFrame:
    """Load the arrived filings beside the stored facts and renew all reports and aggregates.

    Everything is written below ``store``; the refreshed bank-group report is returned.
    """
    c = _cat(spark, base)
    store = store or scratch_store(spark)
    ingest.seed_store(c.submission, c.submission_value, store)
    ingest.ingest(spark, c.filing, store, c.bank, c.bank_group, c.form, c.submission.select("submission_id"))
    refresh.refresh_reports(spark, store, ingest.read_store_table(spark, store, "submission"),
                            ingest.read_store_table(spark, store, "submission_value"), c.bank, c.bank_group)
    report = refresh.read_report(spark, store, "bank_group_report")
    refresh.record_history(spark, store, aggregates.loans_to_local_authorities(report),
                           aggregates.transit_deductions(report, *_factors(c)), cycle_id, execution_time)
    return report


def report_follow_load(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Keep a stored bank-group report current while all filings are loaded twice.

    The second load replaces every fact of the first, so it must leave the report as it is.
    """
    c = _cat(spark, base)
    store = store or scratch_store(spark)
    ingest.seed_store(c.submission, c.submission_value, store)
    running_report.start(spark, store, c.submission, c.submission_value)
    for _ in range(2):
        ingest.upsert(spark, c.filing, store, c.bank, c.bank_group, c.form,
                      ingest.read_store_table(spark, store, "submission").select("submission_id"))
    return running_report.read(spark, store, c.bank, c.bank_group)


# ---- streaming --------------------------------------------------------------

def _filing_stream(spark: SparkSession, base: str) -> DataFrame:
    return streaming.read_table_stream(spark, base)


def filing_stream_ingest(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Load the landing table as a stream; every fact loaded, with its filing and id."""
    c = _cat(spark, base)
    store = store or scratch_store(spark)
    streaming.run_to_end(streaming.stream_ingest(
        _filing_stream(spark, base), store, f"{store}/_checkpoint/ingest", c.submission_value,
        c.bank, c.bank_group, c.form))
    return streaming.read_load_log(spark, store)


def stream_bank_group_totals(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Bank-group totals per form cell kept current while filings stream in."""
    c = _cat(spark, base)
    store = store or scratch_store(spark)
    out = f"{store}/group_totals"
    streaming.run_to_end(streaming.stream_group_totals(
        _filing_stream(spark, base), out, f"{store}/_checkpoint/totals", c.bank, c.bank_group))
    return streaming.read_group_totals(spark, out)


def filing_arrivals_daily(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Filings arriving per day from the stream, with late and accepted counts."""
    store = store or scratch_store(spark)
    out = f"{store}/arrivals"
    streaming.run_to_end(streaming.stream_arrivals(
        _filing_stream(spark, base), out, f"{store}/_checkpoint/arrivals"))
    return streaming.read_arrivals(spark, out)
