"""Data-quality checks over the stored tables and incoming filings.

Each check is a narrow filter, an anti join or a grouped count; none collects rows
to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filingstat.functions.codes import bank_id, file_name, form_id
from filingstat.functions.signatures import parse_signature
from filingstat.functions.values import DATETIME_PATTERN, strip_space
from filingstat.operators.joins import broadcast_if_small, enrich

# Stored member columns and the dimension key each comes from.
MEMBER_KEYS = {
    "Metrics": "concept",
    "Base": "eba_dim:BAS",
    "CUD": "boe_dim:CUD",
    "main_category": "eba_dim:MCY",
    "CPS": "eba_dim:CPS",
    "RCP": "eba_dim:RCP",
    "RPR": "eba_dim:RPR",
    "MCB": "eba_dim:MCB",
}
MEMBER_COLUMNS = tuple(MEMBER_KEYS)
# The same with the reporting date: every stored column that repeats a signature member.
SIGNATURE_KEYS = {"reference_date": "period", **MEMBER_KEYS}


def orphan_values(submission: DataFrame, values: DataFrame) -> DataFrame:
    """Stored amounts whose fact row is missing (a load stopped half way)."""
    return values.join(submission.select("submission_id"), "submission_id", "left_anti") \
        .select(*values.columns)


def facts_without_value(submission: DataFrame, values: DataFrame) -> DataFrame:
    """Stored facts that have no amount row."""
    return (submission.join(values.select("submission_id"), "submission_id", "left_anti")
            .select("submission_id", "bank_id", "form_id", "reference_date",
                    "data_point_signature"))


def _key_violations(df: DataFrame, table: str, column: str) -> DataFrame:
    """Rows whose key is NULL or occurs in more than one row (every copy counts)."""
    counts = df.groupBy(column).agg(F.count("*").alias("n"))
    bad = F.col(column).isNull() | (F.col("n") > 1)
    return counts.agg(F.coalesce(F.sum(F.when(bad, F.col("n"))), F.lit(0))
                      .cast("bigint").alias("violations")) \
        .select(F.lit(f"pk:{table}.{column}").alias("constraint_name"), "violations")


def _row_checks(df: DataFrame, table: str, not_null: tuple[str, ...],
                foreign: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """NOT NULL and foreign-key violations of one table in a single pass.

    Each foreign key is a left join to the distinct target keys with a marker;
    a non-NULL value without a marker has no target. All counts come from one
    aggregate over the table and are returned one row per constraint.
    """
    rows = df.select(*{*not_null, *foreign})
    for i, (column, (target, target_column)) in enumerate(foreign.items()):
        keys = (target.select(F.col(target_column).alias(column)).distinct()
                .withColumn(f"_found{i}", F.lit(True)))
        rows = rows.join(keys, column, "left")
    checks = [(f"nn:{table}.{c}", F.col(c).isNull()) for c in not_null]
    checks += [(f"fk:{table}.{c}", F.col(c).isNotNull() & F.col(f"_found{i}").isNull())
               for i, c in enumerate(foreign)]
    counts = rows.agg(*[F.count_if(test).alias(f"_c{i}") for i, (_, test) in enumerate(checks)])
    stacked = F.array(*[F.struct(F.lit(name).alias("constraint_name"),
                                 F.col(f"_c{i}").cast("bigint").alias("violations"))
                        for i, (name, _) in enumerate(checks)])
    return counts.select(F.inline(stacked))


def constraint_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations of each declared key, not-null and foreign-key constraint.

    Always one row per constraint (13), 0 when there are none. ``tables`` maps
    table names to frames: submission, submission_value, bank, bank_group,
    country, country_group, country_code, form. Each table is read once for its
    key check and once for all its row checks.
    """
    s, v = tables["submission"], tables["submission_value"]
    groups = tables["country_group"]
    checks = [
        _key_violations(s, "submission", "submission_id"),
        _key_violations(v, "submission_value", "submission_value_id"),
        _row_checks(s, "submission", ("country_id", "form_id", "bank_id"), {
            "bank_id": (tables["bank"], "bank_id"),
            "form_id": (tables["form"], "form_id"),
            "country_id": (tables["country"], "country_id")}),
        _row_checks(v, "submission_value", ("submission_id",),
                    {"submission_id": (s, "submission_id")}),
        _row_checks(tables["bank"], "bank", (),
                    {"bank_group_id": (tables["bank_group"], "bank_group_id")}),
        _row_checks(tables["country"], "country", (),
                    {"country_group_id": (groups, "country_group_id")}),
        _row_checks(tables["country_code"], "country_code", (),
                    {"country_group_id": (groups, "country_group_id")}),
    ]
    return reduce(DataFrame.unionByName, checks)


def _stacked_members(submission: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per stored row and member column: ``column_name, value``."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                      for c in MEMBER_COLUMNS])
    return submission.select(*extra, F.inline(pairs))


def member_spellings(submission: DataFrame) -> DataFrame:
    """(column_name, value, trimmed, canonical) of every distinct stored member code.

    ``canonical`` is the most frequent trimmed spelling among the codes that are equal
    ignoring case and outer white space (ties: least by code point).
    """
    spelled = (_stacked_members(submission).where(F.col("value").isNotNull())
               .groupBy("column_name", "value").agg(F.count("*").alias("n"))
               .withColumn("trimmed", strip_space(F.col("value"))))
    uses = F.sum("n").over(Window.partitionBy("column_name", "trimmed"))
    by_class = Window.partitionBy("column_name", F.lower("trimmed")).orderBy(F.desc("uses"), "trimmed")
    return (spelled.withColumn("uses", uses).withColumn("canonical", F.first("trimmed").over(by_class))
            .select("column_name", "value", "trimmed", "canonical"))


def member_code_hygiene(submission: DataFrame) -> DataFrame:
    """Member codes and dates written in a non-standard way.

    Issues: ``whitespace`` (leading or trailing white space), ``case_variant`` (the
    trimmed value differs from its class's most frequent spelling, where a class is
    the values equal ignoring case) and ``date_format`` (a reference date not
    written 'YYYY-MM-DDTHH:MM:SS'). The few odd spellings are found first, and the
    facts are then looked up in them without being shuffled.
    """
    odd = broadcast_if_small(member_spellings(submission).where("value <> canonical"))
    issues = F.array_compact(F.array(
        F.when(F.col("value") != F.col("trimmed"), F.lit("whitespace")),
        F.when(F.col("trimmed") != F.col("canonical"), F.lit("case_variant"))))
    members = (_stacked_members(submission, ("submission_id",)).join(odd, ["column_name", "value"])
               .select("submission_id", "column_name", "value", F.explode(issues).alias("issue")))
    dates = (submission.where(F.col("reference_date").isNotNull()
                              & ~F.col("reference_date").rlike(DATETIME_PATTERN))
             .select("submission_id", F.lit("reference_date").alias("column_name"),
                     F.col("reference_date").alias("value"),
                     F.lit("date_format").alias("issue")))
    return members.unionByName(dates)


def signature_consistency(submission: DataFrame) -> DataFrame:
    """Stored member columns that disagree with the dimensions in the signature.

    Rows without a signature, or whose signature is not a JSON object, are
    skipped; RPR is not compared on form PB, where it is NULL by rule.
    """
    pairs = SIGNATURE_KEYS
    parsed = (submission.select("submission_id", "form_id", *pairs,
                                parse_signature(F.col("data_point_signature")).alias("_sig"))
              .where(F.col("_sig").isNotNull()))
    compared = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("column_value"),
                 F.try_element_at(F.col("_sig"), F.lit(k)).alias("signature_value"))
        for c, k in pairs.items()])
    stacked = parsed.select("submission_id", "form_id", F.inline(compared))
    differ = ~F.col("column_value").eqNullSafe(F.col("signature_value"))
    skip_rpr = (F.col("column_name") == "RPR") & (F.col("form_id") == 2)
    return (stacked.where(differ & ~skip_rpr)
            .select("submission_id", "column_name", "column_value", "signature_value"))


def stale_bank_group(submission: DataFrame, bank: DataFrame,
                     bank_group: DataFrame) -> DataFrame:
    """Stored facts whose copied bank group differs from the bank's current group."""
    stored = (submission.where(F.col("bank_group").isNotNull())
              .select("submission_id", "bank_id", F.col("bank_group").alias("stored_group")))
    rows = enrich(stored, bank, bank_group).withColumnRenamed("bank_group", "current_group")
    return (rows.where(F.col("current_group").isNull()
                       | (F.col("stored_group") != F.col("current_group")))
            .select("submission_id", "bank_id", "stored_group", "current_group"))


def redelivered_filings(filing: DataFrame) -> DataFrame:
    """Files delivered more than once (same path and byte-identical body).

    Bodies are compared through a 256-bit hash plus their length, so the shuffle
    carries fixed-size keys instead of whole documents; the path is kept as is.
    """
    keyed = filing.select("filing_id", "file_path", "received_at",
                          F.sha2(F.col("body"), 256).alias("_h"),
                          F.length("body").alias("_len"))
    groups = keyed.groupBy("file_path", "_h", "_len").agg(
        F.count("*").alias("copies"),
        F.min("filing_id").alias("first_filing_id"),
        F.max("filing_id").alias("last_filing_id"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"))
    return (groups.where(F.col("copies") > 1)
            .select("file_path", "copies", "first_filing_id", "last_filing_id",
                    "first_received_at", "last_received_at"))


def filing_entity_check(described_facts: DataFrame, scanned: DataFrame,
                        submission: DataFrame) -> DataFrame:
    """Filings whose filer entity differs from the one their bank usually reports.

    ``filing_entity`` is the most frequent ``entity`` member among a filing's facts;
    ``expected_entity`` the most frequent entity in the stored signatures of the
    classified bank (ties: least by code point).
    """
    per_filing = (described_facts.where(F.col("entity").isNotNull())
                  .groupBy("filing_id", "entity").agg(F.count("*").alias("n")))
    filing_entity = _mode(per_filing, "filing_id", "entity", "filing_entity")
    stored = (submission.select("bank_id", F.try_element_at(
        parse_signature(F.col("data_point_signature")), F.lit("entity")).alias("entity"))
        .where(F.col("entity").isNotNull())
        .groupBy("bank_id", "entity").agg(F.count("*").alias("n")))
    expected = _mode(stored, "bank_id", "entity", "expected_entity")
    filings = (scanned.where(F.col("accepted") & (F.col("fact_count") > 0))
               .select("filing_id", "file_path", "file_name"))
    rows = (filings.withColumn("bank_id", bank_id(F.col("file_name")))
            .join(filing_entity, "filing_id", "left")
            .join(expected, "bank_id", "left"))
    differ = (F.col("filing_entity").isNull() | F.col("expected_entity").isNull()
              | (F.col("filing_entity") != F.col("expected_entity")))
    return rows.where(differ).select("filing_id", "file_path", "bank_id", "filing_entity",
                                     "expected_entity")


def _mode(counts: DataFrame, key: str, value: str, alias: str) -> DataFrame:
    """Most frequent ``value`` per ``key`` from ``key, value, n`` (ties: least value).

    ``counts`` is already aggregated, one row per key and distinct value.
    """
    order = Window.partitionBy(key).orderBy(F.col("n").desc(), F.col(value))
    return (counts.withColumn("_rank", F.row_number().over(order))
            .where(F.col("_rank") == 1).select(key, F.col(value).alias(alias)))


def resubmission_log(filing: DataFrame) -> DataFrame:
    """Deliveries per bank, form and period named in the file name.

    A ``_r<N>`` suffix before the extension marks the N-th resubmission. Per
    bank, form and named period (``YYYY-MM``, NULL when absent): deliveries,
    resubmissions, the highest revision number and first and last receipt.
    """
    name = file_name(F.col("file_path"))
    revision = F.regexp_extract(name, r"_r([0-9]+)(\.[^.]*)?$", 1)
    rows = filing.select(
        bank_id(name).alias("bank_id"), form_id(name).alias("form_id"),
        F.nullif(F.regexp_extract(name, r"([0-9]{4}-[0-9]{2})", 1), F.lit("")).alias("name_period"),
        F.when(revision != "", revision.try_cast("int")).otherwise(F.lit(0)).alias("revision"),
        "received_at")
    return rows.groupBy("bank_id", "form_id", "name_period").agg(
        F.count("*").alias("deliveries"),
        F.count_if(F.col("revision") > 0).alias("resubmissions"),
        F.max("revision").alias("max_revision"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"))


def conflicting_facts(described: DataFrame) -> DataFrame:
    """Data points that one filing reports several times with different amounts.

    Input is :func:`filingstat.operators.facts.describe_facts`. A missing amount differs
    from any number; filings are never compared with each other.
    """
    amount = F.col("numeric_position")
    return (described.where(F.col("data_point_signature").isNotNull())
            .groupBy("filing_id", "data_point_signature")
            .agg(F.count("*").alias("n_facts"), F.count_distinct(amount).alias("n_amounts"),
                 F.min(amount).alias("least_amount"), F.max(amount).alias("greatest_amount"),
                 F.count(amount).alias("_known"))
            .where("n_amounts > 1 or (n_amounts = 1 and _known < n_facts)").drop("_known"))
