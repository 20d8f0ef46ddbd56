"""Facts of incoming filings: one row per fact with members, cell and amount.

All steps after the document parse are projections over the exploded facts, so a
load runs as one narrow stage per filing partition with no shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingstat.functions.codes import FORM_PB, bank_id, form_id, table_code
from filingstat.functions.signatures import ENTITY_KEY, signature_of_members
from filingstat.functions.values import amount, period_timestamp

# Dimension keys of a filing and the stored member columns they fill, in the
# column order of the submission table.
MEMBER_COLUMNS = {
    "concept": "Metrics",
    "eba_dim:BAS": "Base",
    "boe_dim:CUD": "CUD",
    "eba_dim:MCY": "main_category",
    "eba_dim:CPS": "CPS",
    "eba_dim:RCP": "RCP",
    "eba_dim:RPR": "RPR",
    "eba_dim:MCB": "MCB",
}
PERIOD_KEY = "period"
CONCEPT_KEY = "concept"


def combine(*frames: DataFrame) -> DataFrame:
    """Stack fact frames whose columns differ, aligned by name, duplicates kept."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def explode_facts(scanned: DataFrame) -> DataFrame:
    """One row per fact of every accepted filing, in document order.

    ``position`` is the fact's 1-based place in its document. Repeated deliveries
    of a file are separate filings, so their facts appear once per delivery.
    """
    keep = [c for c in scanned.columns if c not in ("accepted", "reason", "fact_count", "facts")]
    accepted = scanned.where(F.col("accepted"))
    exploded = accepted.select(*keep, F.posexplode("facts").alias("pos", "fact"))
    return exploded.select(
        *keep, (F.col("pos") + 1).cast("int").alias("position"), "fact.*")


def member(members: Column, key: str) -> Column:
    """One dimension member by key; NULL when the key is missing."""
    return F.try_element_at(members, F.lit(key))


def describe_facts(facts: DataFrame) -> DataFrame:
    """Add form, bank, member columns, signatures, cell and amount to facts.

    Input is :func:`explode_facts`. Member text is kept exactly; RPR is NULL on
    form PB even when present; the signature keeps every dimension.
    """
    members = F.map_from_entries(F.transform("dimensions", lambda d: F.struct(d["key"], d["value"])))
    form = form_id(F.col("file_name"))
    cols = {
        "form_id": form,
        "bank_id": bank_id(F.col("file_name")),
        "reference_date": member(members, PERIOD_KEY),
    }
    for key, name in MEMBER_COLUMNS.items():
        value = member(members, key)
        if name == "RPR":
            value = F.when(form != F.lit(FORM_PB), value)
        cols[name] = value
    cols["data_point_signature"] = F.when(
        F.col("has_dimensions"), signature_of_members(F.col("dimensions")))
    cols["cell_signature"] = F.when(
        F.col("has_dimensions"), signature_of_members(F.col("dimensions"), (ENTITY_KEY,)))
    cols["tab_value"] = table_code(F.col("table"))
    cols["x_axis_value"] = F.col("x")
    cols["y_axis_value"] = F.col("y")
    cols["numeric_position"] = amount(F.col("value_text"))
    cols["period_ts"] = period_timestamp(member(members, PERIOD_KEY))
    cols["has_concept"] = member(members, CONCEPT_KEY).isNotNull()
    cols["entity"] = member(members, ENTITY_KEY)
    return facts.withColumns(cols)


def dimension_columns(described: DataFrame) -> DataFrame:
    """The nine named member columns of each fact."""
    return described.select(
        "filing_id", "position", "reference_date", *MEMBER_COLUMNS.values())


def cell_info(described: DataFrame) -> DataFrame:
    """Table code and x / y position of each fact, with its cell-info count."""
    return described.select(
        "filing_id", "position", "tab_value", "x_axis_value", "y_axis_value",
        F.col("info_count").cast("int").alias("info_count"))


def quarantine_rules() -> list[tuple[str, Column]]:
    """Reasons a loaded fact cannot be reported properly, with their tests."""
    return [
        ("bad_value", F.col("numeric_position").isNull()),
        ("no_cell", F.col("tab_value").isNull()),
        ("no_period", F.col("reference_date").isNull()),
        ("no_concept", ~F.col("has_concept")),
        ("extra_cell_info", F.col("info_count") > 1),
    ]


def quarantine(described: DataFrame) -> DataFrame:
    """One row per fact and reason it cannot be reported properly.

    Quarantined facts are still loaded; this list is for follow-up with the bank.
    """
    reasons = F.filter(
        F.array(*[F.when(rule, F.lit(name)) for name, rule in quarantine_rules()]),
        lambda r: r.isNotNull())
    return (described.select("filing_id", "position", F.explode(reasons).alias("reason")))


def period_mismatch(described: DataFrame) -> DataFrame:
    """Facts whose period disagrees with the 'YYYY-MM' period in the file name.

    Filings whose name holds no period are skipped; a fact without a period is a
    mismatch.
    """
    name_period = F.regexp_extract(F.col("file_name"), r"([0-9]{4}-[0-9]{2})", 1)
    fact_period = F.substring(F.col("reference_date"), 1, 7)
    rows = described.select(
        "filing_id", "position",
        name_period.alias("name_period"), fact_period.alias("fact_period"))
    return rows.where(
        (F.col("name_period") != "")
        & (F.col("fact_period").isNull() | (F.col("fact_period") != F.col("name_period"))))
