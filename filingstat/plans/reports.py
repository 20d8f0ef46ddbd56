"""Flash reports: totals of stored facts per data point and form cell.

Every report is one grouped sum over the facts joined to their amounts. They share
the grouping key :data:`K`; the bank-group report adds the bank's current group,
the country report the stored country. A date filter is a plain predicate on
``reference_date``, so it reaches the Parquet scan of ``submission``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filingstat.functions.signatures import cell_signature, parse_signature
from filingstat.operators.joins import country_groups, distinct_values, enrich, fact_value_join
from filingstat.operators.versions import current_fact_rows

# The date the box-code and country reports are pinned to by default.
PINNED_DATE = "2021-04-01T00:00:00"

# Grouping key shared by the flash reports, in output order.
K = ("reference_date", "data_point_signature", "Metrics", "Base", "CUD", "main_category",
     "secondary_category", "CPS", "RCP", "RPR", "MCB", "tab_value", "x_axis_value",
     "y_axis_value")

# Key columns stored on the fact; the cell columns come from its value rows.
FACT_K = tuple(c for c in K if c not in ("tab_value", "x_axis_value", "y_axis_value"))

SUM = "sum_numeric_position"


def report_columns(key: tuple[str, ...] = K, extra: tuple[str, ...] = ()) -> list[str]:
    """Output order: the first two keys, the sum, the other keys, then ``extra``."""
    return [key[0], key[1], SUM, *key[2:], *extra]


def grouped_sum(rows: DataFrame, extra: tuple[str, ...] = (), key: tuple[str, ...] = K,
                value: str = "numeric_position") -> DataFrame:
    """Sum of non-NULL ``value`` per ``key + extra`` (NULL for a group without one).

    NULL keys form their own group. Spark splits the sum into a partial (map-side)
    and a final aggregate, so only one row per group and task is shuffled.
    """
    return (rows.groupBy(*key, *extra).agg(F.sum(value).alias(SUM))
            .select(*report_columns(key, extra)))


def snapshot(submission: DataFrame, as_of: str = PINNED_DATE) -> DataFrame:
    """Stored facts of one reporting date, compared exactly as text."""
    return submission.where(F.col("reference_date") == F.lit(as_of))


def latest_date(submission: DataFrame) -> str | None:
    """The greatest non-NULL ``reference_date`` in text order."""
    return submission.agg(F.max("reference_date")).first()[0]


def snapshot_latest(submission: DataFrame) -> DataFrame:
    """Stored facts of the latest reporting date in the whole table, not per bank.

    The date is read first, so that the filter on it reaches the files.
    """
    return snapshot(submission, latest_date(submission))


def _reportable(submission: DataFrame) -> DataFrame:
    """Facts that take part in reports: those with a signature."""
    return submission.where(F.col("data_point_signature").isNotNull())


def box_code_report(submission: DataFrame, values: DataFrame,
                    as_of: str = PINNED_DATE) -> DataFrame:
    """Total amount per data point and form cell on one reporting date."""
    facts = _reportable(snapshot(submission, as_of)).select(*FACT_K, "submission_id")
    return grouped_sum(fact_value_join(facts, values))


def box_code_report_latest(submission: DataFrame, values: DataFrame) -> DataFrame:
    """The box-code report on the latest reporting date of the whole table."""
    facts = _reportable(snapshot_latest(submission)).select(*FACT_K, "submission_id")
    return grouped_sum(fact_value_join(facts, values))


def bank_group_report(submission: DataFrame, values: DataFrame, bank: DataFrame,
                      bank_group: DataFrame) -> DataFrame:
    """Total amount per data point, form cell and current bank group, all dates."""
    facts = enrich(_reportable(submission).select(*FACT_K, "submission_id", "bank_id"),
                   bank, bank_group)
    return grouped_sum(fact_value_join(facts, values), ("bank_group",))


def bank_group_report_current(submission: DataFrame, values: DataFrame, bank: DataFrame,
                              bank_group: DataFrame) -> DataFrame:
    """The bank-group report counting only the current version of each fact.

    Each current fact counts once even when its row is repeated, and each value
    row once per id, so loading the same file again leaves the report unchanged.
    """
    facts = enrich(current_fact_rows(submission.select(*FACT_K, "submission_id", "bank_id", "form_id")),
                   bank, bank_group)
    return grouped_sum(fact_value_join(facts, distinct_values(values)), ("bank_group",))


def bank_group_report_as_of_load(submission: DataFrame, values: DataFrame, bank: DataFrame,
                                 bank_group: DataFrame, as_of_id: int) -> DataFrame:
    """The bank-group report as it stood after load ``as_of_id`` (ids count loads)."""
    loaded = submission.where(F.col("submission_id") <= F.lit(as_of_id))
    return bank_group_report(loaded, values, bank, bank_group)


def country_report(submission: DataFrame, values: DataFrame,
                   as_of: str = PINNED_DATE) -> DataFrame:
    """Total amount per data point, form cell and stored country on one date."""
    facts = _reportable(snapshot(submission, as_of)).select(*FACT_K, "submission_id", "country_id")
    return grouped_sum(fact_value_join(facts, values), ("country_id",))


def country_group_report(report: DataFrame, country: DataFrame,
                         country_group: DataFrame) -> DataFrame:
    """Roll the country report up from country to country group."""
    rows = report.join(country_groups(country, country_group), "country_id", "left")
    return grouped_sum(rows, ("country_group",), value=SUM)


CELL_K = ("reference_date", "cell_signature") + K[2:]


def cross_bank_total(submission: DataFrame, values: DataFrame,
                     as_of: str = PINNED_DATE) -> DataFrame:
    """One total per data point across all banks on one date.

    The filer-specific signature is replaced by the cell signature (the stored
    signature without its ``entity``), so banks reporting one cell merge.
    ``n_banks`` counts the banks in each total.
    """
    facts = (snapshot(submission, as_of)
             .select(*FACT_K, "submission_id", "bank_id")
             .where(parse_signature(F.col("data_point_signature")).isNotNull())
             .withColumn("cell_signature", cell_signature(F.col("data_point_signature"))))
    rows = fact_value_join(facts, values)
    return (rows.groupBy(*CELL_K)
            .agg(F.sum("numeric_position").alias(SUM),
                 F.countDistinct("bank_id").alias("n_banks"))
            .select(CELL_K[0], CELL_K[1], SUM, "n_banks", *CELL_K[2:]))


def _close(a, b, tolerance: float):
    return F.abs(a - b) <= F.lit(tolerance) * F.greatest(F.abs(a), F.abs(b))


def reconcile(box: DataFrame, groups: DataFrame, countries: DataFrame,
              tolerance: float = 1e-9) -> DataFrame:
    """Compare the totals of three reports over the same facts, key by key.

    ``box_sum`` is the box-code report's total; ``group_sum`` and ``country_sum`` are the
    other reports' totals summed over their extra key.
    """
    sides = {"box_sum": box, "group_sum": groups, "country_sum": countries}
    stacked = reduce(DataFrame.unionByName, [
        report.select(*K, F.lit(side).alias("_side"), F.col(SUM).alias("_v")) for side, report in sides.items()])
    sums = stacked.groupBy(*K).agg(*[
        F.sum(F.when(F.col("_side") == side, F.col("_v"))).alias(side) for side in sides])
    b, g, c = (F.col(side) for side in sides)
    all_null = b.isNull() & g.isNull() & c.isNull()
    all_equal = (b.isNotNull() & g.isNotNull() & c.isNotNull()
                 & _close(b, g, tolerance) & _close(b, c, tolerance) & _close(g, c, tolerance))
    return sums.withColumn("agree", all_null | F.coalesce(all_equal, F.lit(False)))


def report_reconciliation(submission: DataFrame, values: DataFrame, bank: DataFrame,
                          bank_group: DataFrame, as_of: str = PINNED_DATE,
                          tolerance: float = 1e-9) -> DataFrame:
    """Check that the three flash reports, each made on its own, agree on one date."""
    facts = snapshot(submission, as_of)
    return reconcile(box_code_report(submission, values, as_of),
                     bank_group_report(facts, values, bank, bank_group),
                     country_report(submission, values, as_of), tolerance)


def compare_reports(left: DataFrame, right: DataFrame, names: tuple[str, str],
                    extra: tuple[str, ...] = ("bank_group",),
                    tolerance: float = 1e-9) -> DataFrame:
    """Groups whose totals differ between two reports over the same key.

    A group missing on one side has NULL there. Rows differ when exactly one side
    is NULL, or both differ by more than ``tolerance`` relative to the larger.
    Returns ``K..., extra..., <left>, <right>, excess`` with excess = left - right.
    """
    ln, rn = names

    def tagged(df, side):
        return df.select(*K, *extra, F.lit(side).alias("_side"), F.col(SUM).alias("_v"))

    stacked = tagged(left, ln).unionByName(tagged(right, rn))
    sums = stacked.groupBy(*K, *extra).agg(
        F.sum(F.when(F.col("_side") == ln, F.col("_v"))).alias(ln),
        F.sum(F.when(F.col("_side") == rn, F.col("_v"))).alias(rn))
    a, b = F.col(ln), F.col(rn)
    differ = ((a.isNull() != b.isNull())
              | (a.isNotNull() & b.isNotNull() & ~_close(a, b, tolerance)))
    return sums.where(differ).withColumn("excess", a - b)


def totals_by_level(submission: DataFrame, values: DataFrame, bank: DataFrame, bank_group: DataFrame) -> DataFrame:
    """Totals per date and form cell at three levels: every bank, every bank group, and all banks.

    ``level`` is 'bank', 'bank_group' or 'all'. ``n_banks`` counts banks exactly, those with only
    NULL amounts included. Facts are added up per bank first, so the levels are made from a
    table with one row for each bank and cell, in one pass.
    """
    cell = ("reference_date", "tab_value", "x_axis_value", "y_axis_value")
    facts = enrich(_reportable(submission).select("reference_date", "submission_id", "bank_id"), bank, bank_group)
    banks = fact_value_join(facts, values).groupBy(*cell, "bank_group", "bank_id").agg(F.sum("numeric_position").alias("_total"))
    levels = banks.groupingSets([cell, (*cell, "bank_group"), (*cell, "bank_group", "bank_id")], *cell, "bank_group", "bank_id").agg(
        F.grouping("bank_group").alias("_groups"), F.grouping("bank_id").alias("_banks"),
        F.sum("_total").alias("total"), F.count("*").alias("n_banks"))
    level = F.when(F.col("_groups") == 1, "all").when(F.col("_banks") == 1, "bank_group").otherwise("bank")
    return levels.select(level.alias("level"), *cell, "bank_group", "bank_id", "total", "n_banks")


# Names under which the snapshot and the flash reports are published for SQL.
VIEW_NAMES = {
    "snapshot": "submission_latest",
    "box_code": "flash_report_boxcode_aggregates",
    "bank_group": "flash_report_bankgroup_aggregates",
    "country": "flash_report_countrygroup_aggregates",
}


def publish_views(submission: DataFrame, values: DataFrame, bank: DataFrame,
                  bank_group: DataFrame, as_of: str = PINNED_DATE) -> dict[str, str]:
    """Publish the snapshot and the three flash reports as temporary SQL views.

    The views are plans, not copies: each query against them reads the current
    fact tables. Returns the view name of each.
    """
    frames = {
        "snapshot": snapshot(submission, as_of),
        "box_code": box_code_report(submission, values, as_of),
        "bank_group": bank_group_report(submission, values, bank, bank_group),
        "country": country_report(submission, values, as_of),
    }
    for key, df in frames.items():
        df.createOrReplaceTempView(VIEW_NAMES[key])
    return dict(VIEW_NAMES)


def publishable_totals(submission: DataFrame, values: DataFrame, bank: DataFrame,
                       bank_group: DataFrame, min_banks: int = 3) -> DataFrame:
    """Bank-group totals per date and form cell, without those that reveal one bank's figures.

    A total of fewer than ``min_banks`` banks is withheld. If it is the only one of its date
    and cell, it could be worked out from the cell's overall total, so the group with the
    next fewest banks is withheld as well.
    """
    cell = ("reference_date", "tab_value", "x_axis_value", "y_axis_value")
    facts = enrich(_reportable(submission).select("reference_date", "submission_id", "bank_id"), bank, bank_group)
    totals = (fact_value_join(facts, values).where(F.col("numeric_position").isNotNull())
              .groupBy("bank_group", *cell)
              .agg(F.count_distinct("bank_id").alias("n_banks"), F.sum("numeric_position").alias("total"))
              .withColumn("_few", F.col("n_banks") < min_banks))
    next_fewest = Window.partitionBy(*cell, "_few").orderBy("n_banks", F.asc_nulls_last("bank_group"))
    marked = totals.select("*", F.row_number().over(next_fewest).alias("_place"),
                           F.count_if("_few").over(Window.partitionBy(*cell)).alias("_n_few"))
    withheld = (F.when(F.col("_few"), F.lit("few_banks"))
                .when((F.col("_n_few") == 1) & (F.col("_place") == 1), F.lit("complementary")))
    return marked.select("bank_group", *cell, "n_banks", withheld.alias("withheld"),
                         F.when(withheld.isNull(), F.col("total")).alias("total"))
