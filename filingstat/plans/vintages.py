"""Lending to local authorities as it was known at the end of every month, to study revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filingstat.operators.joins import distinct_values, enrich
from filingstat.operators.versions import FACT_KEY, keyed_facts
from filingstat.plans.aggregates import LOANS_SELECTOR, Selector, selection


def _validity(submission: DataFrame, selected) -> DataFrame:
    """Each fact version that was ever current: its id, bank, date, and the months ``since`` to before ``until``.

    Months count from year 0; ``since`` is 0 for loads without a time, ``until`` NULL for versions
    still current. Of a fact's loads in one month only the last can be current at its end, so
    a fact reloaded very often has few rows here.
    """
    month = F.coalesce(F.year("timestamp") * 12 + F.month("timestamp"), F.lit(0)).alias("since")
    loads = (keyed_facts(submission).groupBy(*FACT_KEY, month)
             .agg(F.max_by(F.coalesce(selected, F.lit(False)), "submission_id").alias("selected"),
                  F.max("submission_id").alias("submission_id")))
    later = Window.partitionBy(*FACT_KEY).orderBy(F.desc("submission_id")).rowsBetween(Window.unboundedPreceding, -1)
    return (loads.withColumn("until", F.min("since").over(later))
            .where(F.col("selected") & (F.col("until").isNull() | (F.col("until") > F.col("since"))))
            .select("submission_id", "bank_id", "reference_date", "since", "until"))


def loans_vintages(submission: DataFrame, values: DataFrame, bank: DataFrame, bank_group: DataFrame,
                   selector: Selector | None = None) -> DataFrame:
    """(known_at, bank_group, reference_date, total, n_banks) at the end of each month with any load.

    A fact counts in the version that was the latest one then. Loads without a time were known
    from the start. ``selector`` may name columns of facts, ``tab_value`` and ``bank_group``; it is
    the loans one by default. Later loads change nothing of earlier months.
    """
    selector = selector or LOANS_SELECTOR
    late = {name: members for name, members in selector.items() if name in ("bank_group", "tab_value")}
    facts = _validity(submission, selection({k: v for k, v in selector.items() if k not in late}))
    amounts = distinct_values(values, ("submission_value_id", "numeric_position", "tab_value"))
    sums = (enrich(facts.join(amounts, "submission_id"), bank, bank_group).where(selection(late))
            .groupBy("bank_group", "bank_id", "reference_date", "since", "until").agg(F.sum("numeric_position").alias("total")))
    # The months of all loads, a list that the calendar bounds.
    months = sorted(row[0] for row in submission.where("timestamp is not null").select(
        F.year("timestamp") * 12 + F.month("timestamp")).distinct().collect())
    known = F.filter(F.lit(months).cast("array<int>") if months else F.array().cast("array<int>"),
                     lambda m: (m >= F.col("since")) & (F.col("until").isNull() | (m < F.col("until"))))
    return (sums.withColumn("month", F.explode(known)).groupBy("month", "bank_group", "reference_date")
            .agg(F.sum("total").alias("total"), F.count_distinct("bank_id").alias("n_banks"))
            .select(F.last_day(F.make_date(((F.col("month") - 1) / 12).cast("int"), (F.col("month") - 1) % 12 + 1, F.lit(1))).alias("known_at"),
                    "bank_group", "reference_date", "total", "n_banks"))
