"""What is known before all returns are in: early totals, and the effect of a pending load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingstat.operators.joins import enrich
from filingstat.session import reliable_checkpoint

CELL = ("tab_value", "x_axis_value", "y_axis_value")
RETURN = ("bank_id", "form_id", "reference_date")


def _among(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows that agree with one of ``wanted`` in all columns of it, NULL equal to NULL."""
    same = [F.col(f"rows.{c}").eqNullSafe(F.col(f"wanted.{c}")) for c in wanted.columns]
    return rows.alias("rows").join(wanted.alias("wanted"), reduce(Column.__and__, same), "left_semi")


def flash_estimate(submission: DataFrame, values: DataFrame, bank: DataFrame,
                   bank_group: DataFrame) -> DataFrame:
    """Bank-group totals of the latest reporting date before every bank has reported.

    A bank that has not reported a form on that date counts with its last return. Of the
    amounts that a return has for one data point and cell, the last one loaded counts.
    """
    facts = (submission.where(F.col("data_point_signature").isNotNull()
                              & F.col("reference_date").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}"))
             .select("submission_id", "bank_id", "form_id", "data_point_signature",
                     F.substring("reference_date", 1, 10).alias("period")))
    returns = reliable_checkpoint(facts.groupBy("bank_id", "form_id").agg(F.max("period").alias("period")))
    latest = returns.agg(F.max("period")).first()[0]
    amounts = (_among(facts, returns).join(values.select("submission_id", "submission_value_id", "numeric_position", *CELL), "submission_id")
               .groupBy("bank_id", "form_id", "period", "data_point_signature", *CELL)
               .agg(F.max_by("numeric_position", F.struct("submission_id", "submission_value_id")).alias("amount"))
               .where(F.col("amount").isNotNull()))
    reported = F.col("period") == F.lit(latest)

    def total(test: Column) -> Column:
        return F.coalesce(F.sum(F.when(test, F.col("amount"))), F.lit(0.0))

    return (enrich(amounts, bank, bank_group).groupBy("bank_group", *CELL)
            .agg(total(reported).alias("reported_total"), total(~reported).alias("carried_total"),
                 F.count_distinct(F.when(reported, F.col("bank_id"))).alias("n_reported"),
                 F.count_distinct(F.when(~reported, F.col("bank_id"))).alias("n_carried"))
            .select("bank_group", *CELL, "reported_total", "carried_total",
                    (F.col("reported_total") + F.col("carried_total")).alias("estimate"),
                    "n_reported", "n_carried"))


def resubmission_impact(described: DataFrame, submission: DataFrame, values: DataFrame) -> DataFrame:
    """What loading the incoming facts would change in returns that are already stored.

    ``described`` is :func:`filingstat.operators.facts.describe_facts`. A return is one
    bank, form and date; those found on one side only are left out. Of facts that share a
    data point and cell, the last one counts on either side.
    """
    point = (*RETURN, "data_point_signature", *CELL)

    def last(rows: DataFrame, *order: str) -> DataFrame:
        return rows.groupBy(*point).agg(F.max_by("numeric_position", F.struct(*order)).alias("amount"))

    incoming = reliable_checkpoint(last(
        described.where(F.col("data_point_signature").isNotNull()), "filing_id", "position"))
    arrived = incoming.select(*RETURN).distinct()
    facts = submission.where(F.col("data_point_signature").isNotNull()).select(
        "submission_id", *RETURN, "data_point_signature")
    stored = reliable_checkpoint(last(_among(facts, arrived).join(
        values.select("submission_id", "submission_value_id", "numeric_position", *CELL), "submission_id"),
        "submission_id", "submission_value_id"))
    incoming = _among(incoming, stored.select(*RETURN).distinct())

    is_new, amount = F.col("_incoming"), F.col("amount")
    sides = incoming.withColumn("_incoming", F.lit(True)).unionByName(stored.withColumn("_incoming", F.lit(False)))
    matched = sides.groupBy(*point).agg(
        F.bool_or(is_new).alias("_new"), F.bool_or(~is_new).alias("_old"),
        F.max(F.when(~is_new, amount)).alias("stored_amount"), F.max(F.when(is_new, amount)).alias("incoming_amount"))
    change = (F.when(~F.col("_old"), F.lit("added")).when(~F.col("_new"), F.lit("missing"))
              .when(~F.col("stored_amount").eqNullSafe(F.col("incoming_amount")), F.lit("changed")))
    return (matched.withColumn("change", change).where(F.col("change").isNotNull())
            .select(*point, "change", "stored_amount", "incoming_amount"))
