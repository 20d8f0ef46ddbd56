"""Versions of stored facts across resubmissions and reloads.

A fact is identified by bank, form, reporting date and signature (NULL equal to
NULL); ids count loads, so the greatest ``submission_id`` of a key is its current
version. Repeated rows with one id are copies and count once.

Current versions use the greatest id of a grouped aggregate rather than a window: the
partial aggregate keeps one row per key and task before the shuffle, so a fact
loaded very many times costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filingstat.operators.joins import distinct_values
from filingstat.operators.keys import rank_within

FACT_KEY = ("bank_id", "form_id", "reference_date", "data_point_signature")


def keyed_facts(submission: DataFrame) -> DataFrame:
    """Stored facts that have a fact key (a non-NULL signature)."""
    return submission.where(F.col("data_point_signature").isNotNull())


def value_totals(values: DataFrame) -> DataFrame:
    """Per ``submission_id``: sum of non-NULL amounts, each value row id once."""
    return (distinct_values(values, ("numeric_position",)).groupBy("submission_id")
            .agg(F.sum("numeric_position").alias("numeric_position")))


def current_versions(submission: DataFrame) -> DataFrame:
    """One row per fact key: the current ``submission_id`` and the number of versions."""
    return keyed_facts(submission).groupBy(*FACT_KEY).agg(
        F.max("submission_id").alias("submission_id"), F.countDistinct("submission_id").alias("versions"))


def fact_current_version(submission: DataFrame, values: DataFrame) -> DataFrame:
    """Current version of every fact with its amount and number of versions."""
    current = current_versions(submission)
    return (current.join(value_totals(values), "submission_id", "left")
            .select(*FACT_KEY, "submission_id", "numeric_position", "versions"))


def current_fact_rows(submission: DataFrame) -> DataFrame:
    """The stored row of each fact's current version, once per key.

    Only ids are aggregated; the rows follow by their id, whose copies are all alike.
    """
    facts = keyed_facts(submission)
    current = facts.groupBy(*FACT_KEY).agg(F.max("submission_id").alias("submission_id"))
    return facts.join(current.select("submission_id"), "submission_id", "left_semi").distinct() \
        .select(*submission.columns)


def fact_version_history(submission: DataFrame) -> DataFrame:
    """Each load of each fact, numbered, with the load that superseded it.

    Ranking is split over range partitions (:func:`rank_within`), so a fact loaded
    a very large number of times is numbered by several tasks.
    """
    versions = keyed_facts(submission).select(*FACT_KEY, "submission_id").distinct()
    ranked = rank_within(versions, list(FACT_KEY), "submission_id")
    return (ranked
            .withColumn("version_number", F.col("rank"))
            .withColumn("superseded_by", F.col("next_value"))
            .withColumn("is_current", F.col("superseded_by").isNull())
            .select("submission_id", *FACT_KEY, "version_number", "superseded_by",
                    "is_current"))


def fact_revisions(submission: DataFrame, values: DataFrame) -> DataFrame:
    """First and last stored amount of every fact loaded more than once.

    Facts with a single version leave before any amount is looked up.
    """
    revised = (keyed_facts(submission).select(*FACT_KEY, "submission_id").distinct().groupBy(*FACT_KEY)
               .agg(F.count("*").alias("versions"), F.min("submission_id").alias("first_submission_id"),
                    F.max("submission_id").alias("last_submission_id")).where(F.col("versions") >= 2))
    totals = value_totals(values)
    return (revised.join(totals.toDF("first_submission_id", "first_value"), "first_submission_id", "left")
            .join(totals.toDF("last_submission_id", "last_value"), "last_submission_id", "left")
            .select(*FACT_KEY, "versions", "first_submission_id", "last_submission_id", "first_value", "last_value",
                    (~F.col("first_value").eqNullSafe(F.col("last_value"))).alias("changed")))


def fact_value_history_by_cell(submission: DataFrame, values: DataFrame) -> DataFrame:
    """Every amount a bank ever had in a form cell, load by load.

    A history is all amounts of one bank, period and cell in the order of their ids.
    ``revised`` marks an amount that differs from the one before. Copies of a row count once.
    """
    cell = ("tab_value", "x_axis_value", "y_axis_value")
    facts = submission.select("submission_id", "bank_id", F.col("timestamp").alias("load_time")).distinct()
    amounts = values.select("submission_value_id", "submission_id", F.col("timestamp_sub").alias("reporting_period"),
                            *cell, F.col("numeric_position").alias("amount")).distinct()
    order = Window.partitionBy("bank_id", "reporting_period", *cell).orderBy("submission_id", "submission_value_id")
    before = F.lag("amount").over(order)
    version = F.row_number().over(order)
    return (amounts.join(facts, "submission_id")
            .select("*", version.alias("version"), before.alias("previous_amount"))
            .select("submission_value_id", "submission_id", "bank_id", "reporting_period", *cell, "load_time",
                    "version", "amount", "previous_amount",
                    ((F.col("version") > 1) & ~F.col("amount").eqNullSafe(F.col("previous_amount"))).alias("revised")))
