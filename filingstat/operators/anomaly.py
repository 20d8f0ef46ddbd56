"""A per-cell model of usual amounts, used to score incoming facts.

Amounts span many orders of magnitude and include negatives, so they are compared
on a signed log scale, ``sign(v)·ln(1 + |v|)``. For each form cell (table, x, y)
the model keeps the median and the median absolute deviation (MAD) of the stored
amounts of current fact versions. An incoming fact's score is the robust z-score
``0.6745·(y - median) / MAD``; an absolute score above 3.5 marks it unusual. Both
medians come from ``percentile_approx``, a mergeable sketch, so each cell costs
one bounded summary per task however many facts it holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingstat.operators.joins import distinct_values, fact_value_join
from filingstat.operators.versions import current_fact_rows

CELL = ("tab_value", "x_axis_value", "y_axis_value")

# Robust z-score scale (MAD of a normal distribution) and the usual cut-off.
MAD_SCALE = 0.6745
UNUSUAL_SCORE = 3.5


def signed_log(value: Column) -> Column:
    """``sign(v)·ln(1 + |v|)``: a log scale that keeps the sign and zero."""
    return F.signum(value) * F.log1p(F.abs(value))


def history_amounts(submission: DataFrame, values: DataFrame) -> DataFrame:
    """Stored amounts of current fact versions, one per value row id, per cell."""
    facts = current_fact_rows(submission).select("submission_id")
    rows = fact_value_join(facts, distinct_values(values, ("numeric_position",) + CELL),
                           ("numeric_position",) + CELL)
    return rows.where(F.col("numeric_position").isNotNull()).select(*CELL, "numeric_position")


def fit_cell_model(amounts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per cell: ``n_history``, ``cell_median`` and ``cell_mad`` on the log scale."""
    logged = amounts.withColumn("_y", signed_log(F.col("numeric_position")))
    medians = logged.groupBy(*CELL).agg(
        F.count("*").alias("n_history"),
        F.percentile_approx("_y", 0.5, accuracy).alias("cell_median"))
    spread = (logged.join(medians, list(CELL))
              .groupBy(*CELL).agg(F.percentile_approx(
                  F.abs(F.col("_y") - F.col("cell_median")), 0.5, accuracy).alias("cell_mad")))
    return medians.join(spread, list(CELL))


def score_facts(facts: DataFrame, model: DataFrame, threshold: float = UNUSUAL_SCORE) -> DataFrame:
    """Score incoming facts against their cell's model.

    ``score`` is NULL when the fact has no amount or its cell has no stored ones;
    ``n_history`` tells how many there are to go by. With zero spread, an amount equal to the median
    scores 0 and any other is unusual.
    """
    y = signed_log(F.col("numeric_position"))
    scored = facts.join(model, list(CELL), "left")
    known = F.col("n_history").isNotNull()
    deviation = y - F.col("cell_median")
    score = (F.when(~known | F.col("numeric_position").isNull(), F.lit(None))
             .when(F.col("cell_mad") > 0, F.lit(MAD_SCALE) * deviation / F.col("cell_mad"))
             .when(deviation == 0, F.lit(0.0)))
    unusual = (F.when(~known | F.col("numeric_position").isNull(), F.lit(None))
               .when(F.col("cell_mad") > 0, F.abs(score) > threshold)
               .otherwise(deviation != 0))
    return scored.withColumn("score", score.cast("double")).withColumn("is_unusual", unusual)


def value_anomalies(described_facts: DataFrame, submission: DataFrame,
                    values: DataFrame) -> DataFrame:
    """Incoming facts with their cell model and unusualness score."""
    model = fit_cell_model(history_amounts(submission, values))
    facts = described_facts.select("filing_id", "position", "bank_id", "reference_date",
                                   *CELL, "numeric_position")
    return score_facts(facts, model).select(
        "filing_id", "position", "bank_id", "reference_date", *CELL, "numeric_position",
        "n_history", "cell_median", "cell_mad", "score", "is_unusual")
