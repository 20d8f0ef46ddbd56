"""Joins between the fact tables and the lookups.

The lookups (banks, groups, forms, countries) are fixed-size reference data of a
few hundred rows. Their Parquet files are tiny, so Spark's size-based planner
broadcasts them; the fact tables are joined to each other by ``submission_id`` with
a shuffle on that near-unique key, which cannot skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingstat.session import reliable_checkpoint

VALUE_COLUMNS = ("submission_value_id", "numeric_position", "tab_value",
                 "x_axis_value", "y_axis_value")


def fact_value_join(submission: DataFrame, submission_value: DataFrame,
                    value_columns: tuple[str, ...] = VALUE_COLUMNS) -> DataFrame:
    """Each stored fact with its amount rows, keeping facts that have none.

    Repeated rows on either side multiply, as in a plain left join; value rows
    without a fact do not appear.
    """
    values = submission_value.select("submission_id", *value_columns)
    return submission.join(values, "submission_id", "left")


def distinct_values(values: DataFrame, columns: tuple[str, ...] = VALUE_COLUMNS) -> DataFrame:
    """Value rows once per ``submission_value_id``, with ``submission_id`` and ``columns``.

    Rows sharing a value id are copies, so a ``distinct`` over the needed columns
    keeps exactly one of them; unlike dropping duplicates by id alone, it runs as
    a partial hash aggregate before the shuffle.
    """
    cols = ["submission_id", *dict.fromkeys(("submission_value_id",) + tuple(columns))]
    return values.select(*cols).distinct()


def bank_groups(bank: DataFrame, bank_group: DataFrame) -> DataFrame:
    """``bank_id, bank_name, bank_group``: each bank with its current group name."""
    groups = bank_group.select("bank_group_id", "bank_group")
    return (bank.select("bank_id", "bank_name", "bank_group_id")
            .join(groups, "bank_group_id", "left")
            .select("bank_id", "bank_name", "bank_group"))


def enrich(facts: DataFrame, bank: DataFrame, bank_group: DataFrame,
           form: DataFrame | None = None) -> DataFrame:
    """Fill ``bank_name``, ``bank_group`` and (with ``form``) ``form_name``.

    Values come from the lookups through ``bank_id`` and ``form_id``; copies stored
    on the facts are replaced. Each is NULL when a link is missing.
    """
    drop = [c for c in ("bank_name", "bank_group", "form_name") if c in facts.columns]
    # Each lookup is joined to the facts on its own: a single small table is sized
    # from its files and broadcast at planning time, while a lookup-to-lookup join
    # would be estimated as the product of both and shuffle the facts instead.
    banks = bank.select("bank_id", "bank_name", F.col("bank_group_id").alias("_group_id"))
    groups = bank_group.select(F.col("bank_group_id").alias("_group_id"), "bank_group")
    out = (facts.drop(*drop).join(banks, "bank_id", "left")
           .join(groups, "_group_id", "left").drop("_group_id"))
    if form is not None:
        out = out.join(form.select("form_id", F.col("form").alias("form_name")),
                       "form_id", "left")
    return out


def country_groups(country: DataFrame, country_group: DataFrame) -> DataFrame:
    """``country_id, country_group``: each country with its group name."""
    return (country.select("country_id", "country_group_id")
            .join(country_group.select("country_group_id", "country_group"),
                  "country_group_id", "left")
            .select("country_id", "country_group"))


def broadcast_if_small(lookup: DataFrame, most_rows: int = 100_000) -> DataFrame:
    """``lookup`` computed once and marked for broadcast if it has at most ``most_rows`` rows.

    A larger one is joined by shuffle, where adaptive execution splits hot keys.
    """
    lookup = reliable_checkpoint(lookup)
    return F.broadcast(lookup) if lookup.count() <= most_rows else lookup
