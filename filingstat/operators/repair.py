"""Rewriting stored facts in standard form.

Badly written member codes, dates and signatures are missed by selections that compare
text exactly. The repair follows the same spellings that
:func:`filingstat.operators.quality.member_code_hygiene` reports against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingstat.functions.signatures import canonical_json, parse_signature
from filingstat.operators.joins import broadcast_if_small, enrich
from filingstat.operators.quality import MEMBER_KEYS, SIGNATURE_KEYS, member_spellings

_DATE_ONLY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_NEW = "_new_"


def _with_repairs(submission: DataFrame) -> DataFrame:
    """Each stored fact once, with a repaired copy of every column that takes part in a signature."""
    odd = broadcast_if_small(member_spellings(submission).where("value <> canonical"))
    rows = submission.distinct()
    for column in MEMBER_KEYS:
        spelling = odd.where(F.col("column_name") == column).select(
            F.col("value").alias(column), F.col("canonical").alias(_NEW + column))
        rows = rows.join(spelling, column, "left").withColumn(
            _NEW + column, F.coalesce(F.col(_NEW + column), F.col(column)))
    date = F.col("reference_date")
    return rows.withColumn(_NEW + "reference_date", F.when(
        date.rlike(_DATE_ONLY), F.concat(date, F.lit("T00:00:00"))).otherwise(date))


def repair_submission(submission: DataFrame, bank: DataFrame, bank_group: DataFrame,
                      form: DataFrame) -> DataFrame:
    """The stored facts, once each, in standard form.

    Member codes take their class's usual spelling, dates without a time get one, names
    come from the lookups, and a signature member that agreed with its column still does.
    A signature that is not a JSON object stays. Repairing the result changes nothing.
    """
    def repaired(key, value):
        new = value
        for column, member in SIGNATURE_KEYS.items():
            new = F.when((key == member) & (value == F.col(column)), F.col(_NEW + column)).otherwise(new)
        return new

    members = parse_signature(F.col("data_point_signature"))
    rows = _with_repairs(submission).withColumn("data_point_signature", F.coalesce(
        canonical_json(F.transform_values(members, repaired)), F.col("data_point_signature")))
    rows = rows.withColumns({column: F.col(_NEW + column) for column in SIGNATURE_KEYS})
    return enrich(rows, bank, bank_group, form).select(*submission.columns)


def repaired_values(submission: DataFrame, repaired: DataFrame) -> DataFrame:
    """(submission_id, column_name, old_value, new_value) of everything that a repair changed."""
    columns = (*SIGNATURE_KEYS, "data_point_signature", "bank_name", "bank_group", "form_name")
    new = repaired.select("submission_id", F.struct(*columns).alias("_new"))
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("old_value"),
                               F.col("_new")[c].alias("new_value")) for c in columns])
    return (submission.select("submission_id", *columns).distinct().join(new, "submission_id")
            .select("submission_id", F.inline(pairs))
            .where(~F.col("old_value").eqNullSafe(F.col("new_value"))))
