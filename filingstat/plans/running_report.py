"""The bank-group report kept current by the changes of each load.

A full report reads all stored facts. This one is stored as sums and counts per group, and a
load adds only its own changes: what its facts add, and what the facts that they replace take
away. So keeping it current costs as much as the load, however much is stored. A reader adds
the changes up; :func:`compact` does so once and for all.

Amounts are added up as decimals, so that a replaced amount leaves nothing behind. The few that
no such decimal can hold exactly are added up apart, as doubles.

Groups are stored by bank, and the bank's current group is looked up when the report is read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingstat.operators.joins import enrich, fact_value_join
from filingstat.plans.reports import FACT_K, K, SUM, report_columns
from filingstat.session import hadoop_path, path_exists

FOLDER = "bank_group_report_changes"
EXACT = "decimal(38,10)"
GROUP = (*K, "bank_id")
SUMS = ("exact", "inexact", "n_amounts", "n_rows")


def signed_sums(submission: DataFrame, values: DataFrame, sign: int = 1) -> DataFrame:
    """What these facts and their amounts add to each group (``sign`` 1) or take away from it (-1)."""
    facts = submission.where(F.col("data_point_signature").isNotNull()).select(*FACT_K, "submission_id", "bank_id")
    amount = F.col("numeric_position")
    exact = amount.try_cast(EXACT)
    fits = F.coalesce(exact.cast("double") == amount, F.lit(False))
    return fact_value_join(facts, values).groupBy(*GROUP).agg(
        (F.coalesce(F.sum(F.when(fits, exact)), F.lit(0)) * sign).cast(EXACT).alias("exact"),
        (F.coalesce(F.sum(F.when(~fits, amount)), F.lit(0.0)) * sign).alias("inexact"),
        (F.count(amount) * sign).alias("n_amounts"), (F.count("*") * sign).alias("n_rows"))


def _added_up(changes: DataFrame) -> DataFrame:
    """One row for each group that has any rows left."""
    return changes.groupBy(*GROUP).agg(
        F.sum("exact").cast(EXACT).alias("exact"), *[F.sum(name).alias(name) for name in SUMS[1:]]).where("n_rows > 0")


def is_kept(spark: SparkSession, store: str) -> bool:
    """Whether the store has a report to keep current."""
    return path_exists(spark, f"{store}/{FOLDER}")


def start(spark: SparkSession, store: str, submission: DataFrame, values: DataFrame) -> None:
    """Store the report of all facts; from then on loads into this store keep it current."""
    add_changes(spark, store, signed_sums(submission, values))


def add_changes(spark: SparkSession, store: str, changes: DataFrame) -> None:
    """Add the changes of one load. They appear all at once, when their folder is named."""
    name = uuid.uuid4().hex
    changes.write.parquet(f"{store}/_staging/{name}/changes")
    publish_changes(spark, store, f"{store}/_staging/{name}/changes")


def publish_changes(spark: SparkSession, store: str, staged: str) -> None:
    """Make changes that were written to the folder ``staged`` part of the report."""
    fs, target = hadoop_path(spark, f"{store}/{FOLDER}/load={uuid.uuid4().hex}")
    fs.mkdirs(target.getParent())
    if not fs.rename(hadoop_path(spark, staged)[1], target):
        raise OSError(f"cannot move {staged} to {target}")


def _changes(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(f"{store}/{FOLDER}").select(*GROUP, *SUMS)


def read(spark: SparkSession, store: str, bank: DataFrame, bank_group: DataFrame) -> DataFrame:
    """The bank-group report as of the last load, equal to one made anew from the stored facts."""
    rows = enrich(_added_up(_changes(spark, store)), bank, bank_group)
    total = F.sum("exact").cast("double") + F.sum("inexact")
    return (rows.groupBy(*K, "bank_group").agg(F.when(F.sum("n_amounts") > 0, total).alias(SUM))
            .select(*report_columns(extra=("bank_group",))))


def compact(spark: SparkSession, store: str) -> None:
    """Replace all changes so far by their sums. Not to be run beside a load or a reader."""
    fs, folder = hadoop_path(spark, f"{store}/{FOLDER}")
    earlier = [status.getPath() for status in fs.listStatus(folder)]
    staged = f"{store}/_staging/{uuid.uuid4().hex}"
    _added_up(_changes(spark, store)).write.parquet(staged)
    for path in earlier:
        fs.delete(path, True)
    publish_changes(spark, store, staged)
