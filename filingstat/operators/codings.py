"""Codings of stored facts: the dimensions that say what a fact is, whoever reports it and when."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filingstat.functions.signatures import ENTITY_KEY, canonical_json, parse_signature
from filingstat.session import reliable_checkpoint

PERIOD_KEY = "period"
SKETCHES = "data_point_sketches"
# Registers of a sketch, as a power of two: the relative standard error is 0.8 %.
SKETCH_SIZE = 14


def _coded(submission: DataFrame, *columns: str) -> DataFrame:
    """Stored facts with a readable signature: ``columns`` and ``members``, its non-null members, sorted by name."""
    members = F.array_sort(F.map_entries(F.map_filter(
        parse_signature(F.col("data_point_signature")), lambda key, value: value.isNotNull() & ~key.isin(ENTITY_KEY, PERIOD_KEY))))
    return submission.select(*columns, members.alias("members")).where("members is not null")


def _without(members: Column, place: Column) -> Column:
    return F.filter(members, lambda _, i: i != place)


def miscoded_facts(submission: DataFrame, ratio: float = 5) -> DataFrame:
    """Facts whose coding differs in exactly one dimension from one that far more banks use.

    "Far more" is at least ``ratio`` times as many. One row for each fact and such coding, with
    both members of the differing dimension, NULL where it is missing, and the banks that use
    either coding.

    Codings are few beside the facts. Each is indexed by what is left of it without one of its
    members; two codings that differ in one dimension meet at the same rest.

    Facts take many times their stored size once their signatures are read. Spark judges by the
    stored size and would send all of them through the driver, so the joins are merge joins.
    """
    facts = _coded(submission, "submission_id", "bank_id").distinct()
    codings = reliable_checkpoint(facts.groupBy("members").agg(F.count_distinct("bank_id").alias("n_banks")))
    rests = codings.select("members", "n_banks", F.posexplode("members").alias("place", "m")).select(
        "members", "n_banks", _without(F.col("members"), F.col("place")).alias("rest"),
        F.col("m.key").alias("dimension"), F.col("m.value").alias("member"))
    # A coding that lacks a dimension altogether is itself the rest of those that have it.
    lacking = rests.select("rest", "dimension").distinct().hint("merge").join(codings.withColumnRenamed("members", "rest"), "rest").select(
        F.col("rest").alias("members"), "n_banks", "rest", "dimension", F.lit(None).cast("string").alias("member"))
    index = rests.unionByName(lacking)
    usual = index.select("rest", "dimension", F.col("member").alias("usual_member"), F.col("n_banks").alias("usual_banks"))
    suspects = index.join(usual.hint("merge"), ["rest", "dimension"]).where(
        (F.col("usual_banks") >= F.lit(ratio) * F.col("n_banks")) & ~F.col("member").eqNullSafe(F.col("usual_member")))
    return facts.join(suspects.hint("merge"), "members").select(
        "submission_id", "bank_id", "dimension", "member", "usual_member", "n_banks", "usual_banks")


def store_sketches(submission: DataFrame, store: str) -> None:
    """Store, for each period, a small summary of the data points it has facts of.

    A data point is a signature without its period. Facts without a readable signature or date
    are left out. Summaries of later loads can be appended: those of one period are merged.
    """
    period = F.regexp_extract("reference_date", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}", 0)
    point = canonical_json(parse_signature(F.col("data_point_signature")), (PERIOD_KEY,))
    (submission.select(period.alias("period"), point.alias("point")).where("period <> '' and point is not null")
     .groupBy("period").agg(F.hll_sketch_agg("point", SKETCH_SIZE).alias("sketch")).write.mode("append").parquet(f"{store}/{SKETCHES}"))


def data_points_by_range(spark: SparkSession, store: str) -> DataFrame:
    """About how many different data points each range of stored periods has, from the summaries alone.

    There is one summary for each period, so the ranges are few; each is the one before it,
    merged with one more summary.
    """
    sketches = spark.read.schema("period string, sketch binary").parquet(f"{store}/{SKETCHES}").groupBy("period").agg(
        F.hll_union_agg("sketch").alias("sketch"))
    first = sketches.select(F.col("period").alias("first_period"))
    ranges = first.join(F.broadcast(sketches), F.col("first_period") <= F.col("period"))
    growing = Window.partitionBy("first_period").orderBy("period")
    return ranges.select("first_period", F.col("period").alias("last_period"), F.hll_sketch_estimate(
        F.hll_union_agg("sketch").over(growing)).cast("double").alias("approx_data_points"))
