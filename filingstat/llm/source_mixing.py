"""Mixing sources to target weights by temperature."""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filingstat.llm.runs import join_small, read_documents
from filingstat.session import reliable_checkpoint

# How often a document may occur in the mix at most, on average over its source.
MOST_REPEATS = 2.0
# Blocks that each source is cut into. The budget is exact to a document all the same.
BLOCKS = 4096
STEPS = 20


def _tokens() -> Column:
    """White-space tokens of a text, near enough to weigh sources by."""
    return F.when(F.length("text") > 0, F.size(F.split("text", " "))).otherwise(0).cast("long")


def _source() -> Column:
    """The source as a join key that is never null; a null source is one of its own."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def mixing_exponent(sizes: DataFrame, most_repeats: float | None = MOST_REPEATS,
                    entropy: float | None = None) -> float:
    """The exponent from 0 to 1 that turns token shares into weights.

    0 gives every source the same weight, 1 leaves the shares as they are. The result is
    the smallest exponent at which no source is repeated more than ``most_repeats`` times
    as often as the largest one and, if ``entropy`` is given, the weights' entropy in nats
    is at most that. Both fall as the exponent grows, so halving the interval finds it.
    ``sizes`` has one positive number ``share`` for each source.
    """
    power = lambda x: F.pow("share", F.lit(x))
    low, high = 0.0, 1.0
    for step in range(STEPS + 1):
        at = (low + high) / 2 if step else 0.0
        total, logs, most, least = sizes.agg(
            F.sum(power(at)), F.sum(power(at) * F.log("share")), F.max(power(at - 1)), F.min(power(at - 1))).first()
        if not total:
            return 1.0
        fits = ((most_repeats is None or most / least <= most_repeats)
                and (entropy is None or log(total) - at * logs / total <= entropy))
        if fits and not step:
            return 0.0
        low, high = (low, at) if fits else (at, high)
    return high


def mix_sources(docs: DataFrame, most_repeats: float | None = MOST_REPEATS, entropy: float | None = None,
                budget: int | None = None) -> DataFrame:
    """The documents as often as the mix needs them, with ``epoch`` and ``block`` added.

    A source's weight is its share of the tokens to the power of ``mixing_exponent``. The
    weights are realised within ``budget`` tokens; by default that is the smallest budget
    with every document at least once. Whole repeats take every document of a source.
    For the rest, the source is cut into BLOCKS blocks by a hash of the ids, which puts it
    into random order; the first blocks are taken until the tokens are reached, the last
    one in part. Rows of all sources with the same epoch and block make up one piece of
    the training stream, so every piece has the mix's proportions.

    Texts without tokens stay once for every whole repeat. Documents that share an id
    share their place. An empty table gives an empty result.
    """
    draw = F.xxhash64(F.lit("mix"), "doc_id")
    docs = docs.withColumns({"_source": _source(), "_block": F.pmod(draw, F.lit(BLOCKS)).cast("int"),
                             "_draw": F.shiftrightunsigned(draw, 12), "_tokens": _tokens()})
    blocks = reliable_checkpoint(docs.groupBy("_source", "_block").agg(F.sum("_tokens").alias("tokens")))
    sizes = blocks.groupBy("_source").agg(F.sum("tokens").alias("tokens")).where("tokens > 0")
    everything = sizes.agg(F.sum("tokens")).first()[0] or 1
    sizes = reliable_checkpoint(sizes.withColumn("share", F.col("tokens") / F.lit(everything)))
    exponent = mixing_exponent(sizes, most_repeats, entropy)
    repeats = F.pow("share", F.lit(exponent - 1))
    scale = sizes.agg(F.min(repeats), F.sum(F.pow("share", F.lit(exponent)))).first()
    # Rounding keeps a repeat of exactly one from falling just below it.
    repeats = F.round(repeats / F.lit(scale[0] or 1.0) if budget is None
                      else repeats * F.lit(budget / everything / (scale[1] or 1.0)), 9)
    plan = sizes.select("_source", F.floor(repeats).cast("int").alias("_whole"),
                        ((repeats - F.floor(repeats)) * F.col("tokens")).alias("_rest"))
    so_far = F.sum("tokens").over(Window.partitionBy("_source").orderBy("_block"))
    cuts = (blocks.withColumn("so_far", so_far).join(plan, "_source").where("so_far > _rest")
            .groupBy("_source", "_whole", "_rest")
            .agg(F.min("_block").alias("_cut_block"), F.min(F.col("so_far")).alias("_end"))
            .join(blocks.toDF("_source", "_cut_block", "_size"), ["_source", "_cut_block"])
            .select("_source", "_whole", "_cut_block", (F.col("_rest") - F.col("_end") + F.col("_size")).alias("_left")))
    cuts = reliable_checkpoint(cuts)
    # One block of each source is put in order row by row, without its texts.
    within = F.sum("_tokens").over(Window.partitionBy("_source").orderBy("_draw"))
    last = (join_small(docs.select("_source", "_block", "_draw", "_tokens"), cuts, ["_source"], "inner")
            .where("_block = _cut_block").withColumn("within", within).where("within <= _left")
            .groupBy("_source").agg(F.max("_draw").alias("_cut_draw")))
    plan = reliable_checkpoint(cuts.join(last, "_source", "left"))
    extra = (F.col("_block") < F.col("_cut_block")) | (
        (F.col("_block") == F.col("_cut_block")) & F.coalesce(F.col("_draw") <= F.col("_cut_draw"), F.lit(False)))
    times = F.coalesce(F.col("_whole") + extra.cast("int"), F.lit(1))
    columns = [c for c in docs.columns if not c.startswith("_")]
    return (join_small(docs, plan, ["_source"]).withColumn("_times", times).where("_times > 0")
            .select(*columns, F.explode(F.sequence(F.lit(1), "_times")).alias("epoch"), F.col("_block").alias("block")))


def document_mix(spark: SparkSession, base: str) -> DataFrame:
    """The place of every document in a mix of all sources: (doc_id, source, epoch, block)."""
    return mix_sources(read_documents(spark, base).select("doc_id", "source", "text")).drop("text")
