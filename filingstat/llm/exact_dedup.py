"""Exact duplicates by merging sorted runs of digests in a tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingstat.llm.runs import read_documents
from filingstat.session import reliable_checkpoint

WHITE_SPACE = " \t\n\x0b\x0c\r"
# Runs at the start, as a power of two, and how many powers each round of merging takes away.
RUN_BITS = 8
ROUND_BITS = 4


def text_digests(docs: DataFrame) -> DataFrame:
    """(doc_id, digest, n_kept, n_chars, run) of every document, null text counting as empty.

    ``digest`` is the SHA-256 of the text without white space, ``n_kept`` that text's
    length, and ``run`` the number of the input partition, modulo the number of runs.
    """
    text = F.coalesce("text", F.lit(""))
    kept = F.translate(text, WHITE_SPACE, "")
    return docs.select(
        "doc_id", F.unhex(F.sha2(kept, 256)).alias("digest"), F.length(kept).alias("n_kept"),
        F.length(text).alias("n_chars"),
        F.spark_partition_id().bitwiseAND(F.lit((1 << RUN_BITS) - 1)).alias("run"))


def merge_runs(digests: DataFrame) -> DataFrame:
    """(digest, n_kept, keep_id, group_size): of each text the longest original, then the smallest id.

    Every round joins the runs whose numbers agree but for their last bits. Each run is
    sorted and reduced to one row for a digest before it is sent and merged again where
    it arrives, so a text with very many copies leaves a partition as a single row. A
    text counts as equal only if the digest and the length agree.
    """
    runs = digests.select("run", "digest", "n_kept", F.struct(
        (-F.col("n_chars")).alias("shortness"), "doc_id").alias("best"), F.lit(1).cast("long").alias("copies"))
    for left in range(RUN_BITS - ROUND_BITS, -1, -ROUND_BITS):
        run = F.shiftright("run", ROUND_BITS) if left else F.lit(0)
        runs = (runs.groupBy(run.alias("run"), "digest", "n_kept")
                .agg(F.min("best").alias("best"), F.sum("copies").alias("copies")))
    return runs.select("digest", "n_kept", F.col("best.doc_id").alias("keep_id"),
                       F.col("copies").alias("group_size"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) of every document, dropped ones too.

    Texts are equal if they are the same without ASCII white space. The row with the most
    code points stays, then the one with the smallest doc_id. If a doc_id itself occurs
    several times, its rows share one fate. An empty table gives an empty result.
    """
    digests = reliable_checkpoint(text_digests(docs))
    return digests.join(merge_runs(digests), ["digest", "n_kept"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def document_exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Exact-duplicate groups of the whole documents table."""
    return exact_duplicates(read_documents(spark, base))
