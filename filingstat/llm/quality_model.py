"""Text quality from a Kneser-Ney model of trusted text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingstat.llm.runs import join_small, read_documents
from filingstat.session import reliable_checkpoint

ORDER = 3
# An n-gram is one number with so many bits for each character, enough for every code point.
BITS = 21
# Characters whose n-grams are counted at once.
CHARS_AT_ONCE = 1 << 20
# A document stays within these quantiles of the trusted documents' perplexity in its
# language, widened by this share of the distance from the median.
QUANTILES = (0.002, 0.5, 0.998)
SLACK = 0.25
ANY_LANGUAGE = "*"


def grams(text: str) -> np.ndarray:
    """Every run of ORDER characters in a text that is preceded by line ends, as numbers."""
    points = np.frombuffer(("\n" * (ORDER - 1) + text).encode("utf-32-le"), dtype="<u4").astype(np.int64)
    found = points[:len(text)]
    for i in range(1, ORDER):
        found = found << BITS | points[i:len(text) + i]
    return found


def kneser_ney(found: np.ndarray, counts: np.ndarray, order: int = ORDER) -> list[tuple[np.ndarray, ...]]:
    """An interpolated modified Kneser-Ney model of sorted n-grams, lowest order first.

    Each order has its n-grams, their surprise in nats, its contexts and the surprise that
    a character not seen in a context adds to that of the next lower order. Counts of one,
    two and more lose a discount of their own, and what they lose goes to the next lower
    order. That order counts in how many contexts a character was seen instead of how
    often. All characters that were never seen count as one.
    """
    below, lower = [], 1 / (len(found) + 1)
    if order > 1:
        shorter, index, seen = np.unique(found & ((1 << BITS * (order - 1)) - 1), return_inverse=True, return_counts=True)
        below = kneser_ney(shorter, seen, order - 1)
        lower = np.exp(-below[-1][1])[index]
    ones, twos, threes, fours = (max(1, np.count_nonzero(counts == n)) for n in (1, 2, 3, 4))
    share = ones / (ones + 2 * twos)
    discounts = np.clip([0, 1 - 2 * share * twos / ones, 2 - 3 * share * threes / twos,
                         3 - 4 * share * fours / threes], [0, 0.1, 0.1, 0.1], [0, 1, 2, 3])
    lost = np.minimum(discounts[np.minimum(counts, 3)], counts)
    contexts, of = np.unique(found >> BITS, return_inverse=True)
    total = np.bincount(of, counts)
    passed_on = np.bincount(of, lost) / total
    return [*below, (found, -np.log((counts - lost) / total[of] + passed_on[of] * lower), contexts, -np.log(passed_on))]


def surprise(model: list[tuple[np.ndarray, ...]], wanted: np.ndarray, order: int = ORDER) -> np.ndarray:
    """The surprise in nats of the last character of each n-gram after the others."""
    if not order:
        return np.full(len(wanted), np.log(len(model[0][0]) + 1))
    found, known, contexts, passed_on = model[order - 1]
    at = np.minimum(np.searchsorted(found, wanted), len(found) - 1)
    result, new = known[at], np.flatnonzero(found[at] != wanted)
    if len(new):
        context = wanted[new] >> BITS
        at = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
        result[new] = np.where(contexts[at] == context, passed_on[at], 0) + surprise(
            model, wanted[new] & ((1 << BITS * (order - 1)) - 1), order - 1)
    return result


def language() -> Column:
    return F.coalesce("lang", F.lit(ANY_LANGUAGE))


def kneser_ney_tables(counts: DataFrame, order: int = ORDER) -> list[tuple[DataFrame, DataFrame]]:
    """The models that ``kneser_ney`` makes, of n-grams (lang, gram, n) that stay spread over the cluster.

    For each order, lowest first: (lang, gram, surprise) and (lang, context, surprise). Counts are
    joined with the sums of their context and with the next lower order, by language and n-gram.
    """
    suffix = F.col("gram").bitwiseAND(F.lit((1 << BITS * (order - 1)) - 1))
    if order > 1:
        below = kneser_ney_tables(counts.groupBy("lang", suffix.alias("gram")).agg(F.count("*").alias("n")), order - 1)
        lower = below[-1][0].select("lang", F.col("gram").alias("suffix"), F.exp(-F.col("surprise")).alias("lower"))
    else:
        below, lower = [], counts.groupBy("lang").agg((1 / (F.count("*") + 1)).alias("lower")).withColumn("suffix", F.lit(0).cast("long"))
    ones, twos, threes, fours = (F.greatest(F.lit(1), F.count_if(F.col("n") == n)) for n in (1, 2, 3, 4))
    share = ones / (ones + 2 * twos)
    discounts = counts.groupBy("lang").agg(F.array(*[
        F.greatest(F.lit(0.1), F.least(F.lit(float(n)), n - (n + 1) * share * more / these))
        for n, these, more in ((1, ones, twos), (2, twos, threes), (3, threes, fours))]).alias("discounts"))
    rows = counts.join(discounts, "lang").select(
        "lang", "gram", "n", F.shiftright("gram", BITS).alias("context"), suffix.alias("suffix"),
        F.least(F.get("discounts", F.least("n", F.lit(3)).cast("int") - 1), F.col("n")).alias("lost"))
    contexts = reliable_checkpoint(rows.groupBy("lang", "context").agg(
        F.sum("n").alias("total"), (F.sum("lost") / F.sum("n")).alias("passed_on")))
    grams = reliable_checkpoint(rows.join(contexts, ["lang", "context"]).join(lower, ["lang", "suffix"]).select(
        "lang", "gram", (-F.log((F.col("n") - F.col("lost")) / F.col("total") + F.col("passed_on") * F.col("lower"))).alias("surprise")))
    return [*below, (grams, contexts.select("lang", "context", (-F.log("passed_on")).alias("surprise")))]


def fit(trusted: DataFrame) -> dict[str, list[tuple[np.ndarray, ...]]]:
    """The model of each language, and one of all together.

    n-grams are counted where the text is, summed by language and n-gram, and made into models
    by joins of these counts. The driver gets the finished models, which every task needs.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                part, size = [], 0
                for text in [*texts, None]:
                    if part and (text is None or size > CHARS_AT_ONCE):
                        found, n = np.unique(np.concatenate(part), return_counts=True)
                        yield pd.DataFrame({"lang": lang, "gram": found, "n": n})
                        part, size = [], 0
                    if text is not None:
                        part.append(grams(text))
                        size += len(text)

    found = reliable_checkpoint(trusted.select(language().alias("lang"), "text").mapInPandas(count, "lang string, gram long, n long")
                                .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    together = found.groupBy(F.lit(ANY_LANGUAGE).alias("lang"), "gram").agg(F.sum("n").alias("n"))
    models = {}
    for tables in kneser_ney_tables(reliable_checkpoint(found.where(F.col("lang") != ANY_LANGUAGE).unionByName(together))):
        known, contexts = ({lang: part.sort_values(part.columns[1]) for lang, part in table.toPandas().groupby("lang")} for table in tables)
        for lang, part in known.items():
            models.setdefault(lang, []).append(tuple(
                column.to_numpy() for column in (part["gram"], part["surprise"], contexts[lang]["context"], contexts[lang]["surprise"])))
    return models


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, lang, perplexity, low, high, kept) of every document.

    ``labels`` has (doc_id, quality); documents of quality 1 are trusted. The model learns
    from all of them. Every document is scored over its whole text. The limits are quantiles over all trusted documents of a language: text above
    them reads unlike any trusted text, text below them repeats itself. A language without
    trusted documents, null included, is judged by those of all languages. A text that is
    null or empty has no perplexity and is not kept. If nothing is trusted, every other
    text is kept.
    """
    docs = docs.select("doc_id", "lang", "text")
    trusted = labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
    texts = docs.where("length(text) > 0")
    models = docs.sparkSession.sparkContext.broadcast(fit(join_small(texts, trusted, ["doc_id"], "left_semi")))

    @F.pandas_udf("double")
    def perplexity(langs: pd.Series, texts: pd.Series) -> pd.Series:
        anything = models.value.get(ANY_LANGUAGE)
        return pd.Series([(float(np.exp(surprise(models.value.get(lang, anything), grams(text)).mean()))
                           if anything else 1.0) if text else None for lang, text in zip(langs, texts)], dtype="float64")

    scores = reliable_checkpoint(docs.select("doc_id", "lang", perplexity("lang", "text").alias("perplexity")))
    known = (scores.join(trusted, "doc_id", "left_semi").where("perplexity is not null")
             .select(F.explode(F.array(language(), F.lit(ANY_LANGUAGE))).alias("judged_by"), "perplexity")
             .groupBy("judged_by").agg(F.percentile_approx("perplexity", list(QUANTILES), 100_000).alias("q")))
    low, middle, high = (F.col("q")[i] for i in range(3))
    limits = known.select("judged_by", (low - SLACK * (middle - low)).alias("low"),
                          (high + SLACK * (high - middle)).alias("high"))
    judged_by = F.when(F.col("lang").isin([row.judged_by for row in limits.select("judged_by").collect()]),
                       F.col("lang")).otherwise(ANY_LANGUAGE)
    return join_small(scores.withColumn("judged_by", judged_by), limits, ["judged_by"]).select(
        "doc_id", "lang", "perplexity", "low", "high",
        (F.col("perplexity").isNotNull() & F.coalesce(F.col("perplexity").between(F.col("low"), F.col("high")),
                                                      F.lit(True))).alias("kept"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """The quality of the whole documents table, judged by the labelled part of it."""
    return score_quality(read_documents(spark, base), spark.read.parquet(f"{base}/labels.parquet"))
