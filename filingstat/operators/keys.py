"""Id counters and gap-free surrogate keys for loads.

Stored ids are counters: the next load continues from the greatest stored value.
Incoming facts are numbered in file order, then fact order, without gaps. A global
``row_number`` would pull every fact into one task, so numbering is a distributed
prefix sum instead: filings (one small row each) are range-partitioned by their
order key, each partition sums its own fact counts, and a table with one row per
partition gives every partition its starting offset. A fact's id is then
``high water + filing offset + position``, computed where the fact already is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filingstat.session import reliable_checkpoint

HIGH_WATER_COLUMNS = ("max_submission_value_id", "max_submission_value_type_id",
                      "max_submission_id")


def high_water(submission_value: DataFrame) -> DataFrame:
    """Greatest stored ids, read from ``submission_value`` as the loader does.

    Exactly one row; a column that is empty or all NULL gives 0, so the first
    load starts at 1.
    """
    return submission_value.agg(
        F.coalesce(F.max("submission_value_id"), F.lit(0)).cast("bigint")
        .alias("max_submission_value_id"),
        F.coalesce(F.max("submission_value_type_id"), F.lit(0)).cast("bigint")
        .alias("max_submission_value_type_id"),
        F.coalesce(F.max("submission_id"), F.lit(0)).cast("bigint")
        .alias("max_submission_id"),
    )


def read_high_water(submission_value: DataFrame) -> tuple[int, int, int]:
    """Collect the one-row high water mark, so later appends cannot shift it."""
    row = high_water(submission_value).first()
    return tuple(int(row[c]) for c in HIGH_WATER_COLUMNS)


def prefix_offsets(rows: DataFrame, order: list[str], count: str,
                   partitions: int | None = None, how: str = "sum") -> DataFrame:
    """Exclusive running aggregate of ``count`` over ``rows`` ordered by ``order``.

    ``order`` must be unique per row. Returns the rows with an ``offset`` column:
    the sum (``how="sum"``, 0 for the first row) or maximum (``how="max"``, NULL for
    the first row) of ``count`` over all rows before it. Work is spread over range
    partitions; only one row per partition meets in a single task. The partition
    assignment is checkpointed so reruns after a lost executor agree.
    """
    spark = rows.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    combine = {"sum": F.sum, "max": F.max}[how]
    ranged = (rows.repartitionByRange(partitions, *order)
              .withColumn("_part", F.spark_partition_id()))
    ranged = reliable_checkpoint(ranged)
    before = Window.partitionBy("_part").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", combine(count).over(before))
    totals = ranged.groupBy("_part").agg(combine(count).alias("_total"))
    # One row per partition: a bounded table, ordered in a single small task.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("_part", combine("_total").over(earlier).alias("_start"))
    if how == "sum":
        offset = F.coalesce(F.col("_start"), F.lit(0)) + F.coalesce(F.col("_local"), F.lit(0))
    else:
        offset = F.greatest(F.col("_start"), F.col("_local"))
    out = local.join(F.broadcast(starts), "_part").withColumn("offset", offset)
    if how == "sum":
        out = out.withColumn("offset", F.col("offset").cast("bigint"))
    return out.drop("_part", "_local", "_start")


def rank_within(rows: DataFrame, key: list[str], order: str,
                partitions: int | None = None) -> DataFrame:
    """Rank rows within ``key`` by ``order`` (unique within a key), split for skew.

    Adds ``rank`` (1-based) and ``next_value`` (the least greater ``order`` of the
    same key, NULL for the last). Rows are range-partitioned by ``key, order``, so
    a key holding a large share of all rows is spread over several partitions;
    each partition ranks its own piece, and a table with one row per partition
    and key supplies the rows of earlier pieces and the first value of the next.
    NULL key values are compared as equal.
    """
    spark = rows.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (rows.repartitionByRange(partitions, *key, order)
              .withColumn("_part", F.spark_partition_id()))
    ranged = reliable_checkpoint(ranged)
    piece = Window.partitionBy("_part", *key).orderBy(order)
    local = (ranged.withColumn("_local", F.row_number().over(piece))
             .withColumn("_next", F.lead(order).over(piece)))
    pieces = ranged.groupBy("_part", *key).agg(F.count("*").alias("_n"),
                                               F.min(order).alias("_first"))
    along = Window.partitionBy(*key).orderBy("_part")
    pieces = pieces.select(
        *[F.col(k).alias(f"_k_{k}") for k in key], F.col("_part").alias("_p"),
        F.coalesce(F.sum("_n").over(along.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_before"),
        F.lead("_first").over(along).alias("_following"))
    same = [local["_part"] == pieces["_p"]] + [local[k].eqNullSafe(pieces[f"_k_{k}"])
                                               for k in key]
    joined = local.join(pieces, same)
    return (joined.withColumn("rank", (F.col("_before") + F.col("_local")).cast("int"))
            .withColumn("next_value", F.coalesce(F.col("_next"), F.col("_following")))
            .drop("_part", "_local", "_next", "_p", "_before", "_following",
                  *[f"_k_{k}" for k in key]))


def filing_offsets(scanned: DataFrame) -> DataFrame:
    """Offset of each accepted filing's first fact in load order.

    Load order is file path, then filing id. Returns ``filing_id, offset``.
    """
    meta = (scanned.where(F.col("accepted"))
            .select("filing_id", "file_path", F.col("fact_count").cast("bigint").alias("n")))
    return prefix_offsets(meta, ["file_path", "filing_id"], "n").select("filing_id", "offset")


def attach_ids(facts: DataFrame, marks: tuple[int, int, int]) -> DataFrame:
    """Give each fact its three ids from its filing ``offset`` and ``position``.

    ``marks`` is ``(max_submission_value_id, max_submission_value_type_id,
    max_submission_id)`` as read before the load.
    """
    m_value, m_type, m_sub = marks
    n = F.col("offset") + F.col("position")
    return (facts
            .withColumn("submission_id", (F.lit(m_sub) + n).cast("bigint"))
            .withColumn("submission_value_id", (F.lit(m_value) + n).cast("bigint"))
            .withColumn("submission_value_type_id", (F.lit(m_type) + n).cast("bigint"))
            .drop("offset"))


_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def number_rows(rows: DataFrame, start: int) -> DataFrame:
    """Number ``rows`` ``start + 1, start + 2, ...`` without gaps, in no set order.

    Each row keeps its partition and position from ``monotonically_increasing_id``;
    the assignment is checkpointed, partition sizes are counted (one row per
    partition), and each partition starts after the ones before it.
    """
    tagged = reliable_checkpoint(rows.withColumn("_mid", F.monotonically_increasing_id()))
    tagged = tagged.withColumn("_part", F.shiftright(F.col("_mid"), _ROW_BITS))
    sizes = tagged.groupBy("_part").agg(F.count("*").alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0))
                          .alias("_start"))
    position = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (tagged.join(F.broadcast(starts), "_part")
            .withColumn("id", (F.lit(start) + F.col("_start") + position + 1).cast("bigint"))
            .drop("_mid", "_part", "_start"))
