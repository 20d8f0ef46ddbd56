"""Statistics declared as data: weighted sums over member selections of a report.

A new statistic needs rows in a table of terms and no code. All declared statistics are
evaluated together, in one pass over the report. Equal selectors are evaluated once. An
index holds, for each member code in use, one bitmap of the selectors that allow it; a row's
selectors are the intersection of the bitmaps of its members.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingstat.operators.joins import broadcast_if_small
from filingstat.operators.keys import number_rows
from filingstat.plans.aggregates import TRANSIT_A, TRANSIT_B, TRANSIT_FUNCTION, Selector
from filingstat.plans.reports import SUM
from filingstat.session import reliable_checkpoint

# One row for each term of a statistic. A NULL among a column's members allows NULL there.
TERM_SCHEMA = "statistic_name string, coefficient double, selector map<string, array<string>>"
# Index parts of up to so many 64-bit words are broadcast.
BROADCAST_WORDS = 4_000_000


def declare(spark: SparkSession, name: str, terms: list[tuple[float, Selector]]) -> DataFrame:
    """The rows that declare one statistic: the sum of coefficient times selected total over ``terms``."""
    return spark.createDataFrame([(name, float(weight), selector) for weight, selector in terms], TERM_SCHEMA)


def transit_declaration(spark: SparkSession, add: float, sub: float) -> DataFrame:
    """The transit-item deductions, each selection summed once, as declared terms."""
    return declare(spark, TRANSIT_FUNCTION, [(-(1 + add), TRANSIT_A), (sub - 1, TRANSIT_B)])


def _bitmaps(rows: DataFrame, keys: list[str], words: int) -> DataFrame:
    """For each key one array of ``words`` 64-bit words, with a bit for each ``id`` among its rows."""
    parts = (rows.groupBy(*keys, F.expr("cast(id div 64 as int)").alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(id % 64 as int)))").alias("bits")))
    found = parts.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("found"))
    return found.select(*keys, F.transform(
        F.sequence(F.lit(0), F.lit(words - 1)),
        lambda word: F.coalesce(F.try_element_at("found", word), F.lit(0).cast("long"))).alias("bits"))


def member_index(selectors: DataFrame, members: DataFrame, words: int) -> DataFrame:
    """(column, member, bits): the selectors that each of ``members`` (column, member) meets.

    A selector that does not name the column is met by every member of it. ``selectors`` has
    ``id`` and ``selector``, an array of (column, members).
    """
    named = selectors.select("id", F.explode("selector").alias("named")).select("id", "named.*")
    allowed = _bitmaps(named.select("id", "column", F.explode("members").alias("member")), ["column", "member"], words)
    naming = _bitmaps(named, ["column"], words).withColumnRenamed("bits", "naming")
    same = [members["column"] == allowed["column"], members["member"].eqNullSafe(allowed["member"])]
    bits = F.coalesce(allowed["bits"], F.array_repeat(F.lit(0).cast("long"), words))
    return (members.join(allowed, same, "left").select(members["column"], members["member"], bits.alias("bits"))
            .join(naming, "column")
            .select("column", "member", F.zip_with(
                "bits", "naming", lambda bits, naming: bits.bitwiseOR(F.bitwise_not(naming))).alias("bits")))


def _standard(selector: Column) -> Column:
    """A selector as an array of (column, members), equal for equal selectors."""
    return F.array_sort(F.transform(F.map_entries(selector), lambda entry: F.struct(
        entry["key"].alias("column"), F.array_sort(F.array_distinct(entry["value"])).alias("members"))))


def declared_statistics(report: DataFrame, terms: DataFrame) -> DataFrame:
    """(statistic_name, reference_date, value) of every statistic declared in ``terms`` (TERM_SCHEMA).

    There is a row for each reporting date on which any term of a statistic selects report
    rows. ``value`` adds up coefficient times selected total; it is NULL when a term selects
    no row on that date, or only rows without a total. A selector naming a column that the
    report lacks raises ValueError.
    """
    terms = reliable_checkpoint(terms.select("statistic_name", "coefficient", _standard(F.col("selector")).alias("selector")))
    selectors = reliable_checkpoint(number_rows(terms.select("selector").distinct(), -1))
    columns = sorted(row[0] for row in selectors.select(F.explode("selector.column")).distinct().collect())
    if unknown := set(columns) - set(report.columns):
        raise ValueError(f"the report has no column {', '.join(sorted(unknown))}")
    words = max(1, -(-selectors.count() // 64))

    codings = reliable_checkpoint(report.groupBy(*dict.fromkeys(["reference_date", *columns])).agg(F.sum(SUM).alias("_total")))
    rows = codings.withColumn("_bits", F.array_repeat(F.lit(-1).cast("long"), words))
    if columns:
        members = codings.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("member")) for c in columns])).alias("m")) \
            .select("m.*").distinct()
        index = reliable_checkpoint(member_index(selectors, members, words))
        rows = reduce(lambda found, column: _meeting(found, index, column, words), columns, rows)
    selected = (rows.select("reference_date", "_total", F.posexplode("_bits").alias("word", "bits")).where("bits <> 0")
                .select("reference_date", "_total", "word",
                        F.explode(F.expr("filter(sequence(0, 63), bit -> (bits & shiftleft(1L, bit)) <> 0)")).alias("bit"))
                .groupBy((F.col("word") * 64 + F.col("bit")).cast("long").alias("id"), "reference_date")
                .agg(F.sum("_total").alias("total")))
    weighted = terms.join(selectors, "selector").join(selected, "id").withColumn("part", F.col("coefficient") * F.col("total"))
    sizes = terms.groupBy("statistic_name").agg(F.count("*").alias("n_terms"))
    sums = weighted.groupBy("statistic_name", "reference_date").agg(F.sum("part").alias("value"), F.count("part").alias("n"))
    return (sums.join(sizes, sums["statistic_name"].eqNullSafe(sizes["statistic_name"]))
            .select(sums["statistic_name"], "reference_date", F.when(F.col("n") == F.col("n_terms"), F.col("value")).alias("value")))


def _meeting(rows: DataFrame, index: DataFrame, column: str, words: int) -> DataFrame:
    """Keep, in the bitmap of each row, only the selectors that its member of ``column`` meets."""
    part = broadcast_if_small(index.where(F.col("column") == column).select(
        F.col("member").alias("_member"), F.col("bits").alias("_met")), BROADCAST_WORDS // words)
    return (rows.join(part, rows[column].cast("string").eqNullSafe(part["_member"]))
            .withColumn("_bits", F.zip_with("_bits", "_met", lambda a, b: a.bitwiseAND(b))).drop("_member", "_met"))
