"""Making reports available to others: lasting SQL objects and stored report versions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingstat.plans.aggregates import (LOANS_FUNCTION, TRANSIT_ADD, TRANSIT_FUNCTION, TRANSIT_SUB,
                                         loans_function_sql, transit_function_sql)
from filingstat.plans.refresh import report_schema
from filingstat.plans.reports import FACT_K, K, PINNED_DATE, SUM, VIEW_NAMES
from filingstat.sources.tables import table_path

# The amount that each published object is totalled by; the snapshot has none.
AMOUNTS = {
    VIEW_NAMES["snapshot"]: None,
    VIEW_NAMES["box_code"]: SUM,
    VIEW_NAMES["bank_group"]: SUM,
    VIEW_NAMES["country"]: SUM,
    LOANS_FUNCTION: "bk_sum",
    TRANSIT_FUNCTION: "total_deductions_value",
}


def publish_catalog(spark: SparkSession, base: str, database: str = "default",
                    as_of: str = PINNED_DATE) -> None:
    """Create the snapshot, the flash reports and the named aggregates in ``database``.

    The four views and two table functions are kept in the session's catalog, so other
    sessions find them by name. They read the tables below ``base`` anew in each query;
    publishing again replaces them.
    """
    def table(name: str) -> str:
        return f"parquet.`{table_path(base, name)}`"

    def report(extra: str | None, joins: str = "", where: str = "") -> str:
        key = [f"s.{c}" if c in FACT_K else f"v.{c}" for c in K] + ([extra] if extra else [])
        columns = [key[0], key[1], f"sum(v.numeric_position) AS {SUM}", *key[2:]]
        return f"""
            SELECT {', '.join(columns)}
            FROM {table('submission')} s
            LEFT JOIN {table('submission_value')} v ON s.submission_id = v.submission_id {joins}
            WHERE s.data_point_signature IS NOT NULL {where}
            GROUP BY {', '.join(key)}"""

    groups = f"""LEFT JOIN {table('bank')} b ON s.bank_id = b.bank_id
            LEFT JOIN {table('bank_group')} g ON b.bank_group_id = g.bank_group_id"""
    on_date = "s.reference_date = '" + as_of.replace("\\", "\\\\").replace("'", "\\'") + "'"
    views = {
        "snapshot": f"SELECT * FROM {table('submission')} s WHERE {on_date}",
        "box_code": report(None, where=f"AND {on_date}"),
        "bank_group": report("g.bank_group", groups),
        "country": report("s.country_id", where=f"AND {on_date}"),
    }
    for key, query in views.items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{VIEW_NAMES[key]} AS {query}")

    def factor(name: str) -> str:
        return f"(SELECT CAST(max(factor_value) AS DOUBLE) FROM {table('factor')} WHERE factor_name = '{name}')"

    source = f"{database}.{VIEW_NAMES['bank_group']}"
    spark.sql(f"CREATE OR REPLACE FUNCTION {database}.{loans_function_sql(source)}")
    spark.sql(f"CREATE OR REPLACE FUNCTION {database}."
              f"{transit_function_sql(source, factor(TRANSIT_ADD), factor(TRANSIT_SUB))}")


def published_totals(spark: SparkSession, database: str = "default") -> DataFrame:
    """(object_name, object_kind, n_rows, total) of each published object.

    Each is read by its name from a session of its own, as any other user would.
    """
    reader = spark.newSession()
    reader.catalog.setCurrentDatabase(database)

    def totals(name: str, amount: str | None) -> DataFrame:
        is_view = name in VIEW_NAMES.values()
        rows = reader.sql(f"SELECT * FROM {name}{'' if is_view else '()'}")
        return rows.agg(F.count("*").alias("n_rows"),
                        (F.sum(amount) if amount else F.lit(None)).cast("double").alias("total")).select(
            F.lit(name).alias("object_name"), F.lit("view" if is_view else "function").alias("object_kind"),
            "n_rows", "total")

    found = reduce(DataFrame.unionByName, [totals(*item) for item in AMOUNTS.items()])
    return spark.createDataFrame(found.collect(), found.schema)


# ---- report versions --------------------------------------------------------

def store_version(report: DataFrame, store: str, version: int) -> None:
    """Keep the bank-group report of one refresh; a version that exists is never replaced."""
    report.write.parquet(f"{store}/bank_group_report_versions/{version}")


def read_version(spark: SparkSession, store: str, version: int) -> DataFrame:
    """A stored version of the bank-group report."""
    return spark.read.schema(report_schema("bank_group_report")).parquet(
        f"{store}/bank_group_report_versions/{version}")


def report_changes(old: DataFrame, new: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Rows of the bank-group report that were added, removed or changed between two versions.

    Sums that differ by no more than ``tolerance``, relative to the larger one, are equal.
    """
    is_new = F.col("_is_new")
    rows = old.withColumn("_is_new", F.lit(False)).unionByName(new.withColumn("_is_new", F.lit(True)))
    both = rows.groupBy(*K, "bank_group").agg(
        F.bool_or(~is_new).alias("_old"), F.bool_or(is_new).alias("_new"),
        F.max(F.when(~is_new, F.col(SUM))).alias("old_sum"), F.max(F.when(is_new, F.col(SUM))).alias("new_sum"))
    a, b = F.col("old_sum"), F.col("new_sum")
    differ = (a.isNull() != b.isNull()) | (F.abs(a - b) > F.lit(tolerance) * F.greatest(F.abs(a), F.abs(b)))
    change = (F.when(~F.col("_old"), F.lit("added")).when(~F.col("_new"), F.lit("removed"))
              .when(differ, F.lit("changed")))
    return (both.withColumn("change", change).where(F.col("change").isNotNull())
            .select(*K[:2], "change", "old_sum", "new_sum", *K[2:], "bank_group"))
