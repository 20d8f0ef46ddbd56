"""Stored tables: names, declared schemas and readers.

Tables live as one Parquet data set each under a base folder
(``<base>/<name>.parquet``) and are read with the schemas declared here.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FACT_TABLES = ("filing", "submission", "submission_value")
LOOKUP_TABLES = ("bank", "bank_group", "country", "country_group", "country_code", "factor", "form")

SUBMISSION_SCHEMA = T.StructType([
    T.StructField("submission_id", T.LongType()),
    T.StructField("data_point_signature", T.StringType()),
    T.StructField("reference_date", T.StringType()),
    T.StructField("currency_id", T.IntegerType()),
    T.StructField("country_id", T.IntegerType()),
    T.StructField("submission_period_id", T.IntegerType()),
    T.StructField("form_id", T.IntegerType()),
    T.StructField("form_name", T.StringType()),
    T.StructField("bank_id", T.IntegerType()),
    T.StructField("bank_name", T.StringType()),
    T.StructField("Metrics", T.StringType()),
    T.StructField("Base", T.StringType()),
    T.StructField("CUD", T.StringType()),
    T.StructField("main_category", T.StringType()),
    T.StructField("secondary_category", T.StringType()),
    T.StructField("CPS", T.StringType()),
    T.StructField("RCP", T.StringType()),
    T.StructField("RPR", T.StringType()),
    T.StructField("MCB", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("dimensions", T.StringType()),
    T.StructField("bank_group", T.StringType()),
])

SUBMISSION_VALUE_SCHEMA = T.StructType([
    T.StructField("submission_value_id", T.LongType()),
    T.StructField("numeric_position", T.DoubleType()),
    T.StructField("x_axis_value", T.StringType()),
    T.StructField("y_axis_value", T.StringType()),
    T.StructField("submission_id", T.LongType()),
    T.StructField("submission_value_type_id", T.LongType()),
    T.StructField("timestamp_sub", T.TimestampNTZType()),
    T.StructField("tab_value", T.StringType()),
])

FILING_SCHEMA = T.StructType([
    T.StructField("filing_id", T.LongType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


LOOKUP_SCHEMAS = {
    "bank": _schema(("bank_id", T.IntegerType()), ("bank_name", T.StringType()),
                    ("bank_group_id", T.IntegerType()), ("bank_type_id", T.IntegerType())),
    "bank_group": _schema(("bank_group_id", T.IntegerType()), ("bank_id", T.IntegerType()),
                          ("bank_group", T.StringType())),
    "country": _schema(("country_id", T.IntegerType()), ("country_group_id", T.IntegerType())),
    "country_group": _schema(("country_group_id", T.IntegerType()),
                             ("country_group", T.StringType())),
    "country_code": _schema(("country_code_id", T.IntegerType()),
                            ("country_group_id", T.IntegerType()),
                            ("country_code", T.StringType()), ("country_name", T.StringType())),
    "factor": _schema(("factor_id", T.IntegerType()), ("factor_name", T.StringType()),
                      ("factor_value", T.DecimalType(18, 6)), ("factor_desc", T.StringType())),
    "form": _schema(("form_id", T.IntegerType()), ("form", T.StringType()),
                    ("form_description", T.StringType())),
}

AGGREGATION_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("cycle_id", T.IntegerType()),
    T.StructField("execution_time", T.TimestampType()),
    T.StructField("timeseries_value", T.DoubleType()),
    T.StructField("reporting_date", T.TimestampNTZType()),
    T.StructField("aggregate_dps_name", T.StringType()),
])


# Declared schema of every stored table, so reads never infer one from files.
TABLE_SCHEMAS = {
    "filing": FILING_SCHEMA,
    "submission": SUBMISSION_SCHEMA,
    "submission_value": SUBMISSION_VALUE_SCHEMA,
    "aggregation": AGGREGATION_SCHEMA,
    **LOOKUP_SCHEMAS,
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base``."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored table ``<base>/<name>.parquet``.

    Tables of the data model are read with their declared schema: Spark then
    skips the job that reads every file footer to infer one, which on a large
    folder means touching thousands of files before any work starts.
    """
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(base, name))


class Catalog:
    """Lazy access to the stored tables of one base folder.

    ``Catalog(spark, base).submission`` reads ``<base>/submission.parquet`` on first
    use; nothing is scanned until an action runs.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._frames: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.base, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)


def publish(df: DataFrame, name: str) -> DataFrame:
    """Make ``df`` readable from SQL as the temporary view ``name``."""
    df.createOrReplaceTempView(name)
    return df
