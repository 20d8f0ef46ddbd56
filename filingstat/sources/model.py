"""The data model: declared schemas of every table, empty-table creation and seed rows.

Keys and NOT NULL are declared here for documentation; Parquet does not enforce
them, so :func:`filingstat.operators.quality.constraint_check` counts violations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filingstat.sources.tables import (AGGREGATION_SCHEMA, LOOKUP_SCHEMAS, SUBMISSION_SCHEMA,
                                       SUBMISSION_VALUE_SCHEMA, table_path)

SCHEMAS = {
    "submission": SUBMISSION_SCHEMA,
    "submission_value": SUBMISSION_VALUE_SCHEMA,
    "aggregation": AGGREGATION_SCHEMA,
    **LOOKUP_SCHEMAS,
}

# Seed banks (id, name, group id) and bank groups (id, name) of the data model.
SEED_BANKS = [(1, "BANK1", 201), (2, "BANK2", 202), (3, "BANK3", 202), (4, "BANK4", 203),
              (5, "BANK5", 204), (6, "BANK6", 205)]
SEED_BANK_GROUPS = [(201, "CTBK"), (202, "PBBK"), (203, "PBBS"), (204, "PBNB"), (205, "PBNS")]
# The three forms: id, code, description.
FORMS = [(1, "DQ", "Quarterly data quality return"),
         (2, "PB", "Balance sheet return of private banks"),
         (3, "BT", "Balance sheet and transactions return")]


def create_model(spark: SparkSession, store: str, overwrite: bool = False) -> None:
    """Create every table of the model as an empty Parquet table under ``store``."""
    mode = "overwrite" if overwrite else "ignore"
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.mode(mode).parquet(table_path(store, name))


def seed_banks(spark: SparkSession) -> DataFrame:
    """The seed banks with their group ids (bank type unknown)."""
    return spark.createDataFrame([(b, n, g, None) for b, n, g in SEED_BANKS],
                                 LOOKUP_SCHEMAS["bank"])


def seed_bank_groups(spark: SparkSession) -> DataFrame:
    """The seed bank groups; membership comes from ``bank.bank_group_id``."""
    return spark.createDataFrame([(g, None, n) for g, n in SEED_BANK_GROUPS],
                                 LOOKUP_SCHEMAS["bank_group"])


def seed_forms(spark: SparkSession) -> DataFrame:
    """The three forms with their codes and descriptions."""
    return spark.createDataFrame(FORMS, LOOKUP_SCHEMAS["form"])
