"""Fact tables stored bucketed by ``submission_id`` for shuffle-free report joins.

Every report joins ``submission`` to ``submission_value`` on ``submission_id``.
With plain Parquet that join shuffles both tables each time. Written as catalog
tables bucketed (and sorted) by ``submission_id`` into the same number of
buckets, Spark plans the sort-merge join without any exchange: bucket *i* of one
table meets bucket *i* of the other in one task. Both tables are also
partitioned by reporting date, so date filters prune whole folders.

Bucketing needs table metadata, kept in the session catalog; the data lives at a
path of your choice and :func:`register_fact_tables` re-attaches it in a new
session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingstat.sources.tables import SUBMISSION_SCHEMA, SUBMISSION_VALUE_SCHEMA

BUCKET_KEY = "submission_id"


def _write(df: DataFrame, name: str, path: str, buckets: int, partition: str | None,
           mode: str) -> None:
    writer = (df.write.mode(mode).format("parquet").option("path", path)
              .bucketBy(buckets, BUCKET_KEY).sortBy(BUCKET_KEY))
    if partition:
        writer = writer.partitionBy(partition)
    writer.saveAsTable(name)


def write_fact_tables(submission: DataFrame, values: DataFrame, location: str,
                      buckets: int, prefix: str = "", mode: str = "overwrite",
                      by_date: bool = True) -> tuple[str, str]:
    """Store both fact tables bucketed by ``submission_id`` under ``location``.

    Values take their fact's ``reference_date`` as partition column (values of
    facts that are missing go to the NULL date). Returns the two table names.
    """
    sub_name, val_name = f"{prefix}submission", f"{prefix}submission_value"
    facts = submission.select(*SUBMISSION_SCHEMA.names)
    dated_values = values.select(*SUBMISSION_VALUE_SCHEMA.names)
    if by_date:
        dates = facts.select(BUCKET_KEY, F.col("reference_date")).dropDuplicates([BUCKET_KEY])
        dated_values = dated_values.join(dates, BUCKET_KEY, "left")
    partition = "reference_date" if by_date else None
    _write(facts, sub_name, f"{location}/submission", buckets, partition, mode)
    _write(dated_values, val_name, f"{location}/submission_value", buckets, partition, mode)
    return sub_name, val_name


def register_fact_tables(spark: SparkSession, location: str, buckets: int,
                         prefix: str = "", by_date: bool = True) -> tuple[str, str]:
    """Attach fact tables written by :func:`write_fact_tables` to this session."""
    names = []
    for table in ("submission", "submission_value"):
        name = f"{prefix}{table}"
        partition = "PARTITIONED BY (reference_date)" if by_date else ""
        spark.sql(f"""CREATE TABLE IF NOT EXISTS {name} USING parquet {partition}
                      CLUSTERED BY ({BUCKET_KEY}) SORTED BY ({BUCKET_KEY}) INTO {buckets} BUCKETS
                      LOCATION '{location}/{table}'""")
        if by_date:
            spark.sql(f"MSCK REPAIR TABLE {name}")
        names.append(name)
    return tuple(names)


def read_fact_tables(spark: SparkSession, prefix: str = "") -> tuple[DataFrame, DataFrame]:
    """The two bucketed fact tables, ready for the report functions."""
    return spark.table(f"{prefix}submission"), spark.table(f"{prefix}submission_value")
