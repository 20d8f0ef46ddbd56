"""Helpers shared by the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingstat.session import checkpoint_dir


def read_documents(spark: SparkSession, base: str) -> DataFrame:
    """The documents table below ``base``."""
    return spark.read.parquet(f"{base}/documents.parquet")


@contextmanager
def working_folder(spark: SparkSession) -> Iterator[str]:
    """A new folder in the shared checkpoint folder, removed at the end with the tables in it."""
    path = f"{checkpoint_dir(spark)}/work-{uuid.uuid4().hex}"
    try:
        yield path
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def stored_table(rows: DataFrame, path: str) -> DataFrame:
    """The rows, written as Parquet and read again: which cuts lineage and takes less space than a checkpoint."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Regroup a partition sorted by ``keys`` so that no group is cut between two tables.

    Arrow batches end wherever their row limit falls. Rows of the last group are held
    back until the next batch shows that the group is over. Memory holds one batch and
    the longest group.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        changes = np.zeros(batch.num_rows - 1, dtype=bool)
        for key in keys:
            column = batch.column(key)
            changes |= np.asarray(pc.fill_null(
                pc.not_equal(column[1:], column[:-1]), False)) | (
                np.asarray(pc.is_null(column[1:])) != np.asarray(pc.is_null(column[:-1])))
        cuts = np.flatnonzero(changes)
        if held and any(held[-1].column(key)[-1].as_py() != batch.column(key)[0].as_py()
                        for key in keys):
            yield pa.Table.from_batches(held)
            held = []
        if len(cuts):
            cut = int(cuts[-1]) + 1
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = [batch.slice(cut)]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def join_small(rows: DataFrame, lookup: DataFrame, on: list[str], how: str = "left",
               most_rows: int = 100_000) -> DataFrame:
    """Join a lookup that is usually small, broadcasting it only after counting its rows.

    A lookup of more than ``most_rows`` rows is joined by shuffle, where adaptive
    execution splits hot keys.
    """
    small = lookup.limit(most_rows + 1).count() <= most_rows
    return rows.join(F.broadcast(lookup) if small else lookup, on, how)


_ARROW_TYPES = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary(), "boolean": pa.bool_()}


def arrow_schema(columns: str) -> pa.Schema:
    """The Arrow schema of columns written like ``id long, name string``."""
    return pa.schema([(name, _ARROW_TYPES[kind]) for name, kind in (column.split() for column in columns.split(", "))])


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches, one by one."""
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def batches_of(rows: Iterator[tuple], schema: pa.Schema, most_rows: int = 10_000,
               most_bytes: int = 1 << 24) -> Iterator[pa.RecordBatch]:
    """Arrow batches of so many rows, or fewer when their texts and bytes are long."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(value) for value in row if isinstance(value, (str, bytes)))
        if len(held) == most_rows or size >= most_bytes:
            yield _batch(held, schema)
            held, size = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
