"""Filing documents: strict JSON parsing of each delivered file.

A filing body is one JSON document ``{"facts": {"<key>": {"value": ..,
"dimensions": {..}, "cfl:extendedDataPointInfo": [{"table": .., "x": .., "y": ..,
"dimensions": {..}}]}, ..}}``.

Spark's JSON functions are lenient in ways a load cannot accept: they ignore text
after the first document and rewrite numbers (``1.50`` becomes ``1.5``). The
document is therefore parsed by :func:`parse_document`, a small helper run by an
Arrow-batched pandas UDF, one filing per row across all executors. It returns the
facts in document order with their raw member texts; every later step (signatures,
member columns, cell position, amounts, ids, reports) is a built-in Spark
expression.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filingstat.functions.codes import file_name as file_name_of
from filingstat.operators.keys import prefix_offsets

# Ship this module's helpers with the UDF, so executors need not install the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FACTS_KEY = "facts"
INFO_KEY = "cfl:extendedDataPointInfo"

# Characters of filings whose parsed facts are held and sent on at once.
PIECE_CHARS = 1 << 18

# Reasons a filing cannot be used by a load.
NOT_JSON = "not_json"
NO_FACTS_OBJECT = "no_facts_object"
EMPTY = "empty"

FACT_TYPE = T.StructType([
    T.StructField("fact_key", T.StringType()),
    T.StructField("value_text", T.StringType()),
    T.StructField("has_dimensions", T.BooleanType()),
    T.StructField("dimensions", T.ArrayType(T.StructType([
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("is_text", T.BooleanType()),
    ]))),
    T.StructField("info_count", T.IntegerType()),
    T.StructField("table", T.StringType()),
    T.StructField("x", T.StringType()),
    T.StructField("y", T.StringType()),
    T.StructField("cell_dimensions", T.StringType()),
])

DOCUMENT_TYPE = T.StructType([
    T.StructField("accepted", T.BooleanType()),
    T.StructField("reason", T.StringType()),
    T.StructField("fact_count", T.IntegerType()),
    T.StructField("facts", T.ArrayType(FACT_TYPE)),
])


class _Object(list):
    """A JSON object as its ordered (key, value) pairs, duplicates kept."""


class _Number(str):
    """A JSON number, kept as the text it was written with."""


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


_SURROGATE_ESCAPE = re.compile(r"\\u[dD][89a-fA-F]")


def _encodable(value) -> bool:
    """False when parsed JSON holds a lone surrogate, which no UTF-8 text can carry."""
    try:
        _json(value, ascii_only=False).encode("utf-8")
    except UnicodeEncodeError:
        return False
    return True


def _loads(text: str):
    doc = json.loads(text, object_pairs_hook=_Object, parse_float=_Number,
                     parse_int=_Number, parse_constant=_reject_constant)
    if _SURROGATE_ESCAPE.search(text) and not _encodable(doc):
        raise ValueError("lone surrogate escape")
    return doc


def _member(obj, key):
    """Last value of ``key`` in a JSON object (later duplicates win)."""
    found = None
    for k, v in obj:
        if k == key:
            found = (v,)
    return found


def _json(value, ascii_only: bool = True) -> str:
    """Parsed JSON written compactly again, its numbers as they were; the last of repeated keys counts."""
    if isinstance(value, _Object):
        members = [f"{json.dumps(k, ensure_ascii=ascii_only)}:{_json(v, ascii_only)}" for k, v in dict(value).items()]
        return "{" + ",".join(members) + "}"
    if isinstance(value, list):
        return "[" + ",".join(_json(v, ascii_only) for v in value) + "]"
    return str(value) if isinstance(value, _Number) else json.dumps(value, ensure_ascii=ascii_only)


def _text(value):
    """Member text: strings as they are, numbers as written, others as JSON."""
    if value is None:
        return None
    if isinstance(value, str):
        return str(value)
    return _json(value)


def _fact(key, fact):
    if not isinstance(fact, _Object):
        return (key, None, False, None, 0, None, None, None, None)
    value = _member(fact, "value")
    value_text = _text(value[0]) if value else None

    dims = _member(fact, "dimensions")
    has_dims = bool(dims) and isinstance(dims[0], _Object)
    members = None
    if has_dims:
        latest = {}
        for k, v in dims[0]:
            latest[k] = v
        members = [{"key": k, "value": _text(v), "is_text": v is None or type(v) is str} for k, v in latest.items()]

    info = _member(fact, INFO_KEY)
    info_list = info[0] if info and isinstance(info[0], list) and not isinstance(info[0], _Object) else []
    table = x = y = cell_dims = None
    if info_list and isinstance(info_list[0], _Object):
        first = info_list[0]
        table = _text(m[0]) if (m := _member(first, "table")) else None
        x = _text(m[0]) if (m := _member(first, "x")) else None
        y = _text(m[0]) if (m := _member(first, "y")) else None
        cell_dims = _text(m[0]) if (m := _member(first, "dimensions")) else None
    return (key, value_text, has_dims, members, len(info_list), table, x, y, cell_dims)


def parse_document(body: str | None) -> dict:
    """Parse one filing body into its acceptance verdict and facts.

    Accepted: the whole body (trailing white space allowed) is one JSON object
    whose ``facts`` member is an object, possibly empty. Facts keep document order. A body
    nested deeper than Python can follow counts as no JSON.
    """
    if body is None:
        return {"accepted": False, "reason": NOT_JSON, "fact_count": None, "facts": None}
    try:
        doc = _loads(body)
        facts = _member(doc, FACTS_KEY) if isinstance(doc, _Object) else None
        if not facts or not isinstance(facts[0], _Object):
            return {"accepted": False, "reason": NO_FACTS_OBJECT, "fact_count": None, "facts": None}
        rows = [dict(zip(FACT_TYPE.names, _fact(k, v))) for k, v in facts[0]]
    except (ValueError, RecursionError):
        return {"accepted": False, "reason": NOT_JSON, "fact_count": None, "facts": None}
    return {"accepted": True, "reason": None if rows else EMPTY,
            "fact_count": len(rows), "facts": rows}


def parse_in_pieces(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """The parsed filings of all batches in order, in frames of at most PIECE_CHARS or one body.

    Parsed facts take many times the room of their text, and a batch holds thousands of
    filings. So the facts of one piece at a time are in memory.
    """
    for bodies in batches:
        parsed, size = [], 0
        for body in bodies:
            length = len(body or "")
            if parsed and size + length > PIECE_CHARS:
                yield pd.DataFrame(parsed, columns=DOCUMENT_TYPE.names)
                parsed, size = [], 0
            parsed.append(parse_document(body))
            size += length
        yield pd.DataFrame(parsed, columns=DOCUMENT_TYPE.names)


@F.pandas_udf(DOCUMENT_TYPE)
def _parse_documents(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    yield from parse_in_pieces(batches)


def parse_documents(body: Column) -> Column:
    """Column of :data:`DOCUMENT_TYPE` structs for a column of filing bodies.

    Spark would copy a deterministic function into every filter on its result and so
    parse each document again; declared as nondeterministic, it stays where it is.
    """
    return _parse_documents.asNondeterministic()(body)


def _spread(filing: DataFrame) -> DataFrame:
    """Filings spread over all cores when they arrive in fewer partitions."""
    try:
        cores = filing.sparkSession.sparkContext.defaultParallelism
        parts = filing.rdd.getNumPartitions()
    except Exception:
        # Sessions without the RDD API (such as remote clients) keep the input as is.
        return filing
    return filing.repartition(cores) if parts < cores else filing


def scan_filings(filing: DataFrame) -> DataFrame:
    """Parse every filing row once.

    Returns ``filing_id, file_path, file_name, received_at, accepted, reason,
    fact_count, facts``; ``facts`` is the ordered array of parsed facts. The body
    column is dropped after parsing so later stages shuffle only parsed facts.

    Parsing is the costly step, so when the input arrives in fewer partitions than
    the cluster has cores (a few large files, or one Parquet row group), filings
    are first spread round-robin over the cores. Inputs that already split into
    enough partitions are parsed where they are read, without a shuffle.
    """
    if not filing.isStreaming:
        filing = _spread(filing)
    parsed = filing.select(
        "filing_id", "file_path", "received_at",
        parse_documents(F.col("body")).alias("doc"))
    return parsed.select(
        "filing_id", "file_path", file_name_of(F.col("file_path")).alias("file_name"),
        "received_at", "doc.accepted", "doc.reason", "doc.fact_count", "doc.facts")


def read_filing_files(spark, path: str) -> DataFrame:
    """Read every file below ``path`` as one filing row, like the landing table.

    Each file is one whole document, read as a single text value with its full
    path; ``received_at`` is the file's modification time and ``filing_id``
    numbers the files 1, 2, ... in order of arrival (then path), using the
    distributed numbering of :func:`filingstat.operators.keys.prefix_offsets`.
    Spark skips files whose names start with ``_`` or ``.``.
    """
    raw = (spark.read.option("wholetext", True).option("recursiveFileLookup", True)
           .text(path))
    files = raw.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"),
        F.col("value").alias("body"), F.lit(1).alias("_one"))
    numbered = prefix_offsets(files, ["received_at", "file_path"], "_one")
    return numbered.select((F.col("offset") + 1).alias("filing_id"), "file_path",
                           "received_at", "body")
