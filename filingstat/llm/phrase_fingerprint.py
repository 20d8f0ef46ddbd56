"""Compression-like similarity of documents from Lempel-Ziv phrases."""

from __future__ import annotations

import re
from collections.abc import Collection

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingstat.llm.runs import read_documents

# Minimum hashes in a signature. The standard error of a likeness is 0.044 at most.
SLOT_BITS = 7
SLOTS = 1 << SLOT_BITS
_WORD = re.compile(r"[^\W_]{1,12}[\W_]*|[\W_]+")
_BOUNDS = np.arange(SLOTS, dtype=np.uint64) << np.uint64(64 - SLOT_BITS)


def phrases(text: str) -> set[str]:
    """The dictionary that an LZ78 parse of ``text`` builds, read word by word.

    Each phrase is the shortest run of words from the current position that is not in the
    dictionary yet. A word is cut after twelve letters, so that scripts written without
    spaces are parsed as well.
    """
    seen: set[str] = set()
    phrase = ""
    for word in _WORD.findall(text):
        phrase += word
        if phrase not in seen:
            seen.add(phrase)
            phrase = ""
    if phrase:
        seen.add(phrase)
    return seen


def signature(found: Collection[str]) -> np.ndarray:
    """The minimum hash of some phrases in each of SLOTS parts of the hash space; 0 marks an empty part."""
    slots = np.zeros(SLOTS, dtype=np.uint16)
    if found:
        hashes = np.sort(np.frombuffer(b"".join(map(xxhash.xxh64_digest, found)), dtype="<u8"))
        at = np.searchsorted(hashes, _BOUNDS)
        full = np.diff(at, append=len(hashes)) > 0
        slots[full] = hashes[at[full]] % np.uint64(65535) + np.uint64(1)
    return slots


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated share of common phrases among all phrases, row by row; 1 for two empty texts."""
    either = np.count_nonzero(a | b, axis=-1)
    same = np.count_nonzero((a == b) & (a != 0), axis=-1)
    return np.where(either > 0, same / np.maximum(either, 1), 1.0)


def fingerprint(text: str | Column) -> Column:
    """The phrase fingerprint of a text column as 256 bytes; null text counts as empty.

    Equal texts have equal fingerprints. Texts that share most phrases, and so compress
    well together, agree in most pairs of bytes.
    """

    @F.pandas_udf("binary")
    def slots(texts: pd.Series) -> pd.Series:
        return pd.Series([signature(phrases(text or "")).tobytes() for text in texts], dtype=object)

    return slots(text)


def fingerprint_likeness(a: str | Column, b: str | Column) -> Column:
    """How alike two fingerprints are, from 0 to 1; null if one of them is."""

    @F.pandas_udf("double")
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        both = a.notna() & b.notna()
        left, right = (np.frombuffer(b"".join(x[both]), np.uint16).reshape(-1, SLOTS) for x in (a, b))
        return pd.Series(likeness(left, right), index=a.index[both]).reindex(a.index)

    return compare(a, b)


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """(doc_id, fingerprint) of the whole documents table."""
    return read_documents(spark, base).select("doc_id", fingerprint("text").alias("fingerprint"))
