"""Secrets in text, with credentials linked from their parts."""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingstat.llm.runs import read_documents

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
# Where a word of a name starts: DB_USER and dbUser hold the word user, superuser does not.
_WORD = r"(?:(?<![^\W_])|(?-i:(?<=[a-z])(?=[A-Z])))"
# Weak parts: common in harmless text, so none of them is reported alone.
IDENTIFIER = re.compile(_WORD + r"""(?:(?:user|login|account)(?:[_-]?(?:name|id))?|client[_-]?id|access[_-]?key[_-]?id)
    (?:_[a-z0-9]+)?["']?\x20*[:=]\x20*["']?[\w.@-]{3,}""", re.ASCII | re.IGNORECASE | re.VERBOSE)
_SUFFIX = r"""(?:[_-]?(?:access|key|value|base)
    |[_-](?!(?:id|name|type|count|length|file|path|url|method)\b)[a-z0-9]+)"""
WEAK_SECRET = re.compile(_WORD + rf"""
    (?:(?:pwd|pass|auth|credentials?|(?:private|access|account|shared)[_-]?key){_SUFFIX}{{0,3}}
    |(?:passwd|password|secret|token|api_?key){_SUFFIX}{{1,3}})
    ["']?\x20*[:=]\x20*["']?[^\s"',;]{{6,}}""", re.ASCII | re.IGNORECASE | re.VERBOSE)
# The secret half of an access key, when it stands without a name.
BARE_KEY = re.compile(r"(?<![A-Za-z0-9/+])[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+=])")
ENDPOINT = re.compile(r"""\b[a-z][a-z0-9+.-]*://[^\s"'<>]{3,}""", re.ASCII)
KINDS = ("assign", "access", "hex", "identifier", "weak_secret", "endpoint")
# Parts belong together within one paragraph and this many characters.
SCOPE_CHARS = 300
_BREAK = re.compile(r"\n[ \t\r]*\n")


def strong_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of everything that is reported by itself."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    return found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]


def _apart(spans: list[tuple[int, int, int]], others: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The spans that overlap none of the others."""
    others = sorted(others)
    starts, ends = [start for start, _, _ in others], [0, *accumulate((end for _, _, end in others), max)]
    return [span for span in spans if ends[bisect_left(starts, span[2])] <= span[0]]


def linked_spans(text: str, strong: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Weak parts of credentials that have their counterpart in the same scope.

    A weak secret needs an identifier, an access key or an endpoint near it, and a key
    without a name needs one of the first two; a weak identifier or an endpoint needs a
    secret. What is reported by itself is not listed again as a weak part. Both sides are joined as sorted intervals:
    only the nearest counterpart on either side of a part is looked at.
    """
    keys = [span for span in strong if span[1] == 1]
    if ":" not in text and "=" not in text and not keys:
        return []
    named_secrets = [span for span in strong if span[1] == 0]
    secrets = _apart([(m.start(), 4, m.end()) for m in WEAK_SECRET.finditer(text)], named_secrets + keys)
    identifiers = _apart([(m.start(), 3, m.end()) for m in IDENTIFIER.finditer(text)], keys)
    bare = _apart([(m.start(), 4, m.end()) for m in BARE_KEY.finditer(text)],
                  strong + secrets + identifiers) if keys or identifiers else []
    if not secrets and not named_secrets and not bare:
        return []
    endpoints = [(m.start(), 5, m.end()) for m in ENDPOINT.finditer(text)] if "://" in text else []
    bare = _apart(bare, endpoints)
    breaks = [m.start() for m in _BREAK.finditer(text)]

    def near(spans: list, others: list) -> list:
        others = sorted(others)
        found = []
        for span in spans:
            at = bisect_left(others, span)
            for other in others[max(0, at - 1):at + 1]:
                first, second = sorted((span, other))
                if (second[0] - first[2] <= SCOPE_CHARS
                        and bisect_left(breaks, first[0]) == bisect_left(breaks, second[0])):
                    found.append(span)
                    break
        return found

    return (near(secrets, identifiers + endpoints + keys) + near(bare, identifiers + keys)
            + near(identifiers, secrets + named_secrets + bare) + near(endpoints, secrets + named_secrets))


def scan(text: str | None) -> tuple[int, int, int, str, str]:
    """(n_assign, n_access, n_hex, base_sha256, spans) of one text."""
    text = text or ""
    strong = strong_spans(text)

    def listed(spans: list) -> str:
        return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))

    counts = [sum(kind == k for _, kind, _ in strong) for k in range(3)]
    return (*counts, hashlib.sha256(listed(strong).encode()).hexdigest(),
            listed(strong + linked_spans(text, strong)))


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, base_sha256, spans) of every document.

    ``spans`` lists kind:start:end in code points, end exclusive, by start. Named secrets,
    access keys and long hexadecimal runs are always listed and make up ``base_sha256``;
    weak identifiers, weak secrets and endpoints only where they complete each other.
    Null text counts as empty.
    """
    columns = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"

    @F.pandas_udf(columns)
    def found(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([scan(text) for text in texts], columns=[c.split()[0] for c in columns.split(", ")])

    return docs.select("doc_id", found("text").alias("f")).select("doc_id", "f.*")


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in the whole documents table."""
    return find_secrets(read_documents(spark, base))
