"""Data point signatures: a fact's identity as canonical JSON text.

The signature is the fact's dimensions object written as compact JSON with keys in
ascending code-point order, members whose value is JSON null left out, and every
character outside ASCII written as a lower-case ``\\uXXXX`` escape (UTF-16, so
characters beyond the BMP become surrogate pairs). Two facts share a signature
exactly when their non-null dimensions are equal. The cell signature is the same
without the filer (``entity``), so it merges the banks reporting one cell.

Everything is a built-in Spark expression: ``map_filter`` and ``array_sort`` order
the members, ``to_json`` writes them, and only rows holding non-ASCII text take the
slower per-character escape path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ENTITY_KEY = "entity"

# Characters written as \uXXXX escapes beyond what Spark's JSON writer escapes:
# DEL and everything outside ASCII.
_TO_ESCAPE = r"[^\x00-\x7E]"

# Spark's JSON writer escapes control characters without a short form in upper
# case (\u001F); standard JSON output uses lower case. These are the escapes
# with a letter: 0x0B, 0x0E, 0x0F and 0x1A to 0x1F.
_UPPER_CONTROL_ESCAPES = ("000B", "000E", "000F", "001A", "001B", "001C", "001D", "001E",
                          "001F")


def _lower_control_escapes(text: Column) -> Column:
    """Rewrite upper-case control escapes in lower case.

    Only escapes preceded by an even number of backslashes are real escapes; an
    escaped backslash followed by the same letters is data and stays as it is.
    """
    fixed = text
    for code in _UPPER_CONTROL_ESCAPES:
        fixed = F.regexp_replace(fixed, r"(?<!\\)((?:\\\\)*)\\u" + code,
                                 "$1\\\\u" + code.lower())
    return F.when(text.rlike(r"\\u00[01][A-F]"), fixed).otherwise(text)


def ascii_escape(text: Column) -> Column:
    """Write JSON text with DEL and every non-ASCII character as ``\\uXXXX``
    (lower-case hex, UTF-16 surrogate pairs beyond the BMP), and control-character
    escapes in lower case."""
    text = _lower_control_escapes(text)
    chars = F.regexp_extract_all(text, F.lit(r"(?s)."), 0)
    escaped = F.transform(
        chars,
        lambda c: F.when(
            c.rlike(_TO_ESCAPE),
            F.regexp_replace(F.lower(F.hex(F.encode(c, "UTF-16BE"))), "(.{4})", r"\\u$1"),
        ).otherwise(c),
    )
    return F.when(text.rlike(_TO_ESCAPE), F.array_join(escaped, "")).otherwise(text)


def canonical_json(members: Column, drop_keys: tuple[str, ...] = ()) -> Column:
    """Canonical compact JSON of a ``map<string,string>``; NULL for a NULL map."""
    if drop_keys:
        kept = F.map_filter(
            members, lambda k, v: v.isNotNull() & ~k.isin(*drop_keys))
    else:
        kept = F.map_filter(members, lambda k, v: v.isNotNull())
    ordered = F.map_from_entries(F.array_sort(F.map_entries(kept)))
    # Bound to a lambda variable, the text is written once though the escapes use it often.
    return F.transform(F.array(F.to_json(ordered)), ascii_escape)[0]


def _quoted(text: Column) -> Column:
    """Text as a JSON string."""
    return F.regexp_extract(F.to_json(F.array(text)), r"(?s)^\[(.*)\]\z", 1)


def signature_from_entries(entries: Column, drop_keys: tuple[str, ...] = ()) -> Column:
    """Signature from an array of ``(key, value)`` structs with unique keys, all values text."""
    return canonical_json(F.map_from_entries(entries), drop_keys)


def signature_of_members(entries: Column, drop_keys: tuple[str, ...] = ()) -> Column:
    """Signature from an array of ``(key, value, is_text)`` structs with unique keys.

    A value that is not text, such as a number, holds its JSON and is written without quotes,
    so the number 5 and the text "5" differ.
    """
    text = signature_from_entries(F.transform(entries, lambda e: F.struct(e["key"], e["value"])), drop_keys)
    kept = F.array_sort(F.filter(entries, lambda e: e["value"].isNotNull() & ~e["key"].isin(*drop_keys)))
    written = F.transform(kept, lambda e: F.concat(
        _quoted(e["key"]), F.lit(":"), F.when(e["is_text"], _quoted(e["value"])).otherwise(e["value"])))
    typed = F.transform(F.array(F.concat(F.lit("{"), F.array_join(written, ","), F.lit("}"))), ascii_escape)[0]
    return F.when(F.exists(entries, lambda e: ~e["is_text"]), typed).otherwise(text)


def _last_of_each_key(members: Column) -> Column:
    """A parsed map without the members whose key comes again later."""
    later = F.map_from_entries(F.filter(F.map_entries(members), lambda e, i: ~F.array_contains(
        F.slice(F.map_keys(members), i + 2, F.size(members)), e["key"])))
    return F.when(F.size(F.array_distinct(F.map_keys(members))) < F.size(members), later).otherwise(members)


def parse_signature(signature: Column) -> Column:
    """A stored signature as ``map<string,string>``; NULL when not a JSON object.

    The last of repeated keys counts.
    """
    return F.transform(F.array(F.from_json(signature, "map<string,string>")), _last_of_each_key)[0]


def cell_signature(signature: Column) -> Column:
    """The stored signature rewritten without its ``entity`` member."""
    return canonical_json(parse_signature(signature), (ENTITY_KEY,))
