"""Scalar column functions that read amounts and reporting periods from text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# Reporting periods: a local date-time, or a date meaning midnight.
DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def strip_space(text: Column) -> Column:
    """Remove leading and trailing white space (Unicode-aware)."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def amount(text: Column) -> Column:
    """Amount of a fact's value text as a double; NULL when it is not a number.

    Empty text, 'n/a', numbers with thousands separators and numbers too large for a double
    give NULL.
    """
    clean = strip_space(text)
    number = F.when(clean.rlike(NUMBER_PATTERN), clean.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def period_timestamp(text: Column) -> Column:
    """A period text as a ``timestamp_ntz``; NULL when not a date or date-time."""
    return (F.when(text.rlike(DATETIME_PATTERN),
                   F.regexp_replace(text, "T", " ").try_cast("timestamp_ntz"))
            .when(text.rlike(DATE_PATTERN), text.try_cast("timestamp_ntz")))


def is_standard_date(text: Column) -> Column:
    """True when a reference date is written 'YYYY-MM-DDTHH:MM:SS'."""
    return F.coalesce(text.rlike(DATETIME_PATTERN), F.lit(False))
