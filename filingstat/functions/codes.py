"""Scalar column functions that classify filings and read form codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Form ids by the code found in a file name: 'pb' is tested before 'bt'; anything
# else is form 1 (DQ). Matching is case-sensitive.
FORM_DQ, FORM_PB, FORM_BT = 1, 2, 3

# Bank used when a file name names no bank.
DEFAULT_BANK_ID = 3

# Length of a table code such as 'BT.01.01.01'.
TABLE_CODE_LENGTH = 11


def file_name(path: Column) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(path, "/", -1)


def form_id(name: Column) -> Column:
    """Form of a filing from its file name: 'pb' → 2, else 'bt' → 3, else 1."""
    return (F.when(name.contains("pb"), F.lit(FORM_PB))
            .when(name.contains("bt"), F.lit(FORM_BT))
            .otherwise(F.lit(FORM_DQ)))


def bank_id(name: Column, default: int = DEFAULT_BANK_ID) -> Column:
    """Bank of a filing: the digits right after the first 'BANK' in the name.

    ``BANK10_bt`` gives 10; a name without 'BANK', or whose first 'BANK' is not
    followed by a digit, gives ``default``. Leading zeros are ignored.
    """
    pos = F.instr(name, "BANK")
    rest = F.substring(name, pos + 4, 1 << 30)
    digits = F.regexp_extract(rest, r"^([0-9]+)", 1)
    number = digits.try_cast("decimal(38,0)").try_cast("int")
    return (F.when((pos > 0) & (digits != ""), number)
            .otherwise(F.lit(default)))


def table_code(table: Column) -> Column:
    """Last 11 characters of a form table name (the whole text when shorter)."""
    return F.right(table, F.lit(TABLE_CODE_LENGTH))
