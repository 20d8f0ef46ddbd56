"""Operators that turn raw text tables into training data.

Each module holds one operator with a general interface and one job of (spark, base)
that applies it to the whole of its table.
"""
