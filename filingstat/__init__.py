"""Spark-native analytics for banks' statistical filings.

Filings arrive as JSON documents. The library loads each fact of a filing into two
fact tables (``submission`` and ``submission_value``), totals the facts in flash
reports by form cell, bank group and country, and derives named statistics from
declarative member selections and formulas, callable from Python or Spark SQL.

Every job is a ``DataFrame -> DataFrame`` function; I/O stays at the edges
(:mod:`filingstat.sources`), so the same plans run on a laptop and on a cluster.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
