"""Declared statistics against each one evaluated alone."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from filingstat.plans.formulas import TERM_SCHEMA, declare, declared_statistics
from filingstat.plans.reports import SUM

COLUMNS = ("reference_date", "a", "b", "c", SUM)
REPORT = f"reference_date string, a string, b string, c string, {SUM} double"


def _alone(rows, terms):
    """One statistic by a plain loop."""
    found = defaultdict(lambda: [[] for _ in terms])
    for row in rows:
        values = dict(zip(COLUMNS, row))
        for i, (_, selector) in enumerate(terms):
            if all(values[column] in members for column, members in selector.items()):
                found[row[0]][i].append(row[-1])
    out = {}
    for date, parts in found.items():
        sums = [[v for v in part if v is not None] for part in parts]
        out[date] = sum(w * sum(part) for (w, _), part in zip(terms, sums)) if all(sums) else None
    return out


def test_a_thousand_statistics_equal_each_alone(spark):
    rng = random.Random(3)
    pick = lambda: rng.choice([None, "x", "y", "z", "it's", "é"])
    rows = [(rng.choice([None, "2021", "2022"]), pick(), pick(), pick(), rng.choice([None, 1.5, 2.0, -3.0, 1e6])) for _ in range(400)]
    declared = {f"s{i}": [(rng.choice([1.0, -0.5, 2.0]), {c: [pick() for _ in range(rng.randrange(4))]
                                                         for c in rng.sample(COLUMNS[1:4], rng.randrange(4))})
                          for _ in range(rng.randrange(1, 4))] for i in range(1000)}
    declared["dated"] = [(1.0, {"reference_date": ["2021", None]}), (1.0, {"reference_date": ["2021", None]})]
    terms = spark.createDataFrame([(name, w, selector) for name, t in declared.items() for w, selector in t], TERM_SCHEMA)
    got = defaultdict(dict)
    for row in declared_statistics(spark.createDataFrame(rows, REPORT), terms).collect():
        assert row.reference_date not in got[row.statistic_name]
        got[row.statistic_name][row.reference_date] = row.value
    for name, t in declared.items():
        assert got[name] == pytest.approx(_alone(rows, t), nan_ok=True), name


def test_no_terms_no_rows_and_unknown_columns(spark):
    report = spark.createDataFrame([("2021", "x", "y", "z", 1.0)], REPORT)
    assert declared_statistics(report, spark.createDataFrame([], TERM_SCHEMA)).collect() == []
    assert declared_statistics(report.limit(0), declare(spark, "s", [(1, {"a": ["x"]})])).collect() == []
    with pytest.raises(ValueError, match="no column d"):
        declared_statistics(report, declare(spark, "s", [(1, {"d": ["x"]})]))
