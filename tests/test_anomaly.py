"""The cell model flags amounts far from a cell's usual ones and passes the rest.

History and new facts are made up for the test.
"""

from __future__ import annotations

import random

from filingstat.operators.anomaly import fit_cell_model, score_facts


def test_outliers_are_flagged(spark):
    rng = random.Random(3)
    cell = ("BT.01.01.01", "010", "020")
    history = [(*cell, rng.gauss(1000.0, 50.0)) for _ in range(200)]
    model = fit_cell_model(spark.createDataFrame(
        history, "tab_value string, x_axis_value string, y_axis_value string, numeric_position double"))
    held_out = [(i, *cell, rng.gauss(1000.0, 50.0)) for i in range(50)]
    odd = [(100, *cell, 1_000_000.0), (101, *cell, -1000.0), (102, "XX", "1", "1", 5.0)]
    facts = spark.createDataFrame(
        held_out + odd,
        "position int, tab_value string, x_axis_value string, y_axis_value string, numeric_position double")
    flags = {r.position: r.is_unusual for r in score_facts(facts, model).collect()}
    assert flags[100] is True and flags[101] is True and flags[102] is None
    assert sum(flags[i] for i in range(50)) <= 2
