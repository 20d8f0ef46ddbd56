"""Whitening against a full eigendecomposition of the covariance."""

from __future__ import annotations

import numpy as np
import pytest

from filingstat.llm.whitening import Spectrum, fit_whitening, whiten_on_grid, whitened


def _brute(x: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    best = np.argsort(-values)[:components]
    return centred @ vectors[:, best] / np.sqrt(values[best]), values[best] / values.sum()


def _same_up_to_sign(a: np.ndarray, b: np.ndarray) -> bool:
    return np.allclose(a * np.sign((a * b).sum(axis=0)), b, atol=1e-8)


@pytest.mark.parametrize("seed", range(5))
def test_rank_one_updates_keep_the_exact_spectrum(seed):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12)) * 10.0 ** rng.integers(-3, 4, 12)
    x[:, 3] = 7.0  # no variance
    x[:, 5] = x[:, 4]  # no variance of its own
    x[100:200] = x[0]
    left, right = Spectrum.empty(12), Spectrum.empty(12)
    for i, row in enumerate(x):
        (left if i < 170 else right).add(1, row, np.zeros((0, 12)))
    left.merge(right)
    scatter = (x - x.mean(axis=0)).T @ (x - x.mean(axis=0))
    assert np.allclose(left.vectors * left.values @ left.vectors.T, scatter, atol=1e-11 * np.abs(scatter).max())
    assert np.allclose(left.vectors.T @ left.vectors, np.eye(12), atol=1e-12)
    assert left.n == 300 and np.allclose(left.mean, x.mean(axis=0))


def test_whitening_over_partitions(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(2000, 10)) * np.arange(1, 11)
    x[500:1200] = x[0]
    rows = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)], "id long, v array<double>").repartition(11)
    model = fit_whitening(rows.select("v"), 4)
    got = sorted(rows.select("id", whitened(rows.v, model)).collect())
    expected, explained = _brute(x, 4)
    assert _same_up_to_sign(np.array([row[1] for row in got]), expected)
    assert np.allclose(model.explained, explained) and model.identity_error < 1e-9 and model.n == 2000


SCHEMA = "vec_id long, embedding array<float>, n int, x string, component string"


def test_whole_numbers_and_odd_vectors(spark):
    rng = np.random.default_rng(2)
    good = [(i, rng.normal(size=3).astype("float32").tolist(), 1, "a", "b") for i in range(50)] + [(7, [1.0, 2.0, 3.0], None, None, None)] * 2
    odd = [(100, None), (101, []), (102, [1.0, None, 2.0]), (103, [1.0, float("nan"), 2.0]),
           (104, [float("-inf"), 1.0, 2.0]), (105, [1.0, 2.0])]
    rows = spark.createDataFrame(good + [(*row, 0, "", "") for row in odd], SCHEMA)
    got = whiten_on_grid(rows).orderBy("vec_id", "deviation", "component").collect()
    x = np.floor(1024 * np.array([row[1] for row in good], dtype=float)).astype(int) + 100_000
    deviation = ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert len(got) == 3 * len(good) and {row.n for row in got} == {len(good)}
    assert sorted(row.deviation for row in got if row.component == 1) == sorted(deviation.tolist())
    assert max(row.identity_error for row in got) < 1e-9
    expected, explained = _brute(x.astype(float), 3)
    for i in range(50):
        if i != 7:
            mine = [row.whitened for row in got if row.vec_id == i]
            assert np.allclose(np.abs(mine), np.abs(expected[i]), atol=1e-8)
    assert np.allclose([row.explained for row in got[:3]], explained)


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 5])
def test_nothing_to_whiten(spark, vectors):
    rows = spark.createDataFrame([(i, v, 0, "", "") for i, v in enumerate(vectors)], SCHEMA)
    assert whiten_on_grid(rows).collect() == []


def test_huge_entries_do_not_overflow(spark):
    rows = spark.createDataFrame([(i, [3e38 * (i % 2), float(i)], 0, "", "") for i in range(6)], SCHEMA)
    got = whiten_on_grid(rows).collect()
    assert {row.vec_id for row in got} == set(range(6)) and all(row.deviation is None for row in got)
