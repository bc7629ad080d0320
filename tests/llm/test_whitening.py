"""Whitening against NumPy's eigenvectors, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from bioflow.llm.whitening import principal_components, whiten

SCHEMA = "n string, vec_id long, embedding array<float>, whitened string"


@pytest.mark.parametrize("size", [1, 2, 3, 17, 64])
def test_components_of_awkward_matrices(size):
    rng = np.random.default_rng(size)
    free, repeated = rng.standard_normal((size, size)), np.diag(rng.integers(1, 3, size)).astype(float)
    for root in (free, repeated, np.eye(size) * 1e9, free * (np.arange(size) < (size + 1) // 2)):
        matrix = root @ root.T
        values, vectors = principal_components(matrix, 8)
        expected = np.linalg.eigvalsh(matrix)[::-1][:8]
        expected = expected[expected > 1e-12 * expected[0]]
        assert np.allclose(values, expected, rtol=1e-10)
        assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * values[0]
        assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-12


def test_no_spread_has_no_components():
    values, vectors = principal_components(np.zeros((3, 3)), 8)
    assert values.size == 0 and vectors.shape == (3, 0)


def test_whitened_rows(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.standard_normal((300, 12)) @ rng.standard_normal((12, 12))).astype(np.float32)
    good = [("a", i, v.tolist(), "b") for i, v in enumerate(vectors)]
    good += good[:3] + [("a", None, vectors[5].tolist(), "b")]
    bad = [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [1.0] * 11]
    docs = spark.createDataFrame(good + [("a", 1000 + i, v, "b") for i, v in enumerate(bad)], SCHEMA)
    found = whiten(docs).collect()

    x = np.floor(np.array([r[2] for r in good]) * 1024).astype(np.int64) + 100_000
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - x.mean(axis=0)) @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    far = ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert sorted(str(r["vec_id"]) for r in found) == sorted(str(r[1]) for r in good)
    place = {r[1]: i for i, r in enumerate(good)}
    got = np.array([r["whitened"] for r in found])
    expected = expected[[place[r["vec_id"]] for r in found]]
    assert np.allclose(got * np.sign((got * expected).sum(axis=0)), expected, atol=1e-9)
    assert [r["deviation"] for r in found] == [far[place[r["vec_id"]]] for r in found]
    assert np.allclose(found[0]["explained"], (values / values.sum())[::-1][:8])
    assert {r["n"] for r in found} == {len(good)} and found[0]["identity_error"] < 1e-9


def test_tables_without_spread_or_rows(spark):
    same = spark.createDataFrame([("", i, [1.0, 2.0], "") for i in range(3)], SCHEMA)
    assert [(r["whitened"], r["deviation"], r["identity_error"]) for r in whiten(same).collect()] == [([], 0, None)] * 3
    assert whiten(same.limit(0)).collect() == []


def test_far_entries_do_not_overflow(spark):
    far = spark.createDataFrame([("", 1, [3e38, 0.0], ""), ("", 2, [-3e38, 0.0], ""), ("", 3, [0.0, 1.0], "")], SCHEMA)
    assert [len(r["whitened"]) > 0 for r in whiten(far).collect()] == [True] * 3
