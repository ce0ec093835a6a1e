"""Whitened components against numpy's eigenvectors, and exact sums by hand."""

from math import floor, inf, nan

import numpy as np
import pytest

from loanbook.llm.whitening import eigenvectors, polar_factor, whitened


@pytest.mark.parametrize("values", [
    range(1, 40), [1, 1, 1, 2, 2, 3], [0, 0, 5, 5, 9], [7] * 6, [1e-9, 1, 1e9], [2, 2 + 1e-13, 3], [1], [-3, -1, 0, 4], [1] * 30 + [1e6]])
def test_spectral_division_finds_all_eigenvectors(values):
    values = np.array(list(values), float)
    turn = np.linalg.qr(np.random.default_rng(2).normal(size=(len(values), len(values))))[0]
    a = turn * values @ turn.T
    a = (a + a.T) / 2
    found, vectors = eigenvectors(a)
    scale = np.abs(values).max()
    assert np.allclose(found, np.sort(values)[::-1], atol=1e-13 * scale * len(values))
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    assert np.abs(a @ vectors - vectors * found).max() < 1e-13 * scale * len(values)


def test_polar_factor_has_the_signs_of_the_eigenvalues():
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(4, 4)))[0]
    sign = polar_factor(turn * np.array([5, 1e-6, -1e-3, -2]) @ turn.T)
    assert np.allclose(sign, turn * np.array([1, 1, -1, -1]) @ turn.T, atol=1e-9)


def test_components_are_uncorrelated_and_sums_exact(spark):
    draw = np.random.default_rng(8)
    x = draw.normal(size=(400, 6)) @ draw.normal(size=(6, 6)) + 3
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(7, x[7].tolist())]
    odd = [(900, None), (901, []), (902, [1.0] * 3), (903, [nan] + [0.0] * 5), (904, [inf] + [0.0] * 5), (905, [None] + [1.0] * 5)]
    vectors = spark.createDataFrame(rows + odd, "id long, vector array<double>").repartition(4)
    found = whitened(vectors, 4).collect()
    assert len(found) == 401 * 4 and {r["n"] for r in found} == {401}

    whole = [[floor(64 * c) for c in v] for _, v in rows]
    sums = [sum(c) for c in zip(*whole)]
    deviation = {i: sum((401 * c - s) ** 2 for c, s in zip(v, sums)) for (i, _), v in zip(rows, whole)}
    assert all(r["deviation"] == deviation[r["id"]] for r in found)

    values, directions = np.linalg.eigh(np.cov(np.array(whole).T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    expected = (np.array(whole) - np.array(sums) / 401) @ directions / np.sqrt(values)
    got = np.array([r["whitened"] for r in sorted(found, key=lambda r: (r["component"], r["id"]))]).reshape(4, 401)
    order = np.argsort([i for i, _ in rows], kind="stable")
    for k in range(4):
        assert min(np.abs(got[k] - s * expected[order, k]).max() for s in (1, -1)) < 1e-9
    assert np.allclose([r["explained"] for r in found], [values[r["component"] - 1] / values.sum() for r in found])
    assert {r["identity_error"] < 1e-9 for r in found} == {True}


def test_equal_and_no_vectors_have_no_components(spark):
    vectors = spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0])], "id long, vector array<float>")
    assert whitened(vectors).count() == whitened(vectors.limit(0)).count() == 0
    some = spark.createDataFrame([(1, [0.5, 1.0]), (None, [0.5, 4.0])], "id long, vector array<float>")
    assert sorted((r["component"], round(abs(r["whitened"]), 9)) for r in whitened(some).collect()) == [(1, 1.0), (1, 1.0)]
