import math
import os

import numpy as np
import pytest

from flowtide.llm.whitening import (
    eigenpairs_within, eigenvalues_below, fit_whitening, leading_intervals, moments, whiten, whitened_embeddings, whole_entries,
)


def symmetric(values, seed=0):
    turned, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    return turned @ np.diag(values) @ turned.T


def test_inertia_counts_eigenvalues():
    values = np.array([-3.0, -1, 0, 0, 2, 5, 5, 9])
    matrix = symmetric(values)
    for shift in (-4, -2, -0.5, 1, 3, 7, 10):
        assert eigenvalues_below(matrix, shift) == (values < shift).sum()
    assert eigenvalues_below(np.array([[0.0, 1], [1, 0]]), 0) == 1  # needs a pivot of two rows


@pytest.mark.parametrize("values", [
    np.linspace(60, 70, 40), np.append(np.full(20, 7.0), np.arange(12)), np.array([1e6, 1e3, 1, 1e-3]), np.full(12, 2.0),
])
def test_intervals_yield_all_leading_eigenpairs(values):
    matrix = symmetric(values)
    found, vectors = [], []
    for interval in leading_intervals(matrix, 10):
        e, u = eigenpairs_within(matrix, *interval)
        found += list(e)
        vectors.append(u)
    expected = np.sort(values)[::-1][: len(found)]
    assert len(found) >= min(10, (values > 0).sum())
    assert np.allclose(np.sort(found)[::-1], expected, rtol=1e-9)
    u = np.hstack(vectors)
    assert np.abs(u.T @ u - np.eye(u.shape[1])).max() < 1e-9


def test_a_wrong_count_is_an_error():
    with pytest.raises(ArithmeticError):
        eigenpairs_within(np.diag([1.0, 2.0, 3.0]), 0.5, 2.5, 1)


def test_whitened_vectors_equal_a_dense_solution(spark):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((400, 7)) * [9, 5, 3, 2, 1, 1, 0]  # the last entry never varies
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(400, [1.0, 2.0]), (401, [1.0, 2.0])]  # short and repeated
    bad = [(500, None), (501, [1.0, None]), (502, [math.nan] * 7), (503, [math.inf] * 7)]
    table = spark.createDataFrame(rows + bad, "vec_id long, e array<double>").repartition(5)
    whole = whole_entries(table, "vec_id", "e")
    model = fit_whitening(whole, 6)
    x = np.array([np.floor(64 * np.pad(v, (0, 7 - len(v)))).astype(int) + 1_000_000 for _, v in rows], object)
    n, sums = len(x), x.sum(axis=0)
    plain = np.cov(x.astype(float).T, bias=True)
    values, vectors = np.linalg.eigh(plain)
    assert np.allclose(model.variances, values[::-1][:6], rtol=1e-9)
    done = {r.id: r for r in whiten(whole, model).collect()}
    assert set(done) == {i for i, _ in rows}
    mean = x.astype(float).mean(axis=0)
    for i, row in enumerate(x):
        assert done[i].deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums))
        expected = (row.astype(float) - mean) @ vectors[:, ::-1][:, :6] / np.sqrt(values[::-1][:6])
        assert np.allclose(np.abs(done[i].whitened), np.abs(expected), atol=1e-6)
    assert np.abs(moments(whiten(whole, model), "whitened").covariance - np.eye(6)).max() < 1e-9


def test_tables_without_variance_have_no_components(spark):
    for rows in ([], [(1, [2.0, 3.0])], [(1, [2.0, 3.0])] * 3, [(1, [])]):
        whole = whole_entries(spark.createDataFrame(rows, "vec_id long, e array<float>"), "vec_id", "e")
        model = fit_whitening(whole)
        assert model.n == len(rows) and len(model.variances) == 0
        assert [r.whitened for r in whiten(whole, model).collect()] == [[]] * len(rows)


def test_every_usable_embedding_is_whitened(spark, odd):
    found = whitened_embeddings(spark, odd)
    usable = whole_entries(spark.read.parquet(os.path.join(odd, "embeddings.parquet")), "vec_id", "embedding").count()
    row = found.selectExpr(
        "count(*) rows", "max(component) most", "max(n) n", "max(identity_error) error", "sum(explained) / max(n) share"
    ).first()
    assert (row.rows, row.most, row.n) == (32 * usable, 32, usable)
    assert row.error < 1e-9 and 0.5 < row.share < 1
