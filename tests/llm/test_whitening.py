"""Whitening and its singular-value solver against numpy's own decompositions."""

import numpy as np
import pytest

from playledger.llm import whitening
from playledger.llm.singular import right_singular


@pytest.mark.parametrize("kind", ["random", "graded", "repeated values", "dependent", "identity", "one"])
def test_singular_values_and_vectors(kind):
    r = np.random.default_rng(2)
    turn = np.linalg.qr(r.normal(size=(30, 30)))[0]
    matrix = {
        "random": r.normal(size=(30, 30)),
        "graded": r.normal(size=(30, 30)) * np.logspace(0, -5, 30),
        "repeated values": turn @ np.diag([5.0] * 10 + [4.0] * 5 + [1.0] * 15) @ turn.T,
        "dependent": np.hstack([turn[:, :10], turn[:, :10], np.zeros((30, 10))]),
        "identity": np.eye(30),
        "one": np.array([[-3.0]]),
    }[kind]
    values, vectors = right_singular(matrix, 30)
    expected = np.linalg.svd(matrix)[1] ** 2
    assert len(values) == (10 if kind == "dependent" else len(matrix))
    np.testing.assert_allclose(values, expected[: len(values)], rtol=1e-9)
    scale = np.sqrt(np.outer(values, values))
    np.testing.assert_allclose(vectors.T @ matrix.T @ matrix @ vectors / scale, np.eye(len(values)), atol=1e-9)


def test_whitened_rows_equal_an_eigendecomposition(spark):
    r = np.random.default_rng(3)
    table = r.normal(size=(400, 6)) @ r.normal(size=(6, 6)) + 5
    table[50:90] = table[50]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(table)]
    odd = [(900, None, "x"), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0], "x"), (902, [float("nan")] * 6, "x"), (903, [], "x"), (904, [1.0], "x")]
    embeddings = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, component string").repartition(40)
    found = whitening.whiten(embeddings, components=4, offset=1_000_000).collect()
    assert len(found) == 400 * 4
    x = np.floor(64 * table.astype(np.float32).astype(float)).astype(int) + 1_000_000
    n, total = len(x), x.sum(axis=0)
    centred = (n * x - total) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    results = np.zeros((400, 4))
    for row in found:
        assert row.n == n and row.deviation == sum(int(d) ** 2 for d in n * x[row.vec_id] - total)
        assert row.explained == pytest.approx(values[-row.component] / values.sum(), rel=1e-9)
        assert row.identity_error < 1e-9
        results[row.vec_id, row.component - 1] = row.whitened
    for k in range(4):
        expected = centred @ vectors[:, -1 - k] / np.sqrt(values[-1 - k])
        sign = np.sign(expected @ results[:, k])
        np.testing.assert_allclose(results[:, k], sign * expected, atol=1e-8)


def test_tables_without_variance_have_no_components(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [2.0, 3.0])], [(1, [2.0, 3.0])] * 3):
        assert whitening.whiten(spark.createDataFrame(rows, schema), components=2).count() == 0


def test_deviations_stay_exact_beyond_64_bits(spark):
    rows = [(1, [3e7, 0.5]), (2, [-3e7, 0.25]), (None, [1.0, 0.0])]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), components=1).collect()
    x = [[64 * 30_000_000, 32], [-64 * 30_000_000, 16], [64, 0]]
    sums = [sum(c) for c in zip(*x, strict=True)]
    assert sorted(r.deviation for r in found) == sorted(sum((3 * a - s) ** 2 for a, s in zip(v, sums, strict=True)) for v in x)
