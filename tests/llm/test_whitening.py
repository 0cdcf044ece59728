from __future__ import annotations

import numpy as np
import pytest

from stridelog.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, deviation string"


def _whole(vector: list[float]) -> list[int]:
    return [int(np.floor(np.float32(c).astype(float) * 64)) + 1_000_000 for c in vector]


@pytest.mark.parametrize("size, components", [(12, 5), (12, 32), (70, 6)])
def test_same_as_a_full_decomposition(spark, size, components):
    pick = np.random.default_rng(size)
    vectors = pick.standard_normal((300, size)) * np.linspace(0.3, 2, size)
    rows, fit = whitening.whiten(spark.createDataFrame([(i, v.tolist(), "") for i, v in enumerate(vectors)], SCHEMA).repartition(3), components)
    x = np.array([_whole(v) for v in vectors])
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    number = min(size, components)
    values, directions = values[::-1][:number], directions[:, ::-1][:, :number]
    np.testing.assert_allclose(fit.variances, values, rtol=1e-12)
    assert fit.total_variance == pytest.approx(centred.var(axis=0).sum()) and fit.identity_error < 1e-10
    got = {r.vec_id: r for r in rows.collect()}
    whitened = np.array([got[i].whitened for i in range(len(x))])
    want = centred @ directions / np.sqrt(values)
    np.testing.assert_allclose(whitened, want * np.sign((whitened * want).sum(axis=0)), atol=1e-9)
    exact = [sum((len(x) * int(c) - int(s)) ** 2 for c, s in zip(row, x.sum(axis=0))) for row in x]
    assert [got[i].deviation for i in range(len(x))] == exact


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    usable = [(1, [1.0, 2.0, 3.0], ""), (1, [1.0, 2.0, 3.0], ""), (None, [2.0, 4.0, 3.0], ""), (4, [0.0, 0.0, 3.0], None)]
    left_out = [(5, None, ""), (6, [], ""), (7, [1.0, None, 2.0], ""), (8, [1.0, nan, 2.0], ""), (9, [inf, 1.0, 2.0], ""), (10, [1.0, 2.0], ""),
                (11, [1e30, 1.0, 2.0], "")]
    rows, fit = whitening.whiten(spark.createDataFrame(usable + left_out, SCHEMA))
    got = rows.collect()
    assert sorted(r.vec_id or 0 for r in got) == [0, 1, 1, 4] and fit.count == 4
    assert {len(r.whitened) for r in got} == {1}  # the vectors lie on one line
    assert fit.variances[0] / fit.total_variance == pytest.approx(1)


@pytest.mark.parametrize("vectors", [[], [(1, None, "")], [(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")]])
def test_vectors_that_do_not_vary(spark, vectors):
    rows, fit = whitening.whiten(spark.createDataFrame(vectors, SCHEMA))
    assert [list(r.whitened) for r in rows.collect()] == [[]] * (fit.count if fit else 0)


@pytest.mark.parametrize("number", [3, 20])
def test_eigenvectors_without_the_whole_space(number):
    pick = np.random.default_rng(number)
    held = pick.standard_normal((500, 200)) * np.linspace(1, 3, 200)
    matrix = held.T @ held / 500
    widths = []

    def product(columns):
        widths.append(columns.shape[1])
        return matrix @ columns
    values, directions = whitening.largest_eigenpairs(product, 200, number)
    np.testing.assert_allclose(values, np.linalg.eigvalsh(matrix)[::-1][:number], rtol=1e-12)
    np.testing.assert_allclose(matrix @ directions, directions * values, atol=1e-10)
    assert max(widths) <= number + 4
