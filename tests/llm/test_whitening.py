import numpy as np
import pytest

from reelhouse.llm.eigenpairs import count_above, leading_eigenpairs, tridiagonal
from reelhouse.llm.whitening import whiten


@pytest.mark.parametrize("values", [
    np.arange(40.0), np.ones(40), np.geomspace(1, 1e-9, 40), np.repeat([9.0, 4.0, 1.0, 0.0], 10), np.eye(40)[0],
    np.array([3.0]), np.array([2.0, 2.0, 5.0]), np.array([1.0] * 3 + [1 + 1e-13] * 30)])
def test_leading_eigenpairs_equal_a_full_decomposition(values):
    random = np.random.default_rng(len(values))
    turn, _ = np.linalg.qr(random.normal(size=(len(values), len(values))))
    matrix = turn * values @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = leading_eigenpairs(matrix, 16)
    want = np.sort(values)[::-1][:16]
    assert np.allclose(found, want, atol=1e-12 * want[0])
    assert np.allclose(vectors.T @ vectors, np.eye(len(want)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12 * want[0])


def test_inertia_counts_eigenvalues_beyond_a_point():
    matrix = np.diag([5.0, 1.0, -2.0, 5.0]) + 0.1
    values = np.linalg.eigvalsh(matrix)
    for point in (-9, -1, 0.5, 3, 5.05, 9):
        assert count_above(*tridiagonal(matrix), point) == (values > point).sum()


def _expected(vectors, components=16):
    x = np.floor(np.array(vectors, np.float32).astype(float) * 64).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, s = len(fit), fit.sum(axis=0)
    centred = fit - s / n
    values, turn = np.linalg.eigh(centred.T @ centred / n)
    return n, ((n * x - s) ** 2).sum(axis=1), values[::-1][:components], turn[:, ::-1][:, :components], x - s / n


def test_whitened_vectors_equal_a_direct_computation(spark):
    random = np.random.default_rng(1)
    vectors = random.normal(size=(300, 20)) * np.geomspace(3, 0.2, 20)
    good = [*vectors.tolist(), vectors[5].tolist(), vectors[5].tolist()]
    rows = [(i, v, 0.5) for i, v in enumerate(good)]
    rows += [(900, None, 1.0), (901, [None] + [1.0] * 19, 1.0), (902, [float("nan")] * 20, 1.0), (903, [], 1.0),
             (904, [float("inf")] * 20, 1.0), (905, [1.0] * 3, 1.0)]
    # A further column whose name clashes with one of the result.
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, whitened double")
    out = whiten(table).toPandas().sort_values(["vec_id", "component"])
    n, deviations, values, turn, centred = _expected(good)
    assert len(out) == 16 * len(good) and set(out["n"]) == {n} and n <= 300
    assert out["deviation"].to_numpy().reshape(-1, 16)[:, 0].tolist() == deviations.tolist()
    got = out["whitened"].to_numpy().reshape(-1, 16)
    want = centred @ turn / np.sqrt(values)
    signs = np.sign((got * want).sum(axis=0))
    assert np.allclose(got, want * signs, atol=1e-7)
    assert np.allclose(out["explained"].to_numpy()[:16], values / _expected(good, 20)[2].sum(), rtol=1e-9)
    assert out["identity_error"].max() < 1e-8


def test_tables_without_spread_give_no_rows(spark):
    build = lambda rows: spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert whiten(build([])).count() == 0
    assert whiten(build([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (None, None)])).count() == 0
    out = whiten(build([(1, [1.0, 2.0]), (None, [3.0, 2.0])]))  # one direction only
    assert [(r["vec_id"], r["component"], r["n"], r["deviation"]) for r in out.orderBy("vec_id").collect()] == [
        (None, 1, 2, 128 ** 2), (1, 1, 2, 128 ** 2)]
