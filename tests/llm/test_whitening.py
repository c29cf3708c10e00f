"""Whitening against NumPy's eigenvectors."""

import numpy as np
import pytest

from clusterframe.llm.queries import embedding_components
from clusterframe.llm.whitening import fit_whitening, shifted_cholesky, solve_triangular, whiten
from clusterframe.sources.tables import load_table


def table(spark, vectors):
    return spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "id long, embedding array<double>").repartition(5)


def components(x, k):
    """Whitened rows, and shares of the variance, from the covariance's eigenvectors."""
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    values, directions = values[::-1][:k], directions[:, ::-1][:, :k]
    return centred @ directions / np.sqrt(values), values / np.trace(centred.T @ centred / len(x))


def check(rows, model, x, k):
    whitened, share = components(x, k)
    found = np.array([r["whitened"] for r in rows])
    assert found.shape == whitened.shape
    signs = np.sign((found * whitened).sum(axis=0))
    assert np.allclose(found * signs, whitened, atol=1e-7)
    assert np.allclose(model.explained, share, rtol=1e-9)
    assert model.identity_error < 1e-9
    deviation = [sum(int(v) ** 2 for v in len(x) * row - x.sum(axis=0)) for row in x.astype(int).astype(object)]
    assert [int(r["deviation"]) for r in rows] == deviation


def test_equals_eigenvectors_and_leaves_out_bad_vectors(spark):
    random = np.random.default_rng(5)
    x = np.round(random.normal(size=(400, 6)) * [900, 500, 200, 60, 9, 4] + 50_000)
    bad = [None, [], [1.0] * 5, [None] * 6, [1.0] * 5 + [float("nan")], [1.0] * 5 + [float("inf")], [1e300] * 6]
    vectors = table(spark, [*x.tolist(), *bad])
    model = fit_whitening(vectors, components=4, scale=1)
    assert model.n == 400
    check(whiten(vectors, model).orderBy("id").collect(), model, x, 4)


def test_components_without_variance_are_left_out(spark):
    random = np.random.default_rng(6)
    x = np.round(random.normal(size=(200, 2)) * 1000)
    x = np.column_stack([x[:, 0], x[:, 1], x[:, 0] + x[:, 1], np.full(200, 7.0)])
    vectors = table(spark, x.tolist())
    model = fit_whitening(vectors, scale=1)
    check(whiten(vectors, model).orderBy("id").collect(), model, x, 2)


def test_large_numbers_stay_exact(spark):
    x = np.array([[2.0**39, 0.0], [0.0, 1.0], [5.0, 2.0**38]])
    vectors = table(spark, x.tolist())
    model = fit_whitening(vectors, scale=1)
    check(whiten(vectors, model).orderBy("id").collect(), model, x, 2)


def test_equal_vectors_and_no_rows(spark):
    same = table(spark, [[1.0, 2.0]] * 3)
    rows = whiten(same, fit_whitening(same)).collect()
    assert [(r["whitened"], r["deviation"]) for r in rows] == [([], 0)] * 3
    none = table(spark, [None])
    assert whiten(none, fit_whitening(none)).count() == 0


def test_columns_of_the_same_names_are_replaced(spark):
    vectors = spark.createDataFrame([(1, [1.0, 0.0], "a"), (2, [0.0, 3.0], "b")], "n int, embedding array<double>, whitened string")
    found = whiten(vectors, fit_whitening(vectors))
    assert found.columns == ["n", "embedding", "whitened", "deviation"] and found.count() == 2


def test_factors_of_a_singular_matrix():
    x = np.ones((50, 3)) * [1, 2, 3]
    factor = shifted_cholesky(x.T @ x, 50)
    assert np.allclose(factor.T @ factor, x.T @ x) and np.allclose(np.tril(factor, -1), 0)
    assert np.allclose(solve_triangular(x, factor) @ factor, x)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_whole_table(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    vectors = [r[0] for r in load_table(spark, data, "embeddings").select("embedding").collect()]
    good = [v for v in vectors if v is not None and None not in v and np.isfinite(v).all()]
    x = np.floor(1024 * np.array(good, float)) + 100_000
    found = embedding_components(spark, data).toPandas()
    whitened, share = components(x, 8)
    for c in range(8):
        own = found[found["component"] == c + 1]
        assert len(own) == len(good) and (own["n"] == len(good)).all()
        assert np.allclose(sorted(own["whitened"].abs()), sorted(np.abs(whitened[:, c])))
        assert np.allclose(own["explained"], share[c])
    assert found["identity_error"].max() < 1e-4
