"""Models fitted together equal the same Lloyd iterations run one by one."""

import numpy as np

from clusterframe.operators.kmeans import derive_seed
from clusterframe.operators.multi import best_of_many, lloyd_many


def numpy_lloyd(x, start, iterations):
    c = np.array(start, dtype=float)
    for _ in range(iterations):
        which = ((x[:, None, :] - c[None]) ** 2).sum(2).argmin(1)
        new = c.copy()
        for j in range(len(c)):
            if (which == j).any():
                new[j] = x[which == j].mean(0)
        if np.sqrt(((new - c) ** 2).sum(1)).max() <= 1e-4:
            c = new
            break
        c = new
    return c


def test_lloyd_many_matches_one_by_one(spark):
    rng = np.random.default_rng(11)
    x = np.vstack([rng.normal(size=(80, 3)) + off for off in ([0, 0, 0], [6, 0, 0], [0, 6, 0])])
    df = spark.createDataFrame([(row.tolist(),) for row in x], "features ARRAY<DOUBLE>").repartition(3)
    starts = [x[[0, 1]].tolist(), x[[5, 90, 170]].tolist(), x[[3, 4, 100, 200, 201]].tolist()]
    fitted = lloyd_many(df, starts, max_iter=4)
    for start, got in zip(starts, fitted):
        assert np.allclose(got, numpy_lloyd(x, start, 4))


def test_best_of_many(spark):
    rng = np.random.default_rng(12)
    x = np.vstack([rng.normal(size=(60, 2)) + off for off in ([0, 0], [8, 0], [0, 8], [8, 8])])
    df = spark.createDataFrame([(row.tolist(),) for row in x], "features ARRAY<DOUBLE>")
    kept = best_of_many(df, [2, 4], runs=3, max_iter=10, seed=1, derive=derive_seed)
    for k, (centers, costs) in kept.items():
        assert len(centers) == k and len(costs) == 3
        c = np.array(centers)
        cost = ((x[:, None, :] - c[None]) ** 2).sum(2).min(1).sum()
        assert np.isclose(cost, min(costs))
