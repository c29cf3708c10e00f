"""The batch kernels for wide vectors agree with brute force, including the
lowest-index rule on exact ties, and with the generated-code path."""

import numpy as np

from clusterframe.functions import vectors as V
from clusterframe.operators.assign import assign
from clusterframe.operators.costs import wcss_many
from clusterframe.operators.lloyd import lloyd
from clusterframe.operators.update import update_step


def test_wide_kernels(spark):
    rng = np.random.default_rng(3)
    d, k = 40, 12
    x = rng.normal(size=(300, d))
    centers = rng.normal(size=(k, d))
    centers[5] = centers[2]  # an exact tie between clusters 2 and 5
    x[0] = centers[2]
    df = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)], "line_id BIGINT, features ARRAY<DOUBLE>")
    assert not V.unrolled(centers.tolist())
    dist = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    got = assign(df, centers.tolist()).orderBy("line_id").collect()
    assert [r["cluster"] for r in got] == list(dist.argmin(axis=1))
    assert got[0]["cluster"] == 2
    assert np.allclose([r["sq_dist"] for r in got], dist.min(axis=1))
    step = update_step(df, centers.tolist())
    which = dist.argmin(axis=1)
    for j in range(k):
        members = x[which == j]
        assert step.sizes[j] == len(members)
        if len(members):
            assert np.allclose(step.centers[j], members.mean(axis=0))
        else:
            assert step.centers[j] == centers[j].tolist()
    costs = wcss_many(df, [centers.tolist(), centers[:3].tolist()])
    assert np.isclose(costs[0], dist.min(axis=1).sum())
    assert np.isclose(costs[1], dist[:, :3].min(axis=1).sum())


def test_paths_agree_on_small_sets(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(200, 4))
    centers = rng.normal(size=(3, 4)).tolist()
    df = spark.createDataFrame([(row.tolist(),) for row in x], "features ARRAY<DOUBLE>")
    small = update_step(df, centers)
    saved = V.UNROLL_LIMIT
    V.UNROLL_LIMIT = 0
    try:
        wide = update_step(df, centers)
    finally:
        V.UNROLL_LIMIT = saved
    assert small.sizes == wide.sizes
    assert np.allclose(small.centers, wide.centers) and np.allclose(small.costs, wide.costs)


def test_lloyd_rounds_compile_no_code_for_their_centers(spark):
    points = spark.range(200).selectExpr("array(double(id % 20), double(id % 7)) AS features")
    compiled = spark._jvm.org.apache.spark.metrics.source.CodegenMetrics.METRIC_COMPILATION_TIME()
    lloyd(points, [[0.0, 0.0], [9.0, 1.0], [15.0, 3.0]], fixed_rounds=1)
    before = compiled.getCount()
    fit = lloyd(points, [[0.0, 1.0], [1.0, 2.0], [2.0, 6.0]], fixed_rounds=8)
    assert compiled.getCount() - before < 8
    plain = update_step(points, fit.history[-2]["centers"])
    assert np.allclose(fit.centers, plain.centers) and np.isclose(fit.history[-1]["cost"], plain.cost)
