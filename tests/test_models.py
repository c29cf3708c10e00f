"""Invariants of the fitted models and the approximate reports, checked
against brute-force recomputation with NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from clusterframe.operators import ratings as R
from clusterframe.operators.assign import assign
from clusterframe.operators.caching import written
from clusterframe.operators.costs import distance_quantiles, sampled_wcss, wcss
from clusterframe.operators.kmeans import kmeans, kmeans_best_of, sweep_k
from clusterframe.plans import points as P
from clusterframe.plans import ratings as RP
from clusterframe.sources.tables import load_table


@pytest.fixture(scope="module")
def valid(spark, sf001):
    return P.points(spark, sf001).valid.cache()


def as_array(df):
    return np.array([r["features"] for r in df.orderBy("line_id").collect()])


def test_kmeans_labels_are_nearest(spark, valid):
    centers = kmeans(valid, 6, 20, seed=3)
    assert len(centers) == 6
    x = as_array(valid)
    c = np.array(centers)
    d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
    labelled = assign(valid, centers).orderBy("line_id").collect()
    assert [r["cluster"] for r in labelled] == list(d.argmin(axis=1))
    assert np.allclose([r["sq_dist"] for r in labelled], d.min(axis=1))
    total = wcss(valid, centers).first()
    assert total["wcss"] == pytest.approx(d.min(axis=1).sum())
    assert total["n"] == len(x)
    assert kmeans(valid, 6, 20, seed=3) == centers
    assert np.allclose(kmeans(valid, 1, 5, seed=1)[0], x.mean(axis=0))


def test_best_of_and_sweep(spark, valid):
    best = kmeans_best_of(valid, 6, 10, 3, seed=9)
    assert best.costs[best.chosen] == min(best.costs)
    single = kmeans_best_of(valid, 6, 10, 1, seed=9)
    assert single.chosen == 0
    rows = sweep_k(valid, "line_id", ks=(2, 5), max_iter=5, runs=2, seed=1)
    n = valid.count()
    assert [r["k"] for r in rows] == [2, 5]
    assert all(r["n_train"] + r["n_test"] == n and r["test_wcss"] >= 0 for r in rows)


def test_sampled_wcss_and_quantiles(spark, valid):
    centers = P.test_centers(valid)
    exact = wcss(valid, centers).first()["wcss"]
    est = sampled_wcss(valid, centers, 0.5, seed=4).first()
    assert est["n_sampled"] > 0
    assert abs(est["wcss_est"] - exact) / exact < 0.15
    labelled = assign(valid, centers)
    q = {r["cluster"]: r for r in distance_quantiles(labelled).collect()}
    by_cluster = {}
    for r in labelled.collect():
        by_cluster.setdefault(r["cluster"], []).append(r["sq_dist"])
    for cluster, values in by_cluster.items():
        values.sort()
        n = len(values)
        assert q[cluster]["n"] == n
        for p, name in ((0.5, "q50"), (0.9, "q90"), (0.99, "q99")):
            ranks = [i + 1 for i, v in enumerate(values) if v == q[cluster][name]]
            assert ranks and min(abs(rk - p * n) for rk in ranks) <= 0.01 * n + 1


def test_distinct_raters_estimate(spark, sf001):
    est = {r["item_id"]: r["n_users_est"] for r in RP.approx_distinct_raters(spark, sf001).collect()}
    usable = R.usable(load_table(spark, sf001, "ratings"))
    exact = {r["item_id"]: r["n"] for r in usable.groupBy("item_id").agg(F.countDistinct("user_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for item, n in exact.items():
        if n < 100:
            assert est[item] == n
        else:
            assert abs(est[item] - n) <= 0.05 * n


def test_stored_tables_leave_no_shuffled_rows(spark):
    kept = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker().shuffleStatuses()
    before = kept.size()
    table = written(spark.range(100).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    assert kept.size() <= before
    assert sorted(table.collect()) == [(k, 15 if k < 2 else 14) for k in range(7)]
