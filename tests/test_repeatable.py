"""Fits depend on seed and data alone, bad vectors are refused alike at every
model size, and the labels of the fitted jobs belong to their models."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from clusterframe.functions import vectors as V
from clusterframe.operators.assign import assign
from clusterframe.operators.caching import is_cached
from clusterframe.operators.centers import sample_centers
from clusterframe.operators.kmeans import kmeans, kmeans_best_of
from clusterframe.plans import movies, points


def table(spark, rows):
    return spark.createDataFrame([(r,) for r in rows], "features ARRAY<DOUBLE>")


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_kmeans_ignores_partitioning(spark, sf001, seed):
    valid = points.parse_point_lines(spark, sf001).select("features")
    fits = [kmeans(valid.repartition(n), 6, 20, seed) for n in (1, 4, 7)]
    assert len(fits[0]) == 6
    assert np.allclose(fits[0], fits[1]) and np.allclose(fits[0], fits[2])


def test_as_many_centers_as_distinct_points(spark):
    rows = [[float(i), float(i * i)] for i in range(6)] * 3
    for seed in range(1, 7):
        assert sorted(kmeans(table(spark, rows), 6, 10, seed)) == sorted(rows[:6])
    assert len(kmeans(table(spark, rows), 9, 10, 1)) == 6
    assert kmeans(table(spark, []), 3) == []


def test_signed_zeros_are_one_center(spark):
    assert sample_centers(table(spark, [[0.0], [-0.0]]), 2, 1).count() == 1


@pytest.mark.parametrize("limit", [0, 200])
@pytest.mark.parametrize("bad", [None, [1.0], [1.0, 2.0, 3.0], [1.0, float("nan")], [float("inf"), 1.0], [1.0, None]])
def test_bad_vectors_are_refused(spark, monkeypatch, limit, bad):
    monkeypatch.setattr(V, "UNROLL_LIMIT", limit)
    centers = [[0.0, 0.0], [5.0, 5.0]]
    assert [r["cluster"] for r in assign(table(spark, [[1e200, 1.0], [1.0, 1.0]]), centers).collect()][1] == 0
    with pytest.raises(Exception, match="vector"):
        assign(table(spark, [[1.0, 1.0], bad]), centers).collect()


def test_callers_cache_is_kept(spark):
    data = table(spark, [[float(i), 1.0] for i in range(20)]).persist()
    kmeans_best_of(data, 2, 5, 2, 1)
    assert is_cached(data)
    data.unpersist()


def test_no_valid_points(spark, tmp_path):
    spark.createDataFrame([(1, "points.tsv", "no number")], "line_id BIGINT, file STRING, line STRING").write.parquet(f"{tmp_path}/raw_lines.parquet")
    for job in (points.nearest_center, points.cluster_sizes_and_costs, points.top_per_cluster):
        assert job(spark, str(tmp_path)).count() == 0


def check_labels(rows, centers):
    """Every row has its nearest center, the lowest number on a tie."""
    x, c = np.array([r["features"] for r in rows]), np.array(centers)
    d = ((x[:, None] - c[None]) ** 2).sum(axis=2)
    assert [r["cluster"] for r in rows] == list(d.argmin(axis=1))
    return d.min(axis=1)


def group_means(rows):
    means = {}
    for k in {r["cluster"] for r in rows}:
        means[k] = np.mean([r["features"] for r in rows if r["cluster"] == k], axis=0)
    return [means[k] for k in sorted(means)]


def test_kmeans_jobs_label_by_their_centers(spark, sf001):
    valid = points.parse_point_lines(spark, sf001)
    fit = points.kmeans_fit(spark, sf001).orderBy("cluster").collect()
    labelled = assign(valid, [r["center"] for r in fit]).collect()
    check_labels(labelled, [r["center"] for r in fit])
    assert [r["size"] for r in fit] == [sum(x["cluster"] == r["cluster"] for x in labelled) for r in fit]
    exported = points.kmeans_text_export(spark, sf001).collect()
    assert sorted(r["line_id"] for r in exported) == sorted(r["line_id"] for r in labelled)
    tiers = points.team_tiers(spark, sf001).collect()
    assert np.allclose(check_labels(tiers, group_means(tiers)), [r["sq_dist"] for r in tiers], atol=1e-3)


def test_factor_jobs_share_one_model(spark, data_root):
    folder = f"{data_root}/sf0.001"
    factors = movies.als_factorize(spark, folder)
    costs = {r["side"]: r for r in movies.factor_wcss(spark, folder).collect()}
    for side, job in (("item", movies.item_factor_clusters), ("user", movies.user_factor_clusters)):
        labels = job(spark, folder).withColumnRenamed(f"{side}_id", "id")
        rows = labels.join(factors.where(F.col("side") == side), "id").collect()
        model = movies.side_model(spark, folder, side, None)
        assert np.allclose(check_labels(rows, model), [r["sq_dist"] for r in rows])
        assert costs[side]["n"] == len(rows) == factors.where(F.col("side") == side).count()
        assert costs[side]["wcss"] == pytest.approx(sum(r["sq_dist"] for r in rows))


def test_points_export(spark, sf001, scratch):
    import glob

    want = sorted(r["features"] for r in points.parse_coordinate_points(spark, sf001).collect())
    out = scratch + "/points"
    assert sorted(r["features"] for r in points.write_points(spark, sf001, out, single_file=True).collect()) == want
    assert len(glob.glob(out + "/part-*")) == 1
    with pytest.raises(Exception):
        points.write_points(spark, sf001, out)
    assert points.write_points(spark, sf001, out, mode="overwrite").count() == len(want)
