"""Jobs that look into clusters and feeds, against plain recomputation."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from clusterframe.operators.outliers import outlier_points
from clusterframe.operators.scaling import fit_scaler, scaled
from clusterframe.operators.silhouette import silhouette_by_cluster
from clusterframe.plans import points, quality
from clusterframe.sources.tables import load_table


def labelled(spark, x, labels):
    rows = [(i, int(c), [float(v) for v in row]) for i, (row, c) in enumerate(zip(x, labels))]
    return spark.createDataFrame(rows, "line_id long, cluster int, features array<double>").repartition(5)


def all_pairs(x, labels):
    """Mean silhouette per cluster from the squared distances of all pairs."""
    apart = ((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2)
    out = {}
    for i, own in enumerate(labels):
        means = {c: apart[i][labels == c].mean() for c in set(labels) if c != own}
        mates = (labels == own).sum() - 1
        a, b = apart[i][labels == own].sum() / max(mates, 1), min(means.values())
        out.setdefault(own, []).append((b - a) / max(a, b) if mates and max(a, b) else 0.0)
    return {int(c): (len(v), np.mean(v)) for c, v in out.items()}


@pytest.mark.parametrize("shift", [0.0, 1e6])
def test_silhouettes_equal_all_pairs(spark, shift):
    random = np.random.default_rng(4)
    labels = np.array([0] * 40 + [2] * 25 + [5] * 12 + [7])
    x = random.normal(size=(78, 3)) + labels[:, None] * 0.7
    x[40:45] = x[40]  # repeated points
    found = {r["cluster"]: (r["size"], r["silhouette"]) for r in silhouette_by_cluster(spark, labelled(spark, x + shift, labels)).collect()}
    expected = all_pairs(x, labels)
    assert found.keys() == expected.keys()
    for c, (size, value) in expected.items():
        assert found[c][0] == size and found[c][1] == pytest.approx(value, abs=1e-7)


def test_silhouettes_of_one_cluster_of_equal_points_and_of_none(spark):
    assert [tuple(r) for r in silhouette_by_cluster(spark, labelled(spark, np.ones((3, 2)), [4] * 3)).collect()] == [(4, 3, None)]
    same = silhouette_by_cluster(spark, labelled(spark, np.ones((4, 2)), [0, 0, 1, 1])).collect()
    assert sorted(tuple(r) for r in same) == [(0, 2, 0.0), (1, 2, 0.0)]
    assert silhouette_by_cluster(spark, labelled(spark, np.ones((0, 2)), [])).count() == 0


def test_outliers_equal_a_full_ranking(spark):
    random = np.random.default_rng(8)
    values = {0: random.exponential(size=30_000), 1: random.integers(0, 60, 25_000).astype(float), 2: np.arange(99.0), 3: np.arange(100.0), 4: np.ones(500)}
    rows = [(c, float(v)) for c, own in values.items() for v in own]
    found = outlier_points(spark, spark.createDataFrame(rows, "cluster int, sq_dist double").repartition(6))
    got = {}
    for r in found.collect():
        got.setdefault(r["cluster"], []).append(r["sq_dist"])
    for c, own in values.items():
        nearer = np.searchsorted(np.sort(own), own, "left")
        assert sorted(got.get(c, [])) == sorted(own[100 * nearer >= 99 * len(own)])
    assert set(got) == {0, 3}


def test_scaler_learns_from_one_table(spark):
    train = labelled(spark, [[1, 5, 1e9], [2, 5, 3e9], [6, 5, 2e9]], [0] * 3)
    scaler = fit_scaler(train, 3)
    x = np.array([r[0] for r in train.select(scaled(scaler)).collect()])
    assert np.allclose(x.mean(axis=0), 0) and np.allclose(x.var(axis=0, ddof=1), [1, 0, 1])
    assert labelled(spark, [[3, 9, 2e9]], [0]).select(scaled(scaler)).first()[0] == [0.0, 0.0, 0.0]
    assert fit_scaler(train.limit(1), 3)[0][1] == 0.0 and fit_scaler(train.where("false"), 3) == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rejected_headers_and_used_lines_add_up(spark, data_root, folder, scratch):
    data = f"{data_root}/{folder}"
    found = {r["line_id"]: r for r in quality.rejected_lines(spark, data, f"{scratch}/rejected").collect()}
    lines = {r["line_id"]: r for r in load_table(spark, data, "raw_lines").collect()}
    for line_id, r in found.items():
        assert (r["file"], r["line"]) == (lines[line_id]["file"], lines[line_id]["line"]) and r["reason"]
    spend = points.standardize_spend_vectors(spark, data).groupBy("file").count().collect()
    used = {r["file"]: r["count"] for r in spend} | {
        "points.tsv": points.parse_point_lines(spark, data).count(), "coords.csv": points.parse_coordinate_points(spark, data).count(),
    }
    counts = {r["file"]: r for r in spark.read.parquet(f"{scratch}/rejected-counts").collect()}
    assert set(counts) == {"points.tsv", "scores.txt", "coords.csv", "spend_train.csv", "spend_test.csv"}
    for file, r in counts.items():
        own = [x["line"] for x in lines.values() if x["file"] == file]
        assert r["lines"] == len(own) and r["headers"] == (sum("Channel" in x for x in own) if "spend" in file else 0)
        assert r["rejected"] == sum(x["file"] == file for x in found.values())
        assert r["used"] == used.get(file, r["used"])


def test_history_follows_the_fit(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    final = points.lloyd_cost_stop(spark, data, f"{scratch}/fit").orderBy("cluster").collect()
    rows = points.lloyd_history(spark, data).orderBy("round").collect()
    assert [r["round"] for r in rows] == list(range(1, final[0]["rounds"] + 1))
    assert np.allclose(rows[-1]["centers"], [r["center"] for r in final])
    x = np.array([r["features"] for r in points.parse_point_lines(spark, data).collect()])
    centers = np.array(points.test_centers(points.parse_point_lines(spark, data)))
    for i, r in enumerate(rows):
        apart = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
        assert r["cost"] == pytest.approx(apart.min(axis=1).sum())
        moved = np.array([x[apart.argmin(axis=1) == c].mean(axis=0) if (apart.argmin(axis=1) == c).any() else centers[c] for c in range(6)])
        assert r["shift"] == pytest.approx(np.sqrt(((moved - centers) ** 2).sum(axis=1)).sum(), abs=1e-6)
        assert r["cost_change"] == (None if not i else pytest.approx(abs(r["cost"] - rows[i - 1]["cost"]), abs=1e-6))
        centers = moved
    kept = spark.read.parquet(f"{scratch}/fit-history").orderBy("iteration").collect()
    assert [r["converged"] for r in kept] == [False] * (len(rows) - 1) + [True]


def test_centers_report_follows_from_its_centers(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    found = points.fitted_centers_report(spark, data).toPandas()
    assert found.groupby("model").size().to_dict() == {"fit_and_probe": 6, "team_tiers": 3, "train_and_score": 4}
    points.train_and_score(spark, data, path=f"{scratch}/spend")
    kept = spark.read.parquet(f"{scratch}/spend-centers").orderBy("cluster").toPandas()["center"]
    assert np.allclose(list(kept), list(found[found["model"] == "train_and_score"].sort_values("cluster")["center"]))
    own = found[found["model"] == "fit_and_probe"].sort_values("cluster")
    x = np.array([r["features"] for r in points.parse_point_lines(spark, data).collect()])
    apart = ((x[:, None, :] - np.array(list(own["center"]))[None, :, :]) ** 2).sum(axis=2)
    assert list(own["size"]) == list(np.bincount(apart.argmin(axis=1), minlength=6))
    assert np.allclose(own["wcss"], np.bincount(apart.argmin(axis=1), apart.min(axis=1), 6))
    assert np.allclose(own["train_wcss"], apart.min(axis=1).sum())


def test_files_without_valid_lines_give_empty_results(spark, scratch):
    # Made-up lines that no job can use.
    rows = [(i, f, "n/a") for i, f in enumerate(["points.tsv", "scores.txt", "coords.csv", "spend_train.csv", "spend_test.csv"])]
    spark.createDataFrame(rows, "line_id long, file string, line string").write.parquet(f"{scratch}/raw_lines.parquet")
    for job in (
        points.lloyd_cost_stop, points.lloyd_shift_stop, points.lloyd_history, points.representative_points, points.team_tiers,
        points.kmeans_text_export, points.kmeans_2d_columns, points.kmeans_fit, points.train_and_score, points.fitted_centers_report,
        points.silhouette_by_cluster, points.outlier_points, points.standardize_spend_vectors,
    ):
        assert job(spark, scratch).count() == 0, job.__name__
    assert tuple(points.center_shift(spark, scratch).first()) == (0.0, 0)
    assert tuple(points.sampled_wcss(spark, scratch).first()) == (0.0, 0)
    assert quality.rejected_lines(spark, scratch).count() == 5
