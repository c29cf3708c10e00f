"""Fitted jobs, recomputed with NumPy from their input and the models they keep."""

import os

import numpy as np
import pandas as pd
import pytest

from clusterframe.operators.kmeans import kmeans
from clusterframe.plans import movies, people, points, ratings
from clusterframe.sources.tables import load_table


@pytest.fixture(scope="module")
def data(data_root):
    return os.path.join(data_root, "sf0.001")


def nearest(vectors, centers):
    """Label and squared distance of every vector, the lowest label on ties."""
    x, c = np.array(list(vectors), float), np.array(list(centers), float)
    d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
    return d.argmin(axis=1), d.min(axis=1)


def kept_centers(spark, path):
    return list(spark.read.parquet(f"{path}-centers").orderBy("cluster").toPandas()["center"])


def numbers(lines, split, size):
    """Lines that split into ``size`` finite numbers, by line id."""
    out = {}
    for line_id, line in zip(lines["line_id"], lines["line"]):
        try:
            values = [float(x) for x in split(line)]
        except (ValueError, AttributeError):
            continue
        if len(values) == size and np.isfinite(values).all():
            out[line_id] = values
    return out


def file_lines(spark, data, name):
    return load_table(spark, data, "raw_lines").where(f"file = '{name}'").toPandas()


def check_labels(found, expected, centers):
    assert dict(zip(found["line_id"], map(list, found["features"]))) == expected
    assert len(found) == len(expected)
    labels, distances = nearest(found["features"], centers)
    assert list(found["cluster"]) == list(labels)
    return distances


def test_text_export(spark, data, scratch):
    path = f"{scratch}/labels"
    found = points.kmeans_text_export(spark, data, path=path).toPandas()
    expected = numbers(file_lines(spark, data, "points.tsv"), lambda x: x.strip().split("\t"), 8)
    check_labels(found, expected, kept_centers(spark, path))
    written = sorted(r[0] for r in spark.read.text(path).collect())
    assert len(written) == len(found)
    assert sorted(int(line.split("\t")[0]) for line in written) == sorted(found["cluster"])
    assert spark.read.parquet(f"{path}-history").count() >= 2
    assert spark.read.parquet(f"{path}-quarantine").count() + len(found) <= len(file_lines(spark, data, "points.tsv"))


def test_coordinate_clusters(spark, data, scratch):
    found = points.kmeans_2d_columns(spark, data, path=f"{scratch}/points").orderBy("cluster").toPandas()
    expected = numbers(file_lines(spark, data, "coords.csv"), lambda x: [v.strip() for v in x.split(",")[1:3]], 2)
    x = np.array(list(expected.values()))
    labels, _ = nearest(x, found["center"])
    assert list(found["size"]) == [int((labels == c).sum()) for c in range(5)]
    for c, center in enumerate(found["center"]):
        assert np.allclose(center, x[labels == c].mean(axis=0), atol=1e-6)


def test_team_tiers(spark, data, scratch):
    found = points.team_tiers(spark, data, path=f"{scratch}/tiers").toPandas()
    expected = numbers(file_lines(spark, data, "scores.txt"), lambda x: x.strip().split(" "), 3)
    distances = check_labels(found, expected, kept_centers(spark, f"{scratch}/tiers"))
    assert np.allclose(found["sq_dist"], distances)
    total = spark.read.parquet(f"{scratch}/tiers-centers").first()["total_wcss"]
    assert total == pytest.approx(distances.sum())


def test_spend_scores(spark, data, scratch):
    found = points.train_and_score(spark, data, path=f"{scratch}/spend").toPandas()
    lines = file_lines(spark, data, "spend_test.csv")
    lines = lines[~lines["line"].str.contains("Channel", na=False)]
    expected = numbers(lines, lambda x: [v.strip() for v in x.split(",") if v.strip()], 8)
    centers = kept_centers(spark, f"{scratch}/spend")
    distances = check_labels(found, expected, centers)
    costs = points.spend_holdout_wcss(spark, data).orderBy("cluster").toPandas()
    assert list(costs["n_test"]) == [int((found["cluster"] == c).sum()) for c in range(4)]
    assert np.allclose(costs["test_wcss"], [distances[found["cluster"] == c].sum() for c in range(4)])


def test_people_clusters(spark, data):
    found = people.people_kmeans(spark, data).toPandas().set_index("person_id").sort_index()
    one = {}
    for table, column in (("ages", "age"), ("people", "height")):
        values = load_table(spark, data, table).select("person_id", column).dropna().distinct().toPandas()
        one[column] = values.drop_duplicates("person_id", keep=False).set_index("person_id")[column]
    expected = pd.DataFrame(one).dropna().sort_index()
    assert found.index.is_unique and list(found.index) == list(expected.index)
    assert (found[["age", "height"]] == expected).all(axis=None)
    persons = people.people_features(spark, data).selectExpr("array(double(age), double(height)) AS features")
    labels, _ = nearest(expected[["age", "height"]].to_numpy(), kmeans(persons, 3, 20, people.DEFAULT_SEED))
    assert list(found["cluster"]) == list(labels)


def test_factors_solve_their_equations(spark, data):
    table = movies.als_factorize(spark, data).toPandas()
    current = ratings.latest_ratings(spark, data).toPandas()
    side = {s: dict(zip(t["id"], map(np.array, t["features"]))) for s, t in table.groupby("side")}
    assert side["user"].keys() == set(current["user_id"]) and side["item"].keys() == set(current["item_id"])
    assert len(table) == len(side["user"]) + len(side["item"])
    for user, rated in current.groupby("user_id"):
        v = np.array([side["item"][i] for i in rated["item_id"]])
        right = v.T @ rated["rating"].to_numpy()
        left = (v.T @ v + 0.01 * len(rated) * np.eye(50)) @ side["user"][user]
        assert np.linalg.norm(left - right) <= 1e-4 * np.linalg.norm(right)
