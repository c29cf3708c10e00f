"""Searches by factor product and reports on user groups, against plain loops."""
from datetime import datetime, timedelta, timezone

import numpy as np
import pandas as pd
import pytest
from clusterframe.operators.ratings import latest
from clusterframe.operators.seeding import choose_spread, spread_centers_many
from clusterframe.plans import movies


@pytest.fixture(scope="module")
def data(data_root):
    return f"{data_root}/sf0.001"


def ranked(scores, ids, excluded, n):
    """Item ids by falling score, then id, without the excluded ones."""
    order = [i for i in np.lexsort((ids, -scores)) if ids[i] not in excluded]
    return [int(ids[i]) for i in order[:n]]


def test_new_users_solve_the_equations_of_the_fit(spark):
    random = np.random.default_rng(5)
    cut = datetime(2025, 1, 1, tzinfo=timezone.utc)
    old = [(u, i, float(random.integers(1, 6)), cut - timedelta(hours=u + i + 1)) for u in range(30) for i in range(40) if random.random() < 0.5]
    late = [(u, i, float(random.integers(1, 6)), cut + timedelta(hours=i)) for u in (3, 50, 51) for i in range(45) if random.random() < 0.5]
    late += [(52, 999, 4.0, cut), (53, 7, 1.0, cut), (53, 7, 5.0, cut + timedelta(hours=1))]  # only an unknown item; a rating given again
    schema = "user_id long, item_id long, rating double, rated_at timestamp"
    found = movies.factors_with_new_users(spark.createDataFrame(old + late, schema), cut, rank=4, max_iter=5).toPandas()
    before = movies.factors_with_new_users(spark.createDataFrame(old, schema), cut, rank=4, max_iter=5).toPandas()
    items = dict(zip(*found[found["side"] == "item"][["id", "features"]].T.to_numpy()))
    rated = {u: {i: r for v, i, r, _ in (late if u >= 50 else old) if v == u and i in items} for u in {row[0] for row in old + late}}
    users = found[found["side"] == "user"].set_index("id")
    assert set(users.index) == {u for u, own in rated.items() if own} and set(users.index[users["folded_in"]]) == {50, 51, 53}
    for user, row in users.iterrows():
        v, r = np.array([items[i] for i in rated[user]]), np.array(list(rated[user].values()))
        assert row["n_ratings"] == len(r)
        assert np.allclose(np.linalg.solve(v.T @ v + 0.01 * len(r) * np.eye(4), v.T @ r), row["features"], rtol=1e-4, atol=1e-6)
    kept = found[~found["folded_in"]].sort_values(["side", "id"])
    assert np.allclose(list(kept["features"]), list(before.sort_values(["side", "id"])["features"]), atol=1e-5)
    assert movies.factors_with_new_users(spark.createDataFrame(late, schema), cut).count() == 0


def test_starting_centers(spark):
    random = np.random.default_rng(1)
    x = np.concatenate([random.normal(size=(200, 2)) + 50 * c for c in range(5)])
    points = spark.createDataFrame([(v.tolist(),) for v in x], "features array<double>")
    starts = [spread_centers_many(points.repartition(n), 5, [3, 4]) for n in (1, 4, 7)]
    assert starts[0] == starts[1] == starts[2] and starts[0][0] != starts[0][1]
    for start in starts[0]:
        assert sorted(round(c[0] / 50) for c in start) == list(range(5))
    few = spark.createDataFrame([([1.0],)] * 9 + [([2.0],), ([-0.0],), ([0.0],)], "features array<double>")
    assert sorted(spread_centers_many(few, 5, [1])[0]) == [[0.0], [1.0], [2.0]]
    assert spread_centers_many(few.where("false"), 2, [1, 2]) == [[], []]
    assert choose_spread(np.array([[0.0], [1.0], [9.0]]), np.array([5.0, 1.0, 1.0]), 2).tolist() == [[1.0], [9.0]]
