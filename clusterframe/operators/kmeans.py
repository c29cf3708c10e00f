"""k-means fitting with scalable k-means++ seeding, restarts and a k sweep.

Starting centers are hash-based draws, so a fit depends on seed and data and
not on how the rows are partitioned. Restarts advance together, one scan per
iteration. Restarts are ranked by their true cost over the data,
measured for all runs in a single scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterframe.functions.vectors import UNROLL_LIMIT
from clusterframe.operators.caching import cached
from clusterframe.operators.centers import collect_centers, sample_centers
from clusterframe.operators.costs import wcss_many
from clusterframe.operators.lloyd import coordinate_columns, lloyd
from clusterframe.operators.multi import MOVE_TOL, best_of_many, lloyd_many
from clusterframe.operators.seeding import spread_centers_many
from clusterframe.operators.split import holdout_split


def derive_seed(seed: int, run: int) -> int:
    """The seed of restart ``run``: distinct per run, fixed by ``seed``."""
    return (int(seed) * 1_000_003 + 7919 * (run + 1)) % (1 << 62)


def kmeans(points: DataFrame, k: int, max_iter: int = 20, seed: int = 1, features: str = "features") -> list[list[float]]:
    """Fit k-means and return its centers.

    k = 1 gives the overall mean. Fewer than k centers come back when the
    data has fewer distinct points.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    first = points.select(features).first()
    if first is None:
        return []
    data, columns = points.select(features), None
    if first[0] is not None and k * len(first[0]) <= UNROLL_LIMIT:
        # The rows are parsed once and kept as plain columns for seeding and fitting.
        data, columns = coordinate_columns(points, len(first[0]), features)
    with cached(data):
        vectors = data.select(F.array(*columns).alias(features)) if columns else data
        start = spread_centers_many(vectors, k, [seed], features)[0]
        return lloyd(data, start, stop="shift", tol=MOVE_TOL, max_iter=max_iter, features=features, columns=columns).centers


@dataclass
class BestOf:
    """Restarts of one k-means fit and the one kept."""

    runs: list[list[list[float]]]
    costs: list[float]
    chosen: int

    @property
    def centers(self) -> list[list[float]]:
        return self.runs[self.chosen]


def kmeans_best_of(points: DataFrame, k: int, max_iter: int = 10, runs: int = 3, seed: int = 1, features: str = "features", cost_points: DataFrame | None = None, trainer: str = "kmeans") -> BestOf:
    """Fit ``runs`` restarts with seeds derived from ``seed`` and keep the one
    with the lowest cost (earliest run on a tie).

    Costs are the summed squared distance of every row of ``cost_points``
    (default: the training rows) to the run's nearest center; all runs are
    costed in one scan. ``trainer`` is ``"kmeans"`` (k-means++-style seeding) or
    ``"lloyd"`` (Lloyd rounds from k seeded distinct points).
    """
    if trainer not in ("kmeans", "lloyd"):
        raise ValueError("trainer must be 'kmeans' or 'lloyd'")
    with cached(points.select(features)) as data:
        seeds = [derive_seed(seed, r) for r in range(runs)]
        if trainer == "kmeans":
            fitted = lloyd_many(data, spread_centers_many(data, k, seeds, features), max_iter, features)
        else:
            fitted = [lloyd_trainer(data, k, max_iter, s, features) for s in seeds]
        costs = wcss_many(cost_points if cost_points is not None else data, fitted, features)
    chosen = min(range(runs), key=lambda r: (costs[r], r))
    return BestOf(fitted, costs, chosen)


def sweep_k(points: DataFrame, id_col: str, ks: Sequence[int] = (2, 3, 4, 5, 10, 20), max_iter: int = 10, runs: int = 3, seed: int = 1, split_seed: int = 123, weights: Sequence[float] = (0.6, 0.4), features: str = "features", trainer: str = "kmeans") -> list[dict]:
    """Hold-out cost for each k: fit the best of ``runs`` on fold 0 and cost
    it on fold 1. Reports every k and picks none.

    ``trainer`` is ``"kmeans"`` (k-means++-style seeding), ``"lloyd"``
    (Lloyd per fit) or ``"together"``: every (k, restart) model fitted by
    Lloyd iterations in one scan per iteration (``operators.multi``), which
    reads the data once per iteration instead of once per model.

    Both folds are persisted once for the whole sweep; the hold-out costs
    of all k are measured in one scan of fold 1.
    """
    folded = holdout_split(points.select(id_col, features), id_col, weights, split_seed)
    train = folded.where(F.col("fold") == 0).select(features).persist(StorageLevel.MEMORY_AND_DISK)
    test = folded.where(F.col("fold") == 1).select(features).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n_train, n_test = train.count(), test.count()
        if trainer == "together":
            kept = best_of_many(train, ks, runs, max_iter, seed, derive_seed, features)
            models = [kept[int(k)][0] for k in ks]
        else:
            models = [kmeans_best_of(train, k, max_iter, runs, seed, features, trainer=trainer).centers for k in ks]
        costs = wcss_many(test, models, features)
    finally:
        train.unpersist()
        test.unpersist()
    return [
        {"k": int(k), "test_wcss": costs[i], "n_train": n_train, "n_test": n_test}
        for i, k in enumerate(ks)
    ]


def lloyd_trainer(points: DataFrame, k: int, max_iter: int, seed: int, features: str = "features") -> list[list[float]]:
    """Lloyd rounds (cost rule) from k distinct points drawn by the seed."""
    start = collect_centers(sample_centers(points, k, seed, features))
    if not start:
        return []
    return lloyd(points, start, stop="cost", max_iter=max_iter, features=features).centers

