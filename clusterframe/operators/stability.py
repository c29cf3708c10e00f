"""How far repeated fits group the same points together."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from itertools import combinations
from math import comb

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterframe.operators.assign import assign
from clusterframe.operators.caching import cached
from clusterframe.operators.kmeans import derive_seed
from clusterframe.operators.multi import lloyd_many, seeded_starts


def pair_agreement(cells: dict[tuple[int, ...], int], a: int, b: int) -> tuple[int, int, int, float]:
    """Pairs of points that share a cluster in grouping ``a``, in ``b`` and in
    both, and the adjusted Rand index.

    ``cells`` counts the points of every combination of clusters.
    """
    pairs = lambda *of: sum(comb(n, 2) for n in _totals(cells, of).values())
    in_a, in_b, both, every = pairs(a), pairs(b), pairs(a, b), comb(sum(cells.values()), 2)
    expected = in_a * in_b / every if every else 0.0
    spread = (in_a + in_b) / 2 - expected
    return in_a, in_b, both, (both - expected) / spread if spread else 1.0


def _totals(cells: dict[tuple[int, ...], int], of: tuple[int, ...]) -> Counter:
    out: Counter = Counter()
    for clusters, n in cells.items():
        out[tuple(clusters[i] for i in of)] += n
    return out


def stability(points: DataFrame, ks: Sequence[int], runs: int = 3, max_iter: int = 10, seed: int = 42, features: str = "features") -> list[tuple]:
    """Agreement of every two of ``runs`` fits for each k:
    ``k, run_a, run_b, pairs_a, pairs_b, pairs_both, agreement``.

    All models are fitted together. Points are counted per combination of
    clusters, of which there are at most k to the power of ``runs``, so no
    pairs of points are made. Without points there are no rows.
    """
    out = []
    with cached(points.select(features)) as data:
        starts = seeded_starts(data, ks, runs, seed, derive_seed, features)
        if not starts[0][0]:
            return []
        fitted = lloyd_many(data, [starts[r][j] for j in range(len(ks)) for r in range(runs)], max_iter, features)
        names = [f"run{r}" for r in range(runs)]
        for j, k in enumerate(ks):
            labelled = data
            for name, centers in zip(names, fitted[j * runs :]):
                labelled = assign(labelled, centers, features).withColumn(name, F.col("cluster")).drop("cluster", "sq_dist")
            cells = {tuple(row[:runs]): row[runs] for row in labelled.groupBy(*names).count().collect()}
            out += [(k, a, b, *pair_agreement(cells, a, b)) for a, b in combinations(range(runs), 2)]
    return out
