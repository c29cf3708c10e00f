"""Fitting many k-means models in one scan per iteration.

Restarts and k sweeps fit many independent models on the same rows. Fitted
one after another, each model costs its own passes over the data; here all
models advance together: every Lloyd iteration is one scan in which each
task scores its rows against every model's centers and returns one partial
row per model and cluster. At large scale this divides the data read by
the number of models.

Starting centers are seeded draws of distinct points: for each restart one
ranking of the distinct vectors is drawn, and a model with k clusters
starts from its first k vectors, so all k of one restart share one draw.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from clusterframe.operators.caching import cached
from clusterframe.operators.centers import collect_centers, sample_centers
from clusterframe.operators.costs import wcss_many
from clusterframe.operators.wide import partial_sums_many

# A model stops moving when no center moves more than this (Euclidean).
MOVE_TOL = 1e-4


def lloyd_many(points: DataFrame, starts: Sequence[Sequence[Sequence[float]]], max_iter: int = 10, features: str = "features") -> list[list[list[float]]]:
    """Run Lloyd iterations for every start at once; a model stops when no
    center moves more than ``MOVE_TOL`` or after ``max_iter`` iterations.
    A center without members stays where it is."""
    models = [np.asarray(s, dtype=np.float64) for s in starts]
    active = [len(m) > 0 for m in models]
    for _ in range(max_iter):
        live = [i for i, a in enumerate(active) if a]
        if not live:
            break
        rows = partial_sums_many(points, [models[i] for i in live], features).collect()
        updated = {i: models[i].copy() for i in live}
        for r in rows:
            i = live[int(r["model"])]
            d = models[i].shape[1]
            updated[i][int(r["cluster"])] = [float(r[f"s{j}"]) / int(r["size"]) for j in range(d)]
        for i in live:
            moved = np.sqrt(((updated[i] - models[i]) ** 2).sum(axis=1)).max()
            models[i] = updated[i]
            if moved <= MOVE_TOL:
                active[i] = False
    return [m.tolist() for m in models]


def seeded_starts(points: DataFrame, ks: Sequence[int], runs: int, seed: int, derive, features: str = "features") -> list[list[list[list[float]]]]:
    """Starting centers ``[run][k index]``: one seeded draw of max(ks)
    distinct points per run, each k taking its first k."""
    top = max(ks)
    out = []
    for r in range(runs):
        drawn = collect_centers(sample_centers(points, top, derive(seed, r), features))
        out.append([drawn[: min(k, len(drawn))] for k in ks])
    return out


def best_of_many(points: DataFrame, ks: Sequence[int], runs: int, max_iter: int, seed: int, derive, features: str = "features") -> dict[int, tuple[list[list[float]], list[float]]]:
    """For each k: the cheapest of ``runs`` restarts (earliest on a tie) and
    the training costs of all its runs. All models are fitted together and
    costed in one scan."""
    with cached(points.select(features)) as data:
        starts = seeded_starts(data, ks, runs, seed, derive, features)
        flat = [starts[r][j] for j in range(len(ks)) for r in range(runs)]
        fitted = lloyd_many(data, flat, max_iter, features)
        costs = wcss_many(data, fitted, features)
    result = {}
    for j, k in enumerate(ks):
        run_costs = [costs[j * runs + r] for r in range(runs)]
        chosen = min(range(runs), key=lambda r: (run_costs[r], r))
        result[int(k)] = (fitted[j * runs + chosen], run_costs)
    return result
