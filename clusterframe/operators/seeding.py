"""Starting centers for k-means, spread over the data in a few scans.

Scalable k-means++: instead of one center, every scan draws many candidates,
each vector with a weight of its squared distance to the candidates so far.
A last scan counts the rows nearest each candidate, and the k centers are
chosen from these few weighted points. The number of scans does not depend on
k, and several fits share them.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clusterframe.functions.hashing import keyed_uniform
from clusterframe.operators.wide import partial_sums_many

# Scans that draw candidates. Each draws twice as many as there will be centers.
DRAWS = 4


def _draw(points: DataFrame, chosen: list[np.ndarray], seeds: Sequence[int], turn: int, count: int, features: str) -> list[np.ndarray]:
    """For every fit, ``count`` more distinct vectors, far ones likelier.

    A vector's place in the random order is a hash of its coordinates, scaled
    by its distance, so copies share a place and are kept once. Every task
    keeps its first ``count`` vectors only. Vectors already chosen have no
    distance and do not come again.
    """
    # Adding 0.0 turns -0.0 into 0.0, so equal vectors have equal hashes.
    vector = F.transform(features, lambda x: x + F.lit(0.0))
    names = [f"u{i}" for i in range(len(seeds))]

    def first(batches):
        import pyarrow as pa
        import pyarrow.compute as pc

        kept = {}
        for batch in batches:
            lengths = pc.unique(pc.list_value_length(batch.column(0))).to_pylist()
            if not lengths:
                continue
            x = batch.column(0).flatten().to_numpy(zero_copy_only=False)
            if len(lengths) > 1 or lengths[0] is None or not np.isfinite(x).all():
                raise ValueError("a vector is missing, has another length than the others or is not finite")
            x = x.reshape(len(batch), -1)
            for model, centers in enumerate(chosen):
                wait = -np.log1p(-batch.column(model + 1).to_numpy())
                if len(centers):
                    nearest = np.full(len(x), np.inf)
                    for center in centers:
                        diff = x - center
                        np.minimum(nearest, np.einsum("ij,ij->i", diff, diff), out=nearest)
                    with np.errstate(divide="ignore", invalid="ignore"):
                        wait = np.where(nearest > 0, wait / nearest, np.inf)
                far = np.flatnonzero(np.isfinite(wait))
                places, vectors = wait[far], x[far]
                if model in kept:
                    places, vectors = np.append(kept[model][0], places), np.concatenate([kept[model][1], vectors])
                places, at = np.unique(places, return_index=True)
                kept[model] = places[:count], vectors[at[:count]]
        for model, (places, vectors) in kept.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(places), model)), pa.array(places), pa.array(list(vectors), pa.list_(pa.float64()))],
                ["model", "place", "vector"],
            )

    hashed = points.select(vector.alias("v")).select("v", *[keyed_uniform(s, f"centers {turn}", "v").alias(n) for s, n in zip(seeds, names)])
    local = hashed.mapInArrow(first, "model long, place double, vector array<double>").dropDuplicates(["model", "place"])
    rank = F.row_number().over(Window.partitionBy("model").orderBy("place"))
    rows = local.withColumn("rank", rank).where(F.col("rank") <= count).orderBy("model", "rank").collect()
    return [np.array([r["vector"] for r in rows if r["model"] == m], dtype=np.float64) for m in range(len(seeds))]


def choose_spread(candidates: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """k of the weighted candidates, each the one that lowers the cost most."""
    apart = ((candidates[:, None, :] - candidates[None, :, :]) ** 2).sum(axis=2)
    chosen: list[int] = []
    nearest = np.full(len(candidates), np.inf)
    while len(chosen) < min(k, len(candidates)):
        costs = (np.minimum(nearest[None, :], apart) * weights[None, :]).sum(axis=1)
        costs[chosen] = np.inf
        chosen.append(int(costs.argmin()))
        nearest = np.minimum(nearest, apart[chosen[-1]])
    return candidates[chosen]


def spread_centers_many(points: DataFrame, k: int, seeds: Sequence[int], features: str = "features") -> list[list[list[float]]]:
    """Starting centers far from each other, for one fit per seed.

    Draws depend on seed and data only, never on partitioning. Fewer than k
    centers come back only when there are fewer distinct vectors.
    """
    count = 2 * k
    candidates = _draw(points, [np.zeros((0, 0))] * len(seeds), seeds, 0, count, features)
    if not len(candidates[0]):
        return [[] for _ in seeds]
    if len(candidates[0]) == count:  # otherwise these are all distinct vectors
        for turn in range(1, DRAWS):
            more = _draw(points, candidates, seeds, turn, count, features)
            candidates = [np.concatenate([c, m.reshape(-1, c.shape[1])]) for c, m in zip(candidates, more)]
    weights = [np.zeros(len(c)) for c in candidates]
    for r in partial_sums_many(points, candidates, features).select("model", "cluster", "size").collect():
        weights[r["model"]][r["cluster"]] = r["size"]
    return [choose_spread(c, w, k).tolist() for c, w in zip(candidates, weights)]
