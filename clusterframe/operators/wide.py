"""Scoring and center updates for wide vectors, in Arrow batches.

For many centers of many dimensions (for example rank-50 factors against
20 centers) a single unrolled SQL expression grows past what the JVM can
compile into one method, and compiling it costs seconds per center set.
These kernels instead receive Arrow batches of the vector column and do the
arithmetic with NumPy, one center at a time, so memory per batch stays at
the batch's own size. The work is still partitioned by Spark: each task
scores its own rows, and center updates return one partial row per cluster
and task that a per-cluster aggregation combines.

The batch functions are built inside each factory so that they travel to
the executors by value, together with the centers they close over; the
executors need NumPy and pandas but not this package.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


def _kernels(d: int):
    """Batch helpers for vectors of length ``d``."""

    def matrix(series):
        if len(series) == 0:
            return np.zeros((0, d))
        if any(v is None or len(v) != d for v in series):
            raise ValueError("a vector is missing or has another length than the centers")
        x = np.stack(series.to_numpy()).astype(np.float64, copy=False)
        if not np.isfinite(x).all():
            raise ValueError("a vector is not finite")
        return x

    def nearest(x, centers):
        best = np.full(x.shape[0], np.inf)
        which = np.zeros(x.shape[0], dtype=np.int32)
        for j in range(centers.shape[0]):
            diff = x - centers[j]
            dist = np.einsum("ij,ij->i", diff, diff)
            closer = dist < best
            best = np.where(closer, dist, best)
            which = np.where(closer, j, which)
        return best, which

    return matrix, nearest


def nearest_center_udf(features: str, centers: Sequence[Sequence[float]]) -> Column:
    """Struct ``(sq_dist, cluster)`` of the nearest center (lowest index on
    a tie), computed in Arrow batches."""
    c = np.asarray(centers, dtype=np.float64)
    matrix, nearest = _kernels(c.shape[1])

    @pandas_udf("sq_dist double, cluster int")
    def score(vectors):
        import pandas as pd

        best, which = nearest(matrix(vectors), c)
        return pd.DataFrame({"sq_dist": best, "cluster": which})

    return score(F.col(features))


def partial_sums(points: DataFrame, centers: Sequence[Sequence[float]], features: str = "features") -> DataFrame:
    """Per cluster: ``size``, ``cost`` and coordinate sums ``s0..s{d-1}``.

    Each task folds its batches into one partial row per cluster; the
    per-cluster aggregation then adds at most k rows per task.
    """
    c = np.asarray(centers, dtype=np.float64)
    k, d = c.shape
    matrix, nearest = _kernels(d)
    schema = "cluster INT, size BIGINT, cost DOUBLE, " + ", ".join(f"s{i} DOUBLE" for i in range(d))

    def fold(batches):
        import pandas as pd

        size = np.zeros(k, dtype=np.int64)
        cost = np.zeros(k)
        sums = np.zeros((k, d))
        for batch in batches:
            x = matrix(batch[features])
            if x.shape[0] == 0:
                continue
            best, which = nearest(x, c)
            size += np.bincount(which, minlength=k)
            cost += np.bincount(which, weights=best, minlength=k)
            np.add.at(sums, which, x)
        keep = size > 0
        if keep.any():
            out = pd.DataFrame(
                {"cluster": np.arange(k, dtype=np.int32)[keep], "size": size[keep], "cost": cost[keep]}
            )
            for i in range(d):
                out[f"s{i}"] = sums[keep, i]
            yield out

    partial = points.select(features).mapInPandas(fold, schema)
    return partial.groupBy("cluster").agg(
        F.sum("size").alias("size"),
        F.sum("cost").alias("cost"),
        *[F.expr(f"sum(s{i}) AS s{i}") for i in range(d)],
    )


def packed(points: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Points with one double column per coordinate, a few thousand to a row: ``block BINARY``.

    A block holds all first coordinates, then all second ones and so on.
    """
    def pack(batches):
        import pyarrow as pa

        for batch in batches:
            if batch.num_rows:
                block = b"".join(column.to_numpy(zero_copy_only=False).tobytes() for column in batch.columns)
                yield pa.RecordBatch.from_arrays([pa.array([block], pa.binary())], ["block"])

    return points.select(*columns).mapInArrow(pack, "block BINARY")


def packed_sums(blocks: DataFrame, centers: Sequence[Sequence[float]]) -> DataFrame:
    """``partial_sums`` for ``packed`` points.

    Blocks reach NumPy without a copy per point. The centers are data here, not
    part of generated code, so nothing is compiled anew when they move.
    """
    c = np.asarray(centers, dtype=np.float64)
    k, d = c.shape
    names = ["cluster", "size", "cost", *[f"s{i}" for i in range(d)]]

    def fold(batches):
        import pyarrow as pa

        totals = np.zeros((d + 2, k))
        for batch in batches:
            for block in batch.column(0):
                x = np.frombuffer(block.as_buffer(), dtype=np.float64).reshape(d, -1)
                best, which = np.full(x.shape[1], np.inf), np.zeros(x.shape[1], dtype=np.int64)
                for j in range(k):
                    dist = sum((x[i] - c[j, i]) ** 2 for i in range(d))
                    which[dist < best] = j
                    best = np.minimum(best, dist)
                totals += [np.bincount(which, weights, k) for weights in (None, best, *x)]
        used = np.flatnonzero(totals[0])
        size, *sums = totals[:, used]
        yield pa.RecordBatch.from_arrays([pa.array(v) for v in (used.astype(np.int32), size.astype(np.int64), *sums)], names)

    schema = "cluster INT, size BIGINT, cost DOUBLE, " + ", ".join(f"s{i} DOUBLE" for i in range(d))
    partial = blocks.mapInArrow(fold, schema)
    return partial.groupBy("cluster").agg(*[F.sum(name).alias(name) for name in names[1:]])


def costs_of_models(points: DataFrame, models: Sequence[Sequence[Sequence[float]]], features: str = "features") -> list[float]:
    """Summed nearest-center distance of every row, for several models, in
    one scan; each task returns one row of partial costs."""
    mats = [np.asarray(m, dtype=np.float64) for m in models]
    matrix, nearest = _kernels(mats[0].shape[1])
    m = len(mats)
    schema = ", ".join(f"c{i} DOUBLE" for i in range(m))

    def fold(batches):
        import pandas as pd

        totals = np.zeros(m)
        for batch in batches:
            x = matrix(batch[features])
            if x.shape[0] == 0:
                continue
            for i, centers in enumerate(mats):
                totals[i] += nearest(x, centers)[0].sum()
        yield pd.DataFrame({f"c{i}": [totals[i]] for i in range(m)})

    row = points.select(features).mapInPandas(fold, schema).agg(
        *[F.expr(f"sum(c{i}) AS c{i}") for i in range(m)]
    ).first()
    return [float(row[f"c{i}"] or 0.0) for i in range(m)]


def partial_sums_many(points: DataFrame, models: Sequence[Sequence[Sequence[float]]], features: str = "features") -> DataFrame:
    """``partial_sums`` for several models in one scan: rows of
    ``model, cluster, size, cost, s0..s{d-1}``."""
    mats = [np.asarray(m, dtype=np.float64) for m in models]
    d = mats[0].shape[1]
    matrix, nearest = _kernels(d)
    schema = "model INT, cluster INT, size BIGINT, cost DOUBLE, " + ", ".join(f"s{i} DOUBLE" for i in range(d))

    def fold(batches):
        import pandas as pd

        size = [np.zeros(c.shape[0], dtype=np.int64) for c in mats]
        cost = [np.zeros(c.shape[0]) for c in mats]
        sums = [np.zeros(c.shape) for c in mats]
        for batch in batches:
            x = matrix(batch[features])
            if x.shape[0] == 0:
                continue
            for m, c in enumerate(mats):
                best, which = nearest(x, c)
                size[m] += np.bincount(which, minlength=c.shape[0])
                cost[m] += np.bincount(which, weights=best, minlength=c.shape[0])
                np.add.at(sums[m], which, x)
        frames = []
        for m, c in enumerate(mats):
            keep = size[m] > 0
            if not keep.any():
                continue
            out = pd.DataFrame(
                {
                    "model": np.full(int(keep.sum()), m, dtype=np.int32),
                    "cluster": np.arange(c.shape[0], dtype=np.int32)[keep],
                    "size": size[m][keep],
                    "cost": cost[m][keep],
                }
            )
            for i in range(d):
                out[f"s{i}"] = sums[m][keep, i]
            frames.append(out)
        if frames:
            yield pd.concat(frames, ignore_index=True)

    partial = points.select(features).mapInPandas(fold, schema)
    return partial.groupBy("model", "cluster").agg(
        F.sum("size").alias("size"),
        F.sum("cost").alias("cost"),
        *[F.expr(f"sum(s{i}) AS s{i}") for i in range(d)],
    )
