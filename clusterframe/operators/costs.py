"""Costs and per-cluster summaries of an assignment.

All of these are one scan with a partial (map-side) aggregation: each
partition reduces its rows to at most k partial rows before the shuffle, so
a cluster holding most of the rows does not create a hot task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterframe.functions.hashing import keyed_uniform
from clusterframe.functions.vectors import UNROLL_LIMIT, nearest_center
from clusterframe.operators.assign import assign
from clusterframe.operators.wide import costs_of_models


def wcss(points: DataFrame, centers: Sequence[Sequence[float]], features: str = "features") -> DataFrame:
    """One row ``wcss DOUBLE, n BIGINT``: summed squared distance of every
    row to its nearest center (0 for no rows) and the row count. Without
    centers no row has a distance."""
    return assign(points, centers, features).agg(
        F.coalesce(F.sum("sq_dist"), F.lit(0.0)).alias("wcss"),
        F.count(F.lit(1)).alias("n"),
    )


def wcss_many(points: DataFrame, models: Sequence[Sequence[Sequence[float]]], features: str = "features") -> list[float]:
    """Costs of several center sets over the same rows, in one scan."""
    if not models:
        return []
    if not any(models):
        return [0.0] * len(models)
    total = sum(len(m) * len(m[0]) for m in models if m)
    if total > UNROLL_LIMIT:
        return costs_of_models(points, models, features)
    cols = [
        F.coalesce(F.sum(nearest_center(features, m)["sq_dist"]), F.lit(0.0)).alias(f"c{i}")
        for i, m in enumerate(models)
    ]
    row = points.agg(*cols).first()
    return [float(row[f"c{i}"]) for i in range(len(models))]


def cluster_sizes_and_costs(spark: SparkSession, assigned: DataFrame, k: int) -> DataFrame:
    """Per cluster 0..k-1: ``size``, ``wcss`` and ``max_sq_dist``.

    Clusters without members still get a row (size 0, wcss 0, max NULL);
    the list of cluster numbers is model-sized and is broadcast.
    """
    stats = assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"),
        F.sum("sq_dist").alias("wcss"),
        F.max("sq_dist").alias("max_sq_dist"),
    )
    ids = spark.range(k).select(F.col("id").cast("int").alias("cluster"))
    return (
        F.broadcast(ids)
        .join(stats, "cluster", "left")
        .select(
            "cluster",
            F.coalesce("size", F.lit(0)).cast("bigint").alias("size"),
            F.coalesce("wcss", F.lit(0.0)).alias("wcss"),
            "max_sq_dist",
        )
    )


def sampled_wcss(points: DataFrame, centers: Sequence[Sequence[float]], fraction: float, seed: int, key: str = "line_id", features: str = "features") -> DataFrame:
    """Estimate the cost from a seeded Bernoulli sample of the rows.

    Each row is kept with probability ``fraction`` by a hash of its key, so
    the sample is repeatable and independent of partitioning. Returns
    ``wcss_est`` (sampled cost divided by the fraction) and ``n_sampled``.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    kept = points.where(keyed_uniform(seed, "sampled_wcss", key) < F.lit(fraction))
    return assign(kept, centers, features).agg(
        (F.coalesce(F.sum("sq_dist"), F.lit(0.0)) / F.lit(float(fraction))).alias("wcss_est"),
        F.count(F.lit(1)).alias("n_sampled"),
    )


def distance_quantiles(assigned: DataFrame, probabilities: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of ``sq_dist`` within each cluster.

    Uses Spark's mergeable quantile summaries (``percentile_approx``): each
    partition builds a bounded summary and only summaries are shuffled. With
    the default accuracy the rank error is at most n / 10000. Returns
    ``cluster, n`` and one column per probability named ``q<percent>``.
    """
    names = [f"q{int(round(p * 100))}" for p in probabilities]
    q = F.percentile_approx("sq_dist", list(probabilities), accuracy)
    out = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(
        "cluster", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)]
    )

