"""Scoring points against centers.

``assign`` labels each row with its nearest center in one narrow
projection: the centers are literals in the expression, so there is no join
and no shuffle, and the plan stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterframe.functions.vectors import nearest_center, squared_distance_arrays


def assign(points: DataFrame, centers: Sequence[Sequence[float]], features: str = "features") -> DataFrame:
    """Add ``cluster INT`` and ``sq_dist DOUBLE`` (nearest center, lowest
    cluster number on an exact tie). Without centers no row is left."""
    if not centers:
        return points.where("false").selectExpr("*", "CAST(NULL AS INT) AS cluster", "CAST(NULL AS DOUBLE) AS sq_dist")
    nearest = nearest_center(features, centers)
    return (
        points.withColumn("_nearest", nearest)
        .withColumn("cluster", F.col("_nearest.cluster").cast("int"))
        .withColumn("sq_dist", F.col("_nearest.sq_dist"))
        .drop("_nearest")
    )


def distance_to_center(labelled: DataFrame, centers: DataFrame, features: str = "features", d: int | None = None) -> DataFrame:
    """Squared distance from each row to the center of its own ``cluster``.

    Rows whose cluster has no center drop out. The centers table is
    model-sized (one row per cluster), so it is broadcast.
    """
    joined = labelled.join(
        F.broadcast(centers.select("cluster", F.col("center").alias("_center"))),
        "cluster",
    )
    return joined.withColumn(
        "sq_dist", squared_distance_arrays(features, "_center", d)
    ).drop("_center")

