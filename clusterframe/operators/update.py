"""One Lloyd update: new centers, sizes and costs from an assignment.

The update is a single aggregation keyed by cluster number with one sum per
coordinate. Spark combines map-side, so the shuffle carries at most k rows
per partition whatever the data size, and a cluster that holds most of the
rows is no hotter than any other.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterframe.functions.vectors import coordinate_sums, nearest_center, nearest_center_sql, unrolled
from clusterframe.operators.wide import packed_sums, partial_sums


@dataclass
class ClusterUpdate:
    """Result of one update step, all model-sized."""

    centers: list[list[float]]
    sizes: list[int]
    costs: list[float]

    @property
    def cost(self) -> float:
        return float(sum(self.costs))


def update_step(points: DataFrame, centers: Sequence[Sequence[float]], features: str = "features", columns: Sequence[str] | None = None, blocks: bool = False) -> ClusterUpdate:
    """Assign every row to its nearest center and move each center to the
    true mean of its members. A center without members stays where it is
    with size 0 and cost 0. Costs are measured against the old centers.

    ``columns`` names one double column per coordinate to read instead of
    the array column (small center sets only). With ``blocks`` the points
    are ``packed``."""
    if not centers:
        return ClusterUpdate([], [], [])
    k, d = len(centers), len(centers[0])
    if blocks:
        rows = packed_sums(points, centers).collect()
    elif columns is not None and unrolled(centers):
        nearest = F.expr(nearest_center_sql(features, centers, columns))
        rows = (
            points.select(nearest.alias("_n"), *columns)
            .groupBy(F.col("_n.cluster").alias("cluster"))
            .agg(
                F.count(F.lit(1)).alias("size"),
                F.sum("_n.sq_dist").alias("cost"),
                *[F.expr(f"sum(`{c}`) AS s{i}") for i, c in enumerate(columns)],
            )
            .collect()
        )
    elif unrolled(centers):
        scored = points.select(
            nearest_center(features, centers).alias("_n"), F.col(features).alias("_f")
        )
        sums = coordinate_sums("_f", d)
        rows = (
            scored.groupBy(F.col("_n.cluster").alias("cluster"))
            .agg(F.count(F.lit(1)).alias("size"), F.sum("_n.sq_dist").alias("cost"), *sums)
            .collect()
        )
    else:
        rows = partial_sums(points, centers, features).collect()
    new = [list(map(float, c)) for c in centers]
    sizes = [0] * k
    costs = [0.0] * k
    for r in rows:
        j = int(r["cluster"])
        sizes[j] = int(r["size"])
        costs[j] = float(r["cost"])
        new[j] = [float(r[f"s{i}"]) / sizes[j] for i in range(d)]
    return ClusterUpdate(new, sizes, costs)


def update_centers(spark: SparkSession, points: DataFrame, centers: Sequence[Sequence[float]], features: str = "features") -> DataFrame:
    """One update as a table: ``cluster, center, size, cost`` per input center."""
    step = update_step(points, centers, features)
    rows = [
        (j, step.centers[j], step.sizes[j], step.costs[j]) for j in range(len(centers))
    ]
    return spark.createDataFrame(
        rows, "cluster INT, center ARRAY<DOUBLE>, size BIGINT, cost DOUBLE"
    )
