"""Cluster-and-export jobs: fit with Lloyd's loop from seeded random
starting points, then write the points as text.

Both jobs return the result tables together with the fit history (cost,
cost change, shift and centers per round) and the quarantine of the parse,
so a caller can log or persist them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clusterframe.operators.assign import assign
from clusterframe.operators.centers import centers_table, collect_centers, sample_centers
from clusterframe.operators.costs import cluster_sizes_and_costs
from clusterframe.operators.lloyd import LloydResult, lloyd
from clusterframe.sources.sinks import write_assignments, write_points


@dataclass
class ExportResult:
    """Labelled rows, final centers, the fit history and the export folder."""

    labelled: DataFrame
    centers: DataFrame
    fit: LloydResult
    path: str
    quarantine: DataFrame | None = None


def cluster_and_export(spark: SparkSession, valid: DataFrame, k: int, seed: int, path: str, mode: str = "error", max_iter: int = 100) -> ExportResult:
    """Lloyd k-means with the cost rule (change of at most 0.1, at least two
    rounds) from k distinct seeded points; label every point with its
    nearest final center and write ``cluster<TAB>values`` lines to ``path``
    (an existing folder fails unless ``mode="overwrite"``)."""
    start = collect_centers(sample_centers(valid, k, seed))
    fit = lloyd(valid, start, stop="cost", tol=0.1, max_iter=max_iter)
    labelled = assign(valid, fit.centers).select("line_id", "features", "cluster")
    write_assignments(labelled, path, mode)
    return ExportResult(labelled, centers_table(spark, fit.centers), fit, path)


def cluster_columns(spark: SparkSession, valid: DataFrame, k: int, seed: int, path: str, mode: str = "error", max_iter: int = 100) -> ExportResult:
    """Lloyd k-means with the shift rule (centers move at most 1e-7) on 2-D
    points; write the points as ``x<TAB>y`` lines to ``path`` and report the
    final centers with their sizes."""
    start = collect_centers(sample_centers(valid, k, seed))
    fit = lloyd(valid, start, stop="shift", tol=1e-7, max_iter=max_iter)
    write_points(valid, path, mode)
    labelled = assign(valid, fit.centers)
    sizes = cluster_sizes_and_costs(spark, labelled, len(fit.centers))
    centers = centers_table(spark, fit.centers).join(sizes.select("cluster", "size"), "cluster")
    return ExportResult(labelled, centers, fit, path)
