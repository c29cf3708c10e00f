"""Text exports of points and labelled points.

Lines are tab-separated with no header or quoting. Coordinates are written
with Spark's double-to-text cast, which prints enough digits to read back
to the same double. By default an existing folder fails the write; pass
``mode="overwrite"`` to replace it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterframe.functions.numbers import finite_double


def _coords(features: str) -> F.Column:
    return F.array_join(F.transform(F.col(features), lambda x: x.cast("string")), "\t")


def write_assignments(labelled: DataFrame, path: str, mode: str = "error", cluster: str = "cluster", features: str = "features") -> None:
    """Write ``cluster<TAB>x1<TAB>x2...`` lines to the folder ``path``."""
    line = F.concat_ws("\t", F.col(cluster).cast("string"), _coords(features))
    labelled.select(line.alias("value")).write.mode(mode).text(path)


def write_points(points: DataFrame, path: str, mode: str = "error", single_file: bool = False, features: str = "features") -> None:
    """Write ``x1<TAB>x2...`` lines. ``single_file`` funnels the write
    through one task and is meant for small outputs only."""
    out = points.select(_coords(features).alias("value"))
    if single_file:
        out = out.repartition(1)
    out.write.mode(mode).text(path)


def read_assignments(spark: SparkSession, path: str) -> DataFrame:
    """Read labelled lines back: ``cluster INT, features ARRAY<DOUBLE>``."""
    parts = F.split(F.col("value"), "\t", -1)
    return spark.read.text(path).select(
        parts[0].cast("int").alias("cluster"),
        F.transform(F.slice(parts, 2, F.size(parts) - 1), lambda x: finite_double(x)).alias("features"),
    )


def read_points(spark: SparkSession, path: str) -> DataFrame:
    """Read unlabelled lines back: ``features ARRAY<DOUBLE>``."""
    parts = F.split(F.col("value"), "\t", -1)
    return spark.read.text(path).select(
        F.transform(parts, lambda x: finite_double(x)).alias("features")
    )
