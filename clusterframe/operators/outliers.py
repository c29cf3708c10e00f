"""Members that are farther from their cluster's center than nearly all others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clusterframe.operators.caching import cached


def distance_bounds(spark: SparkSession, assigned: DataFrame, percent: int = 99, accuracy: int = 10_000) -> DataFrame:
    """The distance that ``percent`` percent of a cluster's members don't exceed: ``cluster, bound``.

    ``bound`` is exact, the smallest such distance. Quantile sketches first
    enclose it between two values. Only distances between these, a thousandth
    of a cluster, are then sorted; those below are counted.
    """
    near = 5 / accuracy
    around = F.percentile_approx("sq_dist", [max(0.0, percent / 100 - near), min(1.0, percent / 100 + near)], accuracy)
    with cached(assigned.select("cluster", "sq_dist")) as distances:
        sketch = distances.groupBy("cluster").agg(F.count("*").alias("size"), around.alias("_around"))
        ends = spark.createDataFrame([(r[0], r[1], *r[2]) for r in sketch.collect()], "cluster INT, size BIGINT, low DOUBLE, high DOUBLE")
        enclosed = distances.join(F.broadcast(ends), "cluster").where("sq_dist <= high")
        # All distances below the enclosed ones count as one value.
        values = enclosed.groupBy("cluster", "size", F.when(F.col("sq_dist") >= F.col("low"), F.col("sq_dist")).alias("value")).agg(F.count("*").alias("n"))
        upto = F.sum("n").over(Window.partitionBy("cluster").orderBy(F.asc_nulls_first("value")))
        reached = values.withColumn("upto", upto).where(F.col("value").isNotNull() & (100 * F.col("upto") >= percent * F.col("size")))
        bounds = reached.groupBy("cluster").agg(F.min("value").alias("bound")).collect()
    return spark.createDataFrame([tuple(r) for r in bounds], "cluster INT, bound DOUBLE")


def outlier_points(spark: SparkSession, assigned: DataFrame, percent: int = 99) -> DataFrame:
    """Rows of ``assigned`` (``cluster``, ``sq_dist`` and any others) than which at
    least ``percent`` percent of their cluster's members are strictly nearer."""
    bounds = distance_bounds(spark, assigned, percent)
    # One row per cluster.
    return assigned.join(F.broadcast(bounds), "cluster").where("sq_dist > bound").drop("bound").select(*assigned.columns)
