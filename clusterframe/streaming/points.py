"""Streaming jobs over point lines and the age file.

* ``assign_stream``: parse arriving point lines, quarantine bad ones and
  append each valid line's nearest center (fixed centers) to a table;
* ``average_age_stream``: running count and 64-bit total of the ages;
* ``streaming_kmeans``: centers that move with every micro-batch, with
  older batches weighted down by a decay factor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterframe.functions.vectors import coordinate_sums, nearest_center
from clusterframe.operators.assign import assign
from clusterframe.sources import versioned
from clusterframe.sources.vectors import parse_point_lines
from clusterframe.streaming.common import StreamPaths, run_available, use_rocksdb_state


def assign_stream(spark: SparkSession, lines: DataFrame, centers: Sequence[Sequence[float]], root: str, sep: str = "\t", d: int = 8) -> DataFrame:
    """Label arriving ``line_id, line`` rows; returns ``line_id, cluster,
    sq_dist`` as written. The file sink commits each batch exactly once."""
    paths = StreamPaths.under(root)
    parsed = parse_point_lines(lines, sep, d)
    labelled = assign(parsed.valid, centers).select("line_id", "cluster", "sq_dist")
    q1 = (
        labelled.writeStream.format("parquet")
        .option("checkpointLocation", paths.checkpoint + "/labels")
        .trigger(availableNow=True)
        .start(paths.output)
    )
    q2 = (
        parsed.quarantine.writeStream.format("parquet")
        .option("checkpointLocation", paths.checkpoint + "/quarantine")
        .trigger(availableNow=True)
        .start(root + "/quarantine")
    )
    run_available(q1)
    run_available(q2)
    return spark.read.schema("line_id BIGINT, cluster INT, sq_dist DOUBLE").parquet(paths.output)


def _overwrite_result(root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        versioned.commit(batch.sparkSession, batch, root)

    return write


def average_age_stream(spark: SparkSession, ages: DataFrame, root: str) -> DataFrame:
    """Running ``total, n, mean`` of the non-null ages.

    The running sums live in the query's state; every batch commits the
    one-row result, so a restart resumes from the saved state and never
    counts a row twice.
    """
    use_rocksdb_state(spark)
    paths = StreamPaths.under(root)
    running = ages.select(F.col("age").cast("bigint").alias("age")).agg(
        F.sum("age").alias("total"), F.count("age").alias("n")
    )
    q = (
        running.writeStream.outputMode("complete")
        .foreachBatch(_overwrite_result(paths.output))
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_available(q)
    if not versioned.exists(spark, paths.output):
        return spark.createDataFrame([(None, 0, None)], "total BIGINT, n BIGINT, mean DOUBLE")
    return versioned.read(spark, paths.output).selectExpr(
        "total", "n", "CASE WHEN n > 0 THEN CAST(total AS DOUBLE) / n END AS mean"
    )


MODEL_SCHEMA = "cluster INT, center ARRAY<DOUBLE>, weight DOUBLE, batch BIGINT"


def _update_model(root: str, start: Sequence[Sequence[float]], decay: float):
    k, d = len(start), len(start[0])

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if versioned.exists(spark, root):
            rows = versioned.read(spark, root).orderBy("cluster").collect()
            if rows[0]["batch"] >= batch_id:
                return  # a batch that comes again after a failure is in the model already
            centers = [list(r["center"]) for r in rows]
            weights = [float(r["weight"]) for r in rows]
        else:
            centers = [list(map(float, c)) for c in start]
            weights = [0.0] * k
        sums = (
            batch.select(nearest_center("features", centers).alias("_n"), F.col("features").alias("_f"))
            .groupBy(F.col("_n.cluster").alias("cluster"))
            .agg(F.count(F.lit(1)).alias("m"), *coordinate_sums("_f", d))
            .collect()
        )
        new_weights = [w * decay for w in weights]
        new_centers = [list(c) for c in centers]
        for r in sums:
            j, m = int(r["cluster"]), float(r["m"])
            kept = weights[j] * decay
            total = kept + m
            new_centers[j] = [
                (centers[j][i] * kept + float(r[f"s{i}"])) / total for i in range(d)
            ]
            new_weights[j] = total
        model = spark.createDataFrame(
            [(j, new_centers[j], new_weights[j], batch_id) for j in range(k)], MODEL_SCHEMA
        )
        versioned.commit(spark, model, root)

    return update


def streaming_kmeans(spark: SparkSession, points: DataFrame, start: Sequence[Sequence[float]], root: str, decay: float = 0.5) -> DataFrame:
    """Sequential k-means over arriving ``features`` rows.

    Each micro-batch assigns its points to the current centers and moves
    every center to the weighted mean of its old position (weight times
    ``decay``) and the batch's members. ``decay`` 1 weighs all batches
    equally; smaller values follow recent data. The model (k rows) is
    committed after every batch, so a restart continues from it. Returns
    ``cluster, center, weight``.
    """
    if not 0 < decay <= 1:
        raise ValueError("decay must be in (0, 1]")
    paths = StreamPaths.under(root)
    q = (
        points.writeStream.foreachBatch(_update_model(paths.output, start, decay))
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_available(q)
    if not versioned.exists(spark, paths.output):
        return spark.createDataFrame(
            [(j, list(map(float, c)), 0.0, None) for j, c in enumerate(start)], MODEL_SCHEMA
        ).drop("batch")
    return versioned.read(spark, paths.output).drop("batch")
