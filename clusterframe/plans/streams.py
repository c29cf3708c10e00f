"""Streaming jobs run over the tables in a data folder.

Each job streams its table's Parquet file(s) from the folder until it is
drained (``availableNow``) and returns the final result table. Checkpoint and
output are kept in ``root``: a job that is started again with the same one goes
on where it stopped. By default it is a fresh folder in the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterframe.plans import points as P
from clusterframe.session import new_run_dir
from clusterframe.streaming.common import table_stream
from clusterframe.streaming.points import assign_stream, average_age_stream, streaming_kmeans as kmeans_stream
from clusterframe.streaming.ratings import daily_item_stream, ingest_stream, latest_stream
from clusterframe.sources.vectors import parse_point_lines


def stream_ratings_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Clean ratings table built by the streaming ingest."""
    return ingest_stream(spark, table_stream(spark, data_dir, "ratings"), root or new_run_dir(spark, "stream_ingest"))


def stream_latest_ratings(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Current-ratings table kept up to date by the stream."""
    return latest_stream(spark, table_stream(spark, data_dir, "ratings"), root or new_run_dir(spark, "stream_latest"))


def stream_daily_item_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Running ``item_id, day, n_ratings, mean_rating``."""
    return daily_item_stream(spark, table_stream(spark, data_dir, "ratings"), root or new_run_dir(spark, "stream_daily"))


def _point_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        table_stream(spark, data_dir, "raw_lines")
        .where(F.col("file") == P.POINTS_FILE)
        .select("line_id", "line")
    )


def stream_assign_points(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Nearest test center of every valid point line, labelled as it arrives."""
    centers = P.test_centers(P.points(spark, data_dir).valid)
    return assign_stream(spark, _point_lines(spark, data_dir), centers, root or new_run_dir(spark, "stream_assign"))


def stream_average_age(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Running ``total, n, mean`` of the ages."""
    return average_age_stream(spark, table_stream(spark, data_dir, "ages"), root or new_run_dir(spark, "stream_ages"))


def streaming_kmeans(spark: SparkSession, data_dir: str, decay: float = 0.5, root: str | None = None) -> DataFrame:
    """Centers updated batch by batch from the point lines, starting at the
    test centers: ``cluster, center, weight``."""
    centers = P.test_centers(P.points(spark, data_dir).valid)
    valid = parse_point_lines(_point_lines(spark, data_dir), "\t", P.POINTS_DIM).valid
    return kmeans_stream(spark, valid, centers, root or new_run_dir(spark, "stream_kmeans"), decay)
