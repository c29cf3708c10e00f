"""Loading the raw Parquet tables a job starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def file_lines(spark: SparkSession, data_dir: str, file: str) -> DataFrame:
    """The lines of one text file kept in the ``raw_lines`` table.

    Returns ``line_id, line``. The file filter is pushed into the Parquet
    scan, and only the two needed columns are read.
    """
    return (
        load_table(spark, data_dir, "raw_lines")
        .where(F.col("file") == file)
        .select("line_id", "line")
    )


def text_file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files on disk as ``line_id, line``.

    ``line_id`` is unique but only ordered within each input split; use the
    raw-lines table when line order matters.
    """
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line")
    )
