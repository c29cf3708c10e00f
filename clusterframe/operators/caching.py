"""Keeping a table: in memory for the length of one fit, or in the work folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from clusterframe.session import new_run_dir

# Without it, shuffled rows stay on disk until the driver collects its garbage.
RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def is_cached(df: DataFrame) -> bool:
    """Whether some caller has already persisted this table."""
    level = df.storageLevel
    return level.useMemory or level.useDisk


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` inside the block; a table that was persisted before stays so."""
    if is_cached(df):
        yield df
        return
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once into the shared work folder and read it back.

    Later jobs read the files instead of recomputing the plan, also after an
    executor is lost. What was shuffled for them is deleted at once.
    """
    spark, path = df.sparkSession, new_run_dir(df.sparkSession, purpose)
    before = spark.conf.get(RELEASE_SHUFFLES, "false")
    spark.conf.set(RELEASE_SHUFFLES, "true")
    try:
        # A new table: Spark reads the setting when it plans one.
        df.select("*").write.parquet(path)
    finally:
        spark.conf.set(RELEASE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
