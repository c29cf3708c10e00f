"""Shared pieces of the streaming jobs: sources, state store and runs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed to the
    shared folder) rather than on the JVM heap, unless the session already
    chose a provider. Deduplication and aggregation state grows with the
    number of keys, so it must not be limited by executor memory."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a table's Parquet files as they arrive in ``folder``.

    The table is ``<name>.parquet``, one file or a folder of files, or numbered
    files ``<name>-0.parquet`` and so on. The schema is taken from what is
    already there, so the stream reads exactly the table's columns.
    """
    path = f"{folder.rstrip('/')}/{name}{{,-[0-9]*}}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


@dataclass
class StreamPaths:
    """Where a streaming job keeps its output and its progress."""

    output: str
    checkpoint: str

    @classmethod
    def under(cls, root: str) -> "StreamPaths":
        return cls(f"{root}/table", f"{root}/_checkpoint")


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
