"""Parquet tables that grow by one folder a batch.

Every batch has a partition folder of its own, so a batch appears only when
its write is complete, and several writers never meet. A batch that comes again
after a failure is written again: whoever reads the table reduces it with a
rule that repeated rows don't change, such as a maximum.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def add_batch(rows: DataFrame, root: str) -> None:
    """Add ``rows`` to the table at ``root``, which is created when absent."""
    rows.write.parquet(f"{root}/batch={uuid.uuid4()}")


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All rows of all complete batches."""
    return spark.read.schema(schema).parquet(root).drop("batch")
