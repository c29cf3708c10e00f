"""Seeded synthetic age and people tables, generated in parallel.

Rows are ``spark.range`` ids; every random draw is a hash of the seed, a
purpose and the id, so the tables are the same for a seed whatever the
number of partitions, and any partition can be recomputed on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _draw(seed: int, purpose: str, modulus: int) -> str:
    return f"CAST(pmod(xxhash64({int(seed)}, '{purpose}', id), {int(modulus)}) AS INT)"


def generate_ages(spark: SparkSession, n: int = 10000, *, seed: int, partitions: int | None = None) -> DataFrame:
    """``id BIGINT, age INT``: ids 1..n, ages uniform on 0..99."""
    ids = spark.range(1, n + 1, numPartitions=partitions)
    return ids.selectExpr("id", f"{_draw(seed, 'age', 100)} AS age")


def generate_people(spark: SparkSession, n: int = 10000, *, seed: int, partitions: int | None = None) -> DataFrame:
    """``id BIGINT, gender STRING, height INT``.

    Gender is M or F at even odds. The height draw is uniform on 0..219; a
    draw below 50 gains 50, and a value still below 100 then gains 100 for M
    or 50 for F, so heights lie in 100..219. The same gender draw decides
    both the adjustment and the written gender.
    """
    ids = spark.range(1, n + 1, numPartitions=partitions)
    drawn = ids.selectExpr(
        "id",
        f"IF({_draw(seed, 'gender', 2)} = 0, 'M', 'F') AS gender",
        f"{_draw(seed, 'height', 220)} AS raw",
    )
    return drawn.selectExpr(
        "id",
        "gender",
        "CAST(CASE WHEN (IF(raw < 50, raw + 50, raw)) < 100 "
        "THEN IF(raw < 50, raw + 50, raw) + IF(gender = 'M', 100, 50) "
        "ELSE raw END AS INT) AS height",
    )


def write_space_separated(df: DataFrame, path: str, mode: str = "error") -> None:
    """Save rows as space-separated text lines, one file per partition."""
    df.write.mode(mode).option("sep", " ").option("header", "false").csv(path)
