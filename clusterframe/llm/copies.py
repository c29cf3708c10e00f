"""Exact duplicates of whole texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterframe.llm.bloom import bloom_filter, filter_bits, might_hold
from clusterframe.llm.stored import stored


def find_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", salts: int = 8) -> DataFrame:
    """Which row stays of every group of identical texts.

    Returns one row per input row: ``key, keep_id, group_size, kept,
    text_sha256``. The largest key of a group stays. A null text counts as an
    empty one; repeated rows are copies like any other, and all rows that hold
    the largest key are kept.

    The first pass counts hashes in a Bloom filter that remembers cells hit at
    least twice. In the second, rows the filter has not seen twice are unique
    and pass straight through; only the others are grouped. Groups are
    counted before the shuffle, and their totals go back to the rows in
    ``salts`` shares, so a large group is never in one task.
    """
    rows = stored(docs.select(F.col(key).alias("key"), F.sha2(F.coalesce(F.col(text), F.lit("")), 256).alias("sha")), "text-hashes")
    bits = filter_bits(rows.count())
    repeated = bloom_filter(rows, "sha", bits, least=2)
    marked = rows.withColumn("maybe", might_hold(repeated, F.col("sha"), bits))
    alone = marked.where(~F.col("maybe")).select("key", "sha", F.col("key").alias("keep"), F.lit(1).cast("long").alias("n"))
    possible = marked.where("maybe").drop("maybe").withColumn("salt", F.pmod(F.xxhash64("key"), F.lit(salts)).cast("int"))
    groups = (
        possible.groupBy("sha").agg(F.max("key").alias("keep"), F.count("*").alias("n")).where("n > 1")
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    )
    grouped = possible.join(groups, ["sha", "salt"], "left").select("key", "sha", F.coalesce("keep", "key").alias("keep"), F.coalesce("n", F.lit(1)).cast("long").alias("n"))
    return alone.union(grouped).select(
        F.col("key").alias(key), F.col("keep").alias("keep_id"), F.col("n").alias("group_size"),
        F.col("key").eqNullSafe(F.col("keep")).alias("kept"), F.col("sha").alias("text_sha256"),
    )
