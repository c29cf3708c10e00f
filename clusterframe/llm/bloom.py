"""Bloom filters built and asked with column expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clusterframe.llm.stored import stored

PROBES = 2


def filter_bits(rows: int, most: int = 1 << 27) -> int:
    """At least 16 bits a row, a power of two, at most ``most`` bits (16 MB).

    A filter at its bound lets more rows through by mistake, and misses none.
    """
    return min(most, 1 << max(12, (16 * rows).bit_length()))


def cells(value: Column, bits: int) -> list[Column]:
    """The cells that a value sets in a filter of ``bits`` bits."""
    return [F.pmod(F.xxhash64(value, F.lit(i)), F.lit(bits)) for i in range(PROBES)]


def bloom_filter(values: DataFrame, column: str, bits: int, least: int = 1) -> DataFrame:
    """One row with the filter as an array of 64-bit words.

    A bit is set when at least ``least`` rows fall on its cell. With ``least``
    2 the filter holds every value that repeats, and few others.
    """
    found = values.select(F.explode(F.array(*cells(F.col(column), bits))).alias("cell"))
    if least > 1:
        found = found.groupBy("cell").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    set_bits = found.select(
        F.shiftright("cell", 6).alias("word"),
        F.expr("shiftleft(1L, cast(cell & 63 as int))").alias("mask"),
    )
    every_word = values.sparkSession.range(bits >> 6).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("mask"))
    words = set_bits.union(every_word).groupBy("word").agg(F.bit_or("mask").alias("mask"))
    whole = words.agg(F.sort_array(F.collect_list(F.struct("word", "mask"))).alias("words"))
    return stored(whole.select(F.transform("words", lambda w: w["mask"]).alias("words")), "bloom")


def might_hold(built: DataFrame, value: Column, bits: int) -> Column:
    """Whether a filter made by ``bloom_filter`` may hold the value."""
    words = built.scalar()
    answer = F.lit(True)
    for cell in cells(value, bits):
        answer &= F.getbit(F.get(words, F.shiftright(cell, 6).cast("int")), cell.bitwiseAND(F.lit(63)).cast("int")) == 1
    return answer
