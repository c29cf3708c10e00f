"""Readers for delimited text files on any Hadoop-supported path.

These read the raw files the jobs were designed around (tab-separated
points, comma-separated exports, a tab-separated rating log, a
pipe-separated genre dictionary and catalog, a space-separated age file)
and hand the lines to the same parsers the table-based jobs use. Lines get
an id that is unique; it follows file order within each input split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterframe.functions.numbers import sql_string
from clusterframe.sources.rating_lines import parse_rating_lines
from clusterframe.sources.tables import text_file_lines
from clusterframe.sources.vectors import (
    Parsed,
    parse_coordinate_points,
    parse_csv_vectors,
    parse_point_lines,
)


def drop_lines(lines: DataFrame, containing: str | None = None, empty: bool = False, column: str = "line") -> DataFrame:
    """Drop every line that contains ``containing`` (case-sensitive) and,
    with ``empty``, every zero-length line."""
    out = lines
    if containing is not None:
        out = out.where(f"NOT coalesce(contains(`{column}`, {sql_string(containing)}), false)")
    if empty:
        out = out.where(f"length(`{column}`) > 0")
    return out


def read_vectors(spark: SparkSession, path: str, sep: str = "\t", d: int = 8) -> Parsed:
    """Separated numeric lines as fixed-length vectors."""
    return parse_point_lines(text_file_lines(spark, path), sep, d)


def read_csv_vectors(spark: SparkSession, path: str, header_token: str | None = "Channel") -> Parsed:
    """Comma-separated numbers; header lines dropped, empty fields dropped."""
    parsed, _headers = parse_csv_vectors(text_file_lines(spark, path), header_token)
    return parsed


def read_columns(spark: SparkSession, path: str, columns: tuple[int, int] = (1, 2), sep: str = ",") -> Parsed:
    """Two selected fields of each line as a 2-D point."""
    return parse_coordinate_points(text_file_lines(spark, path), columns, sep)


def read_ratings(spark: SparkSession, path: str) -> Parsed:
    """A tab-separated rating log: user, item and rating of each line."""
    return parse_rating_lines(text_file_lines(spark, path))


def read_tags(spark: SparkSession, path: str) -> DataFrame:
    """A pipe-separated genre dictionary (``name|index``), blank lines
    skipped: ``tag_id INT, tag STRING``, one row per index."""
    lines = drop_lines(text_file_lines(spark, path), empty=True)
    fields = lines.selectExpr("split(line, '[|]', -1) AS f")
    return (
        fields.selectExpr("try_cast(get(f, 1) AS INT) AS tag_id", "get(f, 0) AS tag")
        .where("tag_id IS NOT NULL AND tag IS NOT NULL AND tag != ''")
        .groupBy("tag_id")
        .agg(F.min("tag").alias("tag"))
    )


def read_items(spark: SparkSession, path: str) -> DataFrame:
    """A pipe-separated catalog: id, title, release date, video release date,
    link, then 0/1 genre flags. Returns the columns of the movie table."""
    fields = text_file_lines(spark, path).selectExpr("split(line, '[|]', -1) AS f")
    return fields.selectExpr(
        "try_cast(get(f, 0) AS BIGINT) AS item_id",
        "get(f, 1) AS title",
        "get(f, 2) AS release_date",
        "get(f, 3) AS video_release_date",
        "get(f, 4) AS url",
        "CASE WHEN size(f) > 5 THEN array_join(slice(f, 6, size(f) - 5), '|') END AS genre_flags",
    ).where("item_id IS NOT NULL")


def read_ages(spark: SparkSession, path: str) -> DataFrame:
    """A space-separated age file (``id age``): ``person_id BIGINT, age INT``;
    unreadable fields become NULL."""
    fields = text_file_lines(spark, path).selectExpr("split(trim(line), ' ', -1) AS f")
    return fields.selectExpr(
        "try_cast(get(f, 0) AS BIGINT) AS person_id", "try_cast(get(f, 1) AS INT) AS age"
    )
