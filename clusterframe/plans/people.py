"""Jobs over the people and age files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterframe.operators.assign import assign
from clusterframe.operators.kmeans import kmeans
from clusterframe.operators.stats import total_and_mean
from clusterframe.sources.tables import load_table

DEFAULT_SEED = 42

# Gender after trimming surrounding white space and upper-casing.
NORMALIZED_GENDER = "upper(regexp_replace(gender, '^\\\\s+|\\\\s+$', ''))"


def average_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, 64-bit total and mean of the non-null ages: ``total, n, mean``."""
    return total_and_mean(load_table(spark, data_dir, "ages"), "age")


def average_age_file(spark: SparkSession, path: str) -> DataFrame:
    """``total, n, mean`` of the ages in a space-separated ``id age`` file."""
    from clusterframe.sources.text import read_ages

    return total_and_mean(read_ages(spark, path), "age")


def mean_height_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalized gender: ``gender, n, total, mean`` of the heights."""
    people = load_table(spark, data_dir, "people").selectExpr(
        f"{NORMALIZED_GENDER} AS gender", "CAST(height AS BIGINT) AS height"
    )
    return people.groupBy("gender").agg(
        F.count("height").alias("n"), F.sum("height").alias("total")
    ).selectExpr(
        "gender", "n", "total", "CASE WHEN n > 0 THEN CAST(total AS DOUBLE) / n END AS mean"
    )


def people_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons with exactly one distinct non-null age and height:
    ``person_id, age, height, gender``."""
    people = load_table(spark, data_dir, "people").groupBy("person_id").agg(
        F.countDistinct("height").alias("_nh"),
        F.min("height").alias("height"),
        F.first(F.expr(NORMALIZED_GENDER), ignorenulls=True).alias("gender"),
    )
    ages = load_table(spark, data_dir, "ages").groupBy("person_id").agg(
        F.countDistinct("age").alias("_na"), F.min("age").alias("age")
    )
    return (
        people.join(ages, "person_id")
        .where("_nh = 1 AND _na = 1")
        .select("person_id", "age", "height", "gender")
    )


def people_kmeans(spark: SparkSession, data_dir: str, k: int = 3, max_iter: int = 20, seed: int = DEFAULT_SEED) -> DataFrame:
    """k-means on unscaled (age, height):
    ``person_id, age, height, gender, cluster``."""
    persons = people_features(spark, data_dir).withColumn(
        "features", F.expr("array(CAST(age AS DOUBLE), CAST(height AS DOUBLE))")
    )
    centers = kmeans(persons, k, max_iter, seed)
    return assign(persons, centers).select("person_id", "age", "height", "gender", "cluster")


# ------------------------------------------ SQL statements (DuckDB)

AVERAGE_AGE_SQL = """
SELECT CAST(sum(age) AS BIGINT) AS total, count(age) AS n,
       CASE WHEN count(age) > 0 THEN CAST(sum(age) AS DOUBLE) / count(age) END AS mean
FROM ages
"""

MEAN_HEIGHT_BY_GENDER_SQL = """
SELECT upper(regexp_replace(gender, '^\\s+|\\s+$', '', 'g')) AS gender,
       count(height) AS n, CAST(sum(height) AS BIGINT) AS total,
       CASE WHEN count(height) > 0 THEN CAST(sum(height) AS DOUBLE) / count(height) END AS mean
FROM people GROUP BY 1
"""
