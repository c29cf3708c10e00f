"""Jobs over the rating feed and the movie catalog.

The feed is reduced in two standard ways that the reports build on:

* ``ingest_ratings``: usable rows with exact copies collapsed (every rating
  event once);
* ``latest_ratings``: the current rating of each (user, item) pair.

Reports are one or two aggregations over those; all keys are ids, and each
aggregation combines map-side, so an item holding a large share of the feed
is reduced per partition before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterframe.operators import ratings as R
from clusterframe.session import new_run_dir
from clusterframe.sources import versioned
from clusterframe.sources.batches import add_batch, read_batches
from clusterframe.sources.tables import load_table

# Day of a UTC timestamp, independent of the session time zone.
UTC_DAY = "date_from_unix_date(CAST(floor(unix_micros(rated_at) / 86400000000) AS INT))"


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "ratings")


def catalog_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """``item_id, title`` with catalog copies collapsed to one row per item."""
    # Catalog rows equal in item_id are copies, so a hash-based distinct
    # over the two columns leaves one row per item.
    return load_table(spark, data_dir, "movies").select("item_id", "title").distinct()


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct usable rating event."""
    return R.ingest(feed(spark, data_dir))


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current rating of every (user, item) pair."""
    return R.latest(R.usable(feed(spark, data_dir)))


# ------------------------------------------------------------ clean tables

def ingest_to(spark: SparkSession, ratings: DataFrame, root: str, quarantine_root: str | None = None) -> DataFrame:
    """Validate the feed, write the clean table (and the quarantine) as new
    atomically committed versions, and return the clean table as read back."""
    versioned.commit(spark, R.ingest(ratings), root)
    if quarantine_root:
        versioned.commit(spark, R.quarantine(ratings), quarantine_root)
    return versioned.read(spark, root)


def ingest_ratings(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Clean ratings table: ``user_id, item_id, rating, rated_at``."""
    root = root or new_run_dir(spark, "clean_ratings")
    return ingest_to(spark, feed(spark, data_dir), root, root + "-quarantine")


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rating per pair: ``user_id, item_id, rating, rated_at``."""
    return current(spark, data_dir)


def merged_films(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Current ratings with films that the catalog lists under several ids as one.

    Items whose titles differ only in outer spaces are the same film, known by
    its lowest id. Items without title stay on their own. ``ratings`` are
    usable rows, ``titles`` has ``item_id`` and ``title``.
    """
    named = titles.select("item_id", F.trim("title").alias("title")).where("title != ''")
    films = named.groupBy("title").agg(F.min("item_id").alias("film"), F.max("item_id").alias("_last")).where("film < _last")
    moved = named.join(films, "title").groupBy("item_id").agg(F.min("film").alias("film"))
    # Reduced before the join and after it: a film's latest rating is among its items' latest.
    renamed = R.latest(ratings).join(moved, "item_id", "left").withColumn("item_id", F.coalesce("film", "item_id"))
    return R.latest(renamed)


def merge_duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rating of every user and film: ``user_id, item_id, rating, rated_at``."""
    return merged_films(R.usable(feed(spark, data_dir)), catalog_titles(spark, data_dir))


def merge_into(spark: SparkSession, root: str, batch: DataFrame) -> DataFrame:
    """Merge a batch of feed rows into the current-ratings table at ``root``
    (created when absent) and return the merged table.

    The current rating is a maximum over (time, rating), so a merge only adds
    the batch, without most of its copies and without a shuffle: its cost grows with the
    batch, not with the table. Reading reduces all batches with the same rule. Merging
    the same batch twice, or batches in any order and split, gives the same table.
    """
    add_batch(R.with_fewer_copies(R.usable(batch)), root)
    return read_current(spark, root)


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The current-ratings table at ``root``, one row per pair.

    All batches together are never larger than the feed they came from. A table
    of very many small ones can be merged into a new one to read it faster.
    """
    rows = read_batches(spark, root, R.RATING_SCHEMA)
    # Batches hold few copies, so that pairs can be brought together at once:
    # both steps of the reduction then share one shuffle.
    return R.latest(rows.repartition("user_id", "item_id"))


# ----------------------------------------------------------------- reports

def most_rated_items(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Top items by users holding a current rating:
    ``rank, item_id, title, n_users, mean_rating``."""
    per_item = current(spark, data_dir).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_users"), F.avg("rating").alias("mean_rating")
    )
    # At most n rows: held by the Spark driver, so that the feed is read once
    # and the catalog scan only looks for their ids.
    top = per_item.orderBy(F.col("n_users").desc(), F.col("item_id").asc()).limit(n).collect()
    ranked = spark.createDataFrame(
        [(i, r["item_id"], r["n_users"], r["mean_rating"]) for i, r in enumerate(top, 1)],
        "rank INT, item_id BIGINT, n_users BIGINT, mean_rating DOUBLE",
    )
    titles = catalog_titles(spark, data_dir).where(F.col("item_id").isin([r["item_id"] for r in top]))
    return ranked.join(titles, "item_id", "left").select("rank", "item_id", "title", "n_users", "mean_rating")


def item_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: ``n_events, n_users, mean_rating, min_rating, max_rating``."""
    per_time = events(spark, data_dir).groupBy("user_id", "item_id", "rated_at").agg(
        F.max("rating").alias("rating"), F.count(F.lit(1)).alias("n")
    )
    per_pair = per_time.groupBy("user_id", "item_id").agg(
        F.max_by("rating", "rated_at").alias("rating"), F.sum("n").alias("n")
    )
    return per_pair.groupBy("item_id").agg(
        F.sum("n").alias("n_events"),
        F.count(F.lit(1)).alias("n_users"),
        F.avg("rating").alias("mean_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: ``n_items, mean_rating, first_at, last_at``."""
    per_time = R.usable(feed(spark, data_dir)).groupBy("user_id", "item_id", "rated_at").agg(F.max("rating").alias("rating"))
    per_pair = per_time.groupBy("user_id", "item_id").agg(
        F.max_by("rating", "rated_at").alias("rating"), F.min("rated_at").alias("first_at"), F.max("rated_at").alias("last_at")
    )
    return per_pair.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_items"), F.avg("rating").alias("mean_rating"),
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"),
    )


def rating_matrix_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and density of the current rating matrix."""
    return current(spark, data_dir).agg(
        F.countDistinct("user_id").alias("n_users"),
        F.countDistinct("item_id").alias("n_items"),
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg("rating").alias("mean_rating"),
    ).selectExpr(
        "n_users",
        "n_items",
        "n_pairs",
        "CASE WHEN n_pairs > 0 THEN CAST(n_pairs AS DOUBLE) / (CAST(n_users AS DOUBLE) * n_items) END AS density",
        "mean_rating",
    )


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ratings per value: ``rating, n, share``."""
    counts = current(spark, data_dir).groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
    # One row per distinct rating value: the total is taken over a tiny table.
    return counts.selectExpr("rating", "n", "n / sum(n) OVER () AS share")


def daily_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: ``n_ratings, n_users, n_items, mean_rating``."""
    return (
        events(spark, data_dir)
        .selectExpr(f"{UTC_DAY} AS day", "user_id", "item_id", "rating")
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("n_ratings"),
            F.countDistinct("user_id").alias("n_users"),
            F.countDistinct("item_id").alias("n_items"),
            F.avg("rating").alias("mean_rating"),
        )
    )


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated items missing from the catalog: ``item_id, n_rows, n_users``."""
    known = load_table(spark, data_dir, "movies").select("item_id")
    per_item = events(spark, data_dir).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("user_id").alias("n_users")
    )
    return per_item.join(known, "item_id", "left_anti")


def unrated_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog items no usable rating names: ``item_id, title``."""
    rated = R.usable(feed(spark, data_dir)).select("item_id").distinct()
    return catalog_titles(spark, data_dir).join(rated, "item_id", "left_anti")


def approx_distinct_raters(spark: SparkSession, data_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct users per item: ``item_id, n_users_est``.

    Each partition builds a HyperLogLog sketch per item (exact coupon lists
    while small), and only sketches are shuffled and merged, so a very
    popular item costs one sketch per partition. With ``lg_config_k`` 14 the
    relative standard error is under 1%.
    """
    return (
        R.usable(feed(spark, data_dir))
        .groupBy("item_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).alias("n_users_est"))
    )


# ------------------------------------------ SQL statements (DuckDB)
# Plain SQL statements of what the rating jobs return, over the raw tables
# registered as views. The tests compare the jobs with them.

USABLE_RATINGS_SQL = """
SELECT user_id, item_id, rating, rated_at FROM ratings
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
  AND rated_at IS NOT NULL AND isfinite(rating)
"""

INGEST_RATINGS_SQL = f"SELECT DISTINCT * FROM ({USABLE_RATINGS_SQL})"

LATEST_RATINGS_SQL = f"""
SELECT user_id, item_id, rating, rated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, rating DESC) AS rn
  FROM ({USABLE_RATINGS_SQL})
) WHERE rn = 1
"""

MOST_RATED_ITEMS_SQL = f"""
WITH cur AS ({LATEST_RATINGS_SQL}),
per_item AS (SELECT item_id, count(*) AS n_users, avg(rating) AS mean_rating FROM cur GROUP BY item_id),
ranked AS (SELECT *, row_number() OVER (ORDER BY n_users DESC, item_id) AS rank FROM per_item),
titles AS (SELECT item_id, min(title) AS title FROM movies GROUP BY item_id)
SELECT CAST(r.rank AS INTEGER) AS rank, r.item_id, t.title, r.n_users, r.mean_rating
FROM ranked r LEFT JOIN titles t ON t.item_id = r.item_id
WHERE r.rank <= 20
"""

ITEM_RATING_SUMMARY_SQL = f"""
WITH ev AS (SELECT item_id, count(*) AS n_events FROM ({INGEST_RATINGS_SQL}) GROUP BY item_id),
cur AS (
  SELECT item_id, count(*) AS n_users, avg(rating) AS mean_rating, min(rating) AS min_rating, max(rating) AS max_rating
  FROM ({LATEST_RATINGS_SQL}) GROUP BY item_id
)
SELECT ev.item_id, ev.n_events, cur.n_users, cur.mean_rating, cur.min_rating, cur.max_rating
FROM ev JOIN cur ON ev.item_id = cur.item_id
"""

USER_ACTIVITY_SUMMARY_SQL = f"""
WITH span AS (SELECT user_id, min(rated_at) AS first_at, max(rated_at) AS last_at FROM ({USABLE_RATINGS_SQL}) GROUP BY user_id),
cur AS (SELECT user_id, count(*) AS n_items, avg(rating) AS mean_rating FROM ({LATEST_RATINGS_SQL}) GROUP BY user_id)
SELECT cur.user_id, cur.n_items, cur.mean_rating, span.first_at, span.last_at
FROM cur JOIN span ON cur.user_id = span.user_id
"""

RATING_MATRIX_SUMMARY_SQL = f"""
WITH cur AS ({LATEST_RATINGS_SQL}),
s AS (SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
             count(*) AS n_pairs, avg(rating) AS mean_rating FROM cur)
SELECT n_users, n_items, n_pairs,
       CASE WHEN n_pairs > 0 THEN CAST(n_pairs AS DOUBLE) / (CAST(n_users AS DOUBLE) * n_items) END AS density,
       mean_rating
FROM s
"""

RATING_DISTRIBUTION_SQL = f"""
WITH c AS (SELECT rating, count(*) AS n FROM ({LATEST_RATINGS_SQL}) GROUP BY rating)
SELECT rating, n, n / sum(n) OVER () AS share FROM c
"""

_UTC_DAY_SQL = "CAST(DATE '1970-01-01' + CAST(floor(epoch_us(rated_at) / 86400000000) AS INTEGER) AS DATE)"

DAILY_RATING_COUNTS_SQL = f"""
SELECT {_UTC_DAY_SQL} AS day, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       count(DISTINCT item_id) AS n_items, avg(rating) AS mean_rating
FROM ({INGEST_RATINGS_SQL}) GROUP BY 1
"""

DAILY_ITEM_COUNTS_SQL = f"""
SELECT item_id, {_UTC_DAY_SQL} AS day, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM ({INGEST_RATINGS_SQL}) GROUP BY 1, 2
"""

ORPHAN_RATINGS_SQL = f"""
SELECT item_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_users
FROM ({INGEST_RATINGS_SQL}) e
WHERE NOT EXISTS (SELECT 1 FROM movies m WHERE m.item_id = e.item_id)
GROUP BY item_id
"""

UNRATED_ITEMS_SQL = f"""
SELECT item_id, min(title) AS title FROM movies m
WHERE NOT EXISTS (SELECT 1 FROM ({USABLE_RATINGS_SQL}) u WHERE u.item_id = m.item_id)
GROUP BY item_id
"""

MERGE_DUPLICATE_TITLES_SQL = f"""
WITH named AS (SELECT item_id, trim(title, ' ') AS title FROM movies WHERE trim(title, ' ') <> ''),
films AS (SELECT title, min(item_id) AS film FROM named GROUP BY title),
film_of AS (SELECT item_id, min(film) AS film FROM named JOIN films USING (title) GROUP BY item_id),
r AS (
  SELECT user_id, coalesce(film, c.item_id) AS item_id, rating, rated_at
  FROM ({INGEST_RATINGS_SQL}) c LEFT JOIN film_of f ON f.item_id = c.item_id
)
SELECT user_id, item_id, rating, rated_at FROM r
QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, rating DESC) = 1
"""
