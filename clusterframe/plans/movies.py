"""Rating-driven clustering of movies and users.

The chain: current ratings -> ALS factors (rank 50, 10 iterations,
regularization 0.01) -> per-side factor statistics -> k-means with k = 5
(best of 3 runs, 10 iterations) on item and on user factors -> item clusters
joined to the decoded catalog -> the 20 most central titles per cluster,
genre profile, costs, and a hold-out sweep over k.

Factors are committed once per rating input to the shared work folder and
read back, which fixes their values for every later step and job, cuts the
ALS lineage (a lost executor never triggers a refit) and lets the
clustering jobs share one fit.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterframe.operators.assign import assign
from clusterframe.operators.caching import written
from clusterframe.operators.centers import centers_table, collect_centers
from clusterframe.operators.costs import wcss_many
from clusterframe.operators.factors import Factors, compact, factorize, predicted
from clusterframe.operators.factors import attach_catalog as join_catalog
from clusterframe.operators.fold_in import fold_in
from clusterframe.operators.kmeans import kmeans_best_of, sweep_k
from clusterframe.operators.products import top_products
from clusterframe.operators.ranking import top_per_cluster
from clusterframe.operators.ratings import latest, usable
from clusterframe.operators.split import holdout_split
from clusterframe.operators.stats import column_stats
from clusterframe.plans.catalog import read_movie_catalog
from clusterframe.plans.ratings import catalog_titles, current, feed
from clusterframe.session import work_dir
from clusterframe.sources import versioned

RANK = 50
ALS_ITERATIONS = 10
REGULARIZATION = 0.01
N_CLUSTERS = 5
KMEANS_ITERATIONS = 10
RUNS = 3
SWEEP_KS = (2, 3, 4, 5, 10, 20)
DEFAULT_SEED = 42


def _input_key(spark: SparkSession, data_dir: str, seed: int) -> str:
    """Identity of the rating input and the ALS parameters: the table's
    path, byte length and modification time, so a changed table gets new
    factors."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/ratings.parquet")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    qualified = fs.makeQualified(path)
    status = fs.getFileStatus(qualified)
    length = fs.getContentSummary(qualified).getLength()
    text = f"{qualified.toString()}|{length}|{status.getModificationTime()}|{RANK}|{ALS_ITERATIONS}|{REGULARIZATION}|{seed}"
    return hashlib.sha256(text.encode("utf-8")).hexdigest()[:24]


def _factor_root(spark: SparkSession, data_dir: str, seed: int) -> str:
    return f"{work_dir(spark)}/factors-{_input_key(spark, data_dir, seed)}"


def factors(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> Factors:
    """ALS factors of the current ratings, kept for the later jobs.

    The factor table is committed atomically in the shared work folder under
    a key of the rating input and the ALS parameters. A later job on the
    same input reads it back instead of refitting; a changed input or
    different parameters get a new key. Reading the written table also cuts
    the ALS lineage.
    """
    root = _factor_root(spark, data_dir, seed)
    if not versioned.exists(spark, root):
        fitted = factorize(spark, current(spark, data_dir), RANK, ALS_ITERATIONS, REGULARIZATION, seed)
        try:
            versioned.commit(spark, fitted.table(), root, 0)
        except versioned.Conflict:
            pass  # another job was first: use its factors
    kept = versioned.read(spark, root)
    return Factors(
        kept.where("side = 'user'").select("id", "features"),
        kept.where("side = 'item'").select("id", "features"),
    )


def side_model(spark: SparkSession, data_dir: str, side: str, vectors: DataFrame, seed: int = DEFAULT_SEED) -> list[list[float]]:
    """The kept k = 5 model of one side (best of three runs).

    It is stored beside the factors, so that all reports use the same centers.
    """
    root = f"{_factor_root(spark, data_dir, seed)}-{side}-centers"
    if not versioned.exists(spark, root):
        best = kmeans_best_of(vectors, N_CLUSTERS, KMEANS_ITERATIONS, RUNS, seed)
        try:
            versioned.commit(spark, centers_table(spark, best.centers), root, 0)
        except versioned.Conflict:
            pass  # another job was first: use its centers
    return collect_centers(versioned.read(spark, root))


@dataclass
class Clusterings:
    factors: Factors
    item_centers: list[list[float]]
    user_centers: list[list[float]]

    def items(self) -> DataFrame:
        return assign(self.factors.items, self.item_centers).select(
            F.col("id").alias("item_id"), "cluster", "sq_dist"
        )

    def users(self) -> DataFrame:
        return assign(self.factors.users, self.user_centers).select(
            F.col("id").alias("user_id"), "cluster", "sq_dist"
        )


def clusterings(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> Clusterings:
    f = factors(spark, data_dir, seed)
    return Clusterings(f, side_model(spark, data_dir, "item", f.items, seed), side_model(spark, data_dir, "user", f.users, seed))


# -------------------------------------------------------------- the jobs

def als_factorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-50 factors of every rated user and item: ``side, id, features``."""
    return factors(spark, data_dir).table()


def factor_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample variance per side and factor dimension:
    ``side, dim, mean, variance, n``."""
    table = factors(spark, data_dir).table()
    return column_stats(table, RANK, by=["side"]).select("side", "dim", "mean", "variance", "n")


def item_factor_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item clusters (k = 5): ``item_id, cluster, sq_dist``."""
    f = factors(spark, data_dir)
    return assign(f.items, side_model(spark, data_dir, "item", f.items)).select(
        F.col("id").alias("item_id"), "cluster", "sq_dist"
    )


def user_factor_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """User clusters (k = 5): ``user_id, cluster, sq_dist``."""
    f = factors(spark, data_dir)
    return assign(f.users, side_model(spark, data_dir, "user", f.users)).select(
        F.col("id").alias("user_id"), "cluster", "sq_dist"
    )


def attach_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item factors with catalog title and genres:
    ``item_id, title, tag_text, features``."""
    return join_catalog(factors(spark, data_dir), read_movie_catalog(spark, data_dir))


def _top_items(c: Clusterings, catalog: DataFrame, n: int = 20) -> DataFrame:
    labelled = c.items().join(catalog.select("item_id", "title", "tag_text"), "item_id")
    return top_per_cluster(labelled, "item_id", n).select(
        "cluster", "rank", "item_id", "title", "tag_text", "sq_dist"
    )


def top_items_per_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 catalogued items nearest each item-cluster center:
    ``cluster, rank, item_id, title, tag_text, sq_dist``."""
    f = factors(spark, data_dir)
    c = Clusterings(f, side_model(spark, data_dir, "item", f.items), [])
    return _top_items(c, read_movie_catalog(spark, data_dir)).orderBy("cluster", "rank")


def _wcss_rows(c: Clusterings) -> list[tuple]:
    rows = []
    for side, vectors, centers in (
        ("item", c.factors.items, c.item_centers),
        ("user", c.factors.users, c.user_centers),
    ):
        n = vectors.count()
        cost = wcss_many(vectors, [centers])[0] if centers else 0.0
        rows.append((side, len(centers), n, cost))
    return rows


def factor_wcss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost of the item and user clustering: ``side, k, n, wcss``."""
    rows = _wcss_rows(clusterings(spark, data_dir))
    return spark.createDataFrame(rows, "side STRING, k INT, n BIGINT, wcss DOUBLE")


def _sweep_rows(f: Factors, seed: int) -> list[tuple]:
    rows = []
    for side, vectors in (("item", f.items), ("user", f.users)):
        for r in sweep_k(vectors, "id", SWEEP_KS, KMEANS_ITERATIONS, RUNS, seed, trainer="together"):
            rows.append((side, r["k"], r["test_wcss"], r["n_test"]))
    return rows


def holdout_sweep_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out cost per side and k: ``side, k, test_wcss, n_test``."""
    rows = _sweep_rows(factors(spark, data_dir), DEFAULT_SEED)
    return spark.createDataFrame(rows, "side STRING, k INT, test_wcss DOUBLE, n_test BIGINT")


def cluster_genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of each genre per item cluster: ``cluster, tag, n_items, share``."""
    f = factors(spark, data_dir)
    c = Clusterings(f, side_model(spark, data_dir, "item", f.items), [])
    labelled = c.items().join(read_movie_catalog(spark, data_dir).select("item_id", "tags"), "item_id")
    sizes = labelled.groupBy("cluster").agg(F.countDistinct("item_id").alias("_size"))
    per_tag = (
        labelled.select("cluster", "item_id", F.explode("tags").alias("tag"))
        .groupBy("cluster", "tag")
        .agg(F.countDistinct("item_id").alias("n_items"))
    )
    # One row per cluster: bounded by k.
    return per_tag.join(F.broadcast(sizes), "cluster").selectExpr(
        "cluster", "tag", "n_items", "n_items / _size AS share"
    )


def recommend_items(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` catalogued titles each user has not rated and would rate
    highest: ``user_id, rank, item_id, title, tag_text, score``."""
    f = factors(spark, data_dir)
    # A user's ratings are as many as the catalog has items, at most.
    rated = current(spark, data_dir).groupBy(F.col("user_id").alias("id")).agg(F.collect_list("item_id").alias("excluded"))
    catalog = read_movie_catalog(spark, data_dir).select("item_id", "title", "tag_text")
    items = f.items.join(catalog.select(F.col("item_id").alias("id")), "id", "left_semi")
    top = top_products(compact(f.users).join(rated, "id", "left"), compact(items), n)
    return top.join(catalog, "item_id").select(F.col("id").alias("user_id"), "rank", "item_id", "title", "tag_text", "score")


def similar_titles(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` catalogued titles whose factors point most nearly the same way:
    ``item_id, title, rank, similar_id, similar_title, similarity``."""
    titles = catalog_titles(spark, data_dir)
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x))
    units = (
        factors(spark, data_dir).items.join(titles.select(F.col("item_id").alias("id")), "id", "left_semi")
        .withColumn("_length", length).where("_length > 0")
        .select("id", F.transform("features", lambda x: x / F.col("_length")).alias("features"), F.array("id").alias("excluded"))
    )
    top = top_products(units, units, n).select(F.col("id").alias("item_id"), "rank", F.col("item_id").alias("similar_id"), F.col("score").alias("similarity"))
    other = titles.select(F.col("item_id").alias("similar_id"), F.col("title").alias("similar_title"))
    return top.join(titles, "item_id").join(other, "similar_id").select(
        "item_id", "title", "rank", "similar_id", "similar_title", F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "similarity")).alias("similarity")
    )


def holdout_error(spark: SparkSession, ratings: DataFrame, rank: int = RANK, max_iter: int = ALS_ITERATIONS, reg: float = REGULARIZATION, seed: int = DEFAULT_SEED, split_seed: int = 123) -> DataFrame:
    """Root mean squared error on the 40% of current ratings that a factor
    model did not see: ``n_train, n_test, n_scored, rmse, mean_rmse``.

    A rating is scored if its user and its item have training ratings.
    ``mean_rmse`` is the error of always guessing the mean training rating.
    Both are null when nothing is scored.
    """
    pairs = ratings.select("user_id", "item_id", "rating", F.struct("user_id", "item_id").alias("_pair"))
    folded = written(holdout_split(pairs, "_pair", (0.6, 0.4), split_seed).drop("_pair"), "rating-folds")
    train, test = (folded.where(F.col("fold") == i).drop("fold") for i in (0, 1))
    n_train, mean = train.agg(F.count("*"), F.avg("rating")).first()
    n_test = test.count()
    if not n_train:
        return spark.createDataFrame([(0, n_test, 0, None, None)], HOLDOUT_SCHEMA)
    scored = predicted(test, factorize(spark, train, rank, max_iter, reg, seed))
    miss = F.col("prediction") - F.col("rating")
    plain = F.lit(mean) - F.col("rating")
    return scored.agg(
        F.lit(n_train).cast("long").alias("n_train"), F.lit(n_test).cast("long").alias("n_test"), F.count("*").alias("n_scored"),
        F.sqrt(F.avg(miss * miss)).alias("rmse"), F.sqrt(F.avg(plain * plain)).alias("mean_rmse"),
    )


HOLDOUT_SCHEMA = "n_train BIGINT, n_test BIGINT, n_scored BIGINT, rmse DOUBLE, mean_rmse DOUBLE"


def rating_holdout_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the factor model predicts current ratings it has not seen."""
    return holdout_error(spark, current(spark, data_dir))


def offer_hits(ratings: DataFrame, catalog: DataFrame, cut: datetime, n: int = 10, rank: int = RANK, max_iter: int = ALS_ITERATIONS, reg: float = REGULARIZATION, seed: int = DEFAULT_SEED) -> DataFrame:
    """How many titles offered on the ratings before ``cut`` were rated from then on:
    ``method, n_users, n_new, hits, map_at_10``.

    Judged are users with ratings before the cut and, from then on, ratings of
    items new to them. ``factors`` offers the ``n`` catalogued titles with the
    highest predicted ratings, ``popular`` those with the most ratings, each
    without what the user had rated. The mean average precision counts early
    places more; it is null without users.
    """
    spark = ratings.sparkSession
    train = written(latest(ratings.where(F.col("rated_at") < F.lit(cut))), "ratings-before")
    later = ratings.where(F.col("rated_at") >= F.lit(cut)).select("user_id", "item_id").distinct()
    new = later.join(train, ["user_id", "item_id"], "left_anti").join(train.select("user_id").distinct(), "user_id", "left_semi")
    new = written(new, "ratings-after")
    wanted = new.groupBy("user_id").agg(F.count("*").alias("n_new"))
    n_users, n_new = wanted.agg(F.count("*"), F.coalesce(F.sum("n_new"), F.lit(0))).first()
    if not n_users:
        return spark.createDataFrame([(method, 0, 0, 0, None) for method in ("factors", "popular")], HITS_SCHEMA)

    # A user's ratings are as many as the catalog has items, at most.
    users = train.join(wanted, "user_id", "left_semi").groupBy(F.col("user_id").alias("id")).agg(F.collect_list("item_id").alias("excluded"))
    users, known = written(users, "judged-users"), catalog.select(F.col("item_id").alias("id")).distinct()
    fitted = factorize(spark, train, rank, max_iter, reg, seed)
    counts = train.groupBy(F.col("item_id").alias("id")).agg(F.array(F.count("*").cast("double")).alias("features"))
    offers = [
        top_products(asking, items.join(known, "id", "left_semi"), n).select(F.lit(method).alias("method"), F.col("id").alias("user_id"), "item_id", "rank")
        for method, asking, items in (
            ("factors", users.join(compact(fitted.users), "id"), compact(fitted.items)),
            # A product with 1 ranks titles by their number of ratings.
            ("popular", users.withColumn("features", F.array(F.lit(1.0))), counts),
        )
    ]
    places = offers[0].union(offers[1]).join(new, ["user_id", "item_id"]).groupBy("method", "user_id").agg(F.array_sort(F.collect_list("rank")).alias("ranks"))
    precision = F.aggregate(F.transform("ranks", lambda r, i: (i + 1) / r), F.lit(0.0), lambda total, x: total + x)
    per_method = places.join(wanted, "user_id").groupBy("method").agg(
        F.sum(F.size("ranks")).alias("hits"), F.sum(precision / F.least(F.lit(n), "n_new")).alias("total")
    )
    methods = spark.createDataFrame([("factors", n_users, n_new), ("popular", n_users, n_new)], "method STRING, n_users BIGINT, n_new BIGINT")
    return methods.join(per_method, "method", "left").select(
        "method", "n_users", "n_new", F.coalesce("hits", F.lit(0)).cast("long").alias("hits"), (F.coalesce("total", F.lit(0.0)) / F.col("n_users")).alias("map_at_10")
    )


HITS_SCHEMA = "method STRING, n_users BIGINT, n_new BIGINT, hits BIGINT, map_at_10 DOUBLE"


def recommendation_hits(spark: SparkSession, data_dir: str, cut: datetime = datetime(2026, 1, 1, tzinfo=timezone.utc)) -> DataFrame:
    """Whether users went on to rate what the factor model, or mere popularity, would have offered them."""
    return offer_hits(usable(feed(spark, data_dir)), catalog_titles(spark, data_dir), cut)


def factors_with_new_users(ratings: DataFrame, cut: datetime, rank: int = RANK, max_iter: int = ALS_ITERATIONS, reg: float = REGULARIZATION, seed: int = DEFAULT_SEED) -> DataFrame:
    """A fit on the ratings before ``cut``, and factors of the users who came later:
    ``side, id, folded_in, n_ratings, features``.

    New users have no rating before the cut. They get their factors from the
    items of the fit, which stay as they are; one who has rated none of these
    is left out. Without ratings before the cut there are no rows.
    """
    spark = ratings.sparkSession
    train = written(latest(ratings.where(F.col("rated_at") < F.lit(cut))), "ratings-before")
    if train.isEmpty():
        return spark.createDataFrame([], FOLDED_SCHEMA)
    fitted = written(factorize(spark, train, rank, max_iter, reg, seed).table(), "factors-before")
    sizes = [train.groupBy(F.lit(side).alias("side"), F.col(f"{side}_id").alias("id")).agg(F.count("*").alias("n_ratings")) for side in ("user", "item")]
    known = fitted.join(sizes[0].union(sizes[1]), ["side", "id"]).withColumn("folded_in", F.lit(False))
    later = latest(ratings.where(F.col("rated_at") >= F.lit(cut))).join(train.select("user_id").distinct(), "user_id", "left_anti")
    new = fold_in(written(later, "ratings-after"), compact(fitted.where("side = 'item'")), reg).withColumns({"side": F.lit("user"), "folded_in": F.lit(True)})
    return known.unionByName(new).select("side", "id", "folded_in", "n_ratings", "features")


FOLDED_SCHEMA = "side STRING, id BIGINT, folded_in BOOLEAN, n_ratings BIGINT, features ARRAY<DOUBLE>"


def fold_in_new_users(spark: SparkSession, data_dir: str, cut: datetime = datetime(2026, 1, 1, tzinfo=timezone.utc)) -> DataFrame:
    """Factors of all users, with those who came after the last fit served without a new one."""
    return factors_with_new_users(usable(feed(spark, data_dir)), cut)


def group_tastes(users: DataFrame, ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Ratings per user cluster and genre: ``cluster, tag, n_ratings, n_users, mean_rating``.

    Ratings are first summed per user and genre. So each user is one row
    when users are counted, and an item that everybody rates is no hot key.
    """
    tags = catalog.select("item_id", F.explode("tags").alias("tag"))
    per_user = ratings.join(tags, "item_id").groupBy("user_id", "tag").agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
    return per_user.join(users.select("user_id", "cluster"), "user_id").groupBy("cluster", "tag").agg(
        F.sum("n").alias("n_ratings"), F.count("*").alias("n_users"), (F.sum("total") / F.sum("n")).alias("mean_rating")
    )


def user_group_tastes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and how highly the members of each user cluster rate each genre."""
    return group_tastes(user_factor_clusters(spark, data_dir), current(spark, data_dir), read_movie_catalog(spark, data_dir))


REPORT_SCHEMA = (
    "section STRING, side STRING, k INT, dim INT, cluster INT, rank INT, "
    "item_id BIGINT, title STRING, tag_text STRING, value DOUBLE"
)


def movie_cluster_report(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The whole movie clustering report in one long table.

    ``section`` says what a row holds: ``factor_mean`` / ``factor_variance``
    (per side and dim), ``wcss`` (per side, k = 5), ``top_items`` (cluster,
    rank, item, title, genres and distance) and ``sweep`` (per side and k,
    hold-out cost). ALS runs once and each side is clustered once.
    """
    c = clusterings(spark, data_dir, seed)
    catalog = read_movie_catalog(spark, data_dir)
    stats = column_stats(c.factors.table(), RANK, by=["side"])
    stat_rows = stats.selectExpr(
        "'factor_mean' AS section", "side", "CAST(NULL AS INT) AS k", "dim",
        "CAST(NULL AS INT) AS cluster", "CAST(NULL AS INT) AS rank", "CAST(NULL AS BIGINT) AS item_id",
        "CAST(NULL AS STRING) AS title", "CAST(NULL AS STRING) AS tag_text", "mean AS value",
    ).unionByName(
        stats.selectExpr(
            "'factor_variance' AS section", "side", "CAST(NULL AS INT) AS k", "dim",
            "CAST(NULL AS INT) AS cluster", "CAST(NULL AS INT) AS rank", "CAST(NULL AS BIGINT) AS item_id",
            "CAST(NULL AS STRING) AS title", "CAST(NULL AS STRING) AS tag_text", "variance AS value",
        )
    )
    top = _top_items(c, catalog).selectExpr(
        "'top_items' AS section", "'item' AS side", f"{N_CLUSTERS} AS k", "CAST(NULL AS INT) AS dim",
        "cluster", "rank", "item_id", "title", "tag_text", "sq_dist AS value",
    )
    small = [
        ("wcss", side, k, None, None, None, None, None, None, cost)
        for side, k, _n, cost in _wcss_rows(c)
    ] + [
        ("sweep", side, k, None, None, None, None, None, None, cost)
        for side, k, cost, _n in _sweep_rows(c.factors, seed)
    ]
    return stat_rows.unionByName(top).unionByName(spark.createDataFrame(small, REPORT_SCHEMA))
