"""Centers as data: a small ``cluster INT, center ARRAY<DOUBLE>`` table.

Fitted models are lists of k vectors of length d. They are bounded by the
model size, never by the data, so they move between the Spark driver and
the executors as literals.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterframe.functions.hashing import keyed_rank

CENTERS_SCHEMA = "cluster INT, center ARRAY<DOUBLE>"


def centers_table(spark: SparkSession, centers: Sequence[Sequence[float]]) -> DataFrame:
    """List centers with 0-based cluster numbers."""
    rows = [(j, [float(x) for x in c]) for j, c in enumerate(centers)]
    return spark.createDataFrame(rows, CENTERS_SCHEMA)


def collect_centers(centers: DataFrame) -> list[list[float]]:
    """Read a centers table (``cluster, center``) into position order.

    Cluster numbers must be 0..k-1. The table is model-sized.
    """
    rows = centers.select("cluster", "center").orderBy("cluster").collect()
    if [r["cluster"] for r in rows] != list(range(len(rows))):
        raise ValueError("cluster numbers must run 0..k-1")
    return [list(map(float, r["center"])) for r in rows]


def first_points(points: DataFrame, k: int, order_col: str = "line_id", features: str = "features") -> list[list[float]]:
    """The features of the k rows with the smallest ``order_col``, in order.

    A top-k read: Spark plans it as a bounded ``TakeOrderedAndProject``.
    """
    rows = points.select(order_col, features).orderBy(order_col).limit(k).collect()
    return [list(map(float, r[features])) for r in rows]


def sample_centers(points: DataFrame, k: int, seed: int, features: str = "features") -> DataFrame:
    """Draw k distinct vectors without replacement, each equally likely.

    Every vector is ranked by a seeded hash of its own text, so copies share
    a rank and the draw depends on the seed and the data only, never on
    partitioning. The k distinct vectors of smallest rank are kept and
    numbered 0..k-1. Each task first keeps only its own k smallest distinct
    vectors, so the shuffle carries at most k rows per task however many
    points or copies there are. Fewer rows come back only when there are
    fewer distinct vectors.
    """
    # Adding 0.0 turns -0.0 into 0.0, so equal vectors have equal text.
    points = points.select(F.transform(features, lambda x: x + F.lit(0.0)).alias(features))
    ranked = points.select(
        keyed_rank(seed, "sample_centers", F.col(features).cast("string")).alias("_draw"),
        F.col(features).cast("string").alias("_text"),
        F.col(features).alias("center"),
    )

    def smallest(batches):
        import pandas as pd

        kept = None
        for batch in batches:
            both = batch if kept is None else pd.concat([kept, batch], ignore_index=True)
            both = both.drop_duplicates(subset=["_draw", "_text"])
            kept = both.sort_values(["_draw", "_text"], kind="mergesort").head(k)
        if kept is not None and len(kept):
            yield kept

    local = ranked.mapInPandas(smallest, ranked.schema)
    picked = local.dropDuplicates(["_draw", "_text"]).orderBy("_draw", "_text").limit(k)
    from pyspark.sql.window import Window

    # k rows at most: numbering them in one partition is bounded work.
    w = Window.orderBy("_draw", "_text")
    return picked.select((F.row_number().over(w) - 1).cast("int").alias("cluster"), "center")


def center_shift(old: Sequence[Sequence[float]], new: Sequence[Sequence[float]]) -> float:
    """Sum of the plain Euclidean distances each center moved (by position)."""
    return sum(
        math.sqrt(sum((a - b) ** 2 for a, b in zip(o, n, strict=True)))
        for o, n in zip(old, new, strict=True)
    )


def center_shift_table(old: DataFrame, new: DataFrame) -> DataFrame:
    """Total movement between two centers tables matched by cluster number.

    Returns one row ``shift DOUBLE, n_centers BIGINT``. Both inputs are
    model-sized; the join is an equi-join on the cluster number.
    """
    joined = old.select("cluster", F.col("center").alias("old")).join(
        new.select("cluster", F.col("center").alias("new")), "cluster"
    )
    dist = F.sqrt(
        F.aggregate(
            F.zip_with("old", "new", lambda x, y: (x - y) * (x - y)),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )
    )
    return joined.agg(
        F.coalesce(F.sum(dist), F.lit(0.0)).alias("shift"),
        F.count(F.lit(1)).alias("n_centers"),
    )
