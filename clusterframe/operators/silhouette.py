"""Silhouettes without comparing pairs of points.

The mean squared distance from a point to the members of a cluster is its
squared distance to their mean plus their variance. So two scans suffice: one
for the means and variances, one for the silhouettes. Both are taken as
central moments, which keeps them exact for points far from the origin.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SILHOUETTE_SCHEMA = "cluster INT, size BIGINT, silhouette DOUBLE"


def silhouette_by_cluster(spark: SparkSession, labelled: DataFrame, features: str = "features") -> DataFrame:
    """Mean silhouette of each cluster with members: ``cluster, size, silhouette``.

    A point's silhouette is (b - a) / max(a, b), with a its mean squared
    distance to the other members of its cluster and b that to the members of
    the nearest other cluster; 0 for an only member or if both are 0. With a
    single cluster it is null. Repeated rows are points of their own.
    """
    first = labelled.select(F.size(features)).first()
    if first is None:
        return spark.createDataFrame([], SILHOUETTE_SCHEMA)
    d = first[0]
    moments = [F.expr(f"{f}(`{features}`[{i}])") for i in range(d) for f in ("avg", "var_pop")]
    rows = sorted(labelled.groupBy("cluster").agg(F.count("*"), *moments).collect())
    if len(rows) == 1:
        return spark.createDataFrame([(rows[0][0], rows[0][1], None)], SILHOUETTE_SCHEMA)
    names, sizes = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    means, spread = np.array([r[2::2] for r in rows]), np.array([sum(r[3::2]) for r in rows])

    def score(batches):
        import pyarrow as pa

        totals = np.zeros(len(names))
        for batch in batches:
            x = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
            own, every = np.searchsorted(names, batch.column(0).to_numpy()), np.arange(len(x))
            apart = np.stack([((x - mean) ** 2).sum(axis=1) for mean in means], axis=1) + spread
            size = sizes[own]
            a = apart[every, own] * size / np.maximum(size - 1, 1)
            apart[every, own] = np.inf
            b = apart.min(axis=1)
            larger = np.maximum(a, b)
            value = np.where((size > 1) & (larger > 0), (b - a) / np.where(larger > 0, larger, 1), 0)
            totals += np.bincount(own, value, len(names))
        yield pa.RecordBatch.from_pydict({"cluster": pa.array(names, pa.int32()), "total": totals})

    found = labelled.select("cluster", features).mapInArrow(score, "cluster int, total double").groupBy("cluster").agg(F.sum("total").alias("total"))
    known = spark.createDataFrame([(int(n), int(s)) for n, s in zip(names, sizes)], "cluster INT, size BIGINT")
    return known.join(found, "cluster").select("cluster", "size", (F.col("total") / F.col("size")).alias("silhouette"))
