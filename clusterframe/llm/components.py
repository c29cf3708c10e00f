"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterframe.llm.stored import stored


def components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Map every node to the smallest node it is connected with: ``node, root``.

    ``edges`` has ``a`` and ``b`` with ``a > b``; nodes without edges do not
    appear. Every round points each node to its smallest neighbour and hangs
    the other neighbours below that one, then skips over one level of parents.
    """
    edges = stored(edges.select("a", "b").distinct(), "edges")
    state = None
    for _ in range(max_rounds):
        parents = stored(edges.groupBy("a").agg(F.min("b").alias("p")), "parents")
        hung = edges.join(parents, "a").select(F.explode(F.array(F.struct("a", F.col("p").alias("b")), F.struct(F.col("b").alias("a"), F.col("p").alias("b")))).alias("e"))
        up = parents.select(F.col("a").alias("b"), F.col("p").alias("q"))
        edges = stored(
            hung.select("e.*").where("a > b").distinct().join(up, "b", "left")
            .select("a", F.coalesce("q", "b").alias("b")).distinct(),
            "edges",
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots.select("node", F.col("node").alias("root")))
