"""Mixing sources to target shares of words by entropy balancing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clusterframe.functions.hashing import keyed_uniform
from clusterframe.llm.stored import stored

#: Runs of anything but ASCII white space.
_WORDS = r"[^\x20\x09-\x0D]+"
_PREFIX = "_mix_"


def count_words(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(_WORDS)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Words each source should supply: ``source, words, docs, target``.

    Sources in code-point order, null last, take the weights in turn. No
    source supplies more than ``most`` times its words; what it can't supply
    is shared by weight among the others until none is above.
    """
    by_name = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    by_need = everything.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = by_need.rowsBetween(Window.unboundedPreceding, -1), by_need.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("words").over(everything) * share
    full = F.col("weight") * (total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) >= F.col("cap") * F.sum("weight").over(onward)
    left = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    filled = F.coalesce(F.sum(F.when(F.col("full"), F.col("cap"))).over(everything), F.lit(0.0))
    turn = (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int")
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("words"), F.count("*").alias("docs"))
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
        .withColumn("cap", F.col("words") * F.lit(float(most)))
        .withColumn("full", full)
        .withColumn("target", F.when(F.col("full"), F.col("cap")).otherwise(F.col("weight") * (total - filled) / left))
        .select("source", "words", "docs", "target")
    )


def _rate(size: Column, tilt: Column, mean: Column, most: float) -> Column:
    """Expected copies of a document: 1 at no tilt, between 0 and ``most``.

    The odds rate / (most - rate) are tilted by an exponential in the size.
    """
    return F.lit(most) / (1 + F.lit(most - 1.0) * F.exp(-tilt * size / mean))


def balance(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0, draws: int = 32, tolerance: float = 1e-4, max_steps: int = 60) -> DataFrame:
    """Solve for each source's tilt and choose its rounding.

    ``sizes`` has ``key, source, size``. Of all rates between 0 and ``most``
    that supply a source's target words, those nearest to 1 in entropy are
    exponentially tilted by document size. The tilt minimises a convex dual
    function; every Newton step is one pass over the counts of documents by
    source and size. Rates are then rounded up or down by a seeded draw; of
    ``draws`` drawings each source keeps the one whose words come nearest its
    target.
    """
    counts = stored(sizes.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n")), "mix-counts")
    none, every = F.lit(float("-inf")), F.lit(float("inf"))
    start = F.when(F.col("target") <= 0, none).when(F.col("target") >= F.col("words") * most * (1 - 1e-12), every).otherwise(0.0)
    tilts = stored(source_targets(sizes, weights, share, most).withColumns({"mean": F.greatest(F.col("words") / F.col("docs"), F.lit(1e-9)), "tilt": start}), "mix-tilts")
    for _ in range(max_steps):
        rate = _rate(F.col("size"), F.col("tilt"), F.col("mean"), most)
        steps = (
            counts.join(tilts.select("source", "tilt", "mean").withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
            .where(F.abs("tilt") < every)
            .select("source", (F.col("n") * F.col("size")).alias("w"), (F.col("size") / F.col("mean")).alias("x"), rate.alias("r"))
            .groupBy("source").agg(F.sum(F.col("w") * F.col("r")).alias("got"), F.sum(F.col("w") * F.col("x") * F.col("r") * (1 - F.col("r") / most)).alias("slope"))
        )
        gap = F.col("target") - F.col("got")
        moved = F.when((F.abs(gap) > F.col("target") * tolerance) & (F.col("slope") > 0), gap / F.col("slope")).otherwise(0.0)
        tilts = stored(
            tilts.drop("step").join(steps.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")), "left")
            .withColumn("step", F.coalesce(moved, F.lit(0.0)))
            .withColumn("tilt", F.col("tilt") + F.col("step"))
            .drop("s", "got", "slope"),
            "mix-tilts",
        )
        if not tilts.where("step != 0").limit(1).count():
            break
    tilts = tilts.drop("step")
    drawn = (
        sizes.join(tilts.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
        .groupBy("source")
        .agg(*[F.sum(F.col("size") * _copies(F.col("key"), F.col("size"), F.col("tilt"), F.col("mean"), F.lit(d), most)).alias(f"_{d}") for d in range(draws)])
        .join(tilts.select(F.col("source").alias("s"), "target"), F.col("source").eqNullSafe(F.col("s")))
        .select("source", F.array_min(F.array(*[F.struct(F.abs(F.col(f"_{d}") - F.col("target")).alias("off"), F.lit(d).alias("draw")) for d in range(draws)]))["draw"].alias("draw"))
    )
    chosen = tilts.join(drawn.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    return stored(chosen, "mix-plan")


def _copies(key: Column, size: Column, tilt: Column, mean: Column, draw: Column, most: float) -> Column:
    return F.floor(_rate(size, tilt, mean, most) + keyed_uniform(11, "copies", draw, key))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0, key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """Add to every row how often the mix takes it.

    New columns: ``size`` (words), ``source_size``, ``target`` (words asked of
    its source) and ``copies``, from 0 to ``most``. Columns of these names are
    replaced. A null text has no words; a null source is a source of its own,
    the last. Rows without words change no count and are taken once. The
    result depends on keys, sources and sizes only, so reruns agree; repeated
    rows get equal numbers.
    """
    sized = docs.withColumn("size", count_words(text))
    sizes = stored(sized.select(F.col(key).alias("key"), F.col(source).alias("source"), "size"), "mix-sizes")
    plan = balance(sizes, weights, share, most)
    plan = plan.select([F.col(c).alias(_PREFIX + c) for c in plan.columns])
    joined = sized.join(plan, F.col(source).eqNullSafe(F.col(_PREFIX + "source")))
    copies = _copies(F.col(key), F.col("size"), F.col(_PREFIX + "tilt"), F.col(_PREFIX + "mean"), F.col(_PREFIX + "draw"), most)
    return joined.withColumns({
        "source_size": F.col(_PREFIX + "words"),
        "target": F.col(_PREFIX + "target"),
        "copies": F.when(F.col("size") > 0, copies).otherwise(1).cast("int"),
    }).drop(*plan.columns)
