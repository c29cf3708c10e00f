"""Packing documents into shards of near-equal size by best-fit decreasing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clusterframe.llm.stored import stored


class CapacityTree:
    """Bins by remaining capacity in a complete binary tree over the values.

    A node counts the bins below it, so adding, taking and finding the
    tightest fit each follow one path of ``depth`` nodes.
    """

    def __init__(self, largest: int):
        self.depth = max(1, int(largest).bit_length())
        self.count: dict[tuple[int, int], int] = {}
        self.bins: dict[int, list[int]] = {}

    def _change(self, value: int, by: int) -> None:
        for level in range(self.depth + 1):
            node = (level, value >> level)
            self.count[node] = self.count.get(node, 0) + by

    def add(self, value: int, number: int) -> None:
        self.bins.setdefault(value, []).append(number)
        self._change(value, 1)

    def take_tightest(self, need: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least capacity of at least ``need``."""
        if need >> self.depth:
            return None
        level, node = 0, need
        while not self.count.get((level, node)):
            while node & 1:
                level, node = level + 1, node >> 1
            if level >= self.depth:
                return None
            node += 1
        while level:
            level, node = level - 1, node << 1
            node += not self.count.get((level, node))
        number = self.bins[node].pop()
        self._change(node, -1)
        return node, number


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each item; a new bin opens only when no open one has room.

    Items larger than the capacity get bins of their own.
    """
    tree, out, bins = CapacityTree(capacity), [0] * len(sizes), 0
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        fit = tree.take_tightest(sizes[i])
        if fit is None:
            fit, bins = (capacity, bins), bins + 1
        out[i] = fit[1]
        if fit[0] >= sizes[i]:
            tree.add(fit[0] - sizes[i], fit[1])
    return out


def pack(sizes: list[int], shards: int) -> list[int]:
    """Pack items into exactly ``shards`` bins of the least capacity that suffices.

    Items above the fair share of what is left get a shard of their own first.
    """
    order = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    out, left, alone = [0] * len(sizes), sum(sizes), 0
    while alone < shards - 1 and alone < len(order) and sizes[order[alone]] * (shards - alone) > left:
        out[order[alone]] = alone
        left -= sizes[order[alone]]
        alone += 1
    rest = order[alone:]
    if not rest:
        return out
    items, bins = [sizes[i] for i in rest], shards - alone
    low = max(items[0], -(-left // bins))
    high = low + items[0]
    best = best_fit_decreasing(items, high)
    while low < high:
        middle = (low + high) // 2
        tried = best_fit_decreasing(items, middle)
        if max(tried) < bins:
            best, high = tried, middle
        else:
            low = middle + 1
        if high - low <= left // bins // 10_000:
            break
    for i, b in zip(rest, best):
        out[i] = alone + b
    return out


def shard_documents(docs: DataFrame, shards: int = 24, key: str = "doc_id", text: str = "text", bundles: int | None = None) -> DataFrame:
    """Give every row a shard, equal texts the same one, and a place in it.

    Adds ``size`` (UTF-8 bytes plus 8), ``text_crc32``, ``shard`` and ``slot``
    to the columns of ``docs``; columns of these names are replaced. A null
    text counts as an empty one. Repeated rows get slots of their own.

    Groups of equal texts are indivisible. Groups of at least a 256th of a
    shard are packed one by one, at most 256 a shard; smaller groups are first
    put into ``bundles`` by their hash, by default at least 170 a shard. So the
    packer sees a bounded list however many documents there are. It works on small rows; the texts move once, to
    their place in a shard, and not at all if they are not selected.
    """
    bundles = bundles or max(4096, 170 * shards)
    whole = F.coalesce(F.col(text), F.lit(""))
    size, group = (F.octet_length(whole) + F.lit(8)).cast("long").alias("size"), F.xxhash64(whole).alias("_group")
    rows = stored(docs.select(F.col(key), size, group), "shard-rows")
    bundle = F.pmod(F.col("_group"), F.lit(bundles))
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    groups = stored(rows.groupBy("_group").agg(F.sum("size").alias("size")), "shard-groups")
    large = F.col("size") >= max(1, total // shards // 256)
    alone = [tuple(r) for r in groups.where(large).select("_group", "size").collect()]
    together = [tuple(r) for r in groups.where(~large).groupBy(bundle.alias("b")).agg(F.sum("size")).collect()]
    items = sorted(alone) + sorted(together)
    shard_of = pack([size for _, size in items], shards)
    spark = docs.sparkSession
    single = spark.createDataFrame([(k, s) for (k, _), s in zip(sorted(alone), shard_of)], "_group long, _alone int")
    bundled = [(b, s) for (b, _), s in zip(sorted(together), shard_of[len(alone):])]
    several = spark.createDataFrame(bundled, "_bundle long, _together int")

    def placed(rows: DataFrame) -> DataFrame:
        return (
            rows.withColumn("_bundle", bundle)
            .join(F.broadcast(single), "_group", "left")
            .join(F.broadcast(several), "_bundle", "left")
            .withColumn("shard", F.coalesce("_alone", "_together"))
            .drop("_group", "_bundle", "_alone", "_together")
        )

    kept = [F.col(c) for c in docs.columns if c not in ("size", "text_crc32", "shard", "slot")]
    whole_rows = docs.select(*kept, size, F.crc32(whole).alias("text_crc32"), group)
    return number_rows(placed(whole_rows), placed(rows), "shard", key)


def number_rows(rows: DataFrame, keys: DataFrame, group: str, key: str, parts: int = 256) -> DataFrame:
    """Add ``slot``: gapless numbers from 0 within each group.

    A group is numbered in ``parts`` parts at once; the counts of the parts
    before it are added to each. They are taken from ``keys``, which has the
    group and key of every row.
    """
    part = F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")
    rows = rows.withColumn("_part", part)
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = keys.groupBy(group, part.alias("_part")).agg(F.count("*").alias("_n"))
    first = counts.withColumn("_first", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    inside = Window.partitionBy(group, "_part").orderBy(key)
    return (
        rows.withColumn("_row", F.row_number().over(inside) - 1)
        .join(first, [group, "_part"])
        .withColumn("slot", (F.col("_first") + F.col("_row")).cast("long"))
        .drop("_part", "_row", "_first")
    )
