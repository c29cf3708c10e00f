"""Linking documents whose word n-gram sets have a high Jaccard similarity."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from hashlib import blake2b
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterframe.llm.bloom import bloom_filter, filter_bits, might_hold
from clusterframe.llm.components import components
from clusterframe.llm.shared import shared
from clusterframe.llm.stored import stored
from clusterframe.llm.words import WordHashes, mix, small_batches, spaced_words

def shingle_set(hashes: np.ndarray, n: int) -> np.ndarray:
    """Distinct hashed runs of ``n`` words; a shorter text is one run."""
    if not len(hashes):
        return hashes
    width = min(n, len(hashes))
    runs = np.full(len(hashes) - width + 1, width, np.uint64)
    for i in range(width):
        runs = mix(runs + hashes[i : len(hashes) - width + 1 + i])
    return np.unique(runs)


class CommonShingles:
    """How common shingles are, as far as it is known from one bit table a level.

    The first table marks shingles of several sets, the next ones those of
    many. A crowded table also marks others; that costs time and loses nothing.
    """

    #: A shingle is on a level if at least so many sets have it.
    LEVELS = (2, 8, 64)

    def __init__(self, bits: int, tables: list[np.ndarray]):
        self.bits, self.tables = bits, tables

    def levels(self, shingles: np.ndarray) -> np.ndarray:
        """0 for shingles of one set only, then one more for each level."""
        at = shingles >> np.uint64(65 - self.bits.bit_length())
        word, bit = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
        return sum((table[word] >> bit & np.uint64(1)).astype(np.int64) for table in self.tables)

    def signatures(self, shingles: np.ndarray, percent: int) -> np.ndarray:
        """Shingles of which two sets share at least one when they are similar enough.

        All sets are put in the same order, rare shingles first. Sets that have
        ``percent`` of their shingles in common can't differ in all of their
        first ones. Shingles that no other set has are left out.
        """
        levels = self.levels(shingles)
        differing = len(shingles) - -(-percent * len(shingles) // 100)
        first = np.lexsort((shingles, levels))[: differing + 1]
        return shingles[first[levels[first] > 0]]


def _common_shingles(shingles: DataFrame) -> CommonShingles:
    """Count the sets that have each ``shingle`` and mark the repeated ones."""
    counts = stored(shingles.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1"), "repeated-shingles")
    bits = filter_bits(counts.count())
    at = F.shiftrightunsigned("shingle", 65 - bits.bit_length())
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), at.bitwiseAND(F.lit(63)).cast("int"))
    tables = []
    for least in CommonShingles.LEVELS:
        marks = counts.where(F.col("n") >= least).select(F.shiftright(at, 6).alias("word"), mask.alias("mask"))
        words = marks.groupBy("word").agg(F.bit_or("mask").alias("mask")).toArrow()
        table = np.zeros(bits >> 6, np.uint64)
        table[words["word"].to_numpy()] = words["mask"].to_numpy().view(np.uint64)
        tables.append(table)
    return CommonShingles(bits, tables)


def find_links(keys: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the same sets as all pairs of at least ``percent`` similarity do.

    Every set looks for larger ones in inverted lists. With T shared shingles
    required, its T - 1 longest lists can be left out of the merge: a partner
    is in one of the short lists too. Those are merged by a heap; for what they
    find, the long lists are probed by binary search. Sets already connected
    are not looked at again, so a group of near copies costs few comparisons.
    """
    order = sorted(range(len(keys)), key=lambda i: (len(sets[i]), keys[i]))
    sets, keys = [sets[i] for i in order], [keys[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    values, ids = np.unique(np.concatenate(sets), return_inverse=True)
    ids = ids.astype(np.int32)
    owner = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)[np.argsort(ids, kind="stable")]
    ends = np.cumsum(np.bincount(ids, minlength=len(values)))
    lengths = np.diff(ends, prepend=0)
    places = np.split(ids, np.cumsum(sizes)[:-1])
    group, links = np.arange(len(sets)), []
    for x, own in enumerate(places):
        size = len(own)
        need = -(-2 * percent * size // (100 + percent))
        own = own[np.argsort(lengths[own], kind="stable")]
        short, long = own[: size - need + 1], own[size - need + 1 :]
        last = int(np.searchsorted(sizes, size * 100 // percent, "right"))
        merged = []
        for i in short[lengths[short] > 1]:
            found = owner[ends[i] - lengths[i] : ends[i]]
            found = found[(found > x) & (found < last)]
            found = found[group[found] != group[x]]
            if len(found):
                merged.append(found.tolist())
        for y, copies in groupby(heapq.merge(*merged)):
            if group[y] == group[x]:
                continue
            shared = sum(1 for _ in copies)
            probed = np.searchsorted(places[y], long)
            shared += int((places[y][np.minimum(probed, len(places[y]) - 1)] == long).sum())
            if 100 * shared >= percent * (size + len(places[y]) - shared):
                links.append((max(keys[x], keys[y]), min(keys[x], keys[y])))
                group[group == group[y]] = group[x]
    return links


def _search(texts: DataFrame, group: list[str], n: int, percent: int) -> DataFrame:
    """Run ``find_links`` on each group of ``group``, ``key``, ``text`` rows: ``a, b``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        rows = (row for batch in small_batches(batches) for row in zip(*(c.to_pylist() for c in batch.columns)))
        for _, members in groupby(rows, key=lambda row: row[:-2]):
            sets = {row[-2]: shingle_set(hashes.of(spaced_words(row[-1])), n) for row in members}
            if links := find_links(list(sets), list(sets.values()), percent):
                a, b = zip(*links)
                yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    dealt = texts.select(*group, "key", "text").repartition(*group).sortWithinPartitions(*group)
    return dealt.mapInArrow(search, "a long, b long")


def _candidates(signs: DataFrame, label: str) -> DataFrame:
    """Edges from each key to the smallest key it shares a signature with.

    Signatures under which all rows have the same ``label`` are left out.
    """
    shared = signs.groupBy("sign").agg(F.min("key").alias("b"), F.min(label).alias("lo"), F.max(label).alias("hi"))
    shared = stored(shared.where("lo < hi").select("sign", "b"), "shared-signatures")
    return signs.join(shared, "sign").where("key > b").select(F.col("key").alias("a"), "b")


def link_similar(docs: DataFrame, percent: int = 90, n: int = 3, key: str = "doc_id", text: str = "text", block: int = 4_000_000) -> DataFrame:
    """Components of documents linked by a Jaccard similarity of ``percent`` or more.

    Words are lower-cased (A-Z) runs between ASCII white space; a text's set
    holds its distinct runs of ``n`` words, a shorter text being one run.
    Returns one row per input row: ``key`` (a whole number), ``n_shingles``
    and ``component_id``, the smallest key reachable by links. Null texts and
    texts without words have an empty set and are linked with nothing. Repeated
    rows have equal answers; a row without key gets the component of its text.

    Equal sets are joined first, however many there are. Sets that share one
    of their rarest shingles form clusters, which the inverted-list search splits into linked
    groups. Clusters of more than ``block`` shingles are searched in parts that
    all hold the cluster's first document. Only what may still link different
    groups after that is searched again, in all pairs of parts.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in small_batches(batches):
            sizes, digests = [], []
            for value in batch["text"].to_pylist():
                shingles = shingle_set(hashes.of(spaced_words(value)), n)
                sizes.append(len(shingles))
                digests.append(blake2b(shingles.tobytes(), digest_size=16).digest())
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary())], ["key", "size", "digest"])

    def list_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in small_batches(batches):
            found = [shingle_set(hashes.of(spaced_words(value)), n) for value in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64))], ["shingle"])

    texts = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("binary").alias("text"))
    sets = stored(texts.mapInArrow(describe, "key long, size long, digest binary"), "shingle-sets")
    unique = stored(sets.where("size > 0").groupBy("digest").agg(F.min("key").alias("key"), F.first("size").alias("size")), "distinct-sets")
    # The filter lets few copies of a set through; those have no candidates of their own.
    bits = filter_bits(unique.count())
    first = texts.where(F.col("key").isNotNull() & might_hold(bloom_filter(unique, "key", bits), F.col("key"), bits))
    common = shared(docs.sparkSession, _common_shingles(first.mapInArrow(list_shingles, "shingle long")))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, known = WordHashes(), common()
        for batch in small_batches(batches):
            found = [known.signatures(shingle_set(hashes.of(spaced_words(value)), n), percent) for value in batch["text"].to_pylist()]
            keys = np.repeat(batch["key"].to_numpy(), [len(signs) for signs in found])
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.concatenate(found).view(np.int64))], ["key", "sign"])

    signs = stored(first.mapInArrow(sign, "key long, sign long"), "signatures")

    found = _candidates(signs, "key").distinct().join(unique.select(F.col("key").alias("a")), "a", "left_semi")
    clusters = stored(components(found).withColumnRenamed("node", "key"), "clusters")
    links, cut = _search_clusters(texts, unique, clusters, n, percent, block, pairs=False)
    if cut:
        groups = components(links)
        open_ = clusters.join(cut_roots(unique, clusters, block, block), "root", "left_semi")
        label = F.coalesce(F.col("g"), F.col("key"))
        named = open_.join(groups.select(F.col("node").alias("key"), F.col("root").alias("g")), "key", "left").select("key", label.alias("label"))
        again = components(_candidates(signs.join(named, "key"), "label")).withColumnRenamed("node", "key")
        more, _ = _search_clusters(texts, unique, stored(again, "clusters"), n, percent, block, pairs=True)
        links = links.union(more)
    groups = components(links).select(F.col("node").alias("key"), F.col("root").alias("component_id"))
    named = unique.select("digest", "key").join(groups, "key", "left").select("digest", F.coalesce("component_id", "key").alias("component_id"))
    return (
        sets.select("key", "size", "digest").join(named, "digest", "left")
        .select(F.col("key").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component_id", "key").alias("component_id"))
    )


def cut_roots(unique: DataFrame, clusters: DataFrame, block: int, part: int) -> DataFrame:
    """Clusters with more than ``block`` shingles, and into how many parts of about ``part`` they go."""
    weights = clusters.join(unique.select("key", "size"), "key").groupBy("root").agg(F.sum("size").alias("weight"))
    return weights.where(F.col("weight") > block).select("root", F.ceil(F.col("weight") / part).cast("int").alias("parts"))


def _search_clusters(texts: DataFrame, unique: DataFrame, clusters: DataFrame, n: int, percent: int, block: int, pairs: bool) -> tuple[DataFrame, bool]:
    """Links within clusters, and whether some cluster was too large for one search.

    A large cluster goes into parts. With ``pairs`` every two parts are
    searched together; otherwise each part with the cluster's first document.
    Either way a search holds about ``block`` shingles.
    """
    large = stored(cut_roots(unique, clusters, block, max(1, block // 2) if pairs else block), "large-clusters")
    placed = clusters.join(large, "root", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("key"), F.col("parts")).cast("int")
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    if pairs:
        where = F.transform(every, lambda i: F.struct(F.least(i, own).alias("i"), F.greatest(i, own).alias("j")))
    else:
        where = F.transform(F.when(F.col("key") == F.col("root"), every).otherwise(F.array(own)), lambda i: F.struct(i.alias("i"), i.alias("j")))
    placed = stored(placed.select("key", "root", F.explode(where).alias("w")).select("key", "root", "w.*"), "cluster-parts")
    bits = filter_bits(clusters.count())
    members = bloom_filter(clusters, "key", bits)
    found = texts.where(might_hold(members, F.col("key"), bits)).join(placed, "key")
    return stored(_search(found, ["root", "i", "j"], n, percent), "links"), large.count() > 0
