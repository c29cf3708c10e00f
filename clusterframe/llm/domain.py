"""Scoring documents by how much more a target domain's language fits them."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructType

from clusterframe.llm.bloom import bloom_filter, filter_bits, might_hold
from clusterframe.llm.stored import stored
from clusterframe.llm.words import mix, small_batches

#: Runs of ASCII letters, digits and non-ASCII characters, and runs of other visible ones.
_TOKEN = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^\s0-9A-Za-z\x80-\xff]+")
#: Weight of the single-word estimate, in words seen, when a pair is estimated.
PRIOR = 2.0


def packed(values: np.ndarray) -> bytes:
    """Unsigned integers by their bytes, lowest first, without bytes that are zero in all.

    Most counts are small, so they compress to a few bits each.
    """
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return bytes([width]) + zstandard.compress(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    found = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(data[0], -1)
    values = np.zeros((found.shape[1], 8), np.uint8)
    values[:, : data[0]] = found.T
    return values.reshape(-1).view("<u8")


class Chunk:
    """Words and word pairs of some texts, by 64-bit hashes.

    ``words`` has the hash of each distinct word, ``codes`` the place in it of
    every word of the texts, ``ends`` where each text ends. ``terms`` has, for
    words and for pairs, the sorted distinct hashes; ``at`` the place in them
    of every word, and of the pair that every word but the last begins.
    """

    def __init__(self, words: np.ndarray, codes: np.ndarray, lengths: np.ndarray):
        self.ends = np.cumsum(lengths.astype(np.int64))
        order = np.argsort(words)
        place = np.empty(len(words), np.int64)
        place[order] = np.arange(len(words))
        hashes = words[codes]
        pairs, at = np.unique(mix(hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:]), return_inverse=True)
        self.terms, self.at = (words[order], pairs), (place[codes], at)

    def counts(self) -> list[np.ndarray]:
        """How often each term is in the texts; pairs across two texts are not."""
        inside = np.ones(len(self.at[1]), bool)
        cuts = self.ends[(self.ends > 0) & (self.ends <= len(inside))] - 1
        inside[cuts] = False
        return [np.bincount(at, minlength=len(terms)) for at, terms in zip((self.at[0], self.at[1][inside]), self.terms)]

    def texts(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places of the words and of the pairs of each text."""
        start = 0
        for end in self.ends:
            yield self.at[0][start:end], self.at[1][start : max(start, end - 1)]
            start = end


class DomainModels:
    """Word-pair models of the target and of the whole corpus.

    Corpus counts are scaled to the target's number of words, so both models
    rest on equally much text and differ by its content alone. ``words`` is
    the number of distinct words.
    """

    def __init__(self, words: int, corpus_size: int, target_size: int):
        self.words, self.size = words + 1, float(target_size)
        self.scale = self.size / max(corpus_size, 1)

    def _loss(self, word: np.ndarray, pair: np.ndarray, own: list[np.ndarray], weight: float) -> float:
        """Mean negative log-probability of the words, without the text's own counts."""
        word = np.maximum(word - own[0] * weight, 0)
        pair = np.maximum(pair - own[1] * weight, 0)
        single = (word + 1) / (max(self.size - len(word) * weight, 0) + self.words)
        following = (pair + PRIOR * single[1:]) / (np.maximum(word[:-1], pair) + PRIOR)
        return float(-(np.log(single[0]) + np.log(following).sum()) / len(word))

    def losses(self, places: tuple[np.ndarray, np.ndarray], corpus: list[np.ndarray], target: list[np.ndarray]) -> tuple[float, float, float]:
        """Losses under the corpus, and under the target with this text outside and inside it."""
        if not len(places[0]):
            return 0.0, 0.0, 0.0
        own = []
        for at in places:
            _, where, n = np.unique(at, return_inverse=True, return_counts=True)
            own.append(n[where].astype(np.float64))
        seen, wanted = ([counts[at] for counts, at in zip(model, places)] for model in (corpus, target))
        return self._loss(seen[0] * self.scale, seen[1] * self.scale, own, self.scale), self._loss(*wanted, own, 0.0), self._loss(*wanted, own, 1.0)


def _struct(**fields) -> StructType:
    out = StructType()
    for name, kind in fields.items():
        out.add(name, kind)
    return out


def read_chunks(chunk_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Gives the words of texts (``key``, ``text``) as rows of about ``chunk_words`` words."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = count(TaskContext.get().partitionId() << 32)
        keys, codes, number = [], [], defaultdict(count().__next__)

        def chunk() -> pa.RecordBatch:
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, number), np.uint64, len(number))
            lengths = np.fromiter(map(len, codes), np.uint64, len(codes))
            values = pa.concat_arrays(keys)
            row = {"chunk": [next(numbers)], "keys": pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)}
            for name, data in (("words", hashes), ("codes", np.concatenate(codes)), ("lengths", lengths)):
                row[name] = pa.array([packed(data)], pa.binary())
            return pa.RecordBatch.from_pydict(row)

        size = 0
        for batch in small_batches(batches, 16):
            keys.append(batch["key"])
            for text in batch["text"].to_pylist():
                found = _TOKEN.findall(text or b"")
                codes.append(np.fromiter(map(number.__getitem__, found), np.uint32, len(found)))
                size += len(found)
            if size >= chunk_words:
                yield chunk()
                keys, codes, size = [], [], 0
                number.clear()
                number.default_factory = count().__next__
        if codes:
            yield chunk()

    return read


def _chunk(row: dict) -> Chunk:
    return Chunk(*(unpacked(row[name]) for name in ("words", "codes", "lengths")))


def list_terms(bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Gives every chunk's terms and their counts, in 2^``bits`` ranges of hashes for words and as many for pairs."""

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limits = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
        for batch in small_batches(batches, 1):
            row, rows = batch.to_pylist()[0], []
            chunk = _chunk(row)
            for pairs, (hashes, n) in enumerate(zip(chunk.terms, chunk.counts())):
                cuts = [0, *np.searchsorted(hashes, limits), len(hashes)]
                for part, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    if a < b:
                        steps = np.diff(hashes[a:b], prepend=np.uint64(0))
                        rows.append((2 * part + pairs, row["chunk"], steps[:1].tobytes() + packed(steps[1:]), packed(n[a:b])))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary(), pa.binary()))], ["part", "chunk", "terms", "n"])

    return terms


def _add_up(table: pa.Table) -> pa.Table:
    """Counts in corpus and target of the terms of one range, for each chunk that has them."""
    rows = table.to_pylist()
    each = [np.cumsum(np.concatenate([np.frombuffer(r["terms"][:8], np.uint64), unpacked(r["terms"][8:])]), dtype=np.uint64) for r in rows]
    distinct, at = np.unique(np.concatenate(each), return_inverse=True)
    sums, out, start = np.zeros((2, len(distinct)), np.int64), [], 0
    places = []
    for row, terms in zip(rows, each):
        places.append(at[start : start + len(terms)])
        start += len(terms)
        sums[int(row["target"])][places[-1]] += unpacked(row["n"]).astype(np.int64)
    words = (len(distinct), *map(int, sums.sum(axis=1))) if rows[0]["part"] % 2 == 0 else (0, 0, 0)
    for row, place in zip(rows, places):
        if not row["target"]:
            out.append((row["chunk"], row["part"], packed(sums[0][place]), packed(sums[1][place]), *words))
            words = (0, 0, 0)
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    return pa.Table.from_arrays([pa.array([r[i] for r in out], t) for i, t in enumerate(kinds)], ["chunk", "part", "corpus", "target", "words", "corpus_size", "target_size"])


def score_domain(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", chunk_words: int = 1 << 20) -> DataFrame:
    """Cross-entropy difference of every document between target and corpus.

    ``target`` lists the keys of the documents that show the wanted domain.
    Returns ``key, n_words, loss_target, loss_corpus, score``; the score is
    the difference of the losses per word: the lower, the more the text is
    like the target rather than like the corpus. A null text and one without words get 0
    throughout. Repeated rows are scored alike; repeated or unknown target
    keys change nothing. Without target all models are empty.

    Both models count every word and every pair of words of every document,
    told apart by 64-bit hashes. A document's own words are taken
    out of the counts it is scored with, so texts in the target get no
    advantage.

    Texts are read in chunks of about ``chunk_words`` words. A chunk lists each
    of its words and pairs once, with its count; the lists are added up by
    ranges of hashes, and each chunk gets the sums of what it listed. So a
    frequent word is moved once a chunk, and no task holds all words. The only
    texts that move are those that a Bloom filter of the target's keys lets through.
    """
    wanted = stored(target.select(F.col(key).alias("key")).where("key is not null").distinct(), "target-keys")
    texts = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    bits = filter_bits(wanted.count())
    shown = texts.where(might_hold(bloom_filter(wanted, "key", bits), F.col("key"), bits)).join(wanted, "key", "left_semi")
    read, kind = read_chunks(chunk_words), texts.schema["key"].dataType
    chunk_row = _struct(chunk=LongType(), keys=ArrayType(kind), words=BinaryType(), codes=BinaryType(), lengths=BinaryType())
    chunks = stored(texts.mapInArrow(read, chunk_row), "domain-chunks")
    ranges = max(1, (chunks.count() // 4).bit_length())
    terms, term_row = list_terms(ranges), "part long, chunk long, terms binary, n binary"
    listed = chunks.select("chunk", "words", "codes", "lengths").mapInArrow(terms, term_row).withColumn("target", F.lit(False))
    listed = listed.union(shown.mapInArrow(lambda batches: terms(read(batches)), term_row).withColumn("target", F.lit(True)))
    sums = stored(
        listed.groupBy("part").applyInArrow(_add_up, "chunk long, part long, corpus binary, target binary, words long, corpus_size long, target_size long"),
        "domain-counts",
    )
    models = DomainModels(*sums.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("words", "corpus_size", "target_size")]).first())

    def score(chunk: pa.Table, counted: pa.Table) -> pa.Table:
        row = chunk.select(["words", "codes", "lengths"]).to_pylist()[0]
        counts = sorted(counted.to_pylist(), key=lambda r: r["part"])
        seen = [
            [np.concatenate([np.empty(0), *(unpacked(r[model]) for r in counts if r["part"] % 2 == pairs)]) for pairs in (0, 1)]
            for model in ("corpus", "target")
        ]
        rows = [(len(places[0]), *models.losses(places, *seen)) for places in _chunk(row).texts()]
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), *[pa.float64()] * 3))]
        return pa.Table.from_arrays([chunk["keys"].combine_chunks().flatten(), *columns], ["key", "n_words", "corpus", "outside", "inside"])

    result = _struct(key=kind, n_words=LongType(), corpus=DoubleType(), outside=DoubleType(), inside=DoubleType())
    counted = sums.select("chunk", "part", "corpus", "target")
    scored = chunks.groupBy("chunk").cogroup(counted.groupBy("chunk")).applyInArrow(score, result).join(wanted.withColumn("target", F.lit(True)), "key", "left")
    loss = F.when(F.col("target"), F.col("inside")).otherwise(F.col("outside"))
    return scored.select(F.col("key").alias(key), "n_words", loss.alias("loss_target"), F.col("corpus").alias("loss_corpus"), (loss - F.col("corpus")).alias("score"))
