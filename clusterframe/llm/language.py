"""Language identification with multinomial naive Bayes on character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterframe.functions.hashing import keyed_uniform
from clusterframe.llm.shared import shared
from clusterframe.llm.words import small_batches

ORDERS = 3
#: Longest piece of text, in characters, that is held as n-grams at once.
PIECE = 1 << 18
UNKNOWN = "und"


def _pieces(texts: list[str]) -> Iterator[tuple[list[int], list[str]]]:
    """Groups of text pieces of about PIECE characters, with each piece's text number.

    A piece carries the first characters of the next one, so n-grams across a
    cut are complete.
    """
    owners, parts, held = [], [], 0
    for i, text in enumerate(texts):
        for at in range(0, len(text), PIECE):
            owners.append(i)
            parts.append(text[at : at + PIECE + ORDERS - 1])
            held += len(parts[-1])
            if held >= PIECE:
                yield owners, parts
                owners, parts, held = [], [], 0
    if parts:
        yield owners, parts


def _slots(parts: list[str], slots: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Slots of the n-grams of every order, starts of the pieces, and code points.

    Each order has one entry per character; an n-gram that would leave its
    piece, or starts in the next one, has the extra slot ``slots``.
    """
    codes = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.array([len(p) for p in parts])
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    left = np.repeat(starts + lengths, lengths) - np.arange(len(codes))
    outside = np.arange(len(codes)) - np.repeat(starts, lengths) >= PIECE
    shift = np.uint32(32 - int(slots).bit_length() + 1)
    out, h = [], np.zeros(len(codes), np.uint32)
    for n in range(ORDERS):
        h[: len(codes) - n] = (h[: len(codes) - n] ^ codes[n:]) * np.uint32(0x9E3779B1) + np.uint32(n)
        found = ((h ^ (h >> np.uint32(15))) * np.uint32(0x85EBCA6B) >> shift).astype(np.int64)
        found[(left <= n) | outside] = slots
        out.append(found)
    return out, starts, codes


_LETTER: list[np.ndarray] = []


def _letters() -> np.ndarray:
    if not _LETTER:
        _LETTER.append(np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000))
    return _LETTER[0]


@dataclass
class LanguageModel:
    """Log-probabilities of n-gram slots (rows) in each language (columns)."""

    langs: list[str]
    prior: np.ndarray
    log_prob: np.ndarray

    def score(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its posterior probability."""
        texts = [(t or "").lower() for t in texts]
        total = np.tile(self.prior, (len(texts), 1))
        letters = np.zeros(len(texts), bool)
        for owners, parts in _pieces(texts):
            orders, starts, codes = _slots(parts, len(self.log_prob) - 1)
            for found in orders:
                sums = np.add.reduceat(self.log_prob[found], starts, axis=0, dtype=np.float64)
                np.add.at(total, owners, sums)
            np.logical_or.at(letters, owners, np.logical_or.reduceat(_letters()[codes], starts))
        if not self.langs:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        odds = np.exp(total - total.max(axis=1, keepdims=True))
        best = odds.argmax(axis=1)
        share = odds.max(axis=1) / odds.sum(axis=1)
        names = [self.langs[b] if ok else UNKNOWN for b, ok in zip(best, letters)]
        return names, np.where(letters, share, 0.0)


def fair_limit(sizes: list[int], total: int) -> float:
    """The most that each may take, so that all together take at most ``total``."""
    for i, size in enumerate(sorted(sizes)):
        if size * (len(sizes) - i) > total:
            return total / (len(sizes) - i)
        total -= size
    return float("inf")


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang", slots: int = 1 << 16, sample_rows: int = 100_000, key: str = "doc_id") -> LanguageModel:
    """Count hashed character 1- to 3-grams per language over labelled rows.

    Rows without text or label are left out. At most about ``sample_rows``
    rows are counted, drawn by a hash of their key and text. Only languages with
    more than their fair share of these rows are sampled, so a rare one
    keeps all of its rows. How frequent a language is comes from all rows.
    Without labelled rows the model knows no language and answers ``und``.
    """
    labelled = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.col(key).alias("key")).dropna(subset=["text", "lang"])
    # One row a language, as in the model.
    rows = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    langs, limit = sorted(rows), fair_limit(list(rows.values()), sample_rows)
    if any(n > limit for n in rows.values()):
        rates = docs.sparkSession.createDataFrame([(name, limit / n) for name, n in rows.items()], "lang string, rate double")
        drawn = keyed_uniform(7, "language sample", "key", "text") < F.col("rate")
        labelled = labelled.join(F.broadcast(rates), "lang").where(drawn)
    labelled = labelled.select("text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in small_batches(batches):
            table = batch.to_pandas()
            for name, group in table.groupby("lang"):
                counts = seen.setdefault(name, np.zeros(slots + 1, np.int64))
                for _, parts in _pieces([t.lower() for t in group["text"]]):
                    for found in _slots(parts, slots)[0]:
                        counts += np.bincount(found, minlength=slots + 1)
        for name, counts in seen.items():
            at = np.flatnonzero(counts[:slots])
            yield pa.RecordBatch.from_pydict({"lang": [name] * len(at), "slot": at, "n": counts[at]})

    counts = (
        labelled.mapInArrow(count, "lang string, slot long, n long")
        .groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    )
    table = np.zeros((slots, len(langs)))
    table[counts["slot"], counts["lang"].map({x: i for i, x in enumerate(langs)}).astype(int)] = counts["n"]
    prior = np.log([rows[name] / sum(rows.values()) for name in langs])
    smooth = table + 0.5
    log_prob = np.vstack([np.log(smooth / smooth.sum(axis=0)), np.zeros(len(langs))])
    return LanguageModel(langs, prior, log_prob.astype(np.float32))


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, reading its whole text.

    A null text, an empty one and one without letters get ``und`` and 0.
    Equal texts get equal answers. Columns of these names are replaced.
    """
    sent = shared(docs.sparkSession, model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = sent()
        for batch in small_batches(batches):
            names, share = known.score(batch.to_pylist())
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(share)], ["lang_pred", "score"])

    # Marked so that a later filter on the answer doesn't compute it twice.
    found = docs.withColumn("_language", predict.asNondeterministic()(F.col(text)))
    return found.withColumns({c: F.col("_language")[c] for c in ("lang_pred", "score")}).drop("_language")
