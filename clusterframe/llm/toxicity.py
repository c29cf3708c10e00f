"""Scoring texts for toxicity by a learned lexicon that also meets misspelled terms.

The lexicon holds the words that are clearly more frequent in texts labelled
toxic. Texts are searched with Levenshtein automata of all its terms at once,
intersected with a trie of the terms. A term in quotation marks or after a
reporting verb is rather quoted than said, and counts for little.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterframe.functions.hashing import keyed_uniform
from clusterframe.llm.shared import shared
from clusterframe.llm.stored import stored
from clusterframe.llm.words import letter_words, small_batches

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_QUOTED = re.compile(r'"[^"\n]{1,400}"|“[^”\n]{1,400}”|„[^“”\n]{1,400}[“”]|«[^»\n]{1,400}»')
#: Words that announce somebody else's words.
REPORTING = frozenset("said says say saying called calls call calling wrote writes word words term quote quoted quotes".split())
#: Words that turn to the reader.
ADDRESSING = frozenset("you your youre u ur".split())


def allowed_edits(term: str) -> int:
    """One wrong, missing, further or swapped letter; misspelled short words are too often other words."""
    return 0 if len(term) < 5 else 1


class MisspellingAutomaton:
    """Levenshtein automata of many terms, intersected with a trie of them.

    A state is the set of trie nodes that the letters so far can lead to, with
    the fewest edits for each; a pair of a letter and a node waits for the
    second of two swapped letters. States and their successors are remembered, so
    common beginnings of words are worked out once, and most words end early
    in the empty state.
    """

    LIMIT = 200_000

    def __init__(self, terms: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.term: list[str | None] = [None]
        self.most = [0]
        for term in sorted(terms):
            node, edits = 0, allowed_edits(term)
            self.most[0] = max(self.most[0], edits)
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.term.append(None)
                    self.most.append(0)
                node = self.children[node][letter]
                self.most[node] = max(self.most[node], edits)
            self.term[node] = term
        self._reset()

    def _reset(self) -> None:
        self.numbers: dict[frozenset, int] = {}
        self.states: list[frozenset] = []
        self.next: list[dict[str, int]] = []
        self._number({0: 0} if len(self.children) > 1 else {})

    def _number(self, reached: dict[int, int]) -> int:
        """The state of these nodes and all that skipping letters of a term adds."""
        open_ = [(node, edits) for node, edits in reached.items() if type(node) is int]
        while open_:
            node, edits = open_.pop()
            if edits < self.most[node]:
                for child in self.children[node].values():
                    if edits < min(self.most[child], reached.get(child, 9) - 1):
                        reached[child] = edits + 1
                        open_.append((child, edits + 1))
        state = frozenset(reached.items())
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.next.append({})
        return self.numbers[state]

    def _step(self, state: int, letter: str) -> int:
        reached: dict[int | tuple[str, int], int] = {}

        def reach(node: int, edits: int, after: str | None = None) -> None:
            place = (after, node) if after else node
            if edits <= self.most[node] and edits < reached.get(place, 9):
                reached[place] = edits

        for node, edits in self.states[state]:
            if type(node) is tuple:
                if node[0] == letter:
                    reach(node[1], edits)
            elif edits == self.most[node]:
                if letter in self.children[node]:
                    reach(self.children[node][letter], edits)
            else:
                reach(node, edits + 1)
                for own, child in self.children[node].items():
                    reach(child, edits + (own != letter))
                    if letter in self.children[child] and own != letter:
                        reach(self.children[child][letter], edits + 1, own)
        self.next[state][letter] = found = self._number(reached)
        return found

    def find(self, word: str) -> tuple[str, int] | None:
        """The term with the fewest edits to ``word``, the first of several, and their number."""
        if len(self.states) > self.LIMIT:
            self._reset()
        state = 0
        for letter in word:
            following = self.next[state].get(letter)
            state = self._step(state, letter) if following is None else following
            if not self.states[state]:
                return None
        ends = [(edits, self.term[node]) for node, edits in self.states[state] if type(node) is int and self.term[node] and edits <= allowed_edits(self.term[node])]
        return min(ends)[::-1] if ends else None


@dataclass
class ToxicityModel:
    """Weights, in natural logarithms of odds, of what a text contains.

    ``terms`` has each term's weight as it stands and misspelled; ``ordinary``
    are words that look like misspelled terms and are not. ``other`` is the
    weight of any further word. A quoted term counts ``quoted`` of its weight;
    the ``window`` words before a term tell who speaks.
    """

    prior: float
    other: float = 0.0
    terms: dict[str, tuple[float, float]] = field(default_factory=dict)
    ordinary: frozenset[str] = frozenset()
    quoted: float = 0.1
    window: int = 3

    def weigh(self, word: str, automaton: MisspellingAutomaton) -> float:
        """The weight of a word, 0 if it is no term."""
        if word in self.terms:
            return self.terms[word][0]
        found = None if word in self.ordinary else automaton.find(word)
        return self.terms[found[0]][1] if found else 0.0

    def is_abuse(self, words: list[str], i: int, in_quotes: bool) -> bool:
        """Whether word ``i`` is said to somebody rather than quoted, judging by the words around it."""
        before = words[max(0, i - self.window) : i]
        reported = in_quotes or not REPORTING.isdisjoint(before)
        return not reported or (not in_quotes and not ADDRESSING.isdisjoint(before))

    def context_shares(self, text: str, terms: set[str]) -> dict[str, float]:
        """How much of each term's weight counts: all if it is used as abuse anywhere."""
        spans = [match.span() for match in _WORD.finditer(text)]
        words = [text[a:b] for a, b in spans]
        quotes = [match.span() for match in _QUOTED.finditer(text)]
        shares, q = dict.fromkeys(terms, self.quoted), 0
        for i, (start, _) in enumerate(spans):
            if words[i] in terms:
                while q < len(quotes) and quotes[q][1] <= start:
                    q += 1
                if self.is_abuse(words, i, q < len(quotes) and quotes[q][0] < start):
                    shares[words[i]] = 1.0
        return shares


def _lower_words(text: bytes | None) -> set[bytes]:
    return set(letter_words(text.decode("utf-8", "replace").lower().encode())) if text else set()


def _ratio(toxic: float, clean: float, sizes: tuple[int, int], caution: float) -> float:
    """Logarithm of how much more frequent something is in toxic texts, less its uncertainty."""
    return math.log(toxic / sizes[0]) - math.log(clean / sizes[1]) - caution * math.sqrt(1 / toxic + 1 / clean)


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic", sample_rows: int = 100_000, least_texts: int = 3, max_terms: int = 20_000) -> ToxicityModel:
    """Learn the lexicon from documents that ``labels`` marks 1 (toxic) or 0.

    At most about ``sample_rows`` labels are used, drawn by a hash of their key;
    texts stay where they are. Rows without text, key or label are left out,
    and copies of a text count once. A word becomes a term if at least
    ``least_texts`` toxic texts have it and it is, with good certainty, more
    than e times as frequent there; the ``max_terms`` in most toxic texts are
    kept. How far a misspelling counts is learned from words that resemble the
    term and are in one text only. Without texts of both labels the model
    knows no terms.
    """
    marked = labels.select(F.col(key).alias("key"), F.col(toxic).cast("int").alias("toxic")).where("key IS NOT NULL AND toxic IN (0, 1)")
    rows = marked.count()
    if rows > sample_rows:
        marked = marked.where(keyed_uniform(7, "toxicity sample", "key") < sample_rows / rows)
    named = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text")).where("text IS NOT NULL")
    copies = named.join(F.broadcast(marked), "key").groupBy(F.xxhash64("text")).agg(F.min("key").alias("key"), F.max("toxic").alias("toxic"))
    chosen = stored(copies.select("key", "toxic"), "labelled-texts")
    texts = named.join(F.broadcast(chosen), "key").select("text", "toxic")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            toxic, clean = zip(*seen.values()) if seen else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()).cast(pa.string()), pa.array(toxic, pa.int64()), pa.array(clean, pa.int64())], ["word", "toxic", "clean"])

        seen: dict[bytes, list[int]] = defaultdict(lambda: [0, 0])
        for batch in small_batches(batches):
            for value, label in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                for word in _lower_words(value):
                    seen[word][1 - label] += 1
            if len(seen) > 200_000:
                yield flush()
                seen.clear()
        yield flush()

    n_toxic, n_texts = chosen.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    model = ToxicityModel(math.log((n_toxic + 0.5) / (n_texts - n_toxic + 0.5)) if n_texts else 0.0)
    if not 0 < n_toxic < n_texts:
        return model
    words = texts.mapInArrow(count, "word string, toxic long, clean long")
    words = stored(words.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), "labelled-words")
    sizes = tuple(words.agg(F.sum("toxic"), F.sum("clean")).first())
    if not all(sizes):
        return model
    # A frequency more than e times as high can't be uncertain enough to pass if the plain ratio isn't.
    likely = words.where((F.col("toxic") >= least_texts) & (F.col("toxic") + 0.5 > math.e * sizes[0] / sizes[1] * (F.col("clean") + 0.5)))
    counted = likely.orderBy(F.desc("toxic"), "clean", "word").limit(max_terms).collect()
    terms = {r["word"]: r for r in counted if _ratio(r["toxic"] + 0.5, r["clean"] + 0.5, sizes, 1.5) > 1}
    sent = shared(docs.sparkSession, MisspellingAutomaton(list(terms)))

    def resemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = sent()
        for batch in batches:
            found = [automaton.find(word) for word in batch["word"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([f and f[0] for f in found], pa.string()), pa.array([f and f[1] for f in found], pa.int64())], [*batch.schema.names, "term", "edits"])

    alike = stored(words.mapInArrow(resemble, "word string, toxic long, clean long, term string, edits long").where("edits > 0"), "words-like-terms")
    rare = {r["term"]: r for r in alike.where("toxic + clean = 1").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).collect()}
    for term, r in terms.items():
        own = _ratio(r["toxic"] + 0.5, r["clean"] + 0.5, sizes, 1)
        like = rare.get(term)
        # A misspelling nobody has seen yet is taken for abuse until ordinary words look like it.
        misspelled = _ratio(like["toxic"] + 1, like["clean"] + 0.25, sizes, 0) if like else own
        model.terms[term] = (own, max(0.0, min(own, misspelled)))
    # Words within the reach of a term: their number is bounded by the terms, not by the texts.
    model.ordinary = frozenset(r["word"] for r in alike.where("toxic + clean > 1").select("word").collect())
    share = [sum(r[c] for r in terms.values()) / size for c, size in zip(("toxic", "clean"), sizes)]
    model.other = math.log((1 - min(share[0], 0.9)) / (1 - min(share[1], 0.9)))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score``, the probability that a text is toxic, and the ``terms`` found, to every row.

    Each different word of the whole text counts once: terms and their
    misspellings for, all others slightly against. Null and empty texts get
    the share of toxic texts among those learned from. Columns of these names
    are replaced.
    """
    sent = shared(docs.sparkSession, model)

    @F.arrow_udf("score double, terms array<string>")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = sent()
        automaton, weights = MisspellingAutomaton(list(known.terms)), {}
        plain: set[bytes] = set()
        for batch in small_batches(batches):
            scores, found = [], []
            for value in batch.to_pylist():
                words, hits = _lower_words(value), {}
                for word in words - plain:
                    weight = weights.get(word) or known.weigh(word.decode(), automaton)
                    if weight:
                        weights[word] = hits[word.decode()] = weight
                    else:
                        plain.add(word)
                if len(plain) + len(weights) > 1_000_000:
                    plain.clear()
                    weights.clear()
                total = known.prior + known.other * (len(words) - len(hits))
                if hits:
                    shares = known.context_shares(value.decode("utf-8", "replace").lower(), set(hits))
                    total += sum(weight * shares[word] for word, weight in hits.items())
                scores.append(1 / (1 + math.exp(-max(-500.0, min(500.0, total)))))
                found.append(sorted(hits))
            yield pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(found, pa.list_(pa.string()))], ["score", "terms"])

    # Marked so that a later filter on the answer doesn't compute it twice.
    judged = docs.withColumn("_toxicity", judge.asNondeterministic()(F.col(text).cast("binary")))
    return judged.withColumns({c: F.col("_toxicity")[c] for c in ("score", "terms")}).drop("_toxicity")
