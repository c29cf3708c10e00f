"""Finding and cutting passages of benchmark items in training documents."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterframe.llm.shared import shared
from clusterframe.llm.stored import stored
from clusterframe.llm.words import letter_words, small_batches

_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
#: The same words in a column expression.
_SQL_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


class PassageAutomaton:
    """Generalised suffix automaton over the words of all items.

    A state stands for a set of word sequences that end at the same places.
    States that hold a whole window know its length and the items it is from,
    also through their suffixes.
    """

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        marks: dict[int, dict[int, set]] = {}
        for name, words in items:
            size, state = min(window, len(words)), 0
            for i, word in enumerate(words):
                state = self.next[state][word]
                while self.length[self.link[state]] >= size:
                    state = self.link[state]
                if i + 1 >= size:
                    marks.setdefault(state, {}).setdefault(size, set()).add(name)
        self.windows: list[tuple] = [()] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            own = tuple((n, frozenset(names)) for n, names in marks.get(state, {}).items())
            self.windows[state] = own + self.windows[self.link[state]]

    def _state(self, length: int, follows: dict[bytes, int], link: int) -> int:
        self.next.append(follows)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, word: bytes, to: int) -> int:
        """The state for exactly ``state`` followed by ``word``, cut off from longer ones."""
        if self.length[to] == self.length[state] + 1:
            return to
        copy = self._state(self.length[state] + 1, dict(self.next[to]), self.link[to])
        self.link[to] = copy
        while state >= 0 and self.next[state].get(word) == to:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return self._split(last, word, known)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word, self.next[last][word])
        return new

    def find(self, words: list[bytes]) -> tuple[list[list[int]], set]:
        """Runs ``[start, end)`` of words inside windows, and the windows' items."""
        follow, link, length, windows = self.next, self.link, self.length, self.windows
        runs: list[list[int]] = []
        names: set = set()
        state = matched = 0
        for i, word in enumerate(words):
            to = follow[state].get(word)
            while to is None and state:
                state = link[state]
                matched = length[state]
                to = follow[state].get(word)
            if to is None:
                continue
            state = to
            matched += 1
            for size, found in windows[state]:
                if size <= matched:
                    names |= found
                    start = i + 1 - size
                    while runs and runs[-1][0] >= start:
                        runs.pop()
                    if runs and runs[-1][1] >= start:
                        runs[-1][1] = i + 1
                    else:
                        runs.append([start, i + 1])
        return runs, names


def _cut(text: bytes, runs: list[list[int]]) -> bytes:
    """The text without the runs of words, whatever stands between their words included."""
    spans = [m.span() for m in _WORD.finditer(text)]
    kept, at = [], 0
    for start, end in runs:
        kept.append(text[at : spans[start][0]])
        at = spans[end - 1][1]
    return b"".join(kept) + text[at:]


def _merged(runs: list[list[int]]) -> list[list[int]]:
    """Runs of words in order, those that touch or overlap as one."""
    out: list[list[int]] = []
    for start, end in sorted(runs):
        if out and start <= out[-1][1]:
            out[-1][1] = max(end, out[-1][1])
        else:
            out.append([start, end])
    return out


def item_pieces(items: DataFrame, window: int, part_words: int, item_id: str = "item_id", item_text: str = "text") -> tuple[DataFrame, int]:
    """Items in parts of about ``part_words`` words: ``part, name, words``, and the number of parts.

    Long items are cut into pieces that overlap by ``window - 1`` words, so
    every window of an item stands in exactly one piece. Repeated items are
    kept once; items without words are left out.
    """
    step = max(1, part_words // 16)
    # Only ASCII letters change case, as in documents.
    words = F.regexp_extract_all(F.translate(item_text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(_SQL_WORD), F.lit(0))
    listed = items.select(F.col(item_id).cast("string").alias("name"), words.alias("all")).where(F.size("all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("all") - (window - 1)), F.lit(step))
    pieces = listed.withColumn("at", F.explode(starts)).select("name", F.slice("all", F.col("at"), F.lit(step + window - 1)).alias("words")).distinct()
    kept = stored(pieces, "benchmark-pieces")
    parts = max(1, -(-(kept.agg(F.sum(F.size("words"))).first()[0] or 0) // part_words))
    return kept.withColumn("part", F.pmod(F.xxhash64("name", "words"), F.lit(parts))), parts


def _automaton(pieces: DataFrame, part: int, window: int) -> PassageAutomaton:
    rows = pieces.where(F.col("part") == part).collect()
    return PassageAutomaton([(r["name"], [w.encode() for w in r["words"]]) for r in rows], window)


_ANSWER = {"n_words": pa.int64(), "n_hit": pa.int64(), "items": pa.list_(pa.string()), "clean_text": pa.binary()}


def _match_all(docs: DataFrame, automaton: PassageAutomaton, text: str) -> DataFrame:
    """Search and cut in one step, for items that fit into one automaton."""
    sent = shared(docs.sparkSession, automaton)

    @F.arrow_udf("n_words long, n_hit long, items array<string>, clean_text binary")
    def match(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        find = sent().find
        for batch in small_batches(batches):
            rows = []
            for value in batch.to_pylist():
                words = letter_words(value)
                runs, names = find(words)
                hit, clean = sum(end - start for start, end in runs), value
                while runs:
                    clean = _cut(clean, runs)
                    runs, _ = find(letter_words(clean))
                rows.append((len(words), hit, sorted(n for n in names if n is not None), clean))
            yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _ANSWER.values())], list(_ANSWER))

    # Marked so that a later filter on the answer doesn't compute it twice.
    return docs.withColumn("_match", match.asNondeterministic()(F.col(text).cast("binary")))


def _hits(texts: DataFrame, automaton: PassageAutomaton) -> DataFrame:
    """Distinct texts with passages of one part: ``sha, text, runs, names``."""
    sent = shared(texts.sparkSession, automaton)

    @F.arrow_udf("runs array<array<int>>, names array<string>")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        find = sent().find
        for batch in small_batches(batches):
            found = [find(letter_words(value)) for value in batch.to_pylist()]
            runs = pa.array([r for r, _ in found], pa.list_(pa.list_(pa.int32())))
            names = pa.array([sorted(n for n in s if n is not None) for _, s in found], pa.list_(pa.string()))
            yield pa.StructArray.from_arrays([runs, names], ["runs", "names"])

    found = texts.withColumn("_found", search.asNondeterministic()("text")).where(F.size("_found.runs") > 0)
    return found.groupBy("sha").agg(F.first("text").alias("text"), F.first("_found.runs").alias("runs"), F.first("_found.names").alias("names"))


def _cut_runs(texts: DataFrame) -> DataFrame:
    """Replace ``text`` and ``runs`` by the number of words hit and the text without them."""

    @F.arrow_udf("n_hit long, clean_text binary")
    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        rows = [(text, _merged(found)) for text, found in zip(texts.to_pylist(), runs.to_pylist())]
        hit = pa.array([sum(end - start for start, end in found) for _, found in rows], pa.int64())
        return pa.StructArray.from_arrays([hit, pa.array([_cut(*row) for row in rows], pa.binary())], ["n_hit", "clean_text"])

    return texts.withColumn("_cut", cut.asNondeterministic()("text", "runs")).select("sha", "items", "_cut.*")


def _match_in_parts(docs: DataFrame, pieces: DataFrame, parts: int, window: int, text: str, salts: int = 8) -> DataFrame:
    """Search for one part of the items after the other, then cut what any part found.

    Only texts with passages are kept between the searches, each once however
    many rows hold it. Cut texts are searched again until nothing is found.
    """
    keyed = docs.withColumns({"_sha": F.sha2(F.col(text).cast("binary"), 256), "_salt": F.pmod(F.spark_partition_id(), F.lit(salts))})
    texts = docs.select(F.sha2(F.col(text).cast("binary"), 256).alias("sha"), F.col(text).cast("binary").alias("text")).where("text IS NOT NULL")
    answers = None
    while True:
        # One automaton at a time, in the Spark driver as in the tasks.
        found = reduce(DataFrame.union, [stored(_hits(texts, _automaton(pieces, part, window)), "benchmark-hits") for part in range(parts)])
        merged = found.groupBy("sha").agg(
            F.first("text").alias("text"), F.flatten(F.collect_list("runs")).alias("runs"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("names")))).alias("items"),
        )
        cut = stored(_cut_runs(merged), "benchmark-cuts")
        if answers is None:
            answers = cut
        if cut.isEmpty():
            break
        if answers is not cut:
            again = cut.select("sha", F.col("clean_text").alias("shorter"))
            answers = stored(answers.join(again, "sha", "left").withColumn("clean_text", F.coalesce("shorter", "clean_text")).drop("shorter"), "benchmark-cuts")
        texts = cut.select("sha", F.col("clean_text").alias("text"))
    # A text that many rows hold is dealt over several tasks.
    spread = answers.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))).withColumnRenamed("sha", "_sha")
    answer = F.struct(
        F.coalesce(F.regexp_count(text, F.lit(_SQL_WORD)), F.lit(0)).cast("long").alias("n_words"),
        F.coalesce("_hit.n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("_hit.items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("_hit.clean_text", F.col(text).cast("binary")).alias("clean_text"),
    )
    joined = keyed.join(spread.select("_sha", "_salt", F.struct("n_hit", "items", "clean_text").alias("_hit")), ["_sha", "_salt"], "left")
    return joined.withColumn("_match", answer).select(*docs.columns, "_match")


def match_items(docs: DataFrame, items: DataFrame, window: int = 10, text: str = "text", item_id: str = "item_id", item_text: str = "text", part_words: int = 250_000) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``items`` and ``clean_text`` to every row.

    Words are lower-cased runs of ASCII letters, digits and non-ASCII
    characters. A word is hit when it lies inside an occurrence of ``window``
    consecutive item words, or of a whole shorter item. ``items`` are the
    sorted ids, as strings, of the items found; items without id count as
    hits only. ``clean_text`` is the text without hit passages, and without
    those that appear where a cut brings their halves together.

    A null text has no words and stays null; items without words match
    nothing; repeated items count once, repeated rows each get their answer.
    Columns of these names are replaced.

    An automaton holds about ``part_words`` item words (a kilobyte each). More
    items are searched in several passes over the texts, with the same result.
    """
    pieces, parts = item_pieces(items, window, part_words, item_id, item_text)
    if parts == 1:
        found = _match_all(docs, _automaton(pieces, 0, window), text)
    else:
        found = _match_in_parts(docs, pieces, parts, window, text)
    columns = {c: F.col("_match")[c] for c in ("n_words", "n_hit", "items")}
    return found.withColumns(columns | {"clean_text": F.col("_match")["clean_text"].cast("string")}).drop("_match")


def remove_items(docs: DataFrame, items: DataFrame, window: int = 10, max_share: float = 0.5, text: str = "text") -> DataFrame:
    """Cut benchmark passages out of texts; keep the columns of ``docs``.

    Documents with more than ``max_share`` of their words in such passages go
    altogether. Rows without a passage stay exactly as they are, null texts
    included.
    """
    found = match_items(docs.select(F.struct("*").alias("_row"), F.col(text).alias("_text")), items, window, "_text")
    kept = found.where(F.col("n_hit") <= F.col("n_words") * F.lit(max_share))
    return kept.select(*[
        F.when(F.col("n_hit") > 0, F.col("clean_text")).otherwise(F.col("_row")[c]).alias(c) if c == text else F.col("_row")[c].alias(c)
        for c in docs.columns
    ])
