"""Counting subword tokens of a unigram vocabulary without producing them."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"


def piece_scores(path: str, offset: int = 300) -> dict[str, float]:
    """Pieces of a SentencePiece vocabulary file with log-probabilities.

    ``path`` is the file. Unigram vocabularies hold log-probabilities, which are
    used as they are. Merge-based ones hold ranks, that is whole numbers, so a
    piece's probability follows Zipf's law with an offset: proportional to
    1 / (rank + ``offset``). With the default the counts of multilingual prose
    are within a few percent of the merges' own. Control and byte pieces never
    match text and are left out.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special = (model.is_control, model.is_byte, model.is_unknown, model.is_unused)
    scores = {i: model.get_score(i) for i in range(len(model)) if not any(test(i) for test in special)}
    if any(score % 1 for score in scores.values()):
        return {model.id_to_piece(i): score for i, score in scores.items()}
    ranked = sorted(scores, key=lambda i: (-scores[i], i))
    return {model.id_to_piece(i): -math.log(rank + offset) for rank, i in enumerate(ranked)}


class PieceCounter:
    """Number of pieces in the best segmentation of a text.

    The best segmentation has the largest sum of scores. Of equal sums the
    one whose last piece is longest wins at every position, as in the
    tokenizers that write such vocabularies. A character without piece costs
    ten less than the lowest score and counts as one token per UTF-8 byte.

    A text is cut before a space unless some piece has that space after the
    same character, so no piece can span a cut: with pieces for runs of
    spaces, a run stays whole, together with the word after it.
    """

    LIMIT = 300_000

    def __init__(self, scores: dict[str, float]):
        self.found = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.found.add_word(piece, (len(piece), score))
        self.found.make_automaton()
        self.unknown = min(scores.values()) - 10.0
        self.known: dict[str, int] = {}
        joined = re.escape("".join(sorted({p[i - 1] for p in scores for i in range(1, len(p)) if p[i] == SPACE})))
        self.cut = re.compile(f"{SPACE}(?<![{joined}]{SPACE})" if joined else SPACE)

    def _word(self, word: str) -> int:
        """Viterbi over the matches, which come by their end, longest first."""
        best, count, end, single = [0.0], [0], 0, False

        def close() -> None:
            """Give the position its unknown-character edge if no one-letter piece ends here."""
            if not single:
                score = best[end - 1] + self.unknown
                if len(best) == end or score > best[end]:
                    del best[end:], count[end:]
                    best.append(score)
                    count.append(count[end - 1] + len(word[end - 1].encode("utf-8", "surrogatepass")))

        for at, (length, score) in self.found.iter(word):
            while end <= at:
                if end:
                    close()
                end, single = end + 1, False
            single |= length == 1
            score += best[end - length]
            if len(best) == end:
                best.append(score)
                count.append(count[end - length] + 1)
            elif score > best[end]:
                best[end], count[end] = score, count[end - length] + 1
        while end <= len(word):
            if end:
                close()
            end, single = end + 1, False
        return count[-1]

    def count(self, text: str | None) -> int:
        """Tokens of a whole text, which gets one more space in front."""
        if not text:
            return 0
        words = self.cut.split(SPACE + text.replace(" ", SPACE))[1:]
        known, total = self.known, 0
        for word in words:
            n = known.get(word)
            if n is None:
                if len(known) >= self.LIMIT:
                    known.clear()
                n = self._word(SPACE + word)
                if len(word) < 200:
                    known[word] = n
            total += n
        return total


def count_tokens(docs: DataFrame, scores: dict[str, float], text: str = "text") -> DataFrame:
    """Add ``n_tokens``, the number of vocabulary pieces in the whole text.

    Null and empty texts have none; equal texts have equal counts. A column of
    this name is replaced. The vocabulary is broadcast; it does not grow with
    the documents.
    """
    sent = docs.sparkSession.sparkContext.broadcast(scores)

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = PieceCounter(sent.value)
        for batch in batches:
            yield pd.Series([counter.count(t if isinstance(t, str) else None) for t in batch], dtype="int64")

    return docs.withColumn("n_tokens", count(F.col(text)))
