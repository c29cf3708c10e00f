"""Splitting UTF-8 texts into words, and hashing words, inside Python tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

_KEEP = b"0123456789abcdefghijklmnopqrstuvwxyz"
#: A-Z become a-z; every other ASCII character that is no letter or digit becomes a space.
_LETTERS = bytes(
    b if b >= 0x80 or b in _KEEP else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256)
)


def letter_words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return text.translate(_LETTERS).split() if text else []


def spaced_words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs between ASCII white space."""
    return text.lower().split() if text else []


def small_batches[B: (pa.RecordBatch, pa.Array)](batches: Iterator[B], rows: int = 256) -> Iterator[B]:
    """The same rows in smaller batches, so that few texts are Python objects at once."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


class WordHashes(dict):
    """64-bit hashes of words, remembered for words that come again."""

    LIMIT = 100_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))
