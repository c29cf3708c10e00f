"""Fill-in-the-middle examples made from seekable compressed texts.

A text is kept as independent zstandard frames that know how many lines and
characters end before each of them does. To cut a text at a line, only the
frame with that line is decompressed; all others are passed on as they are.
Frames in a row are themselves a valid zstandard stream.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clusterframe.llm.words import small_batches

#: What stands before the prefix, the suffix and the middle of a text.
MARKS = {"prefix": b"<P>", "suffix": b"<S>", "middle": b"<M>"}
#: Order of the parts in each form.
ORDERS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}

FRAMES = "array<struct<lines:long,chars:long,data:binary>>"
_FRAMES = pa.list_(pa.struct([("lines", pa.int64()), ("chars", pa.int64()), ("data", pa.binary())]))
_CONTINUED = bytes(range(0x80, 0xC0))


def count_chars(text: bytes) -> int:
    """Code points in UTF-8 bytes."""
    return len(text.translate(None, _CONTINUED))


def cut_frames(text: bytes, frame_bytes: int, compress) -> list[dict]:
    """Frames of at most ``frame_bytes`` of text each, cut between characters.

    ``lines`` and ``chars`` count the ended lines and the characters up to the
    end of the frame.
    """
    frames, at, lines, chars = [], 0, 0, 0
    while at < len(text):
        end = at + frame_bytes
        while at < end < len(text) and 0x80 <= text[end] < 0xC0:
            end -= 1
        piece = text[at:end] if end > at else text[at : at + frame_bytes]
        at, lines, chars = at + len(piece), lines + piece.count(b"\n"), chars + count_chars(piece)
        frames.append({"lines": lines, "chars": chars, "data": compress(piece)})
    return frames


def frame_texts(docs: DataFrame, text: str = "text", frame_bytes: int = 1 << 16) -> DataFrame:
    """Add the compressed text as ``frames``, its number of lines ``n``, and ``marked``.

    A line ends after its line feed, or with the text. ``marked`` says that
    the text already contains one of the marks that separate parts. A null
    text counts as an empty one: no frames and no lines. Columns of these
    names are replaced.
    """

    @F.arrow_udf(f"frames {FRAMES}, n long")
    def compress(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        packer = zstandard.ZstdCompressor(level=1)
        for batch in small_batches(batches):
            texts = [value or b"" for value in batch.to_pylist()]
            frames = [cut_frames(value, frame_bytes, packer.compress) for value in texts]
            lines = [(own[-1]["lines"] if own else 0) + (not value.endswith(b"\n") and value != b"") for own, value in zip(frames, texts)]
            yield pa.StructArray.from_arrays([pa.array(frames, _FRAMES), pa.array(lines, pa.int64())], ["frames", "n"])

    marked = F.lit(False)
    for mark in MARKS.values():
        marked |= F.coalesce(F.contains(F.col(text), F.lit(mark.decode())), F.lit(False))
    # Marked so that later uses of its fields don't compress twice.
    found = docs.withColumn("_framed", compress.asNondeterministic()(F.col(text).cast("binary")))
    return found.withColumns({"frames": F.col("_framed.frames"), "n": F.col("_framed.n"), "marked": marked}).drop("_framed")


def draws(key: str, seed: int, count: int = 4) -> list[Column]:
    """Repeatable 32-bit whole numbers of a key: groups of eight digits of a SHA-256."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")).cast("binary"), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(count)]


class FrameCutter:
    """Cuts framed texts after a number of lines."""

    def __init__(self):
        self.pack = zstandard.ZstdCompressor(level=1).compress
        self.unpack = zstandard.ZstdDecompressor().decompress

    def cut(self, frames: list[dict], n: int, first: int, second: int) -> tuple[list[list[bytes]], list[int]]:
        """The frames before, between and after two line numbers, and where the cuts fall.

        The places are counted in characters. Frames without a cut inside are
        not decompressed.
        """
        parts: list[list[bytes]] = [[], [], []]
        ends = [frame["lines"] for frame in frames]
        cuts, places = [], []
        for lines in (first, second):
            if lines in (0, n):
                cuts.append((0, 0) if not lines else (len(frames), 0))
                places.append(0 if not lines else frames[-1]["chars"])
                continue
            i = bisect_left(ends, lines)
            text, at = self.unpack(frames[i]["data"]), 0
            for _ in range(lines - (ends[i - 1] if i else 0)):
                at = text.index(b"\n", at) + 1
            cuts.append((i, at))
            places.append((frames[i - 1]["chars"] if i else 0) + count_chars(text[:at]))
        for i, frame in enumerate(frames):
            inside = [at for j, at in cuts if j == i and at]
            number = sum(j < i or (j == i and not at) for j, at in cuts)
            if not inside:
                parts[number].append(frame["data"])
                continue
            text, start = self.unpack(frame["data"]), 0
            for end in [*inside, len(text)]:
                if end > start:
                    parts[number].append(self.pack(text[start:end]))
                number, start = number + 1, end
        return parts, places


def fill_in_middle(framed: DataFrame, key: str = "doc_id", seed: int = 7, rate: int = 100, suffix_first: int = 50) -> DataFrame:
    """Turn texts from ``frame_texts`` into examples with their middle at the end.

    Two line numbers drawn by ``seed`` and key cut a text into prefix, middle
    and suffix, each of which may be empty. ``rate`` percent of the texts are
    changed, of which ``suffix_first`` percent begin with the suffix (form
    ``spm``), the others with the prefix (``psm``). Empty texts and those that
    contain a mark stay ``plain``.

    Adds ``form``, ``prefix_chars`` and ``middle_chars`` (null if plain) and
    ``output``, the example as compressed frames in order; each mark is a frame
    of its own. ``example_text`` and ``example_digest`` read it. Rows with
    equal key and text have equal examples; a null key draws like an empty one.
    """
    fields = {"form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64(), "output": pa.list_(pa.binary())}

    @F.arrow_udf("form string, prefix_chars long, middle_chars long, output array<binary>")
    def rearrange(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        cutter = FrameCutter()
        for columns in batches:
            for at in range(0, len(columns[0]), 256):
                rows = []
                for frames, n, form, first, second in zip(*(c.slice(at, 256).to_pylist() for c in columns)):
                    if form == "plain":
                        rows.append((form, None, None, [frame["data"] for frame in frames]))
                        continue
                    found, (start, end) = cutter.cut(frames, n, min(first, second), max(first, second))
                    named = dict(zip(("prefix", "middle", "suffix"), found))
                    output = [frame for part in ORDERS[form] for frame in (cutter.pack(MARKS[part]), *named[part])]
                    rows.append((form, start, end - start, output))
                yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), fields.values())], list(fields))

    framed = framed.withColumn("_key", F.coalesce(F.col(key).cast("string"), F.lit("")))
    first, second, chosen, order = draws("_key", seed)
    plain = (F.size("frames") == 0) | F.col("marked") | (chosen % 100 >= rate)
    form = F.when(plain, "plain").when(order % 100 < suffix_first, "spm").otherwise("psm")
    cuts = [F.col("n"), form, first % (F.col("n") + 1), second % (F.col("n") + 1)]
    found = framed.withColumn("_example", rearrange.asNondeterministic()(F.col("frames"), *cuts))
    return found.withColumns({c: F.col("_example")[c] for c in fields}).drop("_example", "_key")


def read_frames(output: list[bytes], form: str | None = None) -> Iterator[bytes]:
    """An example's text, frame by frame; with its ``form``, the text it was made from."""
    unpack = zstandard.ZstdDecompressor().decompress
    if form in ORDERS:
        parts, current = {}, []
        for frame in output:
            # Marks are tiny frames; a text with marks in it would have been left plain.
            mark = unpack(frame) if len(frame) < 32 else None
            part = next((name for name, value in MARKS.items() if value == mark), None)
            if part:
                current = parts.setdefault(part, [])
            else:
                current.append(frame)
        output = parts["prefix"] + parts["middle"] + parts["suffix"]
    yield from map(unpack, output)


def example_text(output: Column | str = "output", form: Column | None = None) -> Column:
    """The whole text of an example, or with its ``form`` the text it was made from."""

    @F.arrow_udf("binary")
    def join(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for outputs, forms in batches:
            texts = (b"".join(read_frames(*row)) for row in zip(outputs.to_pylist(), forms.to_pylist()))
            yield pa.array(texts, pa.binary())

    return join(output, F.lit(None).cast("string") if form is None else form).cast("string")


def example_digest(output: Column | str = "output", form: Column | None = None) -> Column:
    """SHA-256 of ``example_text`` in hexadecimal; one frame at a time is decompressed."""

    @F.arrow_udf("string")
    def digest(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for outputs, forms in batches:
            out = []
            for row in zip(outputs.to_pylist(), forms.to_pylist()):
                state = hashlib.sha256()
                for piece in read_frames(*row):
                    state.update(piece)
                out.append(state.hexdigest())
            yield pa.array(out, pa.string())

    return digest(output, F.lit(None).cast("string") if form is None else form)
