"""Fill-in-the-middle examples against plain string operations."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from clusterframe.llm.infilling import example_digest, example_text, fill_in_middle, frame_texts
from clusterframe.llm.queries import infilling_examples
from clusterframe.sources.tables import load_table

TEXTS = [
    None, "", "\n", "\n\n", "one", "one\n", "one\ntwo", "é\nü\n\n漢字\n🙂 end", "has <S> inside\nand more", "x" * 300,
    "\n".join(f"line {i} ü" for i in range(60)), "漢" * 50 + "\n" + "字" * 50 + "\n", "one\ntwo",
]


def expected(key, text, seed=7, rate=100, suffix_first=50):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
    draws = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(d % (len(lines) + 1) for d in draws[:2])
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= rate:
        return len(lines), "plain", None, None, text
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if draws[3] % 100 < suffix_first:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("frame_bytes", [1, 7, 64, 1 << 16])
@pytest.mark.parametrize("rate", [100, 50])
def test_examples_equal_plain_string_operations(spark, frame_bytes, rate):
    rows = [(i + 100 * j, text, i) for i, text in enumerate(TEXTS) for j in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n long")
    framed = frame_texts(docs, frame_bytes=frame_bytes).withColumnRenamed("text", "original")
    made = fill_in_middle(framed, rate=rate)
    found = made.select(
        "doc_id", "original", "n", "form", "prefix_chars", "middle_chars", example_text().alias("text"),
        example_text("output", F.col("form")).alias("restored"), example_digest().alias("digest"),
    ).collect()
    assert len(found) == len(rows)
    for r in found:
        assert tuple(r)[2:7] == expected(r["doc_id"], r["original"], rate=rate)
        assert r["restored"] == (r["original"] or "")
        assert r["digest"] == hashlib.sha256(r["text"].encode()).hexdigest()


def test_frames_count_lines_and_characters(spark):
    text = "ab\ncdé\nf"
    frames = frame_texts(spark.createDataFrame([(text,)], "text string"), frame_bytes=4).first()
    assert [(f["lines"], f["chars"]) for f in frames["frames"]] == [(1, 4), (2, 7), (2, 8)]
    assert frames["n"] == 3 and not frames["marked"]


def test_no_rows(spark):
    assert fill_in_middle(frame_texts(spark.createDataFrame([], "doc_id long, text string"))).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_whole_table(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    texts = {}
    for r in load_table(spark, data, "documents").select("doc_id", "text").collect():
        texts.setdefault(r["doc_id"], []).append(r["text"])
    found = infilling_examples(spark, data).collect()
    assert len(found) == sum(map(len, texts.values()))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for r in found:
        ways = [(*expected(r["doc_id"], t)[:4], sha(expected(r["doc_id"], t)[4]), sha(t or "")) for t in texts[r["doc_id"]]]
        assert tuple(r)[1:] in ways
