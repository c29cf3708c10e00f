"""Operators on small made-up tables: empty ones, nulls, empty and very long
texts, ties, repeated rows and extra columns with the operators' own names."""

import math
import random
import struct
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clusterframe.llm.benchmark import match_items, remove_items
from clusterframe.llm.copies import find_copies
from clusterframe.llm.domain import score_domain
from clusterframe.llm.language import fair_limit, fit_languages, identify_language
from clusterframe.llm.licenses import Template, scan_licenses
from clusterframe.llm.mixing import mix_sources
from clusterframe.llm.shards import pack, shard_documents
from clusterframe.llm.similar import CommonShingles, find_links, link_similar
from clusterframe.llm.tokens import PieceCounter, count_tokens, piece_scores
from clusterframe.llm.urls import judge_urls, rule_keys, url_host, url_path

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
#: Names that operators use for their results or inside.
CLASHES = ["key", "size", "shard", "slot", "score", "sign", "cell", "n", "word", "root", "copies", "target", "items", "host", "rule", "n_words", "labels", "lang_pred", "n_tokens"]

LONG = "one very long text says the mit license again and again " * 20_000
ROWS = [
    (1, "the cat sat on the mat and the dog slept", "en", "a", 40),
    (2, "le chat est sur la table et le chien dort", "fr", None, 41),
    (3, None, None, "a", None),
    (4, "", "en", "b", 0),
    (5, "  \t\n ", None, "b", 5),
    (6, "12 -- 34", "fr", None, 8),
    (7, LONG, "en", "b", len(LONG)),
    (8, LONG, "en", "b", len(LONG)),
    (8, LONG, "en", "b", len(LONG)),
    (None, "the cat sat on the mat and the dog slept", None, None, None),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).withColumns({c: F.lit("x") for c in CLASHES})


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def operators(spark):
    items = spark.createDataFrame([("i1", "the mit license again and again one very long text says"), (None, None), ("i2", "")], "item_id STRING, text STRING")
    return {
        "language": lambda d: identify_language(d, fit_languages(d)),
        "shards": lambda d: shard_documents(d, 3),
        "benchmark": lambda d: match_items(d, items),
        "mix": mix_sources,
        "copies": find_copies,
        "similar": link_similar,
        "domain": lambda d: score_domain(d, d.where("lang = 'en'").select("doc_id")),
        "licenses": scan_licenses,
        "tokens": lambda d: count_tokens(d, {"▁the": -1.0, "▁": -2.0, "a": -3.0}),
        "urls": lambda d: judge_urls(d.withColumn("url", F.concat(F.lit("http://"), "text")), ["com/"], ["net/"]),
    }


NAMES = ["language", "shards", "benchmark", "mix", "copies", "similar", "domain", "licenses", "tokens", "urls"]


@pytest.mark.parametrize("name", NAMES)
def test_one_row_for_each_row(spark, docs, name):
    got = [r["doc_id"] for r in operators(spark)[name](docs).collect()]
    assert sorted(got, key=str) == sorted([r[0] for r in ROWS], key=str)


@pytest.mark.parametrize("name", NAMES)
def test_empty_table(spark, empty, name):
    assert operators(spark)[name](empty).collect() == []


def test_defined_answers_for_missing_texts(spark, docs):
    ops = operators(spark)
    by_id = lambda rows: {r["doc_id"]: r for r in rows}
    langs = by_id(ops["language"](docs).collect())
    assert [langs[i]["lang_pred"] for i in (3, 4, 5, 6)] == ["und"] * 4 and langs[3]["score"] == 0
    hits = by_id(ops["benchmark"](docs).collect())
    assert hits[3]["clean_text"] is None and hits[4]["n_words"] == 0 and hits[7]["items"] == ["i1"]
    similar = by_id(ops["similar"](docs).collect())
    assert [similar[i]["component_id"] for i in (3, 4, 5, 7, 8)] == [3, 4, 5, 7, 7]
    assert similar[None]["component_id"] == 1
    copies = by_id(ops["copies"](docs).collect())
    assert (copies[7]["keep_id"], copies[7]["group_size"], copies[3]["keep_id"]) == (8, 3, 4)
    found = by_id(ops["licenses"](docs).collect())
    assert found[7]["n_base"] == 20_000 and found[3]["score"] == 0


def test_benchmark_passages_are_cut_and_the_rest_stays(spark):
    passage = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"
    kept = " ".join(f"word{i}" for i in range(40))
    rows = [(1, f"{kept}. {passage.upper()}! {kept}"), (2, kept), (3, passage), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    items = spark.createDataFrame([("q", passage)], "item_id STRING, text STRING")
    got = {r["doc_id"]: r["text"] for r in remove_items(docs, items).collect()}
    assert got == {1: f"{kept}. ! {kept}", 2: kept, 4: None}


@pytest.mark.parametrize("part_words", [250_000, 64])
def test_passages_equal_a_plain_search(spark, part_words):
    """Also with items in several parts, and longer than a part."""
    random.seed(6)
    draw = lambda n: [random.choice("abcdé") for _ in range(n)]
    items = [(f"i{i}", draw(random.choice([2, 6, 8, 150]))) for i in range(8)] + [("none", []), (None, draw(7))]
    texts = {i: draw(random.randrange(80)) for i in range(60)}
    windows = {(tuple(w[i : i + 6]), name) for name, w in items if w for i in range(max(1, len(w) - 5))}

    def hits(words):
        at = [(i, len(w), name) for w, name in windows for i in range(len(words) - len(w) + 1) if tuple(words[i : i + len(w)]) == w]
        return {i for start, n, _ in at for i in range(start, start + n)}, {name for *_, name in at} - {None}

    rows = [(i, " ".join(w).upper().replace("É", "é")) for i, w in texts.items()]
    docs = spark.createDataFrame([*rows, *rows[:30], (None, None)], "doc_id BIGINT, text STRING").repartition(3)
    table = spark.createDataFrame([(name, " ".join(w)) for name, w in items * 2], "item_id STRING, text STRING")
    got = match_items(docs, table, window=6, part_words=part_words).collect()
    assert Counter(r["doc_id"] for r in got) == Counter([*texts, *list(texts)[:30], None])
    for r in got:
        words = texts.get(r["doc_id"], [])
        hit, names = hits(words)
        assert (r["n_words"], r["n_hit"], r["items"]) == (len(words), len(hit), sorted(names))
        left = (r["clean_text"] or "").lower().split()
        assert not hits(left)[0] and (r["clean_text"] == r["text"]) == (not hit)


@pytest.mark.parametrize("part_words", [250_000, 16])
def test_no_passage_appears_where_one_is_cut(spark, part_words):
    passage = [f"p{i}" for i in range(10)]
    docs = spark.createDataFrame([(" ".join(["before", *passage[:5], *passage, *passage[5:], "after"]),)], "text STRING")
    items = spark.createDataFrame([("q", " ".join(passage)), ("r", " ".join(f"r{i}" for i in range(40)))], "item_id STRING, text STRING")
    row = match_items(docs, items, part_words=part_words).first()
    assert row["n_hit"] == 10 and row["clean_text"].split() == ["before", "after"]


def test_links_equal_all_pairs():
    random.seed(3)
    for _ in range(30):
        sets = []
        for _ in range(12):
            base = random.choice(sets) if sets and random.random() < 0.7 else np.array([], np.uint64)
            sets.append(np.unique(np.concatenate([base[random.randrange(3):], np.array([random.randrange(60) for _ in range(random.randrange(1, 4))], np.uint64)])))
        root = list(range(len(sets)))
        for a in range(len(sets)):
            for b in range(a):
                shared = len(np.intersect1d(sets[a], sets[b]))
                if 100 * shared >= 80 * (len(sets[a]) + len(sets[b]) - shared):
                    low, high = sorted((root[a], root[b]))
                    root = [low if r == high else r for r in root]
        found = list(range(len(sets)))
        for a, b in find_links(list(range(len(sets))), sets, 80):
            low, high = sorted((found[a], found[b]))
            found = [low if r == high else r for r in found]
        assert found == root


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_a_signature(percent):
    draw, compared = np.random.default_rng(3), 0
    # Any levels will do, as long as no shared shingle counts as unique.
    everything, some = np.full(64, 2**64 - 1, np.uint64), draw.integers(0, 2**64, (2, 64), dtype=np.uint64)
    common = CommonShingles(64 * 64, [everything, *some])
    for size in np.exp(draw.uniform(1, 8, 1500)).astype(int):
        whole = np.unique(draw.integers(0, 2**64, size, dtype=np.uint64))
        kept = draw.permutation(whole)[draw.integers(0, size * (100 - percent) // 100 + 1):]
        added = draw.integers(0, 2**64, max(0, len(kept) * 100 // percent - size), dtype=np.uint64)
        other = np.unique(np.concatenate([kept, added]))
        if 100 * len(kept) >= percent * (len(whole) + len(added)) and len(other) + len(whole) > 2 * len(kept):
            compared += 1
            assert len(np.intersect1d(common.signatures(whole, percent), common.signatures(other, percent)))
    assert compared > 500


def test_near_copies_leave_the_pipeline(spark, data_root):
    words = [f"w{i}" for i in range(100)]
    near, far = words.copy(), words.copy()
    near[30] = near[60] = "other"
    far[20] = far[50] = far[80] = "other"
    rows = [(1, " ".join(words)), (2, " ".join(near)), (3, " ".join(far)), (4, None), (5, None)]
    kept = corpus_pipeline.one_of_similar(spark, spark.createDataFrame(rows, "doc_id long, text string"), data_root)
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3, 4, 5]


def test_large_clusters_are_searched_in_parts(spark):
    words = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join([*words, f"end{i}"])) for i in range(40)] + [(99, " ".join(words[::-1]))]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    for block in (4_000_000, 300):
        got = {r["doc_id"]: r["component_id"] for r in link_similar(docs, block=block).collect()}
        assert got == {i: 0 for i in range(40)} | {99: 99}


def test_packing_is_tight():
    random.seed(5)
    sizes = [random.randrange(1, 1000) for _ in range(500)]
    load = np.bincount(pack(sizes, 7), weights=sizes, minlength=7)
    assert load.max() <= 1.01 * sum(sizes) / 7
    assert len(set(pack([5, 5, 5], 24))) == 3 and pack([], 4) == []


def test_shards_hold_the_documents(spark, docs):
    got = shard_documents(docs, 3)
    assert set(got.columns) == {*docs.columns, "text_crc32"}
    columns = ["doc_id", "text", "lang", "source", "n_chars"]
    assert sorted(map(tuple, got.select(columns).collect()), key=str) == sorted(ROWS, key=str)
    slots = sorted((r["shard"], r["slot"]) for r in got.select("shard", "slot").collect())
    assert len(set(slots)) == len(ROWS) and all(s == 0 or (k, s - 1) in slots for k, s in slots)


def test_many_shards_are_even(spark):
    docs = spark.range(60_000).select(F.col("id").alias("doc_id"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    load = [r["count"] for r in shard_documents(docs, 500).groupBy("shard").count().collect()]
    assert len(load) == 500 and max(load) <= 1.1 * 120


def test_rare_languages_stay_in_the_sample(spark):
    rows = [(i, "the same old words", "en") for i in range(3000)] + [(i, f"le chat noir {i}", "fr") for i in range(3000, 4000)]
    rows += [(i, f"żółta gęś {i}", "pl") for i in range(4000, 4020)]
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), sample_rows=300)
    assert model.langs == ["en", "fr", "pl"] and np.exp(model.prior) == pytest.approx(np.array([3000, 1000, 20]) / 4020)
    assert model.score(["gęś żółta", "chat noir", "old words", "12", None])[0] == ["pl", "fr", "en", "und", "und"]
    assert fair_limit([3000, 1000, 20], 300) == 140 and fair_limit([100, 200], 300) == math.inf and fair_limit([], 5) == math.inf


def test_scores_equal_plain_naive_bayes(spark):
    rows = [(1, "abca", "x"), (2, "bcb", "x"), (3, "cab ab", "y"), (4, "", "y"), (5, "aaa", "y")]
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))

    def grams(text):
        return Counter(text[i : i + n] for n in (1, 2, 3) for i in range(len(text) - n + 1))

    seen = {lang: sum((grams(t) for _, t, own in rows if own == lang), Counter()) for lang in "xy"}
    for text in ("abcb", "aab ca", "zz"):
        total = [math.log(share) + sum(n * math.log((seen[lang][g] + 0.5) / (seen[lang].total() + 0.5 * (1 << 16))) for g, n in grams(text).items()) for lang, share in (("x", 0.4), ("y", 0.6))]
        names, scores = model.score([text])
        assert names == ["xy"[total[1] > total[0]]] and scores[0] == pytest.approx(1 / (1 + math.exp(-abs(total[1] - total[0]))), rel=1e-4)


def best_count(text, scores, unknown):
    """Pieces of the best path, longest last piece first among equals."""
    best = [(0.0, 0)]
    for end in range(1, len(text) + 1):
        options = []
        for start in range(end):
            piece = text[start:end]
            if piece in scores:
                options.append((best[start][0] + scores[piece], -start, best[start][1] + 1))
            elif end - start == 1:
                options.append((best[start][0] + unknown, -start, best[start][1] + len(piece.encode())))
        top = max(o[0] for o in options)
        best.append(next((s, n) for s, at, n in sorted(options, key=lambda o: -o[1]) if s == top))
    return best[-1][1]


def test_token_counts_equal_a_plain_search():
    random.seed(1)
    for _ in range(40):
        pieces = {"▁": -4.0} | {"".join(random.choices("ab▁é", k=random.randrange(1, 5))): -float(random.randrange(1, 6)) for _ in range(12)}
        counter = PieceCounter(pieces)
        for letters in ("abcé", "abcé  "):
            text = "".join(random.choices(letters, k=15))
            assert counter.count(text) == best_count("▁" + text.replace(" ", "▁"), pieces, counter.unknown)


def test_runs_of_spaces_are_one_token():
    counter = PieceCounter({"▁": -3.0, "▁" * 4: -4.0, "▁" * 16: -5.0, "▁total": -6.0, "▁sum": -6.0, "sum": -7.0})
    assert counter.count("total" + " " * 17 + "sum") == 3
    assert counter.count(" total") == 2 and counter.count("    sum") == 2


def vocabulary_file(pieces):
    """A made-up unigram vocabulary in the tokenizer library's file format."""
    def field(number, value):
        if isinstance(value, float):
            return bytes([number << 3 | 5]) + struct.pack("<f", value)
        head, body = (number << 3 | 2, value) if isinstance(value, bytes) else (number << 3, b"")
        varint = lambda n: bytes([n]) if n < 128 else bytes([n & 127 | 128]) + varint(n >> 7)
        return varint(head) + varint(len(value) if isinstance(value, bytes) else value) + body

    entry = lambda piece, score, kind: field(1, field(1, piece.encode()) + field(2, score) + field(3, kind))
    listed = [entry("<unk>", 0.0, 2), *(entry(f"<0x{i:02X}>", 0.0, 6) for i in range(256)), *(entry(p, s, 1) for p, s in pieces.items())]
    return b"".join(listed) + field(2, field(3, 1) + field(35, 1)) + field(3, field(1, b"identity") + field(3, 1) + field(4, 0) + field(5, 1))


def test_counts_of_a_unigram_vocabulary_equal_the_tokenizer(scratch):
    sentencepiece = pytest.importorskip("sentencepiece")
    random.seed(8)
    pieces = {"▁": -4.5} | {"".join(random.choices("abc▁é", k=random.randrange(1, 5))): -random.uniform(1, 9) for _ in range(60)}
    path = f"{scratch}/unigram.model"
    with open(path, "wb") as file:
        file.write(vocabulary_file(pieces))
    tokenizer, counter = sentencepiece.SentencePieceProcessor(model_file=path), PieceCounter(piece_scores(path))
    for _ in range(300):
        text = "".join(random.choices("aabbcc é", k=random.randrange(1, 60)))
        assert counter.count(text) == len(tokenizer.encode(text)), text


def test_licences_equal_a_plain_search(spark):
    random.seed(9)
    draw = lambda n: [random.choice("abcdefgh") for _ in range(n)]
    listed = []
    for i in range(300):
        words = draw(random.randrange(3, 9))
        first = random.randrange(len(words) - 2)
        listed.append((f"l{i % 90}", words, first, random.randrange(first + 1, len(words) + 1)))
    texts = [draw(random.randrange(60)) for _ in range(60)]
    templates = [Template(label, " ".join(w), " ".join(w[a:b])) for label, w, a, b in listed]
    docs = spark.createDataFrame([(i, ", ".join(t).upper()) for i, t in enumerate(texts)], "doc_id BIGINT, text STRING")
    for row in scan_licenses(docs, tuple(templates[:20]), tuple(templates[20:])).collect():
        text, base, labels, best = texts[row["doc_id"]], [], set(), 0
        for n, (label, words, _, _) in enumerate(listed):
            key = templates[n].key.split()
            offset = next(i for i in range(len(words)) if words[i : i + len(key)] == key)
            for at in range(len(text) - len(key) + 1):
                if text[at : at + len(key)] == key:
                    start = at - offset
                    labels.add(label)
                    base += [(start, label)] if n < 20 else []
                    best = max(best, sum(0 <= start + i < len(text) and text[start + i] == w for i, w in enumerate(words)) / len(words))
        places = [start for start, _ in base]
        assert (row["n_base"], row["first_word"], row["last_word"]) == (len(base), min(places, default=None), max(places, default=None))
        assert row["base_labels"] == ",".join(sorted({label for _, label in base})) and row["labels"] == ",".join(sorted(labels))
        assert row["score"] == pytest.approx(best)


def test_notices_are_found_by_any_rare_word(spark):
    own = Template("acme", "All rights reserved by ACME.", "rights reserved by acme")
    docs = spark.createDataFrame([("(c) all RIGHTS reserved, by Acme",), ("all rights reserved",)], "text STRING")
    assert [r["labels"] for r in scan_licenses(docs, notices=(own,)).collect()] == ["acme", ""]


def test_long_urls_have_few_keys(spark):
    deep, wide = "http://a.net/x/" + "y/" * 4000, "http://" + "a." * 4000 + "net/x/"
    urls = spark.createDataFrame([(deep,), (wide,), ("http://net/",)], "url STRING")
    assert [r["rule"] for r in judge_urls(urls, [], ["net/x/"]).collect()] == ["net/x/", "net/x/", None]
    keys = urls.select(F.size(rule_keys(url_host(F.col("url")), url_path(F.col("url")), 2, 2)).alias("n"))
    assert [r["n"] for r in keys.collect()] == [4, 4, 1]


def test_domain_prefers_its_own_words(spark):
    random.seed(2)
    say = lambda words: " ".join(random.choices(words, k=60))
    sea, law = [f"sea{i}" for i in range(30)], [f"law{i}" for i in range(30)]
    rows = [(i, say(sea if i % 2 else law)) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    target = spark.createDataFrame([(i,) for i in range(1, 100, 2)], "doc_id BIGINT")
    score = {r["doc_id"]: r["score"] for r in score_domain(docs, target).collect()}
    held_out = range(100, 200)
    assert max(score[i] for i in held_out if i % 2) < min(score[i] for i in held_out if not i % 2)
    assert all(math.isfinite(s) for s in score.values())


def test_domain_counts_every_word_and_pair(spark):
    random.seed(4)
    texts = [[f"w{int(10 ** random.uniform(0, 8))}" for _ in range(random.randrange(300))] for _ in range(300)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id BIGINT, text STRING").repartition(3)
    target = spark.range(0, 300, 3).withColumnRenamed("id", "doc_id")
    counts = [(Counter(w for t in part for w in t), Counter(p for t in part for p in zip(t, t[1:]))) for part in (texts, texts[::3])]
    distinct, size = len(counts[0][0]) + 1, counts[1][0].total()
    assert distinct > 20_000

    def loss(text, model, scale, own):
        word, pair = ({k: max(0, (c[k] - own * n) * scale) for k, n in Counter(of).items()} for c, of in zip(model, (text, zip(text, text[1:]))))
        single = {w: (n + 1) / (size - own * scale * len(text) + distinct) for w, n in word.items()}
        rest = sum(math.log((pair[a, b] + 2 * single[b]) / (max(word[a], pair[a, b]) + 2)) for a, b in zip(text, text[1:]))
        return -(math.log(single[text[0]]) + rest) / len(text)

    for chunk_words in (1 << 22, 5000):
        for row in score_domain(docs, target, chunk_words=chunk_words).collect():
            i, text = row["doc_id"], texts[row["doc_id"]]
            assert row["n_words"] == len(text)
            if text:
                assert row["loss_corpus"] == pytest.approx(loss(text, counts[0], size / counts[0][0].total(), 1))
                assert row["loss_target"] == pytest.approx(loss(text, counts[1], 1, int(i % 3 == 0)))


def test_pipeline_stages_on_odd_rows(spark, data_root, docs, empty):
    for table in (docs, empty):
        kept = table.select(*SCHEMA.replace(",", "").split()[::2], "key", "size")
        for name, stage in corpus_pipeline.STAGES:
            columns, kept = kept.columns, stage(spark, kept, f"{data_root}/sf0.001")
            if name != "shards":
                assert kept.columns == columns
        rows = kept.collect()
        assert (table is docs) == bool(rows)


def test_pipeline_deals_cleaned_documents_to_shards(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    got = corpus_pipeline.run(spark, folder)
    assert set(got.columns) == {*docs.columns, "size", "text_crc32", "shard", "slot"}
    slots = sorted(map(tuple, got.select("shard", "slot").collect()))
    assert len(set(slots)) == len(slots) and {s for s, _ in slots} == set(range(24))
    assert got.join(docs, "doc_id", "left_anti").isEmpty()
    assert got.where("length(text) != n_chars OR lang IS NULL").isEmpty()
    assert match_items(got, spark.read.parquet(f"{folder}/benchmark.parquet")).where("n_hit > 0").isEmpty()
