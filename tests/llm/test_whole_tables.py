"""The queries on whole small tables, compared with plain Python."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest

from clusterframe.llm import queries as Q
from clusterframe.sources.tables import load_table

LETTERS = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED = re.compile("[^\x20\x09-\x0D]+")
ASCII_LOWER = {i: i + 32 for i in range(65, 91)}


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r["doc_id"]: r["text"] for r in load_table(spark, folder, "documents").collect()}


def words(pattern, text):
    return pattern.findall((text or "").translate(ASCII_LOWER))


def test_languages(spark, folder):
    langs = {r["doc_id"]: r for r in load_table(spark, folder, "documents").collect()}
    rows = Q.document_languages(spark, folder).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(langs)
    tested = right = 0
    for r in rows:
        source = langs[r["doc_id"]]
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0)
        assert 0 <= r["score"] <= 1
        assert (r["lang_pred"] == "und") == (not any(c.isalpha() for c in source["text"] or ""))
        if r["held_out"] and source["lang"] and r["lang_pred"] != "und":
            tested += 1
            right += r["lang_pred"] == source["lang"]
    assert right >= 0.97 * tested > 20


def test_shards(spark, folder, texts):
    rows = Q.document_shards(spark, folder).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    of_text, load, slots = defaultdict(set), Counter(), defaultdict(list)
    for r in rows:
        text = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 8, zlib.crc32(text))
        of_text[text].add(r["shard"])
        load[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert all(len(s) == 1 for s in of_text.values())
    assert set(load) <= set(range(24))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    groups = Counter()
    for text_id, text in texts.items():
        groups[text or ""] += len((text or "").encode()) + 8
    fair = sum(load.values()) / 24
    assert max(load.values()) <= max(max(groups.values()), 1.05 * fair)


def test_benchmark_leaks(spark, folder, texts):
    items = load_table(spark, folder, "benchmark").collect()
    windows = defaultdict(set)
    for r in items:
        w = words(LETTERS, r["text"])
        n = min(10, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            windows[tuple(w[i : i + n])].add(r["item_id"])
    sizes = {len(w) for w in windows}
    found = 0
    for r in Q.benchmark_leaks(spark, folder).collect():
        w = words(LETTERS, texts[r["doc_id"]])
        hit, names = set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if ids := windows.get(tuple(w[i : i + n])):
                    hit.update(range(i, i + n))
                    names |= ids
        joined = ",".join(sorted(map(str, names)))
        assert (r["n_words"], r["n_hit"], r["n_items"]) == (len(w), len(hit), len(names))
        assert r["items_sha256"] == hashlib.sha256(joined.encode()).hexdigest()
        assert r["contaminated"] == bool(hit)
        found += bool(hit)
    assert found


def test_source_mix(spark, folder):
    docs = load_table(spark, folder, "documents").collect()
    size = {r["doc_id"]: len(SPACED.findall(r["text"] or "")) for r in docs}
    by_source = defaultdict(int)
    for r in docs:
        by_source[r["source"]] += size[r["doc_id"]]
    names = sorted(by_source, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, open_, left = {}, set(names), 1.5 * sum(size.values())
    while True:
        part = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        above = {s for s in open_ if part[s] > 2 * by_source[s]}
        if not above:
            target |= part
            break
        for s in above:
            target[s] = 2 * by_source[s]
            left -= target[s]
        open_ -= above
    source = {r["doc_id"]: r["source"] for r in docs}
    rows = Q.source_mix(spark, folder).collect()
    taken, largest = defaultdict(int), defaultdict(int)
    for r in rows:
        s = source[r["doc_id"]]
        assert (r["size"], r["source_size"]) == (size[r["doc_id"]], by_source[s])
        assert r["target"] == pytest.approx(target[s])
        assert 0 <= r["taken"] <= 2 * r["size"]
        taken[s] += r["taken"]
        largest[s] = max(largest[s], r["size"])
    for s in names:
        assert abs(taken[s] - target[s]) <= max(0.02 * target[s], largest[s] / 2)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, Q.source_mix(spark, folder).collect()))


def test_exact_copies(spark, folder, texts):
    groups = defaultdict(list)
    for key, text in texts.items():
        groups[text or ""].append(key)
    want = sorted((k, max(g), len(g), k == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for k in g)
    assert sorted(map(tuple, Q.exact_copies(spark, folder).collect())) == want


def test_similar_documents(spark, folder, texts):
    sets = {}
    for key, text in texts.items():
        w = words(SPACED, text)
        sets[key] = {tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set()
    root = {k: k for k in sets}
    order = sorted((k for k in sets if sets[k]), key=lambda k: len(sets[k]))
    for i, a in enumerate(order):
        for b in order[i + 1 :]:
            if 90 * len(sets[b]) > 100 * len(sets[a]):
                break
            if root[a] != root[b]:
                shared = len(sets[a] & sets[b])
                if 100 * shared >= 90 * (len(sets[a]) + len(sets[b]) - shared):
                    low, high = sorted((root[a], root[b]))
                    root = {k: low if r == high else r for k, r in root.items()}
    want = sorted((k, len(sets[k]), root[k]) for k in sets)
    assert sorted(map(tuple, Q.similar_documents(spark, folder).collect())) == want
    assert any(k != r for k, r in root.items())


def test_license_mentions(spark, folder, texts):
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    for r in Q.license_mentions(spark, folder).collect():
        w = words(LETTERS, texts[r["doc_id"]])
        at = [(i, label) for p, label in phrases.items() for i in range(len(w)) if tuple(w[i : i + len(p)]) == p]
        places = [i for i, _ in at]
        labels = sorted({label for _, label in at})
        assert (r["n_words"], r["n_base"], r["base_labels"]) == (len(w), len(at), ",".join(labels))
        assert (r["first_word"], r["last_word"]) == ((min(places), max(places)) if at else (None, None))
        assert set(labels) <= set(r["labels"].split(",")) | {""}
        assert (r["score"] > 0) == bool(r["labels"]) and r["score"] <= 1


def test_document_tokens(spark, folder, texts):
    rows = Q.document_tokens(spark, folder).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    assert all((r["n_tokens"] == 0) == (not texts[r["doc_id"]]) for r in rows)


def test_quality_language(spark, folder, texts):
    rows = Q.quality_language(spark, folder).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)


def test_page_verdicts(spark, folder):
    rules = {("com", "/"): "allow", ("example.com", "/en/"): "block", ("www.example.com", "/en/"): "allow", ("net", "/es/"): "block", ("net", "/fr/"): "block"}
    urls = {r["page_id"]: r["url"] for r in load_table(spark, folder, "pages").collect()}
    rows = Q.page_verdicts(spark, folder).collect()
    assert len(rows) == len(urls)
    for r in rows:
        found = re.match("(?s).*?://([^/?#]*)([^?#]*)", urls[r["page_id"]] or "")
        host, path = (found[1].translate(ASCII_LOWER), found[2]) if found else ("", "")
        fits = [(len(h + p), h + p, v) for (h, p), v in rules.items() if ("." + host).endswith("." + h) and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == (host, path, rule, verdict)
