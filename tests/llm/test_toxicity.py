"""Toxicity scores: the automaton against edit distances, and held-out accuracy."""

import random

import pytest

from clusterframe.llm.queries import toxic_documents
from clusterframe.llm.toxicity import MisspellingAutomaton, ToxicityModel, allowed_edits, fit_toxicity, score_toxicity
from clusterframe.sources.tables import load_table


def edits(a, b):
    """Wrong, missing, further and swapped letters between two words."""
    d = {(i, j): max(i, j) for i in range(len(a) + 1) for j in range(len(b) + 1) if not i or not j}
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            d[i, j] = min(d[i - 1, j] + 1, d[i, j - 1] + 1, d[i - 1, j - 1] + (a[i - 1] != b[j - 1]))
            if i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
                d[i, j] = min(d[i, j], d[i - 2, j - 2] + 1)
    return d[len(a), len(b)]


def test_automaton_finds_what_edit_distances_find():
    draw = random.Random(3)
    word = lambda letters, low, high: "".join(draw.choice(letters) for _ in range(draw.randint(low, high)))
    for _ in range(150):
        terms = sorted({word("ab", 2, 7) for _ in range(6)})
        automaton = MisspellingAutomaton(terms)
        for looked_up in (word("abc", 0, 8) for _ in range(50)):
            near = [(edits(looked_up, t), t) for t in terms if edits(looked_up, t) <= allowed_edits(t)]
            assert automaton.find(looked_up) == (min(near)[::-1] if near else None)


@pytest.fixture(scope="module")
def model(spark):
    # Invented texts; "grumbold" and "snark" stand for insults.
    rows = [(i, f"plain words number {i} about weather and trains" + (" you grumbold snark" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(80)]
    rows += [(1000 + i, "the same harmless copied text with spark", 0) for i in range(40)] + [(2000, None, 1), (2001, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return fit_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic").union(spark.createDataFrame([(None, 1), (5000, 1), (3, None)], "doc_id long, toxic int")))


def scores(spark, model, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    return [r["score"] for r in score_toxicity(docs, model).orderBy("id").collect()]


def test_terms_misspellings_and_quotations(spark, model):
    assert {"grumbold", "snark"} <= set(model.terms) and not {"weather", "spark"} & set(model.terms)
    about = "a few words about the weather and some trains "
    toxic = ["you grumbold snark", "you grumbodl snark", "Grumb0ld! SNARK"]
    clean = ["", "and a train", 'she said "grumbold" to him', "they called him a grumbold", "„grumbold“ stood on the wall"]
    found = scores(spark, model, [about + end for end in toxic + clean])
    assert min(found[:3]) >= 0.7 > 0.5 > max(found[3:])


def test_abuse_after_a_quotation_still_counts(spark, model):
    both, quoted = scores(spark, model, ['he said "grumbold" once. such a grumbold himself', 'he said "grumbold" once. such a "grumbold" himself'])
    assert both > 0.5 > 0.1 > quoted


def test_odd_texts_have_defined_scores(spark, model):
    none, empty, marks, long, again = scores(spark, model, [None, "", "!? \n", "word " * 200_000, None])
    assert none == empty == marks == again and 0 < long < 0.7


def test_without_labels_nothing_is_known(spark):
    docs = spark.createDataFrame([(1, "grumbold")], "doc_id long, text string")
    for labels in ([], [(1, 0)], [(1, 1)]):
        found = fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert isinstance(found, ToxicityModel) and not found.terms
        assert 0 <= score_toxicity(docs, found).first()["score"] <= 1


def test_held_out_accuracy(spark, data_root):
    data = f"{data_root}/sf0.1"
    found = toxic_documents(spark, data).join(load_table(spark, data, "labels"), "doc_id").where("held_out AND toxic IS NOT NULL")
    counts = {(r["toxic"], r["predicted"]): r["count"] for r in found.groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] / (counts[1, 1] + counts.get((1, 0), 0)) > 0.85
    assert counts.get((0, 1), 0) / counts[0, 0] < 0.01
