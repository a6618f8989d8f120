"""Learnt operators by held-out accuracy, and search against brute force."""

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import main_text, queries
from tallyhouse.llm.page_layouts import MAIN, made_page
from tallyhouse.llm.toxicity import drop_toxic, learn_toxicity, score_toxicity, shares_of_copies, train
from tallyhouse.llm.vector_search import numbered, top_k

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_languages_of_held_out_documents(spark):
    found = queries.document_languages(spark, FOLDER).where("held_out").join(spark.read.parquet(f"{FOLDER}/documents.parquet"), "doc_id").where("text rlike '[a-z]'")
    assert found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("double"))).first()[0] > 0.99


def test_toxicity_of_held_out_documents(spark):
    found = queries.document_toxicity(spark, FOLDER).where("held_out").join(spark.read.parquet(f"{FOLDER}/labels.parquet"), "doc_id")
    assert found.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("double"))).first()[0] > 0.97


def test_toxicity_learns_from_few_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = queries.document_toxicity(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("toxic = 1").cache()
    assert found.where("not held_out").agg(F.avg("predicted")).first()[0] > 0.9
    assert found.where("held_out").agg(F.avg("predicted")).first()[0] > 0.7


def test_toxicity_reads_only_its_own_columns(spark):
    # made up for the test: columns named like those the training uses
    rows = [(i, t, "x", 5, None) for i, t in enumerate(["you blockhead", "a fine day", None, "", "blockhead " * 5000])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string, l_id int, id string")
    labels = spark.createDataFrame([(0, 1, 7), (1, 0, 7), (4, 1, 7), (9, 1, 7)], "doc_id long, toxic int, label int")
    model = learn_toxicity(docs, labels)
    assert score_toxicity(docs, model).count() == 5 and drop_toxic(docs, model).columns == docs.columns
    assert score_toxicity(docs.limit(0), model).count() == drop_toxic(docs.limit(0), model).count() == 0


def test_toxicity_sees_misspelt_words(spark):
    # made up for the test
    rng = np.random.default_rng(2)
    filler = ["".join(rng.choice(list("aeiourstln"), 5)) for _ in range(300)]
    toxic = [(i, " ".join([*rng.choice(filler, 12), "blockhead", *rng.choice(filler, 9)]), 1) for i in range(150)]
    clean = [(200 + i, " ".join(rng.choice(filler, 22)), 0) for i in range(150)]
    docs = spark.createDataFrame(toxic + clean, "doc_id long, text string, toxic int")
    model = learn_toxicity(docs.drop("toxic"), docs.drop("text"))
    scores = model.scores(pa.array(["what a blokhead he is", "what a fine day it is", "", None]))
    assert scores[0] > 0.5 > scores[1] and scores[2] == scores[3]
    left = drop_toxic(docs.withColumn("score", F.lit("clash")), model)
    assert left.columns == [*docs.columns, "score"] and {r.toxic for r in left.collect()} == {0}
    nothing = learn_toxicity(docs.drop("toxic"), docs.drop("text").limit(0))
    assert nothing.scores(pa.array(["anything"]))[0] < 0.5


def made_up_words(rng, n):
    return ["".join(rng.choice(list("abcdefghiklmnoprstuvw"), rng.integers(4, 10))) for _ in range(n)]


def test_toxicity_learns_from_texts_with_a_common_passage():
    # made up for the test
    rng = np.random.default_rng(4)
    filler = made_up_words(rng, 2000)
    passage = " ".join(rng.choice(filler, 50))
    texts = [" ".join([passage, *rng.choice(filler, 200), *["blockhead"] * 4 * label]) for label in (0, 1) for _ in range(150)]
    labels = np.repeat([0, 1], 150)
    model = train(pa.array(texts[:100] + texts[150:250]), np.repeat([0, 1], 100), np.ones(200))
    unseen = texts[100:150] + texts[250:]
    assert np.mean((model.scores(pa.array(unseen)) >= 0.5) == np.repeat([0, 1], 50)) > 0.95
    assert (shares_of_copies(pa.array(texts), labels) == 1).all()


def test_toxicity_learns_insults_that_are_rare_each():
    # made up for the test; each insult stands in about 1.3% of the toxic texts
    rng = np.random.default_rng(5)
    filler, insults = made_up_words(rng, 2000), made_up_words(rng, 230)
    texts = [" ".join([*rng.choice(filler, 60), *rng.choice(insults, 3 * label)]) for label in (0, 1) for _ in range(1000)]
    labels = np.repeat([0, 1], 1000)
    held_out = np.arange(2000) % 5 == 0
    model = train(pa.array(texts).filter(pa.array(~held_out)), labels[~held_out], np.ones(1600))
    predicted = model.scores(pa.array(texts).filter(pa.array(held_out))) >= 0.5
    assert np.mean(predicted == labels[held_out]) > 0.9


def test_toxicity_leaves_no_word_of_toxic_texts_out():
    # made up for the test; the other words have none of these letters
    rng = np.random.default_rng(8)
    filler, insults = made_up_words(rng, 20000), ["".join(rng.choice(list("jqxyz"), 8)) for _ in range(60)]
    texts = [" ".join([*rng.choice(filler, 100), *[insults[(k + i) % 60] for i in range(4 * label)]]) for label in (0, 1) for k in range(120)]
    model = train(pa.array(texts), np.repeat([0, 1], 120), np.ones(240))
    assert model.scores(pa.array(insults)).min() > model.scores(pa.array([""]))[0]


def test_copies_of_one_label_count_as_one_text():
    # made up for the test
    words = made_up_words(np.random.default_rng(6), 100)
    text, longer, half = " ".join(words), " ".join([*words, "end"]), " ".join(words[:50])
    texts, labels = [text, longer, text, half, text, "", None, ""], np.array([0, 0, 0, 0, 1, 1, 1, 0])
    assert shares_of_copies(pa.array(texts), labels).tolist() == [1 / 3, 1 / 3, 1 / 3, 1, 1, 0.5, 0.5, 1]


def test_toxicity_reads_a_repeated_document_once(spark, monkeypatch):
    # made up for the test
    docs = spark.createDataFrame([(1, "one")] * 500 + [(1, "other"), (2, "one"), (3, None), (4, "no label")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 0)], "doc_id long, toxic int")
    read = []
    monkeypatch.setattr("tallyhouse.llm.toxicity.train", lambda texts, label, weights: read.extend(zip(texts.to_pylist(), label.tolist(), weights.tolist(), strict=True)))
    learn_toxicity(docs, labels)
    assert read == [("one", 0, 1.0), ("one", 1, 0.5), ("other", 1, 0.5), (None, 0, 1.0)]


@pytest.mark.parametrize("block", [7, 8192])
def test_top_k_against_all_scores(spark, monkeypatch, block):
    monkeypatch.setattr("tallyhouse.llm.vector_search.VECTORS", block)
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.normal(0, 0.2, 6)]) for i in range(60)]
    rows += [(100 + i, rows[0][1]) for i in range(15)] + [rows[5], (200, None), (201, [0.1, None] * 3), (202, [float("nan")] * 6), (203, [float("inf")] * 6), (204, [])]
    vectors = numbered(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = sorted((r.query_id, r["rank"], r.id, r.score) for r in top_k(vectors, vectors.where("id % 5 = 0"), 10).collect())
    good = [(i, np.floor(64 * np.array(v, np.float32).astype(float))) for i, v in rows if i < 200]
    want = []
    for k, (i, q) in enumerate(good):
        if i % 5 == 0:
            best = sorted((-int(q @ v), j) for n, (j, v) in enumerate(good) if n != k)[:10]
            want += [(i, rank, j, -s) for rank, (s, j) in enumerate(best, 1)]
    assert found == sorted(want)


def test_main_text_of_unseen_layouts():
    model, rng = main_text.train_on_layouts(), np.random.default_rng(77)
    pages = [made_page(rng) for _ in range(200)]
    exact = [t.count(MAIN) == p.count(MAIN) == len(t.split()) for p, t in zip(pages, main_text.main_texts(pages, model), strict=True)]
    assert np.mean(exact) > 0.93


def test_main_text_of_odd_pages(spark):
    pages = [
        (1, "<nav><a href=x>Home</a></nav><article><h1>A &amp; B</h1><p>one\n  two<br>three<p>f&uuml;r<script>var t='</p>'</script></article><footer>&copy; x</footer>"),
        (2, None), (3, ""), (4, "<"), (5, "<script>never closed"),
    ]
    df = spark.createDataFrame([(i, None, h) for i, h in pages], "page_id long, url string, html string")
    found = {r.id: r.text for r in main_text.extract_main_text(df, main_text.train_on_layouts()).collect()}
    assert found[1] == "A & B\none two three\nfür"
    assert found[2] == found[3] == found[5] == ""


@pytest.mark.parametrize(("inside", "text"), [
    ("one <noscript><p>Enable scripts</p></noscript>two", "one two"),
    ("one <template><div>part<template>x</template></div> y</template>two", "one two"),
    ("one <svg><g><text>label</text></g></svg>two", "one two"),
    ("one <svg/>two", "one two"),
    ("price <math><mi>x</mi><mo>=</mo><mn>2</mn></math> here", "price x=2 here"),
    ("one <picture><source srcset=a><img src=b></picture> two <x-note>three</x-note>", "one two three"),
    ("one <select><option>a<option>b</select>two", "one two"),
    ("one <button>never closed", "one"),
])
def test_hidden_and_inline_elements(inside, text):
    # made up for the test
    elements = main_text.read_page(f"<article><p>{inside}</p><p>after</p></article>")
    assert [t for e in elements for _, t in e.texts] == [text, "after"]


def test_main_text_of_odd_tables(spark):
    # made up for the test: a very long page, a repeated row and columns named like those of the result
    page = f"<article><h1>Title</h1>{'<p>Some words of the article that go on.</p>' * 20_000}</article>"
    rows = [(1, "u", page, "x"), (1, "u", page, "x"), (2, None, None, None)]
    df, model = spark.createDataFrame(rows, "page_id long, url string, html string, text string"), main_text.train_on_layouts()
    found = {(r.id, r.text.count("\n")) for r in main_text.extract_main_text(df, model).collect()}
    assert found == {(1, 20_000), (2, 0)}
    assert main_text.extract_main_text(df.limit(0), model).count() == 0
