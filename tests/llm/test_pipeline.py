"""The corpus pipeline stage by stage, on made-up documents with odd rows."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.test_documents import lower, shingles

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made up for the test: clean and toxic documents, exact and near copies, and odd rows."""
    rng, path = random.Random(6), str(tmp_path_factory.mktemp("corpus"))
    vocabulary = ["".join(rng.choices("abcdefghiklm", k=6)) for _ in range(900)]
    texts = [" ".join(rng.choices(vocabulary, k=60)) for _ in range(120)]
    toxic = [" ".join([*rng.choices(vocabulary, k=40), *["pozzuqz"] * 4, *rng.choices(vocabulary, k=20)]) for _ in range(60)]
    copies = [t.upper() for t in texts[:10]] + [t + " end" for t in texts[10:20]]
    odd = [None, "", " \n", "word " * 30_000]
    rows = [(i, t, "en", rng.choice(["a", "a", "b", None]), None if t is None else len(t)) for i, t in enumerate(texts + toxic + copies + odd)]
    rows += [rows[5], (None, "a row without an id", None, "a", 19)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, int(120 <= i < 180)) for i in range(180) if i % 3]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_every_stage_does_its_work(spark, folder):
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = [(r.doc_id, r.text) for r in docs.collect()]
    ids = {i for i, _ in kept["toxicity"]}
    assert not ids & set(range(120, 180)) and len(ids & set(range(120))) > 117
    texts = [lower(t) for _, t in kept["exact_duplicates"]]
    assert Counter(texts) == Counter({lower(t) for _, t in kept["toxicity"]})
    sets = [shingles(t, 5) for _, t in kept["near_duplicates"]]
    assert all(100 * len(a & b) < 80 * len(a | b) for k, a in enumerate(sets) for b in sets[:k] if a and b)
    assert len(sets) == len(texts) - 10
    assert {t for _, t in kept["source_mix"]} <= {t for _, t in kept["near_duplicates"]}


def test_whole_pipeline(spark, folder):
    found = corpus_pipeline.run(spark, folder)
    assert {"doc_id", "sequence_id", "offset", "length"} <= set(found.columns) and found.count() > 100


def test_pipeline_over_an_empty_table(spark, folder, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/labels.parquet").limit(0).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
