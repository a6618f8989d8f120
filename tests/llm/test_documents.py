"""Operators over documents against plain Python, on made-up rows with odd cases."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm.exact_duplicates import drop_exact_duplicates, find_exact_duplicates
from tallyhouse.llm.licenses import find_licenses
from tallyhouse.llm.mixing import mix_sources, repeat_documents
from tallyhouse.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tallyhouse.llm.packing import encoder, pack_documents, range_bounds, token_vectors
from tallyhouse.llm.queries import near_duplicate_documents
from tallyhouse.llm.sharding import shard_documents, tree

SCHEMA = "doc_id long, text string, source string, kept string, row_hash string"


def made_rows() -> list[tuple]:
    """Made-up documents: families of near copies, exact copies, and odd texts."""
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdefgé", k=rng.randint(2, 7))) for _ in range(800)]
    texts = []
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.randint(20, 120))
        for edits in (0, 0, 1, 1, 2, 4, 9, 25):
            own = list(base)
            for _ in range(edits):
                own[rng.randrange(len(own))] = rng.choice(vocabulary)
            texts.append(" ".join(own))
    long_text = " ".join(rng.choices(vocabulary, k=30_000))
    texts += [None, "", None, " \n\t ", "one", "ONE", "one two", "İ ı", "x" * 50_000, long_text, long_text.upper().replace("É", "é"), long_text + " end"]
    texts += ["Released under the MIT License.", "mit license mit license", "GNU General Public License and Apache License", "Licensed under CC BY-NC 4.0.", "mit-license", "the licence of mit"]
    rows = [(i, t, rng.choice(["a", "a", "a", "b", "Z", "é", None]), "clash", "clash") for i, t in enumerate(texts)]
    # repeated rows, a repeated id with another text, and rows without an id
    return rows + [rows[3], rows[3], (5, "another text under a used id", "b", None, None), (None, texts[0], "a", None, None), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def rows():
    return made_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("weak_hash", [False, True])
def test_exact_duplicates(docs, rows, weak_hash):
    found = (find_exact_duplicates(docs, chunk_hash=lambda c: F.length(c).cast("long")) if weak_hash else find_exact_duplicates(docs)).collect()
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[hashlib.sha256(lower(text).encode()).hexdigest()].append(i)
    assert len(found) == len(rows)
    kept = Counter()
    for r in found:
        own = groups[r.text_sha256]
        assert r.group_size == len(own)
        assert r.keep_id == max((i for i in own if i is not None), default=None)
        assert not r.kept or r.id == r.keep_id
        kept[r.text_sha256] += r.kept
    assert set(kept) == set(groups) and set(kept.values()) == {1}


def test_dropping_exact_duplicates_keeps_all_columns(docs, rows, empty):
    left = drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    texts = [lower(r.text) for r in left.collect()]
    assert len(texts) == len(set(texts)) == len({lower(r[1]) for r in rows})
    assert drop_exact_duplicates(empty).count() == 0


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    if len(words) < n:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}


@pytest.mark.parametrize(("words", "percent", "block"), [(3, 85, None), (5, 80, None), (3, 85, 4)])
def test_near_duplicates(docs, rows, words, percent, block, monkeypatch):
    if block:
        monkeypatch.setattr("tallyhouse.llm.near_duplicates.BLOCK_SETS", block)
    sets = [shingles(r[1], words) for r in rows]
    parent = list(range(len(rows)))

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                parent[root(a)] = root(b)
    groups = defaultdict(list)
    for k in range(len(rows)):
        groups[root(k)].append(rows[k][0])
    want = Counter()
    for k in range(len(rows)):
        own = groups[root(k)]
        want[rows[k][0], len(sets[k]), min((i for i in own if i is not None), default=None)] += 1
    found = find_near_duplicates(docs, words, percent).collect()
    assert Counter((r.id, r.n_shingles, r.component_id) for r in found) == want
    assert sum(r.kept for r in found) == len(groups)


def test_dropping_near_duplicates_keeps_clean_rows(docs, empty):
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert {"one two", "x" * 50_000} <= {r.text for r in left.collect()}
    assert drop_near_duplicates(empty).count() == 0


def test_mix_reaches_its_targets(docs, rows, empty):
    documents, pieces = (d.collect() for d in mix_sources(docs))
    size = Counter()
    for r in rows:
        size[r[2]] += len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or ""))
    target = {d.source: d.target for d in documents}
    assert {d.source: d.source_size for d in documents} == dict(size)
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert all(target[s] <= 2 * size[s] + 1e-6 for s in size)
    taken, of = Counter(), {d.row: d for d in documents}
    for p in pieces:
        taken[p.row] += p.words
    by_source = Counter()
    for row, n in taken.items():
        assert n <= 2 * of[row].size
        by_source[of[row].source] += n
    assert all(abs(by_source[s] - target[s]) < 1 for s in size)
    open_ = {s: target[s] for s in size if target[s] < 2 * size[s] - 1e-6}
    weight = dict(zip(sorted(size, key=lambda s: (s is None, s or "")), [3, 1, 2, 3, 1], strict=False))
    assert len({round(t / weight[s], 6) for s, t in open_.items()}) <= 1
    assert [d.count() for d in mix_sources(empty)] == [0, 0]


def test_mix_does_not_depend_on_how_rows_are_read(docs):
    def taken(df):
        documents, pieces = mix_sources(df)
        words = pieces.groupBy("row").agg(F.sum("words").alias("words"), F.min("slot").alias("slot"))
        return Counter((r.id, r.text_hash, r.words, r.slot) for r in documents.join(words, "row", "left").collect())

    assert taken(docs) == taken(docs.repartition(3, "text")) == taken(docs.coalesce(1))


def test_repeated_documents_keep_all_columns(docs):
    mixed = repeat_documents(docs)
    assert mixed.columns == docs.columns
    assert max(Counter((r.doc_id, r.text) for r in mixed.collect()).values()) <= 6


def test_packing_round_trip(docs, rows, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = pack_documents(docs, path).collect()
    want = Counter((r[0], tuple(tokenizer.encode(r[1] or "", add_special_tokens=False).ids) + (0,)) for r in rows)
    by_id, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_id[p.id].append(p)
        sequences[p.sequence_id].append((p.offset, p.length))
        assert len(p.ids) == 4 * p.length
    for (i, ids), n in want.items():
        cover = Counter()
        for p in by_id[i]:
            own = tuple(int.from_bytes(p.ids[k : k + 4], "little") for k in range(0, len(p.ids), 4))
            if p.doc_tokens == len(ids) and ids[p.start : p.start + p.length] == own:
                cover.update(range(p.start, p.start + p.length))
        assert set(cover) == set(range(len(ids))) and min(cover.values()) >= n
    assert sum(p.length for p in pieces) == sum(len(ids) * n for (_, ids), n in want.items())
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end == 1024 or end & (end - 1) == 0
    assert pack_documents(empty, path).count() == 0


def test_packing_ranges_hold_equal_tokens(spark):
    # a third of all rows is short and comes first, one key holds a tenth of the tokens
    sizes = [1] * 100 + [20] * 99 + [220] + [19] * 100
    rows = spark.createDataFrame(list(enumerate(sizes)), "key long, tokens long")
    bounds = range_bounds(rows, 500)
    ends = [*bounds, len(sizes)]
    held = [sum(sizes[a:b]) for a, b in zip([0, *bounds], ends, strict=True)]
    assert len(held) == -(-sum(sizes) // 500) and max(held) <= 500 + 220
    assert range_bounds(rows.limit(0), 500) == []


def test_place_on_curve_ignores_length():
    ids = np.random.default_rng(5).integers(1, 50_000, 40).astype(np.uint32)
    both = token_vectors(np.concatenate([ids, np.tile(ids, 200)]), np.array([0, 40]))
    assert np.allclose(both[0], both[1]) and np.isclose(np.linalg.norm(both[0]), 1)


def test_tokens_of_very_long_white_space():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "a" + " \n" * 600_000 + "b"
    assert encoder(Path(path).read_text(encoding="utf-8")).encode(text).tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_near_duplicates_name_their_component(spark, scratch):
    # made up for the test: one document delivered twice, a copy of it, and a row without text
    rows = [(4, "a b c d e"), (4, "a b c d e"), (9, "A b c d e"), (11, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = near_duplicate_documents(spark, scratch).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found) == [(4, 3, 4, True), (4, 3, 4, True), (9, 3, 4, False), (11, 0, 11, True)]


def test_shards(docs, rows, empty):
    found = shard_documents(docs, tree(8), tree(9)).collect()
    assert Counter((r.id, r.size, r.text_crc32) for r in found) == Counter((r[0], len((r[1] or "").encode()) + 1, zlib.crc32((r[1] or "").encode())) for r in rows)
    slots = defaultdict(list)
    shard = {}
    for r in found:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 8)
        assert shard.setdefault(r.id, r.shard) == r.shard
    assert set(slots) == set(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shard_documents(empty, tree(8), tree(9)).count() == 0


def test_licenses(docs, rows, empty):
    phrases = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}
    want = Counter()
    for r in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(r[1]))
        at = [(i, k) for k, p in phrases.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        places = [i for i, _ in at]
        want[r[0], len(words), len(at), min(places, default=None), max(places, default=None), ",".join(sorted({k for _, k in at}))] += 1
    found = find_licenses(docs).collect()
    assert Counter((r.id, r.n_words, r.n_places, r.first_word, r.last_word, r.phrase_labels) for r in found) == want
    by_text = {r[0]: r[1] for r in rows}
    assert {r.labels for r in found if by_text[r.id] == "Licensed under CC BY-NC 4.0."} == {"cc-by-nc"}
    assert all(set(r.phrase_labels.split(",")) <= set(r.labels.split(",")) or not r.phrase_labels for r in found)
    assert find_licenses(empty).count() == 0
