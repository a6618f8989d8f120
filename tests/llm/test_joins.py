"""Manifest, spelling variants and the n-gram join against plain Python, on made-up rows with odd cases."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyhouse.llm.jaccard_join import bitmaps, most_differences, part_keys, similar_documents, size_bands
from tallyhouse.llm.manifest import manifest
from tallyhouse.llm.spelling import LETTERS, LONGEST, Filters, count_words, letters_between, possible_edits, spelling_variants
from tests.llm.test_documents import SCHEMA, lower, made_rows, shingles


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([sha("".join(out[-1][i : i + 8])) for i in range(0, len(out[-1]), 8)])
    return out


@pytest.mark.parametrize("height", [1, 4])
def test_manifest(spark, height):
    # made up for the test: groups of one, eight, nine and over 64 rows, a null group, null ids and repeated rows
    sizes = {None: 9, "a": 1, "é": 8, "z": 9, "Z": 130}
    rows = [(i, g, f"Text {i % 5} é", "clash", "clash") for g, n in sizes.items() for i in range(n)]
    rows += [(3, "Z", "Text 3 é", "clash", "clash"), (None, "Z", None, "clash", "clash"), (None, "Z", "x", "clash", "clash")]
    rows = [(*r, r[2] and lower(r[2]) if (r[0] or 0) % 3 == 0 else r[2]) for r in rows]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, leaf string, root string, new string").repartition(5)
    groups = defaultdict(list)
    for i, g, text, _, _, new in rows:
        groups[g].append((i is not None, i or 0, leaf(i, g, text), i, leaf(i, g, new)))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: levels([own for _, _, own, _, _ in sorted(groups[g], key=lambda x: x[:3])]) for g in order}
    top = levels([trees[g][-1][0] for g in order])
    want = Counter()
    for k, g in enumerate(order):
        for place, (_, _, own, i, new) in enumerate(sorted(groups[g], key=lambda x: x[:3])):
            node, siblings = new, ""
            for tree, at in ((trees[g], place), (top, k)):
                for level in tree[:-1]:
                    first = at - at % 8
                    before, after = "".join(level[first:at]), "".join(level[at + 1 : first + 8])
                    siblings, node, at = siblings + before + after, sha(before + node + after), at // 8
            want[i, own, trees[g][-1][0], top[-1][0], sha(siblings), new, node] += 1
    found = manifest(docs, ["doc_id", "lang", "text"], "lang", "doc_id", {"text": "new"}, height).collect()
    assert Counter((r.id, r.leaf, r.subroot, r.root, r.proof_sha256, r.version[0], r.version[-1]) for r in found) == want


def test_manifest_of_few_rows(spark):
    docs = spark.createDataFrame([(7, None, "é")], "doc_id long, lang string, text string")
    one = manifest(docs, ["doc_id", "text"], "lang", "doc_id").collect()[0]
    assert one.leaf == one.subroot == one.root == leaf(7, "é") and one.version == [one.leaf] and one.proof_sha256 == sha("")
    assert manifest(docs.limit(0), ["doc_id", "text"], "lang", "doc_id").count() == 0


def words_at_one_edit(word):
    letters = [chr(c) for c in LETTERS]
    edits = {word[:i] + c + word[i + 1 :] for i in range(len(word)) for c in ["", *letters]}
    return (edits | {word[:i] + c + word[i:] for i in range(len(word) + 1) for c in letters}) - {word}


@pytest.mark.parametrize("filter_words", [None, 100])
def test_spelling_variants(spark, monkeypatch, filter_words):
    if filter_words:
        monkeypatch.setattr("tallyhouse.llm.spelling.FILTER_WORDS", filter_words)
    # made up for the test: words with misspellings, misspellings of these, and words of one repeated letter
    rng, letters = random.Random(3), [chr(c) for c in LETTERS]
    n = {"aaaaaaa": 500, "aaaaaaaa": 5, "aaaaaaaaa": 3, "b" * 40_000: 40, "b" * 40_001: 2, "ÿÿÿÿÿÿÿ": 20, "ÿÿÿÿÿÿà": 2, "àÿÿÿÿÿÿ": 200}
    for _ in range(150):
        word = "".join(rng.choices(letters, k=rng.randint(7, 12)))
        n[word] = rng.randint(200, 2000)
        for _ in range(4):
            word = rng.choice(sorted(w for w in words_at_one_edit(word) if len(w) >= 7))
            n.setdefault(word, rng.choice([2, 20, 20, 200]))
    near = {w: [x for x in n if abs(len(x) - len(w)) <= 1 and len(w) > 99] if len(w) > 99 else [x for x in words_at_one_edit(w) if x in n] for w in n}
    near = {w: [x for x in own if x != w] for w, own in near.items()}
    form = {}
    for w, own in near.items():
        best = min(own, key=lambda x: (-n[x], x), default=None)
        form[w] = best if best and n[best] >= 10 * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    found = spelling_variants(spark.createDataFrame(list(n.items()), "word string, n long")).collect()
    assert len(found) == len(n) and sum(r.form is not None for r in found) > 100
    for r in found:
        assert (r.n, r.n_near, r.form, r.form_n, r.root) == (n[r.word], len(near[r.word]), form[r.word], n.get(form[r.word]), root(r.word))


def test_letters_are_tried_where_neighbours_allow_them(spark):
    words = ["lantern", "lanterns", "lentern", "pattern", "àntenna", "zzzzzzz"]
    between = letters_between(spark.createDataFrame([(w,) for w in words], "word string").repartition(3))
    seen = {f" {w} "[i : i + 3] for w in words for i in range(len(w))}
    assert between.sum() == len(seen)
    # filters that let every edit through
    filters, filled = Filters(np.zeros(LONGEST + 1, np.int64), np.ones(LONGEST + 1, np.int64), 0, 1), np.full(1, ~np.uint64(0))
    for k, word in enumerate(words):
        cut = {word[:i] + word[i + 1 :] for i in range(len(word))}
        later = {(i, chr(c)) for i in range(len(word)) for c in LETTERS if chr(c) > word[i]}
        put = {word[:i] + c + word[i + 1 :] for i, c in later if f" {word[:i]}{c}{word[i + 1 :]} "[i : i + 3] in seen}
        found = [e for w, e in possible_edits(words, between, filters, filled) if w == k]
        assert set(found) == cut | put and len(found) == len(cut) + len(put)
    assert not letters_between(spark.createDataFrame([], "word string")).any()


def test_words_of_odd_texts(spark):
    rows = made_rows()
    docs = spark.createDataFrame([*rows, (1, "ÉTERNEL éternel2éternel Éternel", None, None, None)], SCHEMA).repartition(3)
    want = Counter(w for r in docs.collect() for w in re.findall("[a-zÀ-ÿ]+", lower(r.text)) if len(w) >= 7)
    assert {r.word: r.n for r in count_words(docs).collect()} == {w: k for w, k in want.items() if k > 1}
    assert spelling_variants(count_words(docs.limit(0))).count() == 0


def test_short_words_never_reach_the_count(spark):
    # deliberately corrupted text, made up for the test: lone bytes of longer characters stand between and beside letters
    texts = [b"abcdefg\xc3 ABCDEFG\x80h", b"\xe2\x82\xc3\xa9bcdefg \xc3\x89bcdefg", "ééébcd éabcdef éabcdef œabcdefg 字abcdefg😀ab×÷defgh ab×÷defgh".encode(), b"", None]
    docs = spark.createDataFrame([(t,) for t in texts], "text binary")
    counted = count_words(docs, min_count=1)
    assert {r.word: r.n for r in counted.collect()} == {"abcdefg": 4, "ébcdefg": 1, "Ébcdefg": 1, "éabcdef": 2, "ab×÷defgh": 2}
    assert {r.word for r in count_words(docs, min_length=0, min_count=1).collect()} >= {"h", "ééébcd"}
    assert "char_length" not in counted._jdf.queryExecution().toString()


@pytest.mark.parametrize(("words", "percent", "tile"), [(3, 90, None), (5, 80, None), (3, 90, 2048), (5, 80, 2048)])
def test_similar_documents(spark, monkeypatch, words, percent, tile):
    if tile:
        monkeypatch.setattr("tallyhouse.llm.jaccard_join.TILE_GRAMS", tile)
        monkeypatch.setattr("tallyhouse.llm.rows.BROADCAST_ROWS", 0)
    rows = made_rows()
    # made up for the test: texts of 8 to 60 words that differ in their last words, so that sizes and overlaps meet every bound
    rng = random.Random(9)
    for base in range(12):
        own = [f"w{base}x{k}" for k in range(60)]
        rows += [(1000 + 100 * base + k, " ".join(own[: rng.randint(8, 60)]), None, None, None) for k in range(20)]
    sets = [shingles(r[1], words) for r in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both) and group[a] != group[b]:
                group = [group[a] if g == group[b] else g for g in group]
    ids = defaultdict(list)
    for g, r in zip(group, rows, strict=True):
        ids[g].append(r[0])
    want = Counter((r[0], len(s), min((i for i in ids[g] if i is not None), default=None)) for r, s, g in zip(rows, sets, group, strict=True))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert Counter(tuple(r) for r in similar_documents(docs, words, percent).collect()) == want
    assert similar_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_a_key(percent):
    rng, bands = np.random.default_rng(3), size_bands(percent)
    for size in [*range(2, 60), 100, 1000, 5000]:
        for _ in range(10):
            grams = np.unique(rng.integers(0, 1 << 63, 3 * size, dtype=np.uint64))
            differences = most_differences(size, percent)
            # as many n-grams fewer, more or others as a similar set can have
            fewer = int(rng.integers(0, differences + 1))
            a, b = grams[:size], np.unique(np.concatenate([grams[fewer:size], grams[size : size + differences - fewer]]))
            common = len(np.intersect1d(a, b))
            if len(b) and differences and 100 * common >= percent * (len(a) + len(b) - common):
                assert set(part_keys(a, bands, percent)) & set(part_keys(b, bands, percent))


def test_bitmaps_bound_the_overlap():
    rng = np.random.default_rng(4)
    sets = [np.unique(rng.integers(0, 300, n, dtype=np.uint64)) for n in (1, 20, 90, 200)]
    bits = bitmaps(sets)
    for a, own in zip(sets, bits, strict=True):
        for b, other in zip(sets, bits, strict=True):
            assert len(a) - int(np.bitwise_count(own & ~other).sum()) >= len(np.intersect1d(a, b))
