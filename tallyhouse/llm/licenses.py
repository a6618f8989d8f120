"""Licence notices in texts, found with a positional index of rare words.

The templates' words are indexed by their position.  A text is searched for
each template's rarest words, rare in the corpus at hand; one that is found
says where the template would start, and the words around it are compared at
their relative positions.  A notice counts when enough of its weight agrees and
its key phrase stands there word for word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.words import LETTER_OR_DIGIT, hash_words


@dataclass(frozen=True)
class Template:
    """``key`` is the part of ``text`` that must stand word for word."""

    label: str
    text: str
    key: str


#: Phrases that name a licence; every place counts.
PHRASES = (Template("mit", "mit license", "mit license"), Template("apache", "apache license", "apache license"), Template("gpl", "general public license", "general public license"))

#: Opening words of common licence notices.
NOTICES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted free of charge"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use in source and binary forms"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee", "permission to use copy modify and or distribute"),
    Template("mpl", "this source code form is subject to the terms of the mozilla public license", "mozilla public license"),
    Template("lgpl", "licensed under the gnu lesser general public license", "lesser general public license"),
    Template("agpl", "licensed under the gnu affero general public license", "affero general public license"),
    Template("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    Template("cc-by", "licensed under cc by 4 0", "cc by 4 0"),
    Template("cc-by", "licensed under a creative commons attribution 4 0 international license", "creative commons attribution 4 0"),
    Template("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Template("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Template("cc-by-nd", "licensed under cc by nd 4 0", "cc by nd"),
)
#: Rarest words of a template that are looked up, and the share of its weight that must agree.
LOOKED_UP, ENOUGH = 3, 0.6


def _hashes(text: str) -> np.ndarray:
    return next(hash_words(pa.array([text]), LETTER_OR_DIGIT)).hashes


def rarities(docs: DataFrame, templates: Sequence[Template], text_col: str = "text") -> dict[int, float]:
    """Inverse document frequency, over all of ``docs``, of every word in the templates."""
    words = np.unique(np.concatenate([_hashes(t.text) for t in templates]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, texts = np.zeros(len(words), np.int64), 0
        for batch in batches:
            for part in hash_words(batch.column(0), LETTER_OR_DIGIT):
                texts += len(part.offsets) - 1
                place = np.minimum(np.searchsorted(words, part.hashes), len(words) - 1)
                at = np.flatnonzero(words[place] == part.hashes)
                text = np.searchsorted(part.offsets, at, side="right")
                total += np.bincount(np.unique(text * len(words) + place[at]) % len(words), minlength=len(words))
        yield pa.record_batch([pa.array(np.arange(len(words) + 1)), pa.array(np.append(total, texts))], ["word", "texts"])

    rows = docs.select(text_col).mapInArrow(count, "word long, texts long").groupBy("word").agg(F.sum("texts")).collect()
    there = dict(rows)
    return {int(w): float(np.log((1 + there.get(len(words), 0)) / (1 + there.get(k, 0))) + 0.01) for k, w in enumerate(words)}


class _Index:
    """Templates by word: the words to look up, and each template's words by position."""

    def __init__(self, templates: Sequence[Template], rarity: dict[int, float], looked_up: int) -> None:
        self.words = [_hashes(t.text) for t in templates]
        self.weights = [np.array([rarity[int(w)] for w in own]) for own in self.words]
        self.keys = []
        postings: dict[int, list[tuple[int, int]]] = {}
        for t, own in enumerate(self.words):
            key = _hashes(templates[t].key)
            first = next(i for i in range(len(own)) if np.array_equal(own[i : i + len(key)], key))
            self.keys.append(slice(first, first + len(key)))
            for place in np.argsort(-self.weights[t], kind="stable")[:looked_up]:
                postings.setdefault(int(own[place]), []).append((t, int(place)))
        self.rare = np.array(sorted(postings), np.uint64)
        self.postings = [postings[int(w)] for w in self.rare]

    def places(self, hashes: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Template, start and agreeing share of weight wherever the key phrase stands."""
        place = np.minimum(np.searchsorted(self.rare, hashes), len(self.rare) - 1)
        found = np.flatnonzero(self.rare[place] == hashes)
        starts: dict[int, list[np.ndarray]] = {}
        for w in np.unique(place[found]):
            at = found[place[found] == w]
            for t, position in self.postings[w]:
                starts.setdefault(t, []).append(at - position)
        for t, own in starts.items():
            start = np.unique(np.concatenate(own))
            anchor = start + self.keys[t].start
            inside = (anchor >= 0) & (start + self.keys[t].stop <= len(hashes))
            start, anchor = start[inside], anchor[inside]
            text = np.searchsorted(offsets, anchor, side="right") - 1
            position = start[:, None] + np.arange(len(self.words[t]))
            there = (position >= offsets[text][:, None]) & (position < offsets[text + 1][:, None])
            same = there & (hashes[np.clip(position, 0, len(hashes) - 1)] == self.words[t])
            whole = same[:, self.keys[t]].all(1)
            yield t, start[whole], same[whole] @ self.weights[t] / self.weights[t].sum()


def find_licenses(docs: DataFrame, phrases: Sequence[Template] = PHRASES, notices: Sequence[Template] = NOTICES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, n_words, n_places, first_word, last_word, phrase_labels, labels, score.

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z in
    lower case.  ``n_places`` counts all places of the phrases; ``first_word``
    and ``last_word`` are the first and last of them, null without any.
    ``labels`` adds those of the notices.  ``score`` is the best agreement, 1
    for a phrase and 0 without a label.  Null counts as empty.
    """
    rarity = rarities(docs, [*phrases, *notices], text_col)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        named, noticed = _Index(phrases, rarity, 1), _Index(notices, rarity, LOOKED_UP)
        for batch in batches:
            out: list[tuple] = []
            for part in hash_words(batch.column("text"), LETTER_OR_DIGIT):
                texts = len(part.offsets) - 1
                places: dict[int, list[int]] = {}
                labels: dict[int, set[str]] = {}
                more: dict[int, dict[str, float]] = {}
                if len(part.hashes):
                    for t, start, _ in named.places(part.hashes, part.offsets):
                        for text, at in zip((np.searchsorted(part.offsets, start, side="right") - 1).tolist(), start.tolist(), strict=True):
                            places.setdefault(text, []).append(at - int(part.offsets[text]))
                            labels.setdefault(text, set()).add(phrases[t].label)
                    for t, start, share in noticed.places(part.hashes, part.offsets):
                        key = start + noticed.keys[t].start
                        for text, s in zip((np.searchsorted(part.offsets, key, side="right") - 1).tolist(), share.tolist(), strict=True):
                            if s >= ENOUGH:
                                own = more.setdefault(text, {})
                                own[notices[t].label] = max(s, own.get(notices[t].label, 0.0))
                for text, n in enumerate(np.diff(part.offsets).tolist()):
                    at, own, extra = places.get(text, []), labels.get(text, set()), more.get(text, {})
                    score = 1.0 if own else min(1.0, max(extra.values(), default=0.0))
                    out.append((n, len(at), min(at, default=None), max(at, default=None), ",".join(sorted(own)), ",".join(sorted(own | set(extra))), score))
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            columns = zip(*out, strict=True) if out else [[]] * len(kinds)
            names = ["id", "n_words", "n_places", "first_word", "last_word", "phrase_labels", "labels", "score"]
            yield pa.record_batch([batch.column("id"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], names)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"id {kind}, n_words long, n_places long, first_word long, last_word long, phrase_labels string, labels string, score double")
