"""Language identification with hyperdimensional n-gram profiles.

Every letter has a random vector of +1 and -1.  Three letters in a row are
bound into one vector: the first two are permuted by their place, and all three
are multiplied.  A text is the sum of its bound vectors, a language the sum of
its texts, and a text is given the language whose prototype has the largest
cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.words import slices, utf8

DIMENSIONS = 512
LETTERS = 64
UNKNOWN = "und"
_SLICE = 1 << 17

_rng = np.random.default_rng(11)
_vectors = _rng.integers(0, 2, (LETTERS, DIMENSIONS), dtype=np.int8) * np.int8(2) - np.int8(1)
_order = _rng.permutation(DIMENSIONS)
#: The vector of a letter as the last, middle and first of three.
_LAST, _MIDDLE, _FIRST = _vectors, _vectors[:, _order], _vectors[:, _order][:, _order]


def _letter_codes() -> np.ndarray:
    """0 for what is no letter, 1 to 26 for a to z, the rest shared by all other letters."""
    codes = np.zeros(1 << 16, np.uint8)
    for c in range(1 << 16):
        if chr(c).isalpha():
            low = ord(chr(c).lower()[0])
            codes[c] = low - 96 if 97 <= low <= 122 else 27 + low * 7 % (LETTERS - 27)
    return codes


_CODES = _letter_codes()


def text_vectors(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Unit vectors of consecutive texts, and which of them have a letter."""
    raw, at = utf8(texts)
    for i, j in slices(at, _SLICE):
        data = raw[at[i] : at[j]]
        points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)
        before = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        edges = before[at[i : j + 1] - at[i]]
        codes = _CODES[np.minimum(points, 0xFFFF)]
        rare = np.flatnonzero(points > 0xFFFF)
        codes[rare] = [27 if chr(c).isalpha() else 0 for c in points[rare]]
        text_of = np.repeat(np.arange(j - i), np.diff(edges))
        some = np.bincount(text_of, codes > 0, j - i) > 0
        # one 0 between words and around each text
        use = np.concatenate([[True], (codes[1:] > 0) | (codes[:-1] > 0) | (text_of[1:] != text_of[:-1])]) if len(codes) else np.zeros(0, bool)
        codes, text_of = codes[use].astype(np.int32), text_of[use]
        first = np.where(np.concatenate([[-1], text_of[:-1]]) == text_of, np.concatenate([[0], codes[:-1]]), 0) if len(codes) else codes
        last = np.where(np.concatenate([text_of[1:], [-1]]) == text_of, np.concatenate([codes[1:], [0]]), 0) if len(codes) else codes
        middle = codes > 0
        grams = ((first * LETTERS + codes) * LETTERS + last)[middle]
        known, column = np.unique(grams, return_inverse=True)
        counts = np.bincount(text_of[middle] * len(known) + column, minlength=(j - i) * len(known)).reshape(j - i, len(known)).astype(np.float32)
        bound = _FIRST[known // LETTERS**2] * _MIDDLE[known // LETTERS % LETTERS] * _LAST[known % LETTERS]
        bundle = counts @ bound.astype(np.float32)
        yield bundle / np.maximum(np.linalg.norm(bundle, axis=1, keepdims=True), 1e-9), some


@dataclass(frozen=True)
class Prototypes:
    """Unit vectors of the languages, without what all languages have in common."""

    names: list[str]
    vectors: np.ndarray
    common: np.ndarray

    def closest(self, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index and cosine of the best prototype of each text."""
        own = texts - self.common
        cosine = own @ self.vectors.T / np.maximum(np.linalg.norm(own, axis=1, keepdims=True), 1e-9)
        return cosine.argmax(1), cosine.max(1)


def learn_prototypes(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Prototypes:
    """Bundle all texts of each language; rows without a language are left out.

    Each task adds up its own texts, so what is shuffled is a vector for each
    task and language, and what reaches the driver one for each language.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, done = np.array(batch.column("lang").to_pylist(), object), 0
            for vectors, some in text_vectors(batch.column("text")):
                own = langs[done : done + len(some)]
                done += len(some)
                for lang in set(own[some]):
                    sums[lang] = sums.get(lang, 0) + vectors[some & (own == lang)].sum(0, dtype=np.float64)
        for lang, total in sums.items():
            yield pa.record_batch([pa.array([lang] * DIMENSIONS), pa.array(np.arange(DIMENSIONS, dtype=np.int32)), pa.array(total)], ["lang", "dimension", "value"])

    known = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang is not null")
    rows = known.mapInArrow(add_up, "lang string, dimension int, value double").groupBy("lang", "dimension").agg(F.sum("value")).collect()
    names = sorted({r[0] for r in rows})
    total = np.zeros((len(names), DIMENSIONS))
    place = {n: i for i, n in enumerate(names)}
    for lang, dimension, value in rows:
        total[place[lang], dimension] = value
    unit = total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-9)
    common = unit.mean(0) if len(names) > 1 else np.zeros(DIMENSIONS)
    own = unit - common
    return Prototypes(names, own / np.maximum(np.linalg.norm(own, axis=1, keepdims=True), 1e-9), common)


def identify_languages(docs: DataFrame, prototypes: Prototypes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, language, score`` of every row, from the whole text alone.

    ``score`` is the cosine with the chosen prototype, 0 if it is negative.  A
    text that is null or has no letter gets ``und`` and 0, as does every text
    if no language was learnt.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*prototypes.names, UNKNOWN], object)
        for batch in batches:
            best, score = [np.zeros(0, int)], [np.zeros(0)]
            for vectors, some in text_vectors(batch.column("text")):
                if prototypes.names:
                    index, cosine = prototypes.closest(vectors)
                else:
                    index, cosine, some = np.zeros(len(some), int), np.zeros(len(some)), np.zeros(len(some), bool)
                best.append(np.where(some, index, len(names) - 1))
                score.append(np.where(some, np.clip(cosine, 0, 1), 0))
            yield pa.record_batch([batch.column("id"), pa.array(names[np.concatenate(best)], pa.string()), pa.array(np.concatenate(score))], ["id", "language", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(predict, f"id {rows.schema['id'].dataType.simpleString()}, language string, score double")
