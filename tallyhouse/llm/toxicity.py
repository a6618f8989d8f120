"""Toxicity from averaged subword embeddings.

A word is seen as its character n-grams.  Every n-gram has an embedding, found
by its hash in a table of fixed size; the vectors of a text are averaged and go
into a linear softmax.  Embeddings and softmax are trained together, and an
embedding stays zero until the texts pull it one way by more than chance would.
A misspelt word keeps most of its n-grams and so most of its meaning.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.near_duplicates import linked_sets, shingle_sets
from tallyhouse.llm.words import BYTE, LETTER_OR_DIGIT, LOWER, mix, slices, utf8

#: Labelled rows of each label that training reads at most.
ROWS_PER_LABEL = 2500
#: Share of common shingles from which two texts count as copies.
COPY_PERCENT = 80
LENGTHS = (3, 4, 5, 6)
DIMENSIONS = 4
#: Pull that leaves an embedding at zero: at least ``HOLD``, and ``CHANCE`` times what pulls in random directions add up to.
HOLD, CHANCE = 1.0, 1.0
#: An average over thousands of n-grams is small; it is scaled before the softmax.
SCALE = 300.0
#: Places that n-grams are hashed to, as a power of two.
_TABLE_BITS = 22
_SLICE = 1 << 18


def subwords(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each run of texts: their number, the hashes of all their n-grams, and the text of each.

    Everything between letters and digits counts as one kind of separator, and
    a word carries one separator at either end.
    """
    raw, at = utf8(texts)
    for i, j in slices(at, _SLICE):
        data, edge = LOWER[raw[at[i] : at[j]]], at[i : j + 1] - at[i]
        text_of = np.repeat(np.arange(j - i), np.diff(edge))
        # one separator before, between and after the texts
        spaced = np.full(len(data) + j - i + 1, 32, np.uint8)
        spaced[np.arange(len(data)) + text_of + 1] = data
        owner = np.append(np.repeat(np.arange(j - i), np.diff(edge) + 1), j - i - 1)
        inside = LETTER_OR_DIGIT[spaced]
        spaced[~inside] = 32
        value, found, owners = BYTE[spaced], [], []
        separators = np.concatenate([[0], np.cumsum(~inside)])
        total = value
        for n in range(2, max(LENGTHS) + 1):
            total = total[:-1] * np.uint64(0x9E3779B97F4A7C15) + value[n - 1 :]
            if n in LENGTHS:
                # no separator but at the ends
                whole = np.flatnonzero(separators[n - 1 : -1] == separators[1 : len(separators) - n + 1])
                found.append(total[whole])
                owners.append(owner[whole + 1])
        yield j - i, mix(np.concatenate(found)), np.concatenate(owners)


def _places(grams: np.ndarray) -> np.ndarray:
    """Where the embeddings of n-grams stand in the table."""
    return (grams >> np.uint64(64 - _TABLE_BITS)).astype(np.int32)


@dataclass(frozen=True)
class ToxicityModel:
    """``gains[i]`` is what an n-gram at ``places[i]`` adds to the difference of the two softmax inputs; others add nothing."""

    places: np.ndarray
    gains: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of the label 1 for each text."""
        gains, out = np.zeros(1 << _TABLE_BITS, np.float32), [np.zeros(0)]
        gains[self.places] = self.gains
        for n, grams, owner in subwords(texts):
            length = np.maximum(np.bincount(owner, minlength=n), 1)
            mean = np.bincount(owner, gains[_places(grams)], n) / length
            out.append(1 / (1 + np.exp(-np.clip(SCALE * mean + self.bias, -30, 30))))
        return np.concatenate(out)


def shares_of_copies(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """What each text counts: near copies count as one text together, any other text counts 1.

    Copies carry the same label, so a family of them would pass for evidence.
    Texts of one label are near copies when they share ``COPY_PERCENT`` of their
    three-word shingles, directly or through others, or have no words at all.
    """
    sets = list(shingle_sets(texts, 3))
    filled, family = np.array([len(s) > 0 for s in sets], bool), np.arange(len(sets))
    for label in (0, 1):
        own, empty = np.flatnonzero((labels == label) & filled), np.flatnonzero((labels == label) & ~filled)
        family[empty] = empty[:1]
        # a link leads from a text reached before to a new one
        for a, b in linked_sets([sets[k] for k in own], COPY_PERCENT) if len(own) else []:
            family[own[b]] = family[own[a]]
    return 1 / np.bincount(family)[family]


def _distinct_subwords(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text: the places of its n-grams, each once, and how often they occur there."""
    for n, found, owner in subwords(texts):
        key, times = np.unique(owner.astype(np.int64) << _TABLE_BITS | _places(found), return_counts=True)
        edge = np.searchsorted(key, np.arange(n + 1) << _TABLE_BITS)
        place, times = (key & ((1 << _TABLE_BITS) - 1)).astype(np.int32), times.astype(np.float32)
        yield from ((place[i:j], times[i:j]) for i, j in zip(edge[:-1], edge[1:], strict=True))


class Embeddings:
    """Vectors of n-grams, kept as the sum of what pulled them (follow the regularised leader).

    The regularisation works alike on many and on few texts: chance pulls of a
    rare n-gram do not move it, a telling one moves after a few texts.
    """

    def __init__(self, n: int):
        self.pull, self.squares = np.zeros((n, DIMENSIONS), np.float32), np.zeros(n, np.float32)

    def vectors(self, own: np.ndarray | slice = slice(None)) -> np.ndarray:
        pull, spread = self.pull[own], np.sqrt(self.squares[own])
        size = np.sqrt((pull * pull).sum(1))
        left = np.maximum(0, 1 - (HOLD + CHANCE * spread) / np.maximum(size, np.float32(1e-9)))
        return -pull * (left / (1 + spread)).astype(np.float32)[:, None]

    def learn(self, own: np.ndarray, vectors: np.ndarray, part: np.ndarray, back: np.ndarray) -> None:
        """Take in the gradient ``part * back`` of the n-grams ``own``, which have these vectors now."""
        before = self.squares[own]
        after = before + part**2 * (back @ back)
        self.pull[own] += part[:, None] * back - (np.sqrt(after) - np.sqrt(before))[:, None] * vectors
        self.squares[own] = after


def train(texts: pa.Array, labels: np.ndarray, weights: np.ndarray, epochs: int = 6) -> ToxicityModel:
    """Fit embeddings and softmax by gradient steps on one text at a time.

    ``weights`` say how many labelled rows each text stands for.  An n-gram
    counts the less in the average the more texts hold it, whatever their labels.
    """
    nothing = np.zeros(0, np.int32)
    if not len(texts):
        return ToxicityModel(nothing, nothing, -30.0)
    counts = shares_of_copies(texts, labels)
    weights = weights * counts
    if len(set(labels.tolist())) < 2:
        return ToxicityModel(nothing, nothing, 30.0 * (2 * int(labels[0]) - 1))
    rows, texts_with = list(_distinct_subwords(texts)), np.zeros(1 << _TABLE_BITS, np.float32)
    for (own, _), count in zip(rows, counts, strict=True):
        texts_with[own] += np.float32(count)
    # only n-grams that occur have an embedding; from here on they go by its number
    places = np.flatnonzero(texts_with).astype(np.int32)
    number = np.zeros(1 << _TABLE_BITS, np.int32)
    number[places] = np.arange(len(places))
    for own, _ in rows:
        own[:] = number[own]
    most = max(2.0, float(counts.sum()))
    rarity = np.clip(1 - np.log(np.maximum(texts_with[places], 1)) / np.float32(np.log(most)), 0, 1)
    del number, texts_with
    for own, part in rows:
        part *= np.float32(SCALE / max(1.0, float(part.sum()))) * rarity[own]

    rng, weights, table = np.random.default_rng(3), weights / weights.mean(), Embeddings(len(places))
    softmax, bias = rng.normal(0, 0.5, (2, DIMENSIONS)), np.zeros(2)
    seen_softmax, seen_bias = np.full(softmax.shape, 1e-2), np.full(2, 1e-2)
    for epoch in range(epochs):
        step = 0.1 * (1 - epoch / epochs)
        for k in rng.permutation(len(rows)):
            own, part = rows[k]
            vectors = table.vectors(own)
            mean = part @ vectors
            raw = softmax @ mean + bias
            error = np.exp(raw - raw.max())
            error /= error.sum()
            error[labels[k]] -= 1
            error *= weights[k]
            back, by_softmax = (softmax.T @ error).astype(np.float32), np.outer(error, mean)
            seen_softmax += by_softmax**2
            softmax -= step * by_softmax / np.sqrt(seen_softmax)
            seen_bias += error**2
            bias -= step * error / np.sqrt(seen_bias)
            table.learn(own, vectors, part, back)
    gains = table.vectors() @ (softmax[1] - softmax[0]).astype(np.float32) * rarity
    return ToxicityModel(places[gains != 0], gains[gains != 0], float(bias[1] - bias[0]))


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Train on at most ``ROWS_PER_LABEL`` labelled rows of each label, chosen by hash.

    Rows whose label is neither 0 nor 1 are left out, as are labels without a
    document.  Equal rows of a document are read once.  With one label only,
    every text gets that label, without any every text is clean.  Null texts and
    empty ones are texts without words.  Other columns of both tables are not read.
    """
    marked = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("l_id"), F.col(label_col).cast("int").alias("label")).distinct()
    there = {r[0]: r[1] for r in marked.groupBy("label").count().collect()}
    chosen = None
    for label in sorted(there):
        own = marked.where(F.col("label") == label).orderBy(F.xxhash64("l_id"), "l_id").limit(ROWS_PER_LABEL)
        chosen = own if chosen is None else chosen.union(own)
    if chosen is None:
        return train(pa.array([], pa.string()), np.zeros(0, int), np.zeros(0))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    found = texts.join(F.broadcast(chosen), F.col("id") == F.col("l_id")).select("l_id", "text", "label")
    # a document may stand in the table any number of times; in a fixed order, the same rows give the same model
    rows = found.distinct().drop("l_id").toArrow().sort_by([("text", "ascending"), ("label", "ascending")]).combine_chunks()
    label = rows["label"].to_numpy().astype(int)
    size = np.maximum(np.bincount(label, minlength=2), 1)
    weights = np.array([there.get(0, 0), there.get(1, 0)]) / size
    return train(rows["text"].cast(pa.large_string()).combine_chunks(), label, weights[label])


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, score`` of every row, from the whole text alone; null counts as empty.

    Repeated rows are scored each, equal texts alike.  An empty table gives an
    empty result.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column("id"), pa.array(model.scores(batch.column("text")))], ["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(score, f"id {rows.schema['id'].dataType.simpleString()}, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", from_score: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score less, with all their columns."""
    place = docs.columns.index(text_col)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.scores(batch.column(place)) < from_score))

    return docs.mapInArrow(clean, docs.schema)
