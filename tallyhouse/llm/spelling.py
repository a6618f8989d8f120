"""Spelling variants of words, found by trying edits against Bloom filters.

Words at one edit from a word are generated as hashes, without building them.
A letter is tried only between two neighbours where some word of the vocabulary
has it.  Filters of the vocabulary, one for each word length, say which of these
edits may be words.  Only those are written out, shuffled and joined with the
vocabulary, which removes what the filters let through by chance.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.words import BYTE, mix
from tallyhouse.session import materialize

#: Letters a word may hold once A-Z are lower-cased: a-z and U+00C0 to U+00FF, which are single bytes in Latin-1.
LETTERS = np.array([*range(0x61, 0x7B), *range(0xC0, 0x100)], np.uint8)
#: Places of bytes in ``LETTERS``, from 1 on; 0 stands for the end of a word.
NUMBER = np.zeros(256, np.int64)
NUMBER[LETTERS] = np.arange(1, len(LETTERS) + 1)
#: Words that one set of filters holds; a larger vocabulary is tried against several sets in turn.
FILTER_WORDS = 1 << 22
#: Words of this length and above share a filter.
LONGEST = 64
_STEP = 0x9E3779B97F4A7C15
_BACK = np.uint64(pow(_STEP, -1, 1 << 64))
_POSITIONS = 1 << 14


def count_words(docs: DataFrame, text_col: str = "text", min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``word, n`` of all words with enough letters and occurrences; null texts have none."""
    words = re.compile(f"[{re.escape(bytes(LETTERS).decode('latin-1'))}]{{{max(1, min_length)},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[str] = Counter()
            for text in batch.column(0):
                if text.is_valid:
                    # lower-cased as bytes, which changes A-Z only
                    found.update(words.findall(text.as_buffer().to_pybytes().lower().decode("utf-8", "replace")))
            yield pa.record_batch([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    counted = docs.select(F.col(text_col).cast("string")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


@dataclass(frozen=True)
class Spelled:
    """Words as one run of letters, with what edits of their hashes need.

    ``beside`` numbers the two neighbours of a letter.
    """

    letters: np.ndarray
    word: np.ndarray
    place: np.ndarray
    beside: np.ndarray
    power: np.ndarray
    term: np.ndarray
    before: np.ndarray
    total: np.ndarray
    length: np.ndarray


def spell(words: list[str]) -> Spelled:
    letters = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
    length = np.array([len(w) for w in words], np.int64)
    start = np.cumsum(length) - length
    word = np.repeat(np.arange(len(words)), length)
    place = np.arange(len(letters)) - start[word]
    left = np.where(place > 0, np.roll(NUMBER[letters], 1), 0)
    right = np.where(place < length[word] - 1, np.roll(NUMBER[letters], -1), 0)
    powers = np.full(int(length.max(initial=0)) + 1, _STEP, np.uint64)
    powers[0] = 1
    power = np.cumprod(powers, dtype=np.uint64)[place]
    term = BYTE[letters] * power
    until = np.concatenate([np.zeros(1, np.uint64), np.cumsum(term, dtype=np.uint64)])
    return Spelled(letters, word, place, left * (len(LETTERS) + 1) + right, power, term, until[:-1] - until[start[word]], until[start + length] - until[start], length)


@dataclass(frozen=True)
class Filters:
    """A blocked Bloom filter for each word length: a word sets five bits of one 64-bit block.

    ``first`` and ``blocks`` say where the blocks of a length lie.  The filters
    hold the words whose hash falls to ``part`` of ``parts``.
    """

    first: np.ndarray
    blocks: np.ndarray
    part: int
    parts: int

    def places(self, hashes: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which hashes belong here, and block and bits of each."""
        own = hashes >> np.uint64(32)
        shard = np.minimum(length, LONGEST)
        block = self.first[shard] + (own // np.uint64(self.parts)).astype(np.int64) % self.blocks[shard]
        bits = np.zeros(len(hashes), np.uint64)
        for k in range(5):
            bits |= np.uint64(1) << ((hashes >> np.uint64(6 * k)) & np.uint64(63))
        return own % np.uint64(self.parts) == self.part, block, bits


def letters_between(vocabulary: DataFrame) -> np.ndarray:
    """For every two neighbours, which of ``LETTERS`` stand between them in some word."""

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = spell(batch.column(0).to_pylist())
            yield pa.record_batch([pa.array(np.unique(own.beside * len(LETTERS) + NUMBER[own.letters] - 1))], ["seen"])

    found = vocabulary.select("word").mapInArrow(seen, "seen long").distinct().toArrow()
    out = np.zeros(((len(LETTERS) + 1) ** 2, len(LETTERS)), bool)
    out.flat[found["seen"].to_numpy()] = True
    return out


def _filled(vocabulary: DataFrame, filters: Filters) -> np.ndarray:
    """The blocks of the filters, of eight bytes for every two words."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = spell(batch.column(0).to_pylist())
            here, block, bits = filters.places(mix(own.total), own.length)
            yield pa.record_batch([pa.array(block[here]), pa.array(bits[here].view(np.int64))], ["block", "bits"])

    found = vocabulary.select("word").mapInArrow(place, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
    out = np.zeros(int(filters.blocks.sum()), np.uint64)
    out[found["block"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return out


def possible_edits(words: list[str], between: np.ndarray, filters: Filters, filled: np.ndarray) -> Iterator[tuple[int, str]]:
    """``(number of the word, edit)`` for edits that the filters take for words.

    Letters are deleted, and replaced by later ones of ``LETTERS`` that
    ``between`` allows; the other edits are the same pairs seen from the other word.
    """
    own = spell(words)
    for i in range(0, len(own.letters), _POSITIONS):
        at = slice(i, i + _POSITIONS)
        word, place, letters, length = own.word[at], own.place[at], own.letters[at], own.length[own.word[at]]
        total, before, term = own.total[word], own.before[at], own.term[at]
        # deleting either of two equal neighbours gives the same edit
        same = np.concatenate([own.letters[max(0, i - 1) : i] if i else np.zeros(1, np.uint8), letters[:-1]]) == letters
        cut = np.flatnonzero(~same | (place == 0))
        here, block, bits = filters.places(mix(before[cut] + (total - before - term)[cut] * _BACK), length[cut] - 1)
        k = cut[here & ((filled[block] & bits) == bits)]
        for n, p in zip(word[k].tolist(), place[k].tolist(), strict=True):
            w = words[n]
            yield n, w[:p] + w[p + 1 :]
        k, to = np.divmod(np.flatnonzero(between[own.beside[at]] & (LETTERS > letters[:, None])), len(LETTERS))
        here, block, bits = filters.places(mix(total[k] - term[k] + BYTE[LETTERS[to]] * own.power[at][k]), length[k])
        hit = here & ((filled[block] & bits) == bits)
        for n, p, letter in zip(word[k[hit]].tolist(), place[k[hit]].tolist(), LETTERS[to[hit]].tolist(), strict=True):
            w = words[n]
            yield n, w[:p] + chr(letter) + w[p + 1 :]


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``a, a_n, b, b_n``: every two words that differ by one letter, once, of ``vocabulary(word, n)``."""
    shard = F.least(F.char_length("word"), F.lit(LONGEST))
    sizes = np.zeros(LONGEST + 1, np.int64)
    for length, n in vocabulary.groupBy(shard.alias("shard")).count().collect():
        sizes[length] = n
    parts = max(1, math.ceil(sizes.sum() / FILTER_WORDS))
    # two words a block, and enough blocks to keep chance hits rare for few words
    blocks = sizes // (2 * parts) + 64
    sc, edits = vocabulary.sparkSession.sparkContext, None
    between = sc.broadcast(letters_between(vocabulary))
    for part in range(parts):
        filters = Filters(np.cumsum(blocks) - blocks, blocks, part, parts)
        filled = sc.broadcast(_filled(vocabulary, filters))

        def probe(batches: Iterator[pa.RecordBatch], filters: Filters = filters, filled=filled) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(0, batch.num_rows, 1000):
                    some = batch.slice(i, 1000)
                    found = list(possible_edits(some.column(0).to_pylist(), between.value, filters, filled.value))
                    own = some.take(pa.array([k for k, _ in found], pa.int64()))
                    yield pa.record_batch([*own.columns, pa.array([e for _, e in found], pa.string())], ["a", "a_n", "edit"])

        found = vocabulary.select("word", "n").mapInArrow(probe, "a string, a_n long, edit string")
        edits = found if edits is None else edits.union(found)
    return edits.join(vocabulary.select(F.col("word").alias("b"), F.col("n").alias("b_n")), F.col("edit") == F.col("b")).drop("edit")


def spelling_variants(vocabulary: DataFrame, times: int = 10) -> DataFrame:
    """One row per word of ``vocabulary(word, n)``: word, n, n_near, form, form_n, root.

    ``n_near`` counts the words that differ by one inserted, deleted or replaced
    letter.  The most frequent of them (ties: the first by code point) is the
    word's ``form`` if it occurs at least ``times`` as often, else null.  ``root``
    is where the forms lead from word to word, the word itself without a form.
    Words are distinct and made of ``LETTERS``.  An empty vocabulary gives an
    empty result.
    """
    words = materialize(vocabulary.select("word", "n").repartition("word"))
    pair, swapped = F.struct("a", "b", "b_n"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"), F.col("a_n").alias("b_n"))
    both = near_words(words).select(F.inline(F.array(pair, swapped)))
    best = F.min(F.struct((-F.col("b_n")).alias("minus"), F.col("b").alias("form")))
    near = both.groupBy(F.col("a").alias("word")).agg(F.count("*").alias("n_near"), best.alias("best"))
    near = near.select("word", "n_near", (-F.col("best.minus")).alias("form_n"), F.col("best.form").alias("form"))
    common = F.col("form_n") >= times * F.col("n")
    formed = materialize(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(common, F.col("form")).alias("form"), F.when(common, F.col("form_n")).alias("form_n")
    ))
    # each form occurs more often than its word, so chains are short; a step doubles what is followed
    most = formed.agg(F.max("n")).first()[0] or 1
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(1 + math.log(most, times))) if most > 1 else 0):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = materialize(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")))
    return formed.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
