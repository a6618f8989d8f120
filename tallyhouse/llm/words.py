"""Words of many texts at once, as 64-bit hashes in numpy arrays.

The operators that compare texts by their words run over Arrow batches.  Here
a batch is read as raw UTF-8 bytes: a table says which bytes belong to words,
and a prefix sum of a polynomial gives every word's hash without a Python loop
over words.  Texts are taken whole; batches are cut between texts only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_STEP = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1

#: Bytes outside the six ASCII white space characters.
NOT_SPACE = np.array([not (b == 0x20 or 0x09 <= b <= 0x0D) for b in range(256)])
#: Letters a-z after lower-casing, digits, and every byte of a non-ASCII character.
LETTER_OR_DIGIT = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
#: A-Z become a-z, all other bytes stay.
LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], dtype=np.uint8)

_rng = np.random.default_rng(20240229)
BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWER = _powers(_STEP, SLICE_BYTES + 1)
_INVERSE = _powers(pow(_STEP, -1, 1 << 64), SLICE_BYTES + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges ``data[start:end]``."""
    n = len(data) + 1
    power, inverse = (_POWER, _INVERSE) if n <= len(_POWER) else (_powers(_STEP, n), _powers(pow(_STEP, -1, 1 << 64), n))
    total = np.zeros(n, np.uint64)
    np.cumsum(BYTE[data] * power[: len(data)], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start])


@dataclass
class Words:
    """Words of consecutive texts: ``hashes[offsets[i]:offsets[i + 1]]`` are those of text ``first + i``."""

    first: int
    hashes: np.ndarray
    offsets: np.ndarray


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offsets of its texts; null counts as empty."""
    texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if offsets is None or len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw, at


def slices(at: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of at most ``limit`` bytes together; a longer text comes alone."""
    i, n = 0, len(at) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(at, at[i] + limit, side="right")) - 1)
        yield i, min(j, n)
        i = min(j, n)


def hash_words(texts: pa.Array, word_bytes: np.ndarray) -> Iterator[Words]:
    """Hashes of the lower-cased (A-Z) words of every text, slice by slice."""
    raw, at = utf8(texts)
    for i, j in slices(at):
        data, edge = LOWER[raw[at[i] : at[j]]], at[i : j + 1] - at[i]
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = word_bytes[data]
        starts = inside[1:-1] & ~inside[:-2]
        ends = inside[1:-1] & ~inside[2:]
        inner = edge[(edge > 0) & (edge < len(data))]
        starts[inner] = inside[inner + 1]
        ends[inner - 1] = inside[inner]
        start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        yield Words(i, hash_spans(data, start, end), np.searchsorted(start, edge))
