"""Pack documents into token sequences along a Hilbert curve.

Each document's tokens are hashed to a vector of few dimensions; the place of
that vector on a Hilbert curve orders the documents, so neighbours in a
sequence are alike.  Documents lie end to end along the curve and are cut where
a sequence is full, so nothing is padded but the rest of a partition, and that
rest is dealt into sequences whose lengths are powers of two.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.lookup import count_at_most
from tallyhouse.llm.words import mix
from tallyhouse.operators.ranking import running_sum
from tallyhouse.session import materialize

SEQUENCE = 1024
END_ID = 0
#: Dimensions of the curve and bits of each; the rest of a 63-bit key deals out documents at one place.
AXES, BITS = 4, 10
TIE_BITS = 63 - AXES * BITS
TOKENS_PER_PARTITION = 1 << 24
#: Documents cut at a time.
_ROWS = 256
#: How byte-level files split a text before they merge.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Encoder:
    """Token ids of whole texts by the content of a byte-level ``tokenizers`` file.

    ``tiktoken`` runs the file's merges several times as fast.  It needs ids in
    the order of the merges; a file with other ids, another split pattern or a
    normalizer is run by ``tokenizers`` itself, as are texts with a longer run of
    white space than ``tiktoken`` can split.
    """

    def __init__(self, content: str) -> None:
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(content)
        fast = _merge_ranks(json.loads(self._tokenizer.to_str()))
        if fast:
            self._encoding = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=fast[0], special_tokens=fast[1])
            self.encode = self._merged
        else:
            self.encode = self._plain

    def _plain(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def _merged(self, text: str) -> np.ndarray:
        try:
            return self._encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return self._plain(text)


def _merge_ranks(file: dict) -> tuple[dict[bytes, int], dict[str, int]] | None:
    """The tokens of a file as bytes with their ids, and its added tokens, if ids follow the merges."""
    model, split = file["model"], file["pre_tokenizer"] or {}
    plain = model["type"] == "BPE" and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
    if not plain or file["normalizer"] or (split.get("type"), split.get("add_prefix_space"), split.get("use_regex", True)) != ("ByteLevel", False, True):
        return None
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in file["added_tokens"]):
        return None
    # files write bytes as visible characters: those that have one as themselves, the others from U+0100 on
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in visible} | {chr(0x100 + k): b for k, b in enumerate(b for b in range(256) if b not in visible)}
    added = {t["content"]: t["id"] for t in file["added_tokens"]}
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged):
        return None
    return {bytes(byte_of[c] for c in t): k for t, k in model["vocab"].items() if t not in added}, added


@cache
def encoder(content: str) -> Encoder:
    """One encoder for each task process and file."""
    return Encoder(content)


def hilbert_keys(vectors: np.ndarray) -> np.ndarray:
    """Places of vectors within [-1, 1] on a Hilbert curve through ``AXES`` dimensions.

    The coordinates are folded from the highest bit down, then their bits are
    interleaved in Gray code.
    """
    x = [np.clip((v + 1) / 2 * 2**BITS, 0, 2**BITS - 1).astype(np.int64) for v in vectors.T]
    for bit in range(BITS - 1, 0, -1):
        low = (1 << bit) - 1
        for k in range(AXES):
            high = (x[k] >> bit) & 1 == 1
            swap = np.where(high, 0, (x[0] ^ x[k]) & low)
            x[0] = np.where(high, x[0] ^ low, x[0] ^ swap)
            if k:
                x[k] ^= swap
    for k in range(1, AXES):
        x[k] ^= x[k - 1]
    turn = np.zeros_like(x[0])
    for bit in range(BITS - 1, 0, -1):
        turn = np.where((x[-1] >> bit) & 1 == 1, turn ^ ((1 << bit) - 1), turn)
    key = np.zeros_like(x[0])
    for bit in range(BITS - 1, -1, -1):
        for k in range(AXES):
            key = (key << 1) | (((x[k] ^ turn) >> bit) & 1)
    return key


def token_vectors(ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A vector of ``AXES`` values for each run of ids: hashed signs, summed and scaled to unit length.

    Only the mix of tokens gives the direction, so long and short texts of one kind lie together.
    """
    bits = mix(ids.astype(np.uint64))
    sums = [np.add.reduceat(((bits >> np.uint64(k)) & np.uint64(1)).astype(np.int32), starts) for k in range(AXES)]
    length = np.diff(np.append(starts, len(ids)))[:, None]
    signs = 2.0 * np.stack(sums, axis=1) - length
    return signs / np.maximum(np.linalg.norm(signs, axis=1, keepdims=True), 1)


def tokenize(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``id, ids (little-endian unsigned 32-bit), tokens, curve`` of every row."""
    content = Path(tokenizer_file).read_text(encoding="utf-8")  # sent along, as executors may lack the file

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(content).encode
        for batch in batches:
            done, own, held = 0, [], 0
            for text in batch.column("text"):
                own.append(np.append(encode(text.as_py() or ""), np.uint32(END_ID)))
                held += len(own[-1])
                if held > 1 << 18:
                    yield pack_batch(batch.column("id").slice(done, len(own)), own)
                    done, own, held = done + len(own), [], 0
            if own:
                yield pack_batch(batch.column("id").slice(done, len(own)), own)

    def pack_batch(ids: pa.Array, own: list[np.ndarray]) -> pa.RecordBatch:
        size = np.array([len(x) for x in own])
        curve = hilbert_keys(token_vectors(np.concatenate(own), np.concatenate([[0], np.cumsum(size)[:-1]])))
        stored = pa.array([x.astype("<u2" if x.max() < 1 << 16 else "<u4").tobytes() for x in own], pa.binary())
        return pa.record_batch([ids, stored, pa.array(size), pa.array(curve)], ["id", "ids", "tokens", "curve"])

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, ids binary, tokens long, curve long")


def range_bounds(rows: DataFrame, tokens: int) -> list[int]:
    """The keys at which ranges of about ``tokens`` tokens begin, but for the first range.

    Only keys and sums are sorted for this; the driver gets one number per range.
    """
    sums = running_sum(rows.groupBy("key").agg(F.sum("tokens").alias("tokens")), [F.col("key").asc()], "tokens", "through")
    part = F.floor((F.col("through") - F.col("tokens")) / tokens)
    return sorted(r[0] for r in sums.groupBy(part.alias("part")).agg(F.min("key")).select("min(key)").collect())[1:]


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: id, start, length, ids, doc_tokens, sequence_id, offset.

    A document is its text's ids and ``END_ID``; null counts as empty, so every
    row has at least one id.  Pieces of a sequence follow each other from offset
    0.  Sequences hold ``SEQUENCE`` ids, but for the last of a partition, which
    have the powers of two that make up the rest.  ``sequence_id`` is unique,
    with gaps between partitions.  ``ids`` are unsigned 32-bit, little-endian.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = materialize(tokenize(source, tokenizer_file))
    tie = F.xxhash64("id", "tokens")
    # the low bits split a run of equal documents over partitions
    rows = rows.withColumn("key", F.shiftleft("curve", TIE_BITS).bitwiseOR(F.shiftrightunsigned(tie, 64 - TIE_BITS)))
    bounds = range_bounds(rows, TOKENS_PER_PARTITION)
    dealt = rows.withColumn("part", count_at_most(bounds, F.col("key"))).repartitionById(len(bounds) + 1, "part")
    ordered = dealt.sortWithinPartitions("key", tie).select("id", "ids", "tokens", "part")
    kind = source.schema["id"].dataType.simpleString()
    return ordered.mapInArrow(_pack, f"id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lay the documents of a partition end to end and cut them into sequences."""
    open_, used, sequence, kind = [], 0, None, None
    for batch in (b.slice(i, _ROWS) for b in batches for i in range(0, b.num_rows, _ROWS)):
        kind = batch.column("id").type
        done = []
        for key, stored, n, part in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            sequence = part << 33 if sequence is None else sequence
            ids = np.frombuffer(stored, "<u2" if len(stored) == 2 * n else "<u4").astype("<u4")
            start = 0
            while start < n:
                length = min(SEQUENCE - used, n - start)
                open_.append((key, start, length, ids[start : start + length].tobytes(), n, sequence, used))
                start, used = start + length, used + length
                if used == SEQUENCE:
                    done += open_
                    open_, used, sequence = [], 0, sequence + 1
        if done:
            yield _pieces(done, kind)
    if open_:
        yield _pieces(_powers_of_two(open_, used), kind)


def _powers_of_two(pieces: list[tuple], used: int) -> list[tuple]:
    """Cut the last sequence where the powers of two that add up to it end."""
    ends = np.cumsum([1 << b for b in range(used.bit_length() - 1, -1, -1) if used >> b & 1])
    out = []
    for key, start, length, ids, n, sequence, offset in pieces:
        done = 0
        while done < length:
            k = int(np.searchsorted(ends, offset + done, side="right"))
            first = int(ends[k - 1]) if k else 0
            size = min(length - done, int(ends[k]) - offset - done)
            out.append((key, start + done, size, ids[4 * done : 4 * (done + size)], n, sequence + k, offset + done - first))
            done += size
    return out


def _pieces(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    kinds = [kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)
