"""Near-duplicate documents by min-max hashing.

Each permutation of the word shingles gives two signature values, the smallest
and the largest, so half as many permutations are evaluated as with minima
alone.  Bands of signature values gather candidates; candidates that hang
together form clusters, and inside a cluster links are confirmed on the full
shingle sets.  Documents with equal sets are compared once.  Clusters too large
for one task are compared in pairs of blocks.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.components import components
from tallyhouse.llm.rows import keep_rows, row_hash, sized
from tallyhouse.llm.words import NOT_SPACE, hash_words, mix
from tallyhouse.session import materialize

#: Signature values a document may have, and the chance to miss a pair just at the threshold.
MAX_VALUES, MISS = 240, 1e-5
#: Sets in a block, and shingles of all of them; one task compares two blocks.
BLOCK_SETS, BLOCK_SHINGLES = 1024, 1 << 20


def bands(percent: int) -> tuple[int, int]:
    """Values per band and number of bands: the longest bands within the limits above."""
    alike = percent / 100
    for rows in range(12, 1, -1):
        count = math.ceil(math.log(MISS) / math.log1p(-min(alike**rows, 1 - 1e-9)))
        count += count * rows % 2
        if rows * count <= MAX_VALUES:
            return rows, count
    return 1, MAX_VALUES


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's word shingles; a shorter text is one shingle."""
    factors = mix(np.arange(1, words + 1, dtype=np.uint64))
    for part in hash_words(texts, NOT_SPACE):
        for start, end in zip(part.offsets[:-1], part.offsets[1:], strict=True):
            own = part.hashes[start:end]
            n = min(words, len(own))
            if n == 0:
                yield own
                continue
            total = np.full(len(own) - n + 1, n, np.uint64)
            for k in range(n):
                total += own[k : len(own) - n + 1 + k] * factors[k]
            yield np.unique(mix(total))


def signatures(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``id, row_hash, n_shingles, digest, bands`` of every row; equal sets have equal digests, empty ones none."""
    rows, count = bands(percent)
    permutations = np.random.default_rng(7).integers(1, 1 << 62, rows * count // 2, dtype=np.uint64)[:, None] * np.uint64(2) + np.uint64(1)
    band_factors = mix(np.arange(rows * count, dtype=np.uint64) + np.uint64(99)).reshape(count, rows)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, key, keys = [], [], []
            for own in shingle_sets(batch.column("text"), words):
                n.append(len(own))
                if not len(own):
                    key.append(None)
                    keys.append([])
                    continue
                low, high = np.full(len(permutations), ~np.uint64(0)), np.zeros(len(permutations), np.uint64)
                for i in range(0, len(own), 2048):
                    moved = own[i : i + 2048] * permutations
                    low, high = np.minimum(low, moved.min(1)), np.maximum(high, moved.max(1))
                values = np.concatenate([low, high]).reshape(count, rows)
                keys.append(mix((values * band_factors).sum(1)).view(np.int64))
                key.append(hashlib.sha256(own.tobytes()).digest())
            yield pa.record_batch(
                [batch.column("id"), batch.column("row_hash"), pa.array(n, pa.int64()), pa.array(key, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["id", "row_hash", "n_shingles", "digest", "bands"],
            )

    rows_in = docs.select("id", "row_hash", "text")
    kind = rows_in.schema["id"].dataType.simpleString()
    return rows_in.mapInArrow(sign, f"id {kind}, row_hash long, n_shingles long, digest binary, bands array<long>")


def linked_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that hold together what exact similarity links, without links that add nothing.

    A set is compared with all sets not reached yet; those it links with are
    reached and compared next.
    """
    lengths = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1].astype(np.int32)
    own = np.split(codes, np.cumsum(lengths)[:-1])
    marked = np.zeros(int(codes.max()) + 1, bool)
    left, links, waiting = np.argsort(lengths, kind="stable"), [], []
    flat, starts = np.concatenate([own[i] for i in left]), np.concatenate([[0], np.cumsum(lengths[left])[:-1]])
    gone = np.zeros(len(left), bool)
    while not gone.all():
        if not waiting:
            first = int(np.argmin(gone))
            waiting.append(left[first])
            gone[first] = True
        if gone.mean() > 0.25:
            left = left[~gone]
            gone = np.zeros(len(left), bool)
            if not len(left):
                break
            flat, starts = np.concatenate([own[i] for i in left]), np.concatenate([[0], np.cumsum(lengths[left])[:-1]])
        here = waiting.pop()
        n = lengths[here]
        # only sets of a similar size can be linked; left is in order of size
        i = int(np.searchsorted(lengths[left] * 100, n * percent))
        j = int(np.searchsorted(lengths[left] * percent, n * 100, side="right"))
        if i >= j:
            continue
        marked[own[here]] = True
        stop = starts[j] if j < len(left) else len(flat)
        common = np.add.reduceat(marked[flat[starts[i] : stop]], starts[i:j] - starts[i], dtype=np.int64)
        marked[own[here]] = False
        linked = np.flatnonzero((100 * common >= percent * (n + lengths[left[i:j]] - common)) & ~gone[i:j]) + i
        gone[linked] = True
        links += [(int(here), int(k)) for k in left[linked]]
        waiting += list(left[linked])
    return links


def find_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, row_hash, n_shingles, component_id, kept.

    Two documents are linked when ``100 * common >= percent * all`` of their
    distinct word shingles; words are what white space separates, A-Z in lower
    case.  ``component_id`` is the smallest id that links lead to.  One row of
    each component is kept.  Documents without words, null texts included, are
    linked with nothing and kept.  Rows without an id take part as others do,
    but name a component only if it has no id at all (then null).  An empty
    table gives an empty result.
    """
    source = docs.select(F.col(id_col).alias("id"), row_hash(id_col, text_col).alias("row_hash"), F.col(text_col).alias("text"))
    signed = materialize(signatures(source, words, percent).withColumn("row", F.monotonically_increasing_id()))
    # the first row of those with one set names the set
    repeated = sized(signed.where("digest is not null").groupBy("digest").agg(F.min("row").alias("first"), F.count("*").alias("rows")).where("rows > 1").drop("rows"))
    signed = signed.join(repeated, "digest", "left").withColumn("set_key", F.when(F.col("digest").isNotNull(), F.coalesce("first", "row"))).drop("digest", "first")
    sets = signed.where("set_key is not null")
    one_each = sets.where("row = set_key")
    places = one_each.select("set_key", F.posexplode("bands").alias("band", "value")).select("set_key", F.xxhash64("band", "value").alias("bucket"))
    buckets = places.groupBy("bucket").agg(F.min("set_key").alias("center"), F.max("set_key").alias("last")).where("center <> last")
    clusters = components(places.join(buckets, "bucket").select(F.col("set_key").alias("a"), F.col("center").alias("b")))
    linked = components(_confirmed(source, sets, clusters, words, percent))
    named = (
        sets.join(linked.withColumnRenamed("node", "set_key"), "set_key", "left")
        .select("id", "row", F.coalesce("component", "set_key").alias("component"))
        .groupBy("component")
        .agg(F.min("id").alias("component_id"), F.min_by("row", "id").alias("first_row"), F.min("row").alias("any_row"), F.count("*").alias("members"))
        .where("members > 1")
        .select("component", "component_id", F.coalesce("first_row", "any_row").alias("kept_row"))
    )
    placed = signed.drop("bands").join(linked.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    alone = F.col("kept_row").isNull()
    return placed.join(named, "component", "left").select(
        "id", "row_hash", "n_shingles",
        F.when(alone, F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
        (alone | (F.col("row") == F.col("kept_row"))).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that are kept, with all their columns."""
    found = find_near_duplicates(docs, words, percent, id_col, text_col)
    return keep_rows(docs, found.where("kept").select("id", "row_hash"), id_col, text_col)


def _confirmed(source: DataFrame, sets: DataFrame, clusters: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` between set keys of a cluster, confirmed on full sets."""
    chosen = materialize(
        sets.where("row = set_key").join(clusters.withColumnRenamed("node", "set_key"), "set_key")
        .select("set_key", "component", "n_shingles", F.col("id").alias("c_id"), F.col("row_hash").alias("c_hash"))
    )
    most = F.greatest(F.count("*") / BLOCK_SETS, F.sum("n_shingles") / BLOCK_SHINGLES)
    blocks = chosen.groupBy("component").agg(F.ceil(most).cast("int").alias("blocks"))
    chosen = chosen.join(blocks, "component")
    texts = source.join(chosen, F.col("id").eqNullSafe(F.col("c_id")) & (F.col("row_hash") == F.col("c_hash"))).select("set_key", "component", "blocks", "text")

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = pa.array([s.tobytes() for s in shingle_sets(batch.column("text"), words)], pa.binary())
            yield pa.record_batch([batch.column("set_key"), batch.column("component"), batch.column("blocks"), own], ["set_key", "component", "blocks", "shingles"])

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("set_key")
        keys = group["set_key"].to_numpy()
        found = linked_sets([np.frombuffer(s, np.uint64) for s in group["shingles"]], percent)
        return pd.DataFrame({"a": keys[[a for a, _ in found]], "b": keys[[b for _, b in found]]}, dtype="int64")

    block = F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")
    other = F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: k != F.col("block"))))
    dealt = (
        texts.mapInArrow(full_sets, "set_key long, component long, blocks int, shingles binary")
        .withColumn("block", block).withColumn("other", other)
        .select("set_key", "shingles", "component", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    )
    return dealt.groupBy("component", "i", "j").applyInPandas(compare, "a long, b long")
