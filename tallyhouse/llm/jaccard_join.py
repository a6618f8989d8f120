"""Join documents whose word n-grams have a given Jaccard similarity.

Two similar sets differ in so few n-grams that, dealt by hash into a few more
parts than that, they agree in at least one whole part.  Sets that share a part
hang together in clusters; no similar pair is missed.  Clusters are cut into
tiles by the size of the sets.  In a tile each set has a bitmap of its hashed
n-grams: the bits that only one of two sets has bound their overlap from above,
and only pairs that may still be similar have their sorted arrays intersected.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.components import components
from tallyhouse.llm.near_duplicates import shingle_sets
from tallyhouse.llm.rows import row_hash, sized
from tallyhouse.llm.words import mix
from tallyhouse.session import materialize

#: N-grams that are compared in one task at most, unless two sets have more; small sets count as ``SMALL``.
TILE_GRAMS, SMALL = 1 << 20, 512
#: 64-bit words of a bitmap at most.
WIDEST = 256


def size_bands(percent: int) -> np.ndarray:
    """First size of each band; sets that can be similar lie in one band or in neighbouring ones."""
    edges = [1]
    while edges[-1] < 1 << 40:
        edges.append(100 * edges[-1] // percent + 1)
    return np.array(edges)


def most_differences(size: int, percent: int) -> int:
    """N-grams that two similar sets can differ in, the smaller having at most ``size``."""
    return (100 - percent) * (size + 100 * size // percent) // (100 + percent)


def part_keys(grams: np.ndarray, bands: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two similar, different sets share at least one.

    A set takes part in its own band and, as the larger set, in the one below.
    Where sets differ in one n-gram at most, the keys are those of the set and of
    the set without any one n-gram.  Elsewhere they are the contents of its
    parts.  There are some parts to spare, so empty parts, which say nothing, are
    left out unless a set has more of them than that.
    """
    own, out = int(np.searchsorted(bands, len(grams), side="right")) - 1, []
    spread = mix(grams ^ np.uint64(0x5851F42D4C957F2D))
    for band in {max(0, own - 1), own}:
        differences = most_differences(int(bands[band + 1]) - 1, percent)
        if differences == 0:
            continue
        if differences == 1:
            whole = spread.sum(keepdims=True)
            keys = np.concatenate([whole, whole - spread])
        else:
            spare = 1 + differences // 8
            parts = differences + 1 + spare
            part = (grams % np.uint64(parts)).astype(np.int64)
            keys = np.zeros(parts, np.uint64)
            np.add.at(keys, part, spread)
            filled = np.bincount(part, minlength=parts) > 0
            keys = mix(keys) + np.arange(parts, dtype=np.uint64)
            if parts - filled.sum() <= spare:
                keys = keys[filled]
        out.append(mix(keys + np.uint64(band << 32)))
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def _keyed(source: DataFrame, words: int, percent: int) -> DataFrame:
    """``id, row_hash, n_grams, digest, keys``; equal sets have equal digests, empty ones none."""
    bands = size_bands(percent)

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, digests, keys = [], [], []
            for grams in shingle_sets(batch.column("text"), words):
                n.append(len(grams))
                digests.append(hashlib.sha256(grams.tobytes()).digest() if len(grams) else None)
                keys.append(part_keys(grams, bands, percent).view(np.int64) if len(grams) else [])
            yield pa.record_batch(
                [batch.column("id"), batch.column("row_hash"), pa.array(n, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["id", "row_hash", "n_grams", "digest", "keys"],
            )

    return source.mapInArrow(key, f"id {source.schema['id'].dataType.simpleString()}, row_hash long, n_grams long, digest binary, keys array<long>")


def bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """One row of 64-bit words per set, with a bit set for each hashed n-gram; the largest set fills a quarter."""
    lengths = np.array([len(s) for s in sets])
    width = min(WIDEST, 1 << max(0, int(4 * lengths.max() - 1).bit_length() - 6))
    bit = mix(np.concatenate(sets) + np.uint64(1)) % np.uint64(64 * width)
    out = np.zeros(len(sets) * width, np.uint64)
    np.bitwise_or.at(out, np.repeat(np.arange(len(sets)) * width, lengths) + (bit >> np.uint64(6)).astype(np.int64), np.uint64(1) << (bit & np.uint64(63)))
    return out.reshape(len(sets), width)


def linked_in_tile(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Similar pairs that hold together all that similar pairs hold together; ``sets`` ascend by size.

    Pairs whose sets are linked already, directly or through others, are not compared.
    """
    lengths, bits = np.array([len(s) for s in sets]), bitmaps(sets)
    flat, start = np.concatenate(sets), np.cumsum([len(s) for s in sets]) - lengths
    group, links = np.arange(len(sets)), []
    for a in range(len(sets) - 1):
        n = lengths[a]
        end = int(np.searchsorted(lengths * percent, 100 * n, side="right"))
        b = np.flatnonzero(group[a + 1 : end] != group[a]) + a + 1
        if not len(b):
            continue
        # of n + m n-grams two similar sets have so many in common
        least = -(-percent * (n + lengths[b]) // (100 + percent))
        only_a, only_b = np.bitwise_count(bits[a] & ~bits[b]).sum(1, dtype=np.int64), np.bitwise_count(bits[b] & ~bits[a]).sum(1, dtype=np.int64)
        fits = np.minimum(n - only_a, lengths[b] - only_b) >= least
        b, least = b[fits], least[fits]
        # some at a time, as one link may settle many pairs
        for i in range(0, len(b), 256):
            some, need = b[i : i + 256], least[i : i + 256]
            grams = np.concatenate([flat[start[k] : start[k] + lengths[k]] for k in some])
            found = sets[a][np.minimum(np.searchsorted(sets[a], grams), n - 1)] == grams
            common = np.add.reduceat(found, np.cumsum(lengths[some]) - lengths[some], dtype=np.int64)
            for k in some[common >= need]:
                if group[k] != group[a]:
                    group[group == group[k]] = group[a]
                    links.append((a, int(k)))
    return links


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, n_grams, component_id.

    Two documents are linked when ``100 * common >= percent * all`` of their
    distinct word n-grams; words are what white space separates, A-Z in lower
    case, and a text with fewer than ``words`` of them is one n-gram.
    ``component_id`` is the smallest id that links lead to, the row's own
    included; null ids name a component only if it has no other.  Null texts and
    texts without words have no n-grams and are linked with nothing.  An empty
    table gives an empty result.
    """
    source = docs.select(F.col(id_col).alias("id"), row_hash(id_col, text_col).alias("row_hash"), F.col(text_col).cast("string").alias("text"))
    keyed = materialize(_keyed(source, words, percent).withColumn("row", F.monotonically_increasing_id()))
    # one row stands for all with the same set
    repeated = keyed.where("digest is not null").groupBy("digest").agg(F.min("row").alias("first"), F.count("*").alias("rows")).where("rows > 1")
    rows = keyed.join(sized(repeated.select("digest", "first")), "digest", "left").select("id", "row_hash", "row", "n_grams", F.coalesce("first", "row").alias("set"), "keys")
    places = rows.where("row = set").select("set", "n_grams", F.explode("keys").alias("key"))
    shared = places.groupBy("key").agg(F.min("set").alias("center"), F.max("set").alias("last")).where("center <> last").select("key", "center")
    clusters = materialize(components(places.join(shared, "key").select(F.col("set").alias("a"), F.col("center").alias("b"))))
    linked = components(_links(source, keyed, clusters, words, percent))
    named = rows.drop("keys").join(linked.withColumnRenamed("node", "set"), "set", "left").withColumn("component", F.coalesce("component", "set"))
    smallest = named.groupBy("component").agg(F.min("id").alias("smallest"), F.count("*").alias("members")).where("members > 1")
    return named.join(smallest, "component", "left").select("id", "n_grams", F.when(F.col("members").isNull(), F.col("id")).otherwise(F.col("smallest")).alias("component_id"))


def _band(size: Column, percent: int) -> Column:
    """Number of the size band, as many as matter for texts that fit a row."""
    edges = [int(e) for e in size_bands(percent) if e < 1 << 31]
    return F.size(F.filter(F.array(*[F.lit(e) for e in edges]), lambda e: e <= size))


def _links(source: DataFrame, keyed: DataFrame, clusters: DataFrame, words: int, percent: int) -> DataFrame:
    """Confirmed links ``(a, b)`` between the sets of each cluster."""
    members = materialize(
        clusters.withColumnRenamed("node", "row").join(keyed.select("row", "id", "row_hash", "n_grams"), "row")
        .select(F.col("row").alias("set"), "component", "n_grams", F.col("id").alias("m_id"), F.col("row_hash").alias("m_hash"), _band(F.col("n_grams"), percent).alias("band"))
    )
    # a cluster that fits one tile is not cut
    weight = F.sum(F.greatest("n_grams", F.lit(SMALL)))
    whole = members.groupBy("component").agg(weight.alias("weight")).select("component", (F.col("weight") <= TILE_GRAMS).alias("fits"))
    members = members.join(whole, "component").withColumn("band", F.when(F.col("fits"), 0).otherwise(F.col("band"))).drop("fits")
    tiles = members.groupBy("component", "band").agg(F.when(F.col("band") == 0, 1).otherwise(F.ceil(2 * weight / TILE_GRAMS)).cast("int").alias("tiles"))
    others = sized(tiles.select(F.col("component").alias("o_component"), F.col("band").alias("o_band"), F.col("tiles").alias("o_tiles")))
    tile = F.pmod(F.xxhash64("set"), F.col("tiles")).cast("int")
    placed = sized(members.join(tiles, ["component", "band"]).withColumn("tile", tile).drop("tiles", "n_grams"))
    texts = source.join(placed, F.col("id").eqNullSafe(F.col("m_id")) & (F.col("row_hash") == F.col("m_hash"))).select("set", "component", "band", "tile", "text")

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = pa.array([s.tobytes() for s in shingle_sets(batch.column("text"), words)], pa.binary())
            yield pa.record_batch([*[batch.column(c) for c in ("set", "component", "band", "tile")], grams], ["set", "component", "band", "tile", "grams"])

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("set")
        group = group.iloc[np.argsort(group["grams"].str.len(), kind="stable")]
        found = linked_in_tile([np.frombuffer(s, np.uint64) for s in group["grams"]], percent)
        sets = group["set"].to_numpy()
        return pd.DataFrame({"a": sets[[a for a, _ in found]], "b": sets[[b for _, b in found]]}, dtype="int64")

    # a set meets the tiles of its own band and of both neighbours
    here, there = F.struct("band", "tile"), F.struct(F.col("o_band").alias("band"), F.col("o_tile").alias("tile"))
    dealt = (
        texts.mapInArrow(full_sets, "set long, component long, band int, tile int, grams binary")
        .join(others, (F.col("component") == F.col("o_component")) & F.col("o_band").between(F.col("band") - 1, F.col("band") + 1))
        .withColumn("o_tile", F.explode(F.sequence(F.lit(0), F.col("o_tiles") - 1)))
        .select("set", "grams", "component", F.least(here, there).alias("i"), F.greatest(here, there).alias("j"))
    )
    # dealt out by tile, so that a large cluster does not stay in one task
    return dealt.repartition("component", "i", "j").groupBy("component", "i", "j").applyInPandas(compare, "a long, b long")
