"""Mix sources to target weights along a low-discrepancy schedule.

The words of each source lie on a line, documents in hash order, cut into
blocks of equal length.  A schedule of slots says which source comes next: the
van der Corput point of a slot falls into the source's share of the unit
interval, so any stretch of the schedule holds every source close to its share.
The k-th slot of a source takes its k-th block.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.positions import with_position
from tallyhouse.session import materialize

BLOCK_WORDS = 1024
WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Share:
    """What a source has and what the mix takes from it, in words."""

    source: str | None
    size: int
    target: float


def word_count(text: Column) -> Column:
    """Number of words, as white space separates them; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: Sequence[tuple[str | None, int]], weights: Sequence[float], share: float, most: float) -> list[Share]:
    """Divide ``share`` of all words by weight, a source taking ``most`` times its size at most.

    Weights repeat along the sources, which come by code point with null last.
    What a source cannot take goes to the others by weight.
    """
    ordered = sorted(sizes, key=lambda s: (s[0] is None, s[0] or ""))
    weight = np.resize(np.array(weights, float), len(ordered))
    limit = np.array([s for _, s in ordered], float) * most
    target, open_ = np.zeros(len(ordered)), np.ones(len(ordered), bool)
    rest = share * limit.sum() / most
    while open_.any():
        target[open_] = rest * weight[open_] / weight[open_].sum()
        above = open_ & (target > limit)
        if not above.any():
            break
        target[above] = limit[above]
        rest -= limit[above].sum()
        open_ &= ~above
    return [Share(s, n, float(t)) for (s, n), t in zip(ordered, target, strict=True)]


def points(slots: np.ndarray) -> np.ndarray:
    """Van der Corput points: the binary digits of each slot mirrored at the point."""
    out, step, rest = np.zeros(len(slots)), 0.5, slots.copy()
    while rest.any():
        out += step * (rest & 1)
        rest >>= 1
        step /= 2
    return out


def points_below(slots: np.ndarray, bound: np.ndarray) -> np.ndarray:
    """How many slots before each slot have a point below its bound.

    The slots before n split into runs of a power of two, one for each digit of
    n; the points of a run are evenly spaced.
    """
    total = np.zeros(len(slots), np.int64)
    for k in range(int(slots.max(initial=0)).bit_length()):
        has = (slots >> k) & 1 == 1
        first = points((slots[has] >> (k + 1)) * 2)
        total[has] += np.clip(np.ceil(bound[has] * 2.0**k - first), 0, 2**k).astype(np.int64)
    return total


def schedule(docs: DataFrame, blocks: Sequence[int]) -> DataFrame:
    """``(slot, source_no, block)``: every source gets exactly its number of blocks.

    The rank of a slot within its source follows from the slot number alone, so
    slots are made in parallel.  Sources that the last points leave a few
    blocks short get them at the end.
    """
    spark = docs.sparkSession
    quota = np.array(blocks, np.int64)
    total = int(quota.sum())
    edges = np.concatenate([[0.0], np.cumsum(quota) / max(1, total)])
    edges[-1] = 1.0

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = batch.column(0).to_numpy()
            source = np.searchsorted(edges, points(slot), side="right") - 1
            rank = points_below(slot, edges[source + 1]) - points_below(slot, edges[source])
            fits = rank < quota[source]
            yield pa.record_batch([pa.array(slot[fits]), pa.array(source[fits].astype(np.int32)), pa.array(rank[fits])], ["slot", "source_no", "block"])

    end = np.full(len(edges), total, np.int64)
    below = points_below(end, edges)
    given = np.diff(below)
    late = [(total, int(s), int(g), int(q)) for s, (g, q) in enumerate(zip(given, quota, strict=True)) if g < q]
    made = spark.range(total).mapInArrow(place, "slot long, source_no int, block long")
    rest = spark.createDataFrame(late, "slot long, source_no int, given long, quota long")
    return made.union(rest.select("slot", "source_no", F.explode(F.sequence("given", F.col("quota") - 1))))


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> tuple[DataFrame, DataFrame]:
    """The sized documents and the pieces of them that the mix takes.

    Documents: ``row, id, text_hash, source, size, source_size, target``.
    Pieces: ``slot, row, pass, first_word, words``, in the order of slots.  A
    source's pieces add up to its target, cut to whole words; a document is
    taken again only after all others of its source.  They follow each other by a
    hash of id and text, so the mix is the same however the table is read.  Null is a source of its
    own, the last one; null and empty texts have no words and no pieces.  The
    sources are a list that fits the driver.
    """
    sized = materialize(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.xxhash64(text_col, id_col).alias("text_hash"),
        F.col(source_col).cast("string").alias("source"), word_count(F.col(text_col)).alias("size"),
    ))
    found = sized.groupBy("source").agg(F.sum("size"), F.count("*")).collect()
    shares = targets([(s, n) for s, n, _ in found], weights, share, most)
    numbers = sized.sparkSession.createDataFrame(
        [(i, s.source, s.size, s.target) for i, s in enumerate(shares)], "source_no int, s_source string, source_size long, target double"
    )
    sized = sized.join(F.broadcast(numbers), F.col("source").eqNullSafe(F.col("s_source"))).drop("s_source")
    shuffled = with_position(sized, "source_no", ["text_hash", "row"], sum(r[2] for r in found), F.col("size"), "start")
    again = F.explode(F.sequence(F.lit(0), F.lit(int(np.ceil(most)) - 1)))
    quota = F.floor("target")
    taken = (
        shuffled.where("size > 0").withColumn("pass", again)
        .withColumn("start", F.col("start") + F.col("pass") * F.col("source_size"))
        .withColumn("end", F.least(F.col("start") + F.col("size"), quota))
        .where("start < end")
        .withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / BLOCK_WORDS), F.floor((F.col("end") - 1) / BLOCK_WORDS))))
        .withColumn("from", F.greatest("start", F.col("block") * BLOCK_WORDS))
        .select(
            "row", "pass", "source_no", "block", (F.col("from") - F.col("start")).alias("first_word"),
            (F.least("end", (F.col("block") + 1) * BLOCK_WORDS) - F.col("from")).alias("words"),
        )
    )
    slots = schedule(docs, [-(-int(s.target) // BLOCK_WORDS) for s in shares])
    return sized.drop("source_no"), taken.join(slots, ["source_no", "block"]).select("slot", "row", "pass", "first_word", "words")


def repeat_documents(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Whole documents in the numbers that the mix takes them, with all their columns.

    A document comes once for each pass in which its first word is taken.
    Documents without words are in no mix.
    """
    sized, pieces = mix_sources(docs, weights, share, most, id_col, text_col, source_col)
    times = (
        pieces.where("first_word = 0").groupBy("row").agg(F.count("*").alias("times"))
        .join(sized, "row").groupBy("id", "text_hash").agg(F.sum("times").alias("times"), F.count("*").alias("rows"))
        .select(F.col("id").alias("t_id"), F.col("text_hash").alias("t_hash"), "times", "rows")
    )
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.xxhash64(text_col, id_col).alias("text_hash"))
    joined = rows.join(times, F.col("id").eqNullSafe(F.col("t_id")) & (F.col("text_hash") == F.col("t_hash")))
    # rows that agree in id and text share their turns
    return joined.withColumn("turn", F.explode(F.sequence(F.lit(1), F.ceil(F.col("times") / F.col("rows"))))).select("row.*")
