"""Shards from a weighted hash tree.

A row descends from the root to a shard: at each level every child draws a
number from the row's key and the child's name, scaled by the child's weight,
and the smallest draw wins.  A child's weight is the weight of the shards below
it.  When a shard is added, only the weights on its own path change, so a row
moves only into a subtree that grew; all other subtrees keep their rows.

All steps are DataFrame operations.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.positions import with_position
from tallyhouse.session import materialize


@dataclass(frozen=True)
class Node:
    """A region, rack or shard; a shard has a number and a weight, the others have children."""

    name: str
    children: tuple["Node", ...] = field(default=())
    shard: int = -1
    own_weight: float = 1.0

    @property
    def weight(self) -> float:
        return sum(c.weight for c in self.children) if self.children else self.own_weight


def tree(shards: int, racks_per_region: int = 4, shards_per_rack: int = 2) -> Node:
    """Number the shards through racks and regions in turn.

    With 8 shards a region is full, so a ninth opens a region of its own and
    takes rows only into itself.
    """
    racks: dict[int, dict[int, list[Node]]] = {}
    for s in range(shards):
        rack = s // shards_per_rack
        racks.setdefault(rack // racks_per_region, {}).setdefault(rack, []).append(Node(f"shard {s}", shard=s))
    return Node("root", tuple(Node(f"region {r}", tuple(Node(f"rack {k}", tuple(s)) for k, s in of.items())) for r, of in racks.items()))


def shard_of(key: Column, node: Node) -> Column:
    """The shard that a row of this key descends to."""
    if not node.children:
        return F.lit(node.shard)
    if len(node.children) == 1:
        return shard_of(key, node.children[0])
    draws = [-F.log((F.shiftrightunsigned(F.xxhash64(F.lit(c.name), key), 11) + 0.5) / 2.0**53) / c.weight for c in node.children]
    best = F.least(*draws)
    chosen = F.when(draws[0] == best, shard_of(key, node.children[0]))
    for draw, child in zip(draws[1:], node.children[1:], strict=True):
        chosen = chosen.when(draw == best, shard_of(key, child))
    return chosen


def shard_documents(docs: DataFrame, now: Node, grown: Node, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, size, text_crc32, shard, slot, grown_shard.

    The id alone decides the shard, so rows with equal ids share one, and rows
    without an id share one too.  ``size`` is the text's UTF-8 bytes plus 1;
    null counts as empty.  ``slot`` numbers the rows of a shard from 0 in hash
    order.  Other columns of ``docs`` are not read.
    """
    text, key = F.coalesce(F.col(text_col), F.lit("")), F.coalesce(F.col(id_col).cast("string"), F.lit("none"))
    placed = materialize(docs.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        shard_of(key, now).alias("shard"),
        shard_of(key, grown).alias("grown_shard"),
        F.monotonically_increasing_id().alias("row"),
    )).withColumn("order", F.xxhash64("row"))
    return with_position(placed, "shard", ["order", "row"], placed.count(), name="slot").select("id", "size", "text_crc32", "shard", "slot", "grown_shard")
