"""Merkle manifest of a dataset as a persistent tree.

Every row is a leaf.  The leaves of a group stand in order of their ids; eight
neighbours have one parent, and so on up to the group's top, and the tops of all
groups have a root in the same way.  A changed row makes a new version of the
tree: it copies the nodes between its leaf and the root and shares all others.

Nodes are built in aligned blocks, several levels at a time.  A version is
copied through its own block first and goes on along the siblings above that
block, which all rows of the block have in common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.ranking import running_sum
from tallyhouse.session import materialize

FANOUT = 8
#: What stands before and after a node among its siblings, level by level.
PATH = "array<struct<before:string,after:string>>"


def encoded(column: Column) -> Column:
    """A value as its length in UTF-8 bytes, a colon and its text; ``-`` for null."""
    text = column.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(columns: Sequence[Column]) -> Column:
    return F.sha2(F.concat(*[encoded(c) for c in columns]), 256)


def joined_digest(digests: str) -> str:
    return hashlib.sha256(digests.encode()).hexdigest()


def build_levels(nodes: list[str], size: int, height: int) -> list[list[str]]:
    """A block's nodes and ``height`` levels above them, or all levels of a tree whose ``size`` nodes fit the block."""
    levels, whole = [nodes], size <= FANOUT**height
    while len(levels[-1]) > 1 if whole else len(levels) <= height:
        below = levels[-1]
        levels.append([joined_digest("".join(below[i : i + FANOUT])) for i in range(0, len(below), FANOUT)])
    return levels


def siblings(levels: list[list[str]], place: int) -> list[tuple[str, str]]:
    """What stands before and after the ancestors of a node, from its own level up."""
    path = []
    for level in levels[:-1]:
        first = place - place % FANOUT
        path.append(("".join(level[first:place]), "".join(level[place + 1 : first + FANOUT])))
        place //= FANOUT
    return path


def copied_nodes(leaf: str, path: list[tuple[str, str]]) -> list[str]:
    """The nodes that a version with this leaf has of its own, from the leaf to the root."""
    nodes = [leaf]
    for before, after in path:
        nodes.append(joined_digest(before + nodes[-1] + after))
    return nodes


def manifest(docs: DataFrame, columns: Sequence[str], group_col: str, id_col: str, changed: Mapping[str, str] | None = None, height: int = 4) -> DataFrame:
    """One row per row of ``docs``: id, leaf, subroot, root, proof_sha256, version.

    ``columns`` are what a leaf holds.  ``changed`` names the columns that hold
    other values for some of them; each row's version of the tree is the one
    with these values in this row alone.  ``version`` lists the nodes that the
    version does not share with the tree, from the leaf to its own root; for an
    unchanged row they equal the tree's own.  ``proof_sha256`` is the digest of
    all siblings on the way to the root.

    Groups come in ascending order with null first, rows by id with null first;
    rows with equal ids follow each other by leaf, so the result does not depend
    on their order.  A lone row is its own subroot, a lone group's subroot the
    root.  An empty table gives an empty result.  A task builds ``height`` levels
    at a time.
    """
    new = dict(changed or {})
    values = docs.select(
        F.col(id_col).alias("id"), F.col(group_col).alias("group"), leaf_digest([F.col(c) for c in columns]).alias("leaf"),
        leaf_digest([F.col(new.get(c, c)) for c in columns]).alias("new_leaf"),
    )
    leaves = materialize(values.withColumns({"one": F.lit(1).cast("long"), "row": F.monotonically_increasing_id()}))
    order = [F.col(c).asc() for c in ("group", "id", "leaf", "row")]
    leaves = materialize(running_sum(leaves, order, "one", "number").drop("row"))
    trees = leaves.groupBy("group").agg(F.min("number").alias("first"), F.count("*").alias("size")).withColumn("one", F.lit(1).cast("long"))
    trees = materialize(running_sum(trees, [F.col("first").asc()], "one", "tree").select(F.col("group").alias("t_group"), "first", "size", "tree"))
    largest, count = trees.agg(F.coalesce(F.max("size"), F.lit(1)), F.count("*")).first()

    nodes = leaves.join(trees, F.col("group").eqNullSafe(F.col("t_group"))).select(
        "tree", (F.col("number") - F.col("first")).alias("position"), "size", F.col("leaf").alias("digest"), "id", "new_leaf"
    )
    tops = materialize(_tops(nodes, height))
    above = materialize(_paths(tops, -(-largest // FANOUT**height), height))
    subroots = above.where("position = 0").select(F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("position"), F.lit(count).alias("size"), F.col("top").alias("digest"))
    roots = _paths(subroots, count, height).select((F.col("position") + 1).alias("tree"), F.col("path").alias("root_path"), F.col("top").alias("root"))
    above = above.join(roots, "tree").select("tree", "position", F.concat("path", "root_path").alias("path"), F.col("top").alias("subroot"), "root")

    def copy_paths(block: pa.Table, over: pa.Table) -> pa.Table:
        block, over = block.sort_by("position"), over.to_pylist()[0]
        levels = build_levels(block["digest"].to_pylist(), block["size"][0].as_py(), height)
        upper = [(s["before"], s["after"]) for s in over["path"]]
        proofs, versions = [], []
        for place, new_leaf in enumerate(block["new_leaf"].to_pylist()):
            path = siblings(levels, place) + upper
            proofs.append(joined_digest("".join([before + after for before, after in path])))
            versions.append(copied_nodes(new_leaf, path))
        n = len(proofs)
        return pa.table({
            "id": block["id"], "leaf": block["digest"], "subroot": pa.array([over["subroot"]] * n, pa.string()), "root": pa.array([over["root"]] * n, pa.string()),
            "proof_sha256": pa.array(proofs, pa.string()), "version": pa.array(versions, pa.list_(pa.string())),
        })

    kind = docs.schema[id_col].dataType.simpleString()
    return _with_above(nodes, above, height).applyInArrow(copy_paths, f"id {kind}, leaf string, subroot string, root string, proof_sha256 string, version array<string>")


def _block(height: int) -> Column:
    return F.floor(F.col("position") / FANOUT**height).alias("block")


def _tops(nodes: DataFrame, height: int) -> DataFrame:
    """The top of each block as a node of the tree above: ``tree, position, size, digest``."""

    def top(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        size, first, nodes_below = block["size"][0].as_py(), block["position"][0].as_py(), FANOUT**height
        digest = build_levels(block["digest"].to_pylist(), size, height)[-1][0]
        return pa.table({"tree": block["tree"][:1], "position": [first // nodes_below], "size": [-(-size // nodes_below)], "digest": [digest]})

    small = nodes.select("tree", "position", "size", "digest")
    return small.groupBy("tree", _block(height)).applyInArrow(top, "tree long, position long, size long, digest string")


def _with_above(nodes: DataFrame, above: DataFrame, height: int):
    """Each block of nodes together with the row of ``above`` for its top."""
    return nodes.groupBy("tree", _block(height)).cogroup(above.groupBy("tree", F.col("position").alias("block")))


def _paths(nodes: DataFrame, largest: int, height: int) -> DataFrame:
    """``tree, position, path, top`` of every node; no tree has more than ``largest`` nodes."""
    if largest <= 1:
        return nodes.select("tree", "position", F.array().cast(PATH).alias("path"), F.col("digest").alias("top"))

    def extend(block: pa.Table, over: pa.Table) -> pa.Table:
        block, over = block.sort_by("position"), over.to_pylist()[0]
        levels = build_levels(block["digest"].to_pylist(), block["size"][0].as_py(), height)
        paths = [[{"before": b, "after": a} for b, a in siblings(levels, k)] + over["path"] for k in range(len(block))]
        kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
        return pa.table({"tree": block["tree"], "position": block["position"], "path": pa.array(paths, kind), "top": pa.array([over["top"]] * len(block), pa.string())})

    above = _paths(materialize(_tops(nodes, height)), -(-largest // FANOUT**height), height)
    return _with_above(nodes, above, height).applyInArrow(extend, f"tree long, position long, path {PATH}, top string")
