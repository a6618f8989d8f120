"""Exact duplicates from content-defined chunk recipes.

A text is cut where its own characters say so, which makes equal passages yield
equal chunks wherever they stand.  Distinct chunks are gathered once to check
that a chunk's 64-bit identifier stands for one chunk only; where two chunks
clash, the later ones get a number of their own.  Documents are then compared
by their ordered identifier lists, so a long text is moved at most once, and
repeated passages are moved once for all documents.

All steps are DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.rows import keep_rows, row_hash
from tallyhouse.session import materialize

#: 1,024 to 16,384 characters, up to the first letter pair that ends a chunk or the end of the text.
CHUNKS = r"(?s).{1024,16384}?(?:[aeinrst][ \n][b-fpw])|.{1,16384}"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalized(text: Column) -> Column:
    """A-Z in lower case, everything else as it is; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def chunks(text: Column) -> Column:
    """Consecutive chunks that together are the whole text."""
    return F.regexp_extract_all(text, F.lit(CHUNKS), F.lit(0))


def find_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", chunk_hash: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """One row per row of ``docs``: id, row_hash, text_sha256, keep_id, group_size, kept.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty, so null and empty texts form one group.  The row with the largest id
    stays; a null id is smaller than any other, and of rows with equal ids one
    stays.  Other columns of ``docs`` are not read.  An empty table gives an
    empty result.
    """
    text = docs.select(F.col(id_col).alias("id"), row_hash(id_col, text_col).alias("row_hash"), normalized(F.col(text_col)).alias("text"))
    parts = text.select("id", "row_hash", "text", chunks(F.col("text")).alias("chunks"))
    clashing = _clashing_chunks(parts, chunk_hash)
    recipes = parts.select(
        "id", "row_hash", F.sha2("text", 256).alias("text_sha256"),
        F.transform("chunks", lambda c: chunk_hash(c)).alias("recipe"),
        F.monotonically_increasing_id().alias("row"),
    )
    if clashing.isEmpty():
        recipes = materialize(recipes.withColumn("later", F.array().cast("array<string>")))
    else:
        recipes = materialize(_tell_apart(recipes, parts, clashing, chunk_hash))
    same = ["recipe", "later"]
    groups = (
        recipes.groupBy(*same)
        .agg(F.count("*").alias("group_size"), F.max("id").alias("keep_id"), F.max_by("row", "id").alias("keep_row"), F.min("row").alias("any_row"))
        .where("group_size > 1")
        .select(*[F.col(c).alias(f"g_{c}") for c in same], F.xxhash64(*same).alias("g_key"), "group_size", "keep_id", F.coalesce("keep_row", "any_row").alias("keep_row"))
    )
    joined = recipes.withColumn("key", F.xxhash64(*same)).join(
        groups, (F.col("key") == F.col("g_key")) & (F.col("recipe") == F.col("g_recipe")) & (F.col("later") == F.col("g_later")), "left"
    )
    alone = F.col("group_size").isNull()
    return joined.select(
        "id", "row_hash", "text_sha256",
        F.when(alone, F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (alone | (F.col("row") == F.col("keep_row"))).alias("kept"),
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    found = find_exact_duplicates(docs, id_col, text_col)
    return keep_rows(docs, found.where("kept").select("id", "row_hash"), id_col, text_col)


def _clashing_chunks(parts: DataFrame, chunk_hash: Callable[[Column], Column]) -> DataFrame:
    """Chunks whose identifier is taken by a smaller chunk: hash, chunk, number (from 1)."""
    distinct = parts.select(F.explode("chunks").alias("chunk")).select(chunk_hash(F.col("chunk")).alias("hash"), "chunk").distinct()
    shared = distinct.groupBy("hash").count().where("count > 1").select("hash")
    number = F.row_number().over(Window.partitionBy("hash").orderBy("chunk")) - 1
    return materialize(distinct.join(shared, "hash", "left_semi").withColumn("number", number).where("number > 0"))


def _tell_apart(recipes: DataFrame, parts: DataFrame, clashing: DataFrame, chunk_hash: Callable[[Column], Column]) -> DataFrame:
    """Add to each recipe the places and numbers of its clashing chunks."""
    at = parts.select("id", "row_hash", F.posexplode("chunks").alias("place", "chunk")).withColumn("hash", chunk_hash(F.col("chunk")))
    later = (
        at.join(clashing, ["hash", "chunk"])
        .groupBy("id", "row_hash")
        .agg(F.array_sort(F.collect_set(F.concat_ws(":", "place", "number"))).alias("later"))
        .select(F.col("id").alias("l_id"), F.col("row_hash").alias("l_hash"), "later")
    )
    same = F.col("id").eqNullSafe(F.col("l_id")) & (F.col("row_hash") == F.col("l_hash"))
    return recipes.join(later, same, "left").drop("l_id", "l_hash").withColumn("later", F.coalesce("later", F.array().cast("array<string>")))
