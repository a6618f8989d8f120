"""Take a decision about documents back to the full rows of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.session import materialize

#: Rows up to which a table is sent to every executor.
BROADCAST_ROWS = 100_000


def row_hash(id_col: str, text_col: str) -> Column:
    """Tells apart rows that share an id but not a text."""
    return F.xxhash64(F.col(text_col), F.col(id_col))


def sized(df: DataFrame) -> DataFrame:
    """The table, computed, and marked to be sent to every executor if it is small."""
    df = materialize(df)
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def keep_rows(docs: DataFrame, chosen: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows of ``docs`` whose id and text stand in ``chosen(id, row_hash)``, one row for each.

    Rows that agree in id and text are the same document delivered twice; one
    of them stays.  All columns of ``docs`` are returned, whatever their names.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), row_hash(id_col, text_col).alias("row_hash"))
    wanted = chosen.select(F.col("id").alias("wanted_id"), F.col("row_hash").alias("wanted_hash"))
    same = F.col("id").eqNullSafe(F.col("wanted_id")) & (F.col("row_hash") == F.col("wanted_hash"))
    once = Window.partitionBy("id", "row_hash").orderBy("row_hash")
    return rows.join(wanted, same, "left_semi").withColumn("copy", F.row_number().over(once)).where("copy = 1").select("row.*")
