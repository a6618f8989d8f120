"""Positions of rows within groups of any size, without a task per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_PART = 50_000


def with_position(df: DataFrame, group: str, order: list[str], rows: int, size: Column | None = None, name: str = "position") -> DataFrame:
    """Add the sum of ``size`` (default 1 a row) over the rows that precede a row in its group.

    The first column of ``order`` is a hash that spreads the rows of a group.
    It deals every group into parts of about ``ROWS_PER_PART`` rows; each part
    is summed by itself and starts where the parts before it end.  Which part a
    row belongs to depends on the row alone, so a recomputed task agrees with
    the others.  ``rows`` is the number of rows of ``df``; ``group`` holds no
    nulls, and ``order`` should tell all rows apart.
    """
    size = F.lit(1).cast("long") if size is None else size
    parts = max(1, -(-rows // ROWS_PER_PART))
    sized = df.withColumns({"_size": size, "_part": F.pmod(F.col(order[0]), F.lit(parts))})
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        sized.groupBy(group, "_part").agg(F.sum("_size").alias("_total"))
        .select(group, "_part", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_start"))
    )
    own = Window.partitionBy(group, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        sized.withColumn(name, F.coalesce(F.sum("_size").over(own), F.lit(0)))
        .join(starts, [group, "_part"])
        .withColumn(name, F.col(name) + F.col("_start"))
        .drop("_size", "_part", "_start")
    )
