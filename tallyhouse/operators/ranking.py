"""Ordering operators: top-N, top-k per group and distributed global ranks.

``top_n`` keeps the sort and the limit adjacent so Spark plans a
``TakeOrderedAndProject``: each task keeps its own N best rows and only
those are merged, whatever the input size.

``top_k_per_group`` filters a ``row_number`` window, which Spark turns into
a ``WindowGroupLimit`` that keeps only k rows per group before the shuffle.

``global_rank`` and ``running_sum`` need an order over a whole table.  A
window without a partition would move every row into one task, so both
range-partition the rows by the order instead, compute ranks or sums within
each partition, and add per-partition offsets.  Only the offsets (one row
per partition) are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.session import materialize


def top_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows by ``order``; ``n = 0`` is empty, ``n < 0`` raises."""
    if n is None:
        raise ValueError("n must be given")
    if int(n) < 0:
        raise ValueError(f"n must not be negative, got {n}")
    return df.orderBy(*order).limit(int(n))


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (ties broken by the order)."""
    if int(k) < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(
        F.col(rank_col) <= int(k)
    )


def _ranged(df: DataFrame, *spec: int | Column) -> DataFrame:
    """Rows in ranges, with the number of their range in ``_pid``.

    Computed once: each evaluation of a range partitioning samples bounds of
    its own, so ranks and offsets must read the same stored one.
    """
    return materialize(df.repartitionByRange(*spec).withColumn("_pid", F.spark_partition_id()))


def _offsets(ranged: DataFrame, measure: Column) -> DataFrame:
    per_part = ranged.groupBy("_pid").agg(measure.alias("_part"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    return per_part.select(
        "_pid", F.coalesce(F.sum("_part").over(before), F.lit(0)).alias("_offset")
    )


def global_rank(
    df: DataFrame,
    value_col: str,
    rank_col: str = "rank",
    descending: bool = True,
    num_partitions: int | None = None,
) -> DataFrame:
    """Competition rank: 1 + number of rows with a strictly better value.

    Equal values share a rank.  Range partitioning sends equal values to
    the same partition, so a rank within the partition plus the count of
    rows in earlier partitions is the global rank.
    """
    order = F.col(value_col).desc() if descending else F.col(value_col).asc()
    parts = [num_partitions] if num_partitions else []
    ranged = _ranged(df, *parts, order)
    local = ranged.withColumn("_local", F.rank().over(Window.partitionBy("_pid").orderBy(order)))
    offsets = _offsets(ranged, F.count(F.lit(1)))
    return (
        local.join(F.broadcast(offsets), "_pid")
        .withColumn(rank_col, (F.col("_local") + F.col("_offset")).cast("int"))
        .drop("_pid", "_local", "_offset")
    )


def running_sum(
    df: DataFrame,
    order: Sequence[Column],
    value_col: str,
    out_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Cumulative sum of ``value_col`` along a total ``order``, row included."""
    parts = [num_partitions] if num_partitions else []
    ranged = _ranged(df, *parts, *order)
    w = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_local", F.sum(value_col).over(w))
    offsets = _offsets(ranged, F.sum(value_col))
    return (
        local.join(F.broadcast(offsets), "_pid")
        .withColumn(out_col, F.col("_local") + F.col("_offset"))
        .drop("_pid", "_local", "_offset")
    )
