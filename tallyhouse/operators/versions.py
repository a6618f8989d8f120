"""Collapsing repeated rows of a key into one row, or none.

The test for "all rows of a group carry the same values" is column-wise:
two rows differ exactly when some column differs, and a column differs
within a group exactly when its ``min`` and ``max`` differ or NULLs are
mixed with values (``count(c)`` is neither 0 nor the group's row count).
These are primitive aggregates, so Spark plans them as hash aggregates with
map-side partial aggregation: a key held by very many rows costs a partial
aggregate, never a buffered group, and identical copies count once.

Where nearly every row has a key of its own, such aggregates hold a wide entry
per row.  ``distinct_versions`` sorts the rows by key instead, which needs far
less memory and can spill.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def all_not_null(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def column_aggs(values: Sequence[str]) -> list[Column]:
    """Row count plus min, max and non-null count of each value column."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in values:
        aggs += [F.min(c).alias(f"_lo_{c}"), F.max(c).alias(f"_hi_{c}"), F.count(c).alias(f"_c_{c}")]
    return aggs


def all_rows_equal(values: Sequence[str]) -> Column:
    """True when the aggregated rows of a group carry identical values (see module notes)."""
    same = F.lit(True)
    for c in values:
        same = (
            same
            & F.col(f"_lo_{c}").eqNullSafe(F.col(f"_hi_{c}"))
            & ((F.col(f"_c_{c}") == 0) | (F.col(f"_c_{c}") == F.col("_n")))
        )
    return same


def distinct_versions(df: DataFrame, key: Sequence[str], values: Sequence[str], *order: Column) -> DataFrame:
    """One copy of every distinct row, with ``_version``: its place among those of its key, by ``order``, then ``values``.

    The rows lie together by key and in that order, so windows over the key
    that follow need no other shuffle or sort.
    """
    along = Window.partitionBy(*key).orderBy(*order, *values)
    numbered = df.withColumns({"_version": F.dense_rank().over(along), "_copies": F.row_number().over(along) - F.rank().over(along)})
    return numbered.where("_copies = 0").drop("_copies")


def single_valid_row(
    df: DataFrame,
    key: Sequence[str],
    values: Sequence[str],
    valid: Column,
) -> DataFrame:
    """Per non-null key, its one distinct row, when every row of it is valid.

    A key is dropped when any of its rows is invalid or when it holds two or
    more distinct rows.  Returns ``key + values``.
    """
    key = list(key)
    rows = df.where(all_not_null(key)).select(*key, *values, F.coalesce(valid, F.lit(False)).alias("_valid"))
    rows = distinct_versions(rows, key, [*values, "_valid"])
    rows = rows.withColumn("_versions", F.max("_version").over(Window.partitionBy(*key)))
    return rows.where((F.col("_versions") == 1) & F.col("_valid")).select(*key, *values)


def latest_version(
    df: DataFrame,
    key: Sequence[str],
    order_col: str,
    values: Sequence[str],
    count_versions: bool = False,
) -> DataFrame:
    """Per key, the row with the greatest ``order_col``.

    Identical copies count once.  When two distinct rows share the greatest
    ``order_col`` the key is left out.  Returns ``key + values + order_col``
    and, with ``count_versions``, ``version_count`` (distinct rows of the
    key).

    One shuffle and one sort by the key serve everything.
    """
    key = list(key)
    newest_first = F.col(order_col).desc()
    rows = distinct_versions(df.select(*key, *values, order_col), key, values, newest_first)
    rows = rows.withColumn("_earlier", F.lead(order_col).over(Window.partitionBy(*key).orderBy(newest_first)))
    out = [*key, *values, order_col]
    if count_versions:
        rows = rows.withColumn("version_count", F.max("_version").over(Window.partitionBy(*key)))
        out.append("version_count")
    alone = F.col(order_col).isNotNull() & ~F.col(order_col).eqNullSafe(F.col("_earlier"))
    return rows.where((F.col("_version") == 1) & alone).select(*out)
