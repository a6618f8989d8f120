"""Integrity checks that the warehouse enforces before any write.

Each check returns a DataFrame of violations; an empty result means the
batch passes.  Loaders call :func:`raise_on_violations`, which stores every
violation and puts the number of rows per rule in the error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import new_work_folder


class ValidationError(ValueError):
    """A batch breaks a warehouse rule; nothing was written."""

    def __init__(self, table: str, violations: list[dict], path: str | None = None):
        self.table = table
        self.path = path
        self.violations = violations
        shown = "; ".join(str(v) for v in violations)
        super().__init__(f"{table}: batch rejected: {shown}" + (f"; all rows in {path}" if path else ""))


def null_counts(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """One row per column: ``table_name, column_name, null_count``.

    A single aggregate computes every count in one pass; ``unpivot`` turns
    the one wide row into rows.
    """
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return wide.unpivot([], list(columns), "column_name", "null_count").select(
        F.lit(table).alias("table_name"), "column_name", F.col("null_count").cast("bigint")
    )


def duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values held by two or more rows, with ``row_count``."""
    key = list(key)
    cond = F.lit(True)
    for k in key:
        cond = cond & F.col(k).isNotNull()
    return (
        df.where(cond)
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def missing_references(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Non-null child values with no parent row, with the child ``row_count``.

    The child is aggregated by value first, then anti-joined, so the join
    sees one row per distinct value however skewed the child column is.
    """
    values = (
        child.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("missing_value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    parents = parent.select(F.col(parent_key).alias("missing_value")).where(
        F.col("missing_value").isNotNull()
    )
    return values.join(parents, "missing_value", "left_anti")


def raise_on_violations(table: str, violations: DataFrame) -> None:
    """Store all violations and raise :class:`ValidationError` if there are any.

    Every row goes to a table of its own below the shared folder; the error
    holds the number of rows per ``rule`` and the table's path.
    """
    if violations.isEmpty():
        return
    path = new_work_folder(violations.sparkSession, f"violations-{table}")
    rest = [c for c in violations.columns if c != "rule"]
    violations.select("rule", F.to_json(F.struct(*rest)).alias("row")).write.parquet(path)
    counts = violations.sparkSession.read.parquet(path).groupBy("rule").count().orderBy("rule").collect()
    raise ValidationError(table, [{"rule": r["rule"], "rows": r["count"]} for r in counts], path)


def compare_tables(first: DataFrame, second: DataFrame, key: str = "id") -> DataFrame:
    """One row per key of either table: its rows in each, and the columns of ``second``.

    ``same`` is true where each table holds one row of the key and these agree in
    every column, nulls included.  Both tables have the columns of ``first``.
    """
    values = [c for c in first.columns if c != key]
    both = first.select(key, F.struct(*values).alias("row"), F.lit(1).alias("_table")).unionAll(second.select(key, F.struct(*values), F.lit(2)))
    rows = [F.count_if(F.col("_table") == n).alias(name) for n, name in ((1, "first_rows"), (2, "second_rows"))]
    # nearly every key has two rows, so these are shuffled as they are, not as wide partial results
    counted = both.repartition(key).groupBy(key).agg(
        *rows, F.min("row").alias("_lo"), F.max("row").alias("_hi"), F.max(F.when(F.col("_table") == 2, F.col("row"))).alias("_later")
    )
    same = (F.col("first_rows") == 1) & (F.col("second_rows") == 1) & F.col("_lo").eqNullSafe(F.col("_hi"))
    return counted.select(key, "first_rows", "second_rows", "_later.*", same.alias("same"))
