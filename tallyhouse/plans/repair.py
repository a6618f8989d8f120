"""Correct a stored fact table that missed late and edited lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.operators.months import read_months, store_by_month, write_months
from tallyhouse.schemas import FACT_COLUMNS
from tallyhouse.session import materialize


def fact_corrections(stored: DataFrame, right: DataFrame) -> DataFrame:
    """``id, action, old_line_total, new_line_total, old_month, new_month`` of every fact that is not right.

    ``action`` is ``insert`` for a fact that is missing, ``delete`` for one that
    should not be there and ``update`` for one that differs in any column.

    Facts that are alike on both sides drop out first.  They meet by sale, since
    the lines of a sale share most values and take less room when shuffled
    together.  Only the others are then matched by id.
    """
    both = stored.select(*FACT_COLUMNS, F.lit(True).alias("stored")).unionByName(right.select(*FACT_COLUMNS, F.lit(False).alias("stored")))
    alike = Window.partitionBy(*FACT_COLUMNS)
    sides = both.repartition("sale_id").withColumns({"_least": F.min("stored").over(alike), "_most": F.max("stored").over(alike)})
    # an id should be there once on each side; if it is not, its rows are matched one by one
    nth = F.row_number().over(Window.partitionBy("id", "stored").orderBy("line_total", "date"))
    wrong = sides.where("_least = _most").select("id", "line_total", "date", "stored").repartition("id").withColumn("_nth", nth)

    def of(side: Column, value: Column) -> Column:
        return F.max(F.when(side, value))

    old, new = F.col("stored"), ~F.col("stored")
    return wrong.groupBy("id", "_nth").agg(
        F.when(~F.max("stored"), "insert").when(F.min("stored"), "delete").otherwise("update").alias("action"),
        of(old, F.col("line_total")).alias("old_line_total"), of(new, F.col("line_total")).alias("new_line_total"),
        of(old, month_start("date")).alias("old_month"), of(new, month_start("date")).alias("new_month"),
    ).drop("_nth")


def repair_fact_table(spark: SparkSession, path: str, corrections_path: str, right: DataFrame, together: bool = False) -> DataFrame:
    """Make the facts stored by month at ``path`` equal ``right``; returns the corrections.

    Only months with a correction are written again.  The corrections are added
    to their own table first, so a repair that stops halfway leaves a list of
    what it was about, and the next one finds what is left.  Facts that
    ``store_by_month`` keeps ``together`` are not stored again for the comparison.
    """
    right = right.select(*FACT_COLUMNS)
    right = right if together else store_by_month(right, "right_facts")
    found = materialize(fact_corrections(read_months(spark, path), right))
    touched = found.select(F.explode(F.array("old_month", "new_month")).alias("month")).where("month is not null")
    months = [r["month"] for r in touched.distinct().collect()]
    corrections = found.select("id", "action", "old_line_total", "new_line_total")
    if months:
        corrections.write.mode("append").parquet(corrections_path)
        write_months(right.where(month_start("date").isin(months)), path, months, together=True)
    return corrections
