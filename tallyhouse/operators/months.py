"""Plain Parquet tables in one folder per month.

The month of a row's date names its folder, so a read for a period opens only
that period's folders, and a write replaces only the months it is about.  Spark
moves new files in place when the whole write has succeeded; until then readers
see the previous content.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.functions.dates import month_start
from tallyhouse.session import materialize, new_work_folder

CODEC = "zstd"  # about half the size of Spark's default


def in_period(rows: DataFrame, start: date | str | None = None, end: date | str | None = None, date_col: str = "date") -> DataFrame:
    """Rows dated from ``start`` to ``end``, both included; the bounds on ``month`` spare the other folders."""
    if start is not None:
        first = F.lit(start).cast("date")
        rows = rows.where((F.col("month") >= month_start(first)) & (F.col(date_col) >= first))
    if end is not None:
        last = F.lit(end).cast("date")
        rows = rows.where((F.col("month") <= month_start(last)) & (F.col(date_col) <= last))
    return rows


def read_months(spark: SparkSession, path: str, start: date | str | None = None, end: date | str | None = None, date_col: str = "date") -> DataFrame:
    """Rows of a period with their ``month``; without bounds all rows."""
    return in_period(spark.read.parquet(path), start, end, date_col)


def months_of(rows: DataFrame) -> set[date]:
    """The months that hold rows: a list as long as the calendar."""
    return {r["month"] for r in rows.select("month").distinct().collect()}


def stored_months(spark: SparkSession, path: str) -> set[date]:
    """The months of the table at ``path``, none where there is no table yet."""
    try:
        return months_of(spark.read.parquet(path))
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return set()
        raise


def _together(rows: DataFrame) -> DataFrame:
    """Rows dealt by ``month`` for files of a useful size, several for a busy month."""
    return rows.hint("rebalance", "month")


def store_by_month(rows: DataFrame, label: str, order: Sequence[str] = ("sale_id", "id")) -> DataFrame:
    """``store_once`` with the rows of a month together, so that ``write_months`` can take them as they lie.

    Within a month they lie in ``order``: like values side by side take less disk.
    """
    path, month = new_work_folder(rows.sparkSession, label), T.StructField("month", T.DateType())
    dealt = _together(rows.withColumn("month", month_start("date"))).sortWithinPartitions("month", *order)
    dealt.write.partitionBy("month").parquet(path, compression=CODEC)
    return rows.sparkSession.read.schema(T.StructType([*rows.schema.fields, month])).parquet(path).select(*rows.columns)


def write_months(rows: DataFrame, path: str, months: Iterable[date] | None = None, date_col: str = "date", together: bool = False) -> None:
    """Make ``rows`` the content of ``months``, by default of the whole table.

    Months without rows are left empty.  ``rows`` may come from the same table:
    they are computed before anything is replaced.  Rows without a date go to a
    folder of their own.  Rows that ``store_by_month`` keeps ``together`` are
    neither computed first nor shuffled.
    """
    spark = rows.sparkSession
    new = rows.withColumn("month", month_start(date_col))
    new = new if together else _together(materialize(new))
    emptied = (stored_months(spark, path) if months is None else set(months)) - months_of(new)
    new.write.partitionBy("month").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path, compression=CODEC)
    for month in emptied - {None}:
        new.drop("month").limit(0).write.mode("overwrite").parquet(f"{path}/month={month}")
