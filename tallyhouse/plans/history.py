"""Reads of the stored ranking histories.

History tables are append-only: rerunning a report appends a second copy,
and reads return every run.  A period lookup is exact equality of both
bounds, never overlap, and applies only when both bounds are given.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CITY_JSON_FIELDS = [
    ("city_name", "cityName"),
    ("state", "state"),
    ("total_sales", "totalSales"),
    ("period_start", "periodStart"),
    ("period_end", "periodEnd"),
    ("computed_at", "computedAt"),
]
SALESMAN_JSON_FIELDS = [
    ("salesman_name", "salesmanName"),
    ("total_sales", "totalSales"),
    ("period_start", "periodStart"),
    ("period_end", "periodEnd"),
    ("computed_at", "computedAt"),
]
JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}


def history_all(history: DataFrame) -> DataFrame:
    """Every stored row, largest total first."""
    return history.orderBy(F.col("total_sales").desc())


def history_by_period(history: DataFrame, start: date, end: date) -> DataFrame:
    """Stored rows of one exact period, largest total first."""
    exact = (F.col("period_start") == F.lit(start)) & (F.col("period_end") == F.lit(end))
    return history.where(exact).orderBy(F.col("total_sales").desc())


def history_lookup(history: DataFrame, start: date | None = None, end: date | None = None) -> DataFrame:
    """The read endpoint: one exact period when both bounds are given, else everything."""
    if start is not None and end is not None:
        return history_by_period(history, start, end)
    return history_all(history)


def history_json(history: DataFrame, fields: list[tuple[str, str]]) -> DataFrame:
    """Rows rendered as JSON objects with camelCase keys, in the order of ``history_all``.

    Totals keep exactly two decimals, dates are ``yyyy-MM-dd`` and the run
    time is UTC with microseconds and no zone.
    """
    record = F.struct(*[F.col(src).alias(dst) for src, dst in fields])
    return history_all(history).select(F.to_json(record, JSON_OPTIONS).alias("json"))


def city_history_json(history: DataFrame) -> DataFrame:
    return history_json(history, CITY_JSON_FIELDS)


def salesman_history_json(history: DataFrame) -> DataFrame:
    return history_json(history, SALESMAN_JSON_FIELDS)


def history_latest_runs(history: DataFrame) -> DataFrame:
    """Rows of the most recent run of each period; repeats within that run stay."""
    w = Window.partitionBy("period_start", "period_end")
    return (
        history.withColumn("_latest", F.max("computed_at").over(w))
        .where(F.col("computed_at") == F.col("_latest"))
        .drop("_latest")
    )
