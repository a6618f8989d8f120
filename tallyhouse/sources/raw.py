"""Access to the raw input tables stored as parquet under one folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import deal_by_size


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` as it is stored."""
    return spark.read.parquet(table_path(folder, name))


class Sources:
    """The six raw inputs of the warehouse, read lazily from one folder.

    Each property is a plain parquet scan, so Catalyst prunes columns and
    pushes filters into it for every plan that uses it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        deal_by_size(spark)

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def sale_headers(self) -> DataFrame:
        return self._read("sale_headers")

    @cached_property
    def sale_items(self) -> DataFrame:
        return self._read("sale_items")

    @cached_property
    def product_file(self) -> DataFrame:
        return self._read("product_file")

    @cached_property
    def city_file(self) -> DataFrame:
        return self._read("city_file")

    @cached_property
    def salesman_feed(self) -> DataFrame:
        return self._read("salesman_feed")

    @cached_property
    def report_runs(self) -> DataFrame:
        return self._read("report_runs")
