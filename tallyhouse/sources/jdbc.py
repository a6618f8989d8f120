"""JDBC reads of the transactional source database.

The id cursor is a plain ``where`` on the relation, which Spark pushes into
the database's query.  Large tables can be read in parallel slices with a
partition column and bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    reader = reader.option("fetchsize", str(fetch_size))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 8))
        )
    return reader.load()


def read_jdbc_above_mark(spark: SparkSession, url: str, table: str, mark: int, **kwargs) -> DataFrame:
    """Rows with ``id`` strictly above ``mark``; the predicate runs in the database."""
    return read_jdbc_table(spark, url, table, **kwargs).where(F.col("id") > F.lit(int(mark)))


def jdbc_max(spark: SparkSession, url: str, table: str, column: str, properties: dict | None = None) -> int:
    """``max(column)`` computed by the database (0 for an empty table)."""
    reader = spark.read.format("jdbc").option("url", url).option(
        "query", f"SELECT COALESCE(MAX({column}), 0) AS m FROM {table}"
    )
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return int(reader.load().first()[0])
