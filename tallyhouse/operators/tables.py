"""Warehouse tables: plain Parquet with a folder per load, and one list of finished loads.

``<root>/<table>/load=<id>`` holds the rows of one load, for dated facts below a
folder per month.  ``<root>/loads`` is a small Parquet table of the loads that
are complete.  Rows count once their load is listed there, so a write that fails
shows nothing, and tables that are listed together change together.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.functions.dates import month_start
from tallyhouse.operators.months import in_period

LOADS = "table_name STRING, load STRING, tag STRING, listed_at BIGINT, replaces BOOLEAN, last_id BIGINT"


@dataclass
class StoredTable:
    """The table at ``path``; with ``by_month`` its rows lie in folders by the month of their ``date``."""

    spark: SparkSession
    path: str
    schema: T.StructType
    by_month: bool = False

    def __post_init__(self):
        self.root, self.name = self.path.rstrip("/").rsplit("/", 1)

    def loads(self) -> list[Row]:
        """The loads whose rows count: the last one that replaced the table and those after it."""
        try:
            listed = self.spark.read.schema(LOADS).parquet(f"{self.root}/loads").where(F.col("table_name") == self.name).collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        listed.sort(key=lambda r: r["listed_at"])
        whole = [i for i, r in enumerate(listed) if r["replaces"]]
        return listed[whole[-1] :] if whole else listed

    def read(self, start=None, end=None) -> DataFrame:
        """Current rows, none before the first load; with bounds those dated from ``start`` to ``end``."""
        return self.rows_of([r["load"] for r in self.loads()], start, end)

    def rows_of(self, loads: list[str], start=None, end=None) -> DataFrame:
        if not loads:
            return self.spark.createDataFrame([], self.schema)
        folders = T.StructType([*self.schema.fields, T.StructField("load", T.StringType())])
        if self.by_month:
            folders = folders.add("month", T.DateType())
        rows = self.spark.read.schema(folders).parquet(self.path).where(F.col("load").isin(loads))
        if self.by_month:
            rows = in_period(rows, start, end)
        return rows.select(*self.schema.names)

    def write(self, rows: DataFrame) -> str:
        """Store rows as a new load that nobody reads yet; returns its id for ``list_loads``."""
        load = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        rows, folder = rows.select(*self.schema.names), f"{self.path}/load={load}"
        if self.by_month:
            # files of a useful size, several for a busy month
            rows.withColumn("month", month_start("date")).hint("rebalance", "month").write.partitionBy("month").parquet(folder)
        else:
            rows.write.parquet(folder)
        return load

    def entry(self, load: str, replaces: bool, tag: str | None = None, last_id: int | None = None) -> tuple:
        """The row that lists a load of this table."""
        return self.name, load, tag, time.time_ns(), replaces, last_id

    def _store(self, rows: DataFrame, replaces: bool, tag: str | None, last_id: int | None) -> DataFrame:
        done = [r["load"] for r in self.loads() if r["tag"] == tag] if tag else []
        if not done:
            done = [self.write(rows)]
            list_loads(self.spark, self.root, [self.entry(done[0], replaces, tag, last_id)])
        return self.rows_of(done)

    def append(self, rows: DataFrame, tag: str | None = None, last_id: int | None = None) -> DataFrame:
        """Add rows and return them as stored.

        A ``tag``, such as the id of a micro-batch, names the load: while its rows
        count, another load of that name writes nothing.
        """
        return self._store(rows, False, tag, last_id)

    def replace(self, rows: DataFrame, tag: str | None = None, last_id: int | None = None) -> DataFrame:
        """Make rows the whole content, also where they were read from this table."""
        return self._store(rows, True, tag, last_id)


def list_loads(spark: SparkSession, root: str, entries: list[tuple]) -> None:
    """Let readers see loads of one or more tables, all at once: they are listed in a single file."""
    spark.createDataFrame(entries, LOADS).coalesce(1).write.mode("append").parquet(f"{root}/loads")
