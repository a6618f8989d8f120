"""Sale lines that wait for their salesman.

Lines and service responses arrive apart, so a line can name a salesman that no
response has held yet.  Such lines wait in a table of their own and become facts
when the salesman arrives.

A load handles what arrived in one span of time.  It reads the lines that the
load before it left waiting and writes its facts and what still waits under its
own number, so a load that stopped can simply run again: it replaces its own
rows and nothing is loaded twice or lost.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.dimensions import accepted_salesman_records
from tallyhouse.plans.facts import facts_from_lines, latest_lines, valid_headers
from tallyhouse.session import materialize


def lines_to_load(sale_items: DataFrame, sale_headers: DataFrame, dim_city: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Fact rows, with ``committed_at``, that pass every rule but that their salesman is known."""
    return facts_from_lines(latest_lines(sale_items), valid_headers(sale_headers), dim_city, dim_product, None, keep=["committed_at"])


def salesman_arrivals(feed: DataFrame) -> DataFrame:
    """``salesman_id, known_at``: when an accepted response first held each salesman."""
    return accepted_salesman_records(feed).groupBy(F.col("id").alias("salesman_id")).agg(F.min("fetched_at").alias("known_at"))


def load_span(spark: SparkSession, root: str, load: int, lines: DataFrame, arrivals: DataFrame, since: datetime | None, until: datetime) -> None:
    """Load the lines committed and the salesmen that arrived after ``since`` up to ``until``.

    Loads count from 0 and follow each other without gaps in time.  Facts go to
    ``fact_sales`` with ``loaded_at``, the time their salesman arrived, if they had
    to wait for it; the others stay in ``waiting_lines``.
    """
    new = lines.where(F.col("committed_at") <= F.lit(until))
    if load:
        new = new.where(F.col("committed_at") > F.lit(since))
        new = new.unionByName(spark.read.parquet(f"{root}/waiting_lines/load={load - 1}"))
    known = arrivals.where(F.col("known_at") <= F.lit(until))
    judged = materialize(new.join(known, "salesman_id", "left"))
    waited = F.when(F.col("committed_at") < F.col("known_at"), F.col("known_at"))
    judged.where("known_at is null").drop("known_at").write.mode("overwrite").parquet(f"{root}/waiting_lines/load={load}")
    facts = judged.where("known_at is not null").withColumn("loaded_at", waited).drop("known_at")
    facts.write.mode("overwrite").parquet(f"{root}/fact_sales/load={load}")


def load_in_spans(spark: SparkSession, root: str, lines: DataFrame, arrivals: DataFrame, spans: int, first: int = 0) -> DataFrame:
    """Run the loads of ``spans`` equal spans of time, from load ``first`` on; returns all stored facts."""
    times = lines.select(F.col("committed_at").alias("t")).unionByName(arrivals.select(F.col("known_at").alias("t")))
    start, end = times.agg(F.min("t"), F.max("t")).first()
    if start is None:
        start = end = datetime(1970, 1, 1)
    cuts = [start + (end - start) * k / spans for k in range(1, spans)] + [end]
    for load in range(first, spans):
        load_span(spark, root, load, lines, arrivals, cuts[load - 1] if load else None, cuts[load])
    return spark.read.parquet(f"{root}/fact_sales")
