"""Streaming application of salesman service responses to the dimension.

Each micro-batch judges its responses with the dimension rules.  Accepted
records merge into a ``salesman_names`` table that keeps, per id, the name
with the greatest (fetched_at, response_id): a commutative merge, so a
response arriving late, twice or in another micro-batch changes nothing it
should not.  Rejected responses go to a quarantine table.  Writes are
tagged with the batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.tables import StoredTable
from tallyhouse.plans.dimensions import judge_responses
from tallyhouse.schemas import columns_schema
from tallyhouse.sources.xml_feed import shred_parsed
from tallyhouse.session import materialize

NAMES_SCHEMA = columns_schema("id BIGINT, name STRING, fetched_at TIMESTAMP, response_id BIGINT")
REJECTED_SCHEMA = columns_schema("response_id BIGINT, fetched_at TIMESTAMP, record_count INT, reason STRING")


class SalesmanFeedApplier:
    def __init__(self, spark: SparkSession, root: str):
        root = root.rstrip("/")
        self.spark = spark
        self.names = StoredTable(spark, f"{root}/salesman_names", NAMES_SCHEMA)
        self.rejected = StoredTable(spark, f"{root}/rejected_salesman_responses", REJECTED_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        tag = f"b{batch_id:012d}"
        judged = judge_responses(batch.select("response_id", "fetched_at", "payload")).transform(materialize)
        seen_rejected = self.rejected.read().select("response_id")
        self.rejected.append(
            judged.where(F.col("reason").isNotNull())
            .join(seen_rejected, "response_id", "left_anti")
            .select("response_id", "fetched_at", "record_count", "reason"),
            tag=tag,
        )
        records = shred_parsed(judged.where(F.col("reason").isNull())).select("id", "name", "fetched_at", "response_id")
        merged = records.unionByName(self.names.read()).groupBy("id").agg(
            F.max(F.struct("fetched_at", "response_id", "name")).alias("v")
        ).select("id", "v.name", "v.fetched_at", "v.response_id")
        self.names.replace(merged, tag=tag)

    def dimension(self) -> DataFrame:
        return self.names.read().select("id", "name")


def start_salesman_feed(feed_stream: DataFrame, root: str, checkpoint: str, trigger: dict | None = None):
    applier = SalesmanFeedApplier(feed_stream.sparkSession, root)
    query = (
        feed_stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(applier.process)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    return query, applier
