"""Names that salesmen have had, and sales under the name of their time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import utc_date
from tallyhouse.functions.money import REVENUE_TYPE
from tallyhouse.plans.dimensions import accepted_salesman_records


def salesman_name_history(feed: DataFrame) -> DataFrame:
    """``id, version, name, valid_from, valid_to``: one row per unbroken spell of one name.

    Accepted responses apply in fetch order, as for the current dimension; the
    spells without ``valid_to`` are that dimension.  A name that comes back later
    is a spell of its own.
    """
    applied = Window.partitionBy("id").orderBy("fetched_at", "response_id")
    records = accepted_salesman_records(feed).withColumn("before", F.lag("name").over(applied))
    spells = records.where(F.col("before").isNull() | (F.col("before") != F.col("name")))
    return spells.select(
        "id", F.row_number().over(applied).alias("version"), "name",
        F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(applied).alias("valid_to"),
    )


def revenue_by_name_at_sale(facts: DataFrame, names: DataFrame) -> DataFrame:
    """Revenue of each spell of ``salesman_name_history`` by the dates of the sales.

    A spell applies from the UTC date it starts on; the last of several on one
    date does.  Sales before any spell count for the first that applies.  Sales
    are summed by salesman and date first, so that one ordered pass over names
    and dates of a salesman finds the name of each date.
    """
    applies = names.groupBy(F.col("id").alias("salesman_id"), utc_date("valid_from").alias("date")).agg(F.max("version").alias("version"))
    daily = facts.groupBy("salesman_id", "date").agg(F.sum("line_total").alias("total"), F.count("*").alias("lines"))
    events = applies.unionByName(daily, allowMissingColumns=True)
    # names that start on a date come before its sales
    along = Window.partitionBy("salesman_id").orderBy("date", F.col("version").isNull())
    so_far = along.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ahead = along.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    found = F.coalesce(F.last("version", ignorenulls=True).over(so_far), F.first("version", ignorenulls=True).over(ahead))
    totals = (
        events.withColumn("version", found).where(F.col("lines").isNotNull())
        .groupBy("salesman_id", "version")
        .agg(
            F.sum("total").cast(REVENUE_TYPE).alias("total_sales"), F.sum("lines").alias("line_count"),
            F.min("date").alias("first_sale_date"), F.max("date").alias("last_sale_date"),
        )
    )
    named = totals.join(names.select(F.col("id").alias("salesman_id"), "version", "name"), ["salesman_id", "version"])
    return named.select("salesman_id", "version", "name", "total_sales", "line_count", "first_sale_date", "last_sale_date")
