"""Figures over the latest twelve months, put together from results stored per month.

Revenue and sales of months add up, since a sale has one date and one city.
Products and salesmen recur, so each month keeps the set of them, and a later
window counts each once without the facts it came from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.money import REVENUE_TYPE

MONTHS = 12
COUNTS = ["sale_count", "product_count", "salesman_count"]


def city_months(facts: DataFrame) -> DataFrame:
    """What later windows need of each city and month: a row of totals, and one for each product and salesman (``member, id``)."""
    rows = facts.withColumn("month", month_start("date"))
    totals = rows.groupBy("month", "city_id").agg(F.sum("line_total").cast(REVENUE_TYPE).alias("revenue"), F.count_distinct("sale_id").alias("sale_count"))
    members = F.array(*[F.struct(F.lit(name).alias("member"), F.col(f"{name}_id").alias("id")) for name in ("product", "salesman")])
    return totals.unionByName(rows.select("month", "city_id", F.inline(members)).distinct(), allowMissingColumns=True)


def city_trailing_year(stored: DataFrame) -> DataFrame:
    """``city_id, month, revenue, sale_count, product_count, salesman_count`` of each month and the eleven before it.

    A stored row enters the windows at its month and leaves them a year later, a
    product or salesman already where its next month takes over, so each costs
    two changes instead of a copy per window.  Months up to the latest stored one
    are listed where their window holds a fact.
    """
    last = F.lit(stored.agg(F.max("month")).first()[0]).cast("date")
    following = F.lead("month").over(Window.partitionBy("city_id", "member", "id").orderBy("month"))
    year_on = F.add_months("month", MONTHS)
    leaves = F.when(F.col("member").isNull(), year_on).otherwise(F.least(year_on, following))
    rows = stored.select(
        "city_id", "month", leaves.alias("leaves"), F.coalesce("revenue", F.lit(0)).cast(REVENUE_TYPE).alias("revenue"), F.coalesce("sale_count", F.lit(0)).alias("sale_count"),
        *[F.coalesce(F.col("member") == name, F.lit(False)).cast("long").alias(f"{name}_count") for name in ("product", "salesman")],
    )

    def change(month: str, sign: int) -> Column:
        return F.struct(F.col(month).alias("month"), *[(sign * F.col(c)).alias(c) for c in ("revenue", *COUNTS)])

    changes = rows.select("city_id", F.inline(F.array(change("month", 1), change("leaves", -1)))).where(F.col("month") <= last)
    changes = changes.groupBy("city_id", "month").agg(*[F.sum(c).alias(c) for c in ("revenue", *COUNTS)])
    along = Window.partitionBy("city_id").orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(along), -1), last)
    levels = changes.select("city_id", "month", until.alias("until"), F.sum("revenue").over(along).cast(REVENUE_TYPE).alias("revenue"), *[F.sum(c).over(along).alias(c) for c in COUNTS])
    months = F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))).alias("month")
    return levels.where("sale_count > 0").select("city_id", months, "revenue", *COUNTS)
