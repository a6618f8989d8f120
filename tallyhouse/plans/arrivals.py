"""Health of the sale line extract, and what faults in the sources cost."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import utc_date
from tallyhouse.functions.money import REVENUE_TYPE, fits_fact_amount, line_total
from tallyhouse.operators.versions import all_not_null
from tallyhouse.plans.facts import LINE_COLUMNS, LINE_VALUES, latest_lines, valid_headers


def arrival_quality_by_day(sale_items: DataFrame, sale_headers: DataFrame) -> DataFrame:
    """Per UTC date of arrival: rows, repeats, edited lines, late lines, missing values, and lines without a sale.

    A line is late when it first arrives below an id of an earlier date, where a
    load by id no longer looks.
    """
    day = utc_date("committed_at").alias("arrival_date")
    along = Window.partitionBy("id").orderBy("committed_at", *LINE_VALUES)
    rows = sale_items.where("committed_at IS NOT NULL").select(*LINE_COLUMNS).withColumns(
        {
            "nth": F.row_number().over(along), "copies": F.row_number().over(along) - F.rank().over(along),
            "first": F.first("committed_at").over(along), "next": F.lead("committed_at").over(along),
        }
    )
    # one row per date: as small as the calendar
    earlier = Window.orderBy("arrival_date").rowsBetween(Window.unboundedPreceding, -1)
    tops = sale_items.groupBy(day).agg(F.max("id").alias("top")).select("arrival_date", F.max("top").over(earlier).alias("passed"))
    # a line counts as edited once a day, at its last row of that day
    last = F.col("next").isNull() | (utc_date("next") > F.col("arrival_date"))
    days = rows.withColumn("arrival_date", day).join(F.broadcast(tops), "arrival_date").groupBy("arrival_date").agg(
        F.count("*").alias("row_count"), F.count_if(F.col("copies") > 0).alias("repeated_rows"),
        F.count_if(last & (F.col("committed_at") > F.col("first"))).alias("edited_lines"),
        F.count_if((F.col("nth") == 1) & (F.col("id") > 0) & (F.col("id") < F.col("passed"))).alias("late_lines"),
        F.count_if(~all_not_null(LINE_VALUES)).alias("incomplete_rows"),
    )
    orphans = (
        sale_items.where("sale_id IS NOT NULL").select("sale_id", day)
        .join(sale_headers.select(F.col("id").alias("sale_id")), "sale_id", "left_anti")
        .groupBy("arrival_date").agg(F.count("*").alias("orphan_rows"))
    )
    return days.join(orphans, "arrival_date", "left").fillna(0, "orphan_rows")


def revenue_blocked_by_fault(
    sale_items: DataFrame, sale_headers: DataFrame, dims: dict[str, DataFrame], source_ids: dict[str, DataFrame]
) -> DataFrame:
    """The missing or invalid sales, salesmen, cities and products that keep complete lines out of the facts.

    ``dims`` holds the clean ``salesman``, ``city`` and ``product`` ids and
    ``source_ids`` all ids of these and of ``sale`` in the sources, valid or not.
    A line counts in full under each of its faults, and as a sole line where it
    has no other.
    """

    def fault(name: str, member: str):
        """The fault of a row whose member is in no dimension."""
        return F.when(F.col(f"{name}_known").isNull(), F.struct(F.lit(name).alias("fault"), F.col(member).alias("missing_id")))

    def marked(rows: DataFrame, name: str) -> DataFrame:
        known = dims[name].select(F.col("id").alias(f"{name}_id"), F.lit(True).alias(f"{name}_known"))
        return rows.join(known, f"{name}_id", "left")

    # salesman and city are tested once per sale, not once per line
    sales = marked(marked(valid_headers(sale_headers), "salesman"), "city")
    sales = sales.select(F.col("id").alias("sale_id"), F.lit(True).alias("sale_known"), F.array_compact(F.array(fault("salesman", "salesman_id"), fault("city", "city_id"))).alias("of_sale"))
    lines = latest_lines(sale_items).where(fits_fact_amount(line_total())).select("sale_id", "product_id", line_total().alias("value"))
    lines = marked(lines.join(sales, "sale_id", "left"), "product")
    own = F.array_compact(F.array(fault("sale", "sale_id"), fault("product", "product_id")))
    faults = F.when(F.col("of_sale").isNull(), own).otherwise(F.concat("of_sale", own))
    sole = F.col("n") == 1
    blocked = (
        lines.select("value", faults.alias("faults")).select("value", F.size("faults").alias("n"), F.inline("faults"))
        .groupBy("fault", "missing_id")
        .agg(
            F.count("*").alias("line_count"), F.sum("value").cast(REVENUE_TYPE).alias("blocked_value"),
            F.count_if(sole).alias("sole_lines"), F.sum(F.when(sole, F.col("value")).otherwise(0)).cast(REVENUE_TYPE).alias("sole_value"),
        )
    )
    ids = [df.select(F.lit(name).alias("fault"), F.col("id").alias("missing_id")) for name, df in source_ids.items()]
    exists = reduce(DataFrame.union, ids).distinct().withColumn("id_exists", F.lit(True))
    return blocked.join(exists, ["fault", "missing_id"], "left").select(
        "fault", "missing_id", F.coalesce("id_exists", F.lit(False)).alias("id_exists"), "line_count", "blocked_value", "sole_lines", "sole_value"
    )
