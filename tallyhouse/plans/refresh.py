"""Stored aggregates and fact folders kept current without full rebuilds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.money import REVENUE_TYPE
from tallyhouse.operators.tables import StoredTable
from tallyhouse.plans.analytics import monthly_revenue_by_city
from tallyhouse.schemas import FACT_SALES, columns_schema

MONTHLY_CITY_SCHEMA = columns_schema(
    "city_id BIGINT, month DATE, revenue DECIMAL(20,2), line_count BIGINT, sale_count BIGINT, units BIGINT"
)


def month_totals(facts_by_month: DataFrame) -> DataFrame:
    return facts_by_month.groupBy("month").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("line_total").cast(REVENUE_TYPE).alias("revenue")
    )


def refresh_monthly_city_revenue(
    spark: SparkSession, path: str, new_facts: DataFrame, all_facts: DataFrame
) -> DataFrame:
    """Merge newly loaded facts into the stored monthly city aggregate.

    Revenue, lines and units add up; distinct sales cannot, so ``sale_count``
    is recounted from ``all_facts`` for the (city, month) pairs the batch
    touches only.  The merged aggregate is written as a new load, so a
    failed refresh leaves the old one readable.  An empty batch writes
    nothing.
    """
    table = StoredTable(spark, path, MONTHLY_CITY_SCHEMA)
    if new_facts.isEmpty():
        return table.read()
    delta = new_facts.groupBy("city_id", month_start("date").alias("month")).agg(
        F.sum("line_total").alias("d_revenue"),
        F.count(F.lit(1)).alias("d_lines"),
        F.sum("quantity").cast("bigint").alias("d_units"),
    )
    touched = delta.select("city_id", "month")
    recount = (
        all_facts.withColumn("month", month_start("date"))
        .join(touched, ["city_id", "month"], "left_semi")
        .groupBy("city_id", "month")
        .agg(F.count_distinct("sale_id").alias("d_sales"))
    )
    stored = table.read()
    merged = stored.join(delta.join(recount, ["city_id", "month"], "left"), ["city_id", "month"], "full_outer")
    zero = F.lit(0)
    out = merged.select(
        "city_id",
        "month",
        (F.coalesce("revenue", zero.cast(REVENUE_TYPE)) + F.coalesce("d_revenue", zero.cast(REVENUE_TYPE)))
        .cast(REVENUE_TYPE)
        .alias("revenue"),
        (F.coalesce("line_count", zero) + F.coalesce("d_lines", zero)).cast("bigint").alias("line_count"),
        F.when(F.col("d_lines").isNotNull(), F.col("d_sales")).otherwise(F.col("sale_count")).cast("bigint").alias("sale_count"),
        (F.coalesce("units", zero) + F.coalesce("d_units", zero)).cast("bigint").alias("units"),
    )
    return table.replace(out)


def store_monthly_city_revenue(spark: SparkSession, path: str, facts: DataFrame) -> DataFrame:
    """Write the full monthly city aggregate of ``facts`` as the stored table."""
    table = StoredTable(spark, path, MONTHLY_CITY_SCHEMA)
    return table.replace(monthly_revenue_by_city(facts))


def source_fact_reconciliation(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Month by month, how a stored fact table differs from what the sources imply.

    One full outer join on the fact id classifies every id as missing, extra,
    changed or equal.  Each fact then counts once in the month of either side,
    so one aggregate gives all figures.
    """
    cols = [c for c in FACT_SALES.columns if c != "id"]
    e = expected.select("id", F.struct(*cols).alias("e"))
    f = stored.select("id", F.struct(*cols).alias("f"))
    in_e, in_f = F.col("e").isNotNull(), F.col("f").isNotNull()
    changed = in_e & in_f & ~F.col("e").eqNullSafe(F.col("f"))

    def side(name: str, missing, extra, changed):
        row = F.col(name)
        return F.struct(
            month_start(row["date"]).alias("month"), F.lit(name).alias("side"), row["line_total"].alias("total"),
            missing.alias("missing"), extra.alias("extra"), changed.alias("changed"),
        )

    no = F.lit(False)
    sides = F.array(F.when(in_e, side("e", ~in_f, no, changed)), F.when(in_f, side("f", no, ~in_e, no)))
    rows = e.join(f, "id", "full_outer").select(F.inline(F.array_compact(sides)))
    of_e, of_f = F.col("side") == "e", F.col("side") == "f"

    def revenue(of):
        return F.coalesce(F.sum(F.when(of, F.col("total"))), F.lit(0)).cast(REVENUE_TYPE)

    return rows.groupBy("month").agg(
        F.count_if(of_e).alias("expected_lines"),
        F.count_if(of_f).alias("loaded_lines"),
        F.count_if(F.col("missing")).alias("missing_lines"),
        F.count_if(F.col("extra")).alias("extra_lines"),
        F.count_if(F.col("changed")).alias("changed_lines"),
        revenue(of_e).alias("expected_revenue"),
        revenue(of_f).alias("loaded_revenue"),
    )
