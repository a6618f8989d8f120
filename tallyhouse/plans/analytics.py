"""Revenue analytics over the clean fact table.

Every report aggregates first and joins labels afterwards, so joins see one
row per group.  Orders over a whole table (cumulative shares, global ranks)
use the range-partitioned operators in ``operators.ranking`` instead of an
unpartitioned window.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.money import REVENUE_TYPE
from tallyhouse.operators.ranking import running_sum, top_k_per_group, top_n
from tallyhouse.plans.reports import facts_in_period
from tallyhouse.session import materialize



def _zero():
    return F.lit(Decimal("0.00")).cast(REVENUE_TYPE)


def _revenue():
    return F.sum("line_total").cast(REVENUE_TYPE)


def daily_revenue_series(facts: DataFrame) -> DataFrame:
    """One row per calendar date from the first to the last fact date, gaps filled with zeros.

    The calendar is generated from the span of the daily aggregate, so it
    grows with the number of days, not with the facts.
    """
    daily = facts.groupBy("date").agg(
        _revenue().alias("revenue"),
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("sale_id").alias("sale_count"),
    )
    calendar = daily.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).where(
        F.col("lo").isNotNull()
    ).select(F.explode(F.sequence("lo", "hi")).alias("date"))
    return calendar.join(daily, "date", "left").select(
        "date",
        F.coalesce("revenue", _zero()).alias("revenue"),
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
        F.coalesce("sale_count", F.lit(0)).cast("bigint").alias("sale_count"),
    )


def sales_by_weekday(facts: DataFrame) -> DataFrame:
    """Revenue, sales and lines per ISO weekday (1 = Monday ... 7 = Sunday)."""
    return facts.groupBy((F.weekday("date") + 1).cast("int").alias("weekday")).agg(
        _revenue().alias("revenue"),
        F.count_distinct("sale_id").alias("sale_count"),
        F.count(F.lit(1)).alias("line_count"),
    )


def salesman_activity_span(facts: DataFrame) -> DataFrame:
    """First and last sale date, active days, distinct sales and revenue per salesman."""
    return facts.groupBy("salesman_id").agg(
        F.min("date").alias("first_sale_date"),
        F.max("date").alias("last_sale_date"),
        F.count_distinct("date").alias("active_days"),
        F.count_distinct("sale_id").alias("sale_count"),
        _revenue().alias("revenue"),
    )


def inactive_salesmen(facts: DataFrame, dim_salesman: DataFrame, start, end) -> DataFrame:
    """Salesmen with no fact in the period, with their last sale before it."""
    active = facts_in_period(facts, start, end).select(F.col("salesman_id").alias("id"))
    idle = dim_salesman.join(active, "id", "left_anti")
    before = (
        facts.where(F.col("date") < F.lit(start).cast("date"))
        .groupBy(F.col("salesman_id").alias("id"))
        .agg(F.max("date").alias("last_sale_date"))
    )
    return idle.join(before, "id", "left").select(
        F.col("id").alias("salesman_id"), F.col("name").alias("salesman_name"), "last_sale_date"
    )


def unsold_products(facts: DataFrame, dim_product: DataFrame, start, end) -> DataFrame:
    """Catalogue products with no fact in the period (a return counts as a sale)."""
    sold = facts_in_period(facts, start, end).select(F.col("product_id").alias("id"))
    return dim_product.join(sold, "id", "left_anti").select(
        F.col("id").alias("product_id"), "name", "category", "base_price"
    )


def city_period_comparison(facts: DataFrame, a_start, a_end, b_start, b_end) -> DataFrame:
    """Revenue per city in two periods side by side, in one pass over the facts."""
    in_a = F.col("date").between(F.lit(a_start).cast("date"), F.lit(a_end).cast("date"))
    in_b = F.col("date").between(F.lit(b_start).cast("date"), F.lit(b_end).cast("date"))
    zero = F.lit(Decimal("0.00")).cast("decimal(10,2)")
    per = facts.where(in_a | in_b).groupBy("city_id").agg(
        F.sum(F.when(in_a, F.col("line_total")).otherwise(zero)).cast(REVENUE_TYPE).alias("revenue_a"),
        F.sum(F.when(in_b, F.col("line_total")).otherwise(zero)).cast(REVENUE_TYPE).alias("revenue_b"),
    )
    return per.withColumn("change", (F.col("revenue_b") - F.col("revenue_a")).cast("decimal(21,2)"))


def price_deviation_by_product(facts: DataFrame, dim_product: DataFrame) -> DataFrame:
    """How far charged prices fall below each product's list price."""
    prices = dim_product.where(F.col("base_price") > 0).select(
        F.col("id").alias("product_id"), "base_price"
    )
    lines = facts.select("product_id", "unit_price").join(prices, "product_id")
    discount = (F.col("base_price") - F.col("unit_price")) / F.col("base_price")
    return lines.groupBy("product_id", "base_price").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(F.col("unit_price") < F.col("base_price")).alias("below_base_lines"),
        F.count_if(F.col("unit_price") > F.col("base_price")).alias("above_base_lines"),
        F.avg(discount).cast("double").alias("avg_discount"),
    )


def lower_median_price(facts: DataFrame, min_lines: int = 20) -> DataFrame:
    """Exact lower median of ``unit_price`` per product with at least ``min_lines`` facts.

    Lines are first counted per (product, price), so a product with very
    many lines costs one row per distinct price; a running count over those
    rows finds the price at position ceil(n / 2).
    """
    counts = facts.groupBy("product_id", "unit_price").agg(F.count(F.lit(1)).alias("_c"))
    w_all = Window.partitionBy("product_id")
    w_run = w_all.orderBy("unit_price").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.withColumn("_n", F.sum("_c").over(w_all)).withColumn("_cum", F.sum("_c").over(w_run))
    return (
        ranked.where((F.col("_n") >= min_lines) & (F.col("_cum") >= F.ceil(F.col("_n") / 2)))
        .groupBy("product_id")
        .agg(F.min("unit_price").alias("median_price"))
    )


def unit_price_outliers(facts: DataFrame, min_lines: int = 20, low: str = "0.5", high: str = "1.5") -> DataFrame:
    """Facts priced below ``low`` x or above ``high`` x their product's lower median."""
    med = lower_median_price(facts, min_lines)
    lo = F.col("median_price") * F.lit(Decimal(low))
    hi = F.col("median_price") * F.lit(Decimal(high))
    return (
        facts.select("id", "product_id", "unit_price")
        .join(med, "product_id")
        .where((F.col("unit_price") < lo) | (F.col("unit_price") > hi))
        .select("id", "product_id", "unit_price", F.col("median_price").cast("decimal(10,2)"))
    )


def product_abc_classes(facts: DataFrame, a_share: str = "0.80", b_share: str = "0.95") -> DataFrame:
    """Classes A/B/C by cumulative share of revenue, largest products first.

    The class test compares exact decimals: the revenue before a product is
    below ``a_share`` (or ``b_share``) of the positive total.
    """
    # One row per product, materialized once: the total, the ranking and the
    # non-positive products all read it.
    per = facts.groupBy("product_id").agg(_revenue().alias("revenue")).transform(materialize)
    positive = per.where(F.col("revenue") > 0)
    total = positive.agg(F.sum("revenue")).first()[0]
    others = per.where(F.col("revenue") <= 0).select(
        "product_id", "revenue", F.lit(None).cast("double").alias("cumulative_share"), F.lit("C").alias("class")
    )
    if total is None:
        return others
    total_lit = F.lit(Decimal(total))
    run = running_sum(positive, [F.col("revenue").desc(), F.col("product_id").asc()], "revenue", "_run")
    before = F.col("_run") - F.col("revenue")
    cls = (
        F.when(before < total_lit * F.lit(Decimal(a_share)), F.lit("A"))
        .when(before < total_lit * F.lit(Decimal(b_share)), F.lit("B"))
        .otherwise(F.lit("C"))
    )
    ranked = run.select(
        "product_id",
        "revenue",
        (F.col("_run").cast("double") / F.lit(float(total))).alias("cumulative_share"),
        cls.alias("class"),
    )
    return ranked.unionByName(others)


def returns_by_product(facts: DataFrame) -> DataFrame:
    """Per product with a return: returned units and value, units sold and the return rate."""
    q = F.col("quantity")
    per = facts.groupBy("product_id").agg(
        F.count_if(q < 0).alias("_neg"),
        F.sum(F.when(q < 0, -q)).cast("bigint").alias("returned_units"),
        (-F.sum(F.when(q < 0, F.col("line_total")))).cast(REVENUE_TYPE).alias("returned_value"),
        F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0)).cast("bigint").alias("sold_units"),
    )
    rate = F.when(F.col("sold_units") != 0, F.col("returned_units") / F.col("sold_units"))
    return per.where(F.col("_neg") > 0).select(
        "product_id", "returned_units", "returned_value", "sold_units", rate.cast("double").alias("return_rate")
    )


def top_cities_per_state(facts: DataFrame, dim_city: DataFrame, start, end, k: int = 3) -> DataFrame:
    """The k best cities within each state by period revenue, ties by lower id."""
    totals = facts_in_period(facts, start, end).groupBy("city_id").agg(_revenue().alias("total_sales"))
    labelled = totals.join(
        dim_city.select(F.col("id").alias("city_id"), F.col("name").alias("city_name"), "state"), "city_id"
    )
    ranked = top_k_per_group(
        labelled, ["state"], [F.col("total_sales").desc(), F.col("city_id").asc()], k, "rank_in_state"
    )
    return ranked.select("state", "rank_in_state", "city_id", "city_name", "total_sales")


def top_products_by_revenue(facts: DataFrame, dim_product: DataFrame, start, end, n: int = 10) -> DataFrame:
    """The n products with the highest period revenue, ranked, with units and labels."""
    per = facts_in_period(facts, start, end).groupBy("product_id").agg(
        _revenue().alias("total_sales"), F.sum("quantity").cast("bigint").alias("units")
    )
    order = [F.col("total_sales").desc(), F.col("product_id").asc()]
    best = top_n(per, order, n)
    # At most n rows remain, so numbering them in one window is cheap.
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    dim = dim_product.select(F.col("id").alias("product_id"), "name", "category")
    return ranked.join(dim, "product_id", "left").select(
        "rank", "product_id", "name", "category", "total_sales", "units"
    )


def top_salesmen_per_city(facts: DataFrame, dim_salesman: DataFrame, start, end, k: int = 3) -> DataFrame:
    """The k best salesmen within each city by period revenue, ties by lower id."""
    totals = facts_in_period(facts, start, end).groupBy("city_id", "salesman_id").agg(
        _revenue().alias("total_sales")
    )
    ranked = top_k_per_group(
        totals, ["city_id"], [F.col("total_sales").desc(), F.col("salesman_id").asc()], k, "rank_in_city"
    )
    dim = dim_salesman.select(F.col("id").alias("salesman_id"), F.col("name").alias("salesman_name"))
    return ranked.join(dim, "salesman_id", "left").select(
        "city_id", "rank_in_city", "salesman_id", "salesman_name", "total_sales"
    )


def monthly_revenue_by_city(facts: DataFrame) -> DataFrame:
    """Revenue, lines, distinct sales and units per (city, first day of month)."""
    return facts.groupBy("city_id", month_start("date").alias("month")).agg(
        _revenue().alias("revenue"),
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("sale_id").alias("sale_count"),
        F.sum("quantity").cast("bigint").alias("units"),
    )


def monthly_revenue_by_category(facts: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Revenue, units and lines per (category as stored, month); aggregated per product first."""
    per = facts.groupBy("product_id", month_start("date").alias("month")).agg(
        _revenue().alias("revenue"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("line_count"),
    )
    cats = dim_product.select(F.col("id").alias("product_id"), "category")
    return per.join(cats, "product_id").groupBy("category", "month").agg(
        F.sum("revenue").cast(REVENUE_TYPE).alias("revenue"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("line_count").cast("bigint").alias("line_count"),
    )


def revenue_rollup_year_state_category(facts: DataFrame, dim_city: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Revenue by (year, state, category) with subtotals; ``level`` counts the rolled-up columns.

    Facts are pre-aggregated per (year, city, product) before the label
    joins, so the joins and the rollup see far fewer rows than the facts.
    """
    pre = facts.groupBy(F.year("date").alias("year"), "city_id", "product_id").agg(
        F.sum("line_total").alias("revenue"), F.count(F.lit(1)).alias("line_count")
    )
    pre = pre.join(dim_city.select(F.col("id").alias("city_id"), "state"), "city_id").join(
        dim_product.select(F.col("id").alias("product_id"), "category"), "product_id"
    )
    rolled = pre.rollup("year", "state", "category").agg(
        F.sum("revenue").cast(REVENUE_TYPE).alias("revenue"),
        F.sum("line_count").cast("bigint").alias("line_count"),
        F.grouping_id().alias("_gid"),
    )
    return rolled.select(
        F.bit_count("_gid").cast("int").alias("level"),
        F.col("year").cast("int"),
        "state",
        "category",
        "revenue",
        "line_count",
    )


def city_month_over_month_growth(facts: DataFrame) -> DataFrame:
    """Each city's month against the calendar month before it (0 when absent)."""
    monthly = monthly_revenue_by_city(facts).select("city_id", "month", "revenue")
    prev = monthly.select(
        "city_id", F.add_months("month", 1).alias("month"), F.col("revenue").alias("prev_revenue")
    )
    joined = monthly.join(prev, ["city_id", "month"], "left").withColumn(
        "prev_revenue", F.coalesce("prev_revenue", _zero())
    )
    growth = F.when(
        F.col("prev_revenue") != 0,
        (F.col("revenue") - F.col("prev_revenue")) / F.col("prev_revenue"),
    )
    return joined.select("city_id", "month", "revenue", "prev_revenue", growth.cast("double").alias("growth"))


def salesman_running_revenue(facts: DataFrame) -> DataFrame:
    """Revenue per salesman and date, with the cumulative revenue to that date.

    The window runs over one row per (salesman, date), so even the busiest
    salesman's partition is bounded by the number of calendar days.
    """
    daily = facts.groupBy("salesman_id", "date").agg(_revenue().alias("day_revenue"))
    w = Window.partitionBy("salesman_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cumulative_revenue", F.sum("day_revenue").over(w).cast(REVENUE_TYPE))


def sale_basket_stats(facts: DataFrame) -> DataFrame:
    """Per sale with a clean fact: its header fields, lines, units, distinct products and total."""
    return facts.groupBy("sale_id").agg(
        F.max("date").alias("date"),
        F.max("salesman_id").alias("salesman_id"),
        F.max("city_id").alias("city_id"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.count_distinct("product_id").alias("distinct_products"),
        _revenue().alias("sale_total"),
    )


def approx_distinct_products_per_city(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct products per city (relative SD ``rsd``)."""
    return facts.groupBy("city_id").agg(
        F.approx_count_distinct("product_id", rsd).cast("double").alias("distinct_products_estimate")
    )


def approx_sale_value_quantiles(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, p90 and p99 sale value per month from Greenwald-Khanna summaries.

    The rank error is at most 1 / ``accuracy`` of each month's sales, and
    every returned value is the total of an actual sale.
    """
    sales = sale_basket_stats(facts).select(month_start("date").alias("month"), "sale_total")
    q = F.percentile_approx("sale_total", [0.5, 0.9, 0.99], accuracy)
    per = sales.groupBy("month").agg(F.count(F.lit(1)).alias("sale_count"), q.alias("_q"))
    return per.select(
        "month",
        "sale_count",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
        F.col("_q")[2].cast("double").alias("p99"),
    )


def approx_heavy_hitter_products(sale_items: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products on at least ``min_share`` of all sale lines with a product.

    One pass over the lines: counting is a partial (map-side) aggregate, so
    each task holds at most one counter per product it sees and the shuffle
    carries one row per product and task.  The per-product counts are
    checkpointed, and the total is summed from them.  The shares are exact.
    """
    counts = (
        sale_items.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("_c"))
        .transform(materialize)
    )
    total = counts.agg(F.sum("_c")).first()[0] or 0
    if total == 0:
        return counts.select("product_id", F.lit(None).cast("double").alias("share_estimate")).limit(0)
    return counts.where(F.col("_c") >= F.lit(min_share * total)).select(
        "product_id", (F.col("_c") / F.lit(total)).cast("double").alias("share_estimate")
    )


def duplicate_city_names(dim_city: DataFrame) -> DataFrame:
    """Names held by two or more city ids, with the ids and their distinct states."""
    return (
        dim_city.groupBy("name")
        .agg(
            F.count(F.lit(1)).alias("city_count"),
            F.sort_array(F.collect_list("id")).alias("city_ids"),
            F.sort_array(F.collect_set("state")).alias("states"),
        )
        .where(F.col("city_count") >= 2)
    )
