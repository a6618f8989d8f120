"""Market-basket analysis over clean facts: frequent product pairs and rules.

A basket is the set of distinct products of one sale.  Pairs are counted
with the A-priori pruning: a pair can be in ``min_sales`` baskets only if
each of its products is, so baskets are first reduced to their frequent
products and only pairs of those are formed, by a self equi-join on the
sale id.  As data grows, ``min_sales`` grows with the number of baskets and
the frequent set shrinks relative to it, which bounds the pair expansion.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tallyhouse.session import materialize


def baskets(facts: DataFrame) -> DataFrame:
    """Distinct (sale_id, product_id) pairs of the clean facts."""
    return facts.select("sale_id", "product_id").distinct()


def default_min_sales(basket_count: int) -> int:
    return max(2, math.ceil(0.001 * basket_count))


def frequent_pairs_from(items: DataFrame, basket_count: int, min_sales: int) -> DataFrame:
    """Pairs ``product_a < product_b`` found together in at least ``min_sales`` baskets."""
    item_counts = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("baskets"))
    frequent = item_counts.where(F.col("baskets") >= min_sales).select("product_id")
    kept = items.join(frequent, "product_id", "left_semi")
    a = kept.select("sale_id", F.col("product_id").alias("product_a"))
    b = kept.select("sale_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "sale_id").where(F.col("product_a") < F.col("product_b"))
    return (
        pairs.groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("pair_sales"))
        .where(F.col("pair_sales") >= min_sales)
        .withColumn("support", (F.col("pair_sales") / F.lit(basket_count)).cast("double"))
    )


def prepared_baskets(facts: DataFrame) -> tuple[DataFrame, int]:
    """Distinct (sale, product) pairs, materialized once, and the number of baskets."""
    items = baskets(facts).transform(materialize)
    return items, items.select("sale_id").distinct().count()


def _no_pairs(items: DataFrame) -> DataFrame:
    return items.select(
        F.col("product_id").alias("product_a"),
        F.col("product_id").alias("product_b"),
        F.lit(0).cast("bigint").alias("pair_sales"),
        F.lit(0.0).alias("support"),
    ).limit(0)


def frequent_product_pairs(facts: DataFrame, min_sales: int | None = None) -> DataFrame:
    items, basket_count = prepared_baskets(facts)
    if basket_count == 0:
        return _no_pairs(items)
    return frequent_pairs_from(items, basket_count, min_sales or default_min_sales(basket_count))


def product_association_rules(facts: DataFrame, min_sales: int | None = None, min_confidence: float = 0.05) -> DataFrame:
    """Rules antecedent -> consequent from the frequent pairs, with confidence and lift."""
    items, basket_count = prepared_baskets(facts)
    if basket_count == 0:
        return _no_pairs(items).select(
            F.col("product_a").alias("antecedent"),
            F.col("product_b").alias("consequent"),
            "pair_sales",
            F.lit(0.0).alias("confidence"),
            F.lit(0.0).alias("lift"),
        )
    pairs = frequent_pairs_from(items, basket_count, min_sales or default_min_sales(basket_count))
    item_counts = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("baskets"))
    both = pairs.select(F.col("product_a").alias("antecedent"), F.col("product_b").alias("consequent"), "pair_sales").unionByName(
        pairs.select(F.col("product_b").alias("antecedent"), F.col("product_a").alias("consequent"), "pair_sales")
    )
    ante = item_counts.select(F.col("product_id").alias("antecedent"), F.col("baskets").alias("ante_baskets"))
    cons = item_counts.select(F.col("product_id").alias("consequent"), F.col("baskets").alias("cons_baskets"))
    rules = both.join(ante, "antecedent").join(cons, "consequent")
    confidence = F.col("pair_sales") / F.col("ante_baskets")
    lift = confidence / (F.col("cons_baskets") / F.lit(basket_count))
    return rules.select(
        "antecedent",
        "consequent",
        "pair_sales",
        confidence.cast("double").alias("confidence"),
        lift.cast("double").alias("lift"),
    ).where(F.col("confidence") >= F.lit(min_confidence))
