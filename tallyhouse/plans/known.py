"""What was known of the facts at past times.

Every commit of a line can change its fact: add it, give it other values, or
take it away when the new version breaks a rule.  A fact therefore has states,
each valid from one commit until the next.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start, utc_date
from tallyhouse.functions.money import REVENUE_TYPE
from tallyhouse.operators.versions import all_not_null, distinct_versions
from tallyhouse.plans.facts import LINE_VALUES, facts_from_lines, valid_headers
from tallyhouse.schemas import FACT_COLUMNS


def line_versions(sale_items: DataFrame) -> DataFrame:
    """``id, committed_at, same`` and the values of every time a line was committed.

    Identical rows are one version; ``same`` is false where rows of one time
    differ, so that none of them counts.
    """
    along = Window.partitionBy("id").orderBy("committed_at")
    rows = distinct_versions(sale_items.where(F.col("id") > 0).select("id", "committed_at", *LINE_VALUES), ["id"], LINE_VALUES, F.col("committed_at"))
    rows = rows.withColumns({"_before": F.lag("committed_at").over(along), "_after": F.lead("committed_at").over(along)})
    same = ~F.col("committed_at").eqNullSafe(F.col("_after"))
    return rows.where(~F.col("committed_at").eqNullSafe(F.col("_before"))).select("id", "committed_at", same.alias("same"), *LINE_VALUES)


def fact_states(sale_items: DataFrame, sale_headers: DataFrame, dim_city: DataFrame, dim_product: DataFrame, dim_salesman: DataFrame) -> DataFrame:
    """The fact columns of every state a fact has had, with ``valid_from``, ``valid_to`` and ``edited``.

    The states without ``valid_to`` are the clean facts of today.  Only lines that
    were ``edited``, that is committed at several times, can have several states.
    """
    along = Window.partitionBy("id").orderBy("committed_at")
    versions = line_versions(sale_items).withColumns({"valid_to": F.lead("committed_at").over(along), "_before": F.lag("committed_at").over(along)})
    versions = versions.withColumn("edited", F.col("valid_to").isNotNull() | F.col("_before").isNotNull()).where(F.col("same") & all_not_null(LINE_VALUES))
    versions = versions.withColumnRenamed("committed_at", "valid_from")
    return facts_from_lines(versions, valid_headers(sale_headers), dim_city, dim_product, dim_salesman, keep=["valid_from", "valid_to", "edited"])


def fact_sales_history(states: DataFrame) -> DataFrame:
    """States with the same values and no time between them as one span, from ``valid_from`` to ``valid_to``."""
    along = Window.partitionBy("id").orderBy("valid_from")
    values = F.struct(*FACT_COLUMNS)
    goes_on = (F.lag("valid_to").over(along) == F.col("valid_from")) & (F.lag(values).over(along) == values)
    starts = states.withColumn("starts", F.when(goes_on, 0).otherwise(1))
    spans = starts.withColumn("span", F.sum("starts").over(along)).groupBy(*FACT_COLUMNS, "span")
    return spans.agg(F.min("valid_from").alias("valid_from"), F.max_by("valid_to", "valid_from").alias("valid_to")).drop("span")


def facts_at(history: DataFrame, moment: datetime) -> DataFrame:
    """The facts as they were known at a moment."""
    at = F.lit(moment).cast("timestamp")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(*FACT_COLUMNS)


def revenue_known_by_month_end(states: DataFrame, sale_items: DataFrame) -> DataFrame:
    """``sale_month, known_month, revenue, line_count``: each sale month as seen from every later month end.

    A state adds its value in the month it starts and takes it away in the month
    it ends, so a fact costs two rows at most however many months look at it.
    What remains after the sums is as small as the calendar.  Months in which no
    line was committed at all are not listed as ``known_month``.
    """
    starts = F.struct(F.col("valid_from").alias("at"), F.lit(1).alias("sign"))
    ends = F.struct(F.col("valid_to").alias("at"), F.lit(-1).alias("sign"))
    changes = (
        states.select(month_start("date").alias("sale_month"), "line_total", F.inline(F.array(starts, ends)))
        .where(F.col("at").isNotNull())
        .groupBy("sale_month", month_start(utc_date("at")).alias("change_month"))
        .agg(F.sum(F.col("sign") * F.col("line_total")).alias("revenue"), F.sum("sign").alias("line_count"))
    )
    known = sorted(r[0] for r in sale_items.select(month_start(utc_date("committed_at"))).distinct().collect())
    later = F.filter(F.array(*[F.lit(m) for m in known]).cast("array<date>"), lambda m: m >= F.col("change_month"))
    views = changes.withColumn("known_month", F.explode(later)).groupBy("sale_month", "known_month")
    return (
        views.agg(F.sum("revenue").cast(REVENUE_TYPE).alias("revenue"), F.sum("line_count").cast("long").alias("line_count"))
        .where("line_count > 0")
    )
