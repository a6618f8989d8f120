"""Fact rows: building, cleaning and quarantining sale lines.

A fact is one sale line joined to its sale header.  The clean fact table
keeps a line only when it passes every warehouse rule:

* lines: id > 0; the latest version of the id (greatest ``committed_at``,
  identical copies counting once; a tie of distinct rows drops the id);
  ``sale_id``, ``product_id``, ``quantity`` and ``unit_price`` not NULL;
* headers: identical copies count once; an id with a NULL field in any row,
  or with two distinct rows, has no valid header;
* the line's sale has a valid header, and its salesman, city and product
  are in the clean dimensions;
* ``line_total = quantity x unit_price`` fits DECIMAL(10,2).

Negative and zero quantities (returns) are kept.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import FACT_AMOUNT_TYPE, fits_fact_amount, line_total
from tallyhouse.operators.versions import all_not_null, distinct_versions, latest_version, single_valid_row

LINE_VALUES = ["sale_id", "product_id", "quantity", "unit_price"]
LINE_COLUMNS = ["id", *LINE_VALUES, "committed_at"]
HEADER_VALUES = ["salesman_id", "city_id", "date"]


def build_fact_sales(sale_items: DataFrame, sale_headers: DataFrame) -> DataFrame:
    """Lines joined to headers as they are, before any check.

    An inner equi-join on ``sale_id``: repeated rows on either side multiply
    and a NULL ``sale_id`` never matches.  ``line_total`` is exact
    (DECIMAL(21,2)), NULL when either factor is.
    """
    items = sale_items.select("id", *LINE_VALUES)
    headers = sale_headers.select(F.col("id").alias("_sale"), *HEADER_VALUES)
    joined = items.join(headers, items["sale_id"] == headers["_sale"], "inner")
    return joined.select(
        "id",
        "sale_id",
        "salesman_id",
        "city_id",
        "product_id",
        "quantity",
        "unit_price",
        line_total().alias("line_total"),
        "date",
    )


def valid_headers(sale_headers: DataFrame) -> DataFrame:
    """One row per sale id that has a single, complete header."""
    return single_valid_row(sale_headers, ["id"], HEADER_VALUES, all_not_null(HEADER_VALUES))


def latest_lines(sale_items: DataFrame) -> DataFrame:
    """The latest version of each positive line id, when complete."""
    latest = latest_version(sale_items.where(F.col("id") > 0), ["id"], "committed_at", LINE_VALUES)
    return latest.where(all_not_null(LINE_VALUES))


def facts_from_lines(
    lines: DataFrame,
    headers: DataFrame,
    dim_city: DataFrame,
    dim_product: DataFrame,
    dim_salesman: DataFrame | None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Join chosen lines to valid headers, keep known members, drop overflows.

    The columns ``keep`` of the lines follow the fact columns.  Without
    ``dim_salesman`` any salesman will do.

    The dimension tests are semi-joins: no dimension column is carried, and
    Spark broadcasts a dimension when its measured size allows (adaptive
    execution re-plans with the runtime size), falling back to a shuffle
    join otherwise.
    """
    h = headers.select(F.col("id").alias("sale_id"), *HEADER_VALUES)
    facts = lines.select("id", *LINE_VALUES, *keep).join(h, "sale_id", "inner")
    if dim_salesman is not None:
        facts = facts.join(dim_salesman.select(F.col("id").alias("salesman_id")), "salesman_id", "left_semi")
    facts = facts.join(dim_city.select(F.col("id").alias("city_id")), "city_id", "left_semi")
    facts = facts.join(dim_product.select(F.col("id").alias("product_id")), "product_id", "left_semi")
    total = line_total()
    return facts.where(fits_fact_amount(total)).select(
        "id",
        "sale_id",
        "salesman_id",
        "city_id",
        "product_id",
        "quantity",
        "unit_price",
        total.cast(FACT_AMOUNT_TYPE).alias("line_total"),
        "date",
        *keep,
    )


def clean_fact_sales(
    sale_items: DataFrame,
    sale_headers: DataFrame,
    dim_city: DataFrame,
    dim_product: DataFrame,
    dim_salesman: DataFrame,
) -> DataFrame:
    """The validated fact table, one row per line id."""
    return facts_from_lines(
        latest_lines(sale_items), valid_headers(sale_headers), dim_city, dim_product, dim_salesman
    )


# -- rows set aside --------------------------------------------------------

ITEM_REASONS = (
    "non_positive_id",
    "version_tie",
    "superseded",
    "repeat",
    "null_field",
    "no_valid_sale",
    "unknown_dimension",
    "overflow",
)


def classify_sale_items(
    sale_items: DataFrame,
    sale_headers: DataFrame,
    dim_city: DataFrame,
    dim_product: DataFrame,
    dim_salesman: DataFrame,
) -> DataFrame:
    """Every sale_items row with ``reason``: NULL for the row a clean fact came from.

    One shuffle by line id serves all three windows (latest time, tie test,
    copy number); the chosen rows are then joined to headers and dimensions.
    """
    w = Window.partitionBy("id")
    vals = F.struct(*LINE_VALUES)
    rows = sale_items.select(*LINE_COLUMNS, F.monotonically_increasing_id().alias("_seq"))
    rows = rows.withColumn("_latest", F.max("committed_at").over(w))
    at_latest = F.when(F.col("committed_at") == F.col("_latest"), vals)
    rows = rows.withColumn("_hi", F.max(at_latest).over(w)).withColumn("_lo", F.min(at_latest).over(w))
    copies = Window.partitionBy("id", "committed_at").orderBy("_seq")
    rows = rows.withColumn("_copy", F.row_number().over(copies))
    early = (
        F.when(F.col("id") <= 0, F.lit("non_positive_id"))
        .when(~F.col("_hi").eqNullSafe(F.col("_lo")), F.lit("version_tie"))
        .when(F.col("committed_at") < F.col("_latest"), F.lit("superseded"))
        .when(F.col("_copy") > 1, F.lit("repeat"))
        .when(~all_not_null(LINE_VALUES), F.lit("null_field"))
    )
    rows = rows.withColumn("_early", early)

    h = valid_headers(sale_headers).select(F.col("id").alias("_h_id"), *HEADER_VALUES)
    joined = rows.join(
        h, (rows["sale_id"] == h["_h_id"]) & F.col("_early").isNull(), "left"
    )
    dims = [
        (dim_salesman, "salesman_id", "_s_ok"),
        (dim_city, "city_id", "_c_ok"),
        (dim_product, "product_id", "_p_ok"),
    ]
    for dim, col, flag in dims:
        d = dim.select(F.col("id").alias(f"{flag}_id")).withColumn(flag, F.lit(True))
        joined = joined.join(d, joined[col] == d[f"{flag}_id"], "left")
    known = F.col("_s_ok").isNotNull() & F.col("_c_ok").isNotNull() & F.col("_p_ok").isNotNull()
    total = line_total()
    reason = F.coalesce(
        F.col("_early"),
        F.when(F.col("_h_id").isNull(), F.lit("no_valid_sale"))
        .when(~known, F.lit("unknown_dimension"))
        .when(~fits_fact_amount(total), F.lit("overflow")),
    )
    return joined.select(*LINE_COLUMNS, *HEADER_VALUES, reason.alias("reason"))


def facts_from_classified(classified: DataFrame) -> DataFrame:
    """The clean fact rows of a ``classify_sale_items`` result (rows with no reason)."""
    return classified.where(F.col("reason").isNull()).select(
        "id",
        "sale_id",
        "salesman_id",
        "city_id",
        "product_id",
        "quantity",
        "unit_price",
        line_total().cast(FACT_AMOUNT_TYPE).alias("line_total"),
        "date",
    )


def quarantine_from_classified(classified: DataFrame) -> DataFrame:
    """The quarantined rows of a ``classify_sale_items`` result, with their reason."""
    return classified.where(F.col("reason").isNotNull()).select(*LINE_COLUMNS, "reason")


def quarantine_sale_items(
    sale_items: DataFrame,
    sale_headers: DataFrame,
    dim_city: DataFrame,
    dim_product: DataFrame,
    dim_salesman: DataFrame,
) -> DataFrame:
    """Sale line rows that do not become a clean fact, with the first rule broken."""
    return classify_sale_items(sale_items, sale_headers, dim_city, dim_product, dim_salesman).where(
        F.col("reason").isNotNull()
    ).select(*LINE_COLUMNS, "reason")


def quarantine_sale_headers(sale_headers: DataFrame) -> DataFrame:
    """Header rows other than one copy of each valid header, with the reason."""
    w = Window.partitionBy("id")
    vals = F.struct(*HEADER_VALUES)
    rows = sale_headers.select("id", *HEADER_VALUES, F.monotonically_increasing_id().alias("_seq"))
    complete = all_not_null(HEADER_VALUES)
    rows = (
        rows.withColumn("_nulls", F.count_if(~complete).over(w))
        .withColumn("_hi", F.max(vals).over(w))
        .withColumn("_lo", F.min(vals).over(w))
        .withColumn("_copy", F.row_number().over(Window.partitionBy("id").orderBy("_seq")))
    )
    reason = (
        F.when(~complete, F.lit("null_field"))
        .when((F.col("_nulls") > 0) | ~F.col("_hi").eqNullSafe(F.col("_lo")), F.lit("conflicting_id"))
        .when(F.col("_copy") > 1, F.lit("repeat"))
    )
    # A NULL id can never be a valid header.
    reason = F.when(F.col("id").isNull(), F.coalesce(reason, F.lit("conflicting_id"))).otherwise(reason)
    return rows.select("id", *HEADER_VALUES, reason.alias("reason")).where(F.col("reason").isNotNull())


# -- versions of lines -----------------------------------------------------


def latest_sale_items(sale_items: DataFrame) -> DataFrame:
    """The current version of every line id, with ``version_count``."""
    return latest_version(
        sale_items, ["id"], "committed_at", LINE_VALUES, count_versions=True
    ).select(*LINE_COLUMNS, "version_count")


def item_edit_history(sale_items: DataFrame) -> DataFrame:
    """Line ids with two or more distinct rows, with their first and last values.

    Only ids with several distinct rows reach the aggregate, which counts the
    rows at the first and at the last commit time: when exactly one row holds
    that time its quantity and price are reported, otherwise NULL.
    """
    w = Window.partitionBy("id")
    rows = distinct_versions(sale_items.select(*LINE_COLUMNS), ["id"], LINE_VALUES, F.col("committed_at"))
    rows = rows.withColumn("_versions", F.max("_version").over(w)).where("_versions > 1")
    rows = rows.withColumn("_first", F.min("committed_at").over(w)).withColumn("_last", F.max("committed_at").over(w))
    at_first = F.col("committed_at") == F.col("_first")
    at_last = F.col("committed_at") == F.col("_last")
    agg = rows.groupBy("id").agg(
        F.count(F.lit(1)).cast("int").alias("version_count"),
        F.min("committed_at").alias("first_committed_at"),
        F.max("committed_at").alias("last_committed_at"),
        F.count_if(at_first).alias("_n_first"),
        F.count_if(at_last).alias("_n_last"),
        F.max(F.when(at_first, F.col("quantity"))).alias("_fq"),
        F.max(F.when(at_last, F.col("quantity"))).alias("_lq"),
        F.max(F.when(at_first, F.col("unit_price"))).alias("_fp"),
        F.max(F.when(at_last, F.col("unit_price"))).alias("_lp"),
    )
    one_first, one_last = F.col("_n_first") == 1, F.col("_n_last") == 1
    return agg.select(
        "id",
        "version_count",
        "first_committed_at",
        "last_committed_at",
        F.when(one_first, F.col("_fq")).alias("first_quantity"),
        F.when(one_last, F.col("_lq")).alias("last_quantity"),
        F.when(one_first, F.col("_fp")).alias("first_unit_price"),
        F.when(one_last, F.col("_lp")).alias("last_unit_price"),
    )


# -- the id cursor -----------------------------------------------------------


def high_water_mark(sale_items: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """One row ``mark``: the largest id committed before ``as_of`` (0 when none or negative).

    Only the ``id`` and ``committed_at`` columns are read, and the time
    bound is pushed into the scan.
    """
    rows = sale_items if as_of is None else sale_items.where(F.col("committed_at") < F.lit(as_of))
    return rows.agg(F.greatest(F.coalesce(F.max("id"), F.lit(0)), F.lit(0)).cast("bigint").alias("mark"))


def mark_value(sale_items: DataFrame, as_of: datetime | None = None) -> int:
    """The mark of ``high_water_mark`` as a Python int (one scalar to the driver)."""
    return int(high_water_mark(sale_items, as_of).first()["mark"])


def late_items_below_mark(sale_items: DataFrame, as_of: datetime) -> DataFrame:
    """Distinct rows committed at or after ``as_of`` whose id is at or below the mark."""
    mark = mark_value(sale_items, as_of)
    late = (
        sale_items.where((F.col("committed_at") >= F.lit(as_of)) & (F.col("id") > 0) & (F.col("id") <= mark))
        .select(*LINE_COLUMNS)
        .distinct()
    )
    return late.select("id", "sale_id", "committed_at", F.lit(mark).cast("bigint").alias("mark"))
