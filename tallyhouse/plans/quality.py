"""Data-quality reports over the raw inputs.

These run the warehouse's integrity rules (required columns, unique keys,
references, value bounds) across whole source tables and report what they
find instead of failing, so a team can size the cleaning work and the skew
handling before a load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import MAX_FACT_AMOUNT, line_total
from tallyhouse.functions.parsing import is_plain_decimal, parse_whole_number
from tallyhouse.operators.checks import missing_references, null_counts
from tallyhouse.operators.ranking import top_n
from tallyhouse.schemas import NAME_MAX, STATE_MAX
from tallyhouse.sources.raw import Sources
from tallyhouse.sources.scans import scan_city_file, scan_product_file
from tallyhouse.sources.xml_feed import shred_salesman_feed


def check_not_null(src: Sources) -> DataFrame:
    """NULL counts of every required column, one aggregate pass per input."""
    parts = [
        null_counts(src.sale_headers, "sale_headers", ["id", "salesman_id", "city_id", "date"]),
        null_counts(src.sale_items, "sale_items", ["id", "sale_id", "product_id", "quantity", "unit_price"]),
        null_counts(scan_city_file(src.city_file), "city_file", ["id", "name", "state"]),
        null_counts(scan_product_file(src.product_file), "product_file", ["id", "name", "category", "base_price"]),
        null_counts(shred_salesman_feed(src.salesman_feed), "salesman_feed", ["id", "name"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _repeated_keys(rows: DataFrame, table: str, key: str, full: list[str], response: str | None = None) -> DataFrame:
    group = [response, key] if response else [key]
    per = (
        rows.where(F.col(key).isNotNull())
        .groupBy(*group)
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(F.struct(*full)).alias("distinct_rows"),
        )
        .where(F.col("row_count") >= 2)
    )
    return per.select(
        F.lit(table).alias("table_name"),
        (F.col(response) if response else F.lit(None)).cast("bigint").alias("response_id"),
        F.col(key).cast("bigint").alias("key_value"),
        "row_count",
        "distinct_rows",
    )


def check_primary_key(src: Sources) -> DataFrame:
    """Key values held by two or more rows where the warehouse needs them unique.

    ``distinct_rows`` counts distinct full rows (1 means pure repeats).  For
    the salesman feed the key is the record id within one response.
    """
    cities = src.city_file.withColumn("_key", parse_whole_number("id"))
    products = src.product_file.withColumn("_key", parse_whole_number("id"))
    records = shred_salesman_feed(src.salesman_feed)
    parts = [
        _repeated_keys(src.sale_headers, "sale_headers", "id", src.sale_headers.columns),
        _repeated_keys(src.sale_items, "sale_items", "id", src.sale_items.columns),
        _repeated_keys(cities, "city_file", "_key", src.city_file.columns),
        _repeated_keys(products, "product_file", "_key", src.product_file.columns),
        _repeated_keys(records, "salesman_feed", "id", ["id", "name"], response="response_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_foreign_keys(src: Sources) -> DataFrame:
    """References with no parent row; a parent exists if any row holds its id."""
    headers, items = src.sale_headers, src.sale_items
    refs = [
        ("sale_items", "sale_id", items, headers, "id"),
        ("sale_headers", "salesman_id", headers, shred_salesman_feed(src.salesman_feed), "id"),
        ("sale_headers", "city_id", headers, scan_city_file(src.city_file), "id"),
        ("sale_items", "product_id", items, scan_product_file(src.product_file), "id"),
    ]
    out = None
    for table, col, child, parent, pkey in refs:
        part = missing_references(child, col, parent, pkey).select(
            F.lit(table).alias("child_table"),
            F.lit(col).alias("child_column"),
            F.col("missing_value").cast("bigint"),
            F.col("row_count").cast("bigint"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def check_value_bounds(src: Sources) -> DataFrame:
    """Rows whose values are too long or too large for the warehouse types."""

    def over(c: str, n: int):
        return F.count_if(F.coalesce(F.length(F.col(c)) > F.lit(n), F.lit(False)))

    price = F.trim(F.col("base_price"))
    price_over = F.count_if(
        F.coalesce(is_plain_decimal("base_price") & price.try_cast("decimal(10,2)").isNull(), F.lit(False))
    )
    city = src.city_file.agg(over("state", STATE_MAX).alias("state"), over("name", NAME_MAX).alias("name"))
    product = src.product_file.agg(
        over("name", NAME_MAX).alias("name"),
        over("category", NAME_MAX).alias("category"),
        price_over.alias("base_price"),
    )
    limit = F.lit(MAX_FACT_AMOUNT)
    items = src.sale_items.agg(
        F.count_if(F.coalesce(F.abs(line_total()) > limit, F.lit(False))).alias("line_total")
    )
    parts = []
    for table, wide in (("city_file", city), ("product_file", product), ("sale_items", items)):
        cols = wide.columns
        parts.append(
            wide.unpivot([], cols, "column_name", "violating_rows").select(
                F.lit(table).alias("table_name"), "column_name", F.col("violating_rows").cast("bigint")
            )
        )
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.where(F.col("violating_rows") > 0)


def conform_product_rows(product_file: DataFrame) -> DataFrame:
    """Catalogue rows in the dimension's types, with the first column that cannot be stored."""
    rows = scan_product_file(product_file)

    def bad_text(c: str):
        return F.col(c).isNull() | (F.length(F.col(c)) > F.lit(NAME_MAX))

    error = (
        F.when(F.col("id").isNull(), F.lit("id"))
        .when(bad_text("name"), F.lit("name"))
        .when(bad_text("category"), F.lit("category"))
        .when(F.col("base_price").isNull(), F.lit("base_price"))
    )
    return rows.withColumn("error", error)


def exact_duplicate_report(src: Sources) -> DataFrame:
    """Rows, distinct rows and repeats of each raw table (NULL equals NULL)."""
    tables = [
        ("sale_headers", src.sale_headers),
        ("sale_items", src.sale_items),
        ("product_file", src.product_file),
        ("city_file", src.city_file),
        ("salesman_feed", src.salesman_feed),
        ("report_runs", src.report_runs),
    ]
    out = None
    for name, df in tables:
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
        part = groups.agg(
            F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("row_count"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        ).select(
            F.lit(name).alias("table_name"),
            "row_count",
            "distinct_rows",
            (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def key_skew_profile(src: Sources, top: int = 5) -> DataFrame:
    """The heaviest values of the join and grouping keys, with their share of rows."""
    profiled = [
        ("sale_items", "product_id", src.sale_items),
        ("sale_items", "sale_id", src.sale_items),
        ("sale_headers", "salesman_id", src.sale_headers),
        ("sale_headers", "city_id", src.sale_headers),
    ]
    totals_items = src.sale_items.agg(F.count("product_id"), F.count("sale_id")).first()
    totals_headers = src.sale_headers.agg(F.count("salesman_id"), F.count("city_id")).first()
    totals = {
        "product_id": totals_items[0],
        "sale_id": totals_items[1],
        "salesman_id": totals_headers[0],
        "city_id": totals_headers[1],
    }
    out = None
    for table, col, df in profiled:
        counts = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value")).agg(
            F.count(F.lit(1)).alias("row_count")
        )
        order = [F.col("row_count").desc(), F.col("value").asc()]
        best = top_n(counts, order, top)

        ranked = best.select(
            F.lit(f"{table}.{col}").alias("column_name"),
            F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
            F.col("value").cast("bigint"),
            "row_count",
            (F.col("row_count") / F.lit(max(totals[col], 1))).cast("double").alias("share"),
        )
        out = ranked if out is None else out.unionByName(ranked)
    return out

