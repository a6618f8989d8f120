"""Typed scans of the raw extracts and reference files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.functions.parsing import parse_plain_decimal, parse_whole_number
from tallyhouse.schemas import SALE_HEADERS, SALE_ITEMS, TableSpec


class SchemaMismatchError(ValueError):
    """A stored column does not have the declared type."""


def conform_declared(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the declared columns in order, failing rather than casting.

    The comparison runs on the stored schema (parquet footers), so it costs
    no data scan.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in spec.schema.fields:
        if f.name not in stored:
            problems.append(f"{f.name}: missing")
        elif stored[f.name] != f.dataType:
            problems.append(
                f"{f.name}: stored {stored[f.name].simpleString()}, declared {f.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatchError(f"{spec.name}: " + "; ".join(problems))
    return df.select(*spec.columns)


def scan_sale_headers(sale_headers: DataFrame) -> DataFrame:
    """The sales extract with its declared schema, every row kept as it is."""
    return conform_declared(sale_headers, SALE_HEADERS)


def scan_sale_items(sale_items: DataFrame) -> DataFrame:
    """The line extract with its declared schema, every row kept as it is."""
    return conform_declared(sale_items, SALE_ITEMS)


def scan_items_above_mark(sale_items: DataFrame, mark: int = 0) -> DataFrame:
    """Sale lines whose id is strictly above the high-water mark.

    The predicate is a plain comparison on the stored column, so it reaches
    the parquet scan (row-group skipping) or the database (JDBC pushdown).
    """
    return scan_sale_items(sale_items).where(F.col("id") > F.lit(int(mark)))


def scan_city_file(city_file: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """City CSV cells as typed rows; no row is dropped and text is untouched.

    ``keep`` names extra input columns passed through unchanged.
    """
    return city_file.select(
        parse_whole_number("id").alias("id"),
        F.col("name").cast(T.StringType()).alias("name"),
        F.col("state").cast(T.StringType()).alias("state"),
        *keep,
    )


def scan_product_file(product_file: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Product CSV cells as typed rows with the list price as an exact decimal.

    ``keep`` names extra input columns passed through unchanged.
    """
    return product_file.select(
        parse_whole_number("id").alias("id"),
        F.col("name").alias("name"),
        F.col("category").alias("category"),
        parse_plain_decimal("base_price", 10, 2).alias("base_price"),
        *keep,
    )
