"""The three clean dimensions and the rows they set aside.

City and product rows come from reference files whose cells are text; a
row is valid when every stored column parses and fits its bound.  An id
keeps its row only when all of its rows are valid and identical (compared
byte for byte, so decomposed Unicode or another case makes rows distinct);
otherwise the id is excluded, because the warehouse cannot tell which row
is right.

Salesmen come from XML responses of the salesman service.  A response is
accepted or rejected whole; accepted responses apply in fetch order, the
last one holding an id setting its name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import parse_whole_number
from tallyhouse.operators.versions import single_valid_row
from tallyhouse.schemas import NAME_MAX, STATE_MAX
from tallyhouse.sources.scans import scan_city_file, scan_product_file
from tallyhouse.sources.xml_feed import parse_feed, shred_parsed


def _fits(c: str, n: int) -> Column:
    return F.length(F.col(c)) <= F.lit(n)


def city_row_valid() -> Column:
    return (
        F.col("id").isNotNull()
        & F.col("name").isNotNull()
        & F.col("state").isNotNull()
        & _fits("state", STATE_MAX)
        & _fits("name", NAME_MAX)
    )


def product_row_valid() -> Column:
    return (
        F.col("id").isNotNull()
        & F.col("name").isNotNull()
        & F.col("category").isNotNull()
        & F.col("base_price").isNotNull()
        & _fits("name", NAME_MAX)
        & _fits("category", NAME_MAX)
    )


def current_dim_city(city_file: DataFrame) -> DataFrame:
    """One valid row per city id: ``id, name, state``."""
    return single_valid_row(scan_city_file(city_file), ["id"], ["name", "state"], city_row_valid())


def current_dim_product(product_file: DataFrame) -> DataFrame:
    """One valid row per product id: ``id, name, category, base_price``."""
    return single_valid_row(
        scan_product_file(product_file),
        ["id"],
        ["name", "category", "base_price"],
        product_row_valid(),
    )


# -- salesman responses ----------------------------------------------------

REJECTION_REASONS = ("malformed", "bad_id", "missing_name", "name_too_long", "repeated_id")


def judge_responses(feed: DataFrame) -> DataFrame:
    """Every distinct response with ``record_count`` and ``reason`` (NULL = accepted).

    The rules run as array expressions over the response's own records, so
    no record leaves its document's row.
    """
    parsed = parse_feed(feed)
    recs = F.col("records")
    ids = F.transform(recs, lambda r: parse_whole_number(r["id_text"]))
    bad_id = F.exists(ids, lambda i: i.isNull())
    missing_name = F.exists(recs, lambda r: r["name"].isNull())
    too_long = F.exists(recs, lambda r: F.length(r["name"]) > F.lit(NAME_MAX))
    repeated = F.size(F.array_distinct(ids)) < F.size(ids)
    reason = (
        F.when(~F.col("well_formed"), F.lit("malformed"))
        .when(bad_id, F.lit("bad_id"))
        .when(missing_name, F.lit("missing_name"))
        .when(too_long, F.lit("name_too_long"))
        .when(repeated, F.lit("repeated_id"))
    )
    return parsed.select(
        "response_id",
        "fetched_at",
        F.size(recs).cast("int").alias("record_count"),
        reason.alias("reason"),
        "records",
        "well_formed",
    )


def rejected_salesman_responses(feed: DataFrame) -> DataFrame:
    """Responses the salesman load rejects: ``response_id, fetched_at, record_count, reason``."""
    return rejected_responses(judge_responses(feed))


def rejected_responses(judged: DataFrame) -> DataFrame:
    return judged.where(F.col("reason").isNotNull()).select(
        "response_id", "fetched_at", "record_count", "reason"
    )


def accepted_salesman_records(feed: DataFrame) -> DataFrame:
    """Records of accepted responses: ``response_id, fetched_at, ordinal, id, name``."""
    judged = judge_responses(feed).where(F.col("reason").isNull())
    return shred_parsed(judged)


def current_dim_salesman(feed: DataFrame) -> DataFrame:
    """The salesman dimension after applying every accepted response in fetch order."""
    return salesmen_of_responses(judge_responses(feed))


def salesmen_of_responses(judged: DataFrame) -> DataFrame:
    """The salesman dimension that judged responses give."""
    latest = F.max(F.struct("fetched_at", "response_id", "name"))
    return (
        shred_parsed(judged.where(F.col("reason").isNull()))
        .groupBy("id")
        .agg(latest.alias("_last"))
        .select("id", F.col("_last.name").alias("name"))
    )


# -- reference rows set aside ---------------------------------------------


def _quarantine_reference(scanned: DataFrame, values: list[str], valid: Column, source: str) -> DataFrame:
    w = Window.partitionBy("id")
    vals = F.struct(*values)
    valid_vals = F.when(F.col("_valid"), vals)
    rows = scanned.withColumn("_valid", F.coalesce(valid, F.lit(False)))
    rows = rows.withColumn("_bad_rows", F.count_if(~F.col("_valid")).over(w))
    rows = rows.withColumn("_hi", F.max(valid_vals).over(w)).withColumn("_lo", F.min(valid_vals).over(w))
    first = Window.partitionBy("id").orderBy("_seq")
    rows = rows.withColumn("_n", F.row_number().over(first))
    reason = (
        F.when(~F.col("_valid"), F.lit("invalid"))
        .when((F.col("_bad_rows") > 0) | ~F.col("_hi").eqNullSafe(F.col("_lo")), F.lit("conflicting_id"))
        .when(F.col("_n") > 1, F.lit("repeat"))
    )
    return rows.select(
        F.lit(source).alias("source"),
        F.col("id_text"),
        F.col("name"),
        reason.alias("reason"),
    ).where(F.col("reason").isNotNull())


def _file_rows(raw: DataFrame, scan) -> DataFrame:
    """Parsed rows with the raw id text and the row's position in the file."""
    staged = raw.select("*", F.col("id").alias("id_text"), F.monotonically_increasing_id().alias("_seq"))
    return scan(staged, keep=("id_text", "_seq"))


def quarantine_reference_rows(city_file: DataFrame, product_file: DataFrame) -> DataFrame:
    """City and product file rows that do not become a dimension row, with the reason.

    ``invalid``: a column is NULL after parsing or over its bound;
    ``conflicting_id``: the id has another distinct valid row or an invalid
    row; ``repeat``: an identical copy of a kept row, beyond the first in
    file order.  Per file, dimension rows plus these rows equal the file's
    rows.
    """
    cities = _quarantine_reference(
        _file_rows(city_file, scan_city_file), ["name", "state"], city_row_valid(), "city_file"
    )
    products = _quarantine_reference(
        _file_rows(product_file, scan_product_file),
        ["name", "category", "base_price"],
        product_row_valid(),
        "product_file",
    )
    return cities.unionByName(products)
