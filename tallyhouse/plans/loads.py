"""Warehouse loads: dimension upserts, incremental facts and whole loads.

Every load validates its whole batch before writing and writes each table
as a load that readers see once it is complete (see ``operators.tables``), so a
rejected batch writes nothing and a stopped run leaves the previous content.

The fact load is an id-cursor load: the mark is the largest stored fact id
(0 when empty); only lines with a larger id are read, and lines at or
below the mark never load, even when edited or committed late.  The batch
is joined to its sales once, checked, and appended as one load, so a failure
leaves no facts above the old mark and a rerun picks up the same lines again.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import FACT_AMOUNT_TYPE, fits_fact_amount, line_total
from tallyhouse.operators.checks import duplicate_keys, raise_on_violations
from tallyhouse.operators.tables import StoredTable, list_loads
from tallyhouse.operators.upsert import merge_by_key
from tallyhouse.plans.dimensions import judge_responses
from tallyhouse.plans.facts import HEADER_VALUES
from tallyhouse.schemas import (
    DIM_CITY,
    DIM_PRODUCT,
    DIM_SALESMAN,
    FACT_COLUMNS,
    FACT_SALES,
    TableSpec,
)
from tallyhouse.sources.csv_files import check_header
from tallyhouse.sources.scans import scan_city_file, scan_items_above_mark, scan_product_file
from tallyhouse.sources.xml_feed import shred_parsed
from tallyhouse.session import materialize, store_once


@dataclass
class WarehouseTables:
    """The stored warehouse tables below one root folder."""

    spark: SparkSession
    root: str

    def table(self, spec: TableSpec) -> StoredTable:
        return StoredTable(self.spark, f"{self.root.rstrip('/')}/{spec.name}", spec.schema)

    @property
    def dim_city(self) -> StoredTable:
        return self.table(DIM_CITY)

    @property
    def dim_salesman(self) -> StoredTable:
        return self.table(DIM_SALESMAN)

    @property
    def dim_product(self) -> StoredTable:
        return self.table(DIM_PRODUCT)

    @property
    def fact_sales(self) -> StoredTable:
        return StoredTable(self.spark, f"{self.root.rstrip('/')}/{FACT_SALES.name}", FACT_SALES.schema, by_month=True)


def _broken(rules: dict[str, Column]) -> Column:
    """The names of the rules that a row breaks."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(rule)) for rule, cond in rules.items()]))


def _violations(batch: DataFrame, spec: TableSpec, required: list[str], extra: dict | None = None) -> DataFrame:
    """Every rule break of a dimension batch: the ``rule`` with the row or the repeated key."""
    rules = {f"null {c}": F.col(c).isNull() for c in required}
    rules |= {f"{c} over {n}": F.length(F.col(c)) > n for c, n in spec.max_lengths.items()}
    rules |= extra or {}
    rows = batch.select(F.explode(_broken(rules)).alias("rule"), "*")
    repeated = duplicate_keys(batch, list(spec.key)).withColumn("rule", F.lit("repeated id"))
    return rows.unionByName(repeated, allowMissingColumns=True)


def _upsert(table: StoredTable, batch: DataFrame, spec: TableSpec, update: list[str]) -> DataFrame:
    if batch.isEmpty():
        return table.read()
    return table.replace(merge_by_key(table.read(), batch, list(spec.key), update))


def load_dim_city(tables: WarehouseTables, cities: DataFrame) -> DataFrame:
    """Upsert parsed city rows (``id, name, state``) into ``dim_city``, all or nothing."""
    batch = cities.select(*DIM_CITY.columns)
    problems = _violations(batch, DIM_CITY, DIM_CITY.columns)
    raise_on_violations("dim_city", problems)
    return _upsert(tables.dim_city, batch, DIM_CITY, ["name", "state"])


def load_dim_city_cells(tables: WarehouseTables, city_cells: DataFrame) -> DataFrame:
    """The city load from raw text cells, bound by name and parsed."""
    cells = check_header(city_cells, ["id", "name", "state"], "dim_city")
    return load_dim_city(tables, scan_city_file(cells))


def load_dim_product(tables: WarehouseTables, product_cells: DataFrame) -> DataFrame:
    """Upsert catalogue rows (text cells, bound by name) into ``dim_product``, all or nothing."""
    cells = check_header(product_cells, ["id", "name", "category", "base_price"], "dim_product")
    staged = cells.select(
        *cells.columns, F.col("id").alias("_id_text"), F.col("base_price").alias("_price_text")
    )
    parsed = scan_product_file(staged, keep=("_id_text", "_price_text"))
    extra = {
        "unparsable id": F.col("_id_text").isNotNull() & F.col("id").isNull(),
        "unparsable or oversized base_price": F.col("_price_text").isNotNull() & F.col("base_price").isNull(),
    }
    problems = _violations(parsed, DIM_PRODUCT, DIM_PRODUCT.columns, extra)
    raise_on_violations("dim_product", problems)
    return _upsert(tables.dim_product, parsed.select(*DIM_PRODUCT.columns), DIM_PRODUCT, ["name", "category", "base_price"])


def load_dim_salesman(tables: WarehouseTables, responses: DataFrame) -> DataFrame:
    """Upsert the records of a set of service responses into ``dim_salesman``, all or nothing.

    Fails when a payload is malformed, a record has a missing or non-whole
    id or a missing name, a name is over 255 characters, or an id occurs
    twice anywhere in the batch.
    """
    judged = judge_responses(responses)
    bad = judged.where(F.col("reason").isin("malformed", "bad_id", "missing_name", "name_too_long"))
    raise_on_violations("dim_salesman", bad.select(F.col("reason").alias("rule"), "response_id"))
    records = shred_parsed(judged).select("id", "name")
    raise_on_violations("dim_salesman", duplicate_keys(records, ["id"]).withColumn("rule", F.lit("repeated id")))
    return _upsert(tables.dim_salesman, records, DIM_SALESMAN, ["name"])


def checked_lines(lines: DataFrame, sale_headers: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Every line with its sale as a fact row, with the rules it breaks in ``broken``.

    ``dims`` holds the dimension of each member column.  A line without a sale
    breaks that rule alone.
    """
    sales = sale_headers.select(F.col("id").alias("_sale"), *HEADER_VALUES)
    rows = lines.join(sales, lines["sale_id"] == sales["_sale"], "left").withColumn("line_total", line_total())
    for col, dim in dims.items():
        known = dim.select(F.col("id").alias(f"_{col}")).distinct()
        rows = rows.join(known, rows[col] == known[f"_{col}"], "left")
    rules = {f"null {c}": F.col(c).isNull() for c in FACT_COLUMNS}
    rules |= {f"unknown {col}": F.col(col).isNotNull() & F.col(f"_{col}").isNull() for col in dims}
    rules["line_total over 99999999.99"] = ~F.coalesce(fits_fact_amount("line_total"), F.lit(True))
    orphan = F.array(F.lit("line without sale"))
    return rows.select(*FACT_COLUMNS, F.when(F.col("_sale").isNull(), orphan).otherwise(_broken(rules)).alias("broken"))


def stored_mark(facts: StoredTable) -> int:
    """Largest stored fact id, or 0.

    Every load of facts is listed with its largest id; only loads that are
    listed without it are read.
    """
    loads = facts.loads()
    marks = [r["last_id"] for r in loads if r["last_id"] is not None]
    unknown = [r["load"] for r in loads if r["last_id"] is None]
    if unknown:
        marks.append(facts.rows_of(unknown).agg(F.max("id")).first()[0] or 0)
    return max(marks, default=0)


def load_fact_incremental(tables: WarehouseTables, sale_items: DataFrame, sale_headers: DataFrame) -> DataFrame:
    """Append the lines above the stored mark to ``fact_sales``, all or nothing.

    Where a line breaks a rule, every such line is stored with its rules and the
    load fails.
    """
    facts = tables.fact_sales
    lines = scan_items_above_mark(sale_items, stored_mark(facts))
    dims = {"salesman_id": tables.dim_salesman.read(), "city_id": tables.dim_city.read(), "product_id": tables.dim_product.read()}
    checked = store_once(checked_lines(lines, sale_headers, dims), "checked")
    batch = checked.agg(
        F.max("id").alias("last_id"),
        F.count_if(F.size("broken") > 0).alias("broken"),
        (F.count("id") - F.count_distinct("id")).alias("repeated"),
    ).first()
    if batch["broken"] or batch["repeated"]:
        repeated = duplicate_keys(checked, ["id"]).withColumn("rule", F.lit("repeated id"))
        broken = checked.select(F.explode("broken").alias("rule"), *FACT_COLUMNS)
        raise_on_violations("fact_sales", broken.unionByName(repeated, allowMissingColumns=True))
    if batch["last_id"] is not None:
        facts.append(checked.withColumn("line_total", F.col("line_total").cast(FACT_AMOUNT_TYPE)), last_id=batch["last_id"])
    return facts.read()


@dataclass
class SourceBatches:
    """One set of source batches for a warehouse load."""

    city_cells: DataFrame
    salesman_responses: DataFrame
    product_cells: DataFrame
    sale_items: DataFrame
    sale_headers: DataFrame


def load_warehouse(tables: WarehouseTables, batches: SourceBatches) -> DataFrame:
    """Upsert the three dimensions, then append the new facts; returns ``fact_sales``.

    A failing step raises and stops the run; dimensions written before it
    stay written and no facts are appended.  A second run over unchanged
    sources changes no table's content.
    """
    load_dim_city_cells(tables, batches.city_cells)
    load_dim_salesman(tables, batches.salesman_responses)
    load_dim_product(tables, batches.product_cells)
    return load_fact_incremental(tables, batches.sale_items, batches.sale_headers)


def load_warehouse_with_quarantine(spark: SparkSession, src, root: str) -> DataFrame:
    """Load the warehouse from raw sources, setting bad rows aside instead of failing.

    All tables are written first and then shown together, so readers see either
    the last load or this one.  Facts and rows set aside are judged by the
    dimensions as written.  A rerun over the same input leaves the same content.
    Returns ``table_name, row_count`` as read back.
    """
    from tallyhouse.plans import dimensions, facts

    tables = WarehouseTables(spark, root)
    written: dict[str, tuple[StoredTable, str]] = {}

    def store(name: str, rows: DataFrame) -> DataFrame:
        table = tables.fact_sales if name == FACT_SALES.name else StoredTable(spark, f"{root.rstrip('/')}/{name}", rows.schema)
        written[name] = table, table.write(rows)
        return table.rows_of([written[name][1]])

    judged = materialize(dimensions.judge_responses(src.salesman_feed))
    dim_city = store("dim_city", dimensions.current_dim_city(src.city_file))
    dim_product = store("dim_product", dimensions.current_dim_product(src.product_file))
    dim_salesman = store("dim_salesman", dimensions.salesmen_of_responses(judged))
    store("rejected_salesman_responses", dimensions.rejected_responses(judged))
    store("quarantine_reference_rows", dimensions.quarantine_reference_rows(src.city_file, src.product_file))
    store("quarantine_sale_headers", facts.quarantine_sale_headers(src.sale_headers))
    # One classification of the lines gives both the facts and the rows set
    # aside, so the two tables split the extract by construction.
    classified = materialize(facts.classify_sale_items(src.sale_items, src.sale_headers, dim_city, dim_product, dim_salesman))
    stored_facts = store("fact_sales", facts.facts_from_classified(classified))
    store("quarantine_sale_items", facts.quarantine_from_classified(classified))

    last_ids = {"fact_sales": stored_facts.agg(F.max("id")).first()[0] or 0}
    list_loads(spark, tables.root.rstrip("/"), [t.entry(load, True, last_id=last_ids.get(name)) for name, (t, load) in written.items()])
    counts = [t.read().agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, (t, _) in written.items()]
    return reduce(DataFrame.unionByName, counts)
