"""Entry points: each job reads the raw tables from a folder and returns a DataFrame.

Every function takes ``(spark, source_folder)`` plus keyword parameters, so a
scheduler can call it directly.  The work itself lives in ``tallyhouse.plans``;
these functions only wire sources to plans.

Jobs that write do so in the warehouse folder ``warehouse_root``, by default the
one of ``session.warehouse_folder``.  Jobs over the stored warehouse take that
folder in place of the source folder.
"""

from __future__ import annotations

from datetime import date, datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.money import HISTORY_TOTAL_TYPE
from tallyhouse.operators.months import read_months, write_months
from tallyhouse.operators.tables import StoredTable
from tallyhouse.plans import (
    analytics, arrivals, dimensions, facts, history, known, loads, lookback, names, quality, replay, reports, restated, runs, trailing, waiting,
)
from tallyhouse.schemas import FACT_SALES, TOP_SALES_BY_CITY, TOP_SALESMEN, columns_schema
from tallyhouse.session import materialize, new_work_folder, store_once, warehouse_folder
from tallyhouse.sources import scans, xml_feed
from tallyhouse.sources.csv_files import read_reference_csv
from tallyhouse.sources.raw import Sources

DEFAULT_START = date(2024, 1, 1)
DEFAULT_END = date(2024, 12, 31)
DEFAULT_AS_OF = datetime(2024, 7, 1, tzinfo=timezone.utc)


class Warehouse:
    """Raw sources plus the clean dimensions and facts derived from them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.src = Sources(spark, folder)

    @property
    def dim_city(self) -> DataFrame:
        return dimensions.current_dim_city(self.src.city_file)

    @property
    def dim_product(self) -> DataFrame:
        return dimensions.current_dim_product(self.src.product_file)

    @cached_property
    def dim_salesman(self) -> DataFrame:
        """Stored once, so that the responses are parsed once however often a job reads the names."""
        return materialize(dimensions.current_dim_salesman(self.src.salesman_feed))

    @property
    def facts(self) -> DataFrame:
        return facts.clean_fact_sales(
            self.src.sale_items, self.src.sale_headers, self.dim_city, self.dim_product, self.dim_salesman
        )

    @property
    def fact_states(self) -> DataFrame:
        return known.fact_states(
            self.src.sale_items, self.src.sale_headers, self.dim_city, self.dim_product, self.dim_salesman
        )


def _stored(spark, name: str, rows: DataFrame, warehouse_root: str | None) -> DataFrame:
    """``rows`` as the whole new content of a warehouse table, read back from it."""
    return StoredTable(spark, f"{warehouse_root or warehouse_folder(spark)}/{name}", rows.schema).replace(rows)


# -- sources -------------------------------------------------------------

def scan_sale_headers(spark, folder):
    """Sales extract with its declared schema; fails if a stored column has another type."""
    return scans.scan_sale_headers(Sources(spark, folder).sale_headers)


def scan_items_above_mark(spark, folder, mark: int = 0):
    """Sale lines with id strictly above ``mark``; the bound is pushed into the scan."""
    return scans.scan_items_above_mark(Sources(spark, folder).sale_items, mark)


def scan_city_file(spark, folder):
    """City CSV cells as typed rows (trimmed whole-number id, text untouched)."""
    return scans.scan_city_file(Sources(spark, folder).city_file)


def scan_product_file(spark, folder):
    """Product CSV cells as typed rows with the list price as DECIMAL(10,2)."""
    return scans.scan_product_file(Sources(spark, folder).product_file)


def shred_salesman_feed(spark, folder, warehouse_root: str | None = None):
    """One row per salesman record of every well-formed distinct response.

    The others are stored as ``malformed_salesman_responses``.
    """
    feed = Sources(spark, folder).salesman_feed
    _stored(spark, "malformed_salesman_responses", xml_feed.malformed_responses(feed), warehouse_root)
    return xml_feed.shred_salesman_feed(feed)


# -- dimensions and facts --------------------------------------------------

def current_dim_city(spark, folder):
    """The clean city dimension: one valid, unambiguous row per city id."""
    return Warehouse(spark, folder).dim_city


def current_dim_product(spark, folder):
    """The clean product dimension: one valid, unambiguous row per product id."""
    return Warehouse(spark, folder).dim_product


def current_dim_salesman(spark, folder, warehouse_root: str | None = None):
    """The salesman dimension after applying every accepted response in fetch order.

    The others are stored as ``rejected_salesman_responses``, with the reason.
    """
    judged = materialize(dimensions.judge_responses(Sources(spark, folder).salesman_feed))
    _stored(spark, "rejected_salesman_responses", dimensions.rejected_responses(judged), warehouse_root)
    return dimensions.salesmen_of_responses(judged)


def rejected_salesman_responses(spark, folder, warehouse_root: str | None = None):
    """Store the service responses the salesman load rejects, with the first reason."""
    rows = dimensions.rejected_salesman_responses(Sources(spark, folder).salesman_feed)
    return _stored(spark, "rejected_salesman_responses", rows, warehouse_root)


def quarantine_reference_rows(spark, folder, warehouse_root: str | None = None):
    """Store the city and product file rows that do not become a dimension row, with the reason."""
    src = Sources(spark, folder)
    rows = dimensions.quarantine_reference_rows(src.city_file, src.product_file)
    return _stored(spark, "quarantine_reference_rows", rows, warehouse_root)


def build_fact_sales(spark, folder):
    """Lines joined to headers as they are, before any check, with exact line totals."""
    src = Sources(spark, folder)
    return facts.build_fact_sales(src.sale_items, src.sale_headers)


def clean_fact_sales(spark, folder):
    """The validated fact table: one row per line id that passes every warehouse rule."""
    return Warehouse(spark, folder).facts


def quarantine_sale_items(spark, folder, warehouse_root: str | None = None):
    """Store every sale line row that does not become a clean fact, with the first rule it breaks."""
    w = Warehouse(spark, folder)
    rows = facts.quarantine_sale_items(
        w.src.sale_items, w.src.sale_headers, w.dim_city, w.dim_product, w.dim_salesman
    )
    return _stored(spark, "quarantine_sale_items", rows, warehouse_root)


def quarantine_sale_headers(spark, folder, warehouse_root: str | None = None):
    """Store the header rows other than one copy of each valid header, with the reason."""
    rows = facts.quarantine_sale_headers(Sources(spark, folder).sale_headers)
    return _stored(spark, "quarantine_sale_headers", rows, warehouse_root)


def latest_sale_items(spark, folder):
    """The current version of every line id, with its number of distinct versions."""
    return facts.latest_sale_items(Sources(spark, folder).sale_items)


def item_edit_history(spark, folder):
    """Line ids changed after their first commit, with first and last quantity and price."""
    return facts.item_edit_history(Sources(spark, folder).sale_items)


def high_water_mark(spark, folder, as_of: datetime = DEFAULT_AS_OF):
    """The id cursor a load started at ``as_of`` would use (largest committed id, or 0)."""
    return facts.high_water_mark(Sources(spark, folder).sale_items, as_of)


def late_items_below_mark(spark, folder, as_of: datetime = DEFAULT_AS_OF):
    """Lines committed at or after ``as_of`` below that time's cursor: never loaded."""
    return facts.late_items_below_mark(Sources(spark, folder).sale_items, as_of)


# -- reports -------------------------------------------------------------

def default_report_period(spark, folder):
    """Each run's default report period: 30 days before its interval start to its end."""
    return reports.default_report_period(Sources(spark, folder).report_runs)


def city_revenue_full_ranking(spark, folder, start=DEFAULT_START, end=DEFAULT_END):
    """Every city's revenue, lines and sales in a period, with its competition rank."""
    w = Warehouse(spark, folder)
    return reports.city_revenue_full_ranking(w.facts, w.dim_city, start, end)


def salesman_revenue_full_ranking(spark, folder, start=DEFAULT_START, end=DEFAULT_END):
    """Every salesman's revenue, lines and sales in a period, with its rank."""
    w = Warehouse(spark, folder)
    return reports.salesman_revenue_full_ranking(w.facts, w.dim_salesman, start, end)


def city_ranking_preview(spark, folder, start=DEFAULT_START, end=DEFAULT_END, n: int = 10,
                         computed_at: datetime | None = None):
    """The top-N city ranking rows of a period, without writing them."""
    w = Warehouse(spark, folder)
    return reports.top_sales_by_city(w.facts, w.dim_city, start, end, n, computed_at)


# -- analytics -------------------------------------------------------------

def daily_revenue_series(spark, folder):
    """Gap-free daily revenue, lines and sales over the span of clean facts."""
    return analytics.daily_revenue_series(Warehouse(spark, folder).facts)


def sales_by_weekday(spark, folder):
    """Revenue, sales and lines per ISO weekday over all clean facts."""
    return analytics.sales_by_weekday(Warehouse(spark, folder).facts)


def salesman_activity_span(spark, folder):
    """First and last sale date, active days, sales and revenue per salesman."""
    return analytics.salesman_activity_span(Warehouse(spark, folder).facts)


def inactive_salesmen(spark, folder, start=DEFAULT_START, end=DEFAULT_END):
    """Salesmen without facts in a period, with their last sale before it."""
    w = Warehouse(spark, folder)
    return analytics.inactive_salesmen(w.facts, w.dim_salesman, start, end)


def unsold_products(spark, folder, start=DEFAULT_START, end=DEFAULT_END):
    """Catalogue products without facts in a period."""
    w = Warehouse(spark, folder)
    return analytics.unsold_products(w.facts, w.dim_product, start, end)


def city_period_comparison(spark, folder, a_start=date(2024, 1, 1), a_end=date(2024, 6, 30),
                           b_start=date(2024, 4, 1), b_end=date(2024, 12, 31)):
    """Each city's revenue in two periods side by side, with the change."""
    return analytics.city_period_comparison(Warehouse(spark, folder).facts, a_start, a_end, b_start, b_end)


def price_deviation_by_product(spark, folder):
    """How charged prices compare with each product's list price."""
    w = Warehouse(spark, folder)
    return analytics.price_deviation_by_product(w.facts, w.dim_product)


def unit_price_outliers(spark, folder):
    """Facts priced below half or above 1.5 times their product's lower median price."""
    return analytics.unit_price_outliers(Warehouse(spark, folder).facts)


def product_abc_classes(spark, folder):
    """A/B/C classes of products by cumulative share of revenue."""
    return analytics.product_abc_classes(Warehouse(spark, folder).facts)


def returns_by_product(spark, folder):
    """Returned units and value per product against units sold."""
    return analytics.returns_by_product(Warehouse(spark, folder).facts)


def top_cities_per_state(spark, folder, start=DEFAULT_START, end=DEFAULT_END, k: int = 3):
    """The k best-selling cities within each state for a period."""
    w = Warehouse(spark, folder)
    return analytics.top_cities_per_state(w.facts, w.dim_city, start, end, k)


def top_products_by_revenue(spark, folder, start=DEFAULT_START, end=DEFAULT_END, n: int = 10):
    """The n products with the highest revenue in a period, with units."""
    w = Warehouse(spark, folder)
    return analytics.top_products_by_revenue(w.facts, w.dim_product, start, end, n)


def top_salesmen_per_city(spark, folder, start=DEFAULT_START, end=DEFAULT_END, k: int = 3):
    """The k best-selling salesmen within each city for a period."""
    w = Warehouse(spark, folder)
    return analytics.top_salesmen_per_city(w.facts, w.dim_salesman, start, end, k)


def monthly_revenue_by_city(spark, folder):
    """Revenue, lines, sales and units per city and calendar month."""
    return analytics.monthly_revenue_by_city(Warehouse(spark, folder).facts)


def monthly_revenue_by_category(spark, folder):
    """Revenue, units and lines per product category and month."""
    w = Warehouse(spark, folder)
    return analytics.monthly_revenue_by_category(w.facts, w.dim_product)


def revenue_rollup_year_state_category(spark, folder):
    """Revenue by year, state and category with subtotals and a grand total."""
    w = Warehouse(spark, folder)
    return analytics.revenue_rollup_year_state_category(w.facts, w.dim_city, w.dim_product)


def city_month_over_month_growth(spark, folder):
    """Each city's monthly revenue against the previous calendar month."""
    return analytics.city_month_over_month_growth(Warehouse(spark, folder).facts)


def salesman_running_revenue(spark, folder):
    """Each salesman's revenue per sale date and cumulative to that date."""
    return analytics.salesman_running_revenue(Warehouse(spark, folder).facts)


def sale_basket_stats(spark, folder):
    """Per sale: lines, units, distinct products and total over clean facts."""
    return analytics.sale_basket_stats(Warehouse(spark, folder).facts)


def approx_distinct_products_per_city(spark, folder):
    """HyperLogLog estimate of distinct products bought per city."""
    return analytics.approx_distinct_products_per_city(Warehouse(spark, folder).facts)


def approx_sale_value_quantiles(spark, folder):
    """Approximate median, p90 and p99 sale value per month."""
    return analytics.approx_sale_value_quantiles(Warehouse(spark, folder).facts)


def approx_heavy_hitter_products(spark, folder):
    """Products on at least one percent of all sale lines, with their share."""
    return analytics.approx_heavy_hitter_products(Sources(spark, folder).sale_items)


def duplicate_city_names(spark, folder):
    """Names shared by several cities, which labels alone cannot tell apart."""
    return analytics.duplicate_city_names(Warehouse(spark, folder).dim_city)


# -- data quality ----------------------------------------------------------

def check_not_null(spark, folder):
    """NULL counts of every column the warehouse stores as required."""
    return quality.check_not_null(Sources(spark, folder))


def check_primary_key(spark, folder):
    """Key values held by two or more rows where the warehouse needs them unique."""
    return quality.check_primary_key(Sources(spark, folder))


def check_foreign_keys(spark, folder):
    """References from sales and lines to sales, salesmen, cities and products that do not exist."""
    return quality.check_foreign_keys(Sources(spark, folder))


def check_value_bounds(spark, folder):
    """Counts of values too long or too large for the warehouse column types."""
    return quality.check_value_bounds(Sources(spark, folder))


def conform_product_rows(spark, folder):
    """Catalogue rows in the dimension's types, with the first column that cannot be stored."""
    return quality.conform_product_rows(Sources(spark, folder).product_file)


def exact_duplicate_report(spark, folder):
    """Rows, distinct rows and exact repeats of each raw table."""
    return quality.exact_duplicate_report(Sources(spark, folder))


def key_skew_profile(spark, folder):
    """The heaviest values of the join and grouping keys, to size skew handling."""
    return quality.key_skew_profile(Sources(spark, folder))


# -- rankings stored in history --------------------------------------------

def _history(spark, root, spec):
    return StoredTable(spark, f"{root or warehouse_folder(spark)}/{spec.name}", spec.schema)


def _facts_of_period(spark, w: Warehouse, facts_by_month: str | None, start: date, end: date) -> DataFrame:
    """Facts from which a period is ranked: those stored by month, where there are any, are read for its months only."""
    return read_months(spark, facts_by_month, start, end) if facts_by_month else w.facts


def top_sales_by_city(spark, folder, start=DEFAULT_START, end=DEFAULT_END, n: int = 10, computed_at: datetime | None = None,
                      warehouse_root: str | None = None, facts_by_month: str | None = None):
    """Rank cities for a period and append the top N to the ``top_sales_by_city`` history.

    ``facts_by_month`` names a folder that ``write_facts_by_month`` wrote; without
    it the facts are derived from the raw lines.
    """
    w = Warehouse(spark, folder)
    rows = reports.top_sales_by_city(_facts_of_period(spark, w, facts_by_month, start, end), w.dim_city, start, end, n, computed_at or datetime.now(timezone.utc))
    return _history(spark, warehouse_root, TOP_SALES_BY_CITY).append(rows)


def top_salesmen(spark, folder, start=DEFAULT_START, end=DEFAULT_END, n: int = 10, computed_at: datetime | None = None,
                 warehouse_root: str | None = None, facts_by_month: str | None = None):
    """Rank salesmen for a period and append the top N to the ``top_salesmen`` history; see ``top_sales_by_city``."""
    w = Warehouse(spark, folder)
    rows = reports.top_salesmen(_facts_of_period(spark, w, facts_by_month, start, end), w.dim_salesman, start, end, n, computed_at or datetime.now(timezone.utc))
    return _history(spark, warehouse_root, TOP_SALESMEN).append(rows)


def backfill_daily_reports(spark, folder, computed_at: datetime | None = None, warehouse_root: str | None = None):
    """Recompute every run's rankings and append them to both histories."""
    w = Warehouse(spark, folder)
    rows = reports.backfill_rankings(store_once(w.facts, "facts"), w.src.report_runs, w.dim_city, w.dim_salesman)
    return _append_run_rankings(spark, "backfill_rankings", rows, computed_at, warehouse_root)


def replay_scheduled_reports(spark, folder, computed_at: datetime | None = None, warehouse_root: str | None = None):
    """The rankings that daily scheduled runs would have left, each over the facts loaded by then.

    They are appended to both histories.
    """
    w = Warehouse(spark, folder)
    loaded = replay.replayed_facts(w.src.sale_items, w.src.sale_headers, w.src.report_runs, w.dim_city, w.dim_product, w.dim_salesman)
    rows = replay.replay_scheduled_reports(loaded, w.src.report_runs, w.dim_city, w.dim_salesman)
    rows = rows.withColumn("total_sales", rows["total_sales"].cast(HISTORY_TOTAL_TYPE))
    return _append_run_rankings(spark, "replayed_rankings", rows, computed_at, warehouse_root)


def _append_run_rankings(spark, name: str, rows: DataFrame, computed_at: datetime | None, warehouse_root: str | None) -> DataFrame:
    """Store the rankings of many runs and append them to both histories."""
    stamp = F.lit(computed_at or datetime.now(timezone.utc)).cast("timestamp")
    done = _stored(spark, name, rows, warehouse_root)
    city = done.where(F.col("report") == "city").orderBy("run_id", "rank").select(
        F.col("name").alias("city_name"), "state", F.col("total_sales").cast(HISTORY_TOTAL_TYPE).alias("total_sales"),
        "period_start", "period_end", stamp.alias("computed_at"),
    )
    salesmen = done.where(F.col("report") == "salesman").orderBy("run_id", "rank").select(
        F.col("name").alias("salesman_name"), F.col("total_sales").cast(HISTORY_TOTAL_TYPE).alias("total_sales"),
        "period_start", "period_end", stamp.alias("computed_at"),
    )
    _history(spark, warehouse_root, TOP_SALES_BY_CITY).append(city)
    _history(spark, warehouse_root, TOP_SALESMEN).append(salesmen)
    return done


def rank_stored_sales(spark, warehouse: str, start=DEFAULT_START, end=DEFAULT_END, n: int = 10,
                      computed_at: datetime | None = None):
    """Rank cities and salesmen by the stored facts of a warehouse and append both to its histories."""
    t = loads.WarehouseTables(spark, warehouse)
    stamp = computed_at or datetime.now(timezone.utc)
    return runs.ranking_rows(*runs.append_rankings(t, start, end, n, stamp))


def city_history(spark, warehouse: str, start: date | None = None, end: date | None = None):
    """Stored city rankings of one exact period, or all of them, largest total first."""
    return history.history_lookup(_history(spark, warehouse, TOP_SALES_BY_CITY).read(), start, end)


def salesman_history(spark, warehouse: str, start: date | None = None, end: date | None = None):
    """Stored salesman rankings of one exact period, or all of them, largest total first."""
    return history.history_lookup(_history(spark, warehouse, TOP_SALESMEN).read(), start, end)


# -- loads over the raw tables -----------------------------------------------

def _reference_cells(spark, src: Sources, cities_csv: str | None, products_csv: str | None) -> tuple[DataFrame, DataFrame]:
    cities = read_reference_csv(spark, cities_csv, ["id", "name", "state"], "dim_city") if cities_csv else src.city_file
    products = (
        read_reference_csv(spark, products_csv, ["id", "name", "category", "base_price"], "dim_product")
        if products_csv else src.product_file
    )
    return cities, products


def _load_input(spark, folder, warehouse_root, cities_csv=None, products_csv=None, fetched_from=None):
    """The warehouse tables and one set of source batches.

    City and product cells come from a CSV file where one is named, and only
    salesman responses fetched at or after ``fetched_from`` are loaded.
    """
    src = Sources(spark, folder)
    cities, products = _reference_cells(spark, src, cities_csv, products_csv)
    responses = src.salesman_feed if fetched_from is None else src.salesman_feed.where(src.salesman_feed.fetched_at >= fetched_from)
    tables = loads.WarehouseTables(spark, warehouse_root or warehouse_folder(spark))
    return tables, loads.SourceBatches(cities, responses, products, src.sale_items, src.sale_headers)


def load_cities(spark, folder, warehouse_root: str | None = None, cities_csv: str | None = None):
    """Upsert the city file into ``dim_city``; a row that breaks a rule stops the load."""
    tables, batches = _load_input(spark, folder, warehouse_root, cities_csv=cities_csv)
    return loads.load_dim_city_cells(tables, batches.city_cells)


def load_products(spark, folder, warehouse_root: str | None = None, products_csv: str | None = None):
    """Upsert the product file into ``dim_product``; a row that breaks a rule stops the load."""
    tables, batches = _load_input(spark, folder, warehouse_root, products_csv=products_csv)
    return loads.load_dim_product(tables, batches.product_cells)


def load_salesmen(spark, folder, warehouse_root: str | None = None, fetched_from: datetime | None = None):
    """Upsert service responses into ``dim_salesman``; a record that breaks a rule stops the load."""
    tables, batches = _load_input(spark, folder, warehouse_root, fetched_from=fetched_from)
    return loads.load_dim_salesman(tables, batches.salesman_responses)


def load_sales(spark, folder, warehouse_root: str | None = None):
    """Append the sale lines above the stored mark to ``fact_sales``, all or nothing."""
    tables, batches = _load_input(spark, folder, warehouse_root)
    return loads.load_fact_incremental(tables, batches.sale_items, batches.sale_headers)


def load_warehouse(spark, folder, warehouse_root: str | None = None, cities_csv: str | None = None,
                   products_csv: str | None = None, fetched_from: datetime | None = None):
    """Upsert the three dimensions, then append the new facts; a broken rule stops the load."""
    return loads.load_warehouse(*_load_input(spark, folder, warehouse_root, cities_csv, products_csv, fetched_from))


def daily_warehouse_run(spark, folder, run_id: int, warehouse_root: str | None = None, computed_at: datetime | None = None,
                        cities_csv: str | None = None, products_csv: str | None = None, fetched_from: datetime | None = None):
    """Load the warehouse, then append both rankings for the default period of a run."""
    tables, batches = _load_input(spark, folder, warehouse_root, cities_csv, products_csv, fetched_from)
    stamp = computed_at or datetime.now(timezone.utc)
    return runs.daily_warehouse_run(tables, batches, Sources(spark, folder).report_runs, run_id, stamp)


def load_warehouse_with_quarantine(spark, folder, warehouse_root: str | None = None, cities_csv: str | None = None, products_csv: str | None = None):
    """Load dimensions, facts and quarantine tables from the raw tables; row counts read back.

    City and product cells come from a CSV file where one is named.
    """
    src = Sources(spark, folder)
    src.city_file, src.product_file = _reference_cells(spark, src, cities_csv, products_csv)
    return loads.load_warehouse_with_quarantine(spark, src, warehouse_root or warehouse_folder(spark))


def load_lines_of_late_salesmen(spark, folder, warehouse_root: str | None = None, spans: int = 3):
    """Load the facts in several spans of time, lines waiting until their salesman arrives; returns those that waited."""
    w = Warehouse(spark, folder)
    lines = materialize(waiting.lines_to_load(w.src.sale_items, w.src.sale_headers, w.dim_city, w.dim_product))
    arrivals = materialize(waiting.salesman_arrivals(w.src.salesman_feed))
    stored = waiting.load_in_spans(spark, warehouse_root or new_work_folder(spark, "arrivals"), lines, arrivals, spans)
    return stored.where("loaded_at is not null").select("id", "salesman_id", "committed_at", "loaded_at", "line_total")


def write_facts_by_month(spark, folder, path: str | None = None):
    """Store clean facts in a folder per sale month, replacing what is there; month totals read back."""
    from tallyhouse.plans import refresh

    target = path or f"{new_work_folder(spark, 'warehouse')}/fact_sales_by_month"
    write_months(Warehouse(spark, folder).facts, target)
    return refresh.month_totals(read_months(spark, target))


def revenue_known_by_month_end(spark, folder):
    """Revenue and lines of every sale month as known at every later month end."""
    w = Warehouse(spark, folder)
    return known.revenue_known_by_month_end(w.fact_states, w.src.sale_items)


def fact_sales_history(spark, folder, warehouse_root: str | None = None):
    """Store every state each fact has been in; ``facts_as_of`` reads the facts of a past moment from there."""
    w = Warehouse(spark, folder)
    return _stored(spark, "fact_sales_history", known.fact_sales_history(w.fact_states), warehouse_root)


def facts_as_of(spark, warehouse: str, moment: datetime):
    """The facts of a past moment, from the history that ``fact_sales_history`` stored in a warehouse."""
    schema = columns_schema("valid_from TIMESTAMP, valid_to TIMESTAMP")
    return known.facts_at(StoredTable(spark, f"{warehouse}/fact_sales_history", StructType([*FACT_SALES.schema, *schema])).read(), moment)


def city_trailing_year(spark, folder, path: str | None = None):
    """Each city's revenue, sales, products and salesmen over the latest twelve months, from results stored per month."""
    target = path or f"{new_work_folder(spark, 'warehouse')}/city_months"
    write_months(trailing.city_months(materialize(Warehouse(spark, folder).facts)), target, date_col="month")
    return trailing.city_trailing_year(read_months(spark, target))


def arrival_quality_by_day(spark, folder):
    """Daily volume, repeats, edits, late lines, missing values and lines without a sale of the line extract."""
    src = Sources(spark, folder)
    return arrivals.arrival_quality_by_day(src.sale_items, src.sale_headers)


def revenue_blocked_by_fault(spark, folder):
    """The missing or invalid sales, salesmen, cities and products that keep the most revenue out of the facts."""
    w = Warehouse(spark, folder)
    dims = {"salesman": w.dim_salesman, "city": w.dim_city, "product": w.dim_product}
    source_ids = {
        "sale": w.src.sale_headers, "salesman": xml_feed.shred_salesman_feed(w.src.salesman_feed),
        "city": scans.scan_city_file(w.src.city_file), "product": scans.scan_product_file(w.src.product_file),
    }
    return arrivals.revenue_blocked_by_fault(w.src.sale_items, w.src.sale_headers, dims, source_ids)


def salesman_name_history(spark, folder):
    """Every name each salesman has had and when it applied."""
    return names.salesman_name_history(Sources(spark, folder).salesman_feed)


def revenue_by_name_at_sale(spark, folder):
    """Each salesman's revenue under the name that was valid when the sale was made."""
    w = Warehouse(spark, folder)
    history = materialize(names.salesman_name_history(w.src.salesman_feed))
    # the last names are the current dimension, so the feed is parsed once
    salesmen = history.where("valid_to is null").select("id", "name")
    sales = facts.clean_fact_sales(w.src.sale_items, w.src.sale_headers, w.dim_city, w.dim_product, salesmen)
    return names.revenue_by_name_at_sale(sales, history)


def replay_daily_incremental_loads(spark, folder):
    """Which lines the daily id-cursor load loads, in which scheduled run, and at what total."""
    w = Warehouse(spark, folder)
    return replay.replay_daily_incremental_loads(w.src.sale_items, w.src.sale_headers, w.src.report_runs, w.dim_city, w.dim_product, w.dim_salesman)


def restated_rankings(spark, folder):
    """How each scheduled ranking, as published, differs from the one that today's facts give."""
    w = Warehouse(spark, folder)
    return restated.restated_rankings(*replay.loaded_and_current(w.fact_states, w.src.report_runs), w.src.report_runs)


def load_lookback_tradeoff(spark, folder, lookbacks=lookback.LOOKBACK_DAYS):
    """Lines that daily loads lose, keep outdated or read again, for each number of days they look back."""
    src = Sources(spark, folder)
    return lookback.load_lookback_tradeoff(src.sale_items, src.report_runs, lookbacks)


# -- baskets, forecasts, segments ------------------------------------------

def frequent_product_pairs(spark, folder):
    """Product pairs bought together in at least ``min_sales`` baskets."""
    from tallyhouse.plans import baskets

    return baskets.frequent_product_pairs(Warehouse(spark, folder).facts)


def product_association_rules(spark, folder):
    """Rules 'buyers of A also buy B' with confidence and lift."""
    from tallyhouse.plans import baskets

    return baskets.product_association_rules(Warehouse(spark, folder).facts)


def forecast_city_monthly_revenue(spark, folder, horizon: int = 3):
    """Trend-plus-season forecast of each city's revenue for the next months."""
    from tallyhouse.plans import forecast

    return forecast.forecast_city_monthly_revenue(Warehouse(spark, folder).facts, horizon)


def salesman_segments(spark, folder, k: int = 4):
    """K-means segments of salesmen by revenue, basket value, activity and city mix."""
    from tallyhouse.plans import forecast

    return forecast.salesman_segments(Warehouse(spark, folder).facts, k)
