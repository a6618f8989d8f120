"""Scheduled runs: load the warehouse, then store both rankings for the run's period."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.tables import StoredTable
from tallyhouse.plans import reports
from tallyhouse.plans.loads import SourceBatches, WarehouseTables, load_warehouse
from tallyhouse.schemas import TOP_SALES_BY_CITY, TOP_SALESMEN


def history_tables(tables: WarehouseTables) -> tuple[StoredTable, StoredTable]:
    return tables.table(TOP_SALES_BY_CITY), tables.table(TOP_SALESMEN)


def append_rankings(tables: WarehouseTables, start: date, end: date, n: int, computed_at: datetime) -> tuple[DataFrame, DataFrame]:
    """Rank cities and salesmen by the stored facts of a period, reading only its months, and append both to history."""
    city_hist, salesman_hist = history_tables(tables)
    facts = tables.fact_sales.read(start, end)
    city = reports.top_sales_by_city(facts, tables.dim_city.read(), start, end, n, computed_at)
    salesmen = reports.top_salesmen(facts, tables.dim_salesman.read(), start, end, n, computed_at)
    return city_hist.append(city), salesman_hist.append(salesmen)


def run_period(report_runs: DataFrame, run_id: int) -> tuple[date, date, int]:
    """The default period and N of one run (N = 10 when ``top_n`` is NULL)."""
    periods = reports.default_report_period(report_runs.where(F.col("run_id") == F.lit(run_id)))
    row = periods.join(report_runs.select("run_id", "top_n").dropDuplicates(["run_id"]), "run_id").first()
    if row is None:
        raise KeyError(f"no run {run_id}")
    n = reports.DEFAULT_TOP_N if row["top_n"] is None else int(row["top_n"])
    return row["period_start"], row["period_end"], n


def daily_warehouse_run(
    tables: WarehouseTables,
    batches: SourceBatches,
    report_runs: DataFrame,
    run_id: int,
    computed_at: datetime,
) -> DataFrame:
    """Load, then append both rankings for the run's default period.

    If the load raises, no report runs and nothing is appended.  Returns the
    appended rows: ``report, name, state, total_sales, period_start,
    period_end, computed_at``.
    """
    start, end, n = run_period(report_runs, run_id)
    load_warehouse(tables, batches)
    return ranking_rows(*append_rankings(tables, start, end, n, computed_at))


def ranking_rows(city: DataFrame, salesmen: DataFrame) -> DataFrame:
    """Rows of both rankings in one frame; salesmen have no state."""
    return city.select(
        F.lit("city").alias("report"), F.col("city_name").alias("name"), "state",
        "total_sales", "period_start", "period_end", "computed_at",
    ).unionByName(
        salesmen.select(
            F.lit("salesman").alias("report"), F.col("salesman_name").alias("name"),
            F.lit(None).cast("string").alias("state"),
            "total_sales", "period_start", "period_end", "computed_at",
        )
    )
