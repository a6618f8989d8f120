"""Warehouse loads on the seed: all or nothing, idempotent reruns, cursor semantics."""

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.checks import ValidationError
from tallyhouse.plans import loads
from tallyhouse.sources.raw import Sources
from tests import seed


@pytest.fixture(scope="module")
def seed_dir(spark):
    from tallyhouse.session import new_work_folder

    return seed.write_sources(spark, new_work_folder(spark, "seed"))


def batches(src: Sources, max_id=None) -> loads.SourceBatches:
    items = src.sale_items if max_id is None else src.sale_items.where(F.col("id") <= max_id)
    return loads.SourceBatches(src.city_file, src.salesman_feed, src.product_file, items, src.sale_headers)


def revenue(df):
    return df.agg(F.sum("line_total")).first()[0]


def test_incremental_loads(spark, seed_dir, scratch):
    src = Sources(spark, seed_dir)
    t = loads.WarehouseTables(spark, scratch)
    first = loads.load_warehouse(t, batches(src, 30))
    assert first.count() == 30 and first.agg(F.max("id")).first()[0] == 30
    assert revenue(first) == seed.revenue_up_to(30)
    second = loads.load_warehouse(t, batches(src))
    assert second.count() == 72 and revenue(second) == seed.revenue_up_to(72)
    loaded = len(t.fact_sales.loads())
    third = loads.load_warehouse(t, batches(src))
    assert third.count() == 72 and len(t.fact_sales.loads()) == loaded


def test_lines_below_mark_never_load(spark, seed_dir, scratch):
    src = Sources(spark, seed_dir)
    t = loads.WarehouseTables(spark, scratch)
    loads.load_warehouse(t, batches(src, 30))
    # Item 7 edited and item 29 arriving again below the mark change nothing.
    late = src.sale_items.where(F.col("id").isin(7, 29)).withColumn("quantity", F.col("quantity") + 5)
    out = loads.load_fact_incremental(t, late, src.sale_headers)
    assert out.count() == 30 and revenue(out) == seed.revenue_up_to(30)


def test_rejected_fact_batch_writes_nothing(spark, seed_dir, scratch):
    src = Sources(spark, seed_dir)
    t = loads.WarehouseTables(spark, scratch)
    loads.load_warehouse(t, batches(src, 30))
    bad = src.sale_items.withColumn("quantity", F.when(F.col("id") == 40, F.lit(100000)).otherwise(F.col("quantity")))
    bad = bad.withColumn("unit_price", F.when(F.col("id") == 40, F.lit(Decimal("1000000.00"))).otherwise(F.col("unit_price")))
    with pytest.raises(ValidationError):
        loads.load_fact_incremental(t, bad, src.sale_headers)
    assert t.fact_sales.read().count() == 30


def test_unknown_salesman_rejects_facts(spark, seed_dir, scratch):
    src = Sources(spark, seed_dir)
    t = loads.WarehouseTables(spark, scratch)
    empty_feed = src.salesman_feed.withColumn(
        "payload", F.lit('<getAllSalesmenResponse xmlns="urn:example:sales"></getAllSalesmenResponse>')
    )
    with pytest.raises(ValidationError):
        loads.load_warehouse(t, loads.SourceBatches(src.city_file, empty_feed, src.product_file, src.sale_items, src.sale_headers))
    assert t.dim_city.read().count() == 6  # dimensions written before the failure stay
    assert t.fact_sales.read().count() == 0


def test_city_batch_rules(spark, scratch):
    t = loads.WarehouseTables(spark, scratch)
    good = spark.createDataFrame([("1", "A", "SP"), ("2", "B", "RJ")], "id string, name string, state string")
    loads.load_dim_city_cells(t, good)
    for rows in ([("3", "C", "ABC")], [("4", None, "SP")], [("5", "E", "SP"), ("5", "E", "SP")], [("x", "F", "SP")]):
        bad = spark.createDataFrame(rows, "id string, name string, state string")
        with pytest.raises(ValidationError):
            loads.load_dim_city_cells(t, bad)
    assert sorted(r["id"] for r in t.dim_city.read().collect()) == [1, 2]
    update = spark.createDataFrame([("2", "B2", "RJ"), ("3", "C", "MG")], "id string, name string, state string")
    out = {r["id"]: r["name"] for r in loads.load_dim_city_cells(t, update).collect()}
    assert out == {1: "A", 2: "B2", 3: "C"}


def test_product_header_binds_by_name(spark, scratch):
    t = loads.WarehouseTables(spark, scratch)
    cells = spark.createDataFrame([("9.505", "Tools", "Hammer", " 7 ")], "base_price string, category string, name string, id string")
    row = loads.load_dim_product(t, cells).first()
    assert (row["id"], row["name"], row["category"], row["base_price"]) == (7, "Hammer", "Tools", Decimal("9.51"))
    wrong = spark.createDataFrame([("1", "x", "y")], "id string, title string, category string")
    with pytest.raises(ValidationError):
        loads.load_dim_product(t, wrong)
    too_big = spark.createDataFrame([("8", "n", "c", "123456789.00")], "id string, name string, category string, base_price string")
    with pytest.raises(ValidationError):
        loads.load_dim_product(t, too_big)


def test_replaced_facts_keep_the_mark(spark, seed_dir, scratch):
    src = Sources(spark, seed_dir)
    t = loads.WarehouseTables(spark, scratch)
    loads.load_warehouse(t, batches(src, 20))
    loads.load_warehouse(t, batches(src, 30))
    before = sorted(map(tuple, t.fact_sales.read().collect()))
    t.fact_sales.replace(t.fact_sales.read())
    assert len(t.fact_sales.loads()) == 1
    assert sorted(map(tuple, t.fact_sales.read().collect())) == before
    assert loads.stored_mark(t.fact_sales) == 30
    assert loads.load_warehouse(t, batches(src)).count() == 72


def test_every_broken_line_is_stored_with_its_rules(spark, seed_dir, scratch):
    src = Sources(spark, seed_dir)
    t = loads.WarehouseTables(spark, scratch)
    loads.load_warehouse(t, batches(src, 30))
    # made up for the test: lines without a sale, one twice, one of an unknown product without a price
    odd = src.sale_items.where("id > 30").withColumns({
        "sale_id": F.expr("CASE WHEN id = 31 THEN NULL WHEN id = 32 THEN -5 ELSE sale_id END"),
        "product_id": F.expr("IF(id = 33, -5, product_id)"),
        "unit_price": F.expr("IF(id = 33, NULL, unit_price)"),
    })
    with pytest.raises(ValidationError) as error:
        loads.load_fact_incremental(t, odd.union(odd.where("id = 34")), src.sale_headers)
    stored = {(r["rule"], json.loads(r["row"])["id"]) for r in spark.read.parquet(error.value.path).collect()}
    assert stored == {
        ("line without sale", 31), ("line without sale", 32), ("unknown product_id", 33), ("null unit_price", 33),
        ("null line_total", 33), ("repeated id", 34),
    }
    assert t.fact_sales.read().count() == 30


def test_every_repeated_id_is_reported(spark, scratch):
    t = loads.WarehouseTables(spark, scratch)
    twice = spark.createDataFrame([(str(i), f"City {i}", "NV") for i in range(50)] * 2, "id string, name string, state string")
    with pytest.raises(ValidationError) as error:
        loads.load_dim_city_cells(t, twice)
    stored = spark.read.parquet(error.value.path).where("rule = 'repeated id'")
    assert sorted(json.loads(r["row"])["id"] for r in stored.collect()) == list(range(50))
    assert {"rule": "repeated id", "rows": 50} in error.value.violations
