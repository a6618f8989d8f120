"""The Spark plans agree with the brute-force rules on the project's tables."""

import os

import pytest
from pyspark.sql import functions as F

from tallyhouse import jobs
from tallyhouse.plans.facts import latest_sale_items
from tallyhouse.sources.raw import Sources
from tests import brute
from tests.conftest import scale_dir

FOLDERS = ["sf0.001", "sf0.01"]


def folders():
    out = [scale_dir(f) for f in FOLDERS]
    odd = scale_dir("odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.fixture(params=folders(), ids=lambda p: os.path.basename(p))
def folder(request):
    return request.param


def test_dim_city(spark, folder):
    got = {r["id"]: (r["id"], r["name"], r["state"]) for r in jobs.current_dim_city(spark, folder).collect()}
    assert got == brute.dim_city(folder)


def test_dim_product(spark, folder):
    got = {tuple(r) for r in jobs.current_dim_product(spark, folder).collect()}
    assert got == set(brute.dim_product(folder).values())


def test_dim_salesman(spark, folder):
    got = {r["id"]: r["name"] for r in jobs.current_dim_salesman(spark, folder).collect()}
    assert got == brute.dim_salesman(folder)


def test_rejected_responses(spark, folder):
    got = {r["response_id"]: r["reason"] for r in jobs.rejected_salesman_responses(spark, folder).collect()}
    want = {k: v[2] for k, v in brute.judge(folder).items() if v[2] is not None}
    assert got == want


def test_shredded_records(spark, folder):
    got = {}
    for r in jobs.shred_salesman_feed(spark, folder).collect():
        got.setdefault(r["response_id"], []).append((r["ordinal"], r["id"], r["name"]))
    want = {}
    for rid, (_, recs, _) in brute.judge(folder).items():
        if recs:
            want[rid] = [(i + 1, brute.whole(t), n) for i, (t, n) in enumerate(recs)]
    assert {k: sorted(v) for k, v in got.items()} == want


def test_clean_fact_sales(spark, folder):
    df = jobs.clean_fact_sales(spark, folder)
    got = {r["id"]: tuple(r) for r in df.collect()}
    want = brute.clean_facts(folder)
    assert got == want


def test_item_quarantine_law(spark, folder):
    from pyspark.sql import functions as F

    items = jobs.quarantine_sale_items(spark, folder)
    clean = jobs.clean_fact_sales(spark, folder)
    raw = brute.rows(folder, "sale_items")
    assert items.count() + clean.count() == len(raw)
    # Clean ids and quarantined ids overlap only through superseded rows and repeats.
    shared = items.join(clean.select("id"), "id").where(~F.col("reason").isin("superseded", "repeat"))
    assert shared.count() == 0


def test_header_quarantine_law(spark, folder):
    q = jobs.quarantine_sale_headers(spark, folder).count()
    assert q + len(brute.valid_headers(folder)) == len(brute.rows(folder, "sale_headers"))


def test_reference_quarantine_law(spark, folder):
    q = {r["source"]: 0 for r in []}
    for r in jobs.quarantine_reference_rows(spark, folder).collect():
        q[r["source"]] = q.get(r["source"], 0) + 1
    assert q.get("city_file", 0) + len(brute.dim_city(folder)) == len(brute.rows(folder, "city_file"))
    assert q.get("product_file", 0) + len(brute.dim_product(folder)) == len(brute.rows(folder, "product_file"))


def test_latest_sale_items(spark, folder):
    got = {r["id"]: (r["committed_at"], r["version_count"]) for r in jobs.latest_sale_items(spark, folder).collect()}
    want = {k: (v[4].replace(tzinfo=None), n) for k, (v, n) in brute.latest_items(folder).items()}
    assert got == want


def test_classification_yields_clean_facts(spark, folder):
    from tallyhouse.plans import facts

    w = jobs.Warehouse(spark, folder)
    classified = facts.classify_sale_items(w.src.sale_items, w.src.sale_headers, w.dim_city, w.dim_product, w.dim_salesman)
    got = {r["id"]: tuple(r) for r in facts.facts_from_classified(classified).collect()}
    assert got == brute.clean_facts(folder)


def edit_history_by_hand(folder):
    by_id = {}
    for r in brute.rows(folder, "sale_items"):
        by_id.setdefault(r["id"], set()).add(
            (r["committed_at"].replace(tzinfo=None), r["sale_id"], r["product_id"], r["quantity"], r["unit_price"])
        )
    out = {}
    for i, rows in by_id.items():
        if len(rows) < 2:
            continue
        lo, hi = min(v[0] for v in rows), max(v[0] for v in rows)
        first = [v for v in rows if v[0] == lo]
        last = [v for v in rows if v[0] == hi]
        fq, fp = (first[0][3], first[0][4]) if len(first) == 1 else (None, None)
        lq, lp = (last[0][3], last[0][4]) if len(last) == 1 else (None, None)
        out[i] = (len(rows), lo, hi, fq, lq, fp, lp)
    return out


def test_item_edit_history(spark, folder):
    got = {r["id"]: tuple(r)[1:] for r in jobs.item_edit_history(spark, folder).collect()}
    assert got == edit_history_by_hand(folder)


def test_tasks_after_a_shuffle_grow_in_number_not_in_size(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    Sources(session, "unused")
    # lines made up for the test, about 50 MB once shuffled
    lines = session.range(3_000_000).select(
        "id", F.xxhash64("id").alias("sale_id"), F.xxhash64("id", F.lit(1)).alias("product_id"), F.lit(1).alias("quantity"),
        F.lit(1).cast("decimal(10,2)").alias("unit_price"), F.timestamp_seconds("id").alias("committed_at"),
    )
    per_task = latest_sale_items(lines).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in per_task) == 3_000_000
    assert max(r["count"] for r in per_task) < 1_000_000
