"""Jobs over one warehouse folder: load, rank and read back, also from the command line."""

from datetime import date

import pytest

from tallyhouse import jobs, session
from tallyhouse.__main__ import main
from tallyhouse.operators.tables import StoredTable
from tests import seed
from tests.conftest import scale_dir

FIRST, LAST = date(2024, 1, 1), date(2024, 3, 31)


@pytest.fixture()
def seed_dir(spark):
    return seed.write_sources(spark, session.new_work_folder(spark, "seed"))


def stored(spark, warehouse, name, like):
    return StoredTable(spark, f"{warehouse}/{name}", like.schema).read()


def same_rows(a, b):
    return sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))


def test_command_line_loads_csv_ranks_twice_and_reads_both_copies(spark, seed_dir, scratch):
    for name in ("city_file", "product_file"):
        spark.read.parquet(f"{seed_dir}/{name}.parquet").write.option("header", "true").csv(f"{scratch}/{name}")
    warehouse, period = f"{scratch}/warehouse", ["--param", f"start={FIRST}", "--param", f"end={LAST}"]
    csv = [f"cities_csv={scratch}/city_file", f"products_csv={scratch}/product_file", f"warehouse_root={warehouse}"]
    main(["load_warehouse", seed_dir, "--out", f"{scratch}/facts", *(a for p in csv for a in ("--param", p))])
    assert spark.read.parquet(f"{scratch}/facts").count() == len(seed.items())
    for k in range(2):
        main(["rank_stored_sales", warehouse, *period, "--param", "n=3", "--out", f"{scratch}/ranked{k}"])
    main(["city_history", warehouse, *period, "--out", f"{scratch}/history"])
    raw = jobs.city_ranking_preview(spark, seed_dir, FIRST, LAST, 3).select("city_name", "total_sales")
    assert same_rows(spark.read.parquet(f"{scratch}/history").select("city_name", "total_sales"), raw.union(raw))
    assert jobs.salesman_history(spark, warehouse).count() == 6
    assert jobs.city_history(spark, warehouse, FIRST, FIRST).count() == 0


def test_stored_facts_of_the_quarantine_load_rank_like_the_raw_tables(spark, scratch):
    folder = scale_dir("sf0.001")
    jobs.load_warehouse_with_quarantine(spark, folder, scratch)
    ranked = jobs.rank_stored_sales(spark, scratch).where("report = 'city'").select("name", "total_sales")
    assert same_rows(ranked, jobs.city_ranking_preview(spark, folder).selectExpr("city_name AS name", "total_sales"))


@pytest.mark.parametrize("job", ["quarantine_sale_items", "quarantine_sale_headers", "quarantine_reference_rows", "rejected_salesman_responses"])
def test_rows_set_aside_are_stored_once(spark, scratch, job):
    for _ in range(2):
        rows = getattr(jobs, job)(spark, scale_dir("sf0.001"), scratch)
    assert rows.count() > 0 and same_rows(stored(spark, scratch, job, rows), rows)


def test_a_cluster_session_needs_a_shared_folder():
    class Cluster:
        """Stands in for a session on a cluster without a checkpoint folder."""

        master = "spark://example:7077"
        conf = {}
        sparkContext = property(lambda self: self)
        getCheckpointDir = staticmethod(lambda: None)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.checkpoint_root(Cluster())
