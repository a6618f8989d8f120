"""Rankings of the seed warehouse; expected totals are summed in plain Python from its rows."""

from datetime import date, datetime

import pytest

from tallyhouse import jobs
from tallyhouse.plans import reports
from tests import seed

PERIODS = [("2024-01-01", "2024-03-31"), ("2024-01-01", "2024-01-31"), ("2024-02-01", "2024-02-28"), ("2024-03-01", "2024-03-31"), ("2024-02-01", "2024-02-01")]
QUARTER = PERIODS[0]
NAMES = {i: name for i, name, _ in seed.CITIES}


@pytest.fixture(scope="module")
def seed_dir(spark, tmp_path_factory):
    from tallyhouse.session import new_work_folder

    return seed.write_sources(spark, new_work_folder(spark, "seed"))


@pytest.mark.parametrize(("start", "end"), PERIODS)
def test_seed_rankings(spark, seed_dir, start, end):
    lines = seed.lines_between(start, end)
    w = jobs.Warehouse(spark, seed_dir)
    facts = reports.facts_in_period(w.facts, start, end)
    assert facts.count() == len(lines)
    assert facts.agg({"line_total": "sum"}).first()[0] == sum(line[2] for line in lines)
    city = reports.full_ranking(w.facts, "city_id", start, end).orderBy("rank", "city_id").collect()
    assert [(r["city_id"], r["total_sales"]) for r in city] == seed.ranking(1, start, end)
    top = reports.full_ranking(w.facts, "salesman_id", start, end).orderBy("rank", "salesman_id").collect()
    assert [(r["salesman_id"], r["total_sales"]) for r in top] == seed.ranking(0, start, end)


def test_top_two_cities_and_history_stamps(spark, seed_dir):
    at = datetime(2024, 4, 1, 6, 0, 0, 123456)
    rows = jobs.city_ranking_preview(spark, seed_dir, "2024-01-01", "2024-03-31", 2, at).collect()
    assert [(r["city_name"], r["total_sales"]) for r in rows] == [(NAMES[i], total) for i, total in seed.ranking(1, *QUARTER)[:2]]
    assert {(r["period_start"], r["period_end"], r["computed_at"]) for r in rows} == {(date(2024, 1, 1), date(2024, 3, 31), at)}


def test_reversed_period_and_zero_n(spark, seed_dir):
    assert jobs.city_ranking_preview(spark, seed_dir, "2024-03-31", "2024-01-01", 10).count() == 0
    assert jobs.city_ranking_preview(spark, seed_dir, "2024-01-01", "2024-03-31", 0).count() == 0
    with pytest.raises(ValueError):
        jobs.city_ranking_preview(spark, seed_dir, "2024-01-01", "2024-03-31", -1)


def test_default_period_of_one_day_interval(spark, seed_dir):
    row = jobs.default_report_period(spark, seed_dir).first()
    assert (row["period_start"], row["period_end"]) == (date(2024, 1, 31), date(2024, 3, 2))


def test_history_appends_and_exact_lookup(spark, seed_dir, scratch):
    from tallyhouse.operators.tables import StoredTable
    from tallyhouse.plans import history
    from tallyhouse.schemas import TOP_SALES_BY_CITY

    for at in (datetime(2024, 4, 1), datetime(2024, 4, 2)):
        jobs.top_sales_by_city(spark, seed_dir, "2024-01-01", "2024-03-31", 10, at, warehouse_root=scratch)
    stored = StoredTable(spark, f"{scratch}/{TOP_SALES_BY_CITY.name}", TOP_SALES_BY_CITY.schema).read()
    assert stored.count() == 12
    assert history.history_by_period(stored, date(2024, 1, 1), date(2024, 3, 31)).count() == 12
    assert history.history_by_period(stored, date(2024, 1, 1), date(2024, 3, 30)).count() == 0
    assert history.history_lookup(stored, date(2024, 1, 1), None).count() == 12
    assert history.history_latest_runs(stored).count() == 6
    totals = [r["total_sales"] for r in history.history_all(stored).collect()]
    assert totals == sorted(totals, reverse=True)
    first = history.city_history_json(stored).first()["json"]
    best, total = seed.ranking(1, *QUARTER)[0]
    state = {i: s for i, _, s in seed.CITIES}[best]
    assert first.startswith(f'{{"cityName":"{NAMES[best]}","state":"{state}","totalSales":{total},"periodStart":"2024-01-01"')
    assert '"computedAt":"2024-04-0' in first and first.endswith('T00:00:00.000000"}')
