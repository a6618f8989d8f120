"""Analytics over clean facts against brute-force versions and their stated laws."""

from collections import defaultdict
from datetime import date

from pyspark.sql import functions as F

from tallyhouse import jobs
from tests import brute
from tests.conftest import scale_dir

FOLDER = "sf0.001"
START, END = date(2024, 1, 1), date(2024, 12, 31)


def facts_in_period(folder):
    return [f for f in brute.clean_facts(folder).values() if START <= f[8] <= END]


def test_top_cities_per_state(spark):
    folder = scale_dir(FOLDER)
    cities = brute.dim_city(folder)
    totals = defaultdict(int)
    for f in facts_in_period(folder):
        totals[f[3]] += f[7]
    by_state = defaultdict(list)
    for city, total in totals.items():
        by_state[cities[city][2]].append((-total, city))
    want = {(s, r + 1): (c, -t) for s, rows in by_state.items() for r, (t, c) in enumerate(sorted(rows)[:3])}
    got = {(r["state"], r["rank_in_state"]): (r["city_id"], r["total_sales"]) for r in jobs.top_cities_per_state(spark, folder).collect()}
    assert got == want


def test_top_salesmen_per_city(spark):
    folder = scale_dir(FOLDER)
    totals = defaultdict(int)
    for f in facts_in_period(folder):
        totals[(f[3], f[2])] += f[7]
    by_city = defaultdict(list)
    for (city, salesman), total in totals.items():
        by_city[city].append((-total, salesman))
    want = {(c, r + 1): (s, -t) for c, rows in by_city.items() for r, (t, s) in enumerate(sorted(rows)[:3])}
    got = {(r["city_id"], r["rank_in_city"]): (r["salesman_id"], r["total_sales"]) for r in jobs.top_salesmen_per_city(spark, folder).collect()}
    assert got == want


def test_rollup_levels_sum_to_grand_total(spark):
    rows = jobs.revenue_rollup_year_state_category(spark, scale_dir(FOLDER))
    per_level = {r["level"]: r["s"] for r in rows.groupBy("level").agg(F.sum("revenue").alias("s")).collect()}
    assert len(per_level) == 4 and len(set(per_level.values())) == 1
    assert rows.where(F.col("level") == 3).count() == 1


def test_full_ranking_sums_to_period_revenue(spark):
    folder = scale_dir(FOLDER)
    total = sum(f[7] for f in facts_in_period(folder))
    for df in (jobs.city_revenue_full_ranking(spark, folder), jobs.salesman_revenue_full_ranking(spark, folder)):
        rows = df.collect()
        assert sum(r["total_sales"] for r in rows) == total
        for r in rows:
            assert r["rank"] == 1 + sum(1 for o in rows if o["total_sales"] > r["total_sales"])


def test_month_over_month_uses_the_calendar_month_before(spark):
    folder = scale_dir(FOLDER)
    monthly = defaultdict(int)
    for f in brute.clean_facts(folder).values():
        monthly[(f[3], f[8].replace(day=1))] += f[7]

    def prev(m):
        return m.replace(year=m.year - 1, month=12) if m.month == 1 else m.replace(month=m.month - 1)

    got = {(r["city_id"], r["month"]): (r["revenue"], r["prev_revenue"]) for r in jobs.city_month_over_month_growth(spark, folder).collect()}
    assert got == {(c, m): (v, monthly.get((c, prev(m)), 0)) for (c, m), v in monthly.items()}


def test_daily_series_is_gap_free(spark):
    folder = scale_dir(FOLDER)
    facts = list(brute.clean_facts(folder).values())
    rows = jobs.daily_revenue_series(spark, folder).orderBy("date").collect()
    days = [r["date"] for r in rows]
    assert days[0] == min(f[8] for f in facts) and days[-1] == max(f[8] for f in facts)
    assert all((b - a).days == 1 for a, b in zip(days, days[1:]))
    assert sum(r["revenue"] for r in rows) == sum(f[7] for f in facts)
    assert sum(r["line_count"] for r in rows) == len(facts)


def test_weekdays_and_returns(spark):
    folder = scale_dir(FOLDER)
    facts = list(brute.clean_facts(folder).values())
    per_day = defaultdict(int)
    for f in facts:
        per_day[f[8].isoweekday()] += f[7]
    assert {r["weekday"]: r["revenue"] for r in jobs.sales_by_weekday(spark, folder).collect()} == dict(per_day)
    neg = defaultdict(lambda: [0, 0, 0])
    for f in facts:
        if f[5] < 0:
            neg[f[4]][0] += -f[5]
            neg[f[4]][1] += -f[7]
    for f in facts:
        if f[4] in neg and f[5] > 0:
            neg[f[4]][2] += f[5]
    got = {r["product_id"]: [r["returned_units"], r["returned_value"], r["sold_units"]] for r in jobs.returns_by_product(spark, folder).collect()}
    assert got == {k: v for k, v in neg.items()}


def test_abc_classes(spark):
    folder = scale_dir(FOLDER)
    rev = defaultdict(int)
    for f in brute.clean_facts(folder).values():
        rev[f[4]] += f[7]
    positive = sorted(((v, p) for p, v in rev.items() if v > 0), key=lambda x: (-x[0], x[1]))
    total = sum(v for v, _ in positive)
    want, run = {}, 0
    for v, p in positive:
        before = run
        run += v
        want[p] = "A" if before < total * 8 / 10 else "B" if before < total * 95 / 100 else "C"
    want.update({p: "C" for p, v in rev.items() if v <= 0})
    assert {r["product_id"]: r["class"] for r in jobs.product_abc_classes(spark, folder).collect()} == want


def test_frequent_pairs(spark):
    folder = scale_dir(FOLDER)
    baskets = defaultdict(set)
    for f in brute.clean_facts(folder).values():
        baskets[f[1]].add(f[4])
    b = len(baskets)
    min_sales = max(2, -(-b // 1000))
    counts = defaultdict(int)
    for items in baskets.values():
        items = sorted(items)
        for i, x in enumerate(items):
            for y in items[i + 1:]:
                counts[(x, y)] += 1
    want = {k: v for k, v in counts.items() if v >= min_sales}
    got = {(r["product_a"], r["product_b"]): r["pair_sales"] for r in jobs.frequent_product_pairs(spark, folder).collect()}
    assert got == want


def test_approximations_within_their_bounds(spark):
    import math

    folder = scale_dir(FOLDER)
    facts = list(brute.clean_facts(folder).values())
    distinct = defaultdict(set)
    for f in facts:
        distinct[f[3]].add(f[4])
    for r in jobs.approx_distinct_products_per_city(spark, folder).collect():
        exact = len(distinct[r["city_id"]])
        assert abs(r["distinct_products_estimate"] - exact) <= 0.05 * exact
    totals = defaultdict(int)
    month_of = {}
    for f in facts:
        totals[f[1]] += f[7]
        month_of[f[1]] = f[8].replace(day=1)
    per_month = defaultdict(list)
    for s, t in totals.items():
        per_month[month_of[s]].append(float(t))
    for r in jobs.approx_sale_value_quantiles(spark, folder).collect():
        values = sorted(per_month[r["month"]])
        n = len(values)
        assert r["sale_count"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n


def test_activity_running_and_baskets(spark):
    folder = scale_dir(FOLDER)
    facts = list(brute.clean_facts(folder).values())
    span = defaultdict(lambda: [None, None, set(), set(), 0])
    for f in facts:
        s = span[f[2]]
        s[0] = f[8] if s[0] is None else min(s[0], f[8])
        s[1] = f[8] if s[1] is None else max(s[1], f[8])
        s[2].add(f[8])
        s[3].add(f[1])
        s[4] += f[7]
    got = {r["salesman_id"]: (r["first_sale_date"], r["last_sale_date"], r["active_days"], r["sale_count"], r["revenue"])
           for r in jobs.salesman_activity_span(spark, folder).collect()}
    assert got == {k: (v[0], v[1], len(v[2]), len(v[3]), v[4]) for k, v in span.items()}
    last = {}
    for r in jobs.salesman_running_revenue(spark, folder).orderBy("salesman_id", "date").collect():
        last[r["salesman_id"]] = r["cumulative_revenue"]
    assert last == {k: v[4] for k, v in span.items()}
    basket = defaultdict(lambda: [0, 0, set(), 0])
    for f in facts:
        b = basket[f[1]]
        b[0] += 1
        b[1] += f[5]
        b[2].add(f[4])
        b[3] += f[7]
    got = {r["sale_id"]: (r["line_count"], r["units"], r["distinct_products"], r["sale_total"]) for r in jobs.sale_basket_stats(spark, folder).collect()}
    assert got == {k: (v[0], v[1], len(v[2]), v[3]) for k, v in basket.items()}


def test_period_reports(spark):
    folder = scale_dir(FOLDER)
    facts = list(brute.clean_facts(folder).values())
    in_period = [f for f in facts if START <= f[8] <= END]
    sold = {f[4] for f in in_period}
    unsold = {r["product_id"] for r in jobs.unsold_products(spark, folder).collect()}
    assert unsold == set(brute.dim_product(folder)) - sold
    active = {f[2] for f in in_period}
    got = {r["salesman_id"]: r["last_sale_date"] for r in jobs.inactive_salesmen(spark, folder).collect()}
    want = {}
    for s in set(brute.dim_salesman(folder)) - active:
        before = [f[8] for f in facts if f[2] == s and f[8] < START]
        want[s] = max(before) if before else None
    assert got == want
    a = (date(2024, 1, 1), date(2024, 6, 30))
    b = (date(2024, 4, 1), date(2024, 12, 31))
    cmp = defaultdict(lambda: [0, 0])
    for f in facts:
        if a[0] <= f[8] <= a[1]:
            cmp[f[3]][0] += f[7]
        if b[0] <= f[8] <= b[1]:
            cmp[f[3]][1] += f[7]
    got = {r["city_id"]: (r["revenue_a"], r["revenue_b"], r["change"]) for r in jobs.city_period_comparison(spark, folder).collect()}
    assert got == {c: (v[0], v[1], v[1] - v[0]) for c, v in cmp.items()}
    per = defaultdict(lambda: [0, 0])
    for f in in_period:
        per[f[4]][0] += f[7]
        per[f[4]][1] += f[5]
    best = sorted(per.items(), key=lambda kv: (-kv[1][0], kv[0]))[:10]
    got = [(r["rank"], r["product_id"], r["total_sales"], r["units"]) for r in jobs.top_products_by_revenue(spark, folder).orderBy("rank").collect()]
    assert got == [(i + 1, p, v[0], v[1]) for i, (p, v) in enumerate(best)]
