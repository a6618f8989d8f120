"""Fact history, trailing years, arrivals and blocked revenue against plain Python."""

from collections import defaultdict
from datetime import timezone

from pyspark.sql import functions as F

from tallyhouse import jobs
from tallyhouse.operators.months import read_months, write_months
from tallyhouse.plans import known, trailing
from tests import brute
from tests.conftest import scale_dir
from tests.test_known_facts import facts_before, raw, utc_day

COLUMNS = ["id", "sale_id", "salesman_id", "city_id", "product_id", "quantity", "unit_price", "line_total", "date"]


def test_every_past_state_of_the_facts(spark, raw, scratch):
    folder, parts, versions = raw
    spans = defaultdict(list)
    for i, rows in versions.items():
        times = sorted({v[0] for v in rows})
        for k, t in enumerate(times):
            fact = facts_before(folder, parts, t.max.replace(tzinfo=t.tzinfo), {i: {v for v in rows if v[0] <= t}}).get(i)
            end = times[k + 1] if k + 1 < len(times) else None
            if fact and spans[i] and spans[i][-1][0] == fact and spans[i][-1][2] == t:
                spans[i][-1][2] = end
            elif fact:
                spans[i].append([fact, t, end])
    want = {(*fact, start, end) for own in spans.values() for fact, start, end in own}
    found = jobs.fact_sales_history(spark, folder, scratch).select(*COLUMNS, F.unix_micros("valid_from"), F.unix_micros("valid_to")).collect()
    micros = lambda t: None if t is None else round(t.timestamp() * 1_000_000)
    assert {tuple(r) for r in found} == {(*w[:9], micros(w[9]), micros(w[10])) for w in want} and len(found) == len(want)
    moment = sorted(v[0] for rows in versions.values() for v in rows)[len(versions) // 2]
    past = {i: {v for v in rows if v[0] <= moment} for i, rows in versions.items()}
    seen = facts_before(folder, parts, moment.max.replace(tzinfo=moment.tzinfo), past)
    assert {tuple(r) for r in jobs.facts_as_of(spark, scratch, moment.replace(tzinfo=moment.tzinfo or timezone.utc)).collect()} == set(seen.values())


def test_a_version_without_change_goes_on_and_a_gap_does_not(spark):
    values = "1L AS sale_id, 1L AS salesman_id, 1L AS city_id, 1L AS product_id, 1 AS quantity, 1.00BD AS unit_price, 1.00BD AS line_total, DATE'2024-01-01' AS date"
    states = spark.sql(f"""
        SELECT id, {values}, timestamp_micros(a) AS valid_from, timestamp_micros(b) AS valid_to
        FROM VALUES (1L, 1, 2), (1L, 2, 5), (1L, 7, NULL), (2L, 2, NULL) AS t(id, a, b)""")
    rows = known.fact_sales_history(states).select("id", F.unix_micros("valid_from"), F.unix_micros("valid_to")).collect()
    assert {tuple(r) for r in rows} == {(1, 1, 5), (1, 7, None), (2, 2, None)}


def test_trailing_years_at_once_and_month_by_month(spark, scratch):
    folder = scale_dir("sf0.001")
    by_month = defaultdict(list)
    for f in jobs.clean_fact_sales(spark, folder).collect():
        by_month[f.city_id, f.date.year * 12 + f.date.month].append(f)
    last, want = max(m for _, m in by_month), {}
    for city in {c for c, _ in by_month}:
        for m in range(min(m for _, m in by_month), last + 1):
            window = [f for k in range(m - 11, m + 1) for f in by_month.get((city, k), [])]
            if window:
                sizes = [len({f[c] for f in window}) for c in ("sale_id", "product_id", "salesman_id")]
                want[city, m] = (sum(f.line_total for f in window), *sizes)
    found = jobs.city_trailing_year(spark, folder, f"{scratch}/once")
    key = lambda rows: {(r.city_id, r.month.year * 12 + r.month.month): (r.revenue, r.sale_count, r.product_count, r.salesman_count) for r in rows}
    assert key(found.collect()) == want and found.count() == len(want)
    # the last two months taken in later, without the facts of earlier ones
    stored, path = read_months(spark, f"{scratch}/once"), f"{scratch}/grown"
    facts = jobs.clean_fact_sales(spark, folder).withColumn("month", F.trunc("date", "month"))
    *_, before, latest = sorted(r[0] for r in stored.select("month").distinct().collect())
    write_months(stored.where(F.col("month") < F.lit(before)), path, date_col="month")
    for month in (before, latest):
        write_months(trailing.city_months(facts.where(F.col("month") == F.lit(month))), path, [month], "month")
    assert key(trailing.city_trailing_year(read_months(spark, path)).collect()) == want


def test_arrivals(spark):
    folder = scale_dir("sf0.001")
    rows = [(utc_day(r["committed_at"]), tuple(r[c] for c in ("id", "sale_id", "product_id", "quantity", "unit_price", "committed_at"))) for r in brute.rows(folder, "sale_items")]
    sales = {r["id"] for r in brute.rows(folder, "sale_headers")}
    first, days = {}, defaultdict(list)
    for day, r in rows:
        first[r[0]] = min(first.get(r[0], r[5]), r[5])
        days[day].append(r)
    want, passed = {}, None
    for day in sorted(days):
        own = days[day]
        edited = {r[0] for r in own if r[5] > first[r[0]]}
        late = {r[0] for r in own if r[0] > 0 and utc_day(first[r[0]]) == day and passed is not None and r[0] < passed}
        want[day] = (
            len(own), len(own) - len(set(own)), len(edited), len(late), sum(None in r[1:5] for r in own), sum(r[1] is not None and r[1] not in sales for r in own),
        )
        passed = max([r[0] for r in own] + ([] if passed is None else [passed]))
    assert {r[0]: tuple(r)[1:] for r in jobs.arrival_quality_by_day(spark, folder).collect()} == want


def test_blocked_revenue(spark, raw):
    folder, (headers, cities, products, salesmen), _ = raw
    exists = {
        "sale": {r["id"] for r in brute.rows(folder, "sale_headers")}, "city": {r[0] for r in brute.scan_city(folder)}, "product": {r[0] for r in brute.scan_product(folder)},
        "salesman": {r.id for r in jobs.shred_salesman_feed(spark, folder).collect()},
    }
    lines = defaultdict(list)
    for r in jobs.latest_sale_items(spark, folder).collect():
        if r.id <= 0 or None in (r.sale_id, r.product_id, r.quantity, r.unit_price) or abs(r.quantity * r.unit_price) > brute.MAX_AMOUNT:
            continue
        faults = [] if r.product_id in products else [("product", r.product_id)]
        if r.sale_id in headers:
            s, c, _ = headers[r.sale_id]
            faults += [("salesman", s)] * (s not in salesmen) + [("city", c)] * (c not in cities)
        else:
            faults.append(("sale", r.sale_id))
        for f in faults:
            lines[f].append((r.quantity * r.unit_price, len(faults) == 1))
    want = {(*f, f[1] in exists[f[0]], len(own), sum(v for v, _ in own), sum(s for _, s in own), sum(v for v, s in own if s)) for f, own in lines.items()}
    found = jobs.revenue_blocked_by_fault(spark, folder).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want) > 0
