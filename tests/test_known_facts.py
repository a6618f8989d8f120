"""Month views, name history, month tables, repairs and replayed rankings against plain Python."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest

from tallyhouse import jobs
from tallyhouse.operators.months import read_months, write_months
from tallyhouse.plans import waiting
from tallyhouse.plans.lookback import load_lookback_tradeoff
from tallyhouse.plans.names import revenue_by_name_at_sale, salesman_name_history
from tallyhouse.plans.repair import fact_corrections, repair_fact_table
from tests import brute
from tests.conftest import scale_dir


def utc_day(t):
    return t.astimezone(timezone.utc).date()


def facts_before(folder, parts, end, versions):
    """The clean facts as they are when only rows committed before ``end`` exist."""
    headers, cities, products, salesmen = parts
    out = {}
    for i, rows in versions.items():
        seen = [v for v in rows if v[0] < end]
        newest = max((v[0] for v in seen), default=None)
        at = [v for v in seen if v[0] == newest]
        if i <= 0 or len(at) != 1 or None in at[0]:
            continue
        _, sale, product, quantity, price = at[0]
        s, c, d = headers.get(sale, (None, None, None))
        if s in salesmen and c in cities and product in products and abs(quantity * price) <= brute.MAX_AMOUNT:
            out[i] = (i, sale, s, c, product, quantity, price, quantity * price, d)
    return out


@pytest.fixture(scope="module")
def raw():
    folder, versions = scale_dir("sf0.001"), defaultdict(set)
    for r in brute.rows(folder, "sale_items"):
        versions[r["id"]].add((r["committed_at"], r["sale_id"], r["product_id"], r["quantity"], r["unit_price"]))
    return folder, (brute.valid_headers(folder), brute.dim_city(folder), brute.dim_product(folder), brute.dim_salesman(folder)), versions


def test_revenue_known_by_month_end(spark, raw):
    folder, parts, versions = raw
    months, want = {utc_day(v[0]).replace(day=1) for rows in versions.values() for v in rows}, {}
    for month in months:
        following = (month + timedelta(days=31)).replace(day=1)
        end = datetime(following.year, following.month, 1, tzinfo=timezone.utc)
        for f in facts_before(folder, parts, end, versions).values():
            total, lines = want.get((f[8].replace(day=1), month), (0, 0))
            want[f[8].replace(day=1), month] = total + f[7], lines + 1
    found = jobs.revenue_known_by_month_end(spark, folder).collect()
    assert {(r.sale_month, r.known_month): (r.revenue, r.line_count) for r in found} == want and len(found) == len(want)


def runs_by_hand(folder):
    runs = {r["run_id"]: r for r in brute.rows(folder, "report_runs") if r["triggered_by"] == "schedule"}
    return sorted(runs.values(), key=lambda r: (r["interval_end"], r["run_id"]))


def test_replay_of_scheduled_reports(spark, raw, scratch):
    folder, parts, versions = raw
    loaded, want, mark = {}, {}, 0
    _, cities, _, salesmen = parts
    for run in runs_by_hand(folder):
        # ids at or below the mark never load
        new = {i: rows for i, rows in versions.items() if i > mark}
        loaded |= facts_before(folder, parts, run["interval_end"], new)
        mark = max([mark, *loaded])
        start, end = utc_day(run["interval_start"]) - timedelta(days=30), utc_day(run["interval_end"])
        for report, at in (("city", 3), ("salesman", 2)):
            totals = defaultdict(int)
            for f in loaded.values():
                if start <= f[8] <= end:
                    totals[f[at]] += f[7]
            n = 10 if run["top_n"] is None else run["top_n"]
            for rank, (member, total) in enumerate(sorted(totals.items(), key=lambda x: (-x[1], x[0]))[:n], 1):
                name, state = cities[member][1:] if report == "city" else (salesmen[member], None)
                want[run["run_id"], report, rank] = member, name, state, total, start, end
    found = jobs.replay_scheduled_reports(spark, folder, warehouse_root=scratch).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == want and len(found) == len(want)
    assert jobs.city_history(spark, scratch).count() + jobs.salesman_history(spark, scratch).count() == len(want)


def test_restated_rankings(spark, raw):
    folder, parts, versions = raw
    today = facts_before(folder, parts, datetime.max.replace(tzinfo=timezone.utc), versions)
    loaded, mark, steps = {}, 0, []
    for run in runs_by_hand(folder):
        loaded = loaded | facts_before(folder, parts, run["interval_end"], {i: rows for i, rows in versions.items() if i > mark})
        mark = max([mark, *loaded])
        steps.append((run, loaded))
    lost, want = {i: f for i, f in today.items() if i not in loaded}, {}
    for run, by_then in steps:
        start, end = utc_day(run["interval_start"]) - timedelta(days=30), utc_day(run["interval_end"])
        n = 10 if run["top_n"] is None else run["top_n"]
        for report, at in (("city", 3), ("salesman", 2)):
            totals, ranks = [], []
            for facts in (by_then, today, lost):
                own = defaultdict(Decimal)
                for f in facts.values():
                    if start <= f[8] <= end:
                        own[f[at]] += f[7]
                totals.append(own)
                ranks.append({m: k for k, m in enumerate(sorted(own, key=lambda m: (-own[m], m))[:n], 1)})
            for m in ranks[0].keys() | ranks[1].keys():
                want[run["run_id"], report, m] = ranks[0].get(m), ranks[1].get(m), *(own.get(m, 0) for own in totals)
    found = jobs.restated_rankings(spark, folder).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == want and len(found) == len(want)
    assert any(w[0] != w[1] for w in want.values()) and any(w[4] for w in want.values())


def lookback_by_hand(versions, ends, days):
    """Lost, stale and reread lines, run by run."""
    lines = {i: times for i, rows in versions.items() if i > 0 and (times := [v[0] for v in rows if v[0] < ends[-1]])}
    reads, fresh = Counter(), set()
    for k, end in enumerate(ends):
        mark = max((i for i, rows in versions.items() if k and min(v[0] for v in rows) < ends[k - 1] - timedelta(days=days)), default=0)
        for i, times in lines.items():
            if i > mark and min(times) < end:
                reads[i] += 1
                if max(times) < end:
                    fresh.add(i)
    return len(lines.keys() - reads.keys()), len(reads.keys() - fresh), sum(reads.values()) - len(reads)


def test_load_lookback(spark, raw):
    folder, _, versions = raw
    # one run a fortnight keeps the plain version fast
    runs = spark.createDataFrame([(r["run_id"], r["interval_end"], "schedule") for r in runs_by_hand(folder)[::14]], "run_id long, interval_end timestamp, triggered_by string")
    ends = [r["interval_end"] for r in runs_by_hand(folder)[::14]]
    items = spark.read.parquet(f"{folder}/sale_items.parquet")
    found = {r[0]: tuple(r[1:]) for r in load_lookback_tradeoff(items, runs, (0, 3, 30)).collect()}
    assert found == {days: lookback_by_hand(versions, ends, days) for days in (0, 3, 30)}
    assert found[0][2] == 0 and found[0][0] > found[30][0]
    for few in (runs.limit(0), runs.limit(1)):
        assert {r.reread_lines for r in load_lookback_tradeoff(items, few).collect()} == {0}
    rows = jobs.load_lookback_tradeoff(spark, folder).orderBy("lookback_days").collect()
    assert [r.lookback_days for r in rows] == [0, 1, 3, 7, 14, 30, 60]


def test_names_and_sales_under_them(spark, raw):
    folder = raw[0]
    spells, judged = defaultdict(list), brute.judge(folder)
    for at, response in sorted((v[0], k) for k, v in judged.items() if v[2] is None):
        for text, name in judged[response][1]:
            own = spells[brute.whole(text)]
            if not own or own[-1][0] != name:
                own.append((name, at))
    want = {(i, k + 1): (name, at, own[k + 1][1] if k + 1 < len(own) else None) for i, own in spells.items() for k, (name, at) in enumerate(own)}
    found = jobs.salesman_name_history(spark, folder).collect()
    utc = lambda t: t and t.astimezone(timezone.utc)
    assert {(r.id, r.version): (r.name, utc(r.valid_from), utc(r.valid_to)) for r in found} == want
    sales = {}
    for f in brute.clean_facts(folder).values():
        days = [utc_day(at) for _, at in spells[f[2]]]
        before = [k for k, d in enumerate(days) if d <= f[8]]
        version = before[-1] if before else max(k for k, d in enumerate(days) if d == days[0])
        total, dates = sales.setdefault((f[2], version + 1), [0, []])
        sales[f[2], version + 1][0] = total + f[7]
        dates.append(f[8])
    found = jobs.revenue_by_name_at_sale(spark, folder).collect()
    got = {(r.salesman_id, r.version): (r.name, r.total_sales, r.line_count, r.first_sale_date, r.last_sale_date) for r in found}
    assert got == {k: (want[k][0], total, len(dates), min(dates), max(dates)) for k, (total, dates) in sales.items()}


def test_names_that_change_between_sales(spark):
    # made up for the test: three names, two of them on one day, and the first one coming back
    def response(i, day, hour, name):
        return i, datetime(2024, 1, day, hour, tzinfo=timezone.utc), f"<r><return><id>1</id><name>{name}</name></return></r>"

    feed = spark.createDataFrame([response(1, 5, 1, "A"), response(2, 9, 1, "B"), response(3, 9, 2, "C"), response(4, 20, 1, "A"), response(5, 21, 1, "A")], "response_id long, fetched_at timestamp, payload string")
    history = salesman_name_history(feed)
    assert [(r.version, r.name) for r in history.orderBy("version").collect()] == [(1, "A"), (2, "B"), (3, "C"), (4, "A")]
    sales = spark.createDataFrame([(1, date(2024, 1, d), Decimal(d)) for d in (1, 5, 8, 9, 19, 20, 30)], "salesman_id long, date date, line_total decimal(10,2)")
    assert {r.version: int(r.total_sales) for r in revenue_by_name_at_sale(sales, history).collect()} == {1: 14, 3: 28, 4: 50}


FACTS = "id long, sale_id long, salesman_id long, city_id long, product_id long, quantity int, unit_price decimal(10,2), line_total decimal(10,2), date date"


def fact(i, day, total=1):
    return i, i, 1, 1, 1, 1, Decimal(total), Decimal(total), day


def test_months_are_replaced(spark, scratch):
    # made up for the test
    path, jan, feb, mar = f"{scratch}/facts", date(2024, 1, 31), date(2024, 2, 1), date(2024, 3, 9)
    write_months(spark.createDataFrame([fact(1, jan), fact(2, feb), fact(3, mar)], FACTS), path)
    new = spark.createDataFrame([fact(1, jan), fact(4, feb)], FACTS)
    for _ in range(2):
        write_months(new, path)
        assert Counter(r.id for r in read_months(spark, path).collect()) == Counter([1, 4])
    write_months(read_months(spark, path, feb, feb).drop("month").where("id < 0"), path, [feb])
    assert [r.id for r in read_months(spark, path).collect()] == [1]
    assert read_months(spark, path, date(2024, 1, 1), date(2024, 1, 30)).count() == 0


def test_a_report_reads_the_months_of_its_period(spark, raw, scratch):
    folder, path = raw[0], f"{scratch}/facts"
    totals = jobs.write_facts_by_month(spark, folder, path)
    assert totals.agg({"line_count": "sum"}).first()[0] == len(brute.clean_facts(folder))
    start, end = date(2024, 3, 1), date(2024, 3, 31)
    plan = read_months(spark, path, start, end)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan and "month#" in plan.split("PartitionFilters:")[1].split("]")[0]
    stamp = datetime(2024, 4, 1, tzinfo=timezone.utc)
    for job in (jobs.top_sales_by_city, jobs.top_salesmen):
        stored = job(spark, folder, start, end, 5, stamp, f"{scratch}/a", path).collect()
        assert stored == job(spark, folder, start, end, 5, stamp, f"{scratch}/b").collect() and len(stored) == 5


def test_repair(spark, raw, scratch):
    folder, path = raw[0], f"{scratch}/facts"
    right = brute.clean_facts(folder)
    stored = {i: f for i, f in right.items() if i % 7}
    for i in [i for i in stored if i % 11 == 0]:
        stored[i] = (*stored[i][:5], stored[i][5] + 1, *stored[i][6:])
    stored[10**12], stored[10**12 + 1] = fact(10**12, date(2019, 5, 1)), fact(10**12 + 1, date(2024, 5, 1))
    write_months(spark.createDataFrame(list(stored.values()), FACTS), path)
    facts = jobs.clean_fact_sales(spark, folder)
    found = repair_fact_table(spark, path, f"{scratch}/corrections", facts).collect()
    want = {(i, "insert", None, f[7]) for i, f in right.items() if i not in stored}
    want |= {(i, "update", stored[i][7], f[7]) for i, f in right.items() if i in stored and stored[i] != f}
    want |= {(i, "delete", f[7], None) for i, f in stored.items() if i not in right}
    assert {tuple(r) for r in found} == want and len(found) == len(want)
    assert {tuple(r) for r in spark.read.parquet(f"{scratch}/corrections").collect()} == want
    assert {tuple(r) for r in read_months(spark, path).drop("month").collect()} == set(right.values())
    assert repair_fact_table(spark, path, f"{scratch}/corrections", facts).count() == 0


def test_repair_matches_only_wrong_facts_by_id(spark):
    day = date(2024, 5, 1)
    good, repeated, gone = fact(1, day), (*fact(1, day)[:5], 9, *fact(1, day)[6:]), fact(2, day)
    stored, right = spark.createDataFrame([good, repeated, gone, fact(3, day)], FACTS), spark.createDataFrame([good, fact(3, day), fact(4, day)], FACTS)
    found = fact_corrections(stored, right)
    assert {(r.id, r.action) for r in found.collect()} == {(1, "delete"), (2, "delete"), (4, "insert")} and found.count() == 3
    assert "FullOuter" not in found._jdf.queryExecution().executedPlan().toString()


def test_lines_wait_for_their_salesman(spark, raw, scratch):
    folder, _, versions = raw
    known = {}
    for at, records, reason in brute.judge(folder).values():
        for text, _ in records or [] if reason is None else []:
            i = brute.whole(text)
            known[i] = min(at, known.get(i, at))
    facts, want = brute.clean_facts(folder), {}
    for i, f in facts.items():
        committed = max(v[0] for v in versions[i])
        if committed < known[f[2]]:
            want[i] = f[2], committed, known[f[2]], f[7]
    utc = lambda t: t.astimezone(timezone.utc)
    found = jobs.load_lines_of_late_salesmen(spark, folder, scratch).collect()
    assert {r.id: (r.salesman_id, utc(r.committed_at), utc(r.loaded_at), r.line_total) for r in found} == want and len(found) == len(want)
    assert Counter(r.id for r in spark.read.parquet(f"{scratch}/fact_sales").collect()) == Counter(list(facts))


def test_a_stopped_load_runs_again(spark, scratch):
    # made up for the test: salesman 1 is known at once, 2 arrives on day 20, 3 never
    def at(d):
        return datetime(2024, 1, d, tzinfo=timezone.utc)

    lines = spark.createDataFrame([(i, i % 3 + 1, at(i)) for i in range(1, 31)], "id long, salesman_id long, committed_at timestamp")
    arrivals = spark.createDataFrame([(1, at(1)), (2, at(20))], "salesman_id long, known_at timestamp")
    waiting.load_in_spans(spark, scratch, lines, arrivals, 3)
    # the second load is repeated as if it had stopped, and the third follows it
    facts = waiting.load_in_spans(spark, scratch, lines, arrivals, 3, first=1).collect()
    assert sorted(r.id for r in facts) == [i for i in range(1, 31) if i % 3 < 2]
    assert sorted(r.id for r in facts if r.loaded_at) == [i for i in range(1, 20) if i % 3 == 1]
    assert sorted(r.id for r in spark.read.parquet(f"{scratch}/waiting_lines/load=2").collect()) == [i for i in range(1, 31) if i % 3 == 2]
