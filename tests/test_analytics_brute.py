"""Catalogue, price and fact queries against plain Python on the raw tables."""

import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations

import pytest

from tallyhouse import jobs
from tests import brute
from tests.conftest import scale_dir

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return scale_dir(request.param)


@pytest.fixture(scope="module")
def facts(folder):
    """Clean facts: id, sale, salesman, city, product, quantity, unit price, total, date."""
    return list(brute.clean_facts(folder).values())


def tuples(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def rounded(text):
    """A plain decimal number to two places, or null."""
    t = (text or "").strip()
    return Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t) else None


def test_conformed_products_name_their_first_error(spark, folder):
    want = Counter()
    for row in brute.scan_product(folder):
        checks = {"id": row[0] is None, "name": row[1] is None or len(row[1]) > 255, "category": row[2] is None or len(row[2]) > 255, "base_price": row[3] is None}
        want[(*row, next((c for c, bad in checks.items() if bad), None))] += 1
    assert tuples(jobs.conform_product_rows(spark, folder)) == want


def test_value_bounds(spark, folder):
    want = Counter()
    for table, column, limit in (("city_file", "state", 2), ("city_file", "name", 255), ("product_file", "name", 255), ("product_file", "category", 255)):
        want[table, column] = sum(len(r[column] or "") > limit for r in brute.rows(folder, table))
    prices = [rounded(r["base_price"]) for r in brute.rows(folder, "product_file")]
    want["product_file", "base_price"] = sum(p is not None and abs(p) >= 10**8 for p in prices)
    items = [r for r in brute.rows(folder, "sale_items") if None not in (r["quantity"], r["unit_price"])]
    want["sale_items", "line_total"] = sum(abs(r["quantity"] * r["unit_price"]) > brute.MAX_AMOUNT for r in items)
    found = {(r["table_name"], r["column_name"]): r["violating_rows"] for r in jobs.check_value_bounds(spark, folder).collect()}
    assert found == {k: n for k, n in want.items() if n}


def test_unchecked_facts_repeat_with_their_rows(spark, folder):
    headers = defaultdict(list)
    for h in brute.rows(folder, "sale_headers"):
        headers[h["id"]].append(h)
    want = Counter()
    for i in brute.rows(folder, "sale_items"):
        total = None if None in (i["quantity"], i["unit_price"]) else i["quantity"] * i["unit_price"]
        for h in headers[i["sale_id"]] if i["sale_id"] is not None else []:
            want[i["id"], i["sale_id"], h["salesman_id"], h["city_id"], i["product_id"], i["quantity"], i["unit_price"], total, h["date"]] += 1
    assert tuples(jobs.build_fact_sales(spark, folder)) == want


def test_repeated_rows_of_each_table(spark, folder):
    want = Counter()
    for table in ("sale_headers", "sale_items", "product_file", "city_file", "salesman_feed", "report_runs"):
        rows = [tuple(r.values()) for r in brute.rows(folder, table)]
        want[table, len(rows), len(set(rows)), len(rows) - len(set(rows))] += 1
    assert tuples(jobs.exact_duplicate_report(spark, folder)) == want


def test_heaviest_keys(spark, folder):
    want = {}
    for table, column in (("sale_items", "product_id"), ("sale_items", "sale_id"), ("sale_headers", "salesman_id"), ("sale_headers", "city_id")):
        counts = Counter(r[column] for r in brute.rows(folder, table) if r[column] is not None)
        for rank, (value, n) in enumerate(sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:5], 1):
            want[f"{table}.{column}", rank] = (value, n, pytest.approx(n / counts.total()))
    found = {(r["column_name"], r["rank"]): (r["value"], r["row_count"], r["share"]) for r in jobs.key_skew_profile(spark, folder).collect()}
    assert found == want


def test_shared_city_names(spark, folder):
    by_name = defaultdict(list)
    for i, name, state in sorted(brute.dim_city(folder).values()):
        by_name[name].append((i, state))
    want = Counter((n, len(c), tuple(i for i, _ in c), tuple(sorted({s for _, s in c}))) for n, c in by_name.items() if len(c) > 1)
    assert tuples(jobs.duplicate_city_names(spark, folder)) == want


def test_monthly_revenue_by_category(spark, folder, facts):
    products, groups = brute.dim_product(folder), defaultdict(list)
    for f in facts:
        groups[products[f[4]][2], f[8].replace(day=1)].append(f)
    want = Counter((*k, sum(f[7] for f in own), sum(f[5] for f in own), len(own)) for k, own in groups.items())
    assert tuples(jobs.monthly_revenue_by_category(spark, folder)) == want


def test_price_deviation(spark, folder, facts):
    products, prices = brute.dim_product(folder), defaultdict(list)
    for f in facts:
        prices[f[4]].append(f[6])
    want = {}
    for i, own in prices.items():
        base = products[i][3]
        if base > 0:
            discount = float(sum((base - p) / base for p in own) / len(own))
            want[i] = (base, len(own), sum(p < base for p in own), sum(p > base for p in own), pytest.approx(discount, abs=1e-9))
    assert {r[0]: tuple(r[1:]) for r in jobs.price_deviation_by_product(spark, folder).collect()} == want


def test_unit_price_outliers(spark, folder, facts):
    by_product = defaultdict(list)
    for f in facts:
        by_product[f[4]].append(f[6])
    median = {i: sorted(own)[(len(own) + 1) // 2 - 1] for i, own in by_product.items() if len(own) >= 20}
    want = Counter((f[0], f[4], f[6], median[f[4]]) for f in facts if f[4] in median and not median[f[4]] <= 2 * f[6] <= 3 * median[f[4]])
    assert tuples(jobs.unit_price_outliers(spark, folder)) == want


def test_association_rules(spark, folder, facts):
    baskets = defaultdict(set)
    for f in facts:
        baskets[f[1]].add(f[4])
    holding = Counter(p for own in baskets.values() for p in own)
    pairs = Counter(pair for own in baskets.values() for pair in combinations(sorted(own), 2))
    enough, want = max(2, -(-len(baskets) // 1000)), {}
    for pair, n in pairs.items():
        for a, b in (pair, pair[::-1]):
            if n >= enough and n / holding[a] >= 0.05:
                want[a, b] = (n, pytest.approx(n / holding[a]), pytest.approx(n / holding[a] / (holding[b] / len(baskets))))
    assert {(r[0], r[1]): tuple(r[2:]) for r in jobs.product_association_rules(spark, folder).collect()} == want
