"""Data-quality reports against brute-force counts on the raw tables."""

from collections import Counter

import pytest

from tallyhouse import jobs
from tests import brute
from tests.conftest import scale_dir


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return scale_dir(request.param)


def records(folder):
    out = []
    for rid, (_, recs, _) in brute.judge(folder).items():
        for id_text, name in recs or []:
            out.append((rid, brute.whole(id_text), name))
    return out


def test_not_null_counts(spark, folder):
    got = {(r["table_name"], r["column_name"]): r["null_count"] for r in jobs.check_not_null(spark, folder).collect()}
    assert len(got) == 18
    headers, items = brute.rows(folder, "sale_headers"), brute.rows(folder, "sale_items")
    for c in ("id", "salesman_id", "city_id", "date"):
        assert got[("sale_headers", c)] == sum(r[c] is None for r in headers)
    for c in ("id", "sale_id", "product_id", "quantity", "unit_price"):
        assert got[("sale_items", c)] == sum(r[c] is None for r in items)
    for i, c in enumerate(("id", "name", "state")):
        assert got[("city_file", c)] == sum(r[i] is None for r in brute.scan_city(folder))
    for i, c in enumerate(("id", "name", "category", "base_price")):
        assert got[("product_file", c)] == sum(r[i] is None for r in brute.scan_product(folder))
    recs = records(folder)
    assert got[("salesman_feed", "id")] == sum(r[1] is None for r in recs)
    assert got[("salesman_feed", "name")] == sum(r[2] is None for r in recs)


def test_foreign_keys(spark, folder):
    headers, items = brute.rows(folder, "sale_headers"), brute.rows(folder, "sale_items")
    parents = {
        ("sale_items", "sale_id"): {r["id"] for r in headers},
        ("sale_headers", "salesman_id"): {r[1] for r in records(folder)},
        ("sale_headers", "city_id"): {r[0] for r in brute.scan_city(folder)},
        ("sale_items", "product_id"): {r[0] for r in brute.scan_product(folder)},
    }
    want = {}
    for (table, col), ids in parents.items():
        rows = items if table == "sale_items" else headers
        for v, n in Counter(r[col] for r in rows if r[col] is not None and r[col] not in ids).items():
            want[(table, col, v)] = n
    got = {(r["child_table"], r["child_column"], r["missing_value"]): r["row_count"] for r in jobs.check_foreign_keys(spark, folder).collect()}
    assert got == want


def test_primary_keys(spark, folder):
    got = {(r["table_name"], r["response_id"], r["key_value"]): (r["row_count"], r["distinct_rows"])
           for r in jobs.check_primary_key(spark, folder).collect()}
    want = {}
    for table, key_of in (("sale_headers", lambda r: r["id"]), ("sale_items", lambda r: r["id"]),
                          ("city_file", lambda r: brute.whole(r["id"])), ("product_file", lambda r: brute.whole(r["id"]))):
        groups = {}
        for r in brute.rows(folder, table):
            k = key_of(r)
            if k is not None:
                groups.setdefault(k, []).append(tuple(r.values()))
        for k, rs in groups.items():
            if len(rs) >= 2:
                want[(table, None, k)] = (len(rs), len(set(rs)))
    groups = {}
    for rid, i, name in records(folder):
        if i is not None:
            groups.setdefault((rid, i), []).append((i, name))
    for (rid, i), rs in groups.items():
        if len(rs) >= 2:
            want[("salesman_feed", rid, i)] = (len(rs), len(set(rs)))
    assert got == want
