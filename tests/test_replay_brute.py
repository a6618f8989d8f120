"""The distributed replay of daily cursor loads equals a run-by-run replay in Python."""

from collections import defaultdict

from tallyhouse import jobs
from tests import brute
from tests.conftest import scale_dir


def replay_by_hand(folder):
    runs = {}
    for r in brute.rows(folder, "report_runs"):
        if r["triggered_by"] == "schedule":
            runs.setdefault(r["run_id"], r)
    order = sorted(runs.values(), key=lambda r: (r["interval_end"], r["run_id"]))
    items = brute.rows(folder, "sale_items")
    headers = brute.valid_headers(folder)
    cities, products, salesmen = brute.dim_city(folder), brute.dim_product(folder), brute.dim_salesman(folder)
    by_id = defaultdict(set)
    for r in items:
        by_id[r["id"]].add((r["committed_at"], r["sale_id"], r["product_id"], r["quantity"], r["unit_price"]))
    mark, loaded = 0, {}
    for run in order:
        cutoff = run["interval_end"]
        new = {}
        for i, versions in by_id.items():
            if i <= 0:
                continue
            seen = [v for v in versions if v[0] < cutoff]
            if not seen:
                continue
            top = max(v[0] for v in seen)
            at_top = [v for v in seen if v[0] == top]
            if len(at_top) != 1:
                continue
            _, sale_id, product_id, quantity, price = at_top[0]
            if None in (sale_id, product_id, quantity, price) or sale_id not in headers:
                continue
            s, c, _ = headers[sale_id]
            if s not in salesmen or c not in cities or product_id not in products:
                continue
            total = quantity * price
            if abs(total) > brute.MAX_AMOUNT:
                continue
            if i > mark:
                new[i] = (run["run_id"], total)
        loaded.update(new)
        mark = max([mark, *new])  # the largest id loaded so far
    return {i: (r, t) for i, (r, t) in loaded.items()}


def test_replay_matches_run_by_run(spark):
    folder = scale_dir("sf0.001")
    got = {r["id"]: (r["run_id"], r["line_total"]) for r in jobs.replay_daily_incremental_loads(spark, folder).collect()}
    assert got == replay_by_hand(folder)
