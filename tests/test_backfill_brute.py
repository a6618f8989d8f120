"""The one-plan backfill equals computing every run's rankings one by one in Python."""

from collections import defaultdict
from datetime import timedelta, timezone

from tallyhouse import jobs
from tests import brute
from tests.conftest import scale_dir


def utc_day(ts):
    return ts.astimezone(timezone.utc).date()


def backfill_by_hand(folder):
    facts = list(brute.clean_facts(folder).values())
    cities, salesmen = brute.dim_city(folder), brute.dim_salesman(folder)
    runs = {}
    for r in brute.rows(folder, "report_runs"):
        runs.setdefault(r["run_id"], r)
    out = {}
    for run_id, r in runs.items():
        start = utc_day(r["interval_start"]) - timedelta(days=30)
        end = utc_day(r["interval_end"])
        n = 10 if r["top_n"] is None else r["top_n"]
        for report, pos in (("city", 3), ("salesman", 2)):
            totals = defaultdict(int)
            for f in facts:
                if start <= f[8] <= end:
                    totals[f[pos]] += f[7]
            ranked = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0]))[: max(n, 0)]
            for rank, (member, total) in enumerate(ranked, 1):
                if report == "city":
                    name, state = cities[member][1], cities[member][2]
                else:
                    name, state = salesmen[member], None
                out[(run_id, report, rank)] = (member, name, state, total, start, end)
    return out


def test_backfill_matches_run_by_run(spark, scratch):
    folder = scale_dir("sf0.001")
    df = jobs.backfill_daily_reports(spark, folder, warehouse_root=scratch)
    got = {
        (r["run_id"], r["report"], r["rank"]): (r["member_id"], r["name"], r["state"], r["total_sales"], r["period_start"], r["period_end"])
        for r in df.collect()
    }
    assert got == backfill_by_hand(folder)
