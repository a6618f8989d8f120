"""The id cursor over time, late lines below it, and the declared-schema scan."""

from datetime import datetime, timezone

import pytest

from tallyhouse import jobs
from tallyhouse.plans import facts
from tallyhouse.sources.raw import Sources
from tallyhouse.sources.scans import SchemaMismatchError, scan_sale_headers
from tests import brute
from tests.conftest import scale_dir

AS_OF = [datetime(y, m, 1, tzinfo=timezone.utc) for y in (2022, 2023, 2024, 2025, 2026) for m in (1, 7)]


def test_mark_never_decreases(spark):
    items = Sources(spark, scale_dir("sf0.001")).sale_items
    marks = [facts.mark_value(items, t) for t in AS_OF]
    assert marks == sorted(marks) and marks[0] == 0


def test_late_items_below_mark_by_hand(spark):
    folder = scale_dir("sf0.001")
    t = datetime(2024, 7, 1, tzinfo=timezone.utc)
    rows = brute.rows(folder, "sale_items")
    mark = max([0] + [r["id"] for r in rows if r["committed_at"] < t])
    distinct = {tuple(r.values()) for r in rows if r["committed_at"] >= t and 0 < r["id"] <= mark}
    want = sorted((d[0], d[1], d[5].replace(tzinfo=None), mark) for d in distinct)
    got = sorted(tuple(r) for r in jobs.late_items_below_mark(spark, folder, as_of=t).collect())
    assert got == want


def test_header_scan_fails_on_other_types(spark, scratch):
    df = spark.createDataFrame([(1, 2, 3, None)], "id long, salesman_id long, city_id int, date date")
    df.write.parquet(f"{scratch}/sale_headers.parquet")
    with pytest.raises(SchemaMismatchError):
        scan_sale_headers(spark.read.parquet(f"{scratch}/sale_headers.parquet"))
