"""How far back a daily load by id cursor must look to lose no late line or edit.

A run reads the ids above its mark.  With a lookback of some days the mark is
the largest id committed that long before the previous run, so lines that
commit late are still above it, but others are read again.

Marks never fall from run to run, so the runs that read a line follow each
other: from the first that sees it to the last whose mark is below its id.
Two places in short lists, one per line and lookback, thus stand for all runs.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.lookup import count_at_most
from tallyhouse.plans.replay import scheduled_runs

LOOKBACK_DAYS = (0, 1, 3, 7, 14, 30, 60)
_MICROS_PER_DAY = 86_400_000_000


def _marks(sale_items: DataFrame, ends: list[int], lookbacks: Sequence[int]) -> dict[int, list[int]]:
    """For each lookback the mark of every run; one aggregate over the lines serves them all."""
    times = sorted({end - days * _MICROS_PER_DAY for end in ends[:-1] for days in lookbacks})
    before = count_at_most(times, F.unix_micros("committed_at"))
    top = dict(sale_items.groupBy(before.alias("slot")).agg(F.max("id")).collect())
    highest = list(accumulate((top.get(slot, 0) for slot in range(len(times))), max, initial=0))
    return {days: [0] + [highest[bisect_right(times, end - days * _MICROS_PER_DAY)] for end in ends[:-1]] for days in lookbacks}


def load_lookback_tradeoff(sale_items: DataFrame, report_runs: DataFrame, lookbacks: Sequence[int] = LOOKBACK_DAYS) -> DataFrame:
    """``lookback_days, lost_lines, stale_lines, reread_lines`` of every lookback.

    Lost lines are read by no run; stale ones by none that saw their latest
    commit; each read of a line beyond its first is a reread.  Only rows that the
    last scheduled run sees count; without scheduled runs all counts are 0.  The
    scheduled runs, one a day, are listed on the driver.
    """
    lookbacks = sorted(set(lookbacks))
    ends = [r[0] for r in scheduled_runs(report_runs).orderBy("seq").select(F.unix_micros("interval_end")).collect()]
    seen = F.unix_micros("committed_at") < F.lit(ends[-1] if ends else None)
    lines = sale_items.where((F.col("id") > 0) & seen).groupBy("id").agg(F.min("committed_at").alias("first"), F.max("committed_at").alias("latest"))
    lines = lines.select("id", *[(count_at_most(ends, F.unix_micros(c)) + 1).alias(c) for c in ("first", "latest")])
    marks = _marks(sale_items, ends, lookbacks) if ends else {}
    reads = lines.select("first", "latest", *[count_at_most(marks.get(days, []), F.col("id") - 1).alias(f"last_{days}") for days in lookbacks])
    counts = []
    for days in lookbacks:
        last = F.col(f"last_{days}")
        counts.append(
            F.struct(
                F.lit(days).alias("lookback_days"),
                F.count_if(last < F.col("first")).alias("lost_lines"),
                F.count_if((last >= F.col("first")) & (last < F.col("latest"))).alias("stale_lines"),
                F.coalesce(F.sum(F.greatest(last - F.col("first"), F.lit(0))), F.lit(0)).cast("bigint").alias("reread_lines"),
            )
        )
    return reads.agg(F.array(*counts).alias("all")).select(F.inline("all"))
