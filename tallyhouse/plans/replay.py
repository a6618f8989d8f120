"""Replay of the daily id-cursor fact load over the scheduled runs.

Run r (scheduled runs ordered by interval end, then run id) sees the lines
committed before its interval end.  Its mark is the largest id loaded by
earlier runs, and it loads every clean line above the mark.

Rather than looping over runs, the replay is one plan:

1. A line id's visible state changes only when one of its versions
   commits.  Each distinct (id, committed_at) is a *version epoch*; it is
   the latest visible version from the first run whose interval end is
   after that time until the run where the next epoch becomes visible.
   Each epoch is classified once with the clean-fact rules.
2. ``candidate(id)`` = the first run in which the id is clean.  The mark
   before run r is then the largest id whose candidate run is before r:
   a running maximum over runs, computed on one row per run.
3. An id loads in its candidate run exactly when it is above that run's
   mark; otherwise the mark has passed it for good.

Runs are few and bounded by the calendar (one per scheduled day), so the
run tables that get broadcast stay small whatever the volume of lines.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import utc_date
from tallyhouse.plans.known import fact_states
from tallyhouse.plans.reports import rank_runs, run_periods
from tallyhouse.schemas import FACT_COLUMNS
from tallyhouse.session import materialize, store_once


def scheduled_runs(report_runs: DataFrame) -> DataFrame:
    """Distinct scheduled runs with their position ``seq`` in replay order."""
    runs = report_runs.dropDuplicates(["run_id"]).where(F.col("triggered_by") == "schedule")
    # The run table is a fixed calendar of scheduler runs, so one ordered
    # window over it is cheap.
    order = Window.orderBy("interval_end", "run_id")
    return runs.select("run_id", "interval_end", F.row_number().over(order).alias("seq"))


def _first_run_after(times: DataFrame, runs: DataFrame, time: str, name: str) -> DataFrame:
    """Add column ``name``: the first run whose interval end is after ``time``.

    Runs are bucketed by the UTC date of their interval end.  A time on day
    D is answered by the runs ending on D after it, or else by the first
    run of a later day, so the lookup is an equi-join on the date against a
    calendar table of one row per day.
    """
    bounds = runs.agg(
        F.min(utc_date("interval_end")).alias("lo"), F.max(utc_date("interval_end")).alias("hi")
    ).first()
    if bounds["lo"] is None:
        return times.withColumn(name, F.lit(None).cast("int"))
    by_day = runs.groupBy(utc_date("interval_end").alias("day")).agg(
        F.sort_array(F.collect_list(F.struct("interval_end", "seq"))).alias("ends"),
        F.min("seq").alias("day_first"),
    )
    calendar = runs.sparkSession.createDataFrame([(bounds["lo"], bounds["hi"])], "lo date, hi date").select(
        F.explode(F.sequence("lo", "hi")).alias("day")
    )
    later = Window.orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    lookup = calendar.join(by_day, "day", "left").select(
        "day", "ends", F.min("day_first").over(later).alias("next_first")
    )
    t = times.withColumn("day", utc_date(time))
    joined = t.join(F.broadcast(lookup), "day", "left")
    same_day = F.filter(F.coalesce("ends", F.array()), lambda e: e["interval_end"] > F.col(time))
    pick = (
        F.when(F.col("day") < F.lit(bounds["lo"]), F.lit(1))
        .when(F.col("day") > F.lit(bounds["hi"]), F.lit(None))
        .when(F.size(same_day) > 0, same_day[0]["seq"])
        .otherwise(F.col("next_first"))
    )
    return joined.withColumn(name, pick.cast("int")).drop("day", "ends", "next_first")


def loaded_and_current(
    states: DataFrame, report_runs: DataFrame, store: Callable[[DataFrame, str], DataFrame] = store_once
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The facts that the daily loads leave, those of today, and those of today that no run ever loads.

    ``states`` are the ``fact_states`` of all lines; ``store`` keeps them once for
    all three.  Loaded facts have the values their run saw, with its ``seq`` and
    ``run_id``.
    """
    runs = scheduled_runs(report_runs)
    seen = _first_run_after(_first_run_after(states, runs, "valid_from", "first_seq"), runs, "valid_to", "next_seq")
    # a state is seen only if no later version becomes visible in the same run
    visible = F.col("first_seq").isNotNull() & (F.col("next_seq").isNull() | (F.col("next_seq") > F.col("first_seq")))
    seen = seen.select(*FACT_COLUMNS, F.when(visible, F.col("first_seq")).alias("seq"), F.col("valid_to").isNull().alias("current"), "edited")
    seen = store(seen.where("seq IS NOT NULL OR current"), "fact_states")

    # most lines have one state, so only those of edited lines are brought together
    once, edited = (seen.where(which).where("seq IS NOT NULL").select(*FACT_COLUMNS, "seq") for which in ("NOT edited", "edited"))
    along = Window.partitionBy("id").orderBy("seq")
    candidates = once.unionByName(edited.withColumn("_state", F.row_number().over(along)).where("_state = 1").drop("_state"))
    per_run = candidates.groupBy("seq").agg(F.max("id").alias("_top"))
    prior = Window.orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    marks = materialize(per_run.select("seq", F.coalesce(F.max("_top").over(prior), F.lit(0)).alias("mark")).join(runs.select("seq", "run_id"), "seq"))
    loaded = candidates.join(F.broadcast(marks), "seq").where(F.col("id") > F.col("mark")).select(*FACT_COLUMNS, "seq", "run_id")
    current = seen.where("current").select(*FACT_COLUMNS)
    return loaded, current, current.join(loaded.select("id"), "id", "left_anti")


def replayed_facts(
    sale_items: DataFrame,
    sale_headers: DataFrame,
    report_runs: DataFrame,
    dim_city: DataFrame,
    dim_product: DataFrame,
    dim_salesman: DataFrame,
) -> DataFrame:
    """The fact rows that the daily loads leave, as their runs saw them, with ``seq`` and ``run_id`` of the run."""
    return loaded_and_current(fact_states(sale_items, sale_headers, dim_city, dim_product, dim_salesman), report_runs)[0]


def replay_daily_incremental_loads(
    sale_items: DataFrame,
    sale_headers: DataFrame,
    report_runs: DataFrame,
    dim_city: DataFrame,
    dim_product: DataFrame,
    dim_salesman: DataFrame,
) -> DataFrame:
    """One row per loaded line: ``id``, the ``run_id`` that loaded it and its ``line_total`` then."""
    return replayed_facts(sale_items, sale_headers, report_runs, dim_city, dim_product, dim_salesman).select("id", "run_id", "line_total")


def replay_scheduled_reports(loaded: DataFrame, report_runs: DataFrame, dim_city: DataFrame, dim_salesman: DataFrame) -> DataFrame:
    """The rankings of every scheduled run over what it and earlier runs had loaded (``replayed_facts``)."""
    runs = scheduled_runs(report_runs).select("run_id", "seq")
    return rank_runs(loaded, runs.join(run_periods(report_runs), "run_id"), dim_city, dim_salesman)
