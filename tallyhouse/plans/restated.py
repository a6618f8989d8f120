"""Daily rankings as they were published, beside those that today's facts give."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import REVENUE_TYPE
from tallyhouse.plans.replay import scheduled_runs
from tallyhouse.plans.reports import MEMBERS, best_of_runs, each_run, run_periods, totals_by_span
from tallyhouse.session import materialize, store_once


def restated_rankings(loaded: DataFrame, facts: DataFrame, lost: DataFrame, report_runs: DataFrame) -> DataFrame:
    """One row per scheduled run, report and member that is ranked in either of two rankings.

    ``loaded`` are the facts as the daily loads left them, ``facts`` the clean
    facts of today and ``lost`` those of them that no run ever loads
    (``loaded_and_current``).  The published ranking of a run is over what had
    been loaded by then, the restated one over all facts.  Totals are given for
    members without a rank too.
    """
    runs = materialize(run_periods(report_runs).join(scheduled_runs(report_runs).select("run_id", "seq"), "run_id"))
    views = {"published": loaded, "restated": facts.withColumn("seq", F.lit(1)), "lost": lost.withColumn("seq", F.lit(1))}
    # members with an unchanged total over many runs take one row here, and only ranked ones a row per run
    spans = store_once(
        reduce(
            DataFrame.unionByName,
            (
                totals_by_span(rows, runs, member).withColumns({"report": F.lit(report), "view": F.lit(view)})
                for report, member in MEMBERS.items()
                for view, rows in views.items()
            ),
        ),
        "totals",
    )

    most = runs.agg(F.max("n")).first()[0] or 0
    ranked = best_of_runs(spans.where("view != 'lost'"), most, ["report", "view"])
    key = ["seq", "report", "member_id"]
    ranks = materialize(ranked.join(runs, "seq").where("rank <= n").groupBy("run_id", *key).agg(*[F.max(F.when(F.col("view") == v, F.col("rank"))).alias(f"{v}_rank") for v in ("published", "restated")]))

    sums = [F.coalesce(F.max(F.when(F.col("view") == v, F.col("total_sales"))), F.lit(0)).cast(REVENUE_TYPE).alias(f"{v}_total") for v in views]
    found = ["run_id", "report", "member_id", "published_rank", "restated_rank"]
    totals = each_run(spans.join(ranks.select("report", "member_id").distinct(), ["report", "member_id"], "left_semi"))
    return totals.join(ranks, key).groupBy(*found).agg(*sums)
