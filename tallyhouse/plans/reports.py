"""Revenue rankings of cities and salesmen, and the report periods.

A top-N report sums ``line_total`` per member id over the facts of a
period (both bounds included), labels the members from their dimension,
keeps the N best (ties by lower id) and stamps the rows with the period and
the run time before they are appended to the history.

The aggregate runs before the join, so the join sees one row per member;
the sort and the limit stay adjacent, so only N rows per task are merged.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import utc_date
from tallyhouse.functions.money import HISTORY_TOTAL_TYPE
from tallyhouse.operators.ranking import global_rank, top_n
from tallyhouse.session import materialize, store_once

DEFAULT_TOP_N = 10
LOOKBACK_DAYS = 30
MEMBERS = {"city": "city_id", "salesman": "salesman_id"}


def _d(v: date | str | Column) -> Column:
    if isinstance(v, Column):
        return v
    return F.lit(v if isinstance(v, date) else date.fromisoformat(str(v))).cast("date")


def facts_in_period(facts: DataFrame, start, end) -> DataFrame:
    """Facts dated from ``start`` to ``end``, both included; reversed bounds select none."""
    return facts.where(F.col("date").between(_d(start), _d(end)))


def member_totals(facts: DataFrame, member: str) -> DataFrame:
    """Exact revenue per member id."""
    return facts.groupBy(member).agg(F.sum("line_total").alias("total_sales"))


def ranked_members(facts: DataFrame, member: str, dim: DataFrame, labels: list[str], start, end, n: int) -> DataFrame:
    """The N best members of a period with their labels, best first."""
    totals = member_totals(facts_in_period(facts, start, end), member)
    labelled = totals.join(
        dim.select(F.col("id").alias(member), *labels), member, "inner"
    )
    return top_n(labelled, [F.col("total_sales").desc(), F.col(member).asc()], n)


def stamp(df: DataFrame, start, end, computed_at: datetime) -> DataFrame:
    """Add the period bounds and the run time, with totals in the history type."""
    return df.withColumns(
        {
            "total_sales": F.col("total_sales").cast(HISTORY_TOTAL_TYPE),
            "period_start": _d(start),
            "period_end": _d(end),
            "computed_at": F.lit(computed_at).cast("timestamp"),
        }
    )


def top_sales_by_city(facts: DataFrame, dim_city: DataFrame, start, end, n: int = DEFAULT_TOP_N, computed_at: datetime | None = None) -> DataFrame:
    """History rows of the city ranking: ``city_name, state, total_sales, period_start, period_end, computed_at``."""
    computed_at = computed_at or datetime.now()
    ranked = ranked_members(facts, "city_id", dim_city, ["name", "state"], start, end, n)
    return stamp(ranked, start, end, computed_at).select(
        F.col("name").alias("city_name"), "state", "total_sales", "period_start", "period_end", "computed_at"
    )


def top_salesmen(facts: DataFrame, dim_salesman: DataFrame, start, end, n: int = DEFAULT_TOP_N, computed_at: datetime | None = None) -> DataFrame:
    """History rows of the salesman ranking: ``salesman_name, total_sales, period_start, period_end, computed_at``."""
    computed_at = computed_at or datetime.now()
    ranked = ranked_members(facts, "salesman_id", dim_salesman, ["name"], start, end, n)
    return stamp(ranked, start, end, computed_at).select(
        F.col("name").alias("salesman_name"), "total_sales", "period_start", "period_end", "computed_at"
    )


def default_report_period(report_runs: DataFrame) -> DataFrame:
    """Per distinct run: thirty days before its interval start through its interval end.

    Dates are UTC calendar dates.  Nothing checks the order: a reversed
    interval gives a start after the end, which selects no facts.
    """
    runs = report_runs.dropDuplicates(["run_id"])
    return runs.select(
        "run_id",
        F.date_sub(utc_date("interval_start"), LOOKBACK_DAYS).alias("period_start"),
        utc_date("interval_end").alias("period_end"),
    )


def full_ranking(facts: DataFrame, member: str, start, end) -> DataFrame:
    """Every member with facts in the period: totals, lines, sales and competition rank."""
    per = facts_in_period(facts, start, end).groupBy(member).agg(
        F.sum("line_total").alias("total_sales"),
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("sale_id").alias("sale_count"),
    )
    return global_rank(per, "total_sales", "rank")


def city_revenue_full_ranking(facts: DataFrame, dim_city: DataFrame, start, end) -> DataFrame:
    """Every city with facts in the period, labelled, with totals and competition rank."""
    ranked = full_ranking(facts, "city_id", start, end)
    dim = dim_city.select(F.col("id").alias("city_id"), F.col("name").alias("city_name"), "state")
    return ranked.join(dim, "city_id", "left").select(
        "city_id", "city_name", "state", "total_sales", "line_count", "sale_count", "rank"
    )


def salesman_revenue_full_ranking(facts: DataFrame, dim_salesman: DataFrame, start, end) -> DataFrame:
    """Every salesman with facts in the period, labelled, with totals and rank."""
    ranked = full_ranking(facts, "salesman_id", start, end)
    dim = dim_salesman.select(F.col("id").alias("salesman_id"), F.col("name").alias("salesman_name"))
    return ranked.join(dim, "salesman_id", "left").select(
        "salesman_id", "salesman_name", "total_sales", "line_count", "sale_count", "rank"
    )


def run_periods(report_runs: DataFrame) -> DataFrame:
    """``run_id, period_start, period_end, n`` of every distinct run."""
    lengths = report_runs.dropDuplicates(["run_id"]).select("run_id", F.coalesce("top_n", F.lit(DEFAULT_TOP_N)).alias("n"))
    return default_report_period(report_runs).join(lengths, "run_id")


def totals_by_span(facts: DataFrame, runs: DataFrame, member: str) -> DataFrame:
    """``member_id, first, last, total_sales``: each member's total in the runs from ``first`` to ``last``, where it has facts.

    ``runs`` holds ``seq, period_start, period_end``.

    A fact counts from run ``seq`` on (a column of ``facts``) in the runs whose
    period holds its date.  In the order of runs these are unbroken spans, mostly
    one, so a member's sales of a date add to its total at one run and leave it
    at another instead of being copied to all runs between.
    """
    daily = facts.groupBy(member, "date", "seq").agg(F.sum("line_total").alias("total"), F.count("*").alias("lines"))
    days = runs.where("period_start <= period_end").select(F.col("seq").alias("run"), F.explode(F.sequence("period_start", "period_end")).alias("date"))
    span = F.col("run") - F.row_number().over(Window.partitionBy("date").orderBy("run"))
    spans = days.withColumn("span", span).groupBy("date", "span").agg(F.min("run").alias("first"), F.max("run").alias("last"))
    counted = daily.join(spans, "date").where("last >= seq")

    def change(run: Column, sign: int) -> Column:
        return F.struct(run.alias("run"), (sign * F.col("total")).alias("d_total"), (sign * F.col("lines")).alias("d_lines"))

    both = F.array(change(F.greatest("first", "seq"), 1), change(F.col("last") + 1, -1))
    changes = counted.select(member, F.inline(both)).groupBy(member, "run").agg(F.sum("d_total").alias("d_total"), F.sum("d_lines").alias("d_lines"))
    along = Window.partitionBy(member).orderBy("run")
    levels = changes.select(
        member, "run", F.lead("run").over(along).alias("next"), F.sum("d_total").over(along).cast("decimal(20,2)").alias("total_sales"), F.sum("d_lines").over(along).alias("lines")
    )
    return levels.where("lines > 0").select(F.col(member).alias("member_id"), F.col("run").alias("first"), (F.col("next") - 1).alias("last"), "total_sales")


def each_run(spans: DataFrame) -> DataFrame:
    """A row per run ``seq`` for every row of ``totals_by_span``."""
    return spans.withColumn("seq", F.explode(F.sequence("first", "last"))).drop("first", "last")


def best_of_runs(spans: DataFrame, most: int, rankings: list[str]) -> DataFrame:
    """The ``most`` best members of every run with their ``rank``, separately for each value of ``rankings``.

    The members are dealt into ``most`` groups.  A total below the best of every
    group has that many better ones, so only the few others are sorted.
    """
    totals, ranking = each_run(spans), ["seq", *rankings]
    group = F.pmod(F.xxhash64("member_id"), F.lit(max(most, 1))).alias("group")
    tops = totals.groupBy(*ranking, group).agg(F.max("total_sales").alias("top"))
    bounds = tops.groupBy(*ranking).agg(F.when(F.count("*") == most, F.min("top")).alias("least"))
    best = Window.partitionBy(*ranking).orderBy(F.desc("total_sales"), "member_id")
    able = totals.join(F.broadcast(bounds), ranking).where("least IS NULL OR total_sales >= least").drop("least")
    return able.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)


def rank_runs(facts: DataFrame, runs: DataFrame, dim_city: DataFrame, dim_salesman: DataFrame) -> DataFrame:
    """The city and salesman top-N of every run.

    ``runs`` holds ``run_id, seq, period_start, period_end, n`` with ``seq``
    counting from 1; ``facts`` say in ``seq`` from which run on they count.
    """
    runs = materialize(runs)
    most = runs.agg(F.max("n")).first()[0] or 0
    spans = [totals_by_span(facts, runs, member).withColumn("report", F.lit(report)) for report, member in MEMBERS.items()]
    ranked = best_of_runs(store_once(spans[0].unionByName(spans[1]), "totals"), most, ["report"]).join(runs, "seq").where("rank <= n")
    labels = dim_city.select(F.lit("city").alias("report"), F.col("id").alias("member_id"), "name", "state").unionByName(
        dim_salesman.select(F.lit("salesman").alias("report"), F.col("id").alias("member_id"), "name", F.lit(None).cast("string").alias("state"))
    )
    return ranked.join(labels, ["report", "member_id"], "left").select(
        "run_id", "report", "rank", "member_id", "name", "state", "total_sales", "period_start", "period_end"
    )


def backfill_rankings(facts: DataFrame, report_runs: DataFrame, dim_city: DataFrame, dim_salesman: DataFrame) -> DataFrame:
    """The rankings of every run, scheduled or manual, over all facts."""
    # runs in the order of their periods, so that a date lies in few spans; the calendar of runs is small
    order = Window.orderBy("period_start", "period_end", "run_id")
    runs = run_periods(report_runs).withColumn("seq", F.row_number().over(order))
    return rank_runs(facts.withColumn("seq", F.lit(1)), runs, dim_city, dim_salesman)
