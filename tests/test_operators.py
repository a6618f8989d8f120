"""Operators on small frames built by the tests, including odd rows."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.checks import compare_tables
from tallyhouse.operators.ranking import global_rank, running_sum, top_k_per_group, top_n
from tallyhouse.operators.versions import latest_version, single_valid_row


def test_single_valid_row(spark):
    rows = [
        (1, "a", 1), (1, "a", 1),  # identical copies count once
        (2, "a", 1), (2, "b", 1),  # two distinct rows: dropped
        (3, None, 1),              # invalid row: dropped
        (4, "d", 1),
        (None, "n", 1),            # no key
    ]
    df = spark.createDataFrame(rows, "id long, name string, v int")
    out = single_valid_row(df, ["id"], ["name", "v"], F.col("name").isNotNull())
    assert sorted(map(tuple, out.collect())) == [(1, "a", 1), (4, "d", 1)]


def test_latest_version_ties_and_copies(spark):
    t1, t2 = datetime(2024, 1, 1), datetime(2024, 1, 2)
    rows = [
        (1, 10, t1), (1, 11, t2), (1, 11, t2),  # latest wins, copies once
        (2, 20, t2), (2, 21, t2),               # tie of distinct rows: dropped
        (3, None, t1),                          # null values are kept as chosen
    ]
    df = spark.createDataFrame(rows, "id long, v int, ts timestamp")
    out = latest_version(df, ["id"], "ts", ["v"], count_versions=True)
    got = {r["id"]: (r["v"], r["version_count"]) for r in out.collect()}
    assert got == {1: (11, 2), 3: (None, 1)}


def test_top_n_ties_zero_and_negative(spark):
    df = spark.createDataFrame([(1, 5), (2, 7), (3, 7), (4, 1)], "id long, total int")
    order = [F.col("total").desc(), F.col("id").asc()]
    assert [r["id"] for r in top_n(df, order, 2).collect()] == [2, 3]
    assert top_n(df, order, 0).count() == 0
    with pytest.raises(ValueError):
        top_n(df, order, -1)


def test_top_k_per_group(spark):
    df = spark.createDataFrame([("a", 1, 3), ("a", 2, 3), ("a", 3, 1), ("b", 4, 2)], "g string, id long, v int")
    out = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("id").asc()], 2, "r")
    assert sorted((r["g"], r["r"], r["id"]) for r in out.collect()) == [("a", 1, 1), ("a", 2, 2), ("b", 1, 4)]


def test_global_rank_matches_brute_force(spark):
    values = [(i, (i * 37) % 23) for i in range(400)]
    df = spark.createDataFrame(values, "id long, total long")
    got = {r["id"]: r["rank"] for r in global_rank(df, "total", num_partitions=7).collect()}
    for i, v in values:
        assert got[i] == 1 + sum(1 for _, w in values if w > v)


def test_running_sum_matches_brute_force(spark):
    values = [(i, Decimal(((i * 13) % 17) - 3)) for i in range(300)]
    df = spark.createDataFrame(values, "id long, v decimal(10,2)")
    order = [F.col("v").desc(), F.col("id").asc()]
    got = {r["id"]: r["run"] for r in running_sum(df, order, "v", "run", num_partitions=5).collect()}
    ordered = sorted(values, key=lambda x: (-x[1], x[0]))
    acc = Decimal(0)
    for i, v in ordered:
        acc += v
        assert got[i] == acc


def test_ranks_and_sums_of_many_rows_with_default_partitions(spark):
    n = 300_000
    rows = spark.range(n).selectExpr("id", "(id * 7919) % 1000003 AS value", "concat('name ', id) AS name").repartition(7)
    ranked = global_rank(rows, "value")
    values = sorted(((k * 7919) % 1000003 for k in range(n)), reverse=True)
    want = spark.createDataFrame(list(enumerate(values, 1)), "rank int, value long")
    assert ranked.count() == n
    assert ranked.join(want, ["rank", "value"], "left_anti").isEmpty()
    summed = running_sum(rows, [F.col("value"), F.col("id")], "value", "total")
    assert summed.count() == n
    assert summed.agg(F.max("total")).first()[0] == sum(values)


def test_compare_tables(spark):
    # equal, changed, null on one side, null on both, repeated, and missing on either side
    first = spark.createDataFrame([(1, "a"), (2, "b"), (3, None), (4, None), (5, "e"), (6, "f")], "id long, name string")
    second = spark.createDataFrame([("a", 1), ("B", 2), ("c", 3), (None, 4), ("e", 5), ("e", 5), ("g", 7)], "name string, id long")
    found = {r[0]: tuple(r[1:]) for r in compare_tables(first, second).collect()}
    assert found == {
        1: (1, 1, "a", True), 2: (1, 1, "B", False), 3: (1, 1, "c", False), 4: (1, 1, None, True),
        5: (1, 2, "e", False), 6: (1, 0, None, False), 7: (0, 1, "g", False),
    }


def test_compare_tables_shuffles_rows_not_partial_results(spark, capsys):
    rows = spark.range(9).withColumn("name", F.lit("a"))
    compare_tables(rows, rows).explain()
    below_shuffle = capsys.readouterr().out.split("Exchange", 1)[1]
    assert "Aggregate" not in below_shuffle
