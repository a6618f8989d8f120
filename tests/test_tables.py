"""Tables stored load by load."""

from datetime import date

from pyspark.sql import types as T

from tallyhouse.operators.tables import StoredTable, list_loads

SCHEMA = T.StructType([T.StructField("id", T.LongType())])


def ids(table):
    return sorted(r["id"] for r in table.read().collect())


def test_replace_append_and_empty(spark, scratch):
    t = StoredTable(spark, f"{scratch}/t", SCHEMA)
    assert ids(t) == []
    t.append(spark.createDataFrame([(1,), (2,)], SCHEMA))
    t.append(spark.createDataFrame([(3,)], SCHEMA))
    assert ids(t) == [1, 2, 3]
    t.replace(t.read().where("id > 1"))  # reading and replacing the same table is safe
    assert ids(t) == [2, 3]


def test_rows_count_once_their_load_is_listed(spark, scratch):
    t = StoredTable(spark, f"{scratch}/t", SCHEMA)
    t.append(spark.createDataFrame([(1,)], SCHEMA))
    load = t.write(spark.createDataFrame([(9,)], SCHEMA))  # as a run leaves it that stops before the end
    assert ids(t) == [1]
    list_loads(spark, scratch, [t.entry(load, replaces=False)])
    assert ids(t) == [1, 9]


def test_tables_change_together(spark, scratch):
    a, b = (StoredTable(spark, f"{scratch}/{name}", SCHEMA) for name in "ab")
    for t in (a, b):
        t.append(spark.createDataFrame([(1,)], SCHEMA))
    entries = [t.entry(t.write(spark.createDataFrame([(2,)], SCHEMA)), replaces=True) for t in (a, b)]
    assert ids(a) == ids(b) == [1]
    list_loads(spark, scratch, entries)
    assert ids(a) == ids(b) == [2]


def test_tagged_writes_are_idempotent(spark, scratch):
    t = StoredTable(spark, f"{scratch}/t", SCHEMA)
    df = spark.createDataFrame([(1,)], SCHEMA)
    t.append(df, tag="b000000000001")
    t.append(df, tag="b000000000001")
    assert ids(t) == [1]


def test_a_tag_counts_only_while_its_rows_are_visible(spark, scratch):
    t = StoredTable(spark, f"{scratch}/restored", spark.range(0).schema)
    t.append(spark.range(1, 11), tag="mark10")
    t.replace(spark.range(1, 6))
    t.append(spark.range(6, 11), tag="mark10")
    t.append(spark.range(6, 11), tag="mark10")
    assert sorted(r["id"] for r in t.read().collect()) == list(range(1, 11))


def test_a_period_reads_only_its_months(spark, scratch):
    days = spark.sql("SELECT id, date_add(DATE'2024-01-01', CAST(id AS INT)) AS date FROM range(366)")
    t = StoredTable(spark, f"{scratch}/by_month", days.schema, by_month=True)
    t.append(days)
    t.append(days.limit(0))
    t.append(days)
    assert sorted(map(tuple, t.read().collect())) == sorted(map(tuple, days.collect() * 2))
    march = t.read("2024-03-05", date(2024, 3, 31))
    assert march.count() == 2 * 27
    scan = next(line for line in march._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in line)
    assert "PartitionFilters" in scan and "month" in scan.split("PartitionFilters")[1]
