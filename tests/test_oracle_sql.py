"""Each query whose result SQL can state agrees with that SQL run by DuckDB on the same raw tables."""

import datetime as dt
import math
from decimal import Decimal

import duckdb
import pytest

from tallyhouse import jobs
from tallyhouse.oracle import oracle_queries
from tallyhouse.schemas import RAW_TABLES
from tests.conftest import scale_dir

SQL = oracle_queries()


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize()
    return v


def rows(values):
    return sorted((tuple(norm(x) for x in r) for r in values), key=repr)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql(spark, name, tables):
    folder = scale_dir(tables)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for spec in RAW_TABLES:
        con.execute(f"CREATE VIEW {spec.name} AS SELECT * FROM read_parquet('{folder}/{spec.name}.parquet')")
    rel = con.sql(SQL[name])
    want = rows(rel.fetchall())
    df = getattr(jobs, name)(spark, folder)
    got = rows(df.select(*df.columns).collect())
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    assert got == want
