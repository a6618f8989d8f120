"""Text parsing and date expressions on made-up cells, including odd ones."""

from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from tallyhouse.functions.dates import utc_date
from tallyhouse.functions.parsing import parse_plain_decimal, parse_whole_number


def test_whole_numbers(spark):
    cells = [" 69 ", "12a", "", None, "+7", "-3", "7.0", "99999999999999999999", "SKU-1"]
    df = spark.createDataFrame([(c,) for c in cells], "t string")
    got = [r[0] for r in df.select(parse_whole_number("t")).collect()]
    assert got == [69, None, None, None, 7, -3, None, None, None]


def test_plain_decimals(spark):
    cells = ["9.501", " 9.99 ", "34,99", "n/a", "", None, "1e5", "99999999.995", "9999999.995", "-0.005", "5"]
    df = spark.createDataFrame([(c,) for c in cells], "t string")
    got = [r[0] for r in df.select(parse_plain_decimal("t")).collect()]
    assert got == [
        Decimal("9.50"), Decimal("9.99"), None, None, None, None, None, None,
        Decimal("10000000.00"), Decimal("-0.01"), Decimal("5.00"),
    ]


def test_utc_date_ignores_session_zone(spark):
    ts = datetime(2024, 3, 1, 23, 30, tzinfo=timezone.utc)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        df = spark.createDataFrame([(ts,)], "t timestamp")
        assert str(df.select(utc_date("t")).first()[0]) == "2024-03-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
