"""Shredding of service responses; the documents are made up for the test."""

from datetime import datetime

from tallyhouse.plans.dimensions import current_dim_salesman, rejected_salesman_responses
from tallyhouse.sources.xml_feed import malformed_responses, shred_salesman_feed

T = datetime(2024, 1, 1)


def feed(spark, docs):
    return spark.createDataFrame([(i + 1, T, d) for i, d in enumerate(docs)], "response_id long, fetched_at timestamp, payload string")


def test_record_edge_cases(spark):
    doc = (
        '<ns:getAllSalesmenResponse xmlns:ns="urn:example:sales">'
        "<return><id>1</id><name/></return>"
        "<return><name> A &amp; B </name><id> 2 </id></return>"
        "<return><id>3</id><name>first</name><name>second</name></return>"
        "<return><id>4</id><name><![CDATA[x<y]]></name></return>"
        "<return><id>7.0</id><name>bad</name></return>"
        "<return><id>5</id></return>"
        "</ns:getAllSalesmenResponse>"
    )
    rows = shred_salesman_feed(feed(spark, [doc])).orderBy("ordinal").collect()
    assert [(r["ordinal"], r["id"], r["name"]) for r in rows] == [
        (1, 1, ""), (2, 2, " A & B "), (3, 3, "first"), (4, 4, "x<y"), (5, None, "bad"), (6, 5, None),
    ]


def test_envelope_empty_and_truncated(spark):
    docs = [
        '<?xml version="1.0"?><env:Envelope xmlns:env="urn:e"><env:Body>'
        '<getAllSalesmenResponse xmlns="urn:example:sales"><return><id>8</id><name>E</name></return>'
        "</getAllSalesmenResponse></env:Body></env:Envelope>",
        '<getAllSalesmenResponse xmlns="urn:example:sales"></getAllSalesmenResponse>',
        '<getAllSalesmenResponse xmlns="urn:example:sales"><return><id>9</id><name>cut',
    ]
    f = feed(spark, docs)
    assert [(r["response_id"], r["id"]) for r in shred_salesman_feed(f).collect()] == [(1, 8)]
    assert {r["response_id"]: r["reason"] for r in rejected_salesman_responses(f).collect()} == {3: "malformed"}


def test_records_at_any_depth_and_trailing_content(spark):
    record = "<return><id>{}</id><name>n</name></return>"
    docs = [
        f"<a><b><c xmlns='urn:x'>{record.format(1)}</c></b>{record.format(2)}</a>",
        f"<r>{record.format(3)}</r> trailing",
        f"<r>{record.format(4)}</r><r>{record.format(5)}</r>",
        f"<r>{record.format(6)}</r>\n<!-- the end -->\n",
        record.format(7),
        f"<?xml version='1.0' encoding='ISO-8859-1'?><r>{record.format(8)}</r>",
        "",
        None,
    ]
    f = feed(spark, docs)
    assert sorted((r["response_id"], r["ordinal"], r["id"]) for r in shred_salesman_feed(f).collect()) == [(1, 1, 1), (1, 2, 2), (4, 1, 6), (5, 1, 7), (6, 1, 8)]
    assert {r["response_id"] for r in malformed_responses(f).collect()} == {2, 3, 7, 8}


def test_dimension_applies_in_fetch_order(spark):
    rows = [
        (1, datetime(2024, 1, 1), "<r><return><id>1</id><name>old</name></return></r>"),
        (2, datetime(2024, 2, 1), "<r><return><id>1</id><name>new</name></return><return><id>2</id><name>b</name></return></r>"),
        (3, datetime(2024, 3, 1), "<r><return><id>2</id></return></r>"),  # missing name: rejected whole
        (2, datetime(2024, 2, 1), "<r><return><id>1</id><name>new</name></return><return><id>2</id><name>b</name></return></r>"),
    ]
    f = spark.createDataFrame(rows, "response_id long, fetched_at timestamp, payload string")
    assert {r["id"]: r["name"] for r in current_dim_salesman(f).collect()} == {1: "new", 2: "b"}
