"""File connectors: CSV bound by name and landed XML response files (made-up content)."""

import csv
import os

import pytest

from tallyhouse.operators.checks import ValidationError
from tallyhouse.sources.csv_files import read_reference_csv
from tallyhouse.sources.xml_feed import read_landed_responses, shred_salesman_feed


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def local(scratch):
    return scratch.replace("file:", "")


def test_csv_binds_by_name_and_rejects_other_headers(spark, scratch):
    root = local(scratch)
    write(f"{root}/products/a.csv", "name,id,base_price,category\nDesk Chair,3,800.00,Furniture\n")
    df = read_reference_csv(spark, f"{root}/products", ["id", "name", "category", "base_price"], "dim_product")
    assert [tuple(r) for r in df.collect()] == [("3", "Desk Chair", "Furniture", "800.00")]
    write(f"{root}/bad/a.csv", "id,title,category,base_price\n3,Desk Chair,Furniture,800.00\n")
    with pytest.raises(ValidationError):
        read_reference_csv(spark, f"{root}/bad", ["id", "name", "category", "base_price"], "dim_product")


def test_csv_keeps_every_cell(spark, scratch):
    # made up for the test
    cells = ["plain", " two  spaces ", "a,b", 'say "hi"', '"', "line\nbreak", "line\r\nbreak", "Açaí \U0001f600", "", None, "#7", "\\", 'back\\"slash', "'", "x" * 5000]
    rows = [(str(i), cell, cells[-1 - i], "1.00") for i, cell in enumerate(cells)]
    path = f"{local(scratch)}/cells/a.csv"
    write(path, "")
    with open(path, "w", encoding="utf-8", newline="") as f:
        out = csv.writer(f, quoting=csv.QUOTE_NOTNULL, lineterminator="\n")
        out.writerows([("id", "name", "category", "base_price"), *rows])
    found = read_reference_csv(spark, path, ["id", "name", "category", "base_price"], "dim_product")
    assert [tuple(r) for r in found.collect()] == rows


def test_landed_xml_files_round_trip(spark, scratch):
    root = local(scratch)
    write(f"{root}/feed/r1.xml", '<getAllSalesmenResponse xmlns="urn:example:sales"><return><id>1</id><name>Ana</name></return></getAllSalesmenResponse>')
    write(f"{root}/feed/r2.xml", '<s:Envelope xmlns:s="urn:e"><s:Body><getAllSalesmenResponse xmlns="urn:example:sales"><return><id>2</id><name>Bo</name></return></getAllSalesmenResponse></s:Body></s:Envelope>')
    feed = read_landed_responses(spark, f"{root}/feed")
    rows = sorted((r["id"], r["name"]) for r in shred_salesman_feed(feed).collect())
    assert rows == [(1, "Ana"), (2, "Bo")]
