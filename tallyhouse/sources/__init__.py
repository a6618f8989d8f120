"""Readers for the raw inputs: parquet extracts, CSV, landed XML and JDBC."""

from tallyhouse.sources.raw import Sources, read_table
from tallyhouse.sources.scans import (
    scan_city_file,
    scan_items_above_mark,
    scan_product_file,
    scan_sale_headers,
)
from tallyhouse.sources.xml_feed import parse_feed, shred_salesman_feed

__all__ = [
    "Sources",
    "parse_feed",
    "read_table",
    "scan_city_file",
    "scan_items_above_mark",
    "scan_product_file",
    "scan_sale_headers",
    "shred_salesman_feed",
]
