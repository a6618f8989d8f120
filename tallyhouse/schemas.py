"""Table specifications of the raw inputs and the warehouse.

Each spec names the columns and types, the key and the string length limits
that the warehouse enforces.  The limits follow the warehouse DDL:
``state`` holds at most 2 characters and other strings at most 255; money
columns are DECIMAL(10,2); ranking totals are DECIMAL(14,2).
"""

from __future__ import annotations

import re

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: tuple[str, ...] = ()
    max_lengths: dict[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


_SIMPLE_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "STRING": T.StringType(),
    "DATE": T.DateType(),
    "TIMESTAMP": T.TimestampType(),
}


def columns_schema(columns: str) -> T.StructType:
    """A nullable struct from ``"name TYPE, ..."`` (no session needed)."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", columns):
        name, typ = part.split(None, 1)
        typ = typ.strip().upper()
        m = re.fullmatch(r"DECIMAL\((\d+),\s*(\d+)\)", typ)
        dtype = T.DecimalType(int(m.group(1)), int(m.group(2))) if m else _SIMPLE_TYPES[typ]
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)


NAME_MAX = 255
STATE_MAX = 2

SALE_HEADERS = TableSpec(
    "sale_headers",
    columns_schema("id BIGINT, salesman_id BIGINT, city_id BIGINT, date DATE"),
    key=("id",),
)
SALE_ITEMS = TableSpec(
    "sale_items",
    columns_schema(
        "id BIGINT, sale_id BIGINT, product_id BIGINT, quantity INT, "
        "unit_price DECIMAL(10,2), committed_at TIMESTAMP"
    ),
    key=("id",),
)
PRODUCT_FILE = TableSpec(
    "product_file", columns_schema("id STRING, name STRING, category STRING, base_price STRING")
)
CITY_FILE = TableSpec("city_file", columns_schema("id STRING, name STRING, state STRING"))
SALESMAN_FEED = TableSpec(
    "salesman_feed",
    columns_schema("response_id BIGINT, fetched_at TIMESTAMP, payload STRING"),
    key=("response_id",),
)
REPORT_RUNS = TableSpec(
    "report_runs",
    columns_schema(
        "run_id BIGINT, interval_start TIMESTAMP, interval_end TIMESTAMP, "
        "top_n INT, triggered_by STRING"
    ),
    key=("run_id",),
)

DIM_CITY = TableSpec(
    "dim_city",
    columns_schema("id BIGINT, name STRING, state STRING"),
    key=("id",),
    max_lengths={"name": NAME_MAX, "state": STATE_MAX},
)
DIM_SALESMAN = TableSpec(
    "dim_salesman",
    columns_schema("id BIGINT, name STRING"),
    key=("id",),
    max_lengths={"name": NAME_MAX},
)
DIM_PRODUCT = TableSpec(
    "dim_product",
    columns_schema("id BIGINT, name STRING, category STRING, base_price DECIMAL(10,2)"),
    key=("id",),
    max_lengths={"name": NAME_MAX, "category": NAME_MAX},
)
FACT_SALES = TableSpec(
    "fact_sales",
    columns_schema(
        "id BIGINT, sale_id BIGINT, salesman_id BIGINT, city_id BIGINT, product_id BIGINT, "
        "quantity INT, unit_price DECIMAL(10,2), line_total DECIMAL(10,2), date DATE"
    ),
    key=("id",),
)
TOP_SALES_BY_CITY = TableSpec(
    "top_sales_by_city",
    columns_schema(
        "city_name STRING, state STRING, total_sales DECIMAL(14,2), "
        "period_start DATE, period_end DATE, computed_at TIMESTAMP"
    ),
)
TOP_SALESMEN = TableSpec(
    "top_salesmen",
    columns_schema(
        "salesman_name STRING, total_sales DECIMAL(14,2), "
        "period_start DATE, period_end DATE, computed_at TIMESTAMP"
    ),
)

RAW_TABLES = (SALE_HEADERS, SALE_ITEMS, PRODUCT_FILE, CITY_FILE, SALESMAN_FEED, REPORT_RUNS)
FACT_COLUMNS = FACT_SALES.columns
