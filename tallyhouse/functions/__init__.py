"""Column expressions shared by the warehouse jobs."""

from tallyhouse.functions.parsing import (
    parse_plain_decimal,
    parse_whole_number,
    trim_text,
)
from tallyhouse.functions.dates import month_start, utc_date
from tallyhouse.functions.money import (
    FACT_AMOUNT_TYPE,
    MAX_FACT_AMOUNT,
    PRICE_TYPE,
    REVENUE_TYPE,
    line_total,
    fits_fact_amount,
)

__all__ = [
    "FACT_AMOUNT_TYPE",
    "MAX_FACT_AMOUNT",
    "PRICE_TYPE",
    "REVENUE_TYPE",
    "fits_fact_amount",
    "line_total",
    "month_start",
    "parse_plain_decimal",
    "parse_whole_number",
    "trim_text",
    "utc_date",
]
