"""Exact money arithmetic.

Amounts are decimals end to end: a line total is quantity times unit price,
computed exactly as DECIMAL(21,2); stored facts hold it as DECIMAL(10,2),
so a line whose absolute total exceeds 99,999,999.99 cannot be stored.
Sums of DECIMAL(10,2) are DECIMAL(20,2).  Doubles are never summed.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

PRICE_TYPE = T.DecimalType(10, 2)
FACT_AMOUNT_TYPE = T.DecimalType(10, 2)
REVENUE_TYPE = T.DecimalType(20, 2)
HISTORY_TOTAL_TYPE = T.DecimalType(14, 2)
MAX_FACT_AMOUNT = Decimal("99999999.99")


def line_total(quantity: Column | str = "quantity", unit_price: Column | str = "unit_price") -> Column:
    """Exact quantity x unit price; NULL when either side is NULL."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(unit_price) if isinstance(unit_price, str) else unit_price
    return q * p


def fits_fact_amount(amount: Column | str) -> Column:
    """True when the absolute amount fits the stored DECIMAL(10,2)."""
    a = F.col(amount) if isinstance(amount, str) else amount
    return F.abs(a) <= F.lit(MAX_FACT_AMOUNT)
