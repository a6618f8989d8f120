"""Date expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """Calendar date in UTC of a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    days = F.floor(F.unix_micros(ts.cast("timestamp")) / F.lit(_MICROS_PER_DAY))
    return F.date_from_unix_date(days.cast("int"))


def month_start(d: Column | str) -> Column:
    """First day of the month of a date."""
    d = F.col(d) if isinstance(d, str) else d
    return F.trunc(d, "month")
