"""Parsing of text cells into typed warehouse values.

Reference files arrive with every cell as text.  These expressions turn the
text into typed values without ever raising: a cell that does not parse
becomes NULL, and the integrity checks decide what a NULL means.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number: optional sign and decimal digits only.
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+$"
# A plain decimal: optional sign, digits, optionally a point followed by digits.
# No thousands separators, comma decimal marks or exponents.
PLAIN_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_text(c: Column | str) -> Column:
    """Remove leading and trailing white space (``\\s``) from a string."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def parse_whole_number(c: Column | str) -> Column:
    """Trimmed text read as a whole decimal number into BIGINT.

    NULL when the text is NULL, empty, not a whole number or outside the
    BIGINT range.
    """
    text = trim_text(c)
    return F.when(text.rlike(WHOLE_NUMBER_PATTERN), text.try_cast("bigint"))


def parse_plain_decimal(c: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Trimmed text read as a plain decimal number into DECIMAL(precision, scale).

    The value is rounded half away from zero to ``scale`` places in a single
    step (string to decimal), so there is no double rounding.  NULL when the
    text is not a plain decimal or the rounded value needs more integer
    digits than the type holds.
    """
    text = trim_text(c)
    return F.when(
        text.rlike(PLAIN_DECIMAL_PATTERN),
        text.try_cast(f"decimal({precision},{scale})"),
    )


def is_plain_decimal(c: Column | str) -> Column:
    """True when the trimmed text is a plain decimal number."""
    return trim_text(c).rlike(PLAIN_DECIMAL_PATTERN)
