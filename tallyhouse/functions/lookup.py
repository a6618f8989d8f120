"""Places of values in short sorted lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_at_most(ordered: Sequence[int], value: Column) -> Column:
    """How many of the ascending whole numbers ``ordered`` are less than or equal to ``value``.

    A binary search, so a list of some thousand bounds costs a dozen steps a
    row.  The list is part of the plan; it must not grow with the rows.
    """
    if not ordered:
        return F.lit(0)
    bounds = F.split(F.lit(",".join(map(str, ordered))), ",").cast("array<bigint>")
    steps = [1 << b for b in reversed(range(len(ordered).bit_length()))]
    return F.aggregate(
        F.array(*map(F.lit, steps)),
        F.lit(0),
        lambda found, step: F.when(F.get(bounds, found + step - 1) <= value, found + step).otherwise(found),
    )
