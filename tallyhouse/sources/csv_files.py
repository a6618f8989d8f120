"""Reference CSV files read as text cells bound to columns by name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.checks import ValidationError

#: Stands for a quoted empty cell while a file is read; a character that text files do not hold.
_EMPTY = "\x00"


def check_header(cells: DataFrame, expected: Sequence[str], table: str) -> DataFrame:
    """Reject a batch whose columns disagree with the schema; select them by name.

    Binding by name means a file with reordered columns still lands each
    cell in its column; a missing or unknown column rejects the batch.
    """
    have = list(cells.columns)
    if sorted(have) != sorted(expected):
        raise ValidationError(
            table,
            [{"rule": "header", "expected": list(expected), "found": have}],
        )
    return cells.select(*expected)


def read_reference_csv(spark: SparkSession, path: str, expected: Sequence[str], table: str) -> DataFrame:
    """Read a CSV with a header row, every cell as text, columns bound by name.

    Cells are kept as they are: quoted ones may hold commas, line breaks and
    doubled quotes, spaces stay, a quoted empty cell is empty text and one without
    quotes is null.  As a record can run over lines, each file is read by one
    task; a large catalogue is better delivered as a folder of files.
    """
    cells = (
        spark.read.option("header", "true")
        .option("inferSchema", "false")
        .option("encoding", "UTF-8")
        .option("mode", "FAILFAST")
        .option("multiLine", "true")
        .option("escape", '"')
        .option("emptyValue", _EMPTY)
        .csv(path)
    )
    cells = check_header(cells, expected, table)
    return cells.select(*[F.when(F.col(c) == _EMPTY, "").otherwise(F.col(c)).alias(c) for c in expected])
