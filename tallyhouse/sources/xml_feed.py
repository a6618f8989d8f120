"""Shredding of the salesman service's XML responses.

Each landed response is one XML document listing salesmen as ``return``
elements, each holding an ``id`` and a ``name``.  They may stand at any depth
and under any namespace prefix, so no schema can list their places; the
documents are read whole by the standard XML parser, in Arrow batches on the
executors.  A document that is not well-formed (cut off, or followed by text or
a second root) has no records.
"""

from __future__ import annotations

from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import parse_whole_number

RECORD_TAG = "return"
_RECORDS = pa.list_(pa.struct([("id_text", pa.string()), ("name", pa.string())]))


def _first_text(element: ElementTree.Element, name: str) -> str | None:
    """Full text of the first child with this local name; null without one."""
    child = element.find(f"{{*}}{name}")
    return None if child is None else "".join(child.itertext())


def document_records(document: str | None) -> list[dict[str, str | None]] | None:
    """The records of one document in document order; null if it is not well-formed."""
    try:
        root = ElementTree.fromstring(document or "")
    except ElementTree.ParseError:
        return None
    return [
        {"id_text": _first_text(e, "id"), "name": _first_text(e, "name")}
        for e in root.iter()
        if e.tag.rpartition("}")[2] == RECORD_TAG
    ]


def parse_feed(feed: DataFrame, payload: str = "payload") -> DataFrame:
    """One row per distinct response: ``well_formed`` and its ``records``.

    ``records`` is an array of ``struct<id_text, name>`` in document order,
    empty for a malformed or missing document.  Rows sharing a ``response_id``
    are redelivered copies and count once.
    """

    @F.arrow_udf("array<struct<id_text: string, name: string>>")
    def records(documents: pa.Array) -> pa.Array:
        return pa.array([document_records(d) for d in documents.to_pylist()], _RECORDS)

    parsed = feed.dropDuplicates(["response_id"]).select(
        "response_id", "fetched_at", records(F.col(payload)).alias("records")
    )
    return parsed.select(
        "response_id",
        "fetched_at",
        F.col("records").isNotNull().alias("well_formed"),
        F.coalesce("records", F.array().cast("array<struct<id_text: string, name: string>>")).alias("records"),
    )


def shred_parsed(parsed: DataFrame) -> DataFrame:
    """Explode parsed responses into one row per record, ordinal from 1."""
    return parsed.select(
        "response_id",
        "fetched_at",
        F.posexplode("records").alias("pos", "rec"),
    ).select(
        "response_id",
        "fetched_at",
        (F.col("pos") + 1).cast("int").alias("ordinal"),
        parse_whole_number(F.col("rec.id_text")).alias("id"),
        F.col("rec.name").alias("name"),
    )


def shred_salesman_feed(feed: DataFrame) -> DataFrame:
    """One row per ``return`` record of every well-formed distinct response."""
    return shred_parsed(parse_feed(feed))


def malformed_responses(feed: DataFrame) -> DataFrame:
    """Responses whose payload is not well-formed XML."""
    return parse_feed(feed).where(~F.col("well_formed")).select("response_id", "fetched_at")


def read_landed_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read landed response files (one XML document per file) as a feed.

    Each file becomes one response; ``response_id`` is a stable hash of the
    file path and ``fetched_at`` its modification time.  Files are read in
    parallel, one document per row.
    """
    files = spark.read.option("wholetext", "true").text(path).select(
        F.col("value").alias("payload"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
    )
    return files.select(
        F.xxhash64("file_path").alias("response_id"), "fetched_at", "payload"
    )
