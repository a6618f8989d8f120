"""Prepare a corpus for training, stage by stage.

Each stage is a function of ``(spark, docs, folder)``.  Its result is written as
Parquet and read back as the next stage's ``docs``, so a lost executor never
costs more than the stage at hand.  All stages but the last return the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.exact_duplicates import drop_exact_duplicates
from tallyhouse.llm.mixing import repeat_documents
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.queries import read, tokenizer_file
from tallyhouse.llm.toxicity import drop_toxic, learn_toxicity
from tallyhouse.session import new_work_folder


def leave_out_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model of the labelled ones does not find toxic."""
    return drop_toxic(docs, learn_toxicity(read(folder, "documents", spark), read(folder, "labels", spark)))


def leave_out_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with equal texts."""
    return drop_exact_duplicates(docs)


def leave_out_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles."""
    return drop_near_duplicates(docs, words=5, percent=80)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in the numbers that the target weights of their sources ask for."""
    return repeat_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences for training."""
    return pack_documents(docs, tokenizer_file()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", leave_out_toxic),
    ("exact_duplicates", leave_out_copies),
    ("near_duplicates", leave_out_near_copies),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs, work = read(folder, "documents", spark), new_work_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
