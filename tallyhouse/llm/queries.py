"""The corpus operators over whole tables of a folder.

Each function takes ``(spark, folder)``, reads ``<folder>/<table>.parquet`` and
returns one row per row, piece or result of the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.exact_duplicates import find_exact_duplicates
from tallyhouse.llm.jaccard_join import similar_documents
from tallyhouse.llm.language import identify_languages, learn_prototypes
from tallyhouse.llm.licenses import find_licenses
from tallyhouse.llm.main_text import extract_main_text, train_on_layouts
from tallyhouse.llm.mixing import mix_sources
from tallyhouse.llm.near_duplicates import find_near_duplicates
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.sharding import shard_documents, tree
from tallyhouse.llm.toxicity import learn_toxicity, score_toxicity
from tallyhouse.llm.vector_search import numbered, top_k

SHARDS = 8
#: File of the tokenizer folder that packing uses.
TOKENIZER = "byte_bpe_50k.json"


def read(folder: str, table: str, spark: SparkSession) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def fold(key: str, folds: int) -> Column:
    """A fixed part of the rows, by the checksum of the key's text; 0 without a key."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds, F.lit(0))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of 150% of all words takes from each document, sources weighing 3, 1, 2 in turn."""
    documents, pieces = mix_sources(read(folder, "documents", spark))
    taken = pieces.groupBy("row").agg(F.sum("words").alias("taken"), F.min("slot").alias("first_slot"))
    return documents.join(taken, "row", "left").select(
        F.col("id").alias("doc_id"), "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("long")).alias("taken"), "first_slot"
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of documents in sequences of 1,024 tokens, alike documents side by side."""
    return pack_documents(read(folder, "documents", spark), tokenizer_file()).select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document; a third of the documents is held out of learning."""
    docs, held_out = read(folder, "documents", spark), fold("doc_id", 3) == 1
    prototypes = learn_prototypes(docs.where(~held_out))
    return identify_languages(docs, prototypes).select(
        F.col("id").alias("doc_id"), (fold("id", 3) == 1).alias("held_out"), F.col("language").alias("lang_pred"), "score"
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard of each document among eight, and among nine."""
    return shard_documents(read(folder, "documents", spark), tree(SHARDS), tree(SHARDS + 1)).select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document; a fifth of the labels is held out of learning."""
    docs, labels = read(folder, "documents", spark), read(folder, "labels", spark)
    model = learn_toxicity(docs, labels.where(fold("doc_id", 5) != 0))
    return score_toxicity(docs, model).select(
        F.col("id").alias("doc_id"), (fold("id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector with all others."""
    vectors = numbered(read(folder, "embeddings", spark))
    found = top_k(vectors, vectors.where("id % 20 = 0"), 20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share 85% of their three-word shingles, directly or through others."""
    found = find_near_duplicates(read(folder, "documents", spark), words=3, percent=85)
    # every row of the document that names its component counts as kept
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the same text but for the case of A-Z, and the one that stays."""
    found = find_exact_duplicates(read(folder, "documents", spark))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each web page."""
    return extract_main_text(read(folder, "pages", spark), train_on_layouts()).select(
        F.col("id").alias("page_id"), "url", "text", F.char_length("text").cast("long").alias("n_chars")
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in each document."""
    return find_licenses(read(folder, "documents", spark)).select(
        F.col("id").alias("doc_id"), "n_words", F.col("n_places").alias("n_base"), "first_word", "last_word", F.col("phrase_labels").alias("base_labels"), "labels", "score"
    )


def joined_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents joined by 90% similarity of their three-word shingles, directly or through others."""
    found = similar_documents(read(folder, "documents", spark), words=3, percent=90)
    return found.select(F.col("id").alias("doc_id"), F.col("n_grams").alias("n_shingles"), "component_id")
