"""The jobs over text collections: each reads its whole table and returns one row per document or item.

Every job takes a session and the folder of input tables.  Results carry digests and counts read
back from what the operators made, so that runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm import contamination, jaccard, language, licenses, mixing, passages, sharding, substrings, tokens, vectors
from sensorflow.llm.storage import saved
from sensorflow.sources.tables import read_table


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    return language.with_language(docs, docs.filter(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "language.lang_pred", "language.score"
    )


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token ids, written in packed blocks and read back."""
    docs = read_table(spark, tables_dir, "documents")
    blocks = saved(tokens.encoded(docs, tokens.default_tokenizer_file(), end_id=2), "token_blocks")
    return tokens.read_documents(blocks)


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is text of the benchmark, and of which items."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = contamination.with_hits(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "hits.n_words", "hits.n_hit", "hits.items").select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken from each document when sources are mixed by weight 5, 2, 1 to the corpus' own size."""
    copies = mixing.copies_to_take(read_table(spark, tables_dir, "documents"))
    return copies.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that stand, at least nearly, in an earlier document too."""
    return passages.shared_passages(read_table(spark, tables_dir, "documents"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without strings of 50 bytes that an earlier document holds."""
    cut = substrings.without_repeats(read_table(spark, tables_dir, "documents"), length=50)
    return cut.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that share at least 0.8 of their runs of five words, and which of each group stays."""
    found = jaccard.similar_texts(read_table(spark, tables_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("class_id"))


def embedding_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings of one label that are nearly equal, and which of each group stays."""
    found = vectors.near_equal_vectors(read_table(spark, tables_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of near equal bytes, with each document's place in its shard."""
    slots = sharding.shard_slots(read_table(spark, tables_dir, "documents"), shards=8)
    return slots.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document says about licenses: phrases, and notices held almost whole."""
    return licenses.license_scan(read_table(spark, tables_dir, "documents"))
