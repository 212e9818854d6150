"""Prepare a document collection for training, from raw documents to shards.

Each stage takes the session, the documents its predecessor kept, and the folder of input tables, and
its result is written and read again before the next one starts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sensorflow.llm import contamination, jaccard, language, mixing, sharding
from sensorflow.llm.storage import saved
from sensorflow.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts in no language that the labelled documents show."""
    return language.with_known_language(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 0.8 of its runs of five words."""
    return jaccard.one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item, or a shorter item whole."""
    return contamination.decontaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take sources by weight; a document may be taken up to three times, or not at all."""
    return mixing.mixed(docs)


def shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Assign documents to eight shards of near equal bytes."""
    return sharding.sharded(docs, shards=8)


STAGES: list[tuple[str, Stage]] = [
    ("language", known_languages),
    ("near_duplicates", distinct_documents),
    ("decontamination", without_benchmark),
    ("mixing", mixed_sources),
    ("sharding", shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), f"corpus_{name}")
    return docs
