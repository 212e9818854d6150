"""Batch jobs over lines of text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorflow.operators import text
from sensorflow.sinks.console import printer
from sensorflow.sinks.handover import Sink, hand_over
from sensorflow.sources.tables import read_table
from sensorflow.sources.text import read_lines


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines")


def word_count(spark: SparkSession, tables_dir: str, show: Sink = printer("word count")) -> DataFrame:
    """``word, cnt`` over all lines; the counts also go to ``show``, which prints them."""
    return hand_over(text.word_count(_lines(spark, tables_dir)), "word_count", show)


def word_count_of_files(spark: SparkSession, path: str, show: Sink = printer("word count")) -> DataFrame:
    """The same over the lines of the text files at ``path``."""
    return hand_over(text.word_count(read_lines(spark, path)), "word_count", show)


def word_count_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_name, word, cnt``."""
    return text.word_count_by_file(_lines(spark, tables_dir))


def line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_name, line_no, pos, word``: one row per token."""
    toks = text.positioned_tokens(_lines(spark, tables_dir))
    return toks.select("file_name", "line_no", toks["pos"].cast("int").alias("pos"), "word")


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most frequent tokens."""
    return text.top_words(_lines(spark, tables_dir), 100)


def vocabulary_size_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct tokens per file and overall."""
    return text.vocabulary_size(_lines(spark, tables_dir))


def frequent_words_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens making up at least 0.1% of all occurrences, from one pass of mergeable sketches."""
    return text.frequent_words(_lines(spark, tables_dir), support=0.001, error=0.00025)


def word_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total of each token in stream order."""
    return text.word_running_totals(_lines(spark, tables_dir))
