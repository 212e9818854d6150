"""Word counts over lines of text: batch totals, per file, top words, sketches, running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.functions.tokens import line_tokens
from sensorflow.operators.ordering import running_count


def tokens(lines: DataFrame, line_col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token: ``keep`` columns, ``word``.  See ``line_tokens`` for the rules."""
    return lines.select(*keep, F.explode(line_tokens(F.col(line_col))).alias("word"))


def positioned_tokens(lines: DataFrame) -> DataFrame:
    """One row per token with its place: ``file_name, line_no, pos`` (0-based), ``word``."""
    return lines.select(
        "file_name", "line_no", F.posexplode(line_tokens(F.col("value"))).alias("pos", "word")
    )


def word_count(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """``word, cnt``: occurrences of each distinct token.  Combined map-side before the shuffle."""
    return tokens(lines, line_col).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def word_count_by_file(lines: DataFrame) -> DataFrame:
    """``file_name, word, cnt``: token counts per file."""
    return (
        tokens(lines, keep=("file_name",))
        .groupBy("file_name", "word")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def top_words(lines: DataFrame, k: int = 100) -> DataFrame:
    """``rank, word, cnt``: the ``k`` most frequent tokens, ties broken by code-point order.

    The limit is a distributed top-k (each task keeps its best ``k``), so only
    ``k`` rows per task ever reach the final step.
    """
    best = word_count(lines).orderBy(F.desc("cnt"), F.asc("word")).limit(k)
    ranked = best.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("cnt"), F.asc("word"))).cast("int")
    )
    return ranked.select("rank", "word", "cnt")


def vocabulary_size(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``file_name, tokens, distinct_approx`` per file plus a null-file row for all files.

    Distinct tokens are estimated with HyperLogLog++ (relative standard
    deviation ``rsd``); token occurrences are exact.
    """
    return (
        tokens(lines, keep=("file_name",))
        .rollup("file_name")
        .agg(
            F.count(F.lit(1)).alias("tokens"),
            F.approx_count_distinct("word", rsd).alias("distinct_approx"),
        )
    )


def frequent_words(lines: DataFrame, support: float = 0.001, error: float = 0.00025) -> DataFrame:
    """``word, cnt_approx`` for tokens making up at least ``support`` of all tokens, in one pass.

    A mergeable frequent-items sketch tracks at most ``8 / error`` tokens per
    task and returns more candidates than can reach the support; a count is
    within ``error`` of all tokens of the truth.
    """
    candidates, tracked = int(2 / support), int(8 / error)
    found = tokens(lines).agg(
        F.expr(f"approx_top_k(word, {candidates}, {tracked})").alias("top"), F.count(F.lit(1)).alias("n")
    )
    return found.select("n", F.explode("top").alias("t")).where(
        F.col("t.count") >= F.col("n") * F.lit(support - error)
    ).select(F.col("t.item").alias("word"), F.col("t.count").cast("long").alias("cnt_approx"))


def word_running_totals(lines: DataFrame, lines_per_chunk: int = 1024) -> DataFrame:
    """``file_name, line_no, pos, word, total`` for every token in stream order.

    Stream order is file name, line number, position.  ``total`` counts the
    occurrences of that exact word up to and including this one.  A frequent
    word is numbered in blocks of ``lines_per_chunk`` lines in parallel and
    the blocks are offset by the counts of the blocks before them.
    """
    toks = positioned_tokens(lines).withColumn(
        "_chunk", F.floor((F.col("line_no") - 1) / F.lit(lines_per_chunk))
    )
    numbered = running_count(
        toks, "word", ["file_name", "line_no", "pos"], ["file_name", "_chunk"], name="total"
    )
    return numbered.select("file_name", "line_no", F.col("pos").cast("int").alias("pos"), "word", "total")
