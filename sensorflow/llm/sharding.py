"""Cut a text collection into shards of near equal bytes, in DataFrame functions only.

Documents are ordered by a hash of their text, so equal texts are neighbours, and within equal
texts by a hash of their id.  A sample in which large documents are likelier gives splitters
that cut this order into ranges of near equal bytes; ranges that turn out overfull, such as
one that holds many copies of a text, are subdivided.  Running sums over the ranges, and inside
them over their documents, then give the exact points at which the shards begin.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.llm.storage import saved

SAMPLES_PER_RANGE = 32


@dataclass(frozen=True)
class ShardStart:
    """The first position of a shard in the order of documents."""

    text_hash: int
    id_hash: int
    shard: int


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text and one for its end; a null text has only the end."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def text_position(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def id_position(doc_id: Column) -> Column:
    return F.xxhash64(doc_id)


def _range_of(splitters: list[int], value: Column) -> Column:
    """Number of splitters at or below ``value``, found by halving."""
    steps = len(splitters).bit_length()
    padded = splitters + [None] * (2**steps - 1 - len(splitters))
    found = F.lit(0)
    if not splitters:
        return found
    table = F.array(*[F.lit(x).cast("long") for x in padded])
    halves = F.array(*[F.lit(2**i) for i in reversed(range(steps))])
    return F.aggregate(
        halves, found, lambda low, half: F.when(F.element_at(table, low + half) <= value, low + half).otherwise(low)
    )


def _splitters(sized: DataFrame, ranges: int) -> list[int]:
    """Quantile boundaries of a size-weighted sample of text hashes; the sample has a fixed size.

    A text that takes up several quantiles gets a range of its own.
    """
    uniform = (F.pmod(F.xxhash64(F.lit(7), "id_hash", "text_hash"), F.lit(1 << 40)) + 1) / float(1 << 40)
    sample = (
        sized.select("text_hash", (-F.log(uniform) / F.col("size")).alias("turn"))
        .orderBy("turn").limit(ranges * SAMPLES_PER_RANGE)
        .agg(F.sort_array(F.collect_list("text_hash"))).first()[0]
    )
    quantiles = [sample[len(sample) * i // ranges] for i in range(1, ranges)] if sample else []
    heavy = {a + 1 for a, b in zip(quantiles, quantiles[1:]) if a == b and a < 2**63 - 1}
    return sorted({*quantiles, *heavy})


def in_ranges(sized: DataFrame, shards: int, rows_per_range: int = 1_000_000) -> DataFrame:
    """Add ``range`` and ``part``: pieces of bounded size that follow the order of ``text_hash, id_hash``."""
    rows, total = sized.agg(F.count("*"), F.sum("size")).first()
    ranges = max(shards * 8, rows // rows_per_range)
    placed = sized.withColumn("range", _range_of(_splitters(sized, ranges), F.col("text_hash")))
    fair = max(1, (total or 0) // ranges)
    one_text = F.min("text_hash") == F.max("text_hash")
    parts = placed.groupBy("range").agg(
        F.when(one_text, F.ceil(F.sum("size") / F.lit(fair))).otherwise(1).cast("int").alias("parts")
    )
    along = (F.col("id_hash").cast("double") + 2.0**63) / 2.0**64
    part = F.least(F.floor(along * F.col("parts")), F.col("parts") - 1).cast("int")
    return placed.join(parts, "range").withColumn("part", part).drop("parts")


def shard_starts(placed: DataFrame, shards: int, slack: float = 0.05) -> list[ShardStart]:
    """Where each shard begins, so that all hold near equal bytes.

    Copies of a text stay in one shard unless together they exceed ``slack`` of a shard.
    """
    piece, order = ["range", "part"], ["text_hash", "id_hash"]
    pieces = placed.groupBy(*piece).agg(F.sum("size").alias("piece_size"))
    summary = Window.partitionBy(F.lit(0)).orderBy(*piece)
    pieces = pieces.select(
        *piece,
        (F.sum("piece_size").over(summary) - F.col("piece_size")).alias("piece_start"),
        F.sum("piece_size").over(Window.partitionBy(F.lit(0))).alias("total"),
    )
    within = Window.partitionBy(*piece).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    copies = Window.partitionBy(*piece, "text_hash")
    start = F.col("piece_start") + F.sum("size").over(within) - F.col("size")
    rows = placed.join(pieces, piece).withColumn("start", start)
    rows = rows.withColumn("copies_start", F.min("start").over(copies)).withColumn("copies_size", F.sum("size").over(copies))
    together = F.col("copies_size") <= F.col("total") * (slack / shards)
    middle = F.when(together, F.col("copies_start") + F.col("copies_size") / 2).otherwise(F.col("start") + F.col("size") / 2)
    shard = F.least(F.floor(middle * shards / F.col("total")), F.lit(shards - 1)).cast("int")
    first = rows.groupBy(shard.alias("shard")).agg(F.min(F.struct(*order)).alias("first")).collect()
    return sorted((ShardStart(r.first.text_hash, r.first.id_hash, r.shard) for r in first), key=lambda x: x.shard)


def shard_of(starts: list[ShardStart], text_hash: Column, id_hash: Column) -> Column:
    """The last shard that begins at or before a position."""
    shard = F.lit(0)
    for s in sorted(starts, key=lambda x: x.shard)[1:]:
        reached = (text_hash > s.text_hash) | ((text_hash == s.text_hash) & (id_hash >= s.id_hash))
        shard = F.when(reached, s.shard).otherwise(shard)
    return shard


def _sized(docs: DataFrame, *more: Column) -> DataFrame:
    return docs.select(
        "doc_id", text_bytes(F.col("text")).alias("size"), text_position(F.col("text")).alias("text_hash"),
        id_position(F.col("doc_id")).alias("id_hash"), *more,
    )


def sharded(docs: DataFrame, shards: int = 8) -> DataFrame:
    """``docs`` with a column ``shard``, 0 to ``shards`` - 1, that replaces one of that name.

    Shards hold near equal bytes, as near as whole documents allow.  A null text counts as empty,
    a null id is an id like any other, and identical rows go to the same shard.  An empty table
    stays empty.
    """
    placed = saved(in_ranges(saved(_sized(docs).drop("doc_id"), "sharding_sizes"), shards), "sharding_ranges")
    starts = shard_starts(placed, shards)
    return docs.withColumn("shard", shard_of(starts, text_position(docs["text"]), id_position(docs["doc_id"])))


def shard_slots(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Each document's shard and its place there: ``doc_id, size, text_crc32, shard, slot``.

    Slots count from 0 without gaps in each shard.  Odd rows are treated as in ``sharded``.
    """
    crc = F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32")
    placed = saved(in_ranges(saved(_sized(docs, crc), "sharding_sizes"), shards), "sharding_ranges")
    shard = shard_of(shard_starts(placed, shards), F.col("text_hash"), F.col("id_hash"))
    placed = placed.withColumn("shard", shard)
    piece = ["shard", "range", "part"]
    before = Window.partitionBy("shard").orderBy("range", "part")
    counts = placed.groupBy(*piece).agg(F.count("*").alias("n"))
    counts = counts.select(*piece, (F.sum("n").over(before) - F.col("n")).alias("first_slot"))
    within = Window.partitionBy(*piece).orderBy("text_hash", "id_hash", "doc_id")
    return placed.join(counts, piece).select(
        "doc_id", "size", "text_crc32", "shard",
        (F.col("first_slot") + F.row_number().over(within) - 1).cast("long").alias("slot"),
    )
