"""Mix sources to target weights by pivotal dependent rounding, in DataFrame functions only.

Every document of a source is wanted the same fractional number of times, its source's target
divided by its source's size.  The whole part is certain.  The fractional parts are rounded
together: two documents exchange expected words at random until one of them is decided, so a
source's total stays what it was while each document keeps its own chance.  Bounded groups of
documents are folded in parallel and leave one undecided document each; those are grouped
again, until one is left per source.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.llm.storage import saved

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words between spaces, tabs and line breaks; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sources: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.0, max_repeats: int = 3
) -> DataFrame:
    """Add ``target``, the words to take from each source, to ``source, source_size``.

    Weights repeat over the sources in code point order, null last.  ``share`` of all words is
    divided by weight; a source stops at ``max_repeats`` times its size and what it can't give
    goes to the others by weight, until none is above its limit.
    """
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    ranked = sources.withColumn("weight", weight.cast("double")).withColumn(
        "limit", F.col("source_size") * float(max_repeats)
    )
    # Sources reach their limits in the order of limit / weight, so one pass finds the level at which
    # the rest share what is left.
    filling = everything.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    given = F.coalesce(F.sum("limit").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    waiting = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    levels = ranked.withColumn("level", (share * F.sum("source_size").over(everything) - given) / waiting)
    open_level = F.max(F.when(F.col("limit") > F.col("level") * F.col("weight"), F.col("level"))).over(everything)
    return levels.withColumn("open_level", open_level).select(
        "source",
        "source_size",
        F.least(F.col("limit"), F.coalesce(F.col("open_level") * F.col("weight"), F.col("limit"))).alias("target"),
    )


def _decided(member: Column, extra: int | Column) -> Column:
    extra = F.lit(extra) if isinstance(extra, int) else extra
    return F.struct(member["size"].alias("size"), member["item"].alias("item"), extra.alias("extra"))


def _exchange(left: Column, right: Column, seed: int) -> Column:
    """One pivotal step: the document that is decided, and the one that carries on.

    ``words`` is what is expected of a document so far, between none and its ``size``.
    """
    up = F.least(left["size"] - left["words"], right["words"])
    down = F.least(left["words"], right["size"] - right["words"])
    chance = F.pmod(F.xxhash64(F.lit(seed), left["item"], right["item"]), F.lit(1 << 30)) / float(1 << 30)

    def outcome(left_full: bool, moved: Column) -> Column:
        left_done = moved >= (left["size"] - left["words"] if left_full else left["words"])
        rest = right["words"] - moved if left_full else right["words"] + moved
        kept = left["words"] + moved if left_full else left["words"] - moved
        return F.when(
            left_done,
            F.struct(
                _decided(left, int(left_full)).alias("done"),
                F.struct(right["size"].alias("size"), right["item"].alias("item"), rest.alias("words")).alias("open"),
            ),
        ).otherwise(
            F.struct(
                _decided(right, int(not left_full)).alias("done"),
                F.struct(left["size"].alias("size"), left["item"].alias("item"), kept.alias("words")).alias("open"),
            )
        )

    return F.when(chance * (up + down) < down, outcome(True, up)).otherwise(outcome(False, down))


def _fold(members: Column, seed: int) -> Column:
    """Exchange through a sorted array of documents: ``done`` decisions and the one left ``open``."""
    first = F.struct(
        F.slice(F.transform(members, lambda m: _decided(m, 0)), 1, 0).alias("done"),
        members[0].alias("open"),
    )

    def step(state: Column, member: Column) -> Column:
        result = _exchange(state["open"], member, seed)
        return F.struct(F.concat(state["done"], F.array(result["done"])).alias("done"), result["open"].alias("open"))

    return F.aggregate(F.slice(members, 2, F.size(members)), first, step)


def _settle(state: Column) -> Column:
    """Decide a source's last open document, and change decisions of its group that bring the total nearer."""
    last = state["open"]
    extra = F.when(last["words"] * 2 >= last["size"], 1).otherwise(0)
    decided = F.sort_array(F.concat(state["done"], F.array(_decided(last, extra))), asc=False)
    start = F.struct((last["words"] - extra * last["size"]).alias("missing"), F.slice(decided, 1, 0).alias("done"))

    def step(sofar: Column, d: Column) -> Column:
        change = (
            F.when((d["extra"] == 0) & (sofar["missing"] * 2 > d["size"]), 1)
            .when((d["extra"] == 1) & (sofar["missing"] * -2 > d["size"]), -1)
            .otherwise(0)
        )
        return F.struct(
            (sofar["missing"] - change * d["size"]).alias("missing"),
            F.concat(sofar["done"], F.array(_decided(d, d["extra"] + change))).alias("done"),
        )

    return F.aggregate(decided, start, step)["done"]


def round_together(items: DataFrame, largest: int, seed: int = 1, group: int = 64) -> DataFrame:
    """Decide for each of ``source, item, size, words`` whether it is taken once more (``extra``).

    ``largest`` is the number of items of the largest source.  A source's taken sizes add up to its
    expected words but for what no change in its last group can mend.
    """
    parts, decided, level = max(1, math.ceil(largest / group)), [], 0
    while True:
        level += 1
        bucket = F.pmod(F.xxhash64(F.lit(seed + level), "item"), F.lit(parts))
        # Larger documents come first in a group, so smaller ones settle what those leave open.
        folded = (
            items.withColumn("bucket", bucket)
            .groupBy("source", "bucket")
            .agg(F.sort_array(F.collect_list(F.struct("size", "item", "words")), asc=False).alias("members"))
            .select("source", _fold(F.col("members"), seed + level).alias("state"))
        )
        if parts == 1:
            decided.append(folded.select("source", _settle(F.col("state")).alias("done")))
            break
        folded = saved(folded, "mixing_level")
        decided.append(folded.select("source", "state.done"))
        items = folded.select("source", "state.open.item", "state.open.size", "state.open.words")
        parts = math.ceil(parts / group)
    done = reduce(DataFrame.unionByName, decided)
    return done.select("source", F.explode("done").alias("d")).select("source", "d.item", "d.extra")


def copies_to_take(
    docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.0, max_repeats: int = 3, seed: int = 1
) -> DataFrame:
    """How often the mix takes each document of ``doc_id, source, text``.

    Returns ``doc_id, source, size, source_size, target, copies``, one row per document.  Rows that
    repeat a doc_id and source are decided together and each gets the same number of copies; null is
    an id and a source like any other.  Documents without words are never taken.  An empty table gives
    an empty result.  Columns other than the three are ignored.
    """
    sized = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mixing_sizes")
    items = sized.groupBy("doc_id", "source").agg(F.sum("size").alias("item_size"))
    sources = items.groupBy("source").agg(F.sum("item_size").alias("source_size"), F.count("*").alias("n"))
    targets = saved(
        source_targets(sources, weights, share, max_repeats).join(
            sources.select(F.col("source").alias("same"), "n"), F.col("source").eqNullSafe(F.col("same"))
        ).drop("same"),
        "mixing_targets",
    )
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rated = items.join(targets.withColumnRenamed("source", "same"), F.col("source").eqNullSafe(F.col("same"))).select(
        "doc_id", "source", "item_size", "source_size", "target",
        F.floor(rate).alias("whole"), (rate - F.floor(rate)).alias("part"),
    )
    largest = targets.agg(F.max("n")).first()[0] or 1
    open_items = rated.filter("item_size > 0 and part > 0").select(
        "source",
        F.struct("doc_id").alias("item"),
        F.col("item_size").cast("double").alias("size"),
        (F.col("part") * F.col("item_size")).alias("words"),
    )
    extra = round_together(open_items, largest, seed).select(
        F.col("source").alias("same"), F.col("item.doc_id").alias("same_id"), "extra"
    )
    decided = rated.join(
        extra, F.col("source").eqNullSafe(F.col("same")) & F.col("doc_id").eqNullSafe(F.col("same_id")), "left"
    ).select(
        F.col("doc_id").alias("same_id"), F.col("source").alias("same"), "source_size", "target",
        (F.col("whole") + F.coalesce("extra", F.lit(0))).cast("int").alias("copies"),
    )
    return sized.join(
        decided, F.col("source").eqNullSafe(F.col("same")) & F.col("doc_id").eqNullSafe(F.col("same_id"))
    ).select("doc_id", "source", "size", "source_size", "target", F.when(F.col("size") > 0, F.col("copies")).otherwise(0).alias("copies"))


def mixed(docs: DataFrame, **settings) -> DataFrame:
    """The documents of the mix: each row as often as it is taken, with all its columns.

    Settings are those of ``copies_to_take``, which also says what odd rows give.
    """
    copies = (
        copies_to_take(docs, **settings)
        .filter("copies > 0")
        .select(F.struct("doc_id", "source").alias("__taken"), "copies")
        .groupBy("__taken").agg(F.max("copies").alias("__copies"))
    )
    taken = docs.join(
        copies,
        docs["doc_id"].eqNullSafe(copies["__taken"]["doc_id"]) & docs["source"].eqNullSafe(copies["__taken"]["source"]),
    ).filter(word_count(docs["text"]) > 0)
    return taken.withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies"))).select(*[docs[c] for c in docs.columns])
