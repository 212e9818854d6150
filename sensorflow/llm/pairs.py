"""Compare items that share a hash key in any of several tables, without listing pairs as rows.

Items of a large group are dealt into blocks, and every two blocks meet in one step, so no step holds
more than two blocks.  A pair that shares keys in several tables is compared in the first of them only.
What comes out is counted per item, with enough links to keep connected items together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.components import components
from sensorflow.llm.storage import saved

BLOCK = 512
STEP = ["table", "key", "low", "high"]
FOUND = "item long, links long, root long"

# Of items given by their values and offsets: which of the pairs (left, right) are alike.
Alike = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def steps_of_items(keyed: DataFrame) -> DataFrame:
    """The steps in which each item of ``item, keys, ...`` meets others, as an array ``steps``.

    ``keys`` has one hash per table.  Items that share no key are left out.
    """
    entries = keyed.select("item", F.posexplode("keys").alias("table", "key"))
    groups = entries.groupBy("table", "key").agg(
        F.count("*").alias("n"), F.min("item").alias("first"), F.max("item").alias("last")
    ).filter("n > 1")
    # Two items alone together in several tables need to meet once.
    couples = groups.filter("n = 2").groupBy("first", "last").agg(F.min(F.struct("table", "key")).alias("at"))
    groups = groups.filter("n > 2").select("table", "key", "n").unionByName(
        couples.select("at.table", "at.key", F.lit(2).cast("long").alias("n"))
    )
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    placed = entries.join(groups, ["table", "key"]).withColumn("blocks", blocks).withColumn(
        "own", F.pmod(F.xxhash64("item"), "blocks").cast("int")
    )
    meetings = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(
            "table", "key", F.least("own", other).alias("low"), F.greatest("own", other).alias("high"), "own"
        ),
    )
    steps = placed.groupBy("item").agg(F.flatten(F.collect_list(meetings)).alias("steps"))
    return keyed.join(steps, "item")


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each step, from batches sorted by step."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch[c].to_numpy().astype(np.int64) for c in STEP])
        cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1), batch.num_rows]
        if waiting and [waiting[-1][c][-1].as_py() for c in STEP] != keys[:, 0].tolist():
            yield pa.Table.from_batches(waiting)
            waiting = []
        for begin, end in zip(cuts, cuts[1:]):
            waiting.append(batch.slice(begin, end - begin))
            if end < batch.num_rows:
                yield pa.Table.from_batches(waiting)
                waiting = []
    if waiting:
        yield pa.Table.from_batches(waiting)


def _lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    column = column.combine_chunks()
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    offsets = column.offsets.to_numpy()
    return column.values.to_numpy(zero_copy_only=False), offsets


def _roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The first of the items that each is connected to."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, left, least)
        np.minimum.at(new, right, least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _meet(step: pa.Table, alike: Alike) -> pa.RecordBatch | None:
    items, copies, own = (step[c].to_numpy() for c in ("item", "copies", "own"))
    table, low, high = (step[c][0].as_py() for c in ("table", "low", "high"))
    keys = _lists(step["keys"])
    keys = keys[0][keys[1][0] : keys[1][-1]].reshape(len(items), -1)
    rows, columns = np.flatnonzero(own == low), np.flatnonzero(own == high)
    new = np.ones((len(rows), len(columns)), bool)
    for earlier in range(table):
        new &= keys[rows, earlier][:, None] != keys[columns, earlier][None, :]
    left, right = np.nonzero(new)
    left, right = rows[left], columns[right]
    once = (left < right) | (low != high)
    left, right = left[once], right[once]
    if not len(left):
        return None
    found = alike(*_lists(step["values"]), left, right)
    left, right = left[found], right[found]
    links = np.bincount(left, copies[right], len(items)) + np.bincount(right, copies[left], len(items))
    order = np.argsort(items, kind="stable")
    place = np.argsort(order)
    root = items[order][_roots(len(items), place[left], place[right])[place]]
    linked = links > 0
    return pa.RecordBatch.from_arrays(
        [pa.array(items[linked], pa.int64()), pa.array(links[linked].astype(np.int64)), pa.array(root[linked], pa.int64())],
        names=["item", "links", "root"],
    )


def linked_items(members: DataFrame, alike: Alike) -> DataFrame:
    """``item, links, component`` of the items that are like another.

    ``members`` has ``item, copies, keys, steps, values``.  ``links`` counts the copies of each item alike.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step in _steps(batches):
            if (found := _meet(step, alike)) is not None:
                yield found

    met = members.select("item", "copies", "keys", "values", F.explode("steps").alias("step")).select(
        "step.*", "item", "copies", "keys", "values"
    )
    found = saved(met.repartition(*STEP).sortWithinPartitions(*STEP).mapInArrow(compare, FOUND), "found_links")
    classes = components(found.select(F.col("item").alias("a"), F.col("root").alias("b")))
    return found.groupBy("item").agg(F.sum("links").alias("links")).join(
        classes.withColumnRenamed("node", "item"), "item"
    )


def by_document(copies: DataFrame, linked: DataFrame) -> DataFrame:
    """Results of every document of ``doc, item, copies``: ``doc, links, component``.

    ``item`` is the smallest of a document's exact copies; they count as links.
    """
    return copies.join(linked, "item", "left").select(
        "doc",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.coalesce("component", "item").alias("component"),
    )
