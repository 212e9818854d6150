"""Find passages that documents share, word for word or nearly, wherever they stand in a text.

A document is read as hashes of runs of five words.  Under a hash function these form a Cartesian tree
whose root is the least, and every node is the min-hash of all stretches inside its span that contain it.
For stretches as long as the shortest passage, such a node is a compact window: one hash and the interval
of places where the stretches begin that have it as their min-hash, about one window in twenty words.

Windows whose node no other document has are left out.  The intervals of several hash functions are then
joined within each document:

* where all functions have a shared node, a stretch may stand word for word in another document, and
  stretches meet by their whole content;
* where any two functions have one outside such copies, stretches meet by both nodes, and what stands
  around them is compared run by run.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.components import components
from sensorflow.llm.pairs import STEP, _steps
from sensorflow.llm.shingles import mixed, shingles
from sensorflow.llm.storage import saved
from sensorflow.llm.substrings import sliding_least

RUN_OF_WORDS = 5
PLACE_BITS = 28
RUNS_AT_ONCE = 1 << 16  # of many short texts, searched for windows together
BLOCK = 1024  # places with the same nodes that are compared with as many others in one step
TEXT = ["doc", "version"]  # rows that share a doc_id differ in the hash of their text
WINDOWS = "doc long, version int, function int, node long, place int, first int, last int"
STRETCHES = "doc long, version int, start int, content long"
MEETINGS = "doc long, version int, place int, key long"
SURROUNDINGS = "key long, blocks int, own int, doc long, place int, begin int, earlier array<long>, runs array<int>"
PIECE = "start int, length int, other_start int, other_length int, common int"
PIECES = f"doc long, other long, {PIECE}"
PASSAGES = "array<struct<start:int,length:int,other_start:int,similarity:double>>"


def compact_windows(hashes: np.ndarray, text: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The place of each node that is the least of a stretch of ``width``, and where such stretches first and last begin.

    ``text`` tells the texts apart whose hashes follow one another; no stretch reaches from one into the next.
    """
    places = np.arange(len(hashes), dtype=np.uint64)
    mask = np.uint64((1 << PLACE_BITS) - 1)
    starts = np.flatnonzero(text[: len(text) - width + 1] == text[width - 1 :])
    least = (sliding_least((hashes & ~mask) | (places & mask), width)[starts] & mask).astype(np.int64)
    nodes, text = hashes[least], text[starts]  # in text that repeats itself, one window spans all stretches with equal nodes
    new = np.flatnonzero((nodes[1:] != nodes[:-1]) | (text[1:] != text[:-1])) + 1
    first, last = np.append(0, new), np.append(new, len(starts)) - 1
    return least[first], starts[first], starts[last]


def _table(columns: list[list[np.ndarray]], schema: str) -> Iterator[pa.RecordBatch]:
    """One batch of the given pieces of columns, if there are any."""
    if columns and columns[0]:
        kinds = {"long": pa.int64(), "int": pa.int32()}
        names, types = zip(*(field.split() for field in schema.split(", ")))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(c).astype(np.int64), pa.int64()).cast(kinds[t]) for c, t in zip(columns, types)], names=names)


def _windows(batches: Iterator[pa.RecordBatch], width: int, functions: int) -> Iterator[pa.RecordBatch]:
    salts = np.random.default_rng(1).integers(1, 2**63, functions, dtype=np.uint64)

    def windows(texts: list[tuple[int, int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        doc, version = (np.array(c, np.int64) for c in list(zip(*texts))[:2])
        length = np.array([len(runs) for *_, runs in texts])
        begin, text = np.cumsum(length) - length, np.repeat(np.arange(len(texts)), length)
        runs = np.concatenate([runs for *_, runs in texts])
        columns: list[list[np.ndarray]] = [[] for _ in range(7)]
        for function, salt in enumerate(salts):
            hashes = mixed(runs ^ salt)
            at, first, last = compact_windows(hashes, text, width)
            own, start = text[at], begin[text[at]]
            for column, values in zip(columns, (doc[own], version[own], np.full(len(at), function), hashes[at].view(np.int64),
                                                at - start, first - start, last - start)):
                column.append(values)
        yield from _table(columns, WINDOWS)

    for batch in batches:
        waiting, held = [], 0
        for doc, version, text in zip(batch["doc"].to_pylist(), batch["version"].to_pylist(), batch["text"]):
            runs = shingles(text.as_py(), RUN_OF_WORDS)
            if len(runs) >= width:
                waiting.append((doc, version, runs))
                held += len(runs)
            if held >= RUNS_AT_ONCE:
                yield from windows(waiting)
                waiting, held = [], 0
        if waiting:
            yield from windows(waiting)


def _lists(column: pa.Array) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Where each row's list of structs begins, and ends, in the fields of all."""
    fields = {f.name: column.values.field(i).to_numpy(zero_copy_only=False) for i, f in enumerate(column.type.value_type)}
    return column.offsets.to_numpy(), fields


def _window_at(function: np.ndarray, first: np.ndarray, last: np.ndarray, functions: int) -> np.ndarray:
    """For each function and place where a stretch may begin, the number of the window there, or -1."""
    at = np.full((functions, int(last.max(initial=-1)) + 1), -1)
    length = last.astype(np.int64) - first + 1
    places = np.repeat(first - np.cumsum(length) + length, length) + np.arange(length.sum())
    at[np.repeat(function, length), places] = np.repeat(np.arange(len(first)), length)
    return at


def _stretches(batches: Iterator[pa.RecordBatch], width: int, functions: int) -> Iterator[pa.RecordBatch]:
    """The content of each stretch whose min-hashes other documents have too, under every function."""
    for batch in batches:
        columns: list[list[np.ndarray]] = [[] for _ in range(4)]
        offsets, w = _lists(batch["windows"])
        for doc, version, text, a, b in zip(*(batch[c].to_pylist() for c in TEXT), batch["text"], offsets, offsets[1:]):
            at = _window_at(*(w[c][a:b] for c in ("function", "first", "last")), functions)
            starts = np.flatnonzero((at >= 0).all(axis=0))
            if len(starts):
                runs = mixed(shingles(text.as_py(), RUN_OF_WORDS))
                sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(runs, dtype=np.uint64)))
                content = mixed((sums[starts + width] - sums[starts]) ^ mixed(runs[starts]))
                same = [np.full(len(starts), x) for x in (doc, version)]
                for column, values in zip(columns, (*same, starts, content.view(np.int64))):
                    column.append(values)
        yield from _table(columns, STRETCHES)


def _copies(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Stretches that overlap and continue in the same other document, as one piece each.

    Where a text repeats the same few words, the earliest place of a stretch falls back again and again by the words that
    repeat; that continues the piece, too.
    """
    for batch in batches:
        offsets, copies = _lists(batch["copies"])
        doc = np.repeat(batch["doc"].to_numpy(), np.diff(offsets))
        if not len(doc):
            continue
        row = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
        start, other, other_start = (copies[c][offsets[0] : offsets[-1]] for c in ("start", "other", "other_start"))
        order = np.lexsort((start, other, row))
        doc, row, start, other, other_start = (x[order] for x in (doc, row, start, other, other_start))
        ahead = np.diff(start)
        back = ahead - np.diff(other_start)
        onward = (np.diff(row) == 0) & (np.diff(other) == 0) & (back >= 0) & (back <= width - ahead)
        first, last = np.flatnonzero(np.append(True, ~onward)), np.flatnonzero(np.append(~onward, True))
        length = start[last] - start[first] + width
        yield from _table([[c] for c in (doc[first], other[first], start[first], length, other_start[first], length, length)], PIECES)


def _meetings(batches: Iterator[pa.RecordBatch], width: int, functions: int) -> Iterator[pa.RecordBatch]:
    """A key for every two nodes of different functions that are min-hashes of one stretch, outside copied words."""
    one, two = np.array(list(combinations(range(functions), 2))).T
    for batch in batches:
        columns: list[list[np.ndarray]] = [[] for _ in range(4)]
        offsets, w = _lists(batch["windows"])
        for doc, version, copied, a, b in zip(*(batch[c].to_pylist() for c in TEXT), batch["copied"], offsets, offsets[1:]):
            function, node, place, first, last = (w[c][a:b] for c in ("function", "node", "place", "first", "last"))
            if copied.is_valid:
                starts = copied.values.to_numpy()
                change = np.zeros(max(int(place.max()), int(starts.max(initial=0)) + width) + 1, np.int64)
                np.add.at(change, starts, 1)
                np.add.at(change, starts + width, -1)
                own = np.cumsum(change)[place] == 0
                function, node, place, first, last = (x[own] for x in (function, node, place, first, last))
            if not len(node):
                continue
            at = _window_at(function, first, last, functions)[:, np.unique(first)]  # two windows that meet do so where one begins
            both = (at[one] >= 0) & (at[two] >= 0)
            cells = np.unique(at[one][both] * len(node) + at[two][both])
            if len(cells):
                nodes, i, j = node.view(np.uint64), cells // len(node), cells % len(node)
                keys = mixed(nodes[i] ^ mixed(nodes[j]))
                same = [np.full(len(cells), x) for x in (doc, version)]
                for column, values in zip(columns, (*same, place[i], keys.view(np.int64))):
                    column.append(values)
        yield from _table(columns, MEETINGS)


def _surroundings(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """The runs up to two stretches before and after each place, shortened to 32 bits, and the smaller keys close by."""
    for batch in batches:
        rows = []
        offsets, places = _lists(batch["places"])
        for doc, text, a, b in zip(batch["doc"].to_pylist(), batch["text"], offsets, offsets[1:]):
            runs = shingles(text.as_py(), RUN_OF_WORDS).astype(np.uint32).view(np.int32)
            order = a + np.argsort(places["place"][a:b], kind="stable")
            key, blocks, own, place = (places[c][order] for c in ("key", "blocks", "own", "place"))
            low, high = np.searchsorted(place, place - width, "right"), np.searchsorted(place, place + width)
            for k, n, o, p, i, j in zip(*(x.tolist() for x in (key, blocks, own, place, low, high))):
                begin, near = max(0, p - 2 * width), key[i:j]
                rows.append((k, n, o, doc, p, begin, near[near < k], runs[begin : p + 2 * width]))
        if rows:
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32())]
            names = ["key", "blocks", "own", "doc", "place", "begin", "earlier", "runs"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)


def _least_common(width: int, similarity: float) -> int:
    """How many runs two alike pieces have in common at least."""
    return int(np.ceil(2 * width * similarity / (1 + similarity) - 1e-9))


def alike_piece(own: np.ndarray, other: np.ndarray, width: int, similarity: float) -> tuple[int, int, int, int, int] | None:
    """The longest piece of ``own`` that is alike to one of ``other``, each at least ``width`` runs, as ``PIECE``.

    Pieces are alike if the runs they have in common are ``similarity`` of all their runs.
    """
    return _alike_piece(np.unique(own, return_index=True), np.unique(other, return_index=True), len(own), len(other), width, similarity)


def _alike_piece(own: tuple, other: tuple, end: int, other_end: int, width: int, similarity: float) -> tuple[int, ...] | None:
    """The same for the distinct runs of two texts, in order, with the first place of each."""
    at = np.minimum(np.searchsorted(own[0], other[0]), len(own[0]) - 1)
    match = own[0][at] == other[0]
    here, there = own[1][at[match]], other[1][match]
    least = _least_common(width, similarity)
    if len(here) < least or min(end, other_end) < width:
        return None
    order = np.argsort(here)
    here, there = here[order], there[order]
    # Only pieces with enough matches: from each of the first ones to each of the last.
    first, last = slice(0, len(here) - least + 1), slice(least - 1, None)
    common = np.arange(least, len(here) + 1)[None, :] - np.arange(len(here) - least + 1)[:, None]
    length, other_length = (x[None, last] - x[first, None] + 1 for x in (here, there))
    # A piece may end up to the missing runs beyond those that match.
    alike = common * (1 + similarity) >= similarity * (np.maximum(length, width) + np.maximum(other_length, width)) - 1e-9
    alike &= (common >= least) & (common <= other_length)
    if not alike.any():
        return None
    a, b = np.unravel_index(np.argmax(np.where(alike, common, 0)), alike.shape)
    start, size = _widened(int(here[a]), int(length[a, b]), width, end)
    other_start, other_size = _widened(int(there[a]), int(other_length[a, b]), width, other_end)
    return start, size, other_start, other_size, int(common[a, b])


def _widened(start: int, length: int, width: int, end: int) -> tuple[int, int]:
    """A piece made at least ``width`` long, inside a text that ends at ``end``."""
    length = max(length, width)
    return max(0, min(start, end - length)), length


def _share(runs: list[np.ndarray], least: int) -> np.ndarray:
    """Which two lists have at least ``least`` values in common."""
    sets = [np.unique(r) for r in runs]
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, code, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    full = np.bincount(owner[times[code] > 1], minlength=len(sets)) >= least
    chosen = full[owner] & (times[code] > 1)
    common = np.zeros((len(sets), len(sets)), np.float32)
    codes, code = np.unique(code[chosen], return_inverse=True)
    for begin in range(0, len(codes), 4096):
        part = (code >= begin) & (code < begin + 4096)
        presence = np.zeros((len(sets), min(4096, len(codes) - begin)), np.float32)
        presence[owner[chosen][part], code[part] - begin] = 1
        common += presence @ presence.T
    return common >= least


def _kinds(runs: list[np.ndarray]) -> np.ndarray:
    """Equal numbers for surroundings that match any other one in the same way: their runs that others have are equal."""
    _, code, times = np.unique(np.concatenate(runs), return_inverse=True, return_counts=True)
    seen = np.where(times[code] > 1, code, -1)
    kinds: dict[bytes, int] = {}
    return np.array([kinds.setdefault(part.tobytes(), len(kinds)) for part in np.split(seen, np.cumsum([len(r) for r in runs])[:-1])])


def _links(step: pa.Table, width: int, similarity: float) -> Iterator[tuple[int, ...]]:
    """Alike pieces around the places of a step: as many as it takes to connect all places that are alike, directly or not."""
    step = step.sort_by([("doc", "ascending"), ("place", "ascending")])
    runs, earlier = ([r.values.to_numpy() for r in step[c]] for c in ("runs", "earlier"))
    doc, begin, own = (step[c].to_numpy() for c in ("doc", "begin", "own"))
    low, high = step["low"][0].as_py(), step["high"][0].as_py()
    alike = (doc[:, None] != doc) & (((own[:, None] == low) & (own == high)) | ((own[:, None] == high) & (own == low)))
    alike &= ~_share(earlier, 1)  # these two meet under the other key
    if not alike.any():
        return
    if len(runs) > 2:
        alike &= _share(runs, _least_common(width, similarity))
    kind = _kinds(runs) if len(runs) > 2 else np.arange(2)
    distinct: dict[int, tuple] = {}
    known: dict[tuple[int, int], tuple[int, ...] | None] = {}
    group = np.arange(len(runs))
    for i in range(1, len(runs)):
        for j in np.flatnonzero(alike[i, :i]).tolist():
            if group[i] == group[j]:
                continue
            pair = int(kind[i]), int(kind[j])
            if pair not in known:
                for k in (i, j):
                    if k not in distinct:
                        distinct[k] = np.unique(runs[k], return_index=True)
                known[pair] = _alike_piece(distinct[i], distinct[j], len(runs[i]), len(runs[j]), width, similarity)
            if (piece := known[pair]) is not None:
                group[group == group[i]] = group[j]
                start, length, other_start, other_length, common = piece
                yield int(doc[i]), int(doc[j]), start + int(begin[i]), length, other_start + int(begin[j]), other_length, common


def _linked(batches: Iterator[pa.RecordBatch], width: int, similarity: float) -> Iterator[pa.RecordBatch]:
    for step in _steps(batches):
        for links in batched(_links(step, width, similarity), 1 << 16):
            yield from _table([[np.array(c)] for c in zip(*links)], PIECES)


def joined_pieces(pieces: list[tuple[int, int, int, int, int]], similarity: float) -> list[tuple[int, int, int, float]]:
    """Pieces that two texts share, those joined that are alike together: ``start, length, other_start, similarity``.

    Of pieces that cover the same words the one with most in common stays.  Words copied from two places of the other text
    may overlap by more, as each of these pieces has words that the other lacks.
    """
    apart: list[tuple[int, int, int, int, int]] = []
    for piece in sorted(pieces, key=lambda p: (-p[4], p)):
        for k in apart:
            copied = piece[1] == piece[3] == piece[4] and k[1] == k[3] == k[4]
            if min(piece[0] + piece[1], k[0] + k[1]) - max(piece[0], k[0]) > (piece[1] - 1 if copied else piece[1] // 2):
                break
        else:
            apart.append(piece)
    joined: list[tuple[int, int, int, int, int]] = []
    for piece in sorted(apart):
        if joined:
            start, length, other_start, other_length, common = joined[-1]
            size, other_size = piece[0] + piece[1] - start, piece[2] + piece[3] - other_start
            together = common + piece[4] - max(0, start + length - piece[0])
            if piece[2] > other_start and size >= length and other_size >= other_length and (
                    together >= similarity * (size + other_size - together)):
                joined[-1] = start, size, other_start, other_size, together
                continue
        joined.append(piece)
    return [(s, n, o, min(1.0, common / (n + m - common))) for s, n, o, m, common in joined]


def _joined(similarity: float) -> Column:
    @F.pandas_udf(PASSAGES)
    def joined(pieces: pd.Series) -> pd.Series:
        fields = ("start", "length", "other_start", "similarity")
        return pd.Series([
            [dict(zip(fields, (s, n + RUN_OF_WORDS - 1, o, alike)))
             for s, n, o, alike in joined_pieces([tuple(p.values()) for p in found], similarity)]
            for found in pieces
        ], dtype=object)

    return joined


def _shared(rows: DataFrame, key: str) -> DataFrame:
    """Values of ``key`` that several documents have, with the first place of each and their number."""
    return rows.groupBy(key).agg(
        F.min("doc").alias("least"), F.max("doc").alias("greatest"), F.count("*").alias("n")
    ).filter("least != greatest")


def _copied(texts: DataFrame, windows: DataFrame, width: int, functions: int) -> DataFrame:
    """``doc, version, copies``: where stretches begin that an earlier document has, and where in the earliest one."""
    stretches = saved(texts.join(windows, TEXT).select(*TEXT, "text", "windows").mapInArrow(
        lambda batches: _stretches(batches, width, functions), STRETCHES), "passage_stretches")
    earliest = stretches.groupBy("content").agg(
        F.min(F.struct("doc", "start")).alias("earliest"), F.max("doc").alias("greatest")
    ).filter("earliest.doc != greatest").select("content", "earliest")
    copy = F.struct("start", F.col("earliest.doc").alias("other"), F.col("earliest.start").alias("other_start"))
    return stretches.join(earliest, "content").filter("doc != earliest.doc").groupBy(*TEXT).agg(
        F.collect_set(copy).alias("copies"))


def _nearly_copied(texts: DataFrame, meetings: DataFrame, width: int, similarity: float) -> DataFrame:
    """``PIECES`` around the places that meet under a key."""
    groups = saved(meetings.groupBy("key").agg(
        F.min(F.struct("doc", "place")).alias("a"), F.max(F.struct("doc", "place")).alias("b"), F.count("*").alias("n")
    ).filter("a.doc != b.doc"), "passage_groups")
    # Two places alone together under several keys, or two texts at one distance, need to meet once.
    couples = groups.filter("n = 2").groupBy("a.doc", "b.doc", F.floor((F.col("a.place") - F.col("b.place")) / width),
                                             F.floor(F.col("b.place") / width)).agg(F.min("key").alias("key"))
    groups = groups.filter("n > 2").select("key", "n").unionByName(couples.select("key", F.lit(2).cast("long").alias("n")))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")
    own = F.pmod(F.xxhash64("doc", "place"), "blocks").cast("int").alias("own")
    places = meetings.join(groups.select("key", blocks), "key").groupBy(*TEXT).agg(
        F.collect_set(F.struct("key", "blocks", own, "place")).alias("places"))
    around = texts.join(places, TEXT).select("doc", "text", "places").mapInArrow(
        lambda batches: _surroundings(batches, width), SURROUNDINGS)
    steps = around.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        F.lit(0).alias("table"), "key", F.least("own", "block").alias("low"), F.greatest("own", "block").alias("high"),
        "own", "doc", "place", "begin", "earlier", "runs")
    return steps.repartition(*STEP).sortWithinPartitions(*STEP).mapInArrow(
        lambda batches: _linked(batches, width, similarity), PIECES)


def shared_passages(docs: DataFrame, words: int = 50, similarity: float = 0.8, functions: int = 4) -> DataFrame:
    """Passages of at least ``words`` words that documents of ``doc_id, text`` share.

    Returns a row per passage: ``doc_id, start, length, other_doc_id, other_start, similarity, class_id``, in words;
    ``other_doc_id`` is the smaller id.  Words that an earlier document has, too, are paired with the earliest
    one that has them only, which stands for them in all other comparisons.  Of passages that are nearly equal as many
    pairs are returned as connect them all, so that their number grows with the documents and not with the pairs.
    ``class_id`` is the smallest id of all documents connected by passages.  Passages are alike if the runs of
    five words they have in common are ``similarity`` of all their runs.

    Null and shorter texts share nothing.  Rows with a null doc_id are left out.  Rows that share a doc_id
    count as one document: what they share with each other isn't returned.  Other columns are ignored.
    """
    width = words - RUN_OF_WORDS + 1
    texts = docs.filter("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long").alias("doc"), F.hash("text").alias("version"), "text")
    windows = saved(texts.mapInArrow(lambda batches: _windows(batches, width, functions), WINDOWS), "passage_windows")
    shared = saved(windows.join(_shared(windows, "node").select("node"), "node").groupBy(*TEXT).agg(
        F.collect_set(F.struct("function", "node", "place", "first", "last")).alias("windows")), "shared_windows")
    copied = saved(_copied(texts, shared, width, functions), "copied_stretches")
    copies = copied.mapInArrow(lambda batches: _copies(batches, width), PIECES)
    starts = copied.select(*TEXT, F.col("copies.start").alias("copied"))
    meetings = saved(shared.join(starts, TEXT, "left").select(*TEXT, "windows", "copied").mapInArrow(
        lambda batches: _meetings(batches, width, functions), MEETINGS).distinct(), "passage_meetings")
    pieces = saved(copies.unionByName(_nearly_copied(texts, meetings, width, similarity)), "shared_pieces")
    classes = components(pieces.select(F.col("doc").alias("a"), F.col("other").alias("b")))
    piece = F.struct("start", "length", "other_start", "other_length", "common")
    found = pieces.groupBy("doc", "other").agg(F.collect_set(piece).alias("pieces"))
    return found.select("doc", "other", F.explode(_joined(similarity)("pieces")).alias("p")).join(
        classes.select(F.col("node").alias("doc"), F.col("component").alias("class_id")), "doc"
    ).select(F.col("doc").alias("doc_id"), "p.start", "p.length", F.col("other").alias("other_doc_id"), "p.other_start",
             "p.similarity", "class_id")
