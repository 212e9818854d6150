"""Remove byte strings that an earlier document holds already.

Every window of ``length`` bytes is compared with all others, though only those that can be equal meet:
windows are sent where the least hash among their short substrings leads, which is the same for equal
windows.  Neighbouring windows mostly share it and travel together as one segment.  Little is sent of what
documents have in common, however often it is copied:

* the hashes alone are compared first, so that only segments whose hash several documents have go on;
* of these, digests are compared, which tells the segments that an earlier document holds as a whole;
* only where segments with one hash differ are their bytes sent, once for each content.  There all windows are
  hashed and sorted once, and the bytes of those with equal hashes are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.shingles import mixed
from sensorflow.llm.storage import saved

SHORT = 16
HASHES = "bucket int, n_hashes long, places binary"
SHARED = "doc_id long, mark int"
DIGESTS = "bucket int, n_segments long, places binary"
PACKED = "bucket int, n_segments long, places binary, data binary, n_bytes long"
RUNS = "doc_id long, text_hash int, begin int, end int"
COMPARED = f"{RUNS}, whole boolean"
_BATCH_BYTES = 16 << 20
_ZSTD = pa.Codec("zstd", compression_level=3)


def _raw(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def _packed(text: str | None) -> tuple[int, bytes]:
    raw = _raw(text)
    return len(raw), _ZSTD.compress(raw.tobytes(), asbytes=True)


def _compressed() -> Column:
    @F.pandas_udf("size int, data binary")
    def compressed(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_packed(text) for text in texts], columns=["size", "data"])

    return compressed


def _unpacked(size: int, data: bytes) -> np.ndarray:
    return np.frombuffer(_ZSTD.decompress(data, size, asbytes=True), np.uint8)


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - width + reach], values[width - reach :])


def segments(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and anchors of stretches whose windows share their least short substring."""
    grams, reach = data.astype(np.uint64) + np.uint64(1), 1
    while reach < SHORT:
        grams = mixed(grams[:-reach] * np.uint64(0x9E3779B97F4A7C15) + grams[reach:])
        reach *= 2
    least = sliding_least(grams, length - SHORT + 1)
    first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    last = np.append(first[1:], len(least))
    return first, last - 1 + length, least[first]


def _places(*columns: np.ndarray) -> bytes:
    """Integer columns, with bytes of the same weight side by side so that they compress well."""
    table = np.stack([c.astype("<i8") for c in columns])
    return _ZSTD.compress(table.view(np.uint8).reshape(-1, 8).T.tobytes(), asbytes=True)


def _read_places(places: bytes, columns: int, n: int) -> np.ndarray:
    """Columns of ``n`` integers, the first of them document ids given by their differences."""
    raw = np.frombuffer(_ZSTD.decompress(places, columns * 8 * n, asbytes=True), np.uint8)
    table = np.ascontiguousarray(raw.reshape(8, -1).T).view("<i8").reshape(columns, n)
    return np.concatenate([np.cumsum(table[:1], axis=1), table[1:]])


def _hash(anchors: np.ndarray) -> np.ndarray:
    """Half an anchor, which is enough: segments that meet by chance are still compared byte by byte."""
    return anchors.view(np.int64) >> 32


def _pack_hashes(docs: list[tuple], length: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """The anchors' hashes of some documents, one row for each bucket they go to."""
    found = [np.unique(segments(data, length)[2]) for _, data, *_ in docs]
    ids = np.repeat(np.array([d[0] for d in docs], np.int64), [len(f) for f in found])
    anchors = np.concatenate(found)
    bucket = (anchors % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    for a, b in zip(cuts, np.append(cuts[1:], len(order))):
        mine = order[a:b]
        places = _places(np.diff(ids[mine], prepend=0), _hash(anchors[mine]))
        yield pa.RecordBatch.from_arrays(
            [pa.array([int(bucket[mine[0]])], pa.int32()), pa.array([len(mine)], pa.int64()), pa.array([places])],
            names=["bucket", "n_hashes", "places"],
        )


def _shared_hashes(rows: list[dict]) -> pa.RecordBatch:
    """Hashes of a bucket that several documents have, with each of those."""
    ids, hashes = np.concatenate([_read_places(r["places"], 2, r["n_hashes"]) for r in rows], axis=1)
    order = np.argsort(hashes, kind="stable")
    ids, hashes = ids[order], hashes[order]
    first = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
    several = np.minimum.reduceat(ids, first) != np.maximum.reduceat(ids, first)
    kept = np.repeat(several, np.diff(np.append(first, len(ids))))
    return pa.RecordBatch.from_arrays([pa.array(ids[kept]), pa.array(hashes[kept].astype(np.int32))], names=["doc_id", "mark"])


def _pack_digests(docs: list[tuple], length: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Digests of the segments whose hash others have, one row for each bucket they go to."""
    columns: list[list[np.ndarray]] = [[] for _ in range(6)]
    for doc_id, data, hashes, text_hash in docs:
        begin, end, anchors = segments(data, length)
        kept = np.isin(_hash(anchors), hashes)
        begin, end, anchors = begin[kept], end[kept], anchors[kept]
        whole = data.tobytes()
        digests = b"".join(blake2b(whole[a:b], digest_size=8).digest() for a, b in zip(begin.tolist(), end.tolist()))
        same = [np.full(len(begin), x) for x in (doc_id, text_hash)]
        for column, values in zip(columns, (*same, begin, end - begin, anchors, np.frombuffer(digests, "<i8"))):
            column.append(values)
    ids, texts, begin, size, anchors, digests = map(np.concatenate, columns)
    bucket = (anchors % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    for a, b in zip(cuts, np.append(cuts[1:], len(order))):
        mine = order[a:b]
        places = _places(np.diff(ids[mine], prepend=0), begin[mine], size[mine], _hash(anchors[mine]), texts[mine], digests[mine])
        yield pa.RecordBatch.from_arrays(
            [pa.array([int(bucket[mine[0]])], pa.int32()), pa.array([len(mine)], pa.int64()), pa.array([places])],
            names=["bucket", "n_segments", "places"],
        )


def _groups(*columns: np.ndarray) -> np.ndarray:
    """Ascending numbers for sorted rows, equal where all columns are."""
    return np.cumsum(np.any([np.diff(c, prepend=c[:1]) != 0 for c in columns], axis=0))


def _compared(rows: list[dict]) -> pa.RecordBatch:
    """Segments of a bucket that an earlier document holds as a whole, and those whose bytes have to be compared."""
    ids, begin, size, anchors, texts, digests = np.concatenate(
        [_read_places(r["places"], 6, r["n_segments"]) for r in rows], axis=1)
    order = np.lexsort((ids, digests, size, anchors))
    ids, begin, size, anchors, texts, digests = (c[order] for c in (ids, begin, size, anchors, texts, digests))
    group, content = _groups(anchors), _groups(anchors, size, digests)
    first = np.flatnonzero(np.diff(content, prepend=-1))
    whole = ids > ids[first][content]
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    several = (np.minimum.reduceat(ids, starts) != np.maximum.reduceat(ids, starts)) & (
        np.bincount(group[first], minlength=len(starts)) > 1)
    kept = whole | several[group]
    columns = [ids, *(c.astype(np.int32) for c in (texts, begin, begin + size)), whole]
    return pa.RecordBatch.from_arrays([pa.array(c[kept]) for c in columns], names=["doc_id", "text_hash", "begin", "end", "whole"])


def _chosen_segments(data: np.ndarray, length: int, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    begin, end, anchors = segments(data, length)
    kept = np.isin(begin, begins)
    return begin[kept], end[kept], anchors[kept]


def _pack(docs: list[tuple], length: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """The segments of some documents that begin at given places, one row for each bucket they go to."""
    found = [(doc_id, data, *_chosen_segments(data, length, begins)) for doc_id, data, begins, _ in docs]
    ids = np.repeat([f[0] for f in found], [len(f[2]) for f in found]).astype(np.int64)
    texts = np.repeat([d[3] for d in docs], [len(f[2]) for f in found]).astype(np.int64)
    shifts = np.cumsum([0, *(len(f[1]) for f in found)])
    begin, end, anchors = (np.concatenate([f[i] for f in found]) for i in (2, 3, 4))
    shift = np.repeat(shifts[:-1], [len(f[2]) for f in found])
    data, lengths = np.concatenate([f[1] for f in found]), end - begin
    bucket = (anchors % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    for a, b in zip(cuts, np.append(cuts[1:], len(order))):
        mine = order[a:b]
        size = lengths[mine]
        at = np.repeat(begin[mine] + shift[mine] - np.cumsum(size) + size, size) + np.arange(size.sum())
        places = _places(np.diff(ids[mine], prepend=0), begin[mine], size, _hash(anchors[mine]), texts[mine])
        packed = _ZSTD.compress(data[at].tobytes(), asbytes=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array([int(bucket[mine[0]])], pa.int32()), pa.array([len(mine)], pa.int64()), pa.array([places]),
             pa.array([packed]), pa.array([int(size.sum())])],
            names=["bucket", "n_segments", "places", "data", "n_bytes"],
        )


def _ranks(data: np.ndarray, length: int) -> np.ndarray:
    """A number for each position, equal where the next ``length`` bytes are."""
    hashes, reach = data.astype(np.uint64) + np.uint64(1), 1
    while reach < length:
        step = min(reach, length - reach)
        hashes = mixed(hashes[:-step] * np.uint64(0x9E3779B97F4A7C15) + hashes[step:])
        reach += step
    _, first, rank = np.unique(hashes, return_index=True, return_inverse=True)
    # Eight bytes at a time, the last ones overlapping, against the first window of the same hash.
    eight = np.lib.stride_tricks.sliding_window_view(data, 8).copy().view("<u8").ravel()
    here, there = np.arange(len(rank)), first[rank]
    for at in [*range(0, length - 8, 8), length - 8]:
        if (eight[here + at] != eight[there + at]).any():
            return _ranks_by_doubling(data, length)
    return rank


def _ranks_by_doubling(data: np.ndarray, length: int) -> np.ndarray:
    """The same without hashes, for the rare case that two different windows have the same one."""
    rank, reach = data.astype(np.int64), 1
    while reach < length:
        step = min(reach, length - reach)
        pairs = rank[:-step] * (int(rank.max()) + 1) + rank[step:]
        rank, reach = np.unique(pairs, return_inverse=True)[1], reach + step
    return rank


def _repeats(rows: list[dict], length: int) -> pa.RecordBatch:
    """Stretches of a bucket's segments that an earlier document holds."""
    ids, begin, size, anchors, texts = np.concatenate(
        [_read_places(r["places"], 5, r["n_segments"]) for r in rows], axis=1)
    data = np.concatenate([np.frombuffer(_ZSTD.decompress(r["data"], r["n_bytes"]), np.uint8) for r in rows])
    at = np.cumsum(size, dtype=np.int64) - size
    order = np.lexsort((ids, anchors))
    group = np.cumsum(np.diff(anchors[order], prepend=anchors[order[:1]]) != 0)
    least, most = (f.reduceat(ids[order], np.flatnonzero(np.diff(group, prepend=-1))) for f in (np.minimum, np.maximum))
    kept = order[(least != most)[group]]
    found = [np.empty((0, 4), np.int64)]
    if len(kept):
        size, at, ids, begin, texts = size[kept].astype(np.int64), at[kept], ids[kept], begin[kept], texts[kept]
        here = np.cumsum(size) - size
        data = data[np.repeat(at - here, size) + np.arange(size.sum())]
        rank = _ranks(data, length)
        counts = size - length + 1
        window = np.repeat(here - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        owner, rank = np.repeat(np.arange(len(ids)), counts), rank[window]
        first = np.full(int(rank.max()) + 1, np.iinfo(np.int64).max)
        np.minimum.at(first, rank, ids[owner])
        again = np.flatnonzero(first[rank] < ids[owner])
        if len(again):
            breaks = np.flatnonzero((np.diff(again) != 1) | (np.diff(owner[again]) != 0))
            a, b = again[np.concatenate(([0], breaks + 1))], again[np.append(breaks, len(again) - 1)]
            position = begin[owner] + window - here[owner]
            found.append(np.stack([ids[owner[a]], texts[owner[a]], position[a], position[b] + length], axis=1))
    ids, *others = np.concatenate(found).T
    return pa.RecordBatch.from_arrays(
        [pa.array(ids), *(pa.array(c.astype(np.int32)) for c in others)], names=["doc_id", "text_hash", "begin", "end"])


def _in_batches(pack: Callable, length: int, buckets: int) -> Callable:
    """Apply ``pack`` to documents of ``doc_id, text_hash, size, data`` and, if there, ``marks``, many at a time."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0
        for batch in batches:
            marks = batch["marks"] if "marks" in batch.schema.names else [None] * batch.num_rows
            for doc_id, text_hash, size, data, known in zip(*(batch[c] for c in ("doc_id", "text_hash", "size", "data")), marks):
                if (known is not None and not known.is_valid) or size.as_py() < length:
                    continue
                known = None if known is None else known.values.to_numpy()
                waiting.append((doc_id.as_py(), _unpacked(size.as_py(), data.as_py()), known, text_hash.as_py()))
                held += size.as_py()
                if held >= _BATCH_BYTES:
                    yield from pack(waiting, length, buckets)
                    waiting, held = [], 0
        if waiting:
            yield from pack(waiting, length, buckets)

    return packed


def _by_bucket(packed: DataFrame, buckets: int, compare: Callable[[list[dict]], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``compare`` to all rows of each bucket."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[dict] = []
        for row in (r for batch in batches for r in batch.to_pylist()):
            if rows and rows[-1]["bucket"] != row["bucket"]:
                yield compare(rows)
                rows = []
            rows.append(row)
        if rows:
            yield compare(rows)

    return packed.repartition(buckets, "bucket").sortWithinPartitions("bucket").mapInArrow(compared, schema)


def _repeated_runs(texts: DataFrame, length: int, buckets: int | None) -> DataFrame:
    """Byte ranges ``doc_id, text_hash, begin, end`` covered by strings that also start in a document of smaller id.

    Ranges of a document may overlap.  ``buckets`` is the number of groups in which segments are compared;
    it should grow with the data and is four times the session's number of shuffle partitions unless given.
    """
    buckets = buckets or 4 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def packed(marks: DataFrame, pack: Callable, schema: str) -> DataFrame:
        marked = texts.join(marks.groupBy("doc_id").agg(F.collect_list("mark").alias("marks")), "doc_id")
        return marked.mapInArrow(_in_batches(pack, length, buckets), schema)

    hashes = texts.filter("doc_id is not null").mapInArrow(_in_batches(_pack_hashes, length, buckets), HASHES)
    # Each step is written before the next, so that the disk holds what one of them shuffles and not all.
    shared = saved(_by_bucket(hashes, buckets, _shared_hashes, SHARED), "shared_hashes")
    compared = saved(_by_bucket(packed(shared, _pack_digests, DIGESTS), buckets, _compared, COMPARED), "compared_segments")
    differing = compared.filter("not whole").select("doc_id", F.col("begin").alias("mark"))
    parts = _by_bucket(packed(differing, _pack, PACKED), buckets, lambda rows: _repeats(rows, length), RUNS)
    return compared.filter("whole").drop("whole").unionByName(saved(parts, "repeated_parts"))


def _texts(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, size, data``: the texts' bytes, compressed as they are shuffled."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("text_hash"),
                       _compressed()("text").alias("bytes")).select("doc_id", "text_hash", "bytes.*")


def _merged(begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Ranges as disjoint, separate runs in order."""
    order = np.argsort(begins, kind="stable")
    begins, reach = begins[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(np.concatenate(([True], begins[1:] > reach[:-1])))
    return np.stack([begins[new], reach[np.append(new[1:], len(begins)) - 1]], axis=1)


def _cut() -> Column:
    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(sizes: pd.Series, texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        rows = []
        for size, text, found in zip(sizes, texts, ranges):
            data = _unpacked(size, text)
            if found is None or not len(found):
                rows.append((len(data), 0, 0, data.tobytes()))
                continue
            found = np.asarray(found, np.int64)
            runs = _merged(found >> 32, found & 0xFFFFFFFF)
            keep = np.ones(len(data), bool)
            for a, b in runs:
                keep[a:b] = False
            rows.append((len(data), int((~keep).sum()), len(runs), data[keep].tobytes()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    return cut


def without_repeats(docs: DataFrame, length: int = 50, buckets: int | None = None) -> DataFrame:
    """Each document of ``doc_id, text`` without what an earlier one holds.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept``: sizes in UTF-8 bytes, the number of separate
    removed runs, and the remaining bytes.  A null text is empty.  Rows that share a doc_id don't count as
    earlier than each other; a row with a null doc_id stays whole and is compared with nothing.
    """
    texts = saved(_texts(docs), "packed_texts")
    span = F.shiftleft(F.col("begin").cast("long"), 32) + F.col("end")
    runs = _repeated_runs(texts, length, buckets).select("doc_id", "text_hash", span.alias("span")).groupBy("doc_id").agg(
        F.collect_list("span").alias("spans"), F.collect_list("text_hash").alias("owners"))
    # The hash tells texts with one doc_id apart.
    joined = texts.join(runs, "doc_id", "left")
    own = F.filter("spans", lambda _, i: F.get("owners", i) == F.col("text_hash"))
    return joined.withColumn("cut", _cut()("size", "data", own)).select("doc_id", "cut.*")
