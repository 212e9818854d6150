"""Encode texts to token ids and keep the ids as blocks of 64-bit words, several ids to a word.

A word's top four bits select how many ids it holds and how many bits each has.  An id too wide for
any of them takes an escape word, which points into a list of full 64-bit values at the end.  Ids are
packed in runs of fixed length, each starting a new word, and the block keeps where each run starts, so
runs are packed and read side by side.

A block is stored as three counts (ids, words, escaped values), the run starts, the words and the
escaped values, all little-endian 64-bit.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Selector: ids per word, bits per id.  Selector 0 is the escape.
LAYOUTS = {
    1: (60, 1), 2: (30, 2), 3: (20, 3), 4: (15, 4), 5: (12, 5), 6: (10, 6), 7: (8, 7), 8: (7, 8),
    9: (6, 10), 10: (5, 12), 11: (4, 15), 12: (3, 20), 13: (2, 30), 14: (1, 60),
}
ESCAPE = 0
HELD = np.array([1, *(held for held, _ in LAYOUTS.values())])
# By the number of bits of an id; above every selector where only an escape will do.
NARROWEST = np.searchsorted([0, *(bits for _, bits in LAYOUTS.values())], np.arange(66)).astype(np.uint8)
RUN = 128
SELECTOR_SHIFT = np.uint64(60)
BLOCK_IDS = 1 << 20
SLICE_BYTES = 8 << 20

BLOCKS = "shard int, block int, n_ids long, doc_ids array<long>, doc_lengths array<long>, ids binary"
DOCUMENT = "shard int, block int, doc_id long, before long, n_tokens long, ids_crc32 long"


def pack(ids: np.ndarray) -> bytes:
    """One block of ids, any unsigned 64-bit integers."""
    ids = ids.astype(np.uint64)
    n, runs = len(ids), -(-len(ids) // RUN)
    # The narrowest layout each id fits, a row per run; nothing stands behind a run's end.
    fitting = np.zeros((runs, RUN + 60), np.uint8)
    bits_needed = np.frexp(np.append(ids, np.zeros(runs * RUN - n, np.uint64)).astype(np.float64))[1]
    fitting[:, :RUN] = NARROWEST[bits_needed].reshape(runs, RUN)
    choice, widest, seen = np.zeros((runs, RUN), np.uint8), fitting, 1
    for selector, (held, _) in reversed(LAYOUTS.items()):
        if held > seen:  # the widest of the next ``held`` ids, from two shorter stretches
            widest = np.maximum(widest[:, : widest.shape[1] + seen - held], widest[:, held - seen :])
            seen = held
        np.copyto(choice, selector, where=widest[:, :RUN] <= selector)
    choice = choice.ravel()[:n]
    after = np.minimum(np.arange(n) + HELD[choice], np.repeat(np.arange(1, runs + 1) * RUN, RUN)[:n])
    starts_word = np.zeros(n + 1, bool)
    where = np.arange(0, n, RUN)
    while len(where):  # one word of every run at a time
        starts_word[where] = True
        following = after[where]
        where = following[(following % RUN != 0) & (following < n)]
    first = np.flatnonzero(starts_word[:n])
    words = choice[first].astype(np.uint64) << SELECTOR_SHIFT
    padded = np.append(ids, np.zeros(60, np.uint64))
    for selector in np.unique(choice[first]):
        mine = np.flatnonzero(choice[first] == selector)
        if selector == ESCAPE:
            words[mine] |= np.arange(len(mine), dtype=np.uint64)
            continue
        held, bits = LAYOUTS[int(selector)]
        member, packed = first[mine], words[mine]
        for k in range(held):  # past a run's end this packs ids that reading leaves out
            packed |= (padded[member + k] & np.uint64((1 << bits) - 1)) << np.uint64(k * bits)
        words[mine] = packed
    escaped = ids[first[choice[first] == ESCAPE]]
    run_starts = np.searchsorted(first, np.arange(0, n, RUN)).astype(np.uint64)
    head = np.array([n, len(words), len(escaped)], np.uint64)
    return np.concatenate([head, run_starts, words, escaped]).astype("<u8").tobytes()


def unpack(block: bytes) -> np.ndarray:
    """The ids of a block that ``pack`` made."""
    data = np.frombuffer(block, "<u8")
    n, n_words, _ = map(int, data[:3])
    runs = -(-n // RUN)
    run_starts, words, escaped = data[3 : 3 + runs].astype(np.int64), data[3 + runs :][:n_words], data[3 + runs + n_words :]
    selector = (words >> SELECTOR_SHIFT).astype(np.int64)
    held = HELD[selector]
    run = np.repeat(np.arange(runs), np.diff(np.append(run_starts, n_words)))
    before = np.cumsum(held) - held
    at = before - before[run_starts][run] + run * RUN if n else before
    end = np.minimum((run + 1) * RUN, n)
    ids = np.zeros(n, np.uint64)
    for s in np.unique(selector):
        mine = np.flatnonzero(selector == s)
        if s == ESCAPE:
            ids[at[mine]] = escaped[(words[mine] & np.uint64((1 << 60) - 1)).astype(np.int64)]
            continue
        count, bits = LAYOUTS[int(s)]
        first, last, packed = at[mine], end[mine], words[mine]
        for k in range(count):
            inside = first + k < last
            ids[first[inside] + k] = (packed[inside] >> np.uint64(k * bits)) & np.uint64((1 << bits) - 1)
    return ids


class PieceEncoder(dict):
    """Token ids of the pieces that a byte-level tokenizer treats apart, each encoded once.

    Such a tokenizer never merges across the start of a word or a stretch of white space, so a text's ids
    are those of its pieces, one after another.
    """

    PIECE = re.compile(r" ?\S+|\s+(?!\S)|\s+")
    # A word of Latin letters and the punctuation behind it are always apart as well.
    WORD = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ɏ]+)([!-&(-/:-@\[-`{-~]*)")
    # Tokenizers and Python disagree on whether these are white space; such texts are encoded whole.
    UNCLEAR = "[\x1c-\x1f\x85]"
    # White space of more than one byte, and what is unclear: texts with it are encoded one by one.
    OTHER_SPACE = "[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
    SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
    LETTER, MARK = (np.array([bool(re.match(kind, chr(i))) for i in range(256)]) for kind in ("[A-Za-z]", r"[!-&(-/:-@\[-`{-~]"))
    MOST = 400_000

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.older: dict[str, bytes] = {}
        # How byte-level vocabularies spell bytes: visible Latin-1 characters as they are, others from 256 on.
        plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = [b for b in range(256) if b not in plain]
        self.spelling = {b: 256 + i for i, b in enumerate(others)}
        self.blank = chr(self.spelling[32])
        # Added tokens are found before a text is taken into pieces, which they may cut.
        added = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.unclear = re.compile("|".join([self.UNCLEAR, *added]))
        self.apart = "|".join([self.OTHER_SPACE, *added])

    def _whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, piece: str) -> bytes:
        self[piece] = ids = self.older[piece] if piece in self.older else self._ids(piece)
        return ids

    def _ids(self, piece: str) -> bytes:
        word = self.WORD.fullmatch(piece)
        if word is None:
            ids = self._whole(piece)
        elif word[2]:
            ids = self[word[1]] + self[word[2]]
        else:
            if piece.isascii():  # letters are spelt as they are, a blank only stands in front
                spelt = piece.replace(" ", self.blank)
            else:
                spelt = piece.encode().decode("latin-1").translate(self.spelling)
            found = self.tokenizer.model.tokenize(spelt)
            ids = struct.pack(f"<{len(found)}I", *[t.id for t in found])
        return ids

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian 32-bit integers."""
        if self.unclear.search(text):
            return self._whole(text)
        if len(self) > self.MOST:
            # Pieces that are used again soon come back from here, the others go at the next change.
            self.older = dict(self)
            self.clear()
        return b"".join(map(self.__getitem__, self.PIECE.findall(text)))

    def encode_all(self, texts: pa.StringArray) -> list[np.ndarray]:
        """The ids of each text; a null text has none.  Each different piece is looked up once for all texts."""
        texts = pc.fill_null(texts.cast(pa.string()), "")
        apart = pc.match_substring_regex(texts, self.apart)
        alone = {i: texts[i].as_py() for i in np.flatnonzero(apart.to_numpy(zero_copy_only=False)).tolist()}
        plain = pc.if_else(apart, "", texts) if alone else texts
        _, ends, data = plain.buffers()
        ends = np.frombuffer(ends, np.int32)[plain.offset : plain.offset + len(plain) + 1] if len(plain) else np.zeros(1, np.int32)
        data = np.frombuffer(data or b"", np.uint8)[ends[0] : ends[-1]]
        found = self._ids_of_pieces(data, ends - ends[0])
        for i, text in alone.items():
            found[i] = np.frombuffer(self.encode(text), "<u4")
        return found

    def _ids_of_pieces(self, data: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
        """The ids of texts that stand one behind another in ``data`` and are parted at ``ends``."""
        if not len(data):
            return [np.empty(0, "<u4")] * (len(ends) - 1)
        # Where PIECE begins a new piece: at white space behind a word, at the last white space before
        # a word, and at the word itself unless a blank stands before it.  Marks behind a letter stand apart too.
        space = self.SPACE[data]
        word_next = np.append(~space[1:], False)
        word_next[ends[1:][ends[1:] > 0] - 1] = False
        begins = space & word_next
        begins[1:] |= (space[1:] != space[:-1]) & (space[1:] | (data[:-1] != 32))
        begins[1:] |= self.LETTER[data[:-1]] & self.MARK[data[1:]]
        begins[ends[:-1][ends[:-1] < ends[1:]]] = True
        at = np.flatnonzero(begins)
        bounds = np.append(at, len(data)).astype(np.int32)
        pieces = pa.Array.from_buffers(pa.string(), len(at), [None, pa.py_buffer(bounds), pa.py_buffer(data)]).dictionary_encode()
        if len(self) > self.MOST:
            self.older = dict(self)
            self.clear()
        known = [self[piece] for piece in pieces.dictionary.to_numpy(zero_copy_only=False).tolist()]
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        which = pieces.indices.to_numpy()
        n = sizes[which]
        behind = np.cumsum(n)
        ids = np.frombuffer(b"".join(known), "<u4")[
            np.repeat((np.cumsum(sizes) - sizes)[which] - behind + n, n) + np.arange(behind[-1])]
        return np.split(ids, np.append(0, behind)[np.searchsorted(at, ends[1:-1])])


_encoders: dict[str, PieceEncoder] = {}  # kept between the tasks of a worker


def _encoder(tokenizer_file: str) -> PieceEncoder:
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = PieceEncoder(tokenizer_file)
    return _encoders[tokenizer_file]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of about ``SLICE_BYTES`` of text, or one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy().astype(np.int64)
        part = np.cumsum(sizes) // SLICE_BYTES
        cuts = np.flatnonzero(np.diff(part, prepend=-1))
        for a, b in zip(cuts, np.append(cuts[1:], batch.num_rows)):
            yield batch.slice(a, b - a)


def encoded(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Token ids of ``doc_id, text`` in ascending doc_id order, as ``BLOCKS`` rows to be written.

    ``tokenizer_file`` describes a byte-level BPE tokenizer and must lie at the same path on every executor.
    Each document ends with ``end_id``; a null text is only that.  Shards, and blocks in them, follow the
    order of ids, null first; rows that share an id follow each other in the order of their texts.  A block
    holds whole documents, about a million ids or one longer document.
    """
    end = np.array([end_id], "<u4")
    schema = pa.schema([
        ("shard", pa.int32()), ("block", pa.int32()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
        ("doc_lengths", pa.list_(pa.int64())), ("ids", pa.binary()),
    ])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, block = _encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        doc_ids, texts, held = [], [], 0

        def full() -> pa.RecordBatch:
            ids = np.concatenate(texts)
            row = [shard, block, len(ids), doc_ids, [len(t) for t in texts], pack(ids)]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, schema.types)], schema=schema)

        for batch in _slices(batches):
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode_all(batch["text"])):
                doc_ids.append(doc_id)
                texts.append(np.append(ids, end))
                held += len(texts[-1])
                if held >= BLOCK_IDS:
                    yield full()
                    doc_ids, texts, held, block = [], [], 0, block + 1
        if texts:
            yield full()

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id")
    return ordered.sortWithinPartitions("doc_id", "text").mapInArrow(encode, BLOCKS)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            shard, block, doc_ids, lengths, ids = (
                batch[c][row].as_py() for c in ("shard", "block", "doc_ids", "doc_lengths", "ids")
            )
            data, ends = unpack(ids).astype("<u4"), np.cumsum(lengths)
            crc = [zlib.crc32(data[end - n : end].tobytes()) for end, n in zip(ends, lengths)]
            n = len(doc_ids)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([shard] * n, pa.int32()), pa.array([block] * n, pa.int32()), pa.array(doc_ids, pa.int64()),
                    pa.array(ends - lengths), pa.array(lengths, pa.int64()), pa.array(crc, pa.int64()),
                ],
                names=["shard", "block", "doc_id", "before", "n_tokens", "ids_crc32"],
            )


def read_documents(blocks: DataFrame) -> DataFrame:
    """What written blocks hold of each document: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` is the number of ids of all documents before it.
    """
    by_shard = Window.partitionBy(F.lit(0)).orderBy("shard")
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    shards = shards.select("shard", (F.sum("n").over(by_shard) - F.col("n")).alias("shard_start"))
    by_block = Window.partitionBy("shard").orderBy("block")
    starts = blocks.select("shard", "block", (F.sum("n_ids").over(by_block) - F.col("n_ids")).alias("block_start"))
    documents = blocks.mapInArrow(_documents, DOCUMENT)
    return documents.join(starts, ["shard", "block"]).join(shards, "shard").select(
        "doc_id", (F.col("shard_start") + F.col("block_start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"
    )


def default_tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that the environment names in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
