"""Format conversations for training: marked turns, escaped texts, and the spans a loss may use.

What an assistant says stands between ``<s>`` and ``</s>``; any other turn reads
``[INST] role``, a line break, its text, and `` [/INST]``.  Where a text holds one of these marks, a
backslash is put after its first character, and one more where backslashes already follow, so the
marks in a formatted conversation are always the template's own and reading back restores every text.

Formatting works on columns: the lengths of all marks, roles and texts of a batch give each piece its
offset, and one gather copies them into a single buffer that becomes the Arrow column.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSISTANT = "assistant"
MARKS = {"said": b"<s>", "said_end": b"</s>", "asked": b"[INST] ", "line": b"\n", "asked_end": b" [/INST]", "none": b""}
_POOL = b"".join(MARKS.values())
_MARK_SPANS = {k: (_POOL.index(v), len(v)) for k, v in MARKS.items()}

ESCAPE = (r"([<\[])(\\*)(/?s>|/?INST\])", r"\1\\\2\3")
_UNESCAPE = re.compile(r"([<\[])\\(\\*)(/?s>|/?INST\])")
_TURN = re.compile(r"<s>(.*?)</s>|\[INST\] ([^\n]*)\n(.*?) \[/INST\]", re.DOTALL)

FORMATTED = "conv_id long, part long, n_turns long, text string, loss_starts array<int>, loss_ends array<int>"
DIGEST = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
)
SLICE_BYTES = 4 << 20
COPIED_WHOLE = 1 << 16  # longer pieces are copied as slices, so the gather index stays small


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1\2\3", text)


def _escaped(column: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.fill_null(column.cast(pa.large_string()), ""), *ESCAPE)


def _role_field(roles: pa.Array) -> pa.Array:
    """Roles as one line each: backslashes doubled, line breaks spelt out."""
    lines = pc.replace_substring(pc.replace_substring(pc.fill_null(roles, ""), "\\", "\\\\"), "\n", "\\n")
    return _escaped(lines)


def _role(field: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(field))


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The data of a large string column and the offsets of its values."""
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8), offsets


def _assemble(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All turns in one buffer, with the offsets of their pieces and whether each is the assistant's.

    A turn has five pieces: mark, role, line break, text, end mark.
    """
    said = pc.equal(pc.fill_null(roles, ""), ASSISTANT).to_numpy(zero_copy_only=False)
    role_data, role_at = _bytes_of(_role_field(roles))
    text_data, text_at = _bytes_of(_escaped(texts))
    source = np.concatenate([np.frombuffer(_POOL, np.uint8), role_data, text_data])
    starts, lengths = np.empty((2, len(said), 5), np.int64)
    for piece, (for_said, for_asked) in {0: ("said", "asked"), 2: ("none", "line"), 4: ("said_end", "asked_end")}.items():
        starts[:, piece], lengths[:, piece] = np.where(said, *[np.array(_MARK_SPANS[m])[:, None] for m in (for_said, for_asked)])
    starts[:, 1], lengths[:, 1] = len(_POOL) + role_at[:-1], np.where(said, 0, np.diff(role_at))
    starts[:, 3], lengths[:, 3] = len(_POOL) + len(role_data) + text_at[:-1], np.diff(text_at)
    starts, lengths = starts.ravel(), lengths.ravel()
    offsets = np.concatenate(([0], np.cumsum(lengths)))
    out = np.empty(offsets[-1], np.uint8)
    large = lengths > COPIED_WHOLE
    for i in np.flatnonzero(large):
        out[offsets[i] : offsets[i + 1]] = source[starts[i] : starts[i] + lengths[i]]
    small = np.where(large, 0, lengths)
    within = np.arange(small.sum()) - np.repeat(np.cumsum(small) - small, small)
    out[np.repeat(offsets[:-1], small) + within] = source[np.repeat(starts, small) + within]
    return out, offsets.reshape(-1)[: 5 * len(said) + 1], said


def _format_slice(batch: pa.RecordBatch, part: int) -> pa.RecordBatch:
    """A row for each conversation of a sorted slice of turns."""
    out, offsets, said = _assemble(batch["role"], batch["text"])
    conv = pc.fill_null(batch["conv_id"], -1).to_numpy(), batch["conv_id"].is_null().to_numpy(zero_copy_only=False)
    changed = np.flatnonzero((np.diff(conv[0]) != 0) | (np.diff(conv[1].astype(np.int8)) != 0)) + 1
    first = np.concatenate(([0], changed)).astype(np.int64)
    turns = np.diff(np.concatenate((first, [len(said)])))
    text_offsets = np.concatenate((offsets[first * 5], [len(out)]))
    characters = np.concatenate(([0], np.cumsum((out & 0xC0) != 0x80, dtype=np.int32)))
    spoken = np.flatnonzero(said)
    begin = np.repeat(characters[text_offsets[:-1]], turns)[spoken]
    lists = np.concatenate(([0], np.cumsum(np.add.reduceat(said.astype(np.int32), first)))).astype(np.int32)
    text = pa.Array.from_buffers(
        pa.string(), len(first), [None, pa.py_buffer(text_offsets.astype(np.int32)), pa.py_buffer(out)]
    )
    return pa.RecordBatch.from_arrays(
        [
            batch["conv_id"].take(pa.array(first)),
            pa.array(np.arange(part, part + len(first)), pa.int64()),
            pa.array(turns, pa.int64()),
            text,
            pa.ListArray.from_arrays(lists, pa.array(characters[offsets[spoken * 5 + 3]] - begin, pa.int32())),
            pa.ListArray.from_arrays(lists, pa.array(characters[offsets[spoken * 5 + 4]] - begin, pa.int32())),
        ],
        names=["conv_id", "part", "n_turns", "text", "loss_starts", "loss_ends"],
    )


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Consecutive turns of up to ``SLICE_BYTES``, or one longer turn."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy().astype(np.int64))
    begin = 0
    while begin < batch.num_rows:
        before = size[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(size, before + SLICE_BYTES, "right")))
        yield batch.slice(begin, end - begin)
        begin = end


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part = 0
    for batch in batches:
        for piece in _slices(batch):
            yield (rows := _format_slice(piece, part))
            part += rows.num_rows


def formatted(turns: DataFrame) -> DataFrame:
    """Format ``conv_id, turn, role, text``, one row per turn, into ``FORMATTED`` rows.

    A conversation is normally one row; a very long one continues in rows of a higher ``part``, split
    between turns.  ``loss_starts`` and ``loss_ends`` are the characters of ``text`` that the assistant
    said.  Turns with equal or null numbers are ordered by role and text, nulls first; a null role or
    text counts as empty, and null is a conversation like any other.  Further columns are ignored.
    """
    ordered = (
        turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
        .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    )
    return ordered.select("conv_id", "role", "text").mapInArrow(_format, FORMATTED)


class _Digest:
    """Running digests of one conversation, read back from its formatted text."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, text: str, starts: list[int], ends: list[int]) -> None:
        self.chars += len(text)
        for said, role, asked in (m.groups() for m in _TURN.finditer(text)):
            turn = (ASSISTANT, said) if said is not None else (_role(role), asked)
            self.all.update(f"{turn[0]}\n{unescape(turn[1])}\n".encode())
            self.turns += 1
        for start, end in zip(starts, ends):
            used = unescape(text[start:end])
            self.loss_chars += len(used)
            self.loss.update(used.encode())

    def row(self) -> dict:
        return {
            "conv_id": self.conv_id, "n_turns": self.turns, "turns_sha256": self.all.hexdigest(),
            "loss_chars": self.loss_chars, "loss_sha256": self.loss.hexdigest(), "formatted_chars": self.chars,
        }


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([
        ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
    ])
    current = None
    for batch in batches:
        done = []
        for i in range(batch.num_rows):
            conv_id, text, starts, ends = (batch[c][i].as_py() for c in ("conv_id", "text", "loss_starts", "loss_ends"))
            if current is None or current.conv_id != conv_id:
                done += [current.row()] if current else []
                current = _Digest(conv_id)
            current.add(text, starts, ends)
        yield pa.RecordBatch.from_pylist(done, schema)
    if current:
        yield pa.RecordBatch.from_pylist([current.row()], schema)


def digests(conversations: DataFrame) -> DataFrame:
    """Turns and loss spans read back from ``formatted`` rows, as one ``DIGEST`` row per conversation.

    ``turns_sha256`` covers role, line break, text, line break of each turn; ``loss_sha256`` the texts under
    the loss, one after another.
    """
    ordered = conversations.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return ordered.select("conv_id", "text", "loss_starts", "loss_ends").mapInArrow(_read_back, DIGEST)
