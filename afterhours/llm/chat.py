"""Chat formatting by columnar byte assembly.

A formatted conversation is a sequence of turns, each ``<|turn|>role<|says|>text<|end|>``.
Control strings that occur inside a role or text are made harmless by a backslash after their
first character, and ``unescape`` takes it out again.  The loss mask marks assistant texts.

A batch of turns is assembled at once: the lengths of all segments give their places by
cumulative sums, and headers and contents are copied by index into one buffer of the final
size, which becomes the Arrow column.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from afterhours.llm.bytetext import Texts, as_texts
from afterhours.llm.tables import map_batches

TURN, SAYS, END = b"<|turn|>", b"<|says|>", b"<|end|>"
#: A conversation of more bytes than this is returned in several parts.
PART_BYTES = 32 << 20
#: What control strings of common templates start with: ``<|``, ``</``, ``<s``, ``<<``, ``[I`` and ``[/``.
_OPENERS = np.isin(np.arange(256), np.frombuffer(b"<[", dtype=np.uint8))
_SECONDS = np.isin(np.arange(256), np.frombuffer(b"|/s<I\\", dtype=np.uint8))
_ESCAPED = re.compile(rb"([<\[])\\")


def _places(firsts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``first .. first + length - 1`` of all segments, end to end."""
    return np.repeat(firsts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def escape(texts: Texts) -> Texts:
    """Put a backslash after the first character of everything that could start a control string."""
    risky = np.zeros(len(texts.data), dtype=np.int64)
    risky[:-1] = _OPENERS[texts.data[:-1]] & _SECONDS[texts.data[1:]]
    shift = np.concatenate([[0], np.cumsum(risky)])
    data = np.full(len(texts.data) + shift[-1], ord("\\"), dtype=np.uint8)
    data[np.arange(len(texts.data)) + shift[:-1]] = texts.data
    return Texts(data, texts.offsets + shift[texts.offsets])


def unescape(text: bytes) -> bytes:
    return _ESCAPED.sub(rb"\1", text)


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[Texts, np.ndarray, np.ndarray]:
    """Formatted turns in one buffer, and where the text of each starts and ends in it."""
    role, text = escape(as_texts(roles)), escape(as_texts(texts))
    sizes = np.stack([np.full(len(role), len(TURN)), np.diff(role.offsets), np.full(len(role), len(SAYS)),
                      np.diff(text.offsets), np.full(len(role), len(END))], axis=1)
    ends = np.cumsum(sizes.reshape(-1)).reshape(-1, 5)
    starts = ends - sizes
    data = np.empty(int(sizes.sum()), dtype=np.uint8)
    for at, control in ((0, TURN), (2, SAYS), (4, END)):
        data[starts[:, at, None] + np.arange(len(control))] = np.frombuffer(control, dtype=np.uint8)
    for at, part in ((1, role), (3, text)):
        data[_places(starts[:, at], sizes[:, at])] = part.data
    return Texts(data, np.concatenate([[0], ends[:, 4]]).astype(np.int64)), starts[:, 3], ends[:, 3]


_SCHEMA = "conv_id long, part int, n_turns long, formatted string, loss array<long>"


def _formatted(turns: pa.Table, firsts: np.ndarray, part: int) -> pa.RecordBatch:
    """One row per conversation of ``turns``; ``firsts`` are their first rows, ``part`` numbers the first one's row."""
    data, starts, ends = assemble(turns.column("role").combine_chunks(), turns.column("text").combine_chunks())
    counts = np.diff(np.append(firsts, turns.num_rows))
    owner = np.repeat(np.arange(len(firsts)), counts)
    offsets = np.append(data.offsets[firsts], data.offsets[-1]).astype(np.int64)
    learn = turns.column("role").to_numpy() == "assistant"
    spans = np.stack([starts, ends], axis=1)[learn] - offsets[owner[learn]][:, None]
    bounds = np.concatenate([[0], 2 * np.cumsum(np.bincount(owner[learn], minlength=len(firsts)))]).astype(np.int32)
    text = pa.Array.from_buffers(pa.large_string(), len(firsts), [None, pa.py_buffer(offsets), pa.py_buffer(data.data)])
    return pa.RecordBatch.from_arrays([
        turns.column("conv_id").take(pa.array(firsts)).combine_chunks(), pa.array(np.where(np.arange(len(firsts)) == 0, part, 0).astype(np.int32)),
        pa.array(counts), text.cast(pa.string()), pa.ListArray.from_arrays(pa.array(bounds), pa.array(spans.reshape(-1)))],
        ["conv_id", "part", "n_turns", "formatted", "loss"])


def _edges(ids: pa.ChunkedArray) -> np.ndarray:
    """The first row of each conversation."""
    value, missing = ids.fill_null(0).to_numpy(), ids.is_null().to_numpy()
    return np.flatnonzero(np.concatenate([[True], (value[1:] != value[:-1]) | (missing[1:] != missing[:-1])]))


def _conversations(batches: Iterator[pa.RecordBatch], part_bytes: int) -> Iterator[pa.RecordBatch]:
    """Format ordered turns; at most the last conversation seen, up to ``part_bytes`` of it, is held back."""
    held: list[pa.RecordBatch] = []
    cut: tuple[int | None, int] | None = None  # a conversation of which parts went out, and how many

    def formatted(turns: pa.Table, firsts: np.ndarray) -> pa.RecordBatch:
        return _formatted(turns, firsts, cut[1] if cut and cut[0] == turns.column("conv_id")[0].as_py() else 0)

    for batch in batches:
        if not batch.num_rows:
            continue
        turns = pa.Table.from_batches([*held, batch])
        firsts = _edges(turns.column("conv_id"))
        if len(firsts) > 1:
            yield formatted(turns.slice(0, firsts[-1]), firsts[:-1])
            turns, cut = turns.slice(firsts[-1]), None
        if turns.nbytes > part_bytes:
            row = formatted(turns, firsts[:1] * 0)
            yield row
            held, cut = [], (row.column("conv_id")[0].as_py(), row.column("part")[0].as_py() + 1)
        else:
            held = turns.to_batches()
    if held:
        yield formatted(pa.Table.from_batches(held), np.zeros(1, dtype=np.int64))


def format_conversations(turns: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """One row per conversation: ``conv_id``, ``part``, ``n_turns``, ``formatted`` and ``loss``.

    ``turns`` has ``conv_id`` (long), ``turn``, ``role`` and ``text``; other columns are left
    out.  Turns are ordered by ``turn``, then role and text; a null text or role is empty, and
    turns without a conversation id form one conversation.  ``loss`` lists the byte ranges of
    ``formatted`` that a model should learn, the assistant's texts, as starts and ends in turn.
    An empty table gives an empty one.

    A conversation beyond ``part_bytes`` comes as several rows, ``part`` counting from 0, that
    follow each other in the result and whose texts joined are the conversation.
    """
    order = turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
    order = order.sortWithinPartitions("conv_id", "turn", "role", "text")
    return map_batches(order, lambda batches: _conversations(batches, part_bytes), _SCHEMA)


def parse(formatted: bytes) -> list[tuple[bytes, bytes]]:
    """The (role, text) pairs that a formatted conversation was made of."""
    turns = (turn.removesuffix(END).split(SAYS) for turn in formatted.split(TURN)[1:])
    return [(unescape(role), unescape(text)) for role, text in turns]


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def row(key, n, turns, learnt, loss, size) -> pa.RecordBatch:
        values = [key, n, turns.hexdigest(), learnt, loss.hexdigest(), size]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types, strict=True)], names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    state: list | None = None
    for batch in batches:
        for x in batch.to_pylist():
            if x["part"] == 0:
                if state:
                    yield row(*state)
                state = [x["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            raw = x["formatted"].encode()
            for role, text in parse(raw):
                state[1] += 1
                state[2].update(role + b"\n" + text + b"\n")
            for start, end in zip(x["loss"][::2], x["loss"][1::2], strict=True):
                learnt = unescape(raw[start:end])
                state[3] += len(learnt.decode())
                state[4].update(learnt)
            state[5] += len(x["formatted"])
    if state:
        yield row(*state)


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of what formatted conversations say, taken from the formatted text alone.

    ``formatted`` comes straight from ``format_conversations``, whose row order it needs.  Per
    conversation: its turns and the SHA-256 of role, newline, text and newline of each; length
    and SHA-256 of all text under the loss mask; and the length of the formatted text.
    """
    return map_batches(
        formatted, _digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
