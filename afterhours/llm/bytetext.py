"""Whole columns of text as one byte array: words, hashes and per-text sums in numpy.

An Arrow string column already holds its texts end to end in one buffer with an
offset per text.  These helpers find words, hash them and hash runs of them for a
whole batch at once, so that no Python object is made per word.  Everything works on
UTF-8 bytes; the separators in use are ASCII, so no character is ever cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ODD = np.uint64(0x9E3779B97F4A7C15)
_SLICE_BYTES = 1 << 20


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry lookup table that is true for the bytes in the given inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: Space, tab, newline, vertical tab, form feed and carriage return.
WHITESPACE = byte_set((0x20, 0x20), (0x09, 0x0D))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def unmix(x: np.ndarray) -> np.ndarray:
    """The values that ``mix`` spread."""
    x = x ^ (x >> np.uint64(31)) ^ (x >> np.uint64(62))
    x = x * np.uint64(pow(0x94D049BB133111EB, -1, 1 << 64))
    x = x ^ (x >> np.uint64(27)) ^ (x >> np.uint64(54))
    x = x * np.uint64(pow(0xBF58476D1CE4E5B9, -1, 1 << 64))
    return x ^ (x >> np.uint64(30)) ^ (x >> np.uint64(60))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)


class _Powers:
    """Powers of an odd base modulo 2**64 and their inverses, extended on demand."""

    def __init__(self) -> None:
        self.up = np.ones(1, dtype=np.uint64)
        self.down = np.ones(1, dtype=np.uint64)

    def reach(self, n: int) -> None:
        if n < len(self.up):
            return
        size = max(n + 1, 2 * len(self.up), 1 << 16)
        base = int(_ODD)
        inverse = pow(base, -1, 1 << 64)
        for name, factor in (("up", base), ("down", inverse)):
            steps = np.full(size, factor, dtype=np.uint64)
            steps[0] = 1
            setattr(self, name, np.cumprod(steps, dtype=np.uint64))


_POWERS = _Powers()


class RunHashes:
    """64-bit hashes of runs within ``values``; equal runs hash alike anywhere."""

    def __init__(self, values: np.ndarray) -> None:
        n = len(values)
        _POWERS.reach(n + 1)
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(values * _POWERS.up[:n], dtype=np.uint64, out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of ``values[start:end]`` for each pair."""
        lengths = (ends - starts).astype(np.uint64)
        return mix((self.sums[ends] - self.sums[starts]) * _POWERS.down[starts] + lengths * np.uint64(0xD6E8FEB86659FD93))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for each pair; equal runs hash alike anywhere."""
    return RunHashes(values)(starts, ends)


def window_starts(text_of: np.ndarray, size: int) -> np.ndarray:
    """Indices ``i`` whose ``size`` entries from ``i`` on belong to one text."""
    if len(text_of) < size:
        return np.zeros(0, dtype=np.int64)
    return np.flatnonzero(text_of[:len(text_of) - size + 1] == text_of[size - 1:])


@dataclass
class Texts:
    """Texts laid end to end: ``data[offsets[i]:offsets[i + 1]]`` is text ``i``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """The text that each byte position lies in."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many of the per-byte ``flags`` are set in each text."""
        sums = np.zeros(len(self.data) + 1, dtype=np.int64)
        np.cumsum(flags, out=sums[1:])
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text of each maximal run of set flags; a run never crosses texts."""
        edge = np.zeros(len(self.data) + 1, dtype=bool)
        edge[self.offsets] = True
        before = np.zeros(len(self.data) + 1, dtype=bool)
        before[1:] = inside
        here = np.append(inside, False)
        starts = np.flatnonzero(here & (~before | edge))
        ends = np.flatnonzero(before & (~here | edge))
        return starts, ends, self.text_of(starts)

    def words(self, separators: np.ndarray) -> Words:
        starts, ends, text = self.runs(~separators[self.data])
        return Words(starts, ends, text, run_hashes(_BYTE_VALUES[self.data], starts, ends), len(self))

    def run_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return run_hashes(_BYTE_VALUES[self.data], starts, ends)

    def cut_out(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """The bytes between each start and end, as a binary column."""
        lengths = ends - starts
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        places = np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
        return pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(self.data[places])])

    def without_words(self, words: Words, removed: np.ndarray, column: pa.Array) -> pa.Array:
        """The texts without the flagged words and the white space up to the next word; nulls of ``column`` stay."""
        if not removed.any():
            return column
        until = np.minimum(np.append(words.starts[1:], len(self.data)), self.offsets[words.text + 1])
        cover = np.zeros(len(self.data) + 1, dtype=np.int8)
        np.add.at(cover, words.starts[removed], 1)
        np.add.at(cover, until[removed], -1)
        left = np.cumsum(cover[:-1], dtype=np.int8) == 0
        offsets = np.concatenate([[0], np.cumsum(self.per_text(left))]).astype(np.int64)
        made = pa.Array.from_buffers(pa.large_string(), len(self), [
            None, pa.py_buffer(offsets), pa.py_buffer(self.data[left])]).cast(pa.string())
        return pc.if_else(column.is_valid(), made, pa.scalar(None, pa.string()))


@dataclass
class Words:
    """Words of a batch of texts in order: byte range, text index and hash of each."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    hashes: np.ndarray
    n_texts: int

    def counts(self) -> np.ndarray:
        return np.bincount(self.text, minlength=self.n_texts)

    def firsts(self) -> np.ndarray:
        """Index of the first word of each text, with the total at the end."""
        return np.concatenate([[0], np.cumsum(self.counts())])

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words within one text."""
        at = window_starts(self.text, size)
        return at, run_hashes(self.hashes, at, at + size)


def as_texts(column: pa.Array | pa.ChunkedArray) -> Texts:
    """The bytes of a string column; a null text is an empty one."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    column = column.cast(pa.large_binary())
    if len(column) == 0:
        return Texts(np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64))
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    return Texts(raw[offsets[0]:offsets[-1]], offsets - offsets[0])


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           size: int = _SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``size`` bytes of text, or a single longer text.

    The arrays made per byte of text then stay small however long the texts of a batch are.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        start, filled = 0, 0
        for i, n in enumerate(lengths.to_pylist()):
            if filled and filled + n > size:
                yield batch.slice(start, i - start)
                start, filled = i, 0
            filled += n
        if start < batch.num_rows:
            yield batch.slice(start)



def list_entries(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The entries of a column of lists with the row of each; a null list has none."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(column)), lengths), column.flatten().to_numpy(zero_copy_only=False)
