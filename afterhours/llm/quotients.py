"""Counting quotient filters: sorted 64-bit keys with counts in few bytes, without loss.

A key is permuted first, which spreads the keys evenly and can be undone.  Of the permuted key
the leading bits say which range it belongs to (a filter holds keys of one range), the next
bits are its quotient and the rest its remainder.  Only the number of keys per quotient is
stored, and every remainder in full, so equal filters entries mean equal keys.
"""

from __future__ import annotations

import numpy as np


def _parts(n: int, range_bits: int) -> tuple[int, int]:
    """Bits of quotient and remainder for ``n`` keys: about one key per quotient."""
    quotient = min(max(1, n.bit_length() - 1), 63 - range_bits)
    return quotient, 64 - range_bits - quotient


def pack(keys: np.ndarray, counts: np.ndarray, range_bits: int) -> bytes:
    """A filter of distinct, sorted, permuted keys of one range and their positive counts."""
    quotient_bits, rest = _parts(len(keys), range_bits)
    low = keys & np.uint64((1 << (64 - range_bits)) - 1)
    per_quotient = np.bincount((low >> np.uint64(rest)).astype(np.int64), minlength=1 << quotient_bits)
    per_quotient = per_quotient.astype(np.uint8 if per_quotient.max() < 256 else np.uint64)
    remainders = (low & np.uint64((1 << rest) - 1)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :-(-rest // 8)]
    head = np.array([len(keys), per_quotient.itemsize], dtype=np.uint64)
    small = np.minimum(counts, 255).astype(np.uint8)
    return b"".join(a.tobytes() for a in (head, per_quotient, remainders, small, counts[small == 255].astype(np.uint64)))


def unpack(data: bytes, range_bits: int, key_range: int) -> tuple[np.ndarray, np.ndarray]:
    """The permuted keys and counts of a filter."""
    n, item = (int(x) for x in np.frombuffer(data, np.uint64, 2))
    quotient_bits, rest = _parts(n, range_bits)
    per_quotient = np.frombuffer(data, np.uint8 if item == 1 else np.uint64, 1 << quotient_bits, 16)
    at = 16 + per_quotient.nbytes
    width = -(-rest // 8)
    remainders = np.zeros((n, 8), dtype=np.uint8)
    remainders[:, :width] = np.frombuffer(data, np.uint8, n * width, at).reshape(n, width)
    counts = np.frombuffer(data, np.uint8, n, at + n * width).astype(np.int64)
    counts[counts == 255] = np.frombuffer(data, np.uint64, -1, at + n * width + n).astype(np.int64)
    quotients = np.repeat(np.arange(1 << quotient_bits, dtype=np.uint64), per_quotient.astype(np.int64))
    top = np.uint64((key_range << (64 - range_bits)) & ((1 << 64) - 1))
    return top | (quotients << np.uint64(rest)) | remainders.view("<u8").reshape(-1), counts


def merge(filters: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys of several filters with their summed counts, and for every entry the place of its key."""
    keys = np.concatenate([keys for keys, _ in filters])
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = ordered[1:] != ordered[:-1]
    starts = np.flatnonzero(new)
    place = np.empty(len(keys), dtype=np.int64)
    place[order] = np.cumsum(new) - 1
    sums = np.add.reduceat(np.concatenate([counts for _, counts in filters])[order], starts)
    return ordered[starts], sums, place
