"""Token ids of text parts, encoded once per Python worker and then looked up by hash."""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from revspine.llm.texts import flat, span_hashes

SLOT_BITS = 21
KEPT_IDS = 1 << 23

PUNCTUATION = np.array([33 <= b < 127 and not chr(b).isalnum() for b in range(256)])
ASCII_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
# Bytes that surely begin a visible character: other lead bytes may begin a Unicode blank.
VISIBLE = np.array([33 <= b < 127 or b >= 0xC3 and b not in (0xE1, 0xE2, 0xE3) for b in range(256)])


class IdMemo:
    """A direct-mapped table from a part's 64-bit hash to its ids.

    A part that lost its slot to another is encoded again, so the memory is
    fixed and the result never depends on what is remembered. The hash decides
    equality: with 2**64 values, two parts that a worker meets practically never share one.
    """

    def __init__(self, encode: Callable[[list[bytes]], list[np.ndarray]]):
        self.encode = encode
        self.keys = np.zeros(1 << SLOT_BITS, np.uint64)
        self.begins, self.sizes = np.zeros(1 << SLOT_BITS, np.int32), np.zeros(1 << SLOT_BITS, np.int32)
        self.ids, self.used = np.zeros(1 << 20, "<u4"), 0

    def learn(self, parts: list[bytes], hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode new parts and remember them; returns where their ids begin and how many there are."""
        found = self.encode(parts)
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        total = int(sizes.sum())
        if self.used + total > len(self.ids):
            self.ids = np.concatenate([self.ids[:self.used], np.zeros(max(total, self.used), "<u4")])
        self.ids[self.used:self.used + total] = np.concatenate(found)
        begins = self.used + np.cumsum(sizes) - sizes
        self.used += total
        slots = (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        self.keys[slots], self.begins[slots], self.sizes[slots] = hashes, begins, sizes
        return begins, sizes

    def look_up(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of consecutive parts end to end, and the number of ids of each part."""
        if self.used > KEPT_IDS:
            self.keys[:], self.used = 0, 0
        hashes = span_hashes(data, starts, ends)
        slots = (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        begins, sizes = self.begins[slots].astype(np.int64), self.sizes[slots].astype(np.int64)
        new = np.flatnonzero(self.keys[slots] != hashes)
        if len(new):
            distinct, first, back = np.unique(hashes[new], return_index=True, return_inverse=True)
            raw = data.tobytes()
            parts = [raw[a:b] for a, b in zip(starts[new[first]].tolist(), ends[new[first]].tolist())]
            own_begins, own_sizes = self.learn(parts, distinct)
            begins[new], sizes[new] = own_begins[back], own_sizes[back]
        before = np.cumsum(sizes) - sizes
        return self.ids[np.repeat(begins - before, sizes) + np.arange(int(sizes.sum()))], sizes


def keep_whole(marked: np.ndarray, data: np.ndarray, bounds: np.ndarray, tokens: re.Pattern[bytes]) -> None:
    """Make each of the ``tokens`` that lies within one text a part of its own."""
    raw, at = data.tobytes(), 0
    while m := tokens.search(raw, at):
        a, b = m.span()
        if np.searchsorted(bounds, a, "right") == np.searchsorted(bounds, b, "left"):
            marked[a:b] = False
            marked[[a, min(b, len(data) - 1)]] |= [True, b < len(data)]
            at = b
        else:
            at = a + 1


def encode_column(texts: pa.Array, memo: IdMemo, cuts: Callable[[np.ndarray], np.ndarray],
                  whole: re.Pattern[bytes] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts end to end, and where each text's ids begin (one more at the end).

    ``cuts`` marks the bytes at which a new part may begin; what ``whole`` matches is never cut.
    """
    data, bounds = flat(texts)
    if not len(data):
        return np.zeros(0, "<u4"), np.zeros(len(texts) + 1, np.int64)
    marked = cuts(data)
    if whole:
        keep_whole(marked, data, bounds, whole)
    marked[bounds[bounds < len(data)]] = True
    starts = np.flatnonzero(marked)
    ids, sizes = memo.look_up(data, starts, np.append(starts[1:], len(data)))
    ends = np.concatenate([[0], np.cumsum(sizes)])
    return ids, ends[np.searchsorted(starts, bounds)]
