"""Canonical Huffman codes of bounded length, and their use on blocks of numbers."""

from __future__ import annotations

import numpy as np

#: Longest code in bits. A decoding table has two to this power entries.
LIMIT = 18
#: Numbers between two bit offsets from which decoding can start.
STRIDE = 256


def code_lengths(counts: np.ndarray, limit: int = LIMIT) -> np.ndarray:
    """Bits per symbol that make the counted message shortest with no code over ``limit`` (0: unused symbol).

    Package-merge: each level pairs the cheapest items of the last one and merges
    them with the single symbols; symbols count once for each level they are taken from.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << limit:
        raise ValueError("more symbols than codes of this length")
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.float64)
    items, single = weights, [np.ones(len(used), bool)]
    for _ in range(limit - 1):
        even = len(items) // 2 * 2
        merged = np.concatenate((weights, items[0:even:2] + items[1:even:2]))
        order = np.argsort(merged, kind="stable")
        single.append(order < len(used))
        items = merged[order]
    take = 2 * (len(used) - 1)
    for level in reversed(single):
        symbols = int(level[:take].sum())
        lengths[used[:symbols]] += 1
        take = 2 * (take - symbols)
    return lengths


class Code:
    """Codes in canonical order (by length, then symbol), so that the lengths alone define them."""

    def __init__(self, lengths: np.ndarray, limit: int = LIMIT):
        self.lengths, self.limit = lengths.astype(np.int64), limit
        order = np.lexsort((np.arange(len(lengths)), self.lengths))
        order = order[self.lengths[order] > 0]
        span = 1 << (limit - self.lengths[order])
        start = np.cumsum(span) - span
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[order] = start >> (limit - self.lengths[order])
        self.symbol = np.zeros(1 << limit, np.uint32)
        self.width = np.ones(1 << limit, np.uint8)
        self.symbol[:span.sum()] = np.repeat(order, span)
        self.width[:span.sum()] = np.repeat(self.lengths[order], span)

    def encode(self, numbers: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits of ``numbers`` and the offset of every ``STRIDE``-th of them."""
        if not len(numbers):
            return b"", np.zeros(0, np.int64)
        width = self.lengths[numbers]
        end = np.cumsum(width)
        at = end - width
        value = self.codes[numbers] << (64 - width - (at & 31)).astype(np.uint64)
        word = at >> 5
        first = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
        out = np.zeros(int(end[-1] >> 5) + 2, np.uint64)
        out[word[first]] = np.add.reduceat(value >> np.uint64(32), first)
        out[word[first] + 1] += np.add.reduceat(value & np.uint64(0xFFFFFFFF), first)
        return out.astype(">u4").tobytes()[:int(end[-1] + 7) // 8], at[::STRIDE]

    def decode(self, bits: bytes, offsets: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` numbers; all stretches between offsets are read side by side."""
        raw = np.frombuffer(bits + bytes(8), np.uint8).astype(np.uint32)
        window = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]
        at, last = offsets.astype(np.int64), len(window) - 1
        out = np.empty((STRIDE, len(at)), np.uint32)
        shift = np.uint32(32 - self.limit)
        for step in range(min(STRIDE, count)):
            code = (window[np.minimum(at >> 3, last)] << (at & 7).astype(np.uint32)) >> shift
            out[step] = self.symbol[code]
            at += self.width[code]
        return out.T.ravel()[:count]
