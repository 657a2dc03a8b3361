"""Removing repeated strings of bytes with suffix arrays.

Text that may repeat (see ``windows``) is sorted shard by shard: suffixes are
ordered by their first 7 bytes, then Larsson-Sadakane refinement doubles the
sorted depth, each time touching only groups that are still tied. Kasai's rule
gives the common prefix of neighbours in that order; a prefix of 200 bytes or
more is a repeat. One key for each distinct string then goes to the task that
merges the shards' keys and finds by binary search which ones others have too.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from churnlens.llm.windows import Texts, among, covered, find_repeats, twice

_BYTE = np.random.default_rng(12).integers(1, 1 << 63, 256, np.uint64)


def first_bytes(data: np.ndarray) -> np.ndarray:
    """The 7 bytes from each place as one number of 9-bit digits, in sorting order; the end is below any byte."""
    digits = np.zeros(len(data) + 6, np.uint64)
    digits[:len(data)] = data
    digits[:len(data)] += np.uint64(1)
    keys = np.zeros(len(data), np.uint64)
    for i in range(7):
        keys <<= np.uint64(9)
        keys |= digits[i:i + len(data)]
    return keys


def suffix_order(data: np.ndarray) -> np.ndarray:
    """Start of every suffix, in sorting order; a suffix that begins another comes before it."""
    keys, known, end = first_bytes(data), 7, len(data)
    order = np.argsort(keys)
    new = np.concatenate(([True], np.diff(keys[order]) != 0))[:end]
    rank = np.full(end + 1, -1, np.int64)
    while True:
        first = np.flatnonzero(new)
        rank[order] = np.repeat(first, np.diff(np.append(first, end)))
        if len(first) == end:
            return order
        # Only tied suffixes are sorted again, by the rank of what follows the known part.
        tied = np.flatnonzero(~new | ~np.append(new[1:], True))
        own = order[tied]
        key = rank[own] << 32 | rank[np.minimum(own + known, end)] + 1
        by = np.argsort(key)
        order[tied], key = own[by], key[by]
        new[tied] = np.concatenate(([True], key[1:] != key[:-1]))
        known *= 2


def common_prefixes(data: np.ndarray, order: np.ndarray, most: int, stride: int = 64) -> np.ndarray:
    """For each suffix, the bytes (up to ``most``) it shares with the one before it in ``order``.

    A suffix shares at most one byte less than the suffix that starts one place
    before it (Kasai). Every 64th place is compared in full, then the places
    between from what that rule promises, halving the distance each time.
    """
    before = np.full(len(data), -1, np.int64)
    before[order[1:]] = order[:-1]
    keys = np.append(first_bytes(data), np.zeros(most + 7, np.uint64))
    shared = np.zeros(len(data), np.int64)
    turn = np.arange(0, len(data), stride)
    promised = np.zeros(len(turn), np.int64)
    while True:
        shared[turn] = promised
        left = turn[(before[turn] >= 0) & (promised < most)]
        while len(left):
            at = shared[left]
            differ = keys[left + at] ^ keys[before[left] + at]
            equal = sum((differ >> np.uint64(9 * i) == 0).astype(np.int64) for i in range(7))
            shared[left] = np.minimum(at + equal, most)
            left = left[(equal == 7) & (at + 7 < most)]
        if stride == 1:
            return shared
        stride //= 2
        turn = np.arange(stride, len(data), 2 * stride)
        promised = np.maximum(shared[turn - stride] - stride, 0)


def _settle(length: int):
    def settle(texts: Texts, starts: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Repeats within the shard, and one window for each distinct string to compare with other shards."""
        if not len(starts):
            return starts, starts, hashes
        # Join the stretches that the windows cover into one text; windows never cross a stretch's end.
        cover = np.flatnonzero(covered(starts, length, len(texts.data)))
        data, own = texts.data[cover], np.searchsorted(cover, starts)
        order = suffix_order(data)
        shared = common_prefixes(data, order, length)
        number = np.full(len(data), -1, np.int64)
        number[own] = np.arange(len(own))
        order = np.flatnonzero(shared[order] < length), number[order]
        group = np.repeat(np.arange(len(order[0])), np.diff(np.append(order[0], len(data))))
        mine = order[1] >= 0
        group, number = group[mine], order[1][mine]
        first = np.concatenate(([True], group[1:] != group[:-1]))
        alone = first & np.append(first[1:], True)
        chosen = np.sort(number[first])
        return np.sort(starts[number[~alone]]), starts[chosen], hashes[chosen]
    return settle


def _elsewhere(keys: np.ndarray) -> np.ndarray:
    return among(keys, twice(keys))


def _bytes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    return _BYTE[texts.data], texts.edges


RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"


def without_repeated_bytes(docs: DataFrame, length: int = 200, with_bytes: bool = True) -> DataFrame:
    """Each document's UTF-8 bytes that no string of ``length`` bytes found anywhere else covers.

    Strings never cross documents; every occurrence goes, the first one too.
    ``kept`` holds what is left (null if ``with_bytes`` is off), which may cut a
    character. Null texts are empty. Rows that repeat a doc_id are documents of their own.
    """
    def finish(texts: Texts, places: np.ndarray) -> pa.Table:
        gone, rows = covered(places, length, len(texts.data)), []
        for key, a, b in zip(texts.keys, texts.edges[:-1].tolist(), texts.edges[1:].tolist()):
            own, cut = texts.data[a:b], gone[a:b]
            removed = int(cut.sum())
            spans = int((cut[1:] & ~cut[:-1]).sum()) + int(cut[0]) if removed else 0
            kept = (own[~cut] if removed else own).tobytes()
            rows.append((key, b - a, removed, spans, kept if with_bytes else None, hashlib.sha256(kept).hexdigest()))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string()]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], [f.split()[0] for f in RESULT.split(", ")])

    return find_repeats(docs, length, length // 2, _bytes, _settle(length), _elsewhere, False, finish, RESULT)


def remove_repeated_bytes(spark, folder: str) -> DataFrame:
    """How much of every document occurs elsewhere in strings of 200 bytes, and what is left."""
    return without_repeated_bytes(spark.read.parquet(f"{folder}/documents.parquet"), with_bytes=False).drop("kept")
