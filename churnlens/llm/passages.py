"""Removing repeated passages of words, by seeds and window hashes.

Any two equal passages of 20 words share a seed of 10 words, the one with the
least hash (winnowing). Only windows whose seed occurs again can repeat; these are
compared by a hash of all their 20 words, and overlapping windows join into the
longest repeated passage. The first occurrence of a window, by doc_id
and then by position, stays; every later one goes.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from churnlens.llm.windows import Texts, covered, find_repeats, later, prefix_sums, run_hash

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)


def word_hashes(texts: Texts, at_once: int = 1 << 20) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word, and the number of words before each text."""
    hashes, counts, first = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)], 0
    while first < len(texts.keys):
        last = max(first + 1, int(np.searchsorted(texts.edges, texts.edges[first] + at_once)) - 1)
        edges = texts.edges[first:last + 1] - texts.edges[first]
        data = texts.data[texts.edges[first]:texts.edges[last]]
        inside = np.zeros(len(data) + 1, bool)
        inside[:-1] = ~_SPACE[data]
        starts = inside.copy()
        starts[1:] &= ~inside[:-1]
        starts[edges] |= inside[edges]
        ends = np.zeros(len(data) + 1, bool)
        ends[1:] = inside[:-1]
        ends[:-1] &= ~inside[:-1] | starts[:-1]
        starts = np.flatnonzero(starts)
        hashes.append(run_hash(prefix_sums(_BYTE[data]), starts, np.flatnonzero(ends)))
        counts.append(np.diff(np.searchsorted(starts, edges)))
        first = last
    return np.concatenate(hashes), np.cumsum(np.concatenate(counts))


def _first_stays(texts: Texts, starts: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    again = later(hashes)
    return starts[again], starts[~again], hashes[~again]


RESULT = "doc_id long, n_words long, n_removed long, kept_text string, kept_sha256 string"


def without_repeats(docs: DataFrame, window: int = 20, with_text: bool = True) -> DataFrame:
    """Each document's words that no window of ``window`` words seen earlier covers.

    ``kept_text`` joins them by one blank (null if ``with_text`` is off). Null
    texts have no words. Rows that repeat a doc_id count as documents of their
    own, in the order of their texts; a null doc_id comes first or last, with its range.
    """
    def finish(texts: Texts, places: np.ndarray) -> pa.Table:
        data, rows = texts.data.tobytes(), []
        words = [data[a:b].split() for a, b in zip(texts.edges[:-1].tolist(), texts.edges[1:].tolist())]
        gone = covered(places, window, sum(map(len, words)))
        at = 0
        for key, own in zip(texts.keys, words):
            cut = gone[at:at + len(own)]
            at, removed, n = at + len(own), int(cut.sum()), len(own)
            if removed:
                own = [own[i] for i in np.flatnonzero(~cut).tolist()]
            kept = b" ".join(own)
            rows.append((key, n, removed, kept.decode() if with_text else None, hashlib.sha256(kept).hexdigest()))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], [f.split()[0] for f in RESULT.split(", ")])

    return find_repeats(docs, window, window // 2, word_hashes, _first_stays, later, True, finish, RESULT)


def remove_repeated_passages(spark, folder: str) -> DataFrame:
    """How much of every document repeats earlier passages, and what is left."""
    return without_repeats(spark.read.parquet(f"{folder}/documents.parquet"), with_text=False).drop("kept_text")
