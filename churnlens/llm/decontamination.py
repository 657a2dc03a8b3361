"""Benchmark passages in documents, exact or edited.

A document leaks an item if some passage of it is within a word edit distance of
a fifth of the item's words. Edit distance is hard to hash, Hamming distance is
not: the CGK embedding walks over a word sequence, copying the current word to
the output at each step and moving on or staying by a random bit that depends on
the step and the word. Two sequences with few edits soon walk in step again and
give mostly equal outputs. Sampling a few output places, all from before the item's
own walk ends, then makes a hash under which near sequences collide and others
hardly ever; with repeated walks and samples the chance to miss a near one falls
below a hundredth. Colliding windows are confirmed by their exact edit
distance, so nothing is reported by chance.

Windows of an item's length are taken at every word where the document has
enough of the item's word triples for a match to be possible at all. Items so
short that the allowed edits can break every triple are found by single words, and
those of up to four words only as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Lower-cases A-Z; with ASCII punctuation deleted, words compare by their letters and digits.
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_STEP = 0x9E3779B97F4A7C15
_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_LOWER, _PUNCTUATION).split()


@dataclass(frozen=True)
class Search:
    """What counts as a leak, and how often windows are embedded."""
    similarity: float = 0.8
    least_words: int = 1
    repeats: int = 16
    places: int = 2
    seed: int = 5


def moves_on(words: np.ndarray, step: int, key: np.uint64) -> np.ndarray:
    """A random bit for each word at a step of the walk with that key."""
    x = (words.astype(np.uint64) + np.uint64(step * _STEP % (1 << 64)) + key) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(30)) * np.uint64(0x94D049BB133111EB)
    return (x >> np.uint64(63)).astype(np.int64)


class Items:
    """Benchmark items as word numbers, with their triples and embeddings. 0 is any other word."""

    def __init__(self, texts: list[tuple[int, str]], search: Search):
        self.search = search
        split = [(key, words_of(text)) for key, text in texts]
        split = [(key, words) for key, words in split if len(words) >= max(1, search.least_words)]
        self.keys = [key for key, _ in split]
        self.known = {w: i + 1 for i, w in enumerate(sorted({w for _, words in split for w in words}))}
        self.words = [np.array([self.known[w] for w in words], np.int64) for _, words in split]
        self.length = np.array([len(w) for w in self.words], np.int64)
        self.edits = np.floor(self.length * (1 - search.similarity) + 1e-9).astype(np.int64)
        # An edit breaks at most three triples, or one single word; a match keeps the others.
        self.width = np.where(self.length - 2 - 3 * self.edits < 1, 1, 3)
        self.least = np.maximum(1, self.length - self.width + 1 - self.width * self.edits)
        pairs = [(code, i) for i, w in enumerate(self.words)
                 for code in (self.triples(w)[1] if self.width[i] == 3 else w).tolist()]
        pairs = np.array(sorted(set(pairs)), np.int64).reshape(-1, 2)
        self.codes, self.first = np.unique(pairs[:, 0], return_index=True)
        self.owners, self.first = pairs[:, 1], np.append(self.first, len(pairs))
        longest = int(self.length.max(initial=1))
        padded = np.full((len(self.words), longest), len(self.known) + 1)
        for i, w in enumerate(self.words):
            padded[i, :len(w)] = w
        draw = np.random.default_rng(search.seed)
        rows = np.arange(len(self.words))
        self.walks, self.hashes = [], []
        for _ in range(search.repeats if self.words else 0):
            key, places = draw.integers(0, 1 << 63, dtype=np.uint64), draw.random(search.places)
            self.walks.append((key, (self.steps_taken(padded, key)[:, None] * places).astype(np.int64)))
            self.hashes.append(self.embed(padded, rows, self.walks[-1]))

    def triples(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and code of each run of three known words."""
        a, b, c = words[:-2], words[1:-1], words[2:]
        at = np.flatnonzero((a > 0) & (b > 0) & (c > 0))
        size = len(self.known) + 1
        return at, (a[at] * size + b[at]) * size + c[at]

    def steps_taken(self, padded: np.ndarray, key: np.uint64) -> np.ndarray:
        """How many steps the walk takes to read each item."""
        at, steps = np.zeros(len(padded), np.int64), np.zeros(len(padded), np.int64)
        step = 0
        while (reading := np.flatnonzero(at < self.length)).size:
            at[reading] += moves_on(padded[reading, at[reading]], step, key)
            steps[reading] += 1
            step += 1
        return steps

    def embed(self, windows: np.ndarray, item: np.ndarray, walk: tuple[np.uint64, np.ndarray]) -> np.ndarray:
        """The words at the places of each window's walk that are sampled for its item."""
        key, places = walk
        at, rows = np.zeros(len(windows), np.int64), np.arange(len(windows))
        padded = np.concatenate((windows, np.full((len(windows), 1), len(self.known) + 1)), axis=1)
        sampled = places[item]
        out = np.zeros(sampled.shape, np.int64)
        for step in range(int(sampled.max(initial=-1)) + 1):
            word = padded[rows, at]
            out = np.where(sampled == step, word[:, None], out)
            at = np.minimum(at + moves_on(word, step, key), windows.shape[1])
        return out

    def candidates(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(item, start) of every window that has enough of its item's triples, or single words, for a match."""
        at, code = self.triples(words)
        if (self.width == 1).any():
            # A word's number is less than any triple's code.
            single = np.flatnonzero(words)
            at, code = np.append(at, single), np.append(code, words[single])
        place = np.searchsorted(self.codes, code)
        hit = np.flatnonzero(self.codes[np.minimum(place, len(self.codes) - 1)] == code)
        at, place = at[hit], place[hit]
        n = self.first[place + 1] - self.first[place]
        item = self.owners[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(self.first[place], n)]
        key = np.sort(item * (len(words) + 1) + np.repeat(at, n))
        item, at = key // (len(words) + 1), key % (len(words) + 1)
        end = np.arange(len(item)) + self.least[item] - 1
        ok = end < len(item)
        i = np.flatnonzero(ok)
        end = end[i]
        room = self.length[item[i]] + self.edits[item[i]]
        width = self.width[item[i]]
        good = (item[end] == item[i]) & (at[end] + width - at[i] <= room)
        i, end, room, width = i[good], end[good], room[good], width[good]
        low = np.maximum(0, at[end] + width - room)
        n = at[i] - low + 1
        starts = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)
        found = np.unique(np.repeat(item[i], n) * (len(words) + 1) + starts)
        return found // (len(words) + 1), found % (len(words) + 1)

    def collide(self, words: np.ndarray, item: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Whether each window shares a hash with its item."""
        longest = int(self.length[item].max(initial=0))
        place = np.arange(longest)
        windows = np.append(words, np.zeros(longest, np.int64))[start[:, None] + place]
        windows[place >= self.length[item][:, None]] = len(self.known) + 1
        same = np.zeros(len(item), bool)
        for walk, hashes in zip(self.walks, self.hashes):
            left = np.flatnonzero(~same)
            same[left] = (self.embed(windows[left], item[left], walk) == hashes[item[left]]).all(axis=1)
        return same


def edit_distance(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Fewest word edits that turn ``item`` into some part of ``passage``, and where that part ends."""
    places = np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    for i, word in enumerate(item, 1):
        best = np.minimum(row[1:] + 1, row[:-1] + (passage != word))
        row = np.minimum.accumulate(np.append(i, best) - places) + places
    end = int(row.argmin())
    return int(row[end]), end


RESULT = "doc_id long, item_id long, edits int, item_words int, similarity double, end_word int"


def _find(items: Items):
    names = [field.split()[0] for field in RESULT.split(", ")]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get = items.known.get
        gap = [0] * 8
        for batch in batches:
            keys, found = batch["doc_id"].to_pylist(), []
            for at in range(0, batch.num_rows if items.keys else 0, 250):
                numbers, borders = [], [0]
                for text in batch["text"][at:at + 250]:
                    numbers += [get(w, 0) for w in words_of(text.as_py())]
                    numbers += gap
                    borders.append(len(numbers))
                words = np.array(numbers, np.int64)
                item, start = items.candidates(words)
                hit = np.flatnonzero(items.collide(words, item, start))
                item, start = item[hit], start[hit]
                doc = np.searchsorted(borders, start, side="right") - 1
                cuts = np.flatnonzero((np.diff(item) != 0) | (np.diff(doc) != 0)) + 1
                for own in np.split(np.arange(len(item)), cuts) if len(item) else []:
                    i, d = item[own[0]], doc[own[0]]
                    spare, length = items.edits[i], items.length[i]
                    best = None
                    for near in np.split(start[own], np.flatnonzero(np.diff(start[own]) > length) + 1):
                        low = max(borders[d], near[0] - spare)
                        part = words[low:min(borders[d + 1] - len(gap), near[-1] + length + spare)]
                        edits, end = edit_distance(items.words[i], part)
                        best = min(best or (edits, low + end), (edits, low + end))
                    if best[0] <= spare:
                        found.append((keys[at + d], items.keys[i], best[0], int(length), 1 - best[0] / int(length),
                                      int(best[1] - borders[d])))
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.float64(), pa.int32()]
            columns = zip(*found) if found else [[]] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)
    return find


def leaks(docs: DataFrame, benchmark: DataFrame, search: Search = Search(), items_at_once: int = 50_000) -> DataFrame:
    """One row per document and benchmark item that a passage of it repeats, with the fewest edits.

    All items are searched in all documents, ``items_at_once`` at a time, which
    bounds what each task holds. Items without a word, or with fewer than
    ``search.least_words``, match nothing; null texts have no words. Rows that repeat a doc_id give rows each.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    benchmark = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("long"), "text")
    blocks = max(1, -(-benchmark.count() // items_at_once))
    result = None
    for block in range(blocks):
        own = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        items = Items([(r[0], r[1]) for r in sorted(own.distinct().collect(), key=lambda r: (r[0] is None, r))], search)
        found = docs.mapInArrow(_find(items), RESULT)
        result = found if result is None else result.unionAll(found)
    return result


def benchmark_leaks(spark, folder: str) -> DataFrame:
    """Every document that repeats a benchmark item, with the item and its edits."""
    return leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
