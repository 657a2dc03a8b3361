"""Windows of a fixed length that occur more than once in a collection of texts.

Texts are cut into shards by doc_id range; a shard is processed as one array of
symbols (words or bytes). Finding the repeated windows takes three passes over
the shards and two exchanges of numbers, never of text:

1. A window's seed is the least hash among the shorter runs inside it. It depends
   on the window's content alone, so equal windows have equal seeds, and
   neighbouring windows mostly share one: few seeds stand for many windows.
   Each seed goes to the task of its hash, which answers which ones are repeated.
2. Windows with a repeated seed are compared in full. A shard settles its own
   repeats and sends one hash for each distinct window left, with its place, to
   the task of that hash, which answers the places of those that repeat.
3. Each shard marks the places and makes its result.

Copies of whole texts are found by one hash each and compared with others only
once. Hashes spread evenly, and copies within a shard travel once, so a passage shared
by many texts burdens no task. All three passes read one and the same exchange
of the texts, which Spark writes once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.common import doc_ranges, range_of, shuffle_width

BLOCK = 1 << 17
#: Shards for each shuffle partition; more shards need less memory each.
SHARDS = 4
_PLACE = np.uint64((1 << 18) - 1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    if len(_powers[0]) < n:
        for i, factor in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(n, 2 * BLOCK), factor, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def prefix_sums(symbols: np.ndarray) -> np.ndarray:
    """Polynomial prefix sums, from which any run's hash follows in constant time."""
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * powers(len(symbols))[0][:len(symbols)], out=sums[1:])
    return sums


def run_hash(sums: np.ndarray, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
    """64-bit hashes of the runs from ``start`` to ``end``."""
    x = (sums[end] - sums[start]) * powers(len(sums))[1][:len(sums)][start]
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, through running minima of blocks of that width."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


class Texts:
    """A shard's texts in doc_id order as one array of bytes."""

    def __init__(self, table: pa.Table):
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.keys = table["doc_id"].to_pylist()
        text = pa.concat_arrays(pc.fill_null(table["text"], "").cast(pa.large_string()).chunks or
                                [pa.array([], pa.large_string())])
        edges = np.frombuffer(text.buffers()[1] or bytes(8), np.int64)[text.offset:text.offset + len(text) + 1]
        self.edges = edges - edges[0]
        self.data = np.frombuffer(text.buffers()[2] or b"", np.uint8)[edges[0]:edges[-1]]

    def prints(self) -> np.ndarray:
        """A hash of each whole text."""
        data = memoryview(self.data)
        return np.array([xxhash.xxh3_64_intdigest(data[a:b]) for a, b in
                         zip(self.edges[:-1].tolist(), self.edges[1:].tolist())], np.uint64)


def whole_windows(edges: np.ndarray, length: int, chosen: np.ndarray | None = None) -> np.ndarray:
    """Which symbols start a window inside their text; only in ``chosen`` texts, if given."""
    size = np.maximum(np.diff(edges) - length + 1, 0)
    if chosen is not None:
        size = size * chosen
    change = np.zeros(int(edges[-1]) + 1, np.int8)
    change[edges[:-1][size > 0]] += 1
    change[(edges[:-1] + size)[size > 0]] -= 1
    return np.cumsum(change[:-1], dtype=np.int8).astype(bool)


def blocks(symbols: np.ndarray, room: np.ndarray, length: int, seed: int) -> Iterator[tuple]:
    """Per block of windows: (offset, prefix sums, seed hashes, each valid window's start, its seed's place)."""
    for at in range(0, len(symbols) - length + 1, BLOCK):
        sums = prefix_sums(symbols[at:at + BLOCK + length - 1])
        seeds = run_hash(sums, slice(0, len(sums) - seed), slice(seed, None))
        place = _sliding_min(seeds & ~_PLACE | np.arange(len(seeds), dtype=np.uint64), length - seed + 1) & _PLACE
        start = np.flatnonzero(room[at:at + len(place)])
        yield at, sums, seeds, start, place[start].astype(np.int64)


def pack(places: np.ndarray) -> bytes:
    """Ascending numbers as differences, stored byte by byte so that the zeros compress away."""
    return np.diff(places, prepend=0).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(4, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u4").ravel(), dtype=np.int64)


def _by_task(shard: int, tasks: int, keys: np.ndarray, places: np.ndarray | None = None, kind: int = 0) -> pa.Table:
    """One row for each task that gets some of ``keys``."""
    task = (keys % np.uint64(tasks)).astype(np.uint32)
    order = np.argsort(task, kind="stable")
    keys, count = keys[order], np.bincount(task, minlength=tasks)
    to, ends = np.flatnonzero(count), np.cumsum(count)
    parts = {"task": pa.array(to, pa.int32()), "shard": pa.array(np.full(len(to), shard), pa.int32()),
             "keys": pa.array([keys[ends[t] - count[t]:ends[t]].tobytes() for t in to], pa.binary())}
    if places is None:
        parts["kind"] = pa.array(np.full(len(to), kind), pa.int32())
    else:
        places = places[order]
        parts["places"] = pa.array([pack(places[ends[t] - count[t]:ends[t]]) for t in to], pa.binary())
    return pa.table(parts)


def _all_keys(table: pa.Table, kind: int | None = None) -> list[np.ndarray]:
    if kind is not None:
        table = table.filter(pc.equal(table["kind"], kind))
    return [np.frombuffer(k, np.uint64) for k in table["keys"].to_pylist()]


def _filled(answers: pa.Table, column: str) -> pa.Table:
    """Only answers that say something, so that their number follows the repeats, not tasks times shards."""
    return answers.filter(pc.greater(pc.binary_length(answers[column]), 0))


def later(keys: np.ndarray) -> np.ndarray:
    """Which values occurred before in the array."""
    out = np.ones(len(keys), bool)
    out[np.unique(keys, return_index=True)[1]] = False
    return out


def twice(keys: np.ndarray) -> np.ndarray:
    """The distinct values that occur more than once, ascending."""
    keys = np.sort(keys)
    same = keys[1:] == keys[:-1]
    return keys[1:][same & np.append(~same[1:], True)] if len(keys) > 1 else keys[:0]


def among(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which of ``keys`` occur in the ascending array ``known``, by binary search."""
    if not len(known):
        return np.zeros(len(keys), bool)
    return known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys


Symbols = Callable[[Texts], tuple[np.ndarray, np.ndarray]]
#: Kinds of keys: seeds, texts that an earlier shard has too, texts that any other shard has too.
SEED, COPY, SHARED = range(3)


def find_repeats(docs: DataFrame, length: int, seed: int, symbols: Symbols, settle: Callable, answer: Callable,
                 first_stays: bool, finish: Callable, schema: str) -> DataFrame:
    """Run the three passes.

    ``symbols`` gives a shard's symbols and the texts' edges among them.
    ``settle(texts, starts, hashes)`` returns the places that repeat within the
    shard and those to compare with other shards, with their hashes.
    ``answer(keys)`` says which keys repeat, given those of all shards in order.
    ``finish(texts, places)`` makes the result from all repeated windows.
    Copies of whole texts are told by one hash each; only the first of them is
    compared with others. ``first_stays`` says whether it is itself a repeat.
    """
    width = shuffle_width(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    shards = docs.withColumn("shard", range_of(doc_ranges(docs, SHARDS * width))).groupBy("shard")

    def seeds(table: pa.Table) -> pa.Table:
        texts, shard = Texts(table), table["shard"][0].as_py()
        own, edges = symbols(texts)
        prints = texts.prints()
        room = whole_windows(edges, length, ~later(prints))
        places, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for at, _, hashes, _, place in blocks(own, room, length, seed):
            place = np.unique(place)
            places.append(place + at)
            keys.append(hashes[place])
        keys = np.concatenate(keys)[np.unique(np.concatenate(places), return_index=True)[1]]
        return pa.concat_tables([_by_task(shard, width, np.concatenate((np.unique(keys), twice(keys)))),
                                 _by_task(shard, width, np.unique(prints), kind=COPY)])

    def repeated(table: pa.Table) -> pa.Table:
        table, out = table.sort_by("shard"), []
        for kind in (SEED, COPY):
            own = table.filter(pc.equal(table["kind"], kind))
            if not len(own):
                continue
            keys = _all_keys(own)
            known, cuts = twice(np.concatenate(keys)), np.cumsum([len(k) for k in keys])[:-1]
            found = [np.unique(k[among(k, known)]) for k in keys]
            replies = [(SEED if kind == SEED else SHARED, found)]
            if kind == COPY:
                replies.append((COPY, [k[c] for k, c in zip(keys, np.split(later(np.concatenate(keys)), cuts))]))
            out += [pa.table({"shard": own["shard"], "keys": pa.array([k.tobytes() for k in found], pa.binary()),
                              "kind": pa.array([reply] * len(own), pa.int32())}) for reply, found in replies]
        return _filled(pa.concat_tables(out), "keys")

    def compare(table: pa.Table, answers: pa.Table) -> pa.Table:
        known, copies, shared = (np.sort(np.concatenate([np.zeros(0, np.uint64), *_all_keys(answers, kind)]))
                                 for kind in (SEED, COPY, SHARED))
        texts, shard = Texts(table), table["shard"][0].as_py()
        own, edges = symbols(texts)
        prints = texts.prints()
        copy = later(prints) | among(prints, copies)
        if first_stays:
            settled = [np.flatnonzero(whole_windows(edges, length, copy))]
        else:
            again = among(prints, twice(prints)) | among(prints, shared)
            settled = [np.flatnonzero(whole_windows(edges, length, again))]
        room = whole_windows(edges, length, ~copy)
        starts, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for at, sums, keys, start, place in blocks(own, room, length, seed) if len(known) else ():
            new = np.flatnonzero(np.diff(place, prepend=-1))
            hit = np.repeat(among(keys[place[new]], known), np.diff(np.append(new, len(place))))
            starts.append(start[hit] + at)
            hashes.append(run_hash(sums, start[hit], start[hit] + length))
        more, places, keys = settle(texts, np.concatenate(starts), np.concatenate(hashes))
        note = pa.table({"task": pa.array([shard % width] * 2, pa.int32()), "shard": pa.array([shard] * 2, pa.int32()),
                         "keys": pa.array([b""] * 2, pa.binary()),
                         "places": pa.array([pack(p) for p in (*settled, more)], pa.binary())})
        return pa.concat_tables([note, _by_task(shard, width, keys, places)])

    def reply(table: pa.Table) -> pa.Table:
        table = table.sort_by("shard")
        keys = _all_keys(table)
        hits = np.split(answer(np.concatenate(keys)), np.cumsum([len(k) for k in keys])[:-1])
        places = [p if not len(k) else pack(unpack(p)[h]) for p, k, h in zip(table["places"].to_pylist(), keys, hits)]
        return _filled(pa.table({"shard": table["shard"], "places": pa.array(places, pa.binary())}), "places")

    def result(table: pa.Table, answers: pa.Table) -> pa.Table:
        places = [unpack(p) for p in answers["places"].to_pylist()]
        return finish(Texts(table), np.concatenate([np.zeros(0, np.int64), *places]))

    asked = shards.applyInArrow(seeds, "task int, shard int, keys binary, kind int")
    told = asked.groupBy("task").applyInArrow(repeated, "shard int, keys binary, kind int")
    sent = shards.cogroup(told.groupBy("shard")).applyInArrow(compare, "task int, shard int, keys binary, places binary")
    found = sent.groupBy("task").applyInArrow(reply, "shard int, places binary")
    return shards.cogroup(found.groupBy("shard")).applyInArrow(result, schema)


def covered(places: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of ``size`` symbols a window of ``length`` starting at one of ``places`` covers."""
    change = np.bincount(places, minlength=size + 1)[:size + 1]
    change[length:] -= np.bincount(places, minlength=size + 1)[:size + 1 - length] if size + 1 > length else 0
    return np.cumsum(change[:size]) > 0
