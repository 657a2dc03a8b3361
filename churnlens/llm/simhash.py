"""Near-duplicate documents by SimHash, found through anchor points of a covering code.

A text's fingerprint has 64 bits. Each bit is set where over half the hashes of
the text's word shingles have it set, so that similar texts differ in few bits.

Two fingerprints that differ in at most 4 bits differ in at most 2 bits of their
first half or at most 1 bit of their second half. Each half has anchor points:
the words of a perfect Hamming code on 31 of its bits, with the 32nd bit free.
Every half lies within one bit of an anchor, its home. A fingerprint is sent to
all anchors within that covering radius plus the threshold of its half, so it
meets each fingerprint it links to at that one's home. Only there are the two
compared, in all 64 bits. Random fingerprints seldom meet: there are 2**27
anchors a half.

Equal fingerprints are merged before. Each task merges the links it finds into
groups and passes on one link per member, never the pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.common import shuffle_width, stored
from churnlens.llm.components import lowest_linked, merge_links

SHINGLE_SEED = 42


def fingerprint(text: str | None, words_per_shingle: int = 4) -> int:
    """64 bits; A-Z count as lower case. Texts without words give 0."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(words_per_shingle, len(words))
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(line[a:b], SHINGLE_SEED)
                       for a, b in zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())])
    # Count set bits per position through counts of byte values at each of the 8 bytes.
    table = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    counts = np.bincount((table + _COLUMN).ravel(), minlength=2048).reshape(8, 256)
    bits = (counts @ _BITS).ravel() * 2 > len(table)
    return int.from_bytes(np.packbits(bits).tobytes(), "big")


_COLUMN = np.arange(8) * 256
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def with_fingerprints(docs: DataFrame, words_per_shingle: int = 4) -> DataFrame:
    """doc_id and its text's fingerprint as a signed 64-bit number."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), words_per_shingle) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64))], ["doc_id", "print"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        compute, "doc_id long, print long")


def _syndromes(halves: np.ndarray) -> np.ndarray:
    """Exclusive or of the positions 1 to 31 of the set bits; bit 31 (the top one) is free."""
    out = np.zeros(halves.shape, np.uint8)
    for i in range(31):
        out ^= ((halves >> np.uint32(i)) & np.uint32(1)).astype(np.uint8) * np.uint8(i + 1)
    return out


def _steps(radius: int) -> list[np.ndarray]:
    """For each syndrome, the bit changes of up to ``radius`` bits that lead to an anchor."""
    changes = np.array([sum(1 << i for i in c) for n in range(radius + 1) for c in combinations(range(32), n)], np.uint32)
    found = _syndromes(changes)
    return [changes[found == s] for s in range(32)]


def anchors(halves: np.ndarray, threshold: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, anchor, is its home) for every anchor within the threshold plus 1 of each half."""
    steps, syndrome = _steps(threshold + 1), _syndromes(halves)
    rows, found, home = [], [], []
    for s in range(32):
        own = np.flatnonzero(syndrome == s)
        rows.append(np.repeat(own, len(steps[s])))
        found.append((halves[own][:, None] ^ steps[s]).ravel())
        home.append(np.tile(steps[s] == (np.uint32(1 << (s - 1)) if s else np.uint32(0)), len(own)))
    return np.concatenate(rows), np.concatenate(found), np.concatenate(home)


def _spread(tasks: int):
    """Pack each fingerprint's anchors by the task that compares them."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 4000):
                prints = batch["print"].to_numpy()[at:at + 4000].view(np.uint64)
                for half, threshold in ((0, 2), (1, 1)):
                    row, anchor, home = anchors((prints >> np.uint64(32 * half)).astype(np.uint32), threshold)
                    task = (anchor * np.uint32(2654435761) >> np.uint32(7)) % np.uint32(tasks)
                    order = np.argsort(task, kind="stable")
                    task, row, anchor, home = task[order], row[order], anchor[order], home[order]
                    cuts = np.flatnonzero(np.diff(task)) + 1
                    starts, ends = np.concatenate(([0], cuts)), np.concatenate((cuts, [len(task)]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(task[starts].astype(np.int32)), pa.array(np.full(len(starts), half, np.int32)),
                         *(pa.array([c[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())
                           for c in (anchor, prints[row], home))],
                        ["task", "half", "anchors", "prints", "homes"])
    return send


def _compare(distance: int, pairs_at_once: int = 2_000_000):
    """Link fingerprints that meet at one's home and differ in at most ``distance`` bits."""
    def link(table: pa.Table) -> pa.Table:
        join = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind)
        anchor, prints, home = join("anchors", np.uint32), join("prints", np.uint64), join("homes", np.bool_)
        order = np.argsort(anchor, kind="stable")
        anchor, prints, home = anchor[order], prints[order], home[order]
        first = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
        size = np.diff(np.concatenate((first, [len(anchor)])))
        group = np.repeat(np.arange(len(first)), size)
        own = np.flatnonzero(home & (size[group] > 1))
        nodes, node = np.unique(prints, return_inverse=True)
        roots = np.arange(len(nodes))
        upto = np.cumsum(size[group[own]])
        at = 0
        while at < len(own):
            end = max(at + 1, int(np.searchsorted(upto, (upto[at - 1] if at else 0) + pairs_at_once)))
            mine = own[at:end]
            n = size[group[mine]]
            left = np.repeat(mine, n)
            right = np.arange(len(left)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[group[mine]], n)
            near = np.bitwise_count(prints[left] ^ prints[right]) <= distance
            merge_links(roots, node[left[near]], node[right[near]])
            at = end
        moved = np.flatnonzero(roots != np.arange(len(nodes)))
        return pa.table({"a": nodes[moved].view(np.int64), "b": nodes[roots[moved]].view(np.int64)})
    return link


def near_duplicates(docs: DataFrame, words_per_shingle: int = 4, distance: int = 4) -> DataFrame:
    """doc_id, print and component_id, the smallest doc_id that links of up to ``distance`` (at most 4) bits reach.

    Null and empty texts have fingerprint 0 and link like any other. Rows that
    repeat a doc_id are kept; a null doc_id is never the smallest unless alone.
    """
    if not 0 <= distance <= 4:
        raise ValueError("the anchors cover distances of 0 to 4 bits")
    tasks = 2 * shuffle_width(docs.sparkSession)
    prints = stored(with_fingerprints(docs, words_per_shingle), "fingerprints")
    distinct = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    links = (distinct.select("print").repartition(shuffle_width(docs.sparkSession), "print")
             .mapInArrow(_spread(tasks), "task int, half int, anchors binary, prints binary, homes binary")
             .groupBy("task", "half").applyInArrow(_compare(distance), "a long, b long").distinct())
    roots = lowest_linked(links)
    member = distinct.join(roots, distinct["print"] == roots["node"], "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root"))
    # Stored, so that the join below deals the members anew and can split a very large group.
    component = stored(member.groupBy("root").agg(F.min("first_id").alias("component_id")), "components")
    named = member.join(component, "root").select("print", "component_id")
    return prints.join(named, "print").select("doc_id", "print", "component_id")


def simhash_components(spark, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
