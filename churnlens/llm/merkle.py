"""Fingerprints of texts as Merkle trees over sections, paragraphs and blocks.

A text's root is the hash of its sections, a section's that of its paragraphs
(lines), a paragraph's that of its blocks of 48 characters. Equal roots mean
equal texts; where roots differ, comparing sections, then their blocks, finds
the edit. A section ends after a paragraph whose hash ends in three zero bits, so an
inserted paragraph moves no later border.

The fingerprint reads ``root/section:blocks/section:blocks/...`` with 32, 16 and
8 hex digits a hash.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.common import doc_ranges, range_of, shuffle_width

BLOCK = 48


def fingerprint(text: str) -> str:
    """The tree's hashes from the root down."""
    digest, sections, blocks, paragraphs = xxhash.xxh3_128_digest, [], [], []
    lines = text.split("\n")
    for number, line in enumerate(lines):
        own = [digest(line[i:i + BLOCK].encode("utf-8", "surrogatepass")) for i in range(0, len(line), BLOCK)] or [b""]
        blocks += own
        paragraphs.append(digest(b"".join(own)))
        if not paragraphs[-1][-1] & 7 or number == len(lines) - 1:
            sections.append((digest(b"".join(paragraphs)), blocks))
            blocks, paragraphs = [], []
    root = hashlib.blake2b(b"".join(s for s, _ in sections), digest_size=16).hexdigest()
    return "/".join([root, *(f"{s[:8].hex()}:{b''.join(b[:4] for b in own).hex()}" for s, own in sections)])


def _blocks(print_: str) -> Counter:
    found = Counter()
    for section in print_.split("/")[1:]:
        hashes = section[17:]
        found.update([hashes[i:i + 8] for i in range(0, len(hashes), 8)])
    return found


def likeness(a: str, b: str) -> float:
    """Share of the two texts' blocks that both have: 1 for equal roots, 0 without a common block."""
    if a[:32] == b[:32]:
        return 1.0
    ours, theirs = _blocks(a), _blocks(b)
    total = ours.total() + theirs.total()
    return 2 * (ours & theirs).total() / total if total else 0.0


def differing_sections(a: str, b: str) -> list[int]:
    """Numbers of the sections of ``a`` that ``b`` doesn't have: where an edit lies."""
    theirs = {s[:16] for s in b.split("/")[1:]}
    return [i for i, s in enumerate(a.split("/")[1:]) if s[:16] not in theirs]


def spliced(text: str, following: str) -> str:
    """``text`` with its last half (rounded down) replaced by as much of the start of ``following``."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row with the one after it; a range's last row is a guest that only serves as the next."""
    last, rows = None, []
    names = [field.split()[0] for field in RESULT.split(", ")]

    def compare(row: tuple, following: tuple) -> tuple:
        key, text, own, _ = row
        edited = spliced(text, following[1])
        new = fingerprint(edited)
        return (key, len(text), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(), own, new,
                likeness(own, new), likeness(own, following[2]))

    def packed() -> pa.RecordBatch:
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    for batch in batches:
        for key, text, guest in zip(batch["doc_id"].to_pylist(), batch["text"], batch["guest"].to_pylist()):
            text = text.as_py() or ""
            row = (key, text, fingerprint(text), guest)
            if last is not None and not last[3]:
                rows.append(compare(last, row))
                if len(rows) == 500:
                    yield packed()
                    rows = []
            last = row
    if rows:
        yield packed()


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint each text, its splice with the next text, and the likeness to both.

    The next document is the one with the next smaller doc_id; after the smallest
    comes the largest. Null texts count as empty. Rows that repeat a doc_id are
    ordered by their text's hash; null ids come last. A single document is its own next.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ranges = shuffle_width(docs.sparkSession)
    cuts = doc_ranges(docs, ranges)
    order = F.coalesce("doc_id", F.lit(-(1 << 63)))
    placed = docs.withColumn("range", F.lit(ranges - 1) - range_of(cuts)).withColumn("order", order)
    # The first document of each range is also the guest at the end of the range before it.
    heads = {r["range"]: r["first"] for r in placed.select("range", "order").groupBy("range")
             .agg(F.max("order").alias("first")).collect()}
    used = sorted(heads)
    hosts = docs.sparkSession.createDataFrame([(heads[r], used[i - 1]) for i, r in enumerate(used)], "first long, host int")
    guests = (docs.withColumn("order", order).join(F.broadcast(hosts), F.col("order") == F.col("first"))
              .select("doc_id", "text", F.col("host").alias("range"), "order", F.lit(True).alias("guest")))
    return (placed.withColumn("guest", F.lit(False)).unionByName(guests).repartitionById(ranges, F.col("range"))
            .sortWithinPartitions("guest", F.desc("order"), F.xxhash64("text"))
            .select("doc_id", "text", "guest").mapInArrow(_compare, RESULT))


def document_fingerprints(spark, folder: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, with their likeness."""
    return compare_with_next(spark.read.parquet(f"{folder}/documents.parquet"))
