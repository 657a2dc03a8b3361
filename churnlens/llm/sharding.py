"""Shards of near-equal bytes that never separate equal texts.

Equal texts form one atomic group. Groups are put in the order of their text's
hash, and that order is cut into contiguous shards so that the largest shard is
as small as possible: a binary search over the capacity, each candidate checked
by filling shards greedily.

The ordered group sizes are as many as the distinct texts, so they are never
gathered. The search starts from sums over broad hash ranges and reads finer
sums only for ranges in which some cut can still fall, until every cut is known
exactly. What reaches the driver depends on the number of shards, not of texts.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.common import shuffle_width
from churnlens.session import ensure_checkpoint_dir

FIRST_BITS = 12
ZOOM_BITS = 6


@dataclass(frozen=True)
class Span:
    """Groups whose hashes share their top ``bits`` bits; ``whole`` if it is a single group."""
    first: int
    bits: int
    size: int
    whole: bool


def _spans(sizes: DataFrame, bits: int, within: tuple[int, list[int]] | None = None) -> list[Span]:
    if within:
        outer, prefixes = within
        sizes = sizes.where(F.shiftright("_group", 64 - outer).isin(prefixes))
    rows = (sizes.groupBy(F.shiftright("_group", 64 - bits).alias("p"))
            .agg(F.min("_group").alias("lo"), F.max("_group").alias("hi"), F.sum("_size").alias("size")).collect())
    return sorted((Span(r.lo, bits, r.size, r.lo == r.hi) for r in rows), key=lambda s: s.first)


def _fill(ends: list[int], capacity: int, shards: int) -> list[int] | None:
    """Index of the first group of each next shard, filling greedily; None if the shards don't suffice."""
    cuts, at = [], 0
    for _ in range(shards):
        upto = bisect_right(ends, (ends[at - 1] if at else 0) + capacity)
        if upto == at:
            return None
        at = upto
        if at == len(ends):
            return cuts
        cuts.append(at)
    return None


def smallest_capacity(sizes: list[int], shards: int) -> tuple[int, list[int]]:
    """The least capacity at which ``sizes``, in order, fit into ``shards``, and where to cut."""
    ends, total = [], 0
    for size in sizes:
        total += size
        ends.append(total)
    low, high = max([-(-total // shards), *sizes]), total
    while low < high:
        middle = (low + high) // 2
        if _fill(ends, middle, shards) is None:
            low = middle + 1
        else:
            high = middle
    return low, _fill(ends, low, shards) or []


def _open_spans(spans: list[Span], shards: int, low: int, high: int) -> set[int]:
    """Spans of several groups in which a cut can fall for some capacity between ``low`` and ``high``."""
    ends, total = [], 0
    for span in spans:
        total += span.size
        ends.append(total)
    found, least, most = set(), 0, 0
    for _ in range(shards):
        reach = bisect_right(ends, least + low)
        least = max(least, ends[reach - 1] if reach else 0)
        most = min(total, most + high)
        for i in range(bisect_right(ends, least), len(ends)):
            if ends[i] - spans[i].size >= most:
                break
            if not spans[i].whole:
                found.add(i)
    return found


def cut_points(sizes: DataFrame, shards: int) -> list[int]:
    """First group of each shard after the first, from a table of (_group, _size)."""
    spans = _spans(sizes, FIRST_BITS)
    while spans:
        total = sum(s.size for s in spans)
        high, cuts = smallest_capacity([s.size for s in spans], shards)
        low = max([-(-total // shards), *(s.size for s in spans if s.whole)])
        still_open = _open_spans(spans, shards, low, high)
        if not still_open:
            return [spans[i].first for i in cuts]
        finer = [s for i, s in enumerate(spans) if i not in still_open]
        for bits in {spans[i].bits for i in still_open}:
            prefixes = [spans[i].first >> (64 - bits) for i in still_open if spans[i].bits == bits]
            finer += _spans(sizes, min(64, bits + ZOOM_BITS), (bits, prefixes))
        spans = sorted(finer, key=lambda s: s.first)
    return []


def _shard_of(group: Column, cuts: list[int], first: int = 0) -> Column:
    if not cuts:
        return F.lit(first)
    middle = len(cuts) // 2
    return (F.when(group < cuts[middle], _shard_of(group, cuts[:middle], first))
            .otherwise(_shard_of(group, cuts[middle + 1:], first + middle + 1)))


def text_size() -> Column:
    """UTF-8 bytes of the text (null: none) plus one for its end."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def into_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Add ``shard`` (0 up to ``shards`` - 1) and ``slot`` (0, 1, ... within the shard) to every row.

    Equal texts share a shard; null texts share one too, which may be another than
    that of empty texts. Existing columns of those names are replaced. Rows that repeat a doc_id get slots of their own. With fewer
    groups than shards the last shards stay empty; an empty table stays empty.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    docs = docs.drop("shard", "slot")
    # The callers' columns travel in one, so that no name of theirs can clash.
    packed = docs.select(F.struct(*docs.columns).alias("_doc"), "doc_id", "text")
    sizes = (packed.select(F.xxhash64("text").alias("_group"), text_size().alias("_size"))
             .groupBy("_group").agg(F.sum("_size").alias("_size")).checkpoint())
    cuts = cut_points(sizes, shards)
    # Slots are numbered within (shard, bin). Bins come from doc_id, so that a
    # large group of copies spreads over all bins of its shard.
    placed = packed.select("_doc", "doc_id", _shard_of(F.xxhash64("text"), cuts).cast("int").alias("shard"),
                           F.pmod(F.xxhash64("doc_id"), F.lit(4 * shuffle_width(spark))).alias("bin"))
    counts = placed.groupBy("shard", "bin").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "bin", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    inside = Window.partitionBy("shard", "bin").orderBy("doc_id")
    return (placed.withColumn("slot", F.row_number().over(inside).cast("long")).join(offsets, ["shard", "bin"])
            .select("_doc.*", "shard", (F.col("before") + F.col("slot") - 1).alias("slot")))


def shard_documents(spark, folder: str, shards: int = 8) -> DataFrame:
    """Shard and slot of every document, with the size it counts for and its text's checksum."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return into_shards(docs, shards).select(
        "doc_id", text_size().alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
