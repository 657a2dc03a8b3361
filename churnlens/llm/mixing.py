"""Mixing sources to target weights, in whole documents drawn from permuted blocks.

Each source gets a share of the mix by weight, at most a fixed multiple of its
own size. A source's documents lie in a random order fixed by a seed, cut into
blocks. A source with a target of 2.3 times its size gives every block twice and
the first 0.3 of them once more; the last block taken is cut where the next document
would exceed the target. That document is passed over, and the later ones that
still fit are taken in the same way, until none fits. One more document is added
if that comes nearer to the target.

Those exact block quotas are divided among the mix's output shards by a
splitting tree: each node deals its quotas to its two halves with a multivariate
hypergeometric draw, so every shard has the sources in proportion and no block
is dealt twice. Within a shard, documents are ordered by a seeded hash.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.common import WORD_PATTERN
from churnlens.session import ensure_checkpoint_dir

RUNS = "_runs array<struct<after: long, upto: long, most: double>>"
PLAN_SCHEMA = ("_source string, source_size long, target double, _whole int, _bits int, _last long, "
               f"{RUNS}, _splits array<long>")

#: Each source has from two to the first to two to the second power of blocks.
LEAST_BITS, MOST_BITS = 8, 20

#: The last place in a source's order.
END = (1 << 63) - 1


@dataclass
class Share:
    """One source's part in the mix."""
    source: str | None
    size: int
    target: float = 0.0
    whole: int = 0
    bits: int = 0
    last: int = -1
    #: What is still missing to the target.
    gap: float = 0.0
    #: (after, upto, most): documents of up to ``most`` words between two places of the order are taken once more.
    runs: list[tuple[int, int, float]] = field(default_factory=list)


def targets(sizes: list[int], weights: list[float], most: float) -> list[float]:
    """Share the sum of ``sizes`` by weight; none gets over ``most`` times its size, the rest share the excess."""
    result, free, left = [0.0] * len(sizes), {i for i, s in enumerate(sizes) if s}, float(sum(sizes))
    while free:
        unit = left / sum(weights[i] for i in free)
        full = {i for i in free if weights[i] * unit > most * sizes[i]}
        for i in full or free:
            result[i] = float(most * sizes[i]) if full else weights[i] * unit
        if not full:
            break
        left -= sum(result[i] for i in full)
        free -= full
    return result


def split_quotas(quotas: list[int], shards: int, seed: int) -> list[list[int]]:
    """Deal each source's blocks to ``shards``: per source, how many go left at each node of the tree.

    Nodes are listed in pre-order; a node over n shards has n // 2 of them on its left.
    """
    draw = np.random.default_rng(seed)
    nodes: list[np.ndarray] = []

    def descend(here: np.ndarray, n: int) -> None:
        if n == 1:
            return
        left = draw.multivariate_hypergeometric(here, int(here.sum()) * (n // 2) // n, method="marginals")
        nodes.append(left)
        descend(left, n // 2)
        descend(here - left, n - n // 2)

    descend(np.asarray(quotas, dtype=np.int64), shards)
    return [[int(node[i]) for node in nodes] for i in range(len(quotas))]


def _leaf(place: Column, splits: Column, n: int, node: int = 0, first: int = 0) -> Column:
    """The shard of the ``place``-th block of a source, found by walking down the tree."""
    if n == 1:
        return F.lit(first)
    left, half = F.element_at(splits, node + 1), n // 2
    return (F.when(place < left, _leaf(place, splits, half, node + 1, first))
            .otherwise(_leaf(place - left, splits, n - half, node + half, first + half)))


def word_count() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def _order(seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 1)


def _block() -> Column:
    return F.expr("shiftright(_order, 63 - _bits)")


def _in_runs() -> Column:
    return F.exists("_runs", lambda run: (F.col("_order") > run["after"]) & (F.col("_order") <= run["upto"])
                    & (F.col("size") <= run["most"]))


def _fill(placed: DataFrame, shares: list[Share]) -> None:
    """Choose the documents that close each share's gap, first come first served in the order.

    Each turn ends at a document that exceeds the gap, and later turns look only
    at smaller ones, so that their number grows with the logarithm of the sizes.
    """
    spark, after = placed.sparkSession, {s.source: -1 for s in shares}
    still_open = shares
    while still_open:
        part = spark.createDataFrame([(s.source, s.bits, after[s.source], s.gap) for s in still_open],
                                     "_source string, _bits int, _after long, _gap double")
        fitting = placed.join(F.broadcast(part), F.col("source").eqNullSafe(F.col("_source")) & (
            F.col("_order") > F.col("_after")) & (F.col("size") <= F.col("_gap"))).withColumn("_block", _block())
        # Find the block, then the document, that exceeds the gap.
        blocks = fitting.groupBy("_source", "_gap", "_block").agg(F.sum("size").alias("words"))
        upto = F.sum("words").over(Window.partitionBy("_source").orderBy("_block"))
        reached = {r["_source"]: r for r in blocks.withColumn("upto", upto).groupBy("_source").agg(
            F.sum("words").alias("words"), F.max("_block").alias("end"),
            F.min(F.when(F.col("upto") > F.col("_gap"), F.struct("_block", (F.col("upto") - F.col("words")).alias("before"))))
            .alias("full")).collect()}
        full = spark.createDataFrame([(k, *r["full"]) for k, r in reached.items() if r["full"]],
                                     "_at string, _full long, _before long")
        got = F.col("_before") + F.sum("size").over(Window.partitionBy("_source").orderBy("_order"))
        stops = {} if all(r["full"] is None for r in reached.values()) else {r["_source"]: r for r in fitting.join(
            F.broadcast(full), F.col("_source").eqNullSafe(F.col("_at")) & (F.col("_block") == F.col("_full")))
            .withColumn("got", got).groupBy("_source").agg(
                F.min(F.when(F.col("got") > F.col("_gap"), F.col("_order"))).alias("stop"),
                F.max(F.when(F.col("got") <= F.col("_gap"), F.col("got"))).alias("got")).collect()}
        for share in still_open:
            if r := reached.get(share.source):
                stop = stops.get(share.source)
                # What is less than a block counts as part of the last one.
                if share.last < 0 or share.gap * 2 ** share.bits >= share.size:
                    share.last = r["full"]["_block"] if stop else r["end"]
                share.runs.append((after[share.source], stop["stop"] - 1 if stop else END, share.gap))
                share.gap -= (stop["got"] or r["full"]["before"]) if stop else r["words"]
                after[share.source] = stop["stop"] if stop else END
        still_open = [s for s in still_open if s.source in stops and s.gap > 0]
    part = spark.createDataFrame([(s.source, s.gap, s.runs) for s in shares if s.gap > 0],
                                 f"_source string, _gap double, {RUNS}")
    size = F.sum("size").alias("size")
    nearer = {r["_source"]: r["best"] for r in placed.join(
        F.broadcast(part), F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") < 2 * F.col("_gap")))
        .where(~_in_runs()).groupBy("_source", "_gap", "_order").agg(size).where(F.col("size") < 2 * F.col("_gap"))
        .groupBy("_source").agg(F.min(F.struct(F.abs(F.col("size") - F.col("_gap")), "_order")).alias("best")).collect()}
    for share in shares:
        if best := nearer.get(share.source):
            share.last = max(0, share.last)
            share.runs.append((best["_order"] - 1, best["_order"], 2 * share.gap))


def plan_mix(sized: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = 3, shards: int = 8,
             block_words: int = 50_000, seed: int = 17) -> DataFrame:
    """One row per source saying which of its documents the mix takes, and how often.

    ``sized`` has doc_id, source and size. Sources are sorted by code point with
    null last and take ``weights`` in turn, so a mix has as many rows here as it
    has named sources.
    """
    spark = sized.sparkSession
    rows = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()
    # Enough blocks for even shards, and few enough to count: they grow with the largest sources.
    finest = min(MOST_BITS, 28 - len(rows).bit_length())
    shares = [Share(r.source, r["size"]) for r in sorted(rows, key=lambda r: (r.source is None, r.source or ""))]
    for i, target in enumerate(targets([s.size for s in shares], [weights[i % len(weights)] for i in range(len(shares))],
                                       most)):
        share = shares[i]
        share.target = target
        share.whole = min(most, int(target // share.size)) if share.size else 0
        share.gap = target - share.whole * share.size
        share.bits = max(0, min(finest, max(LEAST_BITS, (share.size // block_words).bit_length())))
    _fill(sized.where("size > 0").withColumn("_order", _order(seed)), [s for s in shares if s.gap > 0])
    splits = split_quotas([(s.whole << s.bits) + s.last + 1 for s in shares], shards, seed)
    return F.broadcast(spark.createDataFrame(
        [(s.source, s.size, s.target, s.whole, s.bits, s.last, s.runs, splits[i])
         for i, s in enumerate(shares)], PLAN_SCHEMA))


def draw(docs: DataFrame, plan: DataFrame, shards: int = 8, seed: int = 17) -> DataFrame:
    """Add to each document its source's figures and ``draws``, one (shard, place) for each time it is taken.

    ``docs`` has doc_id, source and size, as the plan's documents had.
    """
    joined = (docs.join(plan, F.col("source").eqNullSafe(F.col("_source")))
              .withColumn("_order", _order(seed)).withColumn("_block", _block()))
    taken = F.col("_whole") + _in_runs().cast("int")
    blocks = F.pow(F.lit(2), F.col("_bits")).cast("long")

    def one(turn: Column) -> Column:
        # Each whole turn starts at another block, so that turns are permuted anew.
        turned = F.when(turn < F.col("_whole"), (F.col("_block") * 5 + turn * 7919) % blocks)
        turned = turned.otherwise(F.least("_block", "_last"))
        return F.struct(_leaf(turn * blocks + turned, F.col("_splits"), shards).cast("int").alias("shard"),
                        F.xxhash64(F.lit(seed + 1), turn, F.col("doc_id")).alias("place"))

    draws = F.when(taken > 0, F.transform(F.sequence(F.lit(0), taken - 1), one)).otherwise(F.array())
    return (joined.withColumn("draws", draws)
            .drop("_source", "_whole", "_bits", "_last", "_runs", "_splits", "_order", "_block"))


def mixed(docs: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The mix itself: ``docs`` with each row as often as it is taken, by shard and place; columns stay as they are.

    Documents of no words are never needed for a target; they come along with
    the part of their source that is taken. Null sources form one source. Rows
    that repeat a ``key`` share a place in the order. An empty table gives an empty mix.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sized = [F.col(key).alias("doc_id"), "source", word_count().alias("size")]
    plan = plan_mix(docs.select(*sized).checkpoint(), **options)
    drawn = draw(docs.select(F.struct(*docs.columns).alias("_doc"), *sized), plan)
    return drawn.select("_doc", F.explode("draws").alias("_draw")).orderBy("_draw").select("_doc.*")


def mix_documents(spark, folder: str) -> DataFrame:
    """How many words of every document the mix takes, beside its source's size and target."""
    ensure_checkpoint_dir(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sized = docs.select("doc_id", "source", word_count().alias("size")).checkpoint()
    return draw(sized, plan_mix(sized)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("draws")).alias("taken"), "draws")
