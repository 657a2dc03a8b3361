"""Connected components of links between numbers, without gathering them in one place."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.session import ensure_checkpoint_dir


def merge_links(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of ``a[i]`` and ``b[i]`` in place; ``roots[i]`` is the smallest node of i's group."""
    while len(a):
        a, b = roots[a], roots[b]
        apart = a != b
        a, b = np.minimum(a[apart], b[apart]), np.maximum(a[apart], b[apart])
        np.minimum.at(roots, b, a)
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def lowest_linked(links: DataFrame) -> DataFrame:
    """(node, root): for every node that a link (a, b) names, the smallest node it is connected to.

    Turns of two steps: each node hands its larger neighbours, then its smaller
    ones, to the smallest node it knows. Stars grow together until nothing
    changes, which takes a number of turns that grows with the logarithm of the
    longest chain. Nodes with many links are split by Spark's skew join.
    """
    ensure_checkpoint_dir(links.sparkSession)

    def smallest(pairs: DataFrame) -> DataFrame:
        # Checkpointed, or the join would reuse the grouping's partitions, which Spark can't split.
        return pairs.groupBy("u").agg(F.min("v").alias("m")).checkpoint()

    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").checkpoint()
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        low = smallest(both).withColumn("m", F.least("u", "m"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = smallest(large)
        small = large.join(low, "u")
        edges = (small.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(low.select("u", F.col("m").alias("v"))).distinct().checkpoint())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = now
