"""Values at given ranks, without sorting: exact quantiles, and cuts for splits and folds.

Rows are counted by group and value first. What holds a wanted rank is then narrowed
down. Approximate quantiles cut its values into bins, the bins are counted exactly,
and the bin that holds the rank is cut again, until few enough values are left to
read. Whatever the input, the driver sees some bins or values per wanted rank.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.session import ensure_checkpoint_dir

BINS = 64
READ_VALUES = 5_000  # a range of at most so many distinct values is read


class Found(NamedTuple):
    """A value, the number of smaller ones in its group, and how often it occurs."""
    value: float | int
    below: int
    count: int


class _Range(NamedTuple):
    """The values of a group above ``low`` and up to ``high`` (None: no bound); ``below`` counts those up to ``low``."""
    group: int
    low: float | int | None
    high: float | int | None
    below: int

    def holds(self) -> Column:
        inside = F.col("g") == self.group
        if self.low is not None:
            inside &= F.col("x") > self.low
        return inside if self.high is None else inside & (F.col("x") <= self.high)


def _first_of(choices: list[Column]) -> Column:
    """The position of the first condition that holds, null if none does."""
    out = F.when(choices[0], 0)
    for i, choice in enumerate(choices[1:], 1):
        out = out.when(choice, i)
    return out


def at_ranks(rows: DataFrame, wanted: Callable[[dict[int, int]], dict[int, list[int]]]) -> dict[tuple[int, int], Found]:
    """What stands at the wanted ranks (from 0) of each group, by (group, rank).

    ``rows`` has a group ``g`` and a value ``x``. ``wanted`` is given the groups' sizes
    and names the ranks.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    counts = rows.groupBy("g", "x").agg(F.count("*").alias("n")).checkpoint()
    sizes = {r.g: r.n for r in counts.groupBy("g").agg(F.sum("n").alias("n")).collect()}
    todo = {_Range(g, None, None, 0): ranks for g, ranks in wanted(sizes).items() if ranks}
    found = {}
    while todo:
        ranges, narrower = list(todo), {}
        inside = counts.withColumn("r", _first_of([r.holds() for r in ranges])).where("r IS NOT NULL")
        cuts = inside.groupBy("r").agg(F.count("*").alias("distinct"), F.percentile_approx(
            "x", [i / BINS for i in range(1, BINS)], 20 * BINS).alias("edges")).collect()
        few = [c.r for c in cuts if c.distinct <= READ_VALUES]
        edges = {c.r: sorted(set(c.edges)) for c in cuts if c.distinct > READ_VALUES}
        parts = {r: [] for r in range(len(ranges))}
        if few:
            for row in inside.where(F.col("r").isin(few)).select("r", "x", "n").collect():
                parts[row.r].append((row.x, row.n))
        if edges:
            bins = F.lit(None)
            for r, own in edges.items():
                bins = F.when(F.col("r") == r, F.coalesce(_first_of([F.col("x") <= e for e in own]), F.lit(len(own)))).otherwise(bins)
            for row in inside.withColumn("bin", bins).where("bin IS NOT NULL").groupBy("r", "bin").agg(F.sum("n").alias("n")).collect():
                parts[row.r].append((row.bin, row.n))
        for r, part in parts.items():
            part.sort()
            upto = list(accumulate(n for _, n in part))
            for rank in todo[ranges[r]]:
                at = bisect_left(upto, rank - ranges[r].below + 1)
                below = ranges[r].below + upto[at] - part[at][1]
                if r not in edges:
                    found[ranges[r].group, rank] = Found(part[at][0], below, part[at][1])
                    continue
                bounds = [ranges[r].low, *edges[r], ranges[r].high]
                narrower.setdefault(_Range(ranges[r].group, *bounds[part[at][0]:part[at][0] + 2], below), []).append(rank)
        todo = narrower
    return found


def column_quantiles(df: DataFrame, columns: dict[str, str | Column], probs: dict[str, list[float]]) -> dict[str, list[float | None]]:
    """Quantiles of the non-null values of several columns, interpolated between order statistics, from one read."""
    names = list(columns)
    values = F.array(*[F.struct(F.lit(i).alias("g"), (F.col(c) if isinstance(c, str) else c).cast("double").alias("x"))
                       for i, c in enumerate(columns.values())])
    rows = df.select(F.explode(values).alias("e")).select("e.*").where(F.col("x").isNotNull() & ~F.isnan("x"))
    sizes = {}

    def ranks(counted: dict[int, int]) -> dict[int, list[int]]:
        sizes.update(counted)
        return {g: sorted({at(p * (n - 1)) for p in probs[names[g]] for at in (math.floor, math.ceil)}) for g, n in counted.items()}

    found = at_ranks(rows, ranks)

    def quantile(g: int, p: float) -> float | None:
        if g not in sizes:
            return None
        place = p * (sizes[g] - 1)
        low, high = math.floor(place), math.ceil(place)
        a, b = found[g, low].value, found[g, high].value
        return a if low == high else (high - place) * a + (place - low) * b

    return {name: [quantile(g, p) for p in probs[name]] for g, name in enumerate(names)}


def exact_quantiles(df: DataFrame, col: str | Column, probs: list[float]) -> list[float | None]:
    """Quantiles of the non-null values of ``col`` at ``probs``, interpolated between order statistics."""
    return column_quantiles(df, {"x": col}, {"x": probs})["x"]


def exact_quantile(df: DataFrame, col: str | Column, p: float) -> float | None:
    """One exact quantile of the non-null values of ``col``."""
    return exact_quantiles(df, col, [p])[0]
