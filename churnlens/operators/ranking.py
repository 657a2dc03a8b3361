"""Global ranks, tiles and seeded sampling without a single-partition window.

A window with no ``partitionBy`` moves every row into one task. Instead,
``global_rank`` range-partitions on the sort keys (Spark samples the key
distribution, so one hot value is spread over many partitions because the
tie-breaking keys take part in the bounds), sorts within each partition and
tags rows with ``monotonically_increasing_id`` = partition << 33 | position.
The tagged frame is checkpointed so a lost executor recomputes nothing
inconsistent; per-partition counts (one row per partition) become offsets.

Randomness is a hash of the seed and the row key, so results do not depend on
how the input is partitioned or ordered.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.operators.quantiles import at_ranks
from churnlens.session import ensure_checkpoint_dir


def _order(cols) -> list[Column]:
    return [F.col(c).asc() if isinstance(c, str) else c for c in cols]


def global_rank(df: DataFrame, order: list, rank_col: str = "rank",
                num_partitions: int | None = None) -> DataFrame:
    """Add a 1-based ``rank_col`` numbering rows in ``order`` (make it total), or as they lie if it is empty."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = _order(order)
    sorted_rows = df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys) if keys else df
    tagged = sorted_rows.withColumn("_rid", F.monotonically_increasing_id()).checkpoint(eager=True)
    pid = F.shiftright("_rid", 33)
    counts = tagged.groupBy(pid.alias("_pid")).agg(F.count("*").alias("n")).collect()
    offsets, run = [], 0
    for row in sorted(counts):
        offsets.append((row["_pid"], run))
        run += row["n"]
    offsets = spark.createDataFrame(offsets, "_pid long, _before long")
    local = F.col("_rid").bitwiseAND(F.lit((1 << 33) - 1))
    # One offset row per partition, whatever the number of rows.
    return (tagged.withColumn("_pid", pid).join(F.broadcast(offsets), "_pid")
            .withColumn(rank_col, F.col("_before") + local + 1).drop("_rid", "_pid", "_before"))


def ntile_of_rank(rank: Column, n: Column | int, k: int) -> Column:
    """NTILE(k) from a 1-based rank among n rows: the first n mod k tiles get one more."""
    n = F.lit(n) if isinstance(n, int) else n
    q = F.floor(n / k)
    m = n - q * k
    c = m * (q + 1)
    r = rank - 1
    return F.when(rank <= c, F.floor(r / (q + 1)) + 1).otherwise(m + F.floor(F.try_divide(r - c, q)) + 1).cast("int")


def seeded_hash(seed: int, *cols) -> Column:
    """A 64-bit hash of the seed and the given columns: repeatable randomness."""
    return F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])


def shuffle_rows(df: DataFrame, key: str = "customer_id", seed: int = 42,
                 position_col: str = "position") -> DataFrame:
    """A seeded random order: position 1..n, fixed by the seed and the key."""
    return global_rank(df.withColumn("_h", seeded_hash(seed, key)), ["_h", key], position_col).drop("_h")


def _label_counts(df: DataFrame, label: str) -> dict:
    return {r[0]: r[1] for r in df.groupBy(label).count().collect()}


def _parts(df: DataFrame, label: str, keys: list[str], seed: int, cuts) -> DataFrame:
    """Add ``_part``: how many of its label's ranks in ``cuts`` a row has reached in seeded random order.

    The hashes at those ranks are looked up, so rows are only compared, never sorted.
    Rows of equal hash go by their keys. ``cuts`` gives ranks from 0 by label, from the labels' sizes.
    """
    wanted = {}

    def ranks(sizes: dict) -> dict:
        wanted.update(cuts(sizes))
        return {lab: [c for c in wanted[lab] if c < sizes[lab]] for lab in sizes}

    hashed = df.withColumn("_h", seeded_hash(seed, *keys))
    found = at_ranks(hashed.select(F.col(label).alias("g"), F.col("_h").alias("x")), ranks)
    tied = [(F.col(label) == lab) & (F.col("_h") == f.value) for (lab, _), f in found.items() if f.count > 1]
    if tied:
        among = reduce(or_, tied)
        place = F.row_number().over(Window.partitionBy(label, "_h").orderBy(*keys))
        hashed = hashed.where(~among).withColumn("_tie", F.lit(1)).unionByName(hashed.where(among).withColumn("_tie", place))
    else:
        hashed = hashed.withColumn("_tie", F.lit(1))
    part = F.lit(0)
    for (lab, rank), f in found.items():
        reached = (F.col("_h") > f.value) | ((F.col("_h") == f.value) & (F.col("_tie") + f.below > rank))
        part = part + ((F.col(label) == lab) & reached).cast("int")
    return hashed.withColumn("_part", part).drop("_h", "_tie")


def split_quotas(counts: dict, test: float) -> dict:
    """Test rows per label: ceil(test x n) shared by largest remainder, in exact fractions."""
    n = sum(counts.values())
    share = Fraction(str(test))
    n_test = math.ceil(share * n)
    exact = {lab: Fraction(n_test * c, n) for lab, c in counts.items()} if n else {}
    quota = {lab: math.floor(v) for lab, v in exact.items()}
    rest = n_test - sum(quota.values())
    for lab in sorted(exact, key=lambda x: (-(exact[x] - quota[x]), x))[:rest]:
        quota[lab] += 1
    return quota


def stratified_split(df: DataFrame, label: str = "label", keys: list[str] | None = None,
                     test: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``split`` (train/test) keeping each label's share; exact sizes."""
    keys = keys or ["customer_id"]
    parts = _parts(df, label, keys, seed, lambda sizes: {lab: [quota] for lab, quota in split_quotas(sizes, test).items()})
    return parts.withColumn("split", F.when(F.col("_part") == 0, "test").otherwise("train")).drop("_part")


def stratified_folds(df: DataFrame, label: str = "label", keys: list[str] | None = None,
                     k: int = 5, seed: int = 42) -> DataFrame:
    """Add ``fold`` 0..k-1; within each label fold sizes differ by at most one."""
    keys = keys or ["customer_id"]
    return _parts(df, label, keys, seed, lambda sizes: {
        lab: [-(-n * fold // k) for fold in range(1, k)] for lab, n in sizes.items()}).withColumnRenamed("_part", "fold")


def resample(df: DataFrame, n: int, seed: int = 42, key: str = "customer_id",
             rows: int | None = None) -> DataFrame:
    """Exactly n draws with replacement, each uniform over ``df``'s rows.

    Rows are numbered by ``key`` (so the result ignores input partitioning);
    draw i picks row hash(seed, i) mod m + 1 through an equi-join.
    """
    spark = df.sparkSession
    m = rows if rows is not None else df.count()
    if m == 0 or n == 0:
        return df.limit(0).withColumn("draw_id", F.lit(None).cast("long"))
    ranked = global_rank(df, [key], "_row")
    draws = (spark.range(n).withColumnRenamed("id", "draw_id")
             .withColumn("_row", F.pmod(seeded_hash(seed, F.col("draw_id")), F.lit(m)) + 1))
    return draws.join(ranked, "_row").drop("_row")


def balance_classes(df: DataFrame, label: str = "label", key: str = "customer_id",
                    seed: int = 42) -> DataFrame:
    """Every majority row once plus the minority drawn with replacement to the same size.

    The majority is the label with more rows (label 0 on a tie). Majority rows
    carry a null ``draw_id``.
    """
    counts = _label_counts(df, label)
    if not counts:
        return df.withColumn("draw_id", F.lit(None).cast("long"))
    c0, c1 = counts.get(0, 0), counts.get(1, 0)
    major, minor = (0, 1) if c0 >= c1 else (1, 0)
    n = counts.get(major, 0)
    majority = df.where(F.col(label) == major).withColumn("draw_id", F.lit(None).cast("long"))
    minority = resample(df.where(F.col(label) == minor), n, seed, key, rows=counts.get(minor, 0))
    return majority.unionByName(minority)
