"""How far the feature values that clients send have moved from those of the customer base."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.payload import FEATURE_NAMES, UNUSABLE, distinct_requests, with_features
from churnlens.session import ensure_checkpoint_dir


def value_counts(requests: DataFrame, features: DataFrame) -> DataFrame:
    """How often each feature has each value: ``sent`` per channel, or ``held`` by the customer base (null channel)."""
    usable = F.when(~F.col("payload_class").isin(*UNUSABLE), F.col("_x"))
    sent = with_features(distinct_requests(requests)).select("channel", F.posexplode(usable).alias("i", "x")).where("x IS NOT NULL")
    held = features.select(F.posexplode(F.array(*[F.col(f"`{n}`") for n in FEATURE_NAMES])).alias("i", "x")).where("x IS NOT NULL")
    none = F.lit(0).cast("long")
    return (sent.groupBy("channel", "i", "x").agg(F.count("*").alias("sent")).withColumn("held", none)
            .unionByName(held.groupBy("i", "x").agg(F.count("*").alias("held")).withColumns(
                {"sent": none, "channel": F.lit(None).cast("string")})))


def feature_drift(requests: DataFrame, features: DataFrame) -> DataFrame:
    """Per channel and feature: how many requests supply it, both means, and the distance of the distributions.

    The distance is the largest gap between the shares at or below a value
    (Kolmogorov-Smirnov). From one sent value to the next only the base's share grows,
    so the gap is greatest at a sent value or just before one. Distinct values are
    range-partitioned, and running totals start from one offset per partition, so no
    task holds all values of a feature.
    """
    ensure_checkpoint_dir(requests.sparkSession)
    width = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = (value_counts(requests, features).repartitionByRange(width, "i", "x")
              .withColumn("part", F.spark_partition_id()).checkpoint())

    def before(keys: list[str], c: str) -> DataFrame:
        earlier = Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        return counts.groupBy(*keys, "part").agg(F.sum(c).alias("n")).select(
            *keys, "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias(f"{c}_before"))

    upto = lambda *keys: Window.partitionBy(*keys, "part").orderBy("x").rangeBetween(Window.unboundedPreceding, 0)
    totals = counts.select("*", F.sum("held").over(upto("i")).alias("held_upto"),
                           F.sum("held").over(Window.partitionBy("i", "part", "x")).alias("held_here")).where("sent > 0")
    totals = totals.withColumn("sent_upto", F.sum("sent").over(upto("channel", "i")))
    base = counts.where("held > 0").groupBy("i").agg(
        F.sum("held").alias("customers"), (F.sum(F.col("x") * F.col("held")) / F.sum("held")).alias("base_mean"))
    channels = counts.where("sent > 0").groupBy("channel", "i").agg(
        F.sum("sent").alias("requests"), (F.sum(F.col("x") * F.col("sent")) / F.sum("sent")).alias("request_mean"))
    sent, held = F.col("sent_before") + F.col("sent_upto"), F.col("held_before") + F.col("held_upto")
    gap = lambda a, b: F.abs(a / F.col("requests") - b / F.col("customers"))
    rows = (totals.join(before(["i"], "held"), ["i", "part"]).join(before(["channel", "i"], "sent"), ["channel", "i", "part"])
            .join(channels, ["channel", "i"]).join(base, "i", "left"))
    name = F.element_at(F.array(*map(F.lit, FEATURE_NAMES)), F.col("i") + 1)
    return rows.groupBy("channel", name.alias("feature")).agg(
        F.first("requests").alias("requests"), F.first("request_mean").alias("request_mean"), F.first("base_mean").alias("base_mean"),
        F.max(F.greatest(gap(sent, held), gap(sent - F.col("sent"), held - F.col("held_here")))).alias("distance"))
