"""Alerts for customers who rise into high risk, kept up to date from the score log.

A score raises an alert if its tier is High or Critical and ranks above that of the
customer's score before it. Scores may arrive in any order, so a late one can change
the alert of the score after it, and of no other. Each micro-batch writes its own
scores and the ones it changed to a new folder, with what now holds for them. The
alert table is each score's newest row, where that is an alert.

A micro-batch reads only the buckets of earlier scores that its customers fall into.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.functions.columns import AT_RISK_TIERS, tier_order
from churnlens.operators.history import accumulate, busy_customers
from churnlens.session import ensure_checkpoint_dir, run_id
from churnlens.sources.tables import SCHEMAS
from churnlens.streaming.requests import committed_updates, latest_updates, table_stream

BUCKETS = 64  # folders a micro-batch's customers are dealt to; fixed for the life of an alert table
STRETCH = 100_000  # score ids that are run through together
SCORE_COLUMNS = ["score_id", "customer_id", "risk_tier", "risk_score", "scored_at"]
ALERT_SCHEMA = T.StructType([
    *[SCHEMAS["customer_risk_scores"][c] for c in SCORE_COLUMNS], T.StructField("previous_tier", T.StringType()),
    T.StructField("alert", T.BooleanType()), T.StructField("new", T.BooleanType()), T.StructField("bucket", T.IntegerType())])


def alert_changes(known: DataFrame, new: DataFrame, busy: list[str] | None = None) -> DataFrame:
    """The new scores, and the known ones that follow directly on a new one, with whether they raise an alert.

    The scores of ``busy`` customers (if not given, of all) are run through by stretches of their numbers.
    """
    rows = known.select(*SCORE_COLUMNS, F.lit(False).alias("new")).unionByName(new.select(*SCORE_COLUMNS, F.lit(True).alias("new")))
    # Counted backwards, the scores before one are those that come after it.
    backwards = rows.withColumns({"pos": -F.col("score_id"), "stretch": -F.floor(F.col("score_id") / STRETCH)})
    before = accumulate(backwards, {}, {"before": ("max", F.struct("score_id", "risk_tier", "new"))}, "stretch", busy=busy)
    rises = F.col("risk_tier").isin(AT_RISK_TIERS) & (tier_order("risk_tier") > tier_order("before.risk_tier"))
    return before.where(F.col("new") | F.col("before.new")).select(
        *SCORE_COLUMNS, F.col("before.risk_tier").alias("previous_tier"), F.coalesce(rises, F.lit(False)).alias("alert"), "new")


def run_risk_alerts(spark: SparkSession, base_dir: str, out_root: str, files_per_trigger: int | None = None) -> None:
    """Read the score log to its end and bring the alert table at ``out_root`` up to date."""
    bucket = F.pmod(F.xxhash64("customer_id"), F.lit(BUCKETS)).cast("int")

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        ensure_checkpoint_dir(session)
        new = batch.withColumn("bucket", bucket).checkpoint()
        touched = [r[0] for r in new.select("bucket").distinct().collect()]
        earlier = committed_updates(session, out_root, ALERT_SCHEMA, before=batch_id).where(F.col("new") & F.col("bucket").isin(touched))
        known = earlier.join(new.select("customer_id").distinct(), "customer_id", "left_semi")
        (alert_changes(known, new, busy_customers(earlier, new)).withColumn("bucket", bucket).hint("rebalance", "bucket")
         .write.partitionBy("bucket").parquet(f"{out_root}/updates/batch={batch_id}/attempt={run_id()}"))

    scores = table_stream(spark, base_dir, "customer_risk_scores", files_per_trigger).select(*SCORE_COLUMNS).dropDuplicates(["score_id"])
    query = (scores.writeStream.foreachBatch(write).option("checkpointLocation", f"{out_root}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def risk_alerts(spark: SparkSession, out_root: str) -> DataFrame:
    """The alerts that hold after all scores read so far."""
    # A score's first row has no older one to replace, so it only matters if it is an alert.
    return latest_updates(spark, out_root, ["score_id"], ALERT_SCHEMA, among="alert OR NOT new").where("alert").select(
        "score_id", "customer_id", "risk_tier", "risk_score", "scored_at", "previous_tier")
