"""Continuous jobs over the scoring-request log.

The log is read as a file stream. A request delivered again is recognised by its
request_id, however much later it comes: the ids seen so far are kept as state,
spread over the cluster, and no request is ever too late to count. Scored requests
and unusable ones go to two partitions of an append-only file sink, whose commit
log makes every micro-batch land exactly once across stops and restarts. Windowed counts run in update mode with no
event-time watermark, so a late request still updates its hour; each
micro-batch's updated rows are written to a new attempt folder, and readers
take one committed attempt per micro-batch and each key's newest version.
Nothing is ever overwritten or deleted.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.functions.columns import count_where, utc_hour_start
from churnlens.functions.payload import UNUSABLE, with_features
from churnlens.operators.scoring import response_body, score_requests
from churnlens.session import run_id
from churnlens.sources.fs import child_dirs, committed, is_dir
from churnlens.sources.tables import SCHEMAS, table_path


def table_stream(spark: SparkSession, base_dir: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """A table as a stream of its files: a folder's, or all those beside each other that start with its name."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    folder = table_path(base_dir, name)
    return reader.parquet(folder) if is_dir(spark, folder) else reader.option("pathGlobFilter", f"{name}*.parquet").parquet(base_dir)


def request_stream(spark: SparkSession, base_dir: str, files_per_trigger: int | None = None,
                   once: bool = True) -> DataFrame:
    """The request log as a stream, each request once (``once=False``: as logged)."""
    s = table_stream(spark, base_dir, "score_requests", files_per_trigger)
    return s.dropDuplicates(["request_id"]) if once else s


SCORED_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("sent_at", T.TimestampType()), T.StructField("customer_id", T.StringType()),
    T.StructField("error", T.StringType()), T.StructField("features_supplied", T.IntegerType()),
    T.StructField("churn_probability", T.DoubleType()), T.StructField("risk_score", T.DoubleType()),
    T.StructField("risk_tier", T.StringType()), T.StructField("recommended_action", T.StringType()),
    T.StructField("response", T.StringType()),
])
OUTPUT_SCHEMA = T.StructType([*SCORED_SCHEMA.fields, T.StructField("outcome", T.StringType())])
VOLUME_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("channel", T.StringType()),
    T.StructField("customer_id", T.StringType()), T.StructField("requests", T.LongType()),
    T.StructField("unusable", T.LongType()), T.StructField("late", T.LongType()),
])
TIER_SCHEMA = T.StructType([T.StructField("window_start", T.TimestampType())] + [
    T.StructField(c, T.LongType()) for c in ("requests", "errors", "low", "medium", "high", "critical")])


def _conformed(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _update_writer(out_root: str):
    """foreachBatch writer: each attempt of a micro-batch lands in its own new folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(f"{out_root}/updates/batch={batch_id}/attempt={run_id()}")
    return write


def run_score_stream(spark: SparkSession, model: PipelineModel, base_dir: str, out_root: str,
                     files_per_trigger: int | None = None):
    """Score requests as they arrive. One query writes both outputs, so each request is parsed and scored once.

    Scored requests and errors are two partitions of one file sink. Its log knows
    every micro-batch, so one that is run again adds nothing.
    """
    rows = response_body(score_requests(model, request_stream(spark, base_dir, files_per_trigger), keep=["received_at", "sent_at"]))
    outcome = F.when(F.col("error").isNull(), "scored").otherwise("error")
    q = (_conformed(rows.withColumn("outcome", outcome), OUTPUT_SCHEMA).writeStream.format("parquet").outputMode("append")
         .partitionBy("outcome").option("path", f"{out_root}/requests")
         .option("checkpointLocation", f"{out_root}/_checkpoint/requests").trigger(availableNow=True).start())
    q.awaitTermination()


def read_scored(spark: SparkSession, out_root: str) -> DataFrame:
    """Everything the scoring stream emitted; ``outcome`` tells scored requests from errors."""
    if not is_dir(spark, f"{out_root}/requests"):
        return spark.createDataFrame([], OUTPUT_SCHEMA).drop("response")
    return spark.read.schema(OUTPUT_SCHEMA).parquet(f"{out_root}/requests").drop("response")


def committed_updates(spark: SparkSession, out_root: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The rows of one committed attempt per micro-batch, with ``batch`` and ``attempt``; only batches ``before`` one if given."""
    root = f"{out_root}/updates"
    paths = []
    for b in child_dirs(spark, root):
        done = [a for a in child_dirs(spark, f"{root}/{b}") if committed(spark, f"{root}/{b}/{a}")]
        if done and (before is None or int(b.removeprefix("batch=")) < before):
            paths.append(f"{root}/{b}/{done[0]}")
    stored = T.StructType([*schema.fields, T.StructField("batch", T.LongType()), T.StructField("attempt", T.StringType())])
    return spark.read.option("basePath", root).schema(stored).parquet(*paths) if paths else spark.createDataFrame([], stored).limit(0)


def latest_updates(spark: SparkSession, out_root: str, keys: list[str], schema: T.StructType, among: str = "true") -> DataFrame:
    """Each key's newest row, ``among`` those that meet a condition."""
    u = committed_updates(spark, out_root, schema).where(among)
    w = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    return u.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "batch", "attempt")


def run_volume_windows(spark: SparkSession, base_dir: str, out_root: str, files_per_trigger: int | None = None,
                       late_seconds: int = 60, max_lateness: str | None = None):
    """Hourly per-channel request counts by event time, kept per customer in state.

    By default no hour is ever closed, so a request counts however late it
    comes. ``max_lateness`` (such as "30 days") instead puts a watermark on
    the event time: hours older than it are evicted from state and requests
    arriving after that are left out, trading completeness for bounded state.
    """
    if max_lateness:
        # One watermark per stream: copies share their event time, so the
        # de-duplication can run under the event-time watermark as well.
        raw = request_stream(spark, base_dir, files_per_trigger, once=False)
        s = (raw.withColumn("_event", F.coalesce("sent_at", "received_at")).withWatermark("_event", max_lateness)
             .dropDuplicates(["request_id", "_event"]))
        hour = F.window("_event", "1 hour")
    else:
        s = request_stream(spark, base_dir, files_per_trigger).withColumn(
            "_event", F.coalesce("sent_at", "received_at"))
        hour = utc_hour_start("_event")
    s = with_features(s)
    late = (F.unix_micros("received_at") - F.unix_micros("sent_at")) > late_seconds * 1_000_000
    agg = (s.groupBy(hour.alias("_w"), "channel", "customer_id")
           .agg(F.count("*").alias("requests"), count_where(F.col("payload_class").isin(*UNUSABLE)).alias("unusable"),
                count_where(late).alias("late"))
           .withColumn("window_start", F.col("_w.start") if max_lateness else F.col("_w")))
    q = (_conformed(agg, VOLUME_SCHEMA).writeStream.outputMode("update").foreachBatch(_update_writer(out_root))
         .option("checkpointLocation", f"{out_root}/_checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return q


def volume_windows(spark: SparkSession, out_root: str) -> DataFrame:
    """Current hourly counts from the stream's sink."""
    cur = latest_updates(spark, out_root, ["window_start", "channel", "customer_id"], VOLUME_SCHEMA)
    return (cur.groupBy("window_start", "channel")
            .agg(F.sum("requests").alias("requests"), F.sum("unusable").alias("unusable"), F.sum("late").alias("late"),
                 F.count("customer_id").alias("distinct_customers"))
            .orderBy("window_start", "channel"))


def run_tier_counts(spark: SparkSession, scored_root: str, out_root: str):
    """Hourly counts per risk tier over the scoring stream's output, read as a stream."""
    s = spark.readStream.schema(OUTPUT_SCHEMA).parquet(f"{scored_root}/requests")
    event = F.coalesce("sent_at", "received_at")
    tier = F.col("risk_tier")
    agg = (s.groupBy(utc_hour_start(event).alias("window_start"))
           .agg(F.count("*").alias("requests"), count_where(F.col("error").isNotNull()).alias("errors"),
                count_where(tier == "Low Risk").alias("low"), count_where(tier == "Medium Risk").alias("medium"),
                count_where(tier == "High Risk").alias("high"), count_where(tier == "Critical Risk").alias("critical")))
    q = (_conformed(agg, TIER_SCHEMA).writeStream.outputMode("update").foreachBatch(_update_writer(out_root))
         .option("checkpointLocation", f"{out_root}/_checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return q


def tier_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """Current hourly tier counts from the stream's sink."""
    return latest_updates(spark, out_root, ["window_start"], TIER_SCHEMA).orderBy("window_start")
