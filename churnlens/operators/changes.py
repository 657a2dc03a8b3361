"""Applying the customer change feed: merge, point-in-time snapshots, ingest.

The merge is a fold with ``max`` over orderable structs, so it is associative,
commutative and idempotent. Per customer it keeps, for each updatable column,
the newest non-null value with its position (changed_at, change_id); the
newest delete position; and the newest change overall. The base extract is
folded in as upserts positioned before every real change. Because the fold is
a max, arrival order does not matter (late changes land by changed_at),
re-applying a batch changes nothing, and a stored state can absorb a new batch
by one more grouped ``max``. Each fold is a two-phase aggregate on customer_id,
so a customer with a third of all changes is collapsed map-side.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.columns import parse_money_text
from churnlens.operators.customers import distinct_customers
from churnlens.session import ensure_checkpoint_dir, run_id
from churnlens.sources.fs import child_dirs, committed
from churnlens.sources.tables import SCHEMAS, VALUE_DOMAINS

UPDATABLE = ["tenure", "contract", "internet_service", "payment_method", "monthly_charges", "total_charges", "churn"]
_BEFORE_ALL = -(1 << 62)  # position of base rows: before every real change


def _position(ts_micros, change_id):
    return F.struct(ts_micros.alias("t"), change_id.alias("i"))


def change_events(updates: DataFrame, as_of: _dt.datetime | None = None, columns: list[str] = UPDATABLE) -> DataFrame:
    """Distinct changes (repeats are copies) to the given columns, optionally only those changed by ``as_of``.

    Copies agree in every column, so ``distinct`` over the used columns is a
    hash aggregate that collapses them map-side.
    """
    d = updates.select("customer_id", "change_id", "op", "changed_at", *columns).distinct()
    if as_of is not None:
        d = d.where(F.col("changed_at") <= F.lit(as_of))
    return d.select("customer_id", _position(F.unix_micros("changed_at"), F.col("change_id")).alias("pos"),
                    "op", "change_id", *columns)


def base_events(subscribers: DataFrame, place: int = _BEFORE_ALL, columns: list[str] = UPDATABLE) -> DataFrame:
    """The extract as upserts positioned before every change, and among extracts by ``place``."""
    d = distinct_customers(subscribers, columns)
    return d.select("customer_id", _position(F.lit(_BEFORE_ALL), F.lit(place).cast("long")).alias("pos"),
                    F.lit("upsert").alias("op"), F.lit(None).cast("long").alias("change_id"), *columns)


def state_parts(columns: list[str] = UPDATABLE) -> dict[str, Column]:
    """What one event adds to a customer's state, by state column; the state is the greatest of each.

    Events that are neither upsert nor delete add nothing.
    """
    is_up = F.col("op") == "upsert"
    parts = {"del_pos": F.when(F.col("op") == "delete", F.col("pos")),
             "last": F.when(F.col("op").isin("upsert", "delete"),
                            F.struct(F.col("pos").alias("p"), F.col("op").alias("op"), F.col("change_id").alias("id")))}
    for c in columns:
        parts[f"s_{c}"] = F.when(is_up & F.col(c).isNotNull(), F.struct(F.col("pos").alias("p"), F.col(c).alias("v")))
    return parts


def fold(events: DataFrame, *keys: str) -> DataFrame:
    """Fold events into one state row per customer, or per ``keys`` (see module notes)."""
    return events.groupBy(*keys or ["customer_id"]).agg(*[F.max(part).alias(c) for c, part in state_parts().items()])


def present() -> Column:
    """Whether a state row's customer exists."""
    return F.coalesce(F.col("last.op") == "upsert", F.lit(False))


def value(c: str) -> Column:
    """A column's value in a state row; what was set before the last delete is gone."""
    return F.when(F.col("del_pos").isNull() | (F.col(f"s_{c}.p") > F.col("del_pos")), F.col(f"s_{c}.v"))


def materialize(state: DataFrame) -> DataFrame:
    """Customers present after the fold, with their column values and last change id."""
    return state.where(present()).select("customer_id", *[value(c).alias(c) for c in UPDATABLE],
                                         F.col("last.id").alias("last_change_id"))


def merge_updates(subscribers: DataFrame, updates: DataFrame, as_of: _dt.datetime | None = None) -> DataFrame:
    """Final customer state after applying the change feed (up to ``as_of`` if given)."""
    state = fold(base_events(subscribers).unionByName(change_events(updates, as_of)))
    return materialize(state)


# ---------------------------------------------------------------------------
# A stored state table that absorbs change batches in place.

@dataclass
class Applied:
    """What a stored state has absorbed, and the folder that holds each bucket of customers."""
    last_change_id: int
    buckets: int
    folders: dict[int, str]


def last_applied(spark: SparkSession, root: str) -> tuple[int, Applied | None]:
    """Number and content of the last complete version of the state at ``root``; 0 if there is none."""
    done = [d for d in child_dirs(spark, root) if d.startswith("v") and committed(spark, f"{root}/{d}/applied")]
    if not done:
        return 0, None
    return int(done[-1][1:7]), Applied(*spark.read.parquet(f"{root}/{done[-1]}/applied").first())


def _buckets(spark: SparkSession, root: str, folders: list[str], like: DataFrame) -> DataFrame:
    return spark.read.schema(like.schema).parquet(*[f"{root}/{f}" for f in folders]) if folders else like.limit(0)


def apply_changes(spark: SparkSession, root: str, subscribers: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge the extract and the change feed into the state stored at ``root``; return the customer table.

    Customers are stored in buckets. A run takes only changes with ids above the last
    one applied and extract rows that are new or differ from the last extract, and
    rewrites only the buckets they fall into. Values of a newer extract replace those of
    an older one and give way to any change. Nothing is overwritten: a run writes a new
    version that refers to earlier folders for its other buckets, and which counts once
    its ``applied`` record is there. So a run that stopped half-way is simply repeated.
    """
    ensure_checkpoint_dir(spark)
    number, before = last_applied(spark, root)
    before = before or Applied(-1, int(spark.conf.get("spark.sql.shuffle.partitions")), {})
    bucket = F.pmod(F.xxhash64("customer_id"), F.lit(before.buckets)).cast("int")
    digest = F.struct(F.lit(number).alias("extract"), F.xxhash64(*UPDATABLE).alias("digest"))
    like = fold(base_events(subscribers)).withColumn("source", F.struct(F.lit(0).alias("extract"), F.lit(0).cast("long").alias("digest")))
    stored = _buckets(spark, root, sorted(before.folders.values()), like)

    rows = base_events(subscribers, _BEFORE_ALL + number).withColumn("source", digest)
    known = stored.select("customer_id", F.col("source.digest").alias("digest"))
    rows = rows.withColumn("digest", F.col("source.digest")).join(known, ["customer_id", "digest"], "left_anti").drop("digest")
    changes = change_events(updates.where(F.col("change_id") > before.last_change_id))
    events = rows.unionByName(changes, allowMissingColumns=True)
    aggregates = {**state_parts(), "source": F.col("source")}
    news = events.groupBy("customer_id").agg(*[F.max(part).alias(c) for c, part in aggregates.items()]).checkpoint()

    touched = [r[0] for r in news.select(bucket.alias("b")).distinct().collect()]
    if touched:
        version = f"v{number + 1:06d}-{run_id()}"
        held = _buckets(spark, root, [before.folders[b] for b in touched if b in before.folders], like)
        merged = held.unionByName(news).withColumn("bucket", bucket).repartition(len(touched), "bucket")
        columns = [c for c in news.columns if c != "customer_id"]
        (merged.groupBy("bucket", "customer_id").agg(*[F.max(c).alias(c) for c in columns])
         .write.partitionBy("bucket").parquet(f"{root}/{version}/state"))
        last = updates.agg(F.max("change_id")).first()[0]
        before = Applied(max(before.last_change_id, -1 if last is None else last), before.buckets,
                         before.folders | {b: f"{version}/state/bucket={b}" for b in touched})
        spark.createDataFrame([astuple(before)], "last_change_id long, buckets int, folders map<int,string>").coalesce(1).write.parquet(
            f"{root}/{version}/applied")
    return materialize(_buckets(spark, root, sorted(before.folders.values()), like))


# ---------------------------------------------------------------------------
# Ingest of the raw extract into the typed customer table.

# Every enumerated customer column must hold a clean value to be loaded.
INGEST_DOMAINS = {c: v for c, v in VALUE_DOMAINS.items() if c in {f.name for f in SCHEMAS["subscribers"].fields}}


def ingest_rules(df: DataFrame) -> F.Column:
    """Array of the rule names a raw customer row breaks (empty when valid)."""
    checks = []
    for f in SCHEMAS["subscribers"].fields:
        c = f.name
        if c in ("created_at", "total_charges"):
            continue
        checks.append(F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")))
    for c, vals in INGEST_DOMAINS.items():
        checks.append(F.when(F.col(c).isNotNull() & ~F.col(c).isin(*vals), F.lit(f"domain:{c}")))
    checks.append(F.when(F.col("senior_citizen").isNotNull() & ~F.col("senior_citizen").isin(0, 1),
                         F.lit("domain:senior_citizen")))
    checks.append(F.when(F.col("tenure").isNotNull() & ~F.col("tenure").between(0, 72), F.lit("range:tenure")))
    return F.array_compact(F.array(*checks))


def ingest(subscribers: DataFrame, load_time: _dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Split the deduplicated extract into typed valid rows and a quarantine."""
    d = distinct_customers(subscribers).withColumn("_failed", ingest_rules(subscribers))
    valid = (d.where(F.size("_failed") == 0)
             .withColumn("total_charges", parse_money_text("total_charges"))
             .withColumn("created_at", F.coalesce("created_at", F.lit(load_time)))
             .drop("_failed"))
    quarantine = d.where(F.size("_failed") > 0).select("customer_id", F.col("_failed").alias("failed_rules"))
    return valid, quarantine


MERGE_SUBSCRIBER_UPDATES_SQL = """WITH b AS (SELECT DISTINCT * FROM subscribers),
    c AS (SELECT DISTINCT * FROM subscriber_updates),
    ev AS (SELECT customer_id, -4611686018427387904 AS t, CAST(-4611686018427387904 AS BIGINT) AS i, 'upsert' AS op,
                  CAST(NULL AS BIGINT) AS change_id, tenure, contract, internet_service, payment_method,
                  monthly_charges, total_charges, churn FROM b
           UNION ALL SELECT customer_id, epoch_us(changed_at), change_id, op, change_id, tenure, contract,
                  internet_service, payment_method, monthly_charges, total_charges, churn FROM c),
    lastev AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY t DESC, i DESC) AS rn
               FROM ev) WHERE rn = 1),
    del AS (SELECT customer_id, max((t, i)) AS dp FROM ev WHERE op = 'delete' GROUP BY customer_id),
    live AS (SELECT ev.* FROM ev LEFT JOIN del USING (customer_id) WHERE ev.op = 'upsert' AND (del.dp IS NULL OR (ev.t, ev.i) > del.dp))
    SELECT l.customer_id,
      (SELECT tenure FROM live x WHERE x.customer_id = l.customer_id AND tenure IS NOT NULL ORDER BY t DESC, i DESC LIMIT 1) AS tenure,
      (SELECT contract FROM live x WHERE x.customer_id = l.customer_id AND contract IS NOT NULL ORDER BY t DESC, i DESC LIMIT 1) AS contract,
      (SELECT internet_service FROM live x WHERE x.customer_id = l.customer_id AND internet_service IS NOT NULL ORDER BY t DESC, i DESC LIMIT 1) AS internet_service,
      (SELECT payment_method FROM live x WHERE x.customer_id = l.customer_id AND payment_method IS NOT NULL ORDER BY t DESC, i DESC LIMIT 1) AS payment_method,
      (SELECT monthly_charges FROM live x WHERE x.customer_id = l.customer_id AND monthly_charges IS NOT NULL ORDER BY t DESC, i DESC LIMIT 1) AS monthly_charges,
      (SELECT total_charges FROM live x WHERE x.customer_id = l.customer_id AND total_charges IS NOT NULL ORDER BY t DESC, i DESC LIMIT 1) AS total_charges,
      (SELECT churn FROM live x WHERE x.customer_id = l.customer_id AND churn IS NOT NULL ORDER BY t DESC, i DESC LIMIT 1) AS churn,
      l.change_id AS last_change_id
    FROM lastev l WHERE l.op = 'upsert'"""

# The same statement limited to changes made by the snapshot's default moment.
SUBSCRIBER_SNAPSHOT_AS_OF_SQL = MERGE_SUBSCRIBER_UPDATES_SQL.replace(
    "c AS (SELECT DISTINCT * FROM subscriber_updates)",
    "c AS (SELECT DISTINCT * FROM subscriber_updates WHERE changed_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00')")
