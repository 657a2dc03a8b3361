"""Operators over the score log and its link to customers and actions.

The score log holds many rows per customer. ``latest_scores`` picks one per
customer with a single ``max`` over an orderable struct: a two-phase hash
aggregate, so a customer rescored millions of times is collapsed map-side
before the shuffle. Joins with the customer table are on customer_id with
both sides aggregated on that key, so Spark reuses the hash partitioning and
adds no extra exchange; AQE picks the join strategy at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.columns import (AT_RISK_TIERS, recency_key,
                                         recommend_action, risk_tier, utc_date, pct_half_up,
                                         count_where, is_exactly, round_ratio)
from churnlens.functions.sqltext import (DISTINCT_SUBSCRIBERS as _DS, latest_scores_sql as _latest,
                                         pct_sql as _pct, round_ratio_sql as _rr)
from churnlens.operators.customers import distinct_customers

SCORE_FIELDS = ["score_id", "churn_probability", "risk_score", "risk_tier", "model_version", "scored_at"]


def latest_score_per_customer(scores: DataFrame, model_version: str | None = None) -> DataFrame:
    """Each customer's newest score row: latest scored_at (null oldest), then greatest score_id."""
    s = scores if model_version is None else scores.where(F.col("model_version") == model_version)
    best = F.max(F.struct(recency_key("scored_at", "score_id").alias("k"),
                          *[F.col(c) for c in SCORE_FIELDS]))
    return s.groupBy("customer_id").agg(best.alias("b")).select("customer_id", *[f"b.{c}" for c in SCORE_FIELDS])


def latest_scores(subscribers: DataFrame, scores: DataFrame, model_version: str | None = None) -> DataFrame:
    """Latest score of every customer present in the extract."""
    # One column of a large table looks small enough to be sent to every task, through the driver.
    ids = distinct_customers(subscribers, []).hint("merge")
    return latest_score_per_customer(scores, model_version).join(ids, "customer_id", "inner")


def customer_scores(subscribers: DataFrame, scores: DataFrame) -> DataFrame:
    """Customers joined to every one of their score rows (one row per score)."""
    cust = distinct_customers(subscribers, ["customer_id", "contract", "internet_service",
                                                  "tenure", "monthly_charges"])
    return scores.join(cust, "customer_id", "inner").select(
        "score_id", "customer_id", "contract", "internet_service", "tenure", "monthly_charges",
        "churn_probability", "risk_score", "risk_tier", "model_version", "scored_at")


def at_risk_customers(subscribers: DataFrame, scores: DataFrame, tiers=AT_RISK_TIERS) -> DataFrame:
    """Customers whose latest stored tier is High or Critical."""
    cust = distinct_customers(subscribers, ["customer_id", "monthly_charges"]).hint("merge")
    latest = latest_score_per_customer(scores).where(F.col("risk_tier").isin(*tiers))
    return latest.join(cust, "customer_id").select(
        "customer_id", "monthly_charges", "churn_probability", "risk_score", "risk_tier", "score_id")


def recommend_actions(subscribers: DataFrame, scores: DataFrame, playbook: dict | None = None) -> DataFrame:
    """The playbook's action for each customer's latest tier."""
    return latest_scores(subscribers, scores).select(
        "customer_id", "risk_tier", recommend_action("risk_tier", playbook).alias("recommended_action"))


def score_consistency_audit(scores: DataFrame, tolerance: float = 0.055) -> DataFrame:
    """Score rows whose score disagrees with the probability or whose tier with the score."""
    expected = risk_tier("risk_score")
    diff = F.abs(F.col("risk_score") - F.col("churn_probability") * 100)
    return (scores.withColumn("expected_tier", expected)
            .withColumn("score_mismatch", F.coalesce(diff > F.lit(tolerance), F.lit(False)))
            .withColumn("tier_mismatch", ~F.col("risk_tier").eqNullSafe(F.col("expected_tier")))
            .where(F.col("score_mismatch") | F.col("tier_mismatch"))
            .select("score_id", "customer_id", "model_version", "churn_probability", "risk_score",
                    "risk_tier", "expected_tier", "score_mismatch", "tier_mismatch"))


def tier_migration(subscribers: DataFrame, scores: DataFrame, from_version: str = "v1.2",
                   to_version: str = "v2.0") -> DataFrame:
    """How customers moved between stored tiers from one model version to another."""
    a = latest_scores(subscribers, scores, from_version).select(
        "customer_id", F.col("risk_tier").alias("from_tier"), F.col("risk_score").alias("from_score"))
    b = latest_score_per_customer(scores, to_version).select(
        "customer_id", F.col("risk_tier").alias("to_tier"), F.col("risk_score").alias("to_score"))
    change_tenths = ((F.col("to_score") - F.col("from_score")) * 10).cast("long")
    return (a.join(b, "customer_id")
            .groupBy("from_tier", "to_tier")
            .agg(F.count("*").alias("customers"), F.sum(change_tenths).alias("_d"))
            .select("from_tier", "to_tier", "customers",
                    round_ratio(F.col("_d"), F.col("customers") * 10, 1).alias("avg_score_change"))
            .orderBy("from_tier", "to_tier"))


def tier_at_action(actions: DataFrame, scores: DataFrame) -> DataFrame:
    """Each action with the tier of its customer's newest score by 24:00 UTC of the action day.

    An as-of join without pairs: scores collapse to one row per customer and
    day (the day of ``scored_at - 1 microsecond``, so a score at exactly
    midnight belongs to the day that ends then), action days collapse to one
    row per customer and day, and a running ``max`` over each customer's
    day-ordered timeline carries the newest score forward. Every group is
    bounded by the number of calendar days, so a customer holding a third of
    all rows still yields a small window partition.
    """
    day_us = 86_400_000_000
    score_day = F.date_from_unix_date(F.floor((F.unix_micros("scored_at") - 1) / day_us).cast("int"))
    daily = (scores.where(F.col("scored_at").isNotNull())
             .groupBy("customer_id", score_day.alias("day"))
             .agg(F.max(F.struct(F.unix_micros("scored_at").alias("t"), F.col("score_id").alias("i"),
                                 F.col("risk_tier").alias("tier"))).alias("b"))
             .withColumn("_action", F.lit(False)))
    action_days = (actions.select("customer_id", F.col("action_date").alias("day")).distinct()
                   .withColumn("b", F.lit(None).cast(daily.schema["b"].dataType)).withColumn("_action", F.lit(True)))
    # A range frame includes same-day peers, so a score on the action's day counts.
    timeline = Window.partitionBy("customer_id").orderBy("day").rangeBetween(Window.unboundedPreceding, 0)
    asof = (daily.unionByName(action_days)
            .withColumn("carry", F.max("b").over(timeline))
            .where(F.col("_action")).select("customer_id", "day", "carry"))
    acts = actions.select("action_id", "customer_id", "action_type", "action_date", "outcome", "agent_id")
    joined = acts.join(asof.withColumnRenamed("day", "action_date"), ["customer_id", "action_date"], "left")
    return joined.select("action_id", "customer_id", "action_type", "action_date", "outcome",
                         F.col("carry.tier").alias("risk_tier"))


def action_outcomes_by_tier(actions: DataFrame, scores: DataFrame) -> DataFrame:
    """Retention success per action type and the tier known on the action's day."""
    t = tier_at_action(actions, scores)
    retained = count_where(is_exactly("outcome", "Retained"))
    churned = count_where(is_exactly("outcome", "Churned"))
    return (t.groupBy("risk_tier", "action_type")
            .agg(F.count("*").alias("actions"), retained.alias("retained"), churned.alias("churned"))
            .withColumn("success_pct", pct_half_up("retained", F.col("retained") + F.col("churned")))
            .orderBy("risk_tier", "action_type"))


def uncontacted_at_risk(subscribers: DataFrame, scores: DataFrame, actions: DataFrame) -> DataFrame:
    """High/Critical customers with no action on or after the day of their latest score."""
    cust = distinct_customers(subscribers, ["customer_id", "monthly_charges"])
    latest = (latest_score_per_customer(scores).where(F.col("risk_tier").isin(*AT_RISK_TIERS))
              .join(cust, "customer_id"))
    last = actions.groupBy("customer_id").agg(F.max("action_date").alias("last_action_date"))
    out = latest.join(last, "customer_id", "left")
    contacted = F.when(F.col("scored_at").isNull(), F.col("last_action_date").isNotNull()).otherwise(
        F.coalesce(F.col("last_action_date") >= utc_date("scored_at"), F.lit(False)))
    return (out.where(~contacted)
            .select("customer_id", "risk_tier", "risk_score", "scored_at", "monthly_charges", "last_action_date")
            .orderBy(F.col("risk_score").desc(), F.col("monthly_charges").desc_nulls_last(), "customer_id"))


# ---------------------------------------------------------------------------
# Portable SQL statements of the same results, checked in DuckDB by the tests.


LATEST_SCORES_SQL = f"""SELECT l.customer_id, l.score_id, l.churn_probability, l.risk_score, l.risk_tier,
    l.model_version, l.scored_at FROM {_latest()} l
    WHERE l.customer_id IN (SELECT customer_id FROM subscribers)"""

CUSTOMER_SCORES_SQL = f"""SELECT s.score_id, s.customer_id, c.contract, c.internet_service, c.tenure,
    c.monthly_charges, s.churn_probability, s.risk_score, s.risk_tier, s.model_version, s.scored_at
    FROM customer_risk_scores s JOIN {_DS} c ON s.customer_id = c.customer_id"""

AT_RISK_CUSTOMERS_SQL = f"""SELECT c.customer_id, c.monthly_charges, l.churn_probability, l.risk_score,
    l.risk_tier, l.score_id FROM {_latest()} l JOIN {_DS} c ON l.customer_id = c.customer_id
    WHERE l.risk_tier IN ('High Risk', 'Critical Risk')"""

RECOMMEND_ACTION_SQL = f"""SELECT l.customer_id, l.risk_tier, CASE l.risk_tier
      WHEN 'Low Risk' THEN 'Maintain engagement. No immediate action needed.'
      WHEN 'Medium Risk' THEN 'Offer loyalty benefits or upgrade plan.'
      WHEN 'High Risk' THEN 'Proactive outreach with personalized offers.'
      WHEN 'Critical Risk' THEN 'Immediate action required! Offer discounts or escalate.' END
      AS recommended_action
    FROM {_latest()} l WHERE l.customer_id IN (SELECT customer_id FROM subscribers)"""

SCORE_CONSISTENCY_AUDIT_SQL = """SELECT score_id, customer_id, model_version, churn_probability, risk_score,
    risk_tier, expected_tier, score_mismatch, tier_mismatch FROM (
    SELECT *, risk_tier IS DISTINCT FROM expected_tier AS tier_mismatch FROM (
    SELECT *, CASE WHEN risk_score < 25 THEN 'Low Risk' WHEN risk_score < 50 THEN 'Medium Risk'
         WHEN risk_score < 75 THEN 'High Risk' ELSE 'Critical Risk' END AS expected_tier,
         abs(risk_score - churn_probability * 100) > 0.055 AS score_mismatch
    FROM customer_risk_scores))
    WHERE score_mismatch OR tier_mismatch"""

TIER_MIGRATION_BETWEEN_VERSIONS_SQL = f"""SELECT a.risk_tier AS from_tier, b.risk_tier AS to_tier,
    count(*) AS customers,
    {_rr("CAST(sum(b.risk_score - a.risk_score) * 10 AS HUGEINT)", "(10 * count(*))", 1)} AS avg_score_change
    FROM {_latest("model_version = 'v1.2'")} a JOIN {_latest("model_version = 'v2.0'")} b
      ON a.customer_id = b.customer_id
    WHERE a.customer_id IN (SELECT customer_id FROM subscribers)
    GROUP BY a.risk_tier, b.risk_tier"""

UNCONTACTED_AT_RISK_SQL = f"""SELECT l.customer_id, l.risk_tier, l.risk_score, l.scored_at, c.monthly_charges,
    (SELECT max(a.action_date) FROM retention_actions a WHERE a.customer_id = l.customer_id) AS last_action_date
    FROM {_latest()} l JOIN {_DS} c ON l.customer_id = c.customer_id
    WHERE l.risk_tier IN ('High Risk', 'Critical Risk')
      AND NOT EXISTS (SELECT 1 FROM retention_actions a WHERE a.customer_id = l.customer_id
          AND (l.scored_at IS NULL OR a.action_date >= CAST(timezone('UTC', l.scored_at) AS DATE)))"""

ACTION_OUTCOMES_BY_TIER_SQL = f"""WITH t AS (
    SELECT a.*, (SELECT s.risk_tier FROM customer_risk_scores s
        WHERE s.customer_id = a.customer_id AND s.scored_at IS NOT NULL
          AND s.scored_at <= CAST(a.action_date + INTERVAL 1 DAY AS TIMESTAMP) AT TIME ZONE 'UTC'
        ORDER BY s.scored_at DESC, s.score_id DESC LIMIT 1) AS risk_tier
    FROM retention_actions a)
    SELECT risk_tier, action_type, count(*) AS actions,
        count(*) FILTER (WHERE outcome = 'Retained') AS retained,
        count(*) FILTER (WHERE outcome = 'Churned') AS churned,
        {_pct("count(*) FILTER (WHERE outcome = 'Retained')",
              "(count(*) FILTER (WHERE outcome = 'Retained') + count(*) FILTER (WHERE outcome = 'Churned'))")}
          AS success_pct
    FROM t GROUP BY risk_tier, action_type"""
