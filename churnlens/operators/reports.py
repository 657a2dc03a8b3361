"""The churn and retention reports.

Each report deduplicates the customer extract on its key, then runs one
grouped aggregate: a partial aggregate per task and a final one after a small
exchange, so the shuffle carries one row per group and task, never the rows
themselves. Rates and means are rounded half up exactly in integer arithmetic.
The report outputs are small, so the final ``orderBy`` sorts a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.columns import (AT_RISK_TIERS, cents, count_where, is_exactly,
                                         mean_money_half_up, pct_half_up, round_ratio, tier_order,
                                         utc_date)
from churnlens.functions.sqltext import (DISTINCT_SUBSCRIBERS as DS, latest_scores_sql,
                                         money_mean_sql, pct_sql, round_ratio_sql)
from churnlens.operators.customers import distinct_customers
from churnlens.operators.ranking import global_rank, ntile_of_rank
from churnlens.operators.scores import latest_score_per_customer

def _churned():
    return count_where(is_exactly("churn", "Yes"))


def _rate_columns(df: DataFrame, dims: list[str], with_charge: bool = False) -> DataFrame:
    aggs = [F.count("*").alias("total"), _churned().alias("churned")]
    if with_charge:
        aggs += [F.sum("monthly_charges").alias("_m"), F.count("monthly_charges").alias("_mn")]
    cols = [*dims, "churn", *(["monthly_charges"] if with_charge else [])]
    out = distinct_customers(df, cols).groupBy(*dims).agg(*aggs)
    out = out.withColumn("churn_rate_pct", pct_half_up("churned", "total"))
    if with_charge:
        out = out.withColumn("avg_monthly_charge", mean_money_half_up("_m", "_mn")).drop("_m", "_mn")
    return out


def overall_churn(subscribers: DataFrame) -> DataFrame:
    """One row: customers, churned (exactly Yes), retained (exactly No), rate."""
    return (distinct_customers(subscribers, ["churn"])
            .agg(F.count("*").alias("total_customers"), _churned().alias("churned"),
                 count_where(is_exactly("churn", "No")).alias("retained"))
            .withColumn("churn_rate_pct", pct_half_up("churned", "total_customers")))


def churn_by_contract(subscribers: DataFrame) -> DataFrame:
    """Churn rate per contract value as stored, highest first."""
    return _rate_columns(subscribers, ["contract"]).orderBy(
        F.col("churn_rate_pct").desc(), F.col("contract").asc())


def churn_by_internet(subscribers: DataFrame) -> DataFrame:
    """Churn rate and mean monthly charge per internet service, highest churn first."""
    return _rate_columns(subscribers, ["internet_service"], True).orderBy(
        F.col("churn_rate_pct").desc(), F.col("internet_service").asc())


def churn_by_senior(subscribers: DataFrame) -> DataFrame:
    """Churn rate and mean monthly charge per senior-citizen flag."""
    return _rate_columns(subscribers, ["senior_citizen"], True)


def churn_by_payment(subscribers: DataFrame) -> DataFrame:
    """Churn rate per payment method, highest first."""
    return _rate_columns(subscribers, ["payment_method"]).orderBy(
        F.col("churn_rate_pct").desc(), F.col("payment_method").asc())


# Total charges as plain digits with an optional point and decimals.
PLAIN_AMOUNT = r"^[0-9]+(\.[0-9]*)?$"


def plain_amount(text: str):
    """Text of plain digits with an optional point and decimals, as decimal(20,2)."""
    t = F.trim(F.col(text))
    return F.when(t.rlike(PLAIN_AMOUNT), t.cast("decimal(20,2)"))


def averages_by_churn(subscribers: DataFrame) -> DataFrame:
    """Mean tenure, monthly and total charge per churn value, half up."""
    total = plain_amount("total_charges")
    return (distinct_customers(subscribers, ["churn", "tenure", "monthly_charges", "total_charges"]).groupBy("churn")
            .agg(F.sum("tenure").alias("_t"), F.count("tenure").alias("_tn"),
                 F.sum("monthly_charges").alias("_m"), F.count("monthly_charges").alias("_mn"),
                 F.sum(cents(total)).alias("_c"), F.count(total).alias("_cn"),
                 F.count("*").alias("customer_count"))
            .select("churn", round_ratio("_t", "_tn", 1).alias("avg_tenure_months"),
                    mean_money_half_up("_m", "_mn").alias("avg_monthly_charge"),
                    round_ratio("_c", F.col("_cn") * 100, 2).alias("avg_total_charge"),
                    "customer_count"))


TENURE_COHORTS = [(0, 12, "0–12 months"), (13, 24, "13–24 months"), (25, 48, "25–48 months")]
TENURE_COHORT_OTHER = "49+ months"


def tenure_cohort_col(tenure: str = "tenure"):
    """The inclusive tenure cohort label; anything outside 0-48 is the last cohort."""
    t = F.col(tenure)
    expr = None
    for lo, hi, label in TENURE_COHORTS:
        cond = t.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(TENURE_COHORT_OTHER)


def tenure_cohorts(subscribers: DataFrame) -> DataFrame:
    """Churn and mean charge by inclusive tenure cohort, ordered by the cohort's smallest tenure."""
    d = distinct_customers(subscribers, ["tenure", "churn", "monthly_charges"]).withColumn(
        "tenure_group", tenure_cohort_col())
    out = (d.groupBy("tenure_group")
           .agg(F.count("*").alias("total"), _churned().alias("churned"),
                F.sum("monthly_charges").alias("_m"), F.count("monthly_charges").alias("_mn"),
                F.min("tenure").alias("_min"))
           .select("tenure_group", "total", "churned",
                   pct_half_up("churned", "total").alias("churn_rate_pct"),
                   mean_money_half_up("_m", "_mn").alias("avg_monthly_charge"), "_min"))
    return out.orderBy(F.col("_min").asc_nulls_first(), "tenure_group").drop("_min")


def top_risk_customers(subscribers: DataFrame, scores: DataFrame, k: int = 50) -> DataFrame:
    """The k High/Critical score rows with the highest scores (a top-k report)."""
    cust = distinct_customers(subscribers, ["customer_id", "contract", "internet_service",
                                                  "tenure", "monthly_charges"])
    rows = scores.where(F.col("risk_tier").isin(*AT_RISK_TIERS)).join(cust, "customer_id")
    return (rows.orderBy(F.col("risk_score").desc(), F.col("monthly_charges").desc_nulls_last(),
                         F.col("customer_id").asc(), F.col("score_id").asc())
            .limit(k)
            .select("customer_id", "contract", "internet_service", "tenure", "monthly_charges",
                    "risk_score", "risk_tier"))


def revenue_by_tier(subscribers: DataFrame, scores: DataFrame) -> DataFrame:
    """Revenue, count, mean charge and mean score per stored tier, every score row counted."""
    cust = distinct_customers(subscribers, ["customer_id", "monthly_charges"])
    rows = scores.select("customer_id", "risk_tier", "risk_score").join(cust, "customer_id")
    return (rows.groupBy("risk_tier")
            .agg(F.count("*").alias("customers"), F.sum("monthly_charges").alias("_m"),
                 F.count("monthly_charges").alias("_mn"),
                 F.sum((F.col("risk_score") * 10).cast("long")).alias("_s"))
            .select("risk_tier", "customers",
                    F.coalesce(F.col("_m"), F.lit(0)).cast("decimal(18,2)").alias("total_monthly_revenue"),
                    mean_money_half_up("_m", "_mn").alias("avg_monthly_charge"),
                    round_ratio("_s", F.col("customers") * 10, 1).alias("avg_risk_score"))
            .orderBy(F.when(tier_order("risk_tier") == 0, 99).otherwise(tier_order("risk_tier")), "risk_tier"))


def monthly_charge_quartiles(subscribers: DataFrame, k: int = 4) -> DataFrame:
    """NTILE(k) over all customers by monthly charge (nulls first), then customer_id."""
    d = distinct_customers(subscribers, ["customer_id", "monthly_charges"])
    ranked = global_rank(d, [F.col("monthly_charges").asc_nulls_first(), F.col("customer_id").asc()], "_r")
    n = ranked.agg(F.count("*")).first()[0]
    return ranked.select("customer_id", "monthly_charges",
                         ntile_of_rank(F.col("_r"), n, k).alias("quartile"))


def critical_top_quartile(subscribers: DataFrame, scores: DataFrame) -> DataFrame:
    """Critical score rows of customers in the top monthly-charge quartile, highest charge first."""
    q = monthly_charge_quartiles(subscribers).where(F.col("quartile") == 4).select("customer_id")
    cust = distinct_customers(subscribers, ["customer_id", "contract", "tenure", "monthly_charges",
                                                  "internet_service"])
    crit = scores.where(F.col("risk_tier") == "Critical Risk").select("customer_id", "score_id", "risk_score",
                                                                      "risk_tier")
    return (crit.join(q, "customer_id").join(cust, "customer_id")
            .orderBy(F.col("monthly_charges").desc(), "customer_id", "score_id")
            .select("customer_id", "contract", "tenure", "monthly_charges", "internet_service",
                    "risk_score", "risk_tier"))


def _outcome_counts(actions: DataFrame, dims: list[str]) -> DataFrame:
    return (actions.groupBy(*dims)
            .agg(F.count("*").alias("total_actions"),
                 count_where(is_exactly("outcome", "Retained")).alias("retained"),
                 count_where(is_exactly("outcome", "Churned")).alias("churned"),
                 count_where(is_exactly("outcome", "Pending")).alias("pending"))
            .withColumn("retention_success_pct",
                        pct_half_up("retained", F.col("retained") + F.col("churned"))))


def action_success(actions: DataFrame) -> DataFrame:
    """Outcome counts and success share per action type as stored."""
    return _outcome_counts(actions, ["action_type"]).orderBy(
        F.col("retention_success_pct").desc_nulls_last(), F.col("action_type").asc())


def agent_action_success(actions: DataFrame) -> DataFrame:
    """Outcome counts and success share per agent, the automated campaign included."""
    return _outcome_counts(actions, ["agent_id"]).orderBy(
        F.col("retention_success_pct").desc_nulls_last(), F.col("total_actions").desc(),
        F.col("agent_id").asc_nulls_last())


def model_history(performance: DataFrame) -> DataFrame:
    """Every training run, by model name, newest first."""
    return (performance.orderBy(F.col("model_name").asc(), F.col("trained_at").desc_nulls_last(),
                                F.col("perf_id").desc())
            .select("model_name", "model_version", "precision_score", "recall_score", "f1_score",
                    "roc_auc", "training_samples", utc_date("trained_at").alias("trained_date")))


def latest_model_runs(performance: DataFrame) -> DataFrame:
    """The newest run of each model name (null trained_at oldest, then greatest perf_id)."""
    from churnlens.functions.columns import recency_key
    fields = ["perf_id", "model_version", "roc_auc", "f1_score", "trained_at"]
    best = F.max(F.struct(recency_key("trained_at", "perf_id").alias("k"), *fields))
    return (performance.groupBy("model_name").agg(best.alias("b"))
            .select("model_name", *[f"b.{c}" for c in fields]).orderBy("model_name"))


def revenue_at_risk_by_segment(subscribers: DataFrame, scores: DataFrame) -> DataFrame:
    """Monthly revenue at risk per contract and internet service, from latest scores."""
    cust = distinct_customers(subscribers, ["customer_id", "contract", "internet_service", "monthly_charges"]).hint("merge")
    rows = latest_score_per_customer(scores).select("customer_id", "risk_tier").join(cust, "customer_id")
    at_risk = F.col("risk_tier").isin(*AT_RISK_TIERS)
    return (rows.groupBy("contract", "internet_service")
            .agg(F.count("*").alias("scored_customers"), count_where(at_risk).alias("at_risk_customers"),
                 F.sum(F.when(at_risk, F.col("monthly_charges"))).alias("_r"))
            .select("contract", "internet_service", "scored_customers", "at_risk_customers",
                    F.coalesce("_r", F.lit(0)).cast("decimal(18,2)").alias("monthly_revenue_at_risk"),
                    pct_half_up("at_risk_customers", "scored_customers").alias("at_risk_pct"))
            .orderBy(F.col("monthly_revenue_at_risk").desc(), F.col("contract").asc(),
                     F.col("internet_service").asc()))


# ---------------------------------------------------------------------------
# Portable SQL statements of the same reports, checked in DuckDB by the tests.

def _rate_sql(dim: str, with_charge: bool = False) -> str:
    charge = f", {money_mean_sql('monthly_charges')} AS avg_monthly_charge" if with_charge else ""
    return f"""SELECT {dim}, count(*) AS total,
        count(*) FILTER (WHERE churn = 'Yes') AS churned,
        {pct_sql("count(*) FILTER (WHERE churn = 'Yes')", "count(*)")} AS churn_rate_pct{charge}
        FROM {DS} GROUP BY {dim}"""


OVERALL_CHURN_SQL = f"""SELECT count(*) AS total_customers,
    count(*) FILTER (WHERE churn = 'Yes') AS churned,
    count(*) FILTER (WHERE churn = 'No') AS retained,
    {pct_sql("count(*) FILTER (WHERE churn = 'Yes')", "count(*)")} AS churn_rate_pct
    FROM {DS}"""
CHURN_BY_CONTRACT_SQL = _rate_sql("contract")
CHURN_BY_INTERNET_SQL = _rate_sql("internet_service", True)
CHURN_BY_SENIOR_SQL = _rate_sql("senior_citizen", True)
CHURN_BY_PAYMENT_SQL = _rate_sql("payment_method")

_PLAIN_TOTAL = (r"CASE WHEN regexp_full_match(trim(total_charges), '[0-9]+(\.[0-9]*)?') "
                "THEN CAST(trim(total_charges) AS DECIMAL(20,2)) END")
AVERAGES_BY_CHURN_SQL = f"""SELECT churn,
    {round_ratio_sql("sum(tenure)", "count(tenure)", 1)} AS avg_tenure_months,
    {money_mean_sql("monthly_charges")} AS avg_monthly_charge,
    {round_ratio_sql(f"CAST(sum({_PLAIN_TOTAL}) * 100 AS HUGEINT)", f"(100 * count({_PLAIN_TOTAL}))")}
        AS avg_total_charge,
    count(*) AS customer_count
    FROM {DS} GROUP BY churn"""

TENURE_COHORTS_SQL = f"""SELECT tenure_group, count(*) AS total,
    count(*) FILTER (WHERE churn = 'Yes') AS churned,
    {pct_sql("count(*) FILTER (WHERE churn = 'Yes')", "count(*)")} AS churn_rate_pct,
    {money_mean_sql("monthly_charges")} AS avg_monthly_charge
    FROM (SELECT *, CASE WHEN tenure BETWEEN 0 AND 12 THEN '0–12 months'
                         WHEN tenure BETWEEN 13 AND 24 THEN '13–24 months'
                         WHEN tenure BETWEEN 25 AND 48 THEN '25–48 months'
                         ELSE '49+ months' END AS tenure_group FROM {DS})
    GROUP BY tenure_group"""

TOP_RISK_CUSTOMERS_SQL = f"""SELECT c.customer_id, c.contract, c.internet_service, c.tenure,
    c.monthly_charges, s.risk_score, s.risk_tier
    FROM {DS} c JOIN customer_risk_scores s ON c.customer_id = s.customer_id
    WHERE s.risk_tier IN ('High Risk', 'Critical Risk')
    ORDER BY s.risk_score DESC, c.monthly_charges DESC NULLS LAST, c.customer_id, s.score_id
    LIMIT 50"""

REVENUE_BY_TIER_SQL = f"""SELECT s.risk_tier, count(*) AS customers,
    CAST(coalesce(sum(c.monthly_charges), 0) AS DECIMAL(18,2)) AS total_monthly_revenue,
    {money_mean_sql("c.monthly_charges")} AS avg_monthly_charge,
    {round_ratio_sql("CAST(sum(s.risk_score) * 10 AS HUGEINT)", "(10 * count(*))", 1)} AS avg_risk_score
    FROM {DS} c JOIN customer_risk_scores s ON c.customer_id = s.customer_id
    GROUP BY s.risk_tier"""

MONTHLY_CHARGE_QUARTILES_SQL = f"""SELECT customer_id, monthly_charges,
    CAST(ntile(4) OVER (ORDER BY monthly_charges ASC NULLS FIRST, customer_id) AS INTEGER) AS quartile
    FROM {DS}"""

CRITICAL_TOP_QUARTILE_SQL = f"""WITH q AS ({MONTHLY_CHARGE_QUARTILES_SQL})
    SELECT c.customer_id, c.contract, c.tenure, c.monthly_charges, c.internet_service,
           s.risk_score, s.risk_tier
    FROM q JOIN {DS} c ON q.customer_id = c.customer_id
    JOIN customer_risk_scores s ON s.customer_id = c.customer_id
    WHERE q.quartile = 4 AND s.risk_tier = 'Critical Risk'"""


def _outcome_sql(dim: str) -> str:
    ret = "count(*) FILTER (WHERE outcome = 'Retained')"
    ch = "count(*) FILTER (WHERE outcome = 'Churned')"
    return f"""SELECT {dim}, count(*) AS total_actions, {ret} AS retained, {ch} AS churned,
        count(*) FILTER (WHERE outcome = 'Pending') AS pending,
        {pct_sql(ret, f"({ret} + {ch})")} AS retention_success_pct
        FROM retention_actions GROUP BY {dim}"""


ACTION_SUCCESS_SQL = _outcome_sql("action_type")
AGENT_ACTION_SUCCESS_SQL = _outcome_sql("agent_id")

MODEL_HISTORY_SQL = """SELECT model_name, model_version, precision_score, recall_score, f1_score,
    roc_auc, training_samples, CAST(timezone('UTC', trained_at) AS DATE) AS trained_date
    FROM model_performance"""

LATEST_MODEL_RUNS_SQL = """SELECT model_name, perf_id, model_version, roc_auc, f1_score, trained_at
    FROM (SELECT *, row_number() OVER (PARTITION BY model_name
          ORDER BY trained_at DESC NULLS LAST, perf_id DESC) AS rn FROM model_performance)
    WHERE rn = 1"""

REVENUE_AT_RISK_BY_SEGMENT_SQL = f"""SELECT c.contract, c.internet_service, count(*) AS scored_customers,
    count(*) FILTER (WHERE l.risk_tier IN ('High Risk', 'Critical Risk')) AS at_risk_customers,
    CAST(coalesce(sum(c.monthly_charges) FILTER (WHERE l.risk_tier IN ('High Risk', 'Critical Risk')), 0)
         AS DECIMAL(18,2)) AS monthly_revenue_at_risk,
    {pct_sql("count(*) FILTER (WHERE l.risk_tier IN ('High Risk', 'Critical Risk'))", "count(*)")} AS at_risk_pct
    FROM {DS} c JOIN {latest_scores_sql()} l ON c.customer_id = l.customer_id
    GROUP BY c.contract, c.internet_service"""


def churn_by_services(subscribers: DataFrame) -> DataFrame:
    """Churn rate and mean monthly charge by the number of add-on services (0 to 6)."""
    from churnlens.operators.customers import ADDONS, num_services_col
    d = distinct_customers(subscribers, ["churn", "monthly_charges", *ADDONS]).withColumn(
        "num_services", num_services_col())
    return (d.groupBy("num_services")
            .agg(F.count("*").alias("total"), _churned().alias("churned"),
                 F.sum("monthly_charges").alias("_m"), F.count("monthly_charges").alias("_mn"))
            .select("num_services", "total", "churned", pct_half_up("churned", "total").alias("churn_rate_pct"),
                    mean_money_half_up("_m", "_mn").alias("avg_monthly_charge"))
            .orderBy("num_services"))


def score_runs_by_month(scores: DataFrame) -> DataFrame:
    """Per model version and UTC month of scoring: rows, customers, mean score and at-risk share.

    Distinct customers come from a first grouping on (version, month, customer),
    so no exact-distinct buffer is held per group.
    """
    month = F.trunc(utc_date("scored_at"), "month")
    per_customer = (scores.where(F.col("scored_at").isNotNull())
                    .groupBy("model_version", month.alias("month"), "customer_id")
                    .agg(F.count("*").alias("_n"), F.sum((F.col("risk_score") * 10).cast("long")).alias("_s"),
                         count_where(F.col("risk_tier").isin(*AT_RISK_TIERS)).alias("_r")))
    return (per_customer.groupBy("model_version", "month")
            .agg(F.sum("_n").alias("scores"), F.count("*").alias("customers"), F.sum("_s").alias("_s"),
                 F.sum("_r").alias("_r"))
            .select("model_version", "month", "scores", "customers",
                    round_ratio("_s", F.col("scores") * 10, 1).alias("avg_risk_score"),
                    pct_half_up("_r", "scores").alias("at_risk_pct"))
            .orderBy("model_version", "month"))


CHURN_BY_SERVICES_SQL = f"""SELECT num_services, count(*) AS total, count(*) FILTER (WHERE churn = 'Yes') AS churned,
    {pct_sql("count(*) FILTER (WHERE churn = 'Yes')", "count(*)")} AS churn_rate_pct,
    {money_mean_sql("monthly_charges")} AS avg_monthly_charge
    FROM (SELECT *, CAST((online_security = 'Yes') IS TRUE AS INT) + CAST((online_backup = 'Yes') IS TRUE AS INT)
        + CAST((device_protection = 'Yes') IS TRUE AS INT) + CAST((tech_support = 'Yes') IS TRUE AS INT)
        + CAST((streaming_tv = 'Yes') IS TRUE AS INT) + CAST((streaming_movies = 'Yes') IS TRUE AS INT) AS num_services
        FROM {DS})
    GROUP BY num_services"""

SCORE_RUNS_BY_MONTH_SQL = f"""SELECT model_version, CAST(date_trunc('month', CAST(timezone('UTC', scored_at) AS DATE)) AS DATE)
        AS month, count(*) AS scores, count(DISTINCT customer_id) AS customers,
    {round_ratio_sql("CAST(sum(risk_score) * 10 AS HUGEINT)", "(10 * count(*))", 1)} AS avg_risk_score,
    {pct_sql("count(*) FILTER (WHERE risk_tier IN ('High Risk', 'Critical Risk'))", "count(*)")} AS at_risk_pct
    FROM customer_risk_scores WHERE scored_at IS NOT NULL GROUP BY ALL"""
