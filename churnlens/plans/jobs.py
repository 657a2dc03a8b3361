"""One job per report or operator, taking ``(spark, base_dir)``.

``base_dir`` is the folder holding the delivered ``<table>.parquet`` files.
Each job reads only the tables it needs, with declared schemas, and returns a
DataFrame. Fitted statistics (medians, levels, ranks) are computed when the job
is called; the rest stays lazy until the caller collects, writes or explains.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import customers as cu, evaluation as ev, insights as ins, quality as qa, reports, scores as sc
from churnlens.sources.tables import read_table


def _subs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "subscribers")


def _scores(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "customer_risk_scores")


def _actions(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "retention_actions")


def _updates(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "subscriber_updates")


def _perf(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "model_performance")


# --- reports over the customer extract -------------------------------------

def overall_churn(spark, base):
    """One row: customers, churned, retained and the churn rate."""
    return reports.overall_churn(_subs(spark, base))


def churn_by_contract(spark, base):
    """Churn rate per contract type, highest first."""
    return reports.churn_by_contract(_subs(spark, base))


def churn_by_internet(spark, base):
    """Churn rate and mean monthly charge per internet service, highest churn first."""
    return reports.churn_by_internet(_subs(spark, base))


def averages_by_churn(spark, base):
    """Mean tenure, monthly charge and total charge per churn value."""
    return reports.averages_by_churn(_subs(spark, base))


def churn_by_senior(spark, base):
    """Churn rate and mean monthly charge of senior citizens beside other customers."""
    return reports.churn_by_senior(_subs(spark, base))


def churn_by_payment(spark, base):
    """Churn rate per payment method, highest first."""
    return reports.churn_by_payment(_subs(spark, base))


def tenure_cohorts(spark, base):
    """Churn rate and mean monthly charge per inclusive tenure cohort."""
    return reports.tenure_cohorts(_subs(spark, base))


def monthly_charge_quartiles(spark, base):
    """Each customer's monthly-charge quartile (equal-count tiles)."""
    return reports.monthly_charge_quartiles(_subs(spark, base))


# --- reports over customers and scores --------------------------------------

def top_risk_customers(spark, base):
    """The fifty highest High/Critical score rows with the customer's contract, service and charge."""
    return reports.top_risk_customers(_subs(spark, base), _scores(spark, base))


def revenue_by_tier(spark, base):
    """Revenue, count, mean charge and mean score per stored tier, every score row counted."""
    return reports.revenue_by_tier(_subs(spark, base), _scores(spark, base))


def critical_top_quartile(spark, base):
    """Critical score rows of customers in the top monthly-charge quartile."""
    return reports.critical_top_quartile(_subs(spark, base), _scores(spark, base))


def revenue_at_risk_by_segment(spark, base):
    """Monthly revenue at risk per contract and internet service, from latest scores."""
    return reports.revenue_at_risk_by_segment(_subs(spark, base), _scores(spark, base))


def latest_scores(spark, base, model_version=None):
    """Each customer's newest score row, optionally for one model version."""
    return sc.latest_scores(_subs(spark, base), _scores(spark, base), model_version)


def customer_scores(spark, base):
    """Customers joined to every one of their score rows."""
    return sc.customer_scores(_subs(spark, base), _scores(spark, base))


def at_risk_customers(spark, base):
    """Customers whose latest stored tier is High or Critical."""
    return sc.at_risk_customers(_subs(spark, base), _scores(spark, base))


def recommend_action(spark, base, playbook=None):
    """The retention action each customer's latest tier calls for."""
    return sc.recommend_actions(_subs(spark, base), _scores(spark, base), playbook)


def score_consistency_audit(spark, base):
    """Score rows whose score disagrees with the probability or whose tier with the score."""
    return sc.score_consistency_audit(_scores(spark, base))


def tier_migration_between_versions(spark, base, from_version="v1.2", to_version="v2.0"):
    """How customers moved between stored tiers from one model version to another."""
    return sc.tier_migration(_subs(spark, base), _scores(spark, base), from_version, to_version)


def uncontacted_at_risk(spark, base):
    """High/Critical customers with no action since their latest score: the work list."""
    return sc.uncontacted_at_risk(_subs(spark, base), _scores(spark, base), _actions(spark, base))


# --- actions and model runs ---------------------------------------------------

def action_success(spark, base):
    """Outcome counts and retention success per action type."""
    return reports.action_success(_actions(spark, base))


def agent_action_success(spark, base):
    """Outcome counts and retention success per agent, the campaign agent included."""
    return reports.agent_action_success(_actions(spark, base))


def action_outcomes_by_tier(spark, base):
    """Retention success per action type and the tier known on the action's day."""
    return sc.action_outcomes_by_tier(_actions(spark, base), _scores(spark, base))


def model_history(spark, base):
    """Every logged training run with its metrics, by model and newest first."""
    return reports.model_history(_perf(spark, base))


def latest_model_runs(spark, base):
    """The newest logged run of each model."""
    return reports.latest_model_runs(_perf(spark, base))


# --- customer columns ----------------------------------------------------------

def _customers(spark, base, columns=None):
    from churnlens.operators.customers import distinct_customers
    return distinct_customers(_subs(spark, base), columns)


def coerce_total_charges(spark, base):
    """Total charges text read as numbers; blanks and unparseable text become null."""
    d = _customers(spark, base, ["total_charges"]).select("customer_id", F.col("total_charges").alias("total_charges_text"))
    return cu.coerce_total_charges(d, "total_charges_text", "total_charges")


def impute_total_charges(spark, base):
    """Total charges with missing values filled by the median of the known ones."""
    d = cu.coerce_total_charges(_customers(spark, base, ["total_charges"]))
    return cu.impute_median(d, "total_charges", "imputed").select("customer_id", "total_charges", "imputed")


def tenure_group(spark, base):
    """Each customer's right-closed tenure band."""
    return _customers(spark, base, ["tenure"]).select("customer_id", "tenure", cu.tenure_group_col().alias("tenure_group"))


def charge_per_tenure(spark, base):
    """Monthly charge per month of tenure plus one, to 2 decimals."""
    return _customers(spark, base, ["monthly_charges", "tenure"]).select("customer_id", cu.charge_per_tenure_col().alias("charge_per_tenure"))


def num_services(spark, base):
    """Each customer's number of add-on services."""
    return _customers(spark, base, cu.ADDONS).select("customer_id", cu.num_services_col().alias("num_services"))


def high_value_flag(spark, base, q=0.75):
    """Customers flagged above the whole base's 75th monthly-charge percentile."""
    d = _customers(spark, base, ["monthly_charges"])
    return cu.high_value_flag(d, "monthly_charges", q)


def label_encode_binary(spark, base):
    """The five two-valued columns coded by sorted distinct value."""
    d = _customers(spark, base, cu.BINARY_COLUMNS)
    return cu.label_encode(d, cu.BINARY_COLUMNS)


def one_hot_categories(spark, base):
    """0/1 indicators of the multi-valued columns (first level dropped), in long form."""
    d = _customers(spark, base, [*cu.MULTI_COLUMNS, "tenure"]).withColumn("tenure_group", cu.tenure_group_col())
    return cu.one_hot_long(d, [*cu.MULTI_COLUMNS, "tenure_group"])


def filter_segment(spark, base, conditions=None):
    """Customers meeting every column = value condition (default: month-to-month fibre)."""
    cond = {"contract": "Month-to-month", "internet_service": "Fiber optic"} if conditions is None else conditions
    return cu.filter_segment(_customers(spark, base, ["contract", "internet_service", "tenure", "monthly_charges",
                                                 "churn", *cond]), **cond).select(
        "customer_id", "contract", "internet_service", "tenure", "monthly_charges", "churn")


# --- chart tables and summary figures ---------------------------------------------

def value_counts(spark, base, column="churn"):
    """Count and share of each value of one column, most frequent first."""
    return ins.value_counts(_subs(spark, base), column)


def churn_rate_by(spark, base, column="contract"):
    """Unrounded churn percentage per value of one column, or overall."""
    return ins.churn_rate_by(_subs(spark, base), column)


def histogram_by_class(spark, base, bins=30):
    """Equal-width histograms of tenure and charges per churn class."""
    return ins.histogram_by_class(_subs(spark, base), bins)


def class_means(spark, base):
    """Mean tenure and monthly charge of churned beside retained customers."""
    return ins.class_means(_subs(spark, base))


def scatter_density(spark, base):
    """Counts on a tenure x monthly-charge grid per churn value."""
    return ins.scatter_density(_subs(spark, base))


def tenure_score_density(spark, base):
    """Counts on a tenure x risk-score grid per latest tier."""
    return ins.tenure_score_density(_subs(spark, base), _scores(spark, base))


def tier_distribution(spark, base):
    """Customers and share per latest tier, empty tiers as zero."""
    return ins.tier_distribution(_subs(spark, base), _scores(spark, base))


def score_histogram(spark, base, bins=50):
    """Histogram of latest risk scores over the observed range."""
    return ins.score_histogram(_subs(spark, base), _scores(spark, base), bins)


def tier_profile(spark, base):
    """Mean tenure, monthly and total charge per latest tier."""
    return ins.tier_profile(_subs(spark, base), _scores(spark, base))


def dashboard_kpis(spark, base):
    """Customers, churn rate, monthly revenue at risk and mean monthly charge."""
    return ins.dashboard_kpis(_subs(spark, base), _scores(spark, base))


def revenue_at_risk(spark, base):
    """Count and monthly revenue of High/Critical customers."""
    return ins.revenue_at_risk(_subs(spark, base), _scores(spark, base))


def high_value_at_risk(spark, base):
    """At-risk customers above the at-risk group's 75th charge percentile."""
    return ins.high_value_at_risk(_subs(spark, base), _scores(spark, base))


def statistical_summary(spark, base, out_path=None):
    """The summary figures; also written as a headed Metric,Value CSV under the work folder."""
    from churnlens.session import work_path
    from churnlens.sources.files import export_csv
    summary = ins.statistical_summary(_subs(spark, base), _scores(spark, base))
    path = out_path or work_path(spark, "statistical_summary", fresh=True)
    export_csv(summary.withColumnRenamed("metric", "Metric").withColumnRenamed("value", "Value"), path,
               single_file=True)
    return summary


def approx_charge_quantiles(spark, base, probabilities=None):
    """Approximate monthly-charge quantiles in one bounded-memory pass."""
    return ins.approx_charge_quantiles(_subs(spark, base), probabilities)


def describe_numeric(spark, base):
    """Count, mean, spread, extremes and quartiles of the numeric customer columns."""
    return ins.describe_numeric(_subs(spark, base))


# --- profiling and audits ----------------------------------------------------------

ALL_TABLES = ["subscribers", "subscriber_updates", "customer_risk_scores", "retention_actions",
              "model_performance", "score_requests"]


def _all(spark, base, names=ALL_TABLES):
    return {n: read_table(spark, base, n) for n in names}


def profile_columns(spark, base, table="subscribers"):
    """One table's columns, types and non-null counts as delivered."""
    return qa.profile_columns(read_table(spark, base, table))


def missing_counts(spark, base):
    """Missing cells per table and column, with per-table totals."""
    return qa.missing_counts(_all(spark, base))


def duplicate_count(spark, base):
    """Rows repeating an earlier row in every column, per table."""
    return qa.duplicate_count(_all(spark, base))


def duplicate_keys(spark, base):
    """Key values held by more than one delivered row, per table."""
    return qa.duplicate_keys(_all(spark, base))


def constraint_violations(spark, base):
    """Every breach of the source's not-null, domain and length rules."""
    return qa.constraint_violations(_all(spark, base, list(qa.NOT_NULL)))


def orphan_rows(spark, base):
    """Score and action rows whose customer is missing from the extract."""
    return qa.orphan_rows(_subs(spark, base), _scores(spark, base), _actions(spark, base))


def late_change_audit(spark, base):
    """How late changes arrive per month of the change."""
    return qa.late_change_audit(_updates(spark, base))


def request_payload_audit(spark, base):
    """Scoring requests per channel and payload usability class."""
    return qa.request_payload_audit(read_table(spark, base, "score_requests"))


# --- change feed and ingest -----------------------------------------------------

def merge_subscriber_updates(spark, base, state_root=None):
    """Merge what is new in the extract and the change feed into the stored customer table and return it."""
    from churnlens.operators.changes import apply_changes
    from churnlens.session import folder_key, work_path
    root = state_root or work_path(spark, "customer_state", folder_key(base))
    return apply_changes(spark, root, _subs(spark, base), _updates(spark, base))


def subscriber_snapshot_as_of(spark, base, as_of=None):
    """Customer state as it stood at ``as_of`` (default: the middle of the delivered range)."""
    from churnlens.operators.changes import merge_updates
    when = as_of or dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    return merge_updates(_subs(spark, base), read_table(spark, base, "subscriber_updates"), when)


def subscriber_history(spark, base, out_path=None):
    """Write every customer's dated states to a history table and return it."""
    from churnlens.operators import history
    from churnlens.session import work_path
    path = out_path or work_path(spark, "subscriber_history", fresh=True)
    history.subscriber_history(_subs(spark, base), _updates(spark, base)).write.parquet(path)
    return spark.read.parquet(path)


def monthly_retention_trend(spark, base):
    """Active customers, revenue, gains, losses and churn rate per calendar month."""
    from churnlens.operators import history
    return history.monthly_trend(_subs(spark, base), _updates(spark, base))


def score_backtest(spark, base, horizon_days=90):
    """Share of scored customers who left within the horizon, per model version and tier."""
    from churnlens.operators import history
    return history.score_backtest(_subs(spark, base), _updates(spark, base), _scores(spark, base),
                                  dt.timedelta(days=horizon_days))


def retention_action_lift(spark, base, window_days=30, horizon_days=90):
    """Who left after a score, contacted or not, per risk tier."""
    from churnlens.operators import history
    return history.action_lift(_subs(spark, base), _updates(spark, base), _scores(spark, base), _actions(spark, base),
                               dt.timedelta(days=window_days), dt.timedelta(days=horizon_days))


def point_in_time_examples(spark, base, horizon_days=90):
    """Customers as known at past month starts, and whether they left within the horizon."""
    from churnlens.operators import history
    return history.examples(_subs(spark, base), _updates(spark, base), dt.timedelta(days=horizon_days))


def retention_survival_curve(spark, base):
    """Share of customers still subscribed after each month of tenure, per contract."""
    from churnlens.operators import history
    return history.survival_curve(_subs(spark, base))


def ingest_subscribers(spark, base, out_root=None, load_time=None):
    """Load the delivered extract into the typed customer table with a quarantine; return the loaded rows."""
    from churnlens.plans.loading import ingest_extract
    return ingest_extract(spark, _subs(spark, base), None, out_root, load_time)


# --- features, sampling and splits ---------------------------------------------

def _features(spark, base):
    from churnlens.operators.features import build_feature_table
    return build_feature_table(_subs(spark, base))[0]


def standardize_features(spark, base, out_path=None):
    """Every feature centred and scaled by its mean and population deviation, in long form.

    The means and scales are kept at ``out_path``, from where ``Standardizer.load`` applies them to new rows.
    """
    from churnlens.operators.features import fit_standardizer, standardize_long
    from churnlens.session import work_path
    feats = _features(spark, base)
    fitted = fit_standardizer(feats)
    fitted.save(spark, out_path or work_path(spark, "standardizer", fresh=True))
    return standardize_long(feats, fitted)


def correlation_matrix(spark, base):
    """Pearson correlations among tenure, charges, derived features and the label."""
    from churnlens.operators.features import correlation_matrix as corr
    return corr(_features(spark, base))


def _labels(spark, base):
    from churnlens.operators.features import label_frame
    return label_frame(_subs(spark, base))


def resample_minority(spark, base, n=None, seed=42):
    """Exactly n seeded draws with replacement from the minority class."""
    from churnlens.operators.ranking import resample
    feats = _labels(spark, base)
    counts = {r[0]: r[1] for r in feats.groupBy("label").count().collect()}
    c0, c1 = counts.get(0, 0), counts.get(1, 0)
    minor = 0 if c0 < c1 else 1
    size = n if n is not None else max(c0, c1)
    return resample(feats.where(F.col("label") == minor), size, seed, rows=counts.get(minor, 0)).select(
        "draw_id", "customer_id", "label")


def balance_classes(spark, base, seed=42):
    """Majority rows once plus the minority oversampled to the same size."""
    from churnlens.operators.ranking import balance_classes as bal
    return bal(_labels(spark, base), seed=seed).select(
        "customer_id", "label", "draw_id")


def shuffle_rows(spark, base, seed=42):
    """A seeded random position for every customer."""
    from churnlens.operators.customers import distinct_customers
    from churnlens.operators.ranking import shuffle_rows as shuf
    return shuf(distinct_customers(_subs(spark, base), []), "customer_id", seed)


def stratified_split(spark, base, test=0.2, seed=42):
    """An exact 80/20 train/test split keeping each label's share."""
    from churnlens.operators.ranking import stratified_split as split
    return split(_labels(spark, base), "label", ["customer_id"], test, seed)


def stratified_folds(spark, base, k=5, seed=42):
    """Five cross-validation folds balanced within each label."""
    from churnlens.operators.ranking import stratified_folds as folds
    return folds(_labels(spark, base), "label", ["customer_id"], k, seed)


# --- evaluation of stored scores ---------------------------------------------------

def stored_predictions(spark, base, model_version=None):
    """Latest stored probability per customer against the observed churn label."""
    from churnlens.functions.columns import is_exactly
    latest = sc.latest_score_per_customer(_scores(spark, base), model_version)
    cust = _customers(spark, base, ["churn"])
    return latest.join(cust, "customer_id").select(
        "customer_id", is_exactly("churn", "Yes").cast("int").alias("label"),
        F.col("churn_probability").alias("probability"),
        (F.col("churn_probability") > 0.5).cast("int").alias("prediction"))


def binary_metrics(spark, base, model_version=None):
    """Counts and class-1 precision, recall and F1 of the latest stored scores."""
    return ev.binary_metrics(stored_predictions(spark, base, model_version))


def roc_auc(spark, base, model_version=None):
    """Exact ROC AUC of the latest stored probabilities."""
    return ev.roc_auc(stored_predictions(spark, base, model_version))


def confusion_matrix(spark, base, model_version=None):
    """The 2 x 2 counts of observed against predicted churn."""
    return ev.confusion_matrix(stored_predictions(spark, base, model_version))


def roc_curve(spark, base, model_version=None):
    """ROC points of the latest stored probabilities, thinned to the corners."""
    return ev.roc_curve(stored_predictions(spark, base, model_version))


def classification_report(spark, base, model_version=None):
    """Per-class metrics, accuracy and macro and weighted averages."""
    return ev.classification_report(stored_predictions(spark, base, model_version))


# --- further reports ------------------------------------------------------------------

def churn_by_services(spark, base):
    """Churn rate and mean monthly charge by number of add-on services."""
    return reports.churn_by_services(_subs(spark, base))


def score_runs_by_month(spark, base):
    """Scoring volume, customers, mean score and at-risk share per version and month."""
    return reports.score_runs_by_month(_scores(spark, base))
