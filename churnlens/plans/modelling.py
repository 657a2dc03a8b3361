"""Jobs that train, save and apply the churn models, in batch and on a stream.

Outputs that must outlive a job (saved models, appended logs, stream sinks and
checkpoints) go under the shared work folder of the session, or under paths
the caller passes in.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import models as mo
from churnlens.operators.evaluation import binary_metrics, report_by_model, roc_auc_distributed, roc_curves
from churnlens.operators.features import build_feature_table
from churnlens.session import folder_key, work_path
from churnlens.sources.tables import read_table


def _rows(spark: SparkSession, base: str, balance_before_split: bool = True):
    feats, spec = build_feature_table(read_table(spark, base, "subscribers"), complete=True)
    return mo.training_rows(feats, balance_before_split=balance_before_split), spec


def _train(spark, base, kind, model_path):
    rows, spec = _rows(spark, base)
    fitted = mo.fit_and_predict(rows, kind)
    mo.save_scoring_model(spark, fitted.model, spec, model_path or default_model_path(spark, base, kind))
    return fitted.predictions


def train_logistic(spark, base, model_path=None):
    """Test-part predictions of the L2 logistic regression, which is saved with its scaler."""
    return _train(spark, base, "logistic", model_path)


def train_forest(spark, base, model_path=None):
    """Test-part predictions of the 150-tree random forest, which is saved."""
    return _train(spark, base, "forest", model_path)


def train_boosted(spark, base, model_path=None):
    """Test-part predictions of the boosted model, which is saved for the scoring jobs."""
    return _train(spark, base, "boosted", model_path)


def cross_validate_boosted(spark, base, k=5, seed=42):
    """Five-fold F1 of the boosted model over the train part, with mean and spread."""
    rows, _ = _rows(spark, base)
    return mo.cross_validate(rows.where(F.col("split") == "train"), "boosted", k, seed)


def feature_importance(spark, base, k=15):
    """The forest's fifteen largest impurity importances, least important first."""
    rows, _ = _rows(spark, base)
    train = rows.where(F.col("split") == "train")
    model = mo.pipeline_for("forest", train.count()).fit(train)
    return mo.feature_importance(model, k=k)


def models_root(spark: SparkSession, base: str) -> str:
    """Folder holding the saved scoring models for these tables."""
    return work_path(spark, "models", folder_key(base), "boosted")


def default_model_path(spark: SparkSession, base: str, kind: str = "boosted") -> str:
    """A new model folder; saved models are never replaced, the newest complete one is used."""
    return work_path(spark, "models", folder_key(base), kind, fresh=True)


def latest_model_path(spark: SparkSession, base: str) -> str | None:
    """The newest complete saved scoring model for these tables, if any."""
    from churnlens.sources.fs import child_dirs
    root = models_root(spark, base)
    done = [d for d in child_dirs(spark, root) if mo.model_exists(spark, f"{root}/{d}")]
    return f"{root}/{done[-1]}" if done else None


def scoring_model(spark: SparkSession, base: str, model_path: str | None = None):
    """Load the saved boosted pipeline (the given one, else the newest saved for these
    tables), training and saving one first when there is none."""
    path = model_path or latest_model_path(spark, base)
    if path is None or not mo.model_exists(spark, path):
        path = path or default_model_path(spark, base)
        rows, spec = _rows(spark, base)
        fitted = mo.fit_and_predict(rows, "boosted")
        mo.save_scoring_model(spark, fitted.model, spec, path)
    return mo.load_scoring_model(spark, path)


def train_and_compare_models(spark, base, model_version="v2.1", log_path=None, model_path=None,
                             predictions_path=None, trained_at=None, other_models=None):
    """Fit the three models on one split, log one model_performance row each, save the boosted one.

    The others are saved too, under their kinds' names, if ``other_models`` names a folder.
    """
    from churnlens.sources.files import append_log
    rows, spec = _rows(spark, base)
    results, preds = [], []
    for kind in ("logistic", "forest", "boosted"):
        fitted = mo.fit_and_predict(rows, kind)
        p = fitted.predictions.checkpoint(eager=True)
        m = binary_metrics(p).first()
        auc = roc_auc_distributed(p)
        results.append((mo.MODEL_NAMES[kind], round(m["precision"], 4), round(m["recall"], 4), round(m["f1"], 4),
                        round(auc, 4), fitted.train_rows, fitted.test_rows))
        preds.append(p.withColumn("model_name", F.lit(mo.MODEL_NAMES[kind])))
        if kind == "boosted":
            mo.save_scoring_model(spark, fitted.model, spec, model_path or default_model_path(spark, base))
        elif other_models:
            mo.save_scoring_model(spark, fitted.model, spec, f"{other_models}/{kind}")
    out = spark.createDataFrame(results, "model_name string, precision_score double, recall_score double, "
                                         "f1_score double, roc_auc double, training_samples int, test_samples int")
    kept = preds[0].unionByName(preds[1]).unionByName(preds[2])
    kept.write.parquet(predictions_path or work_path(spark, "test_predictions", folder_key(base), fresh=True))
    when = trained_at or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    log_rows = out.withColumn("model_version", F.lit(model_version)).withColumn("trained_at", F.lit(when))
    append_log(spark, log_rows, "model_performance", log_path or work_path(spark, "model_performance", folder_key(base)),
               existing=read_table(spark, base, "model_performance"), order_cols=[F.array_position(F.array(*map(F.lit, mo.MODEL_NAMES.values())), F.col("model_name"))], clock=when)
    return out


def model_performance_log(spark, base, model_version="v1.0", log_path=None):
    """Train and compare the models once and return the rows that this appended to the model log.

    The log starts with the delivered rows, which stay as they are.
    """
    from churnlens.sources.fs import exists
    from churnlens.sources.tables import SCHEMAS
    path = log_path or work_path(spark, "model_log", folder_key(base))
    if not exists(spark, path):
        read_table(spark, base, "model_performance").write.parquet(path)
    log = spark.read.schema(SCHEMAS["model_performance"]).parquet(path)
    last = log.agg(F.max("perf_id")).first()[0] or 0
    train_and_compare_models(spark, base, model_version, log_path=path)
    return spark.read.schema(SCHEMAS["model_performance"]).parquet(path).where(F.col("perf_id") > last)


def stored_test_predictions(spark: SparkSession, base: str, predictions_path: str | None = None) -> DataFrame:
    """What the newest training run over these tables predicted for its test part; trains if there was none."""
    from churnlens.sources.fs import child_dirs, committed
    root = work_path(spark, "test_predictions", folder_key(base))
    path = predictions_path
    if path is None:
        done = [d for d in child_dirs(spark, root) if committed(spark, f"{root}/{d}")]
        path = f"{root}/{done[-1]}" if done else None
    if path is None:
        path = work_path(spark, "test_predictions", folder_key(base), fresh=True)
        train_and_compare_models(spark, base, predictions_path=path)
    return spark.read.parquet(path)


def evaluate_trained_models(spark, base, predictions_path=None):
    """Confusion counts, precision, recall and F1 per trained model and class."""
    return report_by_model(stored_test_predictions(spark, base, predictions_path))


def trained_model_roc_curves(spark, base, predictions_path=None):
    """The ROC curve of each trained model over its test predictions."""
    return roc_curves(stored_test_predictions(spark, base, predictions_path), "model_name")


def score_customer_base(spark, base, model_version="v2.1", log_path=None, model_path=None, run_time=None):
    """Score every customer with the saved boosted model and append the rows to a score log.

    All runs over the same tables share one log, so ids keep rising; the rows of this run are returned.
    """
    from churnlens.operators.scoring import append_scores, score_customers
    model, spec = scoring_model(spark, base, model_path)
    scored = score_customers(model, spec, read_table(spark, base, "subscribers"), model_version)
    path = log_path or work_path(spark, "customer_risk_scores", folder_key(base))
    appended = append_scores(spark, scored, path, read_table(spark, base, "customer_risk_scores"), run_time)
    return appended.select("customer_id", "churn_probability", "risk_score", "risk_tier", "model_version", "score_id")


def rescore_changed_customers(spark, base, model_version="v2.1", log_path=None, model_path=None, run_at=None):
    """Score the customers whose data changed since their latest score, append the rows to a score log and return them.

    The log starts where the delivered one ends. ``run_at`` is the moment of the run, by
    default that of the last load; what was loaded later is left for another run.
    """
    from churnlens.operators.scoring import append_scores, customers_to_rescore, score_customers
    from churnlens.sources.fs import exists
    from churnlens.sources.tables import SCHEMAS
    updates, scores = read_table(spark, base, "subscriber_updates"), read_table(spark, base, "customer_risk_scores")
    path = log_path or work_path(spark, "rescored", folder_key(base))
    log = scores.unionByName(spark.read.schema(SCHEMAS["customer_risk_scores"]).parquet(path)) if exists(spark, path) else scores
    when = run_at or updates.agg(F.max("loaded_at")).first()[0] or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    due = customers_to_rescore(read_table(spark, base, "subscribers"), updates, log, when)
    model, spec = scoring_model(spark, base, model_path)
    appended = append_scores(spark, score_customers(model, spec, due.drop("previous_score"), model_version), path, log, when)
    return appended.join(due.select("customer_id", "previous_score"), "customer_id").select(
        "customer_id", "previous_score", "churn_probability", "risk_score", "risk_tier", "model_version", "score_id")


def explain_risk_scores(spark, base, model_path=None):
    """Up to three attributes per customer that raise its risk most."""
    from churnlens.operators.scoring import explain_scores
    model, spec = scoring_model(spark, base, model_path)
    return explain_scores(model, spec, read_table(spark, base, "subscribers"))


def train_on_history(spark, base, horizon_days=90, test_months=6, model_path=None, trees=100):
    """Train on customers' past states, save the model, and return what it foresees for the last months' states."""
    from churnlens.operators.history import examples, month_micros, observed_months
    subscribers, updates = read_table(spark, base, "subscribers"), read_table(spark, base, "subscriber_updates")
    horizon = dt.timedelta(days=horizon_days)
    rows = examples(subscribers, updates, horizon)
    first, last = observed_months(updates, horizon)
    # Without changes there are no examples, whatever the month.
    test_from = F.timestamp_micros(month_micros(F.lit(max(first or 0, (last or 0) - test_months + 1))))
    return mo.fit_on_states(rows, test_from, horizon, model_path or default_model_path(spark, base, "history"), trees)


def request_feature_drift(spark, base):
    """How far the feature values sent with scoring requests are from those of the customer base, per channel."""
    from churnlens.operators.drift import feature_drift
    return feature_drift(read_table(spark, base, "score_requests"), build_feature_table(read_table(spark, base, "subscribers"))[0])


def risk_alert_stream(spark, base, out_root=None, files_per_trigger=None):
    """Read the score log as a stream, keep the alert table up to date, and return it."""
    from churnlens.streaming.alerts import risk_alerts, run_risk_alerts
    root = out_root or work_path(spark, "risk_alerts", folder_key(base), fresh=True)
    run_risk_alerts(spark, base, root, files_per_trigger)
    return risk_alerts(spark, root)


def score_request_batch(spark, base, model_path=None):
    """Score the stored requests, each request_id once."""
    from churnlens.operators.scoring import score_requests
    model, _ = scoring_model(spark, base, model_path)
    from churnlens.functions.payload import distinct_requests
    req = distinct_requests(read_table(spark, base, "score_requests"))
    return score_requests(model, req)


def score_request_stream(spark, base, out_root=None, model_path=None, files_per_trigger=None):
    """Score requests continuously (run to the end of the log); return everything emitted."""
    from churnlens.streaming.requests import read_scored, run_score_stream
    model, _ = scoring_model(spark, base, model_path)
    root = out_root or work_path(spark, "score_stream", folder_key(base), fresh=True)
    run_score_stream(spark, model, base, root, files_per_trigger)
    return read_scored(spark, root).select(
        "request_id", "received_at", "customer_id", "error", "features_supplied", "churn_probability",
        "risk_score", "risk_tier", "recommended_action")


def request_volume_windows(spark, base, out_root=None, files_per_trigger=None):
    """Hourly request counts per channel from a checkpointed streaming aggregation."""
    from churnlens.streaming.requests import run_volume_windows, volume_windows
    root = out_root or work_path(spark, "volume_windows", folder_key(base), fresh=True)
    run_volume_windows(spark, base, root, files_per_trigger)
    return volume_windows(spark, root)


def streaming_tier_counts(spark, base, scored_root=None, out_root=None, model_path=None):
    """Hourly counts per risk tier over the scoring stream's output, read as a stream."""
    from churnlens.streaming.requests import run_score_stream, run_tier_counts, tier_counts
    if scored_root is None:
        model, _ = scoring_model(spark, base, model_path)
        scored_root = work_path(spark, "score_stream", folder_key(base), fresh=True)
        run_score_stream(spark, model, base, scored_root)
    root = out_root or work_path(spark, "tier_counts", folder_key(base), fresh=True)
    run_tier_counts(spark, scored_root, root)
    return tier_counts(spark, root)


# Raw extract columns in delivered order, as the dashboard extract carries them.
EXTRACT_COLUMNS = ["customer_id", "gender", "senior_citizen", "partner", "dependents", "tenure", "phone_service",
                   "multiple_lines", "internet_service", "online_security", "online_backup", "device_protection",
                   "tech_support", "streaming_tv", "streaming_movies", "contract", "paperless_billing",
                   "payment_method", "monthly_charges", "total_charges", "churn"]


def scored_extract(subscribers: DataFrame, scores: DataFrame) -> DataFrame:
    """Each customer's raw columns with the probability, score and tier of its latest score."""
    from churnlens.operators.customers import distinct_customers
    from churnlens.operators.scores import latest_score_per_customer
    latest = latest_score_per_customer(scores).select("customer_id", "churn_probability", "risk_score", "risk_tier")
    return distinct_customers(subscribers).join(latest, "customer_id", "left").select(
        *EXTRACT_COLUMNS, "churn_probability", "risk_score", "risk_tier")


def export_scored_extract(spark, base, out_path=None):
    """Write the dashboard extract as one headed CSV folder and return it as read back."""
    from churnlens.sources.files import export_csv, read_csv
    df = scored_extract(read_table(spark, base, "subscribers"), read_table(spark, base, "customer_risk_scores"))
    path = out_path or work_path(spark, "scored_extract", folder_key(base), fresh=True)
    export_csv(df, path)
    return read_csv(spark, path, df.schema)


def scored_extract_round_trip(spark, base, out_path=None):
    """Write the dashboard extract, check that it reads back unchanged, and return the text of each record."""
    from churnlens.sources.files import csv_record
    written = scored_extract(read_table(spark, base, "subscribers"), read_table(spark, base, "customer_risk_scores"))
    read = export_scored_extract(spark, base, out_path)
    sums = [df.agg(F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first() for df in (written, read)]
    if sums[0] != sums[1]:
        raise ValueError(f"the extract reads back as other rows than were written: {sums}")
    return read.select("customer_id", csv_record(read).alias("record"))
