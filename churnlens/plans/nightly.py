"""The scheduled batch run, from the raw extract to scored customers and reports.

It is one chain. Each step reads what an earlier one wrote under the run folder:

1. audit the delivered tables against the source's rules;
2. load the typed tables, with bad rows in quarantine;
3. merge the change feed into the stored customer table;
4. write the cleaned feature table and the balanced training rows;
5. train and compare the three models, log their metrics, save them;
6. score every current customer and append the rows to the score log;
7. compute the chart tables, the summary file and the dashboard extract.

Quarantined customers are neither trained on nor scored, even if changes name them.
Typed tables and the customer table outlive the run; later runs add to them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import features as fe, insights as ins, models as mo, quality as qa
from churnlens.operators.changes import UPDATABLE, apply_changes
from churnlens.operators.ranking import balance_classes
from churnlens.plans import modelling
from churnlens.plans.loading import load_retention_tables, quarantine, typed_table
from churnlens.session import folder_key, work_path
from churnlens.sources.files import export_csv
from churnlens.sources.tables import SCHEMAS, read_table, table_path


def current_customers(typed: DataFrame, updates: DataFrame, kept_out: DataFrame, spark: SparkSession, state_root: str) -> DataFrame:
    """The loaded customers as they stand after all changes, in the columns of the extract.

    Customers that only the change feed knows have nulls in the columns it lacks.
    """
    customers = typed.withColumn("total_charges", F.col("total_charges").cast("string"))
    names = kept_out.select("customer_id").where("customer_id IS NOT NULL").join(typed.select("customer_id"), "customer_id", "left_anti")
    merged = apply_changes(spark, state_root, customers, updates.join(names, "customer_id", "left_anti"))
    # A customer kept out now may have been loaded by an earlier run.
    merged = merged.join(names, "customer_id", "left_anti").drop("last_change_id")
    return merged.join(customers.drop(*UPDATABLE), "customer_id", "left").select(*SCHEMAS["subscribers"].names)


def nightly_retention_run(spark: SparkSession, base: str, out_root: str | None = None, model_version: str = "v2.1",
                          run_time: dt.datetime | None = None, store: str | None = None) -> DataFrame:
    """Run every step and return a manifest: (step, output, rows).

    ``store`` holds what later runs build on, the typed tables and the customer table.
    """
    root = out_root or work_path(spark, "nightly", fresh=True)
    store = store or (f"{out_root}/store" if out_root else work_path(spark, "nightly_store", folder_key(base)))
    when = run_time or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    clean = f"{root}/clean"
    manifest = []

    def written(step: str, df: DataFrame, path: str) -> DataFrame:
        df.write.parquet(path)
        out = spark.read.parquet(path)
        manifest.append((step, path, out.count()))
        return out

    written("violations", qa.constraint_violations({n: read_table(spark, base, n) for n in qa.NOT_NULL}), f"{root}/violations")

    written("load", load_retention_tables(spark, base, f"{store}/tables", when), f"{root}/load_report")
    kept_out = written("quarantine", quarantine(spark, f"{store}/tables", "customers"), f"{root}/quarantine")
    subs = written("customers", current_customers(
        typed_table(spark, f"{store}/tables", "customers"), read_table(spark, base, "subscriber_updates"), kept_out,
        spark, f"{store}/customers"), table_path(clean, "subscribers"))
    for name in ("customer_risk_scores", "model_performance"):
        written(name, typed_table(spark, f"{store}/tables", name), table_path(clean, name))

    feats, spec = fe.build_feature_table(subs, complete=True)
    feats = written("cleaned", feats, f"{root}/cleaned")
    written("balanced", balance_classes(feats.select("customer_id", "label")).join(feats.drop("label"), "customer_id"), f"{root}/balanced")

    metrics = modelling.train_and_compare_models(
        spark, clean, model_version, log_path=f"{root}/model_performance", model_path=f"{root}/model",
        predictions_path=f"{root}/test_predictions", trained_at=when, other_models=f"{root}/other_models")
    manifest.append(("model_metrics", f"{root}/model_performance", metrics.count()))

    scored = modelling.score_customer_base(spark, clean, model_version, log_path=f"{root}/customer_risk_scores",
                                           model_path=f"{root}/model", run_time=when)
    manifest.append(("scores", f"{root}/customer_risk_scores", scored.count()))

    fresh = spark.read.parquet(f"{root}/customer_risk_scores")
    forest, _ = mo.load_scoring_model(spark, f"{root}/other_models/forest")
    charts = {
        "class_balance": ins.value_counts(subs, "churn"),
        "churn_by_contract": ins.churn_rate_by(subs, "contract"),
        "churn_by_internet": ins.churn_rate_by(subs, "internet_service"),
        "churn_by_payment": ins.churn_rate_by(subs, "payment_method"),
        "histograms": ins.histogram_by_class(subs),
        "correlations": fe.correlation_matrix(fe.build_features(subs, spec)),
        "scatter": ins.scatter_density(subs),
        "model_reports": modelling.evaluate_trained_models(spark, clean, f"{root}/test_predictions"),
        "roc_curves": modelling.trained_model_roc_curves(spark, clean, f"{root}/test_predictions"),
        "feature_importance": mo.feature_importance(forest),
        "tier_distribution": ins.tier_distribution(subs, fresh),
        "score_histogram": ins.score_histogram(subs, fresh),
        "tenure_scores": ins.tenure_score_density(subs, fresh),
        "tier_profile": ins.tier_profile(subs, fresh),
        "dashboard_kpis": ins.dashboard_kpis(subs, fresh),
        "dashboard_display": ins.format_kpis(ins.dashboard_kpis(subs, fresh)),
        "revenue_at_risk": ins.revenue_at_risk(subs, fresh),
    }
    for name, df in charts.items():
        written(f"chart:{name}", df, f"{root}/charts/{name}")

    summary = ins.statistical_summary(subs, fresh)
    export_csv(summary.withColumnRenamed("metric", "Metric").withColumnRenamed("value", "Value"),
               f"{root}/statistical_summary", single_file=True)
    manifest.append(("summary", f"{root}/statistical_summary", summary.count()))

    extract = modelling.scored_extract(subs, fresh)
    export_csv(extract, f"{root}/scored_extract")
    manifest.append(("extract", f"{root}/scored_extract", extract.count()))

    return spark.createDataFrame(manifest, "step string, output string, rows bigint").withColumn("run_time", F.lit(when))
