"""Model persistence and quality, and the streaming jobs against batch results.

Routine tests use small ensembles so they run quickly; the full settings are
exercised by the jobs themselves.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import threading
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from churnlens.functions.payload import UNUSABLE
from churnlens.operators import features as fe, models as mo
from churnlens.plans import modelling
from churnlens.sources.tables import read_table
from churnlens.streaming import requests as st
from tests.conftest import data_dir
from tests.test_properties import _classify

SMALL = data_dir("sf0.01")


@pytest.fixture(scope="module")
def small_model(spark, tmp_path_factory):
    feats, spec = fe.build_feature_table(read_table(spark, SMALL, "subscribers"), complete=True)
    rows = mo.training_rows(feats)
    model = mo.boosted_pipeline(max_iter=5).fit(rows.where("split = 'train'"))
    path = str(tmp_path_factory.mktemp("model"))
    mo.save_scoring_model(spark, model, spec, path)
    return model, spec, path, rows


def test_training_rows_balance_then_split(small_model):
    rows = small_model[3]
    counts = {r.split: r["count"] for r in rows.groupBy("split").count().collect()}
    total = counts["train"] + counts["test"]
    labels = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    assert labels[0] == labels[1] and total == 2 * labels[0]
    assert counts["test"] == -(-total * 2 // 10)


def test_training_rows_read_labels_once_and_lie_in_small_equal_parts(spark, monkeypatch):
    read = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def label(i):
        read.add(1)
        return int(i % 4 == 0)

    customers = spark.range(2_000, numPartitions=2).select(F.format_string("c%05d", "id").alias("customer_id"), label("id").alias("label"), "id")
    whole = mo.training_rows(customers)
    assert read.value <= 2 * 2_000
    monkeypatch.setattr(mo, "ROWS_A_TASK", 50)
    dealt = mo.training_rows(customers)
    assert max(r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()) <= 2 * 50
    assert sorted(dealt.collect()) == sorted(whole.collect())


def test_boosting_reads_the_draws_of_a_customer_as_one_weighted_row(spark, monkeypatch):
    values = [F.pmod(F.xxhash64("id", F.lit(i)), F.lit(5)).cast("double").alias(n) for i, n in enumerate(mo.FEATURE_NAMES)]
    left = (F.pmod(F.xxhash64("id", F.lit(0)), F.lit(5)) + F.pmod("id", F.lit(3)) > 4).cast("int")
    rows = mo.training_rows(spark.range(900).select(F.format_string("c%04d", "id").alias("customer_id"), *values, left.alias("label")))
    train = rows.where("split = 'train'")
    drawn = train.groupBy("customer_id").agg(F.count("*").alias("n"), F.sum("weight").alias("weight"), F.count_if(F.col("weight") > 0).alias("read"))
    assert drawn.where("weight <> n OR read <> 1").count() == 0 < drawn.where("n > 1").count()

    few_trees = mo.boosted_pipeline
    monkeypatch.setattr(mo, "boosted_pipeline", lambda: few_trees(3))
    fitted = mo.fit_and_predict(rows, "boosted")
    assert fitted.model.stages[-1].getWeightCol() == "weight" and fitted.train_rows == train.count()
    each = mo.predict(few_trees(3).fit(train), rows.where("split = 'test'"))
    order = ["customer_id", "probability"]
    assert [r.customer_id for r in fitted.predictions.orderBy(order).collect()] == [r.customer_id for r in each.orderBy(order).collect()]
    assert [r.probability for r in fitted.predictions.orderBy(order).collect()] == pytest.approx([r.probability for r in each.orderBy(order).collect()])


def test_feature_importances_are_normalized(spark, small_model):
    rows = small_model[3]
    forest = mo.forest_pipeline(num_trees=10, max_depth=4).fit(rows.where("split = 'train'"))
    top = mo.feature_importance(forest).collect()
    assert len({r.feature for r in top}) == 15
    assert [r.importance for r in top] == sorted(r.importance for r in top)
    assert 0 < sum(r.importance for r in top) <= 1 + 1e-9


@pytest.fixture(scope="module")
def split_log(tmp_path_factory):
    """The request log of sf0.01 cut, in arrival order, into three files for several micro-batches."""
    pdf = pd.read_parquet(f"{SMALL}/score_requests.parquet").sort_values(["received_at", "request_id"])
    folder = tmp_path_factory.mktemp("log")
    third = -(-len(pdf) // 3)
    for i, part in enumerate([pdf.iloc[j * third:(j + 1) * third] for j in range(3)]):
        part.to_parquet(os.path.join(folder, f"score_requests-{i}.parquet"), index=False)
    return str(folder), pdf


def test_volume_windows_match_a_pandas_count(spark, split_log, tmp_path):
    folder, pdf = split_log
    out = str(tmp_path / "windows")
    st.run_volume_windows(spark, folder, out, files_per_trigger=1)
    st.run_volume_windows(spark, folder, out, files_per_trigger=1)
    got = {(r.window_start.isoformat(), r.channel): (r.requests, r.unusable, r.late, r.distinct_customers)
           for r in st.volume_windows(spark, out).collect()}
    d = pdf.drop_duplicates("request_id")
    event = d.sent_at.fillna(d.received_at)
    hour = event.dt.floor("h")
    late = (d.received_at - d.sent_at).dt.total_seconds() > 60
    acc = defaultdict(lambda: [0, 0, 0, set()])
    for h, ch, p, lt, cid in zip(hour, d.channel, d.payload, late, d.customer_id):
        a = acc[(h.to_pydatetime().replace(tzinfo=None).isoformat(), ch)]
        a[0] += 1
        a[1] += _classify(p)[0] in UNUSABLE
        a[2] += bool(lt)
        if cid is not None:
            a[3].add(cid)
    exp = {k: (v[0], v[1], v[2], len(v[3])) for k, v in acc.items()}
    assert got == exp


def test_tier_counts_add_up(spark, small_model, split_log, tmp_path):
    model = small_model[0]
    folder, _ = split_log
    scored = str(tmp_path / "scored")
    st.run_score_stream(spark, model, folder, scored, files_per_trigger=1)
    out = str(tmp_path / "tiers")
    st.run_tier_counts(spark, scored, out)
    rows = st.tier_counts(spark, out).collect()
    assert sum(r.requests for r in rows) == st.read_scored(spark, scored).count()
    for r in rows:
        assert r.low + r.medium + r.high + r.critical + r.errors == r.requests


def test_cross_validation_laws(spark, small_model):
    rows = small_model[3]
    train = rows.where("split = 'train'")
    cv = mo.cross_validate(train, "boosted", 5, 42, make_pipeline=lambda n: mo.boosted_pipeline(max_iter=3)).collect()
    assert [r.fold for r in cv] == list(range(5))
    assert sum(r.rows for r in cv) == train.count()
    f1 = [r.f1 for r in cv]
    mean = sum(f1) / 5
    assert all(0 <= v <= 1 for v in f1) and abs(cv[0].mean_f1 - mean) < 1e-12
    assert abs(cv[0].std_f1 - (sum((v - mean) ** 2 for v in f1) / 5) ** 0.5) < 1e-12


def test_folds_of_a_small_table_are_fitted_side_by_side(spark, small_model):
    all_there = threading.Barrier(3, timeout=60)

    def pipeline(n):
        all_there.wait()
        return mo.boosted_pipeline(max_iter=1)
    assert len(mo.cross_validate(small_model[3].where("split = 'train'"), k=3, make_pipeline=pipeline).collect()) == 3


def test_forest_keeps_nodes_of_few_rows_and_stays_the_same(spark, small_model):
    kept = [mo.pipeline_for("forest", n).getStages()[-1].getCacheNodeIds() for n in (1_000, 10**8)]
    assert kept == [True, False]
    rows = small_model[3].where("split = 'train'")
    found = [mo.forest_pipeline(5, 6, n_train=n).fit(rows).stages[-1].toDebugString.split("\n", 1)[1] for n in (None, 1_000)]
    assert found[0] == found[1]


def test_base_scores_append_with_new_ids(spark, small_model, tmp_path):
    path = small_model[2]
    log = str(tmp_path / "scores")
    out = modelling.score_customer_base(spark, SMALL, "v9.9", log_path=log, model_path=path)
    top = read_table(spark, SMALL, "customer_risk_scores").agg(F.max("score_id")).first()[0]
    ids = [r.score_id for r in out.collect()]
    assert len(ids) == len(set(ids)) == read_table(spark, SMALL, "subscribers").select("customer_id").distinct().count()
    assert min(ids) == top + 1
    assert spark.read.parquet(log).where(F.col("scored_at").isNull()).count() == 0


def test_scoring_twice_on_one_log_gives_each_customer_new_ids(spark, small_model, tmp_path):
    log = str(tmp_path / "twice")
    runs = [modelling.score_customer_base(spark, SMALL, "v9.9", log_path=log, model_path=small_model[2]).collect()
            for _ in range(2)]
    assert len(runs[0]) == len(runs[1]) == len({r.customer_id for r in runs[1]})
    assert min(r.score_id for r in runs[1]) > max(r.score_id for r in runs[0])


def test_requests_delivered_newest_first_all_count_once(spark, split_log, tmp_path):
    """Three files, the newest first, one a micro-batch, with a stop and restart in between."""
    source, log = split_log
    folder, out = tmp_path / "late", str(tmp_path / "out")
    folder.mkdir()
    for turn, number in enumerate((2, 1, 0)):
        name = f"score_requests-{number}.parquet"
        (folder / name).write_bytes(open(os.path.join(source, name), "rb").read())
        if turn:
            st.run_volume_windows(spark, str(folder), out, files_per_trigger=1)
    counted = st.volume_windows(spark, out).agg(F.sum("requests")).first()[0]
    assert counted == log.request_id.nunique()


def test_a_training_run_adds_three_rows_to_the_log(spark, tmp_path):
    base, log = data_dir("sf0.001"), str(tmp_path / "log")
    before = dt.datetime.now(dt.timezone.utc).replace(microsecond=0, tzinfo=None)
    rows = sorted(modelling.model_performance_log(spark, base, log_path=log).collect())
    delivered = read_table(spark, base, "model_performance")
    top = delivered.agg(F.max("perf_id")).first()[0]
    assert [(r.perf_id, r.model_name) for r in rows] == [
        (top + 1, "Logistic Regression"), (top + 2, "Random Forest"), (top + 3, "Gradient Boosting")]
    assert all(None not in r and r.model_version == "v1.0" and r.trained_at >= before for r in rows)
    kept = spark.read.parquet(log).where(F.col("perf_id") <= top)
    assert kept.count() == delivered.count() and kept.exceptAll(delivered).count() == 0


def test_train_and_compare_logs_and_saves(spark, tmp_path):
    base = data_dir("sf0.001")
    log, model = str(tmp_path / "perf"), str(tmp_path / "model")
    out = modelling.train_and_compare_models(spark, base, "v9.9", log_path=log, model_path=model,
                                             predictions_path=str(tmp_path / "pred")).collect()
    assert [r.model_name for r in out] == ["Logistic Regression", "Random Forest", "Gradient Boosting"]
    feats = fe.build_feature_table(read_table(spark, base, "subscribers"), complete=True)[0]
    major = max(r["count"] for r in feats.groupBy("label").count().collect())
    for r in out:
        for m in (r.precision_score, r.recall_score, r.f1_score, r.roc_auc):
            assert 0 <= m <= 1
        assert r.training_samples + r.test_samples == 2 * major
        assert r.test_samples == -(-2 * major * 2 // 10)
    logged = spark.read.parquet(log).orderBy("perf_id").collect()
    assert [r.perf_id for r in logged] == [19, 20, 21] and {r.model_version for r in logged} == {"v9.9"}
    loaded, _ = mo.load_scoring_model(spark, model)
    assert loaded.stages[-1].getNumTrees == 100
    report = {(r.model_name, r["class"]): r for r in
              modelling.evaluate_trained_models(spark, base, str(tmp_path / "pred")).collect()}
    curves = modelling.trained_model_roc_curves(spark, base, str(tmp_path / "pred")).collect()
    for r in out:
        churned = report[r.model_name, "Churned"]
        assert round(churned.f1, 4) == r.f1_score and round(churned.precision, 4) == r.precision_score
        assert churned.support + report[r.model_name, "Not Churned"].support == r.test_samples
        own = [(p.fpr, p.tpr) for p in curves if p.model_name == r.model_name]
        area = sum((b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip(own, own[1:]))
        assert own[0] == (0, 0) and own[-1] == (1, 1) and abs(area - r.roc_auc) < 1e-4


def test_volume_windows_with_a_lateness_bound(spark, split_log, tmp_path):
    folder, _ = split_log
    unbounded, bounded = str(tmp_path / "all"), str(tmp_path / "bounded")
    st.run_volume_windows(spark, folder, unbounded, files_per_trigger=1)
    st.run_volume_windows(spark, folder, bounded, files_per_trigger=1, max_lateness="3650 days")
    a = sorted(map(tuple, st.volume_windows(spark, unbounded).collect()))
    b = sorted(map(tuple, st.volume_windows(spark, bounded).collect()))
    assert a == b
