"""Laws of the sampling, splitting, scaling and audit jobs, and plan checks."""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from churnlens.functions.payload import FEATURE_NAMES
from churnlens.operators import features as fe, insights as ins, ranking
from churnlens.plans import jobs
from churnlens.sources.tables import read_table
from tests.conftest import data_dir

BASE = data_dir("sf0.01")


@pytest.fixture(scope="module")
def feats(spark):
    return fe.build_feature_table(read_table(spark, BASE, "subscribers"))[0].cache()


def test_feature_table_has_36_features_in_order(feats):
    assert feats.columns == ["customer_id", *FEATURE_NAMES, "label"]
    assert feats.select("customer_id").distinct().count() == feats.count()


def test_shuffle_positions_are_a_permutation_independent_of_partitioning(spark):
    a = {r.customer_id: r.position for r in jobs.shuffle_rows(spark, BASE).collect()}
    ids = read_table(spark, BASE, "subscribers").select("customer_id").repartition(3).orderBy(F.rand(7))
    b = {r.customer_id: r.position for r in ranking.shuffle_rows(ids.dropDuplicates(), "customer_id", 42).collect()}
    c = {r.customer_id: r.position for r in jobs.shuffle_rows(spark, BASE, seed=7).collect()}
    assert sorted(a.values()) == list(range(1, len(a) + 1))
    assert a == b and a != c


def test_stratified_split_sizes(spark):
    rows = jobs.stratified_split(spark, BASE).collect()
    n = len(rows)
    test = [r for r in rows if r.split == "test"]
    assert len(test) == math.ceil(0.2 * n)
    by = Counter(r.label for r in rows)
    tby = Counter(r.label for r in test)
    for lab in by:
        share = len(test) * by[lab] / n
        assert math.floor(share) <= tby[lab] <= math.ceil(share)


def test_stratified_folds_balance(spark):
    rows = jobs.stratified_folds(spark, BASE).collect()
    for lab in (0, 1):
        sizes = Counter(r.fold for r in rows if r.label == lab)
        assert set(sizes) == set(range(5)) and max(sizes.values()) - min(sizes.values()) <= 1


def test_resample_and_balance_laws(spark, feats):
    counts = Counter(r.label for r in feats.select("label").collect())
    major = max(counts.values())
    draws = jobs.resample_minority(spark, BASE).collect()
    minority = {r.customer_id for r in feats.where("label = 1").select("customer_id").collect()}
    assert len(draws) == major and len({r.draw_id for r in draws}) == major
    assert {r.customer_id for r in draws} <= minority
    again = ranking.resample(feats.where("label = 1").select("customer_id", "label").repartition(4), major, 42)
    assert sorted((r.draw_id, r.customer_id) for r in draws) == sorted(
        (r.draw_id, r.customer_id) for r in again.collect())
    bal = jobs.balance_classes(spark, BASE).collect()
    assert len(bal) == 2 * major
    assert Counter(r.label for r in bal) == {0: major, 1: major}


def test_missing_values_stay_missing(spark, feats, tmp_path):
    raw = read_table(spark, BASE, "subscribers").distinct()
    for column, feature in (("tenure", "tenure"), ("monthly_charges", "MonthlyCharges"), ("senior_citizen", "SeniorCitizen")):
        missing = raw.where(F.col(column).isNull()).count()
        assert feats.where(F.col(feature).isNull()).count() == missing > 0
    assert feats.where("TotalCharges IS NULL").count() == 0
    scaled = jobs.standardize_features(spark, BASE, str(tmp_path / "scales"))
    assert scaled.where("feature = 'tenure' AND scaled IS NULL").count() == feats.where("tenure IS NULL").count()
    kept = fe.Standardizer.load(spark, str(tmp_path / "scales"))
    assert kept == fe.fit_standardizer(feats)


def test_standardized_features_have_zero_mean_unit_deviation(spark, feats):
    std = fe.fit_standardizer(feats)
    long = fe.standardize_long(feats, std)
    stats = long.groupBy("feature").agg(F.avg("scaled").alias("m"), F.stddev_pop("scaled").alias("s")).collect()
    for r in stats:
        assert abs(r.m) < 1e-9
        assert abs(r.s - 1) < 1e-9 or abs(r.s) < 1e-12


def test_correlations_match_numpy(spark, feats):
    pdf = feats.select(*fe.CORRELATION_VARIABLES).toPandas().astype(float)
    for r in fe.correlation_matrix(feats).collect():
        both = pdf[[r.var_a, r.var_b]].dropna()
        x, y = both[r.var_a].to_numpy(), both[r.var_b].to_numpy()
        expected = np.corrcoef(x, y)[0, 1] if x.std() > 0 and y.std() > 0 else None
        assert r.pairs == len(both)
        if expected is None:
            assert r.correlation is None
        else:
            assert abs(r.correlation - expected) < 1e-9


def test_approx_quantiles_are_within_rank_error(spark):
    vals = sorted(float(r[0]) for r in read_table(spark, BASE, "subscribers").dropDuplicates(["customer_id"])
                  .select("monthly_charges").collect() if r[0] is not None)
    n = len(vals)
    got = ins.approx_charge_quantiles(read_table(spark, BASE, "subscribers")).orderBy("p").collect()
    prev = -math.inf
    for r in got:
        v = float(r.value)
        assert v in vals and v >= prev
        prev = v
        assert sum(x < v for x in vals) <= (r.p + 0.01) * n
        assert sum(x <= v for x in vals) >= (r.p - 0.01) * n


def test_histogram_counts_cover_each_class(spark):
    subs = read_table(spark, BASE, "subscribers").dropDuplicates(["customer_id"])
    h = jobs.histogram_by_class(spark, BASE)
    totals = {(r.column_name, r.churn): r.n for r in h.groupBy("column_name", "churn").agg(F.sum("count").alias("n")).collect()}
    for churn in ("Yes", "No"):
        assert totals[("tenure", churn)] == subs.where((F.col("churn") == churn) & F.col("tenure").isNotNull()).count()
    assert h.groupBy("column_name", "churn").count().where("count != 30").count() == 0


NUMERIC = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def _classify(payload):
    try:
        obj = json.loads(payload)
    except ValueError:
        return "unparseable", False
    if not isinstance(obj, dict):
        return "not_object", False
    unknown = any(k not in FEATURE_NAMES for k in obj)
    present = [k for k in FEATURE_NAMES if k in obj]

    def ok(v):
        return (isinstance(v, (int, float)) and not isinstance(v, bool)) or (
            isinstance(v, str) and bool(NUMERIC.match(v.strip())))
    if any(not ok(obj[k]) for k in present):
        return "bad_value", unknown
    if not present:
        return "no_features", unknown
    return ("complete" if len(present) == len(FEATURE_NAMES) else "partial"), unknown


def test_payload_audit_matches_a_python_reading(spark):
    pdf = pd.read_parquet(f"{BASE}/score_requests.parquet").drop_duplicates("request_id")
    exp = defaultdict(lambda: [0, 0])
    for ch, p in zip(pdf.channel, pdf.payload):
        cls, unk = _classify(p)
        exp[(ch, cls)][0] += 1
        exp[(ch, cls)][1] += int(unk)
    got = {(r.channel, r.payload_class): [r.requests, r.with_unknown_keys]
           for r in jobs.request_payload_audit(spark, BASE).collect()}
    assert got == dict(exp)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["churn_by_contract", "latest_scores", "action_outcomes_by_tier",
                                  "request_payload_audit", "merge_subscriber_updates", "monthly_charge_quartiles"])
def test_plans_use_no_python_and_no_single_partition_window(spark, name):
    plan = _plan(getattr(jobs, name)(spark, BASE))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan


def test_scans_prune_columns(spark):
    plan = _plan(jobs.churn_by_contract(spark, BASE))
    read = re.search(r"ReadSchema: struct<([^>]*)>", jobs.churn_by_contract(spark, BASE)._jdf.queryExecution()
                     .executedPlan().toString() + "") or None
    assert "FileScan parquet" in plan or "Scan parquet" in plan
    if read:
        assert "payment_method" not in read.group(1)


def test_exact_quantiles_match_numpy(spark):
    from churnlens.operators.quantiles import exact_quantiles
    vals = [float(v) for v in np.random.default_rng(5).integers(0, 40, 301)] + [7.0] * 150
    df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "v double").repartition(4)
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = exact_quantiles(df, "v", probs)
    exp = np.quantile(np.array(vals), probs)
    assert all(abs(g - e) < 1e-9 for g, e in zip(got, exp))
    assert exact_quantiles(df.where("v < 0"), "v", [0.5]) == [None]


def test_ranks_are_found_among_many_values_and_ties(spark):
    from churnlens.operators.quantiles import at_ranks
    rows = (spark.range(60_000).selectExpr("CAST(id % 3 AS int) AS g", "CAST(pow(1.001, id % 20000) * (id % 7 - 3) AS double) AS x")
            .union(spark.range(30_000).selectExpr("1 AS g", "2.5D AS x")))
    groups = {}
    for g, x in rows.collect():
        groups.setdefault(g, []).append(x)
    found = at_ranks(rows, lambda sizes: {g: [0, n // 3, n // 2, n - 1] for g, n in sizes.items()})
    for (g, rank), f in found.items():
        groups[g].sort()
        assert f.value == groups[g][rank] and f.count == groups[g].count(f.value) and f.below == groups[g].index(f.value)
    assert len(found) == 12


def test_splits_and_folds_follow_the_hash_order(spark):
    rows = spark.range(5_000).selectExpr("CAST(id % 900 AS string) AS customer_id", "id AS draw", "CAST(id % 5 = 0 AS int) AS label")
    for keys in (["customer_id", "draw"], ["customer_id"]):  # the second gives equal hashes
        hashed = rows.withColumn("h", ranking.seeded_hash(42, *keys))
        order = {lab: [r.h for r in hashed.where(F.col("label") == lab).orderBy("h").collect()] for lab in (0, 1)}
        split = ranking.stratified_split(hashed, "label", keys).collect()
        folds = ranking.stratified_folds(hashed, "label", keys).collect()
        for lab, n_test in ((0, 800), (1, 200)):
            assert sorted(r.h for r in split if r.label == lab and r.split == "test") == order[lab][:n_test]
            sizes = Counter(r.fold for r in folds if r.label == lab)
            assert sizes.keys() == set(range(5)) and max(sizes.values()) - min(sizes.values()) <= 1
    plan = _plan(ranking.stratified_split(hashed, "label", ["customer_id", "draw"]))
    assert "Sort" not in plan and "rangepartitioning" not in plan
