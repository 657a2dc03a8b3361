"""Jobs around the scores, against plain restatements: rescoring, reasons, drift, alerts and training on history."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter, defaultdict
from decimal import Decimal

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from churnlens.functions.columns import TIERS
from churnlens.functions.payload import FEATURE_NAMES
from churnlens.operators import features as fe, history, models as mo
from churnlens.operators.drift import feature_drift
from churnlens.operators.history import examples
from churnlens.plans import modelling
from churnlens.sources.tables import SCHEMAS, read_table
from churnlens.streaming.alerts import ALERT_SCHEMA, alert_changes, risk_alerts, run_risk_alerts
from churnlens.streaming.requests import latest_updates
from tests.conftest import data_dir

TINY = data_dir("sf0.001")
UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    feats, spec = fe.build_feature_table(read_table(spark, TINY, "subscribers"), complete=True)
    fitted = mo.boosted_pipeline(max_iter=5).fit(mo.training_rows(feats).where("split = 'train'"))
    path = str(tmp_path_factory.mktemp("model"))
    mo.save_scoring_model(spark, fitted, spec, path)
    return fitted, spec, path


def test_changed_customers_are_scored_again_once(spark, model, tmp_path):
    log = str(tmp_path / "log")
    rescored = lambda **run: modelling.rescore_changed_customers(spark, TINY, "v9", log, model[2], **run).collect()
    con = duckdb.connect()
    due = con.execute(f"""
        WITH s AS (SELECT customer_id, arg_max(risk_score, (coalesce(epoch_us(scored_at), -1), score_id)) AS score, max(scored_at) AS made
                   FROM '{TINY}/customer_risk_scores.parquet' GROUP BY 1),
             u AS (SELECT customer_id, max(loaded_at) AS loaded, arg_max(op, (changed_at, change_id)) AS op
                   FROM '{TINY}/subscriber_updates.parquet' GROUP BY 1),
             c AS (SELECT customer_id FROM '{TINY}/subscribers.parquet' UNION SELECT customer_id FROM u)
        SELECT customer_id, CAST(score AS DECIMAL(5, 1)) FROM c LEFT JOIN s USING (customer_id) LEFT JOIN u USING (customer_id)
        WHERE op IS DISTINCT FROM 'delete' AND (made IS NULL OR made < loaded)""").fetchall()
    first = rescored()
    assert due and sorted((r.customer_id, r.previous_score) for r in first) == sorted(due)
    top = read_table(spark, TINY, "customer_risk_scores").agg(F.max("score_id")).first()[0]
    assert sorted(r.score_id for r in first) == list(range(top + 1, top + 1 + len(first)))
    assert rescored() == [] and spark.read.parquet(log).count() == len(first)


def test_drift_is_the_largest_gap_between_shares(spark):
    """Made-up requests: numbers as text, repeats of one request, unusable ones, and a feature the base lacks."""
    draw = random.Random(5)
    base = [{n: (None if n == "HighValue" else float(draw.randrange(9))) for n in FEATURE_NAMES} for _ in range(50)]
    features = spark.createDataFrame([(str(i), *row.values()) for i, row in enumerate(base)],
                                     "customer_id string, " + ", ".join(f"`{n}` double" for n in FEATURE_NAMES))
    sent, requests = defaultdict(list), []
    for i in range(120):
        channel = draw.choice(["web", "app"])
        values = {n: draw.randrange(3, 14) / draw.choice([1, 2]) for n in draw.sample(FEATURE_NAMES[:14], 4)}
        requests.append((i, None, None, channel, "c", json.dumps({n: str(v) if i % 2 else v for n, v in values.items()})))
        for n, v in values.items():
            sent[channel, n].append(v)
    requests += requests[:30] + [(900, None, None, "web", "c", '{"tenure": "long"}'), (901, None, None, "fax", "c", "{}")]
    got = {(r.channel, r.feature): r for r in feature_drift(spark.createDataFrame(requests, SCHEMAS["score_requests"]), features).collect()}
    assert got.keys() == sent.keys()
    share = lambda values, v: sum(x <= v for x in values) / len(values)
    for (channel, name), values in sent.items():
        r, held = got[channel, name], [row[name] for row in base if row[name] is not None]
        assert r.requests == len(values) and r.request_mean == pytest.approx(sum(values) / len(values))
        if held:
            assert r.distance == pytest.approx(max(abs(share(values, v) - share(held, v)) for v in values + held))
            assert r.base_mean == pytest.approx(sum(held) / len(held))
        else:
            assert r.distance is None and r.base_mean is None


def test_alerts_follow_the_order_of_scores_however_they_arrive(spark, tmp_path):
    """Made-up scores in random order, one file a micro-batch, with stops and restarts; one customer has a third of them."""
    draw = random.Random(3)
    scores = [(i * 7_000, "c0" if i % 3 == 0 else f"c{draw.randrange(9)}", Decimal("0.5"), Decimal("50.0"),
               draw.choice([*TIERS, "high risk", None]), "v1", None) for i in range(150)]
    expected, last = set(), {}
    rank = lambda tier: TIERS.index(tier) if tier in TIERS else -1
    for number, customer, _, _, tier, *_ in scores:
        if rank(tier) >= 2 and rank(tier) > rank(last.get(customer)):
            expected.add((number, customer, tier, last.get(customer)))
        last[customer] = tier
    folder, out = tmp_path / "log", str(tmp_path / "alerts")
    folder.mkdir()
    columns = SCHEMAS["customer_risk_scores"].names
    types = pa.schema([("score_id", pa.int64()), ("customer_id", pa.string()), ("churn_probability", pa.decimal128(6, 4)),
                       ("risk_score", pa.decimal128(5, 1)), ("risk_tier", pa.string()), ("model_version", pa.string()),
                       ("scored_at", pa.timestamp("us", tz="UTC"))])
    draw.shuffle(scores)
    for part in range(5):
        rows = scores[part::5] + scores[:3]
        pq.write_table(pa.Table.from_pylist([dict(zip(columns, r)) for r in rows], types), folder / f"customer_risk_scores-{part}.parquet")
        if part in (1, 2, 4):
            run_risk_alerts(spark, str(folder), out, files_per_trigger=1)
    alerts = risk_alerts(spark, out).collect()
    assert len(alerts) == len(expected) and {(r.score_id, r.customer_id, r.risk_tier, r.previous_tier) for r in alerts} == expected


def test_scores_are_shuffled_once_and_busy_customers_by_stretches(spark, monkeypatch):
    """Made-up scores: one customer has a third of them; some lack a number, a customer or a tier, and some numbers come twice."""
    draw = random.Random(8)
    rows = [(draw.choice([None, *range(0, 3_000_000, 9_000)]), "c0" if i % 3 == 0 else draw.choice([None, "c1", "c2", "c3"]),
             draw.choice([*TIERS, None]), None, None) for i in range(300)]
    rows = [*{(r[0], r[1]): r for r in rows}.values()]
    columns = "score_id long, customer_id string, risk_tier string, risk_score decimal(5,1), scored_at timestamp"
    known, new = spark.createDataFrame(rows[::2], columns), spark.createDataFrame(rows[1::2], columns)
    monkeypatch.setattr(history, "EVENTS_A_TASK", 80)
    assert history.busy_customers(known, new) == ["c0"] and history.busy_customers(known.limit(0)) == []
    by_stretches = Counter(alert_changes(known, new).collect())
    assert sum(by_stretches.values()) > 100
    for busy in ([], ["c0"], ["c0", "c2"]):
        assert Counter(alert_changes(known, new, busy).collect()) == by_stretches
    assert alert_changes(known, new, [])._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1


def test_first_rows_without_alert_are_not_compared(spark, tmp_path):
    """Made-up updates: a late score withdraws one alert and adds another."""
    row = lambda number, tier, before, alert, new: (number, "c", tier, None, None, before, alert, new, 0)
    batches = [[row(2, "High Risk", None, True, True), row(4, "High Risk", "High Risk", False, True), row(6, "Low Risk", "High Risk", False, True)],
               [row(1, "High Risk", None, True, True), row(2, "High Risk", "High Risk", False, False),
                row(3, "Low Risk", "High Risk", False, True), row(4, "High Risk", "Low Risk", True, False)]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, ALERT_SCHEMA).write.parquet(f"{tmp_path}/updates/batch={i}/attempt=a")
    assert {(r.score_id, r.previous_tier) for r in risk_alerts(spark, str(tmp_path)).collect()} == {(1, None), (4, "Low Risk")}
    compared = latest_updates(spark, str(tmp_path), ["score_id"], ALERT_SCHEMA, among="alert OR NOT new")
    assert sorted(r.score_id for r in compared.collect()) == [1, 2, 4]


def test_training_on_history_foresees_later_months(spark, tmp_path):
    path = str(tmp_path / "model")
    got = modelling.train_on_history(spark, TINY, test_months=4, model_path=path, trees=3).collect()
    rows = examples(read_table(spark, TINY, "subscribers"), read_table(spark, TINY, "subscriber_updates")).cache()
    months = sorted({r[0] for r in rows.select("observed_at").distinct().collect()})[-4:]
    test = {(r.observed_at, r.customer_id): r for r in rows.where(F.col("observed_at") >= F.lit(months[0])).collect()}
    assert len(got) == len(test) > 0 and {(r.observed_at, r.customer_id): r.label for r in got} == {k: r.label for k, r in test.items()}
    by_state = defaultdict(set)
    for r in got:
        assert 0 <= r.probability <= 1 and r.prediction == int(r.probability > 0.5)
        by_state[test[r.observed_at, r.customer_id][2:8]].add(r.probability)
    assert all(len(p) == 1 for p in by_state.values()) and len(set.union(*by_state.values())) > 1
    again = mo.predict(PipelineModel.load(path), rows, ["observed_at", "customer_id"]).collect()
    assert {(r.observed_at, r.customer_id): r.probability for r in again}.items() >= {(r.observed_at, r.customer_id): r.probability for r in got}.items()


def test_equal_examples_are_fitted_as_one_row_of_their_weight(spark):
    state = (5, "One year", "DSL", "Mailed check", Decimal("20.50"), None)
    columns = "customer_id string, tenure int, contract string, internet_service string, payment_method string, " \
              "monthly_charges decimal(8,2), total_charges string, label int"
    rows = spark.createDataFrame([("a", *state, 0)] * 7 + [("b", *state, 0), ("b", *state, 1), ("c", 6, *state[1:], 0)], columns)
    got = mo.weighted_states(rows).select("tenure", "label", "weight").collect()
    assert sorted(map(tuple, got)) == [(5, 0, 8.0), (5, 1, 1.0), (6, 0, 1.0)]


def test_no_model_where_the_past_has_one_outcome(spark, tmp_path):
    got = modelling.train_on_history(spark, TINY, test_months=100, model_path=str(tmp_path / "model")).collect()
    assert got and all(r.probability is None and r.prediction is None for r in got)
