"""Hand-computed cases for rounding, binning, tiers, tiles, metrics and merges."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from churnlens.functions.columns import pct_half_up, risk_score, risk_tier, round_ratio
from churnlens.operators import customers as cu, insights as ins, reports, scores as sc
from churnlens.operators.changes import apply_changes, merge_updates
from churnlens.operators.ranking import global_rank, ntile_of_rank
from churnlens.sources.tables import SCHEMAS

UTC = dt.timezone.utc


def subscribers(spark, rows):
    """Customer rows from partial dicts; unspecified columns are clean defaults."""
    base = {"gender": "Male", "senior_citizen": 0, "partner": "No", "dependents": "No", "tenure": 12,
            "phone_service": "Yes", "multiple_lines": "No", "internet_service": "DSL", "online_security": "No",
            "online_backup": "No", "device_protection": "No", "tech_support": "No", "streaming_tv": "No",
            "streaming_movies": "No", "contract": "Month-to-month", "paperless_billing": "Yes",
            "payment_method": "Mailed check", "monthly_charges": Decimal("50.00"), "total_charges": "600",
            "churn": "No", "created_at": None}
    full = [{**base, "customer_id": f"{i:04d}-AAAAA", **r} for i, r in enumerate(rows)]
    fields = [f.name for f in SCHEMAS["subscribers"].fields]
    return spark.createDataFrame([tuple(r[f] for f in fields) for r in full], SCHEMAS["subscribers"])


def score_rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["customer_risk_scores"])


def test_coerce_and_impute(spark):
    d = subscribers(spark, [{"total_charges": t} for t in ["10", "20", " ", "abc", "NaN"]])
    got = cu.impute_median(cu.coerce_total_charges(d), "total_charges", "imputed")
    assert [r.total_charges for r in got.orderBy("customer_id").collect()] == [10, 20, 15, 15, 15]


def test_coerce_rejects_separators_and_keeps_padded_numbers(spark):
    d = subscribers(spark, [{"total_charges": t} for t in ["1,234.50", " 12 ", ".5", "inf", None, "1e3"]])
    got = [r.total_charges for r in cu.coerce_total_charges(d).orderBy("customer_id").collect()]
    assert got == [None, 12.0, 0.5, None, None, 1000.0]


def test_tenure_bands_are_right_closed(spark):
    d = subscribers(spark, [{"tenure": t} for t in [0, 1, 12, 13, 48, 72, 73]])
    got = [r[0] for r in d.orderBy("customer_id").select(cu.tenure_group_col()).collect()]
    assert got == [None, "0-1yr", "0-1yr", "1-2yr", "2-4yr", "4+yr", None]


def test_tenure_cohorts_inclusive_ranges(spark):
    d = subscribers(spark, [{"tenure": t} for t in [-1, 0, 12, 13, 73]])
    got = [r[0] for r in d.orderBy("customer_id").select(reports.tenure_cohort_col()).collect()]
    assert got == ["49+ months", "0–12 months", "0–12 months", "13–24 months", "49+ months"]


def test_charge_per_tenure_rounds_half_to_even(spark):
    d = subscribers(spark, [{"monthly_charges": Decimal("20.25"), "tenure": 1}])
    assert d.select(cu.charge_per_tenure_col()).first()[0] == 10.12


def test_high_value_threshold_interpolates(spark):
    d = subscribers(spark, [{"monthly_charges": Decimal(v)} for v in ["1", "2", "3", "4"]])
    got = cu.high_value_flag(d).orderBy("customer_id").collect()
    assert got[0].threshold == 3.25 and [r.high_value for r in got] == [0, 0, 0, 1]
    same = subscribers(spark, [{"monthly_charges": Decimal("5")} for _ in range(3)])
    assert [r.high_value for r in cu.high_value_flag(same).collect()] == [0, 0, 0]


def test_risk_score_and_tier_use_the_rounded_score(spark):
    df = spark.createDataFrame([(0.2494,), (0.2496,), (0.5,), (0.75,), (None,)], "p double")
    got = df.select(risk_score("p").alias("s"), risk_tier(risk_score("p")).alias("t")).collect()
    assert [r.t for r in got] == ["Low Risk", "Medium Risk", "High Risk", "Critical Risk", None]
    assert [r.s for r in got][:2] == [24.9, 25.0]


def test_nan_score_has_no_tier(spark):
    df = spark.createDataFrame([(float("nan"),)], "s double")
    assert df.select(risk_tier("s")).first()[0] is None


def test_exact_half_up_rounding(spark):
    df = spark.createDataFrame([(1, 8), (2, 3), (1, 0), (-1, 8), (1, 200)], "a long, b long")
    got = [r[0] for r in df.select(round_ratio("a", "b", 2)).collect()]
    assert got == [0.13, 0.67, None, -0.13, 0.01]
    assert df.select(pct_half_up(F.lit(2), F.lit(3))).first()[0] == 66.67


@pytest.mark.parametrize("n,sizes", [(10, [3, 3, 2, 2]), (3, [1, 1, 1]), (7043, [1761, 1761, 1761, 1760])])
def test_ntile_sizes(spark, n, sizes):
    df = spark.range(n).withColumn("v", F.col("id") % 5)
    ranked = global_rank(df, ["v", "id"], "r")
    tiles = ranked.select(ntile_of_rank(F.col("r"), n, 4).alias("t")).groupBy("t").count().orderBy("t").collect()
    assert [r["count"] for r in tiles] == sizes


def test_global_rank_matches_row_number_with_ties_and_nulls(spark):
    from pyspark.sql import Window
    rows = [(i, None if i % 7 == 0 else i % 3) for i in range(200)]
    df = spark.createDataFrame(rows, "id int, v int").repartition(5)
    order = [F.col("v").asc_nulls_first(), F.col("id").asc()]
    got = {r.id: r.r for r in global_rank(df, order, "r").collect()}
    exp = {r.id: r.r for r in df.withColumn("r", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == exp


def test_action_type_all_pending_sorts_last(spark):
    rows = [(1, "c", "Escalation", dt.date(2025, 1, 1), None, "Pending", None),
            (2, "c", "Discount Offer", dt.date(2025, 1, 1), None, "Retained", None)]
    acts = spark.createDataFrame(rows, SCHEMAS["retention_actions"])
    got = reports.action_success(acts).collect()
    assert [r.action_type for r in got] == ["Discount Offer", "Escalation"]
    assert got[1].retention_success_pct is None


def test_two_scores_give_two_joined_rows_and_one_latest(spark):
    d = subscribers(spark, [{}])
    cid = d.first().customer_id
    s = score_rows(spark, [(1, cid, Decimal("0.1000"), Decimal("10.0"), "Low Risk", "v1.0",
                            dt.datetime(2025, 1, 1, tzinfo=UTC)),
                           (2, cid, Decimal("0.9000"), Decimal("90.0"), "Critical Risk", "v1.1", None)])
    assert sc.customer_scores(d, s).count() == 2
    latest = sc.latest_scores(d, s).collect()
    assert len(latest) == 1 and latest[0].score_id == 1  # a null scored_at counts as oldest


def test_empty_tier_is_zero_in_distribution_and_absent_in_revenue(spark):
    d = subscribers(spark, [{}])
    cid = d.first().customer_id
    s = score_rows(spark, [(1, cid, Decimal("0.1000"), Decimal("10.0"), "Low Risk", "v1.0", None)])
    dist = {r.risk_tier: r.customers for r in ins.tier_distribution(d, s).collect()}
    assert dist == {"Low Risk": 1, "Medium Risk": 0, "High Risk": 0, "Critical Risk": 0}
    assert [r.risk_tier for r in reports.revenue_by_tier(d, s).collect()] == ["Low Risk"]


def test_customers_are_not_sent_to_every_task_to_find_their_scores(spark, tmp_path):
    subs = subscribers(spark, [{"customer_id": "a", "monthly_charges": Decimal("10.00")}, {"customer_id": "b", "monthly_charges": Decimal("30.00")}])
    scores = score_rows(spark, [(1, "a", Decimal("0.6000"), Decimal("60.0"), "High Risk", "v1", None), (2, "b", Decimal("0.8000"), Decimal("80.0"), "Critical Risk", "v1", None)])
    subs.write.parquet(f"{tmp_path}/subscribers")  # files have a known size, which is what makes Spark send a table
    subs = spark.read.parquet(f"{tmp_path}/subscribers")
    for report in (ins.revenue_at_risk, ins.dashboard_kpis, sc.latest_scores, sc.at_risk_customers, reports.revenue_at_risk_by_segment):
        assert "Broadcast" not in report(subs, scores)._jdf.queryExecution().executedPlan().toString()
    assert tuple(ins.high_value_at_risk(subs, scores).first()) == (25.0, 1, Decimal("30.00"))


def test_action_tier_counts_a_score_at_midnight_ending_the_day(spark):
    acts = spark.createDataFrame([(1, "c", "Escalation", dt.date(2025, 3, 1), None, "Retained", None)],
                                 SCHEMAS["retention_actions"])
    s = score_rows(spark, [(1, "c", Decimal("0.1"), Decimal("10.0"), "Low Risk", "v1", dt.datetime(2025, 2, 1, tzinfo=UTC)),
                           (2, "c", Decimal("0.6"), Decimal("60.0"), "High Risk", "v1", dt.datetime(2025, 3, 2, tzinfo=UTC)),
                           (3, "c", Decimal("0.9"), Decimal("90.0"), "Critical Risk", "v1",
                            dt.datetime(2025, 3, 2, 0, 0, 1, tzinfo=UTC))])
    assert sc.tier_at_action(acts, s).first().risk_tier == "High Risk"


def _changes(spark, rows):
    full = []
    for cid, op, changed, change_id, contract in rows:
        t = dt.datetime(2025, 1, changed, tzinfo=UTC)
        full.append((change_id, cid, op, t, t, None, contract, None, None, None, None, None))
    return spark.createDataFrame(full, SCHEMAS["subscriber_updates"])


def test_merge_orders_by_change_time_and_recreates_after_delete(spark):
    d = subscribers(spark, [{"contract": "One year"}, {}])
    a, b = [r.customer_id for r in d.orderBy("customer_id").collect()]
    ch = _changes(spark, [(a, "upsert", 5, 3, "Two year"), (a, "upsert", 3, 9, "Month-to-month"),
                          (b, "delete", 2, 4, None), (b, "upsert", 4, 5, "One year"),
                          ("9999-NEWZZ", "upsert", 1, 6, "Two year"), ("9999-NEWZZ", "delete", 2, 7, None)])
    out = {r.customer_id: r for r in merge_updates(d, ch).collect()}
    assert set(out) == {a, b}
    assert out[a].contract == "Two year" and out[a].last_change_id == 3  # changed_at 5 wins over id 9
    assert out[b].contract == "One year" and out[b].tenure is None and out[b].last_change_id == 5


def test_stored_merge_rewrites_only_what_changed(spark, tmp_path):
    from churnlens.operators.changes import last_applied
    names = [f"{i:04d}-AAAAA" for i in range(300)]
    d = subscribers(spark, [{"customer_id": n} for n in names])
    first = [(names[1], "upsert", 5, 1, "Two year"), (names[2], "delete", 5, 2, None)]
    late = [(names[1], "upsert", 4, 3, "One year"), (names[3], "upsert", 6, 4, "One year")]
    root = str(tmp_path / "state")
    table = lambda df: sorted(map(tuple, df.collect()))
    once = table(apply_changes(spark, root, d, _changes(spark, first)))
    assert once == table(merge_updates(d, _changes(spark, first)))
    _, before = last_applied(spark, root)
    assert table(apply_changes(spark, root, d, _changes(spark, first))) == once and last_applied(spark, root)[0] == 1
    both = table(apply_changes(spark, root, d, _changes(spark, first + late)))
    assert both == table(merge_updates(d, _changes(spark, first + late)))
    number, after = last_applied(spark, root)
    moved = [b for b in after.folders if after.folders[b] != before.folders[b]]
    assert number == 2 and 1 <= len(moved) <= 2 < len(after.folders)
    # A newer extract replaces older extracts' values, but no change.
    newer = subscribers(spark, [{"customer_id": n, "contract": "Month-to-month" if i != 9 else "Two year"} for i, n in enumerate(names)])
    found = {r.customer_id: r.contract for r in apply_changes(spark, root, newer, _changes(spark, first + late)).collect()}
    assert found[names[9]] == "Two year" and found[names[1]] == "Two year" and found[names[3]] == "One year" and names[2] not in found


def test_quantiles_of_no_values_are_null_rows(spark):
    d = subscribers(spark, [{"monthly_charges": None}, {"monthly_charges": None}])
    got = ins.approx_charge_quantiles(d).collect()
    assert len(got) == 6 and all(r.value is None for r in got)


def test_reports_on_empty_tables(spark):
    subs = spark.createDataFrame([], SCHEMAS["subscribers"])
    none = score_rows(spark, [])
    k = ins.dashboard_kpis(subs, none).first()
    assert k.customers == 0 and k.churn_rate is None and k.revenue_at_risk == 0
    summary = {r.metric: r.value for r in ins.statistical_summary(subs, none).collect()}
    assert summary["Total Customers"] == 0 and summary["Churn Rate (%)"] is None
    overall = ins.churn_rate_by(subs, None).first()
    assert overall.customers == 0 and overall.churn_rate is None
    assert reports.overall_churn(subs).first().churn_rate_pct is None
    assert ins.score_histogram(subs, none).count() == 0


def test_payloads_must_be_one_json_value(spark):
    """Made-up bodies with text after the value, a second value, or a missing end."""
    from churnlens.functions.payload import with_features
    bodies = {'{"tenure": 1}': "partial", '{"tenure": 1} xyz': "unparseable", '{"tenure": 1}, {"tenure": 2}': "unparseable",
              '{"tenure": 1}]': "unparseable", '{"tenure": 1}] xyz': "unparseable", '{"tenure": 1}}': "unparseable",
              '{"tenure": 1}, "b": 2': "unparseable", "1], [2": "unparseable", '{"tenure": NaN}': "unparseable",
              ' {"tenure": 1, "tenure": 2} ': "partial", '{"tenure": "x", "tenure": 2}': "partial",
              '{"tenure": 2, "tenure": null}': "bad_value", '{"tenure": 1': "unparseable", "": "unparseable", "null": "not_object", "[1]": "not_object"}
    rows = with_features(spark.createDataFrame([(b,) for b in bodies], "payload string")).collect()
    assert {r.payload: r.payload_class for r in rows} == bodies


def test_payloads_are_parsed_once(spark):
    from churnlens.functions.payload import with_features
    rows = with_features(spark.createDataFrame([('{"tenure": 1, "gender": null, "other": 2}',)], "payload string"))  # made up
    assert rows._jdf.queryExecution().executedPlan().toString().count("parseJson") == 1
    row = rows.first()
    assert (row.features_supplied, row.payload_class, row.with_unknown_keys, row.tenure) == (2, "bad_value", True, 1.0)


def test_oversized_amounts_are_no_numbers(spark):
    from churnlens.functions.columns import parse_money_text, round_ratio
    df = spark.createDataFrame([("123456789.00",), (" 12.5 ",)], "t string")
    assert [str(r[0]) for r in df.select(parse_money_text("t")).collect()] == ["None", "12.50"]
    big = spark.createDataFrame([(10 ** 18, 3 * 10 ** 17)], "a long, b long")
    assert big.select(round_ratio("a", "b")).first()[0] == 3.33
