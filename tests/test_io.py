"""Sources and sinks: CSV round trips, typed ingest with quarantine, log appends."""

from __future__ import annotations

import datetime as dt
import glob

from pyspark.sql import functions as F

from churnlens.operators.changes import ingest_rules
from churnlens.plans import jobs
from churnlens.sources.tables import read_table
from tests.conftest import data_dir

ODD = data_dir("odd")


def test_summary_file_has_metric_and_value_columns(spark, tmp_path):
    jobs.statistical_summary(spark, ODD, str(tmp_path / "summary"))
    part = glob.glob(str(tmp_path / "summary" / "part-*.csv"))
    assert len(part) == 1
    lines = open(part[0], encoding="utf-8").read().splitlines()
    assert lines[0] == "Metric,Value" and len(lines) == 13


def test_ingest_accounts_for_every_customer(spark, tmp_path):
    root = str(tmp_path / "ingest")
    when = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
    loaded = jobs.ingest_subscribers(spark, ODD, root, when)
    quarantine = spark.read.parquet(f"{root}/quarantine")
    report = spark.read.parquet(f"{root}/report").first()
    subs = read_table(spark, ODD, "subscribers")
    assert report.rows_read == subs.count() and "record" not in quarantine.columns
    assert report.rows_written + report.rows_quarantined == subs.distinct().count()
    assert loaded.schema["total_charges"].dataType.simpleString() == "decimal(10,2)"
    assert loaded.where(F.size(ingest_rules(loaded)) > 0).count() == 0
    assert loaded.where(F.col("created_at").isNull()).count() == 0
    assert quarantine.where(F.size("failed_rules") == 0).count() == 0


def test_align_features_fills_drops_and_orders(spark):
    from churnlens.functions.payload import FEATURE_NAMES
    from churnlens.operators.features import align_features
    df = spark.createDataFrame([(1.0, None, "x")], "`tenure` double, `MonthlyCharges` double, promo string")
    out = align_features(df)
    assert out.columns == FEATURE_NAMES
    row = out.first()
    assert row.tenure == 1.0 and row.MonthlyCharges is None and row.gender == 0.0


def test_kpi_display_strings(spark):
    from decimal import Decimal
    from churnlens.operators.insights import format_kpis
    k = spark.createDataFrame([(7043, 28.8513, Decimal("229890.66"), 64.76)],
                              "customers long, churn_rate double, revenue_at_risk decimal(18,2), avg_monthly_charge double")
    r = format_kpis(k).first()
    assert (r.customers, r.churn_rate, r.revenue_at_risk) == ("7,043", "28.85%", "$229,890.66")


def test_scale_settings_grow_with_the_input():
    from churnlens.session import scale_settings
    small, big = scale_settings(1 << 20), scale_settings(100 << 40)
    assert small["spark.sql.shuffle.partitions"] == "8"
    assert int(big["spark.sql.shuffle.partitions"]) == 102400
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
