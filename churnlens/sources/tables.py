"""The six retention tables, read with explicit schemas.

Every reader takes the folder that holds ``<table>.parquet`` as an argument.
Explicit schemas keep the scan's ``ReadSchema`` pruned to the columns a query
touches and make a drifting file fail loudly instead of silently re-typing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _I, _L = T.StringType(), T.IntegerType(), T.LongType()
_TS, _D = T.TimestampType(), T.DateType()
MONEY = T.DecimalType(8, 2)
PROB = T.DecimalType(6, 4)
SCORE = T.DecimalType(5, 1)

# The 21 raw customer columns in extract order, then the audit time.
SUBSCRIBER_COLUMNS = [
    ("customer_id", _S), ("gender", _S), ("senior_citizen", _I), ("partner", _S),
    ("dependents", _S), ("tenure", _I), ("phone_service", _S), ("multiple_lines", _S),
    ("internet_service", _S), ("online_security", _S), ("online_backup", _S),
    ("device_protection", _S), ("tech_support", _S), ("streaming_tv", _S),
    ("streaming_movies", _S), ("contract", _S), ("paperless_billing", _S),
    ("payment_method", _S), ("monthly_charges", MONEY), ("total_charges", _S),
    ("churn", _S), ("created_at", _TS),
]

SCHEMAS: dict[str, T.StructType] = {
    "subscribers": T.StructType([T.StructField(n, t) for n, t in SUBSCRIBER_COLUMNS]),
    "subscriber_updates": T.StructType([
        T.StructField("change_id", _L), T.StructField("customer_id", _S), T.StructField("op", _S),
        T.StructField("changed_at", _TS), T.StructField("loaded_at", _TS),
        T.StructField("tenure", _I), T.StructField("contract", _S),
        T.StructField("internet_service", _S), T.StructField("payment_method", _S),
        T.StructField("monthly_charges", MONEY), T.StructField("total_charges", _S),
        T.StructField("churn", _S),
    ]),
    "customer_risk_scores": T.StructType([
        T.StructField("score_id", _L), T.StructField("customer_id", _S),
        T.StructField("churn_probability", PROB), T.StructField("risk_score", SCORE),
        T.StructField("risk_tier", _S), T.StructField("model_version", _S),
        T.StructField("scored_at", _TS),
    ]),
    "retention_actions": T.StructType([
        T.StructField("action_id", _L), T.StructField("customer_id", _S),
        T.StructField("action_type", _S), T.StructField("action_date", _D),
        T.StructField("agent_id", _S), T.StructField("outcome", _S), T.StructField("notes", _S),
    ]),
    "model_performance": T.StructType([
        T.StructField("perf_id", _L), T.StructField("model_name", _S),
        T.StructField("model_version", _S), T.StructField("precision_score", PROB),
        T.StructField("recall_score", PROB), T.StructField("f1_score", PROB),
        T.StructField("roc_auc", PROB), T.StructField("training_samples", _I),
        T.StructField("test_samples", _I), T.StructField("trained_at", _TS),
    ]),
    "score_requests": T.StructType([
        T.StructField("request_id", _L), T.StructField("received_at", _TS),
        T.StructField("sent_at", _TS), T.StructField("channel", _S),
        T.StructField("customer_id", _S), T.StructField("payload", _S),
    ]),
}

TABLES = list(SCHEMAS)

# Clean values of the enumerated columns, as the source system spells them.
_YES_NO = ["Yes", "No"]
_ADDON = ["Yes", "No", "No internet service"]
VALUE_DOMAINS: dict[str, list[str]] = {
    "gender": ["Male", "Female"],
    "partner": _YES_NO, "dependents": _YES_NO, "phone_service": _YES_NO, "paperless_billing": _YES_NO,
    "churn": _YES_NO,
    "multiple_lines": ["Yes", "No", "No phone service"],
    "internet_service": ["DSL", "Fiber optic", "No"],
    "online_security": _ADDON, "online_backup": _ADDON, "device_protection": _ADDON, "tech_support": _ADDON,
    "streaming_tv": _ADDON, "streaming_movies": _ADDON,
    "contract": ["Month-to-month", "One year", "Two year"],
    "payment_method": ["Electronic check", "Mailed check", "Bank transfer (automatic)", "Credit card (automatic)"],
    "risk_tier": ["Low Risk", "Medium Risk", "High Risk", "Critical Risk"],
    "action_type": ["Discount Offer", "Contract Upgrade", "Proactive Outreach", "Escalation", "Loyalty Reward"],
    "outcome": ["Retained", "Churned", "Pending"],
}

# Primary key of each table: the first column.
KEYS = {name: schema.fields[0].name for name, schema in SCHEMAS.items()}


def table_path(base_dir: str, name: str) -> str:
    """Where a table's Parquet data sits inside the folder."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
