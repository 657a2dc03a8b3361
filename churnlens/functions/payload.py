"""Scoring-request payloads: JSON objects of model features by name.

Parsing is JVM-side with the VARIANT type: ``try_parse_json`` gives null for
text that is not JSON, and one cast turns an object into a key -> text map in
which every feature is a lookup. No Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.columns import NUMERIC_TEXT

# The 36 model features in model order (the encoded feature names).
FEATURE_NAMES = [
    "gender", "SeniorCitizen", "Partner", "Dependents", "tenure", "PhoneService", "PaperlessBilling",
    "MonthlyCharges", "TotalCharges", "ChargePerTenure", "NumServices", "HighValue",
    "MultipleLines_No phone service", "MultipleLines_Yes",
    "InternetService_Fiber optic", "InternetService_No",
    "OnlineSecurity_No internet service", "OnlineSecurity_Yes",
    "OnlineBackup_No internet service", "OnlineBackup_Yes",
    "DeviceProtection_No internet service", "DeviceProtection_Yes",
    "TechSupport_No internet service", "TechSupport_Yes",
    "StreamingTV_No internet service", "StreamingTV_Yes",
    "StreamingMovies_No internet service", "StreamingMovies_Yes",
    "Contract_One year", "Contract_Two year",
    "PaymentMethod_Credit card (automatic)", "PaymentMethod_Electronic check", "PaymentMethod_Mailed check",
    "TenureGroup_1-2yr", "TenureGroup_2-4yr", "TenureGroup_4+yr",
]

PAYLOAD_CLASSES = ["unparseable", "not_object", "bad_value", "no_features", "complete", "partial"]
UNUSABLE = ["unparseable", "not_object", "bad_value"]

def with_parsed(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``_v``, the payload as a VARIANT, null when its text is not exactly one JSON value.

    The parser stops after the first value, so the text is read as the first item of a
    list whose second is the text's own hash. Whatever else the text holds, the hash is
    then missing or in another place. Of repeated keys the last counts.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return (df.withColumn("_hash", F.xxhash64(payload))
            .withColumn("_list", F.expr(f"try_parse_json(concat('[', {payload}, ',', _hash, ']'))"))
            .withColumn("_v", F.expr("CASE WHEN try_variant_get(_list, '$[1]', 'bigint') = _hash "
                                     "THEN try_variant_get(_list, '$[0]', 'variant') END"))
            .drop("_hash", "_list"))


def as_text_map(v: str = "_v") -> Column:
    """A parsed object as key -> value text, null for anything but an object.

    Numbers render as their digits, JSON null as null, and booleans, arrays and
    nested objects as text that does not read as a number.
    """
    return F.expr(f"try_variant_get({v}, '$', 'map<string,string>')")


def with_features(df, payload: str = "payload", names: list[str] = FEATURE_NAMES):
    """Add ``_v`` (parsed) and ``_m`` (text map), per-feature values in columns named
    like the features, ``features_supplied``, ``payload_class`` and ``with_unknown_keys``.

    The payload is parsed once per row. One cast to a struct finds all features, whatever
    their number, and a second one to a map tells which keys are there, also without a value.
    """
    known = ", ".join(f"`{n}`: string" for n in names)
    out = (with_parsed(df, payload).withColumn("_m", as_text_map("_v"))
           .withColumn("_f", F.expr(f"try_variant_get(_v, '$', 'struct<{known}>')"))
           .withColumn("_x", F.when(F.col("_m").isNotNull(), F.array(*[F.col(f"_f.`{n}`") for n in names])))
           .withColumn("_x", F.transform("_x", lambda t: F.when(F.trim(t).rlike(NUMERIC_TEXT), F.trim(t).cast("double")))))
    is_object = F.col("_m").isNotNull()
    supplied = F.size(F.filter(F.map_keys("_m"), lambda k: k.isin(names)))
    out = (out.withColumn("features_supplied", F.when(is_object, supplied).cast("int"))
           .withColumn("_numbers", F.size(F.array_compact("_x"))))
    cls = (F.when(F.col("_v").isNull(), "unparseable").when(~is_object, "not_object")
           .when(F.col("_numbers") < F.col("features_supplied"), "bad_value").when(F.col("features_supplied") == 0, "no_features")
           .when(F.col("features_supplied") == len(names), "complete").otherwise("partial"))
    unknown = F.coalesce(F.size("_m") > F.col("features_supplied"), F.lit(False))
    return (out.withColumn("payload_class", cls).withColumn("with_unknown_keys", unknown)
            .withColumns({n: F.col("_x")[i] for i, n in enumerate(names)})
            .drop("_f", "_numbers"))


def distinct_requests(requests, partitions: int | None = None):
    """Each request_id once, hash-partitioned on request_id across the full shuffle width.

    Parsing and scoring are CPU-heavy and the log's rows are small, so adaptive
    coalescing would otherwise squeeze them into a few tasks. An explicit
    repartition keeps every core busy. Logged copies agree in every column, so
    the deduplication is a hash ``distinct`` that reuses this partitioning and
    adds no exchange of its own.
    """
    n = partitions or int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return requests.repartition(n, "request_id").distinct()
