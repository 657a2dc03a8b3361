"""The model feature table and its fitted preprocessing.

``fit_feature_spec`` learns the few statistics preprocessing needs (medians
to fill missing tenure and charges, the 75th charge percentile behind
HighValue) from exact counts. ``build_features`` then turns customers into the
36 named model features with a single projection: label-encoded binaries,
raw numbers, the three derived features and the one-hot indicators (the first
sorted level of each column dropped). Values that are not one of a column's
clean levels get all-zero indicators, as an unseen level does.
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.columns import is_exactly, parse_number, round_even
from churnlens.functions.payload import FEATURE_NAMES
from churnlens.operators.customers import (ADDONS, TENURE_BANDS, distinct_customers, num_services_col,
                                           tenure_group_col)
from churnlens.sources.tables import VALUE_DOMAINS

# Multi-valued columns and the prefix of their encoded names. Levels are the
# clean values in code-point order; the first is the dropped one.
_ONE_HOT_PREFIX = [("multiple_lines", "MultipleLines"), ("internet_service", "InternetService"),
                   ("online_security", "OnlineSecurity"), ("online_backup", "OnlineBackup"),
                   ("device_protection", "DeviceProtection"), ("tech_support", "TechSupport"),
                   ("streaming_tv", "StreamingTV"), ("streaming_movies", "StreamingMovies"),
                   ("contract", "Contract"), ("payment_method", "PaymentMethod")]
ONE_HOT_LEVELS = ([(c, p, sorted(VALUE_DOMAINS[c])) for c, p in _ONE_HOT_PREFIX]
                  + [("tenure_group", "TenureGroup", sorted(label for _, _, label in TENURE_BANDS))])
BINARY_FEATURES = [("gender", "gender", "Male"), ("partner", "Partner", "Yes"), ("dependents", "Dependents", "Yes"),
                   ("phone_service", "PhoneService", "Yes"), ("paperless_billing", "PaperlessBilling", "Yes")]
CORRELATION_VARIABLES = ["tenure", "MonthlyCharges", "TotalCharges", "ChargePerTenure", "NumServices", "HighValue",
                         "label"]


@dataclass
class FeatureSpec:
    """Statistics fitted on training customers and reused when scoring."""
    tenure_median: float | None
    monthly_median: float | None
    total_median: float | None
    monthly_p75: float | None

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @staticmethod
    def from_json(text: str) -> "FeatureSpec":
        return FeatureSpec(**json.loads(text))

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(self.to_json(),)], "spec string").coalesce(1).write.json(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "FeatureSpec":
        return FeatureSpec.from_json(spark.read.json(path).first()["spec"])


def fit_feature_spec(customers: DataFrame) -> FeatureSpec:
    """Medians of tenure, monthly and total charges and the 75th monthly percentile, in one pass."""
    from churnlens.operators.quantiles import column_quantiles
    found = column_quantiles(customers, {"tenure": "tenure", "monthly": "monthly_charges", "total": parse_number("total_charges")},
                             {"tenure": [0.5], "monthly": [0.5, 0.75], "total": [0.5]})
    return FeatureSpec(found["tenure"][0], found["monthly"][0], found["total"][0], found["monthly"][1])


def _fill(c, *values):
    return F.coalesce(c.cast("double"), *[F.lit(v).cast("double") for v in values])


def build_features(customers: DataFrame, spec: FeatureSpec, keep: list[str] | None = None,
                   complete: bool = False) -> DataFrame:
    """customer_id, the 36 features (doubles, model order) and label (churn exactly Yes).

    Missing total charges take the median. Other missing values stay null, and so do
    features made from them, unless ``complete`` asks for what the models need: a
    number everywhere, the median for tenure and monthly charge and 0 for the rest.
    """
    rest = (0.0,) if complete else ()
    tenure = _fill(F.col("tenure"), *((spec.tenure_median, 0.0) if complete else ()))
    monthly = _fill(F.col("monthly_charges"), *((spec.monthly_median, 0.0) if complete else ()))
    total = _fill(parse_number("total_charges"), spec.total_median, *rest)
    cols = {}
    for src, name, positive in BINARY_FEATURES:
        cols[name] = _fill(F.col(src) == positive, *rest)
    cols["SeniorCitizen"] = _fill(F.col("senior_citizen"), *rest)
    cols["tenure"], cols["MonthlyCharges"], cols["TotalCharges"] = tenure, monthly, total
    cols["ChargePerTenure"] = _fill(round_even(F.try_divide(monthly, tenure + 1), 2), *rest)
    cols["NumServices"] = num_services_col(ADDONS).cast("double")
    p75 = spec.monthly_p75
    cols["HighValue"] = _fill(monthly > F.lit(p75 if p75 is not None else math.inf), 0.0)
    staged = customers.withColumn("tenure_group", tenure_group_col())
    for src, prefix, levels in ONE_HOT_LEVELS:
        for level in levels[1:]:
            cols[f"{prefix}_{level}"] = is_exactly(src, level).cast("double")
    label = is_exactly("churn", "Yes").cast("int").alias("label")
    extra = [F.col(c) for c in (keep or [])]
    return staged.select("customer_id", *extra, *[cols[n].alias(n) for n in FEATURE_NAMES], label)


def build_feature_table(subscribers: DataFrame, spec: FeatureSpec | None = None,
                        complete: bool = False) -> tuple[DataFrame, FeatureSpec]:
    """Deduplicate customers, fit the spec (unless given) and build the features."""
    d = distinct_customers(subscribers)
    s = spec or fit_feature_spec(distinct_customers(subscribers, ["tenure", "monthly_charges", "total_charges"]))
    return build_features(d, s, complete=complete), s


def label_frame(subscribers: DataFrame) -> DataFrame:
    """customer_id and label for each customer: the rows of the feature table, without features."""
    return distinct_customers(subscribers, ["churn"]).select(
        "customer_id", is_exactly("churn", "Yes").cast("int").alias("label"))


@dataclass
class Standardizer:
    """Per-feature mean and scale (population std, or 1 for a constant feature)."""
    means: dict
    scales: dict

    def transform(self, df: DataFrame, names: list[str] = FEATURE_NAMES) -> DataFrame:
        return df.withColumns({n: (F.col(n) - F.lit(self.means[n])) / F.lit(self.scales[n]) for n in names})

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [(n, self.means[n], self.scales[n]) for n in self.means]
        spark.createDataFrame(rows, "feature string, mean double, scale double").coalesce(1).write.parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "Standardizer":
        rows = spark.read.parquet(path).collect()
        return Standardizer({r.feature: r["mean"] for r in rows}, {r.feature: r["scale"] for r in rows})


def fit_standardizer(df: DataFrame, names: list[str] = FEATURE_NAMES) -> Standardizer:
    """Means and population deviations of all features in one aggregate."""
    row = df.agg(*[F.avg(n).alias(f"m{i}") for i, n in enumerate(names)],
                 *[F.stddev_pop(n).alias(f"s{i}") for i, n in enumerate(names)]).first()
    means = {n: float(row[f"m{i}"] or 0.0) for i, n in enumerate(names)}
    scales = {}
    for i, n in enumerate(names):
        s = row[f"s{i}"]
        scales[n] = 1.0 if s is None or s == 0 or math.isnan(s) else float(s)
    return Standardizer(means, scales)


def standardize_long(features: DataFrame, std: Standardizer, names: list[str] = FEATURE_NAMES) -> DataFrame:
    """(customer_id, feature, scaled) rows for every customer and feature."""
    scaled = std.transform(features, names)
    entries = [F.struct(F.lit(n).alias("feature"), F.col(f"`{n}`").alias("scaled")) for n in names]
    return scaled.select("customer_id", F.explode(F.array(*entries)).alias("e")).select("customer_id", "e.*")


def correlation_matrix(features: DataFrame, variables: list[str] = CORRELATION_VARIABLES) -> DataFrame:
    """Pearson correlation of each pair of variables over rows where both are present.

    One aggregate holds every pair's ``corr`` and pair count; a constant
    variable or fewer than two pairs gives null rather than an error.
    """
    aggs, entries = [], []
    for j in range(len(variables)):
        for i in range(j):
            a, b = variables[j], variables[i]
            xa, xb = F.col(f"`{a}`").cast("double"), F.col(f"`{b}`").cast("double")
            both = xa.isNotNull() & xb.isNotNull()
            k = f"{i}_{j}"
            aggs += [F.count_if(both).alias(f"n{k}"), F.corr(xa, xb).alias(f"c{k}"),
                     F.stddev_pop(F.when(both, xa)).alias(f"sa{k}"), F.stddev_pop(F.when(both, xb)).alias(f"sb{k}")]
            ok = (F.col(f"n{k}") >= 2) & (F.col(f"sa{k}") > 0) & (F.col(f"sb{k}") > 0)
            corr = F.when(ok, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col(f"c{k}"))))
            entries.append(F.struct(F.lit(a).alias("var_a"), F.lit(b).alias("var_b"),
                                    F.col(f"n{k}").alias("pairs"), F.when(~F.isnan(corr), corr).alias("correlation")))
    return features.agg(*aggs).select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def align_features(df: DataFrame, names: list[str] = FEATURE_NAMES, fill: float = 0.0,
                   keep: list[str] | None = None) -> DataFrame:
    """Conform a frame to the model's feature list in one projection.

    Absent features become ``fill``, columns outside the list are dropped and
    the order is the list's. Nulls in present columns are left as they are.
    """
    present = set(df.columns)
    cols = [F.col(f"`{n}`").cast("double").alias(n) if n in present else F.lit(fill).cast("double").alias(n)
            for n in names]
    return df.select(*[F.col(c) for c in (keep or []) if c in present], *cols)
