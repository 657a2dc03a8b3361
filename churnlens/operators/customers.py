"""Customer-level cleaning and derived columns.

Every operator here is a projection, or a projection after one fitted
statistic (a median or a percentile) computed by ``quantiles.exact_quantiles``
from a distributed histogram.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.columns import is_exactly, parse_number, round_even

ADDONS = ["online_security", "online_backup", "device_protection", "tech_support",
          "streaming_tv", "streaming_movies"]
BINARY_COLUMNS = ["gender", "partner", "dependents", "phone_service", "paperless_billing"]
MULTI_COLUMNS = ["multiple_lines", "internet_service", *ADDONS, "contract", "payment_method"]

# Right-closed tenure bands of the model: (lower, upper] -> label.
TENURE_BANDS = [(0, 12, "0-1yr"), (12, 24, "1-2yr"), (24, 48, "2-4yr"), (48, 72, "4+yr")]


def distinct_customers(subscribers: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per customer: repeated deliveries are identical rows, so keep one.

    Pass the columns a job needs: the projection is taken first and made
    distinct, which is the same as deduplicating whole rows because copies
    agree in every column. Grouping on the projected columns runs as a hash
    aggregate (no sort) whose map-side step collapses repeats, however many,
    before the exchange; the scan reads only those columns.
    """
    if columns is None:
        return subscribers.distinct()
    cols = ["customer_id", *[c for c in columns if c != "customer_id"]]
    return subscribers.select(*cols).distinct()


def coerce_total_charges(df: DataFrame, text_col: str = "total_charges",
                         out_col: str = "total_charges") -> DataFrame:
    """Read money text as a double; blanks, NaN, inf and 1,234.50 become null."""
    return df.withColumn(out_col, parse_number(text_col))


def fit_median(df: DataFrame, col: str):
    """The interpolated median of the non-null values (None when there are none)."""
    from churnlens.operators.quantiles import exact_quantile
    return exact_quantile(df, col, 0.5)


def impute_median(df: DataFrame, col: str, flag_col: str | None = None, median=None) -> DataFrame:
    """Fill nulls with the median of the known values; optionally flag the fills."""
    med = fit_median(df, col) if median is None else median
    out = df
    if flag_col:
        out = out.withColumn(flag_col, F.col(col).isNull() & F.lit(med is not None))
    return out.withColumn(col, F.coalesce(F.col(col).cast("double"), F.lit(med).cast("double")))


def tenure_group_col(tenure: str = "tenure"):
    """Right-closed year bands; 0, negative, above 72 or null give null."""
    t = F.col(tenure)
    expr = None
    for lo, hi, label in TENURE_BANDS:
        cond = (t > lo) & (t <= hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def charge_per_tenure_col(monthly: str = "monthly_charges", tenure: str = "tenure"):
    """monthly / (tenure + 1) as doubles, 2 decimals with halves to even."""
    return round_even(F.try_divide(F.col(monthly).cast("double"), (F.col(tenure) + 1).cast("double")), 2)


def num_services_col(cols: list[str] = ADDONS, value: str = "Yes"):
    """How many of the add-on columns hold exactly ``value``."""
    total = None
    for c in cols:
        term = is_exactly(c, value).cast("int")
        total = term if total is None else total + term
    return total


def fit_percentile(df: DataFrame, col: str, q: float = 0.75):
    """Exact percentile with linear interpolation between order statistics."""
    from churnlens.operators.quantiles import exact_quantile
    return exact_quantile(df, col, q)


def high_value_flag(df: DataFrame, col: str = "monthly_charges", q: float = 0.75) -> DataFrame:
    """Flag rows strictly above the whole table's q-th percentile (null is 0)."""
    threshold = fit_percentile(df, col, q)
    t = F.lit(threshold).cast("double")
    return (df.withColumn("threshold", t)
            .withColumn("high_value", F.coalesce((F.col(col).cast("double") > t).cast("int"), F.lit(0))))


def fit_levels(df: DataFrame, cols: list[str]) -> dict[str, list[str]]:
    """Distinct non-null values per column, sorted by code point, in one pass."""
    row = df.agg(*[F.sort_array(F.collect_set(c)).alias(c) for c in cols]).first()
    return {c: list(row[c] or []) for c in cols}


def label_encode(df: DataFrame, cols: list[str] = BINARY_COLUMNS, levels: dict | None = None) -> DataFrame:
    """Code each value as its 0-based position among the column's sorted levels."""
    lv = levels or fit_levels(df, cols)
    out = df
    for c in cols:
        arr = F.array(*[F.lit(v) for v in lv[c]]) if lv[c] else F.array().cast("array<string>")
        out = out.withColumn(c, (F.array_position(arr, F.col(c)) - 1).cast("int"))
    return out


def one_hot_long(df: DataFrame, cols: list[str], levels: dict | None = None,
                 key: str = "customer_id") -> DataFrame:
    """0/1 indicators for every level but the first, in long form.

    One row per key, column and kept level. Levels are fitted once (small,
    bounded by each column's domain) and the expansion is a map-side explode.
    """
    lv = levels or fit_levels(df, cols)
    entries = []
    for c in cols:
        for level in lv[c][1:]:
            entries.append(F.struct(F.lit(c).alias("column_name"), F.lit(level).alias("level"),
                                    is_exactly(c, level).cast("int").alias("indicator")))
    if not entries:
        return df.select(key).where(F.lit(False)).select(
            key, F.lit("").alias("column_name"), F.lit("").alias("level"), F.lit(0).alias("indicator"))
    return df.select(key, F.explode(F.array(*entries)).alias("e")).select(key, "e.*")


def filter_segment(df: DataFrame, **equals) -> DataFrame:
    """Rows where every column equals its value exactly; null never matches."""
    cond = F.lit(True)
    for c, v in equals.items():
        cond = cond & (F.col(c) == F.lit(v))
    return df.where(cond)


# ---------------------------------------------------------------------------
# Portable SQL statements of the same results, checked in DuckDB by the tests.

_DS = "(SELECT DISTINCT * FROM subscribers)"
_NUM = r"regexp_full_match(trim(total_charges), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')"
_TOTAL = f"CASE WHEN {_NUM} THEN CAST(trim(total_charges) AS DOUBLE) END"

COERCE_TOTAL_CHARGES_SQL = f"""SELECT customer_id, total_charges AS total_charges_text, {_TOTAL} AS total_charges
    FROM {_DS}"""

IMPUTE_TOTAL_CHARGES_SQL = f"""WITH d AS (SELECT customer_id, {_TOTAL} AS x FROM {_DS}),
    m AS (SELECT quantile_cont(x, 0.5) AS med FROM d)
    SELECT customer_id, coalesce(x, med) AS total_charges, x IS NULL AND med IS NOT NULL AS imputed FROM d, m"""

_TG = """CASE WHEN tenure > 0 AND tenure <= 12 THEN '0-1yr' WHEN tenure > 12 AND tenure <= 24 THEN '1-2yr'
    WHEN tenure > 24 AND tenure <= 48 THEN '2-4yr' WHEN tenure > 48 AND tenure <= 72 THEN '4+yr' END"""
TENURE_GROUP_SQL = f"SELECT customer_id, tenure, {_TG} AS tenure_group FROM {_DS}"

CHARGE_PER_TENURE_SQL = f"""SELECT customer_id, CASE WHEN tenure + 1 <> 0 THEN
    round_even(CAST(monthly_charges AS DOUBLE) / CAST(tenure + 1 AS DOUBLE) * 100, 0) / 100 END AS charge_per_tenure
    FROM {_DS}"""

NUM_SERVICES_SQL = f"""SELECT customer_id, CAST(""" + " + ".join(
    f"(CASE WHEN {c} = 'Yes' THEN 1 ELSE 0 END)" for c in ADDONS) + f""" AS INTEGER) AS num_services FROM {_DS}"""

HIGH_VALUE_FLAG_SQL = f"""WITH t AS (SELECT quantile_cont(CAST(monthly_charges AS DOUBLE), 0.75) AS threshold FROM {_DS})
    SELECT customer_id, monthly_charges, threshold,
        CASE WHEN CAST(monthly_charges AS DOUBLE) > threshold THEN 1 ELSE 0 END AS high_value FROM {_DS}, t"""

LABEL_ENCODE_BINARY_SQL = "SELECT d.customer_id, " + ", ".join(
    f"CAST(list_position((SELECT list_sort(list(DISTINCT {c}) FILTER (WHERE {c} IS NOT NULL)) FROM {_DS}), d.{c}) - 1"
    f" AS INTEGER) AS {c}"
    for c in BINARY_COLUMNS) + f" FROM {_DS} d"

ONE_HOT_CATEGORIES_SQL = " UNION ALL ".join(
    f"""SELECT d.customer_id, '{c}' AS column_name, l.level, CAST(coalesce(d.v = l.level, false) AS INTEGER) AS indicator
    FROM (SELECT customer_id, {expr} AS v FROM {_DS}) d,
         (SELECT DISTINCT {expr} AS level FROM {_DS} WHERE {expr} IS NOT NULL ORDER BY 1 OFFSET 1) l"""
    for c, expr in [(c, c) for c in MULTI_COLUMNS] + [("tenure_group", _TG)])

FILTER_SEGMENT_SQL = f"""SELECT customer_id, contract, internet_service, tenure, monthly_charges, churn FROM {_DS}
    WHERE contract = 'Month-to-month' AND internet_service = 'Fiber optic'"""
