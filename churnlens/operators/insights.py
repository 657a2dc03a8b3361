"""Tables behind the exploration and risk charts, and the summary figures.

Histograms bin in exact integer units (value x 10^6) so that a value on an
inner edge always lands in the upper bin; per-group ranges come from one small
aggregate that is joined back as a broadcast of a few rows (one per column and
class). All other figures are single-pass aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.columns import (AT_RISK_TIERS, TIERS, count_where, idiv, is_exactly,
                                         round_even)
from churnlens.functions.sqltext import DISTINCT_SUBSCRIBERS as _DS, latest_scores_sql as _latest
from churnlens.operators.customers import distinct_customers
from churnlens.operators.scores import latest_score_per_customer
from churnlens.session import ensure_checkpoint_dir

_UNIT = 1_000_000  # histogram arithmetic unit: a millionth


def value_counts(subscribers: DataFrame, column: str = "churn") -> DataFrame:
    """Count and share of each non-null value, most frequent first."""
    d = distinct_customers(subscribers, [column]).where(F.col(column).isNotNull())
    counts = d.groupBy(F.col(column).cast("string").alias("value")).agg(F.count("*").alias("count"))
    total = d.agg(F.count("*").alias("_n"))
    return (counts.crossJoin(F.broadcast(total))
            .select("value", "count", F.try_divide(F.col("count") * 100.0, F.col("_n")).alias("percent"))
            .orderBy(F.col("count").desc(), F.col("value").asc()))


def churn_rate_by(subscribers: DataFrame, column: str | None = "contract") -> DataFrame:
    """Unrounded percent of customers with churn exactly Yes, overall or per value."""
    d = distinct_customers(subscribers, ["churn"] + ([column] if column else []))
    churned = count_where(is_exactly("churn", "Yes"))
    if column is None:
        g = d.agg(F.count("*").alias("customers"), churned.alias("_c")).withColumn("value", F.lit(None).cast("string"))
    else:
        g = (d.where(F.col(column).isNotNull())
             .groupBy(F.col(column).cast("string").alias("value"))
             .agg(F.count("*").alias("customers"), churned.alias("_c")))
    out = g.select("value", "customers", F.try_divide(F.col("_c") * 100.0, F.col("customers")).alias("churn_rate"))
    rate = F.col("churn_rate").desc() if column == "contract" else F.col("churn_rate").asc()
    return out.orderBy(rate, F.col("value").asc())


def _binned(long: DataFrame, groups: list[str], bins: int) -> DataFrame:
    """Equal-width bins of ``x`` (a decimal) per group over the group's own range."""
    u = (F.col("x") * _UNIT).cast("long")
    data = long.where(F.col("x").isNotNull()).withColumn("_u", u)
    stats = data.groupBy(*groups).agg(F.min("_u").alias("_lo"), F.max("_u").alias("_hi"))
    stats = (stats.withColumn("_eq", F.col("_lo") == F.col("_hi"))
             .withColumn("_lo", F.when(F.col("_eq"), F.col("_lo") - _UNIT // 2).otherwise(F.col("_lo")))
             .withColumn("_hi", F.when(F.col("_eq"), F.col("_hi") + _UNIT // 2).otherwise(F.col("_hi")))
             .drop("_eq"))
    span = F.col("_hi") - F.col("_lo")
    b = F.least(F.lit(bins), idiv((F.col("_u") - F.col("_lo")) * bins, span) + 1).cast("int")
    counts = (data.join(F.broadcast(stats), groups).groupBy(*groups, b.alias("bin"))
              .agg(F.count("*").alias("count")))
    grid = stats.select(*groups, "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    w = (F.col("_hi") - F.col("_lo")).cast("double") / _UNIT / bins
    lo = F.col("_lo").cast("double") / _UNIT
    return (grid.join(counts, [*groups, "bin"], "left")
            .select(*groups, "bin", (lo + (F.col("bin") - 1) * w).alias("bin_lo"),
                    (lo + F.col("bin") * w).alias("bin_hi"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def _total_as_decimal(text: str = "total_charges"):
    from churnlens.functions.columns import NUMERIC_TEXT
    t = F.trim(F.col(text))
    return F.when(t.rlike(NUMERIC_TEXT), F.expr(f"try_cast(trim({text}) AS decimal(24,6))"))


def histogram_by_class(subscribers: DataFrame, bins: int = 30) -> DataFrame:
    """Per column and churn class: equal-width bins over that class's own range."""
    d = distinct_customers(subscribers, ["churn", "tenure", "monthly_charges", "total_charges"]).where(
        F.col("churn").isin("Yes", "No"))
    cols = [("tenure", F.col("tenure").cast("decimal(24,6)")),
            ("monthly_charges", F.col("monthly_charges").cast("decimal(24,6)")),
            ("total_charges", _total_as_decimal())]
    long = d.select("churn", F.explode(F.array(*[F.struct(F.lit(n).alias("column_name"), c.alias("x"))
                                                  for n, c in cols])).alias("e")).select("e.column_name", "churn", "e.x")
    return _binned(long, ["column_name", "churn"], bins).orderBy("column_name", "churn", "bin")


def class_means(subscribers: DataFrame) -> DataFrame:
    """Mean tenure and monthly charge of churned (Yes) beside retained (No) customers."""
    d = distinct_customers(subscribers, ["churn", "tenure", "monthly_charges"])
    yes, no = is_exactly("churn", "Yes"), is_exactly("churn", "No")

    def mean(cond, c):
        return F.avg(F.when(cond, F.col(c).cast("double")))
    return d.agg(mean(yes, "tenure").alias("churned_avg_tenure"), mean(no, "tenure").alias("retained_avg_tenure"),
                 mean(yes, "monthly_charges").alias("churned_avg_monthly"),
                 mean(no, "monthly_charges").alias("retained_avg_monthly"))


def scatter_density(subscribers: DataFrame, tenure_width: int = 6, charge_width: float = 10.0) -> DataFrame:
    """Counts on a tenure x monthly-charge grid per churn value (a bounded scatter)."""
    d = distinct_customers(subscribers, ["churn", "tenure", "monthly_charges"]).where(
        F.col("tenure").isNotNull() & F.col("monthly_charges").isNotNull())
    cw = F.lit(charge_width).cast("decimal(8,2)")
    t_lo = (F.floor(F.col("tenure") / tenure_width) * tenure_width).cast("int")
    c_lo = (F.floor(F.col("monthly_charges") / cw) * cw).cast("decimal(8,2)")
    return d.groupBy("churn", t_lo.alias("tenure_lo"), c_lo.alias("charge_lo")).agg(F.count("*").alias("count"))


def _tier_frame(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(t, i) for i, t in enumerate(TIERS)], "risk_tier string, _ord int")


def _scored(subscribers: DataFrame, scores: DataFrame, cols: list[str]) -> DataFrame:
    # Few columns of a large table look small enough to be sent to every task, through the driver.
    cust = distinct_customers(subscribers, cols).hint("merge")
    return latest_score_per_customer(scores).join(cust, "customer_id")


def tenure_score_density(subscribers: DataFrame, scores: DataFrame, tenure_width: int = 6,
                         score_width: float = 5.0) -> DataFrame:
    """Customers on a grid of tenure by latest risk score, per stored tier."""
    sw = F.lit(score_width).cast("decimal(5,1)")
    t_lo = (F.floor(F.col("tenure") / tenure_width) * tenure_width).cast("int")
    s_lo = (F.floor(F.col("risk_score") / sw) * sw).cast("decimal(5,1)")
    return (_scored(subscribers, scores, ["tenure"]).where(F.col("tenure").isNotNull())
            .groupBy("risk_tier", t_lo.alias("tenure_lo"), s_lo.alias("score_lo")).agg(F.count("*").alias("count")))


def tier_distribution(subscribers: DataFrame, scores: DataFrame) -> DataFrame:
    """Customers per latest stored tier, in severity order, empty tiers as zero."""
    rows = _scored(subscribers, scores, [])
    counts = rows.groupBy("risk_tier").agg(F.count("*").alias("n"))
    total = rows.agg(F.count("*").alias("_all"))
    tiers = _tier_frame(subscribers.sparkSession)
    return (tiers.join(counts, "risk_tier", "left").crossJoin(F.broadcast(total))
            .select("risk_tier", F.coalesce("n", F.lit(0)).cast("long").alias("customers"),
                    F.when(F.col("_all") > 0, F.coalesce("n", F.lit(0)) * 100.0 / F.col("_all")).alias("share"), "_ord")
            .orderBy("_ord").drop("_ord"))


def score_histogram(subscribers: DataFrame, scores: DataFrame, bins: int = 50) -> DataFrame:
    """Latest risk scores in equal bins over the observed range."""
    rows = _scored(subscribers, scores, []).select(F.lit(1).alias("_g"), F.col("risk_score").cast("decimal(24,6)").alias("x"))
    return _binned(rows, ["_g"], bins).drop("_g").orderBy("bin")


def tier_profile(subscribers: DataFrame, scores: DataFrame) -> DataFrame:
    """Mean tenure, monthly and total charge per latest tier (unrounded, four rows)."""
    from churnlens.functions.columns import parse_number
    rows = _scored(subscribers, scores, ["tenure", "monthly_charges", "total_charges"])
    prof = rows.groupBy("risk_tier").agg(
        F.count("*").alias("customers"), F.avg(F.col("tenure").cast("double")).alias("avg_tenure"),
        F.avg(F.col("monthly_charges").cast("double")).alias("avg_monthly_charge"),
        F.avg(parse_number("total_charges")).alias("avg_total_charge"))
    return (_tier_frame(subscribers.sparkSession).join(prof, "risk_tier", "left")
            .select("risk_tier", F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
                    "avg_tenure", "avg_monthly_charge", "avg_total_charge", "_ord")
            .orderBy("_ord").drop("_ord"))


def _with_latest_tier(subscribers: DataFrame, scores: DataFrame) -> DataFrame:
    latest = latest_score_per_customer(scores).select("customer_id", "risk_tier")
    cust = distinct_customers(subscribers, ["churn", "tenure", "monthly_charges"])
    return cust.join(latest.hint("merge"), "customer_id", "left")


def dashboard_kpis(subscribers: DataFrame, scores: DataFrame) -> DataFrame:
    """Customers, churn rate, monthly revenue at risk and mean monthly charge."""
    d = _with_latest_tier(subscribers, scores)
    at_risk = F.col("risk_tier").isin(*AT_RISK_TIERS)
    return d.agg(F.count("*").alias("customers"),
                 F.try_divide(count_where(is_exactly("churn", "Yes")) * 100.0, F.count("*")).alias("churn_rate"),
                 F.coalesce(F.sum(F.when(at_risk, F.col("monthly_charges"))), F.lit(0))
                 .cast("decimal(18,2)").alias("revenue_at_risk"),
                 F.avg(F.col("monthly_charges").cast("double")).alias("avg_monthly_charge"))


def revenue_at_risk(subscribers: DataFrame, scores: DataFrame) -> DataFrame:
    """Count and unweighted monthly revenue of High/Critical customers."""
    rows = _scored(subscribers, scores, ["monthly_charges"]).where(F.col("risk_tier").isin(*AT_RISK_TIERS))
    return rows.agg(F.count("*").alias("at_risk_customers"),
                    F.coalesce(F.sum("monthly_charges"), F.lit(0)).cast("decimal(18,2)").alias("monthly_revenue_at_risk"))


def high_value_at_risk(subscribers: DataFrame, scores: DataFrame, q: float = 0.75) -> DataFrame:
    """At-risk customers above the at-risk group's own q-th charge percentile.

    Their charges are kept, since the percentile and the sums both read them.
    """
    from churnlens.operators.quantiles import exact_quantile
    ensure_checkpoint_dir(subscribers.sparkSession)
    rows = _scored(subscribers, scores, ["monthly_charges"]).where(F.col("risk_tier").isin(*AT_RISK_TIERS))
    rows = rows.select("monthly_charges").checkpoint()
    threshold = exact_quantile(rows, "monthly_charges", q)
    above = F.col("monthly_charges").cast("double") > F.lit(threshold).cast("double")
    return (rows
            .agg(F.lit(threshold).cast("double").alias("threshold"), count_where(above).alias("customers"),
                 F.coalesce(F.sum(F.when(above, F.col("monthly_charges"))), F.lit(0))
                 .cast("decimal(18,2)").alias("monthly_revenue"))
            .select("threshold", "customers", "monthly_revenue"))


SUMMARY_METRICS = ["Total Customers", "Churned Customers", "Churn Rate (%)", "Avg Tenure Churned (mo)",
                   "Avg Tenure Retained (mo)", "Avg Monthly Charge Churned", "Avg Monthly Charge Retained",
                   "Low Risk Customers", "Medium Risk Customers", "High Risk Customers",
                   "Critical Risk Customers", "Monthly Revenue at Risk ($)"]


def statistical_summary(subscribers: DataFrame, scores: DataFrame) -> DataFrame:
    """The twelve (metric, value) rows of the summary file, in order."""
    d = _with_latest_tier(subscribers, scores)
    yes, no = is_exactly("churn", "Yes"), is_exactly("churn", "No")
    tier = F.col("risk_tier")

    def mean(cond, c):
        return F.avg(F.when(cond, F.col(c).cast("double")))
    a = d.agg(
        F.count("*").cast("double").alias("m0"),
        count_where(yes).cast("double").alias("m1"),
        round_even(F.try_divide(count_where(yes) * 100.0, F.count("*")), 2).alias("m2"),
        round_even(mean(yes, "tenure"), 1).alias("m3"), round_even(mean(no, "tenure"), 1).alias("m4"),
        round_even(mean(yes, "monthly_charges"), 2).alias("m5"),
        round_even(mean(no, "monthly_charges"), 2).alias("m6"),
        *[count_where(tier == t).cast("double").alias(f"m{7 + i}") for i, t in enumerate(TIERS)],
        round_even(F.coalesce(F.sum(F.when(tier.isin(*AT_RISK_TIERS), F.col("monthly_charges"))), F.lit(0)), 2)
        .alias("m11"))
    entries = [F.struct(F.lit(i).alias("_ord"), F.lit(m).alias("metric"), F.col(f"m{i}").alias("value"))
               for i, m in enumerate(SUMMARY_METRICS)]
    return a.select(F.explode(F.array(*entries)).alias("e")).select("e.*").orderBy("_ord").drop("_ord")


DEFAULT_PROBABILITIES = [0.1, 0.25, 0.5, 0.75, 0.9, 0.99]


def approx_charge_quantiles(subscribers: DataFrame, probabilities=None, accuracy: int = 10_000) -> DataFrame:
    """Approximate monthly-charge quantiles in one bounded-memory pass (GK sketch).

    With ``accuracy`` 10,000 the rank error is at most n / 10,000, well inside
    one percent of n; every value returned is an input value.
    """
    probs = probabilities or DEFAULT_PROBABILITIES
    d = distinct_customers(subscribers, ["monthly_charges"])
    arr = F.percentile_approx("monthly_charges", [float(p) for p in probs], accuracy).cast("array<decimal(8,2)>")
    none = F.array(*[F.lit(None).cast("decimal(8,2)") for _ in probs])
    return (d.agg(F.coalesce(arr, none).alias("v"))
            .select(F.posexplode(F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"),
                                               F.col("v").alias("value"))).alias("i", "z"))
            .select(F.col("z.p").alias("p"), F.col("z.value").cast("decimal(8,2)").alias("value")))


def describe_numeric(subscribers: DataFrame, cols=("senior_citizen", "tenure", "monthly_charges")) -> DataFrame:
    """count, mean, sample std, min, quartiles and max per column, 2 decimals half to even.

    Every delivered row counts. Moments and extremes come from one aggregate;
    the exact quartiles of all columns from one more read.
    """
    from churnlens.operators.quantiles import column_quantiles
    quartiles = column_quantiles(subscribers, {c: c for c in cols}, {c: [0.25, 0.5, 0.75] for c in cols})
    aggs, entries = [], []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"a{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
        q1, q2, q3 = (F.lit(v).cast("double") for v in quartiles[c])
        entries.append(F.struct(
            F.lit(i).alias("_ord"), F.lit(c).alias("column_name"), F.col(f"n{i}").alias("count"),
            round_even(f"a{i}").alias("mean"), round_even(f"s{i}").alias("std"), round_even(f"lo{i}").alias("min"),
            round_even(q1).alias("q25"), round_even(q2).alias("median"),
            round_even(q3).alias("q75"), round_even(f"hi{i}").alias("max")))
    return (subscribers.agg(*aggs).select(F.explode(F.array(*entries)).alias("e")).select("e.*")
            .orderBy("_ord").drop("_ord"))



# ---------------------------------------------------------------------------
# Portable SQL statements of the same results, checked in DuckDB by the tests.


_SCORED = f"(SELECT c.*, l.risk_tier, l.risk_score FROM {_DS} c JOIN {_latest()} l ON c.customer_id = l.customer_id)"
_WITH_TIER = f"(SELECT c.*, l.risk_tier FROM {_DS} c LEFT JOIN {_latest()} l ON c.customer_id = l.customer_id)"
_TIERS = "(VALUES ('Low Risk', 0), ('Medium Risk', 1), ('High Risk', 2), ('Critical Risk', 3)) t(risk_tier, ord)"
_NUM = r"regexp_full_match(trim(total_charges), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')"

VALUE_COUNTS_SQL = f"""SELECT CAST(churn AS VARCHAR) AS value, count(*) AS count,
    CAST(count(*) AS DOUBLE) * 100 / sum(count(*)) OVER () AS percent
    FROM {_DS} WHERE churn IS NOT NULL GROUP BY churn"""

CHURN_RATE_BY_SQL = f"""SELECT CAST(contract AS VARCHAR) AS value, count(*) AS customers,
    CAST(count(*) FILTER (WHERE churn = 'Yes') AS DOUBLE) * 100 / count(*) AS churn_rate
    FROM {_DS} WHERE contract IS NOT NULL GROUP BY contract"""


def _hist_sql(source: str, groups: list[str], bins: int) -> str:
    g = ", ".join(groups)
    return f"""WITH d AS (SELECT {g}, CAST(x * 1000000 AS BIGINT) AS u FROM {source} WHERE x IS NOT NULL),
    s0 AS (SELECT {g}, min(u) AS lo, max(u) AS hi FROM d GROUP BY {g}),
    s AS (SELECT {g}, CASE WHEN lo = hi THEN lo - 500000 ELSE lo END AS lo,
                 CASE WHEN lo = hi THEN hi + 500000 ELSE hi END AS hi FROM s0),
    c AS (SELECT {", ".join("d." + x for x in groups)},
                 least({bins}, (d.u - s.lo) * {bins} // (s.hi - s.lo) + 1) AS bin, count(*) AS n
          FROM d JOIN s USING ({g}) GROUP BY ALL),
    grid AS (SELECT {g}, lo, hi, unnest(range(1, {bins + 1})) AS bin FROM s)
    SELECT {", ".join("grid." + x for x in groups)}, CAST(grid.bin AS INTEGER) AS bin,
        CAST(lo AS DOUBLE) / 1000000 + (grid.bin - 1) * (CAST(hi - lo AS DOUBLE) / 1000000 / {bins}) AS bin_lo,
        CAST(lo AS DOUBLE) / 1000000 + grid.bin * (CAST(hi - lo AS DOUBLE) / 1000000 / {bins}) AS bin_hi,
        coalesce(n, 0) AS count
    FROM grid LEFT JOIN c USING ({g}, bin)"""


HISTOGRAM_BY_CLASS_SQL = _hist_sql(f"""(
    SELECT 'tenure' AS column_name, churn, CAST(tenure AS DECIMAL(24,6)) AS x FROM {_DS} WHERE churn IN ('Yes', 'No')
    UNION ALL SELECT 'monthly_charges', churn, CAST(monthly_charges AS DECIMAL(24,6)) FROM {_DS}
        WHERE churn IN ('Yes', 'No')
    UNION ALL SELECT 'total_charges', churn, CASE WHEN {_NUM} THEN TRY_CAST(trim(total_charges) AS DECIMAL(24,6)) END
        FROM {_DS} WHERE churn IN ('Yes', 'No'))""", ["column_name", "churn"], 30)

SCORE_HISTOGRAM_SQL = f"""SELECT bin, bin_lo, bin_hi, count FROM ({_hist_sql(
    f"(SELECT 1 AS g_, CAST(risk_score AS DECIMAL(24,6)) AS x FROM {_SCORED})", ["g_"], 50)})"""

CLASS_MEANS_SQL = f"""SELECT avg(CAST(tenure AS DOUBLE)) FILTER (WHERE churn = 'Yes') AS churned_avg_tenure,
    avg(CAST(tenure AS DOUBLE)) FILTER (WHERE churn = 'No') AS retained_avg_tenure,
    avg(CAST(monthly_charges AS DOUBLE)) FILTER (WHERE churn = 'Yes') AS churned_avg_monthly,
    avg(CAST(monthly_charges AS DOUBLE)) FILTER (WHERE churn = 'No') AS retained_avg_monthly FROM {_DS}"""

SCATTER_DENSITY_SQL = f"""SELECT churn, CAST(floor(tenure / 6) * 6 AS INTEGER) AS tenure_lo,
    CAST(floor(monthly_charges / 10) * 10 AS DECIMAL(8,2)) AS charge_lo, count(*) AS count
    FROM {_DS} WHERE tenure IS NOT NULL AND monthly_charges IS NOT NULL GROUP BY ALL"""

TENURE_SCORE_DENSITY_SQL = f"""SELECT risk_tier, CAST(floor(tenure / 6) * 6 AS INTEGER) AS tenure_lo,
    CAST(floor(risk_score / 5) * 5 AS DECIMAL(5,1)) AS score_lo, count(*) AS count
    FROM {_SCORED} WHERE tenure IS NOT NULL GROUP BY ALL"""

TIER_DISTRIBUTION_SQL = f"""SELECT t.risk_tier, coalesce(n, 0) AS customers,
    CASE WHEN (SELECT count(*) FROM {_SCORED}) > 0
         THEN CAST(coalesce(n, 0) AS DOUBLE) * 100 / (SELECT count(*) FROM {_SCORED}) END AS share
    FROM {_TIERS} LEFT JOIN (SELECT risk_tier, count(*) AS n FROM {_SCORED} GROUP BY risk_tier) c
    ON t.risk_tier = c.risk_tier"""

TIER_PROFILE_SQL = f"""SELECT t.risk_tier, coalesce(customers, 0) AS customers, avg_tenure, avg_monthly_charge,
    avg_total_charge FROM {_TIERS} LEFT JOIN (SELECT risk_tier, count(*) AS customers,
        avg(CAST(tenure AS DOUBLE)) AS avg_tenure, avg(CAST(monthly_charges AS DOUBLE)) AS avg_monthly_charge,
        avg(CASE WHEN {_NUM} THEN CAST(trim(total_charges) AS DOUBLE) END) AS avg_total_charge
        FROM {_SCORED} GROUP BY risk_tier) p ON t.risk_tier = p.risk_tier"""

DASHBOARD_KPIS_SQL = f"""SELECT count(*) AS customers,
    CAST(count(*) FILTER (WHERE churn = 'Yes') AS DOUBLE) * 100 / count(*) AS churn_rate,
    CAST(coalesce(sum(monthly_charges) FILTER (WHERE risk_tier IN ('High Risk', 'Critical Risk')), 0)
         AS DECIMAL(18,2)) AS revenue_at_risk,
    avg(CAST(monthly_charges AS DOUBLE)) AS avg_monthly_charge FROM {_WITH_TIER}"""

REVENUE_AT_RISK_SQL = f"""SELECT count(*) AS at_risk_customers,
    CAST(coalesce(sum(monthly_charges), 0) AS DECIMAL(18,2)) AS monthly_revenue_at_risk
    FROM {_SCORED} WHERE risk_tier IN ('High Risk', 'Critical Risk')"""

HIGH_VALUE_AT_RISK_SQL = f"""WITH r AS (SELECT * FROM {_SCORED} WHERE risk_tier IN ('High Risk', 'Critical Risk')),
    t AS (SELECT quantile_cont(CAST(monthly_charges AS DOUBLE), 0.75) AS threshold FROM r)
    SELECT t.threshold, count(r.customer_id) AS customers,
        CAST(coalesce(sum(r.monthly_charges), 0) AS DECIMAL(18,2)) AS monthly_revenue
    FROM t LEFT JOIN r ON CAST(r.monthly_charges AS DOUBLE) > t.threshold GROUP BY t.threshold"""


def _re(x: str, d: int = 2) -> str:
    return f"round_even(({x}) * {10 ** d}, 0) / {10 ** d}"


STATISTICAL_SUMMARY_SQL = f"""WITH a AS (SELECT count(*) AS n, count(*) FILTER (WHERE churn = 'Yes') AS c,
    avg(CAST(tenure AS DOUBLE)) FILTER (WHERE churn = 'Yes') AS ty, avg(CAST(tenure AS DOUBLE)) FILTER (WHERE churn = 'No') AS tn,
    avg(CAST(monthly_charges AS DOUBLE)) FILTER (WHERE churn = 'Yes') AS my,
    avg(CAST(monthly_charges AS DOUBLE)) FILTER (WHERE churn = 'No') AS mn,
    count(*) FILTER (WHERE risk_tier = 'Low Risk') AS t0, count(*) FILTER (WHERE risk_tier = 'Medium Risk') AS t1,
    count(*) FILTER (WHERE risk_tier = 'High Risk') AS t2, count(*) FILTER (WHERE risk_tier = 'Critical Risk') AS t3,
    CAST(coalesce(sum(monthly_charges) FILTER (WHERE risk_tier IN ('High Risk', 'Critical Risk')), 0) AS DOUBLE) AS rev
    FROM {_WITH_TIER})
    SELECT * FROM (VALUES
    ('Total Customers', (SELECT CAST(n AS DOUBLE) FROM a)), ('Churned Customers', (SELECT CAST(c AS DOUBLE) FROM a)),
    ('Churn Rate (%)', (SELECT {_re("CAST(c AS DOUBLE) * 100 / n")} FROM a)),
    ('Avg Tenure Churned (mo)', (SELECT {_re("ty", 1)} FROM a)), ('Avg Tenure Retained (mo)', (SELECT {_re("tn", 1)} FROM a)),
    ('Avg Monthly Charge Churned', (SELECT {_re("my")} FROM a)),
    ('Avg Monthly Charge Retained', (SELECT {_re("mn")} FROM a)),
    ('Low Risk Customers', (SELECT CAST(t0 AS DOUBLE) FROM a)), ('Medium Risk Customers', (SELECT CAST(t1 AS DOUBLE) FROM a)),
    ('High Risk Customers', (SELECT CAST(t2 AS DOUBLE) FROM a)),
    ('Critical Risk Customers', (SELECT CAST(t3 AS DOUBLE) FROM a)),
    ('Monthly Revenue at Risk ($)', (SELECT {_re("rev")} FROM a))) v(metric, value)"""


def _describe_sql(c: str, i: int) -> str:
    x = f"CAST({c} AS DOUBLE)"
    return f"""SELECT {i} AS o, '{c}' AS column_name, count({x}) AS count, {_re(f"avg({x})")} AS mean,
        {_re(f"stddev_samp({x})")} AS std, {_re(f"min({x})")} AS min,
        {_re(f"quantile_cont({x}, 0.25)")} AS q25, {_re(f"quantile_cont({x}, 0.5)")} AS median,
        {_re(f"quantile_cont({x}, 0.75)")} AS q75, {_re(f"max({x})")} AS max FROM subscribers"""


DESCRIBE_NUMERIC_SQL = ("SELECT column_name, count, mean, std, min, q25, median, q75, max FROM ("
                        + " UNION ALL ".join(_describe_sql(c, i) for i, c in
                                             enumerate(["senior_citizen", "tenure", "monthly_charges"])) + ")")


def format_kpis(kpis: DataFrame, currency: str = "$") -> DataFrame:
    """The dashboard's display strings: thousands separators, a percent and an amount."""
    return kpis.select(
        F.format_number("customers", 0).alias("customers"),
        F.concat(F.format_number("churn_rate", 2), F.lit("%")).alias("churn_rate"),
        F.concat(F.lit(currency), F.format_number(F.col("revenue_at_risk").cast("double"), 2)).alias("revenue_at_risk"),
        F.concat(F.lit(currency), F.format_number("avg_monthly_charge", 2)).alias("avg_monthly_charge"))
