"""Column-level building blocks.

Rounding follows two conventions. Reports round exact ratios half up, done in
integer arithmetic so that no floating-point step can move a half.  Model
features round doubles half to even after scaling, as NumPy does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that reads as a number: optional sign, digits with an optional
# fraction (or a fraction alone), optional exponent.
NUMERIC_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Risk tier names in severity order and their lower score bounds.
TIERS = ["Low Risk", "Medium Risk", "High Risk", "Critical Risk"]
TIER_CUTS = (25, 50, 75)
AT_RISK_TIERS = ["High Risk", "Critical Risk"]

# Default retention playbook: the action text per risk tier.
PLAYBOOK = {
    "Low Risk": "Maintain engagement. No immediate action needed.",
    "Medium Risk": "Offer loyalty benefits or upgrade plan.",
    "High Risk": "Proactive outreach with personalized offers.",
    "Critical Risk": "Immediate action required! Offer discounts or escalate.",
}


def col_(c: str | Column) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def idiv(a: Column, b: Column) -> Column:
    """Integer division truncating toward zero (SQL ``div``)."""
    return F.call_function("div", a, b)


def round_ratio(num: str | Column, den: str | Column, scale: int = 2) -> Column:
    """Exact ``num / den`` rounded half away from zero to ``scale`` decimals.

    Both arguments are integers; the result is a double, null when ``den`` is 0
    or null.
    """
    n, d = col_(num).cast("decimal(26,0)"), col_(den).cast("decimal(20,0)")
    m = 10 ** scale
    q = idiv(F.abs(n) * (2 * m) + d, d * 2)
    return F.when(d > 0, (F.signum(n) * q / m).cast("double"))


def pct_half_up(part: str | Column, whole: str | Column, scale: int = 2) -> Column:
    """100 x part / whole, rounded half up exactly."""
    return round_ratio(col_(part).cast("decimal(20,0)") * 100, whole, scale)


def cents(c: str | Column) -> Column:
    """A decimal(…,2) money value as a whole number of cents."""
    return (col_(c) * 100).cast("long")


def mean_money_half_up(total: str | Column, count: str | Column, scale: int = 2) -> Column:
    """Mean of money values from their exact sum and count, half up."""
    return round_ratio(cents(total), col_(count).cast("long") * 100, scale)


def round_even(x: str | Column, scale: int = 2) -> Column:
    """Scale by 10^scale, round to the nearest integer with halves to even, unscale."""
    m = float(10 ** scale)
    return F.rint(col_(x).cast("double") * m) / m


def is_exactly(c: str | Column, value: str) -> Column:
    """True only for an exact, case-sensitive match; null counts as false."""
    return col_(c).eqNullSafe(F.lit(value))


def flag(c: Column) -> Column:
    """A predicate as 0/1 with null as 0."""
    return F.coalesce(c.cast("int"), F.lit(0))


def count_where(cond: Column) -> Column:
    """Rows where a condition holds; null counts as false."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def parse_number(text: str | Column) -> Column:
    """Text with surrounding blanks removed, read as a double when it is numeric."""
    t = F.trim(col_(text))
    return F.when(t.rlike(NUMERIC_TEXT), t.cast("double"))


def parse_money_text(text: str | Column) -> Column:
    """Digits with an optional point and at most two decimals, as decimal(10,2)."""
    t = F.trim(col_(text))
    return F.when(t.rlike(r"^[0-9]+(\.[0-9]{0,2})?$"), t.try_cast("decimal(10,2)"))


def risk_score(probability: str | Column) -> Column:
    """100 x probability at 1 decimal, halves to even, from the unrounded value."""
    return round_even(col_(probability).cast("double") * 100, 1)


def risk_tier(score: str | Column, cuts: tuple = TIER_CUTS) -> Column:
    """Tier of a 0-100 score; null or NaN scores get no tier."""
    s = col_(score).cast("double")
    low, mid, high = cuts
    return (F.when(s.isNull() | F.isnan(s), F.lit(None).cast("string"))
            .when(s < low, TIERS[0]).when(s < mid, TIERS[1])
            .when(s < high, TIERS[2]).otherwise(TIERS[3]))


def recommend_action(tier: str | Column, playbook: dict | None = None) -> Column:
    """The action text for a tier; unknown or null tiers give null."""
    book = playbook or PLAYBOOK
    m = F.create_map(*[F.lit(x) for kv in book.items() for x in kv])
    return F.element_at(m, col_(tier))


def tier_order(tier: str | Column) -> Column:
    """Position of a tier in severity order, 0 for any other value."""
    return F.coalesce(F.array_position(F.array(*[F.lit(t) for t in TIERS]), col_(tier)), F.lit(0))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_(ts)) / 86_400_000_000).cast("int"))


def utc_hour_start(ts: str | Column) -> Column:
    """Start of the UTC hour holding a timestamp."""
    return F.timestamp_micros(F.floor(F.unix_micros(col_(ts)) / 3_600_000_000) * 3_600_000_000)


def recency_key(ts: str | Column, tiebreak: str | Column) -> Column:
    """Orderable key: latest timestamp wins, null oldest, then the greatest tiebreak."""
    t = col_(ts)
    return F.struct(t.isNotNull().alias("k0"), F.coalesce(F.unix_micros(t), F.lit(0)).alias("k1"),
                    col_(tiebreak).alias("k2"))
