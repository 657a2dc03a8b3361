"""SQL text fragments for the portable (DuckDB-dialect) statements of reports.

The library keeps, beside several queries, a plain SQL statement of the same
result over the delivered tables; the test suite runs it in DuckDB as an
independent check. These helpers spell the shared exact-rounding rules once.
"""

from __future__ import annotations

# Customers with repeated deliveries counted once.
DISTINCT_SUBSCRIBERS = "(SELECT DISTINCT * FROM subscribers)"


def round_ratio_sql(num: str, den: str, scale: int = 2) -> str:
    """Exact num/den rounded half away from zero, as a double; null when den <= 0."""
    m = 10 ** scale
    return (f"(CASE WHEN ({den}) > 0 THEN CAST(sign({num}) * ((2 * abs({num}) * {m} + ({den})) "
            f"// (2 * ({den}))) AS DOUBLE) / {m} END)")


def pct_sql(part: str, whole: str, scale: int = 2) -> str:
    """100 x part / whole, exact and half up."""
    return round_ratio_sql(f"(100 * ({part}))", whole, scale)


def money_mean_sql(col: str, scale: int = 2) -> str:
    """Mean of a 2-decimal money column, half up, from its exact sum in cents."""
    return round_ratio_sql(f"CAST(sum({col}) * 100 AS HUGEINT)", f"(100 * count({col}))", scale)


def latest_scores_sql(version_filter: str = "") -> str:
    """Each customer's newest score row (null scored_at oldest, then greatest score_id)."""
    where = f"WHERE {version_filter}" if version_filter else ""
    return f"""(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
        ORDER BY scored_at DESC NULLS LAST, score_id DESC) AS rn_ FROM customer_risk_scores {where})
        WHERE rn_ = 1)"""
