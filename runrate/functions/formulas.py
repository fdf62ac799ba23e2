"""Shared definitions of the retention and unit economics formulas.

Two are more optimistic than their standard definitions: gross retention excludes
contraction, and the payback period is multiplied by the margin rather than divided by it.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from runrate.functions.money import safe_divide


def retention_rates() -> dict[str, Column]:
    """Compute ``grr``, ``nrr`` and ``churn_rate`` from ``beg_mrr`` and the month's MRR movements.

    All three are 0 for a month with no opening MRR, and none is clamped.
    """
    opening_mrr = col("beg_mrr")
    churn_mrr = col("churn_mrr")
    numerators = {
        "grr": opening_mrr - churn_mrr,
        "nrr": opening_mrr - churn_mrr - col("contraction_mrr") + col("expansion_mrr"),
        "churn_rate": churn_mrr,
    }
    return {
        name: coalesce(safe_divide(numerator, opening_mrr), lit(0.0))
        for name, numerator in numerators.items()
    }


def lifetime_value(margin: Column | float, fallback_months: Column | int) -> Column:
    """Compute LTV as the margin on ``arpu`` over a lifetime of 1 / ``churn_rate`` months.

    ``fallback_months`` applies only when churn is exactly zero; it does not cap the lifetime.
    """
    monthly_margin = col("arpu") * margin
    churn_rate = col("churn_rate")
    return when(churn_rate == 0, monthly_margin * fallback_months).otherwise(
        safe_divide(monthly_margin, churn_rate)
    )


def payback_period(margin: Column | float) -> Column:
    """Compute the payback period in months as ``(cac_per_customer / arpu) * margin``."""
    return safe_divide("cac_per_customer", "arpu") * margin


def margin_payback(margin: Column | float) -> Column:
    """Compute the standard CAC payback in months as ``cac_per_customer / (arpu * margin)``."""
    return safe_divide("cac_per_customer", col("arpu") * margin)
