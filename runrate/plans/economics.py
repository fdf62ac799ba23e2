"""Unit economics reports: customer acquisition cost (CAC), lifetime value (LTV) and payback."""

from pyspark.sql import DataFrame, SparkSession

from runrate.assumptions import Assumptions
from runrate.operators import advertising, cohorts, economics, lifecycle, plan_moves
from runrate.plans.common import (
    MID_JUNE_2025,
    load_revenue_model,
    format_monthly_report,
    format_report,
)
from runrate.sources.tables import Sources


def kpi(
    spark: SparkSession, location: str, assumptions: Assumptions = MID_JUNE_2025
) -> DataFrame:
    """Return the monthly summary of recurring revenue, retention and unit economics."""
    return format_monthly_report(load_revenue_model(spark, location, assumptions).kpi())


def kpi_health(
    spark: SparkSession, location: str, assumptions: Assumptions = MID_JUNE_2025
) -> DataFrame:
    """Return the executive KPI summary with health flags for retention and payback."""
    return format_monthly_report(
        load_revenue_model(spark, location, assumptions).kpi_health()
    )


def cac_ltv(
    spark: SparkSession, location: str, assumptions: Assumptions = MID_JUNE_2025
) -> DataFrame:
    """Return monthly CAC, average revenue per customer (ARPU), LTV and payback period."""
    return format_monthly_report(
        load_revenue_model(spark, location, assumptions).cac_ltv()
    )


def segment_kpi(
    spark: SparkSession, location: str, assumptions: Assumptions = MID_JUNE_2025
) -> DataFrame:
    """Return ARR, ARPU, signups and CAC by month and customer segment."""
    return format_monthly_report(
        load_revenue_model(spark, location, assumptions).segment_kpi(), "segment"
    )


def channel_kpi(
    spark: SparkSession, location: str, assumptions: Assumptions = MID_JUNE_2025
) -> DataFrame:
    """Return ARR, ARPU, signups and CAC by month and acquisition channel."""
    kpi_df = load_revenue_model(spark, location, assumptions).channel_kpi()
    return format_monthly_report(kpi_df, "acquisition_channel")


def growth_efficiency(
    spark: SparkSession, location: str, assumptions: Assumptions = MID_JUNE_2025
) -> DataFrame:
    """Return the quick ratio and net new ARR per unit of CAC over a rolling three-month window."""
    return format_monthly_report(
        load_revenue_model(spark, location, assumptions).growth_efficiency()
    )


def ltv_sensitivity(
    spark: SparkSession, location: str, assumptions: Assumptions = MID_JUNE_2025
) -> DataFrame:
    """Return monthly LTV and payback for each gross margin and fallback lifetime scenario."""
    summary_df = load_revenue_model(spark, location, assumptions).summary()
    return format_monthly_report(
        economics.ltv_sensitivity(summary_df), "gross_margin_pct", "fallback_months"
    )


def channel_unit_economics(
    spark: SparkSession, location: str, assumptions: Assumptions = MID_JUNE_2025
) -> DataFrame:
    """Compare LTV with CAC by acquisition channel and month."""
    sources = Sources.at(spark, location)
    return economics.channel_unit_economics(
        sources.customers, sources.subscriptions, sources.events, assumptions
    )


def cohort_payback(
    spark: SparkSession, location: str, assumptions: Assumptions = MID_JUNE_2025
) -> DataFrame:
    """Return the realized CAC payback period by cohort and acquisition channel."""
    sources = Sources.at(spark, location)
    return format_report(
        cohorts.cohort_payback(sources.customers, sources.subscriptions, assumptions)
    )


def cohort_irr(
    spark: SparkSession, location: str, assumptions: Assumptions = MID_JUNE_2025
) -> DataFrame:
    """Compute the monthly return factor (1 + IRR) on CAC by cohort and acquisition channel."""
    sources = Sources.at(spark, location)
    return format_report(
        cohorts.cohort_irr(sources.customers, sources.subscriptions, assumptions)
    )


def signup_activation(
    spark: SparkSession, location: str, assumptions: Assumptions = MID_JUNE_2025
) -> DataFrame:
    """Return paid activations, time to activate and unactivated CAC by signup month and channel."""
    sources = Sources.at(spark, location)
    return format_report(
        lifecycle.signup_activation(
            sources.customers, sources.subscriptions, assumptions.as_of
        )
    )


def plan_lifetime_value(
    spark: SparkSession, location: str, assumptions: Assumptions = MID_JUNE_2025
) -> DataFrame:
    """Estimate discounted lifetime margin per customer by plan from observed plan transitions."""
    return plan_moves.plan_lifetime_value(
        Sources.at(spark, location).subscriptions, assumptions
    )


def blended_cac(
    spark: SparkSession, location: str, assumptions: Assumptions = MID_JUNE_2025
) -> DataFrame:
    """Return monthly ad spend per signup by channel, along with recorded and blended CAC."""
    sources = Sources.at(spark, location)
    inputs = (
        sources.customers,
        sources.table("ad_campaigns"),
        sources.table("ad_spend"),
        assumptions.as_of,
    )
    return format_monthly_report(
        advertising.blended_cac(*inputs), "acquisition_channel"
    )
