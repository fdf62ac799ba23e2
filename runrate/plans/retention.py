"""Reports on retention and signup cohorts."""

from pyspark.sql import DataFrame, SparkSession

from runrate.assumptions import Assumptions
from runrate.operators import cohorts, plan_moves, retention, shifts
from runrate.plans.common import (
    MID_JUNE_2025,
    load_revenue_model,
    format_monthly_report,
    format_report,
)
from runrate.sources.tables import Sources


def nrr_grr(
    spark: SparkSession, location: str, assumptions: Assumptions = MID_JUNE_2025
) -> DataFrame:
    """Return monthly net and gross revenue retention and the revenue churn rate."""
    return format_monthly_report(
        load_revenue_model(spark, location, assumptions).nrr_grr()
    )


def retention_trend(
    spark: SparkSession, location: str, assumptions: Assumptions = MID_JUNE_2025
) -> DataFrame:
    """Return net and gross revenue retention with their month-over-month changes."""
    return format_monthly_report(
        load_revenue_model(spark, location, assumptions).retention_trend()
    )


def segment_retention(
    spark: SparkSession, location: str, assumptions: Assumptions = MID_JUNE_2025
) -> DataFrame:
    """Return monthly net and gross revenue retention by customer segment."""
    sources = Sources.at(spark, location)
    return format_report(
        retention.segment_retention(
            sources.customers, sources.subscriptions, sources.events, assumptions.as_of
        )
    )


def trailing_retention(
    spark: SparkSession, location: str, assumptions: Assumptions = MID_JUNE_2025
) -> DataFrame:
    """Return year-over-year retention of the accounts that were paying twelve months earlier."""
    subscriptions = Sources.at(spark, location).subscriptions
    return format_monthly_report(
        retention.trailing_retention(subscriptions, assumptions.as_of)
    )


def logo_churn(
    spark: SparkSession, location: str, assumptions: Assumptions = MID_JUNE_2025
) -> DataFrame:
    """Return the monthly active customer roll-forward: new, reactivated and churned accounts."""
    subscriptions = Sources.at(spark, location).subscriptions
    return format_monthly_report(retention.logo_churn(subscriptions, assumptions.as_of))


def survival_curve(
    spark: SparkSession, location: str, assumptions: Assumptions = MID_JUNE_2025
) -> DataFrame:
    """Return the customer survival rate by segment and month of tenure."""
    sources = Sources.at(spark, location)
    return retention.survival_curve(
        sources.customers, sources.subscriptions, assumptions.as_of
    )


def plan_migration(
    spark: SparkSession, location: str, assumptions: Assumptions = MID_JUNE_2025
) -> DataFrame:
    """Return monthly migrations between plans, including customers who join or churn."""
    subscriptions = Sources.at(spark, location).subscriptions
    return format_report(plan_moves.plan_migration(subscriptions, assumptions.as_of))


def retention_cohorts(
    spark: SparkSession, location: str, assumptions: Assumptions = MID_JUNE_2025
) -> DataFrame:
    """Return each signup cohort's MRR by months since signup, relative to its first month."""
    cohorts_df = load_revenue_model(spark, location, assumptions).retention_cohorts()
    return format_report(cohorts_df, "cohort_month", "months_since_signup")


def logo_cohorts(
    spark: SparkSession, location: str, assumptions: Assumptions = MID_JUNE_2025
) -> DataFrame:
    """Return the share of active customers in each signup cohort by months since signup."""
    sources = Sources.at(spark, location)
    return cohorts.logo_cohorts(
        sources.customers, sources.subscriptions, assumptions.as_of
    )


def channel_cohort_matrix(
    spark: SparkSession, location: str, assumptions: Assumptions = MID_JUNE_2025
) -> DataFrame:
    """Return the share of initial MRR retained after 1 to 24 months, by cohort and channel."""
    sources = Sources.at(spark, location)
    return format_report(
        cohorts.channel_cohort_matrix(
            sources.customers, sources.subscriptions, assumptions.as_of
        )
    )


def explain_retention_shifts(
    spark: SparkSession, location: str, assumptions: Assumptions = MID_JUNE_2025
) -> DataFrame:
    """Attribute the top retention and growth anomalies to segments, channels, plans and cohorts."""
    sources = Sources.at(spark, location)
    return shifts.explain_retention_shifts(
        sources.customers, sources.subscriptions, sources.events, assumptions.as_of
    )
