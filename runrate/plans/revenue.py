"""Reports on recurring revenue, its movements and its distribution."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from runrate.assumptions import Assumptions
from runrate.operators import concentration, expansion, restatement, revenue, sketches
from runrate.plans.common import (
    MID_JUNE_2025,
    load_revenue_model,
    format_monthly_report,
    format_report,
)
from runrate.sources.releases import publish
from runrate.sources.scratch import new_folder_path
from runrate.sources.tables import Sources


def date_spine(
    spark: SparkSession, location: str, assumptions: Assumptions = MID_JUNE_2025
) -> DataFrame:
    """Return each reporting month from the first signup or subscription through the as-of month."""
    return format_monthly_report(
        load_revenue_model(spark, location, assumptions).date_spine()
    )


def mrr_extension(
    spark: SparkSession, location: str, assumptions: Assumptions = MID_JUNE_2025
) -> DataFrame:
    """Return one row per subscription and active month, with segment and channel."""
    return format_report(
        load_revenue_model(spark, location, assumptions).mrr_extension()
    )


def mrr(
    spark: SparkSession, location: str, assumptions: Assumptions = MID_JUNE_2025
) -> DataFrame:
    """Return monthly recurring revenue at each month end."""
    return format_monthly_report(load_revenue_model(spark, location, assumptions).mrr())


def arr(
    spark: SparkSession, location: str, assumptions: Assumptions = MID_JUNE_2025
) -> DataFrame:
    """Return annual recurring revenue at each month end."""
    return format_monthly_report(load_revenue_model(spark, location, assumptions).arr())


def active_customers(
    spark: SparkSession, location: str, assumptions: Assumptions = MID_JUNE_2025
) -> DataFrame:
    """Count the distinct customers with an active subscription at each month end."""
    subscriptions = Sources.at(spark, location).subscriptions
    return format_monthly_report(
        revenue.active_customers(subscriptions, assumptions.as_of)
    )


def mrr_change(
    spark: SparkSession, location: str, assumptions: Assumptions = MID_JUNE_2025
) -> DataFrame:
    """Return each month's new, expansion, contraction and churn MRR from the ledger."""
    return format_monthly_report(
        load_revenue_model(spark, location, assumptions).mrr_change()
    )


def arr_change(
    spark: SparkSession, location: str, assumptions: Assumptions = MID_JUNE_2025
) -> DataFrame:
    """Return each month's new, expansion, contraction and churn ARR."""
    return format_monthly_report(
        load_revenue_model(spark, location, assumptions).arr_change()
    )


def arr_revenue_bridge(
    spark: SparkSession, location: str, assumptions: Assumptions = MID_JUNE_2025
) -> DataFrame:
    """Return each month's opening, new, expansion, contraction, churn and closing ARR."""
    return format_monthly_report(
        load_revenue_model(spark, location, assumptions).arr_revenue_bridge()
    )


def arr_waterfall(
    spark: SparkSession, location: str, assumptions: Assumptions = MID_JUNE_2025
) -> DataFrame:
    """Unpivot the ARR bridge into the six steps of a waterfall chart."""
    return format_monthly_report(
        load_revenue_model(spark, location, assumptions).arr_waterfall(), "step_order"
    )


def revenue_trend(
    spark: SparkSession, location: str, assumptions: Assumptions = MID_JUNE_2025
) -> DataFrame:
    """Return MRR and ARR with month-over-month growth."""
    return format_monthly_report(
        load_revenue_model(spark, location, assumptions).revenue_trend()
    )


def revenue_by_dimension(
    spark: SparkSession,
    location: str,
    assumptions: Assumptions = MID_JUNE_2025,
    dimensions: Sequence[str] = ("plan", "segment"),
) -> DataFrame:
    """Aggregate monthly revenue and customers by any of plan, segment and acquisition channel."""
    return format_report(
        load_revenue_model(spark, location, assumptions).revenue_by(*dimensions)
    )


def revenue_cube(
    spark: SparkSession, location: str, assumptions: Assumptions = MID_JUNE_2025
) -> DataFrame:
    """Build a cube of monthly revenue and exact customer counts by segment, channel and plan."""
    sources = Sources.at(spark, location)
    return format_report(
        revenue.revenue_cube(
            sources.customers, sources.subscriptions, assumptions.as_of
        )
    )


def daily_mrr(
    spark: SparkSession, location: str, assumptions: Assumptions = MID_JUNE_2025
) -> DataFrame:
    """Return daily MRR, subscription and customer counts, including intra-month activity."""
    subscriptions = Sources.at(spark, location).subscriptions
    return format_report(
        revenue.daily_mrr(subscriptions, assumptions.as_of), "calendar_date"
    )


def recognized_revenue(
    spark: SparkSession, location: str, assumptions: Assumptions = MID_JUNE_2025
) -> DataFrame:
    """Return the revenue recognized in each month, with prices prorated daily."""
    subscriptions = Sources.at(spark, location).subscriptions
    return format_monthly_report(
        revenue.recognized_revenue(subscriptions, assumptions.as_of)
    )


def top_customers(
    spark: SparkSession, location: str, assumptions: Assumptions = MID_JUNE_2025
) -> DataFrame:
    """Return the top ten accounts by MRR per segment and month, with their share of segment MRR."""
    sources = Sources.at(spark, location)
    return format_report(
        concentration.top_customers(
            sources.customers, sources.subscriptions, assumptions.as_of
        )
    )


def revenue_concentration(
    spark: SparkSession, location: str, assumptions: Assumptions = MID_JUNE_2025
) -> DataFrame:
    """Measure how concentrated each month's revenue is in the largest accounts."""
    subscriptions = Sources.at(spark, location).subscriptions
    return format_report(
        concentration.revenue_concentration(subscriptions, assumptions.as_of)
    )


def approx_mrr_quantiles(
    spark: SparkSession, location: str, assumptions: Assumptions = MID_JUNE_2025
) -> DataFrame:
    """Return approximate quantiles of MRR per paying customer for each month."""
    subscriptions = Sources.at(spark, location).subscriptions
    return concentration.approx_mrr_quantiles(subscriptions, assumptions.as_of)


def approx_active_customers(
    spark: SparkSession,
    location: str,
    assumptions: Assumptions = MID_JUNE_2025,
    target: str | None = None,
) -> DataFrame:
    """Publish monthly sketches and estimate active customers by month, quarter and year."""
    subscriptions = Sources.at(spark, location).subscriptions
    monthly_sketches = sketches.monthly_customer_sketches(
        subscriptions, assumptions.as_of
    )
    published = publish(
        target or new_folder_path(spark, "customer_sketches"), sketches=monthly_sketches
    )
    return sketches.estimate_active_customers(published["sketches"])


def mrr_as_reported(
    spark: SparkSession, location: str, assumptions: Assumptions = MID_JUNE_2025
) -> DataFrame:
    """Return each month's MRR as of each day in the change log, with that day's restatement."""
    sources = Sources.at(spark, location)
    inputs = (
        sources.customers,
        sources.subscriptions,
        sources.changes,
        assumptions.as_of,
    )
    return format_report(
        restatement.mrr_as_reported(*inputs), "known_on", "month_start"
    )


def price_volume_mix(
    spark: SparkSession, location: str, assumptions: Assumptions = MID_JUNE_2025
) -> DataFrame:
    """Decompose monthly expansion into price increases, plan changes and added subscriptions."""
    subscriptions = Sources.at(spark, location).subscriptions
    return format_monthly_report(
        expansion.price_volume_mix(subscriptions, assumptions.as_of)
    )
