"""Reports on individual accounts and their subscriptions."""

from pyspark.sql import DataFrame, SparkSession

from runrate.assumptions import Assumptions
from runrate.jobs.validation import clean_customers
from runrate.operators import accounts, chains, lifecycle
from runrate.plans.common import MID_JUNE_2025, format_report
from runrate.sources.scratch import new_folder_path
from runrate.sources.tables import Sources


def dedupe_customers(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Write deduplicated customers, one row per account, and quarantine rows without an ID."""
    customers = Sources.at(spark, location).customers
    return format_report(
        clean_customers(customers, target or new_folder_path(spark, "clean_customers"))
    )


def customer_mrr_movements(
    spark: SparkSession, location: str, assumptions: Assumptions = MID_JUNE_2025
) -> DataFrame:
    """Report monthly MRR movements by customer."""
    subscriptions = Sources.at(spark, location).subscriptions
    return format_report(
        accounts.customer_mrr_movements(subscriptions, assumptions.as_of)
    )


def customer_value(
    spark: SparkSession, location: str, assumptions: Assumptions = MID_JUNE_2025
) -> DataFrame:
    """Report each account's tenure, current revenue and margin to date net of acquisition cost."""
    sources = Sources.at(spark, location)
    return format_report(
        accounts.customer_value(sources.customers, sources.subscriptions, assumptions)
    )


def customer_spells(spark: SparkSession, location: str) -> DataFrame:
    """Report each account's continuous service periods and the gaps between them."""
    return lifecycle.customer_spells(Sources.at(spark, location).subscriptions)


def overlapping_subscriptions(spark: SparkSession, location: str) -> DataFrame:
    """Find possible double billing: overlapping subscriptions for the same customer and plan."""
    return lifecycle.overlapping_subscriptions(
        Sources.at(spark, location).subscriptions
    )


def renewal_schedule(
    spark: SparkSession, location: str, assumptions: Assumptions = MID_JUNE_2025
) -> DataFrame:
    """Report the current revenue expiring in each upcoming month, and how much has no renewal."""
    subscriptions = Sources.at(spark, location).subscriptions
    return format_report(lifecycle.renewal_schedule(subscriptions, assumptions.as_of))


def renewal_chains(spark: SparkSession, location: str) -> DataFrame:
    """Trace each subscription through renewals and price changes to its original subscription."""
    return format_report(
        chains.renewal_chains(Sources.at(spark, location).subscriptions)
    )
