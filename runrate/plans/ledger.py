"""Reconciliation and audit reports for the MRR event ledger."""

from pyspark.sql import DataFrame, SparkSession

from runrate.assumptions import Assumptions
from runrate.functions.periods import latest_month_end, last_day_of, month_of
from runrate.operators import bridge, ledger
from runrate.plans.common import (
    MID_JUNE_2025,
    load_revenue_model,
    format_monthly_report,
    format_report,
)
from runrate.sources.tables import Sources


def classify_movements(spark: SparkSession, location: str) -> DataFrame:
    """Return each ledger entry's contribution to the four MRR movements in the revenue bridge."""
    return format_report(bridge.classify_movements(Sources.at(spark, location).events))


def bridge_reconciliation(
    spark: SparkSession, location: str, assumptions: Assumptions = MID_JUNE_2025
) -> DataFrame:
    """Reconcile each month's MRR change with ledger movements and report the difference."""
    return format_monthly_report(
        load_revenue_model(spark, location, assumptions).bridge_reconciliation()
    )


def derive_ledger(
    spark: SparkSession, location: str, assumptions: Assumptions = MID_JUNE_2025
) -> DataFrame:
    """Derive a ledger from subscriptions, as a fallback for a missing or unreliable one."""
    cutoff_date = last_day_of(month_of(assumptions.as_of))
    return format_report(
        ledger.derive_ledger(Sources.at(spark, location).subscriptions, cutoff_date)
    )


def ledger_mismatches(
    spark: SparkSession, location: str, assumptions: Assumptions = MID_JUNE_2025
) -> DataFrame:
    """Return customers whose ledger and subscription MRR differ at the last closed month end."""
    sources = Sources.at(spark, location)
    month_end = latest_month_end(assumptions.as_of)
    return format_report(
        ledger.ledger_mismatches(sources.subscriptions, sources.events, month_end)
    )


def ledger_running_balance(spark: SparkSession, location: str) -> DataFrame:
    """Return each ledger entry with the customer's running MRR balance after that entry."""
    return format_report(
        ledger.ledger_running_balance(Sources.at(spark, location).events)
    )


def late_event_restatement(spark: SparkSession, location: str) -> DataFrame:
    """Report MRR movement restatements from late-arriving events posted after month close."""
    return format_report(
        ledger.late_event_restatement(Sources.at(spark, location).events)
    )


def ledger_outliers(spark: SparkSession, location: str) -> DataFrame:
    """Return unusually large ledger entries per event type and segment for manual review."""
    sources = Sources.at(spark, location)
    return format_report(ledger.ledger_outliers(sources.customers, sources.events))
