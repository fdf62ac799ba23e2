"""Machine learning reports. Backtest results or model summaries are written to ``target``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from runrate.assumptions import Assumptions
from runrate.functions.periods import first_day_of, month_of
from runrate.models import churn, forecast, signup_value, tiers
from runrate.plans.common import MID_JUNE_2025, format_report
from runrate.sources.scratch import new_folder_path
from runrate.sources.tables import Sources

# Hold out this many months of recent signups, leaving a full year of labeled signups for testing.
HELD_OUT_MONTHS = 24


def churn_risk(
    spark: SparkSession,
    location: str,
    assumptions: Assumptions = MID_JUNE_2025,
    target: str | None = None,
    training_lags: Sequence[int] = churn.TRAINING_LAGS,
) -> DataFrame:
    """Score each paying customer's six-month churn risk, as of now and as of six months ago.

    Trains on month-end snapshots taken ``training_lags`` months before the latest known outcome.
    """
    sources = Sources.at(spark, location)
    target = target or new_folder_path(spark, "churn_risk")
    return churn.score_churn_risk(
        sources.customers,
        sources.subscriptions,
        assumptions.as_of,
        target,
        training_lags,
    )


def signup_value_model(
    spark: SparkSession,
    location: str,
    assumptions: Assumptions = MID_JUNE_2025,
    target: str | None = None,
    outlier_quantile: float = signup_value.OUTLIER_QUANTILE,
) -> DataFrame:
    """Predict each recent signup's first-year revenue from features available at signup.

    Training revenue is clipped at ``outlier_quantile``; set it to 1 to disable clipping.
    """
    sources = Sources.at(spark, location)
    predictions_df = signup_value.signup_value_model(
        sources.customers,
        sources.subscriptions,
        assumptions.as_of,
        train_before=first_day_of(month_of(assumptions.as_of) - HELD_OUT_MONTHS + 1),
        target=target or new_folder_path(spark, "signup_value"),
        outlier_quantile=outlier_quantile,
    )
    return format_report(predictions_df)


def customer_clusters(
    spark: SparkSession,
    location: str,
    assumptions: Assumptions = MID_JUNE_2025,
    target: str | None = None,
) -> DataFrame:
    """Cluster customers into five tiers by size, tenure and growth to complement manual segments."""
    subscriptions_df = Sources.at(spark, location).subscriptions
    target = target or new_folder_path(spark, "customer_tiers")
    return format_report(
        tiers.customer_clusters(subscriptions_df, assumptions.as_of, target)
    )


def mrr_forecast(
    spark: SparkSession, location: str, assumptions: Assumptions = MID_JUNE_2025
) -> DataFrame:
    """Forecast each segment's MRR six months ahead, as of now and as of six months ago."""
    sources = Sources.at(spark, location)
    return forecast.mrr_forecast(
        sources.customers, sources.subscriptions, assumptions.as_of
    )
