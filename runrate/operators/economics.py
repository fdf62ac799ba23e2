"""Unit economics: customer acquisition cost (CAC), ARPU and lifetime value (LTV)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, lit, trunc, when

from runrate.assumptions import Assumptions
from runrate.functions.formulas import lifetime_value, margin_payback, payback_period
from runrate.functions.money import (
    annualize,
    coalesce_zero,
    safe_divide,
    fill_nulls_with_zero,
)
from runrate.functions.movements import MOVEMENT_COLUMNS, is_movement
from runrate.functions.periods import month_window, lag_one_month
from runrate.operators import spans
from runrate.operators.accounts import mrr_by_attribute, build_profiles, with_profile
from runrate.operators.activity import build_activity_bitmaps, count_active_customers
from runrate.operators.bridge import movements_by_attribute
from runrate.operators.revenue import align_months
from runrate.operators.skew import join_null_safe


def _with_signup_month(customers: DataFrame) -> DataFrame:
    return customers.where(col("signup_date").isNotNull()).withColumn(
        "month_start", trunc("signup_date", "month")
    )


def monthly_signups(customers: DataFrame) -> DataFrame:
    """Count distinct new customers per signup month and sum CAC over all rows, even duplicates."""
    return (
        _with_signup_month(customers)
        .groupBy("month_start")
        .agg(
            count_distinct("customer_id").alias("new_customers"),
            F.sum("cac").alias("cac_total"),
        )
        .withColumn("cac_per_customer", safe_divide("cac_total", "new_customers"))
    )


def monthly_summary(
    retained_revenue: DataFrame, signups: DataFrame, assumptions: Assumptions
) -> DataFrame:
    """Return revenue, retention, signups, ``ltv`` and ``payback_period`` per reporting month.

    Missing metrics stay null, such as in months with no signups or no active subscriptions.
    """
    margin = float(assumptions.gross_margin)
    return align_months(retained_revenue, signups).withColumns(
        {
            "gross_margin": lit(margin),
            "ltv": lifetime_value(margin, assumptions.fallback_lifetime_months),
            "payback_period": payback_period(margin),
        }
    )


def dimension_kpi(
    revenue: DataFrame, customers: DataFrame, dimension: str, prefix: str
) -> DataFrame:
    """Left-join monthly ``revenue`` by a customer dimension to each group's signups and CAC.

    Signups are dropped for groups with no active subscriptions that month, and a month with no
    activity at all has one row with a null dimension. Signups count customer rows, including
    duplicates. Revenue with a null dimension is kept, but its per-customer metrics are null.
    """
    signups = (
        _with_signup_month(customers)
        .groupBy("month_start", dimension)
        .agg(count("*").alias("new_customers"), F.sum("cac").alias("total_cac"))
    )
    return revenue.join(signups, ["month_start", dimension], "left").select(
        "month_start",
        dimension,
        col("arr").alias(f"{prefix}_arr"),
        when(col(dimension).isNotNull(), col("arpu")).alias(f"{prefix}_arpu"),
        *fill_nulls_with_zero("new_customers", "total_cac"),
        safe_divide("total_cac", "new_customers").alias("cac_per_customer"),
    )


def growth_efficiency(
    movements: DataFrame, signups: DataFrame, window_months: int = 3
) -> DataFrame:
    """Compute growth efficiency over the trailing ``window_months``, including the current month.

    ``quick_ratio`` is MRR gained divided by MRR lost, and ``arr_per_cac`` is net new ARR divided
    by acquisition spend. ``movements`` must have a row for every month.
    """
    trailing_window = month_window().rowsBetween(1 - window_months, 0)
    new, expansion, contraction, churn = map(col, MOVEMENT_COLUMNS)
    gained_mrr = F.sum(new + expansion).over(trailing_window)
    lost_mrr = F.sum(contraction + churn).over(trailing_window)
    return (
        align_months(movements, signups)
        .select(
            "month_start",
            safe_divide(gained_mrr, lost_mrr).alias("quick_ratio"),
            annualize(gained_mrr - lost_mrr).alias("net_new_arr"),
            coalesce_zero(F.sum("cac_total").over(trailing_window)).alias("cac_total"),
        )
        .withColumn("arr_per_cac", safe_divide("net_new_arr", "cac_total"))
    )


def ltv_sensitivity(
    summary: DataFrame,
    margin_percentages: Sequence[int] = (70, 80, 90),
    fallback_lifetimes: Sequence[int] = (36, 60),
) -> DataFrame:
    """Compute LTV and both payback metrics per active month, margin and fallback lifetime."""
    margin = col("gross_margin_pct") / 100

    def explode_values(values: Sequence[int]) -> Column:
        return explode(lit(list(values)).cast("array<bigint>"))

    return (
        summary.where(col("is_active"))
        .withColumn("gross_margin_pct", explode_values(margin_percentages))
        .withColumn("fallback_months", explode_values(fallback_lifetimes))
        .select(
            "month_start",
            "gross_margin_pct",
            "fallback_months",
            lifetime_value(margin, col("fallback_months")).alias("ltv"),
            payback_period(margin).alias("payback_period"),
            margin_payback(margin).alias("margin_payback"),
        )
    )


def channel_unit_economics(
    customers: DataFrame,
    subscriptions: DataFrame,
    events: DataFrame,
    assumptions: Assumptions,
) -> DataFrame:
    """Compute LTV, CAC and their ratio per month and channel, counting each account once."""
    channel = "acquisition_channel"
    group_keys = ["month_start", channel]
    revenue = spans.explode_months(
        mrr_by_attribute(channel, customers, subscriptions, assumptions.as_of)
    )
    revenue = revenue.withColumn("beg_mrr", lag_one_month("mrr", channel))
    activity = build_activity_bitmaps(
        spans.month_spans(subscriptions, assumptions.as_of)
    )
    channel_metrics = count_active_customers(
        with_profile(activity, customers, channel), [channel]
    )
    churn = movements_by_attribute(
        channel, customers, events.where(is_movement("churn"))
    )
    cac = (
        _with_signup_month(build_profiles(customers))
        .groupBy(*group_keys)
        .agg(
            safe_divide(coalesce_zero(F.sum("cac")), count("*")).alias(
                "cac_per_customer"
            )
        )
    )
    churn_rate = when(
        col("beg_mrr") > 0, safe_divide(coalesce_zero("churn_mrr"), "beg_mrr")
    ).otherwise(0.0)
    ltv = lifetime_value(assumptions.gross_margin, assumptions.fallback_lifetime_months)
    for df in (revenue, churn, cac):
        channel_metrics = join_null_safe(channel_metrics, df, group_keys, "left")
    return channel_metrics.withColumns(
        {"arpu": safe_divide("mrr", "active_customers"), "churn_rate": churn_rate}
    ).select(
        *group_keys,
        "arpu",
        "churn_rate",
        ltv.alias("ltv"),
        "cac_per_customer",
        when(col("cac_per_customer") > 0, safe_divide(ltv, "cac_per_customer")).alias(
            "ltv_to_cac"
        ),
    )
