"""Datasets for the dashboard panels. All inputs have one row per month."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from runrate.assumptions import Assumptions
from runrate.functions.money import safe_divide
from runrate.functions.periods import lag_one_month


def arr_waterfall(bridge: DataFrame) -> DataFrame:
    """Unpivot each month of the ARR bridge into six waterfall steps.

    Losses are negative, and the closing step does not add to the running total.
    """
    steps = {
        "opening": col("beg_arr"),
        "new": col("new_arr"),
        "expansion": col("expansion_arr"),
        "contraction": -col("contraction_arr"),
        "churn": -col("churn_arr"),
        "closing": col("end_arr"),
    }
    rows, running_total = [], lit(0)
    for step_order, (step, amount) in enumerate(steps.items(), start=1):
        if step != "closing":
            running_total += amount
        rows.append(
            struct(
                lit(step_order).cast("long").alias("step_order"),
                lit(step).alias("step"),
                amount.alias("amount"),
                running_total.alias("running_total"),
            )
        )
    return bridge.select("month_start", inline(array(*rows)))


def retention_trend(retention: DataFrame) -> DataFrame:
    """Return net and gross retention with their month-over-month changes."""
    rates = ("nrr", "grr")
    changes = [
        (col(rate) - lag_one_month(rate)).alias(f"{rate}_change") for rate in rates
    ]
    return retention.select("month_start", *rates, *changes)


def revenue_trend(revenue: DataFrame) -> DataFrame:
    """Return MRR and ARR with their month-over-month growth rate as a fraction."""
    previous_mrr = lag_one_month("mrr")
    growth = safe_divide(col("mrr") - previous_mrr, previous_mrr)
    return revenue.select("month_start", "mrr", "arr", growth.alias("growth_rate"))


def kpi_health(summary: DataFrame, assumptions: Assumptions) -> DataFrame:
    """Return the headline KPIs with health flags. A flag is null when its metric is null."""
    return summary.select(
        "month_start",
        "arr",
        "nrr",
        "cac_per_customer",
        "ltv",
        "arpu",
        "payback_period",
        (col("nrr") > assumptions.healthy_nrr).alias("nrr_ok"),
        (col("payback_period") <= assumptions.healthy_payback_months).alias(
            "payback_ok"
        ),
    )
