"""Approximate distinct customer counts over any set of months, from monthly HyperLogLog sketches."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    trunc,
)

from runrate.functions.periods import month_start
from runrate.operators import spans
from runrate.operators.accounts import filter_with_customer_id

# 2**14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
REGISTER_BITS = 14


def monthly_customer_sketches(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Build one ``sketch`` of active customers per month. Only sketches are shuffled, never IDs."""
    return (
        spans.explode_periods(
            spans.month_spans(filter_with_customer_id(subscriptions), as_of)
        )
        .groupBy("period")
        .agg(hll_sketch_agg("customer_id", REGISTER_BITS).alias("sketch"))
        .select(month_start("period").alias("month_start"), "sketch")
    )


def estimate_active_customers(
    sketches: DataFrame, grains: Sequence[str] = ("month", "quarter", "year")
) -> DataFrame:
    """Estimate the number of customers active in at least one month of each calendar period."""
    periods = [
        struct(
            lit(grain).alias("grain"), trunc("month_start", grain).alias("period_start")
        )
        for grain in grains
    ]
    return (
        sketches.select(inline(array(*periods)), "sketch")
        .groupBy("grain", "period_start")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("active_customers"))
    )
