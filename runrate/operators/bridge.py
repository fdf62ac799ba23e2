"""Monthly ledger movements and the bridge from opening to closing revenue.

Balances come from subscriptions and movements from the ledger, so they are not guaranteed to
reconcile. :func:`bridge_reconciliation` reports the discrepancy.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnotnull, trunc

from runrate.functions.columns import alias_columns, sum_columns
from runrate.functions.money import annualize, coalesce_zero, fill_nulls_with_zero
from runrate.functions.movements import (
    MOVEMENT_COLUMNS,
    MOVEMENTS,
    movement_amounts,
    classify_movement,
)
from runrate.functions.periods import lag_one_month
from runrate.operators.accounts import filter_with_customer_id, lookup_profile
from runrate.operators.revenue import align_months


def classify_movements(events: DataFrame) -> DataFrame:
    """Return each ledger event with its new, expansion, contraction and churn amounts."""
    return events.withColumn("movement", classify_movement()).select(
        "event_id",
        "customer_id",
        trunc("event_date", "month").alias("month_start"),
        "event_type",
        "delta_mrr",
        *alias_columns(movement_amounts()),
    )


def movement_totals(events: DataFrame, *keys: str) -> DataFrame:
    """Aggregate ``delta_mrr`` and ``event_count`` by month, ``keys`` and ``movement``.

    Supports both batch and streaming DataFrames.
    """
    month = trunc("event_date", "month")
    movement = classify_movement()
    return (
        events.where(isnotnull("event_date"))
        .groupBy(month.alias("month_start"), *keys, movement.alias("movement"))
        .agg(*sum_columns("delta_mrr"), count("*").alias("event_count"))
    )


def pivot_movements(totals: DataFrame, *keys: str) -> DataFrame:
    """Pivot :func:`movement_totals` to a row per month and ``keys``, with a column per movement."""
    return (
        totals.withColumns(movement_amounts())
        .groupBy("month_start", *keys)
        .agg(*sum_columns(*MOVEMENT_COLUMNS, "delta_mrr", "event_count"))
    )


def monthly_movements(events: DataFrame, *keys: str) -> DataFrame:
    """Return the four movements, net ``delta_mrr`` and ``event_count`` per month with events."""
    return pivot_movements(movement_totals(events, *keys), *keys)


def movements_by_attribute(
    attribute: str, customers: DataFrame, events: DataFrame
) -> DataFrame:
    """Aggregate movements by month and an account attribute."""
    account_events = filter_with_customer_id(events).select(
        "customer_id", "event_date", "event_type", "delta_mrr"
    )
    return monthly_movements(
        lookup_profile(account_events, customers, attribute), attribute
    )


def mrr_change(spine: DataFrame, movements: DataFrame) -> DataFrame:
    """Return the four MRR movements for every reporting month, filling missing values with 0."""
    return align_months(spine, movements).select(
        "month_start", *fill_nulls_with_zero(*MOVEMENT_COLUMNS)
    )


def _annualized_movements() -> list[Column]:
    return alias_columns(
        {f"{name}_arr": annualize(coalesce_zero(f"{name}_mrr")) for name in MOVEMENTS}
    )


def arr_change(mrr_changes: DataFrame) -> DataFrame:
    """Annualize the output of :func:`mrr_change`."""
    return mrr_changes.select("month_start", *_annualized_movements())


def arr_revenue_bridge(revenue: DataFrame, movements: DataFrame) -> DataFrame:
    """Return opening ARR, annualized movements and closing ARR for each month in ``revenue``.

    A month without revenue has a null ``end_arr``, and the next month's ``beg_arr`` is 0.
    """
    return align_months(revenue, movements).select(
        "month_start",
        coalesce_zero(lag_one_month("arr")).alias("beg_arr"),
        *_annualized_movements(),
        col("arr").alias("end_arr"),
    )


def bridge_reconciliation(revenue: DataFrame, movements: DataFrame) -> DataFrame:
    """Compute the monthly ``gap`` between the change in MRR and the net ledger movement.

    ``ignored_mrr`` is the signed sum of unclassified events. Check it first when debugging a gap.
    """
    new, expansion, contraction, churn = map(col, MOVEMENT_COLUMNS)
    ledger_net = coalesce_zero(new + expansion - contraction - churn)
    return (
        align_months(revenue, movements)
        .select(
            "month_start",
            coalesce_zero(lag_one_month("mrr")).alias("beg_mrr"),
            coalesce_zero("mrr").alias("end_mrr"),
            ledger_net.alias("ledger_net"),
            (coalesce_zero("delta_mrr") - ledger_net).alias("ignored_mrr"),
        )
        .withColumn("gap", col("end_mrr") - col("beg_mrr") - col("ledger_net"))
    )
