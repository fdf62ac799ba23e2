"""Account-level attributes, MRR history and lifetime value to date."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
    when,
)

from runrate.assumptions import Assumptions
from runrate.functions.money import coalesce_zero, fill_nulls_with_zero
from runrate.functions.periods import month_of, month_start
from runrate.functions.windows import preceding_frame
from runrate.operators import spans
from runrate.operators.skew import lookup_join

ATTRIBUTES = ("signup_date", "segment", "acquisition_channel", "cac")


def filter_with_customer_id(df: DataFrame) -> DataFrame:
    """Return the rows with a non-null ``customer_id``."""
    return df.where(isnotnull("customer_id"))


def build_profiles(
    customers: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Return one row per account with the minimum non-null value of each attribute."""
    min_exprs = [F.min(name).alias(name) for name in attributes]
    return filter_with_customer_id(customers).groupBy("customer_id").agg(*min_exprs)


def with_profile(
    df: DataFrame, customers: DataFrame, *attributes: str, tasks: int | None = None
) -> DataFrame:
    """Join account attributes to rows already aggregated by account and period.

    If ``df`` is partitioned by account, pass its partition count as ``tasks`` to avoid
    reshuffling it.
    """
    profiles = build_profiles(customers, attributes)
    if tasks:
        profiles = profiles.repartition(tasks, "customer_id")
    return df.join(profiles, "customer_id", "left")


def lookup_profile(df: DataFrame, customers: DataFrame, *attributes: str) -> DataFrame:
    """Join account attributes to raw rows, which may be heavily skewed on ``customer_id``."""
    return lookup_join(df, build_profiles(customers, attributes), ["customer_id"])


def mrr_by_attribute(
    attribute: str, customers: DataFrame, subscriptions: DataFrame, as_of: date
) -> DataFrame:
    """Return runs of total ``mrr`` grouped by ``attribute``, counting each account once."""
    active_spans = filter_with_customer_id(spans.priced_spans(subscriptions, as_of))
    span_totals = spans.sum_prices_by_span(
        lookup_profile(active_spans, customers, attribute), [attribute]
    )
    return spans.spans_to_runs(span_totals, [attribute], mrr="price_mrr")


def dedupe_customers(customers: DataFrame) -> DataFrame:
    """Deduplicate to one row per account, since duplicates fan out joins and inflate revenue.

    An account's rows are ordered by their attributes, nulls last, and each attribute takes its
    first non-null value. ``conflicting`` flags accounts whose rows have different non-null values.
    """
    first_non_null_exprs, sort_keys = [], []
    for name in ATTRIBUTES:
        first_non_null = F.min(when(isnotnull(name), struct(*sort_keys, name)))
        first_non_null_exprs.append(first_non_null[name].alias(name))
        sort_keys += [isnull(name), col(name)]
    has_conflict = reduce(
        or_, [~F.min(name).eqNullSafe(F.max(name)) for name in ATTRIBUTES]
    )
    return (
        filter_with_customer_id(customers)
        .groupBy("customer_id")
        .agg(
            *first_non_null_exprs,
            count("*").alias("source_rows"),
            has_conflict.alias("conflicting"),
        )
    )


def mrr_runs(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Return each account's ``mrr`` as runs of months, including gaps between subscriptions."""
    active_spans = spans.month_spans(filter_with_customer_id(subscriptions), as_of)
    return spans.spans_to_runs(active_spans, ["customer_id"], mrr="price_mrr")


def active_runs(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Return the runs in which an account has an active subscription, regardless of price."""
    return mrr_runs(subscriptions, as_of).where(col("live") > 0).drop("live")


def paying_runs(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Return the runs in which an account's MRR is positive."""
    return mrr_runs(subscriptions, as_of).where(col("mrr") > 0).drop("live")


def classify_mrr_changes(runs: DataFrame, as_of: date) -> DataFrame:
    """Return the runs where an account's ``mrr`` changes, adding ``beg_mrr`` and ``movement``."""
    timeline_window = spans.timeline_window("customer_id")
    beg_mrr, end_mrr = col("beg_mrr"), col("mrr")
    starts_paying = (beg_mrr <= 0) & (end_mrr > 0)
    movement = (
        when(starts_paying & col("paid_before"), "reactivation")
        .when(starts_paying, "new")
        .when((beg_mrr > 0) & (end_mrr <= 0), "churn")
        .when(end_mrr > beg_mrr, "expansion")
        .otherwise("contraction")
    )
    return (
        runs.withColumns(
            {
                "beg_mrr": coalesce_zero(lag(end_mrr).over(timeline_window)),
                "paid_before": bool_or(end_mrr > 0).over(
                    preceding_frame(timeline_window)
                ),
            }
        )
        .where((beg_mrr != end_mrr) & (col("start") <= month_of(as_of)))
        .withColumn("movement", movement)
    )


def customer_mrr_movements(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Return every change in an account's month-end MRR, classified by movement type.

    Changes are derived directly from subscriptions, so unlike ledger movements they always sum
    to the change in total MRR.
    """
    return classify_mrr_changes(mrr_runs(subscriptions, as_of), as_of).select(
        "customer_id",
        month_start("start").alias("month_start"),
        "beg_mrr",
        col("mrr").alias("end_mrr"),
        "movement",
    )


def customer_value(
    customers: DataFrame, subscriptions: DataFrame, assumptions: Assumptions
) -> DataFrame:
    """Return tenure, revenue to date and margin net of CAC for each account in either table."""
    run_months = col("stop") - col("start")
    is_current = col("stop") > month_of(assumptions.as_of)
    account_revenue = (
        active_runs(subscriptions, assumptions.as_of)
        .groupBy("customer_id")
        .agg(
            month_start(F.min("start")).alias("first_month"),
            month_start(F.max("stop") - 1).alias("last_month"),
            F.sum(run_months).alias("active_months"),
            F.sum(col("mrr") * run_months).alias("revenue"),
            F.sum(when(is_current, col("mrr"))).alias("current_mrr"),
        )
    )
    all_accounts = build_profiles(
        customers.unionByName(subscriptions, allowMissingColumns=True), ["cac"]
    )
    return all_accounts.join(account_revenue, "customer_id", "left").select(
        "customer_id",
        "first_month",
        "last_month",
        *fill_nulls_with_zero("active_months", "revenue", "current_mrr"),
        "cac",
        (
            coalesce_zero("revenue") * lit(assumptions.exact_margin)
            - coalesce_zero("cac")
        ).alias("net_value"),
    )
