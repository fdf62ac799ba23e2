"""Signup cohort analysis: revenue retention, logo retention and return on acquisition cost."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_repeat,
    col,
    collect_list,
    count,
    greatest,
    isnotnull,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from runrate.assumptions import Assumptions
from runrate.functions.money import coalesce_zero, safe_divide, fill_nulls_with_zero
from runrate.functions.periods import month_number, month_of, month_start
from runrate.functions.windows import cumulative_frame
from runrate.operators import spans
from runrate.operators.accounts import filter_with_customer_id, build_profiles
from runrate.operators.activity import build_activity_bitmaps, count_active_customers
from runrate.operators.revenue import weighted_mrr
from runrate.operators.skew import lookup_join

CHANNEL_COLUMN = "acquisition_channel"
CHANNEL_COHORT_KEYS = ("cohort_month", CHANNEL_COLUMN)
AGE_COLUMN = "months_since_signup"

# Each bisection step adds one bit of precision, and a double has a 52-bit mantissa.
BISECTION_STEPS = 52


def _with_cohort_age(df: DataFrame) -> DataFrame:
    age = month_number("month_start") - col("cohort")
    return df.withColumns(
        {"cohort_month": month_start("cohort"), AGE_COLUMN: age.cast("long")}
    )


def _build_cohort_spans(
    members: DataFrame, subscriptions: DataFrame, as_of: date
) -> DataFrame:
    """Return members' subscriptions as month spans starting no earlier than their ``cohort``."""
    active_spans = filter_with_customer_id(spans.priced_spans(subscriptions, as_of))
    joined = lookup_join(active_spans, members, ["customer_id"], "inner")
    return spans.with_span(joined, greatest("start", "cohort"), col("stop"))


def _get_cohort_members(
    customers: DataFrame, as_of: date, *attributes: str
) -> DataFrame:
    """Return one row per account signed up by the as-of month, with its ``cohort`` month number."""
    return (
        build_profiles(customers, ["signup_date", *attributes])
        .select("customer_id", month_number("signup_date").alias("cohort"), *attributes)
        .where(col("cohort") <= month_of(as_of))
    )


def _build_membership_spans(members: DataFrame, as_of: date) -> DataFrame:
    """Build spans from signup through the as-of month, so ages with no activity still get a row."""
    return spans.with_span(members, col("cohort"), lit(month_of(as_of) + 1))


def _value_at_age(age: int, column: str) -> Column:
    return F.max(when(col(AGE_COLUMN) == age, col(column)))


def retention_cohorts(
    customers: DataFrame, subscriptions: DataFrame, as_of: date
) -> DataFrame:
    """Compute each signup cohort's MRR by age, relative to its MRR in the signup month.

    Revenue is counted once per customer row and then attributed to the cohort of each of those
    rows, so an account listed twice counts four times. This fan-out is applied as a weight to
    avoid a self-join of the duplicates. Ages with no active subscriptions are omitted.
    """
    rows_per_customer = F.sum("count").over(Window.partitionBy("customer_id"))
    members = (
        filter_with_customer_id(customers)
        .groupBy("customer_id", month_number("signup_date").alias("cohort"))
        .count()
        .withColumn("count", col("count").cast("decimal(19,0)") * rows_per_customer)
        .where(isnotnull("cohort"))
    )
    monthly_mrr = weighted_mrr(
        _build_cohort_spans(members, subscriptions, as_of), ["cohort"]
    )
    baseline = _value_at_age(0, "mrr").over(Window.partitionBy("cohort"))
    return (
        _with_cohort_age(monthly_mrr)
        .withColumns({"cohort_mrr": col("mrr"), "beg_cohort_mrr": baseline})
        .select("cohort_month", AGE_COLUMN, "cohort_mrr", "beg_cohort_mrr")
        .withColumn("retention_rate", safe_divide("cohort_mrr", "beg_cohort_mrr"))
    )


def logo_cohorts(
    customers: DataFrame, subscriptions: DataFrame, as_of: date
) -> DataFrame:
    """Compute the share of each signup cohort's accounts active at each age, including zeros."""
    members = _get_cohort_members(customers, as_of)
    cohort_sizes = members.groupBy("cohort").agg(count("*").alias("cohort_size"))
    activity = build_activity_bitmaps(spans.month_spans(subscriptions, as_of)).join(
        members, "customer_id"
    )
    cohort_months = spans.explode_months(
        _build_membership_spans(cohort_sizes, as_of)
    ).join(
        count_active_customers(activity, ["cohort"]), ["cohort", "month_start"], "left"
    )
    return _with_cohort_age(cohort_months).select(
        "cohort_month",
        AGE_COLUMN,
        "cohort_size",
        *fill_nulls_with_zero("active_customers"),
        safe_divide(coalesce_zero("active_customers"), "cohort_size").alias(
            "retention_rate"
        ),
    )


def channel_cohorts(
    customers: DataFrame, subscriptions: DataFrame, as_of: date
) -> DataFrame:
    """Compute ``cohort_size``, ``cac_total`` and ``mrr`` for every cohort, channel and age."""
    members = _get_cohort_members(customers, as_of, CHANNEL_COLUMN, "cac")
    cohort_totals = members.groupBy("cohort", CHANNEL_COLUMN).agg(
        count("*").alias("accounts"), F.sum("cac").alias("cost")
    )
    revenue_spans = _build_cohort_spans(members.drop("cac"), subscriptions, as_of)
    monthly_totals = spans.monthly_sums(
        _build_membership_spans(cohort_totals, as_of).unionByName(
            revenue_spans, allowMissingColumns=True
        ),
        ["cohort", CHANNEL_COLUMN],
        cohort_size="accounts",
        cac_total="cost",
        mrr="price_mrr",
    )
    return _with_cohort_age(monthly_totals).select(
        *CHANNEL_COHORT_KEYS, AGE_COLUMN, "cohort_size", "cac_total", "mrr"
    )


def channel_cohort_matrix(
    customers: DataFrame,
    subscriptions: DataFrame,
    as_of: date,
    ages: Sequence[int] = (1, 3, 6, 12, 24),
) -> DataFrame:
    """Compute the share of signup-month MRR retained at each of ``ages``, by cohort and channel."""
    base_mrr = _value_at_age(0, "mrr")
    retention_rates = [
        when(base_mrr > 0, safe_divide(_value_at_age(age, "mrr"), base_mrr)).alias(
            f"m{age}"
        )
        for age in ages
    ]
    return (
        channel_cohorts(customers, subscriptions, as_of)
        .groupBy(*CHANNEL_COHORT_KEYS, "cohort_size")
        .agg(base_mrr.alias("base_mrr"), *retention_rates)
    )


def _cohort_margins(
    customers: DataFrame, subscriptions: DataFrame, assumptions: Assumptions
) -> DataFrame:
    cohort_months = channel_cohorts(customers, subscriptions, assumptions.as_of)
    return cohort_months.withColumn(
        "margin", col("mrr") * lit(assumptions.exact_margin)
    )


def cohort_payback(
    customers: DataFrame, subscriptions: DataFrame, assumptions: Assumptions
) -> DataFrame:
    """Find the first age at which cumulative margin covers CAC, per cohort and channel."""
    cumulative_margin = F.sum("margin").over(
        cumulative_frame(Window.partitionBy(*CHANNEL_COHORT_KEYS).orderBy(AGE_COLUMN))
    )
    return (
        _cohort_margins(customers, subscriptions, assumptions)
        # Comparing these high-precision decimals directly would reduce the margin to whole cents.
        .withColumn("surplus", cumulative_margin - col("cac_total"))
        .groupBy(*CHANNEL_COHORT_KEYS, "cac_total")
        .agg(
            F.sum("margin").alias("margin_to_date"),
            F.min(when(col("surplus") >= 0, col(AGE_COLUMN))).alias("payback_age"),
        )
    )


def _solve_irr_factor(cash_flows: Column) -> Column:
    """Solve ``sum(share / x ** months) = 1`` for x by bisection, given positive ``cash_flows``.

    At the largest x for which a single term equals 1, the sum is at least 1. At twice that x
    the terms are at most 1/2, 1/4 and so on, so these two values bracket the root.
    """

    def present_value(factor: Column) -> Column:
        return aggregate(
            cash_flows,
            lit(0.0),
            lambda acc, flow: acc + flow.share * F.pow(factor, -flow.months),
        )

    def bisect_interval(bounds: Column, _: Column) -> Column:
        width = bounds.width / 2
        midpoint = bounds.low + width
        low = when(present_value(midpoint) >= 1, midpoint).otherwise(bounds.low)
        return struct(low.alias("low"), width.alias("width"))

    lower_bound = array_max(
        transform(cash_flows, lambda flow: F.pow(flow.share, 1 / flow.months))
    )
    initial_bounds = struct(lower_bound.alias("low"), lower_bound.alias("width"))
    return aggregate(
        array_repeat(lit(0), BISECTION_STEPS), initial_bounds, bisect_interval
    ).low


def cohort_irr(
    customers: DataFrame, subscriptions: DataFrame, assumptions: Assumptions
) -> DataFrame:
    """Compute one plus the monthly internal rate of return (IRR) to date, per cohort and channel.

    CAC is paid up front and each month's margin, if positive, is received at month end.
    Groups with no CAC or no positive margin have an undefined IRR and are omitted.
    """
    cash_flow = struct(
        (col(AGE_COLUMN) + 1).alias("months"),
        safe_divide("margin", "cac_total").alias("share"),
    )
    return (
        _cohort_margins(customers, subscriptions, assumptions)
        .where((col("cac_total") > 0) & (col("margin") > 0))
        .groupBy(*CHANNEL_COHORT_KEYS, "cac_total")
        # The collected list stays small: at most one cash flow per month of cohort age.
        .agg(sort_array(collect_list(cash_flow)).alias("flows"))
        .select(
            *CHANNEL_COHORT_KEYS,
            "cac_total",
            _solve_irr_factor(col("flows")).alias("return_factor"),
        )
    )
