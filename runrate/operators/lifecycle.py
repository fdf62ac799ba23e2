"""Subscription lifecycle at daily grain: activation, service spells, overlaps and renewals.

Rows are pre-aggregated per account and day, so window partition size is bounded by the number
of days rather than the number of subscriptions, and no pairwise comparison is needed.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    date_sub,
    datediff,
    explode,
    isnull,
    lit,
    median,
    nullif,
    to_date,
    trunc,
    unix_date,
    when,
)

from runrate.functions.money import annualize, coalesce_zero
from runrate.functions.windows import preceding_frame, cumulative_frame
from runrate.operators.accounts import filter_with_customer_id, build_profiles
from runrate.operators.skew import lookup_join
from runrate.operators.spans import filter_valid_periods
from runrate.sources.scratch import materialize

# Sentinel end day for open-ended subscriptions, later than any valid date.
OPEN_END_DAY = 2**31 - 1


def _with_day_ranges(subscriptions: DataFrame) -> DataFrame:
    last_day = coalesce(unix_date("end_date"), lit(OPEN_END_DAY))
    return filter_valid_periods(subscriptions).withColumns(
        {"first_day": unix_date("start_date"), "last_day": last_day}
    )


def customer_spells(subscriptions: DataFrame) -> DataFrame:
    """Merge each account's subscriptions into continuous spells, with the gap days before each."""
    customer_window = Window.partitionBy("customer_id").orderBy("first_day")
    previous_max_end = (
        F.max("last_day").over(preceding_frame(customer_window)).cast("long")
    )
    gap = col("gap")
    return (
        _with_day_ranges(subscriptions)
        .groupBy("customer_id", "first_day")
        .agg(F.max("last_day").alias("last_day"), count("*").alias("rows"))
        .withColumn("gap", col("first_day") - previous_max_end - 1)
        .withColumn(
            "spell_no",
            1 + count(when(gap > 0, True)).over(cumulative_frame(customer_window)),
        )
        .groupBy("customer_id", "spell_no")
        .agg(
            date_from_unix_date(F.min("first_day")).alias("spell_start"),
            date_from_unix_date(nullif(F.max("last_day"), lit(OPEN_END_DAY))).alias(
                "spell_end"
            ),
            F.sum("rows").alias("row_count"),
            F.max(when(gap > 0, gap)).alias("gap_days"),
        )
    )


def overlapping_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Return subscriptions that overlap others of the same customer and plan, with overlap counts.

    A row's overlap count is the number of rows started by its last day, minus those ended before
    its first day, minus one for itself. Both are cumulative counts over the group's days.
    """
    group_keys = ["customer_id", "plan"]
    intervals = _with_day_ranges(subscriptions).where(col("plan").isNotNull())
    is_end = col("is_end")
    day_window = Window.partitionBy(*group_keys).orderBy("day")
    concurrent_count = col("started") - col("ended")
    cumulative_counts = materialize(
        intervals.withColumn("is_end", explode(lit([False, True])))
        .groupBy(
            *group_keys,
            when(is_end, col("last_day")).otherwise(col("first_day")).alias("day"),
        )
        .agg(count_if(~is_end).alias("starts"), count_if(is_end).alias("ends"))
        .select(
            *group_keys,
            "day",
            F.sum("starts").over(cumulative_frame(day_window)).alias("started"),
            coalesce_zero(F.sum("ends").over(preceding_frame(day_window))).alias(
                "ended"
            ),
        )
        # Most groups have no concurrent subscriptions, so filter them out before the joins.
        .withColumn(
            "most_at_once",
            F.max(concurrent_count).over(Window.partitionBy(*group_keys)),
        )
        .where(col("most_at_once") > 1)
    )

    def with_count(df: DataFrame, count_column: str, day_column: str) -> DataFrame:
        count_lookup = cumulative_counts.select(
            *group_keys, col("day").alias(day_column), count_column
        )
        return lookup_join(
            df, count_lookup, [*group_keys, day_column], "inner", keys_from=intervals
        )

    return (
        with_count(with_count(intervals, "ended", "first_day"), "started", "last_day")
        .withColumn("overlap_count", concurrent_count - 1)
        .where("overlap_count > 0")
        .select(
            "subscription_id", *group_keys, "start_date", "end_date", "overlap_count"
        )
    )


def renewal_schedule(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Aggregate current ARR by expiry month and plan, with the unrenewed portion as at-risk ARR.

    A subscription counts as renewed if its customer has another that starts the day after it ends.
    """
    expiring = (
        subscriptions.where(
            (to_date("start_date") <= as_of) & (col("end_date") >= as_of)
        )
        .groupBy("customer_id", "end_date", "plan")
        .agg(count("*").alias("rows"), annualize(F.sum("price_mrr")).alias("arr"))
    )
    renewals = (
        filter_with_customer_id(subscriptions)
        .where(col("start_date") > as_of)
        .groupBy("customer_id", date_sub("start_date", 1).alias("end_date"))
        .agg(count("*").alias("follow_ups"))
    )
    return (
        expiring.join(renewals, ["customer_id", "end_date"], "left")
        .groupBy(trunc("end_date", "month").alias("end_month"), "plan")
        .agg(
            F.sum("rows").alias("expiring_rows"),
            count_distinct("customer_id").alias("expiring_customers"),
            coalesce_zero(F.sum("arr")).alias("expiring_arr"),
            coalesce_zero(F.sum(when(isnull("follow_ups"), col("arr")))).alias(
                "at_risk_arr"
            ),
        )
    )


def signup_activation(
    customers: DataFrame, subscriptions: DataFrame, as_of: date, window_days: int = 30
) -> DataFrame:
    """Compute activations, time to activation and unactivated CAC per signup month and channel."""
    activations = (
        filter_valid_periods(subscriptions)
        .where((col("price_mrr") > 0) & (col("start_date") <= as_of))
        .groupBy("customer_id")
        .agg(F.min("start_date").alias("activation"))
    )
    elapsed_days = datediff("activation", "signup_date")
    days_to_activation = when(elapsed_days < 0, 0).otherwise(elapsed_days)
    return (
        build_profiles(customers)
        .where(col("signup_date").isNotNull())
        .join(activations, "customer_id", "left")
        .groupBy(
            trunc("signup_date", "month").alias("cohort_month"), "acquisition_channel"
        )
        .agg(
            count("*").alias("signups"),
            count(days_to_activation).alias("activated"),
            count_if(days_to_activation <= window_days).alias(
                f"activated_{window_days}d"
            ),
            # The median buffers one counter per distinct day count, not one value per account.
            median(days_to_activation).alias("median_wait"),
            coalesce_zero(F.sum(when(days_to_activation.isNull(), col("cac")))).alias(
                "unactivated_cac"
            ),
        )
    )
