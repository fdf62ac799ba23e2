"""Audits of the MRR event ledger, and a ledger derived from subscriptions."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    ceil,
    coalesce,
    col,
    count_if,
    date_add,
    explode,
    isnull,
    lit,
    to_date,
    trunc,
    when,
)

from runrate.functions.money import coalesce_zero
from runrate.functions.movements import classify_movement
from runrate.operators.accounts import filter_with_customer_id, lookup_profile
from runrate.operators.skew import OrderedGroups, lookup_join
from runrate.operators.spans import live_on, filter_valid_periods
from runrate.sources.scratch import materialize
from runrate.sources.sizing import materialize_unless_small

# Deduplication keeps the row that sorts highest on these columns. Nulls sort lowest.
DEDUP_ORDER_COLUMNS = (
    "recorded_at",
    "delta_mrr",
    "event_date",
    "event_type",
    "customer_id",
)


def derive_ledger(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Derive ledger events from subscriptions alone, up to and including ``as_of``.

    A subscription adds its price on its start date and reverses it the day after its end date. The
    event type depends on the customer's resulting active subscription count, never on the price.
    """
    is_end = col("is_end")
    price = col("price_mrr")
    active_count = col("live")
    entries = (
        filter_valid_periods(subscriptions)
        .dropna(subset=["subscription_id", "price_mrr"])
        .withColumn("is_end", explode(lit([False, True])))
        .select(
            "customer_id",
            "subscription_id",
            is_end,
            when(is_end, date_add("end_date", 1))
            .otherwise(col("start_date"))
            .alias("event_date"),
            when(is_end, -price).otherwise(price).alias("delta_mrr"),
        )
        .where(col("event_date") <= as_of)
    )
    ordered_entries = OrderedGroups.of(
        entries,
        ["customer_id"],
        ["event_date", "is_end", "subscription_id", "delta_mrr"],
    )
    event_type = (
        when(col("entry_no") == 1, "new")
        .when(~is_end & (active_count == 1), "reactivation")
        .when(~is_end, "upgrade")
        .when(active_count == 0, "churn")
        .otherwise("downgrade")
    )
    numbered_entries = ordered_entries.running_sums(
        entry_no=lit(1), live=when(is_end, -1).otherwise(1)
    )
    return numbered_entries.rows.select(
        "customer_id",
        "entry_no",
        "subscription_id",
        "event_date",
        event_type.alias("event_type"),
        "delta_mrr",
    )


def ledger_running_balance(events: DataFrame) -> DataFrame:
    """Number each account's ledger entries in order and compute the running MRR balance."""
    entries = events.select(
        "customer_id", "event_id", "event_date", "delta_mrr"
    ).dropna(subset=["customer_id", "event_date", "delta_mrr"])
    ordered_entries = OrderedGroups.of(
        entries,
        ["customer_id"],
        ["event_date", isnull("event_id"), "event_id", "delta_mrr"],
    )
    return ordered_entries.running_sums(
        entry_no=lit(1), balance="delta_mrr"
    ).rows.select(
        "customer_id", "entry_no", "event_id", "event_date", "delta_mrr", "balance"
    )


def ledger_mismatches(
    subscriptions: DataFrame, events: DataFrame, as_of: date
) -> DataFrame:
    """Return accounts whose ledger balance differs from active subscription MRR on ``as_of``."""
    active_subscriptions = subscriptions.where(live_on(as_of)).select(
        "customer_id", "price_mrr"
    )
    entries = events.where(col("event_date") <= as_of).select(
        "customer_id", "delta_mrr"
    )
    return (
        filter_with_customer_id(
            active_subscriptions.unionByName(entries, allowMissingColumns=True)
        )
        .groupBy("customer_id")
        .agg(
            coalesce_zero(F.sum("price_mrr")).alias("subscription_mrr"),
            coalesce_zero(F.sum("delta_mrr")).alias("ledger_mrr"),
        )
        .withColumn("difference", col("ledger_mrr") - col("subscription_mrr"))
        .where(col("difference") != 0)
    )


def late_event_restatement(events: DataFrame, closing_days: int = 5) -> DataFrame:
    """Split each month's MRR movements into amounts posted before the close and late arrivals.

    A period stays open for the first ``closing_days`` of the next month. Entries with a null
    ``recorded_at`` count as on time.
    """
    month = trunc("event_date", "month")
    abs_delta = F.abs("delta_mrr")
    close_date = date_add(add_months(month, 1), closing_days)
    is_late = coalesce(to_date("recorded_at") >= close_date, lit(False))
    return (
        events.withColumns({"month_start": month, "movement": classify_movement()})
        .dropna(subset=["event_date", "movement"])
        .groupBy("month_start", "movement")
        .agg(
            coalesce_zero(F.sum(when(~is_late, abs_delta))).alias("closed_mrr"),
            coalesce_zero(F.sum(when(is_late, abs_delta))).alias("late_mrr"),
            F.sum(abs_delta).alias("final_mrr"),
            count_if(is_late).alias("late_events"),
        )
    )


def _lower_medians(df: DataFrame, keys: list[str], column: str) -> DataFrame:
    """Compute the exact lower median of ``column`` per group from a cumulative histogram."""
    histogram = materialize(df.groupBy(*keys, column).count())
    median_ranks = histogram.groupBy(*keys).agg(
        ceil(F.sum("count") / 2).alias("middle")
    )
    ranked = OrderedGroups.of(histogram, keys, [column]).running_sums(rank="count").rows
    rank, median_rank = col("rank"), col("middle")
    return (
        lookup_join(
            ranked,
            materialize_unless_small(median_ranks),
            keys,
            keys_from=histogram,
            null_safe=True,
        )
        .where((rank >= median_rank) & (rank - col("count") < median_rank))
        .select(*keys, column)
    )


def ledger_outliers(
    customers: DataFrame, events: DataFrame, factor: int = 50
) -> DataFrame:
    """Return entries over ``factor`` times the median magnitude for their type and segment."""
    group_keys = ["event_type", "segment"]
    amounts = events.where(col("delta_mrr") != 0).select(
        "event_id",
        "customer_id",
        "event_type",
        "delta_mrr",
        F.abs("delta_mrr").alias("size"),
    )
    medians = _lower_medians(
        lookup_profile(amounts, customers, "segment"), group_keys, "size"
    )
    median_lookup = materialize(medians.withColumnRenamed("size", "typical_mrr"))
    # Most entries are below even the lowest threshold, so filter them out before joining again.
    min_threshold = median_lookup.agg(F.min("typical_mrr") * factor).first()[0]
    candidates = lookup_profile(
        amounts.where(col("size") > min_threshold), customers, "segment"
    )
    return (
        lookup_join(candidates, median_lookup, group_keys, null_safe=True)
        .where(col("size") > col("typical_mrr") * factor)
        .select("event_id", "customer_id", *group_keys, "delta_mrr", "typical_mrr")
    )
