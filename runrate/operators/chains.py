"""Resolve chains of renewals and price changes to their original subscription."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    date_from_unix_date,
    inline,
    lit,
    sort_array,
    struct,
    unix_date,
    zip_with,
)

from runrate.functions.shipping import register_pickle_by_value
from runrate.operators.skew import lookup_join
from runrate.operators.spans import filter_valid_periods
from runrate.sources.scratch import materialize

register_pickle_by_value(__name__)


def trace_origins(first_days: pa.Array, last_days: pa.Array) -> pa.Array:
    """Return each link's depth and the position of its chain's root within the account's links.

    Each account's links must have distinct last days and be sorted by them. A link's predecessor is
    the link that ends the day before it starts. Pointer doubling resolves a whole batch of accounts
    in O(log n) passes, where n is the length of the longest chain.
    """
    lengths = last_days.value_lengths().to_numpy()
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    account_idx = np.repeat(np.arange(len(lengths), dtype=np.int64), lengths)
    end_keys = (account_idx << 33) + last_days.flatten().to_numpy()
    predecessor_keys = (account_idx << 33) + first_days.flatten().to_numpy() - 1
    candidate_idx = np.searchsorted(end_keys, predecessor_keys)
    has_predecessor = end_keys[candidate_idx] == predecessor_keys
    origin_idx = np.where(has_predecessor, candidate_idx, np.arange(len(end_keys)))
    depth = has_predecessor.astype(np.int64)
    while has_predecessor[origin_idx].any():
        depth = depth + depth[origin_idx]
        origin_idx = origin_idx[origin_idx]
    position = (origin_idx - offsets[account_idx]).astype(np.int32)
    traces = pa.StructArray.from_arrays([position, depth], ["position", "depth"])
    return pa.ListArray.from_arrays(offsets.astype(np.int32), traces)


def _dedupe_periods(subscriptions: DataFrame) -> DataFrame:
    """Deduplicate by subscription ID, dropping incomplete rows and IDs with conflicting rows."""
    value_cols = ("customer_id", "start_date", "end_date", "price_mrr")
    is_consistent = count("end_date").isin(0, count("*"))
    for name in value_cols:
        is_consistent &= F.min(name).eqNullSafe(F.max(name))
    return (
        filter_valid_periods(subscriptions)
        .dropna(subset=["subscription_id", "price_mrr"])
        .groupBy("subscription_id")
        .agg(
            *[F.min(name).alias(name) for name in value_cols],
            is_consistent.alias("agree")
        )
        .where("agree")
        .drop("agree")
    )


def _resolve_chain_origins(periods: DataFrame) -> DataFrame:
    """Build a lookup table of chain ``origin`` and ``depth``, keyed by account and ``start_date``.

    Only one of an account's rows ending on a given day can be a predecessor, so it has at most
    one link per calendar day, regardless of its subscription count.
    """
    preferred_row = F.min(
        struct(-col("price_mrr"), "subscription_id", "start_date", "price_mrr")
    )
    links = (
        periods.where(col("end_date").isNotNull())
        .groupBy("customer_id", unix_date("end_date").alias("last_day"))
        .agg(preferred_row.alias("row"))
    )
    link = struct("last_day", unix_date("row.start_date").alias("first_day"), "row")
    trace_udf = arrow_udf(trace_origins, "array<struct<position: int, depth: bigint>>")
    successors = zip_with(
        "links",
        "traces",
        lambda predecessor, trace: struct(
            date_from_unix_date(predecessor.last_day + 1).alias("start_date"),
            col("links")[trace.position].row.alias("origin"),
            (trace.depth + 1).alias("depth"),
        ),
    )
    return (
        links.groupBy("customer_id")
        .agg(sort_array(collect_list(link)).alias("links"))
        .withColumn("traces", trace_udf("links.first_day", "links.last_day"))
        .select("customer_id", inline(successors))
    )


def renewal_chains(subscriptions: DataFrame) -> DataFrame:
    """Map each subscription to the first subscription in its renewal chain, at any depth.

    A row's predecessor is the same customer's row that ends the day before it starts. Ties are
    broken by highest price, then by smallest subscription ID.
    """
    periods = materialize(_dedupe_periods(subscriptions))
    return lookup_join(
        periods, _resolve_chain_origins(periods), ["customer_id", "start_date"]
    ).select(
        "subscription_id",
        coalesce("origin.subscription_id", "subscription_id").alias("origin_id"),
        coalesce("depth", lit(0)).alias("depth"),
        coalesce("origin.start_date", "start_date").alias("origin_start"),
        (col("price_mrr") - coalesce("origin.price_mrr", "price_mrr")).alias(
            "price_change"
        ),
    )
