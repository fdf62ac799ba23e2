"""Revenue concentration across accounts: top customers, quantiles and inequality metrics."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    percentile_approx,
    row_number,
)

from runrate.functions.money import safe_divide
from runrate.functions.periods import month_start
from runrate.operators import spans
from runrate.operators.accounts import paying_runs, with_profile
from runrate.operators.revenue import align_months
from runrate.operators.skew import OrderedGroups, join_null_safe
from runrate.sources.scratch import materialize
from runrate.sources.sizing import repartition_for_fanout


def top_customers(
    customers: DataFrame, subscriptions: DataFrame, as_of: date, top_n: int = 10
) -> DataFrame:
    """Return the top accounts per month and segment, with their share of the group's paying MRR."""

    def filter_top_n(df: DataFrame, *keys: str) -> DataFrame:
        # Spark also applies this limit before the shuffle, which avoids skew from large groups.
        rank_window = Window.partitionBy(*keys).orderBy(desc("mrr"), "customer_id")
        return df.withColumn("place", row_number().over(rank_window)).where(
            col("place") <= top_n
        )

    runs = with_profile(paying_runs(subscriptions, as_of), customers, "segment")
    totals = spans.monthly_sums(runs, ["segment"], total="mrr")
    # Prune early: a run outside the top N for its exact span cannot be in any month's top N.
    top_runs = filter_top_n(runs, "segment", "start", "stop")
    candidates = spans.explode_months(repartition_for_fanout(top_runs, "start", "stop"))
    group_keys = ["month_start", "segment"]
    return join_null_safe(
        filter_top_n(candidates, *group_keys), totals, group_keys, "inner"
    ).select(
        *group_keys,
        col("place").cast("long"),
        "customer_id",
        "mrr",
        safe_divide("mrr", "total").alias("mrr_share"),
    )


def revenue_concentration(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Compute the monthly HHI, Gini index and MRR share of the top 1% and 10% of paying accounts.

    Accounts are grouped by MRR, and ranks are derived from cumulative counts over the distinct
    amounts. All four metrics are exact.
    """
    runs = paying_runs(subscriptions, as_of).withColumnRenamed("mrr", "amount")
    histogram = materialize(
        spans.monthly_sums(runs, ["amount"]).select(
            "month_start", "amount", col("live").alias("accounts")
        )
    )
    monthly_counts = histogram.groupBy("month_start").agg(
        F.sum("accounts").alias("paying_customers")
    )
    ranked = OrderedGroups.of(histogram, ["month_start"], ["amount"]).running_sums(
        rank="accounts"
    )
    amount = col("amount")
    accounts = col("accounts")
    last_rank = col("rank")
    paying_customers = col("paying_customers")
    total_mrr = F.sum(amount * accounts)

    def top_share(num_quantiles: int) -> Column:
        above_cutoff = greatest(
            last_rank - paying_customers + ceil(paying_customers / num_quantiles),
            lit(0),
        )
        return safe_divide(F.sum(amount * least(accounts, above_cutoff)), total_mrr)

    # Mean of (2i - paying_customers - 1) over the ranks i of accounts tied on MRR.
    gini_weight = 2 * last_rank - accounts - paying_customers
    revenue = amount.cast("double") * accounts
    return (
        align_months(ranked.rows, monthly_counts)
        .groupBy("month_start", paying_customers)
        .agg(
            total_mrr.alias("mrr"),
            top_share(100).alias("top1_share"),
            top_share(10).alias("top10_share"),
            least(
                safe_divide(F.sum(revenue * amount), F.pow(total_mrr, 2)), lit(1.0)
            ).alias("hhi"),
            safe_divide(
                F.sum(revenue * gini_weight), total_mrr * paying_customers
            ).alias("gini"),
        )
    )


def approx_mrr_quantiles(
    subscriptions: DataFrame,
    as_of: date,
    percentiles: Sequence[int] = (25, 50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate monthly MRR percentiles of paying accounts using bounded-size quantile sketches."""
    probabilities = [percentile / 100 for percentile in percentiles]
    runs = paying_runs(subscriptions, as_of).withColumn(
        "mrr", col("mrr").cast("double")
    )
    return (
        spans.explode_periods(runs)
        .groupBy("period")
        .agg(
            count("*").alias("paying_customers"),
            percentile_approx("mrr", probabilities, int(1 / rank_error)).alias(
                "values"
            ),
        )
        .select(
            month_start("period").alias("month_start"),
            "paying_customers",
            *[
                col("values")[index].alias(f"p{pct}")
                for index, pct in enumerate(percentiles)
            ],
        )
    )
