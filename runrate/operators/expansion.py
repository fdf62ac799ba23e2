"""Price-volume-mix decomposition of expansion revenue."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, least, lit, when

from runrate.functions.columns import alias_columns, sum_columns
from runrate.functions.money import coalesce_zero, safe_divide
from runrate.functions.periods import month_start
from runrate.functions.windows import cumulative_frame
from runrate.operators import spans
from runrate.operators.accounts import filter_with_customer_id, classify_mrr_changes

SIDES = ("opened", "closed")


def price_volume_mix(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Decompose monthly expansion and reactivation MRR into price, plan and volume effects.

    An account's opened and closed subscriptions are paired, first within each plan, which gives
    the ``price_effect``, then across plans, which gives the ``plan_effect``. Unpaired ones make
    up the ``volume_effect``. Pairs use mean prices, so only counts and sums are needed.
    """
    is_opened = col("is_opened")
    price = coalesce_zero("price_mrr")
    per_plan = (
        filter_with_customer_id(spans.priced_spans(subscriptions, as_of, "plan"))
        .withColumn("is_opened", explode(lit([True, False])))
        .withColumn("start", when(is_opened, col("start")).otherwise(col("stop")))
        .groupBy("customer_id", "start", "plan")
        .agg(
            count_if(is_opened).alias("opened"),
            count_if(~is_opened).alias("closed"),
            F.sum(when(is_opened, price).otherwise(0)).alias("opened_mrr"),
            F.sum(when(is_opened, 0).otherwise(price)).alias("closed_mrr"),
        )
    )
    unpaired_totals = {side: F.sum(col(side) - least(*SIDES)) for side in SIDES}
    unpaired_totals |= {f"{side}_mrr": F.sum(_unpaired_mrr(side)) for side in SIDES}
    per_account = per_plan.groupBy("customer_id", "start").agg(
        F.sum(col("opened_mrr") - col("closed_mrr")).alias("expansion_mrr"),
        F.sum(_paired_effect()).alias("price_effect"),
        *alias_columns(unpaired_totals),
    )
    mrr = F.sum("expansion_mrr").over(
        cumulative_frame(spans.timeline_window("customer_id"))
    )
    return (
        classify_mrr_changes(per_account.withColumn("mrr", mrr), as_of)
        .where(col("movement").isin("expansion", "reactivation"))
        .groupBy(month_start("start").alias("month_start"))
        .agg(
            count("*").alias("expanding_customers"),
            *sum_columns("expansion_mrr", "price_effect"),
            F.sum(_paired_effect()).alias("plan_effect"),
            F.sum(_unpaired_mrr("opened") - _unpaired_mrr("closed")).alias(
                "volume_effect"
            ),
        )
    )


def _mean_price(side: str) -> Column:
    return coalesce_zero(safe_divide(f"{side}_mrr", side))


def _paired_effect() -> Column:
    return least(*SIDES) * (_mean_price("opened") - _mean_price("closed"))


def _unpaired_mrr(side: str) -> Column:
    return (col(side) - least(*SIDES)) * _mean_price(side)
