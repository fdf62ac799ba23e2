"""Customer acquisition cost (CAC) based on actual ad spend."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, trunc

from runrate.functions.columns import sum_columns
from runrate.functions.money import coalesce_zero, safe_divide, fill_nulls_with_zero
from runrate.functions.periods import last_day_of, month_of

CHANNEL_MONTH_KEYS = ("month_start", "acquisition_channel")


def blended_cac(
    customers: DataFrame, campaigns: DataFrame, ad_spend: DataFrame, as_of: date
) -> DataFrame:
    """Return spend and recorded CAC per signup by month and channel, plus all-channel blended CAC.

    Spend is deduplicated to the latest export per campaign and day. Spend on unknown campaigns and
    signups without a channel are grouped under the null channel. Each customer row is one signup.
    """
    cutoff_date = last_day_of(month_of(as_of))
    monthly_spend = (
        ad_spend.where(col("spend_date") <= cutoff_date)
        .groupBy("campaign_id", "spend_date")
        .agg(F.max(struct("exported_at", "spend"))["spend"].alias("spend"))
        .groupBy("campaign_id", trunc("spend_date", "month").alias("month_start"))
        .agg(F.sum("spend").alias("total_spend"))
        .join(campaigns, "campaign_id", "left")
    )
    signups = customers.where(col("signup_date") <= cutoff_date).select(
        trunc("signup_date", "month").alias("month_start"),
        "acquisition_channel",
        lit(1).alias("new_customers"),
        col("cac").alias("total_cac"),
    )
    spend = coalesce_zero("total_spend")
    month_window = Window.partitionBy("month_start")
    blended_cost = safe_divide(
        F.sum(spend).over(month_window), F.sum("new_customers").over(month_window)
    )
    return (
        monthly_spend.unionByName(signups, allowMissingColumns=True)
        .groupBy(*CHANNEL_MONTH_KEYS)
        .agg(*sum_columns("total_spend", "new_customers", "total_cac"))
        .select(
            *CHANNEL_MONTH_KEYS,
            *fill_nulls_with_zero("total_spend", "new_customers", "total_cac"),
            safe_divide(spend, "new_customers").alias("spend_per_customer"),
            safe_divide("total_cac", "new_customers").alias("cac_per_customer"),
            blended_cost.alias("blended_cac"),
        )
    )
