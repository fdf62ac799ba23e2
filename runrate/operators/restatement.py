"""Point-in-time monthly revenue for each day of the change log."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    explode,
    expr,
    greatest,
    lag,
    lead,
    lit,
    to_date,
    unix_date,
    when,
)

from runrate.functions.columns import sum_columns
from runrate.functions.money import coalesce_zero
from runrate.functions.windows import cumulative_frame
from runrate.operators import spans
from runrate.operators.accounts import filter_with_customer_id
from runrate.operators.changes import is_delete_op, latest_changes
from runrate.operators.skew import lookup_join
from runrate.sources.scratch import materialize
from runrate.sources.sizing import materialize_unless_small


def mrr_as_reported(
    customers: DataFrame, subscriptions: DataFrame, changes: DataFrame, as_of: date
) -> DataFrame:
    """Return monthly ``mrr`` as of each ``known_on`` day, with that day's change in ``restated_by``.

    No daily snapshots are built. Each subscription version adds a positive delta on the day it is
    recorded and a negative delta on the day it is superseded. Deltas are accumulated over months,
    then over days.
    """
    dated_changes = changes.withColumn("since", unix_date(to_date("changed_at")))
    daily_changes = materialize(latest_changes(dated_changes, "since"))
    first_day, last_day = (
        lit(n).cast("int")
        for n in daily_changes.agg(F.min("since"), F.max("since")).first()
    )
    versions = spans.priced_spans(
        _build_subscription_versions(subscriptions, daily_changes),
        as_of,
        "since",
        "until",
    )
    duplicate_customers = materialize_unless_small(
        filter_with_customer_id(customers)
        .groupBy("customer_id")
        .count()
        .where("count > 1")
    )
    sign = col("sign")
    delta_day = when(sign > 0, coalesce("since", first_day - 1)).otherwise(
        coalesce("until", last_day + 1)
    )
    signed_spans = (
        lookup_join(
            versions, duplicate_customers, ["customer_id"], keys_from=subscriptions
        )
        .withColumn("sign", explode(lit([1, -1])))
        .withColumn("mrr", expr("price_mrr * (sign * coalesce(count, 1))"))
        .groupBy(delta_day.alias("day"), "start", "stop")
        .agg(F.sum(sign).alias("held"), *sum_columns("mrr"))
    )
    deltas = spans.monthly_sums(signed_spans, ["day"], held="held", mrr="mrr").select(
        "month_start", col("day").alias("start"), "held", "mrr"
    )
    runs = spans.accumulate_deltas(deltas, ["month_start"])
    daily_window = Window.partitionBy("month_start").orderBy("period")
    return (
        spans.explode_periods(
            spans.with_span(runs, col("start"), coalesce("stop", last_day + 1))
        )
        .withColumn(
            "restated_by", col("mrr") - coalesce_zero(lag("mrr").over(daily_window))
        )
        .withColumn("held", greatest("held", lag("held").over(daily_window)))
        .where((col("held") > 0) & (col("period") >= first_day))
        .select(
            date_from_unix_date("period").alias("known_on"),
            "month_start",
            "mrr",
            "restated_by",
        )
    )


def _build_subscription_versions(
    subscriptions: DataFrame, daily_changes: DataFrame
) -> DataFrame:
    """Build SCD Type 2 versions valid from day ``since`` to day ``until``. Null means unbounded."""
    subscription_window = Window.partitionBy("subscription_id").orderBy("since")
    changed_versions = (
        daily_changes.withColumn(
            "highest", F.max("change_id").over(cumulative_frame(subscription_window))
        )
        .where("change_id = highest")
        .withColumn("until", lead("since").over(subscription_window))
        .where(~is_delete_op())
    )
    first_changes = daily_changes.groupBy("subscription_id").agg(
        F.min("since").alias("until")
    )
    initial_versions = lookup_join(subscriptions, first_changes, ["subscription_id"])
    return initial_versions.unionByName(changed_versions, allowMissingColumns=True)
