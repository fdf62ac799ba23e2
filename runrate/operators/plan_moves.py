"""Plan migrations and customer lifetime value by plan.

A customer's plan is that of their highest-priced active subscription, with ties broken by plan
name in ascending order.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    collect_set,
    count,
    count_if,
    equal_null,
    explode,
    lag,
    lead,
    struct,
    when,
)

from runrate.assumptions import Assumptions
from runrate.functions.columns import sum_columns
from runrate.functions.money import coalesce_zero, safe_divide
from runrate.functions.periods import month_of, month_start
from runrate.operators import spans
from runrate.operators.markov import solve_discounted_values
from runrate.sources.scratch import materialize
from runrate.sources.sizing import estimate_task_count


def _drop_incomplete_rows(subscriptions: DataFrame) -> DataFrame:
    return subscriptions.dropna(subset=["customer_id", "plan", "price_mrr"])


def plan_runs(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Return each customer's ``plan`` and total ``mrr`` as runs of months. Gaps have a null plan.

    Unlike a sum, a maximum cannot be accumulated from deltas, so each span is evaluated in every
    month where any of the customer's spans starts or stops. Spans with the same bounds are
    pre-aggregated. Plans and prices must not be null.
    """
    customer_window = Window.partitionBy("customer_id")
    start = col("start")
    stop = col("stop")
    boundary = col("cut")
    top_subscription = F.min(when(boundary < stop, struct(-col("top_price"), "plan")))
    # Each span explodes into at least two rows, one at its start and one at its stop.
    num_partitions = estimate_task_count(
        subscriptions.sparkSession, 2 * subscriptions.count()
    )
    return (
        spans.month_spans(subscriptions, as_of)
        .groupBy("customer_id", "plan", start, stop)
        .agg(F.max("price_mrr").alias("top_price"), F.sum("price_mrr").alias("mrr"))
        .repartition(num_partitions, "customer_id")
        .withColumn(
            "cuts",
            array_union(
                collect_set(start).over(customer_window),
                collect_set(stop).over(customer_window),
            ),
        )
        .withColumn(
            "cut", explode(F.filter("cuts", lambda month: month.between(start, stop)))
        )
        .groupBy("customer_id", boundary)
        .agg(
            top_subscription.plan.alias("plan"),
            coalesce_zero(F.sum(when(boundary < stop, col("mrr")))).alias("mrr"),
        )
        .withColumnRenamed("cut", "start")
        .withColumn("stop", lead("start").over(spans.timeline_window("customer_id")))
    )


def plan_migration(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Aggregate plan migrations by month. A null plan marks a customer joining or churning."""
    customer_window = spans.timeline_window("customer_id")
    return (
        plan_runs(_drop_incomplete_rows(subscriptions), as_of)
        .select(
            "start",
            lag("plan").over(customer_window).alias("from_plan"),
            col("plan").alias("to_plan"),
            coalesce_zero(lag("mrr").over(customer_window)).alias("mrr_before"),
            col("mrr").alias("mrr_after"),
        )
        .where(~equal_null("from_plan", "to_plan") & (col("start") <= month_of(as_of)))
        .groupBy(month_start("start").alias("month_start"), "from_plan", "to_plan")
        .agg(count("*").alias("movers"), *sum_columns("mrr_before", "mrr_after"))
    )


def plan_lifetime_value(
    subscriptions: DataFrame, assumptions: Assumptions
) -> DataFrame:
    """Compute a customer's expected discounted margin until churn, for each plan.

    Plans are modeled as Markov chain states, with the observed monthly transition rates as
    probabilities. A plan's value is its margin plus the discounted expected value of the next state.
    """
    run_length = col("stop") - col("start")
    is_same_plan = equal_null("plan", "next_plan")
    transition_stats = materialize(
        plan_runs(_drop_incomplete_rows(subscriptions), assumptions.as_of)
        .withColumn(
            "next_plan", lead("plan").over(spans.timeline_window("customer_id"))
        )
        .where(col("plan").isNotNull())
        .groupBy("plan", "next_plan")
        .agg(
            F.sum(run_length).alias("months"),
            F.sum(col("mrr") * run_length).alias("revenue"),
            # Each month of a run is a self-transition, except the last if the plan then changes.
            F.sum(run_length - 1 + is_same_plan.cast("int")).alias("stays"),
            count_if(
                ~is_same_plan & (col("stop") <= month_of(assumptions.as_of))
            ).alias("exits"),
        )
    )
    totals = transition_stats.groupBy("plan").agg(
        *sum_columns("months", "revenue", "stays", "exits")
    )
    arpu = safe_divide("revenue", "months")
    discount = assumptions.monthly_discount

    def discounted_probability(count_column: str) -> Column:
        return (
            coalesce_zero(safe_divide(count_column, col("stays") + col("exits")))
            * discount
        )

    # Self-transitions form a geometric series, leaving only transitions between plans to solve.
    self_loop_factor = 1 / (1 - discounted_probability("stays"))
    plans = totals.select(
        col("plan").alias("state"),
        col("months").alias("customer_months"),
        arpu.alias("arpu"),
        (self_loop_factor * arpu * assumptions.gross_margin).alias("reward"),
    )
    transitions = materialize(
        transition_stats.where("plan != next_plan")
        .select("plan", "next_plan", col("exits").alias("cases"))
        .join(totals, "plan")
        .select("plan", "next_plan", self_loop_factor * discounted_probability("cases"))
        .toDF("state", "next_state", "weight")
    )
    return solve_discounted_values(plans, transitions).select(
        col("state").alias("plan"), "customer_months", "arpu", col("value").alias("ltv")
    )
