"""Revenue and customer retention metrics."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count_if,
    explode,
    greatest,
    isnull,
    lag,
    lead,
    least,
    lit,
    product,
    when,
)

from runrate.functions.columns import alias_columns
from runrate.functions.formulas import retention_rates
from runrate.functions.money import coalesce_zero, safe_divide, fill_nulls_with_zero
from runrate.functions.periods import (
    MONTHS_PER_YEAR,
    month_of,
    month_window,
    month_start,
    explode_range,
)
from runrate.functions.windows import cumulative_frame
from runrate.operators import spans
from runrate.operators.accounts import (
    filter_with_customer_id,
    mrr_by_attribute,
    mrr_runs,
    with_profile,
)
from runrate.operators.bridge import movements_by_attribute
from runrate.operators.revenue import align_months
from runrate.operators.skew import join_null_safe

RETENTION_MOVEMENTS = ("expansion_mrr", "contraction_mrr", "churn_mrr")


def with_retention(revenue: DataFrame, movements: DataFrame) -> DataFrame:
    """Add ``beg_mrr``, the movements, ``grr``, ``nrr`` and ``churn_rate`` to monthly revenue.

    Opening MRR comes from the previous month with ``is_active`` set, even across a gap. Inactive
    months have null rates.
    """
    rates = {
        name: when(col("is_active"), rate) for name, rate in retention_rates().items()
    }
    return (
        align_months(revenue, movements.select("month_start", *RETENTION_MOVEMENTS))
        .select(
            *revenue.columns,
            coalesce_zero(lag("mrr").over(month_window("is_active"))).alias("beg_mrr"),
            *fill_nulls_with_zero(*RETENTION_MOVEMENTS),
        )
        .withColumns(rates)
    )


def segment_retention(
    customers: DataFrame, subscriptions: DataFrame, events: DataFrame, as_of: date
) -> DataFrame:
    """Compute monthly gross and net revenue retention for segments with positive opening MRR."""
    opening_mrr = (
        spans.explode_months(
            mrr_by_attribute("segment", customers, subscriptions, as_of).where(
                "mrr > 0"
            )
        )
        .where(col("period") < month_of(as_of))
        .withColumns(
            {"month_start": add_months("month_start", 1), "beg_mrr": col("mrr")}
        )
    )
    movements = movements_by_attribute("segment", customers, events)
    return (
        join_null_safe(opening_mrr, movements, ["month_start", "segment"], "left")
        .select(
            "month_start",
            "segment",
            "beg_mrr",
            *fill_nulls_with_zero(*RETENTION_MOVEMENTS),
        )
        .withColumns(retention_rates())
        .drop("churn_rate")
    )


def trailing_retention(
    subscriptions: DataFrame, as_of: date, lookback_months: int = MONTHS_PER_YEAR
) -> DataFrame:
    """Compute net, gross and logo retention for customers paying ``lookback_months`` months earlier.

    Each customer's MRR deltas are duplicated and shifted forward by the lookback. Accumulating both
    sets gives runs with the current and prior MRR on the same row, which avoids a self-join.
    """
    active_spans = spans.month_spans(filter_with_customer_id(subscriptions), as_of)
    is_shifted = col("replay")
    paired_deltas = (
        spans.spans_to_deltas(active_spans, ["customer_id"], mrr="price_mrr")
        .where(col("mrr") != 0)
        .repartition("customer_id")
        .withColumn("replay", explode(lit([False, True])))
        .select(
            "customer_id",
            (col("start") + when(is_shifted, lookback_months).otherwise(0)).alias(
                "start"
            ),
            when(~is_shifted, col("mrr")).otherwise(0).alias("current"),
            when(is_shifted, col("mrr")).otherwise(0).alias("earlier"),
        )
    )
    prior_mrr = col("earlier")
    current_mrr = greatest("current", lit(0))
    paired_runs = spans.accumulate_deltas(paired_deltas, ["customer_id"]).where(
        prior_mrr > 0
    )
    cohort_spans = spans.with_span(
        paired_runs, col("start"), least("stop", lit(month_of(as_of) + 1))
    )
    return spans.monthly_sums(
        cohort_spans,
        [],
        base_mrr=prior_mrr,
        net_kept=current_mrr,
        gross_kept=least(prior_mrr, current_mrr),
        still_paying=(current_mrr > 0).cast("int"),
    ).select(
        "month_start",
        col("live").alias("base_customers"),
        "base_mrr",
        safe_divide("net_kept", "base_mrr").alias("nrr"),
        safe_divide("gross_kept", "base_mrr").alias("grr"),
        safe_divide("still_paying", "live").alias("logo_retention"),
    )


def _build_active_spans(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Merge each customer's consecutive active months into spans. ``is_first`` marks the earliest."""
    customer_window = spans.timeline_window("customer_id")
    is_active = col("live") > 0
    return (
        mrr_runs(subscriptions, as_of)
        .withColumn("was_active", lag(is_active).over(customer_window))
        .where(~is_active.eqNullSafe(col("was_active")))
        .withColumn("stop", lead("start").over(customer_window))
        .where(is_active)
        .select("customer_id", "start", "stop", isnull("was_active").alias("is_first"))
    )


def logo_churn(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Build the monthly active customer bridge: new, reactivated and churned customers."""
    as_of_month = month_of(as_of)
    is_activation = col("arrives")
    is_first = col("is_first")
    movement_counts = {
        "first_time": count_if(is_activation & is_first),
        "returned": count_if(is_activation & ~is_first),
        "lost": count_if(~is_activation),
    }
    net_change = col("first_time") + col("returned") - col("lost")
    months_with_changes = (
        _build_active_spans(subscriptions, as_of)
        .withColumn("arrives", explode(lit([True, False])))
        .groupBy(
            when(is_activation, col("start")).otherwise(col("stop")).alias("start")
        )
        .agg(*alias_columns(movement_counts))
        .withColumns(
            {
                "stop": lead("start", default=as_of_month + 1).over(
                    spans.timeline_window()
                ),
                "end_customers": F.sum(net_change).over(
                    cumulative_frame(spans.timeline_window())
                ),
            }
        )
    )

    def zero_after_start(movement: str) -> Column:
        return when(col("period") == col("start"), col(movement)).otherwise(0)

    opening_customers = col("end_customers") - net_change
    return (
        months_with_changes.withColumn(
            "period", explode_range(col("start"), col("stop") - 1)
        )
        .withColumns(
            {movement: zero_after_start(movement) for movement in movement_counts}
        )
        .select(
            month_start("period").alias("month_start"),
            opening_customers.alias("beg_customers"),
            *movement_counts,
            "end_customers",
            safe_divide("lost", opening_customers).alias("logo_churn_rate"),
        )
    )


def survival_curve(
    customers: DataFrame, subscriptions: DataFrame, as_of: date
) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve for time to first churn, by segment.

    Customers who are still active are right-censored: they are at risk only for the months they
    are known to have survived.
    """
    duration = col("months")
    is_churned = col("is_lost")
    tenure = col("tenure")
    first_spans = _build_active_spans(subscriptions, as_of).where("is_first")
    duration_counts = (
        with_profile(first_spans, customers, "segment")
        .groupBy(
            "segment",
            (col("stop") - col("start")).cast("long").alias("months"),
            (col("stop") <= month_of(as_of)).alias("is_lost"),
        )
        .count()
    )
    last_at_risk = when(is_churned, duration).otherwise(duration - 1)
    tenure_window = Window.partitionBy("segment").orderBy(tenure)
    return (
        duration_counts.withColumn("tenure", explode_range(lit(1), last_at_risk))
        .groupBy("segment", tenure)
        .agg(
            F.sum("count").alias("at_risk"),
            coalesce_zero(
                F.sum(when(is_churned & (tenure == duration), col("count")))
            ).alias("lost"),
        )
        .withColumn(
            "survival",
            product(1 - safe_divide("lost", "at_risk")).over(
                cumulative_frame(tenure_window)
            ),
        )
    )
