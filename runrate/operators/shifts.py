"""Detect anomalous months in retention and growth, and attribute them to customer groups.

Two rates are monitored, both relative to a month's opening MRR: ``retention``, the ledger's
expansion minus contraction and churn, and ``growth``, the change in subscription MRR.

1. Accounts are aggregated into cube *cells* by segment, channel, plan and signup year. Accounts
   without a subscription at the start of the month form the cohort ``joining``. Missing values
   become ``(unknown)``, and rows without a customer count as one unknown account.
2. A month is anomalous if its rate is far from the median of the preceding months, measured in
   median absolute deviations (MAD). Deviations from shorter baselines are down-weighted.
3. A cell's *excess* is its actual change in such a month minus that expected from its baseline.
4. Cells are rolled up into every combination of the four dimensions. A combination scores highly
   if it accounts for a large share of the excess but a small share of the revenue.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    last,
    lead,
    least,
    lit,
    log1p,
    row_number,
    sequence,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
    year,
)

from runrate.functions.columns import sum_columns
from runrate.functions.money import coalesce_zero, safe_divide
from runrate.functions.movements import classify_movement
from runrate.functions.periods import (
    latest_month_end,
    month_number,
    month_of,
    month_start,
)
from runrate.functions.windows import preceding_frame, cumulative_frame
from runrate.operators import spans
from runrate.operators.accounts import with_profile
from runrate.operators.plan_moves import plan_runs
from runrate.sources.scratch import materialize
from runrate.sources.sizing import estimate_task_count

DIMENSIONS = ("segment", "acquisition_channel", "plan", "cohort")
METRICS = ("retention", "growth")
SHIFT_KEYS = ["metric", "month"]

JOINING = "joining"
UNKNOWN = "(unknown)"
ANY = "(any)"

# The median absolute deviation of normally distributed values, in standard deviations.
MAD_PER_SIGMA = 0.6745

# Statistical efficiency of the MAD relative to the standard deviation.
MAD_EFFICIENCY = 0.37

# Lower bound on sigma, so that a flat baseline cannot inflate the z-score of a tiny change.
MIN_DEVIATION = 1e-4


def _aggregate_cells(
    customers: DataFrame, subscriptions: DataFrame, events: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate ``opening`` MRR and the change in both metrics per ``period`` index and cell."""
    as_of_month = month_of(as_of)
    customer_window = spans.timeline_window("customer_id")
    plan = coalesce(when(isnotnull("customer_id"), col("plan")), lit(UNKNOWN))
    normalized = subscriptions.withColumns(
        {"plan": plan, "price_mrr": coalesce_zero("price_mrr")}
    )
    plan_states = plan_runs(normalized, as_of).select(
        "customer_id", "start", struct("plan", "mrr").alias("holding")
    )
    retention_deltas = (
        events.where(classify_movement() != "new")
        .groupBy("customer_id", month_number("event_date").alias("start"))
        .agg(F.sum("delta_mrr").alias("retention"))
    )
    last_plan_state = last("holding", ignorenulls=True)
    num_partitions = estimate_task_count(
        events.sparkSession, 2 * subscriptions.count() + events.count()
    )
    change_months = (
        plan_states.unionByName(retention_deltas, allowMissingColumns=True)
        .where(col("start") <= as_of_month)
        .repartition(num_partitions, "customer_id")
        .groupBy("customer_id", "start")
        .agg(F.max("holding").alias("holding"), *sum_columns("retention"))
        .withColumns(
            {
                "was": last_plan_state.over(preceding_frame(customer_window)),
                "now": last_plan_state.over(cumulative_frame(customer_window)),
                "stop": lead("start", default=as_of_month).over(customer_window),
            }
        )
    )
    attributes = "segment", "acquisition_channel", "signup_date"
    groups = materialize(
        with_profile(change_months, customers, *attributes, tasks=num_partitions)
        .groupBy(
            "segment",
            "acquisition_channel",
            year("signup_date").cast("string").alias("cohort"),
            col("was.plan").alias("opening_plan"),
            col("now.plan").alias("plan"),
            "start",
            "stop",
        )
        .agg(
            F.sum("now.mrr").alias("mrr"),
            F.sum("retention").alias("retention"),
            F.sum(coalesce_zero("now.mrr") - coalesce_zero("was.mrr")).alias("growth"),
        )
    )
    # One month's closing MRR is the next month's opening MRR.
    opening_spans = spans.with_span(
        groups.dropna(subset="plan"), col("start") + 1, col("stop") + 1
    )
    opening_mrr = spans.monthly_sums(opening_spans, DIMENSIONS, opening="mrr")
    changes = groups.withColumns(
        {
            "period": col("start"),
            "plan": coalesce("opening_plan", "plan"),
            "cohort": when(isnull("opening_plan"), JOINING).otherwise(col("cohort")),
        }
    )
    amounts = [
        coalesce_zero(F.sum(name)).cast("double").alias(name)
        for name in ("opening", *METRICS)
    ]
    return (
        opening_mrr.unionByName(changes, allowMissingColumns=True)
        .fillna(UNKNOWN, DIMENSIONS)
        .groupBy("period", *DIMENSIONS)
        .agg(*amounts)
        .unpivot(["period", *DIMENSIONS, "opening"], METRICS, "metric", "change")
    )


def _median(values: Column) -> Column:
    ordered = array_sort(values)
    size = F.size(values)
    return (
        get(ordered, shiftright(size - 1, 1)) + get(ordered, shiftright(size, 1))
    ) / 2


def _find_anomalous_months(
    cells: DataFrame, top_n: int, baseline_months: int
) -> DataFrame:
    """Return each metric's ``top_n`` most anomalous months, scored on their available baseline."""
    rate = col("rate")
    is_existing = col("cohort") != JOINING
    baseline_window = (
        Window.partitionBy("metric").orderBy("month").rangeBetween(-baseline_months, -1)
    )
    mad = _median(
        transform("past", lambda past_rate: F.abs(past_rate - col("usual_rate")))
    )
    sigma = greatest(mad / MAD_PER_SIGMA, lit(MIN_DEVIATION))
    # A deviation estimated from few months is itself uncertain, as in Student's t distribution.
    degrees_of_freedom = MAD_EFFICIENCY * (col("baseline_months") - 1)
    anomaly_score = degrees_of_freedom * log1p(
        safe_divide(F.pow("surprise", 2), degrees_of_freedom)
    )
    rank_window = Window.partitionBy("metric").orderBy(anomaly_score.desc(), "month")
    baseline_opening = F.sum("opening").over(baseline_window)
    return (
        cells.groupBy("metric", col("period").alias("month"))
        .agg(
            *sum_columns("opening", "change"),
            F.sum(when(is_existing, col("change"))).alias("held"),
        )
        .where(col("opening") > 0)
        .withColumn("rate", safe_divide("change", "opening"))
        .withColumns(
            {
                "past": collect_list(rate).over(baseline_window),
                "held_rate": safe_divide(
                    F.sum("held").over(baseline_window), baseline_opening
                ),
                "scale": safe_divide("opening", baseline_opening),
            }
        )
        .withColumn("baseline_months", F.size("past").cast("long"))
        .where(col("baseline_months") > 0)
        .withColumn("usual_rate", _median(col("past")))
        .withColumn("surprise", (rate - col("usual_rate")) / sigma)
        .withColumn("rank", row_number().over(rank_window))
        .where(col("rank") <= top_n)
        .select(
            *SHIFT_KEYS,
            "rate",
            "usual_rate",
            "baseline_months",
            "surprise",
            "held_rate",
            "scale",
        )
    )


def _compute_cell_deviations(
    cells: DataFrame, anomalies: DataFrame, baseline_months: int
) -> DataFrame:
    """Compute ``actual`` and ``expected`` change and ``weight`` per anomalous month and cell."""
    month = col("month")
    is_current = col("period") == month
    is_joining = col("cohort") == JOINING

    def sum_if(name: str, condition: Column) -> Column:
        return coalesce_zero(F.sum(when(condition, col(name))))

    opening = sum_if("opening", is_current)
    baseline_change = sum_if("change", ~is_current)
    # Shrink each cell's rate toward the company-wide rate, weighted as one extra month of data.
    smoothed_rate = safe_divide(
        baseline_change + opening * col("held_rate"), sum_if("opening", lit(True))
    )
    expected = when(is_joining, baseline_change * col("scale")).otherwise(
        coalesce_zero(opening * smoothed_rate)
    )
    periods = anomalies.withColumn(
        "period", explode(sequence(month - baseline_months, month))
    )
    return (
        cells.join(broadcast(periods), ["metric", "period"])
        .groupBy(*SHIFT_KEYS, *DIMENSIONS, "held_rate", "scale")
        .agg(
            sum_if("change", is_current).alias("actual"),
            expected.alias("expected"),
            F.abs(when(is_joining, expected).otherwise(opening)).alias("weight"),
        )
        .withColumn("cell", xxhash64(*DIMENSIONS))
    )


def explain_retention_shifts(
    customers: DataFrame,
    subscriptions: DataFrame,
    events: DataFrame,
    as_of: date,
    months: int = 3,
    places: int = 5,
    baseline_months: int = 12,
) -> DataFrame:
    """Return the top ``places`` explanations for each metric's most anomalous ``months``.

    Only closed months are scored, since a partial month would always look anomalous. Each is
    compared with up to ``baseline_months`` preceding months, and the result reports how many.

    ``surprise`` is the month's robust z-score relative to ``usual_rate``. A dimension that an
    explanation does not filter on is shown as ``(any)``. ``explained_share`` is the explanation's
    share of the month's excess and may exceed 1 if others moved the opposite way;
    ``revenue_share`` is its share of the revenue at stake.
    """
    cells = materialize(
        _aggregate_cells(customers, subscriptions, events, latest_month_end(as_of))
    )
    # At most ``months`` rows per metric, which bounds every broadcast below.
    anomalies = materialize(_find_anomalous_months(cells, months, baseline_months))
    deviations = materialize(
        _compute_cell_deviations(cells, anomalies, baseline_months)
    )
    excess = col("actual") - col("expected")
    totals = deviations.groupBy(*SHIFT_KEYS).agg(
        F.sum(excess).alias("all_excess"), F.sum("weight").alias("all_weight")
    )
    combinations = deviations
    for name in DIMENSIONS:
        combinations = combinations.withColumn(name, explode(array(name, lit(ANY))))
    wildcard_count = sum((col(name) == ANY).cast("int") for name in DIMENSIONS)
    score = least("explained_share", lit(1.0)) - col("revenue_share")
    # Deduplicate combinations that select the same cells, keeping the simplest.
    unknown_count = sum((col(name) == UNKNOWN).cast("int") for name in DIMENSIONS)
    simplicity_order = unknown_count, wildcard_count.desc(), *DIMENSIONS
    dedup_window = Window.partitionBy(*SHIFT_KEYS, "members").orderBy(*simplicity_order)
    rank_window = Window.partitionBy(*SHIFT_KEYS).orderBy(
        F.round(score, 9).desc(), *simplicity_order
    )
    return (
        combinations.groupBy(*SHIFT_KEYS, *DIMENSIONS)
        .agg(
            *sum_columns("actual", "expected", "weight"),
            bit_xor("cell").alias("members"),
        )
        .withColumn("twin", row_number().over(dedup_window))
        .where((col("twin") == 1) & (wildcard_count < len(DIMENSIONS)))
        .join(broadcast(anomalies.join(totals, SHIFT_KEYS)), SHIFT_KEYS)
        .withColumns(
            {
                "explained_share": coalesce_zero(safe_divide(excess, "all_excess")),
                "revenue_share": safe_divide("weight", "all_weight"),
            }
        )
        .where(score > 0)
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= places)
        .select(
            "metric",
            month_start("month").alias("month_start"),
            "rate",
            "usual_rate",
            "baseline_months",
            "surprise",
            col("place").cast("long"),
            *DIMENSIONS,
            col("actual").alias("actual_change"),
            col("expected").alias("expected_change"),
            "explained_share",
            "revenue_share",
        )
    )
