"""Recurring revenue and active customers over time.

A subscription counts toward a month if it is active on the month's last day, with no proration.
Inputs are not deduplicated: a subscription counts once per matching customer row, or once if there
is no match. Apply ``dedupe_customers`` first to avoid double counting.
"""

from collections.abc import Sequence
from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    date_from_unix_date,
    dayofmonth,
    expr,
    grouping_id,
    isnotnull,
    last_day,
    lit,
    row_number,
    to_date,
    trunc,
    unix_date,
    when,
)

from runrate.functions.columns import sum_columns
from runrate.functions.money import annualize, safe_divide, fill_nulls_with_zero
from runrate.functions.periods import (
    to_epoch_day,
    month_number,
    month_of,
    month_start,
    explode_range,
)
from runrate.functions.windows import cumulative_frame
from runrate.operators import spans
from runrate.operators.accounts import filter_with_customer_id
from runrate.operators.activity import build_activity_bitmaps, count_active_customers
from runrate.operators.skew import join_null_safe, lookup_join, many_to_many_left_join
from runrate.sources.sizing import materialize_unless_small, repartition_if_small

CUSTOMER_DIMENSIONS = ("segment", "acquisition_channel")
DIMENSIONS = (*CUSTOMER_DIMENSIONS, "plan")


def date_spine(
    customers: DataFrame, subscriptions: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Generate every month from the first signup or subscription through ``as_of`` (default today)."""
    signup_dates = customers.select(col("signup_date").alias("day"))
    start_dates = subscriptions.select(to_date("start_date"))
    months = explode_range(col("first"), lit(month_of(as_of or date.today())))
    return (
        signup_dates.union(start_dates)
        .agg(month_number(F.min("day")).alias("first"))
        .select(months.alias("period"))
        .select(month_start("period").alias("month_start"))
    )


def align_months(months: DataFrame, *monthly_dfs: DataFrame) -> DataFrame:
    """Left-join DataFrames onto ``months``. Each has one row per month, so is safe to broadcast."""
    for monthly_df in monthly_dfs:
        months = months.join(broadcast(monthly_df), "month_start", "left")
    return months


def build_enriched_spans(
    customers: DataFrame, subscriptions: DataFrame, as_of: date
) -> DataFrame:
    """Build subscription month spans with segment and channel, one per matching customer row."""
    attributes = customers.select("customer_id", *CUSTOMER_DIMENSIONS)
    subscriptions = repartition_if_small(subscriptions, "subscription_id", "start_date")
    active_spans = spans.month_spans(subscriptions, as_of).drop(
        "start_date", "end_date"
    )
    return many_to_many_left_join(active_spans, attributes, "customer_id")


def explode_subscription_months(enriched_spans: DataFrame) -> DataFrame:
    """Explode the result of :func:`build_enriched_spans` into one row per span and month."""
    return spans.explode_months(enriched_spans).select(
        "month_start",
        last_day("month_start").alias("month_end"),
        "subscription_id",
        "customer_id",
        *DIMENSIONS,
        "price_mrr",
    )


def mrr_extension(
    customers: DataFrame, subscriptions: DataFrame, as_of: date, by_year: bool = False
) -> DataFrame:
    """Return one row per subscription and active month, with the customer's segment and channel.

    Customers are joined before the months are exploded, so the large result is never shuffled.
    ``by_year`` repartitions the same rows so tasks can write them by month without spilling.
    """
    enriched_spans = build_enriched_spans(customers, subscriptions, as_of)
    if by_year:
        n_months = spans.count_periods(spans.month_spans(subscriptions, as_of))
        enriched_spans = spans.repartition_by_year(
            enriched_spans, n_months, "subscription_id"
        )
    return explode_subscription_months(enriched_spans)


def weighted_mrr(weighted_spans: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Sum prices weighted by ``count`` into ``mrr``, for each month and group that has a span.

    A null count defaults to 1. Null prices are ignored, and ``mrr`` is null if all prices are null.
    """
    totals = spans.monthly_sums(
        spans.sum_prices_by_span(weighted_spans, [*dimensions, "count"]),
        dimensions,
        mrr=expr("price_mrr * coalesce(count, 1)"),
        priced=expr("int(price_mrr IS NOT NULL)"),
    )
    return totals.select(
        "month_start", *dimensions, expr("if(priced > 0, mrr, NULL) AS mrr")
    )


def _split_dimensions(dimensions: Sequence[str]) -> tuple[list[str], list[str]]:
    """Validate ``dimensions`` and split them into customer and subscription dimensions."""
    if unknown := set(dimensions) - set(DIMENSIONS):
        raise ValueError(
            f"unknown dimensions {sorted(unknown)}; choose from {DIMENSIONS}"
        )
    customer_dims = [name for name in dimensions if name in CUSTOMER_DIMENSIONS]
    return customer_dims, [name for name in dimensions if name not in customer_dims]


def _count_customer_rows(
    customers: DataFrame, customer_dims: Sequence[str]
) -> DataFrame:
    return (
        filter_with_customer_id(customers)
        .groupBy("customer_id", *customer_dims)
        .count()
    )


def _join_customer_dimensions(
    df: DataFrame, customers: DataFrame, customer_dims: Sequence[str]
) -> DataFrame:
    """Add the customer dimensions and the ``count`` of customer rows with those values.

    Duplicate customer rows are collapsed into a count that weights the price, avoiding join fan-out.
    """
    customer_row_counts = _count_customer_rows(customers, customer_dims)
    if not customer_dims:
        # Only duplicate customers affect the total, and there are usually few enough to broadcast.
        customer_row_counts = materialize_unless_small(
            customer_row_counts.where("count > 1")
        )
    return lookup_join(df, customer_row_counts, ["customer_id"])


def monthly_mrr(
    customers: DataFrame,
    subscriptions: DataFrame,
    as_of: date,
    dimensions: Sequence[str] = (),
) -> DataFrame:
    """Compute ``mrr`` and ``arr`` per month and ``dimensions`` group with an active subscription."""
    customer_dims, subscription_dims = _split_dimensions(dimensions)
    active_spans = spans.priced_spans(subscriptions, as_of, *subscription_dims)
    totals = weighted_mrr(
        _join_customer_dimensions(active_spans, customers, customer_dims), dimensions
    )
    return totals.withColumn("arr", annualize("mrr"))


def calendar_mrr(
    customers: DataFrame,
    subscriptions: DataFrame,
    as_of: date,
    dimensions: Sequence[str] = (),
) -> DataFrame:
    """Combine :func:`monthly_mrr` and :func:`date_spine` in a single pass over the subscriptions.

    A reporting month with no active subscriptions gets one row of nulls with ``is_active`` false.
    To produce these rows, each start date and the first signup open a placeholder span that has no
    dimension values or revenue and runs through ``as_of``.
    """
    customer_dims, subscription_dims = _split_dimensions(dimensions)
    start, stop = spans.month_bounds(subscriptions, as_of)
    subscription_spans = subscriptions.withColumns(
        {"start": start, "stop": stop}
    ).select(
        "customer_id", *subscription_dims, "start", "stop", "start_date", "price_mrr"
    )
    aggregated_spans = (
        _join_customer_dimensions(subscription_spans, customers, customer_dims)
        .groupBy(*dimensions, "count", "start", "stop")
        .agg(*sum_columns("price_mrr"), to_date(F.min("start_date")).alias("first_day"))
        .unionByName(customers.agg(F.min("signup_date").alias("first_day")), True)
        .withColumn("is_real", expr("explode(array(true, false))"))
    )
    is_real = col("is_real")
    spans_with_placeholders = spans.with_span(
        aggregated_spans.withColumns(
            {name: when(is_real, col(name)) for name in dimensions}
        ),
        when(is_real, col("start")).otherwise(month_number("first_day")),
        when(is_real, col("stop")).otherwise(month_of(as_of) + 1),
    )
    totals = spans.monthly_sums(
        spans_with_placeholders,
        dimensions,
        mrr=expr("if(is_real, price_mrr * coalesce(count, 1), 0)"),
        priced=expr("int(is_real AND price_mrr IS NOT NULL)"),
        real=expr("int(is_real)"),
    ).selectExpr(
        "month_start",
        *dimensions,
        "if(priced > 0, mrr, NULL) AS mrr",
        "real > 0 AS is_active",
    )
    if dimensions:
        any_active = bool_or("is_active").over(Window.partitionBy("month_start"))
        totals = (
            totals.withColumn("any", any_active)
            .where("is_active OR NOT any")
            .drop("any")
        )
    return totals.withColumn("arr", annualize("mrr"))


def monthly_customers(
    customers: DataFrame,
    subscriptions: DataFrame,
    as_of: date,
    dimensions: Sequence[str] = (),
) -> DataFrame:
    """Count exact distinct ``active_customers`` by month and ``dimensions``, omitting empty groups."""
    customer_dims, subscription_dims = _split_dimensions(dimensions)
    activity = build_activity_bitmaps(
        spans.month_spans(subscriptions, as_of), subscription_dims
    )
    if customer_dims:
        # The filter keeps the count from being pruned, so Spark reuses the revenue query's shuffle.
        attributes = (
            _count_customer_rows(customers, customer_dims)
            .where("count > 0")
            .drop("count")
        )
        activity = activity.join(attributes, "customer_id", "left")
    return count_active_customers(activity, dimensions)


def count_customers_by_dimensions(
    customers: DataFrame, subscriptions: DataFrame, as_of: date
) -> DataFrame:
    """Compute :func:`monthly_customers` by both customer dimensions, with flags to roll up to either.

    A customer with one segment and two channels appears in two groups. The second has
    ``repeats_segment`` set to prevent double counting. The channel flag works the same way.
    """

    def is_duplicate(dimension: str) -> Column:
        window = Window.partitionBy("customer_id", dimension).orderBy(
            *CUSTOMER_DIMENSIONS
        )
        return row_number().over(window) > 1

    duplicate_flags = {
        f"repeats_{name}": is_duplicate(name) for name in CUSTOMER_DIMENSIONS
    }
    attributes = _count_customer_rows(customers, CUSTOMER_DIMENSIONS).repartition(
        "customer_id"
    )
    activity = build_activity_bitmaps(spans.month_spans(subscriptions, as_of))
    enriched_activity = activity.join(
        attributes.withColumns(duplicate_flags), "customer_id", "left"
    )
    return count_active_customers(
        enriched_activity.fillna(False, list(duplicate_flags)),
        [*CUSTOMER_DIMENSIONS, *duplicate_flags],
    )


def roll_up_to_dimension(
    totals: DataFrame, customer_counts: DataFrame, dimension: str
) -> tuple[DataFrame, DataFrame]:
    """Roll up revenue and customer counts from both customer dimensions to ``dimension``.

    The inputs are the results of :func:`calendar_mrr` and :func:`count_customers_by_dimensions`.
    """
    group_keys = "month_start", dimension
    revenue = totals.groupBy(*group_keys).agg(
        *sum_columns("mrr"), bool_or("is_active").alias("is_active")
    )
    grouped_counts = customer_counts.where(~col(f"repeats_{dimension}")).groupBy(
        *group_keys
    )
    return revenue.withColumn("arr", annualize("mrr")), grouped_counts.agg(
        *sum_columns("active_customers")
    )


def with_arpu(
    totals: DataFrame, customer_counts: DataFrame, dimensions: Sequence[str] = ()
) -> DataFrame:
    """Join ``active_customers`` onto the monthly revenue ``totals`` and compute ``arpu``."""
    if dimensions:
        joined = join_null_safe(
            totals, customer_counts, ["month_start", *dimensions], "left"
        )
    else:
        joined = align_months(totals, customer_counts)
    return joined.select(
        *totals.columns,
        *fill_nulls_with_zero("active_customers"),
        safe_divide("mrr", "active_customers").alias("arpu"),
    )


def revenue_by(
    customers: DataFrame,
    subscriptions: DataFrame,
    as_of: date,
    dimensions: Sequence[str],
) -> DataFrame:
    """Compute ``mrr``, ``arr``, ``active_customers`` and ``arpu`` by any of :data:`DIMENSIONS`.

    Months and groups with no active subscriptions are omitted. Null values form their own group.
    """
    args = customers, subscriptions, as_of, dimensions
    return with_arpu(monthly_mrr(*args), monthly_customers(*args), dimensions)


def active_customers(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Return the exact distinct customer count for each month with an active subscription."""
    active_spans = spans.month_spans(subscriptions, as_of)
    months = spans.monthly_sums(active_spans, [])
    return align_months(
        months, count_active_customers(build_activity_bitmaps(active_spans))
    ).select("month_start", *fill_nulls_with_zero("active_customers"))


def _group_by_subsets(
    df: DataFrame, fixed_keys: Sequence[str], cube_keys: Sequence[str]
) -> GroupedData:
    """Build grouping sets that combine ``fixed_keys`` with each subset of ``cube_keys``."""
    sizes = range(len(cube_keys) + 1)
    grouping_sets = [
        [*fixed_keys, *subset]
        for size in sizes
        for subset in combinations(cube_keys, size)
    ]
    return df.groupingSets(grouping_sets, *fixed_keys, *cube_keys)


def revenue_cube(
    customers: DataFrame, subscriptions: DataFrame, as_of: date
) -> DataFrame:
    """Compute :func:`revenue_by` for every subset of segment, channel and plan.

    ``rolled_up`` is a bitmask of the omitted dimensions (segment 4, channel 2, plan 1), so 7 marks
    the monthly total. Revenue is rolled up from the finest grain. Distinct customer counts are not
    additive, so each table is cubed over its own dimensions before the join, which yields all eight
    grouping sets.
    """
    base_grain_mrr = monthly_mrr(customers, subscriptions, as_of, DIMENSIONS)
    totals = _group_by_subsets(base_grain_mrr, ["month_start"], DIMENSIONS).agg(
        grouping_id().alias("rolled_up"), *sum_columns("mrr")
    )
    activity_by_plan = build_activity_bitmaps(
        spans.month_spans(subscriptions, as_of), ["plan"]
    )
    activity = _group_by_subsets(
        activity_by_plan, ["customer_id", "word"], ["plan"]
    ).agg(grouping_id().alias("plan_left_out"), bit_or("bits").alias("bits"))
    attributes = _group_by_subsets(
        filter_with_customer_id(customers), ["customer_id"], CUSTOMER_DIMENSIONS
    ).agg(grouping_id().alias("labels_left_out"))
    # Unmatched customers have no attributes, so they go in the null group of all four grouping sets.
    grouping_ids_expr = "explode(if(labels_left_out IS NULL, array(0, 1, 2, 3), array(labels_left_out)))"
    activity_cube = (
        activity.join(attributes, "customer_id", "left")
        .withColumn("level", expr(grouping_ids_expr))
        .withColumn("rolled_up", expr("2 * level + plan_left_out"))
    )
    group_keys = ["rolled_up", *DIMENSIONS]
    return with_arpu(
        totals.select("month_start", *group_keys, "mrr"),
        count_active_customers(activity_cube, group_keys),
        group_keys,
    )


def _active_customer_delta() -> Column:
    """Return 1 for a delta that activates a customer, -1 for one that deactivates them, else 0."""
    active_subscriptions = F.sum("live").over(
        cumulative_frame(spans.timeline_window("customer_id"))
    )
    delta = (active_subscriptions > 0).cast("int") - (
        active_subscriptions > col("live")
    ).cast("int")
    return when(isnotnull("customer_id"), delta).otherwise(0)


def daily_mrr(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Compute daily subscriptions, MRR and distinct customers from the first start to ``as_of``."""
    active_spans = spans.day_spans(subscriptions, as_of)
    customer_deltas = (
        spans.spans_to_deltas(active_spans, ["customer_id"])
        .withColumn("active_customers", _active_customer_delta())
        .groupBy("start")
        .agg(*sum_columns("active_customers"))
    )
    # Both broadcast DataFrames have at most one row per day, so the date range bounds their size.
    deltas = spans.spans_to_deltas(active_spans, [], mrr="price_mrr").join(
        broadcast(customer_deltas), "start"
    )
    totals = spans.explode_periods(spans.accumulate_deltas(deltas, []))
    days = subscriptions.agg(
        unix_date(to_date(F.min("start_date"))).alias("first")
    ).select(explode_range(col("first"), lit(to_epoch_day(as_of))).alias("period"))
    return days.join(broadcast(totals), "period", "left").select(
        date_from_unix_date("period").alias("calendar_date"),
        coalesce("live", lit(0)).alias("live_subscriptions"),
        *fill_nulls_with_zero("mrr", "active_customers"),
    )


def recognized_revenue(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Compute the ``revenue`` recognized in each month through ``as_of``, prorated daily.

    Unlike month-end MRR, this includes subscriptions that start and end within a month and prorates
    mid-month starts. ``days`` is the number of days in the month with an active subscription.
    """
    active_runs = spans.spans_to_runs(
        spans.day_spans(subscriptions, as_of), [], mrr="price_mrr"
    ).where("live > 0")
    days_in_month = dayofmonth(last_day("month_start"))
    return (
        spans.explode_periods(active_runs)
        .groupBy(trunc(date_from_unix_date("period"), "month").alias("month_start"))
        .agg(count("*").alias("days"), *sum_columns("mrr"))
        .select(
            "month_start", "days", safe_divide("mrr", days_in_month).alias("revenue")
        )
    )
