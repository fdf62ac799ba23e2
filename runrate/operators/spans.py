"""Aggregate over time spans without exploding them into one row per span and period.

A *span* is a row covering the half-open interval from ``start`` (inclusive) to ``stop``
(exclusive), in month or day indexes. Each span becomes two *deltas*, positive at its start and
negative at its stop. Map-side aggregation reduces these to at most one per key and period, so a
key's size is bounded by the number of periods, however many input rows it has. A cumulative sum
of the deltas gives *runs*: spans over which a key's totals are constant. Only the final totals
are exploded into one row per period.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    expr,
    greatest,
    isnull,
    last_day,
    lead,
    least,
    lit,
    pmod,
    sequence,
    to_date,
    unix_date,
)
from pyspark.sql.types import DateType

from runrate.functions.columns import ColumnOrName, alias_columns, sum_columns
from runrate.functions.periods import (
    MONTHS_PER_YEAR,
    to_epoch_day,
    month_number,
    month_of,
    month_start,
)
from runrate.functions.windows import cumulative_frame
from runrate.sources.sizing import estimate_task_count


def month_bounds(subscriptions: DataFrame, as_of: date) -> tuple[Column, Column]:
    """Return the start and stop of the months in which a subscription is active at month end.

    Both dates are inclusive and a null end is open-ended. The as-of month also uses its last day.
    """
    start = month_number("start_date")
    if not isinstance(subscriptions.schema["start_date"].dataType, DateType):
        # The cutoff is 00:00 on the month's last day; a later start counts from the next month.
        start += (col("start_date") > last_day("start_date")).cast("int")
    stop = least(month_number(date_add("end_date", 1)), lit(month_of(as_of) + 1))
    return start, stop


def month_spans(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Convert subscriptions that cover a month end to spans, using :func:`month_bounds`."""
    return with_span(subscriptions, *month_bounds(subscriptions, as_of))


def priced_spans(
    subscriptions: DataFrame, as_of: date, *extra_columns: str
) -> DataFrame:
    """Prune :func:`month_spans` to the customer, bounds, price and ``extra_columns`` for a join."""
    active = month_spans(subscriptions, as_of)
    return active.select("customer_id", *extra_columns, "start", "stop", "price_mrr")


def day_spans(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Convert subscriptions to spans of their active days, through ``as_of``."""
    stop = least(unix_date("end_date"), lit(to_epoch_day(as_of))) + 1
    return with_span(subscriptions, unix_date(to_date("start_date")), stop)


def live_on(day: date) -> Column:
    """Return a predicate matching subscriptions that are active on ``day``."""
    return (col("start_date") <= day) & (isnull("end_date") | (col("end_date") >= day))


def filter_valid_periods(subscriptions: DataFrame) -> DataFrame:
    """Cast ``start_date`` to a date and keep rows with a customer ID that cover at least one day."""
    start = col("start_date")
    end = col("end_date")
    return subscriptions.withColumn("start_date", to_date(start)).where(
        col("customer_id").isNotNull()
        & start.isNotNull()
        & (end.isNull() | (end >= start))
    )


def with_span(df: DataFrame, start: Column, stop: Column) -> DataFrame:
    """Add ``start`` and ``stop`` columns and drop rows whose span is empty."""
    return df.withColumns({"start": start, "stop": stop}).where(
        col("start") < col("stop")
    )


def sum_prices_by_span(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum ``price_mrr`` by key and span bounds.

    For low-cardinality keys, this is the cheapest first step: one map-side addition per row.
    """
    return spans.groupBy(*keys, "start", "stop").agg(*sum_columns("price_mrr"))


def timeline_window(*keys: str) -> WindowSpec:
    """Return a chronological window over a key's deltas or runs (at most one row per period)."""
    return Window.partitionBy(*keys).orderBy("start")


def spans_to_deltas(
    spans: DataFrame, keys: Sequence[str], **amounts: ColumnOrName
) -> DataFrame:
    """Compute the change in each amount and the ``live`` span count per key and ``start`` period.

    Null amounts count as 0.
    """
    delta_aggs = {
        name: expr(f"coalesce(sum(if(sign > 0, {name}, -{name})), 0)")
        for name in amounts
    }
    return (
        spans.select(*keys, "start", "stop", *alias_columns(amounts))
        .withColumn("sign", expr("explode(array(1, -1))"))
        .groupBy(*keys, expr("if(sign > 0, start, stop) AS start"))
        .agg(expr("sum(sign) AS live"), *alias_columns(delta_aggs))
    )


def accumulate_deltas(deltas: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Accumulate deltas into runs. ``live`` is 0 for gaps and the last run, whose stop is null."""
    window = timeline_window(*keys)
    amount_columns = [name for name in deltas.columns if name not in (*keys, "start")]
    return deltas.select(
        *keys,
        "start",
        lead("start").over(window).alias("stop"),
        *[
            F.sum(name).over(cumulative_frame(window)).alias(name)
            for name in amount_columns
        ],
    )


def spans_to_runs(
    spans: DataFrame, keys: Sequence[str], **amounts: ColumnOrName
) -> DataFrame:
    """Return the runs of each key, with the ``live`` span count and the sum of each amount."""
    return accumulate_deltas(spans_to_deltas(spans, keys, **amounts), keys)


def count_periods(spans: DataFrame) -> int:
    """Return the number of rows that :func:`explode_periods` would produce."""
    return spans.agg(F.sum(col("stop") - col("start"))).first()[0] or 0


def repartition_by_year(spans: DataFrame, total_months: int, key: str) -> DataFrame:
    """Split spans at year boundaries and range-partition them by year and ``key``.

    ``total_months`` is the approximate combined length of the spans and sets the partition count.
    A month-partitioned write sorts each task's rows and opens one file per month. This keeps both
    rows and files per task low, and shuffles only spans, which are far fewer than exploded rows.
    """
    start, stop = col("start"), col("stop")
    year_starts = sequence(
        start - pmod(start, MONTHS_PER_YEAR), stop - 1, lit(MONTHS_PER_YEAR)
    )
    yearly_spans = spans.withColumn("january", explode(year_starts)).withColumns(
        {
            "start": greatest(start, "january"),
            "stop": least(stop, col("january") + MONTHS_PER_YEAR),
        }
    )
    # Include the remaining columns so that null or hot keys are split across partitions.
    partition_columns = "january", key, *spans.drop(key).columns
    num_partitions = estimate_task_count(spans.sparkSession, total_months)
    return yearly_spans.repartitionByRange(num_partitions, *partition_columns).drop(
        "january"
    )


def explode_periods(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per ``period`` index."""
    periods = explode(sequence("start", col("stop") - 1))
    return spans.withColumn("period", periods).drop("start", "stop")


def explode_months(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per month, with its ``period`` index and ``month_start``."""
    return explode_periods(spans).withColumn("month_start", month_start("period"))


def monthly_sums(
    spans: DataFrame, keys: Sequence[str], **amounts: ColumnOrName
) -> DataFrame:
    """Count ``live`` spans and sum each amount per key and month, omitting months with no span."""
    return explode_months(spans_to_runs(spans, keys, **amounts).where(col("live") > 0))
