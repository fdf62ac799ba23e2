"""Forecast MRR per segment with a weighted ensemble of linear trends.

Each trend extrapolates the average monthly change over a different lookback window. Trends are
weighted per segment by inverse recent mean squared error (Bates and Granger, 1969). Slopes and
weights use only trailing windows, so a forecast from an earlier origin is a leakage-free backtest.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    first,
    greatest,
    lag,
    lead,
    lit,
    posexplode,
)

from runrate.functions.money import coalesce_zero, safe_divide
from runrate.functions.periods import month_of, month_start
from runrate.operators import spans
from runrate.operators.accounts import mrr_by_attribute

# Lookback window of each trend, in months.
TREND_MONTHS = (3, 6, 12, 24)

# Number of trailing months used to compute each trend's mean squared error.
EVALUATION_MONTHS = 12

# Added to the mean squared error so that a trend with zero error gets a large but finite weight.
ERROR_FLOOR = 1e-4


def _segment_series(
    customers: DataFrame, subscriptions: DataFrame, as_of: date
) -> DataFrame:
    """Return each segment's ``mrr`` for every month number from its first through ``as_of``."""
    runs = mrr_by_attribute("segment", customers, subscriptions, as_of)
    bounded_runs = spans.with_span(
        runs, col("start"), coalesce("stop", lit(month_of(as_of) + 1))
    )
    return spans.explode_periods(bounded_runs).withColumn(
        "mrr", col("mrr").cast("double")
    )


def mrr_forecast(
    customers: DataFrame, subscriptions: DataFrame, as_of: date, months_ahead: int = 6
) -> DataFrame:
    """Forecast MRR from the as-of month and, alongside actuals, from ``months_ahead`` earlier."""
    as_of_month, mrr = month_of(as_of), col("mrr")
    segment_window = Window.partitionBy("segment").orderBy("period")
    slopes, errors = {}, {}
    for lookback in TREND_MONTHS:
        trend_window, slope_col = (
            segment_window.rowsBetween(-lookback, 0),
            f"slope_{lookback}",
        )
        slopes[slope_col] = coalesce_zero(
            safe_divide(
                mrr - first(mrr).over(trend_window), count(mrr).over(trend_window) - 1
            )
        )
        predicted = lag(mrr + col(slope_col) * months_ahead, months_ahead).over(
            segment_window
        )
        errors[f"error_{lookback}"] = F.pow(mrr - predicted, 2)
    eval_window = segment_window.rowsBetween(1 - EVALUATION_MONTHS, 0)
    weights = [
        1 / (coalesce_zero(avg(error_col).over(eval_window)) + ERROR_FLOOR)
        for error_col in errors
    ]
    trend = sum(
        weight * col(slope_col) for weight, slope_col in zip(weights, slopes)
    ) / sum(weights)
    actuals = [lead(mrr, step + 1).over(segment_window) for step in range(months_ahead)]
    horizon = col("step") + 1
    return (
        _segment_series(customers, subscriptions, as_of)
        .withColumns(slopes)
        .withColumns(errors)
        .withColumns({"trend": trend, "outcomes": array(*actuals)})
        .where(col("period").isin(as_of_month - months_ahead, as_of_month) & (mrr > 0))
        .select("*", posexplode("outcomes").alias("step", "actual_mrr"))
        .select(
            month_start("period").alias("origin_month"),
            "segment",
            month_start(col("period") + horizon).alias("month_start"),
            greatest(mrr + col("trend") * horizon, lit(0.0)).alias("forecast_mrr"),
            "actual_mrr",
        )
    )
