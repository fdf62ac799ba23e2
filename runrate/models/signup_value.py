"""Predict a new account's first-year revenue from the attributes known at signup.

This hierarchical credibility model groups accounts by segment, then acquisition cost band, then
channel. Each group's mean revenue is shrunk towards its parent group's estimate, with stronger
shrinkage for smaller groups. Training is a single aggregation, and the model is stored as a
table.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    count,
    expr,
    floor,
    greatest,
    grouping_id,
    isnotnull,
    least,
    lit,
    log2,
    percentile_approx,
    when,
)

from runrate.functions.money import coalesce_zero
from runrate.functions.periods import MONTHS_PER_YEAR, month_number, month_of
from runrate.operators import spans
from runrate.operators.accounts import (
    ATTRIBUTES,
    filter_with_customer_id,
    lookup_profile,
    build_profiles,
)
from runrate.operators.skew import lookup_join
from runrate.sources.releases import new_release, read_published
from runrate.sources.scratch import materialize, store

log = logging.getLogger(__name__)

# Ordered from coarsest to finest.
HIERARCHY_LEVELS = ("segment", "cost_band", "acquisition_channel")

# Account count at which a group's mean and its parent's estimate get equal weight.
HALF_CREDIBILITY = 25

OUTLIER_QUANTILE = 0.999


def first_year_revenue(
    customers: DataFrame, subscriptions: DataFrame, as_of: date
) -> DataFrame:
    """Return each account's attributes and ``actual_revenue`` (null until its first year ends)."""
    signup_month = month_number("signup_date")
    year_end = signup_month + MONTHS_PER_YEAR
    active_spans = filter_with_customer_id(spans.priced_spans(subscriptions, as_of))
    first_year_spans = spans.with_span(
        lookup_profile(active_spans, customers, "signup_date"),
        greatest("start", signup_month),
        least("stop", year_end),
    )
    account_revenue = first_year_spans.groupBy("customer_id").agg(
        expr("sum(price_mrr * (stop - start)) earned")
    )
    actual = when(year_end <= month_of(as_of) + 1, coalesce_zero("earned"))
    return (
        build_profiles(customers)
        .where(isnotnull("signup_date"))
        .join(account_revenue, "customer_id", "left")
        .select("customer_id", *ATTRIBUTES, actual.alias("actual_revenue"))
    )


def _with_cost_band(accounts: DataFrame) -> DataFrame:
    """Add ``cost_band``, the log2 bucket of ``cac``. It is null for null or non-positive costs."""
    return accounts.withColumn("cost_band", floor(log2("cac")))


def train(accounts: DataFrame, outlier_quantile: float = OUTLIER_QUANTILE) -> DataFrame:
    """Build the model table: ``accounts`` and ``revenue`` per group at each hierarchy ``depth``.

    Revenue is winsorized at ``outlier_quantile`` so that a single outlier cannot dominate a group's
    estimate. A quantile of 1 disables the cap.
    """
    labelled = accounts.where(col("actual_revenue").isNotNull())
    revenue = greatest(col("actual_revenue").cast("double"), lit(0.0))
    revenue_cap = labelled.agg(
        coalesce_zero(percentile_approx(revenue, outlier_quantile))
    ).first()[0]
    return (
        _with_cost_band(labelled)
        .rollup(*HIERARCHY_LEVELS)
        .agg(
            (len(HIERARCHY_LEVELS) - bit_count(grouping_id())).alias("depth"),
            count("*").alias("accounts"),
            F.sum(least(revenue, lit(revenue_cap))).alias("revenue"),
        )
    )


def predict(model: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``predicted_revenue``. Unseen groups fall back to their parent group's estimate."""
    global_totals = model.where(col("depth") == 0).first()
    global_mean = (
        global_totals.revenue / global_totals.accounts if global_totals else 0.0
    )
    banded_accounts = _with_cost_band(accounts)
    predictions = banded_accounts.withColumn("predicted_revenue", lit(global_mean))
    shrunk_estimate = (
        coalesce_zero("revenue") + HALF_CREDIBILITY * col("predicted_revenue")
    ) / (coalesce_zero("accounts") + HALF_CREDIBILITY)
    for depth in range(1, len(HIERARCHY_LEVELS) + 1):
        join_keys = HIERARCHY_LEVELS[:depth]
        group_totals = model.where(col("depth") == depth).select(
            *join_keys, "accounts", "revenue"
        )
        predictions = (
            lookup_join(
                predictions,
                group_totals,
                join_keys,
                keys_from=banded_accounts,
                null_safe=True,
            )
            .withColumn("predicted_revenue", shrunk_estimate)
            .drop("accounts", "revenue")
        )
    return predictions.drop("cost_band")


def _compute_test_error(
    predictions: DataFrame, training_mean: float | None
) -> DataFrame:
    actual = col("actual_revenue").cast("double")
    return predictions.agg(
        count(actual).alias("accounts"),
        avg(F.abs(actual - col("predicted_revenue"))).alias("mean_absolute_error"),
        avg(F.abs(actual - lit(training_mean))).alias("error_of_training_mean"),
    )


def signup_value_model(
    customers: DataFrame,
    subscriptions: DataFrame,
    as_of: date,
    train_before: date,
    target: str,
    outlier_quantile: float = OUTLIER_QUANTILE,
) -> DataFrame:
    """Train on signups before ``train_before`` and predict revenue for those on or after it.

    The ``model`` and its ``test_error`` on the holdout accounts are published under ``target``.
    See :func:`train` for ``outlier_quantile``.
    """
    accounts = materialize(first_year_revenue(customers, subscriptions, as_of))
    is_training = col("signup_date") < train_before
    training_set = accounts.where(is_training)
    training_mean = training_set.agg(avg("actual_revenue").cast("double")).first()[0]
    with new_release(accounts.sparkSession, target) as release_dir:
        model = store(train(training_set, outlier_quantile), f"{release_dir}/model")
        predictions = predict(model, accounts.where(~is_training))
        metrics = store(
            _compute_test_error(predictions, training_mean), f"{release_dir}/test_error"
        )
    log.info("signup value test: %s", metrics.first().asDict())
    return predictions.select("customer_id", "actual_revenue", "predicted_revenue")


def predict_with_saved_model(
    spark: SparkSession, target: str, customers: DataFrame
) -> DataFrame:
    """Score every account with the model published under ``target``, without retraining."""
    model = read_published(spark, target, "model")
    return predict(model, build_profiles(customers)).select(
        "customer_id", "predicted_revenue"
    )
