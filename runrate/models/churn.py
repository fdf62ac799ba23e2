"""Predict each paying account's churn probability at a fixed horizon.

A logistic regression is trained on month-end snapshots with known outcomes. Features are
point-in-time correct: they only use data through the snapshot month, so backtests have no leakage.
"""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    exists,
    explode,
    floor,
    lit,
    log1p,
    struct,
    when,
)

from runrate.functions.money import coalesce_zero, safe_divide
from runrate.functions.periods import month_number, month_of, month_start
from runrate.functions.windows import preceding_frame, cumulative_frame
from runrate.jobs.concurrency import run_all
from runrate.operators import spans
from runrate.operators.accounts import filter_with_customer_id, mrr_runs
from runrate.sources.releases import new_release, published_path
from runrate.sources.scratch import materialize, store

log = logging.getLogger(__name__)

HORIZON_MONTHS = 6

# By default, train on one month-end snapshot per quarter of the latest labelled year.
TRAINING_LAGS = (0, 3, 6, 9)

CATEGORICAL_FEATURES = ("segment", "acquisition_channel")
NUMERIC_FEATURES = ("size", "tenure", "steadiness", "last_change", "breadth")

# Feature hashing avoids special handling for unseen categories and high cardinality.
NUM_HASHED_FEATURES = 4096


def build_snapshots(
    customers: DataFrame, subscriptions: DataFrame, as_of: date, months: Sequence[int]
) -> DataFrame:
    """Build features and the ``churned`` label, if known, per month number and paying account."""
    timeline_window = spans.timeline_window("customer_id")
    account_window = Window.partitionBy("customer_id")
    start = col("start")
    stop = col("stop")
    month = col("month")
    mrr = col("mrr")
    label_month = month + HORIZON_MONTHS
    is_retained = exists(
        "paying", lambda run: (run.start <= label_month) & (label_month < run.stop)
    )
    # Take attributes from each account's earliest row so that later signups cannot change them.
    earliest_signups = (
        filter_with_customer_id(customers)
        .where(col("signup_date").isNotNull())
        .groupBy("customer_id")
        .agg(F.min(struct("signup_date", *CATEGORICAL_FEATURES)).alias("listed"))
    )
    has_signed_up = month_number("listed.signup_date") <= month
    return (
        mrr_runs(subscriptions, as_of)
        .where(mrr > 0)
        .withColumns(
            {
                "first_paid": F.min(start).over(cumulative_frame(timeline_window)),
                "previous_mrr": coalesce(F.lag(mrr).over(timeline_window), mrr),
                # The array is bounded because an account has at most one run per month.
                "paying": collect_list(struct(start, stop)).over(account_window),
            }
        )
        .join(earliest_signups, "customer_id", "left")
        .withColumn("month", explode(lit(sorted(set(months)))))
        .where((start <= month) & (month < stop))
        .select(
            month,
            "customer_id",
            *[
                when(has_signed_up, col("listed")[name]).alias(name)
                for name in CATEGORICAL_FEATURES
            ],
            F.log(mrr).alias("size"),
            log1p(month - col("first_paid")).alias("tenure"),
            log1p(month - start).alias("steadiness"),
            F.log(safe_divide(mrr, "previous_mrr")).alias("last_change"),
            F.log("live").alias("breadth"),
            when(label_month <= month_of(as_of), ~is_retained).alias("churned"),
        )
    )


def train(snapshots: DataFrame) -> PipelineModel:
    """Fit the churn pipeline on labelled snapshots."""
    # Add one featureless example per class as a weak prior. This keeps the model well defined, and
    # its scores strictly between 0 and 1, when the business has no churn history yet.
    prior = snapshots.sparkSession.range(0, 2, numPartitions=1).select(
        col("id").alias("label")
    )
    labelled = snapshots.select(
        *CATEGORICAL_FEATURES,
        *NUMERIC_FEATURES,
        col("churned").cast("long").alias("label"),
    )
    hasher = FeatureHasher(
        inputCols=[*CATEGORICAL_FEATURES, *NUMERIC_FEATURES],
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    classifier = LogisticRegression(regParam=0.01, maxIter=50, tol=1e-4)
    return Pipeline(stages=[hasher, classifier]).fit(
        labelled.unionByName(prior, allowMissingColumns=True)
    )


def score(model: PipelineModel, snapshots: DataFrame) -> DataFrame:
    """Predict the churn probability for each snapshot row."""
    return model.transform(snapshots).select(
        month_start("month").alias("origin_month"),
        "customer_id",
        "churned",
        vector_to_array("probability")[1].alias("score"),
    )


def evaluate_backtest(predictions: DataFrame) -> DataFrame:
    """Return one row with the account count, ROC AUC, mean score and observed churn rate.

    Scores are bucketed into 10,000 equal-width bins to bound the size of the cumulative sum window.
    """
    positives = col("lost")
    negatives = col("kept")
    negatives_below = coalesce_zero(
        F.sum(negatives).over(preceding_frame(Window.orderBy("bin")))
    )
    account_count = F.sum(positives + negatives)
    return (
        predictions.groupBy(floor(col("score") * 10_000).alias("bin"))
        .agg(
            count_if("churned").alias("lost"),
            count_if(~col("churned")).alias("kept"),
            F.sum("score").alias("score"),
        )
        .withColumn("outranked", positives * (negatives_below + negatives / 2))
        .agg(
            coalesce_zero(account_count).alias("accounts"),
            safe_divide(
                safe_divide(F.sum("outranked"), F.sum(positives)), F.sum(negatives)
            ).alias("area_under_roc"),
            safe_divide(F.sum("score"), account_count).alias("mean_score"),
            safe_divide(F.sum(positives), account_count).alias("churned_share"),
        )
    )


def score_churn_risk(
    customers: DataFrame,
    subscriptions: DataFrame,
    as_of: date,
    target: str,
    training_lags: Sequence[int] = TRAINING_LAGS,
) -> DataFrame:
    """Return churn scores for the as-of month and backtest scores for one horizon earlier.

    A separate model is trained for each origin month, using only the data available at that time.
    The current ``model`` and the ``backtest`` metrics are published under ``target``.

    ``training_lags`` limits the training set size. Each lag selects all paying accounts in the
    month-end snapshot that many months before the latest labelled one. For example, ``range(60)``
    selects five years of monthly snapshots.
    """
    if not training_lags or min(training_lags) < 0:
        raise ValueError(
            "training_lags must name at least one month, and none in the future"
        )
    spark = subscriptions.sparkSession
    as_of_month = month_of(as_of)
    origins = (as_of_month - HORIZON_MONTHS, as_of_month)
    training_months = {
        origin: [origin - HORIZON_MONTHS - lag for lag in training_lags]
        for origin in origins
    }
    months = [
        month for origin in origins for month in (origin, *training_months[origin])
    ]
    snapshots = materialize(build_snapshots(customers, subscriptions, as_of, months))
    with new_release(spark, target) as release_dir:

        def score_origin(origin: int) -> DataFrame:
            model = train(snapshots.where(col("month").isin(training_months[origin])))
            predictions = score(model, snapshots.where(col("month") == origin))
            if origin == as_of_month:
                model.save(f"{release_dir}/model")
            else:
                metrics = store(
                    evaluate_backtest(predictions), f"{release_dir}/backtest"
                )
                log.info("churn risk back-test: %s", metrics.first().asDict())
            return predictions

        backtest_scores, current_scores = run_all(spark, score_origin, origins).values()
    return backtest_scores.union(current_scores)


def score_with_saved_model(
    spark: SparkSession,
    target: str,
    customers: DataFrame,
    subscriptions: DataFrame,
    as_of: date,
) -> DataFrame:
    """Score the as-of month with the model published under ``target``, without retraining."""
    model = PipelineModel.load(published_path(spark, target, "model"))
    return score(
        model, build_snapshots(customers, subscriptions, as_of, [month_of(as_of)])
    )
