"""Cluster customers into tiers with k-means on MRR, tenure and growth."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    exp,
    lit,
    log,
    min_by,
    stddev_pop,
    struct,
    when,
)

from runrate.functions.money import safe_divide
from runrate.functions.periods import month_of
from runrate.operators.accounts import paying_runs
from runrate.sources.releases import publish
from runrate.sources.scratch import materialize

SEED = 7


def paying_accounts(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Return ``mrr``, ``paying_months`` and ``growth`` for accounts paying in the as-of month.

    ``growth`` is the ratio of current MRR to MRR in the account's first paying month.
    """
    current_mrr = F.max(when(col("stop") > month_of(as_of), col("mrr")))
    return (
        paying_runs(subscriptions, as_of)
        .groupBy("customer_id")
        .agg(
            current_mrr.alias("mrr"),
            F.sum(col("stop") - col("start")).alias("paying_months"),
            safe_divide(current_mrr, min_by("mrr", "start")).alias("growth"),
        )
        .where(col("mrr").isNotNull())
    )


def _features() -> list[Column]:
    return [log("mrr"), col("paying_months").cast("double"), log("growth")]


def assign_tiers(accounts: DataFrame, num_tiers: int = 5) -> DataFrame:
    """Add each account's ``tier``. Tiers are numbered from 0 in ascending order of centroid MRR."""
    feature_stats = [
        struct(avg(feature), stddev_pop(feature), F.min(feature) < F.max(feature))
        for feature in _features()
    ]
    standardized = [
        (feature - mean) / stddev
        for feature, (mean, stddev, has_variance) in zip(
            _features(), accounts.agg(*feature_stats).first()
        )
        if has_variance
    ]
    if not standardized:
        return accounts.withColumn("tier", lit(0))
    vectorized = accounts.withColumn("features", array_to_vector(array(*standardized)))
    model = KMeans(k=num_tiers, seed=SEED, tol=0.01).fit(vectorized)
    centroids = model.clusterCenters()
    clusters_by_mrr = sorted(
        range(len(centroids)), key=lambda cluster: tuple(centroids[cluster])
    )
    tier = array_position(lit(clusters_by_mrr), col("prediction")) - 1
    return model.transform(vectorized).select(
        *accounts.columns, tier.cast("int").alias("tier")
    )


def tier_centres(tiered_accounts: DataFrame) -> DataFrame:
    """Return each tier's customer count and its centroid in the original feature units."""
    mean_log_mrr, mean_tenure, mean_log_growth = map(avg, _features())
    return tiered_accounts.groupBy("tier").agg(
        count("*").alias("customers"),
        exp(mean_log_mrr).alias("mrr"),
        mean_tenure.alias("paying_months"),
        exp(mean_log_growth).alias("growth"),
    )


def customer_clusters(
    subscriptions: DataFrame, as_of: date, target: str, num_tiers: int = 5
) -> DataFrame:
    """Return paying accounts with their tiers and publish the tier ``centres`` under ``target``."""
    tiered_accounts = assign_tiers(
        materialize(paying_accounts(subscriptions, as_of)), num_tiers
    )
    publish(target, centres=tier_centres(tiered_accounts))
    return tiered_accounts
