"""CDC operators for the billing change log, which is delivered at least once and in any order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, equal_null, isnull, max_by, struct, when

from runrate.operators.skew import OrderedGroups, lookup_join

VALUE_COLUMNS = ("customer_id", "plan", "start_date", "end_date", "price_mrr")
SUBSCRIPTION_COLUMNS = ("subscription_id", *VALUE_COLUMNS)


def is_delete_op() -> Column:
    """Return whether a change is a delete. Any other op, including null, is an upsert."""
    return col("op").eqNullSafe("delete")


def latest_changes(changes: DataFrame, *within: str) -> DataFrame:
    """Return the change with the highest ``change_id`` per subscription and ``within`` columns."""
    keys = ("subscription_id", *within)
    latest = max_by(struct("change_id", "op", *VALUE_COLUMNS), "change_id").alias(
        "latest"
    )
    return changes.groupBy(*keys).agg(latest).select(*keys, "latest.*")


def get_surviving_subscriptions(latest: DataFrame) -> DataFrame:
    """Return the subscriptions whose latest change is not a delete."""
    return latest.where(~is_delete_op()).select(*SUBSCRIPTION_COLUMNS)


def filter_changed_rows(latest: DataFrame, df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose subscription has a change in ``latest``."""
    return lookup_join(
        df, latest.select("subscription_id"), ["subscription_id"], "left_semi"
    )


def filter_unchanged_rows(latest: DataFrame, df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` with no change in ``latest``, including those with a null ID."""
    return lookup_join(
        df, latest.select("subscription_id"), ["subscription_id"], "left_anti"
    )


def filter_newer_changes(latest: DataFrame, applied: DataFrame) -> DataFrame:
    """Return the changes in ``latest`` newer than any already ``applied`` to their subscription."""
    watermarks = applied.select("subscription_id", col("change_id").alias("applied_id"))
    return (
        latest.join(watermarks, "subscription_id", "left")
        .where(isnull("applied_id") | (col("change_id") > col("applied_id")))
        .drop("applied_id")
    )


def subscription_history(changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each subscription, with one version per state change.

    Changes that leave the state unchanged are dropped. This also removes duplicate deliveries,
    which sort next to each other.
    """
    states = changes.select(
        "subscription_id",
        "change_id",
        "changed_at",
        when(~is_delete_op(), struct(*VALUE_COLUMNS)).alias("state"),
    )
    has_state = col("state").isNotNull()
    versions = (
        OrderedGroups.of(states, ["subscription_id"], ["change_id"])
        .lag("state", alias="previous")
        .where(~equal_null("state", "previous"))
        .lead("changed_at", alias="valid_to")
        .running_sums(version_no=has_state.cast("int"))
    )
    return versions.rows.where(has_state).select(
        "subscription_id",
        "version_no",
        "state.*",
        col("changed_at").alias("valid_from"),
        "valid_to",
    )
