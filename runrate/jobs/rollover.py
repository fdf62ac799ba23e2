"""Scheduled job that rolls all stored results forward to a new as-of date."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_format, lit, when

from runrate.assumptions import Assumptions
from runrate.functions.money import coalesce_zero
from runrate.functions.periods import last_day_of, month_of
from runrate.jobs import views
from runrate.jobs.concurrency import run_all
from runrate.jobs.month_history import MonthHistory
from runrate.sources import catalog
from runrate.sources.tables import Sources, stream_table
from runrate.streaming.ledger import CustomerBalanceStream
from runrate.streaming.subscriptions import PlanRevenueStream


def roll_over(
    spark: SparkSession,
    folder: str,
    target: str,
    assumptions: Assumptions | None = None,
    schema: str = "live",
) -> DataFrame:
    """Update the history, plan totals and balances under ``target``, and refresh the views.

    The as-of date is today unless set in ``assumptions``. Each store processes the new raw table
    files in ``folder`` and every month since its last run, giving the same result as a full
    recompute. Each update is idempotent, so the whole job is safe to rerun.

    Returns a summary of the stored results: as_of, store, item, item_count and amount.
    """
    assumptions = assumptions or Assumptions()
    as_of = assumptions.as_of
    sources = Sources.at(spark, folder)

    def update_history() -> DataFrame:
        history = MonthHistory(spark, f"{target}/history")
        history.backfill(
            sources.customers, sources.subscriptions, as_of, months_per_step=None
        )
        history.refresh(sources.customers, sources.changes)
        month = date_format("month_start", "yyyy-MM")
        return _aggregate_store_totals(
            history.totals(), "history", month, col("row_count"), "mrr"
        )

    def update_plans() -> DataFrame:
        month_end = last_day_of(month_of(as_of))
        job = PlanRevenueStream(
            spark, f"{target}/plans", sources.subscriptions, month_end
        )
        totals = job.catch_up(stream_table(spark, folder, "subscription_changes"))
        return _aggregate_store_totals(
            totals, "plans", col("plan"), col("active_subscriptions"), "mrr"
        )

    def update_balances() -> DataFrame:
        job = CustomerBalanceStream(spark, f"{target}/balances", as_of)
        accounts = job.catch_up(stream_table(spark, folder, "mrr_events"))
        status = when(col("churned"), "churned").otherwise("not_churned")
        return _aggregate_store_totals(accounts, "balances", status, lit(1), "balance")

    summaries = run_all(
        spark, lambda update: update(), (update_history, update_plans, update_balances)
    )
    catalog.create_schema(spark, schema, f"{target}/views")
    views.register_folder(spark, folder, schema)
    views.install_views(spark, schema, schema, assumptions)
    return reduce(DataFrame.union, summaries.values()).select(
        lit(as_of).alias("as_of"), "*"
    )


def _aggregate_store_totals(
    df: DataFrame, store_name: str, item: Column, count: Column, amount_col: str
) -> DataFrame:
    return df.groupBy(lit(store_name).alias("store"), item.alias("item")).agg(
        F.sum(count).alias("item_count"),
        coalesce_zero(F.sum(amount_col)).alias("amount"),
    )
