"""Streaming jobs that process all available raw table files and then stop.

Rerunning a job with the same ``target`` processes only the files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from runrate.assumptions import Assumptions
from runrate.functions.periods import last_day_of, month_of
from runrate.jobs.raw_tables import RawTables
from runrate.plans.common import MID_JUNE_2025, format_report
from runrate.sources.scratch import new_folder_path, unique_name
from runrate.sources.tables import Sources, stream_table
from runrate.streaming import ledger
from runrate.streaming.subscriptions import PlanRevenueStream
from runrate.streaming.workbooks import WorkbookLoadStream


def stream_mrr_change(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Incrementally update monthly MRR movements as ledger entries arrive."""
    target = target or new_folder_path(spark, "mrr_change")
    job = ledger.MrrChangeStream(spark, target)
    return format_report(job.catch_up(stream_table(spark, location, "mrr_events")))


def stream_ledger_upsert(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Upsert a stream with duplicates and corrections into a ledger with one row per entry."""
    target = target or new_folder_path(spark, "ledger_upsert")
    job = ledger.CleanLedgerStream(spark, target)
    return format_report(job.catch_up(stream_table(spark, location, "mrr_events")))


def stream_customer_balance(
    spark: SparkSession,
    location: str,
    assumptions: Assumptions = MID_JUNE_2025,
    target: str | None = None,
) -> DataFrame:
    """Incrementally update each account's MRR balance and churn status."""
    target = target or new_folder_path(spark, "customer_balance")
    job = ledger.CustomerBalanceStream(spark, target, assumptions.as_of)
    return format_report(job.catch_up(stream_table(spark, location, "mrr_events")))


def stream_segment_churn(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Aggregate churn by customer segment over sliding seven-day windows."""
    target = target or new_folder_path(spark, "segment_churn")
    job = ledger.SegmentChurnStream(
        spark, target, Sources.at(spark, location).customers
    )
    return format_report(job.catch_up(stream_table(spark, location, "mrr_events")))


def stream_winbacks(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Match each churn event to the same account's reactivation within 90 days."""
    target = target or new_folder_path(spark, "winbacks")
    job = ledger.WinbackStream(spark, target)
    return format_report(job.catch_up(stream_table(spark, location, "mrr_events")))


def stream_subscription_mrr(
    spark: SparkSession,
    location: str,
    assumptions: Assumptions = MID_JUNE_2025,
    target: str | None = None,
) -> DataFrame:
    """Incrementally update the as-of month's closing MRR per plan from subscription changes."""
    target = target or new_folder_path(spark, "subscription_mrr")
    month_end = last_day_of(month_of(assumptions.as_of))
    job = PlanRevenueStream(
        spark, target, Sources.at(spark, location).subscriptions, month_end
    )
    return format_report(
        job.catch_up(stream_table(spark, location, "subscription_changes"))
    )


def stream_workbook_load(
    spark: SparkSession,
    location: str,
    target: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Ingest incoming workbooks, into a new schema by default, and return the upload log."""
    target = target or new_folder_path(spark, "workbook_load")
    tables = RawTables(spark, schema or unique_name("raw"), f"{target}/tables")
    job = WorkbookLoadStream(tables, target)
    return job.catch_up(stream_table(spark, location, "workbooks")).drop("error")
