"""Jobs that publish results and refresh stored tables."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import date
from functools import reduce
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from runrate.assumptions import Assumptions
from runrate.functions.periods import last_day_of, month_of
from runrate.jobs import marts, views
from runrate.jobs.month_history import MonthHistory
from runrate.jobs.rollover import roll_over
from runrate.jobs.subscription_store import SubscriptionStore
from runrate.operators import changes
from runrate.plans.common import MID_JUNE_2025, format_report
from runrate.sources import catalog
from runrate.sources.releases import publish
from runrate.sources.scratch import new_folder_path, unique_name
from runrate.sources.tables import CATALOG_PREFIX, Sources


def _summarize_results(results: Mapping[str, DataFrame], name_column: str) -> DataFrame:
    """Return the ``row_count``, ``first_month`` and ``last_month`` of each stored result."""

    def summarize(name: str, df: DataFrame) -> DataFrame:
        month_columns = [
            column for column in ("month_start", "cohort_month") if column in df.columns
        ]
        month = coalesce(*month_columns, lit(None).cast("date"))
        return df.agg(
            lit(name).alias(name_column),
            count("*").alias("row_count"),
            F.min(month).alias("first_month"),
            F.max(month).alias("last_month"),
        )

    return reduce(
        DataFrame.union, [summarize(name, df) for name, df in results.items()]
    )


def publish_marts(
    spark: SparkSession,
    location: str,
    assumptions: Assumptions = MID_JUNE_2025,
    schema: str = "stg",
) -> DataFrame:
    """Write the fifteen standard marts and return each table's row count and month range."""
    sources = Sources.at(spark, location)
    tables = marts.publish_marts(
        spark, sources, schema, assumptions, new_folder_path(spark, schema)
    )
    return _summarize_results(tables, "table_name")


def install_views(
    spark: SparkSession,
    location: str,
    assumptions: Assumptions = MID_JUNE_2025,
    schema: str = "live",
    sql_folder: str | None = None,
) -> DataFrame:
    """Create views for the standard marts, then run the SQL files in ``sql_folder`` against them.

    Returns the result of the last query. The default files compute revenue per customer.
    """
    catalog.create_schema(spark, schema, new_folder_path(spark, schema))
    if location.startswith(CATALOG_PREFIX):
        raw_schema = location.removeprefix(CATALOG_PREFIX)
    else:
        raw_schema = schema
        views.register_folder(spark, location, raw_schema)
    views.install_views(spark, raw_schema, schema, assumptions)
    if sql_folder:
        scripts = views.read_sql_files(spark, sql_folder)
    else:
        examples_dir = resources.files(__package__) / "analyst_sql"
        scripts = {
            sql_file.name: sql_file.read_text() for sql_file in examples_dir.iterdir()
        }
    return views.run_sql_files(spark, scripts, schema)


def export_dashboard(
    spark: SparkSession,
    location: str,
    assumptions: Assumptions = MID_JUNE_2025,
    target: str | None = None,
) -> DataFrame:
    """Refresh the four dashboard panel exports and return their row counts and month ranges."""
    target = target or new_folder_path(spark, "dashboard")
    panels = marts.export_dashboard(
        spark, Sources.at(spark, location), target, assumptions
    )
    return _summarize_results(panels, "panel")


def backfill_months(
    spark: SparkSession,
    location: str,
    assumptions: Assumptions = MID_JUNE_2025,
    target: str | None = None,
    pause_after: date = date(2022, 12, 1),
) -> DataFrame:
    """Backfill the monthly subscription history in two runs and report which wrote each month.

    The first run stops after ``pause_after``. The second detects and writes the missing months.
    """
    sources = Sources.at(spark, location)
    history = MonthHistory(spark, target or new_folder_path(spark, "month_history"))
    history.backfill(
        sources.customers,
        sources.subscriptions,
        assumptions.as_of,
        stop_after=pause_after,
    )
    history.backfill(sources.customers, sources.subscriptions, assumptions.as_of)
    return format_report(history.progress())


def refresh_mrr_extension(
    spark: SparkSession,
    location: str,
    assumptions: Assumptions = MID_JUNE_2025,
    target: str | None = None,
) -> DataFrame:
    """Apply the change log to the monthly subscription history and return restatements by month.

    Months missing from ``target`` are first backfilled from the exported subscriptions.
    """
    sources = Sources.at(spark, location)
    history = MonthHistory(spark, target or new_folder_path(spark, "month_history"))
    history.backfill(
        sources.customers,
        sources.subscriptions,
        assumptions.as_of,
        months_per_step=None,
    )
    return format_report(history.refresh(sources.customers, sources.changes))


def merge_subscription_changes(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Upsert the change log into the subscription store and return the merged subscriptions.

    If the store does not exist, it is first initialized from the exported subscriptions.
    """
    sources = Sources.at(spark, location)
    store = SubscriptionStore(spark, target or new_folder_path(spark, "subscriptions"))
    if not store.exists():
        store.load(sources.subscriptions)
    store.merge(sources.changes)
    return format_report(store.read())


def subscription_history(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Write the change log as SCD Type 2 history so that past reports can be reproduced."""
    history_df = changes.subscription_history(Sources.at(spark, location).changes)
    tables = publish(
        target or new_folder_path(spark, "subscription_history"), history=history_df
    )
    return format_report(tables["history"])


def month_rollover(
    spark: SparkSession,
    location: str,
    assumptions: Assumptions = MID_JUNE_2025,
    schema: str | None = None,
) -> DataFrame:
    """Simulate a month rollover: build the stored results, then advance them by one month.

    Both runs share a new folder and, by default, a new schema. For scheduled jobs, use
    ``jobs.rollover.roll_over``, which performs a single run.
    """
    target = new_folder_path(spark, "rollover")
    schema = schema or unique_name("live")
    next_month_end = last_day_of(month_of(assumptions.as_of) + 1)
    next_as_of = next_month_end.replace(
        day=min(assumptions.as_of.day, next_month_end.day)
    )
    initial_df = roll_over(spark, location, target, assumptions, schema)
    rollover_df = roll_over(
        spark, location, target, replace(assumptions, as_of=next_as_of), schema
    )
    return format_report(initial_df.union(rollover_df), "as_of", "store", "item")
