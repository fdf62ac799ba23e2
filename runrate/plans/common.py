"""Shared defaults and helpers for the named reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from runrate.assumptions import Assumptions
from runrate.functions.money import cast_decimals_to_double
from runrate.model import RevenueModel
from runrate.sources.tables import Sources

# Pin the as-of date so that the named reports are reproducible regardless of the run date.
MID_JUNE_2025 = Assumptions(as_of=date(2025, 6, 15))


def load_revenue_model(
    spark: SparkSession, location: str, assumptions: Assumptions
) -> RevenueModel:
    """Build the revenue model from the raw tables at ``location``."""
    return RevenueModel(Sources.at(spark, location), assumptions)


def format_report(df: DataFrame, *sort_columns: str) -> DataFrame:
    """Cast decimal columns to double and sort by ``sort_columns`` (nulls last), if given."""
    df = cast_decimals_to_double(df)
    return df.orderBy(*map(asc_nulls_last, sort_columns)) if sort_columns else df


def format_monthly_report(df: DataFrame, *dimensions: str) -> DataFrame:
    """Format a report, sorting by ``month_start`` and then by ``dimensions``."""
    return format_report(df, "month_start", *dimensions)
