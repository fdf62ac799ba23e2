"""Normalize cell data from online spreadsheets before loading."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from runrate.operators import sheets
from runrate.plans.common import format_report
from runrate.sources.releases import publish
from runrate.sources.scratch import new_folder_path
from runrate.sources.tables import Sources

SHEET_OVERRIDES = {"Ads Daily": "ad_spend"}


def nonempty_sheets(spark: SparkSession, location: str) -> DataFrame:
    """Return the sheets with data below the header and the number of rows each will load."""
    sources = Sources.at(spark, location)
    return sheets.nonempty_sheets(sources.sheets, sources.cells)


def route_sheets(
    spark: SparkSession, location: str, overrides: Mapping[str, str] = SHEET_OVERRIDES
) -> DataFrame:
    """Map each sheet to a sanitized table name, choosing one sheet when names collide."""
    sources = Sources.at(spark, location)
    return sheets.route_sheets(sources.sheets, sources.cells, overrides)


def normalize_columns(spark: SparkSession, location: str) -> DataFrame:
    """Convert each sheet's free-form headers to unique, sanitized column names."""
    return sheets.normalize_columns(Sources.at(spark, location).cells)


def coerce_temporal(spark: SparkSession, location: str) -> DataFrame:
    """Cast columns with date-like names to timestamps, skipping any with an unparseable value."""
    return sheets.coerce_temporal(Sources.at(spark, location).cells)


def infer_types(spark: SparkSession, location: str) -> DataFrame:
    """Infer a nullable type for each sheet column from all of its values."""
    return sheets.infer_types(Sources.at(spark, location).cells)


def stack_sheets(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Union all sheets named subscriptions into one typed table, then publish and return it."""
    sources = Sources.at(spark, location)
    stacked_df = sheets.stack_sheets(
        sources.sheets, sources.cells, "subscriptions", sheets.SUBSCRIPTION_FIELDS
    )
    published = publish(
        target or new_folder_path(spark, "stacked_sheets"), subscriptions=stacked_df
    )
    return format_report(published["subscriptions"])


def schema_drift(spark: SparkSession, location: str) -> DataFrame:
    """Detect missing, renamed, reordered or retyped columns across sheets with the same name."""
    sources = Sources.at(spark, location)
    return sheets.schema_drift(sources.sheets, sources.cells)
