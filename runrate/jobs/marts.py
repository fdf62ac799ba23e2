"""Publish the standard reports as catalog tables for analysts and as files for the dashboard."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from runrate.assumptions import Assumptions
from runrate.functions.money import cast_decimals_to_double
from runrate.jobs.concurrency import run_all, submitted
from runrate.model import RevenueModel
from runrate.sources import catalog
from runrate.sources.releases import new_release
from runrate.sources.scratch import materialize
from runrate.sources.tables import Sources

log = logging.getLogger(__name__)

MARTS = {
    "assumptions": RevenueModel.assumptions,
    "date_spine": RevenueModel.date_spine,
    "mrr_extension": partial(RevenueModel.mrr_extension, by_year=True),
    "mrr": RevenueModel.mrr,
    "arr": RevenueModel.arr,
    "mrr_change": RevenueModel.mrr_change,
    "nrr_grr": RevenueModel.nrr_grr,
    "cac_ltv": RevenueModel.cac_ltv,
    "arr_change": RevenueModel.arr_change,
    "arr_revenue_bridge": RevenueModel.arr_revenue_bridge,
    "kpi": RevenueModel.kpi,
    "retention_cohorts": RevenueModel.retention_cohorts,
    "active_customers": RevenueModel.active_customers,
    "segment_kpi": partial(RevenueModel.segment_kpi, jointly=True),
    "channel_kpi": partial(RevenueModel.channel_kpi, jointly=True),
}

# The other tables are unpartitioned because they have only a few rows per month.
# Spark moves the partition column to the end of the schema.
PARTITION_COLUMNS = {"mrr_extension": "month_start"}

PANELS = {
    "arr_waterfall": RevenueModel.arr_waterfall,
    "retention_trend": RevenueModel.retention_trend,
    "revenue_trend": RevenueModel.revenue_trend,
    "kpi_health": RevenueModel.kpi_health,
}

EXPORT_FORMATS = ("parquet", "csv", "json")


class PublishError(RuntimeError):
    """Raised when a result cannot be computed or written."""


def publish_marts(
    spark: SparkSession,
    sources: Sources,
    schema: str = "stg",
    assumptions: Assumptions | None = None,
    schema_location: str | None = None,
) -> dict[str, DataFrame]:
    """Replace the fifteen mart tables in ``schema`` and return the published tables.

    The tables are staged concurrently but registered in the catalog in order.

    Raises:
        SchemaError: If a raw table fails validation. Nothing is written in that case.
        PublishError: On the first table that fails. It and all later tables are left unchanged.
    """
    model = RevenueModel(sources, assumptions, share=materialize)
    model.check_sources()
    catalog.create_schema(spark, schema, schema_location)

    def stage_mart(table: str) -> catalog.StagedTable:
        mart_df = cast_decimals_to_double(MARTS[table](model))
        return catalog.stage_table(
            spark, f"{schema}.{table}", mart_df, PARTITION_COLUMNS.get(table)
        )

    with submitted(spark, stage_mart, MARTS) as futures:
        for table, future in futures.items():
            try:
                catalog.register_table(spark, f"{schema}.{table}", future.result())
            except Exception as error:
                raise PublishError(
                    f"could not publish {schema}.{table}: {error}"
                ) from error
            log.info("published %s.%s", schema, table)
    return {
        table: spark.table(catalog.quote_identifier(f"{schema}.{table}"))
        for table in MARTS
    }


def export_dashboard(
    spark: SparkSession,
    sources: Sources,
    target: str,
    assumptions: Assumptions | None = None,
    file_format: str = "parquet",
) -> dict[str, DataFrame]:
    """Write one directory per dashboard panel to a new release under ``target`` and read it back.

    All panels derive from the same materialized monthly series and replace the previous export
    atomically, so the dashboard always sees a consistent snapshot.
    """
    if file_format not in EXPORT_FORMATS:
        raise ValueError(f"unknown format {file_format}; choose from {EXPORT_FORMATS}")
    model = RevenueModel(sources, assumptions, share=materialize)
    model.check_sources()
    with new_release(spark, target) as release_dir:

        def export_panel(panel: str) -> DataFrame:
            panel_df = cast_decimals_to_double(PANELS[panel](model))
            path = f"{release_dir}/{panel}"
            # A panel has only a few rows per month, so write it as a single sorted file.
            sorted_df = panel_df.coalesce(1).sortWithinPartitions(*panel_df.columns[:2])
            sorted_df.write.save(path, file_format, header=True)
            return spark.read.load(path, file_format, panel_df.schema, header=True)

        return run_all(spark, export_panel, PANELS)
