"""End-to-end job that loads spreadsheets into typed raw tables and builds the monthly summary.

A regular load falls back to a string column if any value fails to parse. This job instead parses
each value independently and sets unparseable ones to null, so the metrics can always be computed.
"""

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, expr, inline, lit, struct

from runrate.assumptions import Assumptions
from runrate.functions import cells as cell
from runrate.functions.money import cast_decimals_to_double
from runrate.jobs.concurrency import run_all
from runrate.model import RevenueModel
from runrate.operators.sheets import (
    SUBSCRIPTION_FIELDS,
    NoDataError,
    named_cell_sql,
    read_fields,
)
from runrate.operators.workbook_tables import WorkbookTables
from runrate.sources import catalog
from runrate.sources.tables import Sources

log = logging.getLogger(__name__)

FIELD_READERS: dict[str, dict[str, cell.CellReader]] = {
    "customers": {
        "customer_id": cell.as_whole_number,
        "signup_date": cell.as_date,
        "segment": cell.as_text,
        "acquisition_channel": cell.as_text,
        "cac": cell.as_money,
    },
    # The time of day determines whether a start on a month's last day counts toward that month.
    "subscriptions": {**SUBSCRIPTION_FIELDS, "start_date": cell.as_timestamp},
    "events": {
        "customer_id": cell.as_whole_number,
        "event_date": cell.as_date,
        "event_type": cell.as_text,
        "delta_mrr": cell.as_money,
    },
}


def _count_unparseable_values(table: str, df: DataFrame) -> DataFrame:
    """Count the non-null input values and the parse failures in each column of a table."""
    counts = []
    for name, reader in FIELD_READERS[table].items():
        value_count = count(expr(named_cell_sql(name)))
        parsed_count = count(reader(named_cell_sql(name)))
        counts.append(
            struct(lit(table), lit(name), value_count, value_count - parsed_count)
        )
    column_stats = df.agg(array(*counts).alias("columns")).select(inline("columns"))
    return column_stats.toDF(
        "table_name", "column_name", "value_count", "unreadable_count"
    )


def summarize_workbooks(
    spark: SparkSession,
    workbooks: DataFrame,
    schema: str,
    assumptions: Assumptions,
    overrides: Mapping[str, str] | None = None,
    schema_location: str | None = None,
) -> DataFrame:
    """Load the workbooks, then write and return their monthly summary.

    Writes the tables ``customers``, ``subscriptions``, ``events`` and ``kpi``, and the reports
    ``unreadable_files`` and ``unreadable_values``, to ``schema``.

    Raises:
        NoDataError: If any of the three raw tables has no sheet with data in any file.
    """
    batch = WorkbookTables.of(workbooks, overrides)
    if missing := sorted(FIELD_READERS.keys() - batch.table_names()):
        raise NoDataError(
            f"no readable file has a sheet with data for: {', '.join(missing)}"
        )
    batch_df = batch.rows(FIELD_READERS.keys())
    raw_dfs = {
        table: batch_df.where(col("table_name") == table) for table in FIELD_READERS
    }
    outputs = {
        table: raw_dfs[table].select(*read_fields(FIELD_READERS[table]))
        for table in FIELD_READERS
    }
    outputs["unreadable_files"] = batch.decoded.unreadable
    outputs["unreadable_values"] = reduce(
        DataFrame.union,
        [_count_unparseable_values(table, raw_dfs[table]) for table in FIELD_READERS],
    )

    def write_table(table: str) -> DataFrame:
        catalog.replace_table(spark, f"{schema}.{table}", outputs[table])
        return spark.table(catalog.quote_identifier(f"{schema}.{table}"))

    catalog.create_schema(spark, schema, schema_location)
    saved_tables = run_all(spark, write_table, outputs)
    for row in (
        saved_tables["unreadable_values"].where(col("unreadable_count") > 0).collect()
    ):
        log.warning("%s.%s: of %d values, %d could not be read", *row)
    sources = Sources.of(
        customers=saved_tables["customers"],
        subscriptions=saved_tables["subscriptions"],
        mrr_events=saved_tables["events"],
    )
    outputs["kpi"] = cast_decimals_to_double(RevenueModel(sources, assumptions).kpi())
    return write_table("kpi")
