"""Load raw tables from Parquet folders, catalog schemas or XLSX files."""

import re
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from runrate.sources.files import FILES_OF_ANY_AGE
from runrate.sources.releases import current_release
from runrate.sources.schemas import SCHEMAS, SchemaError, conform_to_schema
from runrate.sources.workbooks import read_workbook_folder

CATALOG_PREFIX = "catalog:"
XLSX_PREFIX = "xlsx:"

# Approximate micro-batch size when processing a backlog. Limits the work lost on interruption.
BYTES_PER_BATCH = 256 * 2**30


def table_path(folder: str, table: str) -> str:
    """Return the path of a raw table in ``folder``, either a Parquet file or a folder of them."""
    return f"{folder}/{table}.parquet"


def catalog_name(spark: SparkSession, schema: str, table: str) -> str:
    """Return the qualified name of a raw table in a catalog schema.

    ``mrr_events`` falls back to ``events``, the name that spreadsheets use for the ledger.
    """
    name = f"{schema}.{table}"
    alias = f"{schema}.events"
    exists = spark.catalog.tableExists
    return (
        alias if table == "mrr_events" and not exists(name) and exists(alias) else name
    )


class Sources:
    """The raw tables of one business. Each is loaded and validated on first use."""

    def __init__(self, load_table: Callable[[str], DataFrame]) -> None:
        self._open_table = load_table

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> "Sources":
        """Create sources from a folder of Parquet files or a schema given as ``catalog:NAME``.

        ``xlsx:PATH`` loads a spreadsheet file, or a folder of them, as the workbooks table. If a
        folder contains published tables, its current release is read.
        """
        location = str(location)
        if location.startswith(XLSX_PREFIX):
            return cls.of(
                workbooks=read_workbook_folder(
                    spark, location.removeprefix(XLSX_PREFIX)
                )
            )
        if location.startswith(CATALOG_PREFIX):
            schema = location.removeprefix(CATALOG_PREFIX)
            return cls(lambda table: spark.table(catalog_name(spark, schema, table)))
        folder = current_release(spark, location) or location
        return cls(lambda table: spark.read.parquet(table_path(folder, table)))

    @classmethod
    def of(cls, **tables: DataFrame) -> "Sources":
        """Create sources from existing DataFrames, keyed by table name."""

        def load_table(name: str) -> DataFrame:
            if name not in tables:
                raise SchemaError(
                    f"table {name} is missing; there are only: {', '.join(tables)}"
                )
            return tables[name]

        return cls(load_table)

    def table(self, name: str, *columns: str) -> DataFrame:
        """Load a table conformed to its schema, optionally selecting only ``columns``."""
        return conform_to_schema(self._open_table(name), name, columns)

    @cached_property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @cached_property
    def subscriptions(self) -> DataFrame:
        return self.table("subscriptions")

    @cached_property
    def events(self) -> DataFrame:
        return self.table("mrr_events")

    @cached_property
    def changes(self) -> DataFrame:
        return self.table("subscription_changes")

    @cached_property
    def workbooks(self) -> DataFrame:
        return self.table("workbooks")

    @cached_property
    def sheets(self) -> DataFrame:
        return self.table("sheets")

    @cached_property
    def cells(self) -> DataFrame:
        return self.table("sheet_cells")


def stream_table(
    spark: SparkSession, folder: str, table: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Read a raw table in ``folder`` as a Parquet file stream with the declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    reader = reader.options(maxBytesPerTrigger=bytes_per_batch, **FILES_OF_ANY_AGE)
    # A file stream treats a plain path as a folder; a glob pattern can also match a single file.
    escaped_folder = re.sub(r"([\\*?\[\]{}])", r"\\\1", str(folder))
    return reader.parquet(table_path(escaped_folder, f"{{{table}}}"))
