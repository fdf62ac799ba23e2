"""Load spreadsheet files into raw catalog tables, one table per sheet name.

In addition to the sheet's columns, every row has lineage columns: ``_workbook_id``, ``_row_no``
and the partition column ``_load_id``. An upload log lists the files of every completed load, and a
problem log lists what could not be loaded. Concurrent loads into one schema are not supported.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    expr,
    lit,
    localtimestamp,
    xxhash64,
)
from pyspark.sql.types import DataType, DoubleType, LongType, StringType, StructType

from runrate.functions.cells import HEADER_ROW, CELL_READERS
from runrate.jobs.concurrency import write_each
from runrate.operators.sheets import NoDataError, read_fields
from runrate.operators.workbook_tables import Layout, WorkbookTables
from runrate.sources import catalog
from runrate.sources.schemas import is_all_null
from runrate.sources.scratch import materialize, unique_name
from runrate.sources.workbooks import content_digest

log = logging.getLogger(__name__)

# These cannot collide with sheet or header names: slugs have no leading or double underscores.
UPLOAD_LOG = "upload__log"
PROBLEM_LOG = "load__problems"
WORKBOOK_ID = "_workbook_id"
ROW_NO = "_row_no"
LOAD_ID = "_load_id"

CHANGED_FILE = "changed_file"
FAILED_TABLE = "failed_table"

SMALL_LOAD_FILES_PER_CORE = 64
LARGEST_EXACT_DOUBLE = 2**53


@dataclass(frozen=True)
class LoadReport:
    """The outcome of a single load.

    Attributes:
        written: Tables that were written successfully.
        failed: Error message per failed table. Appending the same files again fills these tables.
        uploads: Status of each file processed by the load.
    """

    written: list[str]
    failed: dict[str, str]
    uploads: DataFrame


class RawTables:
    """The raw tables of one catalog schema, which is created at ``location`` if it is missing."""

    def __init__(
        self, spark: SparkSession, schema: str = "raw", location: str | None = None
    ):
        self.spark = spark
        self.schema = schema
        catalog.create_schema(spark, schema, location)

    def names(self) -> list[str]:
        """Return the names of the data tables written by previous loads."""
        candidates = [
            name
            for name in catalog.table_names(self.spark, self.schema)
            if "__" not in name
        ]
        return [name for name in candidates if ROW_NO in self.table(name).columns]

    def table(self, table: str) -> DataFrame:
        """Read a table from this schema."""
        return self.spark.table(catalog.quote_identifier(self._name(table)))

    def contents(self, table: str) -> DataFrame:
        """Read a table without its lineage columns."""
        return self.table(table).drop(WORKBOOK_ID, ROW_NO, LOAD_ID)

    def upload_log(self) -> DataFrame:
        """Return the upload log, with one row per file of every completed load."""
        return self.table(UPLOAD_LOG)

    def problems(self) -> DataFrame | None:
        """Return the log of failed tables and skipped changed files, or None if there is none."""
        exists = catalog.table_exists(self.spark, self._name(PROBLEM_LOG))
        return self.table(PROBLEM_LOG).drop(LOAD_ID) if exists else None

    def sizes(self, tables: list[str]) -> DataFrame:
        """Return ``sheet_count``, ``row_count`` and non-null ``value_count`` for each table."""

        def count_values_per_row(table: str) -> DataFrame:
            df = self.table(table)
            data_columns = [name for name in df.columns if not name.startswith("_")]
            not_null_sql = ", ".join(f"`{name}` IS NOT NULL" for name in data_columns)
            value_count = expr(f"size(array_remove(array({not_null_sql}), false))")
            return df.select(lit(table), ROW_NO, value_count)

        empty_df = self.spark.createDataFrame(
            [], "table_name string, row_no int, values int"
        )
        return (
            reduce(
                DataFrame.union, map(count_values_per_row, tables), empty_df.limit(0)
            )
            .groupBy("table_name")
            .agg(
                count_if(col("row_no") == HEADER_ROW + 1).alias("sheet_count"),
                count("*").alias("row_count"),
                F.sum("values").alias("value_count"),
            )
        )

    def replace(
        self, workbooks: DataFrame, overrides: Mapping[str, str] | None = None
    ) -> LoadReport:
        """Overwrite each table that has a matching sheet in ``workbooks``.

        Raises:
            NoDataError: If no sheet contains data. Existing tables are left unchanged.
        """
        batch = WorkbookTables.of(workbooks, overrides)
        layouts = batch.layouts()
        if not layouts:
            raise NoDataError(
                "no sheet of any readable file holds data below its header"
            )
        return self._load(batch, layouts, append=False)

    def append(
        self, workbooks: DataFrame, overrides: Mapping[str, str] | None = None
    ) -> LoadReport:
        """Append files not yet in the upload log. Idempotent, even after an interrupted load.

        A file that has changed since its rows were loaded is skipped and reported in
        :meth:`problems`. If its earlier version produced no rows, it is treated as new.
        """
        if catalog.table_exists(self.spark, self._name(UPLOAD_LOG)):
            unseen_files = materialize(self._unseen(workbooks))
            changed_files = unseen_files.where("has_rows").select(
                lit(CHANGED_FILE), "file_name", "digest"
            )
            if not changed_files.isEmpty():
                self._report(changed_files)
            new_ids = unseen_files.where("NOT has_rows").select("workbook_id")
            workbooks = workbooks.join(new_ids, "workbook_id", "left_semi")
            num_cores = self.spark.sparkContext.defaultParallelism
            if new_ids.count() <= SMALL_LOAD_FILES_PER_CORE * num_cores:
                # Repartition small loads, whose files may all be in a single scan partition.
                workbooks = workbooks.repartition(num_cores, xxhash64("workbook_id"))
        batch = WorkbookTables.of(workbooks, overrides)
        return self._load(batch, batch.layouts(), append=True)

    def _unseen(self, workbooks: DataFrame) -> DataFrame:
        """Return new or changed files, comparing digests to avoid shuffling file contents."""
        logged_files = (
            self.upload_log()
            .groupBy("workbook_id")
            .agg(
                collect_set("digest").alias("digests"),
                F.sum("row_count").alias("row_count"),
            )
        )
        return (
            workbooks.select("workbook_id", "file_name", content_digest())
            .join(logged_files, "workbook_id", "left")
            .where("digests IS NULL OR NOT array_contains(digests, digest)")
            .selectExpr(
                "workbook_id",
                "file_name",
                "digest",
                "zeroifnull(row_count) > 0 has_rows",
            )
        )

    def _report(self, problems: DataFrame) -> None:
        name = self._name(PROBLEM_LOG)
        load_id = unique_name("load")
        log_entries = problems.toDF("problem", "name", "detail").withColumn(
            "found_at", localtimestamp()
        )
        if catalog.table_exists(self.spark, name):
            catalog.add_partition(self.spark, name, log_entries, LOAD_ID, load_id)
        else:
            self._rewrite(PROBLEM_LOG, log_entries.withColumn(LOAD_ID, lit(load_id)))
        log.warning("not everything was loaded; see the table %s", name)

    def _name(self, table: str) -> str:
        return f"{self.schema}.{table}"

    def _load(
        self, batch: WorkbookTables, layouts: dict[str, Layout], append: bool
    ) -> LoadReport:
        load_id = unique_name("load")
        batch_df = batch.rows()

        def write_table(table: str) -> None:
            should_append = append and catalog.table_exists(
                self.spark, self._name(table)
            )
            # An empty column has no inferred type, so it must not conflict with the stored type.
            existing_columns = self.table(table).columns if should_append else ()
            field_readers = {
                name: CELL_READERS[column_type or "string"]
                for name, column_type in layouts[table].items()
                if column_type or name not in existing_columns
            }
            df = batch_df.where(col("table_name") == table).select(
                *read_fields(field_readers),
                col("workbook_id").alias(WORKBOOK_ID),
                col("row_no").alias(ROW_NO),
            )
            if should_append:
                self._extend(table, self._not_stored_yet(table, df), load_id)
            else:
                self._rewrite(table, df.withColumn(LOAD_ID, lit(load_id)))

        if failed := write_each(self.spark, write_table, layouts):
            self._report(
                self.spark.createDataFrame(
                    (FAILED_TABLE, *item) for item in failed.items()
                )
            )
        uploads = materialize(batch.uploads())
        # Log uploads last, and only if every table succeeded, so a rerun completes a partial load.
        if not (append and catalog.table_exists(self.spark, self._name(UPLOAD_LOG))):
            completed_uploads = uploads.where(lit(not failed))
            self._rewrite(
                UPLOAD_LOG, completed_uploads.withColumn(LOAD_ID, lit(load_id))
            )
        elif not failed:
            catalog.add_partition(
                self.spark, self._name(UPLOAD_LOG), uploads, LOAD_ID, load_id
            )
        return LoadReport(
            [table for table in layouts if table not in failed], failed, uploads
        )

    def _rewrite(self, table: str, df: DataFrame) -> None:
        catalog.replace_table(self.spark, self._name(table), df, LOAD_ID)

    def _not_stored_yet(self, table: str, df: DataFrame) -> DataFrame:
        """Filter out rows from files that an incomplete load already wrote to this table."""
        load_ids = catalog.list_partition_values(self.spark, self._name(table))
        incomplete_ids = load_ids - catalog.list_partition_values(
            self.spark, self._name(UPLOAD_LOG)
        )
        if not incomplete_ids:
            return df
        existing_df = self.table(table).where(col(LOAD_ID).isin(incomplete_ids))
        return df.join(
            existing_df.select(WORKBOOK_ID).distinct(), WORKBOOK_ID, "left_anti"
        )

    def _extend(self, table: str, new_df: DataFrame, load_id: str) -> None:
        """Append by column name, rewriting existing rows only if a column type must be widened."""
        name = self._name(table)
        existing_df = self.table(table)
        common_types = {
            field.name: _lossless_type(field.name, existing_df, new_df)
            for field in new_df.schema
            if field.name in existing_df.columns
            and field.dataType != existing_df.schema[field.name].dataType
        }
        casts = {
            column: col(column).cast(dtype) for column, dtype in common_types.items()
        }
        new_df = new_df.withColumns(casts)
        if any(
            existing_df.schema[column].dataType != dtype
            for column, dtype in common_types.items()
        ):
            partition_df = new_df.withColumn(LOAD_ID, lit(load_id))
            widened_df = existing_df.withColumns(casts)
            self._rewrite(
                table, widened_df.unionByName(partition_df, allowMissingColumns=True)
            )
            return
        if new_columns := [
            field for field in new_df.schema if field.name not in existing_df.columns
        ]:
            catalog.add_columns(self.spark, name, StructType(new_columns))
        catalog.add_partition(self.spark, name, new_df, LOAD_ID, load_id)


def _lossless_type(column: str, existing_df: DataFrame, new_df: DataFrame) -> DataType:
    """Return the narrowest type that holds both the existing and new values of ``column``."""
    old_type = existing_df.schema[column].dataType
    new_type = new_df.schema[column].dataType
    if old_type == StringType() and is_all_null(existing_df, column):
        return new_type
    if {old_type, new_type} == {LongType(), DoubleType()}:
        integer_df = existing_df if old_type == LongType() else new_df
        fits_in_double = col(column).between(
            -LARGEST_EXACT_DOUBLE, LARGEST_EXACT_DOUBLE
        )
        if integer_df.where(~fits_in_double).isEmpty():
            return DoubleType()
    return StringType()
