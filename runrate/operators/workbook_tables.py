"""Extract one table per sheet name from a batch of spreadsheet files."""

from collections import defaultdict
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_and,
    col,
    count,
    explode,
    isnull,
    lit,
    sequence,
    when,
)

from runrate.functions import cells as cell
from runrate.functions.money import fill_nulls_with_zero
from runrate.operators import sheets
from runrate.sources.scratch import materialize
from runrate.sources.sizing import repartition_for_fanout
from runrate.sources.workbooks import UNREADABLE, DecodedWorkbooks

# A table schema: column name to type, in column order. The type is None for an empty column.
Layout = dict[str, str | None]


@dataclass(frozen=True)
class WorkbookTables:
    """A batch of files, decoded once and with every sheet routed to its target table.

    Attributes:
        decoded: The files and their cells.
        loaded: The sheets to load, each with ``table_name``, ``row_count`` and column ``names``.
    """

    decoded: DecodedWorkbooks
    loaded: DataFrame

    @classmethod
    def of(
        cls, workbooks: DataFrame, overrides: Mapping[str, str] | None = None
    ) -> "WorkbookTables":
        """Decode workbooks and route sheets, keeping the last non-empty one per file and table."""
        decoded = DecodedWorkbooks.of(workbooks)
        nonempty_sheets = decoded.sheets.where(col("row_count") > 0)
        column_name_maps = sheets.build_column_name_map(
            sheets.normalize_columns(decoded.cells)
        )
        loaded = (
            sheets.with_target_tables(nonempty_sheets, overrides)
            .where("wins")
            .join(column_name_maps, "sheet_id")
        )
        return cls(decoded, materialize(loaded))

    def table_names(self) -> set[str]:
        """Return the names of the target tables that have at least one sheet."""
        return {
            row.table_name
            for row in self.loaded.select("table_name").distinct().collect()
        }

    def layouts(self) -> dict[str, Layout]:
        """Infer the schema of each table from all its values across all files."""
        is_temporal = cell.has_temporal_name("column_name") & bool_and("all_dates")
        column_type = when(is_temporal, "timestamp").otherwise(
            sheets.common_type(bit_or("types"))
        )
        columns = (
            self.loaded.select(
                "sheet_id",
                "table_name",
                explode("names").alias("col_no", "column_name"),
            )
            .join(
                sheets.profile_columns(self.decoded.cells),
                sheets.SHEET_COLUMN_KEYS,
                "left",
            )
            .groupBy("table_name", "column_name")
            .agg(F.min("col_no").alias("position"), column_type.alias("column_type"))
            .select("table_name", "position", "column_name", "column_type")
        )
        schemas: dict[str, Layout] = defaultdict(dict)
        for table, _, name, column_type in sorted(columns.collect()):
            schemas[table][name] = column_type
        return dict(schemas)

    def rows(self, tables: Collection[str] | None = None) -> DataFrame:
        """Return the assembled rows of ``tables`` (all by default), including blank rows.

        The result is materialized partitioned by ``table_name``, so later reads can prune by table.
        """
        loaded = self.loaded
        if tables is not None:
            loaded = loaded.where(col("table_name").isin(*tables))
        row_numbers = sequence(
            lit(cell.HEADER_ROW + 1), col("row_count") + cell.HEADER_ROW
        )
        row_spine = repartition_for_fanout(loaded, "sheet_id").select(
            "sheet_id", "table_name", explode(row_numbers).alias("row_no")
        )
        named_cells = sheets.with_column_names(
            self.decoded.cells, loaded.select("sheet_id", "table_name", "names")
        )
        assembled = sheets.assemble_rows(
            named_cells.unionByName(row_spine, allowMissingColumns=True), "table_name"
        )
        return materialize(
            assembled.select("sheet_id.workbook_id", "row_no", "cells", "table_name"),
            "table_name",
        )

    def uploads(self) -> DataFrame:
        """Return each file's ``status``, loaded sheet and row counts, ``error`` and ``digest``."""
        totals = self.loaded.groupBy(col("book_id").alias("workbook_id")).agg(
            count("*").alias("sheet_count"), F.sum("row_count").alias("row_count")
        )
        status = (
            when(col("error").isNotNull(), UNREADABLE)
            .when(isnull("sheet_count"), "empty")
            .otherwise("loaded")
        )
        return (
            self.decoded.files.join(totals, "workbook_id", "left")
            .join(self.decoded.unreadable.drop("file_name"), "workbook_id", "left")
            .select(
                "workbook_id",
                "file_name",
                status.alias("status"),
                *fill_nulls_with_zero("sheet_count", "row_count"),
                "error",
                "digest",
            )
        )
