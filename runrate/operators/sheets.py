"""Convert spreadsheet cells into tables with named, typed columns.

The inputs are ``sheets`` (sheet_id, book_id, sheet_no, sheet_name) and ``cells`` (sheet_id,
row_no, col_no, kind, cell_value), whether they come from online workbooks or from decoded files.
A sheet may have any number of rows: its cells are grouped by row or aggregated per column, and
only its header row is ever collected into a single per-sheet record.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_or,
    bool_and,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    create_map,
    expr,
    inline_outer,
    isnotnull,
    lit,
    map_from_entries,
    sort_array,
    struct,
    try_element_at,
    when,
)

from runrate.functions import cells as cell
from runrate.functions import names
from runrate.operators.skew import lookup_join
from runrate.sources.scratch import materialize
from runrate.sources.sizing import materialize_unless_small

SHEET_COLUMN_KEYS = ["sheet_id", "col_no"]
SHEET_ROW_KEYS = ["sheet_id", "row_no"]

# One bit flag per value type, so that a column's types can be aggregated with ``bit_or``.
_TYPE_BITS = {"long": 1, "double": 2, "boolean": 4, "timestamp": 8, "string": 16}

SUBSCRIPTION_FIELDS: dict[str, cell.CellReader] = {
    "subscription_id": cell.as_whole_number,
    "customer_id": cell.as_whole_number,
    "plan": cell.as_text,
    "start_date": cell.as_date,
    "end_date": cell.as_date,
    "price_mrr": cell.as_money,
}


class NoDataError(ValueError):
    """Raised when no sheet has data below its header."""


def sheet_extents(cells: DataFrame) -> DataFrame:
    """Return ``row_count``, ``blank_rows`` and ``column_count`` for each sheet with data.

    ``row_count`` covers every row after the header through the last non-blank one, blanks included.
    """
    row_count = F.max("row_no").cast("long") - cell.HEADER_ROW
    return (
        cells.where(cell.HAS_VALUE)
        .groupBy(*SHEET_ROW_KEYS)
        .agg(F.max("col_no").alias("width"))
        .groupBy("sheet_id")
        .agg(
            row_count.alias("row_count"),
            (row_count - count_if(col("row_no") > cell.HEADER_ROW)).alias("blank_rows"),
            F.max("width").cast("long").alias("column_count"),
        )
        .where(col("row_count") > 0)
    )


def _filter_sheets_with_data(sheets: DataFrame, cells: DataFrame) -> DataFrame:
    return sheets.join(
        cells.where(cell.IS_DATA).select("sheet_id").distinct(), "sheet_id"
    )


def nonempty_sheets(sheets: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the sheets that have data below their header, with their row and column counts.

    Raises:
        NoDataError: If no sheet has data.
    """
    if _filter_sheets_with_data(sheets, cells).isEmpty():
        raise NoDataError("no sheet holds data below its header")
    return sheets.select("sheet_id", "book_id", "sheet_name").join(
        sheet_extents(cells), "sheet_id"
    )


def with_target_tables(
    sheets: DataFrame, overrides: Mapping[str, str] | None = None
) -> DataFrame:
    """Add ``table_name`` and a ``wins`` flag marking the last sheet per workbook and table.

    ``overrides`` maps exact sheet names to custom table names.
    """
    sheet_name = col("sheet_name")
    override_cases = [
        when(sheet_name == name, table) for name, table in (overrides or {}).items()
    ]
    routed = sheets.withColumn(
        "table_name", names.slugify_column(sheet_name)
    ).withColumn(
        "table_name", coalesce(*override_cases, names.table_name(col("table_name")))
    )
    group_keys = ["book_id", "table_name"]
    last_sheets = routed.groupBy(*group_keys).agg(F.max("sheet_no").alias("last_no"))
    return (
        lookup_join(routed, last_sheets, group_keys)
        .withColumn("wins", col("sheet_no") == col("last_no"))
        .drop("last_no")
    )


def route_sheets(
    sheets: DataFrame, cells: DataFrame, overrides: Mapping[str, str] | None = None
) -> DataFrame:
    """Return the target table of each sheet with data. An empty sheet never supersedes another."""
    routed = with_target_tables(_filter_sheets_with_data(sheets, cells), overrides)
    return routed.select("sheet_id", "book_id", "table_name", "wins")


def normalize_columns(cells: DataFrame) -> DataFrame:
    """Assign a unique, sanitized ``column_name`` to each sheet column, up to the last used one."""
    header = when(col("row_no") == cell.HEADER_ROW, struct("col_no", "cell_value"))
    return (
        cells.where(f"{cell.HAS_VALUE} AND col_no >= 1")
        .groupBy("sheet_id", header.alias("header"))
        .agg(F.max("col_no").alias("width"))
        .groupBy("sheet_id")
        .agg(
            F.max("width").alias("width"),
            map_from_entries(collect_list("header")).alias("known"),
        )
        .withColumn("columns", names.sheet_columns("known", "width"))
        .select("sheet_id", inline_outer("columns"))
    )


def profile_columns(cells: DataFrame) -> DataFrame:
    """Profile the values below the header in each used sheet column.

    Returns the ``value_count``, a ``types`` bitmask and an ``all_dates`` flag. Profiles of
    several sheets can be merged with ``sum``, ``bit_or`` and ``bool_and`` respectively.
    """
    is_data = col("row_no") > cell.HEADER_ROW
    type_to_bit = create_map(
        *[lit(item) for pair in _TYPE_BITS.items() for item in pair]
    )
    return (
        cells.where(cell.HAS_VALUE)
        .groupBy(*SHEET_COLUMN_KEYS)
        .agg(
            count_if(is_data).alias("value_count"),
            bit_or(when(is_data, type_to_bit[cell.infer_value_type()])).alias("types"),
            bool_and(when(is_data, cell.as_timestamp().isNotNull())).alias("all_dates"),
        )
    )


def common_type(type_mask: Column) -> Column:
    """Return the common supertype of the types in ``type_mask``, or null if there are none."""
    type_by_mask = {bit: name for name, bit in _TYPE_BITS.items()}
    type_by_mask[_TYPE_BITS["long"] | _TYPE_BITS["double"]] = "double"
    type_cases = [when(type_mask == mask, name) for mask, name in type_by_mask.items()]
    return coalesce(*type_cases, when(type_mask.isNotNull(), "string"))


def infer_types(cells: DataFrame) -> DataFrame:
    """Infer each sheet column's nullable type from all its values. Text is never coerced."""
    return profile_columns(cells).select(
        *SHEET_COLUMN_KEYS,
        common_type(col("types")).alias("column_type"),
        "value_count",
    )


def _extract_headers(cells: DataFrame) -> DataFrame:
    return cells.where(cell.IS_HEADER).select(
        *SHEET_COLUMN_KEYS,
        col("cell_value").alias("header"),
        names.slugify_column("cell_value").alias("header_slug"),
    )


def coerce_temporal(cells: DataFrame) -> DataFrame:
    """Parse the values of columns with date-like names as timestamps.

    If any value fails to parse, its whole column is left unconverted to avoid data loss.
    """
    candidates = _extract_headers(cells).where(cell.has_temporal_name("header_slug"))
    values = lookup_join(
        cells.where(cell.IS_DATA),
        materialize(candidates.select(*SHEET_COLUMN_KEYS)),
        SHEET_COLUMN_KEYS,
        "left_semi",
    ).withColumn("parsed_at", cell.as_timestamp())
    parse_status = values.groupBy(*SHEET_COLUMN_KEYS).agg(
        bool_and(isnotnull("parsed_at")).alias("converted")
    )
    return lookup_join(
        values,
        materialize_unless_small(parse_status),
        SHEET_COLUMN_KEYS,
        "inner",
        keys_from=cells,
    ).select(
        "sheet_id",
        "row_no",
        "col_no",
        "cell_value",
        "converted",
        when(col("converted"), col("parsed_at")).alias("parsed_at"),
    )


def build_column_name_map(columns: DataFrame) -> DataFrame:
    """Build a ``names`` map from ``col_no`` to ``column_name`` for each sheet."""
    entries = collect_list(struct("col_no", "column_name"))
    return columns.groupBy("sheet_id").agg(map_from_entries(entries).alias("names"))


def with_column_names(cells: DataFrame, column_name_maps: DataFrame) -> DataFrame:
    """Return the data cells of the sheets in ``column_name_maps``, with ``column_name`` added."""
    values = cells.where(cell.IS_DATA).select(
        *SHEET_ROW_KEYS, "col_no", "kind", "cell_value"
    )
    return (
        lookup_join(values, column_name_maps, ["sheet_id"], "inner")
        .withColumn("column_name", try_element_at("names", "col_no"))
        .drop("names")
    )


def assemble_rows(named_cells: DataFrame, *extra_keys: str) -> DataFrame:
    """Group cells into one record per sheet row, with a ``cells`` map keyed by column name."""
    entry = when(
        isnotnull("column_name"), struct("column_name", expr(cell.CURRENT_CELL))
    )
    return named_cells.groupBy(*SHEET_ROW_KEYS, *extra_keys).agg(
        map_from_entries(collect_list(entry)).alias("cells")
    )


def named_cell_sql(column_name: str) -> str:
    """Return the SQL expression that selects one cell of an assembled row."""
    return f"cells[{column_name!r}]"


def read_fields(fields: Mapping[str, cell.CellReader]) -> list[Column]:
    """Return the typed columns of an assembled row. Columns missing from its sheet are null."""
    return [reader(named_cell_sql(name)).alias(name) for name, reader in fields.items()]


def stack_sheets(
    sheets: DataFrame,
    cells: DataFrame,
    sheet_slug: str,
    fields: Mapping[str, cell.CellReader],
) -> DataFrame:
    """Union same-named sheets into one typed table, regardless of header spelling or order.

    ``fields`` maps each output column to its cell reader. Each is read from the leftmost
    sheet column whose header slug matches its name, and is null if there is no match.
    """
    matching_sheets = sheets.where(
        names.slugify_column("sheet_name") == sheet_slug
    ).select("sheet_id")
    leftmost_columns = (
        _extract_headers(cells)
        .where(col("header_slug").isin(*fields))
        .groupBy("sheet_id", col("header_slug").alias("column_name"))
        .agg(F.min("col_no").alias("col_no"))
    )
    column_name_maps = materialize(
        matching_sheets.join(
            build_column_name_map(leftmost_columns), "sheet_id", "left"
        )
    )
    rows = assemble_rows(with_column_names(cells, column_name_maps))
    return rows.select(*SHEET_ROW_KEYS, *read_fields(fields))


def schema_drift(sheets: DataFrame, cells: DataFrame) -> DataFrame:
    """Report drift in column presence, spelling, position and kind across same-named sheets."""
    loadable_sheets = _filter_sheets_with_data(sheets, cells).select(
        "sheet_id", names.slugify_column("sheet_name").alias("sheet_slug")
    )
    sheet_counts = loadable_sheets.groupBy("sheet_slug").agg(
        count("*").alias("total_sheets")
    )
    kinds = cells.where(cell.IS_DATA).select(*SHEET_COLUMN_KEYS, "kind").distinct()
    column_stats = (
        _extract_headers(cells)
        .join(kinds, SHEET_COLUMN_KEYS, "left")
        .join(loadable_sheets, "sheet_id")
        .groupBy("sheet_slug", "header_slug")
        .agg(
            count_distinct("sheet_id").alias("sheets_with_column"),
            count_distinct("header").alias("spellings"),
            count_distinct("col_no").alias("positions"),
            array_join(sort_array(collect_set("kind")), ",").alias("kinds"),
        )
    )
    return column_stats.join(sheet_counts, "sheet_slug").select(
        "sheet_slug",
        "header_slug",
        "total_sheets",
        "sheets_with_column",
        "spellings",
        "positions",
        "kinds",
    )
