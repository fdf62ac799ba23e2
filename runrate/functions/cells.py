"""Parse typed values from spreadsheet cells, represented by ``kind`` and ``cell_value``.

Each ``as_...`` function takes a SQL expression for a struct of those two fields, defaulting to the
current row. It returns null for an unparseable cell and never raises. The parsers use SQL strings
because a load builds one for every column of every table, which is slow with the Column API.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, isnotnull, to_date, when

from runrate.functions.columns import ColumnOrName, to_column

CellReader = Callable[[str], Column]

HEADER_ROW = 1
CURRENT_CELL = "struct(kind, cell_value)"

# Cell predicates. Errors, blanks and empty strings count as missing; whitespace counts as a value.
HAS_VALUE = "kind NOT IN ('error', 'blank') AND cell_value != ''"
IS_HEADER = f"{HAS_VALUE} AND row_no = {HEADER_ROW}"
IS_DATA = f"{HAS_VALUE} AND row_no > {HEADER_ROW}"

# A column is expected to hold dates if its name contains any of these substrings.
TEMPORAL_NAME_PARTS = ("date", "dt", "time")

# Supported date formats: yyyy-MM-dd with an optional time of day, and MM/dd/yyyy.
_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
_US_DATE_PATTERN = r"\A(\d\d)/(\d\d)/(?!0000)(\d{4})\z"

# Number of decimal digits a double can hold without loss of precision.
_DOUBLE_DIGITS = 15


def has_temporal_name(name: ColumnOrName) -> Column:
    """Check whether a normalized column name suggests a date or time.

    False positives such as ``bandwidth`` also match, so the values determine the final type.
    """
    return to_column(name).rlike("|".join(TEMPORAL_NAME_PARTS))


def _cast_if_kind(cell: str, kind: str, sql_type: str) -> str:
    return (
        f"try_cast(if({cell}.kind = '{kind}', {cell}.cell_value, NULL) AS {sql_type})"
    )


def as_text(cell: str = CURRENT_CELL) -> Column:
    """Return the raw value of a cell of any kind."""
    return expr(f"{cell}.cell_value")


def as_boolean(cell: str = CURRENT_CELL) -> Column:
    """Parse a boolean cell."""
    return expr(_cast_if_kind(cell, "boolean", "boolean"))


def as_number(cell: str = CURRENT_CELL) -> Column:
    """Parse a numeric cell as a double."""
    return expr(_cast_if_kind(cell, "number", "double"))


def as_money(cell: str = CURRENT_CELL) -> Column:
    """Parse a numeric cell as a decimal with two places, rounding half away from zero."""
    return expr(_cast_if_kind(cell, "number", "decimal(38, 2)"))


def as_whole_number(cell: str = CURRENT_CELL) -> Column:
    """Parse an integral numeric cell, such as ``30.0`` or ``7E3``, as an exact 64-bit integer."""
    double_sql = _cast_if_kind(cell, "number", "double")
    decimal_sql = _cast_if_kind(cell, "number", "decimal(38, 19)")
    # Fast path for nearly all cells: a double is exact for short numbers and far cheaper to parse.
    return expr(f"""
        CASE
            WHEN {double_sql} != rint({double_sql}) THEN NULL
            WHEN length({cell}.cell_value) <= {_DOUBLE_DIGITS}
                AND abs({double_sql}) < 1e{_DOUBLE_DIGITS} THEN bigint({double_sql})
            WHEN {decimal_sql} % 1 = 0 THEN try_cast({decimal_sql} AS bigint)
        END
    """)


def as_timestamp(cell: str = CURRENT_CELL) -> Column:
    """Parse a date or text cell as a timestamp if it is a valid date in a supported format."""
    value_sql = f"{cell}.cell_value"
    return expr(f"""
        try_cast(CASE
            WHEN {cell}.kind NOT IN ('date', 'text') THEN NULL
            WHEN {value_sql} RLIKE r'{_ISO_DATE_PATTERN}' THEN {value_sql}
            WHEN {value_sql} RLIKE r'{_US_DATE_PATTERN}' THEN regexp_replace({value_sql}, r'{_US_DATE_PATTERN}', '$3-$1-$2')
        END AS timestamp_ntz)
    """)


def as_date(cell: str = CURRENT_CELL) -> Column:
    """Parse a cell with :func:`as_timestamp` and truncate it to a date."""
    return to_date(as_timestamp(cell))


CELL_READERS: dict[str, CellReader] = {
    "long": as_whole_number,
    "double": as_number,
    "boolean": as_boolean,
    "timestamp": as_timestamp,
    "string": as_text,
}


def infer_value_type() -> Column:
    """Infer the narrowest data type for the current cell, as a key of :data:`CELL_READERS`."""
    kind = col("kind")
    return (
        when(isnotnull(as_whole_number()), "long")
        .when(kind == "number", "double")
        .when(kind == "boolean", "boolean")
        .when(kind == "date", "timestamp")
        .otherwise("string")
    )
