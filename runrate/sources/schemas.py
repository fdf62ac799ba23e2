"""Schema definitions and validation for the raw tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

ID = LongType()
MONEY = DecimalType(18, 2)
DATE = DateType()
TIME = TimestampNTZType()
TEXT = StringType()
POSITION = IntegerType()


class SchemaError(ValueError):
    """Raised when a raw table column is missing or has an incompatible type."""


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_SUBSCRIPTION = {
    "subscription_id": ID,
    "customer_id": ID,
    "plan": TEXT,
    "start_date": DATE,
    "end_date": DATE,
    "price_mrr": MONEY,
}

SCHEMAS = {
    "customers": _table(
        customer_id=ID,
        signup_date=DATE,
        segment=TEXT,
        acquisition_channel=TEXT,
        cac=MONEY,
    ),
    "subscriptions": _table(**_SUBSCRIPTION),
    "mrr_events": _table(
        event_id=ID,
        customer_id=ID,
        event_date=DATE,
        event_type=TEXT,
        delta_mrr=MONEY,
        recorded_at=TIME,
        note=TEXT,
    ),
    "subscription_changes": _table(
        change_id=ID, changed_at=TIME, op=TEXT, **_SUBSCRIPTION
    ),
    "workbooks": _table(
        workbook_id=ID, file_name=TEXT, uploaded_at=TIME, file_bytes=BinaryType()
    ),
    "sheets": _table(sheet_id=ID, book_id=ID, sheet_no=POSITION, sheet_name=TEXT),
    "sheet_cells": _table(
        sheet_id=ID, row_no=POSITION, col_no=POSITION, kind=TEXT, cell_value=TEXT
    ),
    "ad_campaigns": _table(campaign_id=ID, acquisition_channel=TEXT),
    "ad_spend": _table(campaign_id=ID, spend_date=DATE, spend=MONEY, exported_at=TIME),
}

# The ID, date and amount columns of each table used to compute revenue.
REVENUE_TABLES = {
    "customers": ("customer_id", "signup_date", "cac"),
    "subscriptions": ("subscription_id", "start_date", "price_mrr"),
    "mrr_events": ("event_id", "event_date", "delta_mrr"),
}

# These IDs are only matched and counted, so string values such as "C-0042" are also accepted.
_CODE_COLUMNS = ("customer_id", "subscription_id", "event_id")


def _resolve_read_type(field: StructField, actual: DataType) -> DataType | None:
    """Return the type to read a column as, or None if ``actual`` is incompatible with ``field``."""
    expected = field.dataType
    if actual == expected or isinstance(actual, NullType):
        return expected
    if isinstance(expected, IntegralType) and isinstance(actual, IntegralType):
        return expected
    if isinstance(actual, StringType) and (
        expected == TEXT or field.name in _CODE_COLUMNS
    ):
        return TEXT
    if expected == MONEY and isinstance(actual, NumericType):
        return actual if isinstance(actual, DecimalType) else MONEY
    if expected in (DATE, TIME) and actual in (DATE, TIME, TimestampType()):
        # Preserve the time of day, which determines whether a start counts toward month-end close.
        return TIME if field.name == "start_date" else expected
    return None


def is_all_null(df: DataFrame, column: str) -> bool:
    """Return whether a column is entirely null, in which case its inferred type is unreliable."""
    return df.where(isnotnull(column)).isEmpty()


def conform_to_schema(
    df: DataFrame, table: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Select the declared columns of ``table`` (or only ``columns``) and cast them to its schema.

    Raises:
        SchemaError: If a column is missing or contains values of an incompatible type.
    """
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    exprs = []
    for name in columns or SCHEMAS[table].names:
        expected_field = SCHEMAS[table][name]
        if name not in actual_types:
            raise SchemaError(f"table {table} lacks column {name}")
        dtype = _resolve_read_type(expected_field, actual_types[name])
        if dtype is not None:
            exprs.append(
                name
                if dtype == actual_types[name]
                else col(name).cast(dtype).alias(name)
            )
        elif is_all_null(df, name):
            exprs.append(lit(None).cast(expected_field.dataType).alias(name))
        else:
            raise SchemaError(
                f"column {name} of table {table} is {actual_types[name].simpleString()}, "
                f"but must be usable as {expected_field.dataType.simpleString()}"
            )
    return df.select(*exprs)
