"""Monetary arithmetic. Amounts stay exact decimals; only ratios are floating point."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, try_divide
from pyspark.sql.types import DecimalType

from runrate.functions.columns import ColumnOrName, to_column
from runrate.functions.periods import MONTHS_PER_YEAR


def coalesce_zero(amount: ColumnOrName) -> Column:
    """Return the amount, or 0 if it is null."""
    return coalesce(amount, lit(0))


def fill_nulls_with_zero(*names: str) -> list[Column]:
    """Replace nulls with 0 in each column, keeping its original name."""
    return [coalesce_zero(name).alias(name) for name in names]


def annualize(monthly_amount: ColumnOrName) -> Column:
    """Convert a monthly amount to an annual rate."""
    return to_column(monthly_amount) * MONTHS_PER_YEAR


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide in double precision, returning null if the denominator is 0 or null."""
    return try_divide(
        to_column(numerator).cast("double"), to_column(denominator).cast("double")
    )


def _decimal_scales(df: DataFrame) -> dict[str, int]:
    decimal_fields = [
        field for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return {field.name: field.dataType.scale for field in decimal_fields}


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double, the type used in report output."""
    return df.withColumns(
        {name: col(name).cast("double") for name in _decimal_scales(df)}
    )


def widen_decimals(df: DataFrame) -> DataFrame:
    """Cast every decimal column to Spark's maximum precision, preserving its scale."""
    widened_types = {
        name: DecimalType(38, scale) for name, scale in _decimal_scales(df).items()
    }
    return df.withColumns(
        {name: col(name).cast(data_type) for name, data_type in widened_types.items()}
    )
