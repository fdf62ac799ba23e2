"""Helpers for building column lists."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(col: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return F.col(col) if isinstance(col, str) else col


def alias_columns(expressions: Mapping[str, ColumnOrName]) -> list[Column]:
    """Alias each expression with its key."""
    return [to_column(expr).alias(name) for name, expr in expressions.items()]


def sum_columns(*names: str) -> list[Column]:
    """Sum each column, keeping its original name."""
    return [F.sum(name).alias(name) for name in names]
