"""Sanitize spreadsheet labels into valid table and column names.

Spark has no Unicode decomposition, so these run as Arrow UDFs. They process only sheet names,
header rows and distinct labels, never data rows.
"""

import re
import unicodedata
from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, concat, lit, when
from pyspark.sql.pandas.types import from_arrow_type

from runrate.functions.columns import ColumnOrName
from runrate.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# SQL keywords that are common as sheet names but invalid as table names.
RESERVED_TABLE_NAMES = ("user", "order", "select", "table", "group", "where")

_SHEET_COLUMNS_TYPE = pa.list_(
    pa.struct({"col_no": pa.int32(), "header": pa.string(), "column_name": pa.string()})
)


def _normalize_text(text: str) -> str:
    decomposed = unicodedata.normalize("NFKD", text)
    return "".join(
        char for char in decomposed if unicodedata.category(char)[0] != "M"
    ).lower()


def slugify(text: str) -> str:
    """Lowercase ``text``, strip accents and join its ASCII alphanumeric runs with underscores."""
    return "_".join(re.findall("[a-z0-9]+", _normalize_text(text)))


def unique_column_names(headers: Sequence[str | None]) -> list[str]:
    """Generate a unique column name for each header in a sheet, from left to right.

    Missing headers use their 0-based position, and headers with an empty slug use their 1-based
    position. Exact duplicates are numbered from 1. Any remaining collision gets the first unused
    suffix starting at 2: ``a, a, None, A`` becomes ``a, a_1, unnamed_2, a_2``.
    """
    label_counts: Counter[str] = Counter()
    next_suffix: dict[str, int] = {}
    for position, header in enumerate(headers):
        label = f"Unnamed: {position}" if header is None else header
        base_name = slugify(
            f"{label}.{label_counts[label]}" if label_counts[label] else label
        )
        label_counts[label] += 1
        name = base_name = base_name or f"col_{position + 1}"
        while name in next_suffix:
            name = f"{base_name}_{next_suffix[base_name]}"
            next_suffix[base_name] += 1
        next_suffix[name] = 2
    return list(next_suffix)


def _slugify_batch(texts: pa.Array) -> pa.Array:
    encoded = texts.dictionary_encode()
    slugs = pa.array(map(slugify, encoded.dictionary.to_pylist()), pa.string())
    return slugs.take(encoded.indices)


def _alphanumeric_batch(texts: pa.Array) -> pa.Array:
    normalized = (_normalize_text(text or "") for text in texts.to_pylist())
    return pa.array(
        ("".join(filter(str.isalnum, text)) for text in normalized), pa.string()
    )


def _sheet_columns_batch(header_maps: pa.Array, widths: pa.Array) -> pa.Array:
    def build_columns(
        header_map: dict[int, str], width: int
    ) -> list[tuple[int, str | None, str]]:
        col_numbers = range(1, width + 1)
        headers = [header_map.get(col_no) for col_no in col_numbers]
        return list(zip(col_numbers, headers, unique_column_names(headers)))

    columns_per_sheet = map(
        build_columns, map(dict, header_maps.to_pylist()), widths.to_pylist()
    )
    return pa.array(columns_per_sheet, _SHEET_COLUMNS_TYPE)


def slugify_column(text: ColumnOrName) -> Column:
    """Apply :func:`slugify` to a column. Nulls become empty strings."""
    # Keep the result non-nullable, or Spark would rerun the UDF for the null filter on a join key.
    return coalesce(arrow_udf(_slugify_batch, "string")(text), lit(""))


def normalize_alphanumeric(text: ColumnOrName) -> Column:
    """Lowercase ``text``, strip accents and keep only Unicode letters and digits."""
    return arrow_udf(_alphanumeric_batch, "string")(text)


def sheet_columns(headers: ColumnOrName, width: ColumnOrName) -> Column:
    """Build a sheet's column list with unique names from a map of ``col_no`` to header."""
    return arrow_udf(_sheet_columns_batch, from_arrow_type(_SHEET_COLUMNS_TYPE))(
        headers, width
    )


def table_name(sheet_slug: Column) -> Column:
    """Convert a sheet slug to a table name that is a valid unquoted SQL identifier."""
    return (
        when(sheet_slug == "", "t_sheet")
        .when(sheet_slug.rlike("^[0-9]"), concat(lit("t_"), sheet_slug))
        .when(sheet_slug.isin(*RESERVED_TABLE_NAMES), concat(sheet_slug, lit("_t")))
        .otherwise(sheet_slug)
    )
