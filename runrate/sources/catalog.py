"""Manage Spark catalog tables that stay readable while they are replaced or appended to.

Data is first written to a separate folder, then made visible by registering that location in the
catalog. A failed or interrupted write leaves the table unchanged.
"""

import json
import logging
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from runrate.sources import files
from runrate.sources.scratch import is_unique_name, unique_name

log = logging.getLogger(__name__)

# A replacement table is registered with this suffix until it is swapped in for the old table.
_SUCCESSOR_SUFFIX = "__next"


@dataclass(frozen=True)
class StagedTable:
    """Staged Parquet files that are ready to be registered as a table."""

    path: str
    schema: StructType
    partition_by: str | None = None


def quote_identifier(name: str) -> str:
    """Quote an optionally qualified identifier for safe use in a SQL statement."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _describe_table(spark: SparkSession, name: str) -> dict[str, Any]:
    """Return catalog metadata for a table or view, such as its ``type`` and ``location``."""
    return json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {quote_identifier(name)} AS JSON").first()[
            0
        ]
    )


def _unregister_table(spark: SparkSession, name: str) -> None:
    """Free a table's name. Managed tables are renamed, as dropping them deletes their files."""
    if _describe_table(spark, name)["type"] == "MANAGED":
        backup_name = unique_name(f"{name}__replaced")
        spark.sql(
            f"ALTER TABLE {quote_identifier(name)} RENAME TO {quote_identifier(backup_name)}"
        )
        log.warning("the previous table %s is kept as %s", name, backup_name)
    else:
        spark.sql(f"DROP TABLE {quote_identifier(name)}")


def create_schema(
    spark: SparkSession, schema: str, location: str | None = None
) -> None:
    """Create a schema if it does not exist, at ``location`` or in the default warehouse folder."""
    location_clause = f"LOCATION {_quote_literal(location)}" if location else ""
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(schema)} {location_clause}"
    )


def table_names(spark: SparkSession, schema: str) -> list[str]:
    """Return the sorted names of a schema's tables and views, excluding temporary views."""
    table_rows = spark.sql(f"SHOW TABLES IN {quote_identifier(schema)}").collect()
    return sorted(row.tableName for row in table_rows if not row.isTemporary)


def table_exists(spark: SparkSession, name: str) -> bool:
    """Return whether a table exists, completing any swap interrupted before its final rename."""
    if spark.catalog.tableExists(quote_identifier(name)):
        return True
    replacement_name = quote_identifier(name + _SUCCESSOR_SUFFIX)
    if not spark.catalog.tableExists(replacement_name):
        return False
    spark.sql(f"ALTER TABLE {replacement_name} RENAME TO {quote_identifier(name)}")
    return True


def stage_table(
    spark: SparkSession, name: str, rows: DataFrame, partition_by: str | None = None
) -> StagedTable:
    """Stage ``rows`` in a new folder under the schema location, leaving ``schema.table`` as is."""
    schema, _, table = name.rpartition(".")
    path = f"{spark.catalog.getDatabase(schema).locationUri}/{unique_name(table)}"
    rows.write.parquet(path, partitionBy=partition_by, compression=files.TABLE_CODEC)
    return StagedTable(path, rows.schema, partition_by)


def register_table(spark: SparkSession, name: str, staged: StagedTable) -> None:
    """Register the staged files as table ``name``, replacing any existing table."""
    is_replacement = table_exists(spark, name)
    new_name = quote_identifier(name + _SUCCESSOR_SUFFIX if is_replacement else name)
    partition_clause = (
        f"PARTITIONED BY ({quote_identifier(staged.partition_by)})"
        if staged.partition_by
        else ""
    )
    if is_replacement:
        spark.sql(f"DROP TABLE IF EXISTS {new_name}")
    spark.sql(
        f"CREATE TABLE {new_name} ({staged.schema.toNullable().toDDL()}) USING parquet "
        f"{partition_clause} LOCATION {_quote_literal(staged.path)}"
    )
    if staged.partition_by:
        spark.catalog.recoverPartitions(new_name)
    if is_replacement:
        _unregister_table(spark, name)
        spark.sql(f"ALTER TABLE {new_name} RENAME TO {quote_identifier(name)}")


def replace_table(
    spark: SparkSession, name: str, rows: DataFrame, partition_by: str | None = None
) -> None:
    """Replace the contents of ``schema.table`` with ``rows``, which may read from that table."""
    register_table(spark, name, stage_table(spark, name, rows, partition_by))


def add_columns(spark: SparkSession, name: str, columns: StructType) -> None:
    """Add columns to a table. The new columns are null in existing rows."""
    spark.sql(
        f"ALTER TABLE {quote_identifier(name)} ADD COLUMNS ({columns.toNullable().toDDL()})"
    )


def add_partition(
    spark: SparkSession, name: str, rows: DataFrame, key: str, value: str
) -> None:
    """Atomically add a partition to a table. ``rows`` must not include the partition column."""
    location = _describe_table(spark, name)["location"]
    rows.write.parquet(f"{location}/{key}={value}")
    spark.sql(
        f"ALTER TABLE {quote_identifier(name)} ADD PARTITION ({quote_identifier(key)} = {_quote_literal(value)})"
    )


def list_partition_values(spark: SparkSession, name: str) -> set[str]:
    """Return the catalog's values for the sole partition column; empty if the table is missing."""
    if not table_exists(spark, name):
        return set()
    partitions = spark.sql(f"SHOW PARTITIONS {quote_identifier(name)}").collect()
    return {row.partition.partition("=")[2] for row in partitions}


def list_superseded_folders(spark: SparkSession, schema: str) -> list[str]:
    """List staged folders that no table in the schema uses. Call only while no job is writing."""
    schema_location = spark.catalog.getDatabase(schema).locationUri
    tables = [
        _describe_table(spark, f"{schema}.{table}")
        for table in table_names(spark, schema)
    ]
    referenced_folders = {
        table.get("location", "").rpartition("/")[2] for table in tables
    }
    staged_folders = filter(is_unique_name, files.list_names(spark, schema_location))
    return [
        f"{schema_location}/{folder}"
        for folder in staged_folders
        if folder not in referenced_folders
    ]
