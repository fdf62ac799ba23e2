"""Validate the raw tables before computing metrics. The source tables are never modified."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, count_if, isnull, lit

from runrate.functions.columns import alias_columns
from runrate.jobs.concurrency import run_all
from runrate.operators.accounts import dedupe_customers
from runrate.operators.quality import find_invalid_rows, get_validation_rules
from runrate.sources.releases import new_release, publish
from runrate.sources.schemas import REVENUE_TABLES
from runrate.sources.scratch import store
from runrate.sources.tables import Sources


def _count_rule_violations(
    table: str, invalid_df: DataFrame, total_rows: int
) -> DataFrame:
    counts = {
        rule: count_if(array_contains("broken_rules", rule))
        for rule in get_validation_rules(table)
    }
    return (
        invalid_df.agg(*alias_columns(counts))
        .unpivot([], None, "rule", "bad_rows")
        .select(
            lit(table).alias("table_name"),
            "rule",
            "bad_rows",
            lit(total_rows).cast("long").alias("total_rows"),
        )
    )


def validate_sources(
    spark: SparkSession, sources: Sources, quarantine_path: str
) -> DataFrame:
    """Count violations per rule and write invalid rows to a new release under ``quarantine_path``.

    Raises:
        SchemaError: If a column is missing or has an incompatible type. Nothing is written.
    """
    tables = {table: sources.table(table) for table in REVENUE_TABLES}
    with new_release(spark, quarantine_path) as folder:

        def validate_table(table: str) -> DataFrame:
            invalid_df = find_invalid_rows(tables[table], table, tables["customers"])
            return _count_rule_violations(
                table, store(invalid_df, f"{folder}/{table}"), tables[table].count()
            )

        return reduce(DataFrame.union, run_all(spark, validate_table, tables).values())


def clean_customers(customers: DataFrame, target: str) -> DataFrame:
    """Deduplicate and publish ``customers``, writing rows with a null id to ``quarantine``."""
    published = publish(
        target,
        customers=dedupe_customers(customers),
        quarantine=customers.where(isnull("customer_id")),
    )
    return published["customers"]
