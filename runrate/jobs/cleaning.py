"""Clean the three raw tables and measure the impact of data quality issues on the KPIs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    lower,
    struct,
    trim,
)

from runrate.assumptions import Assumptions
from runrate.jobs.concurrency import run_all
from runrate.model import RevenueModel
from runrate.operators.accounts import dedupe_customers
from runrate.operators.ledger import DEDUP_ORDER_COLUMNS
from runrate.operators.skew import lookup_join
from runrate.sources.releases import new_release
from runrate.sources.schemas import REVENUE_TABLES
from runrate.sources.scratch import materialize
from runrate.sources.sizing import materialize_unless_small
from runrate.sources.tables import Sources, table_path

# Deduplication keeps the first row per subscription, sorted by these columns ascending, nulls last.
SUBSCRIPTION_DEDUPE_ORDER = (
    "price_mrr",
    "start_date",
    "end_date",
    "customer_id",
    "plan",
)


def clean_sources(spark: SparkSession, raw_sources: Sources, target: str) -> Sources:
    """Deduplicate each table by ID and publish it under ``target`` for use by any report.

    Rows with a null ID, and discarded duplicate subscriptions and ledger entries, are written to
    the release's ``quarantine`` directory with a ``reason``. The raw tables are not modified.
    """
    cleaners = {
        "customers": _dedupe_customer_rows,
        "subscriptions": _subscriptions,
        "mrr_events": _dedupe_ledger_rows,
    }
    with new_release(spark, target) as release_dir:

        def clean_table(table: str) -> None:
            raw_df = raw_sources.table(table)
            has_id = isnotnull(REVENUE_TABLES[table][0])
            cleaned_df, duplicates_df = cleaners[table](raw_df.where(has_id))
            cleaned_df.write.parquet(table_path(release_dir, table))
            null_id_df = raw_df.where(~has_id).withColumn("reason", lit("null_id"))
            duplicate_id_df = duplicates_df.withColumn("reason", lit("repeated_id"))
            null_id_df.unionByName(duplicate_id_df).write.parquet(
                f"{release_dir}/quarantine/{table}"
            )

        run_all(spark, clean_table, cleaners)
    return Sources.at(spark, release_dir)


def clean_and_restate(
    spark: SparkSession,
    raw_sources: Sources,
    target: str,
    assumptions: Assumptions | None = None,
) -> DataFrame:
    """Clean the tables and return each monthly KPI before and after cleaning."""

    def compute_kpis(sources: Sources, value_col: str) -> DataFrame:
        kpi_df = RevenueModel(sources, assumptions).kpi()
        metrics = [col(metric).cast("double") for metric in kpi_df.columns[1:]]
        return kpi_df.select("month_start", *metrics).unpivot(
            "month_start", None, "metric", value_col
        )

    clean_kpi_df = compute_kpis(
        clean_sources(spark, raw_sources, target), "clean_value"
    )
    return compute_kpis(raw_sources, "raw_value").join(
        clean_kpi_df, ["month_start", "metric"], "full"
    )


def _dedupe_customer_rows(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge each customer's rows into one, leaving no duplicates to quarantine."""
    return dedupe_customers(rows).select(*rows.columns), rows.limit(0)


def _subscriptions(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    nulls_last_keys = [
        expr for name in SUBSCRIPTION_DEDUPE_ORDER for expr in (isnull(name), col(name))
    ]
    return _split_duplicates(rows, "subscription_id", F.min(struct(*nulls_last_keys)))


def _dedupe_ledger_rows(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    deduped_df, duplicates_df = _split_duplicates(
        rows, "event_id", F.max(struct(*DEDUP_ORDER_COLUMNS, "note"))
    )
    return deduped_df.withColumn("event_type", lower(trim("event_type"))), duplicates_df


def _split_duplicates(
    rows: DataFrame, key: str, best_row_agg: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated rows and the discarded duplicates.

    Both use aggregations, which combine map-side even when keys are heavily skewed.
    """
    grouped_df = rows.groupBy(key).agg(
        best_row_agg.alias("best"), count("*").alias("copies")
    )
    deduped_df = materialize(
        grouped_df.select(key, "best.*", "copies").select(*rows.columns, "copies")
    )
    retained_duplicates_df = deduped_df.where("copies > 1").drop("copies")
    all_duplicates_df = lookup_join(
        rows,
        materialize_unless_small(retained_duplicates_df.select(key)),
        [key],
        "left_semi",
    )
    return deduped_df.drop("copies"), all_duplicates_df.exceptAll(
        retained_duplicates_df
    )
