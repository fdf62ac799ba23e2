"""Persisted monthly subscription history with resumable backfills and incremental refreshes."""

import logging
from collections.abc import Collection, Iterable
from datetime import date
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, create_map, greatest, least, lit

from runrate.functions.money import coalesce_zero, fill_nulls_with_zero
from runrate.functions.periods import first_day_of, month_of
from runrate.operators import spans
from runrate.operators.changes import (
    latest_changes,
    filter_newer_changes,
    get_surviving_subscriptions,
    filter_unchanged_rows,
)
from runrate.operators.revenue import (
    build_enriched_spans,
    mrr_extension,
    explode_subscription_months,
)
from runrate.sources.keyed import UpsertTable, filter_by_keys, split_by_keys
from runrate.sources.releases import ManifestMetadata, PartedTable
from runrate.sources.scratch import materialize

log = logging.getLogger(__name__)

MONTHS_PER_STEP = 12

# Row count and MRR, keyed by month.
MonthlyTotals = dict[date, tuple[int, Decimal]]


class MonthHistory:
    """The ``mrr_extension`` rows, partitioned so each month can be read or replaced independently.

    The manifest tracks each month's row count and MRR. The latest change per subscription is stored
    in full in a separate table, so that it also applies to months backfilled later.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._months = PartedTable(spark, f"{root}/months", "subscription_id")
        self._applied = UpsertTable(
            spark, f"{root}/changes", latest_changes, "subscription_id"
        )

    def read(self, months: Collection[date] | None = None) -> DataFrame:
        """Read all partitions, or only those for the given month start dates."""
        return self._months.read(months)

    def completed(self) -> dict[date, int]:
        """Map each completed month to the number of the run that wrote it."""
        run_by_month = self._months.manifest().notes.get("completed", {})
        return {
            date.fromisoformat(month): run_no for month, run_no in run_by_month.items()
        }

    def totals(self) -> DataFrame:
        """Return each month's ``row_count`` and ``mrr`` from the manifest, without a table scan."""
        return _totals_to_df(self._months.spark, self._totals())

    def progress(self) -> DataFrame:
        """Return each stored month's ``row_count``, ``mrr`` and the ``run_no`` that completed it."""
        run_by_month = create_map(
            *[lit(item) for pair in self.completed().items() for item in pair]
        )
        return (
            self.read()
            .groupBy("month_start")
            .agg(count("*").alias("row_count"), F.sum("price_mrr").alias("mrr"))
            .withColumn("run_no", run_by_month[col("month_start")].cast("long"))
        )

    def _totals(self) -> MonthlyTotals:
        manifest_totals = self._months.manifest().notes.get("totals", {})
        return {
            date.fromisoformat(month): (n, Decimal(mrr))
            for month, (n, mrr) in manifest_totals.items()
        }

    def _totals_after(
        self, deltas: Iterable[tuple[date, int, Decimal]]
    ) -> dict[str, tuple]:
        """Add row count and MRR ``deltas`` to the totals and serialize them for the manifest."""
        totals = self._totals()
        for month, row_delta, mrr_delta in deltas:
            row_count, mrr = totals.get(month, (0, 0))
            totals[month] = row_count + row_delta, mrr + mrr_delta
        return {str(month): (n, str(mrr)) for month, (n, mrr) in totals.items() if n}

    def backfill(
        self,
        customers: DataFrame,
        subscriptions: DataFrame,
        as_of: date,
        months_per_step: int | None = MONTHS_PER_STEP,
        stop_after: date | None = None,
    ) -> list[date]:
        """Backfill the missing months through ``as_of`` and return their start dates.

        Each batch of months is committed atomically with its completion metadata, so an interrupted
        run loses at most one batch. ``months_per_step=None`` writes a single batch. ``stop_after``
        ends the run early, so a long backfill can be split across maintenance windows.
        """
        if self._applied.next_batch_id():
            applied_changes_df = self._applied.read()
            unchanged_df = filter_unchanged_rows(applied_changes_df, subscriptions)
            subscriptions = unchanged_df.unionByName(
                get_surviving_subscriptions(applied_changes_df)
            )
        completed = self.completed()
        run_no = max(completed.values(), default=0) + 1
        last_month = month_of(min(as_of, stop_after or as_of))
        active_counts_df = spans.monthly_sums(
            spans.month_spans(subscriptions, as_of), []
        )
        row_counts = dict(active_counts_df.select("period", "live").collect())
        first_month = min([*row_counts, last_month])
        # Months added by a change backdated before the first month were already written by refresh.
        existing_months = map(month_of, [*completed, *self._totals()])
        missing_months = sorted(
            set(range(first_month, last_month + 1)).difference(existing_months)
        )
        if not missing_months:
            return []
        batch_size = months_per_step or len(missing_months)
        spans_df = build_enriched_spans(
            customers, subscriptions, first_day_of(last_month)
        )
        if len(missing_months) > batch_size:
            spans_df = materialize(spans_df.where(col("stop") > missing_months[0]))
        for offset in range(0, len(missing_months), batch_size):
            months = missing_months[offset : offset + batch_size]
            completed |= {first_day_of(month): run_no for month in months}
            n_rows = sum(row_counts.get(month, 0) for month in months)
            self._write_months(spans_df, months, n_rows, completed)
            log.info(
                "run %d completed the months through %s",
                run_no,
                first_day_of(months[-1]),
            )
        return [first_day_of(month) for month in missing_months]

    def _write_months(
        self,
        spans_df: DataFrame,
        months: list[int],
        n_rows: int,
        completed: dict[date, int],
    ) -> None:
        clipped_df = spans.with_span(
            spans_df,
            greatest("start", lit(months[0])),
            least("stop", lit(months[-1] + 1)),
        )
        month_starts = [first_day_of(month) for month in months]
        repartitioned_df = spans.repartition_by_year(
            clipped_df, n_rows, "subscription_id"
        )
        monthly_df = explode_subscription_months(repartitioned_df).where(
            col("month_start").isin(month_starts)
        )

        def build_metadata(written_df: DataFrame) -> ManifestMetadata:
            deltas_df = written_df.groupBy("month_start").agg(
                count("*"), coalesce_zero(F.sum("price_mrr"))
            )
            return {
                "completed": {
                    str(month): run_no for month, run_no in completed.items()
                },
                "totals": self._totals_after(deltas_df.collect()),
            }

        self._months.commit(
            monthly_df, col("month_start"), month_starts, build_metadata
        )

    def refresh(self, customers: DataFrame, changes: DataFrame) -> DataFrame:
        """Apply a change log batch and return each month's totals before and after.

        Only partitions whose rows changed are rewritten, in a single commit. Changes older than
        one already applied are ignored. Rows the batch cannot affect are copied to the new files
        without a shuffle.
        """
        before_df = self.totals()
        latest_changes_df = materialize(latest_changes(changes))
        if batch_id := self._applied.next_batch_id():
            applied_changes_df = self._applied.read(
                latest_changes_df.select("subscription_id")
            )
            latest_changes_df = materialize(
                filter_newer_changes(latest_changes_df, applied_changes_df)
            )
        if latest_changes_df.isEmpty():
            return _build_restatement(before_df, before_df)
        recomputed_df = mrr_extension(
            customers,
            get_surviving_subscriptions(latest_changes_df),
            max(self.completed()),
        )
        changed_keys_df = latest_changes_df.select("subscription_id")
        candidates_df, _ = split_by_keys(self.read(), changed_keys_df)
        deltas = _diff_months(
            filter_by_keys(candidates_df, changed_keys_df), recomputed_df
        ).collect()
        if changed_months := [row.month_start for row in deltas]:
            candidates_df, passthrough_df = split_by_keys(
                self.read(changed_months), changed_keys_df
            )
            unchanged_df = filter_unchanged_rows(latest_changes_df, candidates_df)
            merged_df = recomputed_df.where(
                col("month_start").isin(changed_months)
            ).unionByName(unchanged_df)
            # Rebalance to avoid small files: after a join, every task holds rows for every month.
            output_df = merged_df.hint("rebalance", "month_start").unionByName(
                passthrough_df
            )
            metadata = {"totals": self._totals_after(deltas)}
            self._months.commit(output_df, col("month_start"), changed_months, metadata)
        # If the job fails here, a retry is idempotent: it finds no changed months and just upserts.
        self._applied.upsert(latest_changes_df, batch_id)
        log.info("restated %d months", len(changed_months))
        return _build_restatement(before_df, self.totals())


def _diff_months(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the row count and MRR deltas for each month whose rows differ in any way."""
    signed_df = old_df.withColumn("sign", lit(-1)).unionByName(
        new_df.withColumn("sign", lit(1))
    )
    unmatched_df = (
        signed_df.groupBy(*new_df.columns)
        .agg(F.sum("sign").alias("net"))
        .where("net != 0")
    )
    mrr_delta = coalesce_zero(F.sum(col("net") * col("price_mrr")))
    return unmatched_df.groupBy("month_start").agg(F.sum("net"), mrr_delta)


def _totals_to_df(spark: SparkSession, totals: MonthlyTotals) -> DataFrame:
    column_types = {
        "month_start": pa.date32(),
        "row_count": pa.int64(),
        "mrr": pa.decimal128(38, 10),
    }
    rows = [
        dict(zip(column_types, (month, *metrics))) for month, metrics in totals.items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, pa.schema(column_types)))


def _build_restatement(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    return (
        before_df.toDF("month_start", "rows_before", "mrr_before")
        .join(
            after_df.toDF("month_start", "rows_after", "mrr_after"),
            "month_start",
            "full",
        )
        .select(
            "month_start",
            *fill_nulls_with_zero(
                "rows_before", "rows_after", "mrr_before", "mrr_after"
            ),
        )
    )
