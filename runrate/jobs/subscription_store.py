"""Maintain the subscriptions table incrementally from the change log, without full reloads."""

import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit

from runrate.operators.changes import (
    VALUE_COLUMNS,
    is_delete_op,
    latest_changes,
    filter_newer_changes,
    get_surviving_subscriptions,
    filter_changed_rows,
    filter_unchanged_rows,
)
from runrate.sources.keyed import filter_by_keys
from runrate.sources.releases import PartedTable
from runrate.sources.scratch import materialize
from runrate.sources.sizing import estimate_size_bytes

log = logging.getLogger(__name__)

BASE = "base"

# Compact at this many change parts: into one part, or into the base if over this share of its size.
MOST_CHANGE_PARTS = 16
COMPACTION_SHARE = 0.1


@dataclass(frozen=True)
class MergeCounts:
    """The number of subscription ids inserted, updated and deleted by a merge."""

    inserted: int
    updated: int
    deleted: int


@dataclass(frozen=True)
class MergeResult:
    """The outcome of merging one batch: its counts and the subscription rows removed and added."""

    counts: MergeCounts
    removed: DataFrame
    added: DataFrame


class SubscriptionStore:
    """A merge-on-read table with a base sorted by id and one small change part per merge.

    A merge looks up only the ids in its batch and writes only their changes, which supersede older
    rows. Each row stores the id of the change that wrote it, and deletes are kept as tombstones,
    so batches can be replayed or arrive out of order.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._table = PartedTable(spark, root, "subscription_id")

    def exists(self) -> bool:
        """Return whether the store has been loaded."""
        return self._table.exists()

    def version(self) -> int:
        """Return the version number, which increases whenever the contents change."""
        return self._table.manifest().notes.get("version", 0)

    def load(self, subscriptions: DataFrame) -> None:
        """Overwrite the store with a full snapshot."""
        snapshot = subscriptions.select(
            "subscription_id",
            lit(None).cast("long").alias("change_id"),
            lit(None).cast("string").alias("op"),
            *VALUE_COLUMNS,
        )
        self._replace_all(snapshot, self.version() + 1)

    def read(self) -> DataFrame:
        """Return the current subscriptions."""
        return get_surviving_subscriptions(self._rows_and_markers())

    def merge(self, changes: DataFrame) -> MergeResult:
        """Apply a change log batch in a single commit and record its counts in the manifest."""
        self._tidy()
        latest_df = materialize(latest_changes(changes))
        existing_df = materialize(
            self._rows_and_markers(latest_df.select("subscription_id"))
        )
        last_applied = existing_df.groupBy("subscription_id").agg(
            F.max("change_id").alias("change_id"),
            bool_or(~is_delete_op()).alias("existed"),
        )
        new_changes = materialize(filter_newer_changes(latest_df, last_applied))
        existed = col("existed").eqNullSafe(True)
        op_conditions = (
            ~is_delete_op() & ~existed,
            ~is_delete_op() & existed,
            is_delete_op() & existed,
        )
        num_changes, *op_counts = (
            new_changes.join(last_applied, "subscription_id", "left")
            .agg(count("*"), *map(count_if, op_conditions))
            .first()
        )
        counts = MergeCounts(*op_counts)
        version = self.version() + 1
        if num_changes:
            metadata = {"version": version, "last_merge": asdict(counts)}
            self._table.commit(new_changes, f"changes:{version}", notes=metadata)
        log.info("merged subscription changes: %s", counts)
        removed_df = get_surviving_subscriptions(
            filter_changed_rows(new_changes, existing_df)
        )
        return MergeResult(counts, removed_df, get_surviving_subscriptions(new_changes))

    def compact(self) -> None:
        """Compact all changes into the base. Merges trigger this once enough changes accumulate."""
        self._replace_all(self._rows_and_markers(), self.version())

    def _change_parts(self) -> list[str]:
        return [
            part for part in self._table.manifest().parts if part.startswith("changes:")
        ]

    def _rows_and_markers(self, ids: DataFrame | None = None) -> DataFrame:
        parts = self._change_parts()
        base_df = self._table.read(self._table.manifest().parts.keys() - parts)
        if ids is not None:
            base_df = filter_by_keys(base_df, ids)
        if not parts:
            return base_df
        changes = self._table.read(parts)
        if ids is not None:
            changes = filter_by_keys(changes, ids)
        return filter_unchanged_rows(changes, base_df).unionByName(
            latest_changes(changes)
        )

    def _replace_all(self, rows: DataFrame, version: int) -> None:
        all_parts = self._table.manifest().parts
        metadata = {"version": version}
        self._table.commit(
            rows.repartitionByRange(*rows.columns), BASE, all_parts, metadata
        )

    def _tidy(self) -> None:
        if len(parts := self._change_parts()) < MOST_CHANGE_PARTS:
            return
        changes = self._table.read(parts)
        if estimate_size_bytes(changes) > COMPACTION_SHARE * estimate_size_bytes(
            self._table.read([BASE])
        ):
            self.compact()
        else:
            self._table.commit(latest_changes(changes), parts[-1], parts)
