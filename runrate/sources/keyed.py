"""Keyed tables whose upsert and lookup costs scale with batch size rather than table size."""

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    pmod,
    shiftright,
    xxhash64,
)

from runrate.functions.money import widen_decimals
from runrate.operators.skew import lookup_join
from runrate.sources.releases import PartedTable

# Number of partitions at one level that triggers compaction into a single partition.
PARTS_PER_MERGE = 4

# Maximum number of keys pushed down to Parquet as an IN filter. Larger sets use a range filter.
MOST_LISTED_KEYS = 500

# Bloom filter of 64-bit words with a false positive rate of about 3%. Its size is capped so it
# can be broadcast; past the cap, the false positive rate increases.
KEYS_PER_WORD = 8
BITS_PER_KEY = 4
MOST_WORDS = 2**22


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that match the single-column DataFrame ``keys``.

    Predicate pushdown skips row groups and pages without matching keys. ``keys`` may be evaluated
    more than once, so it should be cheap to read.
    """
    (key,) = keys.columns
    key_values = [row[key] for row in keys.limit(MOST_LISTED_KEYS + 1).collect()]
    if len(key_values) <= MOST_LISTED_KEYS:
        return df.where(col(key).isin(key_values))
    in_range = col(key).between(*keys.agg(F.min(key), F.max(key)).first())
    return lookup_join(df.where(in_range), keys, [key], "left_semi").select(*df.columns)


def split_by_keys(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches for the single-column ``keys``.

    A broadcast Bloom filter avoids shuffling ``df``. Only the possible matches need an exact join.
    """
    (key,) = keys.columns
    n_words = min(keys.count() // KEYS_PER_WORD + 1, MOST_WORDS)
    # Equal values only produce the same hash if they have the same type.
    common_type = df.select(key).union(keys).schema[key].dataType
    key_hash = xxhash64(col(key).cast(common_type))
    bit_exprs = [
        f"shiftleft(1L, int((_hash >> {6 * n}) & 63))" for n in range(BITS_PER_KEY)
    ]
    mask = expr(" | ".join(bit_exprs))

    def add_bloom_columns(rows: DataFrame) -> DataFrame:
        word_index = pmod(shiftright("_hash", 6 * BITS_PER_KEY), n_words)
        return rows.withColumn("_hash", key_hash).withColumn("_word", word_index)

    bloom_df = add_bloom_columns(keys).groupBy("_word").agg(bit_or(mask).alias("_bits"))
    probed_df = add_bloom_columns(df).join(broadcast(bloom_df), "_word", "left")
    may_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return tuple(
        probed_df.where(cond).select(*df.columns) for cond in (may_match, ~may_match)
    )


class UpsertTable:
    """A table that idempotently writes each numbered batch as a separate partition.

    ``merge`` reduces each group of rows to one at read time (merge-on-read). It must be
    associative and commutative, like sum or max. Partitions of similar age are compacted, so the
    partition count and write amplification grow logarithmically with the number of batches.

    Large tables should specify a non-null ``key`` column shared by all rows in a group. Rows in
    the oldest partition are then merged only if their key also appears in a newer partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        merge: Callable[[DataFrame], DataFrame],
        key: str | None = None,
    ) -> None:
        self._table = PartedTable(spark, root, *([key] if key else []))
        self._merge = merge
        self._key = key

    def notes(self) -> dict[str, Any]:
        """Return the metadata committed with the batches so far."""
        return self._table.manifest().notes

    def next_batch_id(self) -> int:
        """Return the last committed batch ID plus one, or 0 if there is none."""
        return self.notes().get("batch_id", -1) + 1

    def upsert(
        self, rows: DataFrame, batch_id: int, notes: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Write a batch of pre-merged rows unless already committed, and return it as stored."""
        if batch_id < self.next_batch_id():
            # A stateful stream only commits its state for batches that are fully consumed.
            rows.write.format("noop").mode("append").save()
        else:
            self._merge_older_parts(notes)
            # Summing widens decimals, but compacted and new partitions must share a schema.
            widened_df = widen_decimals(rows)
            notes = {**(notes or {}), "batch_id": batch_id}
            self._table.commit(widened_df, f"0:{batch_id}", notes=notes)
        return self._table.read([f"0:{batch_id}"])

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the merged rows, optionally filtered by the single-column DataFrame ``keys``."""
        manifest = self._table.manifest()
        names = list(manifest.parts)
        df = self._table.read(state=manifest)
        if keys is not None:
            return self._merge(filter_by_keys(df, keys))
        if len(names) == 1:
            return df
        if self._key is None:
            return self._merge(df)
        base = self._table.read(names[:1], manifest)
        updates = self._table.read(names[1:], manifest)
        updated_keys = updates.select(self._key)
        merged = self._merge(
            base.join(updated_keys, self._key, "left_semi").unionByName(updates)
        )
        return merged.unionByName(base.join(updated_keys, self._key, "left_anti"))

    def _merge_older_parts(self, notes: Mapping[str, Any] | None) -> None:
        """Compact each full level into one partition at the next level, named ``level:batch``."""
        level = 0
        while len(partitions := self._parts_of(level)) >= PARTS_PER_MERGE:
            level += 1
            latest_batch_id = partitions[-1].partition(":")[2]
            compacted_df = self._merge(self._table.read(partitions))
            self._table.commit(
                compacted_df, f"{level}:{latest_batch_id}", partitions, notes
            )

    def _parts_of(self, level: int) -> list[str]:
        return [
            name
            for name in self._table.manifest().parts
            if name.startswith(f"{level}:")
        ]
