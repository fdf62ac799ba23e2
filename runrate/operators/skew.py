"""Joins and ordered windows that stay parallel when the key distribution is skewed.

Most metrics avoid skew by pre-aggregating per key and period. These helpers are for those that
need row-level data. They change only how rows are partitioned, never the result.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from runrate.functions.columns import ColumnOrName, alias_columns
from runrate.functions.money import coalesce_zero
from runrate.functions.windows import preceding_frame, cumulative_frame
from runrate.sources.scratch import materialize
from runrate.sources.sizing import (
    is_broadcastable,
    materialize_unless_small,
    get_shuffle_partitions,
)

HOT_KEY_ROWS_SETTING = "spark.runrate.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

# Keys are hashed across this many sketches, and each reports its most frequent keys. Any other
# key is a small fraction of the rows and skips skew handling, with the same result.
NUM_SKETCHES = 32
HOT_KEYS_PER_SKETCH = 32

_SALT_COLUMN = "_salt"
_SLICE_COLUMN = "_slice"


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is split across several tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def build_hot_key_filter(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Build a predicate matching keys too large for one task, or return None if there are none.

    This takes one pass over the key columns, and shuffles only frequent-item sketches.
    """
    threshold = get_hot_key_threshold(rows.sparkSession)
    key_hash = xxhash64(*keys)
    top_k_sql = (
        f"approx_top_k(key_hash, {HOT_KEYS_PER_SKETCH}, {8 * HOT_KEYS_PER_SKETCH})"
    )
    hot_keys = (
        rows.select(key_hash.alias("key_hash"))
        .groupBy(pmod("key_hash", lit(NUM_SKETCHES)))
        .agg(expr(top_k_sql).alias("frequent"))
        .select(inline("frequent"))
        .where(f"count > {threshold}")
        .collect()
    )
    return key_hash.isin([row.item for row in hot_keys]) if hot_keys else None


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner or left join on ``keys`` using null-safe equality."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    keys_from: DataFrame | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Join potentially skewed ``rows`` to ``lookup`` with a left, inner, semi or anti join.

    A lookup that is small enough is broadcast, and skew does not matter. Otherwise the rows of
    each hot key, null included, are salted over all tasks and only its lookup rows are replicated.
    Pass ``keys_from`` to detect hot keys in a DataFrame that is cheaper to scan than ``rows``.
    """

    def join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        return (
            join_null_safe(left, right, on, how)
            if null_safe
            else left.join(right, on, how)
        )

    key_source = rows if keys_from is None else keys_from
    if (
        is_broadcastable(lookup)
        or (is_hot := build_hot_key_filter(key_source, keys)) is None
    ):
        return join(rows, lookup, list(keys))
    return join(
        *_salt_hot_keys(rows, lookup, keys, is_hot), [*keys, _SALT_COLUMN]
    ).drop(_SALT_COLUMN)


def _salt_hot_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], is_hot: Column
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys in ``rows`` and replicate their ``lookup`` rows once per salt value."""
    num_salts = when(is_hot, get_shuffle_partitions(rows)).otherwise(1)
    # The input partition ID spreads exact duplicates and, unlike a random salt, is stable on retry.
    hashable_columns = [
        name
        for name, dtype in rows.dtypes
        if not re.search(r"\bmap<|\bvariant\b", dtype)
    ]
    salted = rows.withColumn(
        _SALT_COLUMN, pmod(F.hash(*hashable_columns, spark_partition_id()), num_salts)
    )
    replicated = lookup.withColumns(
        {key: col(key).cast(rows.schema[key].dataType) for key in keys}
    ).withColumn(_SALT_COLUMN, explode(sequence(lit(0), num_salts - 1)))
    return salted, replicated


def many_to_many_left_join(rows: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Perform a left join in which either side may have hot keys.

    Keys that are hot in ``right`` are joined with the sides swapped, so that ``right`` is the
    salted side. These keys always have a match, so an inner join drops none of their ``rows``.
    """
    right = right.where(isnotnull(key))
    if (
        is_broadcastable(right)
        or (is_hot := build_hot_key_filter(right, [key])) is None
    ):
        return lookup_join(rows, right, [key])
    return lookup_join(rows.where(~is_hot), right.where(~is_hot), [key]).unionByName(
        lookup_join(
            right.where(is_hot),
            materialize_unless_small(rows.where(is_hot)),
            [key],
            "inner",
        )
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Running sums, lag and lead within groups of any size.

    A plain window sends a whole group to one task. Here each hot group is range-partitioned into
    consecutive slices. Windows run per slice, and a summary with one row per slice propagates
    values across slice boundaries. Without hot groups the query plan is that of a plain window.
    """

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[ColumnOrName]
    has_slices: bool

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
    ) -> "OrderedGroups":
        """Group ``rows`` by ``keys`` and order each group ascending, nulls first."""
        is_hot = build_hot_key_filter(rows, keys)
        unsliced = rows.withColumn(_SLICE_COLUMN, lit(0))
        if is_hot is None:
            return cls(unsliced, keys, order, has_slices=False)
        hot_slices = (
            rows.where(is_hot)
            .withColumn(_SLICE_COLUMN, spark_partition_id())
            .repartitionByRange(*keys, *order, _SLICE_COLUMN)
            .withColumn(_SLICE_COLUMN, spark_partition_id() + 1)
        )
        # Range boundaries vary between evaluations, so materialize the slices to keep them stable.
        sliced = unsliced.where(~is_hot).unionByName(materialize(hot_slices))
        return cls(sliced, keys, order, has_slices=True)

    @property
    def rows(self) -> DataFrame:
        """The rows with the columns added so far."""
        return self.sliced.drop(_SLICE_COLUMN)

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter each group to the rows that match ``condition``."""
        return replace(self, sliced=self.sliced.where(condition))

    def running_sums(self, **amounts: ColumnOrName) -> "OrderedGroups":
        """Add the running sum of each non-null amount, including the current row."""
        running_window = cumulative_frame(self._within_slice)
        slice_sums = self.sliced.withColumns(
            {
                name: F.sum(amount).over(running_window)
                for name, amount in amounts.items()
            }
        )
        if not self.has_slices:
            return replace(self, sliced=slice_sums)
        totals = {f"_carried_{name}": F.sum(amount) for name, amount in amounts.items()}
        with_offsets = self._carry(
            slice_sums,
            totals,
            lambda total, window: F.sum(total).over(preceding_frame(window)),
        )
        adjusted_sums = {
            name: col(name) + coalesce_zero(f"_carried_{name}") for name in amounts
        }
        return replace(
            self, sliced=with_offsets.withColumns(adjusted_sums).drop(*totals)
        )

    def lag(self, column: str, alias: str) -> "OrderedGroups":
        """Add the previous row's value of ``column``, or null on a group's first row."""
        return self._neighbour(column, alias, F.lag, max_by)

    def lead(self, column: str, alias: str) -> "OrderedGroups":
        """Add the next row's value of ``column``, or null on a group's last row."""
        return self._neighbour(column, alias, F.lead, min_by)

    @property
    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, _SLICE_COLUMN).orderBy(*self.order)

    def _neighbour(
        self,
        column: str,
        alias: str,
        offset_fn: Callable[..., Column],
        boundary_fn: Callable[..., Column],
    ) -> "OrderedGroups":
        # Wrap the value in a struct to distinguish a null value from a missing adjacent row.
        wrapped = struct(column)
        shifted = self.sliced.withColumn(
            alias, offset_fn(wrapped).over(self._within_slice)
        )
        if self.has_slices:
            boundary_agg = {"_carried": boundary_fn(wrapped, struct(*self.order))}
            shifted = self._carry(
                shifted, boundary_agg, lambda name, window: offset_fn(name).over(window)
            )
            shifted = shifted.withColumn(alias, coalesce(alias, "_carried")).drop(
                "_carried"
            )
        return replace(self, sliced=shifted.withColumn(alias, col(alias)[column]))

    def _carry(
        self,
        rows: DataFrame,
        aggregates: dict[str, Column],
        window_fn: Callable[[str, WindowSpec], Column],
    ) -> DataFrame:
        """Aggregate each slice, apply ``window_fn`` across a group's slices and join to ``rows``."""
        slice_keys = [*self.keys, _SLICE_COLUMN]
        cross_slice_window = Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)
        carryover = (
            self.sliced.where(col(_SLICE_COLUMN) > 0)
            .groupBy(*slice_keys)
            .agg(*alias_columns(aggregates))
            .withColumns(
                {name: window_fn(name, cross_slice_window) for name in aggregates}
            )
        )
        # At most NUM_SKETCHES * HOT_KEYS_PER_SKETCH rows, plus one per shuffle partition.
        return join_null_safe(rows, broadcast(carryover), slice_keys, "left")
