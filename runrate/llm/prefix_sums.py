"""Prefix sums over groups of any size.

Each group is split into contiguous range buckets in sort order. Rows are summed within their bucket
and offset by the totals of the preceding buckets, so no task has to process a whole group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    shiftright,
    spark_partition_id,
    struct,
    zeroifnull,
)

from runrate.functions.columns import ColumnOrName
from runrate.functions.windows import preceding_frame
from runrate.sources.scratch import materialize
from runrate.sources.sizing import get_shuffle_partitions

# Buckets are hash-partitioned across tasks; several per task keep the load roughly balanced.
BUCKETS_PER_TASK = 8


def hash_range_bucket(df: DataFrame, key: ColumnOrName, row_fraction: Column) -> Column:
    """Return the range bucket of a uniform 64-bit ``key``, given its group's fraction of rows."""
    n_buckets = ceil(row_fraction * (BUCKETS_PER_TASK * get_shuffle_partitions(df)))
    return shiftright((shiftright(key, 32) + 2**31) * n_buckets, 32)


def with_exclusive_prefix_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[ColumnOrName],
    value: Column,
    output_col: str,
    bucket_id: Column | None = None,
) -> DataFrame:
    """Add ``output_col``, the sum of ``value`` over the preceding rows in each row's group.

    ``bucket_id`` must be non-decreasing in sort order. If omitted, Spark samples the sort keys to
    find range boundaries. ``df`` is read twice, so it should be materialized or cheap to recompute.
    """
    if bucket_id is None:
        # Sampled range boundaries vary between evaluations, so materialize the bucket assignment.
        ranged_df = df.withColumn("_slice", spark_partition_id())
        ranged_df = ranged_df.repartitionByRange(*group_cols, *order_cols, "_slice")
        df = materialize(ranged_df.withColumn("_slice", spark_partition_id()))
        bucket_id = col("_slice")
    df = df.withColumn("_slice", struct(*group_cols, bucket_id.alias("number")))
    group_window = Window.partitionBy(*(f"_slice.{c}" for c in group_cols)).orderBy(
        "_slice.number"
    )
    offsets_df = (
        df.groupBy("_slice")
        .agg(F.sum(value).alias("total"))
        .select(
            "_slice",
            zeroifnull(F.sum("total").over(preceding_frame(group_window))).alias(
                "_carried"
            ),
        )
    )
    bucket_window = preceding_frame(Window.partitionBy("_slice").orderBy(*order_cols))
    return (
        df.withColumn(output_col, zeroifnull(F.sum(value).over(bucket_window)))
        .join(offsets_df, "_slice")
        .withColumn(output_col, col(output_col) + col("_carried"))
        .drop("_slice", "_carried")
    )
