"""Size-based heuristics for partitioning, broadcasting and materializing DataFrames."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from runrate.sources.scratch import materialize

# Minimum and target input size per task for operations with a high per-row cost.
MIN_BYTES_PER_HEAVY_TASK = 2**17
BYTES_PER_HEAVY_TASK = 2**20

# A task can sort this many rows in a few hundred megabytes of memory.
ROWS_PER_TASK_SETTING = "spark.runrate.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 1_000_000


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on input file sizes, without running a job."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    """Estimate the number of tasks needed to sort ``n_rows`` in memory, at least one per core.

    Spark sizes tasks by compressed input bytes, not by the resulting row count.
    """
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )
    return max(spark.sparkContext.defaultParallelism, math.ceil(n_rows / rows_per_task))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def materialize_unless_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to correct a possible size overestimate, unless already broadcastable."""
    return df if is_broadcastable(df) else materialize(df)


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` into at least one partition per core before a one-to-many transform."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    tasks_by_size = min(
        estimate_size_bytes(df) // BYTES_PER_HEAVY_TASK, get_shuffle_partitions(df)
    )
    # Hash the keys, or Spark would skip this shuffle after a join whose output it may coalesce.
    return df.repartition(max(cores, tasks_by_size), xxhash64(*keys))


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Like :func:`repartition_for_fanout`, but only for inputs too small to scan on all cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    n_tasks = min(cores, size_bytes // MIN_BYTES_PER_HEAVY_TASK)
    return (
        df.repartition(n_tasks, *keys) if n_tasks > 1 and is_broadcastable(df) else df
    )
