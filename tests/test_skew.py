import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, lit, spark_partition_id

from runrate.functions.windows import cumulative_frame
from runrate.operators.skew import (
    OrderedGroups,
    build_hot_key_filter,
    lookup_join,
    many_to_many_left_join,
)
from runrate.sources.scratch import checkpoint
from runrate.sources.sizing import repartition_if_small
from tests.support import assert_rows_equal

HOT_KEY_ROW_COUNT = 400


@pytest.fixture(scope="module")
def rows(spark):
    """Return an eight-partition DataFrame with two hot keys (one null) and some infrequent keys."""
    rng = random.Random(5)
    keys = (
        [1] * HOT_KEY_ROW_COUNT
        + [None] * 100
        + [rng.randrange(2, 30) for _ in range(100)]
    )
    rng.shuffle(keys)
    records = [
        (key, position, rng.choice([None, -3, 1, 8]))
        for position, key in enumerate(keys)
    ]
    df = spark.createDataFrame(records, "key long, position long, value long")
    return checkpoint(df.repartition(8, "position"))


def get_max_partition_row_count(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_hot_key_filter_matches_only_keys_above_threshold(rows, request):
    assert build_hot_key_filter(rows, ["key"]) is None
    request.getfixturevalue("as_if_huge")
    assert_rows_equal(
        rows.where(build_hot_key_filter(rows, ["key"])).select("key").distinct(),
        [(1,), (None,)],
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, rows, as_if_huge, how):
    lookup_df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, "c"), (None, "d")], "key int, x string"
    )
    assert_rows_equal(
        lookup_join(rows, lookup_df, ["key"], how), rows.join(lookup_df, "key", how)
    )


def test_salted_join_spreads_duplicate_rows_across_partitions(spark, rows, as_if_huge):
    joined_df = lookup_join(
        rows.select("key"), spark.range(50).toDF("key"), ["key"], "inner"
    )
    assert get_max_partition_row_count(joined_df) < HOT_KEY_ROW_COUNT * 0.75


def test_many_to_many_join_handles_right_side_skew(spark, rows, as_if_huge):
    left_df = spark.range(-5, 40).selectExpr("nullif(id, 0) AS key", "id AS x")
    joined_df = many_to_many_left_join(left_df, rows, "key")
    assert_rows_equal(joined_df, left_df.join(rows, "key", "left"))
    assert get_max_partition_row_count(joined_df) < HOT_KEY_ROW_COUNT * 0.75


def test_repartition_if_small_skips_tiny_and_large_inputs(spark):
    def get_partition_count(size: int) -> int:
        return repartition_if_small(
            spark.range(0, size, numPartitions=1), "id"
        ).rdd.getNumPartitions()

    parallelism = spark.sparkContext.defaultParallelism
    assert [get_partition_count(size) for size in (10, 10**6, 10**9)] == [
        1,
        parallelism,
        1,
    ]


def test_ordered_groups_match_standard_window_functions(rows, as_if_huge):
    amount = coalesce("value", lit(0))
    predicate = ~col("position").between(100, 400)
    groups = (
        OrderedGroups.of(rows, ["key"], ["position"])
        .lag("value", alias="previous")
        .where(predicate)
        .lead("value", alias="next")
        .running_sums(total=amount)
    )
    window = Window.partitionBy("key").orderBy("position")
    expected_df = (
        rows.withColumn("previous", lag("value").over(window))
        .where(predicate)
        .withColumn("next", lead("value").over(window))
        .withColumn("total", F.sum(amount).over(cumulative_frame(window)))
    )
    assert_rows_equal(groups.rows, expected_df)


def test_duplicate_rows_are_numbered_across_multiple_partitions(rows, as_if_huge):
    duplicates_df = rows.where("key = 1").select("key", lit(0).alias("day"))
    numbered_df = (
        OrderedGroups.of(duplicates_df, ["key"], ["day"])
        .running_sums(number=lit(1))
        .rows
    )
    result_rows = numbered_df.select(
        "number", spark_partition_id().alias("task")
    ).collect()
    assert sorted(row.number for row in result_rows) == list(
        range(1, HOT_KEY_ROW_COUNT + 1)
    )
    assert len({row.task for row in result_rows}) > 1
