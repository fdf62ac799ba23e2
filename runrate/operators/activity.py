"""Exact monthly distinct customer counts using bitmaps and one shuffle of about a row per customer.

An account's active months are encoded as the ``bits`` of 64-bit words. Its subscriptions are
merged with bitwise OR, which Spark partially aggregates map-side, so accounts with many
subscriptions do not skew the shuffle. Accounts with identical bitmaps are then counted together
before the bitmaps are exploded into months.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, expr

from runrate.functions.periods import month_start
from runrate.operators.accounts import filter_with_customer_id

# Month m maps to bit m % 64 of word m >> 6. A span sets a range of bits in each word it overlaps.
_SPAN_WORD_INDEXES_SQL = "explode(sequence(start >> 6, (stop - 1) >> 6))"
_SPAN_BITMASK_SQL = """
    shiftleft(-1L, greatest(start - 64 * word, 0))
    & shiftrightunsigned(-1L, greatest(64 * (word + 1) - stop, 0))
"""


def build_activity_bitmaps(
    month_spans: DataFrame, dimensions: Sequence[str] = ()
) -> DataFrame:
    """Build bitmaps of active months, grouped by account, ``dimensions`` and ``word``."""
    return (
        filter_with_customer_id(month_spans)
        .withColumn("word", expr(_SPAN_WORD_INDEXES_SQL))
        .groupBy("customer_id", *dimensions, "word")
        .agg(bit_or(expr(_SPAN_BITMASK_SQL)).alias("bits"))
    )


def count_active_customers(
    bitmaps: DataFrame, dimensions: Sequence[str] = ()
) -> DataFrame:
    """Count ``active_customers`` by month and ``dimensions``, omitting empty groups."""
    return (
        bitmaps.groupBy(*dimensions, "word", "bits")
        .count()
        .withColumn("bit", expr("explode(sequence(0, 63))"))
        .where("bit_get(bits, bit) = 1")
        .groupBy(*dimensions, expr("64 * word + bit AS period"))
        .agg(F.sum("count").alias("active_customers"))
        .select(
            month_start("period").alias("month_start"), *dimensions, "active_customers"
        )
    )
