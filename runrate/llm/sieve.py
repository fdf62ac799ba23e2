"""A size-capped Bloom filter that pre-filters a large table to reduce the shuffle in a join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bitmap_construct_agg,
    broadcast,
    conv,
    explode,
    lit,
    pmod,
    shiftright,
    substr,
    xxhash64,
)

from runrate.sources.scratch import materialize

# The number of bits in one Spark bitmap.
BITMAP_BITS = 2**15
BITS_PER_KEY = 16
# Cap the broadcast at 256 MB. Below two bits per key, the filter is not worth that cost.
MOST_BITMAPS = 2**16
MOST_KEYS = MOST_BITMAPS * BITMAP_BITS // 2


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches for ``keys``.

    ``keys`` should be materialized and must contain only the join key column.
    """
    (join_key,) = keys.columns
    if (n_keys := keys.count()) > MOST_KEYS:
        return rows, rows.limit(0)
    n_bitmaps = min(n_keys * BITS_PER_KEY // BITMAP_BITS + 1, MOST_BITMAPS)
    bitmap_id = pmod(xxhash64(join_key), lit(n_bitmaps))
    bit_positions = [
        pmod(xxhash64(lit(seed), join_key), lit(BITMAP_BITS)) for seed in (1, 2)
    ]
    bitmaps = materialize(
        keys.select(
            bitmap_id.alias("_number"), explode(array(*bit_positions)).alias("bit")
        )
        .repartition("_number")
        .groupBy("_number")
        .agg(bitmap_construct_agg("bit").alias("_bitmap"))
    )
    joined = rows.withColumn("_number", bitmap_id).join(
        broadcast(bitmaps), "_number", "left"
    )
    may_match = _is_bit_set(bit_positions[0]) & _is_bit_set(bit_positions[1])
    return tuple(
        joined.where(condition).select(*rows.columns)
        for condition in (may_match, ~may_match)
    )


def _is_bit_set(bit: Column) -> Column:
    byte = substr("_bitmap", (shiftright(bit, 3) + 1).cast("int"), lit(1))
    return bit_get(
        conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int")
    ).eqNullSafe(1)
