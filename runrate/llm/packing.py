"""Pack documents into fixed-length training sequences with little padding and few splits.

Spark tokenizes the documents and builds a histogram of chunk lengths.
:mod:`runrate.llm.packing_plan` solves the bin packing problem for that histogram, and each chunk
is placed by its rank among chunks of equal length. Packing is therefore global, not per partition.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    inline,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from runrate.llm.batches import broadcast_with_code, make_batch_udf
from runrate.llm.packing_plan import Placement, plan_packing
from runrate.llm.prefix_sums import hash_range_bucket, with_exclusive_prefix_sum
from runrate.llm.tokenizer import CACHED_SLICE_BYTES, Encoder, read_tokenizer
from runrate.operators.skew import build_hot_key_filter
from runrate.sources.scratch import materialize

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1

_CHUNKS_SCHEMA = "array<struct<piece int, start long, length long, token_ids binary>>"


def tokenize_and_chunk(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    eod_token_id: int = END_OF_DOCUMENT,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each ``text``, append ``eod_token_id``, and split only if it exceeds ``capacity``.

    Returns doc_id, piece (0-based chunk index), start, length and token_ids (little-endian uint32).
    Null or empty text yields one chunk containing only the end-of-document token. Each row is a
    separate document regardless of id, so duplicate rows yield duplicate chunks. Other columns are
    ignored, and empty input returns no rows.
    """
    encoder_bc = broadcast_with_code(
        docs.sparkSession, Encoder(read_tokenizer(tokenizer_path))
    )
    arrow_type = to_arrow_type(DataType.fromDDL(_CHUNKS_SCHEMA))

    def chunk_tokens(ids: np.ndarray) -> list[tuple[int, int, int, bytes]]:
        ids = np.append(ids, eod_token_id).astype("<u4")
        bounds = pairwise([*range(0, len(ids), capacity), len(ids)])
        return [(i, a, b - a, ids[a:b].tobytes()) for i, (a, b) in enumerate(bounds)]

    def tokenize_batch(texts: pa.Array) -> pa.Array:
        encoded = encoder_bc.value.encode(texts)
        ids = encoded.values.to_numpy()
        return pa.array(
            [chunk_tokens(ids[a:b]) for a, b in pairwise(encoded.offsets.tolist())],
            arrow_type,
        )

    return docs.select(
        "doc_id",
        inline(
            make_batch_udf(tokenize_batch, _CHUNKS_SCHEMA, CACHED_SLICE_BYTES)("text")
        ),
    )


def pack(
    chunks_df: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    large_fraction: float = 0.3,
    n_groups: int = 512,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``chunks_df`` (doc_id, piece, length and any others).

    Chunks longer than ``large_fraction`` of the capacity are rounded up into ``n_groups`` length
    groups and packed optimally; the rest fill the gaps by best fit. Sequences are numbered from 0
    and are contiguous. Ties are broken by hash, so results are deterministic. Existing output
    columns are overwritten. Raises ValueError if a length is null or outside 1 to ``capacity``.
    """
    chunks_df = materialize(chunks_df.drop("sequence_id", "offset"))
    length = col("length").cast("long")
    valid_length = when(length.between(1, capacity), length)
    histogram = dict(chunks_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces are not 1 to {capacity} tokens long"
        )
    placements = plan_packing(histogram, capacity, large_fraction, n_groups)

    # Safe to broadcast: both tables have a few rows per possible length, regardless of chunk count.
    counts_df = _table(chunks_df, ("length", "n_of_length"), list(histogram.items()))
    placements_df = _table(chunks_df, Placement._fields, placements)
    keyed_df = chunks_df.select(
        struct("*").alias("row"), length.alias("length"), _tie_breaker(chunks_df)
    )
    row_fraction = col("n_of_length") / max(sum(histogram.values()), 1)
    ranked_df = with_exclusive_prefix_sum(
        keyed_df.join(broadcast(counts_df), "length"),
        ["length"],
        ["key"],
        lit(1),
        "rank",
        hash_range_bucket(chunks_df, "key", row_fraction),
    )
    index = col("rank") - col("first_rank")
    per_sequence = col("per_sequence")
    sequence_id = col("first_sequence") + call_function("div", index, per_sequence)
    offset = col("first_offset") + index % per_sequence * col("length")
    return (
        ranked_df.join(broadcast(placements_df), "length")
        .where((index >= 0) & (index < col("n_pieces")))
        .select("row.*", sequence_id.alias("sequence_id"), offset.alias("offset"))
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with unpadded token_ids and its chunks' doc_ids and offsets."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            token_ids.alias("token_ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _tie_breaker(materialized_df: DataFrame) -> Column:
    """Hash each chunk's (doc_id, piece) key, salting hot keys with the file row index."""
    key_cols = ["doc_id", "piece"]
    if (is_hot := build_hot_key_filter(materialized_df, key_cols)) is None:
        return xxhash64(*key_cols).alias("key")
    row_index = materialized_df.metadataColumn("_metadata")["row_index"]
    return xxhash64(*key_cols, when(is_hot, row_index)).alias("key")


def _table(
    df: DataFrame, col_names: tuple[str, ...], rows: list[tuple[int, ...]]
) -> DataFrame:
    columns = np.array(rows, np.int64).reshape(-1, len(col_names)).T
    return df.sparkSession.createDataFrame(pa.table(dict(zip(col_names, columns))))
