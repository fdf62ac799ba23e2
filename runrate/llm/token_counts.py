"""Exact token counts for every prefix of a text, with helpers for truncating to a token budget.

Truncating a text can change how its end is tokenized, so prefix counts cannot be derived from a
single encoding. :mod:`runrate.llm.prefix_bpe` computes them all in one pass. Once they are stored,
truncation and budget checks use built-in array expressions and need no re-tokenization.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    get,
    least,
    left,
    lit,
    size,
    transform,
    when,
    zeroifnull,
)

from runrate.llm.batches import broadcast_with_code, make_batch_udf
from runrate.llm.prefix_bpe import PrefixCounter
from runrate.llm.tokenizer import CACHED_SLICE_BYTES, read_tokenizer
from runrate.llm.words import coalesce_empty

PREFIX_TOKENS = "prefix_tokens"


def with_prefix_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add ``prefix_tokens``, whose k-th element is the token count of the first k code points.

    Each count matches what ``tokenizers`` returns for that prefix alone, including special tokens.
    A null or empty ``text`` gets an empty array. An existing ``prefix_tokens`` column is replaced,
    duplicate rows are preserved, and an empty input returns no rows. Time and memory are linear in
    text length, except that a letter's combining marks are rescanned whenever normalization has to
    reorder them.
    """
    counter = broadcast_with_code(
        docs.sparkSession, PrefixCounter(read_tokenizer(tokenizer_path))
    )
    count_udf = make_batch_udf(
        lambda texts: counter.value.count(texts), "array<int>", CACHED_SLICE_BYTES
    )
    return docs.withColumn(PREFIX_TOKENS, count_udf("text"))


def prefix_token_count(n_chars: Column | int) -> Column:
    """Return the token count of the text truncated to at most ``n_chars`` code points."""
    length = least(lit(n_chars), size(PREFIX_TOKENS)).cast("int")
    return zeroifnull(get(PREFIX_TOKENS, length - 1)).cast("long")


def token_count() -> Column:
    """Return the token count of the full text."""
    return prefix_token_count(size(PREFIX_TOKENS))


def max_prefix_length(max_tokens: Column | int) -> Column:
    """Return the length of the longest prefix with at most ``max_tokens`` tokens.

    Counts can decrease as a word is completed, so this prefix may be longer than the first one
    that exceeds the limit.
    """
    counts = col(PREFIX_TOKENS)
    valid_lengths = transform(
        counts, lambda count, index: when(count <= max_tokens, index + 1)
    )
    max_length = when(token_count() <= max_tokens, size(counts)).otherwise(
        array_max(valid_lengths)
    )
    return zeroifnull(max_length).cast("long")


def truncate_to_tokens(max_tokens: Column | int) -> Column:
    """Truncate ``text`` to its longest prefix with at most ``max_tokens`` tokens."""
    return left(coalesce_empty("text"), max_prefix_length(max_tokens).cast("int"))
