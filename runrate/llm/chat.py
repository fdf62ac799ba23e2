"""Chat formatting with perspective rotation: each speaker takes the assistant role in turn.

A conversation with n speakers yields n training examples. In each, one speaker's messages have the
assistant role and contribute to the loss, while the other speakers appear as named users.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    floor,
    isnull,
    lit,
    make_valid_utf8,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from runrate.llm.batches import broadcast_with_code, iter_slices
from runrate.llm.prefix_sums import with_exclusive_prefix_sum
from runrate.llm.tokenizer import CACHED_SLICE_BYTES, Encoder, read_tokenizer
from runrate.llm.words import coalesce_empty
from runrate.operators.skew import lookup_join
from runrate.sources.scratch import materialize

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"
PART_CHARS = 2**16


@dataclass(frozen=True)
class Template:
    """Chat template that renders a message as ``start``, role, newline, text, ``end``, newline."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"

    def defused(self, text: Column) -> Column:
        """Escape template markers in ``text`` by inserting a space, to prevent message injection."""
        patterns = (
            f"(?<={re.escape(m[0])})(?={re.escape(m[1:])})"
            for m in (self.start, self.end)
        )
        has_marker = text.contains(self.start) | text.contains(self.end)
        return when(
            has_marker, regexp_replace(text, "|".join(patterns), " ")
        ).otherwise(text)


def render_per_speaker(
    conversations: DataFrame,
    template: Template = Template(),
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Render ``conversations`` (conv_id, turn, role, text) once per speaker.

    The role column identifies the speaker. Returns conv_id, assistant (the speaker in that role),
    part, n_messages, text and loss_spans: the start and end offsets, in code points, of each
    assistant message's text, including the end marker. System messages keep their role and do not
    produce an example on their own.

    Conversations longer than ``part_chars`` are split at message boundaries into parts of about
    that size, so no task holds more than one part. Order by ``part`` to reassemble them.

    Messages are ordered by turn (nulls last), then by role and text. Duplicate rows are kept. A
    null role becomes "unknown", a null text becomes empty, and null conv_ids form one conversation.
    Messages are never split or truncated. Other columns are ignored, and empty input gives no rows.
    """
    speaker = make_valid_utf8(coalesce("role", lit(UNKNOWN_SPEAKER)))
    text = make_valid_utf8(coalesce_empty("text"))
    overhead_chars = len(template.start + template.end) + len("user name=\n\n")
    messages = conversations.select(
        "conv_id",
        struct(
            isnull("turn").alias("no_turn"),
            "turn",
            speaker.alias("speaker"),
            text.alias("text"),
        ).alias("message"),
        (F.length(text) + F.length(speaker) + overhead_chars).alias("size"),
    )
    sizes = messages.groupBy("conv_id").agg(F.sum("size").alias("total"))
    long_conv_ids = materialize(
        sizes.where(col("total") > part_chars).select("conv_id")
    )
    short_convs, long_convs = (
        lookup_join(messages, long_conv_ids, ["conv_id"], how, null_safe=True)
        for how in ("anti", "semi")
    )
    short_examples = _group_into_parts(short_convs, lit(0)).withColumn(
        "assistant", explode(array_distinct("messages.speaker"))
    )
    offsets_df = with_exclusive_prefix_sum(
        long_convs, ["conv_id"], ["message"], col("size"), "before"
    )
    speakers = long_convs.select(
        "conv_id", col("message.speaker").alias("assistant")
    ).distinct()
    split_examples = lookup_join(
        _group_into_parts(offsets_df, floor(col("before") / part_chars)),
        materialize(speakers),
        ["conv_id"],
        "inner",
        keys_from=long_convs,
        null_safe=True,
    )
    examples = short_examples.unionByName(split_examples).where(
        col("assistant") != SYSTEM
    )
    return _apply_template(examples, template)


def with_token_masks(
    rendered_df: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Add ``input_ids`` and a ``loss_mask`` of the same length to rendered conversations.

    The text is tokenized span by span, so no token crosses a loss span boundary.
    """
    encoder = broadcast_with_code(
        rendered_df.sparkSession, Encoder(read_tokenizer(tokenizer_path))
    )

    def encode_slice(texts: pa.Array, spans: pa.Array) -> pa.Array:
        segments, has_loss, row_offsets = [], [], [0]
        for text, row_spans in zip(texts.to_pylist(), spans.to_pylist()):
            boundaries = [
                0,
                *(span[key] for span in row_spans for key in ("start", "end")),
                len(text),
            ]
            segments += [text[start:end] for start, end in pairwise(boundaries)]
            has_loss += [False, True] * len(row_spans) + [False]
            row_offsets.append(len(segments))
        token_ids = encoder.value.encode(pa.array(segments, pa.string()))
        flat_arrays = token_ids.values, np.repeat(has_loss, np.diff(token_ids.offsets))
        list_arrays = [
            pa.ListArray.from_arrays(token_ids.offsets.take(row_offsets), arr)
            for arr in flat_arrays
        ]
        return pa.StructArray.from_arrays(list_arrays, ["input_ids", "loss_mask"])

    @arrow_udf("input_ids array<int>, loss_mask array<boolean>")
    def encode_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, spans in batches:
            for text_slice in iter_slices(texts, CACHED_SLICE_BYTES):
                yield encode_slice(text_slice, spans[: len(text_slice)])
                spans = spans[len(text_slice) :]

    encoded = encode_batches("text", "loss_spans")
    return rendered_df.withColumns(
        {name: encoded[name] for name in ("input_ids", "loss_mask")}
    )


def _group_into_parts(messages: DataFrame, part: Column) -> DataFrame:
    sorted_messages = sort_array(collect_list("message")).alias("messages")
    return messages.groupBy("conv_id", part.cast("long").alias("part")).agg(
        sorted_messages
    )


def _apply_template(examples: DataFrame, template: Template) -> DataFrame:
    def format_message(message: Column) -> Column:
        speaker = message["speaker"]
        is_assistant = speaker == col("assistant")
        name = regexp_replace(template.defused(speaker), r"\s", "_")
        user_role = concat(lit("user name="), name)
        role = (
            when(is_assistant, "assistant")
            .when(speaker == SYSTEM, SYSTEM)
            .otherwise(user_role)
        )
        content = concat(template.defused(message["text"]), lit(template.end))
        text = concat(lit(template.start), role, lit("\n"), content, lit("\n"))
        return struct(
            text.alias("text"),
            when(is_assistant, F.length(content)).alias("loss_chars"),
        )

    def accumulate_spans(acc: Column, message: Column) -> Column:
        length = acc["length"] + F.length(message["text"])
        loss_chars = message["loss_chars"]
        span = struct(
            (length - 1 - loss_chars).alias("start"), (length - 1).alias("end")
        )
        spans = when(loss_chars.isNull(), acc["spans"]).otherwise(
            array_append(acc["spans"], span)
        )
        return struct(length.alias("length"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start int, end int>>")
    initial_state = struct(lit(0).alias("length"), empty_spans.alias("spans"))
    return examples.withColumn(
        "messages", transform("messages", format_message)
    ).select(
        "conv_id",
        "assistant",
        "part",
        size("messages").alias("n_messages"),
        concat_ws("", "messages.text").alias("text"),
        aggregate("messages", initial_state, accumulate_spans)["spans"].alias(
            "loss_spans"
        ),
    )
