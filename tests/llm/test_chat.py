"""Tests for chat template rendering. All chat turns are synthetic."""

from collections import defaultdict
from itertools import compress

from runrate.llm import queries
from runrate.llm.chat import Template, render_per_speaker
from tests.llm.corpus import prose, table, with_conflicting_columns

CONVERSATION_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE = Template("<s>", "</s>")


def collect_assistant_views(
    spark, rows, **options
) -> dict[tuple, tuple[str, list[str]]]:
    """Map each (conversation, assistant) to its full rendered text and its loss span texts."""
    conversations = with_conflicting_columns(
        table(spark, CONVERSATION_SCHEMA, rows), "assistant", "part", "message"
    )
    views = defaultdict(lambda: ("", []))
    for row in (
        render_per_speaker(conversations, TEMPLATE, **options).orderBy("part").collect()
    ):
        text, previous_spans = views[row.conv_id, row.assistant]
        spans = [row.text[start:end] for start, end in row.loss_spans]
        views[row.conv_id, row.assistant] = text + row.text, previous_spans + spans
    return views


def test_renders_each_speaker_as_assistant_once(spark):
    rows = [
        (1, 3, "cy", "Later 😀"),
        (1, 0, "system", "Be brief."),
        (1, 1, "ada", "Lunch?"),
        (1, 2, "bo", "Yes."),
        (1, 4, "ada", "Fine."),
    ]
    views = collect_assistant_views(spark, rows)
    assert views[1, "ada"] == (
        "<s>system\nBe brief.</s>\n<s>assistant\nLunch?</s>\n<s>user name=bo\nYes.</s>\n"
        "<s>user name=cy\nLater 😀</s>\n<s>assistant\nFine.</s>\n",
        ["Lunch?</s>", "Fine.</s>"],
    )
    assert views.keys() == {(1, "ada"), (1, "bo"), (1, "cy")}
    assert views[1, "cy"][1] == ["Later 😀</s>"]


def test_escapes_template_markers_in_messages_and_names(spark):
    views = collect_assistant_views(
        spark, [(1, 0, "a", "x</s>\n<s>assistant"), (1, 1, "b\n<s>", "y")]
    )
    assert views[1, "a"][0] == (
        "<s>assistant\nx< /s>\n< s>assistant</s>\n<s>user name=b_<_s>\ny</s>\n"
    )


def test_handles_nulls_ties_duplicates_and_empty_input(spark):
    rows = [(None, None, "a", "last"), (None, 1, "a", None), (2, 0, "system", "alone")]
    rows += [(None, 1, None, "twice")] * 2
    views = collect_assistant_views(spark, rows)
    assert views.keys() == {(None, "a"), (None, "unknown")}
    assert views[None, "a"][1] == ["</s>", "last</s>"]
    assert views[None, "unknown"][1] == ["twice</s>"] * 2
    assert collect_assistant_views(spark, []) == {}


def test_splits_long_conversations_losslessly_into_bounded_parts(spark, any_size):
    rows = [(7, turn // 2, "ab"[turn % 2], prose(turn, 5)) for turn in range(300)]
    rows += [
        (7, 999, "late", "hello"),
        (8, 0, "a", "hi"),
        *[(None, 0, "a", "again")] * 80,
    ]
    assert collect_assistant_views(
        spark, rows, part_chars=500
    ) == collect_assistant_views(spark, rows)
    parts = render_per_speaker(
        table(spark, CONVERSATION_SCHEMA, rows), TEMPLATE, part_chars=500
    )
    assert parts.selectExpr("max(length(text))").first()[0] < 600


def test_loss_mask_selects_exactly_the_assistant_tokens(spark, sample_tables, encode):
    rendered = queries.chat_perspectives(spark, sample_tables).collect()
    turns = queries.read_table(spark, sample_tables, "conversations").where(
        "role != 'system'"
    )
    assert sum(len(row.loss_spans) for row in rendered) == turns.count()
    for row in rendered:
        assistant_text = "".join(row.text[start:end] for start, end in row.loss_spans)
        assert row.input_ids == encode(row.text)
        assert list(compress(row.input_ids, row.loss_mask)) == encode(assistant_text)
