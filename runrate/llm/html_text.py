"""Extract the main text of web pages with two-pass block classification (Pomikálek, 2011).

The first pass classifies each block independently by length, stop word density and link density.
The second relabels the undecided blocks based on their nearest GOOD or BAD neighbours.
"""

import math
from collections import Counter
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame

from runrate.llm.batches import make_text_udf
from runrate.llm.html_blocks import ARTICLE, CONTENT, HEADINGS, Block, split_blocks
from runrate.llm.words import STOP_WORDS

GOOD = "good"
BAD = "bad"
NEARLY_GOOD = "nearly good"
DOUBTFUL = "doubtful"


@dataclass(frozen=True)
class BlockThresholds:
    """Thresholds for first-pass block classification. Lengths are in characters."""

    max_link_density: float = 0.5
    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.05
    high_stop_density: float = 0.15
    stop_words: Collection[str] = STOP_WORDS


class _Neighbour(NamedTuple):
    """A block's GOOD or BAD neighbour. ``closeness`` is their lowest common ancestor's depth."""

    closeness: float
    label: str
    block: Block | None = None


def extract_main_text(
    pages: DataFrame, thresholds: BlockThresholds = BlockThresholds()
) -> DataFrame:
    """Add a ``text`` column with the main content of each page's full ``html``, one line per block.

    Removes menus, headers, footers, sidebars, notices, ads, forms, scripts and comments. Null or
    empty HTML yields empty text, and malformed markup is parsed on a best-effort basis. An existing
    ``text`` column is overwritten. Duplicate rows are preserved, and empty input returns no rows.
    """
    extract_udf = make_text_udf(
        lambda html: extract_page_text(html or "", thresholds), "string"
    )
    return pages.withColumn("text", extract_udf("html"))


def extract_page_text(
    html: str, thresholds: BlockThresholds = BlockThresholds()
) -> str:
    """Return the text of a page's GOOD blocks in document order."""
    blocks, is_article = _select_marked_content(split_blocks(html))
    blocks = (
        _select_main_articles(blocks)
        if is_article
        else _select_headline_section(blocks)
    )
    labels = [_classify_block(block, thresholds, is_article) for block in blocks]
    if GOOD not in labels and (
        candidates := [i for i, label in enumerate(labels) if label != BAD]
    ):
        labels[max(candidates, key=lambda i: len(blocks[i].text))] = GOOD
    labels = _reclassify_with_context(blocks, labels, is_article)
    return "\n".join(
        block.text for block, label in zip(blocks, labels) if label == GOOD
    )


def _select_marked_content(blocks: list[Block]) -> tuple[list[Block], bool]:
    """Return the blocks marked up as main content, and whether they are marked as an article.

    Falls back to all blocks if the markup looks unreliable.
    """
    total_length = sum(block.prose_length for block in blocks)
    for level in (ARTICLE, CONTENT):
        marked = [block for block in blocks if block.level >= level]
        length = _body_length(marked)
        if length and (
            3 * length >= total_length or any(block.tag == "h1" for block in marked)
        ):
            return marked, level == ARTICLE
    return blocks, False


def _select_main_articles(blocks: list[Block]) -> list[Block]:
    """Keep only articles with a headline, unless they are much shorter than another article.

    Teasers and comments are often marked as articles too.
    """
    starts = [
        i for i, block in enumerate(blocks) if block.joint_depth < block.level_depth
    ]
    articles = [blocks[start:end] for start, end in pairwise([0, *starts, len(blocks)])]
    main_articles = [
        article for article in articles if any(block.tag == "h1" for block in article)
    ]
    selected = list(chain.from_iterable(main_articles))
    return (
        selected
        if 3 * _body_length(selected) >= max(map(_body_length, articles))
        else blocks
    )


def _body_length(blocks: list[Block]) -> int:
    return sum(block.prose_length for block in blocks if block.tag != "h1")


def _select_headline_section(blocks: list[Block]) -> list[Block]:
    """Select the smallest subtree spanning the container with the most prose and its headline.

    Comments and notices resemble prose, but can be excluded by position even when no tag or
    attribute identifies them.
    """
    prose_lengths = Counter()
    for block in blocks:
        prose_lengths[block.container] += block.prose_length
    main_container = max(prose_lengths, key=prose_lengths.get, default=None)
    body_idxs = [
        i for i, block in enumerate(blocks) if block.container == main_container
    ]
    headline_idxs = [
        i for i, block in enumerate(blocks) if block.tag == "h1" and i < body_idxs[-1]
    ]
    if not headline_idxs:
        return blocks
    start, end = min(headline_idxs[-1], body_idxs[0]), body_idxs[-1] + 1
    depth = min(block.joint_depth for block in blocks[start + 1 : end])
    while start > 0 and blocks[start].joint_depth >= depth:
        start -= 1
    while end < len(blocks) and blocks[end].joint_depth >= depth:
        end += 1
    return blocks[start:end]


def _classify_block(block: Block, thresholds: BlockThresholds, is_article: bool) -> str:
    length = len(block.text)
    is_headline = is_article and block.tag == "h1"
    is_link_heavy = block.link_length > thresholds.max_link_density * length
    if block.is_furniture or (is_link_heavy and not is_headline):
        return BAD
    if length < thresholds.short_length:
        return BAD if "©" in block.text and not is_article else DOUBTFUL
    words = block.text.lower().split()
    stop_density = sum(
        word.strip(".,;:!?") in thresholds.stop_words for word in words
    ) / len(words)
    if (
        stop_density >= thresholds.high_stop_density
        and length >= thresholds.long_length
    ):
        return GOOD
    if stop_density >= thresholds.low_stop_density:
        return NEARLY_GOOD
    # Code, tables and other languages also lack stop words, but can be part of the article.
    return DOUBTFUL if is_article or block.tag in {"p", "pre", *HEADINGS} else BAD


def _reclassify_with_context(
    blocks: list[Block], labels: list[str], is_article: bool
) -> Iterator[str]:
    """Relabel undecided blocks from their neighbours, preferring the one closer in the DOM tree."""
    boundary = _Neighbour(-math.inf, GOOD if is_article else BAD)
    ancestor_depths = [block.joint_depth for block in blocks]
    preceding = _find_classified_neighbours(
        zip(blocks, labels, ancestor_depths), boundary
    )
    following = _find_classified_neighbours(
        reversed(list(zip(blocks, labels, [*ancestor_depths[1:], 0]))), boundary
    )
    for block, label, before, after in zip(
        blocks, labels, preceding, reversed(following)
    ):
        if label in (GOOD, BAD):
            yield label
        elif before.label == after.label:
            yield before.label
        else:
            good, bad = (before, after) if before.label == GOOD else (after, before)
            if is_article:
                is_content = bad.closeness <= max(good.closeness, block.level_depth)
            elif label == NEARLY_GOOD or block.tag in HEADINGS and good is after:
                is_content = good.closeness >= bad.closeness
            else:
                # A DOUBTFUL block must be in the same container as its GOOD neighbour.
                is_closer = (
                    good.closeness + (block.tag == good.block.tag) > bad.closeness
                )
                is_content = is_closer and good.closeness >= good.block.depth - 1
            yield GOOD if is_content else BAD


def _find_classified_neighbours(
    labelled_blocks: Iterable[tuple[Block, str, int]], boundary: _Neighbour
) -> list[_Neighbour]:
    """Return each block's nearest preceding GOOD or BAD neighbour, in iteration order."""
    neighbours, nearest = [], boundary
    for block, label, ancestor_depth in labelled_blocks:
        nearest = nearest._replace(closeness=min(nearest.closeness, ancestor_depth))
        neighbours.append(nearest)
        if label in (GOOD, BAD):
            nearest = _Neighbour(math.inf, label, block)
    return neighbours
