"""Tests for HTML text extraction. All pages are synthetic, and some are deliberately malformed."""

import html
import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from runrate.llm import queries
from runrate.llm.html_text import extract_main_text, extract_page_text
from tests.llm.corpus import (
    collect_sorted_by_id,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

FIRST = prose(1, 50)
SECOND = prose(2, 60)
NOISE = prose(3, 70)
NAV_LINKS_HTML = "<ul><li><a href=/a>Home</a><li><a href=/b>All the news</a></ul>"
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}</p><p>Short.</p><h2>Part two</h2><p>{SECOND}</p><p>End.</p>"
ARTICLE_TEXT = f"Title\n{FIRST}\nShort.\nPart two\n{SECOND}\nEnd."
HTML_FRAGMENTS = [
    *"< </ > <![ <!-- --> <? p a h1 main article form x &# = '".split(),
    " ",
]

LAYOUTS = {
    "semantic tags": f"<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><main><article>{ARTICLE_HTML}"
    f"</article><aside><p>{NOISE}</aside></main><footer>{NOISE}</footer>",
    "class names": f"<div class=cookie-notice>{NOISE}</div><div id=mainContent>{ARTICLE_HTML}</div>"
    f"<div class='right sidebar'><p>{NOISE}</div><div id=comments><p>{NOISE}</div>",
    "no hints": f"<div>Welcome back</div><div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div>"
    f"<div><h3>More</h3>{NAV_LINKS_HTML}</div><div>Imprint</div><div>&copy; Nobody</div>",
    "nameless notices and comments": f"<div class=a1><p>{NOISE}</div><div class=b2>{ARTICLE_HTML}</div>"
    f"<div class=c3><div><b>Someone</b><p>{NOISE}</div><div><p>{FIRST}</div></div>",
    "descriptive classes": f"<div class='page has-sidebar'><div class=tag-social>{ARTICLE_HTML}",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>Powered by nothing</table>",
    "wrapped in a form": f"<form><nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML}</article></form>",
    "comments as articles": f"<article>{ARTICLE_HTML}</article>"
    f"<section class=comments><article><p>{NOISE}</article></section>",
    "furniture in the article": f"<article>{ARTICLE_HTML}<div><h3>See also</h3>{NAV_LINKS_HTML}</div>"
    f"<div class=ad>{NOISE}</div><form><label>Name</label><input></form>"
    f"<p hidden>{NOISE}<p style='display: none'>{NOISE}</article>",
    "teasers as articles": f"<div>{ARTICLE_HTML}</div><div><article><p>Teaser{NAV_LINKS_HTML}</article></div>",
    "unmarked in a form": f"<form><div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><footer>{NOISE}</form>",
    "content in a form": f"<form><div>{NAV_LINKS_HTML}</div><div class=content>{ARTICLE_HTML}</div></form>",
    "comments longer than the story": f"<div>{ARTICLE_HTML}</div>"
    f"<div><h3>3 Comments</h3><p>{NOISE}<p>{NOISE}<p>{NOISE}</div>",
    "a thread in the article": f"<article>{ARTICLE_HTML}<section><h3>Kommentare (1)</h3><p>{NOISE}",
    "replies in the article": f"<article>{ARTICLE_HTML}<article><p>{NOISE}</article><article><p>{NOISE}",
    "articles beside the article": f"<main><article><p>{NOISE}</article><article>{ARTICLE_HTML}</article>"
    f"<article><h3>Next</h3><p>{NOISE}</article></main>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    head = "<head><title>Tab</title><style>p{}</style><script>let a = '</p><p>x'</script></head>"
    assert (
        extract_page_text(f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}")
        == ARTICLE_TEXT
    )


def test_extracts_full_article_across_multiple_containers():
    page = f"<div><div><h1>Title</h1><p>{FIRST}</div><div><p>{NOISE}</div><div><p>{SECOND}</div>"
    assert extract_page_text(page) == f"Title\n{FIRST}\n{NOISE}\n{SECOND}"


def test_mid_article_heading_is_not_treated_as_boilerplate():
    page = f"<article><h1>Syntax</h1><p>{FIRST}<h2>Comments</h2><p>{SECOND}"
    assert extract_page_text(page) == f"Syntax\n{FIRST}\nComments\n{SECOND}"


def test_boilerplate_only_page_returns_empty_text():
    assert (
        extract_page_text(
            f"<header><h1>Site</h1><p>{NOISE}</header><footer>{FIRST}</footer>"
        )
        == ""
    )


@pytest.mark.parametrize("scrap", ["<a ", "<!--", "<!x", "</a", "<?", "<a b='c"])
def test_unterminated_markup_is_parsed_in_linear_time(scrap):
    start_time = time.process_time()
    assert extract_page_text(ARTICLE_HTML + scrap * 100_000) == ARTICLE_TEXT
    assert time.process_time() - start_time < 5


def test_short_blocks_are_classified_by_their_neighbors():
    link = "<p><a href=/>Back to the top</a>"
    page = f"{link}<p>Lost{link}<p>{FIRST}<div>Kept</div><p>{SECOND}"
    assert extract_page_text(page) == f"{FIRST}\nKept\n{SECOND}"


def test_drops_long_block_without_stop_words_unless_inside_article():
    keywords = "cheap flights hotels deals " * 10
    assert extract_page_text(f"<div>{FIRST}</div><div>{keywords}</div>") == FIRST
    assert (
        extract_page_text(f"<article><div>{keywords}</div></article>")
        == keywords.strip()
    )


def test_handles_entities_whitespace_and_inline_markup():
    page = "<article><p> Fish &amp;amp;\n\tch<b>ip</b>s&#x21; <!-- x --><a href=/>&lt;3</a>"
    assert extract_page_text(f"{page}<br>a<br> <br>b") == "Fish &amp; chips! <3 a\nb"


def test_long_deeply_nested_pages_are_not_truncated():
    page = "<article>" + f"<div><b>{FIRST}" * 3000 + "&#" + "9" * 5000
    assert (
        extract_page_text(page)
        == "\n".join([FIRST] * 3000) + "\N{REPLACEMENT CHARACTER}"
    )


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_arbitrary_markup(fragments):
    assert all(
        line == line.strip()
        for line in extract_page_text("".join(fragments)).split("\n")
    )


def test_handles_nulls_extra_columns_duplicates_and_empty_input(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, ARTICLE_HTML),
        (3, ARTICLE_HTML),
        (None, NAV_LINKS_HTML),
    ]
    pages = with_conflicting_columns(
        table(spark, "page_id long, html string", rows), "text"
    )
    texts = [
        row["text"] for row in collect_sorted_by_id(extract_main_text(pages), "page_id")
    ]
    assert texts == ["", "", ARTICLE_TEXT, ARTICLE_TEXT, ""]
    assert extract_main_text(pages.limit(0)).collect() == []


def test_replaces_invalid_utf8_bytes(spark):
    pages = spark.sql("SELECT string(X'3C703E61FF62') AS html")
    assert (
        extract_main_text(pages).select("text").first().text
        == "a\N{REPLACEMENT CHARACTER}b"
    )


def test_extracts_exact_article_text_from_sample_pages(spark, larger_tables):
    extracted = queries.page_texts(spark, larger_tables)
    assert "Exchange" not in get_physical_plan(extracted)
    pages = collect_sorted_by_id(
        queries.read_table(spark, larger_tables, "pages"), "page_id"
    )
    for row, page in zip(
        collect_sorted_by_id(extracted, "page_id"), pages, strict=True
    ):
        paragraphs = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[
            1
        ].split("<p>")
        blocks = (
            " ".join(html.unescape(re.sub("<.*?>", "", p)).split()) for p in paragraphs
        )
        assert row["text"] == "\n".join(filter(None, blocks))
        assert row["n_chars"] == len(row["text"])
