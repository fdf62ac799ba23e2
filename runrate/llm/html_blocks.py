"""Split an HTML page into text blocks annotated with structural metadata."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import count

# Content levels: how strongly the markup indicates that an element contains the main text.
UNMARKED, CONTENT, ARTICLE = range(3)

# HTML tag categories.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hr legend li main menu nav ol p pre section summary "
    "table tbody td tfoot th thead tr ul".split()
)
CONTAINER_TAGS = frozenset("article center div main section td".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLICIT_CLOSE_TAGS = {
    "a": ("a",),
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags and class, id or role keywords that identify boilerplate or main content.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs byline comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog disqus foot footer "
    "gdpr header masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies reply share sidebar social sponsor sponsored subscribe toolbar "
    "widget".split()
)
CONTENT_WORDS = frozenset("article content entry main post story".split())
# Headings of comment threads and teaser boxes, in English, German, French and Spanish.
BOILERPLATE_HEADINGS = frozenset(
    "comments, reader comments, leave a comment, leave a reply, related, related articles, "
    "related posts, most read, advertisement, "
    "kommentare, leserkommentare, ähnliche artikel, mehr zum thema, anzeige, "
    "commentaires, laisser un commentaire, articles similaires, à lire aussi, publicité, "
    "comentarios, deja un comentario, artículos relacionados, publicidad".split(", ")
)
# Below this prose length, boilerplate with a headline is a masthead, not a content wrapper.
MIN_WRAPPER_PROSE_CHARS = 200

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-sidebar" or "tag-social" do not identify an element's role.
_DESCRIPTIVE_CLASS = re.compile(r"(?<![a-z])(?:has|with|no|tag|category)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# int() raises on strings with thousands of digits, and no number this long is a valid code point.
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")
_START_OF_MARKUP = re.compile(r"<[a-zA-Z/!?]")


@dataclass(slots=True, eq=False)
class _BoilerplateFlag:
    """A flag shared by an element and its descendants. Cleared if the element wraps the article."""

    holds: bool = True
    has_headline: bool = False


@dataclass(slots=True)
class _Element:
    """An open element and the state it inherits from its ancestors."""

    tag: str = ""
    block_tag: str = ""
    block_depth: int = 1
    container: int = 0
    level: int = UNMARKED
    level_depth: int = 0
    furniture: _BoilerplateFlag | None = None
    is_link: bool = False
    is_unread: bool = False


@dataclass(slots=True)
class Block:
    """Text between two block-level tags.

    ``container`` is the id of the innermost enclosing layout element. ``level`` is the content
    level set by the element at ``level_depth``. ``joint_depth`` is the depth of the lowest common
    ancestor of this block and the previous one. ``furniture`` is its boilerplate flag, if any.
    """

    text: str
    link_length: int
    tag: str
    depth: int
    container: int
    level: int
    level_depth: int
    joint_depth: int
    furniture: _BoilerplateFlag | None

    @property
    def is_furniture(self) -> bool:
        return self.furniture is not None and self.furniture.holds

    @property
    def prose_length(self) -> int:
        return 0 if self.is_furniture else len(self.text) - self.link_length


def split_blocks(html: str) -> list[Block]:
    """Return a page's visible blocks, with character references decoded and whitespace collapsed.

    As in a browser, an unterminated tag or comment consumes the rest of the page.
    """
    parser = _BlockParser()
    parser.feed(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html))
    parser.close()
    parser.end_block()
    _unflag_content_wrapper(parser.blocks)
    return parser.blocks


def _unflag_content_wrapper(blocks: list[Block]) -> None:
    """Clear the boilerplate flag of an element with a headline and most of the page's prose."""
    prose_lengths = Counter()
    for block in blocks:
        prose_lengths[block.furniture] += len(block.text) - block.link_length
    for flag, length in prose_lengths.most_common(1):
        has_most_prose = length >= max(MIN_WRAPPER_PROSE_CHARS, 3 * prose_lengths[None])
        if flag and flag.has_headline and has_most_prose:
            flag.holds = False


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._stack, self._open = [_Element()], Counter()
        self._containers = count(1)
        self._texts: list[str] = []
        self._link_length = self._joint_depth = self._line_breaks = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS and not self._stack[-1].is_unread:
            self.end_block()
            self.handle_endtag("p")
        while self._stack[-1].tag in IMPLICIT_CLOSE_TAGS.get(tag, ()):
            self.handle_endtag(self._stack[-1].tag)
        if tag == "br":
            self._texts.append(" ")
            self._line_breaks += 1
            if self._line_breaks > 1:
                self.end_block()
        if tag not in VOID_TAGS and tag not in ("html", "head", "body"):
            self._stack.append(self._element(tag, dict(attrs)))
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            if self._stack[-1].tag in BLOCK_TAGS and not self._stack[-1].is_unread:
                self.end_block()
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1
            if closed_tag in BLOCK_TAGS:
                self._joint_depth = min(self._joint_depth, len(self._stack))

    def handle_data(self, data: str) -> None:
        element = self._stack[-1]
        if not element.is_unread:
            self._texts.append(data)
            if element.is_link:
                self._link_length += len(" ".join(data.split()))
            if not data.isspace():
                self._line_breaks = 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Discard unterminated markup, which the base class would rescan from every "<"."""
        if _START_OF_MARKUP.match(self.rawdata):
            self.rawdata = ""
        super().close()

    def end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            element = self._stack[-1]
            if self._heads_furniture(element, text):
                element.furniture = self._stack[element.block_depth - 2].furniture = (
                    _BoilerplateFlag()
                )
            context = (
                element.block_tag,
                element.block_depth,
                element.container,
                element.level,
                element.level_depth,
            )
            self.blocks.append(
                Block(
                    text,
                    self._link_length,
                    *context,
                    self._joint_depth,
                    element.furniture,
                )
            )
            self._joint_depth = len(self._stack)
        self._texts, self._link_length = [], 0

    def _heads_furniture(self, element: _Element, text: str) -> bool:
        """Return whether a boilerplate heading (e.g. "12 comments") is its parent's first block."""
        return (
            element.block_tag in HEADINGS
            and element.block_tag != "h1"
            and 0 < self._joint_depth < element.block_depth - 1
            and text.lower().strip("0123456789(): ") in BOILERPLATE_HEADINGS
        )

    def _is_reply(self, tag: str) -> bool:
        """Return whether the tag opens a reader comment: a nested article after article text."""
        is_nested = tag == "article" and self._open[tag] > 0
        return is_nested and bool(self.blocks) and self.blocks[-1].level == ARTICLE

    def _element(self, tag: str, attrs: dict[str, str | None]) -> _Element:
        parent = self._stack[-1]
        depth = len(self._stack) + 1
        is_block = tag in BLOCK_TAGS
        attr_text = " ".join(attrs.get(name) or "" for name in ("class", "id", "role"))
        words = {
            word.lower()
            for word in _NAME_WORD.findall(_DESCRIPTIVE_CLASS.sub("", attr_text))
        }
        is_boilerplate = tag in BOILERPLATE_TAGS or not BOILERPLATE_WORDS.isdisjoint(
            words
        )
        level = UNMARKED
        if tag == "article" or attrs.get("itemprop") == "articleBody":
            level = ARTICLE
        elif tag == "main" or not CONTENT_WORDS.isdisjoint(words):
            level = CONTENT
        flag = (
            _BoilerplateFlag()
            if is_boilerplate or self._is_reply(tag)
            else parent.furniture
        )
        if tag == "h1" and flag and not self._open["header"]:
            flag.has_headline = True
        # Unflag wrappers: some pages are wrapped in a form, or in a layout named after its sidebar.
        if tag == "main" or tag == "h1" and parent.level == ARTICLE:
            wrapper = parent if tag == "main" else self._stack[parent.level_depth - 1]
            flag = None
            if wrapper.furniture:
                wrapper.furniture.holds = False
        elif tag == "h1" and parent.level == CONTENT:
            flag = None
        is_hidden = "hidden" in attrs or bool(
            _HIDDEN_STYLE.search(attrs.get("style") or "")
        )
        return _Element(
            tag,
            tag if is_block else parent.block_tag,
            depth if is_block else parent.block_depth,
            next(self._containers) if tag in CONTAINER_TAGS else parent.container,
            max(level, parent.level),
            depth if level > parent.level else parent.level_depth,
            flag,
            parent.is_link or tag == "a" and "href" in attrs,
            parent.is_unread
            or is_hidden
            or tag in SKIPPED_TAGS
            or is_boilerplate
            and not is_block,
        )
