"""Lenient, browser-style parsing of HTML into an element tree, with boilerplate hints from markup."""

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from html.parser import HTMLParser

# HTML tags grouped by role.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_RENDERED_TAGS = set(
    "audio canvas iframe noscript object script style svg template title video".split()
)
_PARAGRAPH_TAGS = set(
    "br caption dd dt figcaption h1 h2 h3 h4 h5 h6 hr li p pre".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | set(
    "address article aside blockquote center details dialog div dl fieldset figure footer form "
    "header hgroup legend main menu nav ol section summary table tbody td tfoot th thead tr "
    "ul".split()
)
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form header menu nav select textarea".split()
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_HEADING_RANKS = {f"h{rank}": rank for rank in range(1, 7)}
NO_HEADING = 7

# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement adverts alertdialog breadcrumb breadcrumbs comentario comentarios "
    "comment commentaire commentaires commenti comments complementary contentinfo disqus footer "
    "header kommentar kommentare masthead nav navbar pagination popup promo publicidad replies "
    "sidebar sponsored werbung".split()
)
# Keywords that may indicate boilerplate but could also name the topic of a section.
_AMBIGUOUS_BOILERPLATE_WORDS = set(
    "alert banner consent cookie cookies dialog discussion feedback menu modal navigation "
    "newsletter notice related responses share social sponsor subscribe".split()
)
# Keywords for the article itself, and neutral ones that only describe position or layout.
_ARTICLE_WORDS = set("article articles entry post posts stories story".split())
_LAYOUT_WORDS = _ARTICLE_WORDS | set(
    "area bar block body bottom box button buttons container global inline inner item left link "
    "links list main outer page panel primary reader right secondary section site slot text thread "
    "top unit user widget wrap wrapper".split()
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Eight digits already exceed the Unicode range, and Python's int() rejects thousands of digits.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class BoilerplateLevel(IntEnum):
    """How strongly an element's own tag and attributes indicate that it is boilerplate."""

    NONE, VAGUE, PLAIN = range(3)


@dataclass(eq=False, slots=True)
class Element:
    """A DOM element, numbered in document order, with statistics for its visible subtree.

    ``last`` is the number of its last descendant, and ``heading`` is the top heading rank in its
    subtree (1 for h1). The fields from ``weight`` onward are populated by ``html_text``.
    """

    tag: str
    number: int = 0
    parent: "Element | None" = None
    block: "Element | None" = None
    in_story: bool = False
    in_link: bool = False
    unseen: bool = False
    mark: BoilerplateLevel = BoilerplateLevel.NONE
    own_chars: int = 0
    chars: int = 0
    last: int = 0
    heading: int = NO_HEADING
    weight: float = 1.0
    plain: float = 0.0
    linked: float = 0.0
    tags: int = 0
    links: int = 0
    plain_tags: float = 0.0
    density: float = 0.0
    density_sum: float = 0.0

    @property
    def is_container(self) -> bool:
        return self.block is self and self.tag not in _PARAGRAPH_TAGS

    @property
    def is_heading(self) -> bool:
        return self.tag in _HEADING_RANKS

    def holds(self, other: "Element") -> bool:
        """Return whether ``other`` is this element or one of its descendants."""
        return self.number <= other.number <= self.last

    def path(self) -> list["Element"]:
        """Return this element and its ancestors, up to the body."""
        elements = [self]
        while elements[-1].parent:
            elements.append(elements[-1].parent)
        return elements


class Page(HTMLParser):
    """A parsed page with ``elements`` (body first) and ``texts`` as (block number, element, text)."""

    def __init__(self, markup: str) -> None:
        super().__init__()
        body = Element("body")
        body.block = self._current = body
        self.elements, self.texts = [body], []
        self._open, self._block_no = Counter(), 0
        # A trailing tag flushes buffered text. ``close`` would too, but is quadratic on unclosed tags.
        self.feed(_OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", markup) + "</html>")
        for element in reversed(self.elements):
            element.chars += element.own_chars
            element.last = max(element.last, element.number)
            if element.chars:
                element.heading = _HEADING_RANKS.get(element.tag, element.heading)
            if parent := element.parent:
                parent.chars += element.chars
                parent.last = max(parent.last, element.last)
                parent.heading = min(parent.heading, element.heading)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("html", "head", "body"):
            return
        is_block = tag in _BLOCK_TAGS
        while is_block and self._current.block.tag in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self.handle_endtag(self._current.block.tag)
        parent = self._current
        attributes = {name: value or "" for name, value in attrs}
        element = Element(tag, len(self.elements), parent)
        element.block = element if is_block else parent.block
        element.in_story = parent.in_story or tag in ("article", "main", "section")
        element.in_link = parent.in_link or (tag == "a" and "href" in attributes)
        element.unseen = (
            parent.unseen or tag in _NON_RENDERED_TAGS or _is_hidden(attributes)
        )
        # Skip highlighted code, which uses classes like "comment", and headings, whose id is their text.
        if parent.block.tag != "pre" and not element.block.is_heading:
            element.mark = _classify_boilerplate(tag, attributes, parent.in_story)
        self.elements.append(element)
        self._block_no += is_block
        if tag not in _VOID_TAGS:
            self._current = element
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        remaining_open = self._open[tag] - 1
        while self._open[tag] > max(remaining_open, 0):
            closed, self._current = self._current, self._current.parent
            self._open[closed.tag] -= 1
            self._block_no += closed.block is closed

    def handle_data(self, data: str) -> None:
        if not self._current.unseen:
            self._current.own_chars += len(data.strip())
            self.texts.append((self._block_no, self._current, data))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do. The base class fails on unknown keywords."""
        return self.parse_bogus_comment(i, report)


def _is_hidden(attributes: dict) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )


def _classify_boilerplate(
    tag: str, attributes: dict, in_article: bool
) -> BoilerplateLevel:
    """Return an element's boilerplate level based on its tag and its class, id and role names.

    A name matches if most of its non-layout tokens are boilerplate keywords, so "market-share"
    does not. An article's header contains its headline and is not flagged.
    """
    level = (
        BoilerplateLevel.PLAIN
        if tag in _BOILERPLATE_TAGS and not (tag == "header" and in_article)
        else BoilerplateLevel.NONE
    )
    for name in " ".join(
        attributes.get(key, "") for key in ("class", "id", "role")
    ).split():
        tokens = {token.lower() for token in _NAME_TOKEN_PATTERN.findall(name)}
        keywords = (tokens & _BOILERPLATE_WORDS) | (
            tokens & _AMBIGUOUS_BOILERPLATE_WORDS
        )
        if in_article or tokens & _ARTICLE_WORDS:
            keywords.discard("header")
        if 2 * len(keywords) > len(tokens - _LAYOUT_WORDS):
            is_ambiguous = (
                len(keywords) == 1 and keywords <= _AMBIGUOUS_BOILERPLATE_WORDS
            )
            level = max(
                level,
                BoilerplateLevel.VAGUE if is_ambiguous else BoilerplateLevel.PLAIN,
            )
    return level
