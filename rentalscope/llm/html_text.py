"""Main text extraction from HTML by composite text density (Sun, Song and Liao, SIGIR 2011).

Content has many characters per tag and few links; menus and notices have the opposite. Every
element gets a link-adjusted density, and the container with the highest sum of child densities is
the core of the article. The minimum density on the path from the core to the body is the threshold
for including other parts of the page, as well as link lists within the article.

Markup is only a soft signal: elements marked as boilerplate (sidebars, ads, comments) are weighted
almost like link text. Pages are processed independently, so the job has no shuffle.
"""

import math
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentalscope.llm.corpus import TEXT
from rentalscope.llm.dom import NO_HEADING, Element, BoilerplateLevel, Page
from rentalscope.runtime import spread

# Fraction of a boilerplate element's text and tags counted as content; the rest counts as links.
MARKED_WEIGHT = 0.02
# Minimum characters, plus extra per standalone link, to count as prose despite a VAGUE mark.
_PROSE_CHARS, _CHARS_PER_LINK = 150, 450
# Even after down-weighting, boilerplate must be as dense as a plain line of this many characters.
_SHORT_LINE = 10
# Down-weights the density sum of elements ending before the first headline, rarely the core.
_WEIGHT_BEFORE_HEADLINE = 0.02
# An extra content region needs this fraction of the highest density sum, and no standalone links.
_REGION_SHARE = 0.3
_MENU_LINKS = 3
_FRAMES = ("article", "main")


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add a ``text`` column with the article's text blocks, one per line, in page order.

    Character references are decoded and whitespace within a block is collapsed to a single space.
    All rows are kept, including duplicates. A null page, or one without main text, yields an empty
    string. The HTML may be of any length, malformed, or arbitrarily nested. If containers tie on
    density sum, the first is used as the core. An existing ``text`` column is replaced, other
    columns pass through unchanged (including nulls), and empty input returns no rows.
    """

    @F.arrow_udf("string")
    def extract_text_udf(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_page_text(html.as_py() or "") for html in html_batch), pa.string()
        )

    return spread(pages, keys=()).withColumn(
        TEXT, extract_text_udf(F.make_valid_utf8(html_col))
    )


def extract_page_text(html: str) -> str:
    """Extract the main text of a single page."""
    page = Page(html)
    compute_densities(page.elements)
    selected = _select_content_elements(page.elements)
    blocks = (
        " ".join(
            "".join(text for _, element, text in parts if element in selected).split()
        )
        for _, parts in groupby(page.texts, key=lambda part: part[0])
    )
    return "\n".join(filter(None, blocks))


def compute_densities(elements: list[Element]) -> None:
    """Set each element's density, density sum and underlying statistics in place.

    ``plain`` and ``plain_tags`` count the characters and tags treated as content, and ``weight``
    is the multiplier from boilerplate marks on the element and its ancestors. ``linked`` counts
    characters inside links, and ``links`` counts standalone links (those outside a sentence).
    """
    _compute_element_stats(elements)
    for find_elements, level in (
        (_find_boilerplate_false_positives, BoilerplateLevel.NONE),
        (_find_outside_article, BoilerplateLevel.PLAIN),
    ):
        if matches := find_elements(elements):
            for element in matches:
                element.mark = level
            _compute_element_stats(elements)
    link_density = _link_density(elements[0])
    for element in elements:
        weight = element.weight
        own_chars = element.own_chars
        counts = (
            element.chars,
            weight * element.plain,
            element.tags,
            weight * element.plain_tags,
        )
        element.density = _density(*counts, link_density)
        if element.parent:
            element.parent.density_sum += element.density
        if element.is_container and not element.in_link:
            element.density_sum += _density(
                own_chars, weight * own_chars, 0, 0, link_density
            )


def _density(
    chars: int, plain_chars: float, tags: int, plain_tags: float, link_density: float
) -> float:
    """Compute composite text density, with add-one character smoothing and tag counts >= 1."""
    if plain_chars < 1e-9:
        return 0.0
    link_chars = chars - plain_chars + 1
    link_tags = max(tags - plain_tags, 1)
    tags = max(tags, 1)
    base = math.log(chars / plain_chars * link_chars + link_density * chars + math.e)
    return chars / tags * math.log((chars + 1) / link_chars * tags / link_tags, base)


def _link_density(body: Element) -> float:
    return 1 - body.plain / max(body.chars, 1)


def _compute_element_stats(elements: list[Element]) -> None:
    for element in elements:
        element.linked = element.own_chars * element.in_link
        element.plain = element.own_chars - element.linked
        element.tags = element.plain_tags = element.links = 0
    for element in reversed(elements[1:]):
        if element.unseen:
            continue
        parent = element.parent
        # Inline emphasis and links within a sentence do not fragment the text.
        is_standalone = element.block is element or parent.own_chars <= element.chars
        if element.mark == BoilerplateLevel.VAGUE and (
            _is_prose(element) or not is_standalone
        ):
            element.mark = BoilerplateLevel.NONE
        weight = MARKED_WEIGHT if element.mark else 1
        counts_as_tag = is_standalone or bool(element.mark)
        parent.plain += weight * element.plain
        parent.linked += weight * element.linked
        parent.tags += element.tags + counts_as_tag
        parent.links += element.links + (is_standalone and element.in_link)
        parent.plain_tags += weight * (
            element.plain_tags + (counts_as_tag and not element.in_link)
        )
    for element in elements[1:]:
        element.weight = element.parent.weight * (MARKED_WEIGHT if element.mark else 1)


def _is_link_free(element: Element) -> bool:
    return element.plain_tags == element.tags


def _is_prose(element: Element) -> bool:
    return element.plain >= _PROSE_CHARS + _CHARS_PER_LINK * (
        element.tags - element.plain_tags
    )


def _find_boilerplate_false_positives(elements: list[Element]) -> list[Element]:
    """Find elements marked as boilerplate that contain the headline or the page's only prose."""
    body = elements[0]
    unmarked = [e for e in elements if e.weight == 1 and e.own_chars]
    top_heading_level = min(
        [NO_HEADING, *(e.block.heading for e in unmarked if e.block.is_heading)]
    )
    has_prose = sum(e.own_chars for e in unmarked if not e.in_link) >= _PROSE_CHARS
    has_article = top_heading_level < NO_HEADING or any(
        element.in_story for element in unmarked
    )

    def is_false_positive(element: Element) -> bool:
        has_most_text = 2 * element.chars > body.chars
        if element.heading == 1 < top_heading_level:
            is_title = element.parent is not body and element.parent.links < _MENU_LINKS
            return has_most_text or is_title or element.tag in _FRAMES
        is_only_candidate = not has_prose and (not has_article or element.tag == "form")
        is_article = element.heading < NO_HEADING or element.plain >= 2 * _PROSE_CHARS
        return has_most_text and is_only_candidate and is_article

    return [
        element for element in elements if element.mark and is_false_positive(element)
    ]


def _find_outside_article(elements: list[Element]) -> list[Element]:
    """Find unmarked elements outside the headline's ``article`` or ``main``, if it has more text."""
    for headline in _find_headlines(elements)[:1]:
        if (
            container := _find_enclosing_container(headline, headline)
        ).chars > headline.chars:
            ancestors = set(container.path()[1:])
            outside = (
                e for e in elements if e.parent in ancestors and not e.holds(container)
            )
            return [
                element for element in outside if element.plain and not element.mark
            ]
    return []


def _find_headlines(elements: list[Element]) -> list[Element]:
    return [
        e
        for e in elements
        if e.tag == "h1" and e.weight == 1 and (e.plain or e.in_story)
    ]


def _select_content_elements(elements: list[Element]) -> set[Element]:
    """Return the elements whose direct text belongs to the article."""
    min_density = _density(_SHORT_LINE, _SHORT_LINE, 0, 0, _link_density(elements[0]))
    headlines = _find_headlines(elements)
    for element in elements:
        if headlines and element.last < headlines[0].number:
            element.density_sum *= _WEIGHT_BEFORE_HEADLINE
    containers = (
        e
        for e in elements
        if e.is_container and (e.weight == 1 or e.density >= min_density)
    )
    core = max(containers, key=lambda element: element.density_sum)
    if not core.density_sum:
        return set()
    threshold = min(element.density for element in core.path())

    headline = _find_preceding_headline(
        core, headlines, elements
    ) or _find_first_heading(core, elements)
    article = _expand_to_article(core, headline)
    selected = {
        article,
        headline,
        *_find_extra_content_regions(elements, core, article, threshold),
    }
    for element in elements:
        if element.parent in selected:
            is_link_list = element.is_container and element.linked > element.plain
            required_density = (
                max(threshold, min_density)
                if element.mark
                else threshold * is_link_list
            )
            if element.density >= required_density or element.holds(core):
                selected.add(element)
    return selected


def _find_preceding_headline(
    core: Element, headlines: list[Element], elements: list[Element]
) -> Element | None:
    """Find the last headline before a core that has none, unless it looks like the site name."""
    preceding = [headline for headline in headlines if headline.number < core.number]
    if core.heading == 1 or not preceding:
        return None
    between = elements[preceding[-1].last + 1 : core.number]
    has_menu_between = sum(element.tag == "a" for element in between) >= _MENU_LINKS
    has_own_title = (
        core.heading < NO_HEADING and core.in_story and not preceding[-1].in_story
    )
    return None if has_menu_between and has_own_title else preceding[-1]


def _find_first_heading(core: Element, elements: list[Element]) -> Element:
    """Return the opening heading of the article enclosing ``core``, falling back to ``core``."""
    preceding = elements[_find_enclosing_container(core, core).number : core.number]
    return next(
        (e for e in preceding if e.is_heading and e.weight == core.weight), core
    )


def _find_enclosing_container(element: Element, default: Element) -> Element:
    return next(
        (ancestor for ancestor in element.path() if ancestor.tag in _FRAMES), default
    )


def _expand_to_article(core: Element, headline: Element) -> Element:
    """Expand ``core`` to its headline, then to ancestors below the body that add no links."""
    article = next(
        (ancestor for ancestor in core.path()[:-1] if ancestor.holds(headline)), core
    )
    for ancestor in article.path()[1:-1]:
        if ancestor.links > article.links or article.tag in _FRAMES:
            break
        article = ancestor
    return article


def _find_extra_content_regions(
    elements: list[Element], core: Element, article: Element, threshold: float
) -> Iterator[Element]:
    """Yield link-free subtrees outside the article whose entire path meets the density threshold.

    Each must also have a high density sum or be a sibling of the article. A heading immediately
    before the article is exempt from these checks.
    """
    reachable = {elements[0]}
    for element in elements[1:]:
        if element.weight < 1 or not element.plain:
            continue
        is_sibling = element.parent is article.parent and article.tag not in _FRAMES
        if (
            element.is_heading
            and element.last + 1 == article.number
            and article.heading > 1
        ):
            yield element
        if element.parent in reachable and element.density >= threshold:
            reachable.add(element)
            has_high_density_sum = (
                element.density_sum >= _REGION_SHARE * core.density_sum
            )
            is_article_fragment = element.parent.in_story or (
                article.heading > 1 and not element.is_container
            )
            is_content = has_high_density_sum or (is_sibling and is_article_fragment)
            if is_content and _is_link_free(element) and not element.holds(article):
                yield element
