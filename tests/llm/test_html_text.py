"""Tests for main text extraction on synthetic HTML pages."""

import html
import math
import re

import pytest

from rentalscope.llm import html_text, queries
from rentalscope.llm.dom import Page
from rentalscope.llm.html_text import (
    MARKED_WEIGHT,
    extract_main_text,
    extract_page_text,
    compute_densities,
)
from rentalscope.runtime import create_local_df
from tests.llm.support import random_text
from tests.support import collect_records

BLOCKS = [
    "A headline of some length",
    random_text(1, 70),
    "Short.",
    random_text(2, 50),
    random_text(3, 90),
]
HEADLINE = f"<h1>{BLOCKS[0]}</h1>"
SUBHEADING = f"<h2>{BLOCKS[0]}</h2>"
PARAGRAPHS = "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
LINKS = (
    "<ul>"
    + "".join(f"<li><a href='/{n}'>{random_text(n, 2)}</a>" for n in range(12))
    + "</ul>"
)
COMMENTS = "".join(
    f"<article><p>{random_text(n, 120)}</p></article>" for n in range(20, 26)
)

LAYOUTS = {
    "nothing is labelled": f"<div>{LINKS}</div><div>We use cookies. <a href=/ok>Fine</a></div>"
    f"<div><div>{HEADLINE}{PARAGRAPHS}</div><div>{LINKS}</div></div><div>© Example</div>",
    "table": f"<table><tr><td>{LINKS}<td>{HEADLINE}{PARAGRAPHS}<td>{LINKS}<tr><td>© Us</table>",
    "headline apart": f"{LINKS}<div>{HEADLINE}<div>{PARAGRAPHS}</div></div>",
    "split by links": f"{LINKS}<div><div>{HEADLINE}<p>{BLOCKS[1]}<p>{BLOCKS[2]}</div>{LINKS}</div>"
    f"<div>{LINKS}<div><p>{BLOCKS[3]}<p>{BLOCKS[4]}</div></div>",
    "line breaks": f"<div>{LINKS}</div><div>{'<br><br>'.join(BLOCKS)}</div><div>© Example</div>",
    "long comments": f"<header><h1>Site</h1></header><main><article><header>{HEADLINE}</header>"
    f"{PARAGRAPHS}<footer>Filed</footer></article><div id=userComments>{COMMENTS}</div></main>",
    "clutter inside": f"<article>{HEADLINE}<div class='ad-slot'>Buy</div><script>a='<p>'</script>"
    f"{PARAGRAPHS}{LINKS}<p hidden>Secret</p><form>Write to us<input></form><!-- x --></article>",
    "wrapped in a form": f"<form><div class='has-sidebar'><nav>{LINKS}</nav>"
    f"<div>{HEADLINE}{PARAGRAPHS}</div><aside>{random_text(9, 60)}</aside></div></form>",
    "sections and chatter": f"<div><p>{random_text(7, 40)}</div><div><div><div>{HEADLINE}</div>"
    f"<div><p>{BLOCKS[1]}</div><div><p>{BLOCKS[2]}</div><ul><li>{BLOCKS[3]}<li>{BLOCKS[4]}</ul>"
    f"</div><div><div><a href=/u>Bo</a><p>{random_text(8, 60)}</p><a href=/r>Reply</a></div></div></div>",
    "form without a headline": f"<form>{LINKS}<div><h2>{BLOCKS[0]}</h2>{PARAGRAPHS}</div></form>",
    "misleading classes": f"<div class='with-ads'><article class='post comments-open'>{HEADLINE}"
    f"{PARAGRAPHS}</article></div><section class=comments>{COMMENTS}</section>",
    "wrapper named for a sidebar": f"{LINKS}<div class='content-sidebar-wrap'><article>{SUBHEADING}"
    f"{PARAGRAPHS}</article><aside>{random_text(9, 60)}</aside></div>",
    "story marked as a sidebar": f"<div class=sidebar>{SUBHEADING}{PARAGRAPHS}</div><p>© Example",
    "only prose is marked": f"{LINKS}<div id=comments><p>{BLOCKS[0]}{PARAGRAPHS}</div>",
    "sections named by subject": f"{LINKS}<article>{HEADLINE}<p>{BLOCKS[1]}"
    f"<section id=market-share><p>{BLOCKS[2]}</section>"
    f"<section id=cookies><p>{BLOCKS[3]}</section><p>{BLOCKS[4]}</article>",
    "body named by subject": f"<article>{HEADLINE}<div id=chocolate-cookies>{PARAGRAPHS}</div>",
    "entry header": f"{LINKS}<main><div class=entry-header>{HEADLINE}</div><div>{PARAGRAPHS}</div>",
    "headline above the article": f"{LINKS}<main>{HEADLINE}<article>{PARAGRAPHS}</article></main>",
    "headline in the body": f"{LINKS}{HEADLINE}<div>{PARAGRAPHS}</div><div>© Example</div>",
    "lesser headline apart": f"{LINKS}<div>{SUBHEADING}<div>{PARAGRAPHS}</div></div><p>© Example",
    "site name as top heading": f"<div><h1>Site</h1>{LINKS}<article>{SUBHEADING}{PARAGRAPHS}",
    "comments inside": f"{LINKS}<article>{HEADLINE}{PARAGRAPHS}<div class=kommentare>{COMMENTS}",
    "header of a plain post": f"{LINKS}<div><header>{HEADLINE}</header>{PARAGRAPHS}</div>",
    "sponsored article": f"<article class=sponsored>{HEADLINE}{PARAGRAPHS}</article>{COMMENTS}",
    "linked headline": f"{LINKS}<article><h1><a href=/>{BLOCKS[0]}</a></h1><div>{PARAGRAPHS}</div>",
    "slight parts beside the heart": f"{LINKS}<div><div>{HEADLINE}<p>{BLOCKS[1]}</div>"
    f"<table><tr><td>{BLOCKS[2]}</table><div><p>{BLOCKS[3]}</div><p>{BLOCKS[4]}</div>",
    "only the comments have a heading": f"<article><p>{BLOCKS[0]}{PARAGRAPHS}</article>"
    f"<section id=comments><h3>Comments</h3>{COMMENTS}</section>",
    "lesser headline and links": f"<article>{SUBHEADING}{LINKS}<div>{PARAGRAPHS}</div></article>",
    "site header in a wrapper": f"<div><header><h1>Site</h1></header>{LINKS}"
    f"<div>{SUBHEADING}{PARAGRAPHS}</div></div>",
    "notices inside": f"<div>{HEADLINE}<div class=share>Pass it on</div>{PARAGRAPHS}"
    f"<div id=cookies>{random_text(5, 50)}<button>Fine</button></div></div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    page = f"<html><head><title>Site</title><style>p{{}}</style></head><body>{LAYOUTS[layout]}"
    assert extract_page_text(page).split("\n") == BLOCKS


def count_recursively(element, elements, weight):
    """Count characters, link characters, tags and link tags under an element with the given ``weight``."""
    counts = [
        element.own_chars,
        element.own_chars * (1 - weight * (not element.in_link)),
        0,
        0,
    ]
    for child in (
        other for other in elements if other.parent is element and not other.unseen
    ):
        child_weight = weight * (MARKED_WEIGHT if child.mark else 1)
        is_inline = (
            child.block is not child
            and element.own_chars > child.chars
            and not child.mark
        )
        tag_counts = (
            (0, 0, 0, 0)
            if is_inline
            else (0, 0, 1, 1 - child_weight * (not child.in_link))
        )
        counts = [
            sum(n)
            for n in zip(
                counts, tag_counts, count_recursively(child, elements, child_weight)
            )
        ]
    return counts


@pytest.mark.parametrize("layout", LAYOUTS)
def test_densities_match_reference_formula(layout):
    elements = Page(LAYOUTS[layout]).elements
    compute_densities(elements)
    body_chars, body_link_chars, *_ = count_recursively(elements[0], elements, 1)

    def expected_density(element):
        weight = MARKED_WEIGHT ** sum(
            bool(ancestor.mark) for ancestor in element.path()
        )
        chars, link_chars, tags, link_tags = count_recursively(
            element, elements, weight
        )
        if chars == link_chars:
            return 0
        base = (
            chars / (chars - link_chars) * (link_chars + 1)
            + body_link_chars / body_chars * chars
            + math.e
        )
        ratio = (chars + 1) / (link_chars + 1) * max(tags, 1) / max(link_tags, 1)
        return chars / max(tags, 1) * math.log(ratio) / math.log(math.log(base))

    for element in elements:
        assert element.density == pytest.approx(expected_density(element))
        if not element.own_chars:
            children = (other for other in elements if other.parent is element)
            assert element.density_sum == pytest.approx(
                sum(map(expected_density, children))
            )


@pytest.mark.parametrize("more", ["", " and more"])
def test_selects_highest_density_sum_and_breaks_ties_by_position(more):
    first = random_text(1, 60)
    second = random_text(1, 60)[::-1] + more
    articles = (
        f"<div><p>{t}<p>{t}<div><a href=/>Top</a></div></div>" for t in (first, second)
    )
    assert (
        extract_page_text(LINKS.join(articles)).split("\n")
        == [second if more else first] * 2
    )


def test_decodes_entities_and_normalizes_whitespace():
    page = "<div><p> Fish &amp;\n\t<x-y>chi</x-y>ps&nbsp;&#233; <a href=/>here</a> <p>1 < 2 &lt;3"
    assert extract_page_text(page) == "Fish & chips é here\n1 < 2 <3"


def test_keeps_article_text_above_headline():
    page = f"<article><p>Opinion</p>{HEADLINE}{PARAGRAPHS}</article>"
    assert extract_page_text(page).split("\n") == ["Opinion", *BLOCKS]


def test_short_or_empty_article_does_not_fall_back_to_boilerplate():
    template = f"<div class=ad>{random_text(1, 20)}</div>%s<footer>{random_text(2, 20)}</footer>"
    assert extract_page_text(template % "<article></article>") == ""
    assert (
        extract_page_text(
            template % f"<article>Yes.</article><aside>{random_text(3, 200)}</aside>"
        )
        == "Yes."
    )


def test_keeps_inline_text_with_ambiguous_class_name():
    assert (
        extract_page_text("<p>Mind the <em class=alert>hot</em> oven.")
        == "Mind the hot oven."
    )


def test_keeps_comments_in_code_blocks():
    assert (
        extract_page_text("<pre>x = 1 <span class=comment># one</span></pre>")
        == "x = 1 # one"
    )


def test_handles_malformed_html():
    assert extract_page_text("<div>" * 50_000 + "deep down") == "deep down"
    assert (
        extract_page_text("</p></div><![what]><p><b>one<br><p>two</i></body>")
        == "one\ntwo"
    )
    assert extract_page_text("just text &amp") == "just text &"
    assert extract_page_text("cut off " + "<a " * 100_000) == "cut off"
    assert extract_page_text(f"&#{'0' * 5000}65;&#{'9' * 5000};") == "A\ufffd"
    assert extract_page_text(f"<nav>{LINKS}</nav>") == ""


def extract_article_text(markup):
    article = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
    blocks = [
        " ".join(html.unescape(block).split()) for block in re.split("<[^>]*>", article)
    ]
    return "\n".join(filter(None, blocks))


@pytest.fixture(scope="module")
def pages(spark, medium_dir):
    return collect_records(queries.load(spark, medium_dir, "pages"), "page_id")


def test_page_texts_query_returns_each_article(spark, medium_dir, pages):
    rows = collect_records(queries.page_texts(spark, medium_dir), "page_id")
    for page, row in zip(pages, rows, strict=True):
        text = extract_article_text(page["html"])
        assert list(row.values()) == [page["page_id"], page["url"], text, len(text)]


def test_extraction_relies_on_density_not_article_tag(pages, monkeypatch):
    articles = {page["html"]: extract_article_text(page["html"]) for page in pages}
    for markup, text in articles.items():
        assert extract_page_text(markup.replace("article>", "div>")) == text
    for constant in (0.0, 1.0):
        monkeypatch.setattr(html_text, "_density", lambda *_: constant)
        assert (
            sum(extract_page_text(markup) != text for markup, text in articles.items())
            > len(pages) / 5
        )


def test_handles_edge_case_rows(spark):
    long_text = random_text("long", 200_000)
    rows = [
        (None, None, "old"),
        (1, "", None),
        (2, f"<p>{long_text}", "old"),
        (2, f"<p>{long_text}", "old"),
    ]
    pages_df = create_local_df(spark, rows, "page_id bigint, html string, text string")
    assert sorted(
        row["text"] for row in collect_records(extract_main_text(pages_df))
    ) == ["", "", long_text, long_text]
    assert extract_main_text(pages_df.limit(0)).isEmpty()
