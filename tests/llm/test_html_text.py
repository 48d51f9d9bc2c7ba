"""Tests for main-text extraction, using synthetic HTML pages."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rollbook.llm import queries
from rollbook.llm.html_blocks import Block
from rollbook.llm.html_text import (
    BAD,
    GOOD,
    NEAR_GOOD,
    SHORT,
    BlockThresholds,
    classify_block,
    extract_main_text,
    resolve_ambiguous_blocks,
    extract_page_text,
)
from tests.llm.corpus import (
    PAGE_SCHEMA,
    create_df,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_by_key

SENTENCE = "The river rose in the night and the people of the town went up to the hills with their goats."
FIRST, SECOND = (
    " ".join([opening, *[SENTENCE] * 3]) for opening in ("First.", "Second.")
)
READER_COMMENT = " ".join(
    ["I was there too and it is not at all as the writer of this piece has told it."]
    * 3
)
MENU_HTML = "<ul><li><a href='/'>Home</a><li><a href='/news'>News</a></ul>"
ARTICLE_HTML = f"<h1>Flood</h1><p>{FIRST}</p><p>It rained.</p><h2>After</h2><p>{SECOND}</p><p>The end.</p>"
ARTICLE_TEXT = "\n".join(["Flood", FIRST, "It rained.", "After", SECOND, "The end."])
HTML_FRAGMENTS = "< > </ <![ ]]> <!-- <p> </p> <a> <article> <div> </div> <h1> <li> <td> <nav> <br> & &# x".split()

LAYOUTS = {
    "semantic": f"<header><h1>Daily</h1>{MENU_HTML}</header><main><article>{ARTICLE_HTML}<footer>Filed under water</footer>"
    f"</article><section><p>{READER_COMMENT}</p></section></main><aside><p>{READER_COMMENT}</p></aside><footer>Imprint</footer>",
    "classes": f"<div id='cookieNotice'>{READER_COMMENT}</div><div class='top-menu'>{MENU_HTML}</div><div class='x has-sidebar'>"
    f"<div>{ARTICLE_HTML}</div><div class='sidebar'><p>{READER_COMMENT}</p></div></div>"
    f"<div id=comments><article><p>{READER_COMMENT}</p></article>{f'<p>{READER_COMMENT}</p>' * 9}</div>",
    "unmarked": f"<div>Daily</div><div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div>{MENU_HTML}</div><div>© Daily</div>",
    "unmarked remarks": f"<div><h1>Daily</h1>{MENU_HTML}<div>{READER_COMMENT}</div><div>{ARTICLE_HTML}</div>"
    + f"<div><b>Kim</b><p>{READER_COMMENT}</p></div>" * 6,
    "headline apart": f"{MENU_HTML}{ARTICLE_HTML.replace('</h1>', '</h1><div class=entry-content>')}</div><p>{READER_COMMENT}</p>",
    "sections": f"{MENU_HTML}<div><section>{ARTICLE_HTML.replace('<h2>', '</section><section><h2>')}</section></div><p>{READER_COMMENT}",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td>{MENU_HTML}<tr><td>Imprint</table>",
    "wrapped in a form": f"<form><nav>{MENU_HTML}</nav><div>{ARTICLE_HTML}</div><div class=footer>{READER_COMMENT}</div></form>",
    "interrupted": "<article>"
    + ARTICLE_HTML.replace(
        "<p>It",
        f"<div class=ad>{READER_COMMENT}</div><form><label>Mail</label></form><p>It",
    ).replace(
        "<h2>",
        f"<aside>{READER_COMMENT}</aside><p hidden>{READER_COMMENT}</p><script>a = '<p>x</p>'</script><h2>",
    )
    + f"<h3>Read on</h3>{MENU_HTML}</article>",
    "teaser": f"<div>{ARTICLE_HTML}</div>{MENU_HTML}<article><h3>Next</h3><p>A dry day.</p></article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    page = f"<!DOCTYPE html><html><head><title>Daily</title><style>p {{}}</style></head><body>{LAYOUTS[layout]}"
    assert extract_page_text(page) == ARTICLE_TEXT


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<article><p> a&amp;b\n\t&lt;p&gt; &#233;&#xE9;&eacute; &amp;lt; </p></article>",
            "a&b <p> ééé &lt;",
        ),
        (
            "<article><p>un<b>bro</b>ken<!-- <p>no --> a<br>b<br> <br>next<p><i>open",
            "unbroken a b\nnext\nopen",
        ),
        (
            f"<article><p>{SENTENCE} <a href=x>See the map</a>.</p></div></span>",
            f"{SENTENCE} See the map.",
        ),
        (
            "<article><header><h1><a href=x>Title</a></h1></header><ul><li>one<li>two</ul>",
            "Title\none\ntwo",
        ),
        (f"<nav>{MENU_HTML}</nav><footer>{READER_COMMENT}</footer>", ""),
        (FIRST, FIRST),
    ],
)
def test_decodes_entities_and_normalizes_whitespace(page, text):
    assert extract_page_text(page) == text


@pytest.mark.parametrize(
    ("text", "link_density", "label"),
    [
        (FIRST, 0, GOOD),
        (FIRST, 0.3, BAD),
        (SENTENCE, 0, NEAR_GOOD),
        ("Hi", 0, SHORT),
        ("cheap pills " * 30, 0, BAD),
    ],
)
def test_classifies_blocks_by_length_link_density_and_stop_words(
    text, link_density, label
):
    assert (
        classify_block(Block(text, link_density, "p", 0), False, BlockThresholds())
        == label
    )


def test_resolves_ambiguous_blocks_from_nearest_classified_neighbours():
    labels = [SHORT, GOOD, SHORT, SHORT, GOOD, NEAR_GOOD, SHORT, BAD, NEAR_GOOD]
    resolved = resolve_ambiguous_blocks(
        [Block("", 0, "p", 0)] * len(labels), [False] * len(labels), labels
    )
    assert resolved == [BAD, GOOD, GOOD, GOOD, GOOD, GOOD, BAD, BAD, BAD]


@given(st.lists(st.sampled_from([*HTML_FRAGMENTS, " ", SENTENCE])))
def test_handles_malformed_html(fragments):
    assert all(
        line == " ".join(line.split())
        for line in extract_page_text("".join(fragments)).split("\n")
    )


def test_oversized_tags_and_character_references_do_not_hang_or_raise():
    assert extract_page_text("<article><p>x" + "<a " * 100_000) == "x"
    assert extract_page_text("<article><p>a &#" + "1" * 5000 + "; b") == "a \ufffd b"


def test_handles_edge_case_pages(spark):
    long_page = "<article>" + "<div>" * 5000 + f"<p>{SENTENCE}" * 20_000
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", ARTICLE_HTML),
        (None, "u", ARTICLE_HTML),
        (3, "u", long_page),
    ]
    pages = with_conflicting_columns(create_df(spark, rows, PAGE_SCHEMA)).selectExpr(
        "*", "'stale' AS text"
    )
    assert_same_rows(
        extract_main_text(pages).select("page_id", "text").collect(),
        [
            (1, ""),
            (2, ""),
            (None, ARTICLE_TEXT),
            (None, ARTICLE_TEXT),
            (3, "\n".join([SENTENCE] * 20_000)),
        ],
    )
    assert extract_main_text(create_df(spark, [], PAGE_SCHEMA)).collect() == []


def test_extracts_only_article_text_from_sample_pages(spark, sample_dir):
    results = collect_by_key(queries.extract_page_texts(spark, sample_dir), "page_id")
    for page in read_sample_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        assert (
            results[page["page_id"]]["text"],
            results[page["page_id"]]["n_chars"],
        ) == (text, len(text))
