import html
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from schemaledger.llm import queries
from schemaledger.llm.html_text import (
    extract_main_text,
    extract_article_text,
    two_means_threshold,
)
from tests.llm.texts import to_multiset, random_prose

ONE, TWO, OTHER = (random_prose(random.Random(seed), 70) for seed in range(3))
BODY_HTML = f"<h1>Title</h1><p>{ONE}<p>Short.<h2>Part</h2><p>{TWO}</p><p>End.</p>"
EXPECTED_TEXT = "\n\n".join(["Title", ONE, "Short.", "Part", TWO, "End."])
MENU_HTML = "<ul>" + "<li><a href='/'>Home page</a>" * 6 + "</ul>"
BOILERPLATE_HTML = "<div><span>Sign in</span></div><div><b>Today</b> <i>only</i></div>"
# Synthetic teaser and reader comment.
TEASER_HTML = (
    f"<article><h2><a href='/next'>Next story</a></h2><p>{OTHER}</p></article>"
)
COMMENT_HTML = f"<article><p>{OTHER}</p></article>"

LAYOUTS = {
    "semantic": f"<header>Site</header><nav>{MENU_HTML}</nav><article>{BODY_HTML}</article>"
    f"<aside><p>{OTHER}</p></aside><footer>{OTHER}",
    "unnamed divs": f"<div>{MENU_HTML}{BOILERPLATE_HTML}</div><div><div>{BODY_HTML}</div><div>{BOILERPLATE_HTML}{MENU_HTML}</div></div>"
    "<div>All rights reserved.</div>",
    "flat": f"<body>{BOILERPLATE_HTML}{MENU_HTML}{BODY_HTML}{MENU_HTML}{BOILERPLATE_HTML}</body>",
    "table": f"<table><tr><td>{MENU_HTML}<td>{BODY_HTML}<td>{BOILERPLATE_HTML}<tr><td>Imprint</table>",
    "longer comments": f"<div id='post'>{BODY_HTML}</div><div id='userComments'>"
    + f"<article><p>{OTHER}</p></article>" * 9,
    "furniture inside": f"<main><article>{BODY_HTML}<div class='ad-slot'>{OTHER}</div>{MENU_HTML}"
    f"<form><label>Name</label></form><p hidden>{OTHER}</p><!-- x --><script>'</p>'</script>"
    f"<section class='comments'><p>{OTHER}</p></section></article><p>{OTHER}</p></main>",
    "wrappers": f"<body class='has-sidebar'><form><div class='with-ads'>{MENU_HTML}<div>{BODY_HTML}</div>"
    f"<div class='cookie-notice'>We use cookies.</div></div></form>",
    "own header": "<article>"
    + BODY_HTML.replace("<h1>Title</h1>", "<header><h1>Title</h1></header>"),
    "sections": f"{MENU_HTML}<div><h1>Title</h1><section><p>{ONE}<p>Short.</section>"
    f"<section><h2>Part</h2><p>{TWO}<p>End.</section></div>{MENU_HTML}{BOILERPLATE_HTML}",
    "unnamed thread": f"<div><div class='a'>{BODY_HTML}</div><div class='b'>"
    + f"<div><b>Visitor</b><p>{OTHER}</p></div>" * 9,
    "signed thread inside": f"<div>{BODY_HTML}<ol>"
    + f"<li><div>Visitor, <time>3 May</time></div><p>{OTHER}</p>" * 4,
    "announced comments": f"<div>{BODY_HTML}<h3>2 Comments</h3><p>{OTHER}<p>{OTHER}</div>",
    "unnamed boxes": f"<div><div class='a'><p>{OTHER}</div><div class='b'>{BODY_HTML}</div>"
    f"<div class='c'><p>{OTHER}</div><div class='d'>{OTHER}</div></div>",
    "one card": f"<div>{BODY_HTML}</div>{TEASER_HTML}",
    "cards around": f"<div>{TEASER_HTML * 2}<div>{BODY_HTML}</div>{TEASER_HTML * 3}</div>",
    "column of cards": f"<div>{BODY_HTML}</div><div>{TEASER_HTML * 9}</div>",
    "titled cards": f"<div>{TEASER_HTML.replace('h2', 'h1') * 5}</div><div>{BODY_HTML}</div>",
    "unnamed remarks": f"<main><div>{BODY_HTML}</div><div>{COMMENT_HTML * 9}</div></main>",
    "teaser as main": f"<div>{BODY_HTML}</div><main><p>{OTHER}</p></main>",
    "article as wrapper": f"<article>{BOILERPLATE_HTML}{MENU_HTML}<div>{BODY_HTML}</div>{MENU_HTML}{BOILERPLATE_HTML}</article>",
    "title above": "<div>"
    + BODY_HTML.replace("</h1>", "</h1><article>")
    + f"</article>{MENU_HTML}{BOILERPLATE_HTML}",
    "site title": f"<div><h1>Site</h1>{MENU_HTML}{BOILERPLATE_HTML}<article>{BODY_HTML}</article>{MENU_HTML}{BOILERPLATE_HTML}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        extract_article_text(
            f"<title>Tab</title><style>p {{}}</style>{LAYOUTS[layout]}"
        )
        == EXPECTED_TEXT
    )


@pytest.mark.parametrize(
    "page", ["<div>{0}</div>{1}", "{1}<div>{0}</div>", "<body>{0}{1}"]
)
def test_keeps_main_content_next_to_longer_article_element(page):
    assert EXPECTED_TEXT in extract_article_text(
        page.format(BODY_HTML, f"<article>{f'<p>{OTHER}' * 9}</article>")
    )


def test_keeps_main_content_without_h1_next_to_teasers():
    assert EXPECTED_TEXT in extract_article_text(
        f"<div>{BODY_HTML.replace('h1', 'h2')}</div><div>{TEASER_HTML * 9}</div>"
    )


def test_keeps_all_sections_of_unevenly_split_article():
    page = f"<article><div class='a'>{BODY_HTML}</div><div class='b'><p>{OTHER}</div><p>Bye.</article>"
    assert extract_article_text(page) == f"{EXPECTED_TEXT}\n\n{OTHER}\n\nBye."


@pytest.mark.parametrize("tag", ["article", "main"])
def test_prefers_semantic_element_among_candidates_with_same_dense_lines(tag):
    article_html = f"<{tag}>{BODY_HTML.replace('h1', 'h2')}</{tag}>"
    assert (
        extract_article_text(
            f"<div><h1>Site</h1>{BOILERPLATE_HTML}{MENU_HTML}{article_html}{MENU_HTML}{BOILERPLATE_HTML}</div>"
        )
        == EXPECTED_TEXT
    )


@pytest.mark.parametrize(
    "rest",
    [
        f"<div class='q'><p><b>Why?</b></p><p>{OTHER}</p></div>" * 3,
        "</div>" + f"<div class='part'><h2>Why?</h2><p>{OTHER}</p></div>" * 3,
        "</div><div class='rest'>" + f"<p>Why?</p><p>{OTHER}</p>" * 3,
    ],
    ids=["interview", "sections after the opening", "body after the opening"],
)
def test_repeated_article_sections_are_not_classified_as_comments(rest):
    page = f"<div><div class='top'><h1>Title</h1><p>{ONE}</p><p>{TWO}</p>{rest}"
    assert extract_article_text(page).split("\n\n") == [
        "Title",
        ONE,
        TWO,
        *["Why?", OTHER] * 3,
    ]


@pytest.mark.parametrize(
    "markup, text",
    [
        (
            "<p> a&amp;b\n\t&lt;c&gt;&#233;<br>d<b>e</b> <a href=x>f</a> </p>",
            "a&b <c>é de f",
        ),
        ("plain text", "plain text"),
        (f"<nav>{MENU_HTML}</nav><footer>Imprint</footer>", ""),
        (MENU_HTML, ""),
        ("<![odd]><p>a &#" + "9" * 5000 + ";</p></b></div>", "a �"),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=range(6),
)
def test_handles_minimal_and_malformed_pages(markup, text):
    assert extract_article_text(markup) == text


TAGS = "p div article nav a b h1 td tr li table script body br form".split()


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [f"<{s}{t}>" for t in TAGS for s in ("", "/")] + [*"x <&!", ONE]
        )
    )
)
def test_arbitrary_markup_yields_whitespace_normalized_blocks(fragments):
    text = extract_article_text("".join(fragments))
    assert not text or all(
        block == " ".join(block.split()) != "" for block in text.split("\n\n")
    )


def test_two_means_threshold_separates_clusters():
    assert two_means_threshold(np.array([0.2, 5.0, 0.1, 4.0, 0.7, 6.0])) == 4.0


def test_handles_edge_case_rows(spark):
    long_html = f"<article>{f'<p>{ONE}' * 5000}"
    rows = [
        (1, None, None),
        (None, "u", ""),
        *[(2, "u", "<p>😀é</p>")] * 2,
        (3, "v", long_html),
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    long_text = "\n\n".join([ONE] * 5000)
    assert to_multiset(
        extract_main_text(pages_df.selectExpr("*", "1 AS text")).collect()
    ) == to_multiset(
        [
            (1, None, "", 0),
            (None, "u", "", 0),
            *[(2, "u", "😀é", 2)] * 2,
            (3, "v", long_text, len(long_text)),
        ]
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    texts = dict(
        queries.page_texts(spark, sample_dir).select("page_id", "text").collect()
    )
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            re.sub("<[^>]*>", "", block) for block in re.split("</?(?:p|h1)>", article)
        )
        expected = (" ".join(html.unescape(block).split()) for block in blocks)
        assert texts[page["page_id"]] == "\n\n".join(filter(None, expected))
