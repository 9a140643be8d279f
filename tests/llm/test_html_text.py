"""All HTML pages in this module, including the malformed ones, are synthetic test data."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from freshtable.llm import queries
from freshtable.llm.html_text import extract_main_text, extract_page_text
from tests.comparison import assert_rows_equal
from tests.llm.corpus import PAGE_SCHEMA, make_documents_df, make_prose

FIRST, SECOND, THIRD = (make_prose(seed, 50, per_line=99) for seed in range(3))
ARTICLE = f"<h1>Headline</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p><p>End.</p>"
ARTICLE_TEXT = f"Headline\n{FIRST}\nShort.\n{SECOND}\nEnd."
MENU = "".join(
    f'<li><a href="/{n}">A rather long menu entry number {n}</a>' for n in range(20)
)

LAYOUTS = {
    "semantic": f"<header>Site</header><nav>{MENU}</nav><article>{ARTICLE}</article>"
    f"<aside>{THIRD}</aside><footer>© Site</footer>",
    "named boxes": f'<div id="cookie-notice">{THIRD}</div><div class="post">{ARTICLE}</div>'
    f"<div class='reader_comments'><p>{THIRD * 4}</p></div><div role=contentinfo>Legal</div>",
    "anonymous boxes": f"<div><ul>{MENU}</ul></div><div>We use cookies.</div><div>{ARTICLE}</div>"
    f"<div><div>Ann</div><p>{THIRD[:130]}</p></div><div>All rights reserved.</div>",
    "anonymous comments": f"<div>{ARTICLE}</div><div>{f'<div><p>{THIRD * 3}</div>' * 9}</div>",
    "continued": f"<div><h1>Headline</h1><p>{FIRST}<p>Short.</div><div class=ad>{THIRD}</div>"
    f"<div><p>{SECOND}<p>End.</div><article>A teaser</article>",
    "tables": f"<table><tr><td>{MENU}</table><table><tr><td>{ARTICLE}</table><center>Legal",
    "boxed paragraphs": f"<div><h1>Headline</h1></div><div>{FIRST}</div><div>Short.</div>"
    f"<div>{SECOND}<br>End.</div><div>Legal</div>",
    "interrupted": f"<article><header><h1>Headline</h1></header><p>{FIRST}</p>"
    f'<div class="ad"><div>{THIRD}</div></div><div><p>Short.</div><form>{THIRD}</form>'
    f"<p hidden>Hidden<p>{SECOND}<p>End.<footer>Tags</footer></article>",
    "teasers": f'<div class="has-sidebar"><article>{ARTICLE}</article>'
    "<article><h3>Next</h3><p>Read on.</p></article></div>",
    "page-wide form": f"<form><nav>{MENU}</nav><div>{ARTICLE}</div><div class=ad>{THIRD}</div>"
    "</form><div>Legal</div>",
    "misnamed wrappers": f'<div class="layout-sidebar"><main><article class="post comments-open">'
    f'{ARTICLE}<div class="comments">{THIRD}</div></article></main><aside>{THIRD}</aside></div>',
    "unclosed advert": f'<div class="ad">Buy now<article>{ARTICLE}</article>',
    "headline in an advert": f'<div>{ARTICLE}</div><div class="ad"><h1>Sale</h1>{THIRD * 9}</div>',
    "unclosed": f"<head><title>{THIRD}</title><script>a = '</p><article>'</script><style>p{{}}"
    f"</style><!-- <p>{THIRD} --><BODY><NAV><b>{MENU}</NAV><ARTICLE>{ARTICLE}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_removes_boilerplate(layout):
    assert extract_page_text(f"<!DOCTYPE html><html>{LAYOUTS[layout]}") == ARTICLE_TEXT


CONTAINERS = {
    "none": "{}",
    "page": "<body><div>We use cookies.</div>{}<div>Legal</div></body>",
    "main": f"<div><ul>{MENU}</ul></div><main>{{}}</main><div><p>{THIRD[:130]}</p></div>",
    "box": f"<div><ul>{MENU}</ul></div><div>{{}}</div><div><p>{THIRD[:130]}</p></div>",
    "unclosed": "<div>We use cookies.</div><div><div>{}",
}


@pytest.mark.parametrize("container", CONTAINERS)
@pytest.mark.parametrize("depths", [(2, 2, 2, 2, 2), (1, 4, 2, 3, 5)])
def test_keeps_all_nested_paragraphs(container, depths):
    texts = ["By a writer.", FIRST, "Short.", SECOND, "End."]
    body = "".join(
        f"{'<div>' * n}<p>{text}</p>{'</div>' * n}" for n, text in zip(depths, texts)
    )
    html = CONTAINERS[container].format(f"<h1>Headline</h1>{body}")
    assert extract_page_text(html).split("\n") == ["Headline", *texts]


@pytest.mark.parametrize("container", CONTAINERS)
@pytest.mark.parametrize("tag", ["section", "div"])
@pytest.mark.parametrize("paragraph", ["<p>{}</p>", "<div><div><p>{}</p></div></div>"])
@pytest.mark.parametrize("sizes", [(40, 1, 1), (1, 40, 1), (1, 1, 40)])
def test_keeps_all_sections_regardless_of_size(container, tag, paragraph, sizes):
    body, expected = "", []
    for heading, text, size in zip(("h1", "h2", "h2"), (FIRST, SECOND, THIRD), sizes):
        body += f"<{tag}><{heading}>Title</{heading}>{paragraph.format(text) * size}</{tag}>"
        expected += ["Title", *[text] * size]
    assert extract_page_text(CONTAINERS[container].format(body)).split("\n") == expected


@pytest.mark.parametrize(
    "texts", [[FIRST, SECOND * 20, THIRD], ["One.", "A longer one.", "Two."]]
)
def test_keeps_nested_paragraphs_without_headline(texts):
    html = "".join(f"<div><div><p>{text}</p></div></div>" for text in texts)
    assert extract_page_text(html).split("\n") == texts


@pytest.mark.parametrize(
    "layout",
    [
        "<div><h1>Title</h1><p>{}</div><div><div>{}</div><div>{}</div><div>{}</div></div>",
        "<div><h1>Title</h1><p>{}<p>{}</div><div><div><p>{}</div></div><div><div>{}</div></div>",
        "<div><div><h1>Title</h1><p>{}</div><div>{}</div></div><p>{}<div><div>{}</div></div>",
    ],
)
def test_keeps_article_text_after_headline_container(layout):
    texts = [FIRST * 9, SECOND, THIRD, FIRST]
    assert extract_page_text(layout.format(*texts)).split("\n") == ["Title", *texts]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>a &amp;lt; b &#233;&#x1F600;&nbsp;c &bogus;</p>",
            "a &lt; b é😀 c &bogus;",
        ),
        (
            "<p>\n one \t<b>t</b>wo\r\n</p>\n<p> </p><p>three<br>four",
            "one two\nthree\nfour",
        ),
        ("<p>1 < 2 &lt;b&gt; <i title='>'>3</i> > 2</p>", "1 < 2 <b> 3 > 2"),
        ("<article><p><a href=/x/>Only a link</a></article>", "Only a link"),
        ("plain text", "plain text"),
        ("<nav>Menu</nav><footer>Legal</footer>", ""),
        ("<div id=header><h1>Site</h1>A motto</div>", ""),
        (
            f"<article>Brief</article><div class=comments><h1>Replies</h1>{THIRD}",
            "Brief",
        ),
        ("<p>cut <a href='", "cut"),
    ],
)
def test_blocks_are_decoded_and_trimmed(html, text):
    assert extract_page_text(html) == text


@pytest.mark.parametrize(
    "unit",
    ["<", "<a ", '<a b="', "<!--", "<div>", "</div>", "<b>x", "9", "<form><main>"],
)
def test_parses_pathological_markup_in_linear_time(unit):
    assert extract_page_text("<article>kept &#" + unit * 50_000).startswith("kept")


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from("<|>|/|<p>|</p>|<div>|</div>|<nav>|<article>|a|&| ".split("|"))
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = extract_page_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_extracts_text_from_edge_case_pages(spark):
    long_text = "\n".join([FIRST] * 10_000)
    long_page = "<p>" + long_text.replace("\n", "<p>")
    cases = [
        (1, None, ""),
        (2, "", ""),
        (None, long_page, long_text),
        *[(4, "<p>a", "a")] * 2,
    ]
    rows = [(page_id, None, html, "stale") for page_id, html, _ in cases]
    extracted_df = extract_main_text(
        make_documents_df(spark, rows, f"{PAGE_SCHEMA}, text STRING")
    )
    expected = [(page_id, text, "extra") for page_id, _, text in cases]
    assert_rows_equal(extracted_df.select("page_id", "text", "`a.b`"), expected)
    assert extract_main_text(make_documents_df(spark, [], PAGE_SCHEMA)).isEmpty()
