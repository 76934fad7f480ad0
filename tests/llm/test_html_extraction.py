"""Tests for main text extraction from well-formed, non-semantic and malformed HTML. The pages are synthetic."""

import html
import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from gripewatch.llm import queries
from gripewatch.llm.html_extraction import get_main_text
from tests.llm.corpus import read_column_by_id

PROSE = "The ferry was late again, and the people on the quay had nothing to do but to watch the rain as it came in."
COOKIE_NOTICE = "We use small files to learn which of our pages you like, and by staying on this site you agree to all of that."
LINKS = '<ul><li><a href="/">Home</a><li><a href="/news">News</a><li><a href="/shop">Shop</a></ul>'

PAGES = {
    "named parts": (
        f"<header><h1>Site</h1></header><nav>{LINKS}</nav><div class=cookieBanner>{COOKIE_NOTICE}</div><main><article>"
        f"<header><h1>Title</h1></header><p>{PROSE}<div class='ad-slot'>{COOKIE_NOTICE}</div><p>End.</p>"
        f"<section id=comments><p>{COOKIE_NOTICE}</section><form><p>{COOKIE_NOTICE}</form></article><aside>{COOKIE_NOTICE}</aside></main>"
        f"<footer>{COOKIE_NOTICE}</footer>",
        f"Title {PROSE} End.",
    ),
    "prose outside the article": (
        f"<div>{COOKIE_NOTICE}</div><article><h1>T</h1><p>a | b</article><p>{COOKIE_NOTICE}",
        "T a | b",
    ),
    "nameless boxes": (
        f"<div>{LINKS}Sign in</div><div><h2>Title</h2><p>{PROSE}</p><p>Yes.</p><p>{PROSE}</p><p>End.</p></div>"
        f"<div><b>More</b>{LINKS}</div><div>All rights reserved</div>",
        f"Title {PROSE} Yes. {PROSE} End.",
    ),
    "a box with the title": (
        f"<div>{COOKIE_NOTICE}</div><div><h1>Title</h1><div>{PROSE}</div><div>{PROSE}</div><div>End.</div></div>",
        f"Title {PROSE} {PROSE} End.",
    ),
    "a short post above nameless comments": (
        f"<div><div><div class=post-header><h1>T</h1></div><p>{PROSE}<p><a href=/x>Source</a></div>"
        f"<div><div><p>{COOKIE_NOTICE}</div><div><p>{COOKIE_NOTICE}</div></div></div>",
        f"T {PROSE} Source",
    ),
    "articles inside the article": (
        f"<article><h1>T</h1><p>{PROSE}<p>{PROSE}<section><article><p>{COOKIE_NOTICE}</article></section></article>",
        f"T {PROSE} {PROSE}",
    ),
    "links inside the article": (
        f'<article><p>See <a href="/x">this</a> too.<div>{LINKS}or{LINKS}</div><p>{PROSE}<h2>More</h2>{LINKS}',
        f"See this too. {PROSE}",
    ),
    "comments under a heading": (
        f"<div><p>{PROSE}</p><h3>2 Comments</h3><p>{COOKIE_NOTICE}</p></div>",
        PROSE,
    ),
    "a form around everything": (
        f"<form class=left-sidebar><nav>{LINKS}</nav><h1>T</h1><p>{PROSE}",
        f"T {PROSE}",
    ),
    "what is never shown": (
        f"<title>x</title><style>p{{}}</style><script>a='</p><p>{COOKIE_NOTICE}'</script><!-- <p>{COOKIE_NOTICE} --><article>"
        f"<p hidden>{COOKIE_NOTICE}<p style='display: none'>{COOKIE_NOTICE}<p title='a > b'>Seen<button>Click</button></article>",
        "Seen",
    ),
    "references and white space": (
        "<article><p> 1 &lt; 2 &amp;amp;\n\t3 < 4&#x21; un<b>bro</b>ken<br>line &eacute;&#"
        + "9" * 5000
        + ";",
        "1 < 2 &amp; 3 < 4! unbroken line é\N{REPLACEMENT CHARACTER}",
    ),
    "highlighted code": (
        "<main><pre>x = 1 <span class=comment># one</span></pre></main>",
        "x = 1 # one",
    ),
    "no markup": ("Just a line.", "Just a line."),
    "no article": (
        f"<nav>{LINKS}</nav>{LINKS}<div>Sign in</div><footer>{COOKIE_NOTICE}</footer>",
        "",
    ),
    "nothing": ("", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_only_article_text(name):
    markup, expected = PAGES[name]
    assert get_main_text(markup) == expected


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"' x&#;!-",
                "<p>",
                "</div>",
                "<h2>Comments",
                "<a href>",
                "<td>",
                "<article>",
            ]
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = get_main_text("".join(fragments))
    assert text == " ".join(text.split())


@pytest.mark.parametrize(
    "piece",
    ["<div>x", "<b>x</i>", "<a x='", "<!--", "<", "<p>x</b>", "<script>", "&#0"],
)
def test_parses_large_malformed_pages_in_linear_time(piece):
    start_time = time.process_time()
    get_main_text(piece * 50_000)
    assert time.process_time() - start_time < 10


def test_query_extracts_full_text_of_every_article(spark, sample):
    expected = {}
    for page_id, markup in read_column_by_id(sample, "pages", "html").items():
        article = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected[page_id] = (text, len(text))
    pages = queries.html_extraction(spark, sample).collect()
    assert {page.page_id: (page.text, page.n_chars) for page in pages} == expected
