"""Tests for main text extraction from HTML. All pages are synthetic."""

import time

import pytest

from storeferry.llm.main_text import extract_main_text, main_text
from tests.builders import rows_of
from tests.llm.corpora import with_conflicting_columns, table


def make_paragraph(topic):
    return (
        f"The {topic} was built in the year of the great flood, and it is still in use. "
        * 3
    )


FIRST, SECOND, OTHER = (
    make_paragraph(topic).strip() for topic in ("bridge", "tower", "shop")
)
MENU_HTML = "<ul><li><a href='/'>Home</a><li><a href='/news'>News</a></ul>"
BODY_HTML = (
    f"<h1>Old town</h1><p>{FIRST}</p><p>Short one.</p><p>{SECOND}</p><p>The end.</p>"
)
ARTICLE = ["Old town", FIRST, "Short one.", SECOND, "The end."]


@pytest.mark.parametrize(
    "page",
    [
        f"<div>Welcome</div>{MENU_HTML}<div>{BODY_HTML}</div><div>Log in</div>{MENU_HTML}<div>© {OTHER}</div>",
        f"<header>{OTHER}</header><article>{BODY_HTML}</article><div>{OTHER}</div><footer>x</footer>",
        f"<div class='cookie-notice'>{OTHER}</div><div>{BODY_HTML}</div><div id=sideBar><p>{OTHER}",
        f"<main>{BODY_HTML}<section class='comments'><article><p>{OTHER}</article></section></main>",
        f"<div>{BODY_HTML}</div><div><h3>2 comments</h3><div>{OTHER}</div><div>{OTHER}</div></div>",
        f"<form><div class='has-ads sidebar-left'><article>{BODY_HTML}</article></div></form>",
        f"<article>{BODY_HTML}<aside>{OTHER}</aside><form>{OTHER}</form><h2>More</h2>{MENU_HTML}</article>",
        f"<script>'<p>{OTHER}'</script><!-- <p>{OTHER} --><article>{BODY_HTML}<p hidden>{OTHER}",
        f"<table><tr><td>{MENU_HTML}{OTHER}<td>{BODY_HTML}<td><p>{OTHER}</table><div>{OTHER}</div>",
        f"<article>{BODY_HTML}</article><article><h2>Next</h2><p>{OTHER}</article>",
        f"<body><div>Welcome</div>{MENU_HTML}{BODY_HTML}<div>Log in</div>{MENU_HTML}<div>© {OTHER}</div>",
    ],
    ids="plain semantic named comments appendix wrapped inserts unseen table teaser flat".split(),
)
def test_extracts_article_without_boilerplate(page):
    assert main_text(page).split("\n\n") == ARTICLE


@pytest.mark.parametrize(
    "layout",
    [
        "<div><section>{}</section><section>{}</section></div>",
        "<div><div>{}</div></div>" + MENU_HTML + "<div><div>{}</div></div>",
        "<table><tr><td>{}</td></tr><tr><td>{}</td></tr></table>",
        "<table><tr><td><div>{}</div><div>{}</div><td><p>" + OTHER + "</table>",
    ],
    ids="sections cousins rows column".split(),
)
def test_extracts_article_spanning_multiple_containers(layout):
    page = (
        MENU_HTML
        + layout.format(BODY_HTML, f"<h2>Later</h2><p>{OTHER}</p><p>Farewell.</p>")
        + MENU_HTML
    )
    assert main_text(page).split("\n\n") == [*ARTICLE, "Later", OTHER, "Farewell."]


def test_classifies_short_blocks_by_adjacent_blocks():
    page = f"{MENU_HTML}<div>Between menus</div>{MENU_HTML}<p>{FIRST}<div>Between texts</div><p>{SECOND}"
    assert main_text(page).split("\n\n") == [FIRST, "Between texts", SECOND]


def test_keeps_keyword_lists_only_inside_article_element():
    keywords = "cheap watches discount bargain outlet " * 6
    assert main_text(f"<p>{FIRST}<p>{keywords}") == FIRST
    assert main_text(f"<article><p>{keywords}</article>") == keywords.strip()


def test_normalizes_entities_whitespace_and_inline_markup():
    page = "<article><p title='a>b'> Fish&nbsp;&amp;\n ch<b>ip</b>s<br>1 < 2 &lt;p&gt; &#233;"
    assert main_text(page + "<p>x<br> <br>y") == "Fish & chips 1 < 2 <p> é\n\nx\n\ny"


@pytest.mark.parametrize(
    "piece", ["<div>", "<a ", "<a b='", "<!--", "</i>", "<script>", "9"]
)
def test_parses_malformed_html_in_linear_time(piece):
    start_time = time.process_time()
    assert main_text("&#" + piece * 100_000) == ""
    assert time.process_time() - start_time < 10


def test_extracts_text_for_every_row(spark):
    long_page = f"<p>{FIRST}" * 5000
    rows = [
        (1, None),
        (2, ""),
        (3, MENU_HTML),
        (None, BODY_HTML),
        (None, BODY_HTML),
        (4, long_page),
    ]
    pages = with_conflicting_columns(table(spark, "page_id long, html string", rows))
    article_text = "\n\n".join(ARTICLE)
    long_text = "\n\n".join([FIRST] * 5000)
    expected = [
        (None, article_text),
        (None, article_text),
        (1, ""),
        (2, ""),
        (3, ""),
        (4, long_text),
    ]
    assert rows_of(extract_main_text(pages), "page_id", "text") == expected
