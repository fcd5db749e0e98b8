"""Test main text extraction on synthetic HTML pages and the sample data."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coursekeep.llm import queries
from coursekeep.llm.html_extraction import extract_pages, main_text
from tests.comparing import values
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.llm.plans import get_query_plan

A, B, C, OTHER = (
    generate_text(40, seed).replace(" and ", ", and ") for seed in range(4)
)
BODY = f"<p>{A}</p><p>Short.</p><p>{B}</p>"
LINES = [A, "Short.", B]
LINKS = "".join(
    f'<li><a href="/{n}">{generate_text(12, n)}, more</a>' for n in range(12)
)
HTML_FRAGMENTS = """< > </ <! <![ ]> <? <!-- --> & &# &#x " = <p> </p> <div> </div> <li> <td> <tr> <a> </a>
    <br/> <p/> <article> </article> <nav> <script> </script> <svg> </page> </> text,""".split()
HTML_FRAGMENTS += ["<b class=ad>", "<p hidden>", "<a href='", "&#" + "9" * 5000]


@pytest.mark.parametrize(
    "furniture",
    [
        f"<nav><ul>{LINKS}</ul></nav>",
        f"<div><ul>{LINKS}</ul></div>",
        f"<footer><p>{OTHER}</p></footer>",
        f"<aside><p>{OTHER}</p></aside>",
        f'<div class="cookieNotice"><p>{OTHER}</p></div>',
        f'<div role="complementary">{OTHER}</div>',
        f'<p class="top-ad">{OTHER}</p>',
        f"<form><p>{OTHER}</p><button>Send</button></form>",
        f"<video><source><p>{OTHER}</p></video>",
        f'<div style="display: none">{OTHER}</div><div hidden>{OTHER}</div>',
        f'<script>document.write("</div><p>{OTHER}</p>")</script><!-- <p>{OTHER}</p> -->',
        f'<section id="comments">{f"<article><p>{OTHER}</p></article>" * 9}</section>',
    ],
    ids=lambda markup: markup[:24],
)
@pytest.mark.parametrize("tag", ["article", "div"])
def test_removes_boilerplate_inside_and_outside_article(furniture, tag):
    page = f"<title>Site</title><body>{furniture}<{tag}>{BODY}{furniture}</{tag}>{furniture}"
    assert main_text(page).split("\n") == LINES


def test_selects_best_container_without_semantic_markup():
    teasers = f'<p><a href="/">{OTHER}</a> read on</p>' * 4
    page = f"<div><div>{teasers}</div><div>{BODY * 3}</div><div><p>All rights kept</p></div></div>"
    assert main_text(page).split("\n") == LINES * 3


def test_keeps_siblings_that_continue_main_text():
    page = (
        f"<header><h1>Site</h1></header><div><h1>Title</h1><div>{BODY}</div>"
        f'<p><a href="/">Next</a></p><div><p>{C}</p></div><p>The end.</p></div>'
    )
    assert main_text(page).split("\n") == ["Title", *LINES, C, "The end."]


def test_keeps_article_headline_sections_lists_and_tables():
    page = (
        f"<article><header><h1>Title</h1></header><section><div>{BODY}</div></section>"
        "<section><h2>More</h2><ul><li>one<li>two</ul><table><tr><td>a<td>b<tr><td>c</table>"
        '<p><a href="/">A link alone</a></section></article>'
    )
    expected = ["Title", *LINES, "More", "one", "two", "a", "b", "c", "A link alone"]
    assert main_text(page).split("\n") == expected


@pytest.mark.parametrize(
    "frame",
    [
        '<form><div class="with-sidebar"><main>{}</main><aside>Hi</aside></div></form>',
        '<div class="entry-content has-sidebar">{}</div><div class="footer-content">Hi</div>',
        '<div class="comments-open"><main>{}</main><div class="comment">Hi</div></div>',
    ],
)
def test_article_wrapper_is_not_treated_as_boilerplate(frame):
    assert main_text(frame.format(BODY)).split("\n") == LINES


@pytest.mark.parametrize(
    "heading",
    [
        '<h2 id="social-life">Social life</h2>',
        '<h2><span id="Social_life">Social life</span></h2>',
        '<h3 class="section-header">Social life</h3>',
        '<table><tr class="header"><th>Social life</table>',
    ],
)
def test_keeps_heading_with_boilerplate_like_id_or_class(heading):
    page = f"<div>{BODY}{heading}{BODY}</div>"
    assert main_text(page).split("\n") == [*LINES, "Social life", *LINES]


def test_decodes_html_entities_and_collapses_whitespace():
    page = "<article><p> A&amp;B\n\t&lt;i&gt; caf&eacute; &#x1F9EA; un<b>broken<br>line<p>open"
    assert main_text(page) == "A&B <i> café \U0001f9ea unbroken\nline\nopen"


@settings(deadline=None, database=None, derandomize=True, max_examples=1000)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS) | st.text(max_size=3), max_size=25))
def test_arbitrary_markup_yields_trimmed_nonempty_lines(fragments):
    lines = main_text("".join(fragments)).splitlines()
    assert all(line and line == " ".join(line.split()) for line in lines)


def test_extracts_full_sample_articles_without_shuffle(spark, corpus_dir):
    def extract_article_text(page):
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        lines = (
            " ".join(html.unescape(block.replace("<b>", "")).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    pages = queries.read_table(spark, corpus_dir, "pages").collect()
    texts_df = queries.page_texts(spark, corpus_dir)
    assert "Exchange" not in get_query_plan(texts_df)
    assert dict(values(texts_df, "page_id", "text")) == {
        p.page_id: extract_article_text(p.html) for p in pages
    }


def test_handles_edge_case_rows(spark):
    long_page = f"<p>{A}" * 20_000
    deep_page = "<div>" * 20_000 + "\U0001f9ea deep" + "</i>" * 20_000
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", "<nav>Home</nav><p"),
        (4, "u", long_page),
    ]
    rows += [(None, "u", deep_page), (5, "u", "no markup"), (5, "u", "no markup")]
    pages_df = spark.createDataFrame(rows, "page_id BIGINT, url STRING, html STRING")
    pages_df = with_conflicting_columns(pages_df).selectExpr(
        "*", "'extra' AS text", "0 AS n_chars"
    )

    assert values(extract_pages(pages_df), "page_id", "url", "n_chars") == [
        *[(1, None, 0), (2, "u", 0), (3, "u", 0), (4, "u", 20_000 * (len(A) + 1) - 1)],
        *[(5, "u", 9), (5, "u", 9), (None, "u", 6)],
    ]
    assert extract_pages(pages_df.limit(0)).isEmpty()
