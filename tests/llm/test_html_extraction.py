"""Tests for extracting the main text from HTML pages. All pages are synthetic."""

import html
import re
import time

import pytest

from tests.llm.corpus import generate_prose, add_conflicting_columns
from tests.support import collect_dicts, read_input_rows, table, collect_sorted_tuples
from vacantia.llm.html_extraction import extract_main_text, main_text
from vacantia.llm.queries import page_main_text

ARTICLE = [
    "A headline",
    generate_prose(1, 70).replace(".", ","),
    "Short.",
    generate_prose(2, 40),
    generate_prose(3, 25),
]
HEADLINE = f"<h1>{ARTICLE[0]}</h1>"
PARAGRAPHS = [f"<p>{text}</p>" for text in ARTICLE[1:]]
BODY = "".join(PARAGRAPHS)
LINKS = (
    "<ul>"
    + "".join(
        f'<li><a href="/{seed}">{generate_prose(seed, 8)}</a>' for seed in range(10, 30)
    )
    + "</ul>"
)
UNRELATED_PARAGRAPH = f"<p>{generate_prose(4, 20)}</p>"
COMMENT_THREAD = "".join(
    f"<article><p>{generate_prose(seed, 90)}</p></article>" for seed in range(30, 40)
)

LAYOUTS = {
    "landmarks": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header>{HEADLINE}</header>{BODY}"
    f"<footer>{UNRELATED_PARAGRAPH}</footer></article><aside>{UNRELATED_PARAGRAPH}</aside></main><footer>{UNRELATED_PARAGRAPH}</footer>",
    "named divs": f'<div id="cookieNotice">{UNRELATED_PARAGRAPH}</div><div class="page has-sidebar"><div class="post">{HEADLINE}'
    f'{PARAGRAPHS[0]}<div class="ad-slot">{UNRELATED_PARAGRAPH}</div>{"".join(PARAGRAPHS[1:])}</div>'
    f"<div id=sidebar>{UNRELATED_PARAGRAPH}</div></div>",
    "nameless divs": f"<div>{LINKS}</div><div>{UNRELATED_PARAGRAPH}</div><div>{HEADLINE}{BODY}{LINKS}</div><div>{UNRELATED_PARAGRAPH}</div>",
    "longer comments": f'<div>{HEADLINE}{BODY}</div><h2>Replies</h2><section id="comments">{COMMENT_THREAD}</section>',
    "split in siblings": f'{HEADLINE}<div class="a"><div>{"".join(PARAGRAPHS[:3])}</div></div><div>{LINKS}</div>'
    f'<div class="a"><div>{PARAGRAPHS[3]}</div></div>',
    "sections": f"<article>{HEADLINE}"
    + "".join(f"<section><div>{paragraph}</div></section>" for paragraph in PARAGRAPHS),
    "divs as paragraphs": f"<div>{LINKS}</div><div>{HEADLINE}{BODY.replace('p>', 'div>')}</div>",
    "layout table": f"<table><tr><td>{LINKS}<td>{HEADLINE}{BODY}<tr><td>Imprint.</table>",
    "one big form": f"<form><div>{LINKS}</div><div>{HEADLINE}{BODY}<button>Send</button></div></form>",
    "form in the article": f"<article>{HEADLINE}{BODY}<form>{UNRELATED_PARAGRAPH}<textarea><p>x</textarea></form></article>",
    "unclosed": f"<head><title>T</title><script>a='</p><p>'</script><div>{HEADLINE}{BODY.replace('</p>', '<b>')}",
    "hidden": f'<div>{HEADLINE}<p hidden>x</p><!-- <p>y</p> -->{BODY}<div style="display: none">{UNRELATED_PARAGRAPH}</div></div>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert (
        main_text(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}").split("\n\n")
        == ARTICLE
    )


def test_handles_html_entities_whitespace_and_inline_markup():
    page = (
        '<article><P title="a > b"> Fish &amp;amp;\n chi<i>ps</i>,<br>&#x31;&nbsp;< 2 </P>loose'
        '<ul><li>one<li>two</ul><p><a href="/">A link.</a><pre><span class="comment"># note</span></pre>'
    )
    assert main_text(page).split("\n\n") == [
        "Fish &amp; chips, 1 < 2",
        "loose",
        "one",
        "two",
        "A link.",
        "# note",
    ]


def test_boilerplate_only_page_yields_no_text_and_ties_select_first_container():
    assert (
        main_text(
            f'<div>{LINKS}</div><div class="notice">{UNRELATED_PARAGRAPH}</div><footer>{UNRELATED_PARAGRAPH}</footer>'
        )
        == ""
    )
    assert (
        main_text("<article><p>One.</p></article><article><p>Two.</p></article>")
        == "One."
    )


@pytest.mark.parametrize(
    "piece",
    ["<", "<a", '<a b="', "<!--", "<div>x", "<b><p>", "</i>", "&#1", "<script>", "1"],
)
def test_parses_pathological_markup_in_linear_time(piece):
    start_time = time.process_time()
    main_text("&#" + piece * 20_000)
    assert time.process_time() - start_time < 3


def test_handles_edge_case_long_and_duplicate_rows_with_column_conflicts(spark):
    paragraphs = [generate_prose(seed, 100) for seed in range(1000)]
    html_sources = [
        None,
        "",
        "just 😀 text",
        "just 😀 text",
        "<p>".join(["", *paragraphs]),
    ]
    pages_df = table(
        spark, "html string", [{"html": source} for source in html_sources]
    )
    actual = collect_sorted_tuples(
        extract_main_text(
            add_conflicting_columns(pages_df, "text", "n_chars", "_fields")
        ),
        "text",
        "n_chars",
        "_fields",
    )
    assert actual == sorted(
        (text, len(text), "mine")
        for text in ["", "", *html_sources[2:4], "\n\n".join(paragraphs)]
    )
    assert collect_dicts(extract_main_text(pages_df.limit(0))) == []


def test_query_returns_text_blocks_of_each_article_element(spark, medium_data):
    def build_expected_row(page: dict) -> tuple:
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[
            1
        ].replace("<br>", " ")
        blocks = [
            html.unescape(re.sub("<[^>]*>", "", block)).split()
            for block in re.split("</?(?:p|h1)>", article)
        ]
        text = "\n\n".join(" ".join(block) for block in blocks if block)
        return page["page_id"], page["url"], text, len(text)

    assert collect_sorted_tuples(page_main_text(spark, medium_data)) == sorted(
        map(build_expected_row, read_input_rows(medium_data, "pages"))
    )


# The article and reader comment are synthetic test data.
SHORT_ARTICLE = "The bridge opens, at last, on Monday."
LONG_COMMENT = f"<p>{'I think, as a reader, that it is late. ' * 12}</p>"


@pytest.mark.parametrize(
    "layout",
    [
        "<article><h1>Bridge</h1><p>{story}</p></article><div class='x1'><div>{remark}{remark}</div></div>",
        "<div><h1>Bridge</h1><p>{story}</p></div><div><div><h3>2 Comments</h3></div>{remark}{remark}</div>",
        "<article><h1>Bridge</h1><p>{story}</p><section><h2>Leave a reply</h2>{remark}</section></article>",
        "<form id='page'><nav>Home</nav><div class='content'><h2>Bridge</h2><p>{story}</p></div></form>",
    ],
)
def test_extracts_article_when_boilerplate_has_no_class_hints(layout):
    assert (
        main_text(layout.format(story=SHORT_ARTICLE, remark=LONG_COMMENT))
        == f"Bridge\n\n{SHORT_ARTICLE}"
    )


def test_ignores_forms_without_article_content():
    assert (
        main_text(f"<form><p>Sign in, please, to go on.</p>{LONG_COMMENT}</form>") == ""
    )
    assert (
        main_text(
            f"<form class='comment-form'><div class='content'>{LONG_COMMENT}</div></form>"
        )
        == ""
    )


def test_prefers_article_over_teaser_with_linked_headline():
    article = " ".join([SHORT_ARTICLE] * 20)
    teaser = "<div><article><h1><a href='/next'>Next</a></h1><p>A few words on it.</p></article></div>"
    assert main_text(f"{teaser}<div><p>{article}</p></div>") == article
