"""Tests for main text extraction from synthetic HTML layouts and the sample pages."""

import html
import re

import pytest

from tests.llm.corpus import random_text, read_corpus_rows
from tests.support.results import assert_rows_equal
from tillhouse.llm import queries
from tillhouse.llm.html_text import composite_density, extract_main_text, main_text

A = random_text(1, 60)
B = random_text(2, 45)
C = random_text(3, 50)
NOISE = random_text(4, 12)
BODY = f"<p>{A}</p><p>Short.</p><p>{B}</p><p>{C}</p>"
ARTICLE = f"Title\n{A}\nShort.\n{B}\n{C}"
MENU = "<ul>" + "<li><a href='/x'>Some section</a>" * 8 + "</ul>"
COMMENTS_HTML = f"<div><p>{random_text(5, 300)}</p></div>" * 4

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU}</nav><main><article><header><h1>Title</h1>By me</header>"
    f"{BODY}<footer>{NOISE}</footer></article><section id=comments><article>{COMMENTS_HTML}</article></section></main>",
    "named boxes": f"<div class='page has-sidebar'><div id=cookieNotice>{NOISE}</div><div class=post><h1>Title</h1>"
    f"<div class=ad-slot>{NOISE}</div>{BODY}<form>Join us</form></div><div class=comment-list>{COMMENTS_HTML}</div></div>",
    "nameless boxes": f"<div>{MENU}</div><div>{NOISE}</div><div><h1>Title</h1>{BODY}{MENU}</div><div>{NOISE}</div>",
    "nameless comments": f"{MENU}<div><h1>Title</h1>{BODY}</div><div>{f'<p>{random_text(6, 70)}</p>' * 5}</div>",
    "site name first": f"<div><h1>Site</h1>{NOISE}</div>{MENU}<div><h2>Title</h2>{BODY}</div>",
    "title apart": f"<div>{MENU}</div><div><h1>Title</h1><div class=x>{BODY}</div></div><p>{NOISE}</p>",
    "split text": f"{MENU}<h1>Title</h1><div class=t><p>{A}<p>Short.<p>{B}</div>"
    f"<div>{NOISE}</div><div class=t>{C}</div>",
    "table": f"<table><tr><td>{MENU}<td><h1>Title</h1>{A}<br>Short.<br><br>{B}<br>{C}<tr><td>{NOISE}</table>",
    "wrapped in a form": f"<form>{MENU}<div><h1>Title</h1>{BODY}</div></form>",
    "sections": f"<article><h1>Title</h1><section><p>{A}<p>Short.<p>{B}</section>"
    f"<section>{C}</section></article>{NOISE}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = "<!DOCTYPE html><head><title>Site</title><style>p {}</style><script>write('</p>')</script></head>"
    assert main_text(f"{head}<body>{LAYOUTS[layout]}") == ARTICLE


def test_handles_block_elements_entities_and_whitespace():
    page = (
        "<article><h2 id=related-work> A &amp;\n\tB </h2><p>un<b>bro</b>ken &lt;p&gt; &#233;<!-- no -->&nbsp;"
        "<a href=x>link</a><ul><li>one<li>two</ul>tail<span hidden>unseen</span><![unknown]><p></p></article>"
    )
    assert main_text(page) == "A & B\nunbroken <p> é link\none\ntwo\ntail"


def test_links_and_tags_reduce_text_density():
    assert composite_density(500, 5, 0, 0, 0.2) > composite_density(500, 5, 100, 2, 0.2)
    assert composite_density(500, 5, 0, 0, 0.2) > composite_density(500, 50, 0, 0, 0.2)
    assert (
        composite_density(500, 5, 500, 5, 0.2) == composite_density(0, 0, 0, 0, 0) == 0
    )


def test_handles_edge_case_pages(spark):
    expected = {
        None: "",
        "": "",
        "plain words": "plain words",
        f"<nav>{MENU}</nav><footer>{NOISE}</footer>": "",
        "</div></p><p>stray": "stray",
        f"AT&T &#{'9' * 5000}; &#00000000065; &amp": "AT&T \ufffd A &",
        "cut off" + "<a " * 30_000: "cut off",
        "<div>" * 20_000 + "deep": "deep",
        f"<p>{A}" * 5000: "\n".join([A] * 5000),
    }
    rows = [*enumerate(expected), (2, "plain words"), (None, "")]
    pages = spark.createDataFrame(rows, "page_id long, html string").selectExpr(
        "*", "string(NULL) AS url", "1 AS text"
    )
    assert_rows_equal(
        extract_main_text(pages),
        [
            {"page_id": page_id, "url": None, "text": expected[page]}
            for page_id, page in rows
        ],
    )
    assert extract_main_text(pages.limit(0)).collect() == []


def test_query_extracts_full_text_of_each_sample_article(spark, corpus):
    def build_expected_row(page):
        blocks = re.split(
            r"</?(?:p|h1|br)>",
            re.search(r"(?s)<article>(.*)</article>", page["html"])[1],
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(block.replace("<b>", "")).split())
                    for block in blocks
                ),
            )
        )
        return {
            "page_id": page["page_id"],
            "url": page["url"],
            "text": text,
            "n_chars": len(text),
        }

    assert_rows_equal(
        queries.html_extraction(spark, corpus),
        map(build_expected_row, read_corpus_rows(corpus, "pages")),
    )
