"""Articles inside elements whose names sound like other parts of a page."""

from __future__ import annotations

import pytest

from minutebars.llm.html_text import TagCosts, extract_text, main_text

BODY = "Here is a sentence with quite a few plain words in it. " * 4
ARTICLE = f"<h1>Title</h1><p>{BODY}</p><p>{BODY}</p>"
TEXT = f"Title\n\n{BODY.strip()}\n\n{BODY.strip()}"
SIDE = "<div class=sidebar><p>Ten other stories you may like today</p></div>"


@pytest.mark.parametrize("page", [
    f"<div class='has-sidebar'>{ARTICLE}{SIDE}</div>",
    f"<div class='content-sidebar-wrap'><main>{ARTICLE}</main>{SIDE}</div>",
    f"<div class='sidebar-wrapper'><article>{ARTICLE}</article>{SIDE}</div>",
    f"<form action=/page><nav><a href=/>Home</a></nav>{ARTICLE}<footer>Contact</footer></form>",
    f"<div class='has-sidebar'><div class='nav-open'><form>{ARTICLE}</form></div>{SIDE}</div>",
    f"<svg class=icon />{ARTICLE}<svg><text>drawn</text></svg>",
    f"<svg viewBox='0 0 1 1' aria-label='a > b'/>{ARTICLE}",
])
def test_wrappers_keep_their_article(page):
    assert main_text(page, TagCosts()) == TEXT


def test_marked_parts_still_go():
    comments = "<ol class='comment-list'>" + f"<li><article class='comment-body'><p>{BODY * 3}</p></article></li>" * 3 + "</ol>"
    related = "<div class='related-carousel'>" + "<article><h3>Some other story that was told before</h3></article>" * 3 + "</div>"
    assert main_text(f"<article>{ARTICLE}</article>{related}{comments}", TagCosts()) == TEXT


def test_formulas_stay():
    formula = "<math><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation encoding=tex>x = 2</annotation></math>"
    assert main_text(f"<article><p>{BODY}</p><p>So {formula} holds.</p></article>", TagCosts()).endswith("So x=2 holds.")


def test_links_that_end_an_article_stay():
    links = "<ul><li><a href=1>Part one</a></li><li><a href=2>Part two</a></li></ul>"
    assert main_text(f"<article>{ARTICLE}{links}</article><div><a href=/>Top</a></div>", TagCosts()) == f"{TEXT}\n\nPart one\n\nPart two"


def test_kept_columns_may_bear_the_names_of_results(spark):
    rows = spark.createDataFrame([(1, "own", 7, ARTICLE)] * 2, "page_id long, text string, n_chars int, html string")
    found = extract_text(rows, TagCosts(), ["page_id", "text", "n_chars"]).collect()
    assert [tuple(r) for r in found] == [(1, "own", 7, TEXT, len(TEXT))] * 2
