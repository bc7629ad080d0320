"""Main text of awkward and broken pages, made up for the tests."""

from __future__ import annotations

import time

import pytest

from bioflow.llm.html_text import extract, main_text

TEXT = "A sentence of the article that is long enough to count as text."


@pytest.mark.parametrize("page, expected", [
    (f"<p>{TEXT}</p><svg width=1/><p>{TEXT}</p>", [TEXT, TEXT]),
    (f"<p>{TEXT}</p><svg><text>icon</text></svg><p>{TEXT}</p>", [TEXT, TEXT]),
    (f"<article><p>{TEXT} <math><mi>x</mi><annotation>x^2</annotation></math></p></article>", [f"{TEXT} x"]),
    (f"<script>if (a < b) '<p>'</script><p title='a>b'>{TEXT}</p><style>p > a</style>", [TEXT]),
    (f"<p>{TEXT}</p><!-- <p>old</p> --><p>1 < 2 and so on</p><p>{TEXT}</p>", [TEXT, "1 < 2 and so on", TEXT]),
    (f"<article><p>{TEXT} More.</p><ul><li class=ad><div>{TEXT}</div></li><li>Item</li></ul></article>",
     [f"{TEXT} More.", "Item"]),
    (f"<article><p>{TEXT} More.</p><ul><li class=ad>{TEXT}<li>Item<ul><li>Inner</ul><li>Last</ul></article>",
     [f"{TEXT} More.", "Item", "Inner", "Last"]),
])
def test_markup(page, expected):
    assert main_text(page).split("\n\n") == expected


@pytest.mark.parametrize("name", ["notice", "site-notice", "gdpr-notice", "cookiebar", "commentlist", "user-comments",
                                  "reader-responses"])
def test_notices_and_comments_go(name):
    other = f"<ol class={name}><li><p>{TEXT}</p></li></ol>"
    assert main_text(f"{other}<article><p>Yes. {TEXT}</p></article>{other}") == f"Yes. {TEXT}"


@pytest.mark.parametrize("start, end", [
    ("<a ", ""), ("<script ", ""), ("<", ""), ("<!--", ""), ('<a href="', ""), ("<svg>", ""), ("<p class=ad>", ""),
    ("<div class=menu>", TEXT), ("<li class=ad><ul>", TEXT), ("<nav><div></nav>", ""), ("<b class=ad><div class=menu>", "<b>x</b>"),
    ("<div class=menu>", "<b>x</b></i>")])
def test_broken_pages_take_seconds(start, end):
    began = time.perf_counter()
    main_text(start * (500_000 // len(start)) + end * (500_000 // max(1, len(end)) if end != TEXT else 1))
    assert time.perf_counter() - began < 20


def test_empty_and_odd_tables(spark):
    pages = spark.createDataFrame([(1, "u", f"<p>{TEXT}</p>", "x"), (1, None, f"<p>{TEXT}</p>", "x"), (None, "u", None, "x")],
                                  "page_id long, url string, html string, text string")
    assert sorted((tuple(r) for r in extract(pages).collect()), key=str) == sorted(
        [(1, "u", TEXT, len(TEXT)), (1, None, TEXT, len(TEXT)), (None, "u", "", 0)], key=str)
    assert extract(pages.limit(0)).collect() == []
