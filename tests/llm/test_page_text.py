"""Main text of pages made up for the tests."""

from __future__ import annotations

import time

from martflow.llm.page_text import _blocks, main_text


def texts(spark, pages):
    rows = [(i, f"http://a.example/{i}", page) for i, page in enumerate(pages)]
    return [r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_names_of_headings_and_parts_of_names_mark_nothing(spark):
    page = (
        "<article><h2 id='related-work'>Related</h2><p id='share-of-market'>Shares.</p><h2 id='navigation'>Stars</h2>"
        "<div class='content-sidebar-wrap'>Inside.</div><div class='post social-share'>Share!</div><p class='notice'>Cookies.</p></article>"
    )
    assert texts(spark, [page, page.replace("article", "div")]) == ["Related Shares. Stars Inside."] * 2


def test_headings_that_a_site_repeats_stay(spark):
    dishes = ["soup", "cake", "bread", "salad", "stew"]
    page = (
        "<article><h1>{0}</h1><section><h2>Ingredients</h2><ul><li>{0} leaves<li>salt</ul></section><h2>Method</h2><p>Boil the {0}.</p>"
        "<div class='x1'><h3>About us</h3><p>We cook.</p></div></article>"
    )
    assert texts(spark, [page.format(dish) for dish in dishes]) == [f"{d} Ingredients {d} leaves salt Method Boil the {d}." for d in dishes]


def test_time_grows_with_the_length_alone():
    pages = ["<a " * 350_000, "<p>x" + "<a href='" * 100_000, "<div>" * 100_000 + "x" + "</div>" * 100_000, "<article><nav>" * 50_000 + "x</b>" * 50_000, "<!" * 500_000, "<p>a" * 200_000]
    for page in pages:
        start = time.process_time()
        _blocks(page)
        assert time.process_time() - start < 15, page[:20]
    assert _blocks("a <b <!-- c")[0][0][1] == "a <b"
