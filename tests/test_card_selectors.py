"""Card selectors learned from pages made up for the test."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa

from hearth.functions.jsonsearch import PAGES_AT_ONCE
from hearth.operators.extract import extract_pages
from hearth.operators.selectors import _count, find_card_selectors, page_selectors


def test_elements_are_counted_by_the_ids_they_hold():
    page = """<ul id=all><li class="home" data-x>1 and 1</li><LI CLASS='home'>2</li>
    <li class=home>1 2</li><li class=home>12</li><li class="a>b">2</ul><p class=home>1"""
    found = page_selectors(page, [1, 2, 30])
    assert found == {("ul", "id", "all"): [0, 1], ("li", "class", "home"): [2, 2]}


def test_an_element_ends_at_the_first_end_tag():
    page = "<div class=c>7<div class=c>8</div></div><div class=c>8</div><div class=''>7</div >"
    assert page_selectors(page, [7, 8]) == {("div", "class", "c"): [1, 1], ("div", "class", ""): [1, 0]}


def page(ids, card, host="h.example", day=1, crawl=1, number=1):
    items = ",".join(f'{{"id": {i}}}' for i in ids)
    cards = "".join(card.format(i) for i in ids)
    html = (f'<script id="__NEXT_DATA__">{{"listResults": [{items}]}}</script>'
            f"<!-- {cards} --><main class=list>{cards}</main>")
    return crawl, f"https://{host}/m/{number}_p", dt.datetime(2026, day, 5), 200, html


def test_the_best_selectors_of_each_host_and_month(spark):
    old = '<article data-test="property-card"><a href="/{0}">See</a></article>'
    new = '<section data-kind="home" role="listitem"><a href="/{0}">See</a></section>'
    rows = [page([11, 12, 13], old), page([14, 15], old, number=2), page([11, 12], new, day=2),
            page([], old, day=3), page([11, 12], "<p>{0}</p>", day=4),
            (1, "https://h.example/m/", dt.datetime(2026, 1, 1), 500, None)]
    pages = spark.createDataFrame(rows + rows[:2], "crawl_id long, url string, "
                                  "fetched_at timestamp, http_status int, html string")
    found = find_card_selectors(extract_pages(pages, keep_html=True)).collect()
    assert sorted((r["month"].month, *r[2:]) for r in found) == [
        (1, "article", "data-test", "property-card", 5, 0),
        (2, "section", "data-kind", "home", 2, 0), (2, "section", "role", "listitem", 2, 0)]
    assert {r["host"] for r in found} == {"h.example"}


def test_a_large_batch_is_counted_in_small_parts():
    n = 2 * PAGES_AT_ONCE + 3
    pages = pa.RecordBatch.from_pydict({"url": [str(i) for i in range(n)], "ids": [[7]] * n,
                                        "html": ["<li class=home>7</li>"] * n})
    parts = list(_count(iter([pages])))
    assert [len(p) for p in parts] == [PAGES_AT_ONCE] * 2 + [3]
    assert [r["url"] for p in parts for r in p.to_pylist()] == [str(i) for i in range(n)]
