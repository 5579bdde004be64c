"""HTML selection cases, through the Spark expressions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hearth.functions import html as H

SCRIPT_CASES = [
    ("double", '<script id="__NEXT_DATA__" type="application/json">{"a":1}</script>', '{"a":1}'),
    ("single", "<script id='__NEXT_DATA__'>{\"a\":1}</script>", '{"a":1}'),
    ("bare", "<script type=x id=__NEXT_DATA__>{}</script>", "{}"),
    ("upper_tag", '<SCRIPT ID="__NEXT_DATA__">[1]</SCRIPT>', "[1]"),
    ("data_id", '<script data-id="__NEXT_DATA__">{}</script>', None),
    ("lower_value", '<script id="__next_data__">{}</script>', None),
    ("commented_then_real",
     '<!-- <script id="__NEXT_DATA__">{"x":0}</script> --><script id="__NEXT_DATA__">{"x":1}</script>',
     '{"x":1}'),
    ("two_scripts", '<script id="__NEXT_DATA__">1</script><script id="__NEXT_DATA__">2</script>', "1"),
    ("empty_then_real", '<script id="__NEXT_DATA__"></script><script id="__NEXT_DATA__">2</script>',
     "2"),
    ("empty", '<script id="__NEXT_DATA__"></script>', None),
    ("entities_unchanged", '<script id="__NEXT_DATA__">["a&amp;b</p>"]</script>', '["a&amp;b</p>"]'),
    ("on_div", '<div id="__NEXT_DATA__">{}</div>', None),
    ("null_page", None, None),
]


@pytest.mark.parametrize("case_id,html,expected", SCRIPT_CASES, ids=[c[0] for c in SCRIPT_CASES])
def test_embedded_json_text(spark, case_id, html, expected):
    df = spark.createDataFrame([(html,)], "html string")
    got = df.select(H.embedded_json_text(F.col("html")).alias("t")).first()["t"]
    assert got == expected


CARD = '<article data-test="property-card">{}</article>'
CARD_CASES = [
    ("two_cards", CARD.format(1) + "<p>x</p>" + CARD.format(2), [CARD.format(1), CARD.format(2)]),
    ("plain_article", "<article>1</article>", []),
    ("attr_on_div", '<div data-test="property-card">1</div>', []),
    ("other_value", '<article data-test="property-card-x">1</article>', []),
    ("single_quoted", "<ARTICLE DATA-TEST='property-card'>1</Article>",
     ["<ARTICLE DATA-TEST='property-card'>1</Article>"]),
    ("in_comment", "<!-- " + CARD.format(1) + " -->", []),
    ("in_script", "<script>var s = '" + CARD.format(1) + "';</script>", []),
    ("nested_article", '<article data-test="property-card"><article>x</article>y</article>',
     ['<article data-test="property-card"><article>x</article>']),
    ("holding_comment", '<article data-test="property-card">a<!-- c -->b</article>',
     ['<article data-test="property-card">ab</article>']),
    ("unclosed", '<article data-test="property-card">1', []),
    ("null_page", None, []),
]


@pytest.mark.parametrize("case_id,html,expected", CARD_CASES, ids=[c[0] for c in CARD_CASES])
def test_select_cards(spark, case_id, html, expected):
    df = spark.createDataFrame([(html,)], "html string")
    got = df.select(H.select_elements(F.col("html")).alias("c")).first()["c"]
    assert got == expected


def test_any_article_without_attribute(spark):
    df = spark.createDataFrame([("<article>1</article><article class=x>2</article>",)], "html string")
    got = df.select(H.select_elements(F.col("html"), "article", None, None).alias("c")).first()["c"]
    assert got == ["<article>1</article>", "<article class=x>2</article>"]


def test_card_items_are_json_objects(spark):
    df = spark.createDataFrame([(['<a href="x">"q"\\</a>'],)], "cards array<string>")
    got = df.select(H.card_items(F.col("cards")).alias("i")).first()["i"]
    import json
    assert [json.loads(x) for x in got] == [{"html": '<a href="x">"q"\\</a>'}]
