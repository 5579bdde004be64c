"""Legal but unusual input: long numbers, deep nesting, odd attributes, slow requests."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from hearth.functions import fields, html
from hearth.functions.jsonsearch import search_text
from hearth.operators import fetchlog
from hearth.operators.entities import connected_components


def test_integers_of_any_length():
    number = "7" * 5000
    assert search_text(f'{{"listResults": [{{"id": {number}}}]}}')[:2] == (
        "ok", [f'{{"id":{number}}}'])


def test_documents_of_any_depth():
    deep = 20_000
    text = '{"a": ' * deep + '{"listResults": [{"id": 1}, ' + "[" * deep + "]" * deep + "]}" \
        + "}" * deep
    reason, items, path = search_text(text)
    assert (reason, len(items), items[0]) == ("ok", 2, '{"id":1}')
    assert items[1] == "[" * deep + "]" * deep and path.endswith("a.listResults")
    assert search_text(text[:-1])[0] == "bad_json"
    assert search_text(text + "}")[0] == "bad_json"
    assert search_text("[" * deep + "1,]" + "]" * deep)[0] == "bad_json"


@pytest.mark.parametrize("tag, found", [
    ('<script title="x id=__NEXT_DATA__ y">', None),
    ('<script data-x="a>b" id="__NEXT_DATA__">', "{}"),
    ("<script defer id='__NEXT_DATA__' type=a>", "{}"),
    ("<script id=__NEXT_DATA__>", "{}"),
    ('<script id="__NEXT_DATA__2">', None),
])
def test_script_attributes(spark, tag, found):
    page = spark.createDataFrame([(f"<p>{tag}{{}}</script>",)], "html string")
    assert page.select(html.embedded_json_text(F.col("html"))).first()[0] == found


@pytest.mark.parametrize("tag, count", [
    ('<article title="x data-test=property-card y">', 0),
    ('<article data-x="a>b" data-test="property-card">', 1),
    ('<article data-test="property-card wide">', 0),
])
def test_card_attributes(spark, tag, count):
    page = spark.createDataFrame([(f"{tag}text</article>",)], "html string")
    assert len(page.select(html.select_elements(F.col("html"))).first()[0]) == count


def test_long_script(spark):
    text = json.dumps({"x": "<a b='c'>" * 350_000})
    page = spark.createDataFrame([(f'<script id="__NEXT_DATA__">{text}</script>',)], "html string")
    assert page.select(html.embedded_json_text(F.col("html"))).first()[0] == text


def test_payload_with_undefined_numbers(spark):
    payload = '{"id": 5, "lat": NaN, "lng": -Infinity, "price": "$1,200", "status": "a: NaN, b"}'
    row = fields.with_listing_fields(spark.createDataFrame([(payload,)], "payload string")).first()
    assert (row.listing_id, row.price_usd, row.lat, row.lng, row.status) == (
        5, 1200, None, None, "a: NaN, b")


def test_payloads_are_searched_for_odd_numbers_without_a_regular_expression(spark):
    want = {None: None, "": "", '{"a": "x"}': '{"a": "x"}', '{"a": "NaN"}': '{"a": "NaN"}',
            '{"a": "Infinity", "b": -Infinity}': '{"a": "Infinity", "b": null}',
            '[NaN, 1, Infinity]': "[null, 1, null]"}
    found = spark.createDataFrame([(text,) for text in want], "payload string") \
        .select("payload", fields.standard_json(F.col("payload")))
    assert dict(found.collect()) == want
    assert "RLIKE" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_slow_and_single_requests(spark):
    """Rows made up for the test: a request of forty minutes, and a lone one."""
    start = datetime(2026, 1, 5, 10)
    rows = [(1, "u1", "h", 0, 1, 1, start, start + timedelta(minutes=41), 200, None, 1, 2_400_000),
            (1, "u2", "h", 0, 2, 1, start + timedelta(minutes=45), start + timedelta(hours=3), 200,
             None, 1, 10),
            (2, "u3", "g", 0, 1, 1, start, start, 200, None, 1, 10)]
    log = spark.createDataFrame(rows, "crawl_id long, url string, host string, seed_idx int, "
                                "page_num int, attempt int, requested_at timestamp, logged_at "
                                "timestamp, http_status int, error string, bytes long, "
                                "elapsed_ms int")
    runs = spark.createDataFrame([(1, 600.0), (2, 5.0)], "crawl_id long, delay_s double")
    assert [r.url for r in fetchlog.late_log_rows(log).collect()] == ["u2"]
    (gap,) = fetchlog.pacing_violations(log, runs).collect()
    assert (gap.url, gap.idle_s) == ("u2", 300.0)
    report = {r.host: (r.gaps, r.mean_idle_s, r.short_gap_share)
              for r in fetchlog.host_pacing_report(log, runs).collect()}
    assert report == {"h": (1, 300.0, 1.0), "g": (0, None, None)}


def test_long_chain_is_one_component(spark):
    edges = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    nodes = spark.range(302).withColumnRenamed("id", "node")
    found = {r.node: r.component for r in connected_components(edges, nodes).collect()}
    assert set(found.values()) == {0, 301} and found[300] == 0
