"""The built-in seed list and the seeds-to-listings flow."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from hearth.operators import frontier as FR
from hearth.plans.collect import collect_seed_listings, seed_frontier
from hearth.sinks import files as S
from hearth.sources.fetch import Response
from hearth.sources.seeds import seed_states


def test_seed_list(spark):
    seeds = seed_states(spark)
    rows = {r["seed_idx"]: r for r in FR.location_slugs(seeds).collect()}
    assert len(rows) == 50 and len({(r["name"]) for r in rows.values()}) == 50
    assert rows[20]["name"] == "Massachusetts" and rows[20]["slug"] == "Boston%2C+MA"
    assert rows[22]["slug"] == "St.+Paul%2C+MN"
    assert rows[43]["slug"] == "Salt+Lake+City%2C+UT"
    assert rows[0]["slug"] == "Montgomery%2C+AL" and rows[49]["slug"] == "Cheyenne%2C+WY"


def test_seed_frontier_forms(spark):
    seeds = FR.pick_seeds(seed_states(spark), [20])
    urls = [r["url"] for r in seed_frontier(seeds, 2, "https://listings.example.com")
            .orderBy("page_num").collect()]
    assert urls == ["https://listings.example.com/Boston%2C+MA/",
                    "https://listings.example.com/Boston%2C+MA/2_p"]
    assert seed_frontier(seeds, 0, "https://x").count() == 0
    assert seed_frontier(seeds, -1, "https://x").count() == 0


def _page(items=None, cards=0):
    cards_html = "".join(f'<article data-test="property-card">{i}</article>' for i in range(cards))
    script = ("" if items is None else
              '<script id="__NEXT_DATA__">' + json.dumps({"a": {"listResults": items}}) + "</script>")
    return f"<html><body>{cards_html}{script}</body></html>"


def test_collect_from_transport_and_archive(spark):
    # Made-up pages: page 1 has two JSON listings, page 2 only cards, page 3 is empty.
    bodies = {1: _page([{"id": 1}, {"id": 1}]), 2: _page(None, cards=2), 3: _page([])}

    def site(request):
        return Response(200, bodies[request["page_num"]])

    seeds = FR.pick_seeds(seed_states(spark), [20])
    waits = spark.sparkContext.accumulator(0)
    live = collect_seed_listings(seeds, 3, "https://listings.example.com", transport=site,
                                 sleep=lambda s: waits.add(1))
    got = [(r["page_num"], r["route"], r["pos"], json.loads(r["payload"]))
           for r in live.orderBy("page_num", "pos").collect()]
    assert got == [(1, "json", 0, {"id": 1}), (1, "json", 1, {"id": 1}),
                   (2, "cards", 0, {"html": '<article data-test="property-card">0</article>'}),
                   (2, "cards", 1, {"html": '<article data-test="property-card">1</article>'})]
    assert waits.value == 2
    archive = spark.createDataFrame(
        [(1, "https://listings.example.com/Boston%2C+MA/", None, 200, bodies[1])],
        "crawl_id long, url string, fetched_at timestamp, http_status int, html string")
    stored = collect_seed_listings(seeds, 2, "https://listings.example.com", pages=archive)
    assert stored.count() == 2


def test_json_array_files(spark, scratch):
    rows = [(20, 2, 0, '{"id":3}'), (20, 1, 0, '{"id":1}'), (21, 1, 0, '{"id":9}')]
    df = spark.createDataFrame(rows, "seed_idx int, page_num int, pos int, payload string")
    assert S.write_listings(df, scratch, fmt=S.JSON_ARRAY) == 3
    files = spark.read.text(scratch).select("value", F.col("seed_idx"))
    got = {r["seed_idx"]: json.loads(r["value"]) for r in files.collect()}
    assert got == {20: [{"id": 1}, {"id": 3}], 21: [{"id": 9}]}
