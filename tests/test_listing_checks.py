"""Checks of extracted listings and versions of one instant, on pages made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from hearth import schemas
from hearth.operators.history import history_from_observations
from hearth.plans import jobs

DAY = dt.datetime(2026, 3, 1)
HOME = {"street": "1 A St", "city": "Aby", "state": "XX", "zip": "01234"}


def test_listings_with_issues_are_set_apart(spark, scratch):
    items = [{"id": 1, "address": HOME}, {"id": 1, "address": HOME}, {"address": HOME},
             {"id": 2, "address": {**HOME, "zip": "  "}}, {"id": "3", "address": None},
             {"id": 2, "address": HOME}, {"id": 4, "address": HOME}]
    html = f'<script id="__NEXT_DATA__">{json.dumps({"listResults": items})}</script>'
    cards = '<article data-test="property-card"><p>nothing known</p></article>'
    rows = [(1, "https://a.example/x/", DAY, 200, html), (1, "https://a.example/x/", DAY, 200, html),
            (2, "https://a.example/x/", DAY, 200, cards)]
    spark.createDataFrame(rows, schemas.SEARCH_PAGES).write.parquet(f"{scratch}/search_pages.parquet")
    found = jobs.validate_listings(spark, scratch, f"{scratch}/out")
    assert sorted((r["crawl_id"], r["pos"], r["route"], r["issues"]) for r in found.collect()) == [
        (1, 1, "json", ["repeated"]), (1, 2, "json", ["no_id"]), (1, 3, "json", ["no_address"]),
        (1, 4, "json", ["no_id", "no_address"]), (1, 5, "json", ["repeated"]),
        (2, 0, "cards", ["no_id", "no_address"])]
    clean = spark.read.parquet(f"{scratch}/out/listings/part=clean")
    assert sorted(r["pos"] for r in clean.collect()) == [0, 6]


def test_versions_of_one_instant_have_keys_of_their_own(spark):
    rows = [(7, 2, "u", DAY, 0, 100, "FOR_SALE"), (7, 1, "u", DAY, 1, 200, "FOR_SALE"),
            (7, 1, "u", DAY, 2, 200, "FOR_SALE"), (7, 1, "v", DAY, 0, None, None),
            (7, 2, "v", DAY, 0, 300, None)]
    obs = spark.createDataFrame(rows, "listing_id long, crawl_id long, url string, "
                                      "fetched_at timestamp, pos int, price_usd long, status string")
    found = [(r["url"], r["pos"], r["crawl_id"], r["price_usd"], r["valid_to"] and True)
             for r in history_from_observations(obs).collect()]
    assert sorted(found, key=str) == sorted([
        ("u", 0, 2, 100, True), ("u", 1, 1, 200, True), ("v", 0, 1, None, True),
        ("v", 0, 2, 300, None)], key=str)
