"""Daily inventory and listing checks on hand-made rows."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from hearth.operators.listings import daily_market_inventory
from hearth.operators.quality import validate_listings


def test_daily_inventory_carries_prices_and_fills_days(spark):
    rows = [("a", 1, datetime(2026, 1, 1, 9), "u", 0, 1, 100),
            ("a", 1, datetime(2026, 1, 3, 9), "u", 0, 2, None),
            ("a", 2, datetime(2026, 1, 2, 8), "u", 1, 2, 300),
            ("a", 2, datetime(2026, 1, 2, 8), "t", 5, 2, 200),
            ("a", 3, datetime(2026, 1, 5, 23, 59), "u", 0, 3, None),
            ("b", 1, datetime(2026, 1, 2), "u", 0, 1, 7)]
    obs = spark.createDataFrame(rows, "slug string, listing_id long, fetched_at timestamp, "
                                      "url string, pos int, crawl_id long, price_usd long")
    got = sorted(map(tuple, daily_market_inventory(obs).collect()), key=lambda r: r[:2])
    assert got == [("a", date(2026, 1, 1), 1, 0, 100.0), ("a", date(2026, 1, 2), 2, 1, 150.0),
                   ("a", date(2026, 1, 3), 1, 1, 100.0), ("a", date(2026, 1, 4), 0, 0, None),
                   ("a", date(2026, 1, 5), 1, 1, None), ("b", date(2026, 1, 2), 1, 1, 7.0)]


def test_listing_issues(spark):
    rows = [(0, 5, "1 Elm St"), (1, 5, "1 Elm St"), (2, None, " \u00a0"), (3, None, "2 Elm St"),
            (4, 6, None)]
    listings = spark.createDataFrame(rows, "pos int, listing_id long, street string").select(
        F.lit(1).alias("crawl_id"), F.lit("u").alias("url"), F.lit(0).alias("fetched_at"), "*",
        F.lit("Boston").alias("city"), F.lit("MA").alias("state"), F.lit("02101").alias("zip"))
    got = {r.pos: r.issues for r in validate_listings(listings).collect()}
    assert got == {0: [], 1: ["repeated"], 2: ["no_id", "no_address"], 3: ["no_id"],
                   4: ["no_address"]}
