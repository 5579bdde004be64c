"""Seeds and frontier: slugs, page expansion and URL forms."""

from __future__ import annotations

import datetime as dt
from urllib.parse import quote_plus

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hearth import schemas
from hearth.functions.urls import location_slug, url_host, url_page_num, url_slug
from hearth.operators import frontier as FR
from hearth.sources.tables import SchemaMismatch, read_checked


def test_slug_examples(spark):
    rows = [("St. Corwin", "WM"), ("A*B~Point", "SX"), ("Sainte-Élise", "CV"), (" Thistledown ", "WL"),
            ("Port  Ellery", "HR"), (None, "AB"), ("X", None)]
    df = spark.createDataFrame(rows, "capital string, abbreviation string")
    got = [r["s"] for r in df.select(location_slug(F.col("capital"), F.col("abbreviation"))
                                     .alias("s")).collect()]
    assert got == ["St.+Corwin%2C+WM", "A%2AB~Point%2C+SX", "Sainte-%C3%89lise%2C+CV",
                   "+Thistledown+%2C+WL", "Port++Ellery%2C+HR", None, None]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12),
                min_size=1, max_size=20))
def test_slug_equals_quote_plus(spark, capitals):
    df = spark.createDataFrame([(c, "ZZ") for c in capitals], "capital string, abbreviation string")
    got = [r["s"] for r in df.select(location_slug(F.col("capital"), F.col("abbreviation"))
                                     .alias("s")).collect()]
    assert got == [quote_plus(c + ", ZZ") for c in capitals]


def _runs(spark, rows):
    ts = dt.datetime(2026, 1, 1)
    data = [(cid, ts, "https://h.example.com", seeds, mp, 5.0, "manual") for cid, seeds, mp in rows]
    return spark.createDataFrame(data, schemas.CRAWL_RUNS)


def test_expand_pages_edges(spark):
    runs = _runs(spark, [(1, [3, 3, None, 99], 2), (2, [1], 0), (3, [1], -1), (4, [1], None),
                         (5, [], 3)])
    got = sorted(tuple(r) for r in FR.expand_pages(runs).collect())
    assert got == [(1, 0, 3, 1), (1, 0, 3, 2), (1, 1, 3, 1), (1, 1, 3, 2),
                   (1, 3, 99, 1), (1, 3, 99, 2)]


def test_build_frontier_urls(spark):
    runs = _runs(spark, [(1, [0, 7, 0], 2)])
    markets = spark.createDataFrame([(0, "Upper", "UW", "Vale Harbor"), (1, "N", None, "X")],
                                    schemas.MARKETS)
    got = sorted((r["seed_ord"], r["page_num"], r["url"])
                 for r in FR.build_frontier(runs, markets).collect())
    assert got == [(0, 1, "https://h.example.com/Vale+Harbor%2C+UW/"),
                   (0, 2, "https://h.example.com/Vale+Harbor%2C+UW/2_p"),
                   (2, 1, "https://h.example.com/Vale+Harbor%2C+UW/"),
                   (2, 2, "https://h.example.com/Vale+Harbor%2C+UW/2_p")]


def test_pick_seeds(spark):
    markets = spark.createDataFrame([(i, f"n{i}", "AB", f"c{i}") for i in range(5)] +
                                    [(5, "n2", "AB", "c2")], schemas.MARKETS)
    assert [r["seed_idx"] for r in FR.pick_seeds(markets).collect()] == []
    assert sorted(r["seed_idx"] for r in FR.pick_seeds(markets, [2, 2, 9]).collect()) == [2]
    assert FR.pick_seeds(markets, []).count() == 0


def test_url_parts(spark):
    urls = ["https://Homes.Example.com/Vale+Harbor%2C+UW/", "https://h.example.com/S/12_p",
            "https://h.example.com:8080/S/x"]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    got = [tuple(r) for r in df.select(url_host(F.col("url")), url_slug(F.col("url")),
                                       url_page_num(F.col("url"))).collect()]
    assert got == [("homes.example.com", "Vale+Harbor%2C+UW", 1), ("h.example.com", "S", 12),
                   ("h.example.com", "S", None)]


def test_schema_is_checked_before_reading(spark, scratch):
    spark.createDataFrame([(1, "a", "b")], "seed_idx long, name string, capital string") \
        .write.parquet(f"{scratch}/markets.parquet")
    with pytest.raises(SchemaMismatch, match="seed_idx is bigint.*missing column abbreviation"):
        read_checked(spark, f"{scratch}/markets.parquet", schemas.MARKETS, "markets")
