"""Comparable listings against comparing all with all, on positions made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from hearth.operators.comparables import EARTH_M, comparable_listings

SCHEMA = ("listing_id long, fetched_at timestamp, url string, pos int, crawl_id long, "
          "price_usd long, beds int, status string, lat double, lng double")
DAY = dt.datetime(2026, 3, 1)


def metres(a, b):
    (p, q), (r, s) = [map(math.radians, x) for x in (a, b)]
    part = math.sin((p - r) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((q - s) / 2) ** 2
    return 2 * EARTH_M * math.asin(math.sqrt(min(1.0, part)))


def brute(listings):
    found = {}
    for i, (price, beds, status, *at) in listings.items():
        near = sorted((metres(at, other[3:]), j) for j, other in listings.items()
                      if j != i and other[1] == beds
                      and (other[2] == "FOR_RENT") == (status == "FOR_RENT"))
        found[i] = [(round(d, 4), j, price, listings[j][0]) for d, j in near if d <= 5000][:5]
    return {i: near for i, near in found.items() if near}


@pytest.mark.parametrize("centre", [(42.3, -71.1), (89.99, 10.0), (-90.0, 0.0), (10.0, 179.999)])
def test_comparables_match_brute_force(spark, centre):
    rng = random.Random(str(centre))
    listings = {}
    for i in range(260):
        spread = rng.choice([1e-6, 1e-4, 0.01, 0.05])  # crowded and lonely ones side by side
        lat = centre[0] + rng.gauss(0, spread)
        lat = math.copysign(180, lat) - lat if abs(lat) > 90 else lat  # over the pole
        lng = (centre[1] + rng.gauss(0, spread) + 180) % 360 - 180
        if i % 4 == 0:
            lat, lng = centre  # a quarter at one position
        listings[1000 - i] = (rng.randrange(9) * 1000, rng.choice([1, 1, 2]),
                              rng.choice(["FOR_RENT", "FOR_SALE", None]), lat, lng)
    rows = [(i, DAY, "u", 0, 1, *v) for i, v in listings.items()]
    rows += [(i, DAY - dt.timedelta(days=1), "u", 0, 1, 5, 1, None, 0.0, 0.0) for i in listings]
    rows += [(1, DAY, "u", 0, 1, None, 1, None, *centre), (2, DAY, "u", 0, 1, 9, None, None, *centre),
             (3, DAY, "u", 0, 1, 9, 1, None, 91.0, 0.0), (4, DAY, "u", 0, 1, 9, 1, None, None, 0.0)]
    found: dict = {}
    for r in comparable_listings(spark.createDataFrame(rows, SCHEMA)).orderBy(
            "listing_id", "comp_rank").collect():
        near = found.setdefault(r["listing_id"], [])
        assert r["comp_rank"] == len(near) + 1
        near.append((round(r["distance_m"], 4), r["comp_id"], r["price_usd"], r["comp_price_usd"]))
    assert found == brute(listings)
