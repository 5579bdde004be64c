"""Price estimates on listings made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from hearth.operators import pricing

SCHEMA = ("listing_id long, fetched_at timestamp, url string, pos int, crawl_id long, slug string, "
          "price_usd long, area int, beds int, baths double, status string")
DAY = dt.datetime(2026, 3, 1)


def listings(n=1200):
    rng = random.Random(8)
    rows = []
    for i in range(n):
        market, area, beds = rng.randrange(4), rng.randrange(400, 4000), rng.randrange(6)
        price = math.exp(7 + market / 2 + 0.7 * math.log(area) + 0.1 * beds + rng.gauss(0, 0.05))
        rows.append((i, DAY, "u", 0, 1, f"m{market}", round(price),
                     None if i % 50 == 0 else area, beds, None if i % 3 else 2.0, "FOR_SALE"))
    return rows


def estimates(spark, rows):
    own = pricing.priced_listings(spark.createDataFrame(rows, SCHEMA))
    return pricing.estimate(own, *pricing.fit(own))


def test_estimates_learn_markets_and_fields(spark):
    found = estimates(spark, listings())
    error, medians = pricing.estimate_errors(found).first()
    assert found.count() == 1200
    assert error < 0.06 < 0.2 < medians


def test_own_prices_never_enter_an_estimate(spark):
    rows = listings(300)
    before = {r["listing_id"]: r["estimate_usd"] for r in estimates(spark, rows).collect()}
    changed = [(*r[:6], r[6] * 1000, *r[7:]) if r[0] == 17 else r for r in rows]
    changed.append((17, DAY - dt.timedelta(days=9), "u", 0, 1, "m1", 5, 1, 1, 1.0, "FOR_RENT"))
    after = {r["listing_id"]: r["estimate_usd"] for r in estimates(spark, changed).collect()}
    assert after[17] == pytest.approx(before[17], rel=1e-9)
    assert sum(after[i] != pytest.approx(before[i], rel=1e-9) for i in before) > 200


def test_odd_listings_get_finite_estimates(spark):
    odd = [(1, DAY, "u", 0, 1, None, 1, 0, -3, 1e300, None), (2, DAY, "u", 0, 1, "a", 10 ** 15, 2 ** 31 - 1,
            2 ** 31 - 1, None, "AD"), (3, DAY, "u", 0, 1, "a", 0, 1, 1, 1.0, None),
           (4, DAY, "u", 0, 1, "a", None, 1, 1, 1.0, None)]
    for rows in (odd, odd[:1], []):
        found = estimates(spark, rows).collect()
        assert sorted(r["listing_id"] for r in found) == [r[0] for r in rows[:2]]
        assert all(0 < r["estimate_usd"] < math.inf for r in found)
