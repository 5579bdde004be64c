"""Price index, time on offer and visit plans, on listings and visits made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from hearth.operators import price_index, recrawl, survival

START = dt.datetime(2026, 1, 10, 12)
OBS = ("listing_id long, fetched_at timestamp, url string, pos int, crawl_id long, slug string, "
       "price_usd long")


def at(days: float) -> dt.datetime:
    return START + dt.timedelta(days=days)


# ---------------------------------------------------------------- price index

def brute_index(prices):
    """Least squares over all listings' and months' levels at once."""
    listings = sorted({k[0] for k in prices})
    months = sorted({k[1] for k in prices})
    rows = np.zeros((len(prices), len(listings) + len(months)))
    for i, (listing, month) in enumerate(prices):
        rows[i, listings.index(listing)] = rows[i, len(listings) + months.index(month)] = 1
    levels = np.linalg.lstsq(rows, np.log(list(prices.values())), rcond=None)[0][len(listings):]
    base = {m: m for m in months}
    for _ in months:
        for listing in listings:
            own = [m for m in months if (listing, m) in prices]
            for m in own:
                base[m] = min(base[o] for o in own)
    return {m: (base[m], 100 * math.exp(levels[months.index(m)] - levels[months.index(base[m])]))
            for m in months}


def test_price_index_equals_least_squares(spark):
    rng = random.Random(5)
    prices, rows = {}, []
    for listing in range(60):
        months = range(0, 4) if listing < 40 else range(5, 8)  # nothing links the two spans
        for m in months:
            if rng.random() < 0.6:
                prices[listing, m] = rng.randrange(1000, 900_000)
                rows.append((listing, at(31 * m), "b", 0, 1, None, prices[listing, m]))
                # Earlier in the month, or at the same time on a later url: not the price.
                rows.append((listing, at(31 * m - 1), "a", 0, 1, None, 7))
                rows.append((listing, at(31 * m), "c", 0, 1, None, 9))
    rows += [(99, at(0), "a", 0, 1, "x", 500), (99, at(62), "a", 0, 1, "x", 1000),
             (98, at(31), "a", 0, 1, "x", 5), (98, at(62), "a", 0, 1, "x", 0),
             (97, at(124), "a", 0, 1, "x", None)]
    found = price_index.market_price_index(spark.createDataFrame(rows, OBS)).collect()
    month = {m: at(31 * m).date().replace(day=1) for m in range(8)}
    expected = brute_index(prices)
    own = {r["month"]: r for r in found if r["slug"] is None}
    assert set(own) == {month[m] for m in expected}
    for m, (base, index) in expected.items():
        row = own[month[m]]
        assert row["base_month"] == month[base]
        assert row["price_index"] == pytest.approx(index, rel=1e-9)
        assert row["n_listings"] == sum(k[1] == m for k in prices)
    other = sorted((r["month"].month, r["base_month"].month, round(r["price_index"], 6))
                   for r in found if r["slug"] == "x")
    assert other == [(1, 1, 100.0), (2, 2, 100.0), (3, 1, 200.0)]


def test_price_index_without_observations(spark):
    assert price_index.market_price_index(spark.createDataFrame([], OBS)).collect() == []


# ---------------------------------------------------------------- time on offer

def page(crawl: int, number: int, days: float, reason: str = "ok", host: str = "h.example"):
    url = f"https://{host}/m/" + (f"{number}_p" if number > 1 else "")
    return crawl, url, at(days), reason


def test_full_looks_see_every_page_and_then_none(spark):
    rows = [page(1, 1, 0), page(1, 2, 0.1), page(1, 3, 0.2, "no_results"),
            page(2, 1, 1), page(2, 3, 1.1, "no_results"),      # page 2 is missing
            page(3, 1, 2), page(3, 2, 2.1),                    # no end seen
            page(4, 1, 3, "no_results"), page(4, 2, 3.5, "bad_json"),
            page(5, 2, 4), page(5, 2, 4.2, "no_results")]      # page 1 is missing
    pages = spark.createDataFrame(rows, "crawl_id long, url string, fetched_at timestamp, "
                                        "reason string")
    looks = {r["crawl_id"]: (r["begin"], r["end"]) for r in survival.full_looks(pages).collect()}
    assert looks == {1: (at(0), at(0.2)), 4: (at(3), at(3.5))}


def test_stays_end_with_the_next_full_look(spark):
    """Full looks of random lengths overlap; the ends are compared with a plain search."""
    rng = random.Random(2)
    rows, looks, seen = [], [], {}
    for crawl in range(60):
        begin, last = rng.uniform(0, 40), rng.uniform(0, 3)
        looks.append((begin, begin + last))
        rows += [page(crawl, 1, begin), page(crawl, 2, begin + last, "no_results")]
        for listing in rng.sample(range(50), 8):
            seen.setdefault(listing, []).append(begin)
    pages = spark.createDataFrame(rows, "crawl_id long, url string, fetched_at timestamp, "
                                        "reason string")
    obs = spark.createDataFrame([(i, at(d), page(0, 1, 0)[1], "m") for i, own in seen.items()
                                 for d in own],
                                "listing_id long, fetched_at timestamp, url string, slug string")
    expected: dict[tuple, int] = {}
    for own in seen.values():
        ends = [e for b, e in looks if b > max(own)]
        key = (math.floor(max(own) - min(own)), math.ceil(min(ends) - min(own)) if ends else None)
        expected[key] = expected.get(key, 0) + 1
    found = {(r["low"], r["high"]): r["n"] for r in survival.stays(obs, pages).collect()}
    assert found == expected


def log_likelihood(left, low, high, n):
    return sum(k * math.log(left[a] - (left[b] if b < len(left) else 0))
               for a, b, k in zip(low, high, n))


@pytest.mark.parametrize("seed", range(12))
def test_shares_left_are_the_likeliest(seed):
    rng = np.random.default_rng(seed)
    days, many = int(rng.integers(1, 40)), int(rng.integers(1, 60))
    low = rng.integers(0, days, many)
    high = np.minimum(low + rng.integers(1, 12, many), days + 1)
    n = rng.integers(1, 10 ** int(rng.integers(1, 6)), many).astype(float)
    left = [1.0, *(1 - survival.likeliest_gone(low, high, n, days))]
    assert all(0 <= b <= a + 1e-12 for a, b in zip(left, left[1:]))
    # Dealing listings out over their possible days, very often, comes to the same.
    inside = (np.arange(1, days + 2) > low[:, None]) & (np.arange(1, days + 2) <= high[:, None])
    p = np.full(days + 1, 1 / (days + 1))
    for _ in range(20_000):
        p *= (n / (inside @ p)) @ inside / n.sum()
    assert log_likelihood(left, low, high, n) > n @ np.log(inside @ p) - 0.02


def test_survival_worked_by_hand(spark):
    """Of four listings seen on day 0, one is gone by day 1 and one by day 2; two stay."""
    rows, obs = [], []
    for day, listings in enumerate([(1, 2, 3, 4), (2, 3, 4), (3, 4)]):
        rows += [page(day, 1, day), page(day, 2, day, "no_results")]
        obs += [(i, at(day), page(0, 1, 0)[1], "m") for i in listings]
    pages = spark.createDataFrame(rows, "crawl_id long, url string, fetched_at timestamp, "
                                        "reason string")
    seen = spark.createDataFrame(obs, "listing_id long, fetched_at timestamp, url string, "
                                      "slug string")
    found = survival.listing_survival(seen, pages).orderBy("day").collect()
    assert [r["day"] for r in found] == [0, 1, 2]
    assert [r["share_left"] for r in found] == pytest.approx([1, 0.75, 0.5], abs=0.01)
    assert survival.listing_survival(seen.limit(0), pages).collect() == []


# ---------------------------------------------------------------- visit plans

def extracted(spark, visits):
    rows = [(crawl, url, at(day), "ok" if ids else "no_results",
             [f'{{"id": {i}}}' for i in ids] + ['{"id": "x"}'] * bool(ids))
            for crawl, url, day, ids in visits]
    return spark.createDataFrame(rows, "crawl_id long, url string, fetched_at timestamp, "
                                       "reason string, items array<string>")


def test_change_rates_are_the_likeliest(spark):
    rng = random.Random(4)
    visits, gaps = [], {}
    for url in range(30):
        day, ids = 0.0, [1, 2]
        own = gaps[f"https://h.example/{url}/"] = [(1.0, True), (1.0, False)]
        for crawl in range(rng.randrange(1, 12)):
            if crawl:
                step = rng.choice([0.0, 0.01, 0.5, 3.0, 40.0])
                changed = rng.random() < 0.4
                ids = [i + 1 for i in ids] if changed else ids[::-1] + ids[:1]
                day += step
                own += [(step, changed)] * (step > 0)
            visits.append((crawl, f"https://h.example/{url}/", day, ids))
    pages = extracted(spark, visits + visits[:20])  # stored twice
    found = recrawl.change_rates(recrawl.page_visits(pages)).collect()
    assert {r["url"] for r in found} == set(gaps)
    for row in found:
        own = gaps[row["url"]]

        def fit(rate):
            return sum(math.log(-math.expm1(-rate * t)) if c else -rate * t for t, c in own)
        rate = row["change_rate"]
        assert row["n_changes"] == sum(c for _, c in own) - 1
        assert fit(rate) >= max(fit(rate * 1.001), fit(rate * 0.999))


@pytest.mark.parametrize("rates,per_page", [
    ([0.1, 0.5, 0.5, 2, 9], 1.0), ([3.0], 1.0), ([0.01, 0.02, 400, 400], 0.5),
    ([1.0] + [1.5] * 40, 0.02), ([1e-4, 1e3], 1.0)])
def test_visits_are_shared_out_best(spark, rates, per_page):
    rows = [(f"u{i}", host, float(r)) for host in ("a", None) for i, r in enumerate(rates)]
    found = recrawl.share_visits(
        spark.createDataFrame(rows, "url string, host string, change_rate double"), per_page)
    own = sorted((r["change_rate"], r["visits_per_day"]) for r in found.collect()
                 if r["host"] is None)
    visits = [v for _, v in own]
    assert len(own) == len(rates) and min(visits) >= 0
    assert sum(visits) == pytest.approx(per_page * len(rates), rel=1e-9)

    def fresh(rate, v):
        return -v / rate * math.expm1(-rate / v) if v > 0 else 0.0
    total = sum(fresh(r, v) for r, v in own)
    for i, (r, v) in enumerate(own):  # no visit does more good elsewhere
        for j, (other, w) in enumerate(own):
            for moved in (v, v / 10, v / 1000):
                if i != j and moved > 0:
                    now = (total - fresh(r, v) - fresh(other, w)
                           + fresh(r, v - moved) + fresh(other, w + moved))
                    assert now <= total + 1e-9
    equal = {}
    for r, v in own:
        assert equal.setdefault(r, v) == v


def test_recrawl_plan_of_odd_pages(spark):
    odd = [(1, "no host", 0, []), (1, "https://h.example/a/", 0, [5]),
           (2, "https://h.example/a/", 0, [6])]
    found = {r["url"]: r for r in recrawl.recrawl_plan(extracted(spark, odd)).collect()}
    assert found["no host"]["host"] is None and found["no host"]["visits_per_day"] == 1
    row = found["https://h.example/a/"]
    assert (row["n_visits"], row["n_changes"]) == (2, 0)
    assert row["change_rate"] == pytest.approx(math.log(2))
    assert recrawl.recrawl_plan(extracted(spark, odd).limit(0)).collect() == []
