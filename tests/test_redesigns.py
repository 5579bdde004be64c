"""Change days found in outcome counts made up for the test."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pytest

from hearth.operators.redesigns import best_periods, misfit, site_redesigns


@pytest.mark.parametrize("price", [0.5, 3.0, 50.0])
def test_no_other_periods_explain_the_counts_better(price):
    rng = np.random.default_rng(5)
    for _ in range(20):
        counts = rng.poisson(rng.choice([0.2, 3, 9], (8, 3))).astype(float)

        def total(starts):
            edges = [*starts, len(counts)]
            return sum(misfit(counts[a:b].sum(0)) for a, b in zip(edges, edges[1:])) \
                + price * (len(starts) - 1)
        every = [(0, *cuts) for n in range(8) for cuts in itertools.combinations(range(1, 8), n)]
        assert total(best_periods(counts, price)) == pytest.approx(min(map(total, every)))


def test_planted_change_days_are_found(spark):
    """Host a moves its results into cards on day 20 and breaks its JSON on day 31, each
    time for most pages; host b always has a few bad pages; c has one day only."""
    def outcome(host, day, number):
        if host == "a" and 20 <= day < 31 and number % 10:
            return "cards", "cards"
        if host == "a" and day >= 31 and number % 8:
            return None, "unparseable"
        return (None, "missing") if (number + day) % 9 == 0 else ("json", "ok")

    rows = [(day, f"https://{host}.example/m/{number}_p",
             dt.datetime(2026, 1, 1) + dt.timedelta(days=day), 200, *outcome(host, day, number))
            for host, last in (("a", 45), ("b", 45), ("c", 1)) for day in range(last)
            if day % 7 != 3 for number in range(20)]
    down = [(day, "https://b.example/m/", dt.datetime(2026, 1, 9, day % 24), 503, None, "missing")
            for day in range(99)]
    pages = spark.createDataFrame(rows + rows[:200] + down, "crawl_id long, url string, "
                                  "fetched_at timestamp, http_status int, route string, "
                                  "reason string")
    found = {(r.host[0], (r.day - dt.date(2026, 1, 1)).days): r for r in
             site_redesigns(pages).collect()}
    # Nothing was fetched on day 31, as on each seventh day.
    assert set(found) == {("a", 20), ("a", 32)}
    first, second = found["a", 20], found["a", 32]
    assert (first.route, first.share_before, first.since) == ("cards", 0, dt.date(2026, 1, 1))
    assert first.share_after == pytest.approx(0.9)
    assert (second.route, second.pages_before) == ("cards", first.pages_after)
    assert site_redesigns(pages.limit(0)).collect() == []
