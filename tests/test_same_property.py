"""The same properties on two sites, with addresses and figures made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from hearth.operators.same_property import same_properties

SHORT = {"Street": "St.", "Avenue": "Ave", "Court": "Ct", "Road": "Rd"}
COLUMNS = ("url string, listing_id long, fetched_at timestamp, pos int, street string, zip string, "
           "beds int, baths int, area int, lat double, lng double, price_usd long")


def _listing(host, number, at, *facts):
    return f"https://{host}.example/m/", number, dt.datetime(2026, 1, at), 0, *facts


def test_the_same_property_is_found_under_another_spelling(spark):
    rng = random.Random(4)
    names = ["Chapel", "Quarry", "Meadowlark", "Old Summit", "Foxrun", "Harbour View", "Église"]
    rows, same = [], set()
    for i in range(400):
        name, kind = rng.choice(names), rng.choice(list(SHORT))
        # Few house numbers and ZIP codes, so that many properties share both.
        house, code = rng.randrange(1, 40), f"{rng.randrange(10):05}"
        beds, baths, area = rng.randrange(1, 6), rng.randrange(1, 4), rng.randrange(600, 5000)
        lat, lng, price = 40 + rng.random(), -100 + rng.random(), rng.randrange(100, 900) * 1000
        rows.append(_listing("a", i, 2, f"{house} {name} {kind}", code, beds, baths, area, lat,
                             lng, price))
        if i % 2:
            wrong_zip = i % 20 == 1
            rows.append(_listing("b", 5000 - i, 3, f"{house} {name.upper()} {SHORT[kind]}",
                                 None if wrong_zip else code, beds, None if i % 3 else baths,
                                 area + 5, lat, lng, round(price * 1.02)))
            same.add((i, 5000 - i))
    rows += [_listing("a", 900, 1, *[None] * 8), _listing("b", 901, 1, *[None] * 8), rows[0]]
    obs = spark.createDataFrame(rows, COLUMNS)
    found = {(r.listing_id, r.other_listing_id) for r in same_properties(obs).collect()}
    assert len(found & same) >= 0.97 * len(same)
    assert len(found - same) <= 0.03 * len(found)
    assert same_properties(obs.limit(0)).collect() == []
