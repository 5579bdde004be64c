"""Request-log operators on crafted logs."""

from __future__ import annotations

import datetime as dt
import random

from hearth import schemas
from hearth.operators.fetchlog import pacing_violations, request_gaps


def _log(spark, rows):
    data = [(crawl, url, "h.example", 1, 1, attempt, at, at + dt.timedelta(seconds=1), 200, None,
             100, ms) for crawl, url, attempt, at, ms in rows]
    return spark.createDataFrame(data, schemas.FETCH_LOG)


def test_gaps_across_hour_slices(spark):
    rng = random.Random(9)
    start = dt.datetime(2026, 1, 1, 0, 50)
    rows, t = [], start
    for i in range(60):
        # Mostly paced 5 s apart; one 2-hour pause leaves an empty hour slice.
        t += dt.timedelta(seconds=7200 if i == 30 else rng.choice([3, 5, 6]),
                          microseconds=rng.randrange(1000))
        rows.append((1, f"https://h.example/x/{i}_p", 1, t, rng.randrange(100, 900)))
    rows.append((1, "https://h.example/x/retry", 2, start, 10))       # a retry: ignored
    rows.append((2, "https://h.example/y/", 1, start, 10))            # another crawl's first
    log = _log(spark, rows + rows[:3])                                 # shipped twice
    got = {r["url"]: (r["prev_url"], r["idle_s"]) for r in request_gaps(log).collect()}
    first = sorted((r for r in rows if r[0] == 1 and r[2] == 1), key=lambda r: (r[3], r[1]))
    want = {first[0][1]: (None, None)}
    for prev, cur in zip(first, first[1:]):
        us = (cur[3] - prev[3]) // dt.timedelta(microseconds=1) - prev[4] * 1000
        want[cur[1]] = (prev[1], us / 1e6)
    want["https://h.example/y/"] = (None, None)
    assert got == want

    runs = spark.createDataFrame([(1, start, "https://h.example", [0], 2, 5.0, "manual")],
                                 schemas.CRAWL_RUNS)
    short = {r["url"] for r in pacing_violations(log, runs).collect()}
    assert short == {u for u, (p, idle) in want.items() if idle is not None and idle < 5.0}
