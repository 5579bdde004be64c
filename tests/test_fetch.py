"""Paced fetching through a fake transport and an injected sleep."""

from __future__ import annotations

import datetime as dt

from hearth.sources.fetch import Response, fetch_pages

SCHEMA = "crawl_id long, seed_ord int, page_num int, url string, delay_s double"


def _fake_transport(request):
    # Made-up responses for the test: page 2 of crawl 1 raises, host b.example answers 403.
    if request["crawl_id"] == 1 and request["page_num"] == 2:
        raise ConnectionError("connection reset")
    status = 403 if "b.example" in request["url"] else 200
    return Response(status, f"<html>{request['url']}</html>",
                    dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc))


def test_order_pacing_and_errors(spark):
    rows = [(1, 0, 3, "https://a.example/x/3_p", 5.0), (1, 0, 1, "https://a.example/x/", 5.0),
            (1, 0, 2, "https://a.example/x/2_p", 5.0), (2, 0, 1, "https://b.example/y/", 2.5),
            (3, 0, 1, "https://c.example/z/", 1.0)]
    requests = spark.createDataFrame(rows, SCHEMA)
    waits = spark.sparkContext.accumulator(0.0)
    calls = spark.sparkContext.accumulator(0)

    def sleep(seconds):
        waits.add(seconds)
        calls.add(1)

    out = {(r["crawl_id"], r["page_num"]): r
           for r in fetch_pages(requests, _fake_transport, sleep=sleep, partitions=2).collect()}
    assert len(out) == 5
    # Three pages of crawl 1 on one host: two waits of 5 s; single-page crawls never wait.
    assert calls.value == 2 and waits.value == 10.0
    assert out[(1, 2)]["fetch_error"] == "connection reset" and out[(1, 2)]["html"] is None
    assert out[(1, 1)]["http_status"] == 200 and out[(1, 3)]["fetch_error"] is None
    assert out[(2, 1)]["http_status"] == 403 and out[(2, 1)]["html"].startswith("<html>")
    assert out[(1, 1)]["host"] == "a.example"
    assert out[(1, 1)]["fetched_at"] == dt.datetime(2026, 1, 1)


def test_requests_run_in_page_order(spark):
    rows = [(1, 0, p, f"https://a.example/x/{p}_p", 0.0) for p in (10, 2, 7)]
    # The transport runs in a Python worker, so the order is read from the output rows.
    out = fetch_pages(spark.createDataFrame(rows, SCHEMA), lambda r: Response(200, str(r["page_num"])),
                      sleep=lambda s: None, partitions=1)
    assert [r["html"] for r in out.collect()] == ["2", "7", "10"]


def test_fetched_times_survive_a_non_utc_session(spark):
    rows = [(1, 0, 1, "https://a.example/x/", 0.0)]
    requests = spark.createDataFrame(rows, SCHEMA)
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        out = fetch_pages(requests, _fake_transport, sleep=lambda s: None, partitions=1)
        got = out.selectExpr("unix_micros(fetched_at) AS us").first()["us"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    want = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc).timestamp() * 1_000_000
    assert got == want
