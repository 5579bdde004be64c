"""Crawling as a stream: pace, stops and completed crawls, on tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import time

import pytest

from hearth import schemas
from hearth.plans import crawls
from hearth.sources.fetch import Response
from hearth.streaming import crawl as C

DAY = dt.datetime(2026, 3, 1)


def page(*ids: int) -> str:
    return ('<script id="__NEXT_DATA__" type="application/json">'
            + json.dumps({"listResults": [{"id": i} for i in ids]}) + "</script>")


@pytest.fixture()
def data_dir(spark, scratch) -> str:
    """Two crawls of one site and one of another, the first stopped after its first page."""
    def url(site, place, n):
        return f"https://{site}.example/{place}%2C+XX/" + ("" if n == 1 else f"{n}_p")

    rows = {
        "markets": [(0, "One", "XX", "Aby"), (1, "Two", "XX", "Bex")],
        "crawl_runs": [(1, DAY, "https://a.example", [0, 1], 2, 3.0, "manual"),
                       (2, DAY, "https://a.example", [0, 0], 1, 2.0, "manual"),
                       (3, DAY, "https://b.example", [1], 2, 5.0, "manual")],
        "search_pages": [
            (1, url("a", "Aby", 1), DAY, 200, page(7, 8)),
            (1, url("a", "Aby", 1), DAY + dt.timedelta(hours=1), 403, "no"),
            (1, url("a", "Aby", 2), DAY, 200, None), (2, url("a", "Aby", 1), DAY, 500, "down"),
            (3, url("b", "Bex", 1), DAY, 200, page()), (3, url("b", "Bex", 1), DAY, 200, page())],
        "site_responses": [
            (1, url("a", "Aby", 1), 200, None, page(99)), (1, url("a", "Aby", 2), 200, None, page(1)),
            (1, url("a", "Bex", 1), 403, None, "<p>no</p>"), (1, url("a", "Bex", 2), None, "timeout", None),
            (2, url("a", "Aby", 1), 200, None, page(1, 2, 3)),
            (2, url("a", "Aby", 1), 200, None, page(1, 2, 3))]}
    for name, table in rows.items():
        spark.createDataFrame(table, schemas.TABLES[name]).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def requested(spark, data_dir, asked: list, stop_at: int | None = None) -> C.Fetch:
    """Recorded answers, noting what is asked for; fails at the ``stop_at``-th batch."""
    answers = crawls._recorded(spark, data_dir)

    def fetch(requests):
        if len(asked) == stop_at:
            raise RuntimeError("stopped")
        asked.append([(r["crawl_id"], r["url"]) for r in requests.collect()])
        return answers(requests)
    return fetch


EXPECTED = {(1, 0, 1, "stored", 200, "json", "ok", 2), (1, 0, 2, "fetched", 200, "json", "ok", 1),
            (1, 1, 1, "fetched", 403, "cards", "no_json", 0),
            (1, 1, 2, "failed", None, "cards", "no_page", 0),
            (2, 0, 1, "fetched", 200, "json", "ok", 3), (2, 1, 1, "fetched", 200, "json", "ok", 3),
            (3, 0, 1, "stored", 200, "cards", "no_results", 0),
            (3, 0, 2, "failed", None, "cards", "no_page", 0)}


def outcomes(df):
    return {(r["crawl_id"], r["seed_ord"], r["page_num"], r["source"], r["http_status"], r["route"],
             r["reason"], r["n_items"]) for r in df.collect()}


def test_complete_crawls_fetches_what_is_missing(spark, data_dir):
    asked: list = []
    out = f"{data_dir}/out"
    found = crawls.complete_crawls(spark, data_dir, f"{data_dir}/archive",
                                   requested(spark, data_dir, asked), out)
    assert found.count() == len(EXPECTED) and outcomes(found) == EXPECTED
    assert len({r for batch in asked for r in batch}) == sum(map(len, asked)) == 5
    ids = [json.loads(r["payload"])["id"] for r in spark.read.parquet(f"{out}/listings").collect()]
    assert sorted(ids) == [1, 1, 1, 2, 2, 3, 3, 7, 8]


def test_a_stopped_completion_asks_for_no_done_page_again(spark, data_dir, monkeypatch):
    monkeypatch.setattr(crawls, "FILE_REQUESTS", 1)
    monkeypatch.setattr(crawls, "FILES_PER_BATCH", 1)
    archive, first, second = f"{data_dir}/archive", [], []
    with pytest.raises(Exception, match="stopped"):
        crawls.complete_crawls(spark, data_dir, archive, requested(spark, data_dir, first, 2))
    done = {r for batch in first for r in batch}
    assert len(done) == 2
    found = crawls.complete_crawls(spark, data_dir, archive, requested(spark, data_dir, second))
    again = {r for batch in second for r in batch} & done
    assert all("Bex" in url for _, url in again)  # only those that got no good answer
    assert {r[:3] + r[4:] for r in outcomes(found)} == {r[:3] + r[4:] for r in EXPECTED}


def test_the_stream_goes_on_where_it_stopped(spark, data_dir, monkeypatch):
    monkeypatch.setattr(crawls, "FILE_REQUESTS", 2)
    requests = crawls._requests(spark, data_dir)
    landing, out, asked = f"{data_dir}/requests", f"{data_dir}/crawl", []
    requests.sort(*C.ORDER).write.option("maxRecordsPerFile", 2).parquet(landing)
    with pytest.raises(Exception, match="stopped"):
        C.crawl_available(spark, landing, out, requested(spark, data_dir, asked, 2), 1)
    pages = C.crawl_available(spark, landing, out, requested(spark, data_dir, asked), 1)
    assert sum(map(len, asked)) == pages.count() == requests.count() == 8
    # The pace is kept over the stop too.
    waits = sorted((r["crawl_id"], r["waited_s"]) for r in pages.collect())
    assert waits == [(1, 0.0), (1, 3.0), (1, 3.0), (1, 3.0), (2, 0.0), (2, 2.0), (3, 0.0), (3, 5.0)]


def test_live_requests_wait_for_their_timers(spark, scratch):
    rows = [(crawl, 0, 0, n, f"https://{crawl}.example/{n}", 1.5) for crawl in (1, 2) for n in (1, 2, 3)]
    spark.createDataFrame(rows, C.REQUEST).coalesce(1).write.parquet(f"{scratch}/requests")
    query = C.start_crawl(spark, f"{scratch}/requests", scratch,
                          C.through(lambda request: Response(200, request["url"])),
                          processingTime="200 milliseconds")
    try:
        until = time.time() + 90
        found = []
        while len(found) < len(rows) and time.time() < until and query.isActive:
            time.sleep(1)
            try:
                found = C.read_pages(spark, scratch).collect()
            except Exception:  # nothing is stored yet
                continue
    finally:
        query.stop()
    assert sorted(r["html"] for r in found) == sorted(r[4] for r in rows)
    for crawl in (1, 2):
        sent = sorted(r["fetched_at"] for r in found if r["crawl_id"] == crawl)
        assert all((b - a).total_seconds() >= 1.5 for a, b in zip(sent, sent[1:]))
        assert all(r["waited_s"] >= 1.5 for r in found if r["crawl_id"] == crawl and r["page_num"] > 1)
