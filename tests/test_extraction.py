"""Extraction jobs against the brute-force extractor, on every stored row."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from hearth.plans import jobs
from tests import brute
from tests.helpers import norm

FOLDERS = ["sf0.01", "odd"]


def _dir(folder):
    from tests.conftest import data_root
    return f"{data_root()}/{folder}"


def _key(row):
    return (row["crawl_id"], row["url"], norm(row["fetched_at"]))


@pytest.mark.parametrize("folder", FOLDERS)
def test_embedded_json_and_parse_status(spark, folder):
    d = _dir(folder)
    pages = brute.read(d, "search_pages")
    want_text = Counter((r.crawl_id, r.url, norm(r.fetched_at), brute.embedded_text(r.html))
                        for r in pages.itertuples())
    got_text = Counter((*_key(r), r["json_text"]) for r in jobs.embedded_json(spark, d).collect())
    assert got_text == want_text

    def status(text):
        if text is None:
            return "no_json"
        try:
            json.loads(text)
            return "ok"
        except ValueError:
            return "bad_json"
    want = Counter((r.crawl_id, r.url, norm(r.fetched_at), status(brute.embedded_text(r.html)))
                   for r in pages.itertuples())
    got = Counter((*_key(r), r["parse_status"]) for r in jobs.parse_status(spark, d).collect())
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_find_results_and_select_cards(spark, folder):
    d = _dir(folder)
    pages = brute.read(d, "search_pages")
    want = Counter()
    want_cards = Counter()
    for r in pages.itertuples():
        reason, items = brute.search(brute.embedded_text(r.html))
        want[(r.crawl_id, r.url, norm(r.fetched_at), reason,
              json.dumps(items if reason == "ok" else []))] += 1
        cards = brute.cards(r.html)
        want_cards[(r.crawl_id, r.url, norm(r.fetched_at), tuple(cards), len(cards))] += 1
    got = Counter((*_key(r), r["reason"], json.dumps([json.loads(i) for i in r["items"]]))
                  for r in jobs.find_results(spark, d).collect())
    assert got == want
    got_cards = Counter((*_key(r), tuple(r["cards"]), r["n_cards"])
                        for r in jobs.select_cards(spark, d).collect())
    assert got_cards == want_cards


@pytest.mark.parametrize("folder", FOLDERS)
def test_extract_pages_and_flatten(spark, folder):
    d = _dir(folder)
    ex = brute.extracted(d)
    want = Counter((r.crawl_id, r.url, norm(r.fetched_at), r.http_status, r.route, r.reason,
                    json.dumps(r.items), r.n_items) for r in ex.itertuples())
    got = Counter((*_key(r), r["http_status"], r["route"], r["reason"],
                   json.dumps([json.loads(i) for i in r["items"]]), r["n_items"])
                  for r in jobs.extract_pages(spark, d).collect())
    assert got == want
    flat = brute.flattened(ex)
    want_flat = Counter((r.crawl_id, r.url, norm(r.fetched_at), r.route, r.reason, r.pos,
                         json.dumps(r.item)) for r in flat.itertuples())
    got_flat = Counter((*_key(r), r["route"], r["reason"], r["pos"],
                        json.dumps(json.loads(r["payload"])))
                       for r in jobs.flatten_listings(spark, d).collect())
    assert got_flat == want_flat


@pytest.mark.parametrize("folder", FOLDERS)
def test_page_reports(spark, folder):
    d = _dir(folder)
    ex = brute.extracted(d, distinct=True)
    want_pc = Counter((r.crawl_id, r.url, norm(r.fetched_at), r.route, r.reason, r.n_items)
                      for r in ex.itertuples())
    got_pc = Counter((*_key(r), r["route"], r["reason"], r["listing_count"])
                     for r in jobs.page_counts(spark, d).collect())
    assert got_pc == want_pc

    pages = brute.read(d, "search_pages")
    per_crawl = {c: 0 for c in pages.crawl_id.unique()}
    for r in ex.itertuples():
        per_crawl[r.crawl_id] += r.n_items
    got_cl = {r["crawl_id"]: r["listing_count"] for r in jobs.count_listings(spark, d).collect()}
    assert got_cl == per_crawl

    report = Counter()
    listings = Counter()
    for r in ex.itertuples():
        k = (brute.host(r.url), r.route, r.reason)
        report[k] += 1
        listings[k] += r.n_items
    got_rep = {(r["host"], r["route"], r["reason"]): (r["pages"], r["listings"])
               for r in jobs.extraction_report(spark, d).collect()}
    assert got_rep == {k: (report[k], listings[k]) for k in report}


@pytest.mark.parametrize("folder", FOLDERS)
def test_extract_archive_and_write_listings(spark, folder, scratch):
    d = _dir(folder)
    flat = brute.flattened(brute.extracted(d, distinct=True))
    want = Counter((r.crawl_id, r.url, norm(r.fetched_at), r.http_status, r.route, r.reason,
                    r.pos, json.dumps(r.item)) for r in flat.itertuples())
    got = Counter((*_key(r), r["http_status"], r["route"], r["reason"], r["pos"],
                   json.dumps(json.loads(r["payload"])))
                  for r in jobs.extract_archive(spark, d, out_dir=f"{scratch}/a").collect())
    assert got == want
    payloads = Counter(json.dumps(r.item) for r in flat.itertuples())
    written = jobs.write_listings(spark, d, out_dir=f"{scratch}/w")
    assert Counter(json.dumps(json.loads(r["payload"])) for r in written.collect()) == payloads
