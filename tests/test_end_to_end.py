"""End-to-end jobs against brute force built from the frontier and archive."""

from __future__ import annotations

import datetime as dt
import gzip
import json
from collections import Counter, defaultdict

import pytest

from hearth import schemas
from hearth.functions.jsonsearch import find_first, format_path
from hearth.operators.frontier import build_frontier
from hearth.plans import jobs
from tests import brute
from tests.helpers import norm

FOLDERS = ["sf0.01", "odd"]


def _dir(folder):
    from tests.conftest import data_root
    return f"{data_root()}/{folder}"


def _lookup(spark, d):
    """Frontier rows (from the job, itself checked against SQL) with brute extraction."""
    rows = []
    for r in jobs.lookup_pages(spark, d).collect():
        route, reason, items = brute.extract(r["html"])
        rows.append((r, route, reason, items))
    return rows


@pytest.mark.parametrize("folder", FOLDERS)
def test_collect_listings_and_arrays(spark, folder, scratch):
    d = _dir(folder)
    looked = _lookup(spark, d)
    want = Counter()
    arrays = defaultdict(list)
    for r, route, reason, items in sorted(looked, key=lambda x: (x[0]["crawl_id"],
                                                                  x[0]["seed_ord"],
                                                                  x[0]["page_num"])):
        for pos, item in enumerate(items):
            want[(r["crawl_id"], r["seed_ord"], r["seed_idx"], r["page_num"], r["url"], route,
                  reason, pos, json.dumps(item))] += 1
            arrays[(r["crawl_id"], r["seed_ord"], r["seed_idx"])].append(item)
    got = Counter((r["crawl_id"], r["seed_ord"], r["seed_idx"], r["page_num"], r["url"],
                   r["route"], r["reason"], r["pos"], json.dumps(json.loads(r["payload"])))
                  for r in jobs.collect_listings(spark, d, out_dir=f"{scratch}/c").collect())
    assert got == want
    written = spark.read.text(f"{scratch}/c/listings").count()
    assert written == sum(want.values())
    got_arrays = {(r["crawl_id"], r["seed_ord"], r["seed_idx"]):
                  (r["listing_count"], json.loads(r["listings_json"]))
                  for r in jobs.to_json_arrays(spark, d, out_dir=f"{scratch}/a").collect()}
    assert got_arrays == {k: (len(v), v) for k, v in arrays.items()}
    files = spark.read.text(f"{scratch}/a/arrays")
    assert files.count() == len(arrays)


@pytest.mark.parametrize("folder", FOLDERS)
def test_fetch_until_empty_and_coverage(spark, folder):
    d = _dir(folder)
    looked = _lookup(spark, d)
    by_entry = defaultdict(list)
    for r, _, _, items in looked:
        by_entry[(r["crawl_id"], r["seed_ord"])].append((r["page_num"], r, len(items)))
    want = Counter()
    for entry, pages in by_entry.items():
        for page_num, r, n in sorted(pages, key=lambda p: p[0]):
            want[(r["crawl_id"], r["seed_ord"], r["seed_idx"], page_num, r["url"], n)] += 1
            if n == 0:
                break
    got = Counter((r["crawl_id"], r["seed_ord"], r["seed_idx"], r["page_num"], r["url"],
                   r["n_items"]) for r in jobs.fetch_until_empty(spark, d).collect())
    assert got == want

    log = brute.read(d, "fetch_log")
    pages = brute.read(d, "search_pages")
    attempted = set(zip(log.crawl_id, log.url))
    ok = pages[(pages.http_status == 200) & pages.html.notna()]
    stored = set(zip(ok.crawl_id, ok.url))
    urls = defaultdict(set)
    listings = Counter()
    for r, _, _, items in looked:
        urls[r["crawl_id"]].add(r["url"])
        listings[r["crawl_id"]] += len(items)
    want_cov = {}
    for c in brute.read(d, "crawl_runs").crawl_id:
        u = urls.get(c, set())
        want_cov[c] = (len(u), sum((c, x) in attempted for x in u),
                       sum((c, x) in stored for x in u), listings.get(c, 0))
    got_cov = {r["crawl_id"]: (r["frontier_urls"], r["attempted_urls"], r["stored_urls"],
                               r["listings"]) for r in jobs.crawl_coverage(spark, d).collect()}
    assert got_cov == want_cov


@pytest.mark.parametrize("folder", FOLDERS)
def test_single_market_run(spark, folder, scratch):
    d = _dir(folder)
    markets = brute.read(d, "markets")
    m = markets[markets.seed_idx == 20].iloc[0]
    from urllib.parse import quote_plus
    slug = quote_plus(f"{m.capital}, {m.abbreviation}")
    pages = brute.read(d, "search_pages")
    ok = pages[(pages.http_status == 200) & pages.html.notna()]
    items = []
    for url in (f"https://homes.example.com/{slug}/", f"https://homes.example.com/{slug}/2_p"):
        rows = ok[ok.url == url].sort_values("fetched_at")
        if len(rows):
            items += brute.extract(rows.iloc[-1].html)[2]
    out = jobs.single_market_run(spark, d, out_dir=scratch).collect()
    assert len(out) == 1
    assert out[0]["listing_count"] == len(items)
    assert json.loads(out[0]["listings_json"]) == items
    with open(f"{scratch}/listings.json".removeprefix("file:")) as fh:
        assert json.loads(fh.read()) == items
    # A second run replaces the file.
    jobs.single_market_run(spark, d, out_dir=scratch)
    with open(f"{scratch}/listings.json".removeprefix("file:")) as fh:
        assert json.loads(fh.read()) == items


@pytest.mark.parametrize("folder", FOLDERS)
def test_page_level_reports(spark, folder, scratch):
    d = _dir(folder)
    ex = brute.extracted(d, distinct=True)
    depth = defaultdict(lambda: [set(), 0, None])
    fallback = defaultdict(lambda: [0, 0])
    issues = Counter()
    for r in ex.itertuples():
        k = (r.crawl_id, brute.slug(r.url))
        p = brute.page_num(r.url)
        if p is not None:
            depth[k][0].add(p)
        if r.route == "json" and p is not None:
            depth[k][1] = max(depth[k][1], p)
        if r.http_status == 200 and r.reason == "no_results" and p is not None:
            depth[k][2] = p if depth[k][2] is None else min(depth[k][2], p)
        if r.http_status == 200:
            f = fallback[(brute.host(r.url), r.fetched_at.date())]
            f[0] += 1
            f[1] += r.route == "cards"
        issue = ("missing_body" if r.reason == "no_page" else
                 f"http_{r.http_status}" if r.http_status != 200 else
                 r.reason if r.reason != "ok" else None)
        if issue:
            issues[(r.crawl_id, r.url, norm(r.fetched_at), r.http_status, issue)] += 1
    got = {(r["crawl_id"], r["slug"]): (r["pages_stored"], r["last_full_page"],
                                        r["first_empty_page"])
           for r in jobs.pagination_depth(spark, d).collect()}
    assert got == {k: (len(v[0]), v[1], v[2]) for k, v in depth.items()}
    got_fb = {(r["host"], r["day"]): (r["pages"], r["card_pages"], r["fallback_share"])
              for r in jobs.card_fallback_rate(spark, d).collect()}
    assert got_fb == {k: (v[0], v[1], v[1] / v[0]) for k, v in fallback.items()}
    got_q = Counter((r["crawl_id"], r["url"], norm(r["fetched_at"]), r["http_status"], r["issue"])
                    for r in jobs.validate_pages(spark, d, out_dir=scratch).collect())
    assert got_q == issues
    clean = spark.read.parquet(f"{scratch}/clean").count()
    assert clean + sum(issues.values()) == len(ex)


@pytest.mark.parametrize("folder", FOLDERS)
def test_payload_and_path_profiles(spark, folder):
    d = _dir(folder)
    ex = brute.extracted(d, distinct=True)
    objects = Counter()
    keys = Counter()
    for r in ex[ex.route == "json"].itertuples():
        for item in r.items:
            if isinstance(item, dict):
                h = brute.host(r.url)
                objects[h] += 1
                for k in item:
                    keys[(h, k)] += 1
    got = {(r["host"], r["field"]): (r["listings_with_key"], r["share"])
           for r in jobs.payload_key_profile(spark, d).collect()}
    assert got == {k: (n, n / objects[k[0]]) for k, n in keys.items()}
    paths = {(r["host"], r["path"]) for r in jobs.results_path_profile(spark, d).collect()}
    assert paths and all(p.endswith("listResults") for _, p in paths)
    total = sum(r["pages"] for r in jobs.results_path_profile(spark, d).collect())
    assert total == int((ex.reason == "ok").sum())


@pytest.mark.parametrize("folder", FOLDERS)
def test_results_paths_exact(spark, folder):
    d = _dir(folder)
    pages = brute.read(d, "search_pages").drop_duplicates(["crawl_id", "url", "fetched_at"])
    want = Counter()
    for r in pages.itertuples():
        text = brute.embedded_text(r.html)
        reason, _ = brute.search(text)
        if reason == "ok":
            want[(brute.host(r.url), r.fetched_at.date().isoformat(),
                  format_path(find_first(json.loads(text))[1]))] += 1
    got = Counter()
    for r in jobs.results_path_profile(spark, d).collect():
        got[(r["host"], r["day"].isoformat(), r["path"])] += r["pages"]
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_sample_strata_exact(spark, folder):
    d = _dir(folder)
    ex = brute.extracted(d, distinct=True)
    sizes = Counter((brute.host(r.url), r.reason) for r in ex.itertuples())
    truth = {(r.crawl_id, r.url, norm(r.fetched_at)): (brute.host(r.url), r.reason)
             for r in ex.itertuples()}
    sample = jobs.sample_pages_for_review(spark, d, k=7).collect()
    got = Counter((r["host"], r["reason"]) for r in sample)
    assert got == {s: min(7, n) for s, n in sizes.items()}
    for r in sample:
        assert truth[(r["crawl_id"], r["url"], norm(r["fetched_at"]))] == (r["host"], r["reason"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_latency_quantile_bounds(spark, folder):
    d = _dir(folder)
    log = brute.read(d, "fetch_log").drop_duplicates()
    log["day"] = log.requested_at.map(lambda t: t.date())
    got = {(r["host"], r["day"]): r for r in jobs.approx_latency_quantiles(spark, d).collect()}
    assert len(got) == log.groupby(["host", "day"]).ngroups
    for (h, day), g in log.groupby(["host", "day"]):
        values = [int(v) for v in g.elapsed_ms]
        n = len(values)
        r = got[(h, day)]
        assert r["attempts"] == n
        for q, col in ((0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")):
            v = r[col]
            assert sum(x < v for x in values) <= (q + 0.01) * n
            assert sum(x <= v for x in values) >= (q - 0.01) * n


def test_json_arrays_are_compressed_files_of_their_own(spark, scratch):
    # Two markets of one crawl, each with one made-up result page.
    page = ('<script id="__NEXT_DATA__" type="application/json">'
            '{"listResults":[{"id":%d,"text":"' + "garden " * 500 + '"}]}</script>')
    start = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
    base = "https://listings.example.com"
    tables = {"markets": [(0, "A", "AA", "Aton"), (1, "B", "BB", "Beton")],
              "crawl_runs": [(1, start, base, [0, 1], 1, 5.0, "manual")]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(f"{scratch}/{name}.parquet")
    urls = [r["url"] for r in build_frontier(
        *(spark.read.parquet(f"{scratch}/{t}.parquet") for t in ("crawl_runs", "markets")))
        .sort("seed_ord").collect()]
    spark.createDataFrame([(1, url, start, 200, page % i) for i, url in enumerate(urls)],
                          schemas.SEARCH_PAGES).write.parquet(f"{scratch}/search_pages.parquet")

    for codec in ({}, {"compression": None}):
        out = f"{scratch}/out-{len(codec)}"
        jobs.to_json_arrays(spark, scratch, out_dir=out, **codec)
        for folder in ("arrays", "collect/listings"):
            files = spark.read.format("binaryFile").option("recursiveFileLookup", "true") \
                .load(f"{out}/{folder}").where("length > 0").collect()
            unpack = bytes if codec else gzip.decompress
            texts = [t for t in (unpack(f["content"]).decode() for f in files) if t]
            found = [json.loads(line) for text in texts for line in text.splitlines()]
            if folder == "arrays":
                assert len(texts) == 2  # one file for each market
                found = [item for array in found for item in array]
            assert sorted(item["id"] for item in found) == [0, 1]
            assert all(f["path"].endswith(".txt" if codec else ".gz") for f in files)
