"""Listing analytics against pandas brute force over brute-force observations."""

from __future__ import annotations

import statistics
from collections import Counter, defaultdict

import pandas as pd
import pytest

from hearth.plans import jobs
from tests import brute
from tests.helpers import Rows, diff, norm

FOLDERS = ["sf0.01", "odd"]


def _dir(folder):
    from tests.conftest import data_root
    return f"{data_root()}/{folder}"


def _rows(df: pd.DataFrame, cols):
    return Rows(tuple(norm(v) for v in row) for row in df[cols].itertuples(index=False))


def _spark(df, cols):
    return Rows(tuple(norm(r[c]) for c in cols) for r in df.collect())


@pytest.fixture(scope="module", params=FOLDERS)
def case(request):
    d = _dir(request.param)
    return d, brute.observations(d), brute.listing_fields(d)


def test_listing_fields(spark, case):
    d, _, fields = case
    cols = ["crawl_id", "url", "fetched_at", "pos", "slug", "listing_id", "price_usd", "beds",
            "baths", "area", "status", "street", "city", "state", "zip", "lat", "lng"]
    got = _spark(jobs.listing_fields(spark, d), cols)
    want = _rows(fields, cols)
    assert got == want, diff(got, want)


def test_distinct_and_duplicate_listings(spark, case):
    d, obs, _ = case
    g = obs.groupby(["crawl_id", "slug"]).agg(listing_rows=("listing_id", "size"),
                                              distinct_listings=("listing_id", "nunique"))
    g["repeats"] = g.listing_rows - g.distinct_listings
    want = _rows(g.reset_index(), ["crawl_id", "slug", "listing_rows", "distinct_listings",
                                   "repeats"])
    assert _spark(jobs.distinct_listings_per_crawl(spark, d),
                  ["crawl_id", "slug", "listing_rows", "distinct_listings", "repeats"]) == want
    dup = defaultdict(list)
    for r in obs.itertuples():
        dup[(r.crawl_id, r.slug, r.listing_id)].append(brute.page_num(r.url))
    want_dup = Counter((k[0], k[1], k[2], len(v), tuple(sorted({p for p in v if p is not None})))
                       for k, v in dup.items() if len(v) > 1)
    got_dup = _spark(jobs.duplicate_listings_in_crawl(spark, d),
                     ["crawl_id", "slug", "listing_id", "occurrences", "pages"])
    assert got_dup == want_dup


def test_latest_observation_reports(spark, case):
    d, obs, _ = case
    last = brute.latest(obs, ["slug", "listing_id"])
    mix = last.assign(status=last.status.astype(object)).groupby(
        ["slug", "status"], dropna=False).size().reset_index(name="n_listings")
    assert _spark(jobs.listing_status_mix(spark, d), ["slug", "status", "n_listings"]) == \
        _rows(mix, ["slug", "status", "n_listings"])

    usable = last[last.price_usd.notna() & last.area.notna()]
    usable = usable[usable.area.astype(float) > 0]
    ppa = usable.assign(r=usable.price_usd.astype(float) / usable.area.astype(float)) \
        .groupby("slug").agg(n_listings=("r", "size"), avg_price_per_area=("r", "mean"))
    assert _spark(jobs.price_per_area(spark, d), ["slug", "n_listings", "avg_price_per_area"]) == \
        _rows(ppa.reset_index(), ["slug", "n_listings", "avg_price_per_area"])

    located = obs[obs.lat.notna() & obs.lng.notna()]
    box = brute.latest(located, ["slug", "listing_id"])
    box = box.assign(lat=box.lat.astype(float), lng=box.lng.astype(float)).groupby("slug").agg(
        n_listings=("lat", "size"), min_lat=("lat", "min"), max_lat=("lat", "max"),
        min_lng=("lng", "min"), max_lng=("lng", "max"), avg_lat=("lat", "mean"),
        avg_lng=("lng", "mean")).reset_index()
    cols = ["slug", "n_listings", "min_lat", "max_lat", "min_lng", "max_lng", "avg_lat", "avg_lng"]
    assert _spark(jobs.listing_geo_bbox(spark, d), cols) == _rows(box, cols)


def test_market_price_stats(spark, case):
    d, obs, _ = case
    priced = obs[obs.price_usd.notna()].copy()
    priced["month"] = priced.fetched_at.map(lambda t: t.date().replace(day=1))
    last = brute.latest(priced, ["slug", "month", "listing_id"])
    rows = []
    for (s, m), g in last.groupby(["slug", "month"]):
        p = [int(x) for x in g.price_usd]
        rows.append({"slug": s, "month": m, "n_listings": len(p), "min_price": min(p),
                     "max_price": max(p), "avg_price": sum(p) / len(p),
                     "median_price": float(statistics.median(p))})
    cols = ["slug", "month", "n_listings", "min_price", "max_price", "avg_price", "median_price"]
    assert _spark(jobs.market_price_stats(spark, d), cols) == _rows(pd.DataFrame(rows), cols)


def test_price_changes_and_new_listings(spark, case):
    d, obs, _ = case
    rows = []
    priced = obs[obs.price_usd.notna()].sort_values(["fetched_at", "url", "pos"])
    for lid, g in priced.groupby("listing_id"):
        prev = None
        for r in g.itertuples():
            if prev is not None and r.price_usd != prev:
                rows.append({"listing_id": lid, "changed_at": r.fetched_at, "old_price": prev,
                             "new_price": r.price_usd,
                             "pct_change": None if prev == 0 else (r.price_usd - prev) / prev})
            prev = r.price_usd
    cols = ["listing_id", "changed_at", "old_price", "new_price", "pct_change"]
    want = _rows(pd.DataFrame(rows, columns=cols), cols)
    assert _spark(jobs.price_changes(spark, d), cols) == want

    first = brute.earliest(obs, ["listing_id"])
    first = first.assign(day=first.fetched_at.map(lambda t: t.date()))
    new = first.groupby(["slug", "day"]).size().reset_index(name="n_new")
    assert _spark(jobs.new_listings_per_day(spark, d), ["slug", "day", "n_new"]) == \
        _rows(new, ["slug", "day", "n_new"])
    assert new.n_new.sum() == obs.listing_id.nunique()


def test_market_rankings(spark, case):
    d, obs, _ = case
    per = obs.groupby("slug").listing_id.nunique().reset_index(name="n_listings")
    per = per.sort_values(["n_listings", "slug"], ascending=[False, True]).head(10)
    per["rank"] = range(1, len(per) + 1)
    assert _spark(jobs.top_markets_by_listings(spark, d), ["rank", "slug", "n_listings"]) == \
        _rows(per, ["rank", "slug", "n_listings"])
    exact = dict(obs.groupby("slug").listing_id.nunique())
    est = {r["slug"]: r["est_listings"]
           for r in jobs.approx_distinct_listings_per_market(spark, d).collect()}
    assert set(est) == set(exact)
    for s, n in exact.items():
        assert abs(est[s] - n) <= (5 if n < 100 else 0.05 * n)


def test_approx_price_quantiles(spark, case):
    d, obs, _ = case
    last = brute.latest(obs[obs.price_usd.notna()], ["slug", "listing_id"])
    got = {r["slug"]: r for r in jobs.approx_price_quantiles(spark, d).collect()}
    assert set(got) == set(last.slug)
    for s, g in last.groupby("slug"):
        values = [int(v) for v in g.price_usd]
        n = len(values)
        assert got[s]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            v = got[s][col]
            assert sum(x < v for x in values) <= (q + 0.01) * n
            assert sum(x <= v for x in values) >= (q - 0.01) * n


def test_listing_changes(spark, case):
    d, obs, _ = case
    runs = brute.read(d, "crawl_runs").set_index("crawl_id").started_at.to_dict()
    snaps = defaultdict(lambda: defaultdict(set))
    for r in obs.itertuples():
        snaps[(brute.host(r.url), r.slug)][r.crawl_id].add(r.listing_id)
    want = Counter()
    for (h, s), by_crawl in snaps.items():
        order = sorted(by_crawl, key=lambda c: (runs.get(c) is not None, runs.get(c), c))
        for prev, cur in zip(order, order[1:]):
            for lid in by_crawl[cur] - by_crawl[prev]:
                want[(h, s, cur, prev, lid, "added")] += 1
            for lid in by_crawl[prev] - by_crawl[cur]:
                want[(h, s, cur, prev, lid, "removed")] += 1
    cols = ["host", "slug", "crawl_id", "prev_crawl_id", "listing_id", "change"]
    assert _spark(jobs.listing_changes(spark, d), cols) == want


def test_listing_entity_groups(spark, case):
    d, obs, _ = case
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    by_key = {}
    for r in obs.itertuples():
        find(r.listing_id)
        if r.street is not None and r.zip is not None:
            k = (" ".join(r.street.lower().split()), r.zip)
            if k in by_key:
                a, b = find(by_key[k]), find(r.listing_id)
                parent[max(a, b)] = min(a, b)
            else:
                by_key[k] = r.listing_id
    groups = defaultdict(list)
    for lid in parent:
        groups[find(lid)].append(lid)
    want = Counter()
    for members in groups.values():
        for lid in members:
            want[(lid, min(members), len(members))] += 1
    got = _spark(jobs.listing_entity_groups(spark, d), ["listing_id", "group_id", "group_size"])
    assert got == want


def test_market_summaries(spark, case):
    d, obs, _ = case
    pages = brute.read(d, "search_pages").drop_duplicates(["crawl_id", "url", "fetched_at"])
    pages["slug"] = pages.url.map(brute.slug)
    ex = brute.extracted(d, distinct=True)
    ex["slug"] = ex.url.map(brute.slug)
    frontier = jobs.build_frontier(spark, d).toPandas()
    requested = frontier.groupby("slug").crawl_id.nunique()
    json_slugs = set(ex[ex.route == "json"].slug)
    stored = pages.groupby("slug").size()
    want = Counter((s, n, int(stored.get(s, 0))) for s, n in requested.items()
                   if s not in json_slugs)
    assert _spark(jobs.empty_markets(spark, d), ["slug", "n_crawls", "pages_stored"]) == want

    summary = {r["seed_idx"]: r for r in jobs.market_listing_summary(spark, d).collect()}
    listed = obs.groupby("slug").listing_id.nunique()
    crawls = frontier.groupby("seed_idx").crawl_id.nunique()
    for seed, r in summary.items():
        s = r["slug"]
        assert r["n_crawls"] == int(crawls.get(seed, 0))
        assert r["pages_stored"] == (int(stored.get(s, 0)) if s else 0)
        assert r["n_listings"] == (int(listed.get(s, 0)) if s else 0)


def test_days_on_market(spark, case):
    d, obs, _ = case
    rows = []
    for s, g in obs.groupby("slug"):
        spans, once = [], 0
        for _, lg in g.groupby("listing_id"):
            spans.append((lg.fetched_at.max() - lg.fetched_at.min()).total_seconds() / 86400)
            once += lg.crawl_id.nunique() == 1
        rows.append({"slug": s, "n_listings": len(spans), "avg": sum(spans) / len(spans),
                     "max": max(spans), "once": once})
    cols = ["slug", "n_listings", "avg_days_listed", "max_days_listed", "seen_once"]
    want = _rows(pd.DataFrame(rows), ["slug", "n_listings", "avg", "max", "once"])
    assert _spark(jobs.listing_days_on_market(spark, d), cols) == want


def test_listing_history_versions(spark, case, scratch):
    d, obs, _ = case
    rows = []
    for lid, g in obs.sort_values(["fetched_at", "url", "pos", "crawl_id"]).groupby("listing_id"):
        versions, prev = [], None
        for r in g.itertuples():
            cur = (None if pd.isna(r.price_usd) else r.price_usd, r.status)
            if prev is None or cur != prev:
                versions.append([lid, r.price_usd, r.status, r.fetched_at, r.url, r.pos, r.crawl_id])
            prev = cur
        for i, v in enumerate(versions):
            rows.append((*v, versions[i + 1][3] if i + 1 < len(versions) else None))
    want = Rows(tuple(norm(x) for x in r) for r in rows)
    got = _spark(jobs.listing_history(spark, d, target=f"{scratch}/h"),
                 ["listing_id", "price_usd", "status", "valid_from", "url", "pos", "crawl_id",
                  "valid_to"])
    assert got == want


def test_listings_upsert_values(spark, case, scratch):
    d, obs, _ = case
    last = brute.latest(obs, ["listing_id"]).set_index("listing_id")
    rows = []
    for lid, g in obs.groupby("listing_id"):
        r = last.loc[lid]
        rows.append((lid, r.payload, r.crawl_id, r.url, g.fetched_at.min(), g.fetched_at.max(),
                     len(g)))
    got = {r["listing_id"]: (r["listing_id"], r["payload"], r["crawl_id"], r["url"],
                             norm(r["first_seen"]), norm(r["last_seen"]), r["n_seen"])
           for r in jobs.listings_upsert(spark, d, target=f"{scratch}/u").collect()}
    import json as _json
    assert set(got) == {r[0] for r in rows}
    for r in rows:
        g = got[r[0]]
        assert _json.loads(g[1]) == _json.loads(r[1])
        assert g[2:] == (r[2], r[3], norm(r[4]), norm(r[5]), r[6])


def test_stream_first_sightings(spark, case):
    from hearth.session import fresh_dir
    from hearth.sources.tables import read_search_pages
    from hearth.streaming import jobs as stream_jobs
    d, obs, _ = case
    landing = fresh_dir(spark, "landing")
    read_search_pages(spark, d).repartition(5).write.parquet(landing)
    got = {r["listing_id"]: r for r in
           stream_jobs.run_new_listings(spark, landing, fresh_dir(spark, "n")).collect()}
    first = brute.earliest(obs, ["listing_id"])
    assert set(got) == set(first.listing_id)
    import json as _json
    for r in first.itertuples():
        g = got[r.listing_id]
        assert (norm(g["first_seen"]), g["crawl_id"], g["url"], g["slug"]) == \
            (norm(r.fetched_at), r.crawl_id, r.url, r.slug)
        assert _json.loads(g["payload"]) == _json.loads(r.payload)


def test_card_fields_agree_with_json_twins(spark, case):
    """Cards carry no fixed field contract; their parsed identity fields must
    agree with the JSON fields of the same listing id seen elsewhere."""
    from pyspark.sql import functions as F
    d, _, _ = case
    cards = jobs.card_listing_fields(spark, d).alias("c")
    assert cards.where("listing_id IS NULL").count() == 0
    twins = jobs.listing_fields(spark, d).where("listing_id IS NOT NULL") \
        .dropDuplicates(["listing_id"]).alias("j")
    joined = cards.join(twins, F.col("c.listing_id") == F.col("j.listing_id"))
    assert joined.count() > 0
    for field in ("street", "city", "state", "zip", "beds", "baths"):
        same = joined.where(F.col(f"c.{field}").eqNullSafe(F.col(f"j.{field}"))).count()
        assert same == joined.count(), field
