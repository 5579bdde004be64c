"""The live crawl job with a fake transport standing in for the sites."""

from __future__ import annotations

import datetime as dt
import json

from hearth.plans import jobs
from hearth.sources.fetch import Response


def _site(request):
    # A made-up site: page 1 of every market holds two listings, later pages
    # are empty, and one market's second page times out.
    if "Vale+Harbor" in request["url"] and request["page_num"] == 2:
        raise TimeoutError("timeout")
    items = [{"id": request["seed_idx"] * 100 + i} for i in range(2)] \
        if request["page_num"] == 1 else []
    body = ('<html><body><script id="__NEXT_DATA__" type="application/json">'
            + json.dumps({"props": {"listResults": items}}) + "</script></body></html>")
    return Response(200, body, dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc))


def test_live_crawl_fetches_stores_and_extracts(spark, sf0001, scratch):
    waits = spark.sparkContext.accumulator(0)
    out = jobs.live_crawl(spark, sf0001, transport=_site, out_dir=scratch,
                          sleep=lambda s: waits.add(1))
    frontier = jobs.build_frontier(spark, sf0001)
    pages = spark.read.parquet(f"{scratch}/pages")
    assert pages.count() == frontier.count()
    failed = pages.where("fetch_error IS NOT NULL").collect()
    assert all("Vale+Harbor" in r["url"] and r["page_num"] == 2 for r in failed)
    first_pages = frontier.where("page_num = 1").count()
    assert out.count() == 2 * first_pages
    assert {json.loads(r["payload"])["id"] % 100 for r in out.collect()} == {0, 1}
    # Every crawl waits between its consecutive requests.
    runs = {r["crawl_id"]: r["n"] for r in frontier.groupBy("crawl_id").count()
            .withColumnRenamed("count", "n").collect()}
    assert waits.value == sum(n - 1 for n in runs.values())


def test_resume_fetches_what_is_missing_once(spark, sf0001, scratch):
    def answer(_request):  # a made-up site that answers every request
        return Response(200, "<html></html>", dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc))

    archive = f"{scratch}/resumed"
    todo = jobs.resume_crawl(spark, sf0001, archive, transport=answer, sleep=lambda s: None)
    asked = {(r["crawl_id"], r["url"]) for r in todo.collect()}
    stored = [(r["crawl_id"], r["url"]) for r in spark.read.parquet(archive).collect()]
    assert asked and sorted(stored) == sorted(asked)
    again = jobs.resume_crawl(spark, sf0001, archive, transport=answer, sleep=lambda s: None)
    assert again.count() == 0
    assert spark.read.parquet(archive).count() == len(asked)
