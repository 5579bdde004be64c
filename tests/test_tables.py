"""Sinks, keyed merges, streams, sampling and plan shape."""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from hearth import schemas
from hearth.operators import extract as X
from hearth.operators import listings as L
from hearth.operators.sampling import stratified_sample
from hearth.plans import jobs
from hearth.session import fresh_dir
from hearth.sinks import files as S
from hearth.sinks.merge import merge_by_key, read_merged
from hearth.sources.tables import read_search_pages
from hearth.streaming import jobs as stream_jobs
from tests.helpers import spark_rows


def test_write_listings_overwrites(spark, scratch):
    many = spark.createDataFrame([(json.dumps({"id": i, "t": "é\n"}),) for i in range(5)],
                                 "payload string")
    assert S.write_listings(many, scratch) == 5
    assert S.write_listings(many.limit(2), scratch) == 2
    back = [json.loads(r["payload"]) for r in S.read_listings(spark, scratch).collect()]
    assert len(back) == 2 and all(b["t"] == "é\n" for b in back)


def test_json_array_keeps_order_and_duplicates(spark):
    rows = [(1, 2, 0, '{"id":3}'), (1, 1, 1, '{"id":2}'), (1, 1, 0, '{"id":1}'), (1, 2, 1, '{"id":3}')]
    df = spark.createDataFrame(rows, "g int, page_num int, pos int, payload string")
    out = S.json_array(df, ["g"], ["page_num", "pos"]).first()
    assert json.loads(out["listings_json"]) == [{"id": 1}, {"id": 2}, {"id": 3}, {"id": 3}]
    assert out["listing_count"] == 4


def test_archive_merge_is_idempotent_and_order_free(spark, sf001):
    pages = read_search_pages(spark, sf001)
    prefer = [F.col("fetched_at").desc(), F.col("http_status"), F.col("html").asc_nulls_last()]
    one, two = pages.randomSplit([0.5, 0.5], seed=3)
    a, b = fresh_dir(spark, "merge-a"), fresh_dir(spark, "merge-b")
    once = spark_rows(merge_by_key(a, pages, ["crawl_id", "url"], prefer))
    merge_by_key(a, one, ["crawl_id", "url"], prefer)
    assert spark_rows(read_merged(spark, a)) == once
    merge_by_key(b, two, ["crawl_id", "url"], prefer)
    merge_by_key(b, one, ["crawl_id", "url"], prefer)
    assert spark_rows(read_merged(spark, b)) == once


def test_listing_tables_merge_idempotently(spark, sf001):
    target = fresh_dir(spark, "current")
    first = spark_rows(jobs.listings_upsert(spark, sf001, target=target))
    assert spark_rows(jobs.listings_upsert(spark, sf001, target=target)) == first
    history = fresh_dir(spark, "history")
    h1 = spark_rows(jobs.listing_history(spark, sf001, target=history))
    assert spark_rows(jobs.listing_history(spark, sf001, target=history)) == h1


def test_stream_restarts_without_loss_or_doubling(spark, odd):
    pages = read_search_pages(spark, odd)
    landing = fresh_dir(spark, "landing")
    parts = pages.randomSplit([0.4, 0.3, 0.3], seed=11)
    parts[0].write.parquet(landing)
    out = fresh_dir(spark, "stream")
    stream_jobs.run_extract_listings(spark, landing, out, files_per_batch=1)
    for part in parts[1:]:
        part.write.mode("append").parquet(landing)
    # A late copy of rows that were already extracted.
    parts[0].limit(20).write.mode("append").parquet(landing)
    result = stream_jobs.run_extract_listings(spark, landing, out, files_per_batch=1)
    batch = X.flatten_listings(X.extract_pages(pages.dropDuplicates(schemas.PAGE_KEY)))
    cols = ["crawl_id", "url", "fetched_at", "pos", "payload"]
    assert spark_rows(result, cols) == spark_rows(batch, cols)


def test_stream_upserts_match_batch(spark, odd):
    landing = fresh_dir(spark, "landing")
    read_search_pages(spark, odd).repartition(4).write.parquet(landing)
    report = stream_jobs.run_extraction_report(spark, landing, fresh_dir(spark, "r"))
    ex = X.extract_pages(read_search_pages(spark, odd)).dropDuplicates(schemas.PAGE_KEY)
    want = (ex.groupBy("crawl_id", "route", "reason")
            .agg(F.count(F.lit(1)).alias("pages"), F.sum("n_items").cast("bigint").alias("listings")))
    assert spark_rows(report, want.columns) == spark_rows(want)
    current = stream_jobs.run_listings_upsert(spark, landing, fresh_dir(spark, "u"))
    batch = jobs.listings_upsert(spark, odd, target=fresh_dir(spark, "b"))
    assert spark_rows(current, batch.columns) == spark_rows(batch)
    first = stream_jobs.run_new_listings(spark, landing, fresh_dir(spark, "n"))
    assert first.count() == batch.count()
    joined = first.join(batch.select("listing_id", "first_seen"), ["listing_id", "first_seen"])
    assert joined.count() == batch.count()


def test_crawl_progress_writes_each_part_of_its_table_once_a_batch(spark):
    """A row that arrives twice counts once, and a missing url is a url of its own."""
    start = datetime(2024, 3, 1)
    rows = [(i % 2, None if i == 7 else f"u{i}", "h", 0, 1, 1, start + timedelta(seconds=i), start,
             None if i % 5 == 0 else 200, None, 1, 1) for i in range(300)]
    landing, out = fresh_dir(spark, "landing"), fresh_dir(spark, "progress")
    for part in (rows[:200], rows[100:]):
        spark.createDataFrame(part, schemas.FETCH_LOG).coalesce(1).write.mode("append") \
            .parquet(landing)
    found = stream_jobs.run_crawl_progress(spark, landing, out)
    assert {tuple(r) for r in found.collect()} == {
        (k, 150, 150, 120, start + timedelta(seconds=k), start + timedelta(seconds=298 + k))
        for k in (0, 1)}
    files = read_merged(spark, f"{out}/url_progress").inputFiles()
    assert len(files) == len({f.rsplit("/", 1)[0] for f in files})


def test_stratified_sample_is_exact_and_reproducible(spark):
    rows = [("hot", i) for i in range(3000)] + [("cold", i) for i in range(7)]
    df = spark.createDataFrame(rows, "s string, id int")
    one = stratified_sample(df, ["s"], ["id"], k=50, seed=1)
    counts = Counter(r["s"] for r in one.collect())
    assert counts == {"hot": 50, "cold": 7}
    assert one.select("s", "id").distinct().count() == 57
    assert spark_rows(one) == spark_rows(stratified_sample(df, ["s"], ["id"], k=50, seed=1))
    assert spark_rows(one) != spark_rows(stratified_sample(df, ["s"], ["id"], k=50, seed=2))


def test_sample_pages_for_review(spark, sf001):
    sample = jobs.sample_pages_for_review(spark, sf001, k=5)
    strata = jobs.page_counts(spark, sf001).select(
        "crawl_id", "url", "fetched_at", "reason").groupBy("reason").count().collect()
    assert sample.select("crawl_id", "url", "fetched_at").distinct().count() == sample.count()
    assert sample.count() >= sum(min(5, r["count"]) for r in strata)


def test_extraction_plan_has_one_udf_and_no_shuffle(spark, sf001):
    pages = read_search_pages(spark, sf001)
    plan = X.flatten_listings(X.extract_pages(pages))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan


def test_page_bodies_are_never_broadcast(spark, sf001):
    df = jobs.lookup_pages(spark, sf001)
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    # Only the seed list is broadcast; pages meet the frontier in a merge join.
    assert plan.count("BroadcastExchange") == 1
    assert "SortMergeJoin" in plan


def test_filters_on_what_was_found_do_not_repeat_the_search(spark, sf0001):
    extracted = jobs.extracted_pages(spark, sf0001)
    for found in (extracted.where(F.col("reason") == "ok").select("url", "items"),
                  L.listing_fields(X.flatten_listings(extracted))):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert plan.count("ArrowEvalPython") == 1


def test_stream_merges_get_no_typed_fields_that_they_do_not_use(spark, sf0001):
    arriving = stream_jobs._stream_observations(spark, f"{sf0001}/search_pages.parquet", 1)
    assert sorted(arriving.columns) == ["crawl_id", "fetched_at", "listing_id", "payload", "pos",
                                        "slug", "url"]


def test_filters_on_typed_fields_do_not_parse_listings_again(spark, sf0001):
    obs = jobs.archive_observations(spark, sf0001).where("price_usd > 0")
    plan = obs._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1
