"""Crawls as a whole: all requests of every crawl, or those that a stopped crawl still lacks.

Both send their requests through the crawl stream (:mod:`hearth.streaming.crawl`), which
keeps each crawl's pace and commits answers batch by batch. Answers come from ``fetch``; by
default from the recorded responses in ``site_responses.parquet``, without waiting.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators import extract as X
from hearth.operators.frontier import build_frontier
from hearth.operators.layout import first_per_key, spread
from hearth.operators.pages import ok_pages
from hearth.session import fresh_dir
from hearth.sinks import files as S
from hearth.sinks.merge import path_exists
from hearth.sources import tables as T
from hearth.sources.recorded import recorded_answers
from hearth.streaming import crawl as C

log = logging.getLogger("hearth")

KEY = ["crawl_id", "url"]
RESULT = ["http_status", "route", "reason", "items", "n_items"]

STORED, FETCHED, FAILED = "stored", "fetched", "failed"

# Requests in one arriving file, and files in one micro-batch.
FILE_REQUESTS = 50_000
FILES_PER_BATCH = 4


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_frontier(T.read_crawl_runs(spark, data_dir), T.read_markets(spark, data_dir),
                          carry=["delay_s"]).select(*C.NAMES)


def _recorded(spark: SparkSession, data_dir: str) -> C.Fetch:
    return lambda requests: recorded_answers(requests, T.read_site_responses(spark, data_dir))


def _crawl(spark: SparkSession, requests: DataFrame, out_dir: str, fetch: C.Fetch) -> DataFrame:
    """Hand the requests to the stream in files, in request order, and crawl them."""
    landing = f"{out_dir}/requests"
    requests.sort(*C.ORDER).write.option("maxRecordsPerFile", FILE_REQUESTS).parquet(landing)
    return C.crawl_available(spark, landing, out_dir, fetch, files_per_batch=FILES_PER_BATCH)


def live_crawl(spark: SparkSession, data_dir: str, fetch: C.Fetch | None = None,
               out_dir: str | None = None) -> DataFrame:
    """Request every page of every crawl at the crawl's pace and extract its listings: one
    row per request with the seconds waited before it (0 for a crawl's first), its outcome
    and its number of listings. Pages are stored in ``pages/``, listings in ``listings/``."""
    out = out_dir or fresh_dir(spark, "live_crawl")
    pages = _crawl(spark, _requests(spark, data_dir), out, fetch or _recorded(spark, data_dir))
    found = X.extract_pages(spread(pages))
    found.drop("delay_s").write.parquet(f"{out}/extracted")
    found = spark.read.parquet(f"{out}/extracted")
    listings = X.flatten_listings(found).select(*KEY, "seed_ord", "page_num", "route", "pos",
                                                "payload")
    S.write_listings(listings, f"{out}/listings", fmt=S.PARQUET)
    return found.select("crawl_id", "seed_ord", "seed_idx", "page_num", "url", "host", "waited_s",
                        "http_status", "fetch_error", "route", "reason", "n_items")


def _latest_done(pages: DataFrame) -> DataFrame:
    """What the latest good page of each crawl and URL yields. Extraction comes first, so
    page bodies aren't shuffled."""
    found = X.extract_pages(ok_pages(pages)).select(*KEY, "fetched_at", *RESULT)
    return first_per_key(found, KEY, [F.col("fetched_at").desc()]).drop("fetched_at")


def complete_crawls(spark: SparkSession, data_dir: str, archive: str | None = None,
                    fetch: C.Fetch | None = None, out_dir: str | None = None) -> DataFrame:
    """Finish stopped crawls: request every page that has no good stored answer (status 200
    and a body), then report each page's outcome and number of listings.

    Answers are added to ``archive``, a folder with one crawl per run, as they arrive, and
    count as stored pages in later runs. So a run that is stopped half-way leaves only the
    rest to do, and no page that is done is ever requested again. ``source`` tells ``stored``
    pages from those ``fetched`` by this run and ``failed`` requests. The listings of the
    completed crawls are written to ``listings/``, the report to ``outcomes/``."""
    archive = archive or fresh_dir(spark, "completed_pages")
    out = out_dir or fresh_dir(spark, "complete_crawls")
    stored = T.read_search_pages(spark, data_dir)
    columns = [*KEY, "fetched_at", "http_status", "html"]
    known = spread(stored).select(*columns)
    if path_exists(spark, f"{archive}/*/pages"):
        known = known.unionByName(C.read_pages(spark, f"{archive}/*").select(*columns))

    frontier = _requests(spark, data_dir)
    done = ok_pages(known).select(*KEY).distinct()
    missing = first_per_key(frontier, KEY, [F.col("seed_ord"), F.col("page_num")]) \
        .join(done, KEY, "left_anti")
    answers = _crawl(spark, missing, f"{archive}/run-{uuid.uuid4().hex[:12]}",
                     fetch or _recorded(spark, data_dir))

    answered = X.extract_pages(answers).select(
        *KEY, *RESULT, F.when(F.col("fetch_error").isNull(), FETCHED).otherwise(FAILED)
        .alias("source"))
    outcomes = _latest_done(known).withColumn("source", F.lit(STORED)).unionByName(answered)
    order = ["crawl_id", "seed_ord", "seed_idx", "page_num", "url"]
    frontier.select(*order).join(outcomes.hint("merge"), KEY) \
        .write.parquet(f"{out}/extracted")
    pages = spark.read.parquet(f"{out}/extracted")
    report = pages.select(*order, "source", "http_status", "route", "reason",
                          F.col("n_items").cast("int").alias("n_items"))
    report.write.parquet(f"{out}/outcomes")
    written = S.write_listings(X.flatten_listings(pages).select(
        *order, "route", "reason", "pos", "payload"), f"{out}/listings", fmt=S.PARQUET)
    log.info("complete_crawls wrote %d listings to %s", written, out)
    return spark.read.parquet(f"{out}/outcomes")
