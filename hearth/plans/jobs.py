"""Jobs: read the crawl tables from a folder and run one report or table build.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds
``markets.parquet``, ``crawl_runs.parquet``, ``search_pages.parquet`` and
``fetch_log.parquet``, and returns a DataFrame. Jobs that write tables take an
``out_dir`` (default: a fresh folder under ``spark.checkpoint.dir``) and
return what they wrote, read back.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth import schemas
from hearth.functions.urls import url_host
from hearth.operators import comparables as CO
from hearth.operators import extract as X
from hearth.operators import fetchlog as FL
from hearth.operators import frontier as FR
from hearth.operators import listings as L
from hearth.operators import pages as P
from hearth.operators import price_index as PI
from hearth.operators import pricing as PR
from hearth.operators import quality as Q
from hearth.operators import recrawl as RC
from hearth.operators import redesigns as RD
from hearth.operators import reports as R
from hearth.operators import same_property as SP
from hearth.operators import selectors as SE
from hearth.operators import survival as SV
from hearth.operators.cards import card_fields
from hearth.operators.entities import listing_entity_groups as entity_groups
from hearth.operators.history import merge_current_listings, merge_history
from hearth.operators.layout import materialize, spread
from hearth.operators.sampling import stratified_sample
from hearth.plans.collect import collect_seed_listings
from hearth.session import fresh_dir
from hearth.sinks import files as S
from hearth.sinks.merge import DEFAULT_BUCKETS, by_value, merge_by_key
from hearth.sources import archive as A
from hearth.sources import tables as T
from hearth.sources.fetch import Transport, fetch_pages, http_transport

log = logging.getLogger("hearth")

PAGE_COLS = schemas.PAGE_KEY
LISTING_COLS = ["crawl_id", "url", "fetched_at", "http_status", "route", "reason", "pos",
                "payload"]


# ---------------------------------------------------------------- building blocks

def stored_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored pages, spread over the cluster for CPU-heavy extraction."""
    return spread(T.read_search_pages(spark, data_dir))


def extracted_pages(spark: SparkSession, data_dir: str, keep_path: bool = False) -> DataFrame:
    """Every stored row extracted (repeats kept)."""
    return X.extract_pages(stored_pages(spark, data_dir), keep_path=keep_path)


def archive_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings of the distinct stored rows: one row per item."""
    return X.flatten_listings(R.distinct_extracted(extracted_pages(spark, data_dir)))


def archive_observations(spark: SparkSession, data_dir: str,
                         keep: Iterable[str] = ()) -> DataFrame:
    """Typed JSON-route listings of distinct stored rows that carry an id."""
    return L.observations(L.listing_fields(archive_listings(spark, data_dir), keep=keep))


def frontier(spark: SparkSession, data_dir: str, carry: Iterable[str] = ()) -> DataFrame:
    """The URL frontier of every crawl, with optional crawl columns carried along."""
    return FR.build_frontier(T.read_crawl_runs(spark, data_dir),
                             T.read_markets(spark, data_dir), carry=carry)


# ---------------------------------------------------------------- seeds and frontier

def load_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The market seed list under its declared schema (fails on a wrong one)."""
    return T.read_markets(spark, data_dir)


def pick_seeds(spark: SparkSession, data_dir: str,
               indices: Iterable[int] = (FR.DEFAULT_SEED,)) -> DataFrame:
    """Markets at the given positions (default: the single-market run's)."""
    return FR.pick_seeds(T.read_markets(spark, data_dir), indices)


def location_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every market with its URL location slug."""
    return FR.location_slugs(T.read_markets(spark, data_dir))


def expand_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result pages each crawl asks for, per market entry."""
    return FR.expand_pages(T.read_crawl_runs(spark, data_dir))


def build_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every search URL of every crawl."""
    return frontier(spark, data_dir)


def lookup_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frontier rows resolved to their stored pages."""
    f = frontier(spark, data_dir).select(*A.FRONTIER_COLUMNS)
    return A.lookup_pages(f, T.read_search_pages(spark, data_dir))


# ---------------------------------------------------------------- extraction

def embedded_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embedded JSON text of every stored row."""
    return X.embedded_json(stored_pages(spark, data_dir)).select(*PAGE_COLS, "json_text")


def parse_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each stored row's embedded JSON is missing, unparseable or usable."""
    return X.parse_status(stored_pages(spark, data_dir)).select(*PAGE_COLS, "parse_status")


def find_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing results found in each stored row's embedded JSON."""
    return X.find_results(stored_pages(spark, data_dir)).select(*PAGE_COLS, "reason", "items")


def select_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing cards in each stored row's markup."""
    return X.select_cards(stored_pages(spark, data_dir)).select(*PAGE_COLS, "cards", "n_cards")


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored row routed to its JSON results or its cards."""
    return extracted_pages(spark, data_dir).select(
        *PAGE_COLS, "http_status", "route", "reason", "items", "n_items")


def flatten_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listing item of every stored row (repeats kept)."""
    return X.flatten_listings(extracted_pages(spark, data_dir)).select(
        *PAGE_COLS, "route", "reason", "pos", "payload")


def page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings and route of every distinct stored page."""
    return R.page_counts(extracted_pages(spark, data_dir))


def count_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extracted listings per crawl."""
    return R.count_listings(extracted_pages(spark, data_dir), by=["crawl_id"])


def extraction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages and listings per host, route and reason."""
    return R.extraction_report(extracted_pages(spark, data_dir), by=["host"]) \
        .select("host", "route", "reason", "pages", "listings")


def extract_archive(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Extract every distinct stored page in bulk; write the listing table
    (``listings/``) and the per-page outcome table (``page_outcomes/``) as
    Parquet, and return the listing table."""
    out = out_dir or fresh_dir(spark, "extract_archive")
    pages = R.distinct_extracted(extracted_pages(spark, data_dir))
    pages.select(*PAGE_COLS, "http_status", "route", "reason", "items", "n_items") \
        .write.mode("overwrite").parquet(f"{out}/_extracted")
    stored = spark.read.parquet(f"{out}/_extracted")
    stored.select(*PAGE_COLS, "http_status", "route", "reason", "n_items") \
        .write.mode("overwrite").parquet(f"{out}/page_outcomes")
    n = S.write_listings(X.flatten_listings(stored).select(*LISTING_COLS),
                         f"{out}/listings", fmt=S.PARQUET)
    log.info("extract_archive wrote %d listings to %s", n, out)
    return spark.read.parquet(f"{out}/listings")


def write_listings(spark: SparkSession, data_dir: str, fmt: str = S.JSONL,
                   out_dir: str | None = None) -> DataFrame:
    """Write the archive's listings as JSON Lines (or Parquet), replacing the
    folder, and return what was written, read back."""
    path = out_dir or fresh_dir(spark, "listings")
    n = S.write_listings(archive_listings(spark, data_dir).select(*LISTING_COLS), path, fmt)
    log.info("write_listings wrote %d rows to %s", n, path)
    return S.read_listings(spark, path, fmt)


# ---------------------------------------------------------------- end to end

def collect_listings(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     compression: str | None = None) -> DataFrame:
    """Expand every crawl into URLs, resolve stored pages, extract and flatten
    listings in request order; write them as JSON Lines (``listings/``, plain text
    unless ``compression`` names a codec), the per-page outcome report
    (``outcomes/``) and log the total count."""
    out = out_dir or fresh_dir(spark, "collect_listings")
    f = frontier(spark, data_dir).select(*A.FRONTIER_COLUMNS)
    A.lookup_results(f, extracted_pages(spark, data_dir)) \
        .write.mode("overwrite").parquet(f"{out}/_pages", compression="zstd")
    pages = spark.read.parquet(f"{out}/_pages")
    pages.drop("items").write.mode("overwrite").parquet(f"{out}/outcomes")
    listings = X.flatten_listings(pages).select(
        "crawl_id", "seed_ord", "seed_idx", "page_num", "url", "route", "reason", "pos", "payload")
    total = S.write_listings(listings, f"{out}/listings", fmt=S.JSONL, compression=compression)
    log.info("collect_listings: %d listings", total)
    print(f"{total} listings")
    return listings


def to_json_arrays(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   compression: str | None = "gzip") -> DataFrame:
    """Each crawl's listings per market entry as one ordered JSON array; one
    file per crawl and entry under ``arrays/``.

    The text holds every listing twice, as JSON Lines under ``collect/`` and in the
    arrays, so both are compressed; ``compression=None`` writes plain text."""
    out = out_dir or fresh_dir(spark, "to_json_arrays")
    listings = collect_listings(spark, data_dir, out_dir=f"{out}/collect",
                                compression=compression)
    arrays = S.json_array(listings, ["crawl_id", "seed_ord", "seed_idx"], ["page_num", "pos"])
    arrays.write.mode("overwrite").parquet(f"{out}/_arrays", compression="zstd")
    stored = spark.read.parquet(f"{out}/_arrays")
    S.write_json_arrays(stored, f"{out}/arrays", ["crawl_id", "seed_ord"], compression)
    return stored.select("crawl_id", "seed_ord", "seed_idx", "listing_count", "listings_json")


def single_market_run(spark: SparkSession, data_dir: str, seed_idx: int = FR.DEFAULT_SEED,
                      max_page: int = 2, base_url: str = "https://homes.example.com",
                      out_dir: str | None = None) -> DataFrame:
    """The listings on the first ``max_page`` result pages of one market as
    one JSON array; each URL's page is its latest successful stored page over
    all crawls. Writes ``listings.json`` (one array) and prints the count."""
    out = out_dir or fresh_dir(spark, "single_market_run")
    seed = FR.pick_seeds(T.read_markets(spark, data_dir), [seed_idx])
    found = collect_seed_listings(seed, max_page, base_url,
                                  pages=T.read_search_pages(spark, data_dir))
    arrays = S.json_array(found, ["seed_idx"], ["page_num", "pos"])
    result = (seed.select("seed_idx").join(arrays, "seed_idx", "left")
              .select("seed_idx",
                      F.coalesce("listing_count", F.lit(0)).cast("bigint").alias("listing_count"),
                      F.coalesce("listings_json", F.lit("[]")).alias("listings_json")))
    result.write.mode("overwrite").parquet(f"{out}/_result")
    stored = spark.read.parquet(f"{out}/_result")
    S.write_single_file(stored.select("listings_json"), f"{out}/listings.json")
    for row in stored.select("listing_count").collect():  # one row per picked market
        print(row["listing_count"])
    return stored


def live_crawl(spark: SparkSession, data_dir: str, transport: Transport | None = None,
               out_dir: str | None = None, sleep=time.sleep) -> DataFrame:
    """Fetch every frontier URL through ``transport`` (default: plain HTTP)
    at each crawl's pace, store the responses (``pages/``) before extracting,
    then extract and write the listings (``listings/``); returns the listings.

    Requests are at-least-once: a retried task sends its requests again, and
    storing pages first keeps extraction from re-fetching."""
    out = out_dir or fresh_dir(spark, "live_crawl")
    requests = frontier(spark, data_dir, carry=["delay_s"]).select(*A.FRONTIER_COLUMNS, "delay_s")
    fetched = fetch_pages(requests, transport or http_transport(), delay_col="delay_s",
                          sleep=sleep)
    fetched.drop("delay_s").write.mode("overwrite").parquet(f"{out}/pages")
    pages = spread(spark.read.parquet(f"{out}/pages"))
    listings = X.flatten_listings(X.extract_pages(pages)).select(
        "crawl_id", "seed_ord", "seed_idx", "page_num", "url", "fetched_at", "http_status",
        "fetch_error", "route", "reason", "pos", "payload")
    listings.write.mode("overwrite").parquet(f"{out}/listings")
    return spark.read.parquet(f"{out}/listings")


def fetch_until_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each crawl's market entry until a page yields nothing, using
    the stored archive as the source of pages."""
    f = frontier(spark, data_dir).select(*A.FRONTIER_COLUMNS)
    return FR.paginate_until_empty(
        A.lookup_results(f, extracted_pages(spark, data_dir).drop("items")))


def resume_crawl(spark: SparkSession, data_dir: str, archive: str | None = None,
                 transport: Transport | None = None, sleep=time.sleep) -> DataFrame:
    """Fetch what a stopped crawl still lacks; returns the frontier rows that were
    to be fetched, with their attempt history.

    Responses and failures are appended to the page table at ``archive``, which
    counts as stored pages next time: once every page is there, no rows remain."""
    archive = archive or fresh_dir(spark, "resumed_pages")
    stored = T.read_search_pages(spark, data_dir)
    stored.limit(0).withColumn("fetch_error", F.lit(None).cast("string")) \
        .write.mode("ignore").parquet(archive)
    pages = stored.unionByName(spark.read.parquet(archive).select(*stored.columns))
    todo = materialize(FL.resume_crawl(frontier(spark, data_dir), pages,
                                       T.read_fetch_log(spark, data_dir)))
    delays = T.read_crawl_runs(spark, data_dir).groupBy("crawl_id").agg(
        F.max("delay_s").alias("delay_s"))
    requests = (todo.select(*A.FRONTIER_COLUMNS).dropDuplicates(["crawl_id", "url"])
                .join(delays, "crawl_id", "left"))
    fetch_pages(requests, transport or http_transport(), delay_col="delay_s", sleep=sleep) \
        .select(*stored.columns, "fetch_error").write.mode("append").parquet(archive)
    return todo


# ---------------------------------------------------------------- tables kept by merging

def archive_upsert(spark: SparkSession, data_dir: str, target: str | None = None,
                   crawls_per_part: int = 1) -> DataFrame:
    """Merge stored responses into the page archive at ``target`` keyed by
    crawl and URL, keeping the latest response.

    Each crawl has its own files, so a new crawl leaves those of others as they are.
    Where crawls are many and small, let ``crawls_per_part`` neighbours share theirs."""
    path = target or fresh_dir(spark, "page_archive")
    rows = T.read_search_pages(spark, data_dir)
    split = by_value(F.floor(F.col("crawl_id") / crawls_per_part),
                     f"runs of {crawls_per_part} crawl_id")
    return merge_by_key(path, rows, ["crawl_id", "url"],
                        [F.col("fetched_at").desc(), F.col("http_status")], split, stored=True)


def listings_upsert(spark: SparkSession, data_dir: str, target: str | None = None,
                    buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Merge the archive's listings into the current-listings table at
    ``target`` (latest observation per listing id)."""
    path = target or fresh_dir(spark, "current_listings")
    obs = archive_observations(spark, data_dir, keep=["payload"])
    return merge_current_listings(path, obs, buckets=buckets)


def listing_history(spark: SparkSession, data_dir: str, target: str | None = None,
                    buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Merge the archive's observations into the listing history at
    ``target``: one row per unbroken price-and-status version."""
    path = target or fresh_dir(spark, "listing_history")
    return merge_history(path, archive_observations(spark, data_dir), buckets=buckets)


# ---------------------------------------------------------------- listing analytics

def listing_days_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market, how long listings stay listed: days between each listing's
    first and last sighting in the market."""
    return L.days_on_market(archive_observations(spark, data_dir))


def listing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed fields of the archive's JSON-route listings."""
    return L.listing_fields(archive_listings(spark, data_dir))


def card_listing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed fields parsed from the archive's card-route listings."""
    return card_fields(archive_listings(spark, data_dir))


def daily_market_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market and day, how many listings are on offer and at what median price."""
    return L.daily_market_inventory(archive_observations(spark, data_dir))


def distinct_listings_per_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crawl and market: listing rows, distinct listing ids and repeats - how much a crawl
    saw the same listing twice."""
    return L.distinct_listings_per_crawl(archive_observations(spark, data_dir))


def duplicate_listings_in_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings a crawl saw more than once in one market, with the pages they were on -
    pagination drift shows here."""
    return L.duplicate_listings_in_crawl(archive_observations(spark, data_dir))


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and market, listing ids added or removed between consecutive crawls."""
    return L.listing_changes(archive_observations(spark, data_dir),
                             T.read_crawl_runs(spark, data_dir))


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of a listing's asking price over time, with the relative change."""
    return L.price_changes(archive_observations(spark, data_dir))


def market_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly price statistics per market over each listing's latest priced observation in
    the month, with an exact median."""
    return L.market_price_stats(archive_observations(spark, data_dir))


def price_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market, the mean asking price per unit of floor area over each listing's latest
    observation."""
    return L.price_per_area(archive_observations(spark, data_dir))


def listing_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market, listings counted by the status of their latest observation."""
    return L.listing_status_mix(archive_observations(spark, data_dir))


def new_listings_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings seen for the first time anywhere, per market and UTC day."""
    return L.new_listings_per_day(archive_observations(spark, data_dir))


def top_markets_by_listings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` markets with the most distinct listings, ranked."""
    return L.top_markets_by_listings(archive_observations(spark, data_dir), k)


def listing_geo_bbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market, the bounding box and centre of its listings' latest positions."""
    return L.listing_geo_bbox(archive_observations(spark, data_dir))


def approx_distinct_listings_per_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimate of distinct listings per market (HyperLogLog++, ~1% error)."""
    return L.approx_distinct_listings_per_market(archive_observations(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile asking price per market."""
    return L.approx_price_quantiles(archive_observations(spark, data_dir))


def listing_entity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing ids grouped into properties through shared addresses."""
    obs = archive_observations(spark, data_dir)
    return entity_groups(L.listing_entity_edges(obs, keep_unkeyed=True))


def market_listing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One overview row per market: crawls, stored pages, listings, latest fetch."""
    markets = T.read_markets(spark, data_dir)
    f = frontier(spark, data_dir)
    pages = T.read_search_pages(spark, data_dir)
    return L.market_listing_summary(markets, f, pages, archive_observations(spark, data_dir))


def empty_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested markets whose stored pages never yielded a JSON listing."""
    f = frontier(spark, data_dir)
    extracted = R.distinct_extracted(extracted_pages(spark, data_dir))
    return L.empty_markets(f, extracted)


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, how often each top-level field appears in JSON listing payloads - spots
    schema drift."""
    return R.payload_key_profile(archive_listings(spark, data_dir))


# ---------------------------------------------------------------- page reports

def pagination_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crawl and market: stored pages, the deepest page with JSON listings and the first
    empty page."""
    return R.pagination_depth(extracted_pages(spark, data_dir))


def results_path_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages per site, day and location of the listing results in the embedded JSON - spots
    layout changes."""
    return R.results_path_profile(extracted_pages(spark, data_dir, keep_path=True))


def card_fallback_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of successful pages per site that fell back to listing cards."""
    return R.card_fallback_rate(extracted_pages(spark, data_dir))


def duplicate_content_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Different URLs of one crawl that returned byte-identical successful pages."""
    return P.duplicate_content_pages(T.read_search_pages(spark, data_dir))


def latest_page_per_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent successful stored page of every URL across crawls."""
    return P.latest_page_per_url(T.read_search_pages(spark, data_dir))


def validate_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split distinct stored pages into ``clean/`` and ``quarantine/`` tables,
    log the count per issue, and return the quarantine."""
    out = out_dir or fresh_dir(spark, "validate_pages")
    checked = R.validate_pages(X.extract_pages(stored_pages(spark, data_dir), keep_html=True))
    checked.select(*schemas.SEARCH_PAGES.names, "issue") \
        .write.mode("overwrite").parquet(f"{out}/_checked")
    stored = spark.read.parquet(f"{out}/_checked")
    stored.where(F.col("issue").isNull()).select(*schemas.SEARCH_PAGES.names) \
        .write.mode("overwrite").parquet(f"{out}/clean")
    quarantine = stored.where(F.col("issue").isNotNull()) \
        .select(*PAGE_COLS, "http_status", "issue")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    for row in stored.groupBy("issue").count().collect():  # one row per issue kind
        log.info("validate_pages: %s = %d", row["issue"] or "clean", row["count"])
    return spark.read.parquet(f"{out}/quarantine")


def validate_listings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check the listings of both routes before they are loaded: those without an id or an
    address, or shown further up on their page, are set apart with their issues.

    Both parts have one schema and are written in one pass, to ``listings/part=clean`` and
    ``listings/part=quarantine``. The counts per issue are logged. Returns the quarantine."""
    out = out_dir or fresh_dir(spark, "validate_listings")
    archive_listings(spark, data_dir).select(*LISTING_COLS) \
        .write.mode("overwrite").parquet(f"{out}/_extracted")
    found = spark.read.parquet(f"{out}/_extracted")  # typed twice, extracted once
    candidates = L.listing_fields(found).withColumn("route", F.lit(X.ROUTE_JSON)).unionByName(
        card_fields(found).withColumn("route", F.lit(X.ROUTE_CARDS)), allowMissingColumns=True)
    part = F.when(F.size("issues") == 0, "clean").otherwise("quarantine")
    Q.validate_listings(candidates).withColumn("part", part) \
        .write.mode("overwrite").partitionBy("part").parquet(f"{out}/listings")
    quarantine = spark.read.parquet(f"{out}/listings").where(F.col("part") == "quarantine")
    issues = quarantine.select(F.explode("issues").alias("issue")).groupBy("issue").count()
    for row in issues.collect():  # one row per kind of issue
        log.info("validate_listings: %s = %d", row["issue"], row["count"])
    return quarantine.select(*schemas.ITEM_KEY, "route", "listing_id", "issues")


def validate_markets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine seed rows with missing, untrimmed or repeated values; write
    the accepted list (``accepted/``) and the quarantine (``quarantine/``)."""
    out = out_dir or fresh_dir(spark, "validate_markets")
    markets = T.read_markets(spark, data_dir)
    issues = Q.validate_markets(markets)
    issues.write.mode("overwrite").parquet(f"{out}/quarantine")
    stored = spark.read.parquet(f"{out}/quarantine")
    markets.join(stored.select("seed_idx").distinct(), "seed_idx", "left_anti") \
        .write.mode("overwrite").parquet(f"{out}/accepted")
    return stored


def validate_crawl_runs(spark: SparkSession, data_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Quarantine crawl requests that ask for nothing or name unknown markets."""
    out = out_dir or fresh_dir(spark, "validate_crawl_runs")
    issues = Q.validate_crawl_runs(T.read_crawl_runs(spark, data_dir),
                                   T.read_markets(spark, data_dir))
    issues.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def sample_pages_for_review(spark: SparkSession, data_dir: str, k: int = 50,
                            seed: int = 7) -> DataFrame:
    """Up to ``k`` distinct stored pages per host and extraction reason,
    drawn uniformly and reproducibly."""
    pages = R.distinct_extracted(extracted_pages(spark, data_dir)) \
        .select(*PAGE_COLS, url_host(F.col("url")).alias("host"), "reason")
    return stratified_sample(pages, ["host", "reason"], PAGE_COLS, k=k, seed=seed)


# ---------------------------------------------------------------- request log

def dedupe_fetch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request log with rows shipped twice kept once."""
    return FL.dedupe_fetch_log(T.read_fetch_log(spark, data_dir))


def http_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts per host, UTC day and outcome (status or error)."""
    return FL.http_status_report(T.read_fetch_log(spark, data_dir))


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crawl and URL: attempts, first and final outcome, and whether retries recovered the
    page."""
    return FL.retry_outcomes(T.read_fetch_log(spark, data_dir))


def pacing_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive first requests of a crawl whose idle gap was shorter than the crawl's
    delay."""
    return FL.pacing_violations(T.read_fetch_log(spark, data_dir),
                                T.read_crawl_runs(spark, data_dir))


def host_pacing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host and day: first requests, mean idle gap between consecutive
    requests of a crawl and the share of gaps shorter than the crawl's delay."""
    return FL.host_pacing_report(T.read_fetch_log(spark, data_dir),
                                 T.read_crawl_runs(spark, data_dir))


def market_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market: attempts, URLs, failure shares by kind and the share of
    URLs whose last attempt succeeded."""
    return FL.market_fetch_health(T.read_fetch_log(spark, data_dir))


def late_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request-log rows written more than an hour after their request finished."""
    return FL.late_log_rows(T.read_fetch_log(spark, data_dir))


def fetch_latency_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact per-host latency: attempts, min, max and nearest-rank p50 / p95."""
    return FL.fetch_latency_stats(T.read_fetch_log(spark, data_dir))


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50 / p95 / p99 latency per host and UTC day."""
    return FL.approx_latency_quantiles(T.read_fetch_log(spark, data_dir))


def reconcile_log_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where logged responses and stored pages disagree, per crawl, URL and status."""
    return FL.reconcile_log_pages(T.read_fetch_log(spark, data_dir),
                                  T.read_search_pages(spark, data_dir))


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crawl: frontier URLs attempted, stored and turned into listings."""
    crawl_runs = T.read_crawl_runs(spark, data_dir)
    f = frontier(spark, data_dir).select(*A.FRONTIER_COLUMNS)
    pages = T.read_search_pages(spark, data_dir)
    looked = A.lookup_results(f, extracted_pages(spark, data_dir).drop("items"))
    per_crawl = looked.groupBy("crawl_id").agg(F.sum("n_items").alias("listings"))
    return FL.crawl_coverage(crawl_runs, f, T.read_fetch_log(spark, data_dir), pages, per_crawl)


# ---------------------------------------------------------------- judging prices

def comparable_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each listing the nearest similar ones and their asking prices."""
    return CO.comparable_listings(archive_observations(spark, data_dir))


def price_estimates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each listing's price as other listings' prices and fields tell it. Stores the model
    (``model/``, ``market_levels/``) and its error beside that of the market medians
    (``errors/``)."""
    out = out_dir or fresh_dir(spark, "price_estimates")
    listings = materialize(PR.priced_listings(archive_observations(spark, data_dir)))
    for table, name in zip(PR.fit(listings), ("model", "market_levels")):
        table.write.mode("overwrite").parquet(f"{out}/{name}")
    PR.estimate(listings, spark.read.parquet(f"{out}/model"),
                spark.read.parquet(f"{out}/market_levels")) \
        .write.mode("overwrite").parquet(f"{out}/estimates")
    estimates = spark.read.parquet(f"{out}/estimates")
    PR.estimate_errors(estimates).write.mode("overwrite").parquet(f"{out}/errors")
    log.info("price_estimates: %s", spark.read.parquet(f"{out}/errors").first())
    return estimates


def market_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each market's price level month by month, from repeated prices of the same listings."""
    return PI.market_price_index(archive_observations(spark, data_dir))


# ---------------------------------------------------------------- change over time

def listing_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of each market's listings still on offer after each number of days."""
    pages = materialize(R.distinct_extracted(extracted_pages(spark, data_dir)))
    obs = L.observations(L.listing_fields(X.flatten_listings(pages)))
    return SV.listing_survival(obs, pages.drop("items"))


def recrawl_plan(spark: SparkSession, data_dir: str, per_page: float = 1.0) -> DataFrame:
    """How often each result page changes and how many visits a day it should get, on average
    ``per_page`` for the pages of a host."""
    return RC.recrawl_plan(extracted_pages(spark, data_dir), per_page)


def find_card_selectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The markup that holds the listing cards on each site and month."""
    return SE.find_card_selectors(X.extract_pages(stored_pages(spark, data_dir), keep_html=True))


def site_redesigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The days on which a site's pages began to be extracted in another way."""
    return RD.site_redesigns(extracted_pages(spark, data_dir).drop("items"))


def same_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of listings on two sites that are the same property by what they say of it."""
    return SP.same_properties(archive_observations(spark, data_dir))
