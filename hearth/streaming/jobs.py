"""Structured Streaming jobs over folders of arriving Parquet files.

Each job reads its source folder as a stream in bounded micro-batches
(``files_per_batch`` files each), checkpoints progress under
``<out_dir>/_checkpoint`` and can be stopped and restarted from there with no
row lost or doubled. The ``run_*`` helpers drain everything available
(``availableNow``) and return the resulting table; a long-running deployment
starts the same query with a processing-time trigger instead.

Repeated rows are removed with streaming deduplication on the row key. Its state
keeps every key (in RocksDB, so on disk), which makes any arrival order exact.

Tables that change per key (reports, current listings, first sightings) are
kept by idempotent keyed merges from ``foreachBatch``, so a replayed batch
after a failure leaves them unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth import schemas
from hearth.functions.timeparts import utc_hour
from hearth.operators import extract as X
from hearth.operators import fetchlog as FL
from hearth.operators import listings as L
from hearth.operators.history import OBS_KEY, merge_current_listings, read_current_listings
from hearth.sinks.merge import merge_by_key, read_merged

LISTING_COLS = ["crawl_id", "url", "fetched_at", "http_status", "route", "reason", "pos",
                "payload"]


def read_stream(spark: SparkSession, source_dir: str, schema: T.StructType,
                files_per_batch: int = 1) -> DataFrame:
    """A Parquet folder as a stream of bounded micro-batches."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir))


def _distinct(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.dropDuplicates(keys)


def _distinct_extracted(spark: SparkSession, source_dir: str, files_per_batch: int) -> DataFrame:
    """Arriving pages extracted, repeats dropped afterwards: bodies are not shuffled."""
    pages = read_stream(spark, source_dir, schemas.SEARCH_PAGES, files_per_batch)
    return _distinct(X.extract_pages(pages), schemas.PAGE_KEY)


def _drain(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _merge_counts(spark: SparkSession, target: str, keys: list[str]
                  ) -> Callable[[DataFrame, int], None]:
    """Merges each batch of updated counts into the table at ``target``.

    A stream with state shuffles without adaptive execution, as its state belongs to fixed
    partitions. The counts that it hands over are planned by then, so their merge can follow
    the setting of ``spark``: otherwise every shuffle partition writes a file of its own to
    every part of the table."""
    setting = "spark.sql.adaptive.enabled"
    adaptive = spark.conf.get(setting)

    def upsert(batch: DataFrame, _batch_id: int) -> None:
        conf = batch.sparkSession.conf  # the stream's own session
        before = conf.get(setting)
        conf.set(setting, adaptive)
        try:
            merge_by_key(target, batch, keys)
        finally:
            conf.set(setting, before)

    return upsert


def run_extract_listings(spark: SparkSession, source_dir: str, out_dir: str,
                         files_per_batch: int = 1) -> DataFrame:
    """Extract listings from stored pages as they arrive and append them to
    ``<out_dir>/listings``; a repeat of a page arriving later adds nothing."""
    pages = _distinct_extracted(spark, source_dir, files_per_batch)
    listings = X.flatten_listings(pages).select(*LISTING_COLS)
    _drain(listings.writeStream.format("parquet").outputMode("append")
           .option("path", f"{out_dir}/listings"), f"{out_dir}/_checkpoint")
    return spark.read.parquet(f"{out_dir}/listings")


def run_extraction_report(spark: SparkSession, source_dir: str, out_dir: str,
                          files_per_batch: int = 1) -> DataFrame:
    """Keep ``<out_dir>/report`` (pages and listings per crawl, route and
    reason over distinct pages) up to date as pages arrive. Late pages of any
    age are counted."""
    pages = _distinct_extracted(spark, source_dir, files_per_batch)
    counts = (pages.groupBy("crawl_id", "route", "reason")
              .agg(F.count(F.lit(1)).alias("pages"),
                   F.sum("n_items").cast("bigint").alias("listings")))
    target = f"{out_dir}/report"
    _drain(counts.writeStream.outputMode("update")
           .foreachBatch(_merge_counts(spark, target, ["crawl_id", "route", "reason"])),
           f"{out_dir}/_checkpoint")
    return read_merged(spark, target)


def run_dedupe_fetch_log(spark: SparkSession, source_dir: str, out_dir: str,
                         files_per_batch: int = 1) -> DataFrame:
    """Append each distinct request-log row once to ``<out_dir>/clean_log``;
    a copy arriving later is dropped."""
    log = _distinct(read_stream(spark, source_dir, schemas.FETCH_LOG, files_per_batch),
                      schemas.FETCH_LOG.names)
    _drain(log.writeStream.format("parquet").outputMode("append")
           .option("path", f"{out_dir}/clean_log"), f"{out_dir}/_checkpoint")
    return spark.read.parquet(f"{out_dir}/clean_log")


def run_host_hourly_status(spark: SparkSession, source_dir: str, out_dir: str,
                           files_per_batch: int = 1) -> DataFrame:
    """Attempts per host, UTC hour and outcome over distinct log rows, kept in
    ``<out_dir>/hourly``. Rows logged days late still count."""
    log = _distinct(read_stream(spark, source_dir, schemas.FETCH_LOG, files_per_batch),
                      schemas.FETCH_LOG.names)
    counts = (log.groupBy("host", utc_hour(F.col("requested_at")).alias("window_start"),
                          FL.outcome(F.col("http_status"), F.col("error")).alias("outcome"))
              .agg(F.count(F.lit(1)).alias("attempts")))
    target = f"{out_dir}/hourly"
    _drain(counts.writeStream.outputMode("update")
           .foreachBatch(_merge_counts(spark, target, ["host", "window_start", "outcome"])),
           f"{out_dir}/_checkpoint")
    return read_merged(spark, target)


def run_crawl_progress(spark: SparkSession, source_dir: str, out_dir: str,
                       files_per_batch: int = 1) -> DataFrame:
    """Per-URL request progress kept in ``<out_dir>/url_progress``; returns the
    per-crawl view: attempts, URLs attempted, URLs with a 200, first and last
    request."""
    log = _distinct(read_stream(spark, source_dir, schemas.FETCH_LOG, files_per_batch),
                      schemas.FETCH_LOG.names)
    per_url = (log.groupBy("crawl_id", "url")
               .agg(F.count(F.lit(1)).alias("attempts"),
                    F.max((F.col("http_status") == 200).cast("int")).alias("ok"),
                    F.min("requested_at").alias("first_request"),
                    F.max("requested_at").alias("last_request")))
    target = f"{out_dir}/url_progress"
    _drain(per_url.writeStream.outputMode("update")
           .foreachBatch(_merge_counts(spark, target, ["crawl_id", "url"])),
           f"{out_dir}/_checkpoint")
    return crawl_progress(read_merged(spark, target))


def crawl_progress(url_progress: DataFrame) -> DataFrame:
    """Per crawl from the per-URL progress table."""
    return (url_progress.groupBy("crawl_id")
            .agg(F.sum("attempts").cast("bigint").alias("attempts"),
                 F.count(F.lit(1)).alias("urls_attempted"),
                 F.count(F.when(F.col("ok") == 1, 1)).alias("urls_ok"),
                 F.min("first_request").alias("first_request"),
                 F.max("last_request").alias("last_request")))


def _stream_observations(spark: SparkSession, source_dir: str, files_per_batch: int) -> DataFrame:
    """Arriving observations with their payload. A merge gets whole batches, all columns
    computed, so typed fields that no merge uses are left out here."""
    pages = read_stream(spark, source_dir, schemas.SEARCH_PAGES, files_per_batch)
    listings = X.flatten_listings(X.extract_pages(pages))
    return L.observations(L.listing_fields(listings, keep=["payload"])) \
        .select(*OBS_KEY, "slug", "payload")


def run_new_listings(spark: SparkSession, source_dir: str, out_dir: str,
                     files_per_batch: int = 1) -> DataFrame:
    """Each listing's first sighting (earliest ``fetched_at``; ties: smallest
    url, then pos), kept in ``<out_dir>/first_seen``. A late, older page
    replaces a later first sighting."""
    obs = _stream_observations(spark, source_dir, files_per_batch)
    target = f"{out_dir}/first_seen"
    order = [F.col("first_seen").asc(), F.col("url").asc(), F.col("pos").asc()]

    def upsert(batch: DataFrame, _batch_id: int) -> None:
        rows = batch.select("listing_id", F.col("fetched_at").alias("first_seen"), "crawl_id",
                            "url", "slug", "payload", "pos")
        merge_by_key(target, rows, ["listing_id"], order)

    _drain(obs.writeStream.outputMode("append").foreachBatch(upsert), f"{out_dir}/_checkpoint")
    return read_merged(spark, target).drop("pos")


def run_listings_upsert(spark: SparkSession, source_dir: str, out_dir: str,
                        files_per_batch: int = 1) -> DataFrame:
    """Keep the current-listings table under ``<out_dir>/current_listings`` up
    to date as pages arrive; an older page arriving late never replaces a
    newer payload."""
    obs = _stream_observations(spark, source_dir, files_per_batch)
    target = f"{out_dir}/current_listings"

    def upsert(batch: DataFrame, _batch_id: int) -> None:
        merge_current_listings(target, batch)

    _drain(obs.writeStream.outputMode("append").foreachBatch(upsert), f"{out_dir}/_checkpoint")
    return read_current_listings(spark, target)
