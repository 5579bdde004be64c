"""Operators over stored pages that need no extraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth import schemas
from hearth.operators.layout import first_per_key


def ok_pages(pages: DataFrame) -> DataFrame:
    """Stored pages with HTTP 200 and a body."""
    return pages.where((F.col("http_status") == 200) & F.col("html").isNotNull())


def latest_page_per_url(pages: DataFrame) -> DataFrame:
    """The most recent successful stored page of every URL across crawls, with
    ``n_fetches``, the number of distinct successful rows of the URL.

    Fetches are counted without bodies, so that older bodies can be discarded
    before the shuffle.
    """
    ok = ok_pages(pages).select("url", "crawl_id", "fetched_at", "html")
    latest = first_per_key(ok, ["url"], [F.col("fetched_at").desc(), F.col("crawl_id").desc()])
    fetches = (ok.select("url", "crawl_id", "fetched_at").distinct()
               .groupBy("url").agg(F.count(F.lit(1)).alias("n_fetches")))
    return (latest.hint("merge").join(fetches, "url")
            .select("url", "crawl_id", "fetched_at", "html", "n_fetches"))


def latest_per_crawl_url(pages: DataFrame) -> DataFrame:
    """The stored row with the latest ``fetched_at`` per crawl and URL,
    whatever its status or body. The result is hash-partitioned and sorted
    by ``(crawl_id, url)``, so a merge join on that key reuses both."""
    newest = [F.col("fetched_at").desc(), F.col("http_status")]  # ties are identical copies
    return first_per_key(pages.select("crawl_id", "url", "fetched_at", "http_status", "html"),
                         ["crawl_id", "url"], newest)


def duplicate_content_pages(pages: DataFrame) -> DataFrame:
    """Groups of two or more distinct URLs of one crawl whose successful pages
    are byte-identical: ``crawl_id, urls`` (sorted) and ``n_urls``.

    Bodies are grouped by SHA-256 digest plus length instead of by the body
    itself, so the shuffle moves 40 bytes per page, not the page.
    """
    keyed = (ok_pages(pages)
             .select("crawl_id", "url",
                     F.sha2(F.col("html"), 256).alias("digest"),
                     F.length("html").alias("n_chars")))
    return (keyed.groupBy("crawl_id", "digest", "n_chars")
            .agg(F.array_sort(F.collect_set("url")).alias("urls"))
            .withColumn("n_urls", F.size("urls"))
            .where(F.col("n_urls") >= 2)
            .select("crawl_id", "urls", "n_urls"))


def distinct_page_keys(pages: DataFrame) -> DataFrame:
    """Keys and status of distinct stored rows, without bodies."""
    return pages.select(*schemas.PAGE_KEY, "http_status").dropDuplicates(schemas.PAGE_KEY)
