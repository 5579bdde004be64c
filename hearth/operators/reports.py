"""Page-level reports over extracted pages.

Inputs are ``extract_pages`` output (optionally with ``results_path``); most
reports first drop exact repeated rows with :func:`distinct_extracted`. All
aggregations are partial (map-side combined) before their shuffle, so a hot
host or market does not concentrate raw rows in one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth import schemas
from hearth.functions.fields import standard_json
from hearth.functions.timeparts import utc_date
from hearth.functions.urls import url_host, url_page_num, url_slug
from hearth.operators.extract import ROUTE_CARDS, ROUTE_JSON
from hearth.operators.layout import first_per_key


def distinct_extracted(extracted: DataFrame) -> DataFrame:
    """Extracted pages with exact repeated stored rows counted once.

    Deduplicating after extraction means the shuffle carries the extraction
    result, not the page body."""
    return first_per_key(extracted, schemas.PAGE_KEY)


def page_counts(extracted: DataFrame) -> DataFrame:
    """One row per distinct stored page: ``route``, ``reason`` and
    ``listing_count``, 0 for empty pages."""
    return distinct_extracted(extracted).select(
        *schemas.PAGE_KEY, "route", "reason", F.col("n_items").alias("listing_count"))


def count_listings(extracted: DataFrame, by: Iterable[str] = ("crawl_id",)) -> DataFrame:
    """Listings (items of distinct stored pages) per group; groups whose pages
    yield nothing get 0."""
    keys = list(by)
    return (distinct_extracted(extracted).groupBy(*keys)
            .agg(F.sum("n_items").cast("bigint").alias("listing_count")))


def extraction_report(extracted: DataFrame, by: Iterable[str] = ("host",)) -> DataFrame:
    """Pages and listings per group, route and reason, over distinct pages.
    ``host`` is derived from ``url`` when requested and absent."""
    keys = list(by)
    df = distinct_extracted(extracted)
    if "host" in keys and "host" not in df.columns:
        df = df.withColumn("host", url_host(F.col("url")))
    return (df.groupBy(*keys, "route", "reason")
            .agg(F.count(F.lit(1)).alias("pages"),
                 F.sum("n_items").cast("bigint").alias("listings")))


def card_fallback_rate(extracted: DataFrame) -> DataFrame:
    """Daily share of distinct HTTP 200 pages that fell back to cards, per host."""
    df = distinct_extracted(extracted.where(F.col("http_status") == 200))
    return (df.groupBy(url_host(F.col("url")).alias("host"),
                       utc_date(F.col("fetched_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("pages"),
                 F.count(F.when(F.col("route") == ROUTE_CARDS, 1)).alias("card_pages"))
            .withColumn("fallback_share", F.col("card_pages") / F.col("pages")))


def pagination_depth(extracted: DataFrame) -> DataFrame:
    """Per crawl and market slug: distinct page numbers stored, the deepest
    page that took the JSON route (0 if none) and the first HTTP 200 page
    whose search found nothing (null if none)."""
    df = (distinct_extracted(extracted)
          .withColumn("slug", url_slug(F.col("url")))
          .withColumn("page_num", url_page_num(F.col("url"))))
    return (df.groupBy("crawl_id", "slug")
            .agg(F.count_distinct("page_num").alias("pages_stored"),
                 F.coalesce(F.max(F.when(F.col("route") == ROUTE_JSON, F.col("page_num"))),
                            F.lit(0)).alias("last_full_page"),
                 F.min(F.when((F.col("http_status") == 200) & (F.col("reason") == "no_results"),
                              F.col("page_num"))).alias("first_empty_page")))


def results_path_profile(extracted: DataFrame) -> DataFrame:
    """Pages per host, day and location of the listing results in the
    embedded JSON; a new path on a day flags a site layout change. Needs
    ``extract_pages(..., keep_path=True)``."""
    df = distinct_extracted(extracted).where(F.col("reason") == "ok")
    return (df.groupBy(url_host(F.col("url")).alias("host"),
                       utc_date(F.col("fetched_at")).alias("day"),
                       F.col("results_path").alias("path"))
            .agg(F.count(F.lit(1)).alias("pages")))


def payload_key_profile(listings: DataFrame) -> DataFrame:
    """Per host, how many JSON-route object payloads carry each top-level key,
    and that count's share of the host's object payloads."""
    objects = (listings.where(F.col("route") == ROUTE_JSON)
               .select(url_host(F.col("url")).alias("host"),
                       F.json_object_keys(standard_json(F.col("payload"))).alias("keys"))
               .where(F.col("keys").isNotNull()))
    totals = objects.groupBy("host").agg(F.count(F.lit(1)).alias("objects"))
    per_key = (objects.select("host", F.explode(F.array_distinct("keys")).alias("field"))
               .groupBy("host", "field").agg(F.count(F.lit(1)).alias("listings_with_key")))
    return (per_key.join(totals, "host")
            .select("host", "field", "listings_with_key",
                    (F.col("listings_with_key") / F.col("objects")).alias("share")))


def validate_pages(extracted: DataFrame) -> DataFrame:
    """Distinct stored pages with ``issue``: the first of ``missing_body``,
    ``http_<status>`` and a search reason other than ``ok``; null for a clean
    page."""
    issue = (F.when(F.col("reason") == "no_page", F.lit("missing_body"))
             .when(F.col("http_status") != 200,
                   F.concat(F.lit("http_"), F.col("http_status").cast("string")))
             .when(F.col("reason") != "ok", F.col("reason")))
    return distinct_extracted(extracted).withColumn("issue", issue)
