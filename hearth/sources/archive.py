"""Resolve frontier URLs against a stored page archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.operators.extract import NO_PAGE, ROUTE_CARDS
from hearth.operators.layout import first_per_key
from hearth.operators.pages import latest_per_crawl_url

NOT_IN_ARCHIVE = "not_in_archive"

FRONTIER_COLUMNS = ["crawl_id", "seed_ord", "seed_idx", "page_num", "url"]


def lookup_pages(frontier: DataFrame, pages: DataFrame) -> DataFrame:
    """One row per frontier row with the stored page of its crawl and URL
    (latest ``fetched_at``; URLs match byte for byte): ``fetched_at``,
    ``http_status``, ``html``, and ``fetch_error`` = ``not_in_archive`` when
    there is none. Stored pages no frontier row asks for are not returned.

    The latest-row pick is hash-partitioned and sorted on ``(crawl_id, url)``
    and the merge join reuses both, so page bodies are shuffled and sorted
    once. The hint keeps the planner from broadcasting page bodies on the
    strength of a compressed-size estimate.
    """
    latest = latest_per_crawl_url(pages).hint("merge")
    joined = frontier.join(latest, ["crawl_id", "url"], "left")
    return joined.select(
        *[c for c in frontier.columns],
        "fetched_at", "http_status", "html",
        F.when(F.col("fetched_at").isNull(), F.lit(NOT_IN_ARCHIVE)).alias("fetch_error"))


def lookup_results(frontier: DataFrame, extracted: DataFrame) -> DataFrame:
    """One row per frontier row with what the stored page of its crawl and URL
    yielded (latest ``fetched_at``): ``route``, ``reason``, ``items``, ``n_items``;
    reason ``no_page`` and no items when there is none.

    Takes extracted pages, so bodies stay where they are read and only results are
    shuffled. Leave ``items`` out of ``extracted`` to move nothing but counts.
    """
    missing = {"route": F.lit(ROUTE_CARDS), "reason": F.lit(NO_PAGE),
               "items": F.array().cast("array<string>"), "n_items": F.lit(0)}
    results = [c for c in missing if c in extracted.columns]
    latest = first_per_key(
        extracted.select("crawl_id", "url", "fetched_at", "http_status", *results),
        ["crawl_id", "url"], [F.col("fetched_at").desc(), F.col("http_status")])
    joined = frontier.join(latest.select("crawl_id", "url", *results).hint("merge"),
                           ["crawl_id", "url"], "left")
    return joined.select(*frontier.columns,
                         *[F.coalesce(F.col(c), missing[c]).alias(c) for c in results])
