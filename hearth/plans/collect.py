"""Seeds to listings: the crawler's own flow as one chain of operators.

``collect_seed_listings`` turns seeds into the listings on their first
``max_page`` result pages, in page order then item order, from either a stored
page archive or a live transport.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.operators import extract as X
from hearth.operators import frontier as FR
from hearth.operators.layout import materialize
from hearth.operators.pages import latest_page_per_url, ok_pages
from hearth.sources.fetch import Transport, fetch_pages


def seed_frontier(seeds: DataFrame, max_page: int, base_url: str) -> DataFrame:
    """``seed_idx, slug, page_num, url`` for each seed's first ``max_page``
    pages."""
    return (seeds.transform(FR.location_slugs).select("seed_idx", "slug")
            .transform(lambda df: FR.seed_pages(df, max_page))
            .transform(lambda df: FR.page_urls(df, base_url)))


def archive_source(pages: DataFrame, urls: list[str] | None = None) -> DataFrame:
    """Each URL's latest successful stored page (``url, html``); ``urls``
    narrows the scan with a filter the Parquet reader can use."""
    ok = ok_pages(pages)
    if urls is not None:
        ok = ok.where(F.col("url").isin(urls))
    return latest_page_per_url(ok).select("url", "html")


def collect_seed_listings(seeds: DataFrame, max_page: int, base_url: str,
                          pages: DataFrame | None = None, transport: Transport | None = None,
                          delay_s: float = 5.0,
                          sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Listings of each seed's first ``max_page`` pages: ``seed_idx,
    page_num, url, route, reason, pos, payload``. Pages come from the stored
    archive ``pages`` (latest successful fetch of each URL) or are fetched
    through ``transport`` at ``delay_s`` between a seed's requests. A URL
    with no page yields nothing."""
    frontier = seed_frontier(seeds, max_page, base_url)
    if pages is not None:
        wanted = pages.join(frontier.select("url").distinct(), "url", "left_semi")
        found = frontier.join(archive_source(wanted), "url", "inner")
    elif transport is not None:
        requests = frontier.select(F.col("seed_idx").cast("long").alias("crawl_id"),
                                   F.lit(0).alias("seed_ord"), "seed_idx", "page_num", "url",
                                   F.lit(delay_s).alias("delay_s"))
        # Store fetched pages before anything reads them: a second action over
        # an unmaterialised fetch would send every request again.
        fetched = materialize(fetch_pages(requests, transport, sleep=sleep))
        found = fetched.where(F.col("html").isNotNull())
    else:
        raise ValueError("pass stored pages or a transport")
    listings = X.flatten_listings(X.extract_pages(found))
    return listings.select("seed_idx", "page_num", "url", "route", "reason", "pos", "payload")
