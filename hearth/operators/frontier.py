"""Seeds and the URL frontier: which search pages each crawl asks for."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.functions.urls import location_slug, page_url
from hearth.operators.layout import small_side

# The market the single-market run searches by default.
DEFAULT_SEED = 20


def pick_seeds(markets: DataFrame, indices: Iterable[int] = (DEFAULT_SEED,)) -> DataFrame:
    """Markets whose ``seed_idx`` is in ``indices``, columns unchanged. A
    repeated index still gives its row once; an empty list gives no rows."""
    wanted = sorted({int(i) for i in indices})
    if not wanted:
        return markets.where(F.lit(False))
    return markets.where(F.col("seed_idx").isin(wanted))


def location_slugs(markets: DataFrame) -> DataFrame:
    """Markets with ``slug``, the form-encoded ``capital + ", " + abbreviation``.
    Nothing is trimmed or case-folded; a null part gives a null slug."""
    return markets.withColumn("slug", location_slug(F.col("capital"), F.col("abbreviation")))


def seed_pages(seeds: DataFrame, max_page: int) -> DataFrame:
    """Seeds with ``page_num`` from 1 to ``max_page`` (none when below 1). Put
    ``location_slugs`` first so each location is encoded once per seed."""
    pages = F.when(F.lit(max_page) >= 1, F.sequence(F.lit(1), F.lit(max_page)))
    return seeds.select("*", F.explode(pages).alias("page_num"))


def page_urls(df: DataFrame, base_url: str) -> DataFrame:
    """Adds ``url`` from ``slug`` and ``page_num`` under ``base_url``."""
    return df.withColumn("url", page_url(F.lit(base_url), F.col("slug"), F.col("page_num")))


def expand_pages(crawl_runs: DataFrame, carry: Iterable[str] = ()) -> DataFrame:
    """One row per crawl, per entry of ``seeds`` (``seed_ord``, 0-based) and per
    ``page_num`` from 1 to ``max_page``.

    A null, zero or negative ``max_page`` gives no rows, as does a null seed.
    Entries are taken as stored: a repeated market is expanded once per
    occurrence, and unknown markets are still expanded. ``carry`` names extra
    crawl columns to keep.
    """
    extra = list(carry)
    pages = F.when(F.col("max_page") >= 1, F.sequence(F.lit(1), F.col("max_page")))
    return (crawl_runs
            .select("crawl_id", *extra, F.posexplode("seeds").alias("seed_ord", "seed_idx"),
                    "max_page")
            .where(F.col("seed_idx").isNotNull())
            .select("crawl_id", "seed_ord", "seed_idx", *extra,
                    F.explode(pages).alias("page_num")))


def build_frontier(crawl_runs: DataFrame, markets: DataFrame,
                   carry: Iterable[str] = ()) -> DataFrame:
    """Every search URL each crawl requests: ``crawl_id, seed_ord, seed_idx,
    page_num, slug, url`` (plus ``carry`` crawl columns).

    Entries naming no market, or a market with a null slug, are dropped. The
    market list is a small, fixed seed table, joined by broadcast after a
    size check.
    """
    extra = list(carry)
    slugs = location_slugs(markets).select("seed_idx", "slug").where(F.col("slug").isNotNull())
    expanded = expand_pages(crawl_runs, carry=["base_url", *[c for c in extra if c != "base_url"]])
    joined = expanded.join(small_side(slugs), "seed_idx", "inner")
    return joined.select(
        "crawl_id", "seed_ord", "seed_idx", "page_num", "slug",
        page_url(F.col("base_url"), F.col("slug"), F.col("page_num")).alias("url"),
        *extra)


def paginate_until_empty(pages: DataFrame) -> DataFrame:
    """Pages a paginating crawler would fetch if it stopped at the first page
    yielding nothing: per ``crawl_id, seed_ord``, pages up to and including
    the first with ``n_items == 0``. Input: extracted frontier pages (a
    frontier row without a page yields nothing)."""
    stop = F.min(F.when(F.col("n_items") == 0, F.col("page_num"))).over(
        Window.partitionBy("crawl_id", "seed_ord"))
    return (pages.withColumn("_stop", stop)
            .where(F.col("_stop").isNull() | (F.col("page_num") <= F.col("_stop")))
            .select("crawl_id", "seed_ord", "seed_idx", "page_num", "url",
                    F.col("n_items").cast("int").alias("n_items")))
