"""Extraction over tables of stored pages.

Each stored page is routed to the listing results in its embedded JSON or,
failing that, to its listing cards. Selection runs as JVM regular expressions;
only the embedded JSON text is handed to a Python worker, once per page.
All operators are row-wise (no shuffle), carry other columns through and also
accept streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth import schemas
from hearth.functions import html as H
from hearth.functions import jsonsearch as J

NO_PAGE = "no_page"
ROUTE_JSON = "json"
ROUTE_CARDS = "cards"


def distinct_pages(pages: DataFrame) -> DataFrame:
    """Stored pages with exact repeats removed.

    Rows equal on ``crawl_id, url, fetched_at`` are identical copies, so the
    key alone decides; the page body is never compared.
    """
    return pages.dropDuplicates(schemas.PAGE_KEY)


def embedded_json(pages: DataFrame, element_id: str = "__NEXT_DATA__") -> DataFrame:
    """Adds ``json_text``: the first non-empty embedded script with that id."""
    return pages.withColumn("json_text", H.embedded_json_text(F.col("html"), element_id))


def parse_status(pages: DataFrame, element_id: str = "__NEXT_DATA__") -> DataFrame:
    """Adds ``json_text`` and ``parse_status`` (``no_json``, ``bad_json``,
    ``ok``). A bad page affects only its own row."""
    with_text = embedded_json(pages, element_id)
    return with_text.withColumn("parse_status", J.parse_status(F.col("json_text")))


def find_results(pages: DataFrame, key: str = J.RESULTS_KEY,
                 element_id: str = "__NEXT_DATA__") -> DataFrame:
    """Adds ``reason``, ``items`` and ``results_path`` from searching the
    embedded JSON for ``key``."""
    found = J.search_results(H.embedded_json_text(F.col("html"), element_id), key)
    return (pages.withColumn("_found", found)
            .withColumn("reason", F.col("_found.reason"))
            .withColumn("items", F.col("_found.items"))
            .withColumn("results_path", F.col("_found.path"))
            .drop("_found"))


def select_cards(pages: DataFrame, tag: str = "article", attr: str | None = "data-test",
                 value: str | None = "property-card") -> DataFrame:
    """Adds ``cards`` (outer HTML, document order, never null) and ``n_cards``."""
    return (pages.withColumn("cards", H.select_elements(F.col("html"), tag, attr, value))
            .withColumn("n_cards", F.size("cards")))


def extract_pages(pages: DataFrame, key: str = J.RESULTS_KEY,
                  element_id: str = "__NEXT_DATA__", keep_html: bool = False,
                  keep_path: bool = False) -> DataFrame:
    """Adds ``route``, ``reason``, ``items`` and ``n_items``.

    ``reason`` is ``no_page`` for a null body, else the search reason. Pages
    with reason ``ok`` take the JSON route and its items; all others take
    their cards, each as ``{"html": ...}``. Never both, and ``items`` is never
    null. The HTTP status is not looked at. ``html`` is dropped unless
    ``keep_html``; ``results_path`` is kept when ``keep_path``.

    The search UDF is evaluated once per page: its result is projected first
    and the card branch is a lazy ``CASE WHEN`` arm.
    """
    html = F.col("html")
    found = J.search_results(H.embedded_json_text(html, element_id), key)
    staged = pages.withColumn("_found", found)
    reason = F.when(html.isNull(), F.lit(NO_PAGE)).otherwise(F.col("_found.reason"))
    is_json = reason == J.OK
    cards = H.card_items(H.select_elements(html))
    items = F.when(is_json, F.col("_found.items")).otherwise(cards)
    out = (staged
           .withColumn("route", F.when(is_json, F.lit(ROUTE_JSON)).otherwise(F.lit(ROUTE_CARDS)))
           .withColumn("reason", reason)
           .withColumn("items", items)
           .withColumn("n_items", F.size("items")))
    if keep_path:
        out = out.withColumn("results_path", F.when(is_json, F.col("_found.path")))
    out = out.drop("_found")
    return out if keep_html else out.drop("html")


def flatten_listings(extracted: DataFrame) -> DataFrame:
    """One row per item: ``pos`` (0-based) and ``payload`` replace ``items``
    and ``n_items``. Pages with no items give no rows; duplicates are kept, so
    sorting by the page key and ``pos`` restores each page's item order."""
    rest = [c for c in extracted.columns if c not in ("items", "n_items")]
    # posexplode_outer + a null filter: a plain posexplode lets the optimizer
    # infer a size(items) > 0 filter below the projection, which would run the
    # search UDF twice.
    return (extracted.select(*rest, F.posexplode_outer("items").alias("pos", "payload"))
            .where(F.col("pos").isNotNull()))
