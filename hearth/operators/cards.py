"""Typed fields parsed from card-route listings.

A card is the outer HTML of a listing tile; its fields come from the markup
with JVM regular expressions: the listing id from the card's ``id`` or link,
the address line (``street, city, ST zip``), the price text, and the room
counts (``N bd``, ``N ba``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.functions.fields import PRICE_TEXT
from hearth.functions.urls import url_slug
from hearth.operators.extract import ROUTE_CARDS

_CARD_ID = r"""(?i)\sid\s*=\s*["']?card-([0-9]+)"""
_LINK = r"""(?i)<a\s(?:[^>]*\s)?href\s*=\s*["']?([^"'\s>]+)"""
_LINK_ID = r"/home/([0-9]+)/"
_ADDRESS = r"(?is)<address\b[^>]*>(.*?)</address\s*>"
# "street, city, ST zip": parts separated by a comma and one space, so a
# city's own leading or trailing spaces are kept.
_ADDRESS_PARTS = r"^(.*), ([^,]*), ([A-Za-z]{2}) ([0-9A-Za-z\-]+)$"
_PRICE = r"""(?is)<[a-z]+\s(?:[^>]*\s)?data-test\s*=\s*["']?price["']?(?:\s[^>]*)?>(.*?)</"""
_BEDS = r"(?i)([0-9]+)\s*bd\b"
_BATHS = r"(?i)([0-9]+(?:\.[0-9]+)?)\s*ba\b"
_TAGS = r"<[^>]*>"


def _group(text: Column, pattern: str, idx: int = 1) -> Column:
    found = F.regexp_extract(text, pattern, idx)
    return F.when(found != "", found)


def unescape_html(text: Column) -> Column:
    """Decode the five predefined HTML entities."""
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"),
                         ("&amp;", "&")):
        text = F.replace(text, F.lit(entity), F.lit(char))
    return text


def card_fields(listings: DataFrame) -> DataFrame:
    """Card-route listing rows (``flatten_listings`` output) with typed
    fields: ``listing_id, price_usd, beds, baths, street, city, state, zip,
    link``. Fields a card does not show are null."""
    html = F.get_json_object(F.col("payload"), "$.html")
    address = unescape_html(F.regexp_replace(_group(html, _ADDRESS), _TAGS, ""))
    price_text = F.trim(unescape_html(F.regexp_replace(_group(html, _PRICE), _TAGS, "")))
    price_digits = F.regexp_extract(price_text, PRICE_TEXT, 1)
    link = _group(html, _LINK)
    card_id = F.coalesce(_group(html, _CARD_ID), _group(link, _LINK_ID))
    return (listings.where(F.col("route") == ROUTE_CARDS)
            .select("crawl_id", "url", "fetched_at", "pos",
                    url_slug(F.col("url")).alias("slug"),
                    card_id.try_cast("bigint").alias("listing_id"),
                    F.when(price_digits != "",
                           F.replace(price_digits, F.lit(","), F.lit("")).try_cast("bigint"))
                    .alias("price_usd"),
                    _group(html, _BEDS).try_cast("int").alias("beds"),
                    _group(html, _BATHS).try_cast("double").alias("baths"),
                    _group(address, _ADDRESS_PARTS, 1).alias("street"),
                    _group(address, _ADDRESS_PARTS, 2).alias("city"),
                    _group(address, _ADDRESS_PARTS, 3).alias("state"),
                    _group(address, _ADDRESS_PARTS, 4).alias("zip"),
                    unescape_html(link).alias("link")))
