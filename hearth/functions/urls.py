"""URL expressions: form encoding of locations and parts of search URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scheme and authority, then the first path segment.
_HOST = r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^@/?#]*@)?([^:/?#]*)"
_FIRST_SEGMENT = r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*/([^/?#]*)"
_LATER_PAGE = r"/([0-9]+)_p$"


def form_encode(text: Column) -> Column:
    """HTML-form encoding over UTF-8 bytes: ASCII letters, digits and ``_ . - ~``
    stay, a space becomes ``+``, every other byte becomes ``%XX`` (upper-case).

    ``url_encode`` already does this except that it keeps ``*`` and escapes
    ``~``; two literal replacements fix those.
    """
    encoded = F.url_encode(text)
    encoded = F.replace(encoded, F.lit("*"), F.lit("%2A"))
    return F.replace(encoded, F.lit("%7E"), F.lit("~"))


def location_slug(capital: Column, abbreviation: Column) -> Column:
    """The location text of search URLs: ``capital + ", " + abbreviation``,
    form-encoded. Null when either part is null."""
    return form_encode(F.concat(capital, F.lit(", "), abbreviation))


def page_url(base_url: Column, slug: Column, page_num: Column) -> Column:
    """``<base>/<slug>/`` for page 1 (trailing slash), ``<base>/<slug>/<n>_p``
    for later pages (no trailing slash)."""
    return F.when(page_num == 1, F.concat(base_url, F.lit("/"), slug, F.lit("/"))) \
        .otherwise(F.concat(base_url, F.lit("/"), slug, F.lit("/"),
                            page_num.cast("string"), F.lit("_p")))


def url_host(url: Column) -> Column:
    """Lower-cased host part of a URL; null when the URL has none."""
    host = F.regexp_extract(url, _HOST, 1)
    return F.lower(F.when(host != "", host))


def url_slug(url: Column) -> Column:
    """The first path segment after the host, as stored."""
    return F.when(url.rlike(_FIRST_SEGMENT), F.regexp_extract(url, _FIRST_SEGMENT, 1))


def url_page_num(url: Column) -> Column:
    """Result page number of a search URL: 1 for a URL ending in ``/``, n for
    one ending in ``/<n>_p``; null otherwise."""
    later = F.regexp_extract(url, _LATER_PAGE, 1)
    return F.when(url.endswith("/"), F.lit(1)) \
        .when(later != "", later.try_cast("int"))
