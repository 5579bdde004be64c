"""Which markup holds the listing cards, learned from pages that also carry JSON.

Pages with embedded results name their listings' ids. A selector (tag, attribute and value)
that finds one element for each of them finds the cards, also on pages without such results.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.functions.fields import listing_id
from hearth.functions.html import ATTRIBUTE, BLOCK_PATTERN, TAG_REST
from hearth.functions.jsonsearch import OK, PAGES_AT_ONCE
from hearth.functions.timeparts import utc_month
from hearth.functions.urls import url_host
from hearth.operators.layout import first_per_key, materialize

START_TAG = re.compile(rf"<([a-zA-Z][^\s/>]*+)((?:{ATTRIBUTE})*+){TAG_REST}")
END_TAG = re.compile(r"</([a-zA-Z][^\s/>]*+)\s*+>")
VALUE = re.compile(r"""[\s/]++([^\s=>"'/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++)))?+""")
NUMBER = re.compile("[0-9]+")

SELECTOR = "tag string, attribute string, value string"
COUNTS = pa.list_(pa.struct([("tag", pa.string()), ("attribute", pa.string()),
                             ("value", pa.string()), ("hits", pa.int64()),
                             ("misses", pa.int64())]))


def page_selectors(html: str, ids: Iterable[int]) -> dict[tuple[str, str, str], list[int]]:
    """Elements with exactly one of ``ids`` and others, for each selector of a page without
    comments, scripts and styles.

    An element ends at the first end tag of its name, and a selector's next element begins
    after that. Elements without an end tag don't count.
    """
    names = {str(i) for i in ids}
    spots = [(m.start(), m[0]) for m in NUMBER.finditer(html) if m[0] in names]
    places = [at for at, _ in spots]
    # For each id on the page, where the next other id stands.
    other = [len(html)] * len(spots)
    for i in range(len(spots) - 2, -1, -1):
        other[i] = other[i + 1] if spots[i][1] == spots[i + 1][1] else places[i + 1]
    ends: dict[str, list[int]] = {}
    for m in END_TAG.finditer(html):
        ends.setdefault(m[1].lower(), []).append(m.start())
    found: dict[tuple[str, str, str], list[int]] = {}
    taken: dict[tuple[str, str, str], int] = {}
    for m in START_TAG.finditer(html):
        tag = m[1].lower()
        own = ends.get(tag, [])
        at = bisect_left(own, m.end())
        if at == len(own):
            continue
        first = bisect_left(places, m.start())
        miss = not (first < len(places) and places[first] < own[at] <= other[first])
        for selector in {(tag, a[1].lower(), a[a.lastindex]) for a in VALUE.finditer(m[2])
                         if a.lastindex > 1}:
            if m.start() >= taken.get(selector, 0):
                taken[selector] = own[at]
                found.setdefault(selector, [0, 0])[miss] += 1
    return found


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, len(whole), PAGES_AT_ONCE):
            batch = whole.slice(at, PAGES_AT_ONCE)
            counts = [[(*selector, *n) for selector, n in page_selectors(html, ids).items()]
                      for html, ids in zip(batch.column("html").to_pylist(),
                                           batch.column("ids").to_pylist())]
            rest = {n: batch.column(n) for n in batch.schema.names if n not in ("html", "ids")}
            yield pa.RecordBatch.from_pydict(rest | {"found": pa.array(counts, COUNTS)})


def find_card_selectors(extracted: DataFrame) -> DataFrame:
    """``host, month, tag, attribute, value, hits, misses``: the selectors with the most hits
    beyond misses on each host and month; all of them if several have as many.

    ``extracted`` are extracted pages with their ``html``. A hit is an element that holds the id
    of exactly one of the page's listings. Only selectors with more hits than misses are kept
    to look for the best, so a host's many one-off values (links, ids) are gone by then.
    """
    ids = F.array_distinct(F.array_compact(F.transform("items", listing_id)))
    pages = extracted.where(F.col("reason") == OK).select(
        "crawl_id", "url", "fetched_at", ids.alias("ids"),
        F.regexp_replace("html", BLOCK_PATTERN, "").alias("html"))
    found = first_per_key(pages.mapInArrow(
        _count, f"crawl_id bigint, url string, fetched_at timestamp, "
                f"found array<struct<{SELECTOR}, hits bigint, misses bigint>>"),
        ["crawl_id", "url", "fetched_at"])
    market = [url_host(F.col("url")).alias("host"), utc_month(F.col("fetched_at")).alias("month")]
    sums = materialize(
        found.select(*market, F.inline("found"))
        .groupBy("host", "month", "tag", "attribute", "value")
        .agg(F.sum("hits").alias("hits"), F.sum("misses").alias("misses"))
        .where(F.col("hits") > F.col("misses")))
    best = sums.groupBy(F.col("host").alias("of"), F.col("month").alias("during")) \
        .agg(F.max(F.col("hits") - F.col("misses")).alias("most"))
    return sums.join(best, F.col("host").eqNullSafe(F.col("of"))
                     & (F.col("month") == F.col("during"))
                     & (F.col("hits") - F.col("misses") == F.col("most"))) \
        .select(*sums.columns)
