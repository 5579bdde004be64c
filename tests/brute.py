"""Brute-force implementations for tests.

Row-at-a-time Python over pandas: HTML is tokenised with the standard library's
``HTMLParser`` instead of regular expressions. The search within a parsed
document is the library's, which has tests of its own with known answers.
"""

from __future__ import annotations

import json
import re
from html.parser import HTMLParser
from urllib.parse import urlsplit

import duckdb
import pandas as pd

from hearth.functions.jsonsearch import find_first


class _Scan(HTMLParser):
    def __init__(self, raw: str):
        super().__init__(convert_charrefs=False)
        self.raw = raw
        self.scripts: list[tuple[dict, str]] = []
        self.cards: list[str] = []
        self._script = None
        self._card_start = None
        self._starts = [0] + [i + 1 for i, ch in enumerate(raw) if ch == "\n"]

    def _offset(self) -> int:
        line, col = self.getpos()
        return self._starts[line - 1] + col

    def handle_starttag(self, tag, attrs):
        if tag == "script":
            self._script = (dict(attrs), [])
        if tag == "article" and self._card_start is None and ("data-test", "property-card") in attrs:
            self._card_start = self._offset()

    def handle_endtag(self, tag):
        if tag == "script" and self._script is not None:
            self.scripts.append((self._script[0], "".join(self._script[1])))
            self._script = None
        if tag == "article" and self._card_start is not None:
            end = self.raw.index(">", self._offset()) + 1
            self.cards.append(self.raw[self._card_start:end])
            self._card_start = None

    def handle_data(self, data):
        if self._script is not None:
            self._script[1].append(data)


def scan(html: str) -> _Scan:
    s = _Scan(html)
    s.feed(html)
    s.close()
    return s


def embedded_text(html):
    if html is None:
        return None
    for attrs, text in scan(html).scripts:
        if attrs.get("id") == "__NEXT_DATA__" and text != "":
            return text
    return None


def cards(html):
    return [] if html is None else scan(html).cards


def search(text):
    """(reason, items as Python values)."""
    if text is None:
        return "no_json", []
    try:
        doc = json.loads(text)
    except ValueError:
        return "bad_json", []
    found, _ = find_first(doc)
    if not found:
        return "no_results", []
    if not isinstance(found, list):
        return "not_array", []
    return "ok", found


def extract(html):
    """(route, reason, items as Python values)."""
    if html is None:
        return "cards", "no_page", []
    reason, items = search(embedded_text(html))
    if reason == "ok":
        return "json", "ok", items
    return "cards", reason, [{"html": c} for c in cards(html)]


def host(url):
    return urlsplit(url).hostname


def slug(url):
    m = re.match(r"^[a-z]+://[^/]+/([^/?#]*)", url)
    return m.group(1) if m else None


def page_num(url):
    if url.endswith("/"):
        return 1
    m = re.search(r"/(\d+)_p$", url)
    return int(m.group(1)) if m else None


def read(data_dir: str, table: str) -> pd.DataFrame:
    df = duckdb.sql(f"SELECT * FROM read_parquet('{data_dir}/{table}.parquet')").df()
    for c in df.columns:
        if str(df[c].dtype).startswith("datetime64") and getattr(df[c].dt, "tz", None) is not None:
            df[c] = df[c].dt.tz_convert("UTC").dt.tz_localize(None)
    return df.astype(object).where(df.notna(), None)


def extracted(data_dir: str, distinct: bool = False) -> pd.DataFrame:
    pages = read(data_dir, "search_pages")
    if distinct:
        pages = pages.drop_duplicates(["crawl_id", "url", "fetched_at"])
    rows = []
    for r in pages.itertuples(index=False):
        route, reason, items = extract(r.html)
        rows.append({"crawl_id": r.crawl_id, "url": r.url, "fetched_at": r.fetched_at,
                     "http_status": r.http_status, "route": route, "reason": reason,
                     "items": items, "n_items": len(items)})
    return pd.DataFrame(rows)


def flattened(ex: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for r in ex.itertuples(index=False):
        for pos, item in enumerate(r.items):
            rows.append({"crawl_id": r.crawl_id, "url": r.url, "fetched_at": r.fetched_at,
                         "http_status": r.http_status, "route": r.route, "reason": r.reason,
                         "pos": pos, "item": item})
    return pd.DataFrame(rows)


_PRICE = re.compile(r"\s*\$?([0-9]{1,3}(?:,[0-9]{3})+|[0-9]+)\s*", re.ASCII)


def _int(v, bits=64):
    if isinstance(v, int) and not isinstance(v, bool) and -(2 ** (bits - 1)) <= v < 2 ** (bits - 1):
        return v
    return None


def _num(v):
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return float(v)
    return None


def _text(v):
    return v if isinstance(v, str) else None


def fields(item) -> dict:
    d = item if isinstance(item, dict) else {}
    price = d.get("price")
    if isinstance(price, str):
        m = _PRICE.fullmatch(price)
        price = int(m.group(1).replace(",", "")) if m else None
    else:
        price = _int(price)
    addr = d.get("address") if isinstance(d.get("address"), dict) else {}
    return {"listing_id": _int(d.get("id")), "price_usd": price, "beds": _int(d.get("beds"), 32),
            "baths": _num(d.get("baths")), "area": _int(d.get("area"), 32),
            "status": _text(d.get("status")), "street": _text(addr.get("street")),
            "city": _text(addr.get("city")), "state": _text(addr.get("state")),
            "zip": _text(addr.get("zip")), "lat": _num(d.get("lat")), "lng": _num(d.get("lng"))}


def listing_fields(data_dir: str) -> pd.DataFrame:
    flat = flattened(extracted(data_dir, distinct=True))
    flat = flat[flat.route == "json"]
    rows = []
    for r in flat.itertuples(index=False):
        rows.append({"crawl_id": r.crawl_id, "url": r.url, "fetched_at": r.fetched_at,
                     "pos": r.pos, "slug": slug(r.url), **fields(r.item),
                     "payload": json.dumps(r.item)})
    return pd.DataFrame(rows)


def observations(data_dir: str) -> pd.DataFrame:
    f = listing_fields(data_dir)
    return f[f.listing_id.notna()].copy()


def latest(obs: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    """Per keys, the latest observation (ties: smallest url, then pos)."""
    o = obs.sort_values(["fetched_at", "url", "pos"], ascending=[False, True, True])
    return o.drop_duplicates(keys, keep="first")


def earliest(obs: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    o = obs.sort_values(["fetched_at", "url", "pos"], ascending=[True, True, True])
    return o.drop_duplicates(keys, keep="first")
