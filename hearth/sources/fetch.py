"""Paced fetching of frontier URLs through a caller-supplied transport.

Requests are hash-partitioned by host and sorted within each partition, then
sent from a ``mapInPandas`` task one at a time: a host lives in exactly one
task, so it never sees concurrent requests, while different hosts fetch in
parallel. Rows stream through in Arrow batches, so a host's pages need not
fit in memory. Consecutive requests of a crawl wait the crawl's delay; there
is no wait after a crawl's last request. A request that raises marks its row
with ``fetch_error`` and the crawl goes on.

Spark may re-run a task after a failure, so requests are at-least-once; write
fetched pages to storage before extracting them, and keep speculation off.
"""

from __future__ import annotations

import sys
import time
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from typing import Any, NamedTuple

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.functions.urls import url_host

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Response(NamedTuple):
    """What a transport returns for one request."""
    status: int
    body: str | None
    fetched_at: datetime | None = None


# A transport takes the request row (a dict of its values, holding at least
# ``url``; nulls are None) and returns a Response, or raises when the request
# fails.
Transport = Callable[[dict[str, Any]], Response]

FETCHED = [
    T.StructField("host", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("html", T.StringType()),
    T.StructField("fetch_error", T.StringType()),
]

ORDER = ["crawl_id", "seed_ord", "page_num"]


def http_transport(timeout_s: float = 30.0, user_agent: str = "hearth/0.1") -> Transport:
    """A plain ``urllib`` transport: GET the URL and decode the body as UTF-8.
    HTTP error statuses return their body; network errors raise."""
    def get(request: dict[str, Any]) -> Response:
        import urllib.error
        import urllib.request
        req = urllib.request.Request(request["url"], headers={"User-Agent": user_agent})
        try:
            with urllib.request.urlopen(req, timeout=timeout_s) as resp:
                body = resp.read().decode("utf-8", errors="replace")
                return Response(resp.status, body, datetime.now(timezone.utc))
        except urllib.error.HTTPError as err:
            body = err.read().decode("utf-8", errors="replace")
            return Response(err.code, body, datetime.now(timezone.utc))
    return get


def _as_utc(values: list, session_tz: str) -> pd.Series:
    """Timestamps as UTC-aware values; naive ones are in the session time zone
    (as Spark hands them to pandas)."""
    out = []
    for v in values:
        if v is None or (isinstance(v, float) and v != v) or v is pd.NaT:
            out.append(pd.NaT)
            continue
        ts = pd.Timestamp(v)
        out.append(ts.tz_localize(session_tz) if ts.tzinfo is None else ts)
    return pd.to_datetime(pd.Series(out, dtype=object), utc=True)


def _plain(value: Any) -> Any:
    """Nulls as None (pandas hands over NaN and NaT), other values unchanged."""
    if value is None or value is pd.NaT:
        return None
    if isinstance(value, float) and value != value:
        return None
    return value


def _fetch_partition(batches: Iterator[pd.DataFrame], transport: Transport,
                     delay_col: str | None, default_delay: float,
                     sleep: Callable[[float], None],
                     session_tz: str = "UTC") -> Iterator[pd.DataFrame]:
    previous = None  # (host, crawl_id) of the last request sent
    for batch in batches:
        fetched_at, status, html, error = [], [], [], []
        for record in batch.to_dict("records"):
            row = {k: _plain(v) for k, v in record.items()}
            current = (row["host"], row["crawl_id"])
            if previous == current:
                delay = row.get(delay_col) if delay_col else None
                delay = default_delay if delay is None else float(delay)
                if delay > 0:
                    sleep(delay)
            previous = current
            try:
                resp = transport(row)
                fetched_at.append(resp.fetched_at or datetime.now(timezone.utc))
                status.append(resp.status)
                html.append(resp.body)
                error.append(None)
            except Exception as exc:  # one failed request never stops the crawl
                fetched_at.append(None)
                status.append(None)
                html.append(None)
                error.append(str(exc) or type(exc).__name__)
        out = batch.copy()
        # Time-zone aware values: Spark converts them to instants itself.
        out["fetched_at"] = _as_utc(fetched_at, session_tz).set_axis(out.index)
        out["http_status"] = pd.array(status, dtype="Int32")
        out["html"] = pd.Series(html, dtype=object)
        out["fetch_error"] = pd.Series(error, dtype=object)
        yield out


def fetch_pages(requests: DataFrame, transport: Transport, delay_col: str | None = "delay_s",
                default_delay: float = 5.0, sleep: Callable[[float], None] = time.sleep,
                partitions: int | None = None) -> DataFrame:
    """Fetch every request row (``crawl_id, seed_ord, page_num, url`` and any
    other columns) and add ``host, fetched_at, http_status, html,
    fetch_error``.

    Per host, requests go one at a time in ``crawl_id, seed_ord, page_num``
    order; consecutive requests of a crawl wait ``delay_col`` seconds
    (``default_delay`` when absent). ``sleep`` is injectable for tests and
    for replaying from an archive, where waiting serves no purpose.
    """
    n = partitions or requests.sparkSession.sparkContext.defaultParallelism
    hosted = requests.withColumn("host", url_host(F.col("url")))
    laid = hosted.repartition(n, "host").sortWithinPartitions("host", *ORDER)
    base = [f for f in hosted.schema.fields if f.name != "host"]
    schema = T.StructType([*base, *FETCHED])

    session_tz = requests.sparkSession.conf.get("spark.sql.session.timeZone")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for out in _fetch_partition(batches, transport, delay_col, default_delay, sleep,
                                    session_tz):
            yield out[[f.name for f in schema.fields]]

    return laid.mapInPandas(run, schema)
