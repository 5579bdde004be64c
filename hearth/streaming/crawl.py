"""Crawling as a stream: requests arrive, wait for their turn and are answered.

Each host has a queue and a timer in the stream's state. A host's requests go one at a time
and in order, with the crawl's delay between them. No task sleeps meanwhile: a host whose
next request isn't due takes no core, so a few cores serve any number of hosts.

Every micro-batch stores its answers in a folder of its own before it is committed. After a
stop the stream goes on from the last commit: answered requests stay answered, waiting ones
are still in their queues, and only a batch that was under way is requested again.
"""

from __future__ import annotations

import sys
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from hearth.functions.urls import url_host
from hearth.sources.fetch import ORDER, Transport, fetch_pages

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Answers the requests of a micro-batch: adds ``http_status, html, fetch_error``.
Fetch = Callable[[DataFrame], DataFrame]

REQUEST = "crawl_id long, seed_ord int, seed_idx int, page_num int, url string, delay_s double"
NAMES = [column.split()[0] for column in REQUEST.split(", ")]
SENT = f"host string, {REQUEST}, requested_at timestamp, waited_s double"

PAGES = f"{SENT}, fetched_at timestamp, http_status int, html string, fetch_error string"

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class HostQueue(StatefulProcessor):
    """Lets a host's requests go when they are due: after the one before, and after its own
    crawl's delay. With ``wait=False`` they go at once, noted with the times at which they
    would have gone."""

    def __init__(self, wait: bool):
        self.wait = wait

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        # When the last request was sent, and the numbers of those waiting.
        self.last = handle.getValueState("last", "sent_ms long, head long, tail long")
        self.queue = handle.getMapState("queue", "place long", REQUEST)
        self.crawls = handle.getMapState("crawls", "crawl_id long", "sent_ms long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues
                        ) -> Iterator[pd.DataFrame]:
        arrived = pd.concat(list(rows)).sort_values(ORDER)[NAMES]
        requests = [tuple(None if pd.isna(v) else v for v in row)
                    for row in arrived.astype(object).itertuples(index=False)]
        sent, head, tail = self.last.get() or (0, 0, 0)
        if not self.wait:
            yield self._send(key, requests, max(sent, round(time.time() * 1000)), (head, tail))
            return
        for place, request in enumerate(requests, tail):
            self.queue.updateValue((place,), request)
        self.last.update((sent, head, tail + len(requests)))
        if head == tail:  # otherwise a timer is set already
            yield self._send_due(key, timerValues.getCurrentProcessingTimeInMs())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield self._send_due(key, timerValues.getCurrentProcessingTimeInMs())

    def close(self) -> None:
        pass

    def _due(self, request: tuple, sent: int) -> tuple[int, int | None]:
        """When a request may go, and when its crawl sent the one before."""
        own = self.crawls.getValue((request[0],)) if self.crawls.containsKey((request[0],)) else None
        if own is None:
            return sent, None
        return max(sent, own[0] + round(1000 * (request[5] or 0))), own[0]

    def _send(self, key, requests: list[tuple], sent: int, queued: tuple[int, int]) -> pd.DataFrame:
        """Send all ``requests`` now, noting for each when it was due."""
        out = []
        for request in requests:
            sent, before = self._due(request, sent)
            self.crawls.updateValue((request[0],), (sent,))
            out.append((key[0], *request, sent, 0.0 if before is None else (sent - before) / 1000))
        self.last.update((sent, *queued))
        return self._frame(out)

    def _send_due(self, key, now: int) -> pd.DataFrame:
        """Send what is due by now and set the timer for the next request."""
        sent, head, tail = self.last.get()
        ready = []
        if head < tail:
            request = tuple(self.queue.getValue((head,)))
            due, _ = self._due(request, sent)
            if due <= now:
                self.queue.removeKey((head,))
                ready, head, due = [request], head + 1, now + 1
            if head < tail:
                self.handle.registerTimer(due)
        return self._send(key, ready, now if ready else sent, (head, tail))

    @staticmethod
    def _frame(rows: list[tuple]) -> pd.DataFrame:
        frame = pd.DataFrame(rows, columns=["host", *NAMES, "requested_at", "waited_s"])
        return frame.assign(requested_at=pd.to_datetime(frame["requested_at"], unit="ms", utc=True))


def through(transport: Transport) -> Fetch:
    """Answers from a transport, one request of a host at a time. The waiting is done."""
    return lambda requests: fetch_pages(requests.drop("host"), transport, delay_col=None,
                                        default_delay=0.0).drop("host", "fetched_at")


def start_crawl(spark: SparkSession, requests_dir: str, out_dir: str, fetch: Fetch,
                wait: bool = True, files_per_batch: int = 8, **trigger) -> StreamingQuery:
    """Start to crawl the requests that arrive as Parquet files in ``requests_dir``.

    Answers go to ``<out_dir>/pages``, progress to ``<out_dir>/_checkpoint``. ``trigger`` is
    how often due requests are looked for (default: every second)."""
    requests = (spark.readStream.schema(REQUEST).option("maxFilesPerTrigger", files_per_batch)
                .parquet(requests_dir).withColumn("host", url_host(F.col("url"))))
    sent = requests.groupBy("host").transformWithStateInPandas(
        HostQueue(wait), SENT, outputMode="Append", timeMode="ProcessingTime" if wait else "None")

    def store(batch: DataFrame, number: int) -> None:
        fetch(batch).withColumnRenamed("requested_at", "fetched_at") \
            .write.mode("overwrite").parquet(f"{out_dir}/pages/batch={number}")

    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)  # the query keeps the settings that it starts with
    try:
        return (sent.writeStream.foreachBatch(store)
                .option("checkpointLocation", f"{out_dir}/_checkpoint")
                .trigger(**(trigger or {"processingTime": "1 second"})).start())
    finally:
        spark.conf.set(STATE_STORE, before)


def crawl_available(spark: SparkSession, requests_dir: str, out_dir: str, fetch: Fetch,
                    files_per_batch: int = 8) -> DataFrame:
    """Crawl all requests in ``requests_dir`` without waiting, as from recorded answers, and
    return the pages: ``crawl_id, seed_ord, seed_idx, page_num, url, host, fetched_at,
    waited_s, http_status, html, fetch_error``."""
    query = start_crawl(spark, requests_dir, out_dir, fetch, wait=False,
                        files_per_batch=files_per_batch, availableNow=True)
    query.awaitTermination()
    return read_pages(spark, out_dir)


def read_pages(spark: SparkSession, out_dir: str) -> DataFrame:
    """The pages that a crawl has stored so far; none if it had no requests."""
    pages = spark.read.schema(PAGES).option("recursiveFileLookup", True).parquet(f"{out_dir}/pages")
    return pages.select(
        "crawl_id", "seed_ord", "seed_idx", "page_num", "url", "host", "fetched_at", "waited_s",
        "http_status", "html", "fetch_error")
