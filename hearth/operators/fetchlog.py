"""Analytics over the request log (one row per request attempt).

Log rows can be shipped twice; every report works over distinct rows.
Percentiles are computed from per-value histograms, so a host with a third of
all requests contributes one row per distinct latency, not one per request,
to the final ordered step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.functions.timeparts import utc_date
from hearth.operators.layout import sliced_lag
from hearth.operators.pages import ok_pages

OK_STATUS = "200"


def outcome(status: Column, error: Column) -> Column:
    """HTTP status as text (``"200"``), or the error text when the request raised."""
    return F.coalesce(status.cast("string"), error)


def dedupe_fetch_log(log: DataFrame) -> DataFrame:
    """Rows equal in every column kept once (null equal to null)."""
    return log.distinct()


def http_status_report(log: DataFrame) -> DataFrame:
    """Attempts per host, UTC day and outcome."""
    return (dedupe_fetch_log(log)
            .groupBy("host", utc_date(F.col("requested_at")).alias("day"),
                     outcome(F.col("http_status"), F.col("error")).alias("outcome"))
            .agg(F.count(F.lit(1)).alias("attempts")))


def retry_outcomes(log: DataFrame) -> DataFrame:
    """Per crawl and URL: attempts, first and final outcome, and whether
    retries recovered the page (first not 200, final 200)."""
    rows = dedupe_fetch_log(log).withColumn("outcome", outcome(F.col("http_status"),
                                                               F.col("error")))
    first = F.min(F.struct("requested_at", "outcome"))
    last = F.max(F.struct("requested_at", "outcome"))
    out = (rows.groupBy("crawl_id", "url")
           .agg(F.count(F.lit(1)).alias("attempts"), first.alias("_f"), last.alias("_l"))
           .select("crawl_id", "url", "attempts",
                   F.col("_f.outcome").alias("first_outcome"),
                   F.col("_l.outcome").alias("final_outcome")))
    recovered = (~F.col("first_outcome").eqNullSafe(OK_STATUS)
                 & F.col("final_outcome").eqNullSafe(OK_STATUS))
    return out.withColumn("recovered", recovered)


def request_gaps(log: DataFrame) -> DataFrame:
    """Distinct first attempts with ``prev_url`` and ``idle_s``: time from the
    end of the crawl's previous request (by ``requested_at``, then url) to
    this one; null for a crawl's first request. Ordered in hour slices
    (:func:`sliced_lag`), so no task sorts a whole crawl. Microseconds are
    subtracted as integers before converting to seconds."""
    first = dedupe_fetch_log(log).where(F.col("attempt") == 1)
    paired = sliced_lag(first, ["crawl_id"], "requested_at", ["url"],
                        ["requested_at", "url", "elapsed_ms"])
    prev = F.col("_prev")
    idle = (F.unix_micros("requested_at") - F.unix_micros(prev["requested_at"])
            - prev["elapsed_ms"].cast("bigint") * F.lit(1000)) / F.lit(1_000_000.0)
    return (paired.withColumn("prev_url", prev["url"]).withColumn("idle_s", idle)
            .drop("_prev"))


def pacing_violations(log: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Consecutive first attempts of a crawl (by ``requested_at``, then url)
    whose idle time - from the end of one response to the next request - is
    below the crawl's ``delay_s``. Crawls unknown to ``crawl_runs`` are
    skipped. One window per crawl, bounded by the crawl's frontier."""
    delays = crawl_runs.select("crawl_id", "delay_s")
    return (request_gaps(log).where(F.col("idle_s").isNotNull())
            .join(delays, "crawl_id")
            .where(F.col("idle_s") < F.col("delay_s"))
            .select("crawl_id", "url", "prev_url", "requested_at", "idle_s", "delay_s"))


def host_pacing_report(log: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Per host and UTC day: first requests, gaps measured, mean idle gap in
    seconds and the share of gaps below the crawl's requested delay (both null
    without a gap)."""
    gaps = request_gaps(log).join(crawl_runs.select("crawl_id", "delay_s"), "crawl_id", "left")
    return (gaps.groupBy("host", utc_date(F.col("requested_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count("idle_s").alias("gaps"),
                 F.avg("idle_s").alias("mean_idle_s"),
                 F.try_divide(F.count(F.when(F.col("idle_s") < F.col("delay_s"), 1)),
                              F.count("idle_s")).alias("short_gap_share")))


def market_fetch_health(log: DataFrame) -> DataFrame:
    """Per market (``seed_idx``) over distinct log rows: attempts, distinct
    URLs, and the shares of attempts that raised, met a 403 challenge, were
    rate limited (429) or failed on the server (5xx), plus the share of URLs
    whose last attempt got a 200."""
    rows = dedupe_fetch_log(log)
    status = F.col("http_status")
    per_url = (rows.groupBy("seed_idx", "crawl_id", "url")
               .agg(F.max(F.struct("requested_at", status.alias("s"))).alias("_l")))
    ok_urls = per_url.groupBy("seed_idx").agg(
        F.count(F.lit(1)).alias("urls"),
        F.count(F.when(F.col("_l.s") == 200, 1)).alias("_ok"))
    shares = rows.groupBy("seed_idx").agg(
        F.count(F.lit(1)).alias("attempts"),
        (F.count(F.when(status.isNull(), 1)) / F.count(F.lit(1))).alias("raised_share"),
        (F.count(F.when(status == 403, 1)) / F.count(F.lit(1))).alias("challenge_share"),
        (F.count(F.when(status == 429, 1)) / F.count(F.lit(1))).alias("rate_limited_share"),
        (F.count(F.when(status.between(500, 599), 1)) / F.count(F.lit(1)))
        .alias("server_error_share"))
    return (shares.join(ok_urls, "seed_idx")
            .select("seed_idx", "attempts", "urls", "raised_share", "challenge_share",
                    "rate_limited_share", "server_error_share",
                    (F.col("_ok") / F.col("urls")).alias("ok_url_share")))


def late_log_rows(log: DataFrame, threshold_s: float = 3600.0) -> DataFrame:
    """Distinct log rows written more than ``threshold_s`` seconds after their
    request finished (``requested_at`` plus ``elapsed_ms``). Times are
    subtracted in whole microseconds before converting to seconds, so a lag
    of exactly the threshold is not late."""
    lag = (F.unix_micros("logged_at") - F.unix_micros("requested_at")
           - F.col("elapsed_ms").cast("bigint") * F.lit(1000)) / F.lit(1_000_000.0)
    return (dedupe_fetch_log(log)
            .select("crawl_id", "url", "attempt", "requested_at", "logged_at",
                    lag.alias("lag_s"))
            .where(F.col("lag_s") > threshold_s))


def _nearest_rank(q_percent: int) -> Column:
    """Expression over a cumulative histogram: the smallest value whose
    cumulative count reaches ``q_percent``% of the total (integer arithmetic)."""
    return F.min(F.when(F.col("_cum") * 100 >= F.col("_total") * q_percent, F.col("_v")))


def fetch_latency_stats(log: DataFrame) -> DataFrame:
    """Exact per-host latency: attempts, min, max and nearest-rank p50 / p95
    (the smallest value v with at least q * attempts rows at most v)."""
    rows = dedupe_fetch_log(log)
    hist = rows.groupBy("host", F.col("elapsed_ms").alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.partitionBy("host").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.select("host", "_v", "_n",
                      F.sum("_n").over(upto).alias("_cum"),
                      F.sum("_n").over(Window.partitionBy("host")).alias("_total"))
    return (cum.groupBy("host")
            .agg(F.max("_total").alias("attempts"),
                 F.min("_v").alias("min_ms"), F.max("_v").alias("max_ms"),
                 _nearest_rank(50).alias("p50_ms"),
                 _nearest_rank(95).alias("p95_ms")))


def approx_latency_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50 / p95 / p99 latency per host and UTC day (rank error
    about 1/accuracy), with the exact attempt count."""
    q = F.percentile_approx("elapsed_ms", [0.5, 0.95, 0.99], accuracy)
    return (dedupe_fetch_log(log)
            .groupBy("host", utc_date(F.col("requested_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("attempts"), q.alias("_q"))
            .select("host", "day", "attempts",
                    F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p95_ms"),
                    F.col("_q")[2].alias("p99_ms")))


def reconcile_log_pages(log: DataFrame, pages: DataFrame) -> DataFrame:
    """Per crawl, URL and status: distinct stored rows against distinct logged
    responses, where the two differ (a missing side counts 0). Raised
    requests are ignored."""
    keys = ["crawl_id", "url", "http_status"]
    stored = (pages.select("crawl_id", "url", "fetched_at", "http_status")
              .dropDuplicates(["crawl_id", "url", "fetched_at"])
              .groupBy(*keys).agg(F.count(F.lit(1)).alias("stored_rows")))
    logged = (dedupe_fetch_log(log).where(F.col("http_status").isNotNull())
              .groupBy(*keys).agg(F.count(F.lit(1)).alias("logged_responses")))
    both = stored.join(logged, keys, "full_outer")
    return (both.select(*keys,
                        F.coalesce("stored_rows", F.lit(0)).alias("stored_rows"),
                        F.coalesce("logged_responses", F.lit(0)).alias("logged_responses"))
            .where(F.col("stored_rows") != F.col("logged_responses")))


def done_urls(pages: DataFrame) -> DataFrame:
    """Distinct ``(crawl_id, url)`` with a successful stored page."""
    return ok_pages(pages).select("crawl_id", "url").distinct()


def resume_crawl(frontier: DataFrame, pages: DataFrame, log: DataFrame) -> DataFrame:
    """Frontier rows still to fetch (no successful stored page in their crawl),
    with attempts so far and the status and error of the latest attempt."""
    todo = frontier.join(done_urls(pages), ["crawl_id", "url"], "left_anti")
    history = (dedupe_fetch_log(log)
               .groupBy("crawl_id", "url")
               .agg(F.count(F.lit(1)).alias("attempts"),
                    F.max(F.struct("requested_at", "http_status", "error")).alias("_l"))
               .select("crawl_id", "url", "attempts",
                       F.col("_l.http_status").alias("last_status"),
                       F.col("_l.error").alias("last_error")))
    return (todo.join(history, ["crawl_id", "url"], "left")
            .select("crawl_id", "seed_ord", "seed_idx", "page_num", "url",
                    F.coalesce("attempts", F.lit(0)).alias("attempts"),
                    "last_status", "last_error"))


def crawl_coverage(crawl_runs: DataFrame, frontier: DataFrame, log: DataFrame,
                   pages: DataFrame, listings_per_crawl: DataFrame) -> DataFrame:
    """Per crawl: distinct frontier URLs, those attempted, those stored
    successfully, and the crawl's listing rows. Crawls with an empty frontier
    get zeros."""
    urls = frontier.select("crawl_id", "url").distinct()
    attempted = dedupe_fetch_log(log).select("crawl_id", "url").distinct() \
        .withColumn("_a", F.lit(1))
    stored = done_urls(pages).withColumn("_s", F.lit(1))
    per_url = (urls.join(attempted, ["crawl_id", "url"], "left")
               .join(stored, ["crawl_id", "url"], "left"))
    counts = (per_url.groupBy("crawl_id")
              .agg(F.count(F.lit(1)).alias("frontier_urls"),
                   F.count("_a").alias("attempted_urls"),
                   F.count("_s").alias("stored_urls")))
    return (crawl_runs.select("crawl_id")
            .join(counts, "crawl_id", "left")
            .join(listings_per_crawl, "crawl_id", "left")
            .select("crawl_id",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ("frontier_urls", "attempted_urls", "stored_urls", "listings")]))
