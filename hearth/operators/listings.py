"""Listing-level analytics over typed listing fields.

``listing_fields`` types the JSON-route items of distinct stored pages;
``observations`` keeps those with a listing id. "Latest" and "earliest"
observation picks are aggregations over a struct whose field order encodes
the tie-breaks (time, then smallest URL, then position), so they combine
map-side instead of sorting a whole group in one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.functions.fields import with_listing_fields
from hearth.functions.timeparts import utc_date, utc_month
from hearth.functions.urls import url_host, url_page_num, url_slug
from hearth.operators.extract import ROUTE_JSON
from hearth.operators.layout import materialize, sliced_lag

FIELD_COLUMNS = ["listing_id", "price_usd", "beds", "baths", "area", "status",
                 "street", "city", "state", "zip", "lat", "lng"]


def listing_fields(listings: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Typed columns of JSON-route listing rows (``flatten_listings`` output):
    ``crawl_id, url, fetched_at, pos, slug`` and the listing fields, plus any
    ``keep`` columns (for example ``payload``)."""
    extra = [c for c in keep if c != "payload"]
    base = (listings.where(F.col("route") == ROUTE_JSON)
            .select("crawl_id", "url", "fetched_at", "pos",
                    url_slug(F.col("url")).alias("slug"), "payload", *extra))
    typed = with_listing_fields(base)
    return typed.select("crawl_id", "url", "fetched_at", "pos", "slug", *FIELD_COLUMNS,
                        *list(keep))


def observations(fields: DataFrame) -> DataFrame:
    """Listing field rows that carry a listing id."""
    return fields.where(F.col("listing_id").isNotNull())


def _pick(obs: DataFrame, keys: list[str], cols: list[str], latest: bool) -> DataFrame:
    ts = F.unix_micros("fetched_at")
    rank = -ts if latest else ts
    picked = F.min(F.struct(rank.alias("_t"), F.col("url").alias("_u"),
                            F.col("pos").alias("_p"),
                            *[F.col(c).alias(f"_v{i}") for i, c in enumerate(cols)]))
    return (obs.groupBy(*keys).agg(picked.alias("_pick"))
            .select(*keys, *[F.col(f"_pick._v{i}").alias(c) for i, c in enumerate(cols)]))


def latest_observation(obs: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Per ``keys``, ``cols`` of the observation with the latest ``fetched_at``
    (ties: smallest url, then pos)."""
    return _pick(obs, keys, cols, latest=True)


def earliest_observation(obs: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Per ``keys``, ``cols`` of the observation with the earliest ``fetched_at``
    (ties: smallest url, then pos)."""
    return _pick(obs, keys, cols, latest=False)


def distinct_listings_per_crawl(obs: DataFrame) -> DataFrame:
    """Per crawl and market: listing rows, distinct listing ids and repeats."""
    return (obs.groupBy("crawl_id", "slug")
            .agg(F.count(F.lit(1)).alias("listing_rows"),
                 F.count_distinct("listing_id").alias("distinct_listings"))
            .withColumn("repeats", F.col("listing_rows") - F.col("distinct_listings")))


def duplicate_listings_in_crawl(obs: DataFrame) -> DataFrame:
    """Listings a crawl saw more than once in one market, with the sorted
    distinct page numbers they were on."""
    return (obs.groupBy("crawl_id", "slug", "listing_id")
            .agg(F.count(F.lit(1)).alias("occurrences"),
                 F.array_sort(F.collect_set(url_page_num(F.col("url")))).alias("pages"))
            .where(F.col("occurrences") > 1))


def listing_changes(obs: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Per host and market, listing ids added or removed between consecutive
    crawls (ordered by ``started_at``, then ``crawl_id``)."""
    snap = materialize(obs.select(url_host(F.col("url")).alias("host"), "slug", "crawl_id",
                                  "listing_id").distinct())
    crawls = (snap.select("host", "slug", "crawl_id").distinct()
              .join(crawl_runs.select("crawl_id", "started_at"), "crawl_id", "left"))
    order = Window.partitionBy("host", "slug").orderBy(
        F.col("started_at").asc_nulls_first(), "crawl_id")
    seq = crawls.select("host", "slug", "crawl_id",
                        F.lag("crawl_id").over(order).alias("prev_crawl_id"),
                        F.lead("crawl_id").over(order).alias("next_crawl_id"))
    current = snap.join(seq.where(F.col("prev_crawl_id").isNotNull()),
                        ["host", "slug", "crawl_id"])
    previous_ids = snap.select("host", "slug", F.col("crawl_id").alias("prev_crawl_id"),
                               "listing_id")
    added = (current.join(previous_ids, ["host", "slug", "prev_crawl_id", "listing_id"],
                          "left_anti")
             .select("host", "slug", "crawl_id", "prev_crawl_id", "listing_id",
                     F.lit("added").alias("change")))
    earlier = snap.join(seq.where(F.col("next_crawl_id").isNotNull()),
                        ["host", "slug", "crawl_id"])
    next_ids = snap.select("host", "slug", F.col("crawl_id").alias("next_crawl_id"),
                           "listing_id")
    removed = (earlier.join(next_ids, ["host", "slug", "next_crawl_id", "listing_id"],
                            "left_anti")
               .select("host", "slug", F.col("next_crawl_id").alias("crawl_id"),
                       F.col("crawl_id").alias("prev_crawl_id"), "listing_id",
                       F.lit("removed").alias("change")))
    return added.unionByName(removed)


def price_changes(obs: DataFrame) -> DataFrame:
    """Every change of a listing's asking price, in observation order, with
    the relative change (null when the old price is 0). Ordered in hour
    slices, so a listing seen on a large share of pages (a promoted one) is
    not sorted in one task."""
    priced = obs.where(F.col("price_usd").isNotNull())
    paired = sliced_lag(priced, ["listing_id"], "fetched_at", ["url", "pos"], ["price_usd"])
    return (paired.select("listing_id", F.col("fetched_at").alias("changed_at"),
                          F.col("_prev.price_usd").alias("old_price"),
                          F.col("price_usd").alias("new_price"))
            .where(F.col("old_price").isNotNull() & (F.col("old_price") != F.col("new_price")))
            .withColumn("pct_change",
                        F.when(F.col("old_price") != 0,
                               (F.col("new_price") - F.col("old_price")).cast("double")
                               / F.col("old_price"))))


def market_price_stats(obs: DataFrame) -> DataFrame:
    """Monthly price statistics per market over each listing's latest priced
    observation in the month. The median is exact (mean of the two middle
    values for an even count); ``percentile`` keeps a value histogram per
    group that merges map-side."""
    priced = (obs.where(F.col("price_usd").isNotNull())
              .withColumn("month", utc_month(F.col("fetched_at"))))
    latest = latest_observation(priced, ["slug", "month", "listing_id"], ["price_usd"])
    return (latest.groupBy("slug", "month")
            .agg(F.count(F.lit(1)).alias("n_listings"),
                 F.min("price_usd").alias("min_price"),
                 F.max("price_usd").alias("max_price"),
                 F.avg("price_usd").alias("avg_price"),
                 F.percentile(F.col("price_usd"), F.lit(0.5)).alias("median_price")))


def price_per_area(obs: DataFrame) -> DataFrame:
    """Per market, the mean of price / area over each listing's latest
    observation, where that observation has a price and a positive area."""
    latest = latest_observation(obs, ["slug", "listing_id"], ["price_usd", "area"])
    usable = latest.where(F.col("price_usd").isNotNull() & (F.col("area") > 0))
    return (usable.groupBy("slug")
            .agg(F.count(F.lit(1)).alias("n_listings"),
                 F.avg(F.col("price_usd") / F.col("area")).alias("avg_price_per_area")))


def days_on_market(obs: DataFrame) -> DataFrame:
    """Per market: listings, the mean and longest span in days between a
    listing's first and last sighting there, and listings seen on one crawl
    only. Per-listing spans are one partial aggregate; no sort."""
    spans = (obs.groupBy("slug", "listing_id")
             .agg(F.min("fetched_at").alias("_first"), F.max("fetched_at").alias("_last"),
                  F.count_distinct("crawl_id").alias("_crawls"))
             .withColumn("_days", (F.unix_micros("_last") - F.unix_micros("_first"))
                         / F.lit(86_400_000_000.0)))
    return (spans.groupBy("slug")
            .agg(F.count(F.lit(1)).alias("n_listings"),
                 F.avg("_days").alias("avg_days_listed"),
                 F.max("_days").alias("max_days_listed"),
                 F.count(F.when(F.col("_crawls") == 1, 1)).alias("seen_once")))


def listing_status_mix(obs: DataFrame) -> DataFrame:
    """Per market, listings counted by the status of their latest observation."""
    latest = latest_observation(obs, ["slug", "listing_id"], ["status"])
    return latest.groupBy("slug", "status").agg(F.count(F.lit(1)).alias("n_listings"))


def new_listings_per_day(obs: DataFrame) -> DataFrame:
    """Listings first seen per market and UTC day (by each listing's earliest
    observation anywhere)."""
    first = earliest_observation(obs, ["listing_id"], ["slug", "fetched_at"])
    return (first.groupBy("slug", utc_date(F.col("fetched_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_new")))


def listings_per_market(obs: DataFrame) -> DataFrame:
    """Distinct listing ids per market slug."""
    return obs.groupBy("slug").agg(F.count_distinct("listing_id").alias("n_listings"))


def top_markets_by_listings(obs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` markets with the most distinct listings, ranked from 1 (ties:
    slug ascending)."""
    ranked = listings_per_market(obs).orderBy(F.col("n_listings").desc(), F.col("slug").asc())
    top = ranked.limit(k)
    order = Window.orderBy(F.col("n_listings").desc(), F.col("slug").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "slug", "n_listings")


def listing_geo_bbox(obs: DataFrame) -> DataFrame:
    """Per market, bounding box and mean position of each listing's latest
    observation that has coordinates."""
    located = obs.where(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    latest = latest_observation(located, ["slug", "listing_id"], ["lat", "lng"])
    return (latest.groupBy("slug")
            .agg(F.count(F.lit(1)).alias("n_listings"),
                 F.min("lat").alias("min_lat"), F.max("lat").alias("max_lat"),
                 F.min("lng").alias("min_lng"), F.max("lng").alias("max_lng"),
                 F.avg("lat").alias("avg_lat"), F.avg("lng").alias("avg_lng")))


def approx_distinct_listings_per_market(obs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct listings per market: one small
    sketch per market and task, merged after the shuffle."""
    return (obs.groupBy("slug")
            .agg(F.approx_count_distinct("listing_id", rsd).alias("est_listings")))


def approx_price_quantiles(obs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile price per market over each
    listing's latest priced observation (rank error about 1/accuracy)."""
    priced = obs.where(F.col("price_usd").isNotNull())
    latest = latest_observation(priced, ["slug", "listing_id"], ["price_usd"])
    q = F.percentile_approx("price_usd", [0.5, 0.9], accuracy)
    return (latest.groupBy("slug").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("slug", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def listing_entity_edges(obs: DataFrame, keep_unkeyed: bool = False) -> DataFrame:
    """``(listing_id, address_key)`` pairs: the street lower-cased, trimmed
    and with white-space runs collapsed, plus zip; both must be present. With
    ``keep_unkeyed``, ids without any key appear once with a null key."""
    street = F.regexp_replace(F.regexp_replace(F.lower(F.col("street")), r"^\s+|\s+$", ""),
                              r"\s+", " ")
    key = F.when(F.col("street").isNotNull() & F.col("zip").isNotNull(),
                 F.concat_ws("\u0001", street, F.col("zip")))
    pairs = obs.select("listing_id", key.alias("address_key")).distinct()
    has_key = F.col("address_key").isNotNull()
    if not keep_unkeyed:
        return pairs.where(has_key)
    # A window over the few pairs, not a join: observations are typed once.
    best = F.max("address_key").over(Window.partitionBy("listing_id"))
    return pairs.withColumn("_best", best).where(has_key | F.col("_best").isNull()).drop("_best")


def market_listing_summary(markets: DataFrame, frontier: DataFrame, pages: DataFrame,
                           obs: DataFrame) -> DataFrame:
    """One row per market: distinct crawls requesting it, distinct stored
    rows of its slug, distinct listings of its slug and the latest fetch.
    Markets repeating another's content share its slug and its figures."""
    from hearth.functions.urls import location_slug
    m = markets.select("seed_idx", "name",
                       location_slug(F.col("capital"), F.col("abbreviation")).alias("slug"))
    crawls = frontier.groupBy("seed_idx").agg(F.count_distinct("crawl_id").alias("n_crawls"))
    stored = (pages.select("crawl_id", "url", "fetched_at").dropDuplicates()
              .groupBy(url_slug(F.col("url")).alias("slug"))
              .agg(F.count(F.lit(1)).alias("pages_stored"),
                   F.max("fetched_at").alias("last_fetched")))
    listed = listings_per_market(obs)
    return (m.join(crawls, "seed_idx", "left")
            .join(stored, "slug", "left")
            .join(listed, "slug", "left")
            .select("seed_idx", "name", "slug",
                    F.coalesce("n_crawls", F.lit(0)).cast("bigint").alias("n_crawls"),
                    F.coalesce("pages_stored", F.lit(0)).cast("bigint").alias("pages_stored"),
                    F.coalesce("n_listings", F.lit(0)).cast("bigint").alias("n_listings"),
                    "last_fetched"))


def empty_markets(frontier: DataFrame, extracted: DataFrame) -> DataFrame:
    """Requested slugs with no JSON-route page among distinct stored pages:
    crawls requesting each and its stored pages (0 if none)."""
    requested = frontier.groupBy("slug").agg(F.count_distinct("crawl_id").alias("n_crawls"))
    by_slug = extracted.withColumn("slug", url_slug(F.col("url")))
    with_json = by_slug.where(F.col("route") == ROUTE_JSON).select("slug").distinct()
    stored = by_slug.groupBy("slug").agg(F.count(F.lit(1)).alias("pages_stored"))
    return (requested.join(with_json, "slug", "left_anti")
            .join(stored, "slug", "left")
            .select("slug", "n_crawls",
                    F.coalesce("pages_stored", F.lit(0)).cast("bigint").alias("pages_stored")))


def daily_market_inventory(obs: DataFrame) -> DataFrame:
    """Per market and UTC day: listings on offer (seen that day, or both before and
    after it), those seen for the last time, and the median of their latest prices.

    Prices are carried from one observed day of a listing to the next, so a window
    holds one listing's days, never a market's listings."""
    latest = F.min(F.when(F.col("price_usd").isNotNull(), F.struct(
        -F.unix_micros("fetched_at"), "url", "pos", "crawl_id", "price_usd")))
    days = (obs.withColumn("day", utc_date("fetched_at")).groupBy("slug", "listing_id", "day")
            .agg(latest["price_usd"].alias("price_usd")))
    own = Window.partitionBy("slug", "listing_id").orderBy("day")
    spans = (days.withColumn("next", F.lead("day").over(own))
             .withColumn("price_usd", F.last("price_usd", ignorenulls=True).over(own)))
    until = F.coalesce(F.date_sub("next", 1), F.col("day"))
    counts = (spans.select("slug", "price_usd", F.col("next").isNull().alias("last"),
                           F.explode(F.sequence("day", until)).alias("day"))
              .groupBy("slug", "day")
              .agg(F.count(F.lit(1)).alias("n_active"), F.count_if("last").alias("n_last_seen"),
                   F.percentile("price_usd", F.lit(0.5)).alias("median_price")))
    calendar = (days.groupBy("slug").agg(F.min("day").alias("low"), F.max("day").alias("high"))
                .select("slug", F.explode(F.sequence("low", "high")).alias("day")))
    return (calendar.join(counts, ["slug", "day"], "left")
            .select("slug", "day", F.coalesce("n_active", F.lit(0)).alias("n_active"),
                    F.coalesce("n_last_seen", F.lit(0)).alias("n_last_seen"), "median_price"))
