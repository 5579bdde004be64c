"""Listing tables kept up to date by merging observations.

Each table stands beside a log of the observations that it covers, one part per day. A
merge looks up its observations in the log of their own days, drops those that are there
already, adds the rest to the log and updates the listings they belong to; both change in
one version. So re-running a merge, or merging pages in any order, gives the same tables,
and a merge's work grows with its own observations and not with the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.functions.timeparts import utc_date
from hearth.operators.layout import first_per_key, materialize, sliced_lag
from hearth.sinks.merge import (
    DEFAULT_BUCKETS,
    Change,
    Split,
    VersionedTables,
    by_hash,
    by_value,
)

OBS_KEY = ["listing_id", "crawl_id", "url", "fetched_at", "pos"]
LOG, CURRENT, VERSIONS = "observations", "current", "versions"

# Observations of a listing in order.
IN_ORDER = ["fetched_at", "url", "pos", "crawl_id"]


def _by_day() -> Split:
    return by_value(utc_date(F.col("fetched_at")), "days of fetched_at")


def _unseen(tables: VersionedTables, obs: DataFrame, cols: list[str]) -> DataFrame:
    """The observations that the log doesn't hold yet, once each."""
    rows = first_per_key(obs.select(*OBS_KEY, *cols), OBS_KEY)
    if LOG in tables:
        rows = materialize(rows)
        rows = rows.join(tables.touched(LOG, rows, _by_day()).select(*OBS_KEY), OBS_KEY,
                         "left_anti")
    return materialize(rows)


# ---------------------------------------------------------------- history

def history_from_observations(obs: DataFrame) -> DataFrame:
    """One row per unbroken (price_usd, status) version of each listing:
    ``valid_from``, ``url``, ``pos`` and ``crawl_id`` of the observation where it
    starts, ``valid_to`` where the next starts (null for the current version). Null
    equals null; repeats never start one. A version replaced at the same instant stays.

    Observations are compared with their predecessor in hour slices
    (:func:`sliced_lag`); only version starts - few per listing - are then
    ordered per listing to link each to the next."""
    paired = sliced_lag(obs, ["listing_id"], "fetched_at", ["url", "pos", "crawl_id"],
                        ["price_usd", "status"])
    prev = F.col("_prev")
    starts = paired.where(prev.isNull()
                          | ~F.col("price_usd").eqNullSafe(prev["price_usd"])
                          | ~F.col("status").eqNullSafe(prev["status"]))
    versions = Window.partitionBy("listing_id").orderBy(*IN_ORDER)
    return starts.select("listing_id", "price_usd", "status",
                         F.col("fetched_at").alias("valid_from"),
                         F.lead("fetched_at").over(versions).alias("valid_to"),
                         "url", "pos", "crawl_id")


def _with_latest(obs: DataFrame) -> DataFrame:
    """The versions of ``obs``, each with its listing's ``latest`` observation."""
    latest = obs.groupBy("listing_id").agg(F.max(F.struct(*IN_ORDER)).alias("latest"))
    return history_from_observations(obs).join(latest, "listing_id")


def merge_history(target: str, obs: DataFrame, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Merge observations into the listing history in the folder ``target``; returns the
    versions.

    New observations mostly follow all earlier ones of their listing. Then only its open
    version matters, which stands for them as the observation where it starts. A listing
    with an observation that arrives late is worked out anew from the log."""
    tables = VersionedTables(obs.sparkSession, target)
    values = ["price_usd", "status"]
    new = _unseen(tables, obs, values)
    split = by_hash(["listing_id"], buckets)
    if VERSIONS not in tables:
        versions = _with_latest(new)
    else:
        old = tables.touched(VERSIONS, new, split)
        is_open = F.col("valid_to").isNull()
        changed = materialize(
            new.groupBy("listing_id").agg(F.min(F.struct(*IN_ORDER)).alias("first"))
            .join(old.where(is_open).select("listing_id", "latest"), "listing_id", "left")
            .select("listing_id", F.coalesce(F.col("first") < F.col("latest"), F.lit(False))
                    .alias("late")))
        marked = old.join(changed, "listing_id", "left")
        follows = ~F.col("late")
        known = marked.where(follows & is_open).withColumnRenamed("valid_from", "fetched_at") \
            .select(*OBS_KEY, *values)
        late = changed.where("late").select("listing_id")
        if not late.isEmpty():
            known = known.unionByName(tables.read(LOG).join(late, "listing_id", "left_semi"))
        kept = marked.where(F.col("late").isNull() | (follows & ~is_open)).select(*old.columns)
        versions = kept.unionByName(_with_latest(new.unionByName(known)).select(*old.columns))
    if VERSIONS not in tables or not new.isEmpty():
        tables = tables.commit({LOG: Change(new, _by_day(), append=True),
                                VERSIONS: Change(versions, split)})
    return tables.read(VERSIONS).drop("latest")


# ---------------------------------------------------------------- current listings

def _summed_up(seen: DataFrame) -> DataFrame:
    """One row per listing from rows that each sum up some of its observations: the latest
    one (ties: smallest url, then pos), the first and last sighting and their number."""
    def latest(col: str) -> Column:
        return F.col(f"_latest.{col}").alias(col)
    pick = F.struct((-F.unix_micros("last_seen")).alias("_age"), "url", "pos", "crawl_id",
                    "payload")
    return (seen.groupBy("listing_id")
            .agg(F.min(pick).alias("_latest"), F.min("first_seen").alias("first_seen"),
                 F.max("last_seen").alias("last_seen"), F.sum("n_seen").alias("n_seen"))
            .select("listing_id", latest("payload"), latest("crawl_id"), latest("url"),
                    "first_seen", "last_seen", "n_seen", latest("pos")))


def merge_current_listings(target: str, obs: DataFrame,
                           buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Merge observations (with ``payload``) into the current-listings table in the folder
    ``target``: per listing id the latest observation, first and last sighting and number
    of observations. Returns that table."""
    tables = VersionedTables(obs.sparkSession, target)
    new = _unseen(tables, obs, ["payload"])
    seen = new.select("listing_id", "payload", "crawl_id", "url",
                      F.col("fetched_at").alias("first_seen"),
                      F.col("fetched_at").alias("last_seen"),
                      F.lit(1).cast("bigint").alias("n_seen"), "pos")
    split = by_hash(["listing_id"], buckets)
    if CURRENT in tables:
        seen = seen.unionByName(tables.touched(CURRENT, new, split))
    if CURRENT not in tables or not new.isEmpty():
        tables = tables.commit({LOG: Change(new.select(*OBS_KEY), _by_day(), append=True),
                                CURRENT: Change(_summed_up(seen), split)})
    return tables.read(CURRENT).drop("pos")


def read_current_listings(spark: SparkSession, target: str) -> DataFrame:
    """The table that :func:`merge_current_listings` keeps in ``target``."""
    return VersionedTables(spark, target).read(CURRENT).drop("pos")
