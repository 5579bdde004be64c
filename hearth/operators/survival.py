"""How long listings stay on offer, from crawls that only look now and then.

A listing is known to be there from its first to its last sighting, and known to be gone
by the next full look at its market. When exactly it went is unknown, and some haven't gone
yet. The share left after each day is the one that makes all these sightings likeliest.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.functions.jsonsearch import NO_RESULTS, OK
from hearth.functions.timeparts import utc_date
from hearth.functions.urls import url_host, url_page_num, url_slug

MARKET = ["host", "slug"]
DAY_US = 86_400_000_000

# The fit ends when no other shares can raise the logarithm of the likelihood by more.
LEAST_GAIN = 0.01


def full_looks(pages: DataFrame) -> DataFrame:
    """``host, slug, crawl_id, begin, end`` of the crawls that saw all of a market: result
    pages from the first on, and then one without results.

    ``pages`` are extracted pages without their items."""
    page = url_page_num(F.col("url"))
    looks = (pages.withColumn("host", url_host("url")).withColumn("slug", url_slug(F.col("url")))
             .groupBy(*MARKET, "crawl_id")
             .agg(F.min("fetched_at").alias("begin"), F.max("fetched_at").alias("end"),
                  F.collect_set(F.when((F.col("reason") == OK) & (page >= 1), page)).alias("full"),
                  F.min(F.when((F.col("reason") == NO_RESULTS) & (page >= 1), page))
                  .alias("empty")))
    before = F.size(F.filter("full", lambda p: p < F.col("empty")))
    return looks.where(before == F.col("empty") - 1).drop("full", "empty")


def stays(obs: DataFrame, pages: DataFrame) -> DataFrame:
    """``host, slug, low, high, n``: listings seen for ``low`` days and gone after ``high``
    (null: not known to be gone).

    The next full look is found by day: looks of the day of the last sighting are compared
    one by one, and of all later ones only the earliest end is kept.
    """
    seen = (obs.withColumn("host", url_host("url")).groupBy(*MARKET, "listing_id")
            .agg(F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"))
            .withColumn("day", utc_date(F.col("last"))))
    looks = full_looks(pages).groupBy(*MARKET, utc_date(F.col("begin")).alias("day")).agg(
        F.collect_list(F.struct("begin", "end")).alias("looks"), F.min("end").alias("soonest"))
    days = (pages.select(url_host("url").alias("host"), url_slug(F.col("url")).alias("slug"),
                         utc_date(F.col("fetched_at")).alias("day")).distinct())
    later = Window.partitionBy(*MARKET).orderBy(F.col("day").desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    same = [F.col(f"d.{c}").eqNullSafe(F.col(f"l.{c}")) for c in [*MARKET, "day"]]
    days = (days.alias("d").join(looks.alias("l"), same, "left")
            .select("d.host", "d.slug", "d.day", "looks", "soonest")
            .withColumn("later", F.min("soonest").over(later)))
    same = [F.col(f"s.{c}").eqNullSafe(F.col(f"d.{c}")) for c in [*MARKET, "day"]]
    begun_after = F.filter("looks", lambda look: look["begin"] > F.col("last"))
    gone = F.least(F.array_min(F.transform(begun_after, lambda look: look["end"])), "later")
    first = F.unix_micros("first")
    return (seen.alias("s").join(days.alias("d"), same, "left")
            .groupBy("s.host", "s.slug",
                     F.floor((F.unix_micros("last") - first) / F.lit(DAY_US)).cast("int")
                     .alias("low"),
                     F.ceil((F.unix_micros(gone) - first) / F.lit(DAY_US)).cast("int")
                     .alias("high"))
            .agg(F.count(F.lit(1)).alias("n")))


def rising(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The never falling sequence closest to ``values`` by weighted squares."""
    runs: list[list[float]] = []
    for value, weight in zip(values.tolist(), weights.tolist()):
        runs.append([value, weight, 1])
        while len(runs) > 1 and runs[-2][0] >= runs[-1][0]:
            value, weight, many = runs.pop()
            last = runs[-1]
            last[0] = (last[0] * last[1] + value * weight) / (last[1] + weight)
            last[1] += weight
            last[2] += many
    return np.repeat([r[0] for r in runs], [int(r[2]) for r in runs])


def likeliest_gone(low: np.ndarray, high: np.ndarray, n: np.ndarray, days: int) -> np.ndarray:
    """The share gone by day 1, 2, ... ``days``, given that ``n`` listings each went after
    day ``low`` and by day ``high`` (``days + 1``: ever).

    Two steps take turns. One deals each listing out over its possible days by the present
    shares, which never fails to help; the other moves all days at once by their curvature,
    which is fast near the end. No shares can be likelier by more than the largest mean
    weight of a day less the number of listings, which tells when to stop.
    """
    def log_likelihood(gone: np.ndarray) -> float:
        p = gone[high] - gone[low]
        return float(n @ np.log(p)) if (p > 0).all() else -np.inf

    total = n.sum()
    gone = np.linspace(0, 1, days + 2)
    best = log_likelihood(gone)
    stalled = 0
    while stalled < 50:
        pull = n / (gone[high] - gone[low])
        starts = np.bincount(low, pull, days + 2)
        ends = np.bincount(high, pull, days + 2)
        weight = np.cumsum(starts - ends)[:-1]
        if weight.max() - total <= LEAST_GAIN:
            break
        share = np.diff(gone) * weight
        gone = np.concatenate([[0], np.cumsum(share / share.sum())])
        gone[-1] = 1
        pull = n / (gone[high] - gone[low])
        slope = (np.bincount(high, pull, days + 2) - np.bincount(low, pull, days + 2))[1:-1]
        bend = pull * pull / n
        bend = (np.bincount(high, bend, days + 2) + np.bincount(low, bend, days + 2))[1:-1]
        known = np.flatnonzero(bend > 0)
        now = log_likelihood(gone)
        if len(known):
            aim = np.clip(rising(gone[1 + known] + slope[known] / bend[known], bend[known]), 0, 1)
            # Days on which nothing is known to begin or end go with the day before.
            place = np.searchsorted(known, np.arange(days), "right")
            target = np.concatenate([[0], np.concatenate([[0], aim])[place], [1]])
            step = 1.0
            while step > 1e-6:
                tried = gone + step * (target - gone)
                if (value := log_likelihood(tried)) > now:
                    gone, now = tried, value
                    break
                step /= 2
        stalled = stalled + 1 if now <= best + 1e-13 * abs(best) else 0
        best = max(best, now)
    return np.clip(gone[1:-1], 0, 1)  # sums of shares can pass 1 by a rounding error


def share_left(market: pd.DataFrame) -> pd.DataFrame:
    """One market's share of listings left after each day."""
    days = int(np.nanmax(market[["low", "high"]].to_numpy(float)))
    low = market["low"].to_numpy(int)
    high = market["high"].fillna(days + 1).to_numpy(int)
    gone = likeliest_gone(low, high, market["n"].to_numpy(float), days)
    left = np.minimum.accumulate(np.clip(np.concatenate([[1.0], 1 - gone]), 0, 1))
    return pd.DataFrame({"host": market["host"].iloc[0], "slug": market["slug"].iloc[0],
                         "day": np.arange(days + 1, dtype=np.int32), "share_left": left})


def listing_survival(obs: DataFrame, pages: DataFrame) -> DataFrame:
    """``host, slug, day, share_left``: the chance that a listing stays longer than ``day``
    days, from day 0 to the last day that any sighting tells of.

    The function that fits a market gets its listings counted by pairs of days.
    """
    return stays(obs, pages).groupBy(*MARKET).applyInPandas(
        share_left, "host string, slug string, day int, share_left double")
