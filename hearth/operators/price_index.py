"""Price levels of markets from repeated prices of the same listings.

A mean price moves when the homes on offer change. Here each listing has a level of its own
and only changes of its price count: month levels are those that, with the listings' levels,
come closest to the logarithms of all prices (least squares).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.functions.timeparts import utc_month


def monthly_prices(obs: DataFrame) -> DataFrame:
    """``slug, listing_id, month, price_usd``: a listing's latest price above 0 in each
    month (ties: smallest url, then pos, then crawl_id)."""
    latest = F.min(F.struct(-F.unix_micros("fetched_at"), "url", "pos", "crawl_id", "price_usd"))
    return (obs.where(F.col("price_usd") > 0)
            .groupBy("slug", "listing_id", utc_month(F.col("fetched_at")).alias("month"))
            .agg(latest["price_usd"].alias("price_usd")))


def month_sums(prices: DataFrame) -> DataFrame:
    """The equations for the month levels, listings' levels eliminated: one row per market
    and pair of months ``month <= other`` that a listing links.

    A listing with k months adds 1/k to the ``weight`` of each of its pairs, and to
    ``beyond`` of each month how far its price there lies above its mean. Months are few,
    so partial sums leave little to shuffle however many listings a market has.
    """
    own = (prices.groupBy("slug", "listing_id")
           .agg(F.array_sort(F.collect_list(F.struct("month", F.log("price_usd").alias("y"))))
                .alias("months"), F.avg(F.log("price_usd")).alias("mean")))
    first = own.select("slug", "months", "mean", F.posexplode("months").alias("at", "one"))
    pairs = first.select("slug", "mean", "one", F.size("months").alias("k"), F.explode(
        F.slice("months", F.col("at") + 1, F.size("months"))).alias("two"))
    same = F.col("one.month") == F.col("two.month")
    return (pairs.groupBy("slug", F.col("one.month").alias("month"),
                          F.col("two.month").alias("other"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum(1 / F.col("k")).alias("weight"),
                 F.sum(F.when(same, F.col("one.y") - F.col("mean")).otherwise(0.0))
                 .alias("beyond")))


def month_levels(sums: pd.DataFrame) -> pd.DataFrame:
    """Solve one market's equations: the level of each month over that of the earliest
    month linked to it."""
    own = sums[sums["month"] == sums["other"]].sort_values("month")
    months = list(own["month"])
    place = {month: i for i, month in enumerate(months)}
    links = np.zeros((len(months), len(months)))
    pairs = sums[sums["month"] != sums["other"]]
    i, j = pairs["month"].map(place).to_numpy(int), pairs["other"].map(place).to_numpy(int)
    links[i, j] = links[j, i] = pairs["weight"]
    equations = np.diag(links.sum(1)) - links
    beyond = own["beyond"].to_numpy(float)
    base, level = np.full(len(months), -1), np.zeros(len(months))
    for start in range(len(months)):
        if base[start] >= 0:
            continue
        linked = np.arange(len(months)) == start
        while (wider := linked | (links[linked] > 0).any(0)).sum() > linked.sum():
            linked = wider
        base[linked] = start
        rest = np.flatnonzero(linked)[1:]
        level[rest] = np.linalg.solve(equations[np.ix_(rest, rest)], beyond[rest])
    return pd.DataFrame({"slug": own["slug"].to_numpy(), "month": months,
                         "n_listings": own["n"].to_numpy(), "base_month": [months[b] for b in base],
                         "price_index": 100 * np.exp(level)})


def market_price_index(obs: DataFrame) -> DataFrame:
    """Per market and month with a price: ``n_listings`` priced then, and ``price_index``,
    100 in ``base_month``, the earliest month that repeated prices link to this one.

    A listing priced in one month only doesn't move the index. A month without links is its
    own base. The function that solves a market gets a row per pair of its months.
    """
    return month_sums(monthly_prices(obs)).groupBy("slug").applyInPandas(
        month_levels,
        "slug string, month date, n_listings bigint, base_month date, price_index double")
