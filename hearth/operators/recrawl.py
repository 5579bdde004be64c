"""How often result pages change, and how to share out visits to them.

A visit only tells whether a page changed since the one before, not how often. With changes
coming at a steady rate r, a page has changed after t days with probability 1 - exp(-r t); the
rate is the one that makes a page's visits likeliest.

Visited v times a day, a page's stored copy is up to date for the share (v/r)(1 - exp(-r/v)) of
the time. The best plan gives each page so many visits that one more would gain the same on all
pages of a host. Pages that change too fast to keep up with may get none.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.functions.fields import listing_id
from hearth.functions.jsonsearch import NO_RESULTS, OK
from hearth.functions.urls import url_host
from hearth.operators.layout import first_per_key, materialize, sliced_lag

DAY_US = 86_400_000_000

# Gains tried at once for each host, and how often: the range of possible gains shrinks to
# its 24th part each time.
GAINS = 24
ROUNDS = 10


def page_visits(extracted: DataFrame) -> DataFrame:
    """``url, crawl_id, fetched_at, listed`` of distinct stored pages with listings or known to
    have none; ``listed`` is a digest of the set of listing ids."""
    ids = F.array_sort(F.array_distinct(F.array_compact(F.transform("items", listing_id))))
    listed = F.when(F.col("reason") == OK, F.array_join(ids.cast("array<string>"), ",")) \
        .otherwise("")
    visits = extracted.where(F.col("reason").isin(OK, NO_RESULTS)) \
        .select("crawl_id", "url", "fetched_at", F.sha2(listed, 256).alias("listed"))
    # Visits are compared with those before, which reads them several times.
    return first_per_key(materialize(visits), ["crawl_id", "url", "fetched_at"])


def likeliest_rates(changed: pd.Series, unchanged: pd.Series) -> pd.Series:
    """Changes a day, from the days between visits that saw a change (an array for each page)
    and all days between visits that saw none.

    Newton's method from a rate that is too low: the slope of the likelihood falls ever less
    steeply, so each step stays below the solution and gets closer.
    """
    many = changed.map(len).to_numpy(int)
    page = np.repeat(np.arange(len(many)), many)
    days = np.concatenate([*changed, []]).astype(float)
    same = unchanged.to_numpy(float)
    rate = many / (np.bincount(page, days, len(many)) / 2 + same)
    moving = np.ones(len(many), bool)
    while moving.any():
        with np.errstate(over="ignore"):
            odds = 1 / np.expm1(rate[page] * days)
        slope = np.bincount(page, days * odds, len(many)) - same
        bend = np.bincount(page, days * days * odds * (1 + odds), len(many))
        step = np.where(moving, slope / bend, 0)
        moving &= step > 1e-14 * rate
        rate = rate + np.where(moving, step, 0)
    return pd.Series(rate)


def change_rates(visits: DataFrame) -> DataFrame:
    """``url, host, n_visits, n_changes, change_rate``. Each page counts as if it had also been
    seen changed after one day and unchanged after another, so that few visits give no extreme
    rate. A page's visits are no more than its crawls."""
    paired = sliced_lag(visits, ["url"], "fetched_at", ["crawl_id"], ["fetched_at", "listed"])
    gap = F.unix_micros("fetched_at") - F.unix_micros("_prev.fetched_at")
    changed = F.col("listed") != F.col("_prev.listed")
    pages = (paired.withColumn("gap", F.when(gap > 0, gap)).groupBy("url")
             .agg(F.count(F.lit(1)).alias("n_visits"),
                  F.array_sort(F.collect_list(F.when(changed, F.col("gap")))).alias("changed"),
                  F.coalesce(F.sum(F.when(~changed, F.col("gap"))), F.lit(0)).alias("same")))
    rate = F.pandas_udf(likeliest_rates, "double")
    days = F.transform(F.array_append("changed", F.lit(DAY_US)), lambda us: us / F.lit(DAY_US))
    return pages.select("url", url_host(F.col("url")).alias("host"), "n_visits",
                        F.size("changed").cast("bigint").alias("n_changes"),
                        rate(days, F.col("same") / F.lit(DAY_US) + 1).alias("change_rate"))


def visits_for_gain(rate: np.ndarray, gain: np.ndarray) -> np.ndarray:
    """Visits a day at which one more would gain ``gain``; 0 if none gains as much.

    With x = rate / visits, the gain is (1 - (1 + x) exp(-x)) / rate."""
    share = np.clip(rate * gain, 0, 1)
    low, high = np.zeros_like(share), np.full_like(share, 50.0)
    for _ in range(60):
        x = (low + high) / 2
        under = -np.expm1(-x) - x * np.exp(-x) < share
        low, high = np.where(under, x, low), np.where(under, high, x)
    return np.where(share < 1, rate / np.maximum(high, 1e-300), 0.0)


def _visits_for_gains(rate: pd.Series, low: pd.Series, high: pd.Series) -> pd.Series:
    parts = np.linspace(0, 1, GAINS + 1)
    low, high = low.to_numpy()[:, None], high.to_numpy()[:, None]
    found = visits_for_gain(rate.to_numpy()[:, None] + 0 * parts, low + (high - low) * parts)
    return pd.Series(list(found))


def share_visits(rates: DataFrame, per_page: float = 1.0) -> DataFrame:
    """``rates`` with ``visits_per_day``, on average ``per_page`` for the pages of each host.

    The common gain of a host is searched for by summing the visits that several gains ask for,
    so a host's pages never meet in one task. The last two gains enclose the budget; the
    visits are taken between those that they ask for.
    """
    visits = F.pandas_udf(_visits_for_gains, "array<double>")
    counted = materialize(rates.groupBy("host", "change_rate").agg(F.count(F.lit(1)).alias("n")))
    x = F.col("change_rate") / F.lit(per_page)
    at_average = (1 - (1 + x) * F.exp(-x)) / F.col("change_rate")
    hosts = counted.groupBy(F.col("host").alias("of")).agg(
        F.sum("n").alias("pages"), (F.min(at_average) * (1 - 1e-9)).alias("low"),
        (F.max(at_average) * (1 + 1e-9)).alias("high"))
    same_host = F.col("host").eqNullSafe(F.col("of"))
    budget = F.col("pages") * F.lit(per_page)
    for _ in range(ROUNDS):
        asked = (counted.join(materialize(hosts), same_host)
                 .withColumn("v", visits("change_rate", "low", "high"))
                 .groupBy("of", "pages", "low", "high")
                 .agg(F.array(*[F.sum(F.col("n") * F.col("v")[i]) for i in range(GAINS + 1)])
                      .alias("sums")))
        # The sums fall as the gain rises: the budget lies behind the last one that reaches it.
        at = F.greatest(F.lit(1), F.least(F.lit(GAINS), F.size(
            F.filter("sums", lambda s: s >= budget))))
        width = (F.col("high") - F.col("low")) / GAINS
        hosts = asked.select("of", "pages", (F.col("low") + width * (at - 1)).alias("low"),
                             (F.col("low") + width * at).alias("high"),
                             F.get("sums", at - 1).alias("most"), F.get("sums", at).alias("least"))
    hosts = materialize(hosts)
    between = F.when(F.col("most") > F.col("least"),
                     (budget - F.col("least")) / (F.col("most") - F.col("least"))).otherwise(1.0)
    v = F.col("v")
    return (rates.join(hosts, same_host).withColumn("v", visits("change_rate", "low", "high"))
            .select(*rates.columns,
                    (v[GAINS] + between * (v[0] - v[GAINS])).alias("visits_per_day")))


def recrawl_plan(extracted: DataFrame, per_page: float = 1.0) -> DataFrame:
    """Per page url: visits and changes seen, the rate of change and the visits a day that keep
    the host's stored pages as current as possible."""
    return share_visits(materialize(change_rates(page_visits(extracted))), per_page)
