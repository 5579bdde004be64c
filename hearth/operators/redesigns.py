"""Days on which a site began to answer in another way.

A redesign shows in how pages are extracted: results move out of the embedded JSON, cards
stop matching, pages no longer parse. Each day's mix of outcomes varies by chance, so a
site's days are cut into the periods that explain its counts best, all cuts considered.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.functions.timeparts import utc_date
from hearth.functions.urls import url_host
from hearth.operators.reports import distinct_extracted

HTTP_OK = 200

CHANGES = ("host string, day date, route string, reason string, share_before double, "
           "share_after double, pages_before long, pages_after long, since date, until date")


def daily_outcomes(extracted: DataFrame) -> DataFrame:
    """``host, day, route, reason, pages``: outcomes of distinct HTTP 200 pages."""
    pages = distinct_extracted(extracted.where(F.col("http_status") == HTTP_OK))
    return (pages.groupBy(url_host("url").alias("host"), utc_date(F.col("fetched_at")).alias("day"),
                          "route", "reason").agg(F.count(F.lit(1)).alias("pages")))


def misfit(counts: np.ndarray) -> np.ndarray:
    """How badly one mix explains ``counts`` (outcomes in the last axis): minus the logarithm
    of their likelihood under their own shares."""
    whole = counts.sum(-1)
    logs = np.log(np.maximum(counts, 1))
    return whole * np.log(np.maximum(whole, 1)) - (counts * logs).sum(-1)


def best_periods(counts: np.ndarray, price: float) -> list[int]:
    """Where the periods start that explain ``counts`` (a row per day) with the least total
    misfit, if each further period costs ``price``. Exact: the best periods up to a day
    extend the best ones up to the start of its own period."""
    sums = np.vstack([np.zeros(counts.shape[1]), np.cumsum(counts, 0)])
    cost = np.full(len(sums), -price)
    start = np.zeros(len(sums), int)
    for end in range(1, len(sums)):
        total = cost[:end] + misfit(sums[end] - sums[:end]) + price
        start[end] = total.argmin()
        cost[end] = total[start[end]]
    periods, end = [], len(counts)
    while end:
        end = int(start[end])
        periods.append(end)
    return periods[::-1]


def host_changes(outcomes: pd.DataFrame, caution: float) -> pd.DataFrame:
    """The changes of one host, from its outcomes per day."""
    table = outcomes.fillna({"route": "", "reason": ""}).pivot_table(
        index="day", columns=["route", "reason"], values="pages", aggfunc="sum", fill_value=0)
    counts, days = table.to_numpy(float), table.index
    # What a further period must explain to be more than chance: its own shares and its start.
    price = caution * ((counts.shape[1] - 1) / 2 * np.log(counts.sum()) + np.log(len(days)))
    edges = [*best_periods(counts, price), len(days)]
    rows = []
    for since, at, until in zip(edges, edges[1:], edges[2:]):
        before, after = counts[since:at].sum(0), counts[at:until].sum(0)
        shares = before / before.sum(), after / after.sum()
        most = int(np.abs(shares[1] - shares[0]).argmax())
        route, reason = (name or None for name in table.columns[most])
        rows.append((outcomes["host"].iloc[0], days[at], route, reason, shares[0][most],
                     shares[1][most], int(before.sum()), int(after.sum()), days[since],
                     days[until - 1]))
    return pd.DataFrame(rows, columns=[c.split()[0] for c in CHANGES.split(", ")])


def site_redesigns(extracted: DataFrame, caution: float = 2.0) -> DataFrame:
    """One row per host and ``day`` from which its pages were extracted in another way: the
    outcome (``route`` and ``reason``) whose share changed most, that share and all pages in
    the period before and after, and when these two periods begin and end.

    Pages of a day often come from one crawl and resemble each other more than chance would
    have it; ``caution`` (1: as if they didn't) says how much clearer a change must be. A
    host's days go to one task, each as a few counts. Repeated rows count once, days without
    pages are passed over, and a host that never changes has no row."""
    return daily_outcomes(extracted).groupBy("host").applyInPandas(
        lambda outcomes: host_changes(outcomes, caution), CHANGES)
