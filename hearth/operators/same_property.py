"""Which listings of different sites are the same property, by what they say about it.

Sites number their listings themselves and spell addresses in their own way, and prices and
room counts differ a little. How much each agreement tells is learned from the listings: how
often unrelated ones agree is measured on random pairs, how often the same property does by
expectation-maximisation over the pairs that could be one.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.functions.urls import url_host
from hearth.operators.layout import materialize
from hearth.operators.listings import latest_observation

FACTS = ["street", "zip", "beds", "baths", "area", "lat", "lng", "price_usd"]

# How two listings compare in one respect.
UNKNOWN, SAME, CLOSE, OTHER = -1, 0, 1, 2
COMPARED = ["street", "beds", "baths", "area", "price"]

# Listings are only compared if they have the house number and either the ZIP code or the
# surroundings in common: a cell of this many degrees, about a kilometre.
CELL = 0.01


def described(obs: DataFrame) -> DataFrame:
    """The latest facts of each site's listings, with the ``keys`` that listings which could
    be one property share. Those without a house number have none."""
    latest = latest_observation(obs.withColumn("host", url_host("url")), ["host", "listing_id"],
                                FACTS)
    number = F.nullif(F.regexp_extract("street", r"^\s*([0-9]+)", 1), F.lit(""))
    name = F.trim(F.regexp_replace(F.lower(F.regexp_replace("street", r"^\s*[0-9]+", "")),
                                   r"[^\p{L}\p{N}]+", " "))
    cell = F.concat_ws(",", F.floor(F.col("lat") / CELL), F.floor(F.col("lng") / CELL))
    return latest.select(
        "host", "listing_id", name.alias("street"), "beds", "baths", "area",
        F.col("price_usd").alias("price"),
        F.array_compact(F.array(
            F.concat(F.lit("zip "), "zip", F.lit(" "), number),
            F.when(F.col("lat").isNotNull() & F.col("lng").isNotNull(),
                   F.concat(F.lit("cell "), cell, F.lit(" "), number)))).alias("keys"))


def _compared(a: str, b: str) -> list[Column]:
    def both(col: str) -> tuple[Column, Column]:
        return F.col(f"{a}.{col}"), F.col(f"{b}.{col}")

    def level(col: str, close: Column) -> Column:
        x, y = both(col)
        return (F.when(x.isNull() | y.isNull(), UNKNOWN).when(x == y, SAME)
                .when(close, CLOSE).otherwise(OTHER).alias(col))

    def within(col: str, share: float) -> Column:
        x, y = both(col)
        return F.abs(x - y) <= share * F.greatest(x, y)

    x, y = both("street")
    return [level("street", F.levenshtein(x, y) * 3 <= F.greatest(F.length(x), F.length(y))),
            level("beds", F.lit(False)), level("baths", F.lit(False)),
            level("area", within("area", 0.03)), level("price", within("price", 0.1))]


def possible_pairs(listings: DataFrame) -> DataFrame:
    """Pairs of listings of different sites that share a key, once each, compared."""
    keyed = listings.withColumn("key", F.explode("keys"))
    first_common = F.get(F.array_intersect("a.keys", "b.keys"), F.lit(0))
    return (keyed.alias("a").join(keyed.alias("b"), (F.col("a.key") == F.col("b.key"))
                                  & (F.col("a.host") < F.col("b.host"))
                                  & (first_common == F.col("a.key")))
            .select("a.host", "a.listing_id", F.col("b.host").alias("other_host"),
                    F.col("b.listing_id").alias("other_listing_id"), *_compared("a", "b")))


def random_pairs(listings: DataFrame) -> DataFrame:
    """About as many pairs of any listings as there are listings, compared."""
    slots = max(listings.count() // 2, 1)
    dealt = listings.withColumn("slot", F.pmod(F.xxhash64("host", "listing_id"), F.lit(slots)))
    return (dealt.alias("a").join(dealt.alias("b"), (F.col("a.slot") == F.col("b.slot"))
                                  & (F.struct("a.host", "a.listing_id")
                                     < F.struct("b.host", "b.listing_id")))
            .select(*_compared("a", "b")))


def _patterns(pairs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The distinct results of comparing, at most 4 to the power of ``COMPARED``, and how many
    pairs have each."""
    rows = pairs.groupBy(*COMPARED).agg(F.count(F.lit(1)).alias("n")).collect()
    table = np.array([list(r) for r in rows], float).reshape(-1, len(COMPARED) + 1)
    return table[:, :-1].astype(int), table[:, -1]


def _rates(patterns: np.ndarray, n: np.ndarray) -> np.ndarray:
    """How often each respect has each level, unknown ones aside; never quite 0."""
    counts = np.array([[n[patterns[:, i] == level].sum() for level in (SAME, CLOSE, OTHER)]
                       for i in range(len(COMPARED))]) + 0.5
    return counts / counts.sum(1, keepdims=True)


def match_chances(patterns: np.ndarray, n: np.ndarray, unrelated: np.ndarray,
                  rounds: int = 100) -> np.ndarray:
    """The chance that pairs of each pattern are one property, given how often
    ``unrelated`` listings agree."""
    def likelihood(rates: np.ndarray) -> np.ndarray:
        known = np.hstack([rates, np.ones((len(rates), 1))])  # level -1 is the last column
        return known[np.arange(len(COMPARED)), patterns].prod(1)

    other = likelihood(unrelated)
    same, share = np.tile([0.8, 0.15, 0.05], (len(COMPARED), 1)), 0.5
    for _ in range(rounds):
        match = share * likelihood(same)
        chance = match / (match + (1 - share) * other)
        same = _rates(patterns, n * chance)
        share = (n @ chance + 0.5) / (n.sum() + 1)
    return chance


def same_properties(obs: DataFrame, least_chance: float = 0.9) -> DataFrame:
    """``host, listing_id, other_host, other_listing_id, chance``: pairs of listings on two
    sites that are the same property with at least ``least_chance``.

    ``obs`` are listing observations; the latest of each site's listing counts. Listing ids
    take no part in the comparison."""
    listings = materialize(described(obs))
    pairs = materialize(possible_pairs(listings))
    patterns, n = _patterns(pairs)
    chances = match_chances(patterns, n, _rates(*_patterns(random_pairs(listings)))) \
        if len(n) else []
    scored = pairs.sparkSession.createDataFrame(
        [(*map(int, p), float(c)) for p, c in zip(patterns, chances)],
        ", ".join(f"{c} int" for c in COMPARED) + ", chance double")
    return (pairs.join(F.broadcast(scored), COMPARED).where(F.col("chance") >= least_chance)
            .select("host", "listing_id", "other_host", "other_listing_id", "chance"))
