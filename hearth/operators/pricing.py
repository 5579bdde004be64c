"""Asking prices learned from other listings' fields.

The model is linear in the logarithm of the price: a weight for each field and a level for
each market. All it needs are sums of products, so one pass with partial sums fits it. The
sums are kept apart by folds of listings; a listing is estimated by the model of all other
folds, so its own price has no part in its estimate.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.operators.comparables import RENTAL
from hearth.operators.layout import materialize
from hearth.operators.listings import latest_observation

FOLDS = 10

# As if so many average listings were added to each market, and so much to each field's
# sum of squares: few listings say little.
MARKET_PRIOR = 10.0
RIDGE = 1.0

FIELDS = ["area", "no_area", "beds", "no_beds", "baths", "no_baths", "rental"]


def _features() -> dict[str, Column]:
    """Fields as numbers of similar size around 0; missing ones are 0 and say so."""
    area = F.when(F.col("area") > 0, F.least(F.log(F.col("area").cast("double")), F.lit(15.0)) - 7.5)
    beds = (F.least(F.greatest("beds", F.lit(0)), F.lit(20)) - 3) / 3.0
    baths = (F.least(F.greatest("baths", F.lit(0.0)), F.lit(20.0)) - 2) / 2.0
    found = {}
    for name, value in (("area", area), ("beds", beds), ("baths", baths)):
        found[name] = F.coalesce(value, F.lit(0.0))
        found[f"no_{name}"] = value.isNull().cast("double")
    return found | {"rental": F.col("status").eqNullSafe(RENTAL).cast("double")}


def priced_listings(obs: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Each listing's latest observation with a price above 0: ``listing_id, slug,
    price_usd``, its ``fold`` and its fields as ``x``."""
    last = latest_observation(obs.where(F.col("price_usd") > 0), ["listing_id"], [
        "crawl_id", "slug", "price_usd", "area", "beds", "baths", "status"])
    features = _features()
    return last.select("listing_id", "slug", "price_usd",
                       F.pmod(F.xxhash64("listing_id"), F.lit(folds)).cast("int").alias("fold"),
                       F.array(*[features[name] for name in FIELDS]).alias("x"))


def fit(listings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The model: ``fold, base, weights`` and ``fold, slug, level``. ``fold`` is the one that
    had no part in it. Only sums per fold reach the driver."""
    spark, y = listings.sparkSession, F.log("price_usd")
    n = len(FIELDS)
    x = [F.col("x")[i] for i in range(n)]
    sums = materialize(listings.groupBy("slug", "fold").agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum(y).alias("y"),
        F.array(*[F.sum(v) for v in x]).alias("x"), F.array(*[F.sum(v * y) for v in x]).alias("xy"),
        F.array(*[F.sum(x[i] * x[j]) for i in range(n) for j in range(n)]).alias("xx")))
    by_fold = sums.groupBy("fold").agg(
        F.sum("n"), F.sum("y"), *[F.array(*[F.sum(F.col(c)[i]) for i in range(size)])
                                  for c, size in (("x", n), ("xy", n), ("xx", n * n))]).collect()
    parts = {r[0]: np.concatenate([[r[1], r[2]], r[3], r[4], r[5]]) for r in by_fold}
    whole = sum(parts.values(), np.zeros(2 + 2 * n + n * n))
    models = []
    for fold in parts:
        others = sum((p for f, p in parts.items() if f != fold), np.zeros_like(whole))
        count, mean_y = max(others[0], 1.0), others[1] / max(others[0], 1.0)
        mean_x = others[2:2 + n] / count
        about = others[2 + 2 * n:].reshape(n, n) - count * np.outer(mean_x, mean_x)
        weights = np.linalg.solve(about + RIDGE * np.eye(n),
                                  others[2 + n:2 + 2 * n] - count * mean_x * mean_y)
        models.append((fold, float(mean_y - weights @ mean_x), weights.tolist()))
    model = spark.createDataFrame(models, "fold int, base double, weights array<double>")

    # What a market's listings in the other folds cost beyond what their fields tell.
    own = sums.select("slug", F.col("fold").alias("own"), "n", "y", "x")
    beyond = F.col("y") - F.col("n") * F.col("base") - _product("weights")
    levels = (sums.select("slug", "fold").join(F.broadcast(model), "fold").join(own, "slug")
              .where(F.col("own") != F.col("fold")).groupBy("slug", "fold")
              .agg((F.sum(beyond) / (F.sum("n") + MARKET_PRIOR)).alias("level")))
    return model, levels


def _product(weights: str) -> Column:
    return sum((F.col(weights)[i] * F.col("x")[i] for i in range(len(FIELDS))), F.lit(0.0))


def estimate(listings: DataFrame, model: DataFrame, levels: DataFrame) -> DataFrame:
    """``listing_id, slug, price_usd, estimate_usd, price_ratio`` of each listing. Without
    any listing in other folds the estimate is 1."""
    price = F.exp(F.col("base") + _product("weights") + F.coalesce("level", F.lit(0.0)))
    return (listings.join(F.broadcast(model), "fold").join(levels, ["slug", "fold"], "left")
            .select("listing_id", "slug", "price_usd", price.alias("estimate_usd"))
            .withColumn("price_ratio", F.col("price_usd") / F.col("estimate_usd")))


def estimate_errors(estimates: DataFrame) -> DataFrame:
    """One row: the median relative error of the estimates, and that of the median price of
    each market, both to about 0.01%."""
    medians = estimates.groupBy(F.col("slug").alias("market")).agg(
        F.percentile_approx("price_usd", 0.5, 10_000).alias("median"))
    missed = [F.percentile_approx(F.abs(F.col(c) - F.col("price_usd")) / F.col("price_usd"),
                                  0.5, 10_000).alias(name)
              for c, name in (("estimate_usd", "error"), ("median", "error_of_market_medians"))]
    return estimates.join(medians, F.col("slug").eqNullSafe(F.col("market"))).agg(*missed)
