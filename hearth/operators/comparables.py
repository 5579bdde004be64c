"""Comparable listings: the nearest similar ones, found on a grid that adapts to crowding.

Positions are points in space on a sphere, and cells are cubes, so nothing special happens at
the poles or at the date line. A listing looks around in the smallest cells that are sure to
hold enough neighbours: in a crowded city these are a few metres wide, elsewhere as wide as
the greatest distance. Listings at one position look around once, and only the first few of
them can be anyone's nearest, so a position that very many share costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.operators.layout import materialize
from hearth.operators.listings import latest_observation

EARTH_M = 6_371_008.8
REACH_M = 5000.0
KEPT = 5

# Cells are halved up to this often: from 5 km to 1.2 m.
LEVELS = 12

RENTAL = "FOR_RENT"
SPOT = ["beds", "rental", "lat", "lng"]
CELL = ["beds", "rental", "level", "cx", "cy", "cz"]


def distance_m(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance of two positions in degrees."""
    up = F.sin(F.radians(lat1 - lat2) / 2)
    along = F.sin(F.radians(lng1 - lng2) / 2)
    part = up * up + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * along * along
    return 2 * EARTH_M * F.asin(F.sqrt(F.least(part, F.lit(1.0))))


def _cell(level: Column, reach_m: float) -> list[Column]:
    side = F.lit(reach_m) / F.pow(F.lit(2.0), level)
    return [F.floor(F.col(axis) / side).alias(f"c{axis}") for axis in "xyz"]


def _spots(listings: DataFrame, kept: int) -> DataFrame:
    """Each position once, as a point in space, with the listings there that can be among
    the nearest: the first ``kept + 1``, as one of them may be the one that looks."""
    first = Window.partitionBy(*SPOT).orderBy("listing_id")
    lat, lng = F.radians("lat"), F.radians("lng")
    return (listings.withColumn("place", F.row_number().over(first))
            .where(F.col("place") <= kept + 1).groupBy(*SPOT)
            .agg(F.collect_list(F.struct("listing_id", "price_usd")).alias("here"))
            .withColumns({"x": EARTH_M * F.cos(lat) * F.cos(lng),
                          "y": EARTH_M * F.cos(lat) * F.sin(lng), "z": EARTH_M * F.sin(lat)}))


def _search_levels(spots: DataFrame, kept: int, reach_m: float) -> DataFrame:
    """``spots`` with the level at which to look around. If a cell holds enough listings,
    the nearest are within its diagonal, which is less than a side of the next larger."""
    split = spots.select(*SPOT, "x", "y", "z", F.size("here").alias("n"),
                         F.explode(F.sequence(F.lit(1), F.lit(LEVELS))).alias("level"))
    split = split.select(*SPOT, "n", "level", *_cell(F.col("level"), reach_m))
    crowded = split.groupBy(*CELL).agg(F.sum("n").alias("n")).where(F.col("n") > kept) \
        .select(*CELL)
    finest = split.join(crowded, CELL).groupBy(*SPOT).agg(F.max("level").alias("finest"))
    return spots.join(finest, SPOT, "left") \
        .withColumn("level", F.coalesce(F.col("finest") - 1, F.lit(0))).drop("finest")


def comparable_listings(obs: DataFrame, kept: int = KEPT, reach_m: float = REACH_M) -> DataFrame:
    """For each listing the ``kept`` nearest others with as many beds, at most ``reach_m``
    away, rentals among rentals: ``listing_id, comp_rank, comp_id, distance_m, price_usd,
    comp_price_usd``. Equally near ones come in the order of their ids.

    Listings count as last observed, and only if that shows a price, beds and a position."""
    last = latest_observation(obs, ["listing_id"],
                              ["crawl_id", "price_usd", "beds", "status", "lat", "lng"])
    listings = materialize(
        last.where(F.col("price_usd").isNotNull() & F.col("beds").isNotNull()
                   & F.col("lat").between(-90, 90) & F.col("lng").between(-180, 180))
        .select("listing_id", "price_usd", "beds",
                F.col("status").eqNullSafe(RENTAL).alias("rental"), "lat", "lng"))
    spots = materialize(_search_levels(materialize(_spots(listings, kept)), kept, reach_m))

    around = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    looking = spots.select(*SPOT, "level", *_cell(F.col("level"), reach_m))
    for axis in "xyz":
        looking = looking.withColumn("step", F.explode(around)) \
            .withColumn(f"c{axis}", F.col(f"c{axis}") + F.col("step")).drop("step")
    there = spots.select("beds", "rental", F.col("lat").alias("lat2"), F.col("lng").alias("lng2"),
                         "here", "x", "y", "z",
                         F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))).alias("level"))
    there = there.select("beds", "rental", "lat2", "lng2", "here", "level",
                         *_cell(F.col("level"), reach_m))
    far = distance_m(F.col("lat"), F.col("lng"), F.col("lat2"), F.col("lng2"))
    nearest = Window.partitionBy(*SPOT).orderBy("distance_m", "comp.listing_id")
    near = (looking.join(there, CELL).withColumn("distance_m", far)
            .where(F.col("distance_m") <= reach_m)
            .select(*SPOT, "distance_m", F.explode("here").alias("comp"))
            .withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= kept + 1)
            .groupBy(*SPOT).agg(F.sort_array(F.collect_list(F.struct(
                "place", "distance_m", "comp"))).alias("near")))
    others = F.filter("near", lambda c: c["comp"]["listing_id"] != F.col("listing_id"))
    return (listings.join(near, SPOT)
            .select("listing_id", "price_usd", F.posexplode(F.slice(others, 1, kept)))
            .select("listing_id", (F.col("pos") + 1).alias("comp_rank"),
                    F.col("col.comp.listing_id").alias("comp_id"), "col.distance_m", "price_usd",
                    F.col("col.comp.price_usd").alias("comp_price_usd")))
