"""Checks of the hand-kept seed list and of crawl requests.

Each check returns one row per entity and issue; rows without issues are
absent, and an entity may have several issues.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.operators.layout import small_side

_TEXT_FIELDS = ("name", "abbreviation", "capital")
_EDGE_SPACE = r"^\s|\s$"


def validate_markets(markets: DataFrame) -> DataFrame:
    """``(seed_idx, issue)``: ``null_field`` (name, abbreviation or capital
    null), ``untrimmed`` (leading or trailing white space) and ``repeat`` (a
    smaller ``seed_idx`` has the same three values, null equal to null)."""
    null_field = F.greatest(*[F.col(c).isNull() for c in _TEXT_FIELDS])
    untrimmed = F.greatest(*[F.coalesce(F.col(c).rlike(_EDGE_SPACE), F.lit(False))
                             for c in _TEXT_FIELDS])
    first = Window.partitionBy(*_TEXT_FIELDS).orderBy("seed_idx")
    repeat = F.row_number().over(first) > 1
    flagged = markets.select(
        "seed_idx",
        F.array_compact(F.array(
            F.when(null_field, F.lit("null_field")),
            F.when(untrimmed, F.lit("untrimmed")),
            F.when(repeat, F.lit("repeat")))).alias("issues"))
    return flagged.select("seed_idx", F.explode("issues").alias("issue"))


def validate_crawl_runs(crawl_runs: DataFrame, markets: DataFrame) -> DataFrame:
    """``(crawl_id, issue)``: ``no_pages`` (max_page null or below 1),
    ``no_seeds`` (empty seeds), ``unknown_seed`` (a null element or one that
    names no market) and ``repeated_seed`` (a value listed twice or more)."""
    known = small_side(markets.select(F.col("seed_idx").alias("_known")).distinct())
    elements = crawl_runs.select("crawl_id", F.explode("seeds").alias("seed"))
    unknown = (elements.join(known, F.col("seed") == F.col("_known"), "left")
               .where(F.col("_known").isNull())
               .select("crawl_id", F.lit("unknown_seed").alias("issue")))
    no_pages = crawl_runs.where(F.col("max_page").isNull() | (F.col("max_page") < 1)) \
        .select("crawl_id", F.lit("no_pages").alias("issue"))
    no_seeds = crawl_runs.where(F.coalesce(F.size("seeds"), F.lit(0)) <= 0) \
        .select("crawl_id", F.lit("no_seeds").alias("issue"))
    values = F.filter("seeds", lambda s: s.isNotNull())
    repeated = crawl_runs.where(F.size(F.array_distinct(values)) < F.size(values)) \
        .select("crawl_id", F.lit("repeated_seed").alias("issue"))
    return no_pages.unionByName(no_seeds).unionByName(unknown.distinct()).unionByName(repeated)


def validate_listings(candidates: DataFrame) -> DataFrame:
    """Adds ``issues`` to typed listing rows of either route: ``no_id``,
    ``no_address`` (a part is missing or blank) and ``repeated`` (the same page
    shows the listing further up). A listing without issues has an empty array."""
    blank = F.lit(False)
    for part in ("street", "city", "state", "zip"):
        blank = blank | F.coalesce(~F.col(part).rlike(r"(?U)\S"), F.lit(True))
    seen = F.row_number().over(
        Window.partitionBy("crawl_id", "url", "fetched_at", "listing_id").orderBy("pos"))
    found = F.array(F.when(F.col("listing_id").isNull(), "no_id"),
                    F.when(blank, "no_address"),
                    F.when(F.col("listing_id").isNotNull() & (F.col("_seen") > 1), "repeated"))
    return (candidates.withColumn("_seen", seen).withColumn("issues", F.array_compact(found))
            .drop("_seen"))
