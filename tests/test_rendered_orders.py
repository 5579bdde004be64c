"""Search pages rendered from the orders table, with answers known up front.

Each order stands for one listing of market ``o_custkey % 50``, 20 per page.
A page's kind, ``(seed + page) % 10``, decides its layout: nested results
(0-5), an empty result list followed by the real one and a promotion (6),
truncated JSON (7), no embedded JSON (8), or an empty list and no cards (9).
Expected figures are computed from the orders alone, without parsing.
"""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hearth.operators import extract as X
from hearth.operators.frontier import location_slugs
from hearth.sources.seeds import seed_states

BASE = "https://listings.example.com"


def render_pages(spark, orders):
    seeds = location_slugs(seed_states(spark)).select("seed_idx", "slug")
    rn = F.row_number().over(Window.partitionBy("seed_idx").orderBy("o_orderkey")) - 1
    rows = (orders.select("o_orderkey", "o_totalprice", "o_orderstatus",
                          (F.col("o_custkey") % 50).cast("int").alias("seed_idx"))
            .withColumn("rn", rn)
            .withColumn("page_num", (F.floor(F.col("rn") / 20) + 1).cast("int"))
            .withColumn("pos", (F.col("rn") % 20).cast("int")))
    item = F.format_string('{"id":%d,"price":%d,"status":"%s"}', F.col("o_orderkey"),
                           F.floor("o_totalprice").cast("long"), F.col("o_orderstatus"))
    card = F.when(F.col("pos") < 9, F.format_string(
        '<article data-test="property-card">%d</article>', F.col("o_orderkey")))
    pages = (rows.groupBy("seed_idx", "page_num")
             .agg(F.array_sort(F.collect_list(F.struct("pos", item.alias("item"),
                                                       card.alias("card")))).alias("e")))
    items = F.array_join(F.transform("e", lambda x: x["item"]), ",")
    cards = F.array_join(F.transform("e", lambda x: x["card"]), "")
    kind = (F.col("seed_idx") + F.col("page_num")) % 10
    text = (F.when(kind <= 5, F.concat(F.lit('{"props":{"search":{"listResults":['), items,
                                       F.lit("]}}}")))
            .when(kind == 6, F.concat(F.lit('{"z":[{"listResults":[]},{"y":{"listResults":['),
                                      items, F.lit(']}}],"a":{"listResults":[{"id":-1}]}}')))
            .when(kind == 7, F.lit('{"props":'))
            .when(kind == 9, F.lit('{"listResults":[]}')))
    script = F.when(text.isNotNull(), F.concat(
        F.lit('<script id="__NEXT_DATA__" type="application/json">'), text, F.lit("</script>")))
    html = F.concat(F.lit("<html><body>"), F.when(kind != 9, cards).otherwise(F.lit("")),
                    F.coalesce(script, F.lit("")), F.lit("</body></html>"))
    url = F.when(F.col("page_num") == 1, F.concat(F.lit(BASE + "/"), "slug", F.lit("/"))) \
        .otherwise(F.concat(F.lit(BASE + "/"), "slug", F.lit("/"),
                            F.col("page_num").cast("string"), F.lit("_p")))
    return pages.join(seeds, "seed_idx").select("seed_idx", "page_num", url.alias("url"),
                                                html.alias("html"))


# Figures computed from the orders definitions above: pages, JSON listings,
# card listings, empty pages and the id sum of seed 20's first two pages.
EXPECTED = {
    "sf0.001": (101, 1048, 169, 10, 30304),
    "sf0.01": (775, 10448, 1388, 78, 44548),
}


@pytest.mark.parametrize("folder", sorted(EXPECTED))
def test_rendered_pages(spark, folder):
    from tests.conftest import data_root
    orders = spark.read.parquet(f"{data_root()}/{folder}/orders.parquet")
    pages = render_pages(spark, orders)
    ex = X.extract_pages(pages)
    stats = ex.agg(F.count(F.lit(1)).alias("pages"),
                   F.sum(F.when(F.col("route") == "json", F.col("n_items"))).alias("json"),
                   F.sum(F.when(F.col("route") == "cards", F.col("n_items"))).alias("cards"),
                   F.count(F.when(F.col("n_items") == 0, 1)).alias("empty")).first()
    flat = X.flatten_listings(ex)
    flagship = (flat.where((F.col("seed_idx") == 20) & (F.col("page_num") <= 2))
                .select(F.get_json_object("payload", "$.id").cast("long").alias("id")))
    assert flagship.count() == 40
    got = (stats["pages"], stats["json"], stats["cards"], stats["empty"],
           flagship.agg(F.sum("id")).first()[0])
    assert got == EXPECTED[folder]
    assert flat.where(F.get_json_object("payload", "$.id") == "-1").count() == 0
    reasons = {r["reason"] for r in ex.select("reason").distinct().collect()}
    assert reasons == {"ok", "bad_json", "no_json", "no_results"}
