"""Connected components of listings linked through shared addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.operators.layout import materialize
from hearth.session import ensure_checkpoint_dir


def _canonical(edges: DataFrame) -> DataFrame:
    return edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")) \
        .where(F.col("a") != F.col("b")).distinct()


def _differs(new: DataFrame, old: DataFrame) -> bool:
    """Whether two distinct edge sets differ: one full outer join, counting
    edges present on one side only."""
    both = new.withColumn("_n", F.lit(1)).join(old.withColumn("_o", F.lit(1)), ["a", "b"],
                                                 "full_outer")
    return both.where(F.col("_n").isNull() | F.col("_o").isNull()).limit(1).count() > 0


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(node, component)`` for every node, ``component`` being the smallest
    node id of its component; ``edges`` has long columns ``a, b``.

    Alternating large-star / small-star rounds (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014): each round is a few
    aggregations and joins keyed by node, and the number of rounds grows with
    the logarithm of the component diameter; they end when nothing changes. Every aggregation is
    partial, so a hub node with a third of all edges does not gather them
    in one task. Lineage is cut with ``checkpoint()`` under the shared folder.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    current = _canonical(edges).checkpoint()
    while True:
        # Large star: each node links its larger neighbours to the smallest
        # of its neighbours and itself.
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = _canonical(both.join(low, "a").where(F.col("b") > F.col("a"))
                           .select(F.col("b").alias("a"), F.col("m").alias("b")))
        # Small star: each node links itself and its smaller neighbours to
        # the smallest of them.
        low2 = large.groupBy("b").agg(F.min("a").alias("m"))
        small = _canonical(large.join(low2, "b").select("a", F.col("m").alias("b"))
                           .unionByName(low2.select(F.col("b").alias("a"),
                                                    F.col("m").alias("b"))))
        small = small.checkpoint()
        changed = _differs(small, current)
        current = small
        if not changed:
            break
    labels = current.groupBy("b").agg(F.min("a").alias("component")) \
        .select(F.col("b").alias("node"), "component")
    roots = current.select(F.col("a").alias("node")).distinct() \
        .join(labels, "node", "left_anti").withColumn("component", F.col("node"))
    labelled = labels.unionByName(roots)
    return (nodes.select(F.col("node")).distinct()
            .join(labelled, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))


def listing_entity_groups(address_edges: DataFrame) -> DataFrame:
    """Group listing ids linked through a shared address key.

    ``address_edges`` holds ``(listing_id, address_key)``; ids without a key
    may appear with a null key and form groups of one. Each key becomes a
    star from its smallest listing id to the others, then components are
    found as above. Returns ``listing_id, group_id, group_size``.
    """
    address_edges = materialize(address_edges)
    keyed = address_edges.where(F.col("address_key").isNotNull())
    hub = keyed.groupBy("address_key").agg(F.min("listing_id").alias("hub"))
    edges = keyed.join(hub, "address_key").select(F.col("hub").alias("a"),
                                                  F.col("listing_id").alias("b"))
    nodes = address_edges.select(F.col("listing_id").alias("node"))
    comp = connected_components(edges, nodes)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (comp.join(sizes, "component")
            .select(F.col("node").alias("listing_id"), F.col("component").alias("group_id"),
                    "group_size"))
