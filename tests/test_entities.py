"""Connected components against union-find on crafted graphs."""

from __future__ import annotations

import random

from hearth.operators.entities import connected_components, listing_entity_groups
from hearth.operators.listings import listing_entity_edges
from tests.helpers import spark_rows


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for n in nodes:
        comp[n] = find(n)
    return comp


def test_chain_hub_and_odd_edges(spark):
    rng = random.Random(5)
    chain = list(range(1000, 1200))
    rng.shuffle(chain)
    edges = list(zip(chain, chain[1:]))                      # a long path in random id order
    edges += [(1, k) for k in range(2, 300)]                 # a hub
    edges += [(7, 7), (2, 3), (3, 2), (2, 3)]                # self loop and repeats
    nodes = set(chain) | set(range(1, 300)) | {5000, 5001}   # two isolated nodes
    want = _union_find(nodes, [e for e in edges if e[0] != e[1]])
    e = spark.createDataFrame(edges, "a long, b long")
    n = spark.createDataFrame([(x,) for x in nodes], "node long")
    got = {r["node"]: r["component"] for r in connected_components(e, n).collect()}
    assert got == want


def test_listing_groups_from_addresses(spark):
    rows = [(1, "k1"), (2, "k1"), (2, "k2"), (3, "k2"), (4, None), (5, "k3"), (5, "k3")]
    df = spark.createDataFrame(rows, "listing_id long, address_key string")
    got = sorted(tuple(r) for r in listing_entity_groups(df).collect())
    assert got == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)]


def test_address_keys_are_read_from_observations_once(spark):
    rows = [(1, " 1  Elm St", "10"), (1, "1 elm st ", "10"), (1, None, "10"), (1, "2 Oak", "10"),
            (2, "1 Elm St", None), (2, None, None), (3, "1 ELM st", "10")]
    obs = spark.createDataFrame(rows, "listing_id long, street string, zip string")
    edges = listing_entity_edges(obs, keep_unkeyed=True)
    elm, oak = "1 elm st\u000110", "2 oak\u000110"
    assert sorted(edges.collect(), key=str) == [(1, elm), (1, oak), (2, None), (3, elm)]
    assert spark_rows(listing_entity_edges(obs)) == spark_rows(edges.where("listing_id <> 2"))
    plan = edges._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LogicalRDD") == 1
