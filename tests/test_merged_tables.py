"""Merged tables: whole versions, untouched parts, and updates in any order."""

from __future__ import annotations

import itertools
from datetime import datetime, timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.operators import history as H
from hearth.sinks import merge as M
from tests.helpers import spark_rows

START = datetime(2024, 3, 1, 23, 0)
OBSERVED = ("listing_id long, crawl_id long, url string, fetched_at timestamp, pos int, "
            "price_usd long, status string, payload string")


def _numbers(spark, first: int, end: int, value: int) -> DataFrame:
    return spark.range(first, end).withColumn("v", F.lit(value))


def _observations(spark, rows) -> DataFrame:
    """Observations from (listing, hours after the start, price)."""
    return spark.createDataFrame(
        [(i, 1 + hour // 24, f"u{hour % 3}", START + timedelta(hours=hour), 0, price, None,
          f'{{"id":{i},"price":{price}}}') for i, hour, price in rows], OBSERVED)


def test_merge_refuses_another_bucket_count(spark, scratch):
    rows = _numbers(spark, 0, 50, 1)
    M.merge_by_key(scratch, rows, ["id"], split=M.by_hash(["id"], 4))
    with pytest.raises(ValueError, match="4 buckets"):
        M.merge_by_key(scratch, rows, ["id"], split=M.by_hash(["id"], 8))
    assert M.merge_by_key(scratch, rows, ["id"], split=M.by_hash(["id"], 4)).count() == 50


def test_a_stopped_merge_changes_nothing(spark, scratch):
    M.merge_by_key(scratch, _numbers(spark, 0, 50, 1), ["id"])
    before = M.read_merged(spark, scratch)
    fails = _numbers(spark, 40, 60, 2).withColumn(
        "v", F.when(F.col("id") == 59, F.raise_error(F.lit("stopped")).cast("int"))
        .otherwise(F.col("v")))
    with pytest.raises(Exception, match="stopped"):
        M.merge_by_key(scratch, fails, ["id"], stored=True)
    assert spark_rows(M.read_merged(spark, scratch)) == spark_rows(before)
    after = M.merge_by_key(scratch, _numbers(spark, 40, 60, 2), ["id"])
    assert {r["id"]: r["v"] for r in after.collect()} == {i: 1 if i < 40 else 2 for i in range(60)}
    # A reader that began earlier still finds its files.
    assert {r["v"] for r in before.collect()} == {1}


def test_a_new_part_leaves_the_files_of_others(spark, scratch):
    split = M.by_value(F.floor(F.col("id") / 10), "tens of id")
    first = M.merge_by_key(scratch, _numbers(spark, 0, 30, 1), ["id"], split=split).inputFiles()
    both = M.merge_by_key(scratch, _numbers(spark, 25, 40, 2), ["id"], split=split).inputFiles()
    assert {f for f in first if "_part=2/" not in f} == set(first) & set(both)
    unused = M.VersionedTables(spark, scratch).unused()
    assert [path.rsplit("/", 1)[1] for path in unused] == ["_part=2"]


def test_an_empty_table_can_be_merged_into(spark, scratch):
    assert M.merge_by_key(scratch, _numbers(spark, 0, 0, 1), ["id"]).count() == 0
    assert M.merge_by_key(scratch, _numbers(spark, 0, 3, 1), ["id"]).count() == 3


def test_a_merge_keeps_only_the_best_update_of_each_key(spark, scratch, monkeypatch):
    kept = []
    monkeypatch.setattr(M, "materialize", lambda df: kept.append(df.count()) or df)
    best = [F.col("v").desc()]
    M.merge_by_key(scratch, _numbers(spark, 0, 5, 3), ["id"], best)
    updates = _numbers(spark, 3, 7, 1).union(_numbers(spark, 4, 7, 9)).union(
        _numbers(spark, 4, 7, 2))
    after = M.merge_by_key(scratch, updates, ["id"], best)
    assert {r.id: r.v for r in after.collect()} == {0: 3, 1: 3, 2: 3, 3: 3, 4: 9, 5: 9, 6: 9}
    assert kept == [4]


def test_listing_tables_do_not_depend_on_the_order_of_merges(spark):
    """Listing 1 changes back and forth, 2 is seen once, 3 appears in the last batch only.
    A batch may come late, overlap another or be repeated."""
    from hearth.session import fresh_dir
    batches = [[(1, 0, 10), (1, 1, 10), (2, 1, 5)],
               [(1, 1, 10), (1, 2, 20), (1, 30, 10)],
               [(1, 31, 10), (1, 50, None), (3, 50, 7)]]
    every = _observations(spark, sorted(set(itertools.chain(*batches)), key=str))
    versions = spark_rows(H.history_from_observations(every))
    want = {1: (6, START, START + timedelta(hours=50), '{"id":1,"price":None}'),
            2: (1, START + timedelta(hours=1), START + timedelta(hours=1), '{"id":2,"price":5}'),
            3: (1, START + timedelta(hours=50), START + timedelta(hours=50),
                '{"id":3,"price":7}')}
    for order in [(0, 1, 2), (2, 0, 1), (1, 2, 0, 1)]:
        past, now = fresh_dir(spark, "history"), fresh_dir(spark, "current")
        for number in order:
            obs = _observations(spark, batches[number])
            history = H.merge_history(past, obs, buckets=2)
            current = H.merge_current_listings(now, obs, buckets=2)
        assert spark_rows(history) == versions
        assert {r.listing_id: (r.n_seen, r.first_seen, r.last_seen, r.payload)
                for r in current.collect()} == want
