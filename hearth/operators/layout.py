"""Join and partition-layout helpers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest number of rows a side may have to be broadcast by ``small_side``.
BROADCAST_ROW_LIMIT = 100_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df``
    unchanged so the planner picks a shuffle join.

    The check runs a bounded count (``limit(max_rows + 1)``), so it costs at
    most ``max_rows`` rows of work and only suits dimension-sized tables.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over at least ``min_partitions`` partitions (default:
    the cluster's parallelism) when its scan yields fewer.

    A large table stored as many files already has enough splits and is left
    alone; a table held in one big row group would otherwise run CPU-heavy
    extraction in a single task. Use it on freshly read tables only: after a
    shuffle the partition count is the shuffle's, and asking for it would run
    the shuffle stages early.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in
    the shared folder (``spark.checkpoint.dir``).

    Used where a derived table is read several times by one job - for
    example listing snapshots compared across crawls - so the extraction
    beneath it runs once, and a lost executor re-reads the checkpoint instead
    of recomputing the extraction.
    """
    from hearth.session import ensure_checkpoint_dir
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def first_per_key(df: DataFrame, keys: Iterable[str], order: Iterable[Column] | None = None
                  ) -> DataFrame:
    """One row per key: the first by ``order`` (any row when ``order`` is
    None, for keys whose rows are identical copies).

    A window over the key: one shuffle and one sort. For near-unique keys
    with wide rows (page bodies, item arrays) this beats an aggregate keeping
    the row in its buffer, which sorts before and after the shuffle without
    combining anything.
    """
    key_cols = list(keys)
    ordering = list(order) if order is not None else [F.col(k) for k in key_cols]
    w = Window.partitionBy(*key_cols).orderBy(*ordering)
    return df.withColumn("_first", F.row_number().over(w)).where(F.col("_first") == 1) \
        .drop("_first")


# Width of the time slices ordered windows are cut into (one hour). Rows of
# one key per hour are bounded by how fast pages can be fetched, not by data
# volume.
SLICE_US = 3_600_000_000


def sliced_lag(df: DataFrame, keys: Iterable[str], time_col: str, ties: Iterable[str],
               values: Iterable[str], name: str = "_prev", slice_us: int = SLICE_US
               ) -> DataFrame:
    """Adds ``name``: a struct of ``values`` from the previous row of the same
    ``keys`` in ``(time_col, *ties)`` order (all ascending); null for a
    key's first row.

    A plain window would sort all of a key's rows in one task, which fails
    for a key holding a large share of the data. Here rows are ordered within
    (key, time slice) windows, and the first row of a slice takes the last
    row of the key's nearest earlier non-empty slice, found from a summary
    with one row per slice. The result is exact.
    """
    key_cols = list(keys)
    order = [time_col, *ties]
    vals = list(values)
    sliced = df.withColumn("_slice", F.floor(F.unix_micros(time_col) / F.lit(slice_us)))
    row = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                   *[F.col(c).alias(c) for c in vals])
    inside = Window.partitionBy(*key_cols, "_slice").orderBy(*order)
    with_prev = sliced.withColumn("_in", F.lag(row).over(inside))
    ends = (sliced.groupBy(*key_cols, "_slice").agg(F.max(row).alias("_end"))
            .withColumn("_carry", F.lag("_end").over(
                Window.partitionBy(*key_cols).orderBy("_slice")))
            .select(*key_cols, "_slice", "_carry"))
    prev = F.coalesce(F.col("_in"), F.col("_carry"))
    return (with_prev.join(ends, [*key_cols, "_slice"], "left")
            .withColumn(name, F.struct(*[prev[c].alias(c) for c in vals]))
            .withColumn(name, F.when(prev.isNotNull(), F.col(name)))
            .drop("_slice", "_in", "_carry"))
