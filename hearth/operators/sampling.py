"""Stratified sampling of rows for manual review."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Sub-strata per stratum in the first selection pass.
SALT_BUCKETS = 64


def stratified_sample(df: DataFrame, strata: Iterable[str], row_key: Iterable[str],
                      k: int = 50, seed: int = 0) -> DataFrame:
    """Exactly ``min(k, size)`` rows of every stratum, drawn uniformly without
    replacement and reproducible for a given ``seed``.

    Each row gets a pseudo-random rank from a seeded hash of its key; a
    stratum keeps its ``k`` smallest ranks. The selection runs in two passes:
    first per (stratum, salt) sub-stratum, then per stratum over at most
    ``SALT_BUCKETS * k`` survivors, so a stratum holding a third of all rows
    is never sorted in one task. The result is exact because a stratum's
    ``k`` smallest ranks are among its sub-strata's ``k`` smallest.
    """
    groups = list(strata)
    key_cols = [F.col(c) for c in row_key]
    ranked = df.withColumn("_rank", F.xxhash64(F.lit(seed), *key_cols)) \
        .withColumn("_salt", F.pmod(F.hash(F.lit(seed), *key_cols), F.lit(SALT_BUCKETS)))
    tie = [*row_key]
    first = Window.partitionBy(*groups, "_salt").orderBy("_rank", *tie)
    survivors = ranked.withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= k)
    final = Window.partitionBy(*groups).orderBy("_rank", *tie)
    return (survivors.withColumn("_n", F.row_number().over(final)).where(F.col("_n") <= k)
            .drop("_rank", "_salt", "_n"))
