"""Bounded samples of labelled rows for fitting models on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Texts longer than this do not serve as training examples, so a sample of n
# rows has a known largest size. Scoring always reads whole texts.
LONGEST_EXAMPLE = 20_000


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a row is kept out of all training: a fifth of the ids."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def sample_per_label(rows: DataFrame, label: str, per_label: int, key: str = "doc_id"
                     ) -> DataFrame:
    """About ``per_label`` rows of each value of ``label``, at most twice as
    many, picked by a hash of ``key`` so that repeated runs pick the same rows.

    The label counts come from all rows; the picking is a row-wise filter, so no
    label's rows meet in one task.
    """
    rows = rows.where(F.col(label).isNotNull())
    if "text" in rows.columns:
        rows = rows.where(F.length("text") <= LONGEST_EXAMPLE)
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    share = F.lit(0.0)
    for value, count in counts.items():
        share = F.when(F.col(label) == F.lit(value), per_label / max(count, 1)).otherwise(share)
    spot = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) / float(1 << 30)
    return rows.where(spot < share).limit(2 * per_label * max(len(counts), 1))


def sample_texts(rows: DataFrame, column: str, many: int, longest: int = LONGEST_EXAMPLE
                 ) -> list[str]:
    """``many`` different texts of ``column`` (all, if fewer), none longer than ``longest``
    characters: those with the smallest hashes.

    The hashes are picked first, so tasks send the driver no texts but those of the sample.
    """
    found = rows.where(F.length(column) <= longest) \
        .select(F.col(column).alias("text"), F.xxhash64(column).alias("turn"))
    last = [r[0] for r in found.select("turn").distinct().orderBy("turn").limit(many).collect()]
    if not last:
        return []
    picked = found.where(F.col("turn") <= last[-1]).groupBy("turn").agg(F.min("text"))
    return [text for _, text in sorted(map(tuple, picked.collect()))]
