"""File sinks for listings."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

JSONL = "jsonl"
PARQUET = "parquet"
JSON_ARRAY = "json_array"


def write_listings(listings: DataFrame, path: str, fmt: str = JSONL,
                   by: Iterable[str] = ("seed_idx",),
                   order: Iterable[str] = ("page_num", "pos"),
                   compression: str | None = None) -> int:
    """Write listings to ``path``, replacing what was there, and return the
    number of listings written.

    ``jsonl`` writes each payload as one line, text unchanged (``write.text``,
    since ``write.json`` would encode the JSON text a second time);
    ``parquet`` keeps all columns; ``json_array`` writes one ordered JSON
    array file per ``by`` group (see :func:`json_array`). ``compression`` (such as
    ``gzip``) is for the text formats. The row count is observed during the write, so
    the listings are computed once.
    """
    seen = Observation("written")
    observed = listings.observe(seen, F.count(F.lit(1)).alias("rows"))
    if fmt == JSONL:
        observed.select("payload").write.mode("overwrite").text(path, compression=compression)
    elif fmt == PARQUET:
        observed.write.mode("overwrite").parquet(path)
    elif fmt == JSON_ARRAY:
        write_json_arrays(json_array(observed, by, order), path, by, compression)
    else:
        raise ValueError(f"unknown listing format {fmt!r}")
    return int(seen.get["rows"])


def read_listings(spark, path: str, fmt: str = JSONL) -> DataFrame:
    """Read back what :func:`write_listings` wrote (``payload`` only for jsonl)."""
    if fmt == JSONL:
        return spark.read.text(path).select(F.col("value").alias("payload"))
    return spark.read.parquet(path)


def json_array(payloads: DataFrame, group: Iterable[str], order: Iterable[str]) -> DataFrame:
    """One row per group: ``listings_json``, the group's payloads as one JSON
    array in ``order`` (duplicates kept), and ``listing_count``.

    Payloads are already JSON text, so the array is assembled by joining
    them, keeping each payload's key order and number text exactly.
    Each group is one crawl's market, bounded by its ``max_page`` pages.
    """
    keys = list(group)
    sort_cols = list(order)
    entry = F.struct(*[F.col(c) for c in sort_cols], F.col("payload"))
    return (payloads.groupBy(*keys)
            .agg(F.array_sort(F.collect_list(entry)).alias("_e"))
            .select(*keys,
                    F.size("_e").cast("bigint").alias("listing_count"),
                    F.concat(F.lit("["),
                             F.array_join(F.transform("_e", lambda e: e["payload"]), ","),
                             F.lit("]")).alias("listings_json")))


def write_json_arrays(arrays: DataFrame, path: str, partition_by: Iterable[str],
                      compression: str | None = None) -> None:
    """Write each row's ``listings_json`` as its own JSON array file, one
    folder per ``partition_by`` value, replacing earlier content.

    Rows are written where they are: each is a whole file, so there is nothing to
    bring together."""
    cols = list(partition_by)
    (arrays.select(*cols, "listings_json")
     .write.mode("overwrite").partitionBy(*cols).text(path, compression=compression))


def write_single_file(text: DataFrame, path: str) -> None:
    """Write a one-column text DataFrame as the single file ``path``,
    replacing it: one part file is written to a staging folder next to it
    and renamed over ``path`` in one atomic step, so no row passes through
    the driver. Meant for small results such as one market's JSON array."""
    spark = text.sparkSession
    staging = f"{path}.parts-{uuid.uuid4().hex[:12]}"
    text.coalesce(1).write.mode("overwrite").text(staging)
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop = jvm.org.apache.hadoop.fs
    folder = hadoop.Path(staging)
    fs = folder.getFileSystem(conf)
    parts = [st.getPath() for st in fs.listStatus(folder)
             if st.getPath().getName().startswith("part-")]
    if not parts:
        empty = hadoop.Path(folder, "part-empty")
        fs.create(empty, True).close()
        parts = [empty]
    target = hadoop.Path(path)
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(target.toUri(), conf).rename(parts[0], target, options)
    fs.delete(folder, True)  # the staging folder made above
