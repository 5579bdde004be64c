"""Exact duplicates by recipes of content-defined chunks.

A text is cut into chunks where its own content says so, each chunk becomes a
short identifier, and texts are equal when their identifier lists are. Texts are
read once and never shuffled, however long they are; only identifiers and digests
move. Everything is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.operators.layout import materialize, small_side

# A chunk ends behind a vowel, one of these consonants and a vowel, from the least
# length on, or at the greatest length. Where it ends depends only on the text close
# by, so texts that share a passage share its chunks.
LEAST_CHUNK = 2048
GREATEST_CHUNK = 16384
CHUNK = rf"(?s).{{{LEAST_CHUNK},{GREATEST_CHUNK}}}?[aeiou][dlprt][aeiou]|.{{1,{GREATEST_CHUNK}}}"

WHITE_SPACE = " \t\n\x0b\x0c\r"


def squeezed(text: Column) -> Column:
    """``text`` without its ASCII white space; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for char in WHITE_SPACE:
        text = F.replace(text, F.lit(char), F.lit(""))
    return text


def chunks(text: Column) -> Column:
    """The chunks of a text in order; together they are the text."""
    return F.when(F.length(text) <= LEAST_CHUNK, F.array(text)) \
        .otherwise(F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0)))


def recipes(docs: DataFrame) -> DataFrame:
    """``doc_id, size, text_sha256, recipe`` of each row of ``docs``: ``size`` in
    code points, and the ordered identifiers of the text's chunks.

    An identifier is a 64-bit hash, verified against the chunks' SHA-256 digests
    over the whole table. Should two different chunks share a hash, the digests
    themselves become the identifiers."""
    rows = materialize(
        docs.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("size"),
                    squeezed(F.col("text")).alias("body"))
        .select("doc_id", "size", F.sha2("body", 256).alias("text_sha256"),
                F.transform(chunks(F.col("body")),
                            lambda c: F.struct(F.xxhash64(c).alias("hash"),
                                               F.sha2(c, 256).alias("digest"))).alias("parts")))
    clash = (rows.select(F.explode("parts").alias("part"))
             .groupBy(F.col("part.hash").alias("hash"))
             .agg(F.min("part.digest").alias("low"), F.max("part.digest").alias("high"))
             .where(F.col("low") != F.col("high")))
    identifier = "hash" if clash.isEmpty() else "digest"
    return rows.select("doc_id", "size", "text_sha256",
                       F.col(f"parts.{identifier}").alias("recipe"))


def exact_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for each row of ``docs``
    (``doc_id, text``; other columns are ignored).

    Texts are equal when they agree without white space; null counts as empty, so
    all empty and null texts are one group. Of equal texts the one with the most
    code points stays, then the one with the smallest ``doc_id``, null ids last.
    Rows repeated with the same ``doc_id`` all count and are all marked alike.
    """
    rows = recipes(docs)
    order = F.struct(-F.col("size"), F.col("doc_id").isNull(), F.col("doc_id").alias("doc_id"))
    groups = (rows.groupBy("recipe")
              .agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("group_size"))
              .where(F.col("group_size") > 1)
              .select("recipe", F.col("first.doc_id").alias("keep_id"), "group_size"))
    # Unshared recipes find no group and stand for themselves.
    found = rows.join(groups, "recipe", "left")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select("doc_id", keep.alias("keep_id"),
                        F.coalesce("group_size", F.lit(1)).alias("group_size"),
                        keep.eqNullSafe(F.col("doc_id")).alias("kept"), "text_sha256")


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns. Of rows repeated
    with the same ``doc_id`` and an equal text one stays."""
    groups = materialize(exact_groups(docs))
    dropped = groups.where(~F.col("kept")).select(
        F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha")).distinct()
    kept = docs.withColumn("_digest", F.sha2(squeezed(F.col("text")), 256)).join(
        small_side(dropped),
        F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_digest") == F.col("_sha")),
        "left_anti")
    repeated = groups.where("kept").groupBy("doc_id", "text_sha256").count().where("count > 1")
    if not repeated.isEmpty():
        kept = kept.dropDuplicates(["doc_id", "_digest"])
    return kept.drop("_digest")
