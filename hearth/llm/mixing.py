"""Mix sources to target weights by temperature.

Each source's share of all tokens is raised to an exponent and normalised: 1 keeps
the natural shares, 0 makes all sources equal. The exponent is found by bisection,
so that the mix reaches a target entropy or stays within a limit on how often a
source is repeated. The weights are then turned into documents under a token
budget: each source's documents are put into a random order made of blocks and
read from its start, as many times as its quota lasts.

Only per-source and per-block sums are shuffled. Whether a document is taken is
decided by comparing its place in the order with its source's cut, so texts never
move and no source is sorted in one task. Everything is built-in functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.operators.layout import materialize, small_side

# The exponent's range is cut into this many parts by one pass over the sources,
# which is five halvings at once, and this often.
PARTS = 32
PASSES = 6


def tokens(text: Column) -> Column:
    """White-space separated tokens of a text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _place(seed: int) -> Column:
    """A document's place in the random order of its source: 0 to 2^62."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("_size")), 2)


def source_totals(sized: DataFrame) -> DataFrame:
    """``source, docs, tokens`` and each source's ``share`` of all tokens."""
    totals = materialize(sized.groupBy("source").agg(
        F.count(F.lit(1)).alias("docs"), F.sum("_size").alias("tokens")))
    whole = totals.agg(F.sum("tokens")).first()[0] or 0
    return totals.withColumn("share", F.col("tokens") / F.lit(float(max(whole, 1))))


def mixes(shares: DataFrame, low: float, step: float, parts: int) -> list[tuple[float, float]]:
    """For each of ``parts`` exponents, ``step`` apart from ``low`` on, the entropy
    (nats) of its mix and how often the most repeated source is read per token of
    budget. One pass over ``shares``."""
    raised = F.pow("share", "exponent")
    found = (shares.where("share > 0")
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
             .withColumn("exponent", F.lit(low) + F.col("part") * F.lit(step))
             .groupBy("part", "exponent")
             .agg(F.sum(raised).alias("total"), F.sum(raised * F.log("share")).alias("weighted"),
                  F.max(raised / F.col("tokens")).alias("most")))
    return [(math.log(r.total) - r.exponent * r.weighted / r.total, r.most / r.total)
            for r in sorted(found.collect())]


def find_exponent(shares: DataFrame, budget: float, *, target_entropy: float | None = None,
                  most_epochs: float | None = None) -> float:
    """The smallest exponent in 0..1 that keeps the entropy at or under
    ``target_entropy`` and repeats no source more than ``most_epochs`` times.
    1, the natural shares, where even that is too much."""
    low, width = 0.0, 1.0
    for _ in range(PASSES):
        step = width / PARTS
        fits = [(target_entropy is None or entropy <= target_entropy)
                and (most_epochs is None or budget * repeats <= most_epochs)
                for entropy, repeats in mixes(shares, low, step, PARTS)]
        first = fits.index(True) if True in fits else len(fits)
        if first == 0:
            return low
        low, width = low + (first - 1) * step, step
    return low + width


def mix(docs: DataFrame, *, budget: int | None = None, target_entropy: float | None = None,
        most_epochs: float | None = 4.0, seed: int = 11) -> DataFrame:
    """The rows of ``docs`` that make up the mix, once for each time they are
    read, plus ``epoch`` (from 0), ``block`` and ``place`` (reading order within
    a source: by these three) and ``source_weight``.

    ``budget`` is the number of tokens wanted, by default as many as ``docs``
    holds. Each source gets its weight's part of it, up to the document that
    would exceed it. A budget that no mix can fill within ``most_epochs`` is an error. Null
    sources are one source. Texts without a token are left
    out, since a mix is measured in tokens. Repeated rows are read and counted
    like any other; columns named like the new ones are replaced.
    """
    docs = docs.drop("epoch", "block", "place", "source_weight")
    sized = docs.withColumn("_size", tokens(F.col("text")))
    narrow = materialize(sized.select("source", "_size", _place(seed).alias("place"))
                         .where("_size > 0"))
    shares = source_totals(narrow)
    whole, largest = shares.agg(F.sum("tokens"), F.max("docs")).first()
    budget = (whole or 0) if budget is None else budget
    if most_epochs is not None and budget > most_epochs * (whole or 0):
        raise ValueError(f"{budget} tokens can't be had without reading a source more than "
                         f"{most_epochs} times; at most {int(most_epochs * (whole or 0))} can")
    exponent = find_exponent(shares, budget, target_entropy=target_entropy,
                             most_epochs=most_epochs)
    norm = shares.agg(F.sum(F.pow("share", F.lit(exponent)))).first()[0] or 1.0
    quotas = shares.select(
        F.col("source").alias("_source"), "tokens",
        (F.pow("share", F.lit(exponent)) / F.lit(norm)).alias("source_weight")) \
        .withColumn("quota", F.floor(F.col("source_weight") * F.lit(budget) + 1e-6)) \
        .withColumn("epochs", F.floor(F.col("quota") / F.col("tokens"))) \
        .withColumn("rest", F.col("quota") - F.col("epochs") * F.col("tokens"))

    # As many blocks as documents in one, so that neither order, of a source's
    # blocks or of a block's documents, grows as fast as the source.
    blocks = math.ceil(math.sqrt(largest or 1))
    width = (1 << 62) // blocks + 1
    block = F.floor(F.col("place") / F.lit(width)).cast("int")
    narrow = narrow.withColumn("block", block)
    sums = narrow.groupBy("source", "block").agg(F.sum("_size").alias("in_block"))
    before = F.sum("in_block").over(Window.partitionBy("source").orderBy("block")) \
        - F.col("in_block")
    same = F.col("source").eqNullSafe(F.col("_source"))
    # The one block of each source in which its last, partial reading ends.
    last = (sums.withColumn("before", before).join(small_side(quotas), same)
            .where((F.col("before") <= F.col("rest"))
                   & (F.col("before") + F.col("in_block") > F.col("rest")))
            .select("_source", F.col("block").alias("_block"), "before", "rest"))
    inside = narrow.join(small_side(last), same & (F.col("block") == F.col("_block"))) \
        .withColumn("so_far", F.col("before") + F.sum("_size").over(
            Window.partitionBy("source").orderBy("place")))
    cuts = inside.groupBy("_source").agg(
        F.min(F.when(F.col("so_far") > F.col("rest"), F.col("place"))).alias("cut"))
    plan = materialize(quotas.join(cuts.withColumnRenamed("_source", "_s"),
                                   F.col("_source").eqNullSafe(F.col("_s")), "left")
                       .select("_source", "source_weight", "epochs", "cut"))
    times = (F.col("epochs") + F.coalesce((F.col("place") < F.col("cut")).cast("int"), F.lit(0))
             ).cast("int")
    return (sized.where("_size > 0").withColumn("place", _place(seed)).withColumn("block", block)
            .join(small_side(plan), same)
            .withColumn("epoch", F.explode(F.when(times > 0, F.sequence(F.lit(0), times - 1))))
            .select(*docs.columns, "epoch", "block", "place",
                    "source_weight"))
