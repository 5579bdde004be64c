"""The tree of shared conversation beginnings.

Conversations that start with the same turns share a node for each of these turns, so a
model needs to read them once only. Conversations are dealt out in the order of their
turns, so almost every node lies within one shard. A shard numbers its turns, writes them
as a matrix padded to equal length and sorts its rows. A node then starts wherever a column
or one before it changes, and ``reduceat`` sums up the rows from there to the next node.

Only the nodes on the path of a shard's first and last row can go on in other shards. Their
parts are added up afterwards; there are few, however many conversations share a node.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.operators.layout import materialize, small_side

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Turns of a shard on average.
SHARD_TURNS = 200_000

# The matrix is sorted by so many columns at a time, so that one long conversation
# doesn't pad all others.
PANEL = 16

ID_BYTES = 16
WORD = r"[^ \t\n\x0b\f\r]+"
NO_ENDS = hashlib.sha256(b"").hexdigest()

NODES = ("shard int, side int, parent_side int, node binary, parent binary, conv_id long, "
         "depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, words long, ends string")


def paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, ids, words``: each conversation's turns in order, as digests of role and
    text, with their numbers of words. Only these move, not the texts."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text), 256)
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct(F.col("turn").isNotNull().alias("numbered"), F.col("turn").alias("turn"),
                 F.substring(F.unhex(digest), 1, ID_BYTES).alias("id"),
                 F.regexp_count(text, F.lit(WORD)).alias("words")).alias("step"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where(F.col("conv_id").isNotNull())
                                .select(F.col("conv_id").cast("long").alias("conv_id")),
                                allowMissingColumns=True)
    steps = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps"))
    return steps.select("conv_id", F.col("steps.id").alias("ids"),
                        F.col("steps.words").alias("words"))


class Shard:
    """The sorted rows of a shard and the nodes in them."""

    def __init__(self, table: pa.Table, number: int):
        self.number = number
        ids = table.column("ids").combine_chunks()
        self.length = ids.value_lengths().to_numpy().astype(np.int64)
        offset = np.cumsum(self.length) - self.length
        self.digests = np.frombuffer(b"".join(ids.flatten().to_pylist()), ">u8").reshape(-1, 2)
        self.turn_words = table.column("words").combine_chunks().flatten().to_numpy()
        conv = table.column("conv_id").to_numpy()
        order = self._sorted(conv, offset)
        self.conv, self.length, self.offset = conv[order], self.length[order], offset[order]

    def _sorted(self, conv: np.ndarray, offset: np.ndarray) -> np.ndarray:
        """Rows in the order of their turns, shorter ones first, then of ``conv_id``."""
        by_digest = np.lexsort(self.digests.T[::-1])
        change = (np.diff(self.digests[by_digest], axis=0) != 0).any(axis=1)
        self.turn = np.zeros(len(by_digest), np.int64)
        self.turn[by_digest[1:]] = np.cumsum(change)
        order = np.argsort(conv, kind="stable")
        for start in reversed(range(0, int(self.length.max()), PANEL)):
            inside = self.length[order] > start
            rows = order[inside]
            place = start + np.arange(PANEL)
            cell = np.minimum(offset[rows, None] + place, len(self.turn) - 1)
            matrix = np.where(place < self.length[rows, None], self.turn[cell], -1)
            order = np.concatenate([order[~inside], rows[np.lexsort(matrix.T[::-1])]])
        return order

    def nodes(self) -> Iterator[dict[str, np.ndarray]]:
        """The nodes of each depth, from the root down, summed up in a way back."""
        rows = len(self.conv)
        levels = []
        fresh = np.zeros(rows, bool)  # whether a column so far changes from the row above
        fresh[0] = True
        for depth in range(int(self.length.max()) + 1):
            alive = np.flatnonzero(self.length >= depth)
            if depth:
                turn = self.turn[self.offset[alive] + depth - 1]
                change = np.ones(len(alive), bool)
                change[1:] = (np.diff(alive) != 1) | (np.diff(turn) != 0)
                fresh[alive] |= change
            levels.append((alive, np.flatnonzero(fresh[alive])))
        leaves, saved, begins = (np.zeros(rows, np.int64) for _ in range(3))
        for depth in range(len(levels) - 1, -1, -1):
            alive, start = levels[depth]
            first_row = alive[start]
            many = np.diff(np.append(start, len(alive)))
            ends = np.add.reduceat((self.length[alive] == depth).astype(np.int64), start)
            words = self.turn_words[self.offset[first_row] + depth - 1].astype(np.int64) \
                if depth else np.zeros(1, np.int64)
            shared = (first_row == 0) | (first_row + many == rows)
            level = {
                "depth": np.full(len(start), depth), "row": first_row, "ends": ends,
                "words": words, "n_convs": many, "shared": shared,
                "conv_id": np.minimum.reduceat(self.conv[alive], start),
                "n_children": np.add.reduceat(begins[alive], start),
                "n_leaves": np.add.reduceat(leaves[alive], start)
                + np.where(shared, 0, ends == many),
                "saved_tokens": np.add.reduceat(saved[alive], start)
                + np.where(shared, 0, (many - 1) * words)}
            leaves[alive] = saved[alive] = begins[alive] = 0
            leaves[first_row], saved[first_row] = level["n_leaves"], level["saved_tokens"]
            begins[first_row] = ~shared
            if depth:
                above_alive, above = levels[depth - 1]
                level["parent"] = np.searchsorted(above_alive[above], first_row, "right") - 1
            yield level

    def path(self, row: int) -> list[bytes]:
        """Names of the nodes on a row's way from the root, equal in all shards."""
        names = [b""]
        for digest in self.digests[self.offset[row]:self.offset[row] + self.length[row]]:
            names.append(hashlib.blake2b(names[-1] + digest.tobytes(), digest_size=16).digest())
        return names


def _joined(ids: np.ndarray) -> str:
    return ",".join(map(str, ids.tolist()))


def _shard_nodes(shard: Shard) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(name, {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(),
                                "string": pa.string()}[kind])
                        for name, kind in (c.split() for c in NODES.split(", "))])
    last = len(shard.conv) - 1
    names = shard.path(0), shard.path(last)
    below = None
    for level in [*shard.nodes(), None]:  # a node needs its parent's level, which comes next
        if below is not None:
            yield from _level_rows(shard, below, level, names, schema)
        below = level


def _level_rows(shard: Shard, level: dict, above: dict | None, names: tuple, schema: pa.Schema
                ) -> Iterator[pa.RecordBatch]:
    depth, last = int(level["depth"][0]), len(shard.conv) - 1
    own = np.flatnonzero(~level["shared"])
    if len(own):
        parent = level["parent"][own]
        ends = [hashlib.sha256(_joined(shard.conv[row:row + n]).encode()).hexdigest()
                if n else NO_ENDS for row, n in zip(level["row"][own], level["ends"][own])]
        outside = above["shared"][parent]
        side = np.where(above["row"][parent] == 0, 0, 1)
        columns = {name: pa.array(level[name][own]) for name in (
            "conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "words")}
        columns |= {"shard": pa.array(np.full(len(own), shard.number, np.int32)),
                    "parent_side": pa.array(side.astype(np.int32), mask=~outside),
                    "parent_conv_id": pa.array(above["conv_id"][parent], mask=outside),
                    "ends": pa.array(ends, pa.string())}
        yield pa.RecordBatch.from_pydict(
            {f.name: columns.get(f.name, pa.nulls(len(own), f.type)) for f in schema}, schema)
    for side, row in enumerate((0, last)):
        if shard.length[row] < depth:
            continue
        at = 0 if side == 0 else len(level["row"]) - 1
        # One node can be on both paths; its sums count on the first one only.
        counts = side == 0 or level["row"][at] > 0
        start, n = level["row"][at], level["ends"][at]
        value = {"shard": shard.number, "side": side, "node": names[side][depth],
                 "parent": names[side][depth - 1] if depth else None,
                 "ends": _joined(shard.conv[start:start + n]) if counts and n else None}
        value |= {name: int(level[name][at]) for name in ("conv_id", "depth", "words")}
        value |= {name: int(level[name][at]) * counts for name in (
            "n_convs", "n_children", "n_leaves", "saved_tokens")}
        yield pa.RecordBatch.from_pylist([value], schema)


def _digest_of_ends(parts: DataFrame) -> DataFrame:
    """``node, ends_sha256``: parts of a node's list are hashed one after the other in
    shard order, which is the order of ``conv_id``, and are never held together."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = state = None
        for batch in batches:
            for name, ends in zip(batch.column("node").to_pylist(), batch.column("ends")):
                if name != node:
                    if state is not None:
                        yield row(node, state)
                    node, state = name, hashlib.sha256()
                else:
                    state.update(b",")
                state.update(ends.as_py().encode())
        if state is not None:
            yield row(node, state)

    def row(node: bytes, state) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"node": pa.array([node], pa.binary()),
                                           "ends_sha256": [state.hexdigest()]})

    return (parts.where(F.col("ends").isNotNull()).select("node", "shard", "side", "ends")
            .repartition("node").sortWithinPartitions("node", "shard", "side")
            .mapInArrow(run, "node binary, ends_sha256 string"))


def _recombined(parts: DataFrame) -> DataFrame:
    """The nodes that several shards may share, with their whole sums."""
    whole = parts.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
        F.max("parent").alias("parent"), F.sum("n_convs").alias("n_convs"),
        F.sum("n_children").alias("own_children"), F.max("words").alias("words"),
        F.min(F.struct("shard", "side")).alias("owner"))
    children = whole.groupBy(F.col("parent").alias("node")).agg(F.count("parent").alias("more"))
    whole = materialize(whole.join(children, "node", "left").withColumn(
        "n_children", F.col("own_children") + F.coalesce("more", F.lit(0))))
    # What a shared node adds to those above it is added along one path that it is on.
    upwards = Window.partitionBy("shard", "side").orderBy(F.desc("depth"))
    owned = F.col("owner") == F.struct("shard", "side")
    sums = (parts.select("node", "shard", "side", "depth", "n_leaves", "saved_tokens")
            .join(whole.select("node", "owner", "n_convs", "n_children", "words"), "node")
            .withColumn("leaf", F.sum(F.when(owned & (F.col("n_children") == 0), 1).otherwise(0))
                        .over(upwards))
            .withColumn("spared", F.sum(F.when(owned, (F.col("n_convs") - 1) * F.col("words"))
                                        .otherwise(0)).over(upwards))
            .groupBy("node").agg(F.sum(F.col("n_leaves") + F.col("leaf")).alias("n_leaves"),
                                 F.sum(F.col("saved_tokens") + F.col("spared"))
                                 .alias("saved_tokens")))
    above = whole.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (whole.join(sums, "node").join(_digest_of_ends(parts), "node", "left")
            .join(above, "parent", "left")
            .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS))))


COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
           "saved_tokens", "ends_sha256"]


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns`` (``conv_id,
    turn, role, text``; other columns are ignored), the empty one included.

    ``depth`` is its number of turns, ``n_convs`` how many conversations start with it and
    ``conv_id`` the smallest of them. ``n_children`` counts the beginnings one turn longer,
    ``n_leaves`` those in its subtree that no conversation continues. ``saved_tokens`` are
    the words that need not be read again in its subtree if each turn is read once only.
    ``ends_sha256`` is the digest of the ids of the conversations that end here.

    Turns are taken by number, null first, and equal numbers in the order of a digest. A
    null role or text is empty, repeated rows are turns of their own, and turns without
    ``conv_id`` belong to no conversation. ``conversations`` names (by ``conv_id``) those
    to count even if they have no turns. Without any conversation there are no rows.
    """
    spark = turns.sparkSession
    shards = max(spark.sparkContext.defaultParallelism, -(-turns.count() // SHARD_TURNS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [batch for batch in batches if len(batch)]
        if own:
            yield from _shard_nodes(Shard(pa.Table.from_batches(own),
                                          TaskContext.get().partitionId()))

    found = materialize(paths(turns, conversations).repartitionByRange(shards, "ids", "conv_id")
                        .mapInArrow(run, NODES))
    parts = found.where(F.col("side").isNotNull())
    shared = materialize(_recombined(parts))
    above = (parts.select("shard", F.col("side").alias("parent_side"),
                          (F.col("depth") + 1).alias("depth"), "node")
             .join(shared.select("node", F.col("conv_id").alias("above")), "node").drop("node"))
    own = found.where(F.col("side").isNull()).withColumn("ends_sha256", F.col("ends"))
    own = own.join(small_side(above), ["shard", "parent_side", "depth"], "left") \
        .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return own.select(*COLUMNS).unionByName(shared.select(*COLUMNS))
