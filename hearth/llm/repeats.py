"""Removal of passages that repeat across or within documents.

A window is ``WINDOW_WORDS`` consecutive words; one whose words also start earlier goes.
Two passes over the texts find these windows exactly:

1. Every task counts its texts in a count-min sketch, and the merged sketches tell how
   often a window can occur at most. Counted are the windows' anchors: of the
   ``ANCHOR_WORDS``-word runs in a window the one with the smallest hash. Equal windows
   have equal anchors, so an anchor occurs at least as often as its window, while there
   are several times fewer of them.
2. Only windows whose estimate is two or more are grouped by their words, which finds the
   first start of each. A batch of texts settles its own repeats first, so a passage that
   a third of all documents share reaches the grouping once a batch, not once a document.

The sketch has the same size for every corpus. The more anchors there are, the more
windows reach the second pass without need; none is ever left out.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.llm.tasks import Shared, slices

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WINDOW_WORDS = 20
ANCHOR_WORDS = 8

# The sketch: so many rows of so many counters, which stop at 2. Packed it takes 48 MB.
ROWS = 3
COUNTERS = 1 << 26
BLOCK = 1 << 18
ENOUGH = 2

_A = np.uint64(0x9E3779B97F4A7C15)
_B = np.uint64(0xC2B2AE3D27D4EB4F)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _A
    return h ^ (h >> np.uint64(29))


def _over_runs(values: np.ndarray, length: int, join) -> np.ndarray:
    """``join`` of every run of ``length`` consecutive values, by doubling."""
    out, done, power = None, 0, 1
    while True:
        if length & power:
            out = values if out is None else join(out[:len(values) - done], values[done:])
            done += power
        if done == length:
            return out
        values = join(values[:-power], values[power:])
        power *= 2


def _run_hashes(words: np.ndarray, length: int, seed: np.uint64) -> np.ndarray:
    return _over_runs(_mix(words + seed), length, lambda x, y: _mix(x * _B + y))


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of all ``texts``, and the number of the text it is in."""
    parts = pc.ascii_split_whitespace(texts)
    owner = pc.list_parent_indices(parts).to_numpy()
    words = parts.flatten()
    filled = pc.greater(pc.binary_length(words), 0)
    coded = words.filter(filled).dictionary_encode()
    known = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    return known[coded.indices.to_numpy()], owner[filled.to_numpy(zero_copy_only=False)]


class Windows:
    """All windows of some texts: ``at`` numbers the words where they start."""

    def __init__(self, texts: pa.Array):
        self.words, self.owner = split_words(texts)
        n = len(self.words) - WINDOW_WORDS + 1
        inside = self.owner[:max(n, 0)] == self.owner[WINDOW_WORDS - 1:]
        self.at = np.flatnonzero(inside)
        if len(self.at):
            runs = _run_hashes(self.words, ANCHOR_WORDS, np.uint64(1))
            within = WINDOW_WORDS - ANCHOR_WORDS + 1
            lowest = _over_runs(runs, within, np.minimum)
            self.anchors = lowest[self.at]
            # A run is some window's anchor if none of these windows has a lower one.
            shown = np.concatenate([np.zeros(within - 1, np.uint64), np.where(inside, lowest, 0),
                                    np.zeros(within - 1, np.uint64)])
            self.distinct_anchors = runs[_over_runs(shown, within, np.maximum) == runs]


def _places(anchors: np.ndarray, row: int) -> np.ndarray:
    return (_mix(anchors * _A + np.uint64(row)) % np.uint64(COUNTERS)).astype(np.int64)


def _pack(counters: np.ndarray) -> np.ndarray:
    quads = counters.reshape(-1, 4)
    return quads[:, 0] | quads[:, 1] << 2 | quads[:, 2] << 4 | quads[:, 3] << 6


def _unpack(packed: np.ndarray) -> np.ndarray:
    return np.stack([packed >> s & 3 for s in (0, 2, 4, 6)], axis=1).ravel()


class Sketch:
    """Merged counters, asked for the windows that may occur more than once."""

    def __init__(self, blocks: dict[int, bytes]):
        self.packed = np.zeros(ROWS * COUNTERS // 4, np.uint8)
        for block, counters in blocks.items():
            start = block * BLOCK // 4
            self.packed[start:start + BLOCK // 4] = np.frombuffer(pa.decompress(
                counters, BLOCK // 4, "zstd"), np.uint8)

    def may_repeat(self, anchors: np.ndarray) -> np.ndarray:
        found = np.ones(len(anchors), bool)
        for row in range(ROWS):
            place = _places(anchors, row) + row * COUNTERS
            found &= (self.packed[place >> 2] >> (place % 4 * 2) & 3) >= ENOUGH
        return found


def _text_slices(texts: pa.Array) -> Iterator[slice]:
    yield from slices(texts.fill_null("").to_pylist())


def count_windows(docs: DataFrame) -> Sketch:
    """One sketch over all ``docs``. Tasks send their counters in blocks, each block is
    merged where its parts meet, and the driver receives the merged blocks only."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros((ROWS, COUNTERS), np.uint8)
        for batch in batches:
            texts = batch.column("text")
            for part in _text_slices(texts):
                windows = Windows(texts[part.start:part.stop])
                if len(windows.at):
                    for row in range(ROWS):
                        place, often = np.unique(_places(windows.distinct_anchors, row),
                                                 return_counts=True)
                        counters[row, place] = np.minimum(
                            counters[row, place] + np.minimum(often, ENOUGH), ENOUGH)
        for number, block in enumerate(counters.reshape(-1, BLOCK)):
            if block.any():
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array([number], pa.int32()),
                    "counters": pa.array([pa.compress(_pack(block).tobytes(), "zstd",
                                                      asbytes=True)])})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, counters in zip(*batch.to_pydict().values()):
                own = _unpack(np.frombuffer(pa.decompress(counters, BLOCK // 4, "zstd"), np.uint8))
                merged[number] = np.minimum(merged[number] + own, ENOUGH) \
                    if number in merged else own
        for number, block in merged.items():
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([number], pa.int32()),
                "counters": pa.array([pa.compress(_pack(block).tobytes(), "zstd",
                                                  asbytes=True)])})

    schema = "block int, counters binary"
    merged = docs.select("text").mapInArrow(count, schema).repartition("block") \
        .mapInArrow(merge, schema).toArrow()
    return Sketch(dict(zip(*merged.to_pydict().values())))


def _first_starts(texts: pa.Array, owner_key: np.ndarray, sketch: Sketch):
    """Windows of ``texts`` that may repeat: where each distinct one starts first, and the
    runs of later starts. Texts are in the order that decides which start is earlier;
    texts with equal keys are copies of one row, whose starts are equally early."""
    windows = Windows(texts)
    if not len(windows.at):
        return None
    maybe = np.flatnonzero(sketch.may_repeat(windows.anchors))
    at = windows.at[maybe]
    one = _run_hashes(windows.words, WINDOW_WORDS, np.uint64(2))[at]
    two = _run_hashes(windows.words, WINDOW_WORDS, np.uint64(3))[at]
    order = np.argsort(one, kind="stable")
    starts_group = np.ones(len(at), bool)
    starts_group[1:] = (one[order][1:] != one[order][:-1]) | (two[order][1:] != two[order][:-1])
    leader = order[np.maximum.accumulate(np.where(starts_group, np.arange(len(at)), 0))]
    text_begins = np.searchsorted(windows.owner, np.arange(len(texts)))
    owner = windows.owner[at]
    place = at - text_begins[owner]
    first = np.empty(len(at), bool)
    first[order] = (owner_key[owner[order]] == owner_key[owner[leader]]) \
        & (place[order] == place[leader])
    later = np.flatnonzero(~first)
    opens = np.ones(len(later), bool)
    opens[1:] = (np.diff(at[later]) != 1) | (np.diff(owner[later]) != 0)
    runs = later[opens]
    length = np.diff(np.append(np.flatnonzero(opens), len(later)))
    return one, two, owner, place, np.flatnonzero(first), runs, length


def repeated_windows(docs: DataFrame, sketch: Sketch) -> DataFrame:
    """``doc_id, print, runs`` of each text with windows that also start earlier: where
    such windows start and how many follow one another. ``print`` tells texts with the
    same ``doc_id`` apart."""
    shared = Shared(docs.sparkSession.sparkContext, sketch)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for part in _text_slices(whole.column("text")):
                batch = whole.slice(part.start, part.stop - part.start)
                batch = batch.take(pc.sort_indices(batch, [("doc_id", "ascending"),
                                                           ("print", "ascending")]))
                ids, prints = batch.column("doc_id"), batch.column("print")
                same = np.zeros(len(batch), bool)
                same[1:] = pc.and_(pc.equal(pc.fill_null(pc.equal(ids[1:], ids[:-1]), False), True),
                                   pc.equal(prints[1:], prints[:-1])) \
                    .to_numpy(zero_copy_only=False)
                found = _first_starts(batch.column("text"), np.cumsum(~same), shared.value)
                if found is None:
                    continue
                one, two, owner, place, first, runs, length = found
                at = np.concatenate([first, runs])
                # Runs are settled; a key of their own spreads them evenly.
                own_key = _mix(prints.to_numpy().view(np.uint64)[owner[runs]]
                               + place[runs].astype(np.uint64) * _B)
                yield pa.RecordBatch.from_pydict({
                    "one": pa.array(np.concatenate([one[first], own_key]).view(np.int64)),
                    "two": pa.array((np.concatenate([two[first], ~own_key]) >> np.uint64(32))
                                    .astype(np.uint32).view(np.int32)),
                    "doc_id": ids.take(pa.array(owner[at])),
                    "print": prints.take(pa.array(owner[at])),
                    "start": pa.array(place[at].astype(np.int32)),
                    "length": pa.array(np.concatenate([np.zeros(len(first)), length])
                                       .astype(np.int32))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    starts = docs.mapInArrow(
        run, f"one long, two int, doc_id {kind}, print long, start int, length int")
    earliest = Window.partitionBy("one", "two").orderBy(F.col("doc_id").asc_nulls_last(),
                                                        "print", "start")
    return (starts.withColumn("place", F.rank().over(earliest))
            .where((F.col("place") > 1) | (F.col("length") > 0))
            .groupBy("doc_id", "print")
            .agg(F.collect_list(F.struct("start", F.greatest("length", F.lit(1)).alias("length")))
                 .alias("runs")))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for each row of ``docs`` (``doc_id, text``;
    other columns are ignored): the number of words, how many lie in a window that also
    starts earlier, and the others joined by single spaces.

    Words are what ASCII white space parts. A start is earlier in a text with a smaller
    ``doc_id`` (null last) or further up in the same text. Null and empty texts have no
    words, and texts shorter than a window lose none. Rows repeated with the same
    ``doc_id`` and text count as one text and are treated alike; different texts under one
    ``doc_id`` are taken in the order of a hash.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("print"))
    runs = repeated_windows(texts, count_windows(docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            many, removed, kept = [], [], []
            found = batch.column("runs")
            windows = found.flatten()
            start = windows.field("start").to_numpy()
            stop = start + windows.field("length").to_numpy() + WINDOW_WORDS - 1
            bounds = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(found), 0)
                                                    .to_numpy())])
            for i, text in enumerate(batch.column("text").cast(pa.large_binary())):
                words = (text.as_py() or b"").split()
                many.append(len(words))
                own = slice(bounds[i], bounds[i + 1])
                if bounds[i] == bounds[i + 1]:
                    removed.append(0)
                else:
                    depth = np.bincount(start[own], minlength=len(words) + 1) \
                        - np.bincount(stop[own], minlength=len(words) + 1)
                    stay = np.cumsum(depth)[:-1] == 0
                    removed.append(len(words) - int(stay.sum()))
                    words = [words[j] for j in np.flatnonzero(stay)]
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_words": pa.array(many, pa.int64()),
                "n_removed": pa.array(removed, pa.int64()),
                "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    marked = runs.select(F.col("doc_id").alias("_id"), F.col("print").alias("_print"), "runs")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (texts.join(marked, F.col("doc_id").eqNullSafe(F.col("_id"))
                       & (F.col("print") == F.col("_print")), "left")
            .select("doc_id", "text", "runs")
            .mapInArrow(run, f"doc_id {kind}, n_words long, n_removed long, kept string"))
