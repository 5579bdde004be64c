"""Near duplicates by weighted MinHash with darts.

A text is the set of its five-word shingles. Each shingle owns regions of a plane
(weight by time), and hashing throws darts into them, about one per region, at
places that depend on the shingle alone. A dart has a time and one of ``COORDINATES``
coordinates; a text keeps the earliest dart of each coordinate among the regions
its weights cover. Two texts then agree in a coordinate with the probability of
their (weighted) Jaccard similarity, and a signature costs one look at each shingle.

Coordinates are joined in bands. Texts that share a band are compared with that
bucket's leaders, by their whole shingle sets; confirmed links make the classes.
Texts in buckets that hold several classes are then joined exactly: two similar texts
share one of their rarest shingles, whatever else is in their buckets.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.tasks import Shared
from hearth.operators.entities import connected_components
from hearth.operators.layout import materialize, small_side

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE_WORDS = 5
SIMILARITY = 0.8

# A pair of similarity 0.8 shares no band with probability 3e-5.
BANDS = 26
ROWS = 5
COORDINATES = BANDS * ROWS

REMEMBERED_WORDS = 150_000
REMEMBERED_SHINGLES = 2_000_000

# Texts whose shingles are counted to tell common from rare ones, and how many of the
# commonest are kept. Both only affect speed: any order of shingles gives all links.
COUNTED_TEXTS = 20_000
COMMON_SHINGLES = 1_000_000

_A = np.uint64(0x9E3779B97F4A7C15)
_B = np.uint64(0xC2B2AE3D27D4EB4F)
_UNIT = float(2 ** -32)

# Cumulative chances of 0, 1, 2... darts in a region of area one.
_DARTS = np.cumsum(np.exp(-1) / np.cumprod([1.0, *range(1, 16)]))


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _A
    h = (h ^ (h >> np.uint64(29))) * _B
    return h ^ (h >> np.uint64(32))


class _WordHashes(dict):
    """Hashes of words, remembered up to a bound."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))
        return value


def shingles(text: str | None, words: _WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of a text and how often each occurs. A text of
    fewer than five words is one shingle; one without words has none."""
    own = (text or "").lower().split()
    h = np.fromiter(map(words.__getitem__, own), np.uint64, len(own))
    n = max(1, len(h) - SHINGLE_WORDS + 1)
    total = np.zeros(n if len(h) else 0, np.uint64)
    for i in range(min(SHINGLE_WORDS, len(h))):
        total = _mix(total * _B + h[i:i + n])
    return np.unique(total, return_counts=True)


def signature(elements: np.ndarray, weights: np.ndarray, k: int = COORDINATES) -> np.ndarray:
    """The earliest dart (its hash) of each of ``k`` coordinates for a set of
    hashed ``elements`` with positive ``weights``."""
    layers = np.ceil(weights).astype(np.int64)
    element = np.repeat(np.arange(len(elements)), layers)
    layer = np.arange(len(element)) - np.repeat(np.cumsum(layers) - layers, layers)
    base = _mix(elements[element] + layer.astype(np.uint64) * _A)
    room = weights[element] - layer
    horizon = k * (np.log(k) + 3) / weights.sum()
    while True:
        cells = int(np.ceil(horizon))
        region = (base[:, None] + np.arange(1, cells + 1, dtype=np.uint64) * _B).ravel()
        region = _mix(region)
        darts = np.searchsorted(_DARTS, (region >> np.uint64(32)) * _UNIT)
        hit = np.repeat(np.arange(len(region)), darts)
        turn = np.arange(len(hit)) - np.repeat(np.cumsum(darts) - darts, darts)
        dart = _mix(region[hit] ^ (turn.astype(np.uint64) + np.uint64(1)) * _A)
        time = hit % cells + (dart >> np.uint64(32)) * _UNIT
        in_time = np.flatnonzero(time < horizon)
        dart, time, owner = dart[in_time], time[in_time], hit[in_time] // cells
        place = _mix(dart)
        inside = (place >> np.uint64(32)) * _UNIT < room[owner]
        dart, time, place = dart[inside], time[inside], place[inside]
        late_first = np.argsort(-time, kind="stable")
        coordinate = ((place & np.uint64(0xFFFFFFFF)) % np.uint64(k)).astype(np.int64)
        out = np.zeros(k, np.uint64)
        filled = np.zeros(k, bool)
        out[coordinate[late_first]] = dart[late_first]
        filled[coordinate] = True
        if filled.all():
            return out
        horizon *= 2


def bands(sign: np.ndarray) -> np.ndarray:
    """One hash per band of a signature."""
    h = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in sign.reshape(BANDS, ROWS).T:
        h = _mix(h * _B + column)
    return h.view(np.int64)


def sketch(docs: DataFrame, weighted: bool = False) -> DataFrame:
    """``doc_id, set_print, n_shingles, bands`` of each text. ``set_print`` is
    equal for equal shingle sets; texts without words have no bands.
    ``weighted`` counts repeated shingles as often as they occur."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _WordHashes()
        for batch in batches:
            prints, sizes, keys = [], [], []
            for text in batch.column("text"):
                found, counts = shingles(text.as_py(), words)
                sizes.append(len(found))
                prints.append(xxhash.xxh3_128_digest(found.tobytes()))
                weights = counts if weighted else np.ones(len(found))
                keys.append(bands(signature(found, weights)) if len(found) else None)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "set_print": pa.array(prints, pa.binary()),
                "n_shingles": pa.array(sizes, pa.int64()),
                "bands": pa.array(keys, pa.list_(pa.int64()))})

    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(
        run, f"doc_id {kind}, set_print binary, n_shingles long, bands array<long>")


def candidates(texts: DataFrame) -> DataFrame:
    """Pairs ``a < b`` to compare: each text with the first and the last text (in
    a random order) of every bucket that it shares. A bucket of n texts gives at
    most 2n pairs and is never gathered in one task."""
    keyed = texts.select("doc_id", F.explode("bands").alias("band"))
    order = F.struct(F.xxhash64("doc_id").alias("turn"), F.col("doc_id").alias("doc_id"))
    leaders = (keyed.groupBy("band")
               .agg(F.min(order).alias("first"), F.max(order).alias("last"))
               .where(F.col("first") != F.col("last"))
               .select("band", F.array("first.doc_id", "last.doc_id").alias("leaders")))
    return (keyed.join(leaders, "band")
            .select("doc_id", F.explode("leaders").alias("leader"))
            .where(F.col("doc_id") != F.col("leader"))
            .select(F.least("doc_id", "leader").alias("a"),
                    F.greatest("doc_id", "leader").alias("b")).distinct())


def _common_shingles(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that several of a sample of ``texts`` hold, sorted, and in how many."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _WordHashes()
        for batch in batches:
            found = [shingles(t.as_py(), words)[0] for t in batch.column("text")]
            if found:
                yield pa.RecordBatch.from_pydict(
                    {"shingle": pa.array(np.concatenate(found).view(np.int64))})

    found = (texts.mapInArrow(run, "shingle long").groupBy("shingle").count()
             .where(F.col("count") > 1).orderBy(F.desc("count"), "shingle")
             .limit(COMMON_SHINGLES).toArrow())
    shingle = found.column("shingle").to_numpy().view(np.uint64)
    order = np.argsort(shingle)
    return shingle[order], found.column("count").to_numpy()[order]


def rarest_first(found: np.ndarray, common: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The shingles of a text in an order that is the same for all texts."""
    known, held = common
    if not len(known):
        return found
    at = np.minimum(np.searchsorted(known, found), len(known) - 1)
    return found[np.lexsort((found, np.where(known[at] == found, held[at], 0)))]


def rare_shingles(texts: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """``doc_id, n, shingle, behind``: the rarest shingles of the ``texts`` (with a
    ``class_id``) in buckets with several classes, and how many of the text's ``n``
    shingles are left from there on.

    Texts of x and y shingles that are s alike have at least s / (1 + s) * (x + y) in
    common. With all shingles in one order, the first common one has the others behind
    it in both texts, so it is among the first (1 - s) of either. Rare shingles come
    first, which keeps the groups of texts under one shingle small."""
    keyed = texts.select("doc_id", "class_id", F.explode("bands").alias("band"))
    mixed = (keyed.groupBy("band")
             .agg(F.min("class_id").alias("low"), F.max("class_id").alias("high"))
             .where(F.col("low") != F.col("high")).select("band"))
    left = materialize(keyed.join(mixed, "band")
                       .select("doc_id").distinct())
    bodies = docs.select("doc_id", "text")
    sample = left.orderBy(F.xxhash64("doc_id"), "doc_id").limit(COUNTED_TEXTS)
    common = Shared(docs.sparkSession.sparkContext, _common_shingles(
        bodies.join(F.broadcast(sample), "doc_id", "left_semi")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _WordHashes()
        for batch in batches:
            firsts, sizes = [np.zeros(0, np.uint64)], []
            for text in batch.column("text"):
                found = rarest_first(shingles(text.as_py(), words)[0], common.value)
                sizes.append(len(found))
                firsts.append(found[:len(found) - int(np.ceil(similarity * len(found) - 1e-9)) + 1])
            many = np.array([len(f) for f in firsts[1:]], np.int64)
            row = np.repeat(np.arange(len(many)), many)
            n = np.array(sizes, np.int64)[row]
            place = np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").take(pa.array(row)),
                "n": pa.array(n), "shingle": pa.array(np.concatenate(firsts).view(np.int64)),
                "behind": pa.array(n - place)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return bodies.join(small_side(left), "doc_id", "left_semi").mapInArrow(
        run, f"doc_id {kind}, n long, shingle long, behind long")


def remaining_candidates(rare: DataFrame, classes: DataFrame, similarity: float) -> DataFrame:
    """All pairs ``a < b`` of different classes that can reach ``similarity``, by their
    ``rare`` shingles.

    All shingles that two texts have in common lie behind the first common one, so enough
    must follow it in both. The text with fewer shingles therefore needs only those that
    ``2 * s / (1 + s)`` of its shingles follow, which leaves out most of a passage that
    many texts share."""
    rare = rare.join(classes.select("doc_id", "class_id"), "doc_id") \
        .withColumn("early", F.col("behind") >= 2 * similarity / (1 + similarity) * F.col("n") - 1e-6)
    # Most texts under a shingle can be of one class; they only meet the others.
    main = (rare.groupBy("shingle", "class_id").agg(F.count(F.lit(1)).alias("count"),
                                                    F.max("early").alias("early"))
            .groupBy("shingle").agg(F.max(F.struct("count", "class_id")).alias("most"),
                                    F.count(F.lit(1)).alias("classes"), F.max("early").alias("any"))
            .where((F.col("classes") > 1) & F.col("any"))
            .select("shingle", F.col("most.class_id").alias("main")))
    rare = materialize(rare.join(main, "shingle"))
    least = F.lit(similarity / (1 + similarity)) * (F.col("x.n") + F.col("y.n")) - 1e-6
    shorter = F.when(F.col("x.n") < F.col("y.n"), F.col("x.early")) \
        .when(F.col("x.n") > F.col("y.n"), F.col("y.early")) \
        .otherwise(F.col("x.early") & F.col("y.early"))
    return (rare.where(F.col("class_id") != F.col("main")).alias("x")
            .join(rare.alias("y"), (F.col("x.shingle") == F.col("y.shingle"))
                  & (F.col("x.class_id") != F.col("y.class_id"))
                  & ((F.col("y.class_id") == F.col("y.main"))
                     | (F.col("x.doc_id") < F.col("y.doc_id")))
                  & shorter & (F.least("x.behind", "y.behind") >= least))
            .select(F.least("x.doc_id", "y.doc_id").alias("a"),
                    F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct())


def similar(pairs: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` whose whole shingle sets are at least ``similarity`` alike."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _WordHashes()
        sets: dict[object, np.ndarray] = {}  # of texts seen lately, which often come again
        held = 0

        def whole_set(doc_id: object, text: pa.Scalar) -> np.ndarray:
            nonlocal held
            if doc_id not in sets:
                if held > REMEMBERED_SHINGLES:
                    sets.clear()
                    held = 0
                sets[doc_id] = shingles(text.as_py(), words)[0]
                held += len(sets[doc_id])
            return sets[doc_id]

        for batch in batches:
            alike = []
            for a, one, b, other in zip(batch.column("a").to_pylist(), batch.column("text_a"),
                                        batch.column("b").to_pylist(), batch.column("text_b")):
                x, y = whole_set(a, one), whole_set(b, other)
                both = len(np.intersect1d(x, y, assume_unique=True))
                alike.append(both >= similarity * (len(x) + len(y) - both) - 1e-9)
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = materialize(docs.select("doc_id", "text")
                        .join(small_side(wanted), "doc_id", "left_semi")
                        .dropDuplicates(["doc_id"]))
    both = (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"))
    return both.mapInArrow(run, pairs.select("a", "b").schema)


def _joined(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes`` after those that ``links`` connect have become one."""
    own = classes.select("doc_id", "class_id")
    edges = (links.join(own.toDF("a", "class_a"), "a").join(own.toDF("b", "class_b"), "b")
             .select(F.col("class_a").alias("a"), F.col("class_b").alias("b")))
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node"))
    merged = connected_components(edges, nodes)
    return (classes.join(merged, F.col("class_id") == F.col("node"), "left")
            .withColumn("class_id", F.coalesce("component", "class_id"))
            .select(*classes.columns))


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, class_id, class_size, kept`` for each row of ``docs`` (``doc_id,
    text``; other columns are ignored).

    Classes are the connected groups of texts linked by a similarity of at least
    ``similarity``; ``class_id`` is the smallest ``doc_id`` in it, and that text is
    kept. Texts without words, and rows without ``doc_id``, are classes of their
    own. Repeated rows are in the same class and marked alike.
    """
    rows = materialize(sketch(docs))
    usable = rows.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    # Texts with the same shingles are one text from here on.
    sets = materialize(usable.groupBy("set_print").agg(
        F.min(F.struct("doc_id", "bands", "n_shingles")).alias("one"))
        .select("set_print", "one.*"))
    links = similar(materialize(candidates(sets)), docs, similarity)
    groups = connected_components(links, sets.select(F.col("doc_id").alias("node")))
    classes = materialize(sets.join(groups, F.col("doc_id") == F.col("node"))
                          .select(*sets.columns, F.col("component").alias("class_id")))
    # Leaders join most of a crowd at little cost; this finds all that they leave.
    rare = materialize(rare_shingles(classes, docs, similarity))
    links = similar(materialize(remaining_candidates(rare, classes, similarity)), docs, similarity)
    classes = _joined(classes, materialize(links))
    classes = classes.select("set_print", "class_id")
    own = F.when(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), F.col("set_print"))
    found = materialize(rows.select("doc_id", own.alias("set_print"))
                        .join(classes, "set_print", "left")
                        .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id")))
    sizes = found.where(F.col("class_id").isNotNull()).groupBy("class_id") \
        .agg(F.count(F.lit(1)).alias("class_size"))
    return found.join(sizes, "class_id", "left").select(
        "doc_id", "class_id", F.coalesce("class_size", F.lit(1)).alias("class_size"),
        F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept"))


def without_near_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` that stay when one text of each class is kept."""
    dropped = near_duplicates(docs, similarity).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(small_side(materialize(dropped)), "doc_id", "left_anti") \
        .select(*docs.columns)
