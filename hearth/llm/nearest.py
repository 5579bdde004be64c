"""Exact top-k search by inner product with a pivot table.

Every vector's distances to a few pivots are computed once. By the triangle
inequality they bound the distance of any two vectors from below, and so their
inner product from above. A query looks at candidates in the order of that bound
and stops when no candidate left can enter its best ``k``; the result is exact.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.operators.layout import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PIVOTS = 32

# Rows packed into one block of queries or candidates.
QUERY_BLOCK = 8192
CANDIDATE_BLOCK = 8192

# Candidates evaluated between two looks at the stopping rule.
STRIDE = 256


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id, v``: each component x as floor(scale * x). Vectors that are null
    or hold a null, infinite or undefined component are left out."""
    def sound(x):
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    usable = F.col("embedding").isNotNull() & F.forall("embedding", lambda x: F.coalesce(
        sound(x.cast("double")), F.lit(False)))
    return vectors.where(usable).select("vec_id", F.transform(
        "embedding", lambda x: F.floor(F.lit(float(scale)) * x.cast("double"))).alias("v"))


def _table(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances to the pivots, one row per pivot."""
    v, p = vectors.astype(float), pivots.astype(float)
    return np.sqrt(np.maximum((v ** 2).sum(1) + (p ** 2).sum(1)[:, None] - 2 * p @ v.T, 0))


def best(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray,
         pivots: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """``(query, vec_id, score)`` of the best ``k`` rows of each query."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0))
    # Sums stay exact in doubles up to 2^53, and in Python integers at any size.
    kind = float if largest * max(1, rows.shape[1]) < 2 ** 52 else object
    exact = rows.astype(kind)
    table, own = _table(rows, pivots), _table(queries, pivots)
    size, own_size = ((x.astype(float) ** 2).sum(1) for x in (rows, queries))
    out = []
    for i, query in enumerate(queries):
        least = np.abs(table - own[:, i:i + 1]).max(0, initial=0)
        bound = (size + own_size[i] - least ** 2) / 2
        bound += 1 + 1e-9 * (size + own_size[i])  # rounding of the distances
        order = np.argsort(-bound)
        order = order[ids[order] != query_ids[i]]
        top: list[tuple] = []
        for at in range(0, len(order), STRIDE):
            if len(top) == k and bound[order[at]] < -top[-1][0]:
                break
            near = order[at:at + STRIDE]
            scores = exact[near] @ query.astype(kind)
            if len(top) == k:
                near, scores = near[scores >= -top[-1][0]], scores[scores >= -top[-1][0]]
            top = sorted(top + [(-int(s), int(v)) for s, v in zip(scores, ids[near])])[:k]
        out += [(int(query_ids[i]), v, -s) for s, v in top]
    return out


def _packed(vectors: DataFrame, name: str, blocks: int) -> DataFrame:
    """Vectors of one length, a bounded number to a block, as one row per block."""
    def run(block: pa.Table) -> pa.Table:
        values = np.array(block.column("v").to_pylist(), np.int64)
        return pa.table({"size": block.column("size")[:1].cast(pa.int32()),
                         name: block.column(name)[:1].cast(pa.int32()),
                         f"{name}_ids": [np.array(block.column("vec_id"), np.int64).tobytes()],
                         f"{name}_rows": [values.tobytes()]})

    spot = F.pmod(F.xxhash64("vec_id", "v"), F.lit(blocks)).cast("int")
    return (vectors.withColumn("size", F.size("v")).withColumn(name, spot)
            .groupBy("size", name).applyInArrow(
                run, f"size int, {name} int, {name}_ids binary, {name}_rows binary"))


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 5, pivots: int = PIVOTS) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows of ``vectors`` with the
    highest inner product for each row of ``queries`` (both ``vec_id, v`` with whole
    numbers), ties to the smaller ``vec_id``; fewer where there are fewer.

    Rows with the query's own ``vec_id`` and vectors of another length are no
    candidates. Query and candidate blocks meet pairwise in tasks of their own, so
    memory is bounded by the block sizes.
    """
    n, q = vectors.count(), queries.count()
    n_blocks, q_blocks = math.ceil(n / CANDIDATE_BLOCK) or 1, math.ceil(q / QUERY_BLOCK) or 1
    anchors = [r.v for r in vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).collect()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                size = row["size"]
                found = best(*(np.frombuffer(row[c], np.int64).reshape(shape) for c, shape in (
                    ("q_rows", (-1, size)), ("q_ids", -1), ("c_rows", (-1, size)), ("c_ids", -1))),
                    np.array([a for a in anchors if len(a) == size], np.int64).reshape(-1, size),
                    k) if size else []
                columns = list(zip(*found)) or [()] * 3
                yield pa.RecordBatch.from_pydict({
                    c: pa.array(v, pa.int64())
                    for c, v in zip(("query_id", "vec_id", "score"), columns)})

    candidates = _packed(vectors, "c", n_blocks).withColumn(
        "q", F.explode(F.sequence(F.lit(0), F.lit(q_blocks - 1))))
    asked = _packed(queries, "q", q_blocks).withColumn(
        "c", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    # Each block is repeated for all blocks of the other side: too much to broadcast, though
    # the planner, which sees the vectors before that, may take the queries for a small table.
    found = (asked.hint("merge").join(candidates, ["size", "q", "c"])
             .mapInArrow(run, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_to_every_fiftieth(embeddings: DataFrame) -> DataFrame:
    """The five nearest of each vector whose id is divisible by 50."""
    vectors = materialize(whole_vectors(embeddings))
    return top_k(vectors.where(F.col("vec_id") % 50 == 0), vectors)
