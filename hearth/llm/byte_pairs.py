"""Byte-level BPE encoding and decoding through the words of the whole corpus.

Texts are split into pre-tokens. A block of texts keeps its pre-tokens as
positions in a list of its distinct words; the lists are dealt out by word, so
that all blocks' uses of a word meet and the word is encoded once. The token ids
then return to the blocks, which put each text together again by position.
Frequent words cost one entry per block, so none of them makes a hot key.
"""

from __future__ import annotations

import base64
import pickle
import sys
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import xxhash
import zstandard
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from hearth.llm.tasks import slices

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Split pattern of the rank files.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
           r"|\s+(?!\S)|\s+")

# Characters per block: the unit that is put together in one piece.
BLOCK_CHARS = 10_000_000

TEXTS, WORDS = 0, 1

# Stands between words; no text can hold it.
BETWEEN = "\ud800"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a rank file: base64 and number per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _pack(value: object) -> bytes:
    return zstandard.compress(pickle.dumps(value, protocol=5), 3)


def _unpack(value: bytes) -> object:
    return pickle.loads(zstandard.decompress(value))


def _planes(numbers: np.ndarray) -> bytes:
    """Numbers with their low bytes first, then the higher ones: compresses well."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _numbers(planes: bytes) -> np.ndarray:
    return np.frombuffer(planes, np.uint8).reshape(4, -1).T.copy().view("<u4")[:, 0]


def _short(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Mostly small numbers: a byte each, and the rest of those that need more."""
    return np.minimum(numbers, 255).astype(np.uint8).tobytes(), _planes(numbers[numbers >= 255])


def _long(packed: tuple[bytes, bytes]) -> np.ndarray:
    numbers = np.frombuffer(packed[0], np.uint8).astype(np.int64)
    numbers[numbers == 255] = _numbers(packed[1])
    return numbers


def _split(parts: int):
    """Texts to blocks: one row with the texts as positions in the block's word
    list, and rows with the words, one for each part they are dealt to."""
    cut = regex.compile(PATTERN)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = (batch.column(c).to_pylist() for c in ("doc_id", "text"))
            texts = [t or "" for t in texts]
            for span in slices(texts, BLOCK_CHARS):
                # Words are numbered as they come, text by text, so a block's tokens
                # are never all in memory; then anew, the most frequent first.
                seen: defaultdict[str, int] = defaultdict()
                seen.default_factory = seen.__len__
                own = []
                for t in texts[span]:
                    tokens = cut.findall(t)
                    own.append(np.fromiter(map(seen.__getitem__, tokens), np.uint32, len(tokens)))
                flat = np.concatenate(own)
                order = np.argsort(-np.bincount(flat, minlength=len(seen)), kind="stable")
                rank = np.empty(len(seen), np.uint32)
                rank[order] = np.arange(len(seen))
                flat = rank[flat]
                words = np.array(list(seen), object)[order]
                part = np.array([xxhash.xxh3_64_intdigest(w.encode()) % parts for w in words],
                                np.int64)
                body = pickle.dumps((ids[span], [len(w) for w in own], len(words), _short(flat)))
                # The same texts make the same block, should this task run again.
                block = xxhash.xxh3_128_digest(
                    body + xxhash.xxh3_128_digest("\0".join(words).encode()))
                rows = [(xxhash.xxh3_64_intdigest(block) % parts, TEXTS,
                         zstandard.compress(body, 3))]
                for p in np.unique(part).tolist():
                    at = np.flatnonzero(part == p)
                    rows.append((p, WORDS, _pack((_planes(np.diff(at, prepend=0)), BETWEEN.join(
                        words[at].tolist()).encode("utf-8", "surrogatepass")))))
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([r[0] for r in rows], pa.int32()),
                    "block": pa.array([block] * len(rows), pa.binary()),
                    "kind": pa.array([r[1] for r in rows], pa.int32()),
                    "body": pa.array([r[2] for r in rows], pa.binary())})
    return run


def _encode(ranks) -> object:
    """Words to token ids, each distinct word of a part once; texts pass by."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks.value,
                                  special_tokens={})
        known: dict[str, bytes] = {}
        for batch in batches:
            bodies = []
            for kind, body in zip(batch.column("kind").to_pylist(),
                                  batch.column("body").to_pylist()):
                if kind == WORDS:
                    at, words = _unpack(body)
                    words = words.decode("utf-8", "surrogatepass").split(BETWEEN)
                    for word in words:
                        if word not in known:
                            known[word] = array("I", coder.encode_ordinary(word)).tobytes()
                    ids = [known[w] for w in words]
                    body = _pack((at, _planes(np.fromiter(map(len, ids), np.int64, len(ids)) // 4),
                                  _planes(np.frombuffer(b"".join(ids), "<u4"))))
                bodies.append(body)
            yield pa.RecordBatch.from_pydict({
                "block": batch.column("block"), "kind": batch.column("kind"),
                "body": pa.array(bodies, pa.binary())})
    return run


def _assemble(ranks, schema: pa.Schema):
    """The texts of one block as token ids, and those ids as bytes again."""
    def run(block: pa.Table) -> pa.Table:
        table = {rank: token for token, rank in ranks.value.items()}
        kinds, bodies = (block.column(c).to_pylist() for c in ("kind", "body"))
        coded: dict[int, np.ndarray] = {}
        for kind, body in zip(kinds, bodies):
            if kind == WORDS:
                at, sizes, ids = map(_numbers, _unpack(body))
                coded.update(zip(np.cumsum(at).tolist(), np.split(ids, np.cumsum(sizes)[:-1])))
        words = [coded[i].tobytes() for i in range(len(coded))]
        plain = [b"".join(map(table.__getitem__, coded[i].tolist())) for i in range(len(coded))]
        out = []
        for kind, body in zip(kinds, bodies):
            if kind == TEXTS:
                docs, sizes, expected, flat = pickle.loads(zstandard.decompress(body))
                if expected != len(coded):
                    raise RuntimeError("a block's words are incomplete; its input changed "
                                       "between two readings")
                places, start = _long(flat), 0
                for doc, size in zip(docs, sizes):
                    own = places[start:start + size].tolist()
                    start += size
                    ids = b"".join(map(words.__getitem__, own))
                    out.append((doc, len(ids) // 4, ids, b"".join(map(plain.__getitem__, own))))
        columns = list(zip(*out)) or [()] * 4
        return pa.table([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
    return run


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id, n_tokens, ids, decoded`` for each row of ``docs`` (``doc_id,
    text``; other columns are ignored).

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers and
    ``decoded`` the bytes that they decode to, which are the text in UTF-8. Null
    and empty texts have no tokens. Repeated rows come back as often as they occur.
    ``ranks_path`` is a rank file that the driver can read; its tokens, whose number
    the vocabulary bounds, are sent to all executors. ``docs`` should be a stored
    table: a lost task reads it again.
    """
    spark = docs.sparkSession
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path))
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                spark.sparkContext.defaultParallelism)
    docs = docs.select("doc_id", "text")
    blocks = docs.mapInArrow(_split(parts), "part int, block binary, kind int, body binary")
    coded = blocks.repartitionById(parts, F.col("part")) \
        .mapInArrow(_encode(ranks), "block binary, kind int, body binary")
    kind = docs.schema["doc_id"].dataType
    schema = pa.schema([("doc_id", to_arrow_type(kind)), ("n_tokens", pa.int64()),
                        ("ids", pa.binary()), ("decoded", pa.binary())])
    return coded.groupBy("block").applyInArrow(
        _assemble(ranks, schema),
        f"doc_id {kind.simpleString()}, n_tokens long, ids binary, decoded binary")


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id, n_tokens`` and the SHA-256 digests of the ids and decoded bytes."""
    return encode(docs, ranks_path).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
