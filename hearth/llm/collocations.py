"""Collocations: phrases whose words belong together, mined shard by shard.

A phrase that occurs ``support`` times must occur often enough in some shard: ``support``
divided by the number of shards. So two passes find every frequent phrase with its count:

1. Each shard is mined completely at that lower support, from single words up; a phrase is
   only looked at when both phrases one word shorter are frequent there. The shard reports
   what it finds with its counts. A phrase is a candidate if the reports, and the most that
   the other shards can have kept to themselves, reach ``support`` together.
2. Each shard counts the candidates that it did not report, which makes the sums whole.

The local support is at most ``MOST_LOCAL``, because shards that keep less to themselves
leave fewer candidates. Candidates travel to the second pass as one bit each in a bitmap of
fixed size; phrases that meet such a bit by chance fall to the final support.

A shard is as large as a task's memory allows; a task with more text mines several. With
``support`` shards or more the local support is one: every phrase is then reported once per
shard, and one pass is enough.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.llm.tasks import Shared, slices
from hearth.operators.layout import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SUPPORT = 100
MOST_WORDS = 5
PER_LANGUAGE = 2000
UNDETERMINED = "und"

# Shards: at least so many, and no more words in one than this on average.
LEAST_SHARDS = 25
SHARD_WORDS = 4_000_000
SHARD_CHARS = 16 * SHARD_WORDS  # a shard ends when it has so many
PHRASES_AT_ONCE = 100_000  # reported
HASHED_WORDS = 100_000  # at once
MOST_LOCAL = 2

CANDIDATE_BITS = 1 << 27
BITS_PER_BUCKET = 1 << 15  # of Spark's bitmap functions

# Punctuation and line ends close a piece, tabs are blanks, A-Z become small.
CLOSING = b".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes(10 if c in CLOSING else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c
               for c in range(256))
WORD = r"[^ \t.,;:!?\n\x0b\f\r]+"

_A = np.uint64(0x9E3779B97F4A7C15)
_B = np.uint64(0xC2B2AE3D27D4EB4F)


class Shard:
    """The words of a shard's texts as numbers, for each language in one row; ``-1``
    stands between pieces."""

    def __init__(self, langs: list[str], coded: list[pa.DictionaryArray]):
        # One table of words for all; the first holds the separator alone, as number 0.
        first, *coded = pa.chunked_array([_coded([]), *coded]).unify_dictionaries().chunks
        self.words = first.dictionary
        self.hashes = np.concatenate([
            pd.util.hash_array(self.words[i:i + HASHED_WORDS].to_numpy(zero_copy_only=False),
                               categorize=False)
            for i in range(0, len(self.words), HASHED_WORDS)])
        self.rows = {}
        for lang in set(langs):
            row = np.concatenate([c.indices.to_numpy() for c, own in zip(coded, langs)
                                  if own == lang])
            self.rows[lang] = np.where(row == 0, np.int32(-1), row)


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
    """The shards of one task: each but the last has at least ``SHARD_CHARS`` characters."""
    langs, coded, size = [], [], 0
    for batch in batches:
        own_langs, texts = batch.column("lang").to_pylist(), batch.column("text").to_pylist()
        for part in slices(texts):
            for lang in set(own_langs[part]):
                langs.append(lang)
                coded.append(_coded([t for t, own in zip(texts[part], own_langs[part])
                                     if own == lang]))
            size += sum(map(len, texts[part]))
            if size >= SHARD_CHARS:
                yield Shard(langs, coded)
                langs, coded, size = [], [], 0
    if langs:
        yield Shard(langs, coded)


def _coded(texts: list[str]) -> pa.DictionaryArray:
    """The words of ``texts`` one after the other, with line ends for the separators."""
    spaced = b"\n".join(t.encode() for t in texts).translate(_PLAIN).replace(b"\n", b" \n ")
    found = pc.split_pattern(pa.array([spaced + b" \n"], pa.binary()), b" ").flatten()
    return found.filter(pc.greater(pc.binary_length(found), 0)).dictionary_encode()


def _extended(phrase: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hashes of phrases with one word more."""
    own = phrase * _B + word
    return (own ^ (own >> np.uint64(31))) * _A


def mine(row: np.ndarray, word_hashes: np.ndarray, most_words: int,
         keep: Callable[[np.ndarray, np.ndarray], np.ndarray]
         ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each length: the length, where each kept phrase occurs first, its count and its
    hash. ``keep`` picks phrases by count and hash; longer phrases are only formed of
    kept ones."""
    at = np.flatnonzero(row >= 0).astype(np.int32)
    phrase = np.full(len(row) + 1, -1, np.int32)  # number of the kept phrase that starts here
    phrase[at] = row[at]
    hashes = np.zeros(0, np.uint64)
    for length in range(1, most_words + 1):
        if length == 1:
            number, distinct = pd.factorize(phrase[at])
        else:
            at = at[phrase[at + 1] >= 0]
            number, distinct = pd.factorize(phrase[at] * np.int64(len(hashes)) + phrase[at + 1])
        if not len(at):
            return
        number = number.astype(np.int32)
        count = np.bincount(number)
        first = np.empty(len(distinct), np.int32)
        first[number[::-1]] = at[::-1]
        last_word = word_hashes[row[first + length - 1]]
        own = _extended(np.uint64(0) if length == 1 else hashes[phrase[first]], last_word)
        kept = keep(count, own)
        renumbered = np.where(kept, np.cumsum(kept) - 1, -1).astype(np.int32)
        phrase[:] = -1
        phrase[at] = renumbered[number]
        at = at[phrase[at] >= 0]
        hashes = own[kept]
        yield length, first[kept], count[kept], hashes


def _bit(hashes: np.ndarray) -> np.ndarray:
    return ((hashes >> np.uint64(20)) % np.uint64(CANDIDATE_BITS)).astype(np.int64)


def _reports(texts: DataFrame, most_words: int, keep: Callable, report: Callable) -> DataFrame:
    """``lang, phrase, words, count``: each shard's phrases that ``report`` picks by count
    among those that ``keep`` goes on with."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches):
            for lang, row in shard.rows.items():
                for length, first, count, _ in mine(row, shard.hashes, most_words, keep):
                    own = np.flatnonzero(report(count))
                    for at in range(0, len(own), PHRASES_AT_ONCE):
                        part = own[at:at + PHRASES_AT_ONCE]
                        words = [shard.words.take(pa.array(row[first[part] + i]))
                                 .cast(pa.string()) for i in range(length)]
                        yield pa.RecordBatch.from_pydict({
                            "lang": pa.array([lang] * len(part), pa.string()),
                            "phrase": pc.binary_join_element_wise(*words, " "),
                            "words": pa.array(np.full(len(part), length, np.int32)),
                            "count": pa.array(count[part].astype(np.int64))})

    return texts.mapInArrow(run, "lang string, phrase string, words int, count long")


def _bitmap(candidates: DataFrame) -> np.ndarray:
    """One bit for each candidate, set where the hash of its words points to."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                parts = pc.split_pattern(batch.column("phrase").cast(pa.binary()), b" ")
                coded = parts.flatten().dictionary_encode()
                known = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False),
                                           categorize=False)[coded.indices.to_numpy()]
                start = parts.offsets.to_numpy()[:-1] - parts.offsets[0].as_py()
                length = pc.list_value_length(parts).to_numpy()
                hashes = np.zeros(len(batch), np.uint64)
                for i in range(length.max()):
                    on = length > i
                    hashes[on] = _extended(hashes[on], known[start[on] + i])
                yield pa.RecordBatch.from_pydict({"bit": pa.array(_bit(hashes) + 1)})

    buckets = (candidates.select("phrase").mapInArrow(run, "bit long")
               .groupBy(F.bitmap_bucket_number("bit").alias("bucket"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
               .toArrow())
    bitmap = np.zeros((CANDIDATE_BITS // BITS_PER_BUCKET, BITS_PER_BUCKET // 8), np.uint8)
    for bucket, bits in zip(*buckets.to_pydict().values()):
        bitmap[bucket - 1] = np.frombuffer(bits, np.uint8)
    return bitmap.ravel()


def frequent_phrases(docs: DataFrame, support: int = SUPPORT, most_words: int = MOST_WORDS
                     ) -> tuple[DataFrame, dict[str, int]]:
    """``lang, phrase, words, count`` of every phrase of up to ``most_words`` words that
    occurs at least ``support`` times in a language, and the words of each language."""
    texts = docs.select(F.coalesce("lang", F.lit(UNDETERMINED)).alias("lang"),
                        F.coalesce("text", F.lit("")).alias("text"))
    sizes = texts.groupBy("lang").agg(  # one row per language
        F.sum(F.regexp_count("text", F.lit(WORD))), F.sum(F.length("text"))).collect()
    totals = {lang: words for lang, words, _ in sizes}
    tasks = max(LEAST_SHARDS, -(-sum(totals.values()) // SHARD_WORDS))
    texts = texts.coalesce(tasks)
    most_shards = tasks + sum(chars for *_, chars in sizes) // SHARD_CHARS
    least = min(MOST_LOCAL, 1 + (support - 1) // most_shards)

    phrase = ["lang", "phrase", "words"]
    hidden = (most_shards - F.count(F.lit(1))) * (least - 1)
    found = (_reports(texts, most_words, lambda count, _: count >= least,
                      lambda count: count >= least)
             .groupBy(*phrase).agg(F.sum("count").alias("count"), hidden.alias("hidden"))
             .where(F.col("count") + F.col("hidden") >= support).drop("hidden"))
    if least > 1:
        found = materialize(found)
        bitmap = Shared(docs.sparkSession.sparkContext, _bitmap(found))

        def candidate(_: np.ndarray, hashes: np.ndarray) -> np.ndarray:
            bit = _bit(hashes)
            return (bitmap.value[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)

        rest = _reports(texts, most_words, candidate, lambda count: count < least)
        found = (found.unionByName(rest).groupBy(*phrase).agg(F.sum("count").alias("count"))
                 .where(F.col("count") >= support))
    return found, totals


def score() -> Column:
    """``1000 * a * n / (l * r)``, rounded down. The products may pass 64 bits."""
    return F.expr("(cast(a as decimal(19)) * cast(n as decimal(19)) * 1000)"
                  " div (cast(l as decimal(19)) * cast(r as decimal(19)))")


def collocations(docs: DataFrame, support: int = SUPPORT, most_words: int = MOST_WORDS,
                 per_language: int = PER_LANGUAGE) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's first ``per_language``
    phrases of two or more words, of ``docs`` (``text, lang``; other columns are ignored).

    Words are parted by blanks and do not run on over punctuation or line ends. ``a`` is
    the phrase's count, ``n`` the language's words. A phrase is cut in two where that
    explains it best, into parts that occur ``l`` and ``r`` times; ``score`` is 1000 times
    how much more often they meet than by chance. A phrase is left out when it occurs no
    more often than a longer one around it. A null language is ``und``, a null text is
    empty, repeated rows count as often as they occur, and an empty table has no phrases.
    """
    counted, totals = frequent_phrases(docs, support, most_words)
    counted = materialize(counted)
    phrases = counted.where(F.col("words") > 1).withColumn("parts", F.split("phrase", " "))
    around = (phrases.where(F.col("words") > 2)
              .select("lang", "count", F.explode(F.array(
                  F.array_join(F.slice("parts", 1, F.col("words") - 1), " "),
                  F.array_join(F.slice("parts", 2, F.col("words") - 1), " "))).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("count").alias("longer")))
    alone = phrases.join(around, ["lang", "phrase"], "left") \
        .where(F.col("longer").isNull() | (F.col("longer") < F.col("count")))

    words = F.create_map(*[F.lit(x) for pair in totals.items() for x in pair]) if totals \
        else F.lit(None).cast("map<string,bigint>")
    cut = alone.select("lang", "phrase", F.col("count").alias("a"), words[F.col("lang")].alias("n"),
                       "parts", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cut = cut.select("lang", "phrase", "a", "n", "k",
                     F.array_join(F.slice("parts", F.lit(1), F.col("k")), " ").alias("first"),
                     F.array_join(F.slice("parts", F.col("k") + 1, F.size("parts")), " ")
                     .alias("rest"))
    left = counted.select("lang", F.col("phrase").alias("first"), F.col("count").alias("l"))
    right = counted.select("lang", F.col("phrase").alias("rest"), F.col("count").alias("r"))
    scored = (cut.join(left, ["lang", "first"]).join(right, ["lang", "rest"])
              .groupBy("lang", "phrase", "a", "n")
              .agg(F.min(F.struct(score().alias("score"), "k", "l", "r")).alias("cut")))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= per_language)
            .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
