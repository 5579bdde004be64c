"""Removal of repeated passages against brute force, on rows made up for the tests."""

from __future__ import annotations

import random
import re

import pyarrow as pa
from pyspark.sql import functions as F

from hearth.llm import repeats
from tests.llm.test_corpus_operators import ODD, text


def brute(rows):
    """``doc_id: (n_words, n_removed, kept)`` for rows of distinct ids."""
    seen, found = set(), {}
    for doc, body in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        words = re.findall(r"[^\x20\x09-\x0D]+", body or "")
        gone = set()
        for i in range(len(words) - repeats.WINDOW_WORDS + 1):
            window = tuple(words[i:i + repeats.WINDOW_WORDS])
            if window in seen:
                gone |= set(range(i, i + repeats.WINDOW_WORDS))
            seen.add(window)
        kept = [w for i, w in enumerate(words) if i not in gone]
        found[doc] = len(words), len(gone), " ".join(kept)
    return found


def found(docs):
    return [(r.doc_id, (r.n_words, r.n_removed, r.kept))
            for r in repeats.without_repeats(docs).collect()]


def test_repeats_match_brute_force(spark):
    rng = random.Random(5)
    passages = [text(900 + i, rng.choice([19, 20, 21, 60])) for i in range(6)]
    rows = [(None, text(2)), (0, None), (1, ""), (2, " \n\t"), (3, "word " * 19),
            (4, "word " * 20), (5, "word\x0b" * 21), (6, "on off " * 40), (7, text(3, 30_000)),
            (8, "a b \x1c " * 30)]
    for doc in range(20, 120):
        parts = [text(doc * 10 + i, rng.randrange(30)) for i in range(4)]
        parts[rng.randrange(4)] = rng.choice(passages)
        parts.append(rng.choice(passages))
        rows.append((doc, " ".join(parts)))
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string") \
        .withColumns({"kept": F.lit(1), "print": F.lit("old"), "runs": F.lit(2)}).repartition(5)
    assert dict(found(docs)) == brute(rows)


def test_repeated_rows_are_treated_alike(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string")
    expected = brute(dict(ODD).items())
    assert sorted(found(docs), key=str) == sorted(
        ((doc, expected[doc]) for doc, _ in ODD), key=str)
    assert found(docs.limit(0)) == []


def test_one_id_with_different_texts_keeps_what_is_new(spark):
    both = [(1, text(1, 50)), (1, text(2, 50)), (1, text(1, 50) + " end")]
    removed = sorted(n for _, (_, n, _) in found(
        spark.createDataFrame(both, "doc_id long, text string")))
    assert removed == [0, 0, 50]


def test_estimates_are_never_too_low():
    texts = pa.array(["same words over and over " * 12, text(1, 300), text(1, 300), text(2, 300)])
    windows = repeats.Windows(texts)
    anchors = windows.distinct_anchors.tolist()
    for at, anchor in zip(windows.at, windows.anchors.tolist()):
        window = windows.words[at:at + repeats.WINDOW_WORDS].tolist()
        times = sum(windows.words[i:i + repeats.WINDOW_WORDS].tolist() == window
                    for i in windows.at)
        assert anchors.count(anchor) >= min(times, repeats.ENOUGH)
