"""Collocations against a count of all phrases, on rows made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from functools import partial

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hearth.llm import collocations
from hearth.llm.tasks import slices


def brute(rows, support, most_words=5, first=2000):
    counts, words = defaultdict(Counter), Counter()
    for body, lang in rows:
        lang = lang or "und"
        small = re.sub("[A-Z]", lambda m: m[0].lower(), body or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", small):
            own = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(own)
            for size in range(1, most_words + 1):
                for i in range(len(own) - size + 1):
                    counts[lang][tuple(own[i:i + size])] += 1
    found = []
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= support}
        inside = {p[i:i + size] for p, a in frequent.items() for size in range(2, len(p))
                  for i in range(len(p) - size + 1) if a >= count[p[i:i + size]]}
        ranked = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000 * a * words[lang] // (count[p[:k]] * count[p[k:]]), k)
                               for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        found += [(lang, rank + 1, phrase.decode(), -a, left, right, words[lang], -score)
                  for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:first])]
    return sorted(found)


@pytest.mark.parametrize("shards", [2, 5, 25])
def test_collocations_match_brute_force(spark, monkeypatch, shards):
    monkeypatch.setattr(collocations, "LEAST_SHARDS", shards)
    rng = random.Random(6)
    small = "the of and a to Zürich été x-y don't 北京 \x1c".split(" ")
    rows = [(None, "en"), ("", None), ("... !", "en"), ("The\tOF the. of THE\x0bof", "en"),
            ("no no no no no no", "xx"), ("lone words", None)]
    for _ in range(150):
        words = rng.choices(small, weights=range(1, 12), k=rng.randrange(60))
        rows.append(("".join(w + rng.choice([" ", " ", "  ", ", ", "\n", "\r\n"]) for w in words),
                     rng.choice(["en", "en", "de", None])))
    rows += rows[:20]
    docs = spark.createDataFrame(rows, "text string, lang string") \
        .withColumns({"phrase": F.lit(1), "count": F.lit(2), "n": F.lit("x")}).repartition(7)
    for support, first in ((4, 2000), (12, 5)):
        found = collocations.collocations(docs, support=support, per_language=first)
        assert sorted(map(tuple, found.collect())) == brute(rows, support, first=first)


def test_a_task_with_much_text_mines_several_shards(spark, monkeypatch):
    monkeypatch.setattr(collocations, "LEAST_SHARDS", 1)
    monkeypatch.setattr(collocations, "SHARD_CHARS", 2000)
    monkeypatch.setattr(collocations, "slices", partial(slices, limit=300))
    rng = random.Random(3)
    rows = [(" ".join(rng.choices("the of and a to".split(), k=20)), rng.choice(["en", "de"]))
            for _ in range(150)]
    batch = pa.RecordBatch.from_pydict(dict(zip(("text", "lang"), zip(*rows))))
    assert len(list(collocations.shards(iter([batch])))) in (4, 5)
    docs = spark.createDataFrame(rows, "text string, lang string").coalesce(1)
    found = collocations.collocations(docs, support=12)
    assert sorted(map(tuple, found.collect())) == brute(rows, 12)


def test_counts_stay_exact_beyond_64_bits(spark):
    """Products of counts near 10^12 would not fit into a long."""
    row = spark.createDataFrame([(10 ** 12, 10 ** 13, 10 ** 12, 10 ** 12)],
                                "a long, n long, l long, r long")
    assert row.select(collocations.score()).first()[0] == 10_000


def test_no_documents_have_no_collocations(spark):
    docs = spark.createDataFrame([], "text string, lang string")
    assert collocations.collocations(docs).count() == 0
