"""Toxicity scoring by tagging toxic words in context.

A two-label conditional random field marks each word as toxic or not; the
marginals of forward-backward say how likely each mark is. Training words are
labelled from the labels of whole texts: a word is toxic if it keeps turning up
in toxic texts, in varied surroundings, and hardly ever in others. A text's
score comes from its word marginals through a small logistic regression.
"""

from __future__ import annotations

import sys
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm import chains
from hearth.llm.tasks import Shared, extended, slices
from hearth.llm.training import held_out, sample_per_label

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Training texts per label value.
TEXTS_PER_LABEL = 2000

# A toxic word occurs in this share of the toxic texts (and in four at least), after so
# many different words, and this many times more often there than in other texts.
LEAST_SHARE = 0.004
LEAST_CONTEXTS = 3
LEAST_RATIO = 25.0

# Marginal of the first model from which a word becomes a toxic example.
SUSPICION = 0.15

# Marginal from which a word is reported as toxic.
SPAN_MARGINAL = 0.5


@dataclass
class ToxicityModel:
    """Word tagger plus the weights that turn word marginals into a score."""

    words: chains.WordChains
    weights: np.ndarray


def toxic_words(texts: list[str], toxic: list[int]) -> set[str]:
    """Words that mark toxic texts (lower case). Copies of a text count once."""
    inside: dict[str, set[str]] = defaultdict(set)
    hits: tuple[Counter, Counter] = (Counter(), Counter())
    different = {(tuple(w.lower() for w in chains.TOKEN.findall(text) if w != "\n"), label)
                 for text, label in zip(texts, toxic)}
    for words, label in different:
        hits[label].update(set(words))
        if label:
            for before, word in zip(["", *words], words):
                inside[word].add(before)
    bad = max(1, sum(label for _, label in different))
    clean = max(1, sum(not label for _, label in different))
    return {w for w, n in hits[1].items()
            if n >= max(4, LEAST_SHARE * bad) and len(inside[w]) >= LEAST_CONTEXTS
            and n / bad >= LEAST_RATIO * (hits[0][w] + 0.1) / clean}


def features(marginals: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Per text: the strongest toxic mark, the (log) number of toxic words
    expected among clearly marked ones, and a constant."""
    toxic = marginals[:, 1] if len(marginals) else np.zeros(0)
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    most = np.maximum.reduceat(toxic, starts) if len(ends) else np.zeros(0)
    clear = np.add.reduceat(np.where(toxic > SPAN_MARGINAL, toxic, 0), starts) \
        if len(ends) else np.zeros(0)
    return np.stack([most, np.log1p(clear), np.ones(len(ends))], 1)


def _regress(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Ridge-regularised logistic regression by Newton steps. Clean texts weigh three
    times as much as toxic ones, so a text without evidence is clean."""
    w = np.zeros(x.shape[1])
    share = np.where(y == 1, 0.25 / max(1, (y == 1).sum()), 0.75 / max(1, (y == 0).sum()))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (share * (y - p)) - 1e-3 * w
        curve = (x * (share * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(w))
        w += np.linalg.solve(curve, slope)
    return w


def _examples(texts: list[str], toxic: set[str]) -> list[tuple[list[str], list[int]]]:
    """Labelled chains of all lines of ``texts``."""
    out = []
    for text in texts:
        for line in text.split("\n"):
            words = chains.TOKEN.findall(line)
            for at in range(0, len(words), chains.CHAIN_WORDS):
                part = words[at:at + chains.CHAIN_WORDS]
                out.append((part, [int(w.lower() in toxic) for w in part]))
    return out


def fit(labelled: DataFrame, per_label: int = TEXTS_PER_LABEL) -> ToxicityModel:
    """Learn from ``labelled`` (``doc_id, text, toxic``); at most
    ``2 * per_label`` texts of each label reach the driver. Rows without a
    label are ignored; without toxic examples every score is low."""
    rows = sample_per_label(labelled.where(F.col("toxic").isin(0, 1)), "toxic", per_label) \
        .select("text", "toxic").collect()
    rows = sorted((r.text, int(r.toxic)) for r in rows)
    texts, toxic = [t for t, _ in rows], [y for _, y in rows]
    known = toxic_words(texts, toxic)
    model = chains.train(_examples(texts, known), ["clean", "toxic"], epochs=1)
    # Rarer forms of the words found so far: the first model suspects them, and
    # no other text has them.
    tokens, marginals, _, _ = model.tag([t for t, y in rows if y])
    clean = {w.lower() for t, y in rows if not y for w in chains.TOKEN.findall(t)}
    suspects = np.flatnonzero(marginals[:, 1] > SUSPICION).tolist()
    known |= {tokens[i].lower() for i in suspects} - clean
    model = chains.train(_examples(texts, known), ["clean", "toxic"], epochs=2)
    x = np.concatenate([features(*np.array(model.tag(texts[s]), object)[[1, 3]])
                        for s in slices(texts)] or [np.zeros((0, 3))])
    if 0 < sum(toxic) < len(toxic):
        return ToxicityModel(model, _regress(x, np.array(toxic)))
    return ToxicityModel(model, np.array([0.0, 0.0, -3.0 if not sum(toxic) else 3.0]))


def score_texts(model: ToxicityModel, texts: list[str | None]
                ) -> tuple[list[float], list[list[dict]]]:
    """Score and toxic spans (code points, end exclusive) of every text."""
    scores: list[float] = []
    spans: list[list[dict]] = []
    filled = [t or "" for t in texts]
    for part in slices(filled):
        _, marginals, _, ends = model.words.tag(filled[part])
        z = features(marginals, ends) @ model.weights
        scores += (1 / (1 + np.exp(-np.clip(z, -30, 30)))).tolist()
        marked = np.flatnonzero(marginals[:, 1] >= SPAN_MARGINAL)
        owner = np.searchsorted(ends, marked, side="right")
        found: list[list[dict]] = [[] for _ in range(part.stop - part.start)]
        for doc in np.unique(owner).tolist():
            first = ends[doc - 1] if doc else 0
            places = [m.span() for m in chains.TOKEN.finditer(filled[part.start + doc])]
            found[doc] = [dict(zip(("start", "end"), places[i]))
                          for i in (marked[owner == doc] - first).tolist() if i < len(places)]
        spans += found
    return scores, spans


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` plus ``score`` (0 to 1, higher: likelier toxic), ``predicted``
    (1 from 0.5 on) and ``toxic_spans``.

    Null and empty texts score as texts without a toxic word. Repeated rows get
    the same answer each, an empty table gives an empty result, and columns of
    ``docs`` named like the new ones are replaced. Only the text is read.
    """
    shared = Shared(docs.sparkSession.sparkContext, model)
    span_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, spans = score_texts(shared.value, batch.column("text").to_pylist())
            out = {n: batch.column(n) for n in batch.schema.names}
            yield pa.RecordBatch.from_pydict(out | {
                "score": pa.array(scores, pa.float64()),
                "predicted": pa.array([int(s >= 0.5) for s in scores], pa.int32()),
                "toxic_spans": pa.array(spans, span_type)})

    docs = docs.drop("score", "predicted", "toxic_spans")
    return docs.mapInArrow(run, extended(
        docs.schema,
        "score double, predicted int, toxic_spans array<struct<start:int,end:int>>"))


def document_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted, toxic_spans`` of every row of
    ``docs``, learned from the labelled rows that are not held out."""
    # Labels are picked before the texts are looked up, so only picked texts move.
    wanted = sample_per_label(labels.where(~held_out() & F.col("toxic").isin(0, 1)), "toxic",
                              TEXTS_PER_LABEL).select("doc_id", "toxic")
    model = fit(docs.where(~held_out()).select("doc_id", "text")
                .join(F.broadcast(wanted), "doc_id"))
    found = score(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "score", "predicted",
                        "toxic_spans")
